import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.pictures import make_chunk, encode, random_image, build_png
from waferlens.vision import png

sizes = st.integers(1, 19)
filters = st.lists(st.integers(0, 4), min_size=1, max_size=6)


def decode_all(contents):
    return [image for batch in png.decode_in_batches(contents, 100) for image in batch]


@settings(deadline=None, max_examples=60, database=None)
@given(
    st.lists(
        st.tuples(sizes, sizes, st.integers(1, 4), filters, st.booleans()), max_size=6
    )
)
def test_images_of_mixed_shapes_round_trip(image_specs):
    images = [random_image(seed, *spec[:3]) for seed, spec in enumerate(image_specs)]
    contents = [
        encode(image, spec[3], interlaced=spec[4])
        for image, spec in zip(images, image_specs)
    ]
    for decoded, image in zip(decode_all(contents), images, strict=True):
        np.testing.assert_array_equal(decoded, image)


@pytest.mark.parametrize("interlaced", [False, True])
@pytest.mark.parametrize("depth", [1, 2, 4, 8])
def test_palette_and_low_bit_depth_images_expand_to_8_bits(depth, interlaced):
    samples = random_image(1, 7, 13, 1) >> (8 - depth)
    palette = random_image(2, 1, 2**depth)[0]
    contents = [
        encode(samples, depth=depth, palette=colours, interlaced=interlaced)
        for colours in (None, palette)
    ]
    grey_image, palette_image = decode_all(contents)
    np.testing.assert_array_equal(
        grey_image, samples.astype(int) * 255 // (2**depth - 1)
    )
    np.testing.assert_array_equal(palette_image, palette[samples[:, :, 0]])


def test_16_bit_samples_are_reduced_to_high_byte():
    samples = random_image(1).astype(int) * 256 + random_image(2)
    np.testing.assert_array_equal(
        decode_all([encode(samples, depth=16)])[0], random_image(1)
    )


def test_file_truncated_at_any_offset_decodes_to_none():
    content = encode(random_image(1, 3, 3))
    assert decode_all([content[:length] for length in range(len(content))]) == [
        None
    ] * len(content)


def test_file_with_any_corrupted_byte_decodes_to_none():
    content = encode(random_image(1, 3, 3))
    corrupted = [
        content[:i] + bytes([content[i] ^ 0x10]) + content[i + 1 :]
        for i in range(len(content))
    ]
    assert decode_all(corrupted) == [None] * len(content)


# These files are deliberately malformed but have valid checksums.
@pytest.mark.parametrize(
    "content",
    [
        None,
        png.SIGNATURE + make_chunk(b"IEND"),
        build_png((0, 1, 8, 0, 0, 0, 0), b"\0"),
        build_png((1, 1, 3, 0, 0, 0, 0), b"\0\0"),
        build_png((1, 1, 8, 5, 0, 0, 0), b"\0\0"),
        build_png((1, 1, 8, 3, 0, 0, 0), b"\0\0"),
        build_png((1, 1, 8, 0, 0, 0, 0), b"\5\0"),
        build_png((2, 2, 8, 0, 0, 0, 0), b"\0\0\0"),
        build_png((1, 1, 8, 0, 0, 0, 0), bytes(10**6)),
        build_png((2**32 - 1, 2**32 - 1, 16, 6, 0, 0, 0), b"\0\0"),
    ],
    ids=lambda _: "",
)
def test_malformed_file_does_not_affect_rest_of_batch(content):
    before, malformed, after = decode_all(
        [encode(random_image(1)), content, encode(random_image(2))]
    )
    assert malformed is None
    np.testing.assert_array_equal([before, after], [random_image(1), random_image(2)])


def test_oversized_image_is_decoded_in_its_own_batch():
    large_png = build_png(
        (11600, 11600, 8, 0, 0, 0, 0), (b"\0" + b"\7" * 11600) * 11600
    )
    small_png = encode(random_image(1))
    _, (image,), _ = png.decode_in_batches([small_png, large_png, small_png], 100)
    assert image.shape == (11600, 11600, 1) and image.min() == image.max() == 7


def test_batches_respect_memory_limit():
    contents = [encode(random_image(1, 10, 10, 1))] * 7
    assert [
        len(batch) for batch in png.decode_in_batches(contents, 100, max_bytes=300)
    ] == [3, 3, 1]
