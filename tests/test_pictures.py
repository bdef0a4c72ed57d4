import math
from itertools import product

import numpy as np
import pytest

from tests.support import awkward, by_hand
from tests.support import pictures as plain
from tests.support.tables import assert_same_rows, make_df, records
from waferlens import schemas
from waferlens.operators import pictures
from waferlens.plans import pictures as plans


def load_decoded_images(data_dir):
    return {
        name: plain.decode(content)
        for name, content in by_hand.load_decodable_files(data_dir).items()
    }


def test_decode(spark, data_dir):
    decoded_by_name = {
        name: (True, *image.shape[1::-1], image.shape[2], image.tobytes())
        for name, image in load_decoded_images(data_dir).items()
    }
    undecodable = (False, None, None, None, None)
    expected = [
        (row.file_name, *decoded_by_name.get(row.file_name, undecodable))
        for row in records(data_dir, "image_files")
    ]
    assert_same_rows(plans.image_decode(spark, data_dir), expected)


def test_decode_matches_spark_image_data_source(spark, sample_dir, tmp_path):
    files = by_hand.load_decodable_files(sample_dir)
    rgb_rows = [
        row
        for row in plans.image_decode(spark, sample_dir).collect()
        if row.channels == 3
    ]
    for row in rgb_rows:
        (tmp_path / row.file_name).write_bytes(files[row.file_name])
    images_df = spark.read.format("image").load(str(tmp_path))
    decoded_df = images_df.selectExpr(
        "substring_index(image.origin, '/', -1)", "image.data"
    )
    bgr_images = [
        (row.file_name, np.frombuffer(row.pixels, np.uint8).reshape(-1, 3)[:, ::-1])
        for row in rgb_rows
    ]
    assert_same_rows(
        decoded_df, [(name, pixels.tobytes()) for name, pixels in bgr_images]
    )


def test_to_rgb(spark, data_dir):
    expected = [
        (name, *image.shape[1::-1], plain.rgb(image).tobytes())
        for name, image in load_decoded_images(data_dir).items()
    ]
    assert_same_rows(plans.image_to_rgb(spark, data_dir), expected)


def test_resize(spark, data_dir):
    expected = []
    for name, image in load_decoded_images(data_dir).items():
        resized = plain.resize(image)
        expected.append(
            (
                name,
                *image.shape[1::-1],
                resized.mean(),
                (resized**2).mean() ** 0.5,
                resized[0, 70, 90],
            )
        )
    assert_same_rows(plans.image_resize(spark, data_dir), expected)


def test_normalize(spark, data_dir):
    expected = [
        (name, channel, plane.min(), plane.max(), plane.mean())
        for name, image in load_decoded_images(data_dir).items()
        for channel, plane in enumerate(plain.to_model_input(image))
    ]
    assert_same_rows(plans.image_normalize(spark, data_dir), expected)


def test_patch_features(spark, data_dir):
    expected = [
        (name, plain.features(content).tolist())
        for name, content in by_hand.load_decodable_files(data_dir).items()
    ]
    assert_same_rows(plans.patch_features(spark, data_dir), expected)


def test_random_flip_applies_to_half_of_images_independently_per_epoch(spark, data_dir):
    originals = load_decoded_images(data_dir)
    rows = plans.image_random_flip(spark, data_dir).collect()
    assert sorted((row.file_name, row.epoch) for row in rows) == sorted(
        product(originals, (0, 1))
    )
    for row in rows:
        assert (
            row.pixels
            == plain.rgb(originals[row.file_name])[
                :, :: -1 if row.flipped else 1
            ].tobytes()
        )
    flipped_epoch_0, flipped_epoch_1 = (
        {row.file_name for row in rows if row.flipped and row.epoch == epoch}
        for epoch in (0, 1)
    )
    for file_names in (
        flipped_epoch_0,
        flipped_epoch_1,
        flipped_epoch_0 ^ flipped_epoch_1,
    ):
        assert abs(len(file_names) - len(originals) / 2) <= 2 * math.sqrt(
            len(originals)
        )


def test_flips_do_not_depend_on_partitioning(spark):
    files_df = make_df(spark, awkward.IMAGE_FILES, schemas.IMAGE_FILES)
    assert_same_rows(
        *[
            pictures.apply_random_flips(
                files_df.repartition(num_partitions), "file_name", 3
            )
            for num_partitions in (1, 5)
        ]
    )


def test_resize_and_model_inputs_return_full_pixel_arrays(spark):
    full_size_image = plain.random_image(1, 224, 224)
    black_image = np.zeros((2, 3, 1), np.uint8)
    files_df = make_df(
        spark,
        [
            ("a", plain.encode(full_size_image)),
            ("b", b""),
            ("c", plain.encode(black_image)),
        ],
        schemas.IMAGE_FILES,
    )
    full_size_row, undecodable_row, _ = pictures.resize_images(files_df).collect()
    assert (
        full_size_row["values"] == full_size_image.transpose(2, 0, 1).ravel().tolist()
    )
    assert tuple(undecodable_row) == ("b", False, None)
    full_size_input, _, black_input = (
        row["values"] for row in pictures.build_model_inputs(files_df).collect()
    )
    np.testing.assert_allclose(
        full_size_input, plain.to_model_input(full_size_image).ravel(), atol=1e-5
    )
    assert black_input[:: 224 * 224] == pytest.approx(
        [-2.117904, -2.035714, -1.804444], abs=1e-6
    )


def test_decode_batch_size_does_not_grow_with_partition_size(spark):
    def get_max_batch_size(num_images):
        content = plain.encode(plain.random_image(1))
        files_df = make_df(
            spark,
            [(f"{i}.png", content) for i in range(num_images)],
            schemas.IMAGE_FILES,
        ).coalesce(1)
        rows = pictures.map_images(
            files_df, lambda batch: [[len(batch)] * len(batch)], "held int"
        ).collect()
        assert len(rows) == num_images
        return max(row.held for row in rows)

    assert get_max_batch_size(6000) == get_max_batch_size(1500)
