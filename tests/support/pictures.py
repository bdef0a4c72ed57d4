"""A PNG encoder and simple, unoptimized reference implementations of decoding, resizing and scoring."""

import struct
import zlib
from functools import cache

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
COLOUR_TYPE_BY_CHANNELS = {1: 0, 2: 4, 3: 2, 4: 6}
# Adam7 pass number for each pixel of an 8x8 tile in an interlaced image.
ADAM7_PATTERN = [
    "16462646",
    "77777777",
    "56565656",
    "77777777",
    "36463646",
    "77777777",
    "56565656",
    "77777777",
]


def random_image(seed, height=9, width=12, channels=3):
    return np.random.default_rng(seed).integers(
        0, 256, (height, width, channels), np.uint8
    )


def make_chunk(chunk_type, data=b""):
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def build_png(header, scanlines, palette=None):
    """Build a PNG file from header fields and filtered scanlines, splitting the data across two IDAT chunks."""
    compressed = zlib.compress(scanlines)
    extra_chunks = make_chunk(b"tEXt", b"Comment\0test") + (
        b"" if palette is None else make_chunk(b"PLTE", palette.tobytes())
    )
    idat_chunks = make_chunk(b"IDAT", compressed[:7]) + make_chunk(
        b"IDAT", compressed[7:]
    )
    return (
        PNG_SIGNATURE
        + make_chunk(b"IHDR", struct.pack(">IIBBBBB", *header))
        + extra_chunks
        + idat_chunks
        + make_chunk(b"IEND")
    )


def encode(samples, filters=(0, 1, 2, 3, 4), depth=8, palette=None, interlaced=False):
    height, width, channels = samples.shape
    bytes_per_pixel = max(1, channels * depth // 8)
    scanlines = b""
    for pass_number in "1234567" if interlaced else [None]:
        rows = [
            [
                samples[y, x]
                for x in range(width)
                if pass_number in (None, ADAM7_PATTERN[y % 8][x % 8])
            ]
            for y in range(height)
        ]
        prev_line = None
        for y, line in enumerate(
            _pack_samples(np.concatenate(row), depth) for row in rows if row
        ):
            filter_type, prev_line = filters[y % len(filters)], prev_line or bytes(
                len(line)
            )
            scanlines += bytes([filter_type])
            scanlines += bytes(
                (byte - _guess(filter_type, line, prev_line, i, bytes_per_pixel)) % 256
                for i, byte in enumerate(line)
            )
            prev_line = line
    colour_type = COLOUR_TYPE_BY_CHANNELS[channels] if palette is None else 3
    return build_png(
        (width, height, depth, colour_type, 0, 0, interlaced), scanlines, palette
    )


@cache
def decode(content):
    """Decode a non-interlaced 8-bit PNG byte by byte. Return None if the content is not a complete PNG file."""
    if (
        not content
        or not content.startswith(PNG_SIGNATURE)
        or not content.endswith(make_chunk(b"IEND"))
    ):
        return None
    width, height, _, colour_type = struct.unpack(">IIBB", content[16:26])
    channels = {
        colour_type: channels
        for channels, colour_type in COLOUR_TYPE_BY_CHANNELS.items()
    }[colour_type]
    compressed, remaining = b"", content[8:]
    while remaining:
        length = int.from_bytes(remaining[:4])
        compressed += remaining[8 : 8 + length] if remaining[4:8] == b"IDAT" else b""
        remaining = remaining[12 + length :]
    lines = [[0] * (width * channels)]
    for filter_type, *line in (
        np.frombuffer(zlib.decompress(compressed), np.uint8)
        .reshape(height, -1)
        .tolist()
    ):
        for i in range(len(line)):
            line[i] = (
                line[i] + _guess(filter_type, line, lines[-1], i, channels)
            ) % 256
        lines.append(line)
    return np.array(lines[1:], np.uint8).reshape(height, width, channels)


def rgb(image):
    return image[:, :, [0, 1, 2] if image.shape[2] >= 3 else [0, 0, 0]]


def resize(image):
    """Resize an image to a channels-first RGB array of shape (3, 224, 224)."""
    pixels = rgb(image).astype(float)
    for _ in range(2):
        pixels = np.array(
            [
                weights @ pixels[mask].swapaxes(0, 1)
                for mask, weights in _resize_weights(len(pixels))
            ]
        )
        pixels = pixels.swapaxes(0, 1)
    return pixels.transpose(2, 0, 1)


def to_model_input(image):
    planes = zip(resize(image) / 255, (0.485, 0.456, 0.406), (0.229, 0.224, 0.225))
    return np.array([(plane - mean) / std for plane, mean, std in planes])


@cache
def features(content):
    return (
        to_model_input(decode(content))
        .reshape(3, 14, 16, 14, 16)
        .mean(axis=(2, 4))
        .ravel()
    )


def logits(content, checkpoint):
    return (
        float(features(content) @ checkpoint.weights_intact + checkpoint.bias_intact),
        float(
            features(content) @ checkpoint.weights_deformed + checkpoint.bias_deformed
        ),
    )


def predict_from_logits(logit_pair):
    """Return the intact probability, the deformed probability and the predicted class."""
    exp_logits = np.exp(np.array(logit_pair) - max(logit_pair))
    return *(exp_logits / exp_logits.sum()).tolist(), int(logit_pair[1] > logit_pair[0])


@cache
def _resize_weights(length):
    scale, taps = length / 224, []
    for i in range(224):
        weights = np.array(
            [
                max(0, 1 - abs(j + 0.5 - (i + 0.5) * scale) / max(1, scale))
                for j in range(length)
            ]
        )
        taps.append((weights > 0, weights[weights > 0] / weights.sum()))
    return taps


def _pack_samples(samples, depth):
    bits = "".join(f"{sample:0{depth}b}" for sample in samples.tolist())
    return bytes(int(bits[i : i + 8].ljust(8, "0"), 2) for i in range(0, len(bits), 8))


def _guess(filter_type, line, prev_line, i, bytes_per_pixel):
    left, up, upper_left = (
        (line[i - bytes_per_pixel], prev_line[i], prev_line[i - bytes_per_pixel])
        if i >= bytes_per_pixel
        else (0, prev_line[i], 0)
    )
    if filter_type == 4:
        return min(
            (left, up, upper_left),
            key=lambda neighbour: abs(left + up - upper_left - neighbour),
        )
    return (0, left, up, (left + up) // 2)[filter_type]
