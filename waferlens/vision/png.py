"""PNG decoding with zlib and NumPy, following the W3C PNG specification.

Spark's image data source only reads files, while most images here are stored in binary columns.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
PALETTE_COLOUR_TYPE = 3
# Samples per pixel and permitted bit depths, by colour type.
COLOUR_TYPES = {
    0: (1, (1, 2, 4, 8, 16)),
    2: (3, (8, 16)),
    3: (1, (1, 2, 4, 8)),
    4: (2, (8, 16)),
    6: (4, (8, 16)),
}
# First row, first column, row step and column step of each pass, by interlace method.
INTERLACE_PASSES = {
    0: ((0, 0, 1, 1),),
    1: (
        (0, 0, 8, 8),
        (0, 4, 8, 8),
        (4, 0, 8, 4),
        (0, 2, 4, 4),
        (2, 0, 4, 2),
        (0, 1, 2, 2),
        (1, 0, 2, 1),
    ),
}


class _InterlacePass(NamedTuple):
    """The scanlines of one interlace pass, which are filtered together, and the image region they cover."""

    region: tuple[slice, slice]
    filters: np.ndarray
    data: np.ndarray


class _InflatedPng(NamedTuple):
    shape: tuple[int, int, int]
    depth: int
    palette: np.ndarray | None
    passes: list[_InterlacePass]


def decode_in_batches(
    contents: Iterable[bytes | None], max_images: int, max_bytes: int = 32 << 20
) -> Iterator[list[np.ndarray | None]]:
    """Decode PNGs to 8-bit ``(height, width, channels)`` arrays, with ``None`` for null, invalid or truncated input.

    Results are yielded in input order, in batches of up to ``max_images`` files or ``max_bytes`` of pixel data. This
    bounds task memory regardless of input size. An image larger than ``max_bytes`` is yielded in its own batch.
    """
    batch, batch_bytes = [], 0
    for content in contents:
        try:
            png = _inflate(content or b"")
            image_bytes = math.prod(png.shape) * (
                3 if png.palette is not None else max(1, png.depth // 8)
            )
        except (ValueError, KeyError, OverflowError, struct.error, zlib.error):
            png, image_bytes = None, 0
        if batch and batch_bytes + image_bytes > max_bytes:
            yield _decode_batch(batch)
            batch, batch_bytes = [], 0
        batch.append(png)
        batch_bytes += image_bytes
        if len(batch) >= max_images or batch_bytes >= max_bytes:
            yield _decode_batch(batch)
            batch, batch_bytes = [], 0
    if batch:
        yield _decode_batch(batch)


def _parse_chunks(content: bytes) -> dict[bytes, bytes]:
    if not content.startswith(SIGNATURE):
        raise ValueError("not a PNG")
    chunks, offset = defaultdict(list), len(SIGNATURE)
    while b"IEND" not in chunks:
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        end = offset + 8 + length
        if struct.unpack_from(">I", content, end)[0] != zlib.crc32(
            content[offset + 4 : end]
        ):
            raise ValueError("wrong checksum")
        chunks[chunk_type].append(content[offset + 8 : end])
        offset = end + 4
    return {chunk_type: b"".join(parts) for chunk_type, parts in chunks.items()}


def _inflate(content: bytes) -> _InflatedPng:
    chunks = _parse_chunks(content)
    width, height, depth, colour_type, compression, filter_method, interlace = (
        struct.unpack(">IIBBBBB", chunks[b"IHDR"])
    )
    samples, allowed_depths = COLOUR_TYPES[colour_type]
    if (
        not width * height
        or depth not in allowed_depths
        or compression
        or filter_method
    ):
        raise ValueError("invalid header")
    decompressor = zlib.decompressobj()
    compressed = chunks[b"IDAT"]
    passes = []
    for top, left, row_step, col_step in INTERLACE_PASSES[interlace]:
        rows = len(range(top, height, row_step))
        columns = len(range(left, width, col_step))
        if rows and columns:
            scanline_bytes = 1 + (columns * samples * depth + 7) // 8
            inflated = bytearray(
                decompressor.decompress(compressed, rows * scanline_bytes)
            )
            scanlines = np.frombuffer(inflated, np.uint8).reshape(rows, scanline_bytes)
            if max(inflated[::scanline_bytes]) > 4:
                raise ValueError("unknown row filter")
            data = scanlines[:, 1:].reshape(rows, -1, max(1, samples * depth // 8))
            passes.append(
                _InterlacePass(
                    np.s_[top::row_step, left::col_step], scanlines[:, :1], data
                )
            )
            compressed = decompressor.unconsumed_tail
    if decompressor.decompress(compressed, 1) or not decompressor.eof:
        raise ValueError("the pixel data does not end with the picture")
    palette = None
    if colour_type == PALETTE_COLOUR_TYPE:
        palette = np.frombuffer(
            chunks[b"PLTE"].ljust(3 * 256, b"\0"), np.uint8
        ).reshape(256, 3)
    return _InflatedPng((height, width, samples), depth, palette, passes)


def _decode_batch(pngs: list[_InflatedPng | None]) -> list[np.ndarray | None]:
    size_buckets = defaultdict(list)
    for png in filter(None, pngs):
        for image_pass in (
            image_pass for image_pass in png.passes if image_pass.filters.any()
        ):
            rows, columns, _ = image_pass.data.shape
            size_buckets[(rows - 1).bit_length(), (columns - 1).bit_length()].append(
                image_pass
            )
    for passes in size_buckets.values():
        _unfilter(passes)
    return [None if png is None else _extract_pixels(png) for png in pngs]


def _unfilter(passes: list[_InterlacePass]) -> None:
    """Reverse the scanline filters of similarly sized passes, in place.

    Each byte depends only on its left, upper and upper-left neighbours. The byte planes of all passes are therefore
    stacked along the last axis, and each anti-diagonal of the stack is reconstructed in one vectorised operation.
    """
    height, width = (
        max(image_pass.data.shape[axis] for image_pass in passes) for axis in (0, 1)
    )
    plane_offsets = np.cumsum(
        [0] + [image_pass.data.shape[2] for image_pass in passes]
    ).tolist()
    stack = np.zeros((height + 1, width + 1, plane_offsets[-1]), np.uint8)
    filters = np.zeros((height, plane_offsets[-1]), np.uint8)
    views = []
    for image_pass, plane_start, plane_stop in zip(
        passes, plane_offsets, plane_offsets[1:]
    ):
        rows, columns, _ = image_pass.data.shape
        views.append(stack[1 : rows + 1, 1 : columns + 1, plane_start:plane_stop])
        views[-1][...] = image_pass.data
        filters[:rows, plane_start:plane_stop] = image_pass.filters
    filter_masks = np.stack(
        [filters == filter_type for filter_type in (1, 2, 3, 4)]
    ).astype(np.int16)
    flat_stack = stack.reshape(-1, plane_offsets[-1])
    for diagonal in range(height + width - 1):
        top = max(0, diagonal - width + 1)
        bottom = min(height, diagonal + 1)
        start, stop = (top + 1) * width + diagonal + 2, bottom * width + diagonal + 3
        left, up, up_left = (
            flat_stack[start - n : stop - n : width].astype(np.int16)
            for n in (1, width + 1, width + 2)
        )
        use_sub, use_up, use_avg, use_paeth = filter_masks[:, top:bottom]
        predictor = (
            use_sub * left
            + use_up * up
            + use_avg * ((left + up) >> 1)
            + use_paeth * _paeth_predictor(left, up, up_left)
        )
        flat_stack[start:stop:width] += predictor.astype(np.uint8)
    for image_pass, view in zip(passes, views):
        image_pass.data[...] = view


def _paeth_predictor(
    left: np.ndarray, up: np.ndarray, up_left: np.ndarray
) -> np.ndarray:
    """Return the neighbour closest to ``left + up - up_left``, breaking ties in that order."""
    left_delta = left - up_left
    up_delta = up - up_left
    left_dist = np.abs(up_delta)
    up_dist = np.abs(left_delta)
    up_left_dist = np.abs(left_delta + up_delta)
    use_left = (left_dist <= up_dist) & (left_dist <= up_left_dist)
    return (
        up_left
        + use_left * left_delta
        + (~use_left & (up_dist <= up_left_dist)) * up_delta
    )


def _extract_pixels(png: _InflatedPng) -> np.ndarray:
    pixels = np.empty(png.shape, np.uint8)
    for image_pass in png.passes:
        region = pixels[image_pass.region]
        if png.depth >= 8:
            region[...] = image_pass.data[:, :, :: png.depth // 8]
        else:
            bits = np.unpackbits(image_pass.data, axis=2).reshape(
                len(region), -1, png.depth
            )
            region[...] = np.packbits(bits, axis=2)[:, : region.shape[1]] >> (
                8 - png.depth
            )
    if png.palette is not None:
        return png.palette[pixels[:, :, 0]]
    return pixels if png.depth >= 8 else pixels * (255 // (2**png.depth - 1))
