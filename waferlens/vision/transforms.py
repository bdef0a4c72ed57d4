"""Transforms from decoded 8-bit ``(height, width, channels)`` images to channels-first model inputs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np

INPUT_SIZE = 224
PATCH_SIZE = 16
GRID_SIZE = INPUT_SIZE // PATCH_SIZE
FEATURE_SHAPE = (3, GRID_SIZE, GRID_SIZE)
FEATURE_COUNT = 3 * GRID_SIZE * GRID_SIZE
# Large images are cast to float this many rows at a time.
_STRIP_ROWS = 512

# Mean and standard deviation of the red, green and blue channels of ImageNet, on a scale from 0 to 1.
CHANNEL_MEAN = np.array([0.485, 0.456, 0.406]).reshape(3, 1, 1)
CHANNEL_STD = np.array([0.229, 0.224, 0.225]).reshape(3, 1, 1)


def to_rgb(picture: np.ndarray) -> np.ndarray:
    """Convert an image to RGB, replicating a greyscale channel and dropping alpha without blending."""
    return picture.take([0, 1, 2] if picture.shape[2] >= 3 else [0, 0, 0], axis=2)


def resize(picture: np.ndarray) -> np.ndarray:
    """Resize to ``(3, 224, 224)`` with antialiased bilinear resampling, returning unrounded values from 0 to 255."""
    planes = _resample(_to_channel_planes(picture, np.float64))
    return planes if len(planes) == 3 else planes.repeat(3, axis=0)


def normalize(values: np.ndarray) -> np.ndarray:
    """Normalise channels-first floats in the 0-255 range with the ImageNet mean and standard deviation, in place."""
    values *= (1 / (255 * CHANNEL_STD)).astype(values.dtype)
    values -= (CHANNEL_MEAN / CHANNEL_STD).astype(values.dtype)
    return values


def preprocess_images(images: Sequence[np.ndarray]) -> np.ndarray:
    """Resize and normalise images into one float32 array of shape ``(n, 3, 224, 224)``."""
    inputs = np.empty((len(images), 3, INPUT_SIZE, INPUT_SIZE), np.float32)
    for out, image in zip(inputs, images):
        out[...] = _resample(_to_channel_planes(image, np.float32))
    return normalize(inputs)


def compute_patch_means(images: Sequence[np.ndarray]) -> np.ndarray:
    """Return the mean of each 16x16 patch of each preprocessed image, with shape ``(n, 3, 14, 14)``.

    Resizing and average pooling are both linear, so they are fused into one small matrix per axis and the 224x224
    image is never materialised.
    """
    means = np.empty((len(images), *FEATURE_SHAPE))
    for out, image in zip(means, images):
        height, width, _ = image.shape
        strips = [
            np.s_[top : top + _STRIP_ROWS] for top in range(0, height, _STRIP_ROWS)
        ]
        rows = sum(
            _patch_weights(height)[:, strip]
            @ _to_channel_planes(image[strip], np.float64)
            for strip in strips
        )
        out[...] = rows @ _patch_weights(width).T
    return normalize(means)


def _to_channel_planes(picture: np.ndarray, dtype: type) -> np.ndarray:
    """Return the three RGB planes, or a single plane for greyscale images, in channels-first order."""
    return picture.transpose(2, 0, 1)[: 3 if picture.shape[2] >= 3 else 1].astype(
        dtype, order="C"
    )


def _resample(planes: np.ndarray) -> np.ndarray:
    _, height, width = planes.shape
    indices, weights = _windowed_weights(height, planes.dtype)
    rows = (weights @ planes.take(indices, axis=1)).reshape(-1, width)
    indices, weights = _windowed_weights(width, planes.dtype)
    resampled = np.empty((len(rows), GRID_SIZE, PATCH_SIZE), planes.dtype)
    np.matmul(
        rows.take(indices, axis=1).swapaxes(0, 1),
        weights.mT,
        out=resampled.swapaxes(0, 1),
    )
    return resampled.reshape(-1, INPUT_SIZE, INPUT_SIZE)


def _triangle_weights(length: int) -> np.ndarray:
    """Return triangle filter weights for resampling ``length`` pixels to 224, grouped by patch.

    The kernel widens when downsampling so that every source pixel contributes.
    """
    scale = length / INPUT_SIZE
    distance = np.abs(
        np.arange(length) + 0.5 - (np.arange(INPUT_SIZE)[:, None] + 0.5) * scale
    )
    weights = np.maximum(0.0, 1.0 - distance / max(1.0, scale))
    return (weights / weights.sum(axis=1, keepdims=True)).reshape(
        GRID_SIZE, PATCH_SIZE, length
    )


@lru_cache(maxsize=256)
def _patch_weights(length: int) -> np.ndarray:
    return _triangle_weights(length).mean(axis=1)


@lru_cache(maxsize=256)
def _windowed_weights(length: int, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return the source pixel indices and resampling weights for each patch.

    The full weight matrix is sparse, so each patch only needs a window of source pixels.
    """
    weights = _triangle_weights(length)
    nonzero_mask = weights.any(axis=1)
    window_size = nonzero_mask.sum(axis=1).max()
    indices = np.minimum(nonzero_mask.argmax(axis=1), length - window_size)[
        :, None
    ] + np.arange(window_size)
    return indices, np.take_along_axis(weights, indices[:, None], axis=2).astype(dtype)
