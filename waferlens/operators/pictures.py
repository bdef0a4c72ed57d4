"""Operators on DataFrames of images, stored in a ``content`` column as PNG bytes or Spark image source structs.

Each operator decodes and processes images in a single Arrow stage, without a shuffle. Pixels are sent to the JVM only
when they are part of the output. `sources.image_source.with_jvm_fallback` extends an operator to other image formats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, lit, posexplode, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waferlens.functions.randomness import DEFAULT_SEED, is_mirrored
from waferlens.operators.ordering import repeat_per_epoch
from waferlens.session import ship_package
from waferlens.vision import png, transforms

Images = Sequence[np.ndarray]
ImageOperator = Callable[[DataFrame], DataFrame]

# Decoding uses many times a small image's size in memory, and larger groups are no faster.
_IMAGES_PER_GROUP = 1024
# A full model input tensor takes 600 kB, so tensors are emitted in small groups.
_TENSORS_PER_GROUP = 64


def map_images(
    files: DataFrame,
    compute: Callable[[Images], Sequence],
    schema: str,
    group_size: int = _IMAGES_PER_GROUP,
    keep_content: bool = False,
) -> DataFrame:
    """Replace ``content`` with a ``decoded`` flag and the columns in ``schema``, which are null if decoding fails.

    ``compute`` receives up to ``group_size`` decoded images and returns one list or array per new column, with one
    entry per image. A multidimensional NumPy array becomes a column of flattened arrays.
    """
    ship_package(files.sparkSession)
    added_schema = StructType.fromDDL(schema)
    added_fields = to_arrow_schema(added_schema)
    dropped_columns = [] if keep_content else ["content"]

    def decode_and_compute(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            remaining = batch.drop_columns(dropped_columns)
            for group in _decode_in_groups(batch.column("content"), group_size):
                is_decoded = np.array([image is not None for image in group])
                images = [image for image in group if image is not None]
                take_indices = pa.array(is_decoded.cumsum() - 1, mask=~is_decoded)
                output_batch = remaining.slice(0, len(group)).append_column(
                    "decoded", pa.array(is_decoded)
                )
                columns = compute(images) if images else [[]] * len(added_fields)
                for field, values in zip(added_fields, columns, strict=True):
                    output_batch = output_batch.append_column(
                        field.name, to_arrow(values, field.type).take(take_indices)
                    )
                yield output_batch
                remaining = remaining.slice(len(group))

    base_schema = files.drop(*dropped_columns).withColumn("decoded", lit(True)).schema
    return files.mapInArrow(
        decode_and_compute, StructType([*base_schema, *added_schema])
    )


def to_arrow(values: Sequence, arrow_type: pa.DataType) -> pa.Array:
    """Convert values to an Arrow array with one entry per item, or per slice along a NumPy array's first axis."""
    if isinstance(values, np.ndarray) and values.ndim > 1:
        offsets = np.arange(len(values) + 1, dtype=np.int32) * values[0].size
        return pa.ListArray.from_arrays(
            offsets, pa.array(values.ravel(), arrow_type.value_type)
        )
    return pa.array(values, arrow_type)


def get_dimensions(images: Images) -> list[list[int]]:
    """Return the widths, heights and channel counts of the images as three lists."""
    return [[image.shape[axis] for image in images] for axis in (1, 0, 2)]


def has_image_data(df: DataFrame) -> bool:
    """Return whether an operator's output still contains image data in some form, rather than just summary values."""
    return not {"content", "pixels", "values", "features", "contributions"}.isdisjoint(
        df.columns
    )


def filter_decoded(df: DataFrame) -> DataFrame:
    """Keep the rows of an operator's output that decoded successfully, and drop the ``decoded`` flag."""
    return df.where("decoded").drop("decoded")


def verified(files: DataFrame) -> DataFrame:
    """Add the ``decoded`` flag, keeping all input columns including ``content``."""
    return map_images(files, lambda images: [], "struct<>", keep_content=True)


def describe(files: DataFrame) -> DataFrame:
    """Compute ``width``, ``height``, ``channels`` and ``pixel_sum``, a checksum over all 8-bit values."""
    return map_images(
        files,
        lambda images: [
            *get_dimensions(images),
            [int(image.sum(dtype=np.int64)) for image in images],
        ],
        "width int, height int, channels int, pixel_sum bigint",
    )


def decode(files: DataFrame) -> DataFrame:
    """Decode images into ``width``, ``height``, ``channels`` and row-major ``pixels`` with interleaved channels."""
    return map_images(
        files,
        lambda images: [*get_dimensions(images), [image.tobytes() for image in images]],
        "width int, height int, channels int, pixels binary",
    )


def to_rgb(files: DataFrame) -> DataFrame:
    """Decode images into ``width``, ``height`` and RGB ``pixels``, replicating greyscale and dropping alpha."""
    return map_images(
        files,
        lambda images: [
            *get_dimensions(images)[:2],
            [transforms.to_rgb(image).tobytes() for image in images],
        ],
        "width int, height int, pixels binary",
    )


def apply_random_flips(
    files: DataFrame, key: str, epochs: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Like `to_rgb`, repeated per ``epoch``, with a seeded half of the rows flipped horizontally (``flipped``)."""

    def compute_both_orientations(images: Images) -> list:
        orientations = [
            [transforms.to_rgb(image[:, ::step]).tobytes() for image in images]
            for step in (1, -1)
        ]
        return [*get_dimensions(images)[:2], *orientations]

    decoded_df = map_images(
        files,
        compute_both_orientations,
        "width int, height int, pixels binary, mirrored binary",
    )
    epochs_df = repeat_per_epoch(decoded_df, epochs).withColumn(
        "flipped", is_mirrored(key, "epoch", seed)
    )
    selected_pixels = when(col("flipped"), col("mirrored")).otherwise(col("pixels"))
    return epochs_df.withColumn("pixels", selected_pixels).drop("mirrored")


def resize_images(files: DataFrame) -> DataFrame:
    """Compute ``values``, the full RGB image resized to 224x224, channels first, on the 0-255 scale."""
    return map_images(
        files,
        lambda images: [
            np.array([transforms.resize(image) for image in images], np.float32)
        ],
        "values array<float>",
        _TENSORS_PER_GROUP,
    )


def build_model_inputs(files: DataFrame) -> DataFrame:
    """Compute ``values``, the full normalised 3x224x224 model input tensor."""
    return map_images(
        files,
        lambda images: [transforms.preprocess_images(images)],
        "values array<float>",
        _TENSORS_PER_GROUP,
    )


def extract_patch_features(files: DataFrame) -> DataFrame:
    """Compute ``features``, the 588 patch means of the model input, ordered by channel, patch row and patch column."""
    return map_images(
        files,
        lambda images: [transforms.compute_patch_means(images)],
        "features array<double>",
    )


def compute_resize_statistics(
    files: DataFrame, probe_row: int, probe_column: int
) -> DataFrame:
    """Compute the original size, plus the mean, RMS and one probed red value of the `resize_images` output."""

    def compute_stats(image: np.ndarray) -> tuple[float, float, float]:
        values = transforms.resize(image)
        return (
            values.mean(),
            np.sqrt(np.vdot(values, values) / values.size),
            values[0, probe_row, probe_column],
        )

    return map_images(
        files,
        lambda images: [*get_dimensions(images)[:2], *zip(*map(compute_stats, images))],
        "source_width int, source_height int, mean_value double, rms_value double, probe_red double",
    )


def compute_input_statistics(files: DataFrame) -> DataFrame:
    """Compute the min, max and mean of the model input, with one row per decodable image and ``channel``."""

    def compute_stats(images: Images) -> np.ndarray:
        axes = (1, 2)
        stats = [
            [image.min(axes), image.max(axes), image.mean(axes)]
            for image in map(transforms.resize, images)
        ]
        # Normalisation is linear and increasing, so it can be applied to the statistics instead of every pixel.
        return transforms.normalize(np.array(stats)[..., None, None]).swapaxes(0, 1)

    stat_columns = ["min_value", "max_value", "mean_value"]
    image_stats = map_images(
        files,
        compute_stats,
        ", ".join(f"{name} array<double>" for name in stat_columns),
    )
    base_columns = files.drop("content").columns
    channel_stats = image_stats.select(
        *base_columns, posexplode(arrays_zip(*stat_columns)).alias("channel", "figures")
    )
    return channel_stats.select(*base_columns, "channel", "figures.*")


def _decode_in_groups(
    contents: pa.Array, size: int
) -> Iterator[Sequence[np.ndarray | None]]:
    if pa.types.is_struct(contents.type):
        return batched(map(_from_image_struct, contents), size)
    return png.decode_in_batches((scalar.as_py() for scalar in contents), size)


def _from_image_struct(image: pa.StructScalar) -> np.ndarray | None:
    """Convert a Spark image struct to an array. Spark uses BGRA order and sets width to -1 for unreadable files."""
    if not image.is_valid or image["width"].as_py() < 1:
        return None
    shape = [image[name].as_py() for name in ("height", "width", "nChannels")]
    pixels = np.frombuffer(image["data"].as_buffer(), np.uint8).reshape(shape)
    return pixels if shape[2] == 1 else pixels[..., [2, 1, 0, 3][: shape[2]]]
