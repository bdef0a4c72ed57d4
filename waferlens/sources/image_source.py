"""Decode JPEG, TIFF, GIF and BMP images in the JVM using Spark's ``image`` data source.

The source only reads files, and skips those with hidden or unusual names. The executors therefore first stage each
distinct image in the shared folder, named by its content digest. Decoded pixels are passed directly to an image
operator, and only the operator's output is joined back.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    lit,
    pmod,
    right,
    sha2,
    when,
    xxhash64,
)

from waferlens.functions.formats import PNG, picture_format
from waferlens.operators.pictures import ImageOperator, has_image_data
from waferlens.operators.skew import lookup_join
from waferlens.session import Scratch, forced_setting, resolve_hadoop_path
from waferlens.sources.folders import write_files

# Spark lists input files on the driver, so limit each read to roughly this many files.
FILES_PER_READ = 200_000

# Per-file overhead used when packing files into partitions. The 4 MB default would start a task for every 32 images.
_OPEN_COST_BYTES = "32k"
_BODY_COL = "_body"
_DIGEST_COL = "_digest"
# TIFF tag IDs for BitsPerSample and SamplesPerPixel.
_TIFF_BITS, _TIFF_SAMPLES = 258, 277


def with_jvm_fallback(operator: ImageOperator, scratch: Scratch) -> ImageOperator:
    """Wrap ``operator`` to support all image formats. It runs eagerly and materializes its result in ``scratch``.

    PNGs are decoded in the task that holds their bytes. The same pass saves the bytes of other formats, so that nothing
    is downloaded twice, and defers them to `decode_in_jvm`.
    """

    def apply(files_df: DataFrame) -> DataFrame:
        observation = Observation()
        png_pass_df = scratch.materialize(
            run_png_pass(files_df, operator).observe(observation, count(_BODY_COL))
        )
        return (
            run_fallback_pass(png_pass_df, files_df.columns, operator, scratch)
            if any(observation.get.values())
            else png_pass_df.drop(_BODY_COL)
        )

    return apply


def run_png_pass(files_df: DataFrame, operator: ImageOperator) -> DataFrame:
    """Apply ``operator``, keeping the bytes of non-PNG images for the fallback pass. Supports streaming input."""
    return operator(
        files_df.withColumn(
            _BODY_COL, when(picture_format("content") != PNG, col("content"))
        )
    )


def run_fallback_pass(
    png_pass_df: DataFrame,
    input_cols: Sequence[str],
    operator: ImageOperator,
    scratch: Scratch,
) -> DataFrame:
    """Decode the deferred images in a materialized `run_png_pass` result, whose input had columns ``input_cols``."""
    completed_df = png_pass_df.filter(col(_BODY_COL).isNull()).drop(_BODY_COL)
    deferred_df = png_pass_df.filter(col(_BODY_COL).isNotNull())
    if deferred_df.isEmpty():
        return completed_df
    files_df = deferred_df.withColumn("content", col(_BODY_COL)).select(*input_cols)
    return completed_df.unionByName(decode_in_jvm(files_df, operator, scratch))


def decode_in_jvm(
    files_df: DataFrame,
    operator: ImageOperator,
    scratch: Scratch,
    files_per_read: int = FILES_PER_READ,
) -> DataFrame:
    """Compute ``operator(files_df)`` with Spark's image decoder. ``files_df`` should be a scan or a materialized table.

    ``decoded`` is false for truncated images and for greyscale images deeper than 8 bits, which Spark would corrupt.
    """
    spark = files_df.sparkSession
    digest = sha2("content", 256)
    is_decodable = arrow_udf(
        lambda contents: pa.array(
            [_is_jvm_decodable(content.as_py() or b"") for content in contents]
        ),
        "boolean",
    )
    num_buckets = files_df.count() // files_per_read + 1
    result_dfs = []
    with Scratch(spark) as staging_dir:
        decodable_df = files_df.filter(is_decodable("content")).select(
            digest.alias("file_name"), "content"
        )
        write_files(
            decodable_df,
            staging_dir.path("pictures"),
            subfolder=pmod(xxhash64("file_name"), num_buckets).cast("string"),
        )
        for folder in (
            staging_dir.path(f"pictures/{bucket}") for bucket in range(num_buckets)
        ):
            file_system, path = resolve_hadoop_path(spark, folder)
            file_system.mkdirs(path)
            images_df = spark.read.format("image").load(folder)
            keyed_images_df = images_df.select(
                right("image.origin", lit(64)).alias(_DIGEST_COL),
                col("image").alias("content"),
            )
            result_df = operator(keyed_images_df)
            with forced_setting(
                spark, "spark.sql.files.openCostInBytes", _OPEN_COST_BYTES
            ):
                result_dfs.append(scratch.materialize(result_df.drop("content")))

    keyed_files_df = files_df.withColumn(_DIGEST_COL, digest)
    keyed_files_df = (
        keyed_files_df
        if "content" in result_df.columns
        else keyed_files_df.drop("content")
    )
    lookup_df = reduce(DataFrame.union, result_dfs)
    return (
        lookup_join(
            keyed_files_df, lookup_df, [_DIGEST_COL], bulky=has_image_data(lookup_df)
        )
        .fillna({"decoded": False})
        .drop(_DIGEST_COL)
    )


def _is_jvm_decodable(content: bytes) -> bool:
    """Return False if Spark would silently corrupt the pixels by padding a truncated file or keeping only low bytes."""
    if content.startswith(b"\xff\xd8"):
        end_of_image = content.rfind(b"\xff\xd9")
        start_of_scan = content.rfind(b"\xff\xda")
        return end_of_image > start_of_scan
    if content.startswith(b"\x89PNG"):
        is_16_bit_greyscale = content[24:26] in (b"\x10\x00", b"\x10\x04")
        return b"IEND\xae\x42\x60\x82" in content and not is_16_bit_greyscale
    if content.startswith(b"GIF"):
        return content.endswith(b"\x00;")
    return not content.startswith((b"II", b"MM")) or _is_jvm_decodable_tiff(content)


def _is_jvm_decodable_tiff(content: bytes) -> bool:
    byte_order = "<" if content.startswith(b"II") else ">"
    try:
        (ifd_offset,) = struct.unpack_from(f"{byte_order}I", content, 4)
        (num_entries,) = struct.unpack_from(f"{byte_order}H", content, ifd_offset)
        tags = dict(
            struct.unpack_from(f"{byte_order}H6xH", content, ifd_offset + 2 + 12 * i)
            for i in range(num_entries)
        )
    except struct.error:
        return False
    return tags.get(_TIFF_SAMPLES, 1) >= 3 or tags.get(_TIFF_BITS, 1) <= 8
