"""Read and write manifests: CSV files with a ``HEAD_SERIAL_NUM`` column and, if labelled, a ``Type`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    url_decode,
    url_encode,
)

from waferlens.functions.values import is_non_empty
from waferlens.operators.ordering import with_sorted_position
from waferlens.schemas import SERIAL
from waferlens.sources.tables import Versions, writer_with_success_marker

SERIAL_HEADER = "HEAD_SERIAL_NUM"
LABEL_HEADER = "Type"

# Use RFC 4180 quoting and disable trimming: spaces, commas and quotes in a serial are significant.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_manifest(
    spark: SparkSession,
    location: str,
    name: str,
    labelled: bool,
    multi_line: bool = False,
) -> DataFrame:
    """Read one manifest from a CSV file or folder as ``line_id, manifest, head_serial_num, label``.

    ``line_id`` follows file order, then line order. Non-integer labels become null.
    ``multi_line`` allows line breaks in quoted fields, but prevents Spark from splitting large files.
    """
    raw_df = _csv_reader(spark, labelled).option("multiLine", multi_line).csv(location)
    sort_key = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("line"),
    )
    parsed_df = raw_df.select(
        lit(name).alias("manifest"), *_parsed_columns(labelled), sort_key.alias("place")
    )
    numbered_df = with_sorted_position(parsed_df, ["place"], start=1)
    return numbered_df.select(
        col("position").alias("line_id"), "manifest", SERIAL, "label"
    )


def write_manifests(manifests_df: DataFrame, location: str, labelled: bool) -> None:
    """Write the rows with a non-empty serial to a new folder, partitioned as ``manifest=<name>``."""
    label_cols = [col("label").alias(LABEL_HEADER)] if labelled else []
    # URL-encode the name, since some file systems and locales restrict the characters allowed in folder names.
    partition_col = url_encode("manifest").alias("manifest")
    output_df = manifests_df.filter(is_non_empty(SERIAL)).select(
        partition_col, col(SERIAL).alias(SERIAL_HEADER), *label_cols
    )
    _csv_writer(output_df).partitionBy("manifest").csv(location)


def read_manifests(spark: SparkSession, location: str, labelled: bool) -> DataFrame:
    """Read the output of `write_manifests` as ``manifest, head_serial_num, label``."""
    raw_df = _csv_reader(spark, labelled, "manifest string").csv(location)
    # Spark reads an empty partition value back as null.
    return raw_df.select(
        coalesce(url_decode("manifest"), lit("")).alias("manifest"),
        *_parsed_columns(labelled),
    )


class SortedManifest:
    """An unlabelled manifest sorted by serial. Each write replaces it with a new version."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._versions = Versions(spark, location)

    def replace(self, heads_df: DataFrame) -> None:
        """Write the serials in ``heads_df`` as a new version, in ascending order across CSV files sorted by name."""
        _csv_writer(
            heads_df.select(col(SERIAL).alias(SERIAL_HEADER)).orderBy(SERIAL_HEADER)
        ).csv(self._versions.next())

    def folder(self) -> str:
        """Return the folder containing the current version's CSV files."""
        return self._versions.complete()[-1]

    def read(self) -> DataFrame:
        """Read the serials in the current version."""
        return _csv_reader(self._spark, labelled=False).csv(self.folder()).toDF(SERIAL)


def _csv_writer(df: DataFrame) -> DataFrameWriter:
    return writer_with_success_marker(df).options(**_CSV_OPTIONS)


def _csv_reader(
    spark: SparkSession, labelled: bool, *extra_fields: str
) -> DataFrameReader:
    """Build a reader that rejects mismatched headers and reads serials as strings to preserve leading zeros."""
    headers = [SERIAL_HEADER, LABEL_HEADER] if labelled else [SERIAL_HEADER]
    schema = ", ".join([*[f"{header} string" for header in headers], *extra_fields])
    return spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False
    )


def _parsed_columns(labelled: bool) -> list:
    label = col(LABEL_HEADER).try_cast("int") if labelled else lit(None).cast("int")
    return [col(SERIAL_HEADER).alias(SERIAL), label.alias("label")]
