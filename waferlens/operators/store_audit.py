"""Reconcile a directory tree of images against its manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, substring_index, when

from waferlens.functions.serials import IMAGE_SUFFIX, image_file_name
from waferlens.operators.skew import lookup_join
from waferlens.schemas import SERIAL

AUDIT_SCHEMA = "path string, size_bytes bigint, manifest_lines bigint, status string"


def audit_store(listing: DataFrame, manifest_lines: DataFrame) -> DataFrame:
    """Count the ``manifest_lines`` that reference each file in a `folders.list_tree` listing, ignoring directories.

    ``status`` is the first that applies of ``stray`` (no image suffix), ``empty``, ``unlisted`` and ``listed``.
    """
    counts = manifest_lines.groupBy(image_file_name(SERIAL).alias("file_name")).agg(
        count("*").alias("manifest_lines")
    )
    files = listing.withColumn("file_name", substring_index("path", "/", -1))
    joined = lookup_join(files, counts, ["file_name"]).fillna({"manifest_lines": 0})
    status = when(~col("file_name").endswith(IMAGE_SUFFIX), "stray").when(
        col("size_bytes") == 0, "empty"
    )
    status = status.when(col("manifest_lines") == 0, "unlisted").otherwise("listed")
    return joined.select("path", "size_bytes", "manifest_lines", status.alias("status"))
