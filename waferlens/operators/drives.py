"""Reconcile drive tests with their log files and readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, max_by, try_divide

from waferlens.functions.drive_codes import official_limit
from waferlens.functions.log_layout import LogLayout
from waferlens.functions.values import nan_to_null
from waferlens.operators.skew import lookup_join


def build_expected_log_paths(tests_df: DataFrame, layout: LogLayout) -> DataFrame:
    """Return each test's ``log_root`` and, if it has one, its ``log_path``."""
    return tests_df.select(
        "test_id",
        layout.root("repo_type").alias("log_root"),
        layout.path("repo_type", "queue", "sbr", "sn", "table_name").alias("log_path"),
    )


def audit_logs(expected_df: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Check whether each expected log exists in a file listing with a unique ``path`` and ``size_bytes``."""
    expected_paths_df = expected_df.filter(col("log_path").isNotNull()).select(
        "test_id", "log_path"
    )
    existing_df = listing_df.select(
        col("path").alias("log_path"), lit(True).alias("log_exists"), "size_bytes"
    )
    audit_df = expected_paths_df.join(existing_df, "log_path", "left").fillna(
        {"log_exists": False}
    )
    return audit_df.select("test_id", *existing_df.columns)


def compare_readings_to_limits(
    measurements_df: DataFrame, tests_df: DataFrame
) -> DataFrame:
    """Count, per test group, the readings comparable with their drive's latest test limit and those exceeding it."""
    join_keys = ["sbr_group", "drive_serial_num"]
    tests_by_drive = tests_df.groupBy(
        col("sbr").alias("sbr_group"), col("sn").alias("drive_serial_num")
    )
    limits_df = tests_by_drive.agg(
        max_by(official_limit("comment_spec"), "test_id").alias("limit")
    )
    readings_df = lookup_join(
        measurements_df.select(*join_keys, "reading"), limits_df, join_keys
    )
    exceeds_limit = nan_to_null("reading") > col("limit")
    return readings_df.groupBy("sbr_group").agg(
        count("*").alias("stored_rows"),
        count(exceeds_limit).alias("compared"),
        count_if(exceeds_limit).alias("above_limit"),
        try_divide(count_if(exceeds_limit), count(exceeds_limit)).alias("above_share"),
    )
