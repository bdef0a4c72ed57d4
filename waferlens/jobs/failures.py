"""Helpers for writing to the error log shared by all jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, format_string, lit

from waferlens.functions.dates import timestamp
from waferlens.functions.status import is_ok
from waferlens.functions.values import as_column
from waferlens.schemas import IMAGE_URL, SERIAL
from waferlens.sources.tables import Log


def build_error_rows(
    failures_df: DataFrame,
    app: str,
    message: Column | str,
    run_time: datetime | None = None,
    alert: int = 1,
) -> DataFrame:
    """Build one error log row per failure, timestamped with ``run_time``, which defaults to now."""
    return failures_df.select(
        lit(app).alias("app"),
        as_column(message).alias("msg"),
        timestamp(run_time or datetime.now()).alias("insert_time"),
        lit(alert).alias("alert"),
    )


def build_download_error_rows(
    heads_df: DataFrame, app: str, run_time: datetime | None = None
) -> DataFrame:
    """Build error log rows, including the failure reason and image URL, for heads whose ``status`` is not ok."""
    reason = concat_ws(" ", "cause", "http_status", "detail")
    message = format_string(
        "%s: head %s, link %s (%s)", "status", SERIAL, IMAGE_URL, reason
    )
    return build_error_rows(heads_df.filter(~is_ok()), app, message, run_time)


def log_and_drop_invalid_lines(
    lines_df: DataFrame, app: str, error_log: Log, run_time: datetime | None = None
) -> DataFrame:
    """Log manifest lines whose ``status`` is not ok, without alerting, and return the valid lines."""
    message = format_string(
        "%s: line %d of manifest %s, head %s", "status", "line_id", "manifest", SERIAL
    )
    error_log.append(
        build_error_rows(lines_df.filter(~is_ok()), app, message, run_time, alert=0)
    )
    return lines_df.filter(is_ok()).drop("status")


@contextmanager
def crashes_logged(spark: SparkSession, error_log: Log, app: str) -> Iterator[None]:
    """Write any exception raised in the block to the error log for alerting, then re-raise it."""
    try:
        yield
    except Exception as error:
        error_log.append(
            build_error_rows(
                spark.range(1), app, lit(f"{type(error).__name__}: {error}")
            )
        )
        raise
