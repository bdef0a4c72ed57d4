"""Data quality reports on the source and the backlog: missing, duplicate, skipped and stale records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
)

from waferlens.functions.dates import format_date, timestamp
from waferlens.functions.serials import wafer_code
from waferlens.functions.values import is_non_empty
from waferlens.operators import selection
from waferlens.operators.merge import has_null_key
from waferlens.operators.skew import lookup_join
from waferlens.schemas import IMAGE_URL, SERIAL, CAPTURE_TIME
from waferlens.session import Scratch

HEAD_STATES = ("classified", "no_link", "pending", "missed")

# A theta sketch of 2^14 hashes is exact up to that many heads, and has a standard error of 0.8% beyond that.
_SKETCH_BITS = 14


def aggregate_missing_links(source: DataFrame) -> DataFrame:
    """Return, per head, the count and latest date of rows without a link, and whether any other row has one.

    This is a plain aggregation, so it also works on a streaming DataFrame.
    """
    is_missing = ~is_non_empty(IMAGE_URL)
    by_head = source.filter(is_non_empty(SERIAL)).groupBy(SERIAL)
    return by_head.agg(
        count_if(is_missing).alias("missing_rows"),
        F.max(when(is_missing, col(CAPTURE_TIME))).alias("latest_date"),
        bool_or(~is_missing).alias("linked_elsewhere"),
    )


def missing_links(source: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Return `aggregate_missing_links` for the heads that have at least one row without a link.

    With ``scratch``, the list of these heads is materialized first. Spark then knows its size and, if it is small
    enough to broadcast, aggregates only the rows of these heads instead of the whole source.
    """
    unlinked = source.filter(~is_non_empty(IMAGE_URL)).select(SERIAL).distinct()
    return aggregate_missing_links(source).join(
        scratch.materialize(unlinked) if scratch else unlinked, SERIAL, "left_semi"
    )


def summarize_daily_intake(source: DataFrame) -> DataFrame:
    """Count source rows per capture day: in total, without a link, and arriving more than 24 hours late."""
    is_late = col("insert_date") > col(CAPTURE_TIME) + expr("INTERVAL 24 HOURS")
    by_day = source.filter(col(CAPTURE_TIME).isNotNull()).groupBy(
        col(CAPTURE_TIME).cast("date").alias("capture_day")
    )
    return by_day.agg(
        count("*").alias("source_rows"),
        count_if(~is_non_empty(IMAGE_URL)).alias("missing_links"),
        count_if(is_late).alias("late_rows"),
    )


def assign_head_states(
    source: DataFrame, results: DataFrame, cutoff: datetime | None
) -> DataFrame:
    """Assign each source head a ``state``, the first of `HEAD_STATES` that applies.

    ``stored`` flags heads with a result row. ``latest_date`` and ``first_arrival`` only consider rows with a link.
    """
    has_link = is_non_empty(IMAGE_URL)
    by_head = source.filter(is_non_empty(SERIAL)).groupBy(SERIAL)
    head_stats = by_head.agg(
        bool_or(has_link).alias("linked"),
        bool_or(has_link & selection.is_recent(cutoff)).alias("recent"),
        F.max(when(has_link, col(CAPTURE_TIME))).alias("latest_date"),
        F.min(when(has_link, col("insert_date"))).alias("first_arrival"),
    )
    state = (
        when(col("peg_class").isNotNull(), "classified")
        .when(~col("linked"), "no_link")
        .when(col("recent"), "pending")
        .otherwise("missed")
    )
    joined = head_stats.join(
        results.select("hd_num", "peg_class"), col(SERIAL) == col("hd_num"), "left"
    )
    is_stored = col("hd_num").isNotNull()
    return joined.select(
        SERIAL,
        state.alias("state"),
        is_stored.alias("stored"),
        "latest_date",
        "first_arrival",
    )


def find_missed_heads(source: DataFrame, results: DataFrame) -> DataFrame:
    """Return unclassified heads that the hourly job will never process because their images are too old or undated."""
    states = assign_head_states(source, results, selection.get_lookback_cutoff(results))
    return states.filter(col("state") == "missed").select(
        SERIAL, "latest_date", "first_arrival"
    )


def summarize_backlog_by_wafer(source: DataFrame, results: DataFrame) -> DataFrame:
    """Count heads per wafer, in total and for each of the `HEAD_STATES`."""
    states = assign_head_states(source, results, selection.get_lookback_cutoff(results))
    state_counts = [
        count_if(col("state") == state).alias(state) for state in HEAD_STATES
    ]
    return states.groupBy(wafer_code(SERIAL).alias("wafercode")).agg(
        count("*").alias("heads"), *state_counts
    )


def compute_work_counts(
    source: DataFrame, results: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Summarize the next run in one row: table sizes, last update time, and pending inserts and updates."""
    last_update, stored_count = results.agg(
        F.max("last_update_date"), count("*")
    ).first()
    is_pending = col("state") == "pending"
    return assign_head_states(
        source, results, last_update and last_update - selection.LOOKBACK
    ).agg(
        format_date(run_date).alias("run_date"),
        source.agg(count("*")).scalar().alias("source_rows"),
        count("*").alias("source_heads"),
        lit(stored_count).cast("bigint").alias("stored_rows"),
        timestamp(last_update).alias("latest_update"),
        count_if(is_pending).alias("pending"),
        count_if(is_pending & ~col("stored")).alias("inserts"),
        count_if(is_pending & col("stored")).alias("updates"),
    )


def estimate_heads_per_wafer(source: DataFrame) -> DataFrame:
    """Return the image count and an order-independent approximate distinct head count per source ``wafercode``."""
    approx_heads = theta_sketch_estimate(theta_sketch_agg(SERIAL, _SKETCH_BITS))
    by_wafer = (
        selection.filter_with_serial_and_link(source)
        .filter(is_non_empty("wafercode"))
        .groupBy("wafercode")
    )
    return by_wafer.agg(
        count("*").alias("source_rows"), approx_heads.alias("approx_heads")
    )


def find_conflicting_heads(source: DataFrame) -> DataFrame:
    """Return heads with more than one distinct link or date, along with the version a run would use."""
    by_head = selection.get_distinct_images(source).groupBy(SERIAL)
    head_stats = by_head.agg(
        count("*").alias("versions"),
        count_distinct(IMAGE_URL).alias("urls"),
        selection.latest_image_agg()[IMAGE_URL].alias("chosen_url"),
        selection.latest_image_agg()[CAPTURE_TIME].alias("chosen_date"),
    )
    return head_stats.filter(col("versions") > 1)


def find_stale_predictions(source: DataFrame, results: DataFrame) -> DataFrame:
    """Return predictions that are not based on the head's latest image. The hourly job never rescores these."""
    latest_images = selection.get_latest_images(source).withColumnsRenamed(
        {SERIAL: "hd_num", IMAGE_URL: "newest_url", CAPTURE_TIME: "newest_date"}
    )
    predictions = results.filter(col("peg_class").isNotNull()).select(
        "hd_num", "input_links", "peg_class"
    )
    return predictions.join(latest_images, "hd_num").filter(
        ~col("input_links").eqNullSafe(col("newest_url"))
    )


def find_feed_issues(
    feed: DataFrame, keys: Sequence[str], sequence_column: str
) -> DataFrame:
    """Return the feed rows that would break a plain merge, one per sequence number, with a count of ``copies``.

    ``problem`` is the first that applies of ``null_key``, ``repeated_key`` (another sequence number has the same key)
    and ``resent``.
    """
    feed_keys = feed.select(sequence_column, *keys)
    key_flags = feed_keys.groupBy(*keys).agg(
        (F.min(sequence_column) < F.max(sequence_column)).alias("repeated")
    )
    flagged = lookup_join(feed_keys, key_flags.filter("repeated"), keys)
    counts = flagged.groupBy(sequence_column, *keys, "repeated").agg(
        count("*").alias("copies")
    )
    problem = (
        when(has_null_key(keys), "null_key")
        .when(col("repeated"), "repeated_key")
        .when(col("copies") > 1, "resent")
    )
    return counts.select(
        sequence_column, *keys, "copies", problem.alias("problem")
    ).filter(col("problem").isNotNull())
