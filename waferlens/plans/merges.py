"""Queries that upsert into, update and delete from working copies of the stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from waferlens import schemas
from waferlens.functions.dates import timestamp
from waferlens.jobs import measurements
from waferlens.jobs.classify import NULL_PREDICTION
from waferlens.jobs.measurements import FEED_ORDER, MergePolicy
from waferlens.operators import merge, quality
from waferlens.operators.columns import as_text
from waferlens.plans.common import HEAD_LIST, WAFERS, Workspace
from waferlens.plans.selection import LISTED_HEADS_SQL
from waferlens.schemas import MEASUREMENT_KEY, RESULT_KEY, SERIAL
from waferlens.sources.tables import read_table

PURGE_BEFORE = datetime(2024, 1, 1)

KEYED_FEED_SQL = """
SELECT DISTINCT * REPLACE (if(isnan(reading), NULL, reading) AS reading) FROM measurement_feed
WHERE sbr_group IS NOT NULL AND drive_serial_num IS NOT NULL AND hd_lgc_psn IS NOT NULL
"""
STORED_BESIDE_FEED_SQL = f"""
FROM (SELECT *, true AS is_stored FROM measurements)
FULL JOIN (
    SELECT sbr_group, drive_serial_num, hd_lgc_psn,
           first(inserted_date_time ORDER BY feed_id) AS first_inserted,
           first(last_update_date ORDER BY feed_id) AS first_updated,
           last(last_update_date ORDER BY feed_id) FILTER (last_update_date IS NOT NULL) AS last_updated,
           last(reading ORDER BY feed_id) FILTER (reading IS NOT NULL) AS last_reading,
           last(note ORDER BY feed_id) FILTER (note IS NOT NULL) AS last_note
    FROM ({KEYED_FEED_SQL}) GROUP BY ALL
) USING (sbr_group, drive_serial_num, hd_lgc_psn)
"""


def upsert_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the warehouse table, setting both audit dates on insert only."""
    return _merge_feed(spark, data_dir, measurements.WAREHOUSE)


UPSERT_COMPOSITE_SQL = f"""
SELECT sbr_group, drive_serial_num, hd_lgc_psn, if(is_stored, ida_date, first_inserted) AS ida_date,
       if(is_stored, last_update_date, first_updated) AS last_update_date,
       coalesce(last_reading, reading) AS reading, coalesce(last_note, note) AS note
{STORED_BESIDE_FEED_SQL}
"""


def upsert_skip_update_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the operational table without writing ``last_update_date``."""
    return _merge_feed(spark, data_dir, measurements.OPERATIONAL)


UPSERT_SKIP_UPDATE_DATE_SQL = f"""
SELECT sbr_group, drive_serial_num, hd_lgc_psn, if(is_stored, ida_date, first_inserted) AS ida_date, last_update_date,
       coalesce(last_reading, reading) AS reading, coalesce(last_note, note) AS note
{STORED_BESIDE_FEED_SQL}
"""


def upsert_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a string-typed copy of the table, where updates also set ``last_update_date``."""
    return _merge_feed(spark, data_dir, measurements.TEXT_COPY)


# Engines format numbers differently, so readings stay numeric here; parse the string output before comparing.
TEXT_UPSERT_WITH_NUMERIC_READINGS_SQL = f"""
SELECT sbr_group, drive_serial_num, hd_lgc_psn::VARCHAR AS hd_lgc_psn,
       if(is_stored, ida_date, first_inserted)::VARCHAR AS ida_date,
       coalesce(last_updated, last_update_date)::VARCHAR AS last_update_date,
       coalesce(last_reading, if(isnan(reading), NULL, reading)) AS reading, coalesce(last_note, note) AS note
{STORED_BESIDE_FEED_SQL}
"""


def update_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update existing measurements from the feed without inserting new rows."""
    workspace = Workspace(spark, data_dir)
    policy = measurements.TRACKING
    changes = workspace.scratch.materialize(
        measurements.feed_changes(workspace.read("measurement_feed"), policy)
    )
    table = workspace.working_copy("measurements", MEASUREMENT_KEY)
    table.update(changes, keep=policy.insert_only)
    return table.read()


UPDATE_FROM_FEED_SQL = f"""
SELECT sbr_group, drive_serial_num, hd_lgc_psn, ida_date, coalesce(last_updated, last_update_date) AS last_update_date,
       coalesce(last_reading, reading) AS reading, coalesce(last_note, note) AS note
{STORED_BESIDE_FEED_SQL}
WHERE is_stored
"""


def tag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge: tag each feed row as an insert or an update, and write the rows partitioned by status."""
    workspace = Workspace(spark, data_dir)
    valid_feed = workspace.read("measurement_feed").filter(
        ~merge.has_null_key(MEASUREMENT_KEY)
    )
    tagged = merge.tag_changes(
        workspace.read("measurements"), valid_feed, MEASUREMENT_KEY
    ).distinct()
    path = workspace.scratch.path("changes")
    tagged.write.partitionBy("status").parquet(path)
    return (
        spark.read.schema(tagged.schema)
        .parquet(path)
        .select(FEED_ORDER, *MEASUREMENT_KEY, "status")
    )


TAG_CHANGES_SQL = f"""
SELECT feed_id, sbr_group, drive_serial_num, hd_lgc_psn, coalesce(status, 'INSERT') AS status
FROM ({KEYED_FEED_SQL})
LEFT JOIN (SELECT *, 'UPDATE' AS status FROM measurements) USING (sbr_group, drive_serial_num, hd_lgc_psn)
"""


def probe_existing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored measurements whose keys appear in the feed: the pre-merge state needed for a rollback."""
    keys = (
        read_table(spark, data_dir, "measurement_feed")
        .select(*MEASUREMENT_KEY)
        .distinct()
    )
    return merge.matching_rows(
        read_table(spark, data_dir, "measurements"), keys, MEASUREMENT_KEY
    )


PROBE_EXISTING_KEYS_SQL = "FROM measurements SEMI JOIN measurement_feed USING (sbr_group, drive_serial_num, hd_lgc_psn)"


def validate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed rows that have a null key, have a duplicate key or were delivered more than once."""
    return quality.find_feed_issues(
        read_table(spark, data_dir, "measurement_feed"), MEASUREMENT_KEY, FEED_ORDER
    )


VALIDATE_FEED_SQL = """
SELECT * FROM (
    SELECT feed_id, sbr_group, drive_serial_num, hd_lgc_psn, count(*) AS copies,
           CASE WHEN sbr_group IS NULL OR drive_serial_num IS NULL OR hd_lgc_psn IS NULL THEN 'null_key'
                WHEN count(*) OVER (PARTITION BY sbr_group, drive_serial_num, hd_lgc_psn) > 1 THEN 'repeated_key'
                WHEN count(*) > 1 THEN 'resent' END AS problem
    FROM measurement_feed GROUP BY feed_id, sbr_group, drive_serial_num, hd_lgc_psn)
WHERE problem IS NOT NULL
"""


def update_by_predicate(
    spark: SparkSession,
    data_dir: str,
    condition: Column | None = None,
    values: Mapping[str, object] = NULL_PREDICTION,
) -> DataFrame:
    """Update matching stored results; by default, clear the predictions for ``WAFERS`` so they are recomputed."""
    workspace = Workspace(spark, data_dir)
    condition = col("wafercode").isin(*WAFERS) if condition is None else condition
    return workspace.stored(
        "stored_results",
        merge.update_where(workspace.read("stored_results"), condition, values),
    )


UPDATE_BY_PREDICATE_SQL = f"""
SELECT * REPLACE (
    if(wafercode IN {WAFERS}, NULL, probability_deformation) AS probability_deformation,
    if(wafercode IN {WAFERS}, NULL, probability_intact) AS probability_intact,
    if(wafercode IN {WAFERS}, NULL, peg_class) AS peg_class)
FROM stored_results
"""


def delete_by_keys(
    spark: SparkSession, data_dir: str, head_list: str = HEAD_LIST
) -> DataFrame:
    """Delete the stored results for the heads listed in a manifest."""
    workspace = Workspace(spark, data_dir)
    table = workspace.working_copy("stored_results", RESULT_KEY)
    table.delete(workspace.lines(head_list).select(col(SERIAL).alias("hd_num")))
    return table.read()


DELETE_BY_KEYS_SQL = f"FROM stored_results WHERE hd_num NOT IN ({LISTED_HEADS_SQL})"


def delete_by_predicate(
    spark: SparkSession, data_dir: str, condition: Column | None = None
) -> DataFrame:
    """Delete matching stored measurements; by default, those last updated before 2024."""
    workspace = Workspace(spark, data_dir)
    condition = (
        col("last_update_date") < timestamp(PURGE_BEFORE)
        if condition is None
        else condition
    )
    return workspace.stored(
        "measurements", merge.delete_where(workspace.read("measurements"), condition)
    )


DELETE_BY_PREDICATE_SQL = "FROM measurements WHERE last_update_date IS NULL OR last_update_date >= '2024-01-01'"


def upsert_and_purge(
    spark: SparkSession, data_dir: str, before: datetime = PURGE_BEFORE
) -> DataFrame:
    """Run nightly maintenance on the partitioned warehouse table: upsert the feed, then purge expired rows."""
    workspace = Workspace(spark, data_dir)
    table = workspace.partitioned_copy("measurements", MEASUREMENT_KEY)
    quarantine = workspace.log("quarantine", schemas.MEASUREMENT_FEED)
    measurements.merge_feed(workspace.read("measurement_feed"), table, quarantine)
    table.delete_where(col("last_update_date") < timestamp(before))
    return table.read()


UPSERT_AND_PURGE_SQL = f"""
FROM ({UPSERT_COMPOSITE_SQL}) WHERE last_update_date IS NULL OR last_update_date >= '2024-01-01'
"""


def _merge_feed(spark: SparkSession, data_dir: str, policy: MergePolicy) -> DataFrame:
    workspace = Workspace(spark, data_dir)
    existing = (
        as_text(workspace.read("measurements"))
        if policy.as_text
        else workspace.read("measurements")
    )
    table = workspace.table(
        "measurements", existing.schema, MEASUREMENT_KEY, initial=existing
    )
    quarantine = workspace.log("quarantine", schemas.MEASUREMENT_FEED)
    measurements.merge_feed(
        workspace.read("measurement_feed"), table, quarantine, policy
    )
    return table.read()
