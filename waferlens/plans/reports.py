"""Reporting queries on the source data, the backlog and the stored predictions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from waferlens.operators import quality, verdicts
from waferlens.plans.common import (
    RUN_TIME,
    Workspace,
    manifest_lines,
    read_source_and_results,
)
from waferlens.plans.selection import (
    CLASSIFIED_HEADS_SQL,
    CUTOFF_SQL,
    NEWEST_PICTURES_SQL,
    PENDING_HEADS_SQL,
    PICTURED_SQL,
)
from waferlens.schemas import LABELLED_SPLITS
from waferlens.sources.tables import read_table


def missing_url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a report of heads registered without an image URL."""
    workspace = Workspace(spark, data_dir)
    return workspace.stored(
        "missing_links", quality.missing_links(workspace.read("source_images"))
    )


MISSING_URL_REPORT_SQL = f"""
SELECT head_serial_num, count(*) AS missing_rows, max(peg_sem_date) AS latest_date,
       head_serial_num IN (SELECT head_serial_num FROM ({PICTURED_SQL})) AS linked_elsewhere
FROM source_images
WHERE head_serial_num <> '' AND coalesce(peg_from_core_url_bb, '') = ''
GROUP BY head_serial_num
"""


def work_counts(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Count the source rows, stored rows and pending inserts and updates ahead of the next run."""
    return quality.compute_work_counts(
        *read_source_and_results(spark, data_dir), run_time.date()
    )


WORK_COUNTS_SQL = f"""
SELECT '2025-03-01' AS run_date,
       (SELECT count(*) FROM source_images) AS source_rows,
       (SELECT count(DISTINCT head_serial_num) FROM source_images WHERE head_serial_num <> '') AS source_heads,
       (SELECT count(*) FROM stored_results) AS stored_rows,
       (SELECT max(last_update_date) FROM stored_results) AS latest_update,
       count(*) AS pending, count(*) - count(hd_num) AS inserts, count(hd_num) AS updates
FROM ({PENDING_HEADS_SQL}) LEFT JOIN stored_results ON hd_num = head_serial_num
"""


def missed_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unclassified heads that the hourly job skips because their images are too old or have no capture time."""
    return quality.find_missed_heads(*read_source_and_results(spark, data_dir))


MISSED_HEADS_SQL = f"""
SELECT head_serial_num, max(peg_sem_date) AS latest_date, min(insert_date) AS first_arrival
FROM ({PICTURED_SQL})
WHERE {CUTOFF_SQL} IS NOT NULL AND head_serial_num NOT IN ({CLASSIFIED_HEADS_SQL})
GROUP BY head_serial_num
HAVING latest_date IS NULL OR latest_date <= {CUTOFF_SQL}
"""


def backlog_by_wafer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count heads per wafer by state: classified, no image URL, pending or missed."""
    return quality.summarize_backlog_by_wafer(*read_source_and_results(spark, data_dir))


BACKLOG_BY_WAFER_SQL = f"""
SELECT head_serial_num[2:3] AS wafercode, count(*) AS heads,
       count(*) FILTER (state = 'classified') AS classified, count(*) FILTER (state = 'no_link') AS no_link,
       count(*) FILTER (state = 'pending') AS pending, count(*) FILTER (state = 'missed') AS missed
FROM (
    SELECT DISTINCT head_serial_num,
           CASE WHEN head_serial_num IN ({CLASSIFIED_HEADS_SQL}) THEN 'classified'
                WHEN head_serial_num NOT IN (SELECT head_serial_num FROM ({PICTURED_SQL})) THEN 'no_link'
                WHEN head_serial_num IN (SELECT head_serial_num FROM ({PENDING_HEADS_SQL})) THEN 'pending'
                ELSE 'missed' END AS state
    FROM source_images WHERE head_serial_num <> '')
GROUP BY 1
"""


def source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heads with conflicting image URLs or capture times, along with the record a run would select."""
    return quality.find_conflicting_heads(read_table(spark, data_dir, "source_images"))


SOURCE_CONFLICTS_SQL = f"""
SELECT head_serial_num, count(*) AS versions, count(DISTINCT v.peg_from_core_url_bb) AS urls,
       newest.peg_from_core_url_bb AS chosen_url, newest.peg_sem_date AS chosen_date
FROM (SELECT DISTINCT head_serial_num, peg_from_core_url_bb, peg_sem_date FROM ({PICTURED_SQL})) v
JOIN ({NEWEST_PICTURES_SQL}) newest USING (head_serial_num)
GROUP BY head_serial_num, chosen_url, chosen_date
HAVING count(*) > 1
"""


def stale_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find predictions that were not made from the head's latest image."""
    return quality.find_stale_predictions(*read_source_and_results(spark, data_dir))


STALE_VERDICTS_SQL = f"""
SELECT hd_num, input_links, peg_class, peg_from_core_url_bb AS newest_url, newest.peg_sem_date AS newest_date
FROM stored_results JOIN ({NEWEST_PICTURES_SQL}) newest ON hd_num = head_serial_num
WHERE peg_class IS NOT NULL AND input_links IS DISTINCT FROM peg_from_core_url_bb
"""


def daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct source rows, missing URLs and late-arriving rows per capture date."""
    return quality.summarize_daily_intake(
        read_table(spark, data_dir, "source_images").distinct()
    )


DAILY_INTAKE_SQL = """
SELECT peg_sem_date::DATE AS capture_day, count(*) AS source_rows,
       count(*) FILTER (coalesce(peg_from_core_url_bb, '') = '') AS missing_links,
       count(*) FILTER (insert_date > peg_sem_date + INTERVAL 24 HOUR) AS late_rows
FROM (SELECT DISTINCT * FROM source_images WHERE peg_sem_date IS NOT NULL)
GROUP BY 1
"""


def deformation_by_lot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of deformed heads per lot, per wafer and overall."""
    return verdicts.deformation_by_lot(read_table(spark, data_dir, "stored_results"))


DEFORMATION_BY_LOT_SQL = """
SELECT level, code, count(*) AS heads, count(*) FILTER (peg_class = 1) AS deformed, avg(peg_class) AS deformed_share,
       avg(probability_deformation) FILTER (NOT isnan(probability_deformation)) AS mean_probability
FROM (
    SELECT 'lot' AS level, hd_num[2:6] AS code, * FROM stored_results
    UNION ALL SELECT 'wafer', hd_num[2:3], * FROM stored_results
    UNION ALL SELECT 'all', '', * FROM stored_results)
WHERE peg_class IN (0, 1)
GROUP BY level, code
"""


def verdicts_against_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of stored predictions against the training and validation labels."""
    manifest_rows = manifest_lines(spark, data_dir, *LABELLED_SPLITS)
    return verdicts.against_labels(
        read_table(spark, data_dir, "stored_results"), manifest_rows
    )


VERDICTS_AGAINST_LABELS_SQL = """
SELECT *, heads / sum(heads) OVER (PARTITION BY manifest, label) AS share
FROM (
    SELECT manifest, label, peg_class, count(DISTINCT hd_num) AS heads
    FROM manifests JOIN stored_results ON hd_num = head_serial_num
    WHERE manifest IN ('train', 'val') AND label IN (0, 1) AND peg_class IN (0, 1)
    GROUP BY manifest, label, peg_class)
"""


def approx_heads_per_wafer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct heads imaged per wafer."""
    return quality.estimate_heads_per_wafer(
        read_table(spark, data_dir, "source_images")
    )


def probability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly quantiles of the deformation probability."""
    return verdicts.probability_quantiles(read_table(spark, data_dir, "stored_results"))
