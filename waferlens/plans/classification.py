"""Queries that run the classification job end to end or step by step, serving downloads from ``url_bodies``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from waferlens import schemas
from waferlens.functions.dates import timestamp
from waferlens.functions.scores import predicted_class, probability
from waferlens.functions.serials import serial_from_file_name
from waferlens.functions.status import is_ok
from waferlens.functions.values import is_non_empty
from waferlens.jobs import classify, inference, training
from waferlens.jobs.classify import ClassifyJob
from waferlens.jobs.failures import build_error_rows
from waferlens.operators import examples, pictures, scoring, selection, verdicts
from waferlens.operators.links import (
    Downloader,
    compute_download_digests,
    with_downloads,
)
from waferlens.operators.selection import Scope
from waferlens.plans.common import (
    HEAD_LIST,
    RUN_TIME,
    WAFERS,
    Workspace,
    read_source_and_results,
)
from waferlens.plans.selection import NEWEST_PICTURES_SQL
from waferlens.schemas import DEFORMED, LABELLED_SPLITS, IMAGE_URL, RESULT_KEY, SERIAL
from waferlens.sources.image_source import with_jvm_fallback
from waferlens.sources.manifests import SortedManifest
from waferlens.sources.picture_stores import StagedImageStore
from waferlens.sources.tables import KeyedTable
from waferlens.vision.models import Classifier


def build_classify_job(
    workspace: Workspace,
    results: KeyedTable | None = None,
    model: Classifier | None = None,
) -> ClassifyJob:
    """Build the hourly job, defaulting to a working copy of the stored results and the production model."""
    return ClassifyJob(
        results=results or workspace.working_copy("stored_results", RESULT_KEY),
        error_log=workspace.log(),
        download=workspace.downloader(),
        model=model or workspace.head(),
        missing_links=workspace.table("missing_links", classify.MISSING_LINKS_SCHEMA),
    )


def get_predictions_since(
    workspace: Workspace, results: KeyedTable, run_time: datetime
) -> DataFrame:
    """Return the rows of a working copy classified on or after the run date, tagged as inserts or updates."""
    recent = results.read().filter(
        col("last_update_date") >= timestamp(run_time.date())
    )
    return verdicts.added_between(workspace.read("stored_results"), recent)


def incremental_classify(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    model: Classifier | None = None,
) -> DataFrame:
    """Run the hourly job once and return the full updated results table."""
    workspace = Workspace(spark, data_dir)
    job = build_classify_job(workspace, model=model)
    job.run(workspace.read("source_images"), run_time)
    return job.results.read()


def reclassify_wafers(
    spark: SparkSession,
    data_dir: str,
    wafers: Sequence[str] = WAFERS,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Clear and recompute the predictions for the given wafers, e.g. after a faulty model, and return the full table.

    The table is partitioned by lot, and both steps rewrite only the affected partitions. A head whose image is no
    longer available is left without a prediction.
    """
    workspace = Workspace(spark, data_dir)
    results = workspace.partitioned_copy("stored_results", RESULT_KEY)
    results.update_where(col("wafercode").isin(list(wafers)), classify.NULL_PREDICTION)
    if wafers:
        build_classify_job(workspace, results).run(
            workspace.read("source_images"), run_time, Scope(wafers=wafers)
        )
    return results.read()


def classify_first_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Create the results table and backfill it by classifying the entire source."""
    workspace = Workspace(spark, data_dir)
    results = workspace.table("stored_results", schemas.RESULTS, RESULT_KEY)
    build_classify_job(workspace, results).run(
        workspace.read("source_images"), run_time
    )
    return results.read()


def classify_listed_heads(
    spark: SparkSession,
    data_dir: str,
    head_list: str = HEAD_LIST,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Classify the heads in a manifest, regardless of image age, and return the rows written."""
    workspace = Workspace(spark, data_dir)
    job = build_classify_job(workspace)
    job.run(
        workspace.read("source_images"),
        run_time,
        Scope(heads=workspace.lines(head_list)),
    )
    return get_predictions_since(workspace, job.results, run_time)


def classify_listed_wafers(
    spark: SparkSession,
    data_dir: str,
    wafers: Sequence[str] = WAFERS,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Classify the heads of the given wafers, regardless of image age, and return the rows written."""
    workspace = Workspace(spark, data_dir)
    job = build_classify_job(workspace)
    job.run(workspace.read("source_images"), run_time, Scope(wafers=wafers))
    return get_predictions_since(workspace, job.results, run_time)


def url_fetch(
    spark: SparkSession, data_dir: str, download: Downloader | None = None
) -> DataFrame:
    """Download each distinct URL in the source and return its status, body size and body digest."""
    workspace = Workspace(spark, data_dir)
    linked = workspace.read("source_images").filter(is_non_empty(IMAGE_URL))
    return compute_download_digests(linked, download or workspace.downloader())


URL_FETCH_SQL = """
SELECT link AS url,
       CASE WHEN b.url IS NULL THEN 'not_found' WHEN content IS NULL THEN 'no_response' ELSE 'ok' END AS status,
       octet_length(content) AS n_bytes, sha256(content) AS body_sha256
FROM (SELECT DISTINCT peg_from_core_url_bb AS link FROM source_images WHERE peg_from_core_url_bb <> '')
LEFT JOIN url_bodies b ON b.url = link
"""


def stage_images(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Stage the pending heads' decodable images with a manifest, and return their dimensions and checksums."""
    workspace = Workspace(spark, data_dir)
    store = StagedImageStore(spark, workspace.scratch.path("staged_pictures"))
    manifest = SortedManifest(spark, workspace.scratch.path("manifest"))
    pending = selection.get_pending_heads(*read_source_and_results(spark, data_dir))
    inference.stage_pictures(
        pending, workspace.downloader(), store, manifest, workspace.log(), run_time
    )
    staged = store.read().select(
        serial_from_file_name("file_name").alias(SERIAL), "content"
    )
    return pictures.filter_decoded(pictures.describe(staged))


def batch_inference(
    spark: SparkSession, data_dir: str, model: Classifier | None = None
) -> DataFrame:
    """Score the images in the test manifest, by default with the production model, and return the saved scores."""
    workspace = Workspace(spark, data_dir)
    scores = workspace.table("scores", inference.MANIFEST_SCORES)
    manifest_lines = workspace.lines("test")
    files = workspace.read("image_files")
    inference.score_manifest(
        manifest_lines, files, model or workspace.head(), scores, workspace.log()
    )
    return scores.read()


def mirror_sensitivity(
    spark: SparkSession, data_dir: str, model: Classifier | None = None
) -> DataFrame:
    """Score each test image as is and mirrored, to flag predictions that a random horizontal flip would change."""
    workspace = Workspace(spark, data_dir)
    score_images = with_jvm_fallback(
        partial(scoring.score_both_ways, model=model or workspace.head()),
        workspace.scratch,
    )
    manifest_lines = workspace.lines("test")
    files = workspace.read("image_files")
    scored = examples.with_pictures(manifest_lines, files, score_images).filter(is_ok())
    original_prob = probability("logits", DEFORMED)
    mirrored_prob = probability("mirrored_logits", DEFORMED)
    return scored.select(
        "line_id",
        SERIAL,
        original_prob.alias("probability_plain"),
        mirrored_prob.alias("probability_mirrored"),
        ((original_prob + mirrored_prob) / 2).alias("probability_expected"),
        (predicted_class("logits") != predicted_class("mirrored_logits")).alias(
            "unstable"
        ),
    )


def store_results(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert each head's latest logged test score into the results, and return the full table."""
    workspace = Workspace(spark, data_dir)
    results = workspace.working_copy("stored_results", RESULT_KEY)
    scores = scoring.get_latest_scores(
        workspace.read("logged_scores").filter(col("split") == "test")
    )
    classify.upsert_scores(
        scores, workspace.read("source_images"), results, run_time.date()
    )
    return results.read()


STORE_RESULTS_SQL = f"""
WITH latest AS (
    SELECT head_serial_num,
           CASE WHEN len(logits) = 2 AND isfinite(logits[1]) AND isfinite(logits[2])
                THEN logits[2]::DOUBLE - logits[1]::DOUBLE END AS margin
    FROM logged_scores WHERE split = 'test'
    QUALIFY row_number() OVER (PARTITION BY head_serial_num ORDER BY run_id DESC, epoch DESC, row_pos DESC) = 1),
fresh AS (FROM latest JOIN ({NEWEST_PICTURES_SQL}) USING (head_serial_num))
SELECT coalesce(head_serial_num, hd_num) AS hd_num,
       coalesce(fresh.peg_sem_date, r.peg_sem_date) AS peg_sem_date,
       coalesce(peg_from_core_url_bb, input_links) AS input_links,
       coalesce(head_serial_num[2:3], wafercode) AS wafercode,
       coalesce(head_serial_num[2:6], wafer_substrate_lot_id) AS wafer_substrate_lot_id,
       if(head_serial_num IS NULL, last_update_date, TIMESTAMP '2025-03-01') AS last_update_date,
       coalesce(1 / (1 + exp(-margin)), probability_deformation) AS probability_deformation,
       coalesce(1 / (1 + exp(margin)), probability_intact) AS probability_intact,
       coalesce((margin > 0)::INTEGER, peg_class) AS peg_class
FROM stored_results r FULL JOIN fresh ON hd_num = head_serial_num
"""


def rescore_stored_heads(
    spark: SparkSession, data_dir: str, model: Classifier | None = None
) -> DataFrame:
    """Rescore the classified images, by default with the production model, to see which predictions would change."""
    workspace = Workspace(spark, data_dir)
    return verdicts.rescored(
        workspace.read("stored_results"),
        workspace.downloader(),
        model or workspace.head(),
    )


def error_log_append(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Log the pending heads' unusable links and, an hour later, the labelled splits' missing files; return the log."""
    workspace = Workspace(spark, data_dir)
    error_log = workspace.log()
    pending = workspace.scratch.materialize(
        selection.get_pending_heads(*read_source_and_results(spark, data_dir)).select(
            IMAGE_URL
        )
    )
    failed_links = with_downloads(
        pending, workspace.downloader(), pictures.describe
    ).filter(~is_ok())
    error_log.append(build_error_rows(failed_links, classify.APP, IMAGE_URL, run_time))
    missing_files = examples.without_file(
        workspace.lines(*LABELLED_SPLITS), workspace.read("image_files")
    )
    error_log.append(
        build_error_rows(
            missing_files,
            training.APP,
            "file_name",
            run_time + timedelta(hours=1),
            alert=0,
        )
    )
    return error_log.read()
