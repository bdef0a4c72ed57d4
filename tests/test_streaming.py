"""Streaming tests covering restarts between micro-batches, out-of-order data and batch replay."""

import random
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from tests.support import awkward, by_hand, pictures
from tests.support.by_hand import RUN_TIME, results_to_tuples
from tests.support.tables import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    simulate_retention_cleanup,
)
from waferlens import schemas
from waferlens.plans import merges, reports, runs
from waferlens.plans.common import Workspace
from waferlens.sources.downloads import ArchiveDownloader
from waferlens.sources.tables import ParquetTable
from waferlens.streaming import monitors
from waferlens.streaming.batches import read_parquet_stream
from waferlens.streaming.classify import ClassifyStream
from waferlens.streaming.measurements import start_feed_streams
from waferlens.streaming.pictures import IMAGE_SCORES_SCHEMA, score_new_files


@pytest.fixture
def workspace(spark, awkward_dir, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    return Workspace(spark, awkward_dir)


@pytest.fixture
def progress(tmp_path):
    return str(tmp_path / "progress")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to the input directory and returns a streaming DataFrame over it."""
    (tmp_path / "inbox").mkdir()

    def write_batch(rows, schema):
        pq.write_table(
            make_arrow_table(rows, schema),
            tmp_path / "inbox" / f"{uuid.uuid4().hex}.parquet",
        )
        return read_parquet_stream(
            spark, str(tmp_path / "inbox"), schema, files_per_batch=1
        )

    return write_batch


def split_randomly(rows, num_splits=3):
    shuffled = random.Random(5).sample(rows, len(rows))
    return [shuffled[i::num_splits] for i in range(num_splits)]


def patch_to_fail_once(monkeypatch, target, method_name, after_doing_it):
    original = getattr(target, method_name)

    def fail(*args, **kwargs):
        monkeypatch.setattr(target, method_name, original)
        if after_doing_it:
            original(*args, **kwargs)
        raise OSError("power cut")

    monkeypatch.setattr(target, method_name, fail)


def classify(workspace, results, source_df, state_dir, downloader=None):
    downloader = downloader or workspace.downloader()
    model = workspace.head()
    job = ClassifyStream(
        workspace.spark,
        results,
        workspace.log(),
        downloader,
        model,
        state_dir,
        lambda: RUN_TIME,
    )
    job.drain(source_df)


def expected_rows_after_stream(data_dir):
    stored = by_hand.stored_results(data_dir)
    return results_to_tuples(stored | by_hand.expected_stream_results(data_dir, stored))


@pytest.mark.parametrize("backwards", [False, True])
def test_predictions_do_not_depend_on_arrival_order(
    workspace, awkward_dir, deliver, progress, backwards
):
    results = workspace.working_copy("stored_results", schemas.RESULT_KEY)
    early = [
        row
        for row in awkward.SOURCE_IMAGES
        if (row[4] or datetime.max) <= awkward.january_day(2)
    ]
    late = [row for row in awkward.SOURCE_IMAGES if row not in early]
    for rows in [late, early, late] if backwards else [early, late]:
        classify(workspace, results, deliver(rows, schemas.SOURCE_IMAGES), progress)
    assert_same_rows(results.read(), expected_rows_after_stream(awkward_dir))


def test_late_row_with_null_date_restores_stored_date(
    spark, tmp_path, deliver, progress
):
    dated = (
        "HB2003NOCLASS",
        awkward.link("rgb"),
        awkward.january_day(2),
        "B2",
        awkward.january_day(2),
    )
    undated = ("HB2003NOCLASS", awkward.link("dot"), None, "B2", awkward.january_day(1))
    overrides = {
        "source_images": [dated, undated],
        "stored_results": awkward.STORED_RESULTS[1:2],
    }
    data_dir = awkward.write_tables(tmp_path, awkward.TABLES | overrides)
    workspace = Workspace(spark, data_dir)
    results = workspace.working_copy("stored_results", schemas.RESULT_KEY)
    for row in (dated, undated):
        classify(workspace, results, deliver([row], schemas.SOURCE_IMAGES), progress)
    assert results.read().first().peg_sem_date == awkward.OLD
    assert_same_rows(results.read(), expected_rows_after_stream(data_dir))


def test_failed_downloads_are_retried_without_new_input(
    workspace, awkward_dir, deliver, progress
):
    results = workspace.working_copy("stored_results", schemas.RESULT_KEY)
    failing_downloader = ArchiveDownloader(
        workspace.read("url_bodies").filter("server != 'sem01'")
    )
    source_df = deliver(awkward.SOURCE_IMAGES, schemas.SOURCE_IMAGES)
    for _ in range(2):
        classify(workspace, results, source_df, progress, failing_downloader)
    assert results.read().filter("hd_num = 'HK7001NEW'").isEmpty()
    assert (
        workspace.log().read().filter("msg LIKE 'not_found: head HK7001NEW,%'").count()
        == 1
    )
    classify(workspace, results, source_df, progress)
    assert_same_rows(results.read(), expected_rows_after_stream(awkward_dir))


def test_dead_link_is_retried_indefinitely_with_backoff(
    spark, workspace, deliver, progress
):
    results = workspace.working_copy("stored_results", schemas.RESULT_KEY)
    downloader, requests_per_hour = (
        ArchiveDownloader(workspace.read("url_bodies").filter("false")),
        [0] * 5,
    )

    def download(urls_df):
        requests_per_hour[hour] += urls_df.count()
        return downloader(urls_df)

    def clock():
        return RUN_TIME + timedelta(hours=hour)

    job = ClassifyStream(
        spark, results, workspace.log(), download, workspace.head(), progress, clock
    )
    source_df = deliver(
        [
            (
                "HK7001NEW",
                awkward.link("rgb"),
                awkward.january_day(2),
                "K7",
                awkward.january_day(2),
            )
        ],
        schemas.SOURCE_IMAGES,
    )
    for hour in range(4):
        job.drain(source_df)
    assert (
        requests_per_hour[:4] == [1, 1, 1, 0]
        and not results.is_written()
        and workspace.log().read().count() == 1
    )
    downloader, hour = workspace.downloader(), 4
    job.drain(source_df)
    assert (
        results.read().filter("hd_num = 'HK7001NEW' AND peg_class IS NOT NULL").count()
        == 1
    )


def test_failed_download_is_not_retried_in_same_run(workspace, deliver, progress):
    results = workspace.working_copy("stored_results", schemas.RESULT_KEY)
    downloader = ArchiveDownloader(workspace.read("url_bodies").filter("false"))
    requested_urls = []

    def download(urls_df):
        requested_urls.extend(row.url for row in urls_df.collect())
        return downloader(urls_df)

    for name in ("dot", "rgb"):
        source_df = deliver(
            [
                (
                    name,
                    awkward.link(name),
                    awkward.january_day(2),
                    "K7",
                    awkward.january_day(2),
                )
            ],
            schemas.SOURCE_IMAGES,
        )
    classify(workspace, results, source_df, progress, download)
    assert sorted(requested_urls) == sorted(
        awkward.link(name) for name in ("dot", "rgb")
    )


def test_retry_overwrites_result_and_logs_new_causes_after_retention_cleanup(
    spark, workspace, deliver, progress
):
    results = workspace.working_copy("stored_results", schemas.RESULT_KEY)
    bodies_df = workspace.read("url_bodies")
    rows = [
        ("H1", awkward.link(name), awkward.january_day(2), "K7", awkward.january_day(n))
        for name, n in (("rgb", 1), ("dot", 2))
    ]
    source_df = deliver(rows, schemas.SOURCE_IMAGES)
    is_first_url = col("url") == awkward.link("rgb")
    not_found_df = bodies_df.filter(~is_first_url)
    no_response_df = bodies_df.withColumn(
        "content", when(~is_first_url, col("content"))
    )
    classified_urls = []
    for archive_df in (not_found_df, no_response_df, bodies_df):
        classify(workspace, results, source_df, progress, ArchiveDownloader(archive_df))
        classified_urls += [
            row.input_links for row in results.read().filter("hd_num = 'H1'").collect()
        ]
        simulate_retention_cleanup(
            [
                *Path(progress, "outcomes").iterdir(),
                *ParquetTable(spark, f"{progress}/ticks").superseded(),
            ]
        )
    assert classified_urls == [awkward.link(name) for name in ("dot", "dot", "rgb")]
    assert sorted(
        row.msg.split(":")[0] for row in workspace.log().read().collect()
    ) == ["no_response", "not_found"]
    assert {path.name for path in Path(progress).iterdir()} == {
        "checkpoint",
        "outcomes",
        "ticks",
    }


@pytest.mark.parametrize("after_the_merge", [False, True])
def test_prediction_batch_replay_is_idempotent(
    workspace, awkward_dir, deliver, progress, monkeypatch, after_the_merge
):
    results = workspace.working_copy("stored_results", schemas.RESULT_KEY)
    source_df = deliver(awkward.SOURCE_IMAGES, schemas.SOURCE_IMAGES)
    patch_to_fail_once(monkeypatch, results, "put", after_the_merge)
    with pytest.raises(Exception, match="power cut"):
        classify(workspace, results, source_df, progress)
    classify(workspace, results, source_df, progress)
    assert_same_rows(results.read(), expected_rows_after_stream(awkward_dir))
    assert workspace.log().read().count() == 6


def test_streaming_feed_matches_batch_merge(
    workspace, awkward_dir, deliver, progress, monkeypatch
):
    table = workspace.working_copy("measurements", schemas.MEASUREMENT_KEY)
    quarantine = workspace.log("quarantine", schemas.MEASUREMENT_FEED)

    def run_streams(feed_df):
        for query in reversed(start_feed_streams(feed_df, table, quarantine, progress)):
            query.awaitTermination()

    first_batch, second_batch = (
        [row for row in awkward.MEASUREMENT_FEED if (row[0] % 3 == 0) == is_first]
        for is_first in (True, False)
    )
    feed_df = deliver(first_batch, schemas.MEASUREMENT_FEED)
    patch_to_fail_once(monkeypatch, table, "put", after_doing_it=True)
    with pytest.raises(Exception, match="power cut"):
        run_streams(feed_df)
    run_streams(deliver(second_batch, schemas.MEASUREMENT_FEED))
    run_streams(deliver(awkward.MEASUREMENT_FEED, schemas.MEASUREMENT_FEED))
    assert_matches_sql(table.read(), awkward_dir, merges.UPSERT_COMPOSITE_SQL)
    assert_same_rows(
        quarantine.read(),
        {row[0]: row for row in awkward.MEASUREMENT_FEED if None in row[1:4]}.values(),
    )


def test_new_images_are_scored_exactly_once(
    workspace, awkward_dir, error_log, tmp_path, progress, monkeypatch
):
    input_dir = tmp_path / "pictures"
    scores = workspace.log("scores", IMAGE_SCORES_SCHEMA)
    input_dir.mkdir()
    files = dict(awkward.IMAGE_FILES)
    files |= {"_B.png": files["A.png"], "EMPTY.png": b""}

    def write_and_score(*file_names):
        for name in file_names:
            (input_dir / name).write_bytes(files[name])
        score_new_files(
            workspace.spark,
            str(input_dir),
            workspace.head(),
            scores,
            error_log,
            progress,
        )

    patch_to_fail_once(monkeypatch, error_log, "append", after_doing_it=True)
    with pytest.raises(Exception, match="power cut"):
        write_and_score("A.png", "CUT.png", "UPPER.PNG")
    write_and_score("007.png", "HALF.png.tmp", "_B.png", "EMPTY.png")
    model_checkpoint = by_hand.checkpoint(awkward_dir)
    logits_by_serial = {
        serial: pictures.logits(files[f"{serial}.png"], model_checkpoint)
        for serial in ("A", "007", "_B")
    }
    assert_same_rows(
        scores.read(),
        [
            (serial, *pictures.predict_from_logits(logits))
            for serial, logits in logits_by_serial.items()
        ],
    )
    assert_same_rows(
        error_log.read().select("msg"),
        [("bad_image: file CUT.png",), ("bad_image: file EMPTY.png",)],
    )


def test_linked_head_is_permanently_removed_from_missing_links(
    spark, workspace, awkward_dir, deliver, progress
):
    waiting_table = workspace.table(
        "waiting", monitors.WAITING_HEADS_SCHEMA, [schemas.SERIAL]
    )
    linked, unlinked = (
        [row for row in awkward.SOURCE_IMAGES if bool(row[1]) == has_link]
        for has_link in (True, False)
    )
    row_counts = []
    for rows in (unlinked, linked, [("HK7001NEW", None, None, None, None)]):
        monitors.start_missing_links_monitor(
            deliver(rows, schemas.SOURCE_IMAGES), waiting_table, progress
        ).awaitTermination()
        row_counts.append(waiting_table.read().count())
    assert row_counts == [3, 2, 2]
    report_df = reports.missing_url_report(spark, awkward_dir)
    assert_same_rows(
        waiting_table.read(),
        report_df.filter("NOT linked_elsewhere").drop("linked_elsewhere"),
    )


def test_daily_intake_ignores_duplicate_and_replayed_rows(
    workspace, awkward_dir, deliver, progress, monkeypatch
):
    intake_table = workspace.table(
        "intake", monitors.DAILY_INTAKE_SCHEMA, ["capture_day"]
    )

    def run_monitor(rows):
        monitors.start_daily_intake_monitor(
            deliver(rows, schemas.SOURCE_IMAGES), intake_table, progress
        ).awaitTermination()

    first_batch, second_batch, third_batch = split_randomly(awkward.SOURCE_IMAGES * 2)
    run_monitor(first_batch)
    for after_doing_it in (False, True):
        patch_to_fail_once(monkeypatch, intake_table, "put", after_doing_it)
        with pytest.raises(Exception, match="power cut"):
            run_monitor(second_batch)
    run_monitor(third_batch)
    assert_matches_sql(
        intake_table.read().drop("last_batch"), awkward_dir, reports.DAILY_INTAKE_SQL
    )


def test_running_monitor_updates_status_for_late_epochs(
    spark, workspace, awkward_dir, deliver, progress
):
    status_table = workspace.table("status", monitors.RUN_STATUS_SCHEMA, ["run_id"])
    first_batch, *later_batches = split_randomly(awkward.TRAINING_HISTORY)
    epochs_df = deliver(first_batch, schemas.TRAINING_HISTORY)
    query = monitors.start_training_monitor(
        epochs_df, status_table, progress, every="1 second", block_size=5
    )
    try:
        for rows in later_batches:
            deliver(rows, schemas.TRAINING_HISTORY)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        status_table.read(),
        runs.run_summary(spark, awkward_dir).select(*status_table.read().columns),
    )
