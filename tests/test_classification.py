from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, raise_error, when

from tests.support import awkward, by_hand, pictures
from tests.support.by_hand import RUN_TIME, results_to_tuples
from tests.support.tables import assert_same_rows, make_df, records
from waferlens.jobs.classify import RunCounts
from waferlens.operators import selection
from waferlens.operators.selection import Scope
from waferlens.plans import classification, merges
from waferlens.plans.common import Workspace
from waferlens.plans.pictures import image_folder_scan, labelled_image_join
from waferlens.session import shared_folder
from waferlens.sources.manifests import SortedManifest
from waferlens.sources.tables import ParquetTable


@pytest.fixture
def workspace(spark, awkward_dir):
    return Workspace(spark, awkward_dir)


@pytest.fixture
def after_one_run(awkward_dir):
    stored = by_hand.stored_results(awkward_dir)
    return results_to_tuples(
        stored | by_hand.expected_batch_results(awkward_dir, stored)
    )


def with_merge_action(upserts, stored):
    return [
        (*row, "UPDATE" if row[0] in stored else "INSERT")
        for row in results_to_tuples(upserts)
    ]


def test_incremental_classify_upserts_results(spark, data_dir):
    stored = by_hand.stored_results(data_dir)
    expected = results_to_tuples(
        stored | by_hand.expected_batch_results(data_dir, stored)
    )
    assert_same_rows(classification.incremental_classify(spark, data_dir), expected)


def test_first_run_has_no_date_limit(spark, data_dir):
    assert_same_rows(
        classification.classify_first_run(spark, data_dir),
        results_to_tuples(by_hand.expected_batch_results(data_dir, {})),
    )


def test_classifies_listed_heads(spark, data_dir):
    stored = by_hand.stored_results(data_dir)
    listed_serials = {
        row.head_serial_num
        for row in records(data_dir, "manifests")
        if row.manifest == "recheck"
    }
    upserts = by_hand.expected_batch_results(
        data_dir, stored, lambda row: row.head_serial_num in listed_serials
    )
    assert_same_rows(
        classification.classify_listed_heads(spark, data_dir),
        with_merge_action(upserts, stored),
    )


def test_reclassifies_wafers_after_clearing_predictions(spark, data_dir):
    stored, wafers = by_hand.stored_results(data_dir), ("K7", "B2", "07")
    null_prediction = dict.fromkeys(
        ["peg_class", "probability_intact", "probability_deformation"]
    )
    stored |= {
        key: SimpleNamespace(**vars(row) | null_prediction)
        for key, row in stored.items()
        if row.wafercode in wafers
    }
    upserts = by_hand.expected_batch_results(
        data_dir, stored, lambda row: row.wafercode in wafers
    )
    assert_same_rows(
        classification.reclassify_wafers(spark, data_dir),
        results_to_tuples(stored | upserts),
    )


def test_classifies_listed_wafers(spark, data_dir):
    stored = by_hand.stored_results(data_dir)
    upserts = by_hand.expected_batch_results(
        data_dir, stored, lambda row: row.wafercode in ("K7", "B2", "07")
    )
    assert_same_rows(
        classification.classify_listed_wafers(spark, data_dir),
        with_merge_action(upserts, stored),
    )


@pytest.mark.parametrize(
    "heads, wafers, expected",
    [(["H"], ["07"], {"H"}), ([], ["07"], {"0070100", "0070100-1"})],
    ids=["heads win", "wafers without heads"],
)
def test_head_list_takes_precedence_over_wafer_list(
    spark, workspace, heads, wafers, expected
):
    scope = Scope(
        make_df(spark, [(head,) for head in heads], "head_serial_num string"), wafers
    )
    pending_df = selection.get_pending_heads(
        workspace.read("source_images"), workspace.read("stored_results"), scope
    )
    assert {row.head_serial_num for row in pending_df.collect()} == expected


def test_empty_lists_fall_back_to_date_filter(spark, workspace):
    tables = workspace.read("source_images"), workspace.read("stored_results")
    empty_scope = Scope(make_df(spark, [], "head_serial_num string"))
    assert_same_rows(
        selection.get_pending_heads(*tables, empty_scope),
        selection.get_pending_heads(*tables),
    )


@pytest.mark.parametrize(
    "query, folder",
    [
        (labelled_image_join, "error_log/*"),
        (image_folder_scan, "error_log/*"),
        (classification.stage_images, "error_log/*"),
        (merges.tag_changes, "changes/status=INSERT"),
        (merges.tag_changes, "changes/status=UPDATE"),
    ],
)
def test_queries_write_side_outputs(
    spark, awkward_dir, tmp_path, monkeypatch, query, folder
):
    monkeypatch.setattr("waferlens.session.shared_folder", lambda _: str(tmp_path))
    query(spark, awkward_dir)
    assert spark.read.parquet(f"{tmp_path}/*/{folder}").count() > 0


def test_join_results_prefixes_conflicting_column_names(workspace):
    source_df = workspace.read("source_images")
    results_df = workspace.read("stored_results")
    joined_df = selection.join_results(
        source_df,
        results_df,
        ["wafercode"],
        ["wafercode", "hd_num"],
        Scope(wafers=["B2"]),
    )
    assert joined_df.columns == ["wafercode", "stored_wafercode", "hd_num"]
    assert_same_rows(joined_df, [("B2", "XX", "HB2003NOCLASS"), ("B2", None, None)])


def test_run_logs_failures_and_reports_missing_links(workspace, after_one_run):
    job = classification.build_classify_job(workspace)
    run_time = RUN_TIME + timedelta(hours=5)
    assert job.run(workspace.read("source_images"), run_time) == RunCounts(
        classified=10, failed=6
    )
    assert_same_rows(job.results.read(), after_one_run)
    messages = [
        f"bad_image: head HC3006NEWESTBAD, link {awkward.link('cut')} (broken_picture 200)",
        f"not_found: head HE5011GONE, link {awkward.link('gone')} (http_error 404)",
        f"no_response: head HE5012BROKEN, link {awkward.link('broken')} (connection_error)",
        f"bad_image: head HE5013PAGE, link {awkward.link('page')} (not_a_picture 200)",
        f"bad_image: head HE5014EMPTY, link {awkward.link('empty')} (empty_body 200)",
        "not_found: head HE5015BLANK, link   (bad_link)",
    ]
    assert_same_rows(
        job.error_log.read(),
        [("classify", message, run_time, 1) for message in messages],
    )
    assert job.missing_links.read().count() == 3
    assert job.run(workspace.read("source_images"), run_time) == RunCounts(
        classified=0, failed=6
    )
    assert_same_rows(job.results.read(), after_one_run)


def test_run_without_pending_heads_leaves_no_files(spark, workspace):
    job = classification.build_classify_job(workspace)
    paths_before = set(Path(shared_folder(spark)).iterdir())
    assert (
        job.run(
            workspace.read("source_images").filter("head_serial_num = 'HK7002JUDGED'")
        )
        == RunCounts()
    )
    assert set(Path(shared_folder(spark)).iterdir()) == paths_before


def test_run_fails_on_nan_logits(workspace):
    class NanModel:
        def logits(self, batch):
            return np.full((len(batch), 2), np.nan)

    job = classification.build_classify_job(workspace, model=NanModel())
    with pytest.raises(Exception, match="two finite logits"):
        job.run(workspace.read("source_images"), RUN_TIME)
    assert not job.results.is_written()


def test_run_recovers_from_scoring_task_failures(workspace, after_one_run):
    live_model = workspace.head()

    class FailOnceModel:
        def logits(self, batch):
            if TaskContext.get().attemptNumber() == 0:
                raise SystemExit(1)
            return live_model.logits(batch)

    job = classification.build_classify_job(workspace, model=FailOnceModel())
    assert job.run(workspace.read("source_images"), RUN_TIME) == RunCounts(
        classified=10, failed=6
    )
    assert_same_rows(job.results.read(), after_one_run)


def test_run_can_restart_after_merge_failure(
    spark, workspace, after_one_run, monkeypatch
):
    job = replace(classification.build_classify_job(workspace), missing_links=None)
    original_replace = ParquetTable.replace
    failing_col = when(
        col("hd_num") == "HC3005TIE", raise_error("disk full")
    ).otherwise(col("peg_class"))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(
            ParquetTable,
            "replace",
            lambda table, df: original_replace(
                table, df.withColumn("peg_class", failing_col)
            ),
        )
        job.run(workspace.read("source_images"), RUN_TIME)
    assert_same_rows(job.results.read(), awkward.STORED_RESULTS)
    classification.build_classify_job(workspace).run(
        workspace.read("source_images"), RUN_TIME
    )
    assert_same_rows(job.results.read(), after_one_run)


def test_results_are_independent_of_session_time_zone(
    spark, awkward_dir, after_one_run, configure
):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    assert_same_rows(
        classification.incremental_classify(spark, awkward_dir), after_one_run
    )


def test_stage_images_matches_reference(spark, data_dir):
    content_by_url = by_hand.load_decodable_urls(data_dir)
    expected = []
    for row in by_hand.pending(data_dir, by_hand.stored_results(data_dir)):
        if row.peg_from_core_url_bb in content_by_url:
            image = pictures.decode(content_by_url[row.peg_from_core_url_bb])
            expected.append(
                (
                    row.head_serial_num,
                    *image.shape[1::-1],
                    image.shape[2],
                    int(image.sum()),
                )
            )
    assert_same_rows(classification.stage_images(spark, data_dir), expected)


def test_batch_inference_matches_reference(spark, data_dir):
    expected = []
    for line, content in by_hand.load_manifest_images(data_dir, "test"):
        logits = pictures.logits(content, by_hand.checkpoint(data_dir))
        expected.append(
            (
                line.line_id,
                line.head_serial_num,
                *logits,
                *pictures.predict_from_logits(logits),
            )
        )
    assert_same_rows(classification.batch_inference(spark, data_dir), expected)


def test_rescoring_matches_reference(spark, data_dir):
    content_by_url = by_hand.load_decodable_urls(data_dir)
    expected = []
    for row in records(data_dir, "stored_results"):
        if row.peg_class is not None and row.input_links in content_by_url:
            _, p_deformed, new_class = pictures.predict_from_logits(
                pictures.logits(
                    content_by_url[row.input_links], by_hand.checkpoint(data_dir)
                )
            )
            expected.append(
                (
                    row.hd_num,
                    row.peg_class,
                    p_deformed,
                    new_class,
                    new_class != row.peg_class,
                )
            )
    assert_same_rows(classification.rescore_stored_heads(spark, data_dir), expected)


def test_two_jobs_append_to_shared_error_log(spark, data_dir):
    content_by_url = by_hand.load_decodable_urls(data_dir)
    file_names = {row.file_name for row in records(data_dir, "image_files")}
    pending_urls = [
        row.peg_from_core_url_bb
        for row in by_hand.pending(data_dir, by_hand.stored_results(data_dir))
    ]
    lines = [
        row
        for row in records(data_dir, "manifests")
        if row.manifest in ("train", "val")
    ]
    required_files = [
        f"{row.head_serial_num}.png" for row in lines if row.head_serial_num is not None
    ]
    expected = [
        ("classify", url, RUN_TIME, 1)
        for url in pending_urls
        if url not in content_by_url
    ]
    expected += [
        ("train", name, datetime(2025, 3, 1, 1), 0)
        for name in required_files
        if name not in file_names
    ]
    assert_same_rows(classification.error_log_append(spark, data_dir), expected)


def test_labelled_image_join_assigns_validation_status(spark, data_dir):
    files = {row.file_name: row.content for row in records(data_dir, "image_files")}
    expected = []
    for line in records(data_dir, "manifests"):
        content = (
            None
            if line.head_serial_num is None
            else files.get(f"{line.head_serial_num}.png")
        )
        image = pictures.decode(content)
        if image is None:
            outcome = ("no_file" if content is None else "bad_image", None, None)
        else:
            outcome = (
                "ok" if line.label in (0, 1) else "bad_label",
                *image.shape[1::-1],
            )
        if line.manifest in ("train", "val"):
            expected.append((*vars(line).values(), *outcome))
    assert_same_rows(labelled_image_join(spark, data_dir), expected)
