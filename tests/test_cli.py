import csv
import json
import uuid

import pytest

from tests.support import by_hand
from tests.support.pictures import encode, random_image
from tests.support.tables import assert_matches_sql, assert_same_rows
from waferlens import schemas
from waferlens.cli import main
from waferlens.plans import merges
from waferlens.sources.checkpoints import load_checkpoint
from waferlens.sources.tables import ParquetTable, read_table


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        main([command, f"--errors={tmp_path}/errors", *flags])

    return run_command


@pytest.fixture
def classify_options(awkward_dir, tmp_path):
    return {
        "results": tmp_path / "results",
        "initial": f"{awkward_dir}/stored_results.parquet",
        "archive": f"{awkward_dir}/url_bodies.parquet",
        "model": f"{awkward_dir}/model_checkpoints.parquet",
        "checkpoint_name": "live",
    }


def test_classify_processes_listed_heads(
    spark, run, classify_options, awkward_dir, tmp_path
):
    (tmp_path / "heads.csv").write_text("HEAD_SERIAL_NUM\n0070100\n")
    source_path = f"{awkward_dir}/source_images.parquet"
    run(
        "classify",
        source=source_path,
        heads=tmp_path / "heads.csv",
        run_time="2025-03-01",
        **classify_options,
    )
    stored = by_hand.stored_results(awkward_dir)
    expected = stored | by_hand.expected_batch_results(
        awkward_dir, stored, lambda row: row.head_serial_num == "0070100"
    )
    assert_same_rows(
        ParquetTable(spark, str(tmp_path / "results"), schemas.RESULTS).read(),
        by_hand.results_to_tuples(expected),
    )


def test_follow_streams_from_directory(
    spark, run, classify_options, awkward_dir, tmp_path
):
    run(
        "follow",
        source=f"{awkward_dir}/source_*",
        progress=tmp_path / "progress",
        **classify_options,
    )
    stored = by_hand.stored_results(awkward_dir)
    results_df = ParquetTable(
        spark, str(tmp_path / "results"), schemas.RESULTS, schemas.RESULT_KEY
    ).read()
    assert {row.hd_num for row in results_df.collect()} == set(
        stored | by_hand.expected_stream_results(awkward_dir, stored)
    )


def test_exception_is_logged_and_reraised(run, classify_options, error_log):
    with pytest.raises(LookupError):
        run(
            "classify",
            source="unused",
            **classify_options | {"checkpoint_name": "lost"},
        )
    expected = [("classify", "LookupError: There is no checkpoint named 'lost'", 1)]
    assert_same_rows(error_log.read().drop("insert_time"), expected)


def test_audit_load_fit_and_cross_validate_end_to_end(spark, run, tmp_path):
    image_dir = tmp_path / "pictures"
    store_dir = tmp_path / "store"
    image_dir.mkdir()
    for i in range(9):
        (image_dir / f"HLOT{i}.png").write_bytes(
            encode(random_image(i) // 2 + 100 * (i % 4 < 2))
        )
    manifest_paths = {name: tmp_path / f"{name}.csv" for name in ("train", "val")}
    for path, indices in zip(manifest_paths.values(), (range(5), range(5, 8))):
        path.write_text(
            "HEAD_SERIAL_NUM,Type\n"
            + "".join(f"HLOT{n},{int(n % 4 < 2)}\n" for n in indices)
        )

    run(
        "audit",
        root=image_dir,
        labelled=manifest_paths["train"],
        report=tmp_path / "audit",
    )
    status_counts_df = (
        ParquetTable(spark, str(tmp_path / "audit")).read().groupBy("status").count()
    )
    assert_same_rows(status_counts_df, [("listed", 5), ("unlisted", 4)])
    run("load-pictures", picture_folder=image_dir, store=store_dir, buckets=2)
    run("fit", picture_store=store_dir, output=tmp_path / "head", **manifest_paths)
    assert load_checkpoint(spark, str(tmp_path / "head")).figures.val_acc == 1
    run(
        "cross-validate",
        picture_store=store_dir,
        output=tmp_path / "lots",
        folds=2,
        **manifest_paths,
    )
    metrics_df = ParquetTable(spark, str(tmp_path / "lots/folds")).read()
    assert_same_rows(metrics_df.drop("loss"), [(0, 4, 1.0), (1, 4, 1.0)])


def test_merge_upserts_feed(spark, run, awkward_dir, tmp_path):
    inputs = {
        "feed": f"{awkward_dir}/measurement_feed.parquet",
        "initial": f"{awkward_dir}/measurements.parquet",
    }
    run(
        "merge",
        table=tmp_path / "table",
        quarantine=tmp_path / "quarantine",
        policy="operational",
        **inputs,
    )
    read_table(spark, awkward_dir, "measurement_feed").drop("note").write.parquet(
        str(tmp_path / "narrow")
    )
    run(
        "merge",
        table=tmp_path / "table",
        quarantine=tmp_path / "quarantine",
        feed=tmp_path / "narrow",
    )
    merged_df = ParquetTable(spark, str(tmp_path / "table")).read()
    assert_matches_sql(merged_df, awkward_dir, merges.UPSERT_SKIP_UPDATE_DATE_SQL)


def test_merge_into_balanced_partitions_and_purge(spark, run, sample_dir, tmp_path):
    inputs = {
        "feed": f"{sample_dir}/measurement_feed.parquet",
        "initial": f"{sample_dir}/measurements.parquet",
    }
    run(
        "merge",
        table=tmp_path / "table",
        quarantine=tmp_path / "quarantine",
        buckets=30,
        **inputs,
    )
    main_group_df = spark.read.parquet(str(tmp_path / "table")).filter(
        "sbr_group = 'RQ-MAIN'"
    )
    assert main_group_df.select("key_bucket").distinct().count() > 1
    run("purge", table=tmp_path / "table", where="last_update_date < '2024-01-01'")
    assert_matches_sql(
        ParquetTable(spark, str(tmp_path / "table")).read(),
        sample_dir,
        merges.UPSERT_AND_PURGE_SQL,
    )


def test_withdraw_clears_matching_predictions(spark, run, awkward_dir, tmp_path):
    results_table = ParquetTable(
        spark, str(tmp_path / "results"), schemas.RESULTS, schemas.RESULT_KEY
    )
    results_table.replace(read_table(spark, awkward_dir, "stored_results"))
    run(
        "withdraw",
        results=tmp_path / "results",
        where="wafercode IN ('K7', 'B2', '07')",
    )
    assert_matches_sql(
        results_table.read(), awkward_dir, merges.UPDATE_BY_PREDICATE_SQL
    )
