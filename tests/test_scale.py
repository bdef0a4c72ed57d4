"""Test that the optimizations for large and skewed inputs give the same results as the naive implementations."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.support import awkward
from tests.support.plans import NO_BROADCAST_OR_AQE_CONF, get_physical_plan
from tests.support.tables import assert_matches_sql, assert_same_rows
from waferlens.operators import links, merge, metrics, ordering, pictures
from waferlens.operators.skew import lookup_join
from waferlens.plans import classification, drives, merges, runs
from waferlens.schemas import IMAGE_URL, SERIAL
from waferlens.sources.downloads import ArchiveDownloader, HttpDownloader
from waferlens.sources.tables import read_table


@pytest.fixture(scope="module")
def erratic_dir(spark, tmp_path_factory):
    """Write a dataset whose training runs have missing epochs, ties and long streaks of increasing loss."""
    rng, rows = random.Random(1), []
    for run in range(150):
        loss = 0.0
        for epoch in sorted(rng.sample(range(90), rng.randint(1, 80))):
            loss += rng.choice([1, 1, 1, 1, 0, -1])
            rows.append(
                (
                    f"run {run}",
                    epoch,
                    0.0,
                    0.0,
                    rng.choice([loss] * 30 + [None]),
                    rng.randint(0, 12) / 12,
                )
            )
    return awkward.write_tables(
        tmp_path_factory.mktemp("erratic"), {**awkward.TABLES, "training_history": rows}
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, configure, how):
    configure(NO_BROADCAST_OR_AQE_CONF)
    df = spark.range(3000).selectExpr(
        "array(6, 7, id, NULL)[id % 4] AS key", "id % 5 AS x"
    )
    lookup_df = spark.range(0, 3000, 3).selectExpr(
        "id AS key", "explode(array(1, 2)) AS y"
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize(
    "hot_key, payload",
    [("-1", "id"), ("-1", "0"), ("NULL", "id")],
    ids=["key", "copies", "null"],
)
def test_hot_key_is_distributed_across_partitions(spark, configure, hot_key, payload):
    configure(NO_BROADCAST_OR_AQE_CONF)
    df = spark.range(90_000, numPartitions=32).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key", f"{payload} AS x"
    )
    joined_df = lookup_join(df, spark.range(-1, 90_000).toDF("key"), ["key"])
    partition_sizes_df = joined_df.groupBy(spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 90_000 / 5


def test_distinct_urls_are_not_coalesced_into_one_download_task(spark):
    urls_df = spark.range(400).selectExpr("concat('junk ', id) AS url").distinct()
    downloads_df = HttpDownloader()(urls_df).select("url", spark_partition_id())
    assert len({partition_id for _, partition_id in downloads_df.collect()}) == 8


def test_bundling_heads_by_url_avoids_shuffle_after_download(spark, configure):
    configure(NO_BROADCAST_OR_AQE_CONF)
    heads_df = spark.range(300).selectExpr(
        f"string(id) AS {SERIAL}", f"concat('junk ', least(id, 150)) AS {IMAGE_URL}"
    )
    downloads_df = links.download_and_process(
        links.bundle_by_link(heads_df, size=10), HttpDownloader(), pictures.verified
    )
    assert (
        "Exchange" not in get_physical_plan(downloads_df).partition("_download_all")[0]
    )
    rows = downloads_df.withColumn("task", spark_partition_id()).collect()
    assert_same_rows(
        heads_df, [(serial, row.url) for row in rows for serial in row.serials]
    )
    assert max(len(row.serials) for row in rows) < 25
    assert len({row.task for row in rows if row.url == "junk 150"}) > 4


def test_only_requested_urls_are_downloaded(spark, sample_dir, configure):
    configure(NO_BROADCAST_OR_AQE_CONF)
    bodies_df = read_table(spark, sample_dir, "url_bodies")
    requested_df = bodies_df.select("url").filter("hash(url) < 0")
    assert_same_rows(
        ArchiveDownloader(bodies_df)(requested_df).select("url"), requested_df
    )


@pytest.mark.parametrize(
    "query", [classification.incremental_classify, classification.batch_inference]
)
def test_job_results_are_unchanged_with_broadcast_disabled(
    spark, sample_dir, configure, query
):
    expected = query(spark, sample_dir).collect()
    configure(NO_BROADCAST_OR_AQE_CONF)
    assert_same_rows(query(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "name",
    ["upsert_composite", "update_from_feed", "tag_changes", "probe_existing_keys"],
)
def test_merges_match_reference_sql_with_broadcast_disabled(
    spark, awkward_dir, configure, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_matches_sql(
        getattr(merges, name)(spark, awkward_dir),
        awkward_dir,
        getattr(merges, f"{name.upper()}_SQL"),
    )


@pytest.mark.parametrize(
    "operator", [merge.upsert, merge.update, merge.matching_rows, merge.new_rows]
)
def test_shuffle_merge_matches_broadcast_merge(spark, configure, operator):
    target_df = spark.range(30_000).selectExpr(
        "string(id % 7) AS drive", "id AS place", "0d AS reading"
    )
    changes_df = spark.range(0, 40_000, 97).selectExpr(
        "string(id % 5) AS drive", "int(id) AS place", "1d AS reading"
    )
    expected = operator(target_df, changes_df, ["drive", "place"]).collect()
    configure(NO_BROADCAST_OR_AQE_CONF)
    merged_df = operator(target_df, changes_df, ["drive", "place"])
    assert "Broadcast" not in get_physical_plan(merged_df)
    assert sorted(merged_df.collect()) == sorted(expected)


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        lookup_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


def test_sorted_positions_are_consecutive_across_partitions(spark, configure):
    configure(NO_BROADCAST_OR_AQE_CONF)
    numbered_df = ordering.with_sorted_position(
        spark.range(5000).selectExpr("string(id) AS name"), ["name"], start=1
    )
    assert_same_rows(numbered_df, zip(sorted(map(str, range(5000))), range(1, 5001)))


def test_shuffle_into_batches_does_not_depend_on_partitioning(spark, configure):
    expected = ordering.shuffle_into_batches(
        spark.range(500, numPartitions=1), "id", 2
    ).collect()
    configure({**NO_BROADCAST_OR_AQE_CONF, "spark.sql.shuffle.partitions": "3"})
    assert_same_rows(
        ordering.shuffle_into_batches(spark.range(499, -1, -1, 5), "id", 2), expected
    )


def test_partial_last_batch_has_same_weight_as_full_batch(spark):
    df = spark.range(65).selectExpr(
        "'run' AS run", "id", "array(0d, 2d) AS logits", "int(id < 64) AS label"
    )
    metrics_row = metrics.compute_batch_metrics(df, ["run"], "id").first()
    assert (
        metrics_row.batches,
        metrics_row.row_accuracy,
        metrics_row.batch_accuracy,
    ) == pytest.approx((2, 64 / 65, 0.5))


def test_only_last_batch_per_group_is_shuffled_for_sorting(spark, sample_dir):
    assert "row_number(), 64, Partial" in get_physical_plan(
        runs.epoch_metrics(spark, sample_dir)
    )


def test_batch_metrics_use_salting_for_large_batch_sizes(spark):
    df = spark.range(20_000).selectExpr(
        "'run' AS run", "id", "array(0d, 2d) AS logits", "int(id < 19700) AS label"
    )
    metrics_df = metrics.compute_batch_metrics(df, ["run"], "id", batch_size=1024)
    batches = np.split(np.arange(20_000) < 19_700, range(1024, 20_000, 1024))
    assert metrics_df.first().batch_accuracy == pytest.approx(
        np.mean([batch.mean() for batch in batches])
    )
    assert "pmod(xxhash64(id" in get_physical_plan(metrics_df)


def test_planning_join_with_scan_triggers_no_spark_job(spark, sample_dir, configure):
    configure(NO_BROADCAST_OR_AQE_CONF)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "planning")
    drives.log_audit(spark, sample_dir)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")


def test_images_are_scored_in_one_python_stage(spark, sample_dir):
    assert (
        get_physical_plan(classification.rescore_stored_heads(spark, sample_dir)).count(
            "MapInArrow"
        )
        == 1
    )


@pytest.mark.parametrize(
    "query", [drives.decode_configs, drives.official_spec, drives.log_paths]
)
def test_lookups_avoid_python_udfs_and_shuffles(spark, sample_dir, query):
    plan = get_physical_plan(query(spark, sample_dir))
    assert (
        plan.startswith("*(1) Project")
        and "Exchange" not in plan
        and "Python" not in plan
    )
