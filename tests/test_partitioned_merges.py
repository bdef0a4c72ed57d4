"""Test that a merge into a keyed Parquet table reads and writes only the partitions containing the changed keys."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tests.support.plans import get_physical_plan
from tests.support.tables import assert_same_rows, make_df
from waferlens.operators import merge
from waferlens.session import estimate_size_bytes_or_zero
from waferlens.sources.tables import ParquetTable, Partitioning

SCHEMA = "hd_num string, value int"
SERIAL_EXPR = "format_string('HL%04d-%04d', id % 100, id div 100)"


def versions(table_path):
    return [
        {file.parent.name for file in version_dir.glob("*/*.parquet")}
        for version_dir in sorted(table_path.iterdir())
    ]


@pytest.mark.parametrize(
    "threshold", ["10m", "-1"], ids=["broadcast changes", "shuffled changes"]
)
def test_upsert_reads_and_writes_only_affected_partitions(
    spark, tmp_path, configure, threshold
):
    lot_partitioning = Partitioning.usual(["hd_num"], 16)
    table = ParquetTable(
        spark, str(tmp_path), SCHEMA, ["hd_num"], partitioning=lot_partitioning
    )
    table.replace(
        spark.range(100_000).selectExpr(f"{SERIAL_EXPR} AS hd_num", "0 AS value")
    )
    serials = [f"HL{lot:04d}-{head:04d}" for lot in (3, 97) for head in range(500)]
    changes_df = make_df(
        spark, [(serial, 1) for serial in (*serials, "HL0003-new")], SCHEMA
    )
    affected_partitions = {
        f"key_bucket={bucket}"
        for (bucket,) in changes_df.select(lot_partitioning.bucket()).collect()
    }

    # Temporarily corrupt the unaffected partitions so that any attempt to read them fails.
    unaffected_files = {
        file: file.read_bytes()
        for file in tmp_path.glob("*/*/*.parquet")
        if file.parent.name not in affected_partitions
    }
    for file in unaffected_files:
        file.write_bytes(b"damaged")
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    assert (
        "dynamicpruning" in get_physical_plan(table.matching(changes_df))
        and table.matching(changes_df).count() == 1000
    )
    table.upsert(changes_df)
    for file, content in unaffected_files.items():
        file.write_bytes(content)

    assert (
        len(versions(tmp_path)[0]),
        len(affected_partitions),
        versions(tmp_path)[1],
    ) == (16, 2, affected_partitions)
    assert {
        Path(partition_dir).name for partition_dir in table.superseded()
    } == affected_partitions
    merged_df = ParquetTable(spark, str(tmp_path)).read()
    assert tuple(merged_df.agg(count("*"), F.sum("value")).first()) == (100_001, 1001)


def test_update_and_delete_rewrite_only_affected_partitions(spark, tmp_path):
    table = ParquetTable(
        spark,
        str(tmp_path),
        SCHEMA,
        ["hd_num"],
        None,
        Partitioning.usual(["hd_num"], 1000),
    )
    table.replace(
        make_df(spark, [("HK7001-1", 0), ("HB2001-1", 0), ("HC3001", 0)], SCHEMA)
    )
    table.update(make_df(spark, [("HK7001-1", 1), ("HK7001-new", 1)], SCHEMA))
    table.delete(
        make_df(
            spark, [("HB2001-1",), ("HB2001-1",), ("HB2001-unknown",)], "hd_num string"
        )
    )
    assert [len(partitions) for partitions in versions(tmp_path)] == [3, 1, 0]
    assert_same_rows(table.read(), [("HK7001-1", 1), ("HC3001", 0)])


def test_conditional_update_and_delete_rewrite_only_matching_partitions(
    spark, tmp_path
):
    table = ParquetTable(
        spark,
        str(tmp_path),
        SCHEMA,
        ["hd_num"],
        None,
        Partitioning.usual(["hd_num"], 1000),
    )
    table.replace(
        make_df(
            spark,
            [("HK7001-1", 1), ("HK7001-2", None), ("HB2001-1", 2), ("HC3001", None)],
            SCHEMA,
        )
    )
    table.update_where(col("value") == 1, {"value": col("value") + 10})
    table.delete_where(col("value") < 5)
    table.delete_where(col("value") > 99)
    table.update_where(col("value") > 99, {"value": 0})
    assert [len(partitions) for partitions in versions(tmp_path)] == [3, 1, 0]
    assert_same_rows(
        table.read(), [("HK7001-1", 11), ("HK7001-2", None), ("HC3001", None)]
    )
    for table_handle in (table, ParquetTable(spark, str(tmp_path))):
        with pytest.raises(ValueError, match="keys"):
            table_handle.update_where(lit(True), {"HD_NUM": "HC3001-2"})


@pytest.mark.parametrize(
    "asked_for", [True, False], ids=["on request", "for a large table"]
)
def test_single_drive_upsert_rewrites_one_bucket_of_skewed_group(
    spark, tmp_path, monkeypatch, asked_for
):
    group_expr = "CASE WHEN id < 30000 THEN 'it''s main' WHEN id < 40000 THEN 'second' ELSE string(id div 100) END"
    keys = ["test_group", "drive", "head"]
    table_path = tmp_path / "table"
    df = spark.range(60_000).selectExpr(
        f"{group_expr} AS test_group",
        "id div 4 AS drive",
        "id % 4 AS head",
        "0 AS value",
    )
    monkeypatch.setattr(
        "waferlens.sources.tables._BUCKET_BYTES", estimate_size_bytes_or_zero(df) // 32
    )
    partitioning = (
        Partitioning.usual(keys, 32).balanced(df, keys) if asked_for else None
    )
    ParquetTable(spark, str(table_path), None, keys, df, partitioning).replace(df)

    table = ParquetTable(spark, str(table_path), keys=keys)
    table.upsert(df.filter("drive = 7").withColumn("value", lit(1)))
    rewritten_df = spark.read.parquet(str(max(table_path.iterdir())))
    assert len(versions(table_path)[1]) == 1 and rewritten_df.count() < 10_000
    assert tuple(table.read().agg(count("*"), F.sum("value")).first()) == (60_000, 4)
    initial_groups = spark.read.parquet(str(min(table_path.iterdir()))).groupBy(
        "test_group"
    )
    split_groups_df = initial_groups.agg(
        count_distinct("key_bucket").alias("pieces")
    ).filter("pieces > 1")
    assert {row.test_group for row in split_groups_df.collect()} == {
        df.first().test_group,
        "second",
    }


def test_balancing_is_noop_for_uniform_and_empty_tables(spark):
    lot_partitioning = Partitioning.usual(["hd_num"], 16)
    heads_df = spark.range(1000).selectExpr(f"{SERIAL_EXPR} AS hd_num")
    assert (
        lot_partitioning.balanced(heads_df, ["hd_num"])
        == lot_partitioning.balanced(heads_df.limit(0), ["hd_num"])
        == lot_partitioning
    )


def test_table_keeps_partitioning_until_full_overwrite(spark, tmp_path):
    def open_table(num_buckets=None):
        return ParquetTable(
            spark,
            str(tmp_path),
            SCHEMA,
            ["hd_num"],
            None,
            num_buckets and Partitioning("hd_num", num_buckets),
        )

    open_table(5).replace(
        spark.range(50).selectExpr("string(id) AS hd_num", "0 AS value")
    )
    open_table(2).upsert(
        spark.range(40, 60).selectExpr("string(id) AS hd_num", "1 AS value")
    )
    open_table(2).replace(open_table().read().filter("hd_num != '0'"))
    assert [len(partitions) for partitions in versions(tmp_path)] == [5, 5, 2]
    assert_same_rows(
        open_table().read(), [(str(i), int(i >= 40)) for i in range(1, 60)]
    )
    open_table().replace(open_table().read().limit(0))
    assert open_table().read().isEmpty()
    open_table().upsert(make_df(spark, [("a", 2)], SCHEMA))
    assert_same_rows(open_table().read(), [("a", 2)])


def test_skewed_lot_is_written_by_multiple_tasks(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"})
    heads_df = spark.range(60_000, numPartitions=6).selectExpr(
        "concat('HK7001', id) AS hd_num", "0 AS value"
    )
    ParquetTable(spark, str(tmp_path), SCHEMA, ["hd_num"]).replace(heads_df)
    assert (
        len(versions(tmp_path)[0]) == 1
        and len(list(tmp_path.glob("*/*/*.parquet"))) > 3
    )


def test_partitions_of_uncommitted_versions_are_ignored(spark, tmp_path, monkeypatch):
    table = ParquetTable(spark, str(tmp_path), SCHEMA, ["hd_num"])
    table.replace(make_df(spark, [("a", 1)], SCHEMA))
    with monkeypatch.context() as patch:
        patch.setattr("waferlens.sources.tables.Versions.finish", lambda *_: None)
        table.upsert(make_df(spark, [("a", 2)], SCHEMA))
    table.upsert(make_df(spark, [("HK7001", 3)], SCHEMA))
    assert_same_rows(table.read(), [("a", 1), ("HK7001", 3)])


def test_get_upserted_rows_matches_full_upsert(spark):
    schema = "key string, reading double, first_seen int, note string"
    target_df = make_df(
        spark,
        [("a", 1.0, None, "kept"), ("b", 2.0, 5, None), ("c", 3.0, 6, "untouched")],
        schema,
    )
    changes = [("a", float("nan"), 7), ("b", 4.0, 8), ("d", None, 9)]
    changes = make_df(spark, changes, "KEY string, reading double, first_seen int")
    expected = [("a", 1.0, None, "kept"), ("b", 4.0, 5, None), ("d", None, 9, None)]
    assert_same_rows(
        merge.get_upserted_rows(target_df, changes, ["key"], ["first_seen"]), expected
    )
    assert_same_rows(
        merge.upsert(target_df, changes, ["key"], ["first_seen"]).filter("key != 'c'"),
        expected,
    )
