from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.support.tables import assert_same_rows, simulate_retention_cleanup, make_df
from waferlens.operators.merge import MergeKeyError
from waferlens.session import Scratch, shared_folder
from waferlens.sources.tables import ParquetLog, ParquetTable, Partitioning

SCHEMA = "key string, value int"


def with_injected_failure(df):
    return df.repartition(2).withColumn(
        "value", when(col("value") > 0, raise_error("disk full")).otherwise(0)
    )


@pytest.mark.parametrize("buckets", [1, 64])
def test_merge_result_does_not_depend_on_partitioning(spark, tmp_path, buckets):
    initial_df = make_df(spark, [("a", 1), ("b", 2), ("c", 3)], SCHEMA)
    table = ParquetTable(
        spark,
        str(tmp_path / "a table"),
        SCHEMA,
        ["key"],
        initial_df,
        Partitioning("key", buckets),
    )
    table.upsert(make_df(spark, [("a", None), ("d", 4)], SCHEMA))
    snapshot_df = table.read()
    table.put(
        make_df(spark, [("b", None)], SCHEMA),
        removed=make_df(spark, [("c",), ("d",)], "key string"),
    )
    table.upsert(make_df(spark, [("d", 5), ("e", 6)], SCHEMA))
    table.upsert(make_df(spark, [("e", 7)], SCHEMA))
    table.upsert(make_df(spark, [("e", 8)], SCHEMA), insert_only=["value"])
    assert_same_rows(table.read(), [("a", 1), ("b", None), ("d", 5), ("e", 7)])
    assert_same_rows(snapshot_df, [("a", 1), ("b", 2), ("c", 3), ("d", 4)])
    simulate_retention_cleanup(table.superseded())
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        == 4
    )
    assert_same_rows(
        ParquetTable(spark, str(tmp_path / "a table"), SCHEMA, ["key"]).read(),
        table.read(),
    )


@pytest.mark.parametrize(
    "changes", [[("a", 1), ("a", 1)], [(None, 1)]], ids=["repeated", "null"]
)
def test_upsert_rejects_duplicate_and_null_keys(spark, tmp_path, changes):
    table = ParquetTable(spark, str(tmp_path), SCHEMA, ["key"])
    with pytest.raises(MergeKeyError):
        table.upsert(make_df(spark, changes, SCHEMA))
    assert not table.is_written()


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), SCHEMA)
    table.replace(make_df(spark, [("a", 1)], SCHEMA))
    with pytest.raises(Exception, match="disk full"):
        table.replace(with_injected_failure(make_df(spark, [("b", 2)], SCHEMA)))
    assert_same_rows(table.read(), [("a", 1)])
    table.replace(make_df(spark, [("c", 3)], SCHEMA))
    assert_same_rows(table.read(), [("c", 3)])


def test_read_rejects_unversioned_parquet_directory(spark, tmp_path):
    make_df(spark, [("a", 1)], SCHEMA).write.parquet(str(tmp_path / "plain"))
    with pytest.raises(ValueError, match="not a folder of versions"):
        ParquetTable(spark, str(tmp_path / "plain"), SCHEMA).read()


def test_log_keeps_duplicate_rows_but_ignores_replayed_and_failed_appends(
    spark, tmp_path
):
    log = ParquetLog(spark, str(tmp_path), SCHEMA)
    df = make_df(spark, [("a", 1)], SCHEMA)
    assert log.read().count() == 0
    with pytest.raises(Exception, match="disk full"):
        log.append(with_injected_failure(df), once_as="batch-1")
    for idempotency_key in (None, None, "batch-10", "batch-1", "batch-1"):
        log.append(df, once_as=idempotency_key)
    assert_same_rows(log.read(), [("a", 1)] * 4)


def test_scratch_dir_removes_only_its_own_directory(spark):
    other_df = Scratch(spark).materialize(spark.range(3))
    with Scratch(spark) as scratch:
        assert scratch.materialize(spark.range(2)).count() == 2
        assert scratch.path("").startswith(shared_folder(spark))
    assert not Path(scratch.path("")).exists()
    assert other_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
