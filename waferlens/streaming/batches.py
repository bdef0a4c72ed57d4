"""Shared streaming helpers for reading an input directory and processing micro-batches with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from waferlens.session import Scratch, default_settings
from waferlens.sources.tables import ParquetTable

# State never expires and would outgrow the heap, so use RocksDB unless the session configures another provider.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files that land in ``input_dir`` as a stream."""
    return (
        spark.readStream.schema(schema)
        .options(**_limit(files_per_batch))
        .parquet(input_dir)
    )


def open_state_table(
    spark: SparkSession,
    progress_dir: str,
    name: str,
    schema: StructType | str,
    keys: Sequence[str] = (),
) -> ParquetTable:
    """Open a stream's internal state table, stored in its progress directory."""
    return ParquetTable(spark, f"{progress_dir}/{name}", schema, keys)


def start_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, str], None],
    progress_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` with each micro-batch's new or updated rows and a unique batch key.

    ``every`` is the trigger interval. Without one, the query processes the available data and stops. After a restart,
    the last batch may be replayed with the same key. Each batch is materialized, so ``batch_handler`` can run several
    actions on it without recomputing it.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID persists with the checkpoint, so the batch key is unique across streams that share a table.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with Scratch(spark) as scratch:
            batch_handler(scratch.materialize(batch_df), f"{query_id}-{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{progress_dir}/checkpoint"
    )
    with default_settings(spark, _ROCKSDB_STATE_SETTINGS):
        return writer.trigger(**trigger).foreachBatch(process_batch).start()


def _limit(files_per_batch: int | None) -> dict:
    return {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
