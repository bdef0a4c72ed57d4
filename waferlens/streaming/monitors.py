"""Streaming monitors. Late rows must always be counted, so none of the queries sets a watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    current_timestamp,
    inline,
    lit,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from waferlens.operators import history, merge, quality
from waferlens.operators.history import (
    DEFAULT_STOPPING,
    EPOCHS_PER_BLOCK,
    EarlyStopping,
)
from waferlens.session import Scratch
from waferlens.sources.tables import ParquetTable
from waferlens.streaming.batches import open_state_table, start_foreach_batch

WAITING_HEADS_SCHEMA = (
    "head_serial_num string, missing_rows bigint, latest_date timestamp_ntz"
)
DAILY_INTAKE_SCHEMA = "capture_day date, source_rows bigint, missing_links bigint, late_rows bigint, last_batch string"
RUN_STATUS_SCHEMA = "run_id string, stop_epoch int, kept_epoch int, kept_acc double"

_BLOCK_KEY = ("run_id", "block")


def start_missing_links_monitor(
    source_df: DataFrame,
    waiting_table: ParquetTable,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that tracks the heads that have never had an image link.

    ``waiting_table`` uses `WAITING_HEADS_SCHEMA` and is keyed by serial number.
    """

    def upsert_batch(batch_df: DataFrame, _: str) -> None:
        resolved_df = batch_df.filter(
            col("linked_elsewhere") & (col("missing_rows") > 0)
        )
        waiting_table.put(
            batch_df.filter(~col("linked_elsewhere")), removed=resolved_df
        )

    return start_foreach_batch(
        quality.aggregate_missing_links(source_df), upsert_batch, checkpoint_dir, every
    )


def start_daily_intake_monitor(
    source_df: DataFrame,
    counts_table: ParquetTable,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains running `quality.summarize_daily_intake` totals over all distinct rows.

    ``counts_table`` uses `DAILY_INTAKE_SCHEMA` and is keyed by day.
    """
    # Aggregation combines duplicates before the shuffle; streaming dropDuplicates would send them all to one task.
    # In a streaming query, current_timestamp() is the micro-batch timestamp and stays the same on replay.
    timestamped_df = source_df.withColumn("batch_time", current_timestamp())
    deduped_df = timestamped_df.groupBy(*source_df.columns).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )

    def upsert_batch(batch_df: DataFrame, batch_id: str) -> None:
        increments_df = quality.summarize_daily_intake(batch_df.filter("is_new"))
        metric_cols = increments_df.drop("capture_day").columns
        existing_df = counts_table.read().select(
            "capture_day", "last_batch", struct(*metric_cols).alias("before")
        )
        pending_df = increments_df.join(existing_df, "capture_day", "left").filter(
            ~col("last_batch").eqNullSafe(batch_id)
        )
        totals = {
            name: col(name) + coalesce(f"before.{name}", lit(0)) for name in metric_cols
        }
        counts_table.put(
            pending_df.withColumns({**totals, "last_batch": lit(batch_id)})
        )

    return start_foreach_batch(deduped_df, upsert_batch, checkpoint_dir, every)


def start_training_monitor(
    epochs_df: DataFrame,
    status_table: ParquetTable,
    checkpoint_dir: str,
    every: str | None = None,
    early_stopping: EarlyStopping = DEFAULT_STOPPING,
    block_size: int = EPOCHS_PER_BLOCK,
) -> StreamingQuery:
    """Start a query that tracks each run's early-stopping epoch and the model checkpoint to keep.

    ``status_table`` uses `RUN_STATUS_SCHEMA` and is keyed by run.

    A late epoch can change any earlier result, so all epochs are retained. The state store groups them by block,
    which bounds the size of each state value regardless of run length. Each micro-batch rescans only the blocks it
    updates, then summarises the affected runs from the stored landmark epochs of all their blocks.
    """

    def compute_landmarks(blocks_df: DataFrame) -> DataFrame:
        landmarks_df = history.block_landmarks(
            blocks_df.select("run_id", inline("epochs")), early_stopping, block_size
        )
        return landmarks_df.groupBy(*_BLOCK_KEY).agg(
            collect_list(struct(*landmarks_df.columns)).alias("landmarks")
        )

    def upsert_batch(batch_df: DataFrame, _: str) -> None:
        with Scratch(batch_df.sparkSession) as scratch:
            updates_df = scratch.materialize(compute_landmarks(batch_df))
            state_table = open_state_table(
                batch_df.sparkSession,
                checkpoint_dir,
                "landmarks",
                updates_df.schema,
                _BLOCK_KEY,
            )
            state_table.put(updates_df)
            affected_df = merge.matching_rows(
                state_table.read(), batch_df.select("run_id").distinct(), ["run_id"]
            )
            summaries_df = history.summarise_landmarks(
                affected_df.select(inline("landmarks")), early_stopping
            )
            status_table.put(scratch.materialize(summaries_df))

    metrics = collect_set(struct("epoch", "val_loss", "val_acc")).alias("epochs")
    return start_foreach_batch(
        epochs_df.groupBy("run_id", history.epoch_block(block_size)).agg(metrics),
        upsert_batch,
        checkpoint_dir,
        every,
    )
