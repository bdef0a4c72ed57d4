"""Streaming job that incrementally merges the feed into the measurements table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from waferlens.jobs.measurements import (
    WAREHOUSE,
    MergePolicy,
    feed_changes,
    set_aside,
    unkeyed_rows,
)
from waferlens.operators import merge
from waferlens.schemas import MEASUREMENT_KEY
from waferlens.session import Scratch
from waferlens.sources.tables import KeyedTable, ParquetLog, ParquetTable
from waferlens.streaming.batches import open_state_table, start_foreach_batch


def start_feed_streams(
    feed_df: DataFrame,
    table: KeyedTable,
    quarantine: ParquetLog,
    progress_dir: str,
    policy: MergePolicy = WAREHOUSE,
    trigger_interval: str | None = None,
) -> list[StreamingQuery]:
    """Start two streams: one merges the feed into the table, the other quarantines rows with a null key.

    Spark's state store holds, per key, the net change of all feed rows so far together with their feed IDs. The table
    therefore always equals a single merge of everything received, regardless of late or duplicate rows.
    """
    changes_df = feed_changes(feed_df, policy)
    key_schema = changes_df.select(*MEASUREMENT_KEY).schema
    inserted_keys = open_state_table(
        feed_df.sparkSession, progress_dir, "inserted", key_schema, MEASUREMENT_KEY
    )
    return [
        start_foreach_batch(
            changes_df,
            lambda df, _: apply_net_changes(df, table, inserted_keys, policy),
            progress_dir,
            trigger_interval,
        ),
        start_foreach_batch(
            unkeyed_rows(feed_df),
            lambda df, _: set_aside(df, quarantine),
            f"{progress_dir}/quarantine",
            trigger_interval,
        ),
    ]


def apply_net_changes(
    changes_df: DataFrame,
    table: KeyedTable,
    inserted_keys: ParquetTable,
    policy: MergePolicy,
) -> None:
    """Upsert the net changes into the table. Idempotent, even after a partial failure.

    ``inserted_keys`` tracks the keys inserted by the feed. Their rows are replaced rather than updated, because a
    late-arriving feed row may still be the one that determines the insert-only dates.
    """
    with Scratch(changes_df.sparkSession) as scratch:
        current_df = scratch.materialize(table.matching(changes_df))
        inserted_keys.put(
            merge.new_rows(
                current_df, changes_df.select(*MEASUREMENT_KEY), MEASUREMENT_KEY
            )
        )
        preexisting_df = merge.delete_keys(
            current_df, inserted_keys.matching(changes_df), MEASUREMENT_KEY
        )
        table.put(
            merge.get_upserted_rows(
                preexisting_df, changes_df, MEASUREMENT_KEY, policy.insert_only
            )
        )
