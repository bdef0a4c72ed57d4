"""Exact row numbering without sorting a whole table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    lit,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
)

from waferlens.functions.randomness import DEFAULT_SEED, shuffle_key
from waferlens.session import Scratch, get_shuffle_partitions

DEFAULT_BATCH_SIZE = 64

_BLOCK_COLUMN = "_block"


def with_sorted_position(
    df: DataFrame,
    order_by: Sequence[str],
    start: int = 0,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Add ``position``, numbering the rows from ``start`` in ascending order. The result reads from ``scratch``."""
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        _BLOCK_COLUMN, spark_partition_id()
    )
    # Spark resamples the range boundaries on each evaluation, so materialize the partitions before using them twice.
    return _assign_positions(
        (scratch or Scratch(df.sparkSession)).materialize(partitioned_df),
        [],
        order_by,
        start,
    )


def repeat_per_epoch(df: DataFrame, epochs: int) -> DataFrame:
    """Repeat every row with ``epoch`` ranging from 0 to ``epochs - 1``."""
    if epochs < 1:
        raise ValueError(f"epochs must be at least 1, not {epochs}")
    return df.withColumn("epoch", explode(sequence(lit(0), lit(epochs - 1))))


def shuffle_into_batches(
    df: DataFrame,
    key: str,
    epochs: int,
    batch_size: int = DEFAULT_BATCH_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Repeat the rows for each ``epoch`` and assign each a shuffled ``position`` and a ``batch``.

    The order depends only on the seed, the epoch and the unique ``key``. Only an epoch's last batch can be partial.
    """
    return assign_batches(repeat_per_epoch(df, epochs), key, batch_size, seed)


def assign_batches(
    df: DataFrame,
    key: str,
    batch_size: int = DEFAULT_BATCH_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign positions and batches as in `shuffle_into_batches`, for rows that already have an ``epoch``."""
    keyed_df = df.withColumn("_draw", shuffle_key(key, "epoch", seed))
    # Shuffle keys are uniform, so their leading bits split each epoch into equal-sized blocks, several per partition.
    block_bits = (8 * get_shuffle_partitions(df.sparkSession)).bit_length()
    blocks_df = keyed_df.withColumn(_BLOCK_COLUMN, shiftright("_draw", 64 - block_bits))
    numbered_df = _assign_positions(blocks_df, ["epoch"], ["_draw", key], start=0).drop(
        "_draw"
    )
    return numbered_df.withColumn("batch", floor(col("position") / batch_size))


def _assign_positions(
    blocks_df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], start: int
) -> DataFrame:
    """Number rows by in-block rank plus the size of all preceding blocks. Block IDs must follow the sort order."""
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy(_BLOCK_COLUMN)
    )
    block_sizes_df = blocks_df.groupBy(*group_cols, _BLOCK_COLUMN).count()
    offsets_df = block_sizes_df.select(
        *group_cols,
        _BLOCK_COLUMN,
        (cumulative_count - col("count") + start).alias("_offset"),
    )
    ranked_df = blocks_df.withColumn(
        "_rank",
        row_number().over(
            Window.partitionBy(*group_cols, _BLOCK_COLUMN).orderBy(*order_by)
        ),
    )
    # Safe to broadcast: there is one offset per block, and block count scales with shuffle partitions, not data size.
    joined_df = ranked_df.join(broadcast(offsets_df), [*group_cols, _BLOCK_COLUMN])
    return joined_df.withColumn("position", col("_offset") + col("_rank") - 1).drop(
        _BLOCK_COLUMN, "_offset", "_rank"
    )
