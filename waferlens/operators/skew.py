"""Skew handling: balance tasks when a few hot keys hold most of the rows, or when small rows are costly to process."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from waferlens.session import can_broadcast, get_shuffle_partitions

_KEY_HASH_COLUMN = "_key_hash"
_SALT_COLUMN = "_salt"
# Maximum number of items that Spark's frequent-items sketch can track.
_SKETCH_LIMIT = 1_000_000
_SPLITS_PER_PARTITION = 16


def repartition_by_key(
    df: DataFrame, key: Column | str, num_partitions: int | None = None
) -> DataFrame:
    """Repartition by a unique key, to parallelize a stage such as downloading that is slow even on small input."""
    # After a distinct(), Spark would optimize away a shuffle on the raw key and coalesce all rows into one task.
    return df.repartition(
        num_partitions or get_shuffle_partitions(df.sparkSession), xxhash64(key)
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    bulky: bool = False,
) -> DataFrame:
    """Join ``df``, whose join keys may be arbitrarily skewed, to a ``lookup`` of any size with few rows per key.

    A lookup within the session's broadcast threshold is broadcast, unless ``bulky`` is set: Spark cannot estimate the
    size of images or features produced by a Python stage. Otherwise, hot keys are detected with an extra pass over the
    keys of ``df``, which should therefore be a scan or a materialized table. Rows with hot keys are salted across many
    partitions, and only their lookup rows are replicated. Adaptive query execution does not split a hot key when the
    other side is an aggregate on that key. It does when that side is a scan, so a plain join then avoids the extra pass.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would repeat the unmatched lookup rows")
    if df.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise TypeError(f"The keys {list(keys)} must have the same types on both sides")
    if not bulky and can_broadcast(lookup):
        joined = df.join(broadcast(lookup), list(keys), how)
    else:
        joined = _salted_join(df, lookup.hint("merge") if bulky else lookup, keys, how)
    return joined.select(
        *df.columns, *[name for name in joined.columns if name not in df.columns]
    )


def _salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    left, right = (
        side.withColumn(_KEY_HASH_COLUMN, xxhash64(*keys)) for side in (df, lookup)
    )
    hot_keys = _estimate_hot_key_splits(left)
    if not hot_keys:
        return df.join(lookup, list(keys), how)
    splits_by_hash = map_from_arrays(
        lit(list(hot_keys)).cast("array<bigint>"), lit(list(hot_keys.values()))
    )
    num_splits = when(
        col(_KEY_HASH_COLUMN).isin(*hot_keys), splits_by_hash[col(_KEY_HASH_COLUMN)]
    ).otherwise(1)
    # Row content spreads distinct rows and the partition id spreads duplicates; both are stable across task retries.
    salt = when(
        num_splits > 1, pmod(F.hash(spark_partition_id(), *df.columns), num_splits)
    ).otherwise(0)
    left = left.withColumn(_SALT_COLUMN, salt).drop(_KEY_HASH_COLUMN)
    right = right.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), num_splits - 1))
    ).drop(_KEY_HASH_COLUMN)
    return left.join(right, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def _estimate_hot_key_splits(df: DataFrame) -> dict[int, int]:
    """Map the hash of each hot key to its number of splits. A key is hot if it fills over half a shuffle partition.

    The counts are estimates from a fixed-size sketch. They only affect load balancing, never the join result.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    max_hot_keys = 2 * num_partitions
    top_keys = expr(
        f"approx_top_k({_KEY_HASH_COLUMN}, {max_hot_keys}, {min(16 * max_hot_keys, _SKETCH_LIMIT)})"
    )
    total, counts = df.select(_KEY_HASH_COLUMN).agg(F.count("*"), top_keys).first()
    total_splits = num_partitions * _SPLITS_PER_PARTITION
    return {
        key: math.ceil(total_splits * count / total)
        for key, count in counts
        if count > total / max_hot_keys
    }
