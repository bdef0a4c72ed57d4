"""A mergeable quantile sketch stored as a table of counts per logarithmic bucket (DDSketch; Masson et al., 2019).

Sketches are merged by summing their counts, so the result is independent of partitioning, and even a heavily skewed
group is reduced to a few hundred counts per task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, lit, log, when

RELATIVE_ERROR = 0.01

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Values up to about 1e-6 fall into this bucket and are estimated as 0.
_ZERO_BUCKET = -700


def build_sketch(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build a per-key sketch of a non-negative value, returning the keys, ``bucket`` and ``n``. Nulls are ignored."""
    bucket = greatest(
        ceil(log(value) / math.log(_BUCKET_GROWTH_FACTOR)), lit(_ZERO_BUCKET)
    )
    return (
        df.filter(value.isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(count("*").alias("n"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches from finer-grained keys or multiple batches into one sketch per key."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_bucket_value() -> Column:
    """Return the representative value of a sketch row's bucket."""
    midpoint = (
        2 * F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    return when(col("bucket") > _ZERO_BUCKET, midpoint).otherwise(0.0)


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the value count ``n`` and one column per named quantile for each key, accurate to ``RELATIVE_ERROR``."""
    key_window = Window.partitionBy(*keys)
    cdf = F.sum("n").over(key_window.orderBy("bucket")) / F.sum("n").over(key_window)
    estimates = [
        F.min(when(col("reached") >= q, estimate_bucket_value())).alias(name)
        for name, q in quantiles.items()
    ]
    return (
        merge(sketches, keys)
        .withColumn("reached", cdf)
        .groupBy(*keys)
        .agg(F.sum("n").alias("n"), *estimates)
    )
