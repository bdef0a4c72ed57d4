"""Bounded sampling and top-N selection for arbitrarily large tables.

With a plain ``orderBy().limit(n)``, every partition sends n rows to a single final task, so that task's input grows
with the table. These helpers first filter the table down to not many more rows than requested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, xxhash64

_HASH_SPACE_SIZE = 1 << 64
# Oversample by enough that, in practice, at least the requested number of rows falls below the hash threshold.
_MARGIN_FACTOR, _MARGIN_ROWS = 4, 256
_QUANTILE_ERROR = 0.001


def sample_by_hash(
    df: DataFrame, column: str, limit: int, population: int | None = None
) -> DataFrame:
    """Return the ``limit`` distinct rows with the smallest hashes of ``column``, regardless of partitioning.

    Pass the row count as ``population`` to avoid a count. The sample may be smaller than ``limit`` if fewer than a
    quarter of the rows are distinct. Nulls are sampled like any other value, and empty input gives empty output.
    """
    population = df.count() if population is None else population
    threshold = min(
        _HASH_SPACE_SIZE
        * (_MARGIN_FACTOR * limit + _MARGIN_ROWS)
        // max(population, 1),
        _HASH_SPACE_SIZE - 1,
    )
    candidates = df.filter(
        xxhash64(column) <= threshold - _HASH_SPACE_SIZE // 2
    ).distinct()
    return candidates.orderBy(xxhash64(column), column).limit(limit)


def get_most_frequent_words(counts: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` rows by ``n`` from a materialized table of ``word`` and ``n``, breaking ties by word."""
    cutoff_quantile = 1 - limit / max(counts.count(), limit, 1)
    cutoff = counts.approxQuantile(
        "n", [max(cutoff_quantile - _QUANTILE_ERROR, 0.0)], _QUANTILE_ERROR
    )
    return (
        counts.filter(col("n") >= min(cutoff, default=0))
        .orderBy(desc("n"), "word")
        .limit(limit)
    )
