"""Shared helpers for embedding operators: vector validation, exact inner products, tiling and top-k merging."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from waferlens.session import get_shuffle_partitions

_ROWS_PER_PRODUCT = 128
_MAX_SCORE = 2**63 - 1
_MAX_EXACT_DOUBLE = 2**53


def is_finite_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite components."""
    all_finite = forall(
        vector, lambda component: F.abs(component.cast("double")) < float("inf")
    )
    return coalesce(all_finite, lit(False))


def quantise(vector: Column, scale: int) -> Column:
    """Multiply each component by ``scale`` and floor it to a 64-bit integer. Return null for non-finite vectors."""
    return when(
        is_finite_vector(vector),
        transform(vector, lambda x: floor(x.cast("double") * scale)),
    )


def infer_element_type(*dfs: DataFrame) -> str:
    """Return ``bigint`` if the ``embedding`` column of every DataFrame holds integers, otherwise ``double``."""
    is_integer = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in dfs
    )
    return "bigint" if is_integer else "double"


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, least_width: int = 0
) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector, zero-padding short and null vectors."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=least_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def cogroup_tiles(
    queries: DataFrame, n_blocks: int, candidates: DataFrame, n_shards: int
) -> PandasCogroupedOps:
    """Hash-partition queries into blocks and candidates into shards, then cogroup by ``block`` and ``shard``."""

    def tile(
        df: DataFrame, hash_col: str, n_buckets: int, replica_col: str, n_replicas: int
    ) -> GroupedData:
        bucketed = df.withColumn(
            hash_col, pmod(xxhash64("vec_id", "embedding"), n_buckets).cast("int")
        )
        replicated = bucketed.withColumn(
            replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
        )
        # Tiles are compute-heavy for their size, so pin the partition count to stop AQE coalescing small partitions.
        return replicated.repartition(
            get_shuffle_partitions(df.sparkSession), "block", "shard"
        ).groupBy("block", "shard")

    return tile(queries, "block", n_blocks, "shard", n_shards).cogroup(
        tile(candidates, "shard", n_shards, "block", n_blocks)
    )


def iter_inner_products(
    block: pa.ChunkedArray, shard: pa.ChunkedArray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the inner products of a tile, one slice of the block's rows at a time.

    Integer vectors give exact 64-bit integer results, which saturate instead of overflowing.
    """
    left = to_padded_matrix(block)
    right = to_padded_matrix(shard)
    width = min(left.shape[1], right.shape[1])
    score_dtype = left.dtype
    compute_dtype = _select_exact_dtype(left, right, width)
    left = left[:, :width].astype(compute_dtype)
    right = right[:, :width].astype(compute_dtype)
    for start in range(0, max(len(left), 1), _ROWS_PER_PRODUCT):
        row_slice = slice(start, start + _ROWS_PER_PRODUCT)
        scores = left[row_slice] @ right.T
        if compute_dtype is object:
            scores = scores.clip(-_MAX_SCORE, _MAX_SCORE)
        yield row_slice, scores.astype(score_dtype, copy=False)


def tree_merge_top_k(
    df: DataFrame, keys: Sequence[str], n_branches: int, k: int, fan_in: int
) -> DataFrame:
    """Merge each key's ``best`` arrays across ``branch`` values, ``fan_in`` at a time, keeping the ``k`` smallest entries.

    The first field of an entry is its cost (the negated score), so the best entries sort first.
    """
    top_k = F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias("best")
    merged = df.groupBy(*keys, floor(col("branch") / fan_in).alias("branch")).agg(top_k)
    return (
        merged
        if n_branches <= fan_in
        else tree_merge_top_k(merged, keys, -(-n_branches // fan_in), k, fan_in)
    )


def _select_exact_dtype(left: np.ndarray, right: np.ndarray, width: int) -> type:
    """Return the fastest dtype that computes integer inner products without rounding or overflow."""
    if left.dtype.kind == "f":
        return np.float64
    left_max_abs, right_max_abs = (
        max(int(side.max(initial=0)), -int(side.min(initial=0)))
        for side in (left, right)
    )
    bound = width * left_max_abs * right_max_abs
    return (
        np.float64
        if bound <= _MAX_EXACT_DOUBLE
        else np.int64 if bound <= _MAX_SCORE else object
    )
