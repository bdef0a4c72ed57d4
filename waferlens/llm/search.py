"""Exact top-k search by inner product.

Queries are hash-partitioned into blocks and candidates into shards. Each (block, shard) pair is a tile, for which one
task computes the inner products and keeps the top k candidates per query. The partial results for each query are then
tree-merged. A task never holds more than one tile, and neither side is broadcast or collected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode

from waferlens.llm.batches import lengths_to_offsets, make_struct_array
from waferlens.llm.vectors import (
    iter_inner_products,
    is_finite_vector,
    tree_merge_top_k,
    infer_element_type,
    cogroup_tiles,
)
from waferlens.session import Scratch, ship_package


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    block_rows: int = 4096,
    shard_rows: int = 8192,
    fan_in: int = 64,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Ties are broken by the smaller id. If both
    hold integer vectors, scores are exact 64-bit integers that saturate on overflow; otherwise they are doubles.
    Shorter vectors are zero-padded. Rows with a null id or without a finite vector are dropped, duplicate rows count
    once, and queries with the same id share one result list. A query with no candidates produces no rows.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    spark = candidates.sparkSession
    ship_package(spark)
    inputs = (queries, candidates)
    element_type = infer_element_type(*inputs)
    scratch = Scratch(spark)
    queries, candidates = (
        scratch.materialize(_select_valid_vectors(df, element_type)) for df in inputs
    )
    n_blocks = max(1, -(-queries.count() // block_rows))
    n_shards = max(1, -(-candidates.count() // shard_rows))

    def search_tile(key: tuple, block: pa.Table, shard: pa.Table) -> pa.Table:
        top_k = _compute_tile_top_k(block, shard, k, exclude_own_id)
        return pa.table(
            {
                "query_id": block["vec_id"],
                "branch": pa.repeat(key[1], len(block)),
                "best": top_k,
            }
        )

    tile_results = cogroup_tiles(queries, n_blocks, candidates, n_shards).applyInArrow(
        search_tile,
        f"query_id bigint, branch int, best array<struct<cost {element_type}, vec_id bigint>>",
    )
    merged = tree_merge_top_k(tile_results, ["query_id"], n_shards, k, fan_in)
    ranked = merged.select("query_id", posexplode("best").alias("place", "found"))
    score = lit(0) - col("found.cost")
    return ranked.select(
        "query_id",
        (col("place") + 1).alias("rank"),
        "found.vec_id",
        score.alias("score"),
    )


def _select_valid_vectors(df: DataFrame, element_type: str) -> DataFrame:
    valid_df = df.filter(col("vec_id").isNotNull() & is_finite_vector(col("embedding")))
    return valid_df.select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{element_type}>")
    ).distinct()


def _compute_tile_top_k(
    block: pa.Table, shard: pa.Table, k: int, exclude_own_id: bool
) -> pa.ChunkedArray:
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    chunks = []
    for query_slice, scores in iter_inner_products(
        block["embedding"], shard["embedding"]
    ):
        costs = -scores
        excluded = (query_ids[query_slice, None] == candidate_ids) & exclude_own_id
        rows, columns = _find_k_smallest(costs, candidate_ids, excluded, k)
        entries = make_struct_array(
            cost=costs[rows, columns], vec_id=candidate_ids[columns]
        )
        chunks.append(
            pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(rows, minlength=len(costs))), entries
            )
        )
    return pa.chunked_array(chunks)


def _find_k_smallest(
    costs: np.ndarray, ids: np.ndarray, excluded: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's ``k`` lowest costs, in order. Only values up to the k-th lowest are sorted."""
    eligible = ~excluded
    if costs.size and len(ids) > k:
        masked_costs = np.where(excluded, costs.max(), costs)
        masked_costs.partition(k - 1, axis=1)
        eligible &= costs <= masked_costs[:, k - 1, None]
    rows, columns = np.nonzero(eligible)
    columns = columns[np.lexsort((ids[columns], costs[rows, columns], rows))]
    in_top_k = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[in_top_k], columns[in_top_k]
