"""Exact hard negative mining for contrastive training, using per-slot top-k selection.

Each positive of an anchor defines a score window. A candidate with a different label inside that window is similar
enough to be a hard negative, but not so similar that it is probably mislabelled. An anchor's windows overlap, and any
number of candidates may score above them, so a single top-k list cannot serve them all. Instead, their upper bounds
split the score range into disjoint slots. Each tile keeps the top k per slot, the lists are tree-merged, and a window's
negatives are a prefix of its own slot's list concatenated with those of the lower-scoring slots.

Tiles are partitioned by id, never by label, so a dominant label or vector does not cause task skew.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from waferlens.llm.batches import lengths_to_offsets, make_struct_array
from waferlens.llm.vectors import (
    to_padded_matrix,
    iter_inner_products,
    is_finite_vector,
    tree_merge_top_k,
    infer_element_type,
    cogroup_tiles,
)
from waferlens.session import Scratch, ship_package

# Rows sampled per shard to compute the pruning threshold. Affects performance only, never results.
_THRESHOLD_SAMPLE_SIZE = 1024


@dataclass(frozen=True)
class MiningConfig:
    """Positives per anchor, negatives per positive, and the window bounds as percentages of the positive's score."""

    positives: int = 5
    negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95

    def __post_init__(self):
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.low_percent <= self.high_percent <= 100
        ):
            raise ValueError(
                "Mining needs a positive, a negative, and a window within 0 and 100 percent"
            )


def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    config: MiningConfig = MiningConfig(),
    block_rows: int = 4096,
    shard_rows: int = 8192,
    fan_in: int = 64,
) -> DataFrame:
    """Return training triplets: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both inputs need ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Scores are inner products with
    the anchor, exact if both inputs hold integers, and shorter vectors are zero-padded. Positives are the top-scoring
    candidates with the anchor's label, excluding the anchor itself. Negatives are the top-scoring candidates with other
    labels within the positive's window (bounds inclusive), ranked from 1. Ties are broken by the smaller id.

    Rows with a null id or label, or without a finite vector, are dropped. Rows are deduplicated by id, keeping the
    greatest label and vector. A positive with an empty window, such as one with a negative score, produces no
    triplets. Empty input produces empty output.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    spark = candidates.sparkSession
    element_type = infer_element_type(anchors, candidates)
    ship_package(spark)
    with Scratch(spark) as scratch:
        anchors, candidates = (
            scratch.materialize(_filter_and_deduplicate(df, element_type))
            for df in (anchors, candidates)
        )
        n_blocks = max(1, -(-anchors.count() // block_rows))
        n_shards = max(1, -(-candidates.count() // shard_rows))

        def compute_top_k_per_slot(
            anchors_with_limits: DataFrame, k: int, same_label: bool
        ) -> DataFrame:
            def process_tile(key: tuple, block: pa.Table, shard: pa.Table) -> pa.Table:
                top_k = _top_k_in_tile(block, shard, k, same_label)
                return top_k.append_column("branch", pa.repeat(key[1], len(top_k)))

            schema = f"vec_id bigint, slot bigint, best array<struct<cost {element_type}, vec_id bigint>>, branch int"
            tile_top_k = cogroup_tiles(
                anchors_with_limits, n_blocks, candidates, n_shards
            ).applyInArrow(process_tile, schema)
            return tree_merge_top_k(tile_top_k, ["vec_id", "slot"], n_shards, k, fan_in)

        unbounded_limits = array(
            lit(np.iinfo(np.int64).max if element_type == "bigint" else np.inf)
        )
        positives = compute_top_k_per_slot(
            anchors.withColumn("limits", unbounded_limits),
            config.positives,
            same_label=True,
        )
        limits = array_distinct(
            transform(
                "best",
                lambda entry: _score_upper_bound(_score(entry), config, element_type),
            )
        )
        positives = scratch.materialize(
            positives.select("vec_id", "best", limits.alias("limits"))
        )
        slots = compute_top_k_per_slot(
            anchors.join(positives.drop("best"), "vec_id"),
            config.negatives,
            same_label=False,
        )
        return Scratch(spark).materialize(
            _select_negatives_per_window(positives, slots, config, element_type)
        )


def _filter_and_deduplicate(df: DataFrame, element_type: str) -> DataFrame:
    valid_df = df.filter(
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & is_finite_vector(col("embedding"))
    )
    row = struct(
        col("label").cast("string").alias("label"),
        col("embedding").cast(f"array<{element_type}>").alias("x"),
    )
    deduplicated_df = valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(row).alias("row")
    )
    return deduplicated_df.select(
        "vec_id", "row.label", col("row.x").alias("embedding")
    )


def _score(entry: Column) -> Column:
    return lit(0) - entry["cost"]


def _safe_multiply(percent: int, score: Column, element_type: str) -> Column:
    """Multiply a score by ``percent``, casting integer scores to decimal to avoid overflow."""
    return percent * (
        score.cast("decimal(19, 0)") if element_type == "bigint" else score
    )


def _score_upper_bound(
    score: Column, config: MiningConfig, element_type: str
) -> Column:
    limit = _safe_multiply(config.high_percent, score, element_type) / 100
    return floor(limit).cast(element_type) if element_type == "bigint" else limit


def _select_negatives_per_window(
    positives: DataFrame, slots: DataFrame, config: MiningConfig, element_type: str
) -> DataFrame:
    """Select the top negatives within each positive's score window.

    Slots are numbered by descending score, so merging a window's own slot with the later ones is a concatenation.
    """
    slots_by_anchor = slots.groupBy("vec_id").agg(
        sort_array(collect_list(struct("slot", "best"))).alias("slots")
    )
    windows = positives.join(slots_by_anchor, "vec_id").withColumn(
        "positive", explode("best")
    )
    positive_score = _score(col("positive"))
    first_slot = (
        array_position(
            "limits", _score_upper_bound(positive_score, config, element_type)
        )
        - 1
    )
    merged = flatten(
        F.filter("slots", lambda slot_entry: slot_entry["slot"] >= first_slot)["best"]
    )
    scaled_lower_bound = _safe_multiply(
        config.low_percent, positive_score, element_type
    )
    negatives = F.filter(
        F.slice(merged, 1, config.negatives),
        lambda entry: _safe_multiply(100, _score(entry), element_type)
        >= scaled_lower_bound,
    )
    return windows.select(
        "vec_id", "positive", posexplode(negatives).alias("place", "negative")
    ).select(
        col("vec_id").alias("anchor_id"),
        col("positive.vec_id").alias("positive_id"),
        (col("place") + 1).alias("rank"),
        col("negative.vec_id").alias("negative_id"),
        positive_score.alias("positive_score"),
        _score(col("negative")).alias("negative_score"),
    )


def _top_k_in_tile(
    block: pa.Table, shard: pa.Table, k: int, same_label: bool
) -> pa.Table:
    """Return the shard's top ``k`` candidates, as column ``best``, for each anchor and non-empty ``slot``.

    Slot i covers scores in ``(limits[i + 1], limits[i]]``; the last slot has no lower bound.
    """
    shard = shard.sort_by("vec_id")
    anchor_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    distinct_labels = shard["label"].unique()
    anchor_labels, candidate_labels = (
        pc.index_in(table["label"], distinct_labels).fill_null(-1).to_numpy()
        for table in (block, shard)
    )
    n_limits = pc.list_value_length(block["limits"]).to_numpy()
    limits = to_padded_matrix(block["limits"], least_width=n_limits.max(initial=1) + 1)
    sentinel = -np.inf if limits.dtype.kind == "f" else np.iinfo(np.int64).min
    limits[np.arange(limits.shape[1]) >= n_limits[:, None]] = sentinel
    last_limits = limits[np.arange(len(limits)), n_limits - 1]

    slot_tables = []
    for batch, scores in iter_inner_products(block["embedding"], shard["embedding"]):
        is_eligible = (
            (anchor_labels[batch, None] == candidate_labels) == same_label
        ) & (anchor_ids[batch, None] != candidate_ids)
        is_eligible &= scores <= limits[batch, :1]
        scores, scored_ids = _contenders(
            scores, is_eligible, candidate_ids, last_limits[batch], k, sentinel
        )
        for slot in range(limits.shape[1] - 1):
            in_slot = (scores <= limits[batch, slot, None]) & (
                scores > limits[batch, slot + 1, None]
            )
            top_k = _pop_top_k(
                np.where(in_slot, scores, sentinel), scored_ids, k, sentinel
            )
            slot_tables.append(
                pa.table(
                    {
                        "vec_id": anchor_ids[batch],
                        "slot": np.full(len(top_k), slot),
                        "best": top_k,
                    }
                )
            )
    combined = pa.concat_tables(slot_tables)
    return combined.filter(pc.greater(pc.list_value_length(combined["best"]), 0))


def _contenders(
    scores: np.ndarray,
    is_eligible: np.ndarray,
    ids: np.ndarray,
    last_limits: np.ndarray,
    k: int,
    sentinel: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each anchor's eligible scores that could enter a top-k list, left-packed in order, and their ids.

    Any ``k`` candidates in the last slot allow all lower scores to be pruned, since every other slot lies above it.
    """
    sample = scores[:, :_THRESHOLD_SAMPLE_SIZE]
    last_slot_scores = np.where(
        is_eligible[:, :_THRESHOLD_SAMPLE_SIZE] & (sample <= last_limits[:, None]),
        sample,
        sentinel,
    )
    threshold = (
        np.partition(last_slot_scores, -k, axis=1)[:, -k, None]
        if sample.shape[1] >= k
        else sentinel
    )
    rows, columns = np.divmod(
        np.flatnonzero(is_eligible & (scores >= threshold)), max(len(ids), 1)
    )
    counts = np.bincount(rows, minlength=len(scores))
    is_filled = np.arange(counts.max(initial=0)) < counts[:, None]
    packed_scores = np.full(is_filled.shape, sentinel, scores.dtype)
    packed_ids = np.zeros(is_filled.shape, np.int64)
    packed_scores[is_filled], packed_ids[is_filled] = (
        scores[rows, columns],
        ids[columns],
    )
    return packed_scores, packed_ids


def _pop_top_k(
    scores: np.ndarray, ids: np.ndarray, k: int, sentinel: float
) -> pa.ListArray:
    """Return each row's top ``k`` entries above ``sentinel``, overwriting their scores. Ties go to the first column."""
    rows = np.arange(len(scores))
    columns = np.empty((len(rows), min(k, scores.shape[1])), np.int64)
    top_scores = np.empty(columns.shape, scores.dtype)
    for rank in range(columns.shape[1]):
        columns[:, rank] = column = scores.argmax(axis=1)
        top_scores[:, rank], scores[rows, column] = scores[rows, column], sentinel
    is_valid = top_scores > sentinel
    entries = make_struct_array(
        cost=-top_scores[is_valid], vec_id=ids[rows[:, None], columns][is_valid]
    )
    return pa.ListArray.from_arrays(lengths_to_offsets(is_valid.sum(axis=1)), entries)
