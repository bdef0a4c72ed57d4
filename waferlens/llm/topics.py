"""Topic clustering for unlabelled corpora: spherical k-means over hashed word counts (Dhillon and Modha, 2001).

Feature vectors and centroids are quantised to int8, so all sums are exact and topics do not depend on partitioning.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from waferlens.llm.batches import (
    get_bytes_and_offsets,
    map_texts,
    offsets_to_segment_ids,
    make_struct_array,
    split_lowered_words,
    sum_over_batches,
)
from waferlens.llm.corpus import with_struct_fields
from waferlens.session import Scratch

_BUCKET_BITS = 9
_NUM_BUCKETS = 1 << _BUCKET_BITS
# Shorter words are mostly stop words. Only a word's first eight bytes are hashed, which also acts as crude stemming.
_MIN_WORD_LENGTH = 4
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def fit_topics(
    docs: DataFrame, n_topics: int = 16, n_iterations: int = 8
) -> np.ndarray:
    """Fit one centroid per topic on the full ``text`` of all rows. Null counts as empty, and duplicates are kept."""
    centres = _normalize_to_int8(
        np.random.default_rng(0).standard_normal((n_topics, _NUM_BUCKETS))
    )

    def vectorize_to_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([vector.tobytes() for vector in _vectorize_texts(texts)[0]])

    with Scratch(docs.sparkSession) as scratch:
        vectors = scratch.materialize(
            docs.select(
                map_texts(
                    docs.sparkSession, lambda: vectorize_to_bytes, "binary"
                ).alias("x")
            )
        )
        for _ in range(n_iterations):
            sums = sum_over_batches(
                vectors, partial(_sum_by_cluster, centres=centres), centres.size
            ).reshape(centres.shape)
            centres = np.where(
                sums.any(axis=1, keepdims=True), _normalize_to_int8(sums), centres
            )
    return centres


def assign_topics(docs: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add or replace ``topic``, the name of the nearest centroid, and ``n_tokens``, the word count of ``text``.

    Ties, including null and empty texts, resolve to the first topic. Rows are processed independently with no shuffle.
    """
    topic_names = pa.array([f"topic-{topic_id}" for topic_id in range(len(centres))])

    def assign_batch(texts: pa.Array) -> pa.StructArray:
        vectors, n_words = _vectorize_texts(texts)
        return make_struct_array(
            n_tokens=n_words,
            topic=topic_names.take(_find_nearest_centroids(vectors, centres)),
        )

    return with_struct_fields(
        docs,
        map_texts(
            docs.sparkSession, lambda: assign_batch, "n_tokens bigint, topic string"
        ),
    )


def _vectorize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's feature vector (mean-centred square roots of hashed word counts) and its word count."""
    words, offsets = split_lowered_words(texts)
    data, word_offsets = get_bytes_and_offsets(words)
    lengths = np.diff(word_offsets)
    long_word_idx = np.flatnonzero(lengths >= _MIN_WORD_LENGTH)
    byte_windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    stems = byte_windows[word_offsets[long_word_idx]] & _PREFIX_BYTE_MASKS.take(
        lengths[long_word_idx], mode="clip"
    )
    buckets = (stems * _MULTIPLIER >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)
    counts = np.bincount(
        offsets_to_segment_ids(offsets)[long_word_idx] * _NUM_BUCKETS + buckets,
        minlength=len(texts) * _NUM_BUCKETS,
    )
    sqrt_counts = np.sqrt(counts.reshape(-1, _NUM_BUCKETS))
    return _normalize_to_int8(
        sqrt_counts - sqrt_counts.mean(axis=1, keepdims=True)
    ), np.diff(offsets)


def _normalize_to_int8(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.rint(vectors * (127 / np.maximum(norms, 1e-9))).astype(np.int8)


def _find_nearest_centroids(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (vectors.astype(np.float32) @ centres.T.astype(np.float32)).argmax(axis=1)


def _sum_by_cluster(batch: pa.RecordBatch, centres: np.ndarray) -> np.ndarray:
    vectors = (
        get_bytes_and_offsets(batch["x"])[0].view(np.int8).reshape(-1, _NUM_BUCKETS)
    )
    return (
        np.eye(len(centres))[_find_nearest_centroids(vectors, centres)].T
        @ vectors.astype(float)
    ).ravel()
