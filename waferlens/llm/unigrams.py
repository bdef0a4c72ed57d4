"""Unigram language model with add-one (Laplace) smoothing, used as a baseline for stronger models.

The vocabulary grows with the corpus, so it stays in a DataFrame. A bounded set of the most frequent words is broadcast
for map-side lookup. Only the remaining words go through a shuffle join, which avoids skew from hot keys.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from waferlens.llm.batches import (
    get_bytes_and_offsets,
    count_words,
    map_texts,
    make_struct_array,
    split_lowered_words,
)
from waferlens.llm.bit_predictors import HashIndex, hash_keys, iter_slices
from waferlens.llm.corpus import document_key, temp_column_name, with_struct_fields
from waferlens.llm.shortlists import get_most_frequent_words
from waferlens.session import Scratch

_LOOKUP_RESULT_SCHEMA = (
    "n_words bigint, n_known bigint, log_counts double, rare_words array<string>"
)
# The longest word that can be packed, together with its length, into two 64-bit integers.
_MAX_SHORT_WORD_BYTES = 15
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


def score_unigrams(
    docs: DataFrame, train_df: DataFrame, broadcast_words: int = 1 << 18
) -> DataFrame:
    """Score each document with a unigram model trained on ``train_df``, and drop its ``text`` column.

    Tokens are the ASCII-lowercased words plus one end-of-text token. ``base_score`` is the sum of
    ``log10((c + 1) / (N + V + 1))`` over the ``n_tokens`` tokens, where c is the token's training count, N is
    ``train_tokens`` and V is the vocabulary size. ``n_known`` is the number of tokens with c > 0.

    Null text is treated as empty. Duplicate rows are all counted in training and preserved in the output. ``doc_id``
    may be null, and empty input gives empty output. The new columns overwrite existing columns of the same name.
    """
    spark = docs.sparkSession
    key_col = temp_column_name()
    score_col = temp_column_name()
    with Scratch(spark) as scratch:
        counts = scratch.materialize(count_words(train_df, split_lowered_words))
        n_end_tokens = train_df.count()
        n_words, n_distinct = counts.agg(
            coalesce(F.sum("n"), lit(0)), count("*")
        ).first()
        frequent = get_most_frequent_words(counts, broadcast_words).toArrow()
        frequent = _FrequentWordIndex(
            frequent["word"].combine_chunks(), frequent["n"].to_numpy()
        )
        frequent = spark.sparkContext.broadcast(frequent)

        lookup_fn = partial(_lookup_word_counts, frequent=frequent)
        lookup_result = map_texts(spark, lambda: lookup_fn, _LOOKUP_RESULT_SCHEMA)
        lookup_df = docs.select(
            document_key().alias("key"), lookup_result.alias("found")
        ).select("key", "found.*")
        lookup_df = scratch.materialize(
            lookup_df.withColumn("row", monotonically_increasing_id())
        )
        rare_df = lookup_df.select("row", explode("rare_words").alias("word")).join(
            counts.hint("shuffle_hash"), "word"
        )
        rare_df = rare_df.groupBy("row").agg(
            count("*").alias("n_known"), expr("sum(log10(n + 1)) AS log_counts")
        )

        n_tokens = F.sum("n_words") + 1
        denominator = n_words + n_end_tokens + n_distinct + (n_end_tokens > 0) + 1
        score = struct(
            n_tokens.alias("n_tokens"),
            (F.sum("n_known") + int(n_end_tokens > 0)).alias("n_known"),
            lit(n_words + n_end_tokens).cast("long").alias("train_tokens"),
            (
                F.sum("log_counts")
                + math.log10(n_end_tokens + 1)
                - n_tokens * math.log10(denominator)
            ).alias("base_score"),
        )
        partial_sums_df = lookup_df.drop("rare_words").unionByName(
            rare_df, allowMissingColumns=True
        )
        scores_df = partial_sums_df.groupBy("row").agg(
            F.max("key").alias(key_col), score.alias(score_col)
        )
        scores_df = Scratch(spark).materialize(
            scores_df.drop("row").dropDuplicates([key_col])
        )
    joined_df = (
        docs.withColumn(key_col, document_key()).drop("text").join(scores_df, key_col)
    )
    return with_struct_fields(joined_df, col(score_col)).drop(key_col, score_col)


class _FrequentWordIndex:
    """Count lookup for a set of distinct words. Short words use integer keys, which are much faster than strings."""

    def __init__(self, words: pa.Array, counts: np.ndarray):
        # Index 0 holds the empty string as a sentinel for words that are not in the index.
        words = pa.concat_arrays([pa.array([""], words.type), words])
        self._log_counts = np.log10(np.append(0, counts) + 1)
        keys, self._tails = _pack_words(words)
        self._index = HashIndex(keys, np.append(1, counts))
        self._other_places = np.append(0, self._find(words)[1])
        self._others = words.take(self._other_places)

    def log_counts(self, words: pa.Array) -> np.ndarray:
        """Return ``log10(c + 1)`` for each word, where c is its count, or 0 if it is not in the index."""
        indices = np.empty(len(words), np.int64)
        is_miss = np.zeros(len(words), bool)
        for chunk in iter_slices(len(words)):
            indices[chunk], misses = self._find(words[chunk])
            is_miss[chunk][misses] = True
        fallback_indices = pc.index_in(words.filter(is_miss), self._others).fill_null(0)
        indices[is_miss] = self._other_places.take(fallback_indices.to_numpy())
        return self._log_counts.take(indices)

    def _find(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        keys, tails = _pack_words(words)
        indices, misses = self._index.find(keys)
        is_miss = (self._tails.take(indices) != tails) | (
            tails >> 56 > _MAX_SHORT_WORD_BYTES
        )
        is_miss[misses] = True
        return indices, np.flatnonzero(is_miss)


def _pack_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pack each word into a 64-bit key and a 64-bit tail, which together uniquely identify a short word.

    The top byte of the tail holds the capped word length, which indicates whether the word is short.
    """
    data, offsets = get_bytes_and_offsets(words)
    starts = offsets[:-1]
    lengths = np.minimum(np.diff(offsets), _MAX_SHORT_WORD_BYTES + 1)
    windows = np.ndarray(
        len(data) + 9, "<u8", np.append(data, np.zeros(16, np.uint8)), strides=1
    )
    heads, tails = (
        windows[starts + skip] & _PREFIX_BYTE_MASKS.take(lengths - skip, mode="clip")
        for skip in (0, 8)
    )
    tails |= lengths.view(np.uint64) << 56
    return heads ^ hash_keys(tails, 64).view(np.uint64), tails


def _lookup_word_counts(
    texts: pa.Array, frequent: Broadcast[_FrequentWordIndex]
) -> pa.StructArray:
    words, offsets = split_lowered_words(texts)
    log_counts = frequent.value.log_counts(words)
    rare_indices = np.flatnonzero(log_counts == 0)
    rare_offsets = np.searchsorted(rare_indices, offsets)
    return make_struct_array(
        n_words=np.diff(offsets),
        n_known=np.diff(offsets - rare_offsets),
        log_counts=np.array(
            [log_counts[start:stop].sum() for start, stop in pairwise(offsets)]
        ),
        rare_words=pa.ListArray.from_arrays(rare_offsets, words.take(rare_indices)),
    )
