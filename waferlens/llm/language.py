"""Compression-based language identification: pick the language whose dictionary compresses a text best."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    desc,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from waferlens.llm.batches import (
    TokenizedTexts,
    count_words,
    map_texts,
    make_struct_array,
    split_words,
)
from waferlens.llm.compression import CompressedSizeEstimator
from waferlens.llm.corpus import with_struct_fields

UNDETERMINED = "und"

_MAX_WORD_LENGTH = 40
_WORDS_PER_SLICE = 512
# Compress long texts in blocks; otherwise a text acts as its own dictionary and its later parts carry no signal.
_BLOCK_BYTES = 8192
# Decrease in a language's log-odds (natural log) per additional compressed byte.
_LOG_ODDS_PER_BYTE = 0.5


def learn_dictionaries(
    docs: DataFrame, words_per_language: int = 16384
) -> dict[str, bytes]:
    """Build a raw-content compression dictionary for each ``lang`` from its most frequent words in ``text``.

    Rows with a null language or no words are ignored. Each language's words are hash-partitioned into slices and
    ranked per slice, so a dominant language is not sorted by a single task. Any number of languages is supported, and
    each dictionary holds about ``words_per_language`` words.
    """
    n_slices = -(-words_per_language // _WORDS_PER_SLICE)
    word_counts = count_words(
        docs.filter(col("lang").isNotNull()), _split_dictionary_words, ["lang"]
    )
    slice_window = Window.partitionBy("lang", "slice").orderBy(desc("n"), "word")
    top_words = (
        word_counts.withColumn("slice", pmod(xxhash64("word"), n_slices))
        .withColumn("place", row_number().over(slice_window))
        .filter(col("place") <= _WORDS_PER_SLICE)
    )
    # Put the most frequent words last, where matches have the shortest offsets.
    content = array_join(sort_array(collect_list(struct("n", "word")))["word"], " ")
    return {
        lang: f" {words} ".encode()
        for lang, words in sorted(top_words.groupBy("lang").agg(content).collect())
    }


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Add language prediction columns based on each row's full ``text``.

    ``best_lang`` is the language whose dictionary compresses the text best; ties go to the language that sorts first.
    ``margin`` is the fraction of bytes saved relative to the runner-up, and ``score`` is the confidence, from 0 to 1.
    ``language`` is ``best_lang``, or ``und`` if the margin is below ``min_margin``. If the text is null or has no
    letters, or there are no dictionaries, both language columns are ``und`` and the margin and score are 0.

    Rows are processed independently, so duplicates are preserved and empty input produces empty output. The new
    columns overwrite existing columns of the same name; all others pass through without being read.
    """
    spark = docs.sparkSession
    prediction = struct(
        lit(UNDETERMINED).alias("best_lang"),
        lit(0.0).alias("margin"),
        lit(0.0).alias("score"),
    )
    if dictionaries:
        broadcast_dicts = spark.sparkContext.broadcast(
            dict(sorted(dictionaries.items()))
        )
        best_match = map_texts(
            spark,
            lambda: _CompressionScorer(broadcast_dicts.value),
            "best_lang string, margin double, score double",
        )
        prediction = when(col("text").rlike(r"\p{L}"), best_match).otherwise(prediction)
    language = when(col("margin") >= min_margin, col("best_lang")).otherwise(
        UNDETERMINED
    )
    return with_struct_fields(docs, prediction).withColumn("language", language)


class _CompressionScorer:
    """Scores texts against every dictionary, keeping only one compressor and its tables in memory at a time."""

    def __init__(self, dictionaries: Mapping[str, bytes]):
        self._languages = pa.array(list(dictionaries))
        self._contents = list(dictionaries.values())

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        normalized = [
            b" %b " % text.strip()
            for text in _normalize_texts(texts).cast(pa.binary()).to_pylist()
        ]
        estimators = map(CompressedSizeEstimator, self._contents)
        sizes = np.array(
            [
                [_compressed_size(estimator, text) for text in normalized]
                for estimator in estimators
            ],
            float,
        )
        sorted_sizes = np.sort(sizes, axis=0)
        margin = (
            (sorted_sizes[1] - sorted_sizes[0]) / sorted_sizes[1]
            if len(sorted_sizes) > 1
            else np.ones(len(texts))
        )
        score = 1 / np.exp(_LOG_ODDS_PER_BYTE * (sorted_sizes[0] - sorted_sizes)).sum(
            axis=0
        )
        return make_struct_array(
            best_lang=self._languages.take(sizes.argmin(axis=0)),
            margin=margin,
            score=score,
        )


def _compressed_size(estimator: CompressedSizeEstimator, text: bytes) -> int:
    return sum(
        estimator(text[start : start + _BLOCK_BYTES])
        for start in range(0, len(text), _BLOCK_BYTES)
    )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Normalize to lowercase words separated by single spaces. Digits and punctuation carry little language signal."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r" ?[^\pL\pM ][^\pL\pM]*|  [^\pL\pM]*", " "
    )


def _split_dictionary_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into words, splitting overlong tokens such as those in scripts written without spaces."""
    return split_words(
        pc.replace_substring_regex(
            _normalize_texts(texts), rf"([^ ]{{{_MAX_WORD_LENGTH}}})", r"\1 "
        )
    )
