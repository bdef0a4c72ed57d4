"""BPE encoding and decoding using a compiled lexicon of the corpus's most frequent words.

Spark computes word counts over all texts. The most frequent words are BPE-encoded once and compiled into a minimal
transducer, stored in a single file that all Python workers on an executor memory-map. Words the transducer does not
accept fall back to exact BPE merging, so the lexicon affects only performance, never the token IDs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, col, explode, length

from waferlens.llm.batches import (
    TokenizedTexts,
    count_words,
    map_texts,
    lengths_to_offsets,
    make_struct_array,
    split_words,
    to_python_list,
)
from waferlens.llm.corpus import with_struct_fields
from waferlens.llm.shortlists import get_most_frequent_words
from waferlens.llm.transducer import compile_arcs, concat_lists, transduce
from waferlens.llm.vocabulary import Vocabulary
from waferlens.session import (
    Scratch,
    resolve_hadoop_path,
    ship_package,
    get_shuffle_partitions,
)

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_TOKENIZER_METADATA_KEY = b"tokenizer"
# Longer words would add one state per character and rarely repeat, so they are BPE-encoded on demand.
_MAX_ENTRY_LENGTH = 48


def compile_lexicon(
    docs: DataFrame, tokenizer_file: str, output_dir: str, max_words: int = 1 << 17
) -> str:
    """Compile the ``max_words`` most frequent repeated words in ``text`` into a lexicon file and return its path.

    The file also stores the tokenizer definition. Frequency ties are broken by ascending word order. An empty corpus
    produces an empty lexicon, which can still encode any text.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast_definition = spark.sparkContext.broadcast(definition)

    def pretokenize(segments: pa.Array) -> pa.Array:
        return pa.array(
            map(
                _vocabulary(broadcast_definition.value).words, to_python_list(segments)
            ),
            pa.list_(pa.string()),
        )

    def pretokenize_and_flatten(texts: pa.Array) -> TokenizedTexts:
        word_lists = pretokenize(texts)
        return word_lists.flatten(), word_lists.offsets.to_numpy()

    vocabulary = _vocabulary(definition)
    if vocabulary.drops_white_space:
        # Splitting on whitespace first is cheap and means each distinct segment is normalised only once.
        segment_counts = count_words(docs, split_words).repartition(
            get_shuffle_partitions(spark)
        )
        words = segment_counts.select(
            map_texts(spark, lambda: pretokenize, "array<string>", "word").alias(
                "words"
            ),
            "n",
        )
        word_counts = (
            words.select(explode("words").alias("word"), "n")
            .groupBy("word")
            .agg(F.sum("n").alias("n"))
        )
    else:
        word_counts = count_words(docs, pretokenize_and_flatten)
    with Scratch(spark) as scratch:
        repeated_words = scratch.materialize(
            word_counts.filter((col("n") > 1) & (length("word") <= _MAX_ENTRY_LENGTH))
        )
        frequent_words = (
            get_most_frequent_words(repeated_words, max_words)
            .toArrow()["word"]
            .to_pylist()
        )

    arcs = compile_arcs(
        dict(zip(map(str.encode, frequent_words), vocabulary.merge_all(frequent_words)))
    )
    lexicon_path = f"{output_dir}/lexicon-{uuid.uuid4().hex}.arrow"
    _write_lexicon_file(
        spark,
        arcs.replace_schema_metadata({_TOKENIZER_METADATA_KEY: definition}),
        lexicon_path,
    )
    return lexicon_path


class LexiconTokenizer:
    """Encodes and decodes columns with a compiled lexicon, matching the tokenizers library for the same definition.

    No special tokens are added and no truncation or padding is applied; special tokens that appear literally in a text
    map to their IDs. Rows are processed independently without a shuffle, so duplicates are preserved and empty input
    gives empty output. A null text or ID list is treated as empty. Output columns overwrite existing columns of the
    same name; all other columns pass through.
    """

    def __init__(self, spark: SparkSession, lexicon_file: str):
        path = resolve_hadoop_path(spark, lexicon_file)[1]
        spark.sparkContext.addFile(path.toUri().toString())
        self._spark = spark
        self._file_name = path.getName()

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode ``text`` into a ``token_ids`` column."""
        file_name = self._file_name
        token_ids = map_texts(
            self._spark, lambda: _load_lexicon(file_name).encode, "array<int>"
        )
        return docs.withColumn("token_ids", token_ids)

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a ``decoded`` text column. An out-of-vocabulary ID fails the job."""
        ship_package(self._spark)
        file_name = self._file_name

        @arrow_udf("string")
        def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                _load_lexicon(file_name).vocabulary.decode(token_ids)
                for token_ids in batches
            )

        return df.withColumn("decoded", decode_udf(coalesce("token_ids", array())))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in a single Python UDF call.

        Adds ``token_ids``, ``packed_ids`` (the same IDs as little-endian 32-bit integers) and ``decoded``.
        """
        file_name = self._file_name
        schema = "token_ids array<int>, packed_ids binary, decoded string"
        result_struct = map_texts(
            self._spark, lambda: _load_lexicon(file_name).round_trip, schema
        )
        return with_struct_fields(docs, result_struct)


class _MemoryMappedLexicon:
    """Executor-side, memory-mapped view of a lexicon file."""

    def __init__(self, file_name: str):
        self._arcs = pa.ipc.open_file(
            pa.memory_map(SparkFiles.get(file_name))
        ).get_batch(0)
        self.vocabulary = _vocabulary(
            self._arcs.schema.metadata[_TOKENIZER_METADATA_KEY].decode()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        segments, offsets = (
            split_words(texts)
            if self.vocabulary.drops_white_space
            else (texts, np.arange(len(texts) + 1))
        )
        segments = segments.dictionary_encode()
        words = pa.array(
            map(self.vocabulary.words, to_python_list(segments.dictionary)),
            pa.list_(pa.string()),
        )
        segment_token_ids = concat_lists(
            self._encode_words(words.flatten()), words.offsets.to_numpy()
        )
        return concat_lists(segment_token_ids.take(segments.indices), offsets)

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        token_ids = self.encode(texts)
        byte_offsets = (
            4 * lengths_to_offsets(token_ids.value_lengths().to_numpy())
        ).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(token_ids.flatten().to_numpy().astype("<i4", copy=False)),
        ]
        packed_ids = pa.Array.from_buffers(pa.binary(), len(token_ids), buffers)
        return make_struct_array(
            token_ids=token_ids,
            packed_ids=packed_ids,
            decoded=self.vocabulary.decode(token_ids),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        words = words.dictionary_encode()
        in_lexicon, lexicon_ids = transduce(self._arcs, words.dictionary)
        fallback_ids = pa.array(
            self.vocabulary.merge_all(
                to_python_list(words.dictionary.filter(~in_lexicon))
            ),
            _TOKEN_IDS_TYPE,
        )
        positions = (
            np.where(
                in_lexicon,
                np.cumsum(in_lexicon),
                len(lexicon_ids) + np.cumsum(~in_lexicon),
            )
            - 1
        )
        return pa.concat_arrays([lexicon_ids, fallback_ids]).take(
            positions[words.indices.to_numpy()]
        )


@lru_cache(maxsize=1)
def _vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


@lru_cache(maxsize=1)
def _load_lexicon(file_name: str) -> _MemoryMappedLexicon:
    return _MemoryMappedLexicon(file_name)


def _write_lexicon_file(
    spark: SparkSession, arcs: pa.RecordBatch, output_path: str
) -> None:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, arcs.schema) as writer:
        writer.write_batch(arcs)
    file_system, path = resolve_hadoop_path(spark, output_path)
    stream = file_system.create(path, False)
    try:
        stream.write(sink.getvalue().to_pybytes())
    finally:
        stream.close()
