"""Helpers for running Arrow and NumPy code over a text column in chunks of a few megabytes."""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from waferlens.session import default_settings, ship_package, get_shuffle_partitions

CHUNK_BYTES = 4 << 20
# Spark includes the row that exceeds the batch size limit, so leave headroom for the batch to fit in one chunk.
_SLACK_BYTES = 1 << 18

# A flat array of the words of many texts, and the start offset of each text followed by the final end offset.
TokenizedTexts = tuple[pa.Array, np.ndarray]


def sanitize_text(column_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with the Unicode replacement character."""
    return coalesce(make_valid_utf8(column_name), lit(""))


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of all texts, and the offsets of the texts within it."""
    _, offset_buffer, data = texts.buffers()
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    offsets = np.frombuffer(
        offset_buffer, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
    )
    offsets = offsets[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_python_list(texts: pa.Array) -> list:
    """Convert the texts to a Python list. Several times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all ``[start, stop)`` ranges, and the range index of each value."""
    offsets = lengths_to_offsets(stops - starts)
    range_ids = offsets_to_segment_ids(offsets)
    return np.arange(offsets[-1]) + (starts - offsets[:-1])[range_ids], range_ids


def chunks(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of texts totalling at most ``max_bytes``. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), word_lists.offsets.to_numpy().astype(np.int64)


def split_lowered_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return split_words(pc.ascii_lower(texts))


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce Parquet and Arrow batch sizes from thousands of rows to a few megabytes of text."""
    limits = {
        "execution.arrow.maxBytesPerBatch": CHUNK_BYTES - _SLACK_BYTES,
        "parquet.columnarReaderBatchSize": 512,
    }
    return default_settings(
        spark, {f"spark.sql.{name}": str(limit) for name, limit in limits.items()}
    )


def release_memory() -> None:
    """Return freed memory to the OS. Arrow and glibc, which NumPy allocates through, would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def map_texts(
    spark: SparkSession,
    transform_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    column_name: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Compute a column by applying an Arrow UDF to the text column ``column_name``.

    Each non-empty task calls ``transform_factory`` once and applies the returned function to each chunk of texts.
    """
    ship_package(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for texts in batches:
            transform = transform or transform_factory()
            for chunk in chunks(texts, chunk_bytes):
                yield transform(texts[chunk])
                # Workers are reused across stages, and Arrow's memory pool would otherwise stay at its peak size.
                pa.default_memory_pool().release_unused()
        release_memory()

    # Mark the UDF as nondeterministic, or Spark inlines it into every filter on its result and recomputes it.
    return arrow_udf(apply, return_type).asNondeterministic()(
        sanitize_text(column_name)
    )


def sum_over_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray], length: int
) -> np.ndarray:
    """Sum the short vectors that ``batch_fn`` returns for each batch of a materialized table, in one shuffle-free job.

    One vector is collected per task. The task count is capped at the shuffle partition count, regardless of table size.
    """
    ship_package(df.sparkSession)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"total": [sum(map(batch_fn, batches), np.zeros(length)).tobytes()]}
        )

    partial_sums = (
        df.coalesce(get_shuffle_partitions(df.sparkSession))
        .mapInArrow(sum_partition, "total binary")
        .collect()
    )
    return sum((np.frombuffer(row.total) for row in partial_sums), np.zeros(length))


def count_words(
    docs_df: DataFrame,
    tokenize: Callable[[pa.Array], TokenizedTexts],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Count the words in ``text`` per group, returning the columns ``group_cols``, ``word`` and the count ``n``.

    Counts are pre-aggregated map-side, so each task shuffles a word once per group, however frequent it is.
    """
    ship_package(docs_df.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"], CHUNK_BYTES):
                words, offsets = tokenize(batch["text"][chunk])
                word_table = pa.table(
                    {
                        name: batch[name][chunk].take(offsets_to_segment_ids(offsets))
                        for name in group_cols
                    }
                    | {"word": words}
                )
                word_counts = word_table.group_by(
                    word_table.column_names, use_threads=False
                ).aggregate([([], "count_all")])
                yield from word_counts.rename_columns({"count_all": "n"}).select(
                    [*group_cols, "word", "n"]
                ).to_batches()
        release_memory()

    schema = (
        docs_df.select(*group_cols)
        .schema.toNullable()
        .add("word", "string")
        .add("n", "long")
    )
    partial_counts_df = docs_df.select(
        *group_cols, sanitize_text().alias("text")
    ).mapInArrow(count_partition, schema)
    return partial_counts_df.groupBy(*group_cols, "word").agg(F.sum("n").alias("n"))
