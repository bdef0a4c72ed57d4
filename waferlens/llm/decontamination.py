"""Detect and remove benchmark contamination in a training corpus.

The benchmark's word windows (n-grams) are broadcast as a hash set, and every window of every document is looked up
map-side. A benchmark too large for one broadcast is split into parts, and the corpus is scanned once per part. Only
then is the corpus shuffled: matches from the earlier parts are joined back to their documents in the last scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    get,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from waferlens.llm.batches import map_texts, sanitize_text
from waferlens.llm.corpus import (
    document_key,
    evaluate_once,
    temp_column_name,
    with_struct_fields,
)
from waferlens.llm.window_set import WindowSet
from waferlens.session import Scratch

WINDOW_WORDS = 10
# Maximum text size per broadcast part. The resulting hash set is about six times as large.
BENCHMARK_PART_BYTES = 16 << 20
SPAN_SCHEMA = "first_word bigint, stop_word bigint, start bigint, end bigint"

_CHUNK_BYTES = 2 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    part_bytes: int = BENCHMARK_PART_BYTES,
) -> DataFrame:
    """Add columns describing the overlap between each document's full ``text`` and the benchmark items' ``text``.

    Matching ignores ASCII case, ASCII punctuation and whitespace differences. A window is ``window_words`` consecutive
    words of an item, or the whole item if it is shorter. ``n_words`` is the document's word count, and ``n_hit`` is
    the number of words covered by a matching window. ``spans`` lists the matched ranges in order, each as zero-based,
    end-exclusive word and UTF-8 byte offsets. ``items`` holds the sorted, distinct ``item_id`` values that matched.

    Null text has no words, in either input. Items with the same ID count as one; items with a null ID still match but
    are not listed. Duplicate rows are preserved, empty input gives empty output, and an empty benchmark matches
    nothing. Output columns overwrite existing columns of the same name; all other columns pass through.
    """
    matches_col = temp_column_name()
    scanned = _scan(docs, benchmark, matches_col, window_words, part_bytes)
    spans = col(matches_col)["spans"]
    zero = lit(0).cast("long")
    summary = struct(
        col(matches_col)["n_words"].alias("n_words"),
        aggregate(
            spans,
            zero,
            lambda total, span: total + span["stop_word"] - span["first_word"],
        ).alias("n_hit"),
        spans.alias("spans"),
        sort_array(array_distinct(array_compact(col(matches_col)["items"]))).alias(
            "items"
        ),
    )
    return with_struct_fields(scanned, summary).drop(matches_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    part_bytes: int = BENCHMARK_PART_BYTES,
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a match, leaving the rest unchanged."""
    matches_col = temp_column_name()
    return (
        _scan(docs, benchmark, matches_col, window_words, part_bytes)
        .filter(size(col(matches_col)["spans"]) == 0)
        .drop(matches_col)
    )


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    part_bytes: int = BENCHMARK_PART_BYTES,
) -> DataFrame:
    """Remove the spans found by ``find_contamination`` and return one row per remaining segment of ``text``.

    Segments are not concatenated, since that could form a new matching window. The ``piece`` column, which is added or
    overwritten, is the number of spans before the segment. Blank segments are dropped, but a document with no spans is
    always kept unchanged.
    """
    matches_col = temp_column_name()
    piece_col = temp_column_name()
    bytes_col = temp_column_name()
    spans = col(matches_col)["spans"]
    piece_index = col(piece_col)
    scanned = _scan(docs, benchmark, matches_col, window_words, part_bytes).withColumn(
        bytes_col, sanitize_text().cast("binary")
    )
    start = coalesce(get(spans, piece_index - 1)["end"], lit(0))
    end = coalesce(get(spans, piece_index)["start"], octet_length(bytes_col))
    segment_text = substring(bytes_col, start + 1, end - start).cast("string")
    is_clean = size(spans) == 0
    exploded = scanned.withColumn(piece_col, explode(sequence(lit(0), size(spans))))
    segments = exploded.withColumns(
        {
            "text": when(is_clean, col("text")).otherwise(segment_text),
            "piece": piece_index,
        }
    )
    return segments.filter(is_clean | col("text").rlike(r"\S")).drop(
        matches_col, piece_col, bytes_col
    )


def find_leaked_items(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    part_bytes: int = BENCHMARK_PART_BYTES,
) -> DataFrame:
    """For each ``item_id``, return the ``n_documents`` containing any of its windows and their minimum ``doc_id``.

    Items with a count of 0 can still be used to evaluate a model already trained on the corpus. Items with a null ID
    are excluded, and duplicate rows in ``docs`` are counted each time. Matches are partially aggregated within each
    task, so an item that appears in most documents does not become a hot key.
    """
    contamination = find_contamination(
        docs.select("doc_id", "text"), benchmark, window_words, part_bytes
    )
    hits = contamination.select(
        explode("items").alias("item_id"), "doc_id", lit(True).alias("hit")
    )
    all_items = hits.unionByName(
        benchmark.select("item_id").dropna(), allowMissingColumns=True
    )
    return all_items.groupBy("item_id").agg(
        count("hit").alias("n_documents"), F.min("doc_id").alias("doc_id")
    )


def _scan(
    docs: DataFrame,
    benchmark: DataFrame,
    matches_col: str,
    window_words: int,
    part_bytes: int,
) -> DataFrame:
    """Add the result of ``WindowSet.scan`` for the whole benchmark as the column ``matches_col``."""
    if min(window_words, part_bytes) < 1:
        raise ValueError("window_words and part_bytes must be at least 1")
    *earlier_parts, last_part = _partition_benchmark(
        benchmark.select("item_id", sanitize_text().alias("text")).distinct(),
        part_bytes,
    )
    if not earlier_parts:
        return docs.withColumn(
            matches_col, _find_window_matches(last_part, window_words)
        )

    scratch = Scratch(docs.sparkSession)
    key_col = temp_column_name()
    earlier_matches_col = temp_column_name()
    hits_per_part = []
    for part in earlier_parts:
        hits = docs.select(
            document_key().alias(key_col),
            _find_window_matches(part, window_words).alias(matches_col),
        ).select(key_col, f"{matches_col}.*")
        hits_per_part.append(
            scratch.materialize(hits.filter(size("spans") > 0).distinct())
        )
    collected_hits = struct(
        *(flatten(collect_list(field)).alias(field) for field in ("spans", "items"))
    )
    hits_by_document = scratch.materialize(
        reduce(DataFrame.union, hits_per_part)
        .groupBy(key_col)
        .agg(collected_hits.alias(earlier_matches_col))
    )

    def concat_matches(field: str) -> Column:
        return concat(
            col(matches_col)[field], coalesce(col(earlier_matches_col)[field], array())
        )

    joined = docs.join(
        hits_by_document, document_key() == col(key_col), "left"
    ).withColumn(matches_col, _find_window_matches(last_part, window_words))
    merged_matches = (
        col(matches_col)
        .withField("spans", _merge_spans(concat_matches("spans")))
        .withField("items", concat_matches("items"))
    )
    return joined.withColumn(matches_col, merged_matches).drop(
        key_col, earlier_matches_col
    )


def _partition_benchmark(items: DataFrame, part_bytes: int) -> list[DataFrame]:
    """Hash-partition the items so that no part exceeds ``part_bytes`` by more than its longest item."""
    item_bytes = octet_length("text") + coalesce(
        octet_length(col("item_id").cast("string")), lit(0)
    )
    n_parts = (items.agg(F.sum(item_bytes)).first()[0] or 0) // part_bytes + 1
    while n_parts > 1:
        part_id = pmod(xxhash64("item_id", "text"), n_parts)
        excess_bytes = dict(
            items.groupBy(part_id)
            .agg(F.sum(item_bytes) - F.max(item_bytes) - part_bytes)
            .collect()
        )
        if max(excess_bytes.values()) <= 0:
            return [items.filter(part_id == index) for index in sorted(excess_bytes)]
        n_parts += n_parts // 4 + 1
    return [items]


def _find_window_matches(part: DataFrame, window_words: int) -> Column:
    spark, items = part.sparkSession, part.toArrow()
    ids, texts = (items[name].combine_chunks() for name in ("item_id", "text"))
    broadcast_windows = spark.sparkContext.broadcast(
        WindowSet(ids, texts, window_words)
    )
    schema = f"n_words bigint, spans array<struct<{SPAN_SCHEMA}>>, items array<{dict(part.dtypes)['item_id']}>"
    return map_texts(
        spark, lambda: broadcast_windows.value.scan, schema, chunk_bytes=_CHUNK_BYTES
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    With starts and ends sorted independently, a gap occurs wherever a start exceeds the previous end.
    """
    starts = sort_array(
        arrays_zip(spans["first_word"].alias("word"), spans["start"].alias("byte"))
    )
    ends = sort_array(
        arrays_zip(spans["stop_word"].alias("word"), spans["end"].alias("byte"))
    )

    def make_span(start: Column, end: Column) -> Column:
        return struct(start["word"], end["word"], start["byte"], end["byte"]).cast(
            f"struct<{SPAN_SCHEMA}>"
        )

    def merge_sorted_bounds(bounds: Column) -> Column:
        def is_gap_before(index: Column) -> Column:
            return coalesce(
                get(bounds[0], index)["word"] > get(bounds[1], index - 1)["word"],
                lit(True),
            )

        merged_starts = F.filter(bounds[0], lambda _, index: is_gap_before(index))
        return zip_with(
            merged_starts,
            F.filter(bounds[1], lambda _, index: is_gap_before(index + 1)),
            make_span,
        )

    return evaluate_once(array(starts, ends), merge_sorted_bounds)
