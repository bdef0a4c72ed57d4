import random
import re
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.sql import run_corpus_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)
from tests.support.tables import assert_same_rows, make_df
from waferlens.llm import queries, window_set
from waferlens.llm.corpus import SCHEMAS
from waferlens.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    find_leaked_items,
    remove_contaminated_spans,
)
from waferlens.llm.window_set import WindowSet

CONTAMINATION_COLUMNS = ["doc_id", "n_words", "n_hit", "spans", "items"]
# A synthetic benchmark question.
QUESTION = "Which of the following rivers flows through the old town of Zürich?"
TEXTS_STRATEGY = st.lists(st.text("aAbé ,", max_size=30), max_size=6)


def find_word_matches(text):
    return list(
        re.finditer(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination(text, items, window_size):
    matches = find_word_matches(text)
    hit_positions = set()
    matched_ids = set()
    words = [match[0] for match in matches]
    for item_id, item_text in items:
        item_words = [match[0] for match in find_word_matches(item_text)]
        length = min(window_size, len(item_words))
        windows = {
            tuple(item_words[start : start + length])
            for start in range(len(item_words) - length + 1)
        }
        for start in range(len(words) - length + 1) if length else []:
            if tuple(words[start : start + length]) in windows:
                hit_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    runs = [
        list(run)
        for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
        if is_hit
    ]
    spans = [
        (run[0], run[-1] + 1, matches[run[0]].start(), matches[run[-1]].end())
        for run in runs
    ]
    return len(words), len(hit_positions), spans, sorted(matched_ids - {None})


def benchmark(spark, items):
    return make_df(spark, items, SCHEMAS["benchmark"])


@pytest.mark.parametrize(
    "multiplier",
    [window_set._MULTIPLIER, np.uint64(0)],
    ids=["hashed", "all hashes collide"],
)
@settings(deadline=None)
@given(TEXTS_STRATEGY, TEXTS_STRATEGY, st.integers(1, 4))
def test_scan_matches_brute_force_reference(multiplier, items, texts, window_size):
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(window_set, "_MULTIPLIER", multiplier)
        windows = WindowSet(
            pa.array(range(len(items)), pa.int64()),
            pa.array(items, pa.string()),
            window_size,
        )
        results = windows.scan(pa.array(texts + items, pa.string())).to_pylist()
    for text, row in zip(texts + items, results, strict=True):
        n_words, _, spans, item_ids = reference_contamination(
            text, enumerate(items), window_size
        )
        assert (row["n_words"], row["items"]) == (n_words, item_ids)
        assert [tuple(span.values()) for span in row["spans"]] == spans


@pytest.mark.parametrize(
    "part_bytes", [1 << 20, 300], ids=["one broadcast", "several parts"]
)
def test_finds_overlapping_items_regardless_of_broadcast_size(spark, part_bytes):
    rng = random.Random(0)
    items = [
        (n % 35, " ".join(rng.choices("abcd", k=rng.randint(3, 12)))) for n in range(40)
    ]
    rows = [(n % 55, " ".join(rng.choices("abcde", k=60))) for n in range(60)] * 2
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), 5, part_bytes
    )
    assert sorted(result_df.select(CONTAMINATION_COLUMNS).collect()) == sorted(
        (n, *reference_contamination(text, items, 5)) for n, text in rows
    )


def test_removes_contaminated_spans_or_drops_documents(spark):
    reformatted_question = QUESTION.upper().replace("Ü", "ü").replace(" ", " -\n")
    nine_words = " ".join(QUESTION.split()[:9])
    texts = [
        f"Vorwort für alle: {reformatted_question} Danach. {QUESTION[:-1]}",
        QUESTION[:-1],
        nine_words,
        None,
        "",
    ]
    docs = documents(spark, texts)
    benchmark_df = benchmark(spark, [(7, QUESTION)])
    cleaned_df = remove_contaminated_spans(docs, benchmark_df)
    expected_pieces = [
        (0, 0, "Vorwort für alle: "),
        (0, 1, "? Danach. "),
        (2, 0, nine_words),
        (3, 0, None),
        (4, 0, ""),
    ]
    assert_same_rows(cleaned_df.select("doc_id", "piece", "text"), expected_pieces)
    assert find_contamination(cleaned_df, benchmark_df).filter("n_hit > 0").isEmpty()
    filtered_df = drop_contaminated(docs, benchmark_df)
    assert_same_rows(filtered_df, docs.filter("doc_id >= 2"))
    assert (
        "Exchange" not in get_physical_plan(filtered_df) + get_physical_plan(cleaned_df)
        and get_physical_plan(cleaned_df).count("ArrowEvalPython") == 1
    )


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    long_text_suffix = " ".join(generate_text(100, 60_000).split()[-15:])
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, long_text_suffix),
        (None, generate_text(101, 12)),
        (3, "two"),
        (3, "two"),
    ]
    benchmark_df = benchmark(spark, items).selectExpr("*", "1 AS doc_id", "1 AS spans")
    docs = odd_docs.selectExpr(
        "*", "'own' AS spans", "'own' AS item_id", "'own' AS piece"
    )
    expected = [
        (doc_id, *reference_contamination(text, items, 10), "own")
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert_same_rows(
        find_contamination(docs, benchmark_df).select(
            *CONTAMINATION_COLUMNS, "item_id"
        ),
        expected,
    )
    assert remove_contaminated_spans(docs, benchmark_df).columns == docs.columns
    assert drop_contaminated(docs, benchmark_df.limit(0)).collect() == docs.collect()
    assert (
        find_contamination(no_docs, benchmark_df).collect()
        == remove_contaminated_spans(no_docs, benchmark_df).collect()
        == []
    )


def test_document_contamination_matches_sql_on_sample_data(spark, sample_dir):
    rows = queries.document_contamination(spark, sample_dir).collect()
    assert any(row.contaminated for row in rows)
    assert_same_rows(
        rows, run_corpus_sql(sample_dir, queries.DOCUMENT_CONTAMINATION_SQL)
    )


@pytest.mark.parametrize("part_bytes", [1 << 20, 100], ids=["one broadcast", "several"])
def test_find_leaked_items_reports_matching_documents_per_item(spark, part_bytes):
    items = [
        (1, QUESTION),
        (1, "old town"),
        (2, "Old town"),
        (3, "never quoted"),
        (4, None),
        (None, "rivers"),
    ]
    rows = [
        (7, QUESTION, 0),
        (7, QUESTION, 0),
        (5, "an OLD, town", 0),
        (None, "old town", 0),
        (2, None, 0),
    ]
    docs = make_df(spark, rows, "doc_id bigint, text string, item_id int")
    items = benchmark(spark, items)
    expected = [(1, 4, 5), (2, 4, 5), (3, 0, None), (4, 0, None)]
    assert_same_rows(find_leaked_items(docs, items, part_bytes=part_bytes), expected)
    assert_same_rows(
        find_leaked_items(docs.limit(0), items), [(n, 0, None) for n in (1, 2, 3, 4)]
    )
    assert find_leaked_items(docs, items.limit(0)).collect() == []
