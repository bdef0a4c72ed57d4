import math
from collections import Counter

import pytest

from tests.llm.support import (
    SYLLABLES,
    documents,
    fold,
    make_edge_case_rows,
    generate_text,
    write_table,
)
from tests.support.tables import records
from waferlens.llm import language, queries
from waferlens.llm.compression import CompressedSizeEstimator


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (n, generate_text(n, 400, lang), lang) for lang in SYLLABLES for n in range(20)
    ]
    return language.learn_dictionaries(documents(spark, rows))


def collect_language_predictions(spark, texts, dictionaries):
    return (
        language.identify_language(documents(spark, texts), dictionaries)
        .orderBy("doc_id")
        .collect()
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = {doc.doc_id: doc.lang for doc in records(sample_dir, "documents")}
    rows = queries.document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: fold(doc_id, 4) == 2 for doc_id in labels
    }
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.99 * len(is_correct) and all(
        0 <= row.score <= 1 for row in rows
    )


def test_held_out_rows_are_excluded_from_training(spark, tmp_path):
    rows = [
        (
            (n, generate_text(n, 99, "de"), "unseen")
            if fold(n, 4) == 2
            else (n, generate_text(n, 99), "en")
        )
        for n in range(20)
    ]
    result_df = queries.document_languages(
        spark, write_table(documents(spark, rows), tmp_path, "documents")
    )
    assert {row.lang_pred for row in result_df.collect()} == {"en"}


def test_prediction_uses_full_text(spark, dictionaries):
    (row,) = collect_language_predictions(
        spark,
        [generate_text(90, 10_000, "de") + " " + generate_text(91, 30_000, "fr")],
        dictionaries,
    )
    assert row.language == "fr"


def test_low_margin_is_undetermined_and_ties_resolve_to_first_language(
    spark, dictionaries
):
    dictionaries_with_duplicate = dictionaries | {"en-GB": dictionaries["en"]}
    tied, unambiguous = collect_language_predictions(
        spark,
        [generate_text(92, 200), generate_text(93, 200, "de").upper()],
        dictionaries_with_duplicate,
    )
    assert (tied.best_lang, tied.language, tied.margin, tied.score) == (
        "en",
        "und",
        0,
        pytest.approx(0.5),
    )
    assert (unambiguous.best_lang, unambiguous.language) == ("de", "de")


def test_dictionaries_and_predictions_match_reference(spark, dictionaries):
    expected_dictionaries = {}
    for lang in sorted(SYLLABLES):
        counts = Counter(
            word for n in range(20) for word in generate_text(n, 400, lang).split()
        )
        expected_dictionaries[lang] = (
            f" {' '.join(sorted(counts, key=lambda word: (counts[word], word)))} ".encode()
        )
    assert dictionaries == expected_dictionaries

    texts = [
        f"{generate_text(n, 1 + n**3, lang)} {generate_text(-n, n)}"
        for lang in SYLLABLES
        for n in range(15)
    ]
    for text, row in zip(
        texts, collect_language_predictions(spark, texts, dictionaries), strict=True
    ):
        data = f" {' '.join(text.split())} ".encode()
        blocks = [data[start : start + 8192] for start in range(0, len(data), 8192)]
        sizes = sorted(
            (sum(map(CompressedSizeEstimator(content), blocks)), lang)
            for lang, content in expected_dictionaries.items()
        )
        (best_size, best_lang), (second_best_size, _), *_ = sizes
        score = 1 / sum(math.exp((best_size - size) / 2) for size, _ in sizes)
        assert (row.best_lang, row.margin, row.score) == (
            best_lang,
            pytest.approx(1 - best_size / second_best_size),
            pytest.approx(score),
        )


def test_supports_many_languages(spark):
    texts = [
        generate_text(0, 30).translate(
            {code: 0x4E00 + 26 * n + code - 97 for code in range(97, 123)}
        )
        for n in range(501)
    ]
    learned_dictionaries = language.learn_dictionaries(
        documents(spark, [(n, text, f"x{n}") for n, text in enumerate(texts)])
    )
    assert len(learned_dictionaries) == 501
    assert [
        row.best_lang
        for row in collect_language_predictions(
            spark, texts[::250], learned_dictionaries
        )
    ] == ["x0", "x250", "x500"]


def test_handles_edge_case_rows(odd_docs):
    learned_dictionaries = language.learn_dictionaries(odd_docs)
    assert sorted(learned_dictionaries) == ["de", "en"]
    rows = language.identify_language(odd_docs, learned_dictionaries).collect()
    has_letter = [
        any(map(str.isalpha, text or "")) for _, text, *_ in make_edge_case_rows()
    ]
    assert (
        [row.best_lang != "und" for row in rows]
        == [row.score > 0 for row in rows]
        == has_letter
    )


def test_handles_empty_input(spark, no_docs, dictionaries):
    assert language.learn_dictionaries(no_docs) == {}
    assert collect_language_predictions(spark, ["some words"], {})[0].language == "und"
    assert language.identify_language(no_docs, dictionaries).collect() == []
