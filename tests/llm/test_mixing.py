import itertools
import random
from collections import Counter

import pytest

from tests.llm.support import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    words,
)
from tests.support.tables import make_df, records
from waferlens.llm import mixing, queries

TARGET_WEIGHTS = {
    "source": {"hot": 1, "a": 1, "b": 2},
    "lang": {"en": 3, "de": 2},
    "topic": {"x": 1, None: 1},
}


@pytest.fixture(scope="module")
def corpus(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(20_000):
        source = rng.choice(["hot", "hot", "hot", "a", "b"])
        lang = rng.choice(["en", "en", "de"] if source == "hot" else ["en", "de"])
        rows.append(
            (
                doc_id,
                "",
                source,
                lang,
                rng.choice(["x", "y", None]),
                rng.randint(1, 200),
            )
        )
    return make_df(
        spark,
        rows,
        "doc_id bigint, text string, source string, lang string, topic string, n_tokens bigint",
    )


def sum_tokens_by(rows, key_fn, weight_col):
    totals = Counter()
    for row in rows:
        totals[key_fn(row)] += row.n_tokens * row[weight_col]
    return totals


def test_expected_and_sampled_marginals_match_targets(corpus):
    mixed_df = mixing.sample_mixture(corpus, 0.3, TARGET_WEIGHTS)
    rows = mixed_df.collect()
    token_budget = 0.3 * sum(row.n_tokens for row in rows)
    for dimension, target in TARGET_WEIGHTS.items():
        expected = {
            value: token_budget * weight / sum(target.values())
            for value, weight in target.items()
        }
        for weight_col, tolerance in (("probability", 1e-4), ("sampled", 0.06)):
            actual = sum_tokens_by(
                rows,
                lambda row: row[dimension] if row[dimension] in target else None,
                weight_col,
            )
            assert actual == pytest.approx(expected, rel=tolerance)
    assert "Exchange hashpartitioning" not in get_physical_plan(mixed_df)


def test_raking_preserves_odds_ratios(corpus):
    rows = (
        mixing.sample_mixture(corpus, 0.05, TARGET_WEIGHTS)
        .filter("topic = 'x'")
        .collect()
    )
    probs = {(row.source, row.lang): row.probability for row in rows}
    for source_a, source_b in itertools.combinations(TARGET_WEIGHTS["source"], 2):
        assert probs[source_a, "en"] * probs[source_b, "de"] == pytest.approx(
            probs[source_a, "de"] * probs[source_b, "en"]
        )


def test_scarce_class_is_fully_sampled_and_unlisted_class_is_excluded(corpus):
    rows = mixing.sample_mixture(
        corpus, 0.5, {"source": {"hot": 1, "a": 9, "absent": 5}}
    ).collect()
    probs = {row.source: row.probability for row in rows}
    assert (probs["a"], probs["b"]) == (pytest.approx(1), 0)
    assert sum(row.n_tokens * row.probability for row in rows) == pytest.approx(
        sum(row.n_tokens for row in rows) / 2
    )


def test_infeasible_targets_are_reported(spark):
    token_counts_df = make_df(
        spark,
        [("a", "en", 100), ("b", "de", 100)],
        "source string, lang string, n_tokens bigint",
    )
    targets = {"source": {"a": 4, "b": 1}, "lang": {"en": 1, "de": 4}}
    assert mixing.calibrate_mixture(token_counts_df, targets, 0.2).error > 0.5
    with pytest.raises(mixing.InfeasibleTargetsError, match="60.0%"):
        mixing.sample_mixture(token_counts_df, 0.2, targets)


@pytest.mark.parametrize("stray_tokens", [0, 3], ids=["only", "nearly only"])
def test_monolingual_sources_meet_default_targets(spark, corpus, stray_tokens):
    rows = [(n, "", f"site{n}", "de" if n == 0 else "en", "x", 1000) for n in range(10)]
    rows += [
        (10 + n, "", f"site{n}", "en" if n == 0 else "de", "x", stray_tokens)
        for n in range(10)
    ]
    mixed_df = mixing.sample_mixture(
        spark.createDataFrame(rows, corpus.schema), 0.5, tolerance=1e-6
    ).selectExpr("*", "1 AS whole")
    before, after = (
        sum_tokens_by(mixed_df.collect(), lambda row: row.lang, weight_col)
        for weight_col in ("whole", "probability")
    )
    assert after["de"] / after["en"] == pytest.approx(
        (before["de"] / before["en"]) ** 0.7, rel=1e-4
    )
    assert after.total() == pytest.approx(before.total() / 2)


def test_sample_depends_on_seed_but_not_partitioning(corpus):
    def get_sampled_ids(docs, seed):
        return {
            row.doc_id
            for row in mixing.sample_mixture(docs, 0.3, TARGET_WEIGHTS, seed)
            .filter("sampled")
            .collect()
        }

    assert (
        get_sampled_ids(corpus, 1)
        == get_sampled_ids(corpus.repartition(7), 1)
        != get_sampled_ids(corpus, 2)
    )


def test_rare_values_are_pooled_into_one_class(corpus):
    targets = mixing.compute_tempered_targets(
        mixing.sum_tokens_by_dimensions(corpus), exponent=0, classes=1
    )
    assert targets["source"] == {"hot": 1, None: 1}


def test_high_cardinality_sources_meet_individual_targets(spark, corpus):
    rows = [(n, "", f"site{n}", "en", "x", 1_000_000 // n) for n in range(1, 1001)]
    mixed_rows = mixing.sample_mixture(
        spark.createDataFrame(rows, corpus.schema), 0.1
    ).collect()
    scale = (
        0.1
        * sum(row.n_tokens for row in mixed_rows)
        / sum(row.n_tokens**0.7 for row in mixed_rows)
    )
    assert len(mixed_rows) == len(rows)
    assert [row.probability for row in mixed_rows] == pytest.approx(
        [scale * row.n_tokens**-0.3 for row in mixed_rows]
    )


def test_calibration_materializes_only_non_empty_cells(spark):
    token_counts_df = make_df(
        spark,
        [(f"v{n}", f"v{n}", 10) for n in range(2100)],
        "source string, lang string, n_tokens bigint",
    )
    uniform_weights = {f"v{n}": 1 for n in range(2100)}
    rows = mixing.calibrate_mixture(
        token_counts_df, {"source": uniform_weights, "lang": uniform_weights}, 0.5
    ).probabilities.collect()
    assert [row.probability for row in rows] == pytest.approx([0.5] * 2100)


@pytest.mark.parametrize(
    "share", [0.1, 0.38], ids=["no cell whole", "some cells whole"]
)
def test_raking_matches_reference_iterative_proportional_fitting(corpus, share):
    rows = (
        mixing.sample_mixture(corpus, share, TARGET_WEIGHTS)
        .selectExpr("*", "1 AS whole")
        .collect()
    )

    def get_cell_key(row):
        return tuple(
            row[dimension] if row[dimension] in target else None
            for dimension, target in TARGET_WEIGHTS.items()
        )

    cell_tokens = sum_tokens_by(rows, get_cell_key, "whole")
    factors = dict.fromkeys(cell_tokens, 1.0)
    for _, (dim_index, target) in itertools.product(
        range(2000), enumerate(TARGET_WEIGHTS.values())
    ):
        for value, weight in target.items():
            cells = [cell for cell in cell_tokens if cell[dim_index] == value]
            marginal = sum(cell_tokens[cell] * min(factors[cell], 1) for cell in cells)
            for cell in cells:
                factors[cell] *= (
                    share
                    * cell_tokens.total()
                    * weight
                    / sum(target.values())
                    / marginal
                )
    expected = {cell: min(factor, 1) for cell, factor in factors.items()}
    assert {get_cell_key(row): row.probability for row in rows} == pytest.approx(
        expected, rel=1e-4
    )
    assert (1 in expected.values()) == (share > 0.3)


def test_topics_are_learned_from_text_regardless_of_partitioning(spark):
    # Each synthetic subject mixes its own vocabulary with common words.
    def make_text(n):
        subject_words = [
            f"{n % 3}subj{word}" for word in random.Random(n).choices(range(40), k=50)
        ]
        return " ".join([*subject_words, generate_text(n, 100)])

    docs = documents(spark, [make_text(n) for n in range(300)])
    rows = sorted(mixing.with_tokens_and_topic(docs).collect())
    counts = Counter((row.topic, row.doc_id % 3) for row in rows)
    assert (
        sum(
            max(counts[topic, subject] for subject in range(3))
            for topic in {row.topic for row in rows}
        )
        >= 290
    )
    assert sorted(mixing.with_tokens_and_topic(docs.repartition(7)).collect()) == rows


@pytest.mark.parametrize(
    "dropped, prefix",
    [([], "own"), (["topic"], "topic-")],
    ids=["given topics", "learnt topics"],
)
def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, dropped, prefix):
    rows = mixing.sample_mixture(
        mixing.with_tokens_and_topic(odd_docs.drop(*dropped)), 1.0
    ).collect()
    assert [(row.doc_id, row.n_tokens) for row in rows] == [
        (row[0], len(words(row[1]))) for row in make_edge_case_rows()
    ]
    non_empty_cells = {
        (row.source, row.lang, row.topic) for row in rows if row.n_tokens
    }
    assert all(
        row.sampled == ((row.source, row.lang, row.topic) in non_empty_cells)
        for row in rows
    )
    assert all(row.topic.startswith(prefix) and row.cell == "own" for row in rows)
    assert (
        mixing.sample_mixture(mixing.with_tokens_and_topic(no_docs), 0.5).collect()
        == []
    )


def test_sample_documents_are_rebalanced_by_language(spark, sample_dir):
    rows = (
        queries.mix_documents(spark, sample_dir).selectExpr("*", "1 AS whole").collect()
    )
    assert len(rows) == len(records(sample_dir, "documents"))
    before, after = (
        sum_tokens_by(rows, lambda row: row.lang, weight_col)
        for weight_col in ("whole", "probability")
    )
    scale = (
        queries.TOKEN_FRACTION
        * before.total()
        / sum(count**0.7 for count in before.values())
    )
    assert after == pytest.approx(
        {lang: scale * count**0.7 for lang, count in before.items()}, rel=0.01
    )
