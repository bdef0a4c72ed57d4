import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    words,
)
from tests.support.tables import assert_same_rows, make_df, records
from waferlens.llm import quality, queries, sketches
from waferlens.session import Scratch

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def measures(doc_id, text):
    tokens = words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        *counts,
        n_repeat_words,
        len(tokens) < 50 or 100 * n_repeat_words > 50 * len(tokens),
    )


def reference_thresholds(values, denominators, rule, uses_own_group):
    """Compute thresholds from exact quantiles, solving the score interval's quadratic equation for its bounds."""
    q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75], method="inverted_cdf")
    weight = 36 / np.quantile(denominators, 0.25, method="inverted_cdf")

    def widen_bounds(low, high, low_ratio, high_ratio):
        intervals = [
            np.roots([1 + rule.is_share * weight, -2 * ratio - weight, ratio**2])
            for ratio in (low_ratio, high_ratio)
        ]
        return min(low, *intervals[0]) * rule.two_sided, max(high, *intervals[1])

    max_deviation = 6 * min(q3 - median, median - q1)
    low, high = widen_bounds(
        median - max_deviation,
        median + max_deviation,
        *((q1, q3) if uses_own_group else (median, median)),
    )
    inliers = [value for value in values if low <= value <= high]
    return widen_bounds(
        low, high, *np.quantile(inliers, [0.01, 0.99], method="inverted_cdf")
    )


def collect_thresholds(docs):
    metrics_df = docs.select(
        *quality.GROUP_KEYS, quality.compute_text_metrics(col("text")).alias("measures")
    )
    thresholds_df = quality.fit_thresholds(
        metrics_df, col("measures"), Scratch(docs.sparkSession)
    )
    return {(row.lang, row.source): row.limits for row in thresholds_df.collect()}


def generate_tabular_text(seed):
    return generate_text(seed, 120).replace(" ", "| ")


def test_metrics_match_reference_for_edge_case_and_repetitive_texts(spark, odd_docs):
    rng = random.Random(0)
    texts = ["".join(rng.choices("aab#  \n", k=rng.randrange(300))) for _ in range(200)]
    docs = odd_docs.unionByName(documents(spark, texts), allowMissingColumns=True)
    expected = [
        measures(*row[:2]) for row in [*make_edge_case_rows(), *enumerate(texts)]
    ]
    assert_same_rows(quality.evaluate_quality(docs).select(METRIC_COLUMNS), expected)


def test_rejects_only_low_quality_sample_documents(spark, sample_dir):
    rows = queries.document_quality(spark, sample_dir).collect()
    expected = [
        measures(doc.doc_id, doc.text) for doc in records(sample_dir, "documents")
    ]
    assert_same_rows([row[:7] for row in rows], expected)
    is_high_quality = {
        label.doc_id: label.quality == 1 for label in records(sample_dir, "labels")
    }
    assert all(
        row.kept == (is_high_quality[row.doc_id] and not row.base_failed)
        for row in rows
        if row.doc_id in is_high_quality
    )


def test_thresholds_are_per_group_with_fallback_for_small_groups(spark):
    rows = [(n, generate_text(n, 120), "en", "news") for n in range(60)]
    rows += [(100 + n, generate_tabular_text(n), "en", None) for n in range(20)]
    rows += [(200 + n, generate_tabular_text(n), "de", f"site{n}") for n in range(20)]
    outliers = [
        (300, generate_tabular_text(0), "en", "news"),
        (301, generate_tabular_text(0), "en", "tiny"),
        (302, generate_tabular_text(0), None, "x"),
    ]
    docs = documents(spark, rows + outliers)
    policy = quality.QualityPolicy(min_documents=15)

    rejected_df = quality.evaluate_quality(docs, policy).where("NOT kept")
    assert_same_rows(
        rejected_df.select("doc_id", "failed_rules"),
        [(row[0], ["symbols"]) for row in outliers],
    )
    accepted_df = quality.drop_low_quality(docs.repartition(5), policy)
    assert_same_rows(accepted_df, documents(spark, rows))
    assert not re.search(
        "Python|Pandas|Arrow",
        get_physical_plan(accepted_df) + get_physical_plan(rejected_df),
    )


def test_mostly_symbol_free_groups_get_thresholds_from_tail_quantiles(spark):
    def make_text(n, max_symbols):
        return generate_text(n, 200).replace(
            " ", "# ", (n % 10 == 0) * max_symbols * n // 100
        )

    rows = [
        (n, make_text(n, max_symbols), "en", str(max_symbols))
        for max_symbols in (0, 8, 30)
        for n in range(100)
    ]
    thresholds = collect_thresholds(documents(spark, rows))
    no_symbols_limit, few_symbols_limit, many_symbols_limit = (
        thresholds["en", source]["symbols"].high for source in ("0", "8", "30")
    )
    assert (
        1.2 * no_symbols_limit < few_symbols_limit
        and 1.2 * few_symbols_limit < many_symbols_limit
    )


def test_thresholds_and_filter_results_match_exact_quantile_reference(spark):
    rng, rows = random.Random(1), []
    groups = [
        ("en", "a", 150, 9),
        ("en", "b", 110, 150),
        ("en", "c", 30, 9),
        ("de", "a", 20, 9),
    ]
    for lang, source, count, symbol_scale in groups:
        for n in range(count):
            text = generate_text(n, rng.randint(60, 400), lang).replace(
                " ", "## ", int(symbol_scale * rng.paretovariate(1) - symbol_scale)
            )
            rows.append(
                (
                    len(rows),
                    text
                    + f"\n{generate_text(n, 12, lang)}"
                    * int(rng.paretovariate(1.5) - 1),
                    lang,
                    source,
                )
            )
    thresholds = collect_thresholds(documents(spark, rows))
    results = quality.evaluate_quality(documents(spark, rows)).collect()

    eligible_rows = [row for row in results if not row.base_failed]
    margins = {}
    for (lang, source), rule in itertools.product(thresholds, quality.DEFAULT_RULES):
        lang_rows = [row for row in eligible_rows if row.lang == lang]
        group_rows = [row for row in lang_rows if row.source == source]
        baseline_rows = next(
            candidate
            for candidate in (group_rows, lang_rows, eligible_rows)
            if len(candidate) >= 100
        )
        numerators, denominators = np.array(
            [(row[rule.numerator], row[rule.denominator]) for row in baseline_rows]
        ).T
        low, high = reference_thresholds(
            numerators / denominators, denominators, rule, baseline_rows is group_rows
        )
        # The sketch errors of the median and a quartile are both scaled by the spread multiplier.
        tolerance = sketches.RELATIVE_ERROR * (
            3 * high + 13 * np.median(numerators / denominators)
        )
        assert thresholds[lang, source][rule.name] == pytest.approx(
            (low, high), abs=tolerance
        )
        for row in group_rows:
            value = row[rule.numerator] / row[rule.denominator]
            margin = (
                min(high - value, value - low if rule.two_sided else np.inf) / tolerance
            )
            margins[row.doc_id] = min(margin, margins.get(row.doc_id, np.inf))
    unambiguous_rows = [row for row in eligible_rows if abs(margins[row.doc_id]) > 1]
    assert [row.kept for row in unambiguous_rows] == [
        margins[row.doc_id] > 0 for row in unambiguous_rows
    ]
    assert (
        len(unambiguous_rows) > 0.9 * len(eligible_rows)
        and sum(not row.kept for row in unambiguous_rows) > 3
    )


def test_filter_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    accepted_df = quality.drop_low_quality(odd_docs)
    assert accepted_df.columns == odd_docs.columns
    assert_same_rows(
        accepted_df.select("doc_id", "text"),
        [row[:2] for row in make_edge_case_rows() if not measures(*row[:2])[-1]],
    )
    assert (
        quality.evaluate_quality(no_docs).collect()
        == quality.drop_low_quality(no_docs).collect()
        == []
    )


def test_merged_sketches_estimate_quantiles_within_relative_error(spark):
    values = np.concatenate(
        [np.zeros(500), np.random.default_rng(0).lognormal(0, 3, 4500)]
    )
    df = make_df(
        spark,
        [(n % 7, value) for n, value in enumerate([*values.tolist(), None])],
        "part int, x double",
    )
    probabilities = {"low": 0.05, "middle": 0.5, "high": 0.99}
    estimated = sketches.estimate_quantiles(
        sketches.build_sketch(df, ["part"], col("x")), [], probabilities
    ).first()
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert estimated.n == 5000 and estimated[1:] == pytest.approx(
        tuple(exact), rel=sketches.RELATIVE_ERROR
    )
