"""Lexicon-based toxicity scoring that tolerates misspellings and down-weights quoted text.

The lexicon is learned from labelled documents in any language, along with an allowlist of benign words that resemble
its terms. ``abuse_evidence`` extracts features from a text's matches, and logistic regression gives the probability.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from types import MappingProxyType

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, sqrt

from waferlens.llm.abuse_evidence import ToxicityFeatureExtractor, distinct_words
from waferlens.llm.batches import count_words, map_texts
from waferlens.llm.fuzzy import FuzzyLexicon
from waferlens.llm.shortlists import sample_by_hash
from waferlens.session import Scratch

# Coefficients for `ToxicityFeatureExtractor.features` when there are no labels. One plain match is not enough to flag
# a text, but two matches, or one directed at the reader, are.
PRIOR_COEFFICIENTS = (-4.0, 3.0, 2.0, -0.7, 1.5, 2.0, 0.5)

_PRIOR_STRENGTH = 0.05
_MIN_PRECISION = 0.4
_MIN_WEIGHT = 0.1
_MAX_NEWTON_STEPS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """Lowercase terms with weights up to 1, an allowlist of words exempt from fuzzy matching, and the coefficients."""

    terms: Mapping[str, float]
    innocent_words: frozenset[str] = frozenset()
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Mapping[str, float] = MappingProxyType({}),
    max_examples: int = 50_000,
) -> ToxicityModel:
    """Fit a model on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    At most ``max_examples`` ids are sampled by hash, which bounds the data broadcast and collected. If an id has
    multiple labels or texts, the maximum of each is used. Examples are deduplicated by text and label. Null ids and
    labels are ignored. With no examples, the model contains only the ``known_terms`` and the prior
    coefficients.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = sample_by_hash(valid_labels, "doc_id", max_examples)
    examples = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    examples = examples.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))

    with Scratch(docs.sparkSession) as scratch:
        examples = scratch.materialize(
            examples.groupBy("text", "toxic").agg(F.min("doc_id").alias("doc_id"))
        )
        by_label = count_words(examples, distinct_words, ["toxic"])
        n_toxic, n_clean = (
            F.sum(col("n") * indicator)
            for indicator in (col("toxic"), 1 - col("toxic"))
        )
        word_counts = scratch.materialize(
            by_label.groupBy("word").agg(n_toxic.alias("toxic"), n_clean.alias("clean"))
        )
        terms = _learn_terms(examples, word_counts) | dict(known_terms)
        model = ToxicityModel(terms, _innocent_words(word_counts, terms))
        features = _map_features(
            examples, model, lambda matrix: pa.array(matrix.tolist()), "array<double>"
        )
        train_table = (
            examples.select("doc_id", "toxic", features.alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )

    features = np.reshape(
        train_table["features"].to_pylist(), (-1, len(PRIOR_COEFFICIENTS))
    )
    return ToxicityModel(
        terms,
        model.innocent_words,
        _fit_logistic(features, train_table["toxic"].to_numpy()),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``toxicity``, a score from 0 to 1 computed solely from the row's full ``text``.

    Null and empty texts score the same as a text with no matches. Rows are processed independently with no shuffle, so
    duplicates are kept and empty input gives empty output.
    """
    return docs.withColumn("toxicity", _predict_probability(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``, with their columns unchanged."""
    return docs.filter(_predict_probability(docs, model) < threshold)


def _predict_probability(docs: DataFrame, model: ToxicityModel) -> Column:
    coefficients = np.array(model.coefficients)
    return _map_features(
        docs,
        model,
        lambda features: pa.array(_sigmoid(features @ coefficients)),
        "double",
    )


def _map_features(
    docs: DataFrame,
    model: ToxicityModel,
    transform: Callable[[np.ndarray], pa.Array],
    return_type: str,
) -> Column:
    extractor_bc = docs.sparkSession.sparkContext.broadcast(
        ToxicityFeatureExtractor(model.terms, model.innocent_words)
    )
    return map_texts(
        docs.sparkSession,
        lambda: lambda texts: transform(extractor_bc.value.features(texts)),
        return_type,
    )


def _learn_terms(examples: DataFrame, word_counts: DataFrame) -> dict[str, float]:
    """Return the words reliably associated with toxic documents, weighted by how many of those they explain.

    Each toxic document splits one unit of credit among its candidate words, in proportion to their toxic document
    frequency. Words that only co-occur with a real term, or happen to appear in a heavily duplicated document, thus get
    little credit each and are outweighed by any clean documents containing them. Every candidate is scored. The minimum
    weight requires 1/9 of a unit of credit, so there are at most nine terms per toxic document.
    """
    n = col("toxic") + col("clean")
    n_toxic = col("toxic")
    # Lower bound of the Wilson score interval with z = 2.
    precision = (n_toxic + 2 - 2 * sqrt(n_toxic * col("clean") / n + 1)) / (n + 4)
    candidates = word_counts.filter(precision >= _MIN_PRECISION).select(
        "word", "toxic", "clean"
    )

    def extract_words(texts: pa.Array) -> pa.Array:
        words, offsets = distinct_words(texts)
        return pa.ListArray.from_arrays(offsets, words)

    words_col = map_texts(examples.sparkSession, lambda: extract_words, "array<string>")
    toxic_docs = examples.filter("toxic = 1").select("doc_id", words_col.alias("words"))
    occurrences = toxic_docs.select("doc_id", explode("words").alias("word")).join(
        candidates, "word"
    )
    credit_df = occurrences.withColumn(
        "credit", n_toxic / F.sum(n_toxic).over(Window.partitionBy("doc_id"))
    )
    weight = F.round(F.sum("credit") / (F.sum("credit") + F.max("clean") + 1), 6)
    return dict(
        credit_df.groupBy("word")
        .agg(weight.alias("weight"))
        .filter(col("weight") >= _MIN_WEIGHT)
        .collect()
    )


def _innocent_words(
    word_counts: DataFrame, terms: Mapping[str, float]
) -> frozenset[str]:
    """Return the words that fuzzy-match a term but occur in at least as many clean documents as toxic ones."""

    def make_matcher() -> Callable[[pa.Array], pa.Array]:
        nearest = FuzzyLexicon(terms).nearest
        return lambda words: pa.array(
            [word not in terms and bool(nearest(word)) for word in words.to_pylist()]
        )

    allowlist = word_counts.filter("clean >= toxic").filter(
        map_texts(word_counts.sparkSession, make_matcher, "boolean", "word")
    )
    return frozenset(allowlist.select("word").toArrow()["word"].to_pylist())


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression with damped Newton steps.

    L2 regularisation towards the prior keeps the coefficients bounded on separable or single-class data.
    """
    coefficients = prior = np.array(PRIOR_COEFFICIENTS)
    for _ in range(_MAX_NEWTON_STEPS):
        predicted = _sigmoid(features @ coefficients)
        gradient = features.T @ (labels - predicted) - _PRIOR_STRENGTH * (
            coefficients - prior
        )
        hessian = (
            features.T * predicted * (1 - predicted)
        ) @ features + _PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients + step / max(1.0, 2 * np.abs(step).max())
    return tuple(coefficients.round(6).tolist())


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
