"""Quality filters with adaptive thresholds per language and source, using only built-in Spark functions.

Long words are normal in some languages, as are symbols on some sites. Each metric is therefore summarized in a quantile
sketch per language and source, and a document fails a rule if it is an outlier within its own group. Rules have no fixed
cutoff or floor. Thresholds are not fixed quantiles either, so a group without outliers loses no documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    map_from_entries,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from waferlens.llm import sketches
from waferlens.llm.corpus import (
    WORD_PATTERN,
    document_key,
    join_null_safe,
    evaluate_once,
    temp_column_name,
    with_struct_fields,
)
from waferlens.session import Scratch

GROUP_KEYS = ("lang", "source")
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 3
_TAIL_FRACTION = 0.01
# Grouping keys for each of the three levels that the sketches are rolled up to.
_KEYS_BY_LEVEL = {"group": GROUP_KEYS, "language": ("lang",), "corpus": ()}


@dataclass(frozen=True)
class QualityRule:
    """Rejects documents where the ratio of two metrics is unusually high, or also unusually low if ``two_sided``.

    ``is_share`` marks the ratio as a proportion: the numerator counts a subset of what the denominator counts.
    """

    name: str
    numerator: str
    denominator: str
    two_sided: bool = False
    is_share: bool = False

    def value(self, metrics: Column) -> Column:
        """Compute the ratio from a ``compute_text_metrics`` struct."""
        return try_divide(metrics[self.numerator], metrics[self.denominator])


DEFAULT_RULES = (
    QualityRule("word_length", "word_chars", "n_words", two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words"),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", is_share=True),
    QualityRule("repeated_words", "n_repeat_words", "n_words", is_share=True),
)


@dataclass(frozen=True)
class QualityPolicy:
    """The rules, their tolerance in spreads or standard errors, and the minimum group size for using its own sketch."""

    rules: Sequence[QualityRule] = DEFAULT_RULES
    spreads: float = 6.0
    min_documents: int = 100


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of counts computed over the full text, treating null as empty.

    ``word_chars`` counts code points in words, ``n_lines`` counts lines containing a word, and ``n_dup_lines`` counts
    those that duplicate an earlier line. ``n_repeat_words`` counts words covered by a repeated word trigram.
    ``base_failed`` flags texts that are too short or repetitive to be useful in any group.
    """
    text = coalesce(text, lit(""))

    def build_metrics_struct(
        words: Column, lines: Column, n_repeat_words: Column
    ) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": n_repeat_words,
        }
        metrics = {name: count.cast("long") for name, count in metrics.items()}
        is_repetitive = (
            100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * metrics["n_words"]
        )
        metrics["base_failed"] = (metrics["n_words"] < MIN_WORDS) | is_repetitive
        return struct(*(value.alias(name) for name, value in metrics.items()))

    def compute_from_words(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        return evaluate_once(
            lines,
            lambda lines: evaluate_once(
                _count_repeated_words(words),
                lambda count: build_metrics_struct(words, lines, count),
            ),
        )

    return evaluate_once(
        regexp_extract_all(text, lit(WORD_PATTERN), 0), compute_from_words
    )


def fit_thresholds(
    metrics_df: DataFrame,
    metrics: Column,
    scratch: Scratch,
    policy: QualityPolicy = QualityPolicy(),
) -> DataFrame:
    """Return ``limits``, a map from rule name to ``low`` and ``high`` thresholds, for each ``lang`` and ``source``.

    Thresholds are fitted on all documents that pass the base rules. A group with too few of them falls back to the
    merged sketches of its language, and then to those of the corpus. Three factors can widen the limits:

    - Spread: the distance from the median to the nearer quartile, which is robust to outliers on the other side.
    - Sampling noise: the score interval for a text of the group's lower-quartile length whose true ratio is at the
      quartile. Merged sketches use the median instead, since their quartile may reflect the style of another source.
    - Tails: the same interval, around the 1st and 99th percentiles of the values allowed by the first two factors.
    """
    entries = [
        struct(
            lit(rule.name).alias("rule"),
            lit(is_size).alias("is_size"),
            value.cast("double").alias("value"),
        )
        for rule in policy.rules
        for is_size, value in (
            (False, rule.value(metrics)),
            (True, metrics[rule.denominator]),
        )
    ]
    observations = metrics_df.filter(~metrics["base_failed"]).select(
        *GROUP_KEYS, inline(array(*entries))
    )
    group_sketches = sketches.build_sketch(
        observations, ["rule", "is_size", *GROUP_KEYS], col("value")
    )
    level = col("level")
    keys = ["rule", "level", *GROUP_KEYS]
    rollup_columns = {
        key: when(
            level.isin(
                [name for name in _KEYS_BY_LEVEL if key in _KEYS_BY_LEVEL[name]]
            ),
            col(key),
        )
        for key in GROUP_KEYS
    }
    level_sketches = group_sketches.withColumn(
        "level", explode(lit(list(_KEYS_BY_LEVEL)))
    ).withColumns(rollup_columns)
    merged_sketches = scratch.materialize(
        sketches.merge(level_sketches, [*keys, "is_size"])
    )
    limits = scratch.materialize(_compute_limits(merged_sketches, keys, policy))

    groups = limits.filter(level == "group").select("rule", *GROUP_KEYS)
    for name, level_keys in _KEYS_BY_LEVEL.items():
        is_eligible = (level == name) & (
            (col("documents") >= policy.min_documents) | (level == "corpus")
        )
        level_limits = limits.filter(is_eligible).select(
            "rule", *level_keys, struct("low", "high").alias(name)
        )
        groups = join_null_safe(groups, level_limits, ["rule", *level_keys])
    entry = struct("rule", coalesce(*_KEYS_BY_LEVEL))
    return groups.groupBy(*GROUP_KEYS).agg(
        map_from_entries(collect_list(entry)).alias("limits")
    )


def evaluate_quality(
    docs: DataFrame,
    policy: QualityPolicy = QualityPolicy(),
    store: Scratch | None = None,
) -> DataFrame:
    """Drop ``text`` and add the ``compute_text_metrics`` fields, the names of the ``failed_rules``, and a ``kept`` flag.

    A null language or source forms its own group. Null or empty texts fail the base rules. Thresholds are inclusive.
    Duplicate rows are all counted and preserved, and empty input gives empty output. The new columns overwrite existing
    columns with the same names. The result is backed by tables materialized in ``store``.
    """
    store = store or Scratch(docs.sparkSession)
    metrics_col = temp_column_name()
    limits_col = temp_column_name()
    metrics_df = store.materialize(
        docs.withColumn(metrics_col, compute_text_metrics(col("text"))).drop("text")
    )
    with Scratch(docs.sparkSession) as scratch:
        thresholds = store.materialize(
            fit_thresholds(metrics_df, col(metrics_col), scratch, policy)
        )
    joined = join_null_safe(
        metrics_df, thresholds.withColumnRenamed("limits", limits_col), GROUP_KEYS
    )
    evaluated = with_struct_fields(
        with_struct_fields(joined, col(metrics_col)),
        _evaluate_rules(col(metrics_col), col(limits_col), policy),
    )
    return evaluated.drop(metrics_col, limits_col)


def drop_low_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unmodified. An anti-join is far cheaper than recomputing metrics."""
    key_col = temp_column_name()
    keyed_docs = docs.withColumn(key_col, document_key())
    with Scratch(docs.sparkSession) as scratch:
        rejected = evaluate_quality(
            keyed_docs.select(key_col, *GROUP_KEYS, "text"), policy, scratch
        ).filter("NOT kept")
        rejected = Scratch(docs.sparkSession).materialize(
            rejected.select(key_col, *GROUP_KEYS).distinct()
        )
    return join_null_safe(
        keyed_docs, rejected, [key_col, *GROUP_KEYS], "left_anti"
    ).drop(key_col)


def _compute_limits(
    sketch_df: DataFrame, keys: Sequence[str], policy: QualityPolicy
) -> DataFrame:
    """Compute the ``low`` and ``high`` limits for each key from its sketches, along with its ``documents`` count."""
    ratios = sketch_df.filter("NOT is_size")
    median = col("median")
    sizes = sketches.estimate_quantiles(
        sketch_df.filter("is_size"), keys, {"size": 0.25}
    ).withColumnRenamed("n", "documents")
    quartiles = join_null_safe(
        sketches.estimate_quantiles(
            ratios, keys, {"lower": 0.25, "median": 0.5, "upper": 0.75}
        ),
        sizes,
        keys,
    )
    is_share = (
        col("rule")
        .isin([rule.name for rule in policy.rules if rule.is_share])
        .cast("int")
    )
    is_two_sided = col("rule").isin(
        [rule.name for rule in policy.rules if rule.two_sided]
    )

    def compute_score_bound(ratio: Column, sign: int) -> Column:
        """Return one bound of the score interval: Wilson for a proportion, or its Poisson counterpart for a rate."""
        weight = policy.spreads**2 / col("size")
        variance = greatest(ratio * (1 - is_share * ratio), lit(0.0))
        return (
            ratio + weight / 2 + sign * sqrt(variance * weight + weight**2 / 4)
        ) / (1 + is_share * weight)

    def widen_limits(
        low: Column, high: Column, low_quantile: Column, high_quantile: Column
    ) -> list[Column]:
        low = when(
            is_two_sided, least(low, compute_score_bound(low_quantile, -1))
        ).otherwise(0.0)
        return [
            low.alias("low"),
            greatest(high, compute_score_bound(high_quantile, 1)).alias("high"),
        ]

    margin = policy.spreads * least(col("upper") - median, median - col("lower"))
    reference_ratios = [
        when(col("level") == "group", col(name)).otherwise(median)
        for name in ("lower", "upper")
    ]
    initial_limits = quartiles.select(
        *keys,
        "documents",
        "size",
        *widen_limits(median - margin, median + margin, *reference_ratios),
    )
    inliers = join_null_safe(ratios, initial_limits, keys).filter(
        sketches.estimate_bucket_value().between(col("low"), col("high"))
    )
    tails = sketches.estimate_quantiles(
        inliers,
        initial_limits.columns,
        {"bottom": _TAIL_FRACTION, "top": 1 - _TAIL_FRACTION},
    )
    return tails.select(
        *keys, "documents", *widen_limits(*map(col, ("low", "high", "bottom", "top")))
    )


def _evaluate_rules(metrics: Column, limits: Column, policy: QualityPolicy) -> Column:
    def get_name_if_failed(rule: QualityRule) -> Column:
        bounds = try_element_at(limits, lit(rule.name))
        return when(
            ~rule.value(metrics).between(bounds["low"], bounds["high"]), rule.name
        )

    failed_rules = array_compact(array(*map(get_name_if_failed, policy.rules)))
    return struct(
        failed_rules.alias("failed_rules"),
        (~metrics["base_failed"] & (size(failed_rules) == 0)).alias("kept"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by a repeated n-gram. Sorting makes duplicates adjacent, so this is O(n log n) in word count."""

    def build_ngram(_: Column, start: Column) -> Column:
        phrase = concat_ws(
            " ", *(get(words, start + offset) for offset in range(_WINDOW_WORDS))
        )
        return struct(phrase.alias("phrase"), start.alias("start"))

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["phrase"].isin(
                get(sorted_ngrams, index - 1)["phrase"],
                get(sorted_ngrams, index + 1)["phrase"],
            )

        starts = F.filter(sorted_ngrams, is_duplicate)["start"]
        positions = transform(
            starts,
            lambda start: array(*(start + offset for offset in range(_WINDOW_WORDS))),
        )
        return size(array_distinct(flatten(positions)))

    start_words = F.slice(words, 1, greatest(size(words) - (_WINDOW_WORDS - 1), lit(0)))
    return evaluate_once(
        sort_array(transform(start_words, build_ngram)), count_covered_words
    )
