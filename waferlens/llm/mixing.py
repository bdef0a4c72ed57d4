"""Sample a corpus to match target mixture weights using iterative proportional fitting (raking).

Tokens are aggregated by source, language and topic. The totals are raked against all targets jointly to get a sampling
probability for each combination. Documents are then sampled within their partitions, and are shuffled only if the
probability table is too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    count_if,
    desc,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    xxhash64,
)

from waferlens.llm.corpus import WORD_PATTERN, join_null_safe, temp_column_name
from waferlens.llm.raking import rake
from waferlens.llm.topics import assign_topics, fit_topics
from waferlens.session import Scratch

# Maps column name -> value -> weight. The None key covers nulls and all unlisted values.
Targets = Mapping[str, Mapping[str | None, float]]

DIMENSIONS = ("source", "lang", "topic")
DEFAULT_SMOOTHING_EXPONENT = 0.7


class InfeasibleTargetsError(ValueError):
    """Raised when no sample can meet all targets, e.g. when a source is requested but its only language is excluded."""


@dataclass(frozen=True)
class Mixture:
    """Sampling probabilities for each combination of classes.

    ``classes`` maps each key column of ``probabilities`` to the expression that computes that key for a document.
    ``error`` is the largest difference between a class's expected and target token counts, as a fraction of the budget.
    It is close to 0 unless the targets conflict.
    """

    classes: Mapping[str, Column]
    probabilities: DataFrame
    error: float


def with_tokens_and_topic(docs: DataFrame) -> DataFrame:
    """Add or replace ``n_tokens``, the word count of ``text``, treating null as empty.

    An existing ``topic`` column is preserved. Otherwise, topics are fitted on these documents and assigned to them.
    """
    if "topic" not in map(str.lower, docs.columns):
        return assign_topics(docs, fit_topics(docs))
    return docs.withColumn(
        "n_tokens",
        regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN)).cast("long"),
    )


def sum_tokens_by_dimensions(
    docs: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Sum ``n_tokens`` grouped by ``dimensions``, dropping groups with no tokens."""
    return (
        docs.groupBy(*dimensions)
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .filter("n_tokens > 0")
    )


def compute_tempered_targets(
    token_counts: DataFrame, classes: int, exponent: float = DEFAULT_SMOOTHING_EXPONENT
) -> Targets:
    """Weight each value by its token count raised to ``exponent``: 1 keeps the corpus distribution, 0 makes it uniform.

    Intended as a starting point for hand-tuned targets. Only the top ``classes`` values of each dimension are listed;
    the rest are pooled with nulls under the None key.
    """
    total = token_counts.agg(F.sum("n_tokens")).first()[0] or 0
    targets = {}
    for dimension in token_counts.drop("n_tokens").columns:
        non_null_counts = sum_tokens_by_dimensions(
            token_counts.filter(col(dimension).isNotNull()), [dimension]
        )
        tokens = dict(
            non_null_counts.orderBy(desc("n_tokens"), dimension).take(classes)
        )
        tokens[None] = total - sum(tokens.values())
        targets[dimension] = {
            value: count**exponent for value, count in tokens.items() if count
        }
    return targets


def calibrate_mixture(
    token_counts: DataFrame, targets: Targets | None, token_share: float
) -> Mixture:
    """Fit probabilities that sample ``token_share`` of all tokens in expectation, split according to ``targets``.

    ``token_counts`` is the output of ``sum_tokens_by_dimensions``. Sampling is without replacement: a class with fewer
    tokens than its target is included in full, and the shortfall is redistributed to the other classes of its
    dimension. Classes without a weight are excluded.

    Without ``targets``, every distinct value, including null, is a class. The budget is split across languages in
    proportion to their token counts raised to ``DEFAULT_SMOOTHING_EXPONENT``, then likewise across each language's
    sources, and so on. The marginals of this allocation become the targets, so they are feasible regardless of how the
    dimensions are correlated.
    """
    if not 0 < token_share <= 1:
        raise ValueError("token_share must be above 0 and at most 1")
    resolved_targets = targets or dict.fromkeys(
        sorted(token_counts.drop("n_tokens").columns, key=lambda name: name != "lang")
    )
    classes = {
        temp_column_name(): _get_class_column(dimension, target)
        for dimension, target in resolved_targets.items()
    }
    spark = token_counts.sparkSession
    keys = list(classes)

    with Scratch(spark) as scratch:
        cells = scratch.materialize(
            sum_tokens_by_dimensions(token_counts.withColumns(classes), keys)
        )
        weights = {
            key: _weight(key, target)
            for key, target in zip(keys, resolved_targets.values())
        }
        is_eligible = array_min(array(*weights.values())) > 0
        n_eligible, total = cells.agg(count_if(is_eligible), F.sum("n_tokens")).first()
        if not n_eligible:
            zero_probabilities = cells.select(*keys, lit(0.0).alias("probability"))
            return Mixture(classes, Scratch(spark).materialize(zero_probabilities), 0.0)

        cells_with_quotas = cells = cells.filter(is_eligible)
        budget = token_share * total
        allocation = (
            None
            if targets
            else _allocate_nested_quotas(cells, weights, budget, scratch)
        )
        for key in keys:
            if targets:
                quotas = _allocate_budget(
                    sum_tokens_by_dimensions(cells, [key]).withColumn(
                        "budget", lit(budget)
                    ),
                    weights[key],
                    [],
                )
            else:
                quotas = allocation.groupBy(key).agg(F.sum("quota").alias("quota"))
            cells_with_quotas = join_null_safe(
                cells_with_quotas,
                quotas.select(key, col("quota").alias(f"quota{key}")),
                [key],
            )
        return Mixture(
            classes, *rake(scratch.materialize(cells_with_quotas), keys, budget)
        )


def draw_sample(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add or replace each document's ``probability`` and ``sampled`` flag.

    Sampling uses a hash of the seed and the nullable ``doc_id`` and ``text`` columns. It is deterministic across retries
    and partitionings, and duplicate rows get the same result. Combinations with no tokens have probability 0.
    """
    random_col = temp_column_name()
    uniform = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 11) / float(
        1 << 53
    )
    join_conditions = [
        class_expr.eqNullSafe(col(key)) for key, class_expr in mixture.classes.items()
    ]
    joined = (
        docs.drop("probability")
        .withColumn(random_col, uniform)
        .join(mixture.probabilities, join_conditions, "left")
    )
    probability = coalesce("probability", lit(0.0))
    output_columns = {
        "probability": probability,
        "sampled": col(random_col) < probability,
    }
    return joined.withColumns(output_columns).drop(random_col, *mixture.classes)


def sample_mixture(
    docs: DataFrame,
    token_share: float,
    targets: Targets | None = None,
    seed: int = 0,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Run ``calibrate_mixture`` and ``draw_sample`` on documents with ``n_tokens``. Empty input gives empty output.

    Without ``targets``, the source, language and topic distributions are all smoothed, regardless of cardinality. Raises
    ``InfeasibleTargetsError`` if any class would miss its target by more than ``tolerance``, a fraction of the budget.
    """
    mixture = calibrate_mixture(
        sum_tokens_by_dimensions(docs, list(targets or DIMENSIONS)),
        targets,
        token_share,
    )
    if mixture.error > tolerance:
        raise InfeasibleTargetsError(
            f"The targets conflict: one is missed by {mixture.error:.1%} of the budget"
        )
    return draw_sample(docs, mixture, seed)


def _get_target_classes(target: Mapping[str | None, float]) -> list[str | None]:
    return [None, *sorted(value for value in target if value is not None)]


def _get_class_column(
    dimension: str, target: Mapping[str | None, float] | None
) -> Column:
    """Return a row's index into ``_get_target_classes(target)``, or its raw value if there is no target."""
    if target is None:
        return col(dimension)
    _, *listed_values = _get_target_classes(target)
    return (
        coalesce(array_position(lit(listed_values), col(dimension)), lit(0))
        if listed_values
        else lit(0)
    )


def _weight(key: str, target: Mapping[str | None, float] | None) -> Column:
    """Return the class weight for a row of ``sum_tokens_by_dimensions`` output."""
    if target is None:
        return F.pow("n_tokens", DEFAULT_SMOOTHING_EXPONENT)
    return lit([float(target.get(value, 0)) for value in _get_target_classes(target)])[
        col(key)
    ]


def _allocate_nested_quotas(
    cells: DataFrame, weights: Mapping[str, Column], budget: float, scratch: Scratch
) -> DataFrame:
    """Compute each cell's ``quota`` by splitting the budget hierarchically, one key at a time."""
    (first_key, weight), *remaining_weights = weights.items()
    allocation = _allocate_budget(
        sum_tokens_by_dimensions(cells, [first_key]).withColumn("budget", lit(budget)),
        weight,
        [],
    )
    group_keys = [first_key]
    for key, weight in remaining_weights:
        budgets = allocation.select(*group_keys, col("quota").alias("budget"))
        classes = scratch.materialize(
            join_null_safe(
                sum_tokens_by_dimensions(cells, [*group_keys, key]), budgets, group_keys
            )
        )
        allocation = _allocate_budget(classes, weight, group_keys)
        group_keys = [*group_keys, key]
    return scratch.materialize(allocation)


def _allocate_budget(
    classes: DataFrame, weight: Column, group_keys: Sequence[str]
) -> DataFrame:
    """Split each group's ``budget`` by weight into a ``quota`` per class, redistributing any excess over ``n_tokens``.

    This is water-filling: classes saturate in order of their token-to-weight ratio. Only the distinct ratios are sorted,
    and with tempered weights their number is bounded by roughly the square root of the total token count.
    """
    levels = classes.groupBy(
        *group_keys, "budget", (col("n_tokens") / weight).alias("level")
    )
    levels = levels.agg(
        F.sum("n_tokens").alias("tokens"), F.sum(weight).alias("weight")
    )
    group_window = Window.partitionBy(*group_keys, "budget")
    tokens_below_level = F.sum("tokens").over(group_window.orderBy("level")) - col(
        "tokens"
    )
    remaining_weight = F.sum("weight").over(group_window.orderBy(desc("level")))
    rates = levels.withColumn(
        "rate", (col("budget") - tokens_below_level) / remaining_weight
    )
    rates = rates.groupBy(*group_keys).agg(F.max("rate").alias("rate"))
    with_rates = (
        join_null_safe(classes, rates, group_keys)
        if group_keys
        else classes.withColumn("rate", lit(rates.first().rate))
    )
    return with_rates.withColumn("quota", least(col("rate") * weight, "n_tokens"))
