"""Compute probabilities, predicted classes and losses from a model's ``[intact, deformed]`` logits.

With two classes, all of these can be derived from the logit margin (the difference of the logits). This is numerically
stable for large logits and supports whole-stage code generation, which Spark's higher-order array functions do not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, get, greatest, lit, log1p, size, when

from waferlens.functions.values import as_column, is_finite
from waferlens.schemas import DEFORMED, INTACT


def logit(logits: Column | str, peg_class: int) -> Column:
    """Return the logit of a class as a double, or null if the array is too short."""
    return get(logits, peg_class).cast("double")


def is_valid_logits(logits: Column | str) -> Column:
    """Check that the array holds exactly two finite numbers. Never returns null."""
    return (
        is_finite(logit(logits, INTACT))
        & is_finite(logit(logits, DEFORMED))
        & (size(logits) == 2)
    )


def probability(logits: Column | str, peg_class: int) -> Column:
    """Return the softmax probability of a class."""
    return _sigmoid(_logit_margin(logits, peg_class))


def predicted_class(logits: Column | str) -> Column:
    """Return the class with the larger logit. Ties resolve to intact."""
    return (_logit_margin(logits, DEFORMED) > 0).cast("int")


def is_right(logits: Column | str, label: Column | str) -> Column:
    """Return 1 if the predicted class matches the label, otherwise 0."""
    return (predicted_class(logits) == as_column(label)).cast("int")


def cross_entropy(logits: Column | str, label: Column | str) -> Column:
    """Return the cross-entropy loss: the negative natural log of the label's probability."""
    margin = _logit_margin(logits, DEFORMED) * when(
        as_column(label) == DEFORMED, 1
    ).otherwise(-1)
    return greatest(-margin, lit(0.0)) + log1p(exp(-F.abs(margin)))


def logit_columns(logits: Column | str) -> list[Column]:
    """Return the ``logit_intact`` and ``logit_deformed`` columns."""
    return [
        logit(logits, INTACT).alias("logit_intact"),
        logit(logits, DEFORMED).alias("logit_deformed"),
    ]


def prediction_columns(logits: Column | str) -> list[Column]:
    """Return ``probability_intact``, ``probability_deformation`` and ``peg_class``, all null for invalid logits."""
    margin = when(is_valid_logits(logits), _logit_margin(logits, DEFORMED))
    return [
        _sigmoid(-margin).alias("probability_intact"),
        _sigmoid(margin).alias("probability_deformation"),
        (margin > 0).cast("int").alias("peg_class"),
    ]


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


def _logit_margin(logits: Column | str, peg_class: int) -> Column:
    return logit(logits, peg_class) - logit(logits, 1 - peg_class)
