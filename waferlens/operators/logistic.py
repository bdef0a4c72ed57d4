"""Distributed logistic regression that fits linear heads to convergence with Newton's method.

Each task sums the loss, gradient and Hessian over its examples, and the partial sums are tree-aggregated. Every
iteration uses the whole cluster, about ten iterations reach the unique minimum, and the result is independent of the
partitioning. Multiple heads, such as cross-validation folds, share the same passes over the data.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count_if

from waferlens.operators.sums import Batches, sum_over_partitions
from waferlens.schemas import CLASSES
from waferlens.vision.models import LinearHead
from waferlens.vision.transforms import FEATURE_COUNT

DEFAULT_PENALTY = 0.01

# Stop after the first step whose predicted loss reduction is below this value.
_TOLERANCE = 1e-10
# The parameters are the weights followed by the bias. The Hessian is symmetric, so only its lower triangle is sent.
_NUM_PARAMETERS = FEATURE_COUNT + 1
_LOWER_TRIANGLE_MASK = np.tri(_NUM_PARAMETERS, dtype=bool)


def fit_heads(
    examples_df: DataFrame,
    train_filters: Mapping[str, Column],
    penalty: float = DEFAULT_PENALTY,
) -> dict[str, LinearHead]:
    """Fit one head per named filter, minimizing L2-regularized mean cross-entropy on the matching examples.

    The regularization term is ``penalty`` times the sum of squared weights, excluding the bias. A head whose examples
    lack either class has no minimum and is omitted. ``examples_df`` is read once per iteration, so it should be a
    materialized table.
    """
    if penalty <= 0:
        raise ValueError(
            "The penalty must be positive, or separable examples would have no best weights"
        )
    train_df = examples_df.select(
        "features",
        "label",
        *[condition.alias(name) for name, condition in train_filters.items()],
    )
    count_exprs = [
        array(
            *[count_if(train_df[name] & (train_df.label == label)) for label in CLASSES]
        )
        for name in train_filters
    ]
    counts_by_head = dict(zip(train_filters, train_df.agg(*count_exprs).first()))
    optimizers = {
        name: _NewtonOptimizer(*class_counts, penalty)
        for name, class_counts in counts_by_head.items()
        if all(class_counts)
    }
    num_partitions = train_df.rdd.getNumPartitions()
    while active_weights := {
        name: optimizer.weights
        for name, optimizer in optimizers.items()
        if not optimizer.is_finished
    }:
        for name, sums in sum_over_partitions(
            train_df,
            partial(_sum_loss_and_derivatives, weights=active_weights),
            num_partitions,
        ).items():
            optimizers[name].step(sums)
    return {name: optimizer.head() for name, optimizer in optimizers.items()}


class _NewtonOptimizer:
    """Newton's method for a single head, with backtracking: a step that increases the loss is halved."""

    def __init__(self, num_intact: int, num_deformed: int, penalty: float):
        self.weights = np.append(
            np.zeros(FEATURE_COUNT), np.log(num_deformed / num_intact)
        )
        self.is_finished = False
        self._examples = num_intact + num_deformed
        self._penalties = np.append(np.full(FEATURE_COUNT, penalty), 0)
        self._best_weights = self.weights
        self._best_loss = np.inf

    def step(self, sums: np.ndarray) -> None:
        if not np.isfinite(sums).all():
            raise ValueError("The features must be finite")
        (loss,), gradient, lower_triangle = np.split(
            sums / self._examples, [1, 1 + _NUM_PARAMETERS]
        )
        loss += self._penalties @ self.weights**2
        if loss > self._best_loss + _TOLERANCE:
            self.weights = (self.weights + self._best_weights) / 2
            return
        self._best_weights, self._best_loss = self.weights, loss
        hessian = np.empty((_NUM_PARAMETERS, _NUM_PARAMETERS))
        hessian[_LOWER_TRIANGLE_MASK] = hessian.T[_LOWER_TRIANGLE_MASK] = lower_triangle
        gradient += 2 * self._penalties * self.weights
        newton_step = np.linalg.solve(hessian + np.diag(2 * self._penalties), gradient)
        self.weights, self.is_finished = (
            self.weights - newton_step,
            gradient @ newton_step / 2 < _TOLERANCE,
        )

    def head(self) -> LinearHead:
        return LinearHead(
            {
                "weight": [np.zeros(FEATURE_COUNT), self.weights[:-1]],
                "bias": [0, self.weights[-1]],
            }
        )


def _sum_loss_and_derivatives(
    batches: Batches, weights: Mapping[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Return each head's summed loss, gradient and Hessian lower triangle, packed into one vector."""
    sums = defaultdict(float)
    for batch in batches:
        features = batch["features"].flatten().to_numpy().reshape(-1, FEATURE_COUNT)
        for name, head_weights in weights.items():
            train_mask = batch[name].fill_null(False).to_numpy(zero_copy_only=False)
            inputs = np.insert(features[train_mask], FEATURE_COUNT, 1, axis=1)
            labels = batch["label"].to_numpy()[train_mask]
            margins = inputs @ head_weights
            loss_if_intact = np.logaddexp(0, margins)
            probabilities = np.exp(margins - loss_if_intact)
            gradient = (probabilities - labels) @ inputs
            inputs *= np.sqrt(probabilities * (1 - probabilities))[:, None]
            sums[name] += np.r_[
                (loss_if_intact - labels * margins).sum(),
                gradient,
                (inputs.T @ inputs)[_LOWER_TRIANGLE_MASK],
            ]
    return sums
