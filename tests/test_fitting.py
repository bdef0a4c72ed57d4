"""Test fitting to convergence, cross-validation and shared-model training against single-machine references."""

import numpy as np
import pytest
from waferlens.operators import logistic
from waferlens.plans.common import Workspace
from waferlens.session import Scratch


def reference_probabilities(features, labels, test_features, penalty=0.01):
    """Fit logistic regression by iteratively reweighted least squares and return the test probabilities.

    Every probability is None unless both classes occur in the labels.
    """
    if len(set(labels)) < 2:
        return [None] * len(test_features)
    inputs = np.c_[features, np.ones(len(labels))]
    weights = np.zeros(589)
    for _ in range(15):
        probs = 1 / (1 + np.exp(-inputs @ weights))
        variance = probs * (1 - probs)
        hessian = (inputs.T * variance) @ inputs + np.diag(
            [2 * penalty * len(labels)] * 588 + [0]
        )
        weights = np.linalg.solve(
            hessian, inputs.T @ (variance * (inputs @ weights) + labels - probs)
        )
    return (
        1 / (1 + np.exp(-np.c_[test_features, np.ones(len(test_features))] @ weights))
    ).tolist()


@pytest.fixture(scope="module")
def workspace(spark, sample_dir):
    return Workspace(spark, sample_dir)


def test_newton_step_is_halved_on_overshoot():
    optimizer = logistic._NewtonOptimizer(1, 1, penalty=1e-9)
    hessian = np.eye(589)[np.tri(589, dtype=bool)]
    optimizer.step(np.r_[1, np.ones(589), hessian])
    first_step = optimizer.weights
    optimizer.step(np.r_[5, np.ones(589), hessian])
    assert (
        optimizer.weights == pytest.approx(first_step / 2) and not optimizer.is_finished
    )


@pytest.fixture(scope="module")
def long_partition(spark):
    """Return synthetic examples with 14 MB of features in a single partition."""
    features_expr = "transform(sequence(1, 588), place -> sin(id * place)) AS features"
    columns = (
        "id AS line_id",
        "concat('H', id % 3) AS head_serial_num",
        "int(id % 2) AS label",
        features_expr,
    )
    return (
        Scratch(spark)
        .materialize(spark.range(3000, numPartitions=1).selectExpr(*columns))
        .coalesce(1)
    )
