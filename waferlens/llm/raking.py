"""Iterative proportional fitting (Deming and Stephan, 1940) over an arbitrarily large table of token counts.

A cell's sampling probability is the product of one factor per dimension, capped at 1. The highest-cardinality
dimension, usually the source, stays on the executors: in each iteration a task scales its own sources to their quotas
and returns the resulting token totals for the other dimensions. Those are fitted on the driver, which holds one value
per combination of their classes, such as language and topic. Each iteration is a single job with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrays_zip,
    col,
    collect_list,
    inline,
    lit,
    struct,
    to_json,
)

from waferlens.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    sum_over_batches,
)
from waferlens.session import Scratch

_TOLERANCE = 1e-6
# Treat the quotas as infeasible after this many consecutive iterations that fail to reduce the error by 1%.
_EARLY_STOPPING_PATIENCE = 25
_MAX_DRIVER_SWEEPS = 25
_SWEEP_HISTORY_SIZE = 6
_MAX_LOG_FACTOR = 30.0


def rake(
    cells: DataFrame, keys: Sequence[str], budget: float
) -> tuple[DataFrame, float]:
    """Return each cell's keys and ``probability``, and the largest remaining quota error as a fraction of ``budget``.

    ``cells`` must be non-empty, with ``n_tokens`` and, for each key, the positive ``quota<key>`` of the cell's class.
    """
    cardinalities = cells.agg(
        *(approx_count_distinct(key).alias(key) for key in keys)
    ).first()
    group_key, *driver_keys = sorted(keys, key=lambda key: -cardinalities[key])
    cells = cells.withColumn("combination", to_json(struct(*driver_keys, lit(0))))
    totals = cells.groupBy(
        "combination", *driver_keys, *(f"quota{key}" for key in driver_keys)
    )
    totals = totals.agg(F.sum("n_tokens").alias("all")).toArrow().sort_by("combination")
    combinations = totals["combination"].combine_chunks()

    with Scratch(cells.sparkSession) as scratch:
        cell_list = collect_list(struct(*keys, "combination", "n_tokens")).alias(
            "cells"
        )
        classes = scratch.materialize(
            cells.groupBy(group_key, col(f"quota{group_key}").alias("quota")).agg(
                cell_list
            )
        )

        def run_iteration(factors: np.ndarray) -> np.ndarray:
            def sum_expected_tokens(batch: pa.RecordBatch) -> np.ndarray:
                combination_ids, tokens, probabilities = _scale_classes_to_quotas(
                    batch, combinations, factors
                )
                return np.bincount(
                    combination_ids,
                    tokens * probabilities.flatten().to_numpy(),
                    len(factors),
                )

            return sum_over_batches(classes, sum_expected_tokens, len(factors))

        factors, error = _iterate_until_converged(
            run_iteration,
            [_Dimension(totals, key) for key in driver_keys],
            len(totals),
            _TOLERANCE * budget,
        )

        def add_probabilities(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                batch.append_column(
                    "chances", _scale_classes_to_quotas(batch, combinations, factors)[2]
                )
                for batch in batches
            )

        schema = classes.withColumn("chances", lit(None).cast("array<double>")).schema
        exploded = classes.mapInArrow(add_probabilities, schema).select(
            inline(arrays_zip("cells", "chances"))
        )
        raked = exploded.select(
            *(f"cells.{key}" for key in keys), col("chances").alias("probability")
        )
        return Scratch(cells.sparkSession).materialize(raked), error / budget


class _Dimension:
    """A dimension fitted on the driver: the class index of each combination and the quota of each class."""

    def __init__(self, combinations: pa.Table, key: str):
        self.class_of = (
            combinations[key]
            .combine_chunks()
            .dictionary_encode("encode")
            .indices.to_numpy()
        )
        self.quotas = combinations[f"quota{key}"].to_numpy()[
            np.unique(self.class_of, return_index=True)[1]
        ]
        self.gives_all = self.quotas >= self.sums(combinations["all"].to_numpy()) * (
            1 - 1e-12
        )

    def sums(self, tokens: np.ndarray) -> np.ndarray:
        return np.bincount(self.class_of, tokens)


def _iterate_until_converged(
    run_iteration: Callable[[np.ndarray], np.ndarray],
    dimensions: Sequence[_Dimension],
    size: int,
    tolerance: float,
) -> tuple[np.ndarray, float]:
    """Return the per-combination factors with the lowest quota error, along with that error.

    Plain iteration converges slowly when source and language are strongly correlated, so each update is extrapolated
    from the last few (Anderson acceleration, 1965). The history is reset whenever extrapolation diverges.
    """
    log_factors = sum(
        (_MAX_LOG_FACTOR * dim.gives_all[dim.class_of] for dim in dimensions),
        np.zeros(size),
    )
    best_log_factors, min_error, n_stalled, history = (
        log_factors,
        np.inf if dimensions else 0.0,
        0,
        [],
    )
    while min_error > tolerance and n_stalled < _EARLY_STOPPING_PATIENCE:
        tokens, step = run_iteration(np.exp(log_factors)), np.zeros(size)
        error = max(np.abs(dim.sums(tokens) - dim.quotas).max() for dim in dimensions)
        n_stalled = 0 if error < 0.99 * min_error else n_stalled + 1
        if error < min_error:
            best_log_factors, min_error = log_factors, error
        elif error > 2 * min_error and len(history) > 1:
            log_factors, history = history[-1][0], []
            continue
        for dim in [*dimensions] * _MAX_DRIVER_SWEEPS:
            step += np.log(dim.quotas / dim.sums(tokens * np.exp(step)))[dim.class_of]
        history = [*history, (log_factors + step, step)][-_SWEEP_HISTORY_SIZE:]
        iterate_diffs, step_diffs = (
            np.diff(series, axis=0) for series in zip(*history)
        )
        weight = np.sqrt(tokens)
        correction = (
            np.linalg.lstsq((step_diffs * weight).T, step * weight, rcond=1e-10)[0]
            @ iterate_diffs
        )
        log_factors = (
            log_factors + step - correction / max(1.0, np.abs(correction).max())
        )
        log_factors = log_factors.clip(-10 * _MAX_LOG_FACTOR, 10 * _MAX_LOG_FACTOR)
    return np.exp(best_log_factors), float(min_error)


def _scale_classes_to_quotas(
    classes: pa.RecordBatch, combinations: pa.Array, factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """Scale each class to its quota. Return the cells' combination ids, token counts and probabilities (by class)."""
    cells = classes["cells"].flatten()
    offsets = lengths_to_offsets(classes["cells"].value_lengths().to_numpy())
    combination_ids = pc.index_in(cells.field("combination"), combinations).to_numpy()
    class_ids = offsets_to_segment_ids(offsets)
    tokens = cells.field("n_tokens").to_numpy()
    cell_factors = factors[combination_ids]
    is_capped = np.zeros(len(cells), bool)
    while True:
        remaining_quota = np.maximum(
            classes["quota"].to_numpy() - np.bincount(class_ids, tokens * is_capped), 0
        )
        uncapped_tokens = np.bincount(class_ids, tokens * cell_factors * ~is_capped)
        scale = np.divide(
            remaining_quota,
            uncapped_tokens,
            out=np.zeros(len(classes)),
            where=uncapped_tokens > 0,
        )
        probabilities = np.where(is_capped, 1.0, cell_factors * scale[class_ids])
        if probabilities.max() <= 1:
            return (
                combination_ids,
                tokens,
                pa.ListArray.from_arrays(offsets, probabilities),
            )
        is_capped |= probabilities > 1
