"""Truncated SVD of a tall, distributed matrix X using Golub-Kahan-Lanczos bidiagonalisation.

Alternating products ``X v`` and ``X' u`` build orthonormal bases U and V in which X is a small bidiagonal matrix
(Golub and Kahan, 1965). Both bases use full reorthogonalisation. The Gram matrix ``X' X`` is never formed, so small
singular values keep their precision and no cost is quadratic in the number of columns.

Left vectors have one entry per row of X and are never collected or stored. Each task deterministically recomputes the
entries for its own rows from the recorded coefficients. Each step is therefore a single pass without a shuffle, and no
state is lost when an executor fails.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np

# Takes a function mapping a batch of rows of X to a vector of the given length, and sums its results over all batches.
RowSumFn = Callable[[Callable[[np.ndarray], np.ndarray], int], np.ndarray]

_TOLERANCE = 1e-14
# A singular value is safely below the threshold once its error bound is at most this fraction of its shortfall.
_SHORTFALL_FRACTION = 1e-3
# Right vectors are multiplied in panels of this size. The fixed shape keeps rounding identical across passes.
_PANEL_SIZE = 8


def leading_singular_vectors(
    sum_rows: RowSumFn,
    n_cols: int,
    k: int,
    sum_of_squares: float,
    zero_tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest singular values above ``zero_tolerance``, and their right singular vectors as rows.

    ``sum_of_squares`` is the squared Frobenius norm of X. A single run finds a repeated singular value only once, so
    the search restarts in the orthogonal complement of earlier runs until a run adds nothing to the top ``k``.
    """
    values = np.zeros(0)
    vectors = np.zeros((0, n_cols))
    deflation_basis = np.zeros((0, n_cols))
    rng = np.random.default_rng(0)
    threshold = zero_tolerance
    while len(deflation_basis) < n_cols and sum_of_squares > threshold**2:
        run = _Bidiagonalisation(rng.standard_normal(n_cols), deflation_basis)
        ritz_values, ritz_vectors = run.converge(sum_rows, k, threshold, zero_tolerance)
        above_threshold = ritz_values > threshold
        if not above_threshold.any():
            break
        values = np.append(values, ritz_values[above_threshold])
        vectors = np.vstack([vectors, ritz_vectors[above_threshold]])
        top_indices = np.argsort(-values, kind="stable")[:k]
        values = values[top_indices]
        vectors = vectors[top_indices]
        deflation_basis = np.vstack([deflation_basis, run.right])
        sum_of_squares = sum_of_squares - ritz_values @ ritz_values
        threshold = values[-1] if len(values) == k else zero_tolerance
    return values, vectors


class _Bidiagonalisation:
    """A single Lanczos run whose ``right`` vectors stay orthogonal to the rows of ``deflation_basis``."""

    def __init__(self, start: np.ndarray, deflation_basis: np.ndarray):
        start = _orthogonalise(start, deflation_basis)
        self.right = start[None] / np.linalg.norm(start)
        self._explored = deflation_basis
        self._diagonal: list[float] = []
        self._above_diagonal: list[float] = []
        # For each left vector u: its reorthogonalisation coefficients against earlier left vectors, and X' u.
        self._overlaps: list[np.ndarray] = []
        self._images = np.zeros((0, len(start)))

    def converge(
        self, sum_rows: RowSumFn, k: int, threshold: float, zero_tolerance: float
    ) -> tuple[np.ndarray, ...]:
        """Iterate until the top ``k`` values converge or are known to be below ``threshold``; return all Ritz pairs."""
        while True:
            residual = self._step(sum_rows, zero_tolerance)
            residual_norm = np.linalg.norm(residual)
            left, values, right = np.linalg.svd(
                np.diag(self._diagonal) + np.diag(self._above_diagonal, 1)
            )
            max_error = np.maximum(
                _TOLERANCE * values[0], _SHORTFALL_FRACTION * (threshold - values)
            )
            is_converged = residual_norm * np.abs(left[-1]) <= max_error
            n_required = min(k, np.count_nonzero(values > threshold) + 1)
            if is_converged[:n_required].all() or len(self.right) + len(
                self._explored
            ) == len(residual):
                return values, right @ self.right
            self._above_diagonal.append(residual_norm)
            self.right = np.vstack([self.right, residual / residual_norm])

    def _step(self, sum_rows: RowSumFn, zero_tolerance: float) -> np.ndarray:
        """Add the left vector u for the latest right vector, and return the orthogonalised residual of ``X' u``."""
        n_steps, n_cols = self.right.shape
        panels = np.pad(self.right, [(0, -n_steps % _PANEL_SIZE), (0, 0)]).reshape(
            -1, _PANEL_SIZE, n_cols
        )
        image, overlaps, (squared_norm,) = np.split(
            sum_rows(partial(self._products, panels), n_cols + n_steps), [n_cols, -1]
        )
        norm = np.sqrt(max(squared_norm - overlaps @ overlaps, 0))
        self._diagonal.append(norm)
        if norm <= zero_tolerance:
            return np.zeros(n_cols)
        self._overlaps.append(overlaps)
        self._images = np.vstack(
            [self._images, (image - overlaps @ self._images) / norm]
        )
        return _orthogonalise(
            self._images[-1] - norm * self.right[-1],
            np.vstack([self._explored, self.right]),
        )

    def _products(self, panels: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return partial sums of ``X' r``, ``U' r`` and ``r' r``; r is ``X v`` minus its component along the last u."""
        left = (panels @ rows.T).reshape(len(panels) * _PANEL_SIZE, len(rows))[
            : len(self.right)
        ]
        for step in range(len(left)):
            if step:
                left[step] -= self._above_diagonal[step - 1] * left[step - 1]
            if step < len(self._overlaps):
                left[step] = (
                    left[step] - self._overlaps[step] @ left[:step]
                ) / self._diagonal[step]
        return np.concatenate([left[-1] @ rows, left @ left[-1]])


def _orthogonalise(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthogonalise a vector against orthonormal rows. A second Gram-Schmidt pass removes rounding error."""
    for _ in range(2):
        vector = vector - (basis @ vector) @ basis
    return vector
