"""Sparse feature matrices and utilities for fitting linear models on a bounded sample."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from payvigil.llm.arrays import find_run_starts
from payvigil.llm.tasks import Columns, annotate

_REMEMBERED_STEPS, _SAFETY_STEPS = 8, 5_000
_TOLERANCE, _SUFFICIENT_DECREASE = 1e-6, 1e-4


class SparseRows(NamedTuple):
    """A sparse matrix with ``height`` rows in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    @classmethod
    def counting(cls, rows: np.ndarray, columns: np.ndarray, height: int) -> SparseRows:
        """Build a count matrix from (row, column) pairs. Column indices must be below 2**32."""
        cells = np.sort(rows << 32 | columns)
        starts = find_run_starts(cells)
        counts = np.diff(starts, append=len(cells))
        cells = cells[starts]
        return cls(cells >> 32, cells & 0xFFFFFFFF, counts, height)

    def divided(self, divisors: np.ndarray) -> SparseRows:
        """Divide each row by its corresponding divisor."""
        return self._replace(values=self.values / divisors[self.rows])

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def column_sums(self, row_weights: np.ndarray, width: int) -> np.ndarray:
        """Return the weighted sum of each column."""
        return np.bincount(self.columns, self.values * row_weights[self.rows], width)


def collect_features(
    sample: DataFrame, featurise: Callable[[list[bytes]], SparseRows], target_col: str
) -> tuple[SparseRows, np.ndarray]:
    """Featurise a bounded sample on the executors and collect the features and targets."""

    def featurise_batch(texts: list[bytes]) -> Columns:
        features = featurise(texts)
        offsets = np.searchsorted(features.rows, np.arange(features.height + 1))
        return [
            pa.ListArray.from_arrays(offsets, array)
            for array in (features.columns, features.values)
        ]

    featurised = annotate(
        sample, featurise_batch, "columns array<int>, values array<float>"
    )
    table = featurised.select("columns", "values", target_col).toArrow()
    columns, values, targets = (column.combine_chunks() for column in table.columns)
    entries = columns.value_parent_indices(), columns.flatten(), values.flatten()
    return (
        SparseRows(*(array.to_numpy() for array in entries), len(table)),
        targets.to_numpy(),
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a convex, positive function with L-BFGS, starting from ``params``.

    ``objective`` returns the value and gradient, and may be infinite outside its domain. Raises
    ``RuntimeError`` if the fit does not converge.
    """
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_REMEMBERED_STEPS)
    value, gradient = objective(params)
    for _ in range(_SAFETY_STEPS):
        step = _quasi_newton_step(gradient, history)
        if -(gradient @ step) <= _TOLERANCE * max(value, _TOLERANCE):
            return params
        while (trial := objective(params + step))[
            0
        ] > value + _SUFFICIENT_DECREASE * gradient @ step:
            step = step / 2
        if step @ (grad_delta := trial[1] - gradient) > 0:
            history.append((step, grad_delta))
        params, (value, gradient) = params + step, trial
    raise RuntimeError(f"the fit did not converge in {_SAFETY_STEPS} steps")


def _quasi_newton_step(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
