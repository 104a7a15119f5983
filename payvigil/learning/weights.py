"""Fit the three signal weights to the fraud labels in a single pass over the windows.

A window's residual is ``(1 - label) - (1 - x*v)(1 - y*a)(1 - z*d)``. This expands to a sum of
eight data terms, each multiplied by a product of weights. The mean squared error (MSE) for any
weights thus follows from the terms' 8 x 8 second-moment matrix, which Spark aggregates once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, compress, product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit

from payvigil.schemas import SIGNAL_COLUMNS
from payvigil.settings import DEFAULT_RULES, RiskRules

# One mask per term, selecting which of the three signals it multiplies. The first term is the label.
_TERMS = np.array(list(product([False, True], repeat=3)))
_TERM_PAIRS = list(combinations_with_replacement(range(len(_TERMS)), 2))
_GRID_POINTS = 401


@dataclass(frozen=True)
class ErrorSurface:
    """MSE of the unrounded score over a set of windows, as a function of the weights."""

    windows: int
    moments: np.ndarray

    def error(self, weights: Sequence[float] | np.ndarray) -> np.ndarray:
        """Return the MSE for each triple of weights along the last axis."""
        coefficients = np.where(_TERMS, -np.asarray(weights)[..., None, :], 1.0).prod(
            axis=-1
        )
        return ((coefficients @ self.moments) * coefficients).sum(axis=-1).clip(min=0)

    def best_weights(self) -> np.ndarray:
        """Return weights in [0, 1] whose MSE is within 0.00001 of the minimum.

        The MSE may be non-convex, so two weights are found by a fine grid search. It is quadratic
        in the third, whose optimum is computed in closed form from three evaluations.
        """
        grid = np.linspace(0, 1, _GRID_POINTS)
        w1, w2 = (coords.ravel() for coords in np.meshgrid(grid, grid))

        def stack_weights(w3: float | np.ndarray) -> np.ndarray:
            return np.stack(np.broadcast_arrays(w1, w2, w3), axis=-1)

        mse_neg, mse_zero, mse_pos = (
            self.error(stack_weights(w3)) for w3 in (-1.0, 0.0, 1.0)
        )
        curvature = np.maximum(mse_neg + mse_pos - 2 * mse_zero, np.finfo(float).eps)
        candidates = stack_weights(((mse_neg - mse_pos) / (2 * curvature)).clip(0, 1))
        return candidates[self.error(candidates).argmin()]


def compute_error_surfaces(
    labelled_df: DataFrame, is_training: Column
) -> dict[bool, ErrorSurface]:
    """Compute the error surface of each non-empty split, keyed by True (train) or False (test)."""
    terms = [col("is_fraud").cast("double")]
    terms += [
        math.prod(map(col, compress(SIGNAL_COLUMNS, mask))) for mask in _TERMS[1:]
    ]
    product_sums = array(*(F.sum(terms[i] * terms[j]) for i, j in _TERM_PAIRS))
    surfaces = {}
    for split, window_count, sums in (
        labelled_df.groupBy(is_training).agg(count("*"), product_sums).collect()
    ):
        moments = np.empty((len(terms), len(terms)))
        for (i, j), total in zip(_TERM_PAIRS, sums, strict=True):
            moments[i, j] = moments[j, i] = total / window_count
        surfaces[split] = ErrorSurface(window_count, moments)
    return surfaces


def fit_weights(
    labelled_df: DataFrame, is_training: Column, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Fit weights on the training split and return one row comparing their MSE with ``rules``."""
    surfaces = compute_error_surfaces(labelled_df, is_training)
    train = surfaces.get(True)
    test = surfaces.get(False)
    weights = train.best_weights() if train else rules.weights

    def compute_mse(
        surface: ErrorSurface | None, signal_weights: Sequence[float]
    ) -> Column:
        return lit(float(surface.error(signal_weights)) if surface else None).cast(
            "double"
        )

    weight_cols = ("velocity_weight", "amount_weight", "deviation_weight")
    splits = {"train": train, "test": test}.items()
    return labelled_df.sparkSession.range(1, numPartitions=1).select(
        *(
            lit(float(weight)).alias(name)
            for name, weight in zip(weight_cols, weights, strict=True)
        ),
        *(
            compute_mse(surface, weights).alias(f"{name}_error")
            for name, surface in splits
        ),
        *(
            compute_mse(surface, rules.weights).alias(f"default_{name}_error")
            for name, surface in splits
        ),
        *(
            lit(surface.windows if surface else 0)
            .cast("bigint")
            .alias(f"{name}_windows")
            for name, surface in splits
        ),
    )
