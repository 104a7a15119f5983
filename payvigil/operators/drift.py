"""Drift detection for score distributions and user baselines."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    ln,
    try_divide,
    when,
)

from payvigil.functions.clock import utc_day
from payvigil.functions.values import is_finite, is_positive_finite
from payvigil.operators.activity import filter_valid_payments
from payvigil.operators.ordered import preceding_frame

# Most scores are close to zero, so the bins are narrower there.
SCORE_BIN_EDGES = (0.0001, 0.001, 0.01, 0.1, 0.4, 0.6)


def compute_daily_psi(
    scores: DataFrame, bin_edges: Sequence[float] = SCORE_BIN_EDGES
) -> DataFrame:
    """Compute each day's population stability index (PSI) against all prior days combined."""
    score = col("fraud_probability")
    bin_counts = {
        f"band_{index}": count_if((score >= low) & (score < high))
        for index, (low, high) in enumerate(pairwise([-math.inf, *bin_edges, math.inf]))
    }
    daily_stats = (
        scores.where(is_finite(score))
        .groupBy(utc_day("window_start").alias("window_day"))
        .agg(
            F.count("*").alias("windows"),
            avg(score).alias("mean_probability"),
            *(count.alias(name) for name, count in bin_counts.items()),
        )
    )

    def sum_prior_days(name: str) -> Column:
        # An unpartitioned window is safe here because there is only one row per day.
        return F.sum(name).over(preceding_frame(Window.orderBy("window_day")))

    def compute_bin_psi(bin_col: str) -> Column:
        actual = (col(bin_col) + 1) / (col("windows") + len(bin_counts))
        expected = (sum_prior_days(bin_col) + 1) / (
            sum_prior_days("windows") + len(bin_counts)
        )
        return (actual - expected) * ln(actual / expected)

    return daily_stats.select(
        "window_day",
        "windows",
        "mean_probability",
        coalesce(sum_prior_days("windows"), lit(0)).alias("earlier_windows"),
        sum(map(compute_bin_psi, bin_counts)).alias("stability_index"),
    )


def check_baseline_drift(
    payments: DataFrame, profiles: DataFrame, factor: float = 3
) -> DataFrame:
    """Check if each user's baseline is missing, invalid, or has drifted more than ``factor``-fold."""
    recent = (
        filter_valid_payments(payments)
        .groupBy("user_id")
        .agg(F.count("*").alias("recent_payments"), avg("amount").alias("recent_mean"))
    )
    stored = profiles.select(
        "user_id", col("avg_transaction_amount").alias("stored_mean")
    )
    has_baseline = is_positive_finite(col("stored_mean"))
    ratio = col("drift_ratio")
    status = (
        when(isnull("stored_mean"), "new")
        .when(col("recent_payments") == 0, "idle")
        .when(~has_baseline, "no_baseline")
        .when(ratio > factor, "up")
        .when(ratio < 1 / factor, "down")
        .otherwise("steady")
    )
    return (
        recent.join(stored, "user_id", "full")
        .fillna(0, ["recent_payments"])
        .withColumn(
            "drift_ratio", when(has_baseline, try_divide("recent_mean", "stored_mean"))
        )
        .withColumn("status", status)
    )
