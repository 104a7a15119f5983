"""Unsupervised outlier detection for activity windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    floor,
    ln,
    log2,
    struct,
)

from payvigil.functions.values import clamp
from payvigil.learning.features import (
    log_amount_ratio,
    build_user_features,
    velocity_ratio,
)
from payvigil.operators.activity import (
    aggregate_activity_windows,
    filter_valid_payments,
)
from payvigil.operators.behaviour import with_behaviour_profiles
from payvigil.schemas import WINDOW_KEY
from payvigil.workspace import materialize

_MAX_BIN = 6


def score_window_outliers(payments: DataFrame) -> DataFrame:
    """Compute ``outlier_score`` per user and minute as the negative log probability of its pattern.

    A pattern combines coarse bins of the window's velocity and its maximum and minimum amounts
    with flags for an unusual country or device. All are relative to the user's baseline, so that
    high-volume or high-spending accounts are not constantly scored as outliers.
    """
    payments = filter_valid_payments(payments)
    windows = aggregate_activity_windows(
        with_behaviour_profiles(payments, materialize(build_user_features(payments))),
        extra=[
            F.max(log_amount_ratio()).alias("largest"),
            F.min(log_amount_ratio()).alias("smallest"),
            F.max("usual_pace").alias("usual_pace"),
            bool_or("is_away").alias("away"),
            bool_or("is_other_device").alias("other_device"),
        ],
    )
    pattern = struct(
        _bin_index(log2(velocity_ratio()), width=1).alias("pace"),
        _bin_index(col("largest"), width=0.7).alias("largest"),
        _bin_index(-col("smallest"), width=1.4).alias("smallest"),
        "away",
        "other_device",
    )
    windows = materialize(
        windows.select(*WINDOW_KEY, "tx_count", "sum_amount", pattern.alias("pattern"))
    )
    outlier_score = ln(windows.agg(count("*")).scalar() / col("count"))
    # Three features of seven bins and two flags give at most 1,372 patterns to broadcast.
    pattern_scores = (
        windows.groupBy("pattern")
        .count()
        .select("pattern", outlier_score.alias("outlier_score"))
    )
    return windows.join(broadcast(pattern_scores), "pattern").drop("pattern")


def _bin_index(value: Column, width: float) -> Column:
    return clamp(floor(value / width), 0, _MAX_BIN)
