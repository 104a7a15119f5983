"""Approximate statistics for sizing and tuning, computed in one pass with bounded-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    expr,
    get,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from payvigil.functions.clock import DAY, period_start, utc_day
from payvigil.functions.signals import is_alert
from payvigil.functions.sketches import user_sketch
from payvigil.functions.values import is_finite
from payvigil.operators.summaries import own_period, spread_forward

# Partial sketches are merged on a single reducer, so cap the number of tasks in very large scans.
_SKETCHING_TASKS = 4_096
_LOCATION_ERROR = 0.035


def estimate_locations_per_user(payments: DataFrame) -> DataFrame:
    """Return each user's exact payment count and approximate distinct country count.

    The sketch is not persisted, so this can use an estimator that is independent of row order.
    """
    return payments.groupBy("user_id").agg(
        count("*").alias("total_transactions"),
        approx_count_distinct("country", _LOCATION_ERROR).alias("distinct_locations"),
    )


def active_users(scores: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Estimate distinct active and alerted users per day and over the last ``trailing_days``."""
    user_id = col("user_id")
    scores = scores.coalesce(_SKETCHING_TASKS)
    daily_sketches = scores.groupBy(period_start("window_start", DAY).alias("day")).agg(
        count("*").alias("windows"),
        user_sketch(user_id).alias("active_users"),
        user_sketch(when(is_alert(), user_id)).alias("alerted_users"),
    )

    def estimate_users(sketch_col: str, num_days: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg(when(col("age") < num_days, col(sketch_col)))
        )

    sketch_cols = ["active_users", "alerted_users"]
    return (
        spread_forward(daily_sketches, "day", DAY, trailing_days)
        .groupBy(utc_day("day").alias("window_day"))
        .agg(
            own_period("windows"),
            *(estimate_users(name, 1).alias(name) for name in sketch_cols),
            *(
                estimate_users(name, trailing_days).alias(f"{name}_{trailing_days}d")
                for name in sketch_cols
            ),
        )
        .where(col("windows").isNotNull())
    )


def estimate_quantiles(
    df: DataFrame, measures: Sequence[str], per_mille: Sequence[int]
) -> DataFrame:
    """Estimate quantiles of each measure's finite values with a rank error of at most 0.01%."""

    def summarize_measure(name: str) -> Column:
        value = col(name).cast("double")
        value = when(is_finite(value), value)
        return struct(
            lit(name).alias("measure_name"),
            count(value).alias("value_count"),
            percentile_approx(value, [p / 1_000 for p in per_mille], 10_000).alias(
                "estimates"
            ),
        )

    return (
        df.coalesce(_SKETCHING_TASKS)
        .agg(inline(array(*map(summarize_measure, measures))))
        .select("*", posexplode(lit(list(per_mille))).alias("position", "per_mille"))
        .withColumn("estimate", get("estimates", "position"))
        .select("measure_name", "per_mille", "value_count", "estimate")
    )


def find_heavy_hitters(payments: DataFrame, share: float = 0.002) -> DataFrame:
    """Return every user with more than ``share`` of all payments, and none below ``share / 2``.

    A frequent-items sketch avoids shuffling a count for every user. With ``n`` counters, the
    error is at most 3.5/n of the total payment count, regardless of row order.
    """
    # The error stays below share / 5, so a cutoff midway between the two bounds is safe.
    cutoff = 0.75 * share
    num_counters = math.ceil(20 / share)
    top_k = math.ceil(2 / share)
    top_users = inline(expr(f"approx_top_k(user_id, {top_k}, {num_counters})"))
    return (
        payments.where(col("user_id").isNotNull())
        .coalesce(_SKETCHING_TASKS)
        .agg(
            top_users.alias("user_id", "estimated_payments"),
            count("*").alias("all_payments"),
        )
        .withColumn("estimated_share", col("estimated_payments") / col("all_payments"))
        .where(col("estimated_share") > cutoff)
        .select("user_id", "estimated_payments", "estimated_share", "all_payments")
    )
