"""Sessionize each user's scored windows into episodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lag,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from payvigil.functions.clock import MINUTE, add_seconds, utc_day
from payvigil.functions.signals import LOW, is_alert
from payvigil.functions.values import is_finite
from payvigil.operators.ordered import cumulative_frame
from payvigil.settings import DEFAULT_RULES, RiskRules


def build_alert_cases(scores: DataFrame, gap_seconds: int = 5 * MINUTE) -> DataFrame:
    """Sessionize each user's alerts into cases. Other windows neither extend nor split a case."""
    return build_episodes(scores.where(is_alert()), gap_seconds).withColumnRenamed(
        "windows", "alerts"
    )


def find_structuring_episodes(
    scores: DataFrame, rules: RiskRules = DEFAULT_RULES, gap_seconds: int = 2 * MINUTE
) -> DataFrame:
    """Find episodes of LOW windows that exceed a threshold in total but not individually.

    This pattern suggests structuring: splitting payments to stay under known limits.
    ``split_count`` and ``split_amount`` indicate which threshold was evaded.
    """
    count = col("tx_count")
    amount = col("sum_amount")
    exceeds_velocity = count > rules.velocity_threshold
    exceeds_amount = amount > rules.amount_threshold
    low_risk_windows = scores.where(
        (col("risk_level") == LOW)
        & is_finite(amount)
        & ~exceeds_velocity
        & ~exceeds_amount
    )
    return (
        build_episodes(low_risk_windows, gap_seconds)
        .where(exceeds_velocity | exceeds_amount)
        .drop("peak_probability", "peak_start")
        .withColumns({"split_count": exceeds_velocity, "split_amount": exceeds_amount})
    )


def build_episodes(scores: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessionize each user's windows and return the totals and peak score of each episode.

    Consecutive windows in an episode start at most ``gap_seconds`` apart. Episodes are built
    per user and day first, and only those near midnight are then merged across days.
    """
    start = col("window_start")
    initial_episodes = scores.select(
        "user_id",
        start.alias("episode_start"),
        col("window_end").alias("episode_end"),
        lit(1).alias("windows"),
        "tx_count",
        "sum_amount",
        struct("fraud_probability", (-unix_micros(start)).alias("earliness")).alias(
            "peak"
        ),
        add_seconds(start, gap_seconds).alias("open_until"),
    )
    day = utc_day("episode_start")
    is_within_day = utc_day(add_seconds("episode_start", -gap_seconds)) == utc_day(
        "open_until"
    )
    return (
        _merge_overlapping_runs(
            _merge_overlapping_runs(initial_episodes, lane=day),
            lane=when(is_within_day, day),
        )
        .withColumn("peak_probability", col("peak.fraud_probability"))
        .withColumn("peak_start", timestamp_micros(-col("peak.earliness")))
        .drop("peak", "open_until")
    )


def _merge_overlapping_runs(episodes: DataFrame, lane: Column) -> DataFrame:
    """Merge episodes starting by the previous ``open_until``, partitioned by user and ``lane``."""
    window_spec = Window.partitionBy("user_id", "lane").orderBy("episode_start")
    is_new_episode = col("episode_start") > lag("open_until").over(window_spec)
    return (
        episodes.withColumn("lane", lane)
        .withColumn("is_new", is_new_episode)
        .withColumn("run", count_if("is_new").over(cumulative_frame(window_spec)))
        .groupBy("user_id", "lane", "run")
        .agg(
            F.min("episode_start").alias("episode_start"),
            F.max("episode_end").alias("episode_end"),
            *(
                F.sum(name).alias(name)
                for name in ("windows", "tx_count", "sum_amount")
            ),
            F.max("peak").alias("peak"),
            F.max("open_until").alias("open_until"),
        )
        .drop("lane", "run")
    )
