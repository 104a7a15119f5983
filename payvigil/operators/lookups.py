"""Common queries on the result tables. Filters are pushed down to the Parquet or JDBC scan."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, isnan, max_by, row_number

from payvigil.functions.signals import is_alert
from payvigil.operators.joins import lookup_join
from payvigil.schemas import WINDOW_KEY


def ended_between(start: datetime, end: datetime) -> Column:
    """Check whether a window ended in ``[start, end)``, so adjacent ranges do not overlap."""
    return (col("window_end") >= start) & (col("window_end") < end)


def filter_by_risk_level(scores: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Return the windows whose stored risk level exactly matches one of ``levels``."""
    return scores.where(col("risk_level").isin(*levels))


def filter_updated_since(profiles: DataFrame, since: datetime) -> DataFrame:
    """Return the profiles last updated at or after ``since``."""
    return profiles.where(col("last_updated") >= since)


def get_top_risk_windows(scores: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` highest-scoring windows, ranked in ``risk_rank``.

    Each task emits only its local top ``n`` rows.
    """
    order = [desc("fraud_probability"), *WINDOW_KEY]
    top_windows = scores.where(~isnan("fraud_probability")).orderBy(*order).limit(n)
    return top_windows.select(
        row_number().over(Window.orderBy(*order)).alias("risk_rank"), "*"
    )


def filter_by_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Filter to the given users. Intended for tables with few rows per user, such as profiles."""
    return df.join(users.select("user_id").distinct(), "user_id", "left_semi")


def get_score_history(scores: DataFrame, users: DataFrame) -> DataFrame:
    """Return all scores for the given users, handling skew and ignoring duplicates in ``users``."""
    return lookup_join(
        scores, users.select("user_id").distinct(), ["user_id"], "left_semi"
    )


def deduplicate_watch_list(watch_list: DataFrame) -> DataFrame:
    """Deduplicate a manually maintained watch list by user, adding ``first_listed_at``."""
    return (
        watch_list.where(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min("listed_at").alias("first_listed_at"))
    )


def build_watch_list_overview(
    watch_list: DataFrame, profiles: DataFrame, scores: DataFrame
) -> DataFrame:
    """Return each watched user's profile, alert count and latest score, keeping unknown users."""
    watched_users = deduplicate_watch_list(watch_list)
    score_summary = scores.groupBy("user_id").agg(
        count("*").alias("windows"),
        count_if(is_alert()).alias("alerts"),
        F.max("window_start").alias("latest_window_start"),
        max_by("fraud_probability", "window_start").alias("latest_probability"),
        max_by("risk_level", "window_start").alias("latest_level"),
    )
    profiles = profiles.select(
        "user_id", "total_transactions", "avg_transaction_amount", "distinct_locations"
    )
    # Spark pushes the semi join below the aggregate when the list is small enough to broadcast.
    # Otherwise the scores are reduced to one row per user before they are shuffled.
    return (
        watched_users.join(filter_by_users(profiles, watched_users), "user_id", "left")
        .join(filter_by_users(score_summary, watched_users), "user_id", "left")
        .fillna(0, ["windows", "alerts"])
    )
