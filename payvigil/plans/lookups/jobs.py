"""Jobs that query the stored score and profile tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from payvigil.functions.signals import ALERT_LEVELS
from payvigil.operators import lookups
from payvigil.sources.datasets import read_table


def scores_in_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 2, 19, 12, tzinfo=UTC),
    end: datetime = datetime(2025, 2, 22, tzinfo=UTC),
) -> DataFrame:
    """Fetch the scored windows that ended in a half-open time range."""
    return read_table(spark, data_dir, "stored_scores").where(
        lookups.ended_between(start, end)
    )


def scores_by_level(
    spark: SparkSession, data_dir: str, levels: Sequence[str] = ALERT_LEVELS
) -> DataFrame:
    """Fetch the scored windows at the given risk levels, defaulting to the alert levels."""
    return lookups.filter_by_risk_level(
        read_table(spark, data_dir, "stored_scores"), levels
    )


def top_risk_windows(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Rank the highest-scoring windows."""
    return lookups.get_top_risk_windows(
        read_table(spark, data_dir, "stored_scores"), count
    )


def profiles_updated_since(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2025, 2, 26, tzinfo=UTC),
) -> DataFrame:
    """Export the profiles that have changed since a given time."""
    return lookups.filter_updated_since(
        read_table(spark, data_dir, "stored_profiles"), since
    )


def user_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the full score history of the users on the watch list."""
    return lookups.get_score_history(
        read_table(spark, data_dir, "stored_scores"),
        read_table(spark, data_dir, "watched_users"),
    )


def watched_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the profile and the latest score of each user on the watch list."""
    return lookups.build_watch_list_overview(
        read_table(spark, data_dir, "watched_users"),
        read_table(spark, data_dir, "stored_profiles"),
        read_table(spark, data_dir, "stored_scores"),
    )
