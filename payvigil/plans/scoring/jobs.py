"""Batch jobs for window aggregation, user profiling and risk scoring of payment history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from payvigil.functions.clock import DAY, ntz_to_utc
from payvigil.operators import scoring
from payvigil.operators.activity import aggregate_activity_windows
from payvigil.operators.profiles import aggregate_spending
from payvigil.operators.trimming import trim_baselines
from payvigil.schemas import WINDOW_KEY
from payvigil.settings import DEFAULT_RULES, RiskRules
from payvigil.sources.datasets import read_table

# The event feed has only a few small amounts per user per day, so it needs lower thresholds.
DAILY_RULES = RiskRules(amount_threshold=250, high_risk_threshold=0.6)


def velocity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum and average each user's payments per minute."""
    return aggregate_activity_windows(read_table(spark, data_dir, "payments"))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's lifetime spending, including rows with missing values."""
    return aggregate_spending(read_table(spark, data_dir, "payments"))


def batch_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each one-minute window against the user's mean payment amount."""
    return scoring.score_payments(read_table(spark, data_dir, "payments"))


def daily_event_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the lower-frequency ``events`` feed in daily windows."""
    events = read_table(spark, data_dir, "events")
    event_time = col("ts")
    if dict(events.dtypes)["ts"] == "timestamp_ntz":
        event_time = ntz_to_utc(event_time)
    payments = events.select(
        "user_id", event_time.alias("event_time"), col("value").alias("amount")
    )
    return scoring.score_payments(payments, DAILY_RULES, DAY)


def scores_prior_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the history against each user's prior payments only, avoiding look-ahead bias."""
    return scoring.score_against_earlier_payments(
        read_table(spark, data_dir, "payments")
    )


def scores_as_of_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce past decisions by scoring windows against point-in-time profiles."""
    return scoring.score_as_of(
        scoring.get_valid_windows(read_table(spark, data_dir, "closed_windows")),
        read_table(spark, data_dir, "stored_profiles"),
        read_table(spark, data_dir, "profile_deltas"),
    )


def scores_poisson_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scores from Poisson and step-function velocity signals for high-velocity windows."""
    windows = read_table(spark, data_dir, "closed_windows")
    high_velocity_windows = windows.where(
        col("tx_count") > DEFAULT_RULES.velocity_threshold
    )
    profiles = read_table(spark, data_dir, "stored_profiles")
    scores = scoring.score_windows(
        scoring.get_valid_windows(high_velocity_windows), profiles
    )
    return scoring.with_poisson_score(scores).select(
        *WINDOW_KEY,
        *("tx_count", "fraud_probability", "risk_level"),
        *("poisson_prob", "poisson_probability", "poisson_level"),
    )


def cold_start_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the alerts that a population baseline would add for users without a baseline."""
    return scoring.score_cold_starts(
        scoring.get_valid_windows(read_table(spark, data_dir, "closed_windows")),
        read_table(spark, data_dir, "stored_profiles"),
    )


def trimmed_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baselines with high outliers trimmed so that past fraud cannot inflate them."""
    return trim_baselines(read_table(spark, data_dir, "payments"))
