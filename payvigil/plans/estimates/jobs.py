"""Approximate aggregation jobs that trade a small, known error for bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payvigil.operators import estimates
from payvigil.operators.activity import filter_valid_payments
from payvigil.operators.profiles import build_cumulative_profiles, daily_summaries
from payvigil.plans.workbench import JobContext
from payvigil.sources.datasets import read_table

THRESHOLD_MEASURES = (
    "tx_count",
    "sum_amount",
    "amount_deviation_ratio",
    "fraud_probability",
)
THRESHOLD_PER_MILLE = (500, 900, 950, 990, 999)


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct payment countries per user."""
    return estimates.estimate_locations_per_user(
        read_table(spark, data_dir, "payments")
    )


def approx_location_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a summary per user and day, then merge them into running totals and country counts."""
    ctx = JobContext(spark, data_dir, "daily-summaries")
    summaries = daily_summaries(filter_valid_payments(ctx.read("payments")))
    summary_table = ctx.table("summaries", summaries.schema)
    summary_table.replace(summaries)
    return build_cumulative_profiles(summary_table.read())


def approx_threshold_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the upper quantiles of counts, sums, ratios and scores for threshold tuning."""
    scores = read_table(spark, data_dir, "stored_scores")
    return estimates.estimate_quantiles(scores, THRESHOLD_MEASURES, THRESHOLD_PER_MILLE)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing-week active and alerted users for state sizing and staffing."""
    return estimates.active_users(read_table(spark, data_dir, "stored_scores"))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts whose payment volume constantly triggers the velocity signal."""
    return estimates.find_heavy_hitters(read_table(spark, data_dir, "payments"))
