"""Jobs that prepare alerts for analysts, auditors and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payvigil.operators import alerts, episodes, summaries
from payvigil.sources.datasets import read_table
from payvigil.workspace import materialize


def alert_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each alert: the signal that triggered it, and the score without that signal."""
    return alerts.explain_alerts(read_table(spark, data_dir, "stored_scores"))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's consecutive alerts into cases, with a maximum gap of five minutes."""
    return episodes.build_alert_cases(read_table(spark, data_dir, "stored_scores"))


def alert_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill down from risky windows to their underlying payments, ranked by amount."""
    detail_columns = [
        "transaction_id",
        "user_id",
        "event_time",
        "amount",
        "country",
        "merchant",
    ]
    return alerts.get_alert_payments(
        read_table(spark, data_dir, "payments").select(detail_columns)
    )


def mixed_currency_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List multi-currency alerts, which need review because the scorer does not convert amounts."""
    return alerts.find_multi_currency_alerts(read_table(spark, data_dir, "payments"))


def merchant_risk_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's share of volume in risky windows, and its lift over all merchants."""
    payments = alerts.with_alerts(read_table(spark, data_dir, "payments"))
    return summaries.with_lift(materialize(summaries.by_merchant(payments)))


def risk_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down alerts and missed fraud by country, device and currency, with all subtotals."""
    return summaries.by_segment(
        alerts.with_alerts(read_table(spark, data_dir, "payments"))
    )


def hourly_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the scores per hour for a dashboard, with the trailing day's alert count."""
    return summaries.by_hour(read_table(spark, data_dir, "stored_scores"))


def daily_review_queue(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """List each day's highest-risk users who were not yet on the watch list."""
    scores = read_table(spark, data_dir, "stored_scores")
    return alerts.build_review_queue(
        scores, read_table(spark, data_dir, "watched_users"), size
    )


def review_sample(
    spark: SparkSession, data_dir: str, size: int = 50, seed: int = 42
) -> DataFrame:
    """Draw a reproducible stratified sample for audits, with equal window counts per risk level."""
    return alerts.sample_by_level(
        read_table(spark, data_dir, "stored_scores"), size, seed
    )
