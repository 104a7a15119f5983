"""Jobs that detect fraud patterns not covered by the window score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payvigil.operators import behaviour, episodes, network, propagation
from payvigil.sources.datasets import read_table


def country_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments made from a different country within an hour of the user's previous payment."""
    return behaviour.quick_country_changes(read_table(spark, data_dir, "payments"))


def rolling_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts in a rolling 60-second window, including those split across tumbling windows."""
    return behaviour.rolling_bursts(read_table(spark, data_dir, "payments"))


def split_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect structuring: spending that stays below the thresholds by spanning several windows."""
    return episodes.find_structuring_episodes(
        read_table(spark, data_dir, "stored_scores")
    )


def behaviour_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that deviate from the user's home country, device or typical amount."""
    return behaviour.find_unusual_payments(read_table(spark, data_dir, "payments"))


def merchant_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect per-minute spikes in the number of accounts paying a merchant, without labels."""
    return network.find_merchant_spikes(read_table(spark, data_dir, "payments"))


def compromised_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score merchants by their customers' subsequent fraud rate, to trace data breaches."""
    return network.find_compromised_merchants(read_table(spark, data_dir, "payments"))


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the accounts that are linked by fraud at the same merchant in the same minute."""
    return network.find_fraud_rings(read_table(spark, data_dir, "payments"))


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk from known fraud over the user-merchant graph to rank accounts by exposure."""
    return propagation.propagate_risk(read_table(spark, data_dir, "payments"))
