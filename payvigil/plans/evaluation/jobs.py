"""Jobs that evaluate the scorer: label-based metrics, settings backtests and drift monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payvigil.operators import anomalies, drift, evaluation
from payvigil.operators.evaluation import labelled_scores
from payvigil.sources.datasets import read_table
from payvigil.sources.files import write_parquet
from payvigil.workspace import create_job_folder, materialize


def label_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily alert precision and recall against the fraud labels."""
    return evaluation.compute_daily_confusion_matrix(
        labelled_scores(read_table(spark, data_dir, "payments"))
    )


def cutoff_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert volume, precision, recall and false positives at every possible cutoff."""
    return evaluation.evaluate_cutoffs(
        labelled_scores(read_table(spark, data_dir, "payments"))
    )


def signal_ranking_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC of each signal and of the overall score against the fraud labels."""
    return evaluation.compute_signal_auc(
        labelled_scores(read_table(spark, data_dir, "payments"))
    )


def detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time from fraud onset to first alert, and how much a block would then prevent."""
    return evaluation.compute_time_to_alert(read_table(spark, data_dir, "payments"))


def settings_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each candidate setting on past payments, and compare alert volume and quality."""
    return evaluation.backtest_settings(
        read_table(spark, data_dir, "payments"),
        read_table(spark, data_dir, "risk_settings"),
    )


def inject_anomalies(
    spark: SparkSession, data_dir: str, rate: float = 0.05, seed: int = 42
) -> DataFrame:
    """Deterministically inject labelled anomalies into the payments for backtesting."""
    return anomalies.plant_anomalies(
        read_table(spark, data_dir, "payments"), rate, seed
    ).select(
        *(
            "transaction_id",
            "user_id",
            "event_time",
            "original_amount",
            "original_country",
        ),
        *("anomaly_kind", "amount", "country", "is_fraud_simulated"),
    )


def injected_anomaly_backtest(
    spark: SparkSession,
    data_dir: str,
    rate: float = 0.05,
    seed: int = 42,
    rates_path: str = "",
) -> DataFrame:
    """Score each window before and after anomaly injection, and write detection rates by kind."""
    injected = anomalies.plant_anomalies(
        read_table(spark, data_dir, "payments"), rate, seed
    )
    comparison = materialize(anomalies.compare_injection_scores(injected))
    rates = anomalies.detection_rates(comparison)
    write_parquet(rates, rates_path or create_job_folder(spark, "detection-rates"))
    return comparison


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of each day's scores against all prior days."""
    return drift.compute_daily_psi(read_table(spark, data_dir, "stored_scores"))


def baseline_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose stored baseline is missing, invalid or has drifted from recent spending."""
    return drift.check_baseline_drift(
        read_table(spark, data_dir, "payments"),
        read_table(spark, data_dir, "stored_profiles"),
    )
