"""Jobs that train models on the payment history and run inference."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from payvigil.learning.calibration import build_calibration_table
from payvigil.learning.classifier import FraudModel
from payvigil.learning.outliers import score_window_outliers
from payvigil.learning.segments import segment_users
from payvigil.learning.weights import fit_weights
from payvigil.operators.activity import filter_valid_payments
from payvigil.operators.evaluation import labelled_scores
from payvigil.plans.workbench import JobContext
from payvigil.sources.datasets import read_table
from payvigil.streaming.models import (
    SCORED_SCHEMA,
    RefreshingScorer,
    start_model_scoring,
)
from payvigil.workspace import create_job_folder

# Train/test split: models are trained on data before this time and tested on the rest.
TEST_START = datetime(2025, 3, 6, tzinfo=UTC)


def fit_signal_weights(
    spark: SparkSession, data_dir: str, test_start: datetime = TEST_START
) -> DataFrame:
    """Fit the three signal weights to the labels, and compare them with the defaults."""
    labelled = labelled_scores(read_table(spark, data_dir, "payments"))
    return fit_weights(labelled, col("window_start") < test_start)


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the rule-based score to the observed probability of fraud."""
    return build_calibration_table(
        labelled_scores(read_table(spark, data_dir, "payments"))
    )


def fraud_classifier(
    spark: SparkSession,
    data_dir: str,
    test_start: datetime = TEST_START,
    model_path: str = "",
) -> DataFrame:
    """Train and save a per-payment fraud model, then score the payments in the test period."""
    payments = filter_valid_payments(read_table(spark, data_dir, "payments"))
    path = model_path or create_job_folder(spark, "model")
    is_train = col("event_time") < test_start
    FraudModel.train(payments.where(is_train), sees_minute=True).save(path)
    scored = FraudModel.load(spark, path).score(payments.where(~is_train))
    return scored.select(
        "transaction_id",
        "user_id",
        "event_time",
        "amount",
        "is_fraud_simulated",
        "fraud_score",
    )


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each streamed message with a model trained on the payment history."""
    ctx = JobContext(spark, data_dir, "model-scoring")
    path = ctx.folder / "model"
    scored = ctx.table("scored", SCORED_SCHEMA)
    FraudModel.train(ctx.read("payments")).save(path)
    messages = ctx.backlog_in_batches("payment_messages")
    rejects = ctx.rejects()
    start_model_scoring(
        messages, path, scored, rejects, ctx.checkpoint
    ).awaitTermination()
    return scored.read()


def stream_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream day by day, promoting a retrained model whenever it performs better."""
    ctx = JobContext(spark, data_dir, "model-refresh")
    FraudModel.train(ctx.read("payments")).save(ctx.folder / "model")
    scorer = RefreshingScorer(spark, ctx.folder / "model", ctx.folder / "refreshed")
    scored = ctx.table("scored", f"{SCORED_SCHEMA}, model_version int")
    rejects = ctx.rejects()
    messages, days = ctx.day_by_day("payment_messages")
    for _ in days:
        scorer.start(messages, scored, rejects, ctx.checkpoint).awaitTermination()
    return scored.read()


def unlabelled_window_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every user's one-minute windows by an unsupervised outlier score."""
    return score_window_outliers(read_table(spark, data_dir, "payments"))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five peer groups, each with a baseline for users with limited history."""
    return segment_users(read_table(spark, data_dir, "stored_profiles"))
