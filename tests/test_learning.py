"""Tests that models are accurate on held-out data and free of label and look-ahead leakage."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from payvigil.learning.classifier import LABEL, FraudModel
from payvigil.learning.outliers import score_window_outliers
from payvigil.learning.segments import segment_users
from payvigil.operators.evaluation import labelled_scores
from payvigil.plans.models import jobs
from payvigil.plans.workbench import JobContext
from payvigil.sources.datasets import read_table, write_table
from payvigil.sources.message_log import FolderLog
from payvigil.streaming.models import SCORED_SCHEMA, RefreshingScorer
from tests.builders import messages, payment, payments, profile, profiles, values
from tests.comparison import assert_same_rows, expected


def to_pandas(df):
    return df.toArrow().to_pandas()


def roc_area(pdf, score_col, label_col):
    labelled = pdf.dropna(subset=label_col)
    is_fraud = labelled[label_col].astype(bool)
    n_pos, n_neg = is_fraud.sum(), (~is_fraud).sum()
    assert min(n_pos, n_neg) >= 100
    return (labelled[score_col].rank()[is_fraud].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def test_classifier_meets_min_auc_on_test_period(spark, medium_dir):
    scored_pdf = to_pandas(jobs.fraud_classifier(spark, medium_dir))
    assert roc_area(scored_pdf, "fraud_score", LABEL) >= 0.85


def test_scores_do_not_leak_test_labels_or_future_windows(spark, awkward_dir, tmp_path):
    time, label = col("event_time"), col(LABEL)
    is_early = time < lit(jobs.TEST_START) + expr("INTERVAL 2 MINUTES")
    early_df = read_table(spark, awkward_dir, "payments").where(is_early)
    flipped_df = early_df.withColumn(
        LABEL, when(time < jobs.TEST_START, label).otherwise(~label)
    )
    write_table(flipped_df, str(tmp_path), "payments")

    scored_df = jobs.fraud_classifier(spark, awkward_dir).drop(LABEL)
    assert to_pandas(scored_df).fraud_score.between(0, 1).all()
    assert not scored_df.where(is_early).isEmpty()
    rescored_df = jobs.fraud_classifier(spark, str(tmp_path)).drop(LABEL)
    assert_same_rows(rescored_df, scored_df.where(is_early))


def test_single_class_training_data_gives_constant_scores(spark):
    df = payments(
        spark, [payment(1, 0), payment(1, 9, 1e6), payment(2, 0, -1.0, country=None)]
    )
    assert len(set(values(FraudModel.train(df).score(df), "fraud_score"))) == 1


def test_streaming_model_scores_each_valid_message_once_and_meets_min_auc(
    spark, medium_dir
):
    scored_pdf = to_pandas(jobs.stream_model_scoring(spark, medium_dir))
    assert len(scored_pdf) == expected("accepted_messages", medium_dir).num_rows
    assert not scored_pdf.duplicated(["log_partition", "log_offset"]).any()
    assert scored_pdf.fraud_score.between(0, 1).all()
    assert roc_area(scored_pdf, "fraud_score", LABEL) >= 0.8


def test_refreshed_model_adapts_to_concept_drift(spark, empty_dir):
    def make_batch(legit_label=False, **fraud_fields):
        legit_fields = {LABEL: legit_label}
        return [
            payment(n % 20, n, **(legit_fields if n % 7 else fraud_fields))
            for n in range(1_400)
        ]

    ctx = JobContext(spark, empty_dir, "test")
    FraudModel.train(payments(spark, make_batch(country="FR", **{LABEL: True}))).save(
        ctx.output
    )
    log = FolderLog(spark, ctx.folder / "log")
    scored_table = ctx.table("scored", f"{SCORED_SCHEMA}, model_version int")
    drifted_batch = make_batch(device="tablet", **{LABEL: True})
    for batch in (drifted_batch, make_batch(None, **{LABEL: None}), drifted_batch):
        log.deliver(messages(spark, batch))
        scorer = RefreshingScorer(spark, ctx.output, ctx.folder / "refreshed")
        scorer.start(
            log.stream(), scored_table, ctx.rejects(), ctx.checkpoint
        ).awaitTermination()

    # The first batch trains a better model, and the unlabelled batch must not replace that model.
    by_version = dict(list(to_pandas(scored_table.read()).groupby("model_version")))
    assert {version: len(pdf) for version, pdf in by_version.items()} == {
        1: 1_400,
        2: 2_800,
    }
    assert roc_area(by_version[1], "fraud_score", LABEL) == 0.5
    assert roc_area(by_version[2], "fraud_score", LABEL) == 1


def test_outlier_scores_detect_fraud_without_labels(spark, medium_dir):
    payments_df = read_table(spark, medium_dir, "payments")
    outliers = to_pandas(score_window_outliers(payments_df.drop(LABEL)))
    windows = to_pandas(labelled_scores(payments_df)).merge(
        outliers, "left", ["user_id", "window_start"]
    )
    assert np.isfinite(windows.outlier_score).all()
    assert roc_area(windows, "outlier_score", "is_fraud") >= 0.8


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_fitted_weights_are_no_worse_than_grid_search(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    [fit] = jobs.fit_signal_weights(spark, data_dir).collect()
    windows = expected("labelled_scores", data_dir).to_pandas()
    signals = windows[["velocity_prob", "amount_prob", "deviation_prob"]].to_numpy()
    labels = windows.is_fraud.to_numpy()
    train_mask = (windows.window_start < jobs.TEST_START).to_numpy()

    def compute_mse(weights, mask):
        return np.mean(
            (1 - np.prod(1 - signals[mask] * weights, axis=1) - labels[mask]) ** 2
        )

    assert (fit.train_windows, fit.test_windows) == (
        train_mask.sum(),
        (~train_mask).sum(),
    )
    assert fit.train_error == pytest.approx(compute_mse(fit[:3], train_mask))
    assert fit.test_error == pytest.approx(compute_mse(fit[:3], ~train_mask))
    assert fit.default_test_error == pytest.approx(
        compute_mse((0.4, 0.4, 0.2), ~train_mask)
    )
    grid = product(np.linspace(0, 1, 21), repeat=3)
    assert (
        fit.train_error
        <= min(compute_mse(weights, train_mask) for weights in grid) + 1e-9
    )


def test_segments_are_compact_and_assign_users_to_nearest_centroid(spark, medium_dir):
    profiles_df = read_table(spark, medium_dir, "stored_profiles")
    users = to_pandas(segment_users(profiles_df)).merge(to_pandas(profiles_df))
    log_features = np.log(
        users[
            ["total_transactions", "avg_transaction_amount", "max_transaction_amount"]
        ]
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(users.segment).mean().to_numpy()
    distances = ((scaled_features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == users.segment) >= 0.95
    assert (
        distances[np.arange(len(users)), users.segment].sum()
        <= 0.6 * scaled_features.size
    )
    amounts_by_segment = users.groupby("segment").avg_transaction_amount
    assert np.allclose(users.segment_baseline, amounts_by_segment.transform("mean"))
    assert (users.segment_users == amounts_by_segment.transform("size")).all()


def test_identical_users_form_one_segment(spark):
    df = profiles(
        spark, *(profile(user, 3, 30.0) for user in range(4)), profile(9, 0, 0.0)
    )
    assert (
        values(segment_users(df), "segment_users", "segment_baseline")
        == [(4, 10.0)] * 4
    )


@pytest.mark.parametrize("users", [1, 3])
def test_fewer_users_than_segments_gives_one_segment_per_user(spark, users):
    df = profiles(spark, *(profile(user, 1, 10.0**user) for user in range(users)))
    assert values(segment_users(df), "segment_users") == [(1,)] * users


@pytest.mark.parametrize("job", [jobs.fraud_classifier, jobs.user_segments])
def test_fit_raises_when_not_converged(spark, small_dir, monkeypatch, job):
    monkeypatch.setattr("payvigil.learning.convergence.SAFETY_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        job(spark, small_dir)


def test_classifier_is_saved_to_model_path(spark, small_dir, tmp_path):
    jobs.fraud_classifier(spark, small_dir, model_path=f"{tmp_path}/model")
    assert FraudModel.load(spark, f"{tmp_path}/model").coefficients.weights
