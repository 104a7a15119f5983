"""Evaluate scores against fraud labels and backtest alternative settings."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    create_map,
    desc,
    explode,
    floor,
    lit,
    try_divide,
    when,
)

from payvigil.functions.clock import add_seconds, seconds_between, utc_day
from payvigil.functions.signals import is_alert, level_counts
from payvigil.functions.values import (
    all_of,
    is_finite,
    is_labelled_fraud,
    sum_or_zero,
    sum_where,
)
from payvigil.operators.activity import (
    aggregate_activity_windows,
    filter_valid_payments,
    window_aggregates,
    with_window_start,
)
from payvigil.operators.joins import can_broadcast, lookup_join
from payvigil.operators.lateness import is_late_arrival
from payvigil.operators.ordered import add_preceding_aggregates, cumulative_frame
from payvigil.operators.profiles import aggregate_spending
from payvigil.operators.scoring import (
    score,
    score_against_earlier_payments,
    score_payments,
    with_baselines,
)
from payvigil.schemas import SIGNAL_COLUMNS, WINDOW_KEY
from payvigil.settings import DEFAULT_RULES, DEFAULT_WINDOWING, RiskRules, Windowing
from payvigil.workspace import materialize

_POSITIVE_SETTINGS = [
    "window_seconds",
    "velocity_threshold",
    "amount_threshold",
    "deviation_threshold",
]


def _window_label() -> Column:
    return bool_or(is_labelled_fraud()).alias("is_fraud")


def labelled_scores(payments: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Score windows and set ``is_fraud`` if any of their payments is labelled as fraud."""
    return score_payments(payments, rules, extra=[_window_label()])


def compute_daily_confusion_matrix(labelled: DataFrame) -> DataFrame:
    """Compute the daily confusion matrix of alerts against labels, with precision and recall."""
    is_flagged = col("flagged")
    is_fraud = col("is_fraud")
    true_positives = count_if(is_flagged & is_fraud)
    predictions = labelled.select(
        utc_day("window_start").alias("window_day"),
        is_alert().alias("flagged"),
        is_fraud,
    )
    return predictions.groupBy("window_day").agg(
        true_positives.alias("true_positives"),
        count_if(is_flagged & ~is_fraud).alias("false_positives"),
        count_if(~is_flagged & is_fraud).alias("false_negatives"),
        count_if(~is_flagged & ~is_fraud).alias("true_negatives"),
        try_divide(true_positives, count_if(is_flagged)).alias("alert_precision"),
        try_divide(true_positives, count_if(is_fraud)).alias("alert_recall"),
    )


def compute_score_histogram(labelled: DataFrame) -> DataFrame:
    """Count total and fraud windows per score. Four-decimal scores give at most 10,001 rows."""
    return labelled.groupBy("fraud_probability").agg(
        count("*").alias("windows"), count_if("is_fraud").alias("fraud_windows")
    )


def evaluate_cutoffs(labelled: DataFrame) -> DataFrame:
    """Compute alert volume, precision, recall and false positive rate at each score cutoff."""
    running_frame = cumulative_frame(Window.orderBy(desc("fraud_probability")))
    full_frame = running_frame.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged_count = F.sum("windows").over(running_frame)
    true_positives = F.sum("fraud_windows").over(running_frame)
    total_count = F.sum("windows").over(full_frame)
    fraud_count = F.sum("fraud_windows").over(full_frame)
    return compute_score_histogram(labelled).select(
        col("fraud_probability").alias("cutoff"),
        flagged_count.alias("flagged"),
        true_positives.alias("true_positives"),
        try_divide(true_positives, flagged_count).alias("alert_precision"),
        try_divide(true_positives, fraud_count).alias("alert_recall"),
        try_divide(flagged_count - true_positives, total_count - fraud_count).alias(
            "false_positive_rate"
        ),
    )


def compute_roc_auc(predictions: DataFrame, key: str) -> DataFrame:
    """Compute the ROC AUC of ``value`` (0 to 1) against the ``is_fraud`` label for each ``key``.

    The AUC is exact for values rounded to six decimal places, with ties counting as half. It uses
    cumulative counts over the distinct values to avoid comparing rows pairwise.
    """
    value = col("value")
    positives = col("fraud")
    negatives = col("other")
    counts = predictions.groupBy(key, F.round(value, 6).alias("value")).agg(
        count_if("is_fraud").alias("fraud"), count_if(~col("is_fraud")).alias("other")
    )
    cumulative_counts = add_preceding_aggregates(
        materialize(counts),
        ["other"],
        keys=[key],
        order=[value],
        bucket=floor(value * 1_000),
    )
    negatives_below = coalesce("other_before", lit(0)) + negatives / 2
    pair_count = F.sum(positives).cast("double") * F.sum(negatives)
    return cumulative_counts.groupBy(key).agg(
        sum_or_zero(positives).alias("fraud_rows"),
        sum_or_zero(negatives).alias("other_rows"),
        try_divide(F.sum(value * positives), F.sum(positives)).alias("fraud_mean"),
        try_divide(F.sum(value * negatives), F.sum(negatives)).alias("other_mean"),
        try_divide(F.sum(negatives_below * positives), pair_count).alias("roc_area"),
    )


def compute_signal_auc(labelled: DataFrame) -> DataFrame:
    """Compute the ROC AUC of each signal and of the combined score."""
    names = [*SIGNAL_COLUMNS, "fraud_probability"]
    signal_map = create_map(
        *(expr for name in names for expr in (lit(name), col(name)))
    )
    predictions = labelled.select(
        "is_fraud", explode(signal_map).alias("signal_name", "value")
    )
    all_signals = labelled.sparkSession.tvf.explode(lit(names)).toDF("signal_name")
    return (
        all_signals.join(
            compute_roc_auc(predictions, "signal_name"), "signal_name", "left"
        )
        .fillna(0, ["fraud_rows", "other_rows"])
        .withColumnsRenamed(
            {"fraud_rows": "fraud_windows", "other_rows": "other_windows"}
        )
    )


def compute_time_to_alert(
    payments: DataFrame,
    rules: RiskRules = DEFAULT_RULES,
    windowing: Windowing = DEFAULT_WINDOWING,
) -> DataFrame:
    """Compute when a streaming job would first alert, if ever, on each user's daily labelled fraud.

    The simulation ignores payments that arrive after their window closes and bases each score
    only on history from the user's earlier windows. ``stoppable_amount`` is that day's fraud
    amount in windows that start at or after the first alert.
    """
    is_on_time = ~is_late_arrival(windowing)
    scored = score_against_earlier_payments(
        payments.where(is_on_time), rules, windowing.seconds
    )
    fraud_windows = aggregate_activity_windows(
        filter_valid_payments(payments).where(is_labelled_fraud()),
        windowing.seconds,
        [
            F.min("event_time").alias("first_fraud_at"),
            bool_or(is_on_time).alias("is_seen"),
        ],
    )
    # The number of windows per day is bounded, so partitions stay small even for high-volume users.
    partition_keys = ["user_id", "fraud_day"]
    closed_at = add_seconds("window_end", windowing.delay_seconds)
    raised_at = when(is_alert() & col("is_seen"), closed_at)
    first_fraud_at = F.min("first_fraud_at")
    first_alert_at = F.min("alerted_at")
    is_after_alert = col("window_start") >= col("alerted_at")
    return (
        fraud_windows.join(
            scored.where(is_alert()).select(*WINDOW_KEY, "risk_level"),
            WINDOW_KEY,
            "left",
        )
        .withColumn("fraud_day", utc_day("window_start"))
        .withColumn(
            "alerted_at", F.min(raised_at).over(Window.partitionBy(partition_keys))
        )
        .groupBy(partition_keys)
        .agg(
            first_fraud_at.alias("first_fraud_at"),
            first_alert_at.alias("alerted_at"),
            seconds_between(first_fraud_at, first_alert_at).alias("delay_seconds"),
            F.sum("tx_count").alias("fraud_payments"),
            F.sum("sum_amount").alias("fraud_amount"),
            sum_where(is_after_alert, "sum_amount").alias("stoppable_amount"),
        )
    )


def backtest_settings(payments: DataFrame, settings: DataFrame) -> DataFrame:
    """Compute alert volume, precision and recall for each valid row of candidate ``settings``.

    Windows are aggregated once per distinct duration and reused by all settings with that duration.
    """
    candidates = settings.where(
        all_of(col(name) > 0 for name in _POSITIVE_SETTINGS)
        & is_finite(*asdict(DEFAULT_RULES))
    ).select("setting_id", "window_seconds", *asdict(DEFAULT_RULES))
    window_durations = candidates.agg(collect_set("window_seconds")).scalar()

    payments = filter_valid_payments(payments)
    windows = (
        payments.withColumn("window_seconds", window_durations)
        .withColumn("window_seconds", explode("window_seconds"))
        .transform(with_window_start, col("window_seconds"))
        .groupBy("window_seconds", *WINDOW_KEY)
        .agg(*window_aggregates(), _window_label())
        .transform(with_baselines, aggregate_spending(payments))
    )
    settings_lookup = broadcast(candidates) if can_broadcast(candidates) else candidates
    windows_with_settings = lookup_join(
        windows, settings_lookup, ["window_seconds"], "inner"
    )
    counts = (
        score(windows_with_settings, RiskRules.from_columns())
        .groupBy("setting_id")
        .agg(
            *level_counts(),
            count_if("is_fraud").alias("fraud_windows"),
            count_if(col("is_fraud") & is_alert()).alias("caught_windows"),
        )
    )
    alert_count = col("medium_windows") + col("high_windows")
    return (
        candidates.select("setting_id")
        .join(counts, "setting_id", "left")
        .fillna(0)
        .withColumn("alert_precision", try_divide("caught_windows", alert_count))
        .withColumn("alert_recall", try_divide("caught_windows", "fraud_windows"))
    )
