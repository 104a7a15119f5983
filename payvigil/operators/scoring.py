"""Score activity windows against a baseline: the user's mean payment amount."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit, struct, try_divide, when

from payvigil.functions import signals
from payvigil.functions.clock import DAY, MINUTE, period_start
from payvigil.functions.values import is_finite, is_positive_finite
from payvigil.operators.activity import (
    aggregate_activity_windows,
    filter_valid_payments,
)
from payvigil.operators.joins import lookup_join
from payvigil.operators.ordered import add_preceding_aggregates
from payvigil.operators.profiles import is_valid_delta, mean_amount, aggregate_spending
from payvigil.schemas import SCORES, SIGNAL_COLUMNS, WINDOW_COLUMNS, WINDOW_KEY
from payvigil.settings import DEFAULT_RULES, RiskRules


def score(windows: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Add the signals, fraud probability and risk level to windows with a ``baseline_amount``.

    Without a positive, finite baseline, only the payment count contributes to the score.
    """
    baseline = col("baseline_amount")
    ratio = signals.deviation_ratio(col("avg_amount"), baseline)
    amount_signal = signals.amount_signal(col("sum_amount"), rules)
    return (
        windows.withColumn("amount_deviation_ratio", ratio)
        .withColumns(
            {
                "velocity_prob": signals.velocity_signal(col("tx_count"), rules),
                "amount_prob": when(
                    is_positive_finite(baseline), amount_signal
                ).otherwise(0.0),
                "deviation_prob": signals.deviation_signal(
                    col("amount_deviation_ratio"), rules
                ),
            }
        )
        .withColumn("fraud_probability", signals.fraud_probability(rules))
        .withColumn("risk_level", signals.risk_level(col("fraud_probability"), rules))
    )


def with_baselines(windows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add each user's mean payment as ``baseline_amount``; null for a user without a profile."""
    baselines = profiles.select(
        "user_id", col("avg_transaction_amount").alias("baseline_amount")
    )
    return lookup_join(windows, baselines, ["user_id"])


def score_windows(
    windows: DataFrame, profiles: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Score windows against a profile table."""
    return score(with_baselines(windows, profiles), rules).drop("baseline_amount")


def score_payments(
    payments: DataFrame,
    rules: RiskRules = DEFAULT_RULES,
    window_seconds: int = MINUTE,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Score every window against the user's mean over the full payment history."""
    payments = filter_valid_payments(payments)
    windows = aggregate_activity_windows(payments, window_seconds, extra)
    return score_windows(windows, aggregate_spending(payments), rules)


def is_valid_window() -> Column:
    """Check whether a finalized window has the user and finite amounts the score table requires."""
    return col("user_id").isNotNull() & is_finite("sum_amount", "avg_amount")


def get_valid_windows(windows: DataFrame) -> DataFrame:
    """Return the valid finalized windows, deduplicated by window key to remove replays."""
    return (
        windows.where(is_valid_window())
        .select(WINDOW_COLUMNS)
        .dropDuplicates(WINDOW_KEY)
    )


def score_against_earlier_payments(
    payments: DataFrame, rules: RiskRules = DEFAULT_RULES, window_seconds: int = MINUTE
) -> DataFrame:
    """Score windows against the user's mean payment in prior windows, avoiding look-ahead bias."""
    # Drop the mean so that windows and running totals use the same aggregates and share one scan.
    windows = add_preceding_aggregates(
        aggregate_activity_windows(
            filter_valid_payments(payments), window_seconds
        ).drop("avg_amount"),
        ["tx_count", "sum_amount"],
        keys=["user_id"],
        order=["window_start"],
        bucket=period_start("window_start", DAY),
    ).withColumns(
        {
            "avg_amount": col("sum_amount") / col("tx_count"),
            "prior_payments": coalesce("tx_count_before", lit(0)),
            "baseline_amount": try_divide("sum_amount_before", "tx_count_before"),
        }
    )
    return score(windows, rules).select(
        *SCORES.columns, "prior_payments", "baseline_amount"
    )


def score_as_of(
    windows: DataFrame,
    profiles: DataFrame,
    deltas: DataFrame,
    rules: RiskRules = DEFAULT_RULES,
) -> DataFrame:
    """Score windows against ``profiles`` plus the deltas written as of each window's start.

    Windows and deltas are unioned into one timeline per user, which avoids a range join of each
    window to all its deltas.
    """
    valid_deltas = (
        deltas.where(is_valid_delta())
        .dropDuplicates(["user_id", "batch_id"])
        .select(
            "user_id",
            col("last_updated").alias("at"),
            lit(False).alias("is_window"),
            lit(1).alias("deltas"),
            col("total_transactions").alias("payments"),
            col("total_amount").alias("spent"),
        )
    )
    timeline = windows.withColumns({"at": col("window_start"), "is_window": lit(True)})
    windows_with_deltas = add_preceding_aggregates(
        timeline.unionByName(valid_deltas, allowMissingColumns=True),
        ["deltas", "payments", "spent"],
        keys=["user_id"],
        order=["at", "is_window"],
        bucket=period_start("at", DAY),
    ).where("is_window")

    merged_mean = mean_amount(
        coalesce("total_amount", lit(0.0)) + col("spent_before"),
        coalesce("total_transactions", lit(0)) + col("payments_before"),
    )
    has_no_deltas = col("deltas_before").isNull()
    baseline = when(has_no_deltas, col("avg_transaction_amount")).otherwise(merged_mean)
    windows_with_baseline = lookup_join(
        windows_with_deltas, profiles, ["user_id"]
    ).withColumns(
        {
            "applied_deltas": coalesce("deltas_before", lit(0)),
            "baseline_amount": baseline,
        }
    )
    return score(windows_with_baseline, rules).select(
        *SCORES.columns, "applied_deltas", "baseline_amount"
    )


def score_cold_starts(
    windows: DataFrame, profiles: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Score the windows of users with no valid baseline, both with and without a fallback.

    Without a baseline, high spending goes undetected. The fallback is the mean of valid baselines.
    """
    valid_profiles = profiles.where(is_positive_finite(col("avg_transaction_amount")))
    cold_start_windows = lookup_join(
        windows, valid_profiles.select("user_id"), ["user_id"], "left_anti"
    )
    default_scores = score(
        cold_start_windows.withColumn("baseline_amount", lit(0.0)), rules
    )
    fallback_baseline = valid_profiles.agg(avg("avg_transaction_amount")).scalar()
    windows_with_fallback = default_scores.withColumns(
        {
            "usual": struct("fraud_probability", "risk_level"),
            "baseline_amount": fallback_baseline,
        }
    )
    return score(windows_with_fallback, rules).select(
        *WINDOW_KEY,
        *("tx_count", "sum_amount", "usual.*"),
        col("baseline_amount").alias("fallback_baseline"),
        col("fraud_probability").alias("fallback_probability"),
        col("risk_level").alias("fallback_level"),
    )


def with_poisson_score(
    scores: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Add an alternative signal, score and risk level based on a true Poisson test of velocity."""
    count = col("tx_count")
    mean = rules.velocity_threshold
    signal = when(count > mean, signals.poisson_signal(count, mean)).otherwise(0.0)
    probability = signals.fraud_probability(
        rules, ["poisson_prob", *SIGNAL_COLUMNS[1:]]
    )
    return (
        scores.withColumn("poisson_prob", signal)
        .withColumn("poisson_probability", probability)
        .withColumn(
            "poisson_level", signals.risk_level(col("poisson_probability"), rules)
        )
    )


def recompute_scores(scores: DataFrame, rules: RiskRules) -> DataFrame:
    """Recompute the score and risk level from stored signals, for rows where all are finite."""

    def recompute(df: DataFrame, name: str, value: Column) -> DataFrame:
        has_finite_signals = is_finite(*SIGNAL_COLUMNS)
        return df.withColumn(name, when(has_finite_signals, value).otherwise(col(name)))

    rescored = recompute(scores, "fraud_probability", signals.fraud_probability(rules))
    return recompute(
        rescored, "risk_level", signals.risk_level(col("fraud_probability"), rules)
    )
