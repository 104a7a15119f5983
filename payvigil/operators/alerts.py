"""Alert triage: explanations, underlying payments, review queues and audit samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    greatest,
    isnan,
    isnotnull,
    least,
    lit,
    md5,
    rank,
    struct,
    unix_seconds,
    when,
)

from payvigil.functions import signals
from payvigil.functions.clock import day_start, utc_day
from payvigil.functions.signals import is_alert
from payvigil.functions.values import amount_bucket, clean_code, is_finite
from payvigil.operators.activity import filter_valid_payments, with_window_start
from payvigil.operators.joins import salted_lookup_join
from payvigil.operators.lookups import deduplicate_watch_list
from payvigil.operators.ordered import add_preceding_aggregates, top_n_per_group
from payvigil.operators.scoring import score_payments
from payvigil.schemas import SIGNAL_COLUMNS, WINDOW_KEY
from payvigil.settings import DEFAULT_RULES, RiskRules
from payvigil.workspace import materialize


def explain_alerts(scores: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Return each alert's strongest signal and whether it was needed to trigger the alert."""
    velocity, amount, deviation = signals.weighted_signals(rules)

    def build_cause(name: str, strength: Column, *other_signals: Column) -> Column:
        return struct(
            lit(name).alias("main_signal"),
            strength.alias("main_strength"),
            F.round(signals.noisy_or(other_signals), signals.SCORE_PLACES).alias(
                "probability_without"
            ),
        )

    main_cause = (
        when(
            velocity >= greatest(amount, deviation),
            build_cause("velocity", velocity, amount, deviation),
        )
        .when(amount >= deviation, build_cause("amount", amount, velocity, deviation))
        .otherwise(build_cause("deviation", deviation, velocity, amount))
    )
    return (
        scores.where(is_alert() & is_finite(*SIGNAL_COLUMNS))
        .withColumn("cause", main_cause)
        .select(*WINDOW_KEY, "fraud_probability", "cause.*")
        .withColumn(
            "decisive", col("probability_without") < rules.medium_risk_threshold
        )
    )


def _compute_alert_windows(payments: DataFrame, rules: RiskRules) -> DataFrame:
    alerts = score_payments(payments, rules).where(is_alert())
    return materialize(
        alerts.select(*WINDOW_KEY, "tx_count", "sum_amount", "fraud_probability")
    )


def _join_alerts(payments: DataFrame, alerts: DataFrame, how: str) -> DataFrame:
    return salted_lookup_join(
        with_window_start(filter_valid_payments(payments)),
        alerts,
        WINDOW_KEY,
        "tx_count",
        how,
    )


def with_alerts(payments: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Return valid payments with ``is_flagged``, which is true if their window raises an alert."""
    joined = _join_alerts(payments, _compute_alert_windows(payments, rules), "left")
    return joined.select(*payments.columns, isnotnull("tx_count").alias("is_flagged"))


def get_alert_payments(
    payments: DataFrame, rules: RiskRules = DEFAULT_RULES, crowd: int = 20_000
) -> DataFrame:
    """Return each alert's payments with the window's count and score and their ``amount_rank``.

    The largest payment in a window has rank 1, and ties share a rank. Windows with more than
    ``crowd`` payments are treated as skewed and ranked in buckets to avoid a single-task sort.
    """
    alerts = _compute_alert_windows(payments, rules)
    is_skewed = col("tx_count") > crowd
    flagged = _join_alerts(payments, alerts, "inner")
    if alerts.where(is_skewed).isEmpty():
        ranked = _rank_by_sorting(flagged)
    else:
        flagged = materialize(flagged)
        non_skewed = flagged.where(~is_skewed)
        skewed = flagged.where(is_skewed)
        ranked = _rank_by_sorting(non_skewed).unionByName(_rank_by_bucketing(skewed))
    return ranked.select(
        *payments.columns,
        "window_start",
        "tx_count",
        "fraud_probability",
        "amount_rank",
    )


def _rank_by_sorting(payments: DataFrame) -> DataFrame:
    rank_window = Window.partitionBy(WINDOW_KEY).orderBy(desc("amount"))
    return payments.withColumn("amount_rank", rank().over(rank_window).cast("bigint"))


def _rank_by_bucketing(payments: DataFrame) -> DataFrame:
    join_keys = [*WINDOW_KEY, "amount"]
    ranks = add_preceding_aggregates(
        payments.groupBy(join_keys).count(),
        ["count"],
        keys=WINDOW_KEY,
        order=[desc("amount")],
        bucket=-amount_bucket(col("amount")),
    ).select(
        *join_keys, "count", (coalesce("count_before", lit(0)) + 1).alias("amount_rank")
    )
    return salted_lookup_join(payments, materialize(ranks), join_keys, "count").drop(
        "count"
    )


def find_multi_currency_alerts(
    payments: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Return alerts that mix known currencies, each with its top currency by total amount."""
    alerts = _compute_alert_windows(payments, rules)
    return (
        _join_alerts(payments, alerts, "inner")
        .groupBy(*alerts.columns, clean_code("currency").alias("currency"))
        .agg(F.sum("amount").alias("spent"))
        .dropna(subset="currency")
        .groupBy(alerts.columns)
        .agg(
            count("*").alias("currencies"),
            F.min(struct(-col("spent"), "currency"))["currency"].alias("main_currency"),
            F.max("spent").alias("main_amount"),
        )
        .where(col("currencies") > 1)
    )


def build_review_queue(
    scores: DataFrame, watch_list: DataFrame, size: int = 20
) -> DataFrame:
    """Return each day's highest-risk users, excluding those watch-listed before that day."""
    candidates = (
        scores.where(is_alert() & ~isnan("fraud_probability"))
        .groupBy(utc_day("window_start").alias("window_day"), "user_id")
        .agg(
            count("*").alias("alerts"),
            F.max("fraud_probability").alias("peak_probability"),
            F.sum("sum_amount").alias("alert_amount"),
        )
    )
    listed_at = col("first_listed_at")
    eligible = candidates.join(
        deduplicate_watch_list(watch_list), "user_id", "left"
    ).where(listed_at.isNull() | (listed_at >= day_start("window_day")))
    order = [desc("peak_probability"), desc("alerts"), "user_id"]
    queue = top_n_per_group(
        eligible, size, keys=["window_day"], order=order, rank="queue_rank"
    )
    return queue.select(
        "window_day",
        "user_id",
        "queue_rank",
        "alerts",
        "peak_probability",
        "alert_amount",
    )


def sample_by_level(scores: DataFrame, size: int = 50, seed: int = 42) -> DataFrame:
    """Return a stratified sample of up to ``size`` windows per risk level, with sample weights.

    The windows with the smallest MD5 of ``SEED:review:USER:EPOCH_SECONDS`` are selected, so an
    auditor can reproduce the sample with any tool.
    """
    epoch_seconds = unix_seconds("window_start")
    sample_hash = md5(
        concat_ws(":", lit(seed), lit("review"), "user_id", epoch_seconds)
    )
    sampled = top_n_per_group(
        scores,
        size,
        keys=["risk_level"],
        order=[sample_hash, "window_start"],
        rank="draw",
    )
    weight = count("*") / least(count("*"), lit(size))
    weights = scores.groupBy("risk_level").agg(weight.alias("sample_weight"))
    return sampled.join(weights, "risk_level").select(
        *WINDOW_KEY, "risk_level", "fraud_probability", "sample_weight"
    )
