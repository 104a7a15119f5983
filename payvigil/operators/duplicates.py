"""Deduplicate redelivered payments and measure their impact on scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, xxhash64

from payvigil.functions.signals import is_alert
from payvigil.operators.scoring import score_payments
from payvigil.schemas import WINDOW_KEY
from payvigil.settings import DEFAULT_RULES, RiskRules
from payvigil.workspace import materialize

# Payment content columns, in tie-breaking order for duplicates with the same arrival time.
_SCORING_COLUMNS = ("user_id", "event_time", "amount")
_CONTENT_COLUMNS = (
    *_SCORING_COLUMNS,
    "currency",
    "country",
    "device",
    "merchant",
    "is_fraud_simulated",
)


def deduplicate_payments(
    payments: DataFrame, columns: Sequence[str] = _CONTENT_COLUMNS
) -> DataFrame:
    """Keep each transaction's first arrival, with a ``copies`` count and a ``conflicting`` flag.

    Payments without an id cannot be matched and are all kept. Selecting the row with ``min``
    allows map-side partial aggregation, so a heavily duplicated id does not cause skew.
    """
    nulls_last_keys = [
        key for name in columns for key in (isnull(name).alias(f"no_{name}"), col(name))
    ]
    content_hash = xxhash64(*nulls_last_keys)
    has_id = col("transaction_id").isNotNull()
    output_cols = [*columns, "received_at"]
    deduplicated = (
        payments.where(has_id)
        .groupBy("transaction_id")
        .agg(
            F.min(struct("received_at", *nulls_last_keys)).alias("first"),
            count("*").alias("copies"),
            (F.min(content_hash) != F.max(content_hash)).alias("conflicting"),
        )
        .select(
            "transaction_id",
            *(f"first.{name}" for name in output_cols),
            "copies",
            "conflicting",
        )
    )
    null_id_payments = payments.where(~has_id).select(
        "transaction_id",
        *output_cols,
        lit(1).alias("copies"),
        lit(False).alias("conflicting"),
    )
    return deduplicated.unionByName(null_id_payments)


def measure_redelivery_impact(
    payments: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Return windows whose payment count or risk level changes after deduplication."""
    deduplicated = materialize(
        deduplicate_payments(payments, _SCORING_COLUMNS).select(*_SCORING_COLUMNS)
    )
    score_cols = [*WINDOW_KEY, "tx_count", "fraud_probability", "risk_level"]
    raw_scores = score_payments(payments, rules).select(score_cols)
    dedup_scores = (
        score_payments(deduplicated, rules)
        .select(score_cols)
        .toDF(*WINDOW_KEY, "dedup_count", "dedup_probability", "dedup_level")
    )
    is_alert_after_dedup = coalesce(is_alert("dedup_level"), lit(False))
    return (
        raw_scores.join(dedup_scores, WINDOW_KEY, "left")
        .fillna(0, ["dedup_count"])
        .where("tx_count != dedup_count OR risk_level != dedup_level")
        .withColumn("false_alert", is_alert() & ~is_alert_after_dedup)
    )
