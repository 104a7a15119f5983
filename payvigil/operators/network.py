"""User-merchant network analysis: traffic spikes, fraud rings and compromised merchants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    lit,
    ln,
    sqrt,
    try_divide,
)

from payvigil.functions.clock import MINUTE, period_start
from payvigil.functions.values import is_labelled_fraud
from payvigil.operators.activity import filter_valid_payments
from payvigil.operators.components import connected_components
from payvigil.operators.joins import lookup_join
from payvigil.workspace import materialize


def filter_with_user_and_merchant(payments: DataFrame) -> DataFrame:
    """Return the payments with a non-null user and a non-empty merchant."""
    return payments.where(col("user_id").isNotNull() & (col("merchant") != ""))


def find_merchant_spikes(
    payments: DataFrame, min_users: int = 3, min_z_score: float = 4.0
) -> DataFrame:
    """Find the minutes in which a merchant has significantly more distinct users than expected.

    This detects coordinated accounts before any fraud labels are available.
    ``expected_users`` is the merchant's rate in all other minutes, including idle ones, scaled by
    the other merchants' traffic in this minute. ``z_score`` is the Poisson deviance from that
    expectation, expressed in standard deviations.
    """
    minute_stats = materialize(
        filter_with_user_and_merchant(filter_valid_payments(payments))
        .groupBy("merchant", period_start("event_time", MINUTE).alias("minute_start"))
        .agg(
            count_distinct("user_id").alias("users"),
            count("*").alias("payment_count"),
            F.sum("amount").alias("total_amount"),
        )
    )
    users = col("users")
    expected = col("expected_users")
    candidates = minute_stats.where(users >= min_users)
    for key, total_col in (("merchant", "of_merchant"), ("minute_start", "of_minute")):
        candidates = lookup_join(
            candidates,
            minute_stats.groupBy(key).agg(F.sum(users).alias(total_col)),
            [key],
        )
    # Add-one smoothing: one extra user per minute elsewhere accounts for time in a sparse feed.
    total_traffic = minute_stats.agg(
        F.sum(users) + count_distinct("minute_start")
    ).scalar()
    current_traffic = col("of_minute") - users + 1
    other_traffic = greatest(
        total_traffic - col("of_merchant") - current_traffic, lit(1)
    )
    rate = (col("of_merchant") - users + 0.5) / other_traffic
    deviance = 2 * (users * ln(users / expected) - users + expected)
    return (
        candidates.select(
            *minute_stats.columns, (rate * current_traffic).alias("expected_users")
        )
        .where((users > expected) & (deviance >= min_z_score**2))
        .withColumn("z_score", sqrt(deviance))
    )


def find_fraud_rings(payments: DataFrame, period_seconds: int = MINUTE) -> DataFrame:
    """Find connected components of users linked by fraud at the same merchant in the same period.

    Each user is linked only to the minimum user ID in their merchant-period group. This yields the
    same components as linking every pair, with no more edges than payments.
    """
    group_keys = ["merchant", "period"]
    visits = (
        filter_with_user_and_merchant(payments)
        .where(col("is_fraud_simulated") & col("event_time").isNotNull())
        .select(
            "user_id",
            "merchant",
            period_start("event_time", period_seconds).alias("period"),
        )
        .distinct()
    )
    hubs = (
        visits.groupBy(group_keys)
        .agg(F.min("user_id").alias("host"), count("*").alias("users"))
        .where(col("users") > 1)
    )
    edges = materialize(
        lookup_join(visits, hubs, group_keys, "inner")
        .groupBy("user_id", "host")
        .count()
    )
    rings = connected_components(edges.select("user_id", "host")).toDF(
        "user_id", "ring_id"
    )
    ring_sizes = rings.groupBy("ring_id").agg(count("*").alias("ring_size"))
    cooccurrences = edges.groupBy("user_id").agg(F.sum("count").alias("shared_minutes"))
    return lookup_join(
        rings.join(cooccurrences, "user_id"), ring_sizes, ["ring_id"]
    ).select("user_id", "ring_id", "ring_size", "shared_minutes")


def find_compromised_merchants(payments: DataFrame) -> DataFrame:
    """Score each merchant by how many customers had their first fraud after paying there.

    Victims of a breach share a common point of purchase. ``z_score`` is the number of standard
    deviations by which a merchant's victim count exceeds the count expected from the overall rate.
    """
    payments = filter_valid_payments(payments)
    first_event_time = F.min("event_time")
    first_frauds = (
        payments.where(is_labelled_fraud())
        .groupBy("user_id")
        .agg(first_event_time.alias("hit_at"))
    )
    first_payments = (
        filter_with_user_and_merchant(payments)
        .groupBy("merchant", "user_id")
        .agg(first_event_time.alias("paid_at"))
    )
    merchants = materialize(
        lookup_join(first_payments, first_frauds, ["user_id"])
        .where("hit_at IS NULL OR paid_at < hit_at")
        .groupBy("merchant")
        .agg(count("*").alias("customers"), count("hit_at").alias("victims"))
    )
    base_rate = merchants.agg(F.sum("victims") / F.sum("customers")).scalar()
    expected = col("customers") * base_rate
    z_score = try_divide(col("victims") - expected, sqrt(expected * (1 - base_rate)))
    return merchants.withColumns({"expected_victims": expected, "z_score": z_score})
