"""Behaviour the three standard signals miss: impossible travel, cross-window bursts, outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, posexplode, struct, when

from payvigil.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    period_start,
    seconds_between,
    tick,
)
from payvigil.functions.values import clean_code, sum_where
from payvigil.operators.activity import compute_rolling_activity, filter_valid_payments
from payvigil.operators.joins import salted_lookup_join
from payvigil.operators.ordered import lower_median, find_adjacent_pairs
from payvigil.settings import DEFAULT_RULES, RiskRules
from payvigil.workspace import materialize


def quick_country_changes(payments: DataFrame, within_seconds: int = HOUR) -> DataFrame:
    """Find country changes between a user's consecutive events up to ``within_seconds`` apart."""
    locations = payments.select(
        "user_id", "event_time", clean_code("country").alias("country")
    )
    gap = seconds_between("previous.event_time", "current.event_time")
    country_changes = find_adjacent_pairs(
        locations.dropna().distinct(),
        struct("event_time", "country"),
        keys=["user_id"],
        buckets=[
            *(period_start("event_time", period) for period in (DAY, MINUTE)),
            tick("event_time"),
        ],
        where=(col("current.country") != col("previous.country"))
        & (gap <= within_seconds),
    )
    return country_changes.select(
        "user_id",
        "current.*",
        col("previous.country").alias("previous_country"),
        col("previous.event_time").alias("previous_time"),
        gap.alias("gap_seconds"),
    )


def rolling_bursts(payments: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Find timestamps where a user's rolling one-minute count exceeds the velocity threshold."""
    return (
        compute_rolling_activity(
            filter_valid_payments(payments), MINUTE, above=rules.velocity_threshold
        )
        .withColumnRenamed("window_count", "minute_count")
        .withColumn("missed_by_minute", col("minute_count") <= rules.velocity_threshold)
    )


def build_behaviour_profiles(payments: DataFrame) -> DataFrame:
    """Join :func:`compute_user_modes` with each user's exact lower median, ``typical_amount``."""
    medians = lower_median(payments, "user_id", "amount").toDF(
        "user_id", "typical_amount"
    )
    return compute_user_modes(payments).join(medians, "user_id")


def compute_user_modes(payments: DataFrame) -> DataFrame:
    """Compute each user's ``payment_count``, ``home_country`` and ``usual_device``.

    The country and device are the most frequent non-null codes. Ties go to the smallest code.
    """
    source_cols = {"home_country": "country", "usual_device": "device"}
    codes = posexplode(array(*map(clean_code, source_cols.values()))).alias(
        "position", "code"
    )
    counts = (
        payments.select("user_id", codes).groupBy("user_id", "position", "code").count()
    )

    def compute_mode(position: int) -> Column:
        is_candidate = (col("position") == position) & col("code").isNotNull()
        return F.min(when(is_candidate, struct(-col("count"), "code")))["code"]

    return counts.groupBy("user_id").agg(
        sum_where(col("position") == 0, "count").alias("payment_count"),
        *(
            compute_mode(position).alias(name)
            for position, name in enumerate(source_cols)
        ),
    )


def with_behaviour_profiles(payments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join payments to user profiles and add the ``is_away`` and ``is_other_device`` flags."""

    def differs_from_profile(payment_col: str, profile_col: str) -> Column:
        # Most raw codes already match the profile, so compare them first to skip normalization.
        is_different = (col(payment_col) != col(profile_col)) & (
            clean_code(payment_col) != col(profile_col)
        )
        return coalesce(is_different, lit(False))

    return salted_lookup_join(
        payments, profiles, ["user_id"], "payment_count"
    ).withColumns(
        {
            "is_away": differs_from_profile("country", "home_country"),
            "is_other_device": differs_from_profile("device", "usual_device"),
        }
    )


def find_unusual_payments(payments: DataFrame, large_factor: float = 5) -> DataFrame:
    """Return payments that are unusually large, from abroad, or from an unusual device."""
    payments = filter_valid_payments(payments)
    median_amount = col("typical_amount")
    return (
        with_behaviour_profiles(
            payments, materialize(build_behaviour_profiles(payments))
        )
        .withColumn(
            "is_large",
            (median_amount > 0) & (col("amount") >= large_factor * median_amount),
        )
        .where("is_large OR is_away OR is_other_device")
        .select(
            *("transaction_id", "user_id", "event_time", "amount"),
            *("home_country", "usual_device", "typical_amount"),
            *("is_large", "is_away", "is_other_device"),
        )
    )
