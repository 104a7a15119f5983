"""Data quality checks for incoming data, stored scores and message logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    sha2,
    shiftright,
    struct,
    unhex,
    when,
)

from payvigil.functions import signals
from payvigil.functions.values import all_of, any_of, is_finite
from payvigil.operators.joins import lookup_join
from payvigil.operators.ordered import find_adjacent_pairs
from payvigil.schemas import SCORES, WINDOW_KEY, TableSpec
from payvigil.settings import DEFAULT_RULES, RiskRules

VALIDATED_SCORES_SCHEMA = f"stage_id bigint, {SCORES.schema}, outcome string"


def count_violations(
    df: DataFrame, spec: TableSpec, key: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per table constraint with the number of rows in ``df`` that violate it."""
    key = key or spec.key
    non_null_key = when(all_of(isnotnull(name) for name in key), struct(*key))
    checks = [
        *(("not_null", name, count_if(isnull(name))) for name in spec.required),
        ("unique_key", "key", count(non_null_key) - count_distinct(*key)),
        *(
            ("max_length", name, count_if(length(name) > limit))
            for name, limit in spec.max_lengths.items()
        ),
    ]
    results = [
        struct(
            lit(rule).alias("rule"),
            lit(name).alias("column_name"),
            violations.alias("violations"),
            count("*").alias("checked_rows"),
        )
        for rule, name, violations in checks
    ]
    return df.agg(inline(array(*results)))


def validate_staged_scores(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Add an ``outcome`` to each staged row: ``loaded`` or the reason for rejection.

    If several valid rows share a new key, the one with the smallest ``stage_id`` is loaded.
    """
    rejection_reason = when(
        any_of(isnull(name) for name in SCORES.required), "missing_value"
    ).when(
        any_of(length(name) > limit for name, limit in SCORES.max_lengths.items()),
        "label_too_long",
    )
    valid = staged.where(rejection_reason.isNull())
    new_keys = (
        valid.groupBy(SCORES.key)
        .agg(F.min("stage_id").alias("first_stage_id"))
        .join(stored, SCORES.key, "left_anti")
    )
    outcome = (
        when(isnull("first_stage_id"), "already_stored")
        .when(col("stage_id") > col("first_stage_id"), "repeated_key")
        .otherwise("loaded")
    )
    validated = lookup_join(valid, new_keys, SCORES.key).select(
        *staged.columns, outcome.alias("outcome")
    )
    return validated.unionByName(
        staged.withColumn("outcome", rejection_reason).dropna(subset="outcome")
    )


def find_inconsistent_scores(
    scores: DataFrame, rules: RiskRules = DEFAULT_RULES, tolerance: float = 0.0001
) -> DataFrame:
    """Find stored scores inconsistent with ``rules``, with a mismatch flag per scoring step."""

    def is_mismatch(name: str, expected: Column) -> Column:
        return ~is_finite(name, expected) | (F.abs(col(name) - expected) > tolerance)

    ratio = col("amount_deviation_ratio")
    expected_level = signals.risk_level(col("fraud_probability"), rules)
    flags = {
        "bad_velocity": is_mismatch(
            "velocity_prob", signals.velocity_signal(col("tx_count"), rules)
        ),
        # The baseline is not stored, so accept 0: it is the correct signal when there is none.
        "bad_amount": (col("amount_prob") != 0)
        & is_mismatch("amount_prob", signals.amount_signal(col("sum_amount"), rules)),
        "bad_deviation": ratio.isNotNull()
        & (
            (ratio >= float("inf"))
            | is_mismatch("deviation_prob", signals.deviation_signal(ratio, rules))
        ),
        "bad_probability": is_mismatch(
            "fraud_probability", signals.noisy_or(signals.weighted_signals(rules))
        ),
        "bad_level": col("risk_level") != expected_level,
    }
    return (
        scores.withColumns(flags)
        .select(*WINDOW_KEY, *flags)
        .where(any_of(map(col, flags)))
    )


def audit_log(messages: DataFrame) -> DataFrame:
    """Report the offset range, offset gaps and redelivery count for each log partition."""
    has_content = length("payload") > 0
    partition_stats = messages.groupBy("log_partition").agg(
        count("*").alias("messages"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        count_if(has_content).alias("with_content"),
    )

    # A topic has few partitions, so bucket the offsets at two levels to parallelize the sort.
    gap_size = col("current") - col("previous") - 1
    offset_gaps = find_adjacent_pairs(
        messages,
        col("log_offset"),
        keys=["log_partition"],
        buckets=[shiftright("log_offset", bits) for bits in (32, 14)],
        where=gap_size > 0,
    )
    gap_stats = offset_gaps.groupBy("log_partition").agg(
        count("*").alias("gaps"),
        F.sum(gap_size).alias("missing_offsets"),
        F.max(gap_size).alias("largest_gap"),
    )

    # Compare payloads by SHA-256 so that only 32 bytes per payload are shuffled.
    first_delivery_counts = (
        messages.where(has_content)
        .groupBy(unhex(sha2("payload", 256)))
        .agg(F.min(struct("broker_time", "log_partition")).alias("first"))
        .groupBy("first.log_partition")
        .agg(count("*").alias("originals"))
    )
    return (
        partition_stats.join(gap_stats, "log_partition", "left")
        .join(first_delivery_counts, "log_partition", "left")
        .fillna(0)
        .withColumn("redelivered", col("with_content") - col("originals"))
        .drop("with_content", "originals")
    )
