"""Inject labelled anomalies into real payments to measure which kinds the scorer detects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    concat,
    conv,
    count_if,
    get,
    inline,
    lit,
    md5,
    size,
    struct,
    substring,
    try_divide,
    when,
)

from payvigil.functions.signals import is_alert
from payvigil.functions.values import clean_code, sum_or_zero, sum_where
from payvigil.operators.activity import (
    aggregate_activity_windows,
    filter_valid_payments,
)
from payvigil.operators.profiles import aggregate_spending
from payvigil.operators.scoring import score, with_baselines
from payvigil.schemas import WINDOW_KEY
from payvigil.settings import DEFAULT_RULES, RiskRules

# Anomaly kinds, the multiplier range for large_amount, and the destination countries for geo_jump.
ANOMALY_KINDS = ("large_amount", "geo_jump", "burst")
LARGE_AMOUNT_FACTORS = (5, 10)
GEO_JUMP_COUNTRIES = ["GB", "FR", "DE", "ES", "US"]


def plant_anomalies(
    payments: DataFrame, rate: float = 0.05, seed: int = 42
) -> DataFrame:
    """Inject anomalies into a fraction of the transactions and label them as fraud.

    Adds ``anomaly_kind``, ``original_amount`` and ``original_country``. A ``burst`` changes only
    the label. Random values come from a hash of the seed and the transaction id, so duplicates
    are treated identically and the result is deterministic across row orders and task retries.
    """
    if not 0 <= rate <= 1:
        raise ValueError("rate must lie between 0 and 1")
    digest = md5(concat(lit(f"{seed}:anomaly:"), col("transaction_id")))
    sample_rand, kind_rand, factor_rand, country_rand = (
        _uniform_from_digest("_digest", i) for i in range(4)
    )

    kind = col("anomaly_kind")
    amount = col("amount")
    country = col("country")
    min_factor, max_factor = LARGE_AMOUNT_FACTORS
    inflated_amount = F.round(
        amount * (min_factor + (max_factor - min_factor) * factor_rand), 2
    )
    other_countries = array_except(lit(GEO_JUMP_COUNTRIES), array(clean_code(country)))
    return (
        payments.withColumn("_digest", digest)
        .withColumn(
            "anomaly_kind",
            when(
                sample_rand < rate, _random_choice(lit(list(ANOMALY_KINDS)), kind_rand)
            ),
        )
        .withColumns(
            {
                "original_amount": amount,
                "original_country": country,
                "amount": when(kind == "large_amount", inflated_amount).otherwise(
                    amount
                ),
                "country": when(
                    kind == "geo_jump", _random_choice(other_countries, country_rand)
                ).otherwise(country),
                "is_fraud_simulated": kind.isNotNull() | col("is_fraud_simulated"),
            }
        )
        .drop("_digest")
    )


def _uniform_from_digest(digest_col: str, index: int) -> Column:
    """Convert the 32-bit word at ``index`` of a hex digest to a uniform value in [0, 1)."""
    return conv(substring(digest_col, 8 * index + 1, 8), 16, 10).cast("bigint") / 2**32


def _random_choice(choices: Column, random_value: Column) -> Column:
    return get(choices, (random_value * size(choices)).cast("int"))


def compare_injection_scores(
    injected: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Score each window before and after anomaly injection, using the original baselines."""
    payments = filter_valid_payments(
        injected.withColumns(
            {"planted_amount": col("amount"), "amount": col("original_amount")}
        )
    )
    counts = [
        count_if(col("anomaly_kind") == kind).alias(f"{kind}s")
        for kind in ANOMALY_KINDS
    ]
    windows = aggregate_activity_windows(
        payments, extra=[*counts, F.sum("planted_amount").alias("planted")]
    )

    def get_result_cols(suffix: str) -> dict[str, Column]:
        return {
            f"sum_{suffix}": col("sum_amount"),
            f"probability_{suffix}": col("fraud_probability"),
            f"level_{suffix}": col("risk_level"),
        }

    injected_amounts = {
        "sum_amount": col("planted"),
        "avg_amount": col("planted") / col("tx_count"),
    }
    before = score(with_baselines(windows, aggregate_spending(payments)), rules)
    after = score(
        before.withColumns(get_result_cols("before")).withColumns(injected_amounts),
        rules,
    )
    return after.withColumns(get_result_cols("after")).select(
        *WINDOW_KEY,
        "tx_count",
        *get_result_cols("before"),
        *(f"{k}s" for k in ANOMALY_KINDS),
        *get_result_cols("after"),
    )


def detection_rates(comparison: DataFrame) -> DataFrame:
    """Count injected payments per anomaly kind and compute the fraction in alert windows."""
    kind_stats = [
        struct(
            lit(kind).alias("anomaly_kind"),
            sum_or_zero(f"{kind}s").alias("planted"),
            sum_where(is_alert("level_after"), f"{kind}s").alias("flagged"),
        )
        for kind in ANOMALY_KINDS
    ]
    return comparison.agg(inline(array(*kind_stats))).withColumn(
        "flagged_share", try_divide("flagged", "planted")
    )
