"""Expressions for an activity window's three risk signals, risk score and risk level."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, get, lit, try_divide, when

from payvigil.functions.values import clamp, is_positive_finite
from payvigil.schemas import SIGNAL_COLUMNS
from payvigil.settings import RiskRules

# Scoring constants: the logistic slope of the amount signal and the score's decimal places.
AMOUNT_SLOPE = 0.01
SCORE_PLACES = 4

LOW, MEDIUM, HIGH = "LOW", "MEDIUM", "HIGH"
LEVELS = (LOW, MEDIUM, HIGH)
ALERT_LEVELS = (MEDIUM, HIGH)


def velocity_signal(tx_count: Column, rules: RiskRules) -> Column:
    """Score the payment count. For thresholds of 3 or more, this is a 0/1 step function."""
    exponent = tx_count.cast("double") + 1
    hazard = F.pow(lit(rules.velocity_threshold), exponent) / exponent
    return when(tx_count > rules.velocity_threshold, 1 - exp(-hazard)).otherwise(0.0)


def poisson_signal(tx_count: Column, mean: float) -> Column:
    """Return ``P(X < tx_count)``, where X is Poisson-distributed with the given mean."""
    # Beyond this count the CDF equals 1 in double precision.
    max_count = math.ceil(mean + 10 * math.sqrt(mean)) + 20
    pmf = (
        math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        for k in range(max_count)
    )
    cdf = [min(probability, 1.0) for probability in accumulate(pmf, initial=0.0)]
    return get(lit([*cdf, 1.0]), clamp(tx_count, 0, len(cdf)).cast("int"))


def amount_signal(sum_amount: Column, rules: RiskRules) -> Column:
    """Score the total amount with a logistic curve that equals 0.5 at the threshold."""
    return logistic(AMOUNT_SLOPE * (sum_amount - rules.amount_threshold))


def deviation_ratio(avg_amount: Column, baseline: Column) -> Column:
    """Return the ratio of a window's mean amount to the user's baseline, or 1 if that is invalid."""
    return when(
        is_positive_finite(baseline), try_divide(avg_amount, baseline)
    ).otherwise(1.0)


def deviation_signal(ratio: Column, rules: RiskRules) -> Column:
    """Score how far the deviation ratio exceeds the threshold, on a scale from 0 to 1."""
    excess = ratio - rules.deviation_threshold
    return (
        when(ratio == math.inf, 1.0)
        .when(excess > 0, try_divide(excess, ratio + 1))
        .otherwise(0.0)
    )


def logistic(margin: Column) -> Column:
    """Apply the standard logistic function, saturating at 0 or 1 on overflow."""
    return 1 / (1 + exp(-margin))


def noisy_or(probabilities: Sequence[Column]) -> Column:
    """Return the probability that at least one of several independent events occurs."""
    return 1 - math.prod((1 - p for p in probabilities[1:]), start=1 - probabilities[0])


def weighted_signals(
    rules: RiskRules, signal_cols: Sequence[str] = SIGNAL_COLUMNS
) -> list[Column]:
    """Multiply the velocity, amount and deviation columns by their weights."""
    return [
        col(name) * weight
        for name, weight in zip(signal_cols, rules.weights, strict=True)
    ]


def fraud_probability(
    rules: RiskRules, signal_cols: Sequence[str] = SIGNAL_COLUMNS
) -> Column:
    """Combine the three weighted signals into a noisy-OR score, rounded half-up."""
    return F.round(noisy_or(weighted_signals(rules, signal_cols)), SCORE_PLACES)


def risk_level(probability: Column, rules: RiskRules) -> Column:
    """Map a rounded score to its risk level."""
    return (
        when(probability >= rules.high_risk_threshold, HIGH)
        .when(probability >= rules.medium_risk_threshold, MEDIUM)
        .otherwise(LOW)
    )


def is_alert(level_col: str = "risk_level") -> Column:
    """Return true where the risk level is exactly MEDIUM or HIGH."""
    return col(level_col).isin(*ALERT_LEVELS)


def level_counts() -> list[Column]:
    """Return the ``low_windows``, ``medium_windows`` and ``high_windows`` count aggregates."""
    return [
        count_if(col("risk_level") == level).alias(f"{level.lower()}_windows")
        for level in LEVELS
    ]
