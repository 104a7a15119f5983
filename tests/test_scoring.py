"""Tests for the scoring formulas against hand-computed values and plain Python arithmetic."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from payvigil import RiskRules, Windowing
from payvigil.functions.signals import poisson_signal
from payvigil.operators.scoring import (
    score,
    score_against_earlier_payments,
    score_payments,
)
from tests.builders import at, payment, payments, table, values

SCORE_COLUMNS = [
    "amount_deviation_ratio",
    "velocity_prob",
    "amount_prob",
    "deviation_prob",
]

# Each case is (count, sum, baseline), (ratio and the three signals), (score, risk level).
WORKED_EXAMPLES = {
    "ordinary": ((1, 50, 50), (1, 0, 0.000075, 0), (0.0, "LOW")),
    "count on the threshold": ((5, 250, 50), (1, 0, 0.000553, 0), (0.0002, "LOW")),
    "count above it": ((6, 300, 50), (1, 1, 0.000911, 0), (0.4002, "MEDIUM")),
    "exactly on the cut-off": ((6, 300, None), (1, 1, 0, 0), (0.4, "MEDIUM")),
    "logistic midpoint": ((1, 1000, 1000), (1, 0, 0.5, 0), (0.2, "LOW")),
    "ratio on the threshold": ((1, 150, 50), (3, 0, 0.000203, 0), (0.0001, "LOW")),
    "ratio above it": ((1, 350, 50), (7, 0, 0.001501, 0.5), (0.1005, "LOW")),
    "no profile": ((1, 5000, None), (1, 0, 0, 0), (0.0, "LOW")),
    "zero baseline": ((1, 5000, 0), (1, 0, 0, 0), (0.0, "LOW")),
    "NaN baseline": ((1, 5000, math.nan), (1, 0, 0, 0), (0.0, "LOW")),
    "rounded up to the cut-off": (
        (1, 2000, 2000),
        (1, 0, 0.999955, 0),
        (0.4, "MEDIUM"),
    ),
    "small baseline": ((1, 5000, 50), (100, 0, 1, 0.960396), (0.5152, "MEDIUM")),
    "ceiling": ((6, 6e6, 1), (1e6, 1, 1, 0.999996), (0.712, "MEDIUM")),
    "power overflows": ((500, 500, 1), (1, 1, 0.006693, 0), (0.4016, "MEDIUM")),
    "exponential overflows": ((1, -1e5, 50), (-2000, 0, 0, 0), (0.0, "LOW")),
    "ratio overflows": ((1, 1e300, 1e-300), (math.inf, 0, 1, 1), (0.52, "MEDIUM")),
}


def scored(spark, windows, rules=RiskRules()):
    schema = "n int, tx_count bigint, sum_amount double, avg_amount double, baseline_amount double"
    rows = [
        (n, count, total, total / count, baseline)
        for n, (count, total, baseline) in enumerate(windows)
    ]
    return sorted(score(table(spark, schema, rows), rules).collect())


@pytest.mark.parametrize("name", WORKED_EXAMPLES)
def test_worked_example(spark, name):
    window, expected_signals, expected_risk = WORKED_EXAMPLES[name]
    [row] = scored(spark, [window])
    assert [row[column] for column in SCORE_COLUMNS] == pytest.approx(
        expected_signals, abs=1e-6
    )
    assert (row.fraud_probability, row.risk_level) == expected_risk


@pytest.mark.parametrize(
    ("threshold", "count", "signal"),
    [(2, 3, 0.981684), (1, 2, 0.283469), (1, 9, 0.095163)],
)
def test_low_velocity_thresholds_give_fractional_signals(
    spark, threshold, count, signal
):
    [row] = scored(spark, [(count, 1, 1)], RiskRules(velocity_threshold=threshold))
    assert row.velocity_prob == pytest.approx(signal, abs=1e-6)


def test_lower_threshold_makes_high_risk_level_reachable(spark):
    [row] = scored(spark, [(6, 6e6, 1)], RiskRules(high_risk_threshold=0.6))
    assert row.risk_level == "HIGH"


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(1, 2**63 - 1),
            st.floats(allow_nan=False, allow_infinity=False),
            st.none() | st.floats(),
        ),
        min_size=20,
    )
)
def test_any_finite_window_scores_within_the_default_range(spark, windows):
    for row in scored(spark, windows):
        assert 0 <= row.fraud_probability <= 0.712
        assert row.risk_level == ("MEDIUM" if row.fraud_probability >= 0.4 else "LOW")


@pytest.mark.parametrize("mean", [1, 5, 40])
def test_poisson_signal_equals_probability_of_smaller_count(spark, mean):
    counts = [0, 1, 6, 30, 60, 150, 2**62]
    df = table(spark, "tx_count bigint", zip(counts))
    signals = values(
        df.withColumn("p", poisson_signal(col("tx_count"), mean)), "tx_count", "p"
    )
    for count, signal in signals:
        expected = sum(
            mean**k / math.factorial(k) for k in range(min(count, 300))
        ) / math.exp(mean)
        assert signal == pytest.approx(expected, abs=1e-12)


def test_payments_are_scored_per_half_open_window_against_user_mean(spark):
    burst = [payment(1, second, 200.0) for second in (0, 10, 20, 30, 40, 59.999999)]
    normal = [payment(1, second, 30.0) for second in (60, 70, 80, 90)]
    invalid = [
        payment(None, 5),
        payment(1, 5, math.nan),
        payment(1, 5, event_time=None),
    ]
    scores_df = score_payments(
        payments(spark, [*burst, *normal, *invalid, payment(2, 5, 50.0)])
    )
    assert values(
        scores_df, "user_id", "window_end", "tx_count", "fraud_probability"
    ) == [
        (1, at(60), 6, 0.6114),
        (1, at(120), 4, 0.0001),
        (2, at(60), 1, 0.0),
    ]


def test_point_in_time_baseline_carries_across_days(spark):
    history = [
        payment(1, *args) for args in ((0, 10.0), (30, 30.0), (60, 50.0), (9e5, 1e9))
    ]
    scores_df = score_against_earlier_payments(payments(spark, history))
    assert values(scores_df, "prior_payments", "baseline_amount") == [
        (0, None),
        (2, 20.0),
        (3, 30.0),
    ]


@pytest.mark.parametrize("lengths", [(0, 120), (60, -1)])
def test_windowing_rejects_invalid_durations(lengths):
    with pytest.raises(ValueError, match="positive length"):
        Windowing(*lengths)
