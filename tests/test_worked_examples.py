"""Hand-calculated examples that check each job's intended behaviour without reimplementing it."""

from __future__ import annotations

import numpy as np
import pytest

from payvigil.functions.clock import DAY
from payvigil.operators.alerts import find_multi_currency_alerts
from payvigil.operators.evaluation import compute_time_to_alert
from payvigil.operators.lateness import compute_hourly_latency
from payvigil.operators.network import find_merchant_spikes
from payvigil.operators.scoring import score_cold_starts
from payvigil.schemas import WINDOW_COLUMNS
from tests.builders import (
    at,
    payment,
    payments,
    profile,
    profiles,
    score,
    scores,
    values,
)


def make_merchant_payments(merchant: str, minute: int, count: int) -> list[dict]:
    return [payment(user, 60 * minute, merchant=merchant) for user in range(count)]


def fraud(user: int, second: float, amount: float = 10.0, **overrides) -> dict:
    return payment(user, second, amount, is_fraud_simulated=True, **overrides)


def test_detects_spike_at_low_volume_merchant(spark):
    spikes_df = find_merchant_spikes(
        payments(
            spark,
            make_merchant_payments("shop", 0, 50)
            + make_merchant_payments("shop", 500, 1),
        )
    )
    assert values(spikes_df, "minute_start", "users", "expected_users") == [
        (at(0), 50, 1.5)
    ]


def test_merchant_spikes_exclude_noise_at_busy_merchants_and_global_surges(spark):
    rng = np.random.default_rng(0)
    rows = [
        row
        for minute in range(200)
        for merchant in "ABC"
        for row in make_merchant_payments(
            merchant, minute, rng.poisson(15 if minute < 10 else 2)
        )
    ]
    spikes_df = find_merchant_spikes(
        payments(
            spark,
            rows
            + make_merchant_payments("A", 100, 30)
            + make_merchant_payments("kiosk", 150, 4),
        )
    )
    assert values(spikes_df, "merchant", "minute_start") == [
        ("A", at(6_000)),
        ("kiosk", at(9_000)),
    ]


def test_time_to_alert_has_no_lookahead_bias(spark):
    burst = [fraud(1, second) for second in range(6)] + [fraud(1, 600, 500.0)]
    late_burst = [fraud(2, s, received_at=at(DAY)) for s in range(6)] + [
        fraud(2, 600, 500.0)
    ]
    # This amount is an outlier only relative to the legitimate payments in the following hours.
    cold_start = [fraud(3, 0, 5_000.0)] + [payment(3, 600 * n) for n in range(1, 40)]
    result_df = compute_time_to_alert(payments(spark, burst + late_burst + cold_start))
    assert values(
        result_df, "user_id", "delay_seconds", "fraud_amount", "stoppable_amount"
    ) == [
        (1, 180.0, 560.0, 500.0),
        (2, None, 560.0, 0.0),
        (3, None, 5_000.0, 0.0),
    ]


def test_window_closes_on_first_event_at_least_two_minutes_past_its_end(spark):
    # The payments with event times 200s and 900s arrive at 201s and 901s.
    latency_df = compute_hourly_latency(
        payments(spark, [payment(1, second) for second in (10, 200, 900)])
    )
    metrics = values(
        latency_df,
        "closed_periods",
        "closed_early",
        "mean_wait_seconds",
        "max_wait_seconds",
    )
    assert metrics == [(2, 0, ((201 - 60) + (901 - 240)) / 2, 901 - 240)]


def test_high_spending_cold_start_user_is_flagged_only_with_fallback_baseline(spark):
    high_spend = {"tx_count": 1, "sum_amount": 5_000.0, "avg_amount": 5_000.0}
    windows_df = scores(
        spark, *(score(user, 0, **high_spend) for user in (1, 3, 4))
    ).select(WINDOW_COLUMNS)
    profiles_df = profiles(
        spark, profile(1, 1, 40.0), profile(2, 1, 60.0), profile(3, 0, 0.0)
    )
    result_df = score_cold_starts(windows_df, profiles_df)
    expected_probability = pytest.approx(1 - 0.6 * (1 - 0.2 * 97 / 101), abs=1e-4)
    columns = (
        "user_id",
        "fraud_probability",
        "fallback_baseline",
        "fallback_probability",
    )
    assert values(result_df, *columns) == [
        (user, 0.0, 50.0, expected_probability) for user in (3, 4)
    ]


def test_lists_only_alerts_that_sum_multiple_currencies(spark):
    currencies_by_user = {
        1: ["GBP"] * 4 + ["JPY"] * 2,
        2: ["GBP", " gbp", None] * 2,
        3: ["GBP", "JPY"],
    }
    rows = [
        payment(user, second, 30.0 if code == "JPY" else 10.0, currency=code)
        for user, codes in currencies_by_user.items()
        for second, code in enumerate(codes)
    ]
    alerts_df = find_multi_currency_alerts(payments(spark, rows))
    columns = "user_id", "sum_amount", "currencies", "main_currency", "main_amount"
    assert values(alerts_df, *columns) == [(1, 100.0, 2, "JPY", 60.0)]
