"""Test the rate, affected fields and reproducibility of anomaly injection."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from payvigil.operators import anomalies
from payvigil.plans.evaluation.jobs import injected_anomaly_backtest
from tests.builders import payment, payments, values
from tests.comparison import assert_same_rows

COUNT = 12_000


@pytest.fixture(scope="module")
def honest(spark):
    return payments(spark, [payment(n, 0, 500.0, country=" gb") for n in range(COUNT)])


def test_each_anomaly_kind_has_expected_rate_and_changes_only_its_field(honest):
    injected = anomalies.plant_anomalies(honest).collect()
    counts = Counter(row.anomaly_kind for row in injected)
    for kind in anomalies.ANOMALY_KINDS:
        assert abs(counts[kind] - COUNT / 60) < 4 * math.sqrt(COUNT / 60)
    for row in injected:
        is_large = row.anomaly_kind == "large_amount"
        is_jump = row.anomaly_kind == "geo_jump"
        assert 2_500 <= row.amount <= 5_000 if is_large else row.amount == 500
        assert row.country in (("FR", "DE", "ES", "US") if is_jump else (" gb",))
        assert row.is_fraud_simulated == (row.anomaly_kind is not None)


def test_injection_depends_on_seed_not_row_order(honest):
    def inject(df, seed):
        return values(
            anomalies.plant_anomalies(df, seed=seed), "user_id", "amount", "country"
        )

    assert inject(honest, 1) == inject(honest.repartition(5), 1) != inject(honest, 2)


def test_scorer_detects_only_large_amount_anomalies(honest):
    comparison = anomalies.compare_injection_scores(anomalies.plant_anomalies(honest))
    rates = dict(
        values(anomalies.detection_rates(comparison), "anomaly_kind", "flagged_share")
    )
    assert rates == {"large_amount": 1.0, "geo_jump": 0.0, "burst": 0.0}


def test_rejects_out_of_range_rate(honest):
    with pytest.raises(ValueError, match="rate"):
        anomalies.plant_anomalies(honest, rate=5)


def test_writes_detection_rates_to_given_path(spark, small_dir, tmp_path):
    comparison = injected_anomaly_backtest(
        spark, small_dir, rates_path=f"{tmp_path}/rates"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rates"), anomalies.detection_rates(comparison)
    )
