"""Test that estimates stay within their error bounds at sizes where sketches are approximate."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, floor, lit, timestamp_seconds, when

from payvigil.functions.clock import DAY
from payvigil.operators import estimates
from payvigil.plans.estimates.jobs import approx_active_users
from payvigil.session import conf_set
from tests.builders import table, values
from tests.comparison import assert_same_rows, expected


def test_country_estimate_is_accurate_at_high_cardinality_and_zero_for_nulls(spark):
    user = col("id") % 3
    country = when(user == 1, "").when(user == 2, col("id").cast("string"))
    payments = spark.range(60_000).select(
        user.alias("user_id"), country.alias("country")
    )
    counts = dict(
        values(
            estimates.estimate_locations_per_user(payments),
            "user_id",
            "distinct_locations",
        )
    )
    assert counts == {0: 0, 1: 1, 2: pytest.approx(20_000, rel=0.05)}


def test_active_user_count_is_exact_at_low_cardinality(spark, awkward_dir):
    exact_counts = expected("exact_active_users", awkward_dir)
    assert_same_rows(approx_active_users(spark, awkward_dir), exact_counts)


def test_trailing_week_deduplicates_users_across_days(spark):
    # Each day has 20,000 users, of whom 5,000 are new.
    day = floor(col("id") / 20_000)
    scores = spark.range(180_000).select(
        (col("id") % 20_000 + day * 5_000).alias("user_id"),
        timestamp_seconds(day * DAY).alias("window_start"),
        lit("LOW").alias("risk_level"),
    )
    daily_rows = sorted(estimates.active_users(scores).collect())
    assert len(daily_rows) == 9
    for day_index, row in enumerate(daily_rows):
        assert row.active_users == pytest.approx(20_000, rel=0.05)
        assert row.active_users_7d == pytest.approx(
            20_000 + 5_000 * min(day_index, 6), rel=0.05
        )
        assert row.alerted_users == row.alerted_users_7d == 0


def test_quantiles_are_input_values_within_rank_error(spark):
    samples = np.random.default_rng(1).lognormal(3, 2, 100_000)
    sorted_values = {"spread": np.sort(samples), "tied": np.sort(samples // 100)}
    invalid_rows = [
        (value, value, None) for value in (None, math.nan, math.inf, -math.inf)
    ] * 500
    rows = [*((value, value // 100, None) for value in samples), *invalid_rows]
    measures = table(
        spark, "spread double, tied double, absent double", rows
    ).repartition(7)
    result = estimates.estimate_quantiles(
        measures, measures.columns, [500, 990, 999]
    ).collect()
    assert len(result) == 9
    for name, per_mille, count, estimate in result:
        if name == "absent":
            assert (count, estimate) == (0, None)
        else:
            ranks = np.flatnonzero(sorted_values[name] == estimate) + 1
            assert count == len(samples)
            assert np.abs(ranks - count * per_mille / 1_000).min() <= 0.0005 * count + 1


@pytest.mark.parametrize("order", ["id", "hash(id)"])
def test_finds_heavy_hitters_when_users_far_outnumber_counters(spark, order):
    total, row_id = 300_000, col("id")
    user = (
        when(row_id < 100_000, -1)
        .when(row_id < 100_601, -2)
        .when(row_id < 100_900, -3)
        .when(row_id < total, row_id)
    )
    df = spark.range(total + 50_000, numPartitions=3).sortWithinPartitions(expr(order))
    heavy_hitters = estimates.find_heavy_hitters(
        df.select(user.alias("user_id"))
    ).collect()
    assert {row.all_payments for row in heavy_hitters} == {total}
    counts = {row.user_id: row.estimated_payments for row in heavy_hitters}
    assert counts == pytest.approx({-1: 100_000, -2: 601}, abs=0.001 * total)


def test_finds_heavy_hitters_with_empty_partitions(spark):
    payments = spark.range(2, numPartitions=1).toDF("user_id")
    with conf_set(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert values(estimates.find_heavy_hitters(payments), "estimated_share") == [
            (0.5,),
            (0.5,),
        ]


def test_country_estimate_is_independent_of_order_partitioning_and_duplicates(spark):
    df = spark.range(5_000).selectExpr("1 AS user_id", "string(id) AS country")
    sorted_dfs = [
        df.orderBy(order) for order in ("country", desc("country"), F.hash("country"))
    ]
    variants = [
        *(sorted_df.coalesce(1) for sorted_df in sorted_dfs),
        df.repartition(7),
        df.union(df),
    ]
    [estimate] = {
        estimates.estimate_locations_per_user(v).first().distinct_locations
        for v in variants
    }
    assert estimate == pytest.approx(5_000, rel=0.15)
