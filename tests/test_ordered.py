"""Check operators that partition a key's ordered rows across tasks against sequential results."""

from __future__ import annotations

from itertools import pairwise
from random import Random
from statistics import median_low

import pytest
from pyspark.sql.functions import col, shiftright

from payvigil.functions.clock import DAY
from payvigil.operators.activity import compute_rolling_activity
from payvigil.operators.alerts import get_alert_payments
from payvigil.operators.episodes import build_alert_cases, find_structuring_episodes
from payvigil.operators.ordered import (
    add_preceding_aggregates,
    lower_median,
    find_adjacent_pairs,
)
from payvigil.operators.throttling import COOLDOWN_SCHEMA, Throttle
from payvigil.operators.trimming import trim_baselines
from payvigil.sources.datasets import read_table
from payvigil.workspace import materialize
from tests.builders import at, payment, payments, score, scores, table, values
from tests.comparison import assert_same_rows, expected

POSITIONS = {
    1: sorted(Random(1).sample(range(-400, 400), 300)),
    2: sorted(Random(2).sample(range(-(10**6), 10**6), 20)),
    3: [7],
}


@pytest.fixture(scope="module")
def positions(spark):
    rows = [(key, position) for key, group in POSITIONS.items() for position in group]
    return table(spark, "key int, position bigint", Random(3).sample(rows, len(rows)))


def test_running_sums_continue_across_buckets(positions):
    columns = ["position"]
    bucket = shiftright("position", 4)
    sums_df = add_preceding_aggregates(
        positions, columns, keys=["key"], order=columns, bucket=bucket
    )
    assert values(sums_df, "key", "position", "position_before") == [
        (key, position, sum(group[:n]) if n else None)
        for key, group in POSITIONS.items()
        for n, position in enumerate(group)
    ]


@pytest.mark.parametrize("bits", [(), (3,), (6, 2)])
def test_finds_adjacent_pairs_within_and_across_buckets(positions, bits):
    pairs_df = find_adjacent_pairs(
        positions,
        col("position"),
        keys=["key"],
        buckets=[shiftright("position", n) for n in bits],
        where=col("current") - col("previous") > 1,
    )
    assert values(pairs_df, "key", "previous", "current") == [
        (key, a, b)
        for key, group in POSITIONS.items()
        for a, b in pairwise(group)
        if b - a > 1
    ]


def test_lower_median_is_exact(spark):
    rng = Random(4)
    amounts = {
        1: [rng.gauss(40, 1) for _ in range(500)],
        2: [5.0] * 9 + [-1e300, 1e300, 0.0],
        3: [-2.0, -1.0],
        4: [0.0],
    }
    df = table(
        spark, "key int, amount double", [(k, a) for k in amounts for a in amounts[k]]
    )
    expected_rows = [(key, median_low(group)) for key, group in amounts.items()]
    assert values(lower_median(df, "key", "amount"), "key", "amount") == expected_rows


def test_huge_amount_causes_no_precision_loss_in_later_rolling_sums(spark):
    rows = [
        payment(1, 30, 1e300),
        payment(1, 50, 0.25),
        payment(1, 90, 0.5),
        payment(1, 90, 1.0),
    ]
    rolling_df = compute_rolling_activity(payments(spark, rows))
    *_, latest = values(rolling_df, "event_time", "rolling_count", "rolling_amount")
    assert latest == (at(90), 3, 1.75)


def test_episode_can_span_multiple_days(spark):
    starts = [*range(0, 3 * DAY, 300), 3 * DAY + 60]
    cases_df = build_alert_cases(scores(spark, *(score(1, start) for start in starts)))
    assert values(cases_df, "episode_start", "alerts", "peak_start") == [
        (at(0), len(starts) - 1, at(0)),
        (at(starts[-1]), 1, at(starts[-1])),
    ]


def test_structuring_requires_low_risk_windows_that_jointly_exceed_threshold(spark):
    def low_risk(user, second, count, amount):
        return score(user, second, tx_count=count, sum_amount=amount, risk_level="LOW")

    scores_df = scores(
        spark,
        *(low_risk(1, 0, 3, 10.0), low_risk(1, 120, 3, 10.0)),
        *(low_risk(2, 0, 1, 900.0), low_risk(2, 60, 1, 900.0)),
        *(low_risk(3, 0, 5, 900.0), low_risk(3, 180, 5, 900.0)),
        low_risk(4, 0, 1, 1_100.0),
    )
    actual = values(
        find_structuring_episodes(scores_df), "user_id", "split_count", "split_amount"
    )
    assert actual == [(1, True, False), (2, False, True)]


def test_ranking_of_large_windows_matches_reference(spark, awkward_dir):
    expected_table = expected("alert_payments", awkward_dir)
    ranked_df = get_alert_payments(read_table(spark, awkward_dir, "payments"), crowd=7)
    assert_same_rows(ranked_df.select(expected_table.column_names), expected_table)


def test_multi_pass_trimming_matches_reference(spark, awkward_dir):
    trimmed_df = trim_baselines(read_table(spark, awkward_dir, "payments"), depth=2)
    assert_same_rows(trimmed_df, expected("trimmed_baselines", awkward_dir))


def reference_notifications(starts, cooldown_seconds):
    cooldown_end, suppressed = starts[0], 0
    for start in starts:
        if start >= cooldown_end:
            yield at(start), suppressed
            cooldown_end = start + cooldown_seconds
            suppressed = 0
        else:
            suppressed += 1


@pytest.mark.parametrize(
    ("pause", "cuts"), [(420, []), (300, [DAY + 90]), (2 * DAY, [3 * DAY])]
)
def test_throttling_by_day_matches_sequential_reference(spark, pause, cuts):
    rng = Random(pause)
    near_midnights = [
        day * DAY + second for day in range(5) for second in range(-900, 900, 30)
    ]
    starts = {user: sorted(rng.sample(near_midnights, 2**user)) for user in range(8)}
    starts[8] = list(range(-DAY, 4 * DAY, 60))
    alerts_df = scores(
        spark, *(score(user, start) for user in starts for start in starts[user])
    )

    throttle = Throttle(pause)
    cooldowns_df = table(spark, COOLDOWN_SCHEMA, [])
    sent = []
    for batch_start, batch_end in pairwise([-DAY, *cuts, 9 * DAY]):
        batch_df = alerts_df.where(
            col("window_start").between(at(batch_start), at(batch_end - 1))
        )
        days_df = materialize(throttle.user_days(batch_df, cooldowns_df))
        sent += values(
            throttle.notifications(days_df),
            "user_id",
            "window_start",
            "suppressed_before",
        )
        cooldowns_df = materialize(throttle.pauses_after(days_df, cooldowns_df))
    assert sorted(sent) == [
        (user, *row)
        for user in starts
        for row in reference_notifications(starts[user], pause)
    ]


def test_expired_cooldown_without_suppressed_alerts_is_evicted(spark):
    alerts_df = scores(spark, score(1, 0), score(2, 0), score(2, 60), score(3, 300))
    throttle = Throttle(300)
    empty_df = table(spark, COOLDOWN_SCHEMA, [])
    cooldowns_df = throttle.pauses_after(
        throttle.user_days(alerts_df, empty_df), empty_df
    )
    assert values(cooldowns_df, "user_id", "suppressed") == [(2, 1), (3, 0)]
