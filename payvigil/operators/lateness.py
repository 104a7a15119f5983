"""Measure late-arriving payments and rescore the windows they affect."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    unix_seconds,
)

from payvigil.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    period_end,
    period_start,
    add_seconds,
    seconds_between,
)
from payvigil.functions.values import sum_where
from payvigil.operators.activity import (
    aggregate_activity_windows,
    filter_valid_payments,
    with_window_start,
)
from payvigil.operators.joins import salted_lookup_join
from payvigil.operators.ordered import add_preceding_aggregates
from payvigil.operators.scoring import score_windows
from payvigil.schemas import SCORES, WINDOW_KEY
from payvigil.settings import DEFAULT_RULES, DEFAULT_WINDOWING, RiskRules, Windowing
from payvigil.workspace import materialize


def is_late_arrival(windowing: Windowing = DEFAULT_WINDOWING) -> Column:
    """Check whether a payment arrived at least the watermark delay after its window ended."""
    deadline = add_seconds(
        period_end("event_time", windowing.seconds), windowing.delay_seconds
    )
    return col("received_at") >= deadline


def rescore_late_windows(
    payments: DataFrame,
    profiles: DataFrame,
    stored_scores: DataFrame,
    rules: RiskRules = DEFAULT_RULES,
    windowing: Windowing = DEFAULT_WINDOWING,
) -> DataFrame:
    """Rescore windows with late payments, returning the new scores alongside the stored ones.

    Each window is fully recomputed from all its payments, so the correction is idempotent.
    """
    late_count = count_if(is_late_arrival(windowing)).alias("late_payments")
    windows = aggregate_activity_windows(
        filter_valid_payments(payments), windowing.seconds, extra=[late_count]
    )
    affected_windows = windows.where(col("late_payments") > 0)
    previous_scores = stored_scores.select(
        *WINDOW_KEY,
        col("fraud_probability").alias("previous_probability"),
        col("risk_level").alias("previous_level"),
    )
    scores = score_windows(affected_windows, profiles, rules).select(
        *SCORES.columns, "late_payments"
    )
    return scores.join(previous_scores, WINDOW_KEY, "left")


def compute_loss_by_delay(
    payments: DataFrame, delays: Sequence[int], window_seconds: int = MINUTE
) -> DataFrame:
    """Compute how much data a stream would drop for each candidate watermark delay, in seconds.

    A payment is dropped if it arrives after its window has closed. Close times are derived from
    aggregates per event-time slot, which avoids sorting the payments by arrival time.
    """
    payments = with_window_start(filter_valid_payments(payments), window_seconds)
    arrivals = _get_first_arrivals(payments, math.gcd(window_seconds, *delays))
    close_times = materialize(
        _compute_window_close_times(arrivals, delays, window_seconds)
    )
    missed_closings = F.filter(
        "closings", lambda closing: closing["closed_at"] < col("received_at")
    )
    window_losses = (
        salted_lookup_join(payments, close_times, ["window_start"], "payments", "inner")
        .where(col("first_closed_at") < col("received_at"))
        .select(*WINDOW_KEY, "amount", inline(missed_closings))
        .groupBy("delay_seconds", *WINDOW_KEY)
        .agg(count("*").alias("payments"), F.sum("amount").alias("amount"))
    )

    def aggregate_losses(delay: int) -> Column:
        matches_delay = col("delay_seconds") == delay
        return struct(
            lit(delay).alias("delay_seconds"),
            sum_where(matches_delay, "payments").alias("lost_payments"),
            sum_where(matches_delay, "amount").alias("lost_amount"),
            count_if(matches_delay).alias("affected_windows"),
        )

    lost_share = try_divide("lost_payments", arrivals.agg(F.sum("payments")).scalar())
    return window_losses.agg(inline(array(*map(aggregate_losses, delays)))).withColumn(
        "lost_share", lost_share
    )


def compute_hourly_latency(
    payments: DataFrame, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Summarize, per hour, the latency in seconds from a window's end until it can be scored.

    The watermark advances only when a later payment arrives, so low-traffic hours wait longer than
    the configured delay, and a sender whose clock runs ahead closes windows early.
    """
    window_seconds = windowing.seconds
    delay = windowing.delay_seconds
    arrivals = _get_first_arrivals(
        filter_valid_payments(payments), math.gcd(window_seconds, delay)
    )
    close_times = _compute_window_close_times(arrivals, [delay], window_seconds)
    latency = seconds_between(
        add_seconds("window_start", window_seconds), "first_closed_at"
    )
    return close_times.groupBy(
        period_start("window_start", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("closed_periods"),
        count_if(latency < delay).alias("closed_early"),
        avg(latency).alias("mean_wait_seconds"),
        F.max(latency).alias("max_wait_seconds"),
    )


def _get_first_arrivals(payments: DataFrame, slot_seconds: int) -> DataFrame:
    """Return the payment count and earliest arrival time for each event-time slot."""
    slots = payments.groupBy(
        period_start("event_time", slot_seconds).alias("event_time")
    )
    return materialize(
        slots.agg(count("*").alias("payments"), F.min("received_at").alias("arrival"))
    )


def _compute_window_close_times(
    arrivals: DataFrame, delays: Sequence[int], window_seconds: int
) -> DataFrame:
    """Compute when each window closes under each watermark delay.

    A window closes on the first arrival whose event time is at least the delay past its end.
    Window deadlines are unioned with the slots and scanned in descending event time with a running
    minimum of arrival times. Windows that never close under any delay are omitted.
    """
    deadlines = (
        with_window_start(arrivals, window_seconds)
        .groupBy("window_start")
        .agg(F.sum("payments").alias("payments"))
        .withColumn("delay_seconds", explode(lit(sorted(set(delays)))))
        .withColumn(
            "event_time",
            add_seconds("window_start", col("delay_seconds") + window_seconds),
        )
    )
    closed_at = col("arrival_before")
    close_times = add_preceding_aggregates(
        deadlines.unionByName(arrivals, allowMissingColumns=True),
        ["arrival"],
        keys=[],
        order=[desc("event_time"), asc_nulls_last("arrival")],
        bucket=-unix_seconds(period_start("event_time", DAY)),
        aggregate=F.min,
    ).where(col("window_start").isNotNull() & closed_at.isNotNull())
    # The collected list is bounded: one entry per delay.
    return close_times.groupBy("window_start", "payments").agg(
        F.min(closed_at).alias("first_closed_at"),
        collect_list(struct("delay_seconds", closed_at.alias("closed_at"))).alias(
            "closings"
        ),
    )
