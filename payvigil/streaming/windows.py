"""Event-time aggregates of a payment stream, each emitted once and then evicted from state.

Spark's initial watermark is the Unix epoch, so it would drop payments from a sender whose clock was
reset to just before 1970. These streams therefore shift event times forward by 2,000 years and
shift the results back. Spark's progress reports show the shifted times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    session_window,
    timestamp_micros,
    try_divide,
    unix_micros,
    window_time,
)

from payvigil.functions.clock import DAY, MINUTE, add_seconds
from payvigil.operators.activity import window_aggregates
from payvigil.schemas import WINDOW_COLUMNS
from payvigil.settings import DEFAULT_RULES, DEFAULT_WINDOWING, RiskRules, Windowing

SLIDE_SECONDS = 15

_TIME_SHIFT_SECONDS = 730_485 * DAY


def closed_windows(
    payments: DataFrame, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Emit per-user tumbling windows once the watermark reaches their end, dropping late rows."""
    return _aggregate_windows(payments, windowing, windowing.seconds)


def sliding_bursts(
    payments: DataFrame,
    slide_seconds: int = SLIDE_SECONDS,
    rules: RiskRules = DEFAULT_RULES,
    windowing: Windowing = DEFAULT_WINDOWING,
) -> DataFrame:
    """Return the sliding windows in which a user exceeds the velocity threshold."""
    totals = _aggregate_windows(payments, windowing, slide_seconds)
    return totals.where(col("tx_count") > rules.velocity_threshold)


def spending_sessions(
    payments: DataFrame,
    pause_seconds: int = 2 * MINUTE,
    delay_seconds: int = DEFAULT_WINDOWING.delay_seconds,
) -> DataFrame:
    """Sessionize payments per user. A session ends ``pause_seconds`` after its last payment."""
    tx_count, sum_amount, _ = window_aggregates()
    return (
        shift_and_watermark(payments, delay_seconds)
        .groupBy("user_id", session_window("event_time", f"{pause_seconds} seconds"))
        .agg(tx_count, sum_amount, F.max("amount").alias("max_amount"))
        .select(
            "user_id",
            unshift_time("session_window.start").alias("session_start"),
            unshift_time("session_window.end").alias("session_end"),
            "tx_count",
            "sum_amount",
            "max_amount",
        )
    )


def shift_and_watermark(payments: DataFrame, delay_seconds: int) -> DataFrame:
    """Shift ``event_time`` so that any real date falls after 1970, then set a watermark on it."""
    shifted = payments.withColumn(
        "event_time", add_seconds("event_time", _TIME_SHIFT_SECONDS)
    )
    return shifted.withWatermark("event_time", f"{delay_seconds} seconds")


def unshift_time(time_col: str) -> Column:
    """Reverse the time shift applied by :func:`shift_and_watermark`."""
    return add_seconds(time_col, -_TIME_SHIFT_SECONDS)


def _aggregate_windows(
    payments: DataFrame, windowing: Windowing, slide_seconds: int
) -> DataFrame:
    shifted = shift_and_watermark(
        payments.where(isnotnull("event_time")), windowing.delay_seconds
    )
    window = _shifted_window(windowing.seconds, slide_seconds)
    if slide_seconds < windowing.seconds:
        return _aggregate_sliding_windows(shifted, window, windowing.seconds)
    # The grouping key and aggregates must match the state schema in existing monitor checkpoints.
    return (
        shifted.groupBy("user_id", window)
        .agg(*window_aggregates())
        .withColumn("window_start", unshift_time("window.start"))
        .withColumn("window_end", unshift_time("window.end"))
        .select(WINDOW_COLUMNS)
    )


def _aggregate_sliding_windows(
    shifted: DataFrame, window: Column, window_seconds: int
) -> DataFrame:
    """Aggregate sliding windows using narrow rows, since each payment is shuffled once per window.

    Windows are keyed by one timestamp, and the mean is derived last as ``avg`` buffers a second sum.
    """
    tx_count, sum_amount, _ = window_aggregates()
    return (
        shifted.select("user_id", "amount", window)
        .groupBy("user_id", window_time("window").alias("last_instant"))
        .agg(sum_amount, tx_count, count("amount").alias("amounts"))
        .withColumn("avg_amount", try_divide("sum_amount", "amounts"))
        .withColumn("end", timestamp_micros(unix_micros("last_instant") + 1))
        .withColumn("window_end", unshift_time("end"))
        .withColumn("window_start", add_seconds("window_end", -window_seconds))
        .select(WINDOW_COLUMNS)
    )


def _shifted_window(window_seconds: int, slide_seconds: int) -> Column:
    """Build windows over shifted event times that align to the Unix epoch once shifted back."""
    durations = (window_seconds, slide_seconds, _TIME_SHIFT_SECONDS % slide_seconds)
    return F.window("event_time", *(f"{duration} seconds" for duration in durations))
