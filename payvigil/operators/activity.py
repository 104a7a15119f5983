"""Per-user payment aggregates over tumbling and rolling event-time windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, explode, lit, when, zeroifnull

from payvigil.functions.clock import MINUTE, period_start, add_seconds, tick
from payvigil.functions.values import is_finite
from payvigil.operators.ordered import preceding_frame, cumulative_frame
from payvigil.schemas import WINDOW_COLUMNS, WINDOW_KEY


def filter_valid_payments(payments: DataFrame) -> DataFrame:
    """Keep payments that can be scored: those with a user id, an event time and a finite amount."""
    return payments.where(
        col("user_id").isNotNull() & col("event_time").isNotNull() & is_finite("amount")
    )


def with_window_start(payments: DataFrame, seconds: int | Column = MINUTE) -> DataFrame:
    """Add the start time of each payment's tumbling window."""
    return payments.withColumn("window_start", period_start("event_time", seconds))


def window_aggregates() -> list[Column]:
    """Return the per-window aggregates. Payments with a null amount are counted but not summed."""
    return [
        count("*").alias("tx_count"),
        F.sum("amount").alias("sum_amount"),
        avg("amount").alias("avg_amount"),
    ]


def aggregate_activity_windows(
    payments: DataFrame, seconds: int = MINUTE, extra: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate payments by user and tumbling window, appending any ``extra`` aggregates."""
    windows = (
        with_window_start(payments.where(col("event_time").isNotNull()), seconds)
        .groupBy(WINDOW_KEY)
        .agg(*window_aggregates(), *extra)
        .withColumn("window_end", add_seconds("window_start", seconds))
    )
    return windows.select(*WINDOW_COLUMNS, *windows.drop(*WINDOW_COLUMNS).columns)


def compute_rolling_activity(
    payments: DataFrame, seconds: int = MINUTE, above: int = 0
) -> DataFrame:
    """Return the event times at which a user has over ``above`` payments in the last ``seconds``.

    Returns ``user_id``, ``event_time``, ``rolling_count``, ``rolling_amount`` and
    ``window_count``, the total count of the tumbling window containing the event.

    A rolling window is the head of one tumbling window plus the tail of the previous one. Each
    event time is therefore emitted twice: in its own window, and in the next at its expiry time.
    Both parts are running sums, first across a window's ticks and then within each tick. This takes
    linear time, spreads even a single skewed window across tasks, and avoids the catastrophic
    cancellation caused by subtracting a very large amount from a running sum.
    """
    is_expiry = col("expiry")
    bucket_key = [*WINDOW_KEY, "tick"]
    head_cols = ["head_count", "head_amount"]
    tail_cols = ["tail_count", "tail_amount"]
    partials = {
        name: when(is_expiry == (name in tail_cols), col(agg_col)).otherwise(0)
        for name, agg_col in zip(
            head_cols + tail_cols, ["tx_count", "sum_amount"] * 2, strict=True
        )
    }
    events = (
        payments.groupBy("user_id", "event_time")
        .agg(*window_aggregates())
        .withColumn("expiry", explode(lit([False, True])))
        .withColumn(
            "event_time", add_seconds("event_time", is_expiry.cast("int") * seconds)
        )
        .transform(with_window_start, seconds)
        .withColumns({"tick": tick("event_time"), **partials})
    )
    window = Window.partitionBy(WINDOW_KEY)
    tick_window = Window.partitionBy(bucket_key)
    preceding, following = (
        preceding_frame(window.orderBy(order)) for order in ("tick", desc("tick"))
    )
    tick_totals = (
        events.groupBy(bucket_key)
        .agg(*(F.sum(name).alias(name) for name in partials))
        .select(
            *bucket_key,
            *(
                F.sum(n)
                .over(following if n in tail_cols else preceding)
                .alias(f"other_{n}")
                for n in partials
            ),
            F.sum("head_count").over(window).alias("window_count"),
            F.sum("tail_count").over(window).alias("expiring_count"),
        )
        # Filter early: most windows have too few payments to exceed the threshold.
        .where(col("window_count") + col("expiring_count") > above)
    )
    head_frame = cumulative_frame(tick_window.orderBy("event_time", is_expiry.desc()))
    tail_frame = cumulative_frame(tick_window.orderBy(desc("event_time"), is_expiry))
    running_sums = {
        name: zeroifnull(f"other_{name}")
        + F.sum(name).over(tail_frame if name in tail_cols else head_frame)
        for name in partials
    }
    rolling_totals = events.join(tick_totals, bucket_key).withColumns(
        {
            "rolling_count": running_sums["head_count"] + running_sums["tail_count"],
            "rolling_amount": running_sums["head_amount"] + running_sums["tail_amount"],
        }
    )
    return rolling_totals.where(~is_expiry & (col("rolling_count") > above)).select(
        "user_id", "event_time", "rolling_count", "rolling_amount", "window_count"
    )
