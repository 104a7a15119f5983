"""Throttle alerts: notify a user's first alert, then the first one after each cooldown expires.

Each decision depends on the previous one, but a user's alerts are never collected into one task.
They are partitioned by day, and a day holds at most one alert per window. Earlier days only affect
which of a day's first few alerts is notified first. Each day therefore precomputes its end state
for every such candidate, only these small summaries are folded sequentially per user, and the days
are then resolved in parallel.

The per-user *cooldown* state consists of ``quiet_until``, in epoch microseconds, and the number of
alerts ``suppressed`` since the last notification.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    get,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from payvigil.functions.clock import DAY, MICROS_PER_SECOND, MINUTE, utc_day

COOLDOWN_SCHEMA = "user_id bigint, quiet_until bigint, suppressed bigint"
NOTIFICATION_SCHEMA = (
    "user_id bigint, window_start timestamp, fraud_probability double, risk_level string, "
    "suppressed_before bigint"
)

_MIN_TIMESTAMP = -(2**63)


@dataclass(frozen=True)
class Throttle:
    """Rate limiter that allows at most one notification per user every ``pause_seconds``."""

    pause_seconds: int = 5 * MINUTE

    def __post_init__(self) -> None:
        if self.pause_seconds <= 0:
            raise ValueError("a pause needs a positive length")

    def user_days(self, alerts: DataFrame, cooldowns: DataFrame) -> DataFrame:
        """Return sorted ``alerts`` per user and day, with the cooldown ``before`` and ``after``.

        ``cooldowns`` is the state returned by :meth:`pauses_after` for all earlier alerts.
        """
        daily_alerts = self._alerts_by_day(alerts)
        initial_state = _cooldown_state(
            coalesce("quiet_until", lit(_MIN_TIMESTAMP)), coalesce("suppressed", lit(0))
        )

        def append_state(acc: Column, summary: Column) -> Column:
            return array_append(acc, _cooldown_after_day(element_at(acc, -1), summary))

        daily_states = (
            daily_alerts.select(
                "user_id",
                struct("day", self._summary().alias("summary")).alias("entry"),
            )
            .groupBy("user_id")
            .agg(sort_array(collect_list("entry")).alias("entries"))
            .join(cooldowns, "user_id", "left")
            .withColumn(
                "chain",
                aggregate("entries.summary", array(initial_state), append_state),
            )
            .select("user_id", "chain", posexplode("entries.day").alias("turn", "day"))
            .selectExpr(
                "user_id", "day", "chain[turn] AS before", "chain[turn + 1] AS after"
            )
        )
        return daily_alerts.join(daily_states, ["user_id", "day"])

    def notifications(self, user_days: DataFrame) -> DataFrame:
        """Return the alerts to notify, each with the number suppressed since the previous one."""
        first_index = size(
            F.filter("starts", lambda start: start < col("before.quiet_until"))
        )
        previous_index = coalesce(
            get("chain", col("turn") - 1), -1 - col("before.suppressed")
        )
        return (
            user_days.where(array_max("starts") >= col("before.quiet_until"))
            .withColumn("chain", self._chain_from(first_index))
            .select("*", posexplode("chain").alias("turn", "position"))
            .withColumn("alert", get("alerts", "position"))
            .select(
                "user_id",
                timestamp_micros("alert.start").alias("window_start"),
                "alert.fraud_probability",
                "alert.risk_level",
                (col("position") - previous_index - 1).alias("suppressed_before"),
            )
        )

    @staticmethod
    def pauses_after(user_days: DataFrame, cooldowns: DataFrame) -> DataFrame:
        """Return each user's latest cooldown, evicting expired ones with no suppressed alerts."""
        latest_start = user_days.agg(F.max(array_max("starts"))).scalar()
        return (
            user_days.select("user_id", "after.*")
            .unionByName(cooldowns)
            .groupBy("user_id")
            .agg(F.max(struct("quiet_until", "suppressed")).alias("latest"))
            .select("user_id", "latest.*")
            .where(
                (col("suppressed") > 0)
                | coalesce(col("quiet_until") > latest_start, lit(True))
            )
        )

    @property
    def _pause_micros(self) -> int:
        return self.pause_seconds * MICROS_PER_SECOND

    def _alerts_by_day(self, alerts: DataFrame) -> DataFrame:
        """Group alerts by user and day; ``next`` indexes the first alert after each cooldown."""
        day_window = Window.partitionBy("user_id", "day").orderBy("start")
        cooldown_window = day_window.rangeBetween(
            Window.unboundedPreceding, self._pause_micros - 1
        )
        alert = struct("start", "next", "fraud_probability", "risk_level")
        return (
            alerts.withColumn("day", utc_day("window_start"))
            .withColumn("start", unix_micros("window_start"))
            .withColumn("next", count("*").over(cooldown_window).cast("int"))
            .groupBy("user_id", "day")
            .agg(sort_array(collect_list(alert)).alias("alerts"))
            .withColumn("starts", col("alerts.start"))
        )

    def _chain_from(self, first_index: Column) -> Column:
        """Return the indices of a day's ``alerts`` to notify, starting from ``first_index``."""

        def append_next(acc: Column, _: Column) -> Column:
            next_index = get("alerts", element_at(acc, -1))["next"]
            return when(
                next_index < size("alerts"), array_append(acc, next_index)
            ).otherwise(acc)

        max_steps = least(size("alerts"), lit(DAY // self.pause_seconds + 1))
        return aggregate(sequence(lit(1), max_steps), array(first_index), append_next)

    def _summary(self) -> Column:
        """Return a day's alert count and its end state for each candidate first notification."""
        last_index = size("alerts") - 1

        def compute_end_state(first_index: Column) -> Column:
            last_notified = element_at(self._chain_from(first_index), -1)
            cooldown = _cooldown_state(
                get("starts", last_notified) + self._pause_micros,
                last_index - last_notified,
            )
            return struct(
                get("starts", first_index).alias("opened_at"), cooldown.alias("pause")
            )

        # A carried-over cooldown expires before one started by the day's first alert would.
        candidate_indices = sequence(
            lit(0), least(get("alerts", 0)["next"], last_index)
        )
        end_states = transform(candidate_indices, compute_end_state)
        return struct(size("alerts").alias("alerts"), end_states.alias("endings"))


def _cooldown_state(quiet_until: Column, suppressed: Column) -> Column:
    return struct(
        quiet_until.alias("quiet_until"), suppressed.cast("bigint").alias("suppressed")
    )


def _cooldown_after_day(state: Column, summary: Column) -> Column:
    eligible = F.filter(
        summary["endings"], lambda e: e["opened_at"] >= state["quiet_until"]
    )
    all_suppressed = _cooldown_state(
        state["quiet_until"], state["suppressed"] + summary["alerts"]
    )
    return coalesce(get(eligible, 0)["pause"], all_suppressed)
