"""Stateful streaming alerts: early alerts, new-country alerts and throttled notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, rank
from pyspark.sql.streaming import StreamingQuery

from payvigil.functions.clock import MINUTE
from payvigil.functions.signals import is_alert
from payvigil.functions.values import clean_code
from payvigil.operators.activity import (
    filter_valid_payments,
    window_aggregates,
    with_window_start,
)
from payvigil.operators.ordered import top_n_per_group, cumulative_frame
from payvigil.operators.throttling import NOTIFICATION_SCHEMA, COOLDOWN_SCHEMA, Throttle
from payvigil.schemas import WINDOW_KEY
from payvigil.session import cached
from payvigil.settings import DEFAULT_RULES, DEFAULT_WINDOWING, RiskRules, Windowing
from payvigil.sources.files import SharedPath
from payvigil.sources.parquet_table import Batch, ParquetTable
from payvigil.sources.user_table import UserTable
from payvigil.streaming.runner import for_each_batch
from payvigil.streaming.watermark import Watermark


class EarlyAlerts:
    """Emits an alert as soon as a window's payment count exceeds the velocity threshold.

    Batches must arrive in ``received_at`` order. State is limited to a count and a sum per open
    window.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | SharedPath,
        rules: RiskRules = DEFAULT_RULES,
        windowing: Windowing = DEFAULT_WINDOWING,
    ) -> None:
        key_ddl = "user_id bigint, window_start timestamp"
        self.alerts = ParquetTable(
            spark,
            f"{path}/alerts",
            f"{key_ddl}, triggered_at timestamp, count_at_trigger bigint, amount_at_trigger double",
            day_of="triggered_at",
        )
        self.open_windows = ParquetTable(
            spark,
            f"{path}/open_windows",
            f"{key_ddl}, tx_count bigint, sum_amount double",
        )
        self._threshold = rules.velocity_threshold
        self._windowing = windowing

    def start(
        self,
        payments: DataFrame,
        checkpoint: str | SharedPath,
        interval: str | None = None,
    ) -> StreamingQuery:
        input_stream = filter_valid_payments(payments).select(
            "user_id", "event_time", "amount", "received_at"
        )
        return for_each_batch(input_stream, self._process, checkpoint, interval)

    def _process(self, payments: DataFrame, batch: Batch) -> None:
        watermark = Watermark.of(self.open_windows.version(), self._windowing)
        next_watermark = watermark.advanced_by(payments)
        # Each open window's state is added as one row with a null received_at, which sorts first.
        arrivals = (
            with_window_start(payments, self._windowing.seconds)
            .where(~watermark.has_closed("window_start"))
            .groupBy(*WINDOW_KEY, "received_at")
            .agg(*window_aggregates())
            .unionByName(self.open_windows.read(), allowMissingColumns=True)
        )
        next_state = (
            arrivals.where(~next_watermark.has_closed("window_start"))
            .groupBy(WINDOW_KEY)
            .agg(
                F.sum("tx_count").alias("tx_count"),
                F.sum("sum_amount").alias("sum_amount"),
            )
        )
        self.alerts.append(self._crossings(arrivals), batch)
        self.open_windows.replace(next_state, batch, **next_watermark.marks)

    def _crossings(self, arrivals: DataFrame) -> DataFrame:
        earliest_arrivals = top_n_per_group(
            arrivals,
            self._threshold + 1,
            keys=WINDOW_KEY,
            order=["received_at"],
            rank="place",
        )
        running_window = cumulative_frame(
            Window.partitionBy(WINDOW_KEY).orderBy("received_at")
        )
        count = col("count_at_trigger")
        crosses_threshold = (count > self._threshold) & (
            count - col("tx_count") <= self._threshold
        )
        return earliest_arrivals.withColumns(
            {
                "triggered_at": col("received_at"),
                "count_at_trigger": F.sum("tx_count").over(running_window),
                "amount_at_trigger": F.sum("sum_amount").over(running_window),
            }
        ).where(crosses_threshold & isnotnull("triggered_at"))


class NewCountryAlerts:
    """Emits an alert when an existing user pays from a country for the first time.

    Batches must arrive in ``received_at`` order. One append-only table serves as both state and
    output, keeping them consistent after a crash. Like the profile table, it is bucketed by user
    to avoid shuffles and compacts its small folders automatically.
    """

    def __init__(self, spark: SparkSession, path: str | SharedPath) -> None:
        self.sightings = UserTable(
            spark,
            path,
            "user_id bigint, country string, first_received_at timestamp, known_countries bigint",
        )

    def start(
        self,
        payments: DataFrame,
        checkpoint: str | SharedPath,
        interval: str | None = None,
    ) -> StreamingQuery:
        input_stream = payments.select(
            "user_id", clean_code("country").alias("country"), "received_at"
        )
        return for_each_batch(
            input_stream.dropna(), self._process, checkpoint, interval
        )

    def alerts(self) -> DataFrame:
        """Return each first occurrence of a country for a user with an earlier known country."""
        return self.sightings.read().where(col("known_countries") > 0)

    def _process(self, payments: DataFrame, batch: Batch) -> None:
        # Deduplicating on user_id alone could make Spark shuffle the table to match the batch.
        user_countries = payments.select("user_id", "country").distinct()
        history = self.sightings.covering(payments).join(
            user_countries, "user_id", "left_semi"
        )
        # Ranking runs on one row per user and country, regardless of payment volume.
        arrival_window = Window.partitionBy("user_id").orderBy("first_received_at")
        new_countries = (
            payments.withColumnRenamed("received_at", "first_received_at")
            .unionByName(history, allowMissingColumns=True)
            .groupBy("user_id", "country")
            .agg(
                F.min("first_received_at").alias("first_received_at"),
                (F.count("known_countries") == 0).alias("is_new"),
            )
            .withColumn("known_countries", rank().over(arrival_window) - 1)
            .where("is_new")
        )
        self.sightings.append(new_countries, batch)


class Notifier:
    """Converts a score stream into notifications, with a per-user cooldown after each one.

    Batches must arrive in ``window_start`` order. State is kept only for users who are in a
    cooldown or have suppressed alerts not yet reported in a notification.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | SharedPath,
        cooldown_seconds: int = 5 * MINUTE,
    ) -> None:
        self.notifications = ParquetTable(
            spark, f"{path}/notifications", NOTIFICATION_SCHEMA
        )
        self.pauses = ParquetTable(spark, f"{path}/pauses", COOLDOWN_SCHEMA)
        self._throttle = Throttle(cooldown_seconds)

    def start(
        self,
        scores: DataFrame,
        checkpoint: str | SharedPath,
        interval: str | None = None,
    ) -> StreamingQuery:
        input_stream = scores.where(is_alert()).select(
            *WINDOW_KEY, "fraud_probability", "risk_level"
        )
        return for_each_batch(input_stream, self._process, checkpoint, interval)

    def _process(self, alerts: DataFrame, batch: Batch) -> None:
        throttle = self._throttle
        cooldowns = self.pauses.read()
        with cached(throttle.user_days(alerts, cooldowns)) as user_days:
            # Commit cooldown state last so that a replayed batch reads the same state.
            self.notifications.append(throttle.notifications(user_days), batch)
            self.pauses.replace(throttle.pauses_after(user_days, cooldowns), batch)
