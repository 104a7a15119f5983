"""Join each burst in a payment stream to the same user's follow-up payments."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from payvigil.functions.clock import MINUTE, add_seconds
from payvigil.operators.activity import filter_valid_payments, with_window_start
from payvigil.operators.joins import salted_lookup_join
from payvigil.schemas import WINDOW_KEY
from payvigil.session import cached
from payvigil.settings import DEFAULT_RULES, DEFAULT_WINDOWING, RiskRules, Windowing
from payvigil.sources.files import SharedPath
from payvigil.sources.parquet_table import Batch, ParquetTable
from payvigil.streaming.runner import for_each_batch
from payvigil.streaming.watermark import Watermark

_PAYMENT_COLUMNS = ["transaction_id", "event_time", "amount"]
_MATCH_SCHEMA = (
    "user_id bigint, window_start timestamp, tx_count bigint, transaction_id string, "
    "event_time timestamp, amount double"
)


class FollowUps:
    """Joins each closed window over the velocity threshold to the user's follow-up payments.

    A stream-stream join has fixed partitioning and cannot adapt to skewed windows. Joining per
    micro-batch allows salting by actual window size. The ``waiting`` state table buffers payments
    in open windows and bursts that can still match an open window.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | SharedPath,
        within_seconds: int = 5 * MINUTE,
        rules: RiskRules = DEFAULT_RULES,
        windowing: Windowing = DEFAULT_WINDOWING,
    ) -> None:
        self.matches = ParquetTable(
            spark, f"{path}/matches", _MATCH_SCHEMA, day_of="window_start"
        )
        self.waiting = ParquetTable(spark, f"{path}/waiting", _MATCH_SCHEMA)
        self._threshold = rules.velocity_threshold
        self._windowing = windowing
        self._within_seconds = within_seconds
        self._windows_ahead = math.ceil(within_seconds / windowing.seconds)

    def start(
        self,
        payments: DataFrame,
        checkpoint: str | SharedPath,
        interval: str | None = None,
    ) -> StreamingQuery:
        input_stream = filter_valid_payments(payments).select(
            "user_id", *_PAYMENT_COLUMNS
        )
        return for_each_batch(input_stream, self._process, checkpoint, interval)

    def _process(self, new_payments: DataFrame, batch: Batch) -> None:
        watermark = Watermark.of(self.waiting.version(), self._windowing)
        next_watermark = watermark.advanced_by(new_payments)
        window_seconds = self._windowing.seconds
        state = self.waiting.read().withColumn("is_new", lit(False))
        payments = (
            with_window_start(new_payments, window_seconds)
            .where(~watermark.has_closed("window_start"))
            .withColumn("is_new", lit(True))
            .unionByName(state.where("tx_count IS NULL").drop("tx_count"))
        )
        with cached(
            payments.groupBy(WINDOW_KEY).agg(count("*").alias("tx_count"))
        ) as counts:
            is_burst = next_watermark.has_closed("window_start") & (
                col("tx_count") > self._threshold
            )
            new_bursts = counts.where(is_burst).withColumn("is_new", lit(True))
            bursts = new_bursts.union(
                state.where("tx_count IS NOT NULL").select(new_bursts.columns)
            )
            self.matches.append(self._new_matches(payments, counts, bursts), batch)

            lookahead_seconds = when(isnull("tx_count"), 0).otherwise(
                self._windows_ahead * window_seconds
            )
            next_state = (
                payments.unionByName(bursts, allowMissingColumns=True)
                .withColumn(
                    "last_window", add_seconds("window_start", lookahead_seconds)
                )
                .where(~next_watermark.has_closed("last_window"))
            )
            self.waiting.replace(next_state, batch, **next_watermark.marks)

    def _new_matches(
        self, payments: DataFrame, counts: DataFrame, bursts: DataFrame
    ) -> DataFrame:
        """Explode each burst across its follow-up windows and join it to their payments."""
        window_seconds = self._windowing.seconds
        burst = struct("window_start", "tx_count", "is_new")
        bursts_by_window = (
            bursts.withColumn("burst", burst)
            .withColumn("ahead", explode(sequence(lit(1), lit(self._windows_ahead))))
            .withColumn(
                "window_start",
                add_seconds("window_start", col("ahead") * window_seconds),
            )
            .groupBy(WINDOW_KEY)
            .agg(collect_list("burst").alias("bursts"))
            .join(counts, WINDOW_KEY)
        )
        followup_end = add_seconds(
            "burst.window_start", window_seconds + self._within_seconds
        )
        return (
            salted_lookup_join(
                payments, bursts_by_window, WINDOW_KEY, weight="tx_count", how="inner"
            )
            .withColumn("burst", explode("bursts"))
            .where(
                (col("is_new") | col("burst.is_new"))
                & (col("event_time") < followup_end)
            )
            .select(
                "user_id", "burst.window_start", "burst.tx_count", *_PAYMENT_COLUMNS
            )
        )
