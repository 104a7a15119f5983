"""Ingestion streams: raw landing, deduplication, feed health metrics and late payment capture."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from payvigil.functions.clock import HOUR, period_end, period_start, seconds_between
from payvigil.operators.activity import filter_valid_payments
from payvigil.operators.messages import filter_accepted, decode, payload_bytes, rejected
from payvigil.settings import DEFAULT_WINDOWING, Windowing
from payvigil.sources.files import SharedPath
from payvigil.sources.message_log import MessageLog, Position
from payvigil.sources.parquet_table import Batch, ParquetTable
from payvigil.streaming.runner import for_each_batch, run_concurrently, to_parquet
from payvigil.streaming.watermark import Watermark
from payvigil.streaming.windows import shift_and_watermark, unshift_time

DEDUP_KEY = ["transaction_id", "user_id", "event_time", "amount"]

_HEALTH_KEY = ["log_partition", "hour_start"]
_HEALTH_COUNTS = ["messages", "payload_bytes", "rejected", "delayed"]


def start_raw_ingestion(
    log: MessageLog,
    start: Position,
    path: str | SharedPath,
    checkpoint: str | SharedPath,
    run_number: int,
    interval: str | None = None,
) -> StreamingQuery:
    """Write raw messages to a Parquet folder, tagged with the job's run number."""
    messages = log.subscribe(start, checkpoint).withColumn(
        "run_number", lit(run_number)
    )
    return to_parquet(messages, path, checkpoint, interval)


def deduplicate_payment_stream(payments: DataFrame, delay_seconds: int) -> DataFrame:
    """Emit each payment once, in the micro-batch where it first appears. Requires update mode.

    Payments at or behind the watermark are dropped and evicted from state. ``dropDuplicates``
    gives the same result but shuffles every duplicate of a payment to one task, whereas partial
    aggregation combines duplicates before the shuffle.
    """
    non_key_cols = [name for name in payments.columns if name not in DEDUP_KEY]
    batch_time = col("batch_time")
    return (
        shift_and_watermark(payments, delay_seconds)
        # Add zero to normalize -0.0 to 0.0; the state store would treat them as distinct keys.
        .withColumns({"amount": col("amount") + 0.0, "batch_time": current_timestamp()})
        .groupBy(DEDUP_KEY)
        .agg(
            (F.min(batch_time) == F.max(batch_time)).alias("is_new"),
            F.min(struct(*non_key_cols)).alias("details"),
        )
        .where("is_new")
        .withColumn("event_time", unshift_time("event_time"))
        .select(*DEDUP_KEY, "details.*")
    )


def run_deduplication(
    messages: DataFrame,
    output_table: ParquetTable,
    reject_table: ParquetTable,
    checkpoint_root: str | SharedPath,
    delay_seconds: int = DEFAULT_WINDOWING.delay_seconds,
    interval: str | None = None,
) -> None:
    """Write deduplicated valid payments from a message stream and quarantine invalid messages."""
    missing_id_reason = when(isnull("transaction_id"), "no_transaction")
    decoded = decode(messages).withColumn(
        "reason", coalesce("reason", missing_id_reason)
    )
    deduplicated = deduplicate_payment_stream(
        filter_accepted(decoded).select(output_table.schema.names), delay_seconds
    )
    run_concurrently(
        lambda: for_each_batch(
            deduplicated,
            output_table.append,
            f"{checkpoint_root}/passed",
            interval,
            "update",
        ),
        lambda: for_each_batch(
            rejected(decoded),
            reject_table.append,
            f"{checkpoint_root}/quarantine",
            interval,
        ),
    )


def start_late_capture(
    payments: DataFrame,
    on_time_table: ParquetTable,
    late_table: ParquetTable,
    checkpoint: str | SharedPath,
    windowing: Windowing = DEFAULT_WINDOWING,
    interval: str | None = None,
) -> StreamingQuery:
    """Route valid payments in closed windows to ``late_table`` and the rest to ``on_time_table``.

    Either table's schema may also include ``window_end`` and ``closed_through``.
    """

    def route_batch(batch_df: DataFrame, batch: Batch) -> None:
        watermark = Watermark.of(on_time_table.version(), windowing)
        batch_df, observation = watermark.observe(batch_df)
        batch_df = batch_df.withColumns(
            {
                "window_end": period_end("event_time", windowing.seconds),
                "closed_through": watermark.closed_through(),
            }
        )
        is_late = watermark.has_closed("event_time")
        with on_time_table.split_off(batch_df, is_late, late_table) as (
            late_rows,
            on_time_rows,
        ):
            # Commit the watermark with the last write so that a replayed batch splits identically.
            late_table.append(late_rows, batch)
            on_time_table.append(
                on_time_rows, batch, **watermark.advanced_by(observation).marks
            )

    return for_each_batch(
        filter_valid_payments(payments),
        route_batch,
        checkpoint,
        interval,
        single_pass=True,
    )


def open_health_table(spark: SparkSession, path: str | SharedPath) -> ParquetTable:
    """Open the metrics table maintained by :func:`start_health_report`."""
    counts_ddl = ", ".join(f"{name} bigint" for name in _HEALTH_COUNTS)
    schema = f"log_partition bigint, hour_start timestamp, {counts_ddl}, max_lag_seconds double"
    return ParquetTable(spark, path, schema, day_of="hour_start")


def start_health_report(
    messages: DataFrame,
    health_table: ParquetTable,
    checkpoint: str | SharedPath,
    delay_seconds: int = DEFAULT_WINDOWING.delay_seconds,
    interval: str | None = None,
) -> StreamingQuery:
    """Track hourly volume, rejects and lag per log partition, rewriting only affected dates."""
    is_rejected = col("reason").isNotNull()
    lag = when(~is_rejected, seconds_between("event_time", "broker_time"))

    def to_indicator(condition: Column) -> Column:
        return when(condition, 1).otherwise(0)

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        days = health_table.days_of(batch_df)
        totals = (
            batch_df.unionByName(health_table.read(days))
            .groupBy(_HEALTH_KEY)
            .agg(
                *(F.sum(name).alias(name) for name in _HEALTH_COUNTS),
                F.max("max_lag_seconds").alias("max_lag_seconds"),
            )
        )
        health_table.replace(totals, batch, days)

    message_metrics = decode(messages).select(
        "log_partition",
        period_start("broker_time", HOUR).alias("hour_start"),
        lit(1).alias("messages"),
        payload_bytes().alias("payload_bytes"),
        to_indicator(is_rejected).alias("rejected"),
        to_indicator(lag > delay_seconds).alias("delayed"),
        lag.alias("max_lag_seconds"),
    )
    return for_each_batch(message_metrics, merge_batch, checkpoint, interval)
