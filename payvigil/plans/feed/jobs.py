"""Jobs that decode, publish, clean and audit the payment feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payvigil.maintenance import split_messages
from payvigil.operators.audits import audit_log
from payvigil.operators.duplicates import (
    deduplicate_payments,
    measure_redelivery_impact,
)
from payvigil.operators.lateness import compute_hourly_latency, compute_loss_by_delay
from payvigil.operators.messages import decode, encode, payload_bytes
from payvigil.schemas import RECEIVED_PAYMENT_SCHEMA
from payvigil.sources.datasets import read_table
from payvigil.sources.message_log import FolderLog, MessageLog
from payvigil.sources.parquet_table import ParquetTable
from payvigil.sources.stores import open_reject_table
from payvigil.workspace import create_job_folder

CANDIDATE_DELAYS = (0, 30, 120, 300, 900, 3_600, 86_400)


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each raw payload into typed payment fields, with nulls for unparseable values."""
    messages = read_table(spark, data_dir, "payment_messages")
    return decode(messages).drop("broker_time", "payload", "reason")


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split messages into payment and quarantine tables, and return each reject with its reason."""
    output_dir = create_job_folder(spark, "quarantine")
    payments = ParquetTable(spark, output_dir / "payments", RECEIVED_PAYMENT_SCHEMA)
    rejects = open_reject_table(spark, output_dir / "rejects")
    split_messages(read_table(spark, data_dir, "payment_messages"), payments, rejects)
    return rejects.read().withColumn("payload_bytes", payload_bytes()).drop("payload")


def publish_payments(
    spark: SparkSession, data_dir: str, log: MessageLog | None = None
) -> DataFrame:
    """Publish the payments as JSON messages for the monitor, and read them back from the log."""
    log = log or FolderLog(spark, create_job_folder(spark, "publish"))
    log.publish(encode(read_table(spark, data_dir, "payments")))
    decoded = decode(log.read().select("payload")).drop("event_time", "reason")
    return decoded.select(*decoded.columns[1:], decoded["payload"].cast("string"))


def dedup_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transactions, keeping the first arrival and flagging conflicting duplicates."""
    return deduplicate_payments(read_table(spark, data_dir, "payments"))


def redelivery_score_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows whose count or risk level is distorted by redelivered payments."""
    return measure_redelivery_impact(read_table(spark, data_dir, "payments"))


def log_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each log partition for missing offsets and duplicate payloads before a replay."""
    return audit_log(read_table(spark, data_dir, "payment_messages"))


def watermark_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late payments that each candidate delay would drop, for watermark tuning."""
    return compute_loss_by_delay(
        read_table(spark, data_dir, "payments"), CANDIDATE_DELAYS
    )


def scoring_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per hour, the latency from window end until the watermark allows scoring."""
    return compute_hourly_latency(read_table(spark, data_dir, "payments"))
