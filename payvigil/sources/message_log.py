"""Payment message log, backed by a Kafka topic or a directory that emulates one."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    spark_partition_id,
)

from payvigil.schemas import MESSAGE_SCHEMA
from payvigil.sources.files import SharedPath
from payvigil.sources.inbox import Inbox

Position = Literal["earliest", "latest"]

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


class MessageLog(Protocol):
    """Messages as rows of ``log_partition``, ``log_offset``, ``broker_time`` and ``payload``."""

    def read(self) -> DataFrame:
        """Return all retained messages."""

    def subscribe(self, start: Position, checkpoint: str | SharedPath) -> DataFrame:
        """Return a message stream. ``start`` applies only the first time a checkpoint is used."""

    def publish(self, messages: DataFrame) -> None:
        """Publish each row's ``payload`` as a message without a key."""


class KafkaLog:
    """A Kafka-backed :class:`MessageLog`. Requires Spark's ``spark-sql-kafka-0-10`` package.

    ``options`` are passed to the connector, for example ``maxOffsetsPerTrigger``,
    ``minPartitions`` or ``kafka.security.protocol``.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        topic: str,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark, self.topic = spark, topic
        # Without minPartitions, the topic's partition count would limit decoding parallelism.
        min_partitions = str(spark.sparkContext.defaultParallelism)
        self.options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            "minPartitions": min_partitions,
        }
        self.options.update(options or {})

    def read(self) -> DataFrame:
        reader = self.spark.read.format("kafka").options(**self.options)
        return _to_messages(reader.load(subscribe=self.topic))

    def subscribe(self, start: Position, checkpoint: str | SharedPath) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(**self.options)
        return _to_messages(reader.load(subscribe=self.topic, startingOffsets=start))

    def publish(self, messages: DataFrame) -> None:
        writer = messages.select(col("payload").alias("value")).write.format("kafka")
        writer.options(**self.options).save(topic=self.topic)


def _to_messages(records: DataFrame) -> DataFrame:
    return records.select(
        col("partition").cast("bigint").alias("log_partition"),
        col("offset").alias("log_offset"),
        col("timestamp").alias("broker_time"),
        col("value").alias("payload"),
    )


class FolderLog(Inbox):
    """A directory-backed :class:`MessageLog`. Supports one publisher at a time."""

    def __init__(self, spark: SparkSession, path: str | SharedPath) -> None:
        super().__init__(spark, path, MESSAGE_SCHEMA)

    def subscribe(self, start: Position, checkpoint: str | SharedPath) -> DataFrame:
        position_file = SharedPath(self.spark, checkpoint) / "first-position"
        if not position_file.exists():
            position_file.create_text(
                str({"earliest": 0, "latest": self.last_delivery()}[start])
            )
        return self.stream(after=int(position_file.read_text()))

    def publish(self, messages: DataFrame) -> None:
        # Each task writes one log partition, and each delivery has its own offset range.
        base_offset = self.last_delivery() << _ROW_BITS
        row_index = monotonically_increasing_id() % (1 << _ROW_BITS)
        records = messages.select(
            spark_partition_id().cast("bigint").alias("log_partition"),
            (row_index + base_offset).alias("log_offset"),
            current_timestamp().alias("broker_time"),
            "payload",
        )
        self.deliver(records)
