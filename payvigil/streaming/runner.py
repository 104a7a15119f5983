"""Helpers for starting streaming queries and awaiting their termination.

Every ``interval`` argument in this package is a trigger interval such as ``"10 seconds"``.
Without one, a query processes all available data and then stops.
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from payvigil.session import cached, conf_set, create_empty_df
from payvigil.sources.files import SharedPath
from payvigil.sources.parquet_table import Batch

# Applied unless set on the session. Use RocksDB because state may outgrow the heap, skip the extra
# lookups needed to count state rows, and merge a hot user's sessions locally before the shuffle.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# Changelog checkpointing suits many small batches. An availableNow run would have to replay all
# the changelogs on its next start.
_CONTINUOUS_DEFAULTS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_POLL_SECONDS = 0.5

# Config key and default for the number of backlog entries aggregated per task.
TASK_ENTRIES_SETTING = "spark.payvigil.streamTaskEntries"
_TASK_ENTRIES = 1 << 20

_log = logging.getLogger(__name__)


def get_entries_per_task(spark: SparkSession) -> int:
    """Return the target number of backlog entries to aggregate per task."""
    return int(spark.conf.get(TASK_ENTRIES_SETTING, str(_TASK_ENTRIES)))


def sized_for(spark: SparkSession, num_entries: int) -> AbstractContextManager[None]:
    """Scale up the parallelism of queries started in this context for a ``num_entries`` backlog.

    A task holds an aggregate for every key it sees in a batch, so the number of both input and
    state partitions must grow with the backlog. Spark fixes the number of state partitions when
    a checkpoint is first written.
    """
    num_tasks = math.ceil(num_entries / get_entries_per_task(spark))
    num_cores = spark.sparkContext.defaultParallelism
    conf_keys = "spark.sql.files.minPartitionNum", "spark.sql.shuffle.partitions"
    keys_to_raise = [
        key
        for key in conf_keys
        if int(spark.conf.get(key, None) or num_cores) < num_tasks
    ]
    return conf_set(spark, dict.fromkeys(keys_to_raise, str(num_tasks)))


def to_parquet(
    df: DataFrame,
    path: str | SharedPath,
    checkpoint: str | SharedPath,
    interval: str | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet folder with exactly-once semantics."""
    writer = df.writeStream.format("parquet").option("path", str(path))
    return _start_query(df.sparkSession, writer, checkpoint, interval)


def read_output(
    spark: SparkSession, path: str | SharedPath, schema: str | StructType
) -> DataFrame:
    """Return the rows committed by :func:`to_parquet`, or an empty DataFrame if it never ran."""
    if not SharedPath(spark, path).exists():
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(str(path))


def for_each_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, Batch], object],
    checkpoint: str | SharedPath,
    interval: str | None = None,
    mode: str = "append",
    *,
    single_pass: bool = False,
) -> StreamingQuery:
    """Call ``handler`` on each non-empty micro-batch. The handler must be idempotent.

    The batch is cached and counted first. This commits all query state regardless of how much
    ``handler`` reads, and gives the optimizer accurate size statistics. A handler that reads all
    rows exactly once needs neither: with ``single_pass`` it gets every batch as is, even if empty.
    """
    metadata_path = SharedPath(df.sparkSession, checkpoint) / "metadata"
    aqe_key = "spark.sql.adaptive.enabled"
    batch_conf = {aqe_key: df.sparkSession.conf.get(aqe_key)}

    def call_handler(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_df, Batch(json.loads(metadata_path.read_text())["id"], batch_id))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if single_pass:
            call_handler(batch_df, batch_id)
            _log.info("batch %d of %s is done", batch_id, checkpoint)
            return
        # Stateful queries disable AQE. Restore the setting, since per-batch work is stateless.
        with cached(batch_df), conf_set(batch_df.sparkSession, batch_conf):
            if row_count := batch_df.count():
                call_handler(batch_df, batch_id)
                _log.info(
                    "batch %d of %s is done: %d rows", batch_id, checkpoint, row_count
                )

    writer = df.writeStream.outputMode(mode).foreachBatch(process_batch)
    return _start_query(df.sparkSession, writer, checkpoint, interval)


def run_concurrently(*query_factories: Callable[[], StreamingQuery]) -> None:
    """Run queries concurrently until all terminate. If one fails, stop the rest and re-raise."""
    running: list[StreamingQuery] = []
    try:
        for start_query in query_factories:
            running.append(start_query())
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in running:
            query.stop()


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str | SharedPath,
    interval: str | None,
) -> StreamingQuery:
    defaults = _STREAM_DEFAULTS | (_CONTINUOUS_DEFAULTS if interval else {})
    # Each batch commits every state partition, so more partitions than cores only adds latency.
    defaults["spark.sql.shuffle.partitions"] = str(
        spark.sparkContext.defaultParallelism
    )
    missing_conf = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # A query copies the session config when it starts.
    with conf_set(spark, missing_conf):
        return (
            writer.option("checkpointLocation", str(checkpoint))
            .trigger(**trigger)
            .start()
        )
