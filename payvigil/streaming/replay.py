"""Replay recorded data as a stream, chunk by chunk, and inject crashes to exercise recovery."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from datetime import date, datetime, timedelta
from typing import Any

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    lit,
    size,
    unix_date,
    unix_micros,
    when,
    width_bucket,
)

from payvigil.functions.clock import utc_day
from payvigil.sources.files import write_parquet
from payvigil.sources.inbox import Inbox
from payvigil.sources.parquet_table import Batch
from payvigil.sources.stores import ProfileStore, ScoreStore

# Each chunk is only part of the table, but should still have a file per core for parallel reads.
_FILES_PER_CORE, _MIN_FILE_ROWS = 4, 10_000


class Replay:
    """Stages a table for delivery in chunks, partitioned in one pass by the integer ``chunk_id``."""

    def __init__(self, rows: DataFrame, chunk_id: Column, inbox: Inbox) -> None:
        self._inbox = inbox
        self._waiting = inbox.folder.draft()
        num_files = _FILES_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
        rows_per_file = max(rows.count() // num_files, _MIN_FILE_ROWS)
        write_parquet(
            rows.withColumn("lot", chunk_id),
            self._waiting,
            split_by="lot",
            maxRecordsPerFile=rows_per_file,
        )
        self.lots = sorted(
            int(name.removeprefix("lot=")) for name in self._waiting.names()
        )

    def deliver(self, chunk_id: int) -> None:
        """Move one chunk into the inbox. This is a no-op for an empty chunk."""
        if chunk_id in self.lots:
            self._inbox.receive(self._waiting / f"lot={chunk_id}")

    def __iter__(self) -> Iterator[int]:
        """Deliver the chunks in order, yielding each chunk ID after delivery."""
        for chunk_id in self.lots:
            self.deliver(chunk_id)
            yield chunk_id


def replay_by_day(rows: DataFrame, time_col: str, inbox: Inbox) -> Iterator[date]:
    """Replay a table by the UTC date of ``time_col``, yielding each date after delivery."""
    for epoch_day in Replay(rows, unix_date(utc_day(time_col)), inbox):
        yield date(1970, 1, 1) + timedelta(epoch_day)


def replay_by_equal_intervals(
    rows: DataFrame, time_col: str, inbox: Inbox, num_intervals: int
) -> Replay:
    """Stage a table for replay in ``num_intervals`` equal-width intervals of ``time_col``."""
    micros = unix_micros(time_col)
    min_micros, max_micros = rows.agg(F.min(micros), F.max(micros)).first()
    if min_micros is None:
        return Replay(rows, lit(0), inbox)
    return Replay(
        rows,
        width_bucket(micros, lit(min_micros), lit(max_micros + 1), num_intervals),
        inbox,
    )


def replay_by_offset_ranges(
    messages: DataFrame, start_times: Sequence[datetime], inbox: Inbox
) -> Replay:
    """Stage a log for replay, split per partition at the first offset reaching each start time."""
    broker_time = col("broker_time")
    offset = col("log_offset")
    start_offsets = array(
        *(F.min(when(broker_time >= start, offset)) for start in start_times)
    ).alias("firsts")
    # Safe to broadcast: there is only one row per log partition.
    boundaries = broadcast(messages.groupBy("log_partition").agg(start_offsets))
    chunk_id = size(F.filter("firsts", lambda start_offset: start_offset <= offset))
    chunked = messages.join(boundaries, "log_partition").withColumn("lot", chunk_id)
    return Replay(chunked.drop("firsts"), col("lot"), inbox)


class PlannedCrash(Exception):
    """Raised to fail a streaming query deliberately."""


class CrashInjector:
    """Store proxy that crashes the query right after its first write.

    This is the worst case for recovery: the rows are written but the checkpoint is not committed,
    so the restarted query reprocesses the same batch.
    """

    def __init__(self, store: ScoreStore | ProfileStore) -> None:
        self._store = store
        self.has_crashed = False

    def __getattr__(self, name: str) -> Any:
        return getattr(self._store, name)

    def append(self, scores: DataFrame) -> bool:
        return self._crash_once(self._store.append(scores))

    def merge(self, deltas: DataFrame, batch: Batch) -> bool:
        return self._crash_once(self._store.merge(deltas, batch))

    def run(self, job: Callable[[], object]) -> None:
        """Run a job that writes through this proxy, and restart it after the injected crash."""
        try:
            job()
        except StreamingQueryException as error:
            if PlannedCrash.__name__ not in str(error):
                raise
            job()

    def _crash_once(self, has_written: bool) -> bool:
        if has_written and not self.has_crashed:
            self.has_crashed = True
            raise PlannedCrash(
                "stopping between the write and its checkpoint, as planned"
            )
        return has_written
