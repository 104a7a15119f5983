"""Storage interfaces for the score and profile tables, and their Parquet implementations."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from payvigil.functions.clock import micros_to_timestamp
from payvigil.operators.lookups import ended_between
from payvigil.operators.messages import REJECT_SCHEMA
from payvigil.operators.profiles import (
    MERGEABLE_SCHEMA,
    as_mergeable,
    merge_profiles,
    merged_mean,
)
from payvigil.schemas import PROFILES, SCORES
from payvigil.sources.files import SharedPath
from payvigil.sources.handover import Handover
from payvigil.sources.parquet_table import (
    Batch,
    Transform,
    ParquetTable,
    TableVersion,
    folder_day,
)
from payvigil.sources.user_table import UserTable

_merge_layers = partial(merge_profiles, keep_single=True)


class ScoreStore(Protocol):
    """Scored windows, keyed by user and window start."""

    def read(self) -> DataFrame:
        """Return all scores, or an empty DataFrame if the table does not exist."""

    def ended_between(self, start: datetime, end: datetime) -> DataFrame:
        """Return windows ending in ``[start, end)`` without a full table scan."""

    def append(self, scores: DataFrame) -> bool:
        """Insert scores with new keys and return whether there were any. Keys must be unique."""

    def upsert(self, scores: DataFrame) -> None:
        """Atomically upsert scores by key. Keys must be unique."""

    def rewrite(self, start: datetime, end: datetime, transform: Transform) -> None:
        """Atomically apply ``transform`` to the windows ending in ``[start, end)``."""

    def replace(self, scores: DataFrame) -> None:
        """Atomically overwrite the table."""

    def reset(self) -> None:
        """Reset to an empty table."""


class ProfileStore(Protocol):
    """Lifetime spending profiles, one per user."""

    def read(self) -> DataFrame:
        """Return all profiles, or an empty DataFrame if the table does not exist."""

    def baselines_for(self, windows: DataFrame) -> AbstractContextManager[DataFrame]:
        """Add ``baseline_amount`` to distinct windows without shuffling unrelated profiles."""

    def handover(self) -> Handover:
        """Return the message log positions covered by the last overwrite."""

    def merge(self, deltas: DataFrame, batch: Batch) -> bool:
        """Merge a batch's totals. Return ``False`` if skipped as empty or already committed."""

    def replace(self, profiles: DataFrame, handover: Handover = Handover()) -> None:
        """Atomically overwrite the table and the log positions it covers."""

    def reset(self) -> None:
        """Reset to an empty table."""


def open_reject_table(spark: SparkSession, path: str | SharedPath) -> ParquetTable:
    """Open the quarantine table of invalid messages, with raw payloads and rejection reasons."""
    return ParquetTable(spark, path, REJECT_SCHEMA, day_of="broker_time")


class ScoreTable:
    """A Parquet-backed :class:`ScoreStore`, partitioned by window end date.

    Lookups read, and corrections rewrite, only the relevant partitions.
    """

    def __init__(self, spark: SparkSession, path: str | SharedPath) -> None:
        self.files = ParquetTable(spark, path, SCORES.schema, day_of="window_end")

    def read(self) -> DataFrame:
        return self.files.read()

    def ended_between(self, start: datetime, end: datetime) -> DataFrame:
        folders = _folders_between(self.files.version(), start, end)
        return self.files.scan(folders).where(ended_between(start, end))

    def append(self, scores: DataFrame) -> bool:
        base = self.files.version()
        staged, observation = self._stage(scores)
        if not staged:
            return False
        min_start, max_start = self._start_range(observation)
        # Streamed windows are newer than all stored ones except on replay, so this join is rare.
        if base.folders and min_start <= base.marks["last_start"]:
            in_range = col("window_start").between(
                micros_to_timestamp(min_start), micros_to_timestamp(max_start)
            )
            existing = self.files.scan(
                base.folders_of({*map(folder_day, staged)})
            ).where(in_range)
            deduplicated = self.files.stage(
                self.files.scan(staged).join(existing, SCORES.key, "left_anti")
            )
            self.files.retire(staged)
            staged = deduplicated
        if staged:
            self.files.extend(
                base, staged, last_start=_max_window_start(base, max_start)
            )
        return bool(staged)

    def replace(self, scores: DataFrame) -> None:
        base = self.files.version()
        self._swap(base, base.folders, scores)

    def upsert(self, scores: DataFrame) -> None:
        base = self.files.version()
        days = self.files.days_of(scores)
        if days:
            affected_folders = base.folders_of(days)
            unchanged = self.files.scan(affected_folders).join(
                scores, SCORES.key, "left_anti"
            )
            self._swap(
                base,
                affected_folders,
                unchanged.unionByName(scores.select(SCORES.columns)),
            )

    def rewrite(self, start: datetime, end: datetime, transform: Transform) -> None:
        base = self.files.version()
        in_range = ended_between(start, end)
        if affected_folders := _folders_between(base, start, end):
            existing = self.files.scan(affected_folders)
            updated = transform(existing.where(in_range))
            self._swap(
                base, affected_folders, existing.where(~in_range).unionByName(updated)
            )

    def reset(self) -> None:
        base = self.files.version()
        self.files.publish(base, [], base.folders)

    def _swap(
        self, base: TableVersion, old_folders: Sequence[str], scores: DataFrame
    ) -> None:
        staged, observation = self._stage(scores)
        if staged:
            last_start = _max_window_start(base, self._start_range(observation)[1])
            self.files.publish(base, staged, old_folders, last_start=last_start)
        else:
            self.files.publish(base, [], old_folders)

    def _stage(self, scores: DataFrame) -> tuple[list[str], Observation]:
        """Stage scores, observing the min and max window start during the write."""
        start_micros = unix_micros(col("window_start").cast("timestamp"))
        observation = Observation()
        metrics = F.min(start_micros).alias("first"), F.max(start_micros).alias("last")
        return (
            self.files.stage(
                scores.select(SCORES.columns).observe(observation, *metrics)
            ),
            observation,
        )

    def _start_range(self, observation: Observation) -> tuple[int, int]:
        """Return the min and max staged window start. Spark may omit them for an empty write."""
        metrics = observation.get
        return metrics["first"], metrics["last"]


def _max_window_start(base: TableVersion, start_micros: int) -> int:
    return max(start_micros, base.marks.get("last_start", start_micros))


def _folders_between(
    version: TableVersion, start: datetime, end: datetime
) -> list[str]:
    first_day = start.astimezone(UTC).date()
    last_day = (end.astimezone(UTC) - datetime.resolution).date()
    return [
        folder
        for folder in version.folders
        if first_day <= folder_day(folder) <= last_day
    ]


class ProfileTable:
    """A Parquet-backed :class:`ProfileStore`, bucketed by user.

    Each micro-batch writes a delta layer containing only its own users. Layers are merged on read
    without a shuffle. Small layers are compacted once the layer count exceeds ``max_layers``; the
    base layer is rewritten only when their combined size reaches half of its own.
    """

    def __init__(
        self, spark: SparkSession, path: str | SharedPath, max_layers: int = 16
    ) -> None:
        self.files = UserTable(
            spark, path, MERGEABLE_SCHEMA, max_pieces=max_layers, fold=_merge_layers
        )

    def read(self) -> DataFrame:
        layers = self.files.version().folders
        rows = self.files.scan(layers)
        return (_merge_layers(rows) if len(layers) > 1 else rows).select(
            PROFILES.columns
        )

    @contextmanager
    def baselines_for(self, windows: DataFrame) -> Iterator[DataFrame]:
        # Merge layers after the join to avoid aggregating users who are not in the batch.
        joined = windows.join(self.files.covering(windows), "user_id", "left")
        baseline = merged_mean(keep_single=True).alias("baseline_amount")
        yield joined.groupBy(windows.columns).agg(baseline)

    def handover(self) -> Handover:
        return Handover(self.files.version().marks.get("handover", ()))

    def merge(self, deltas: DataFrame, batch: Batch) -> bool:
        if self.files.version().includes(batch) or deltas.isEmpty():
            return False
        self.files.append(merge_profiles(as_mergeable(deltas)), batch)
        return True

    def merge_batches(self, deltas: DataFrame) -> bool:
        """Merge complete batches in any order, skipping any ``batch_id`` already committed."""
        new_deltas, batch_ranges = self.files.version().new_batches(deltas)
        if new_deltas is None:
            return False
        layer = merge_profiles(
            as_mergeable(new_deltas.dropDuplicates(["user_id", "batch_id"]))
        )
        self.files.append(layer, batch_ranges=batch_ranges)
        return True

    def replace(self, profiles: DataFrame, handover: Handover = Handover()) -> None:
        self.files.replace(as_mergeable(profiles), handover=handover.positions)

    def reset(self) -> None:
        base = self.files.version()
        self.files.publish(base, [], base.folders, batch_ranges=[], handover=[])
