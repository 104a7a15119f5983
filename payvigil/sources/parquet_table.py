"""Versioned Parquet tables with atomic commits and idempotent micro-batch writes.

Spark writes each change to a new folder. A JSON manifest, written last, lists the table's folders
and committed micro-batches. Readers never see a partial write, a failed run leaves the table
intact, and replayed batches are detected.
"""

from __future__ import annotations

import json
import time
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit, when
from pyspark.sql.types import StructType

from payvigil.functions.clock import utc_day
from payvigil.functions.values import any_of
from payvigil.session import conf_set, create_empty_df
from payvigil.sources.files import SharedPath, write_parquet

Transform = Callable[[DataFrame], DataFrame]

# A folder is compacted with smaller ones once it has at most this many times their total rows.
_MERGE_RATIO = 2
# Allow more concurrent writers than output partitions so that tasks avoid sorting by partition.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


@dataclass(frozen=True)
class Batch:
    """Identifies a micro-batch by its stream ID (stable across restarts) and batch number."""

    stream: str
    number: int


@dataclass(frozen=True)
class SplitOutput:
    """One output of :meth:`ParquetTable.split_off`. Its folder exists only if it has rows."""

    folder: SharedPath
    schema: StructType


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. ``marks`` holds writer metadata committed atomically with the data."""

    number: int = 0
    folders: Sequence[str] = ()
    marks: Mapping[str, Any] = field(default_factory=dict)

    def includes(self, batch: Batch | None) -> bool:
        """Return whether the micro-batch has already been committed."""
        return batch is not None and self.marks.get(batch.stream, -1) >= batch.number

    def new_batches(self, rows: DataFrame) -> tuple[DataFrame | None, list[list[int]]]:
        """Return rows with an uncommitted ``batch_id`` (or ``None``) and the updated ID ranges.

        Unlike streaming micro-batches, these batches may arrive out of order.
        """
        committed_ranges = self.marks.get("batch_ranges", [])
        merged_ranges = []
        rows = rows.where(
            ~any_of(col("batch_id").between(*bounds) for bounds in committed_ranges)
        )
        new_ranges = [
            [batch_id, batch_id]
            for (batch_id,) in rows.select("batch_id").distinct().collect()
        ]
        for first, last in sorted([*committed_ranges, *new_ranges]):
            if merged_ranges and merged_ranges[-1][1] == first - 1:
                first = merged_ranges.pop()[0]
            merged_ranges.append([first, last])
        return rows if new_ranges else None, merged_ranges

    def folders_of(self, days: Collection[date] | None) -> list[str]:
        """Return the folders of the given date partitions, or all if ``days`` is ``None``."""
        return [
            name for name in self.folders if days is None or folder_day(name) in days
        ]


def folder_day(folder: str) -> date:
    """Parse the partition date from a partitioned table's folder name."""
    return date.fromisoformat(folder.rpartition("=")[2])


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class ParquetTable:
    """A single-writer table, optionally partitioned by the UTC date of the ``day_of`` column.

    Appends trigger compaction to keep each partition within ``max_pieces`` folders. ``fold`` can
    aggregate the rows being compacted.

    Files that this instance wrote and later replaced are deleted after a retention period of
    ``keep_seconds``, so that active readers can finish. Files from earlier runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | SharedPath,
        schema: str | StructType,
        day_of: str | None = None,
        keep_seconds: float = 6 * 3_600,
        max_pieces: int = 16,
        fold: Transform = _identity,
    ) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._root = SharedPath(spark, path)
        self._day_of = day_of
        self._keep_seconds = keep_seconds
        self._max_pieces = max_pieces
        self._fold = fold
        self._row_counts: dict[str, int] = {}
        self._written: set[str] = set()
        self._replaced_at: dict[str, float] = {}

    def companion(self, name: str, schema: str | StructType) -> ParquetTable:
        """Return an auxiliary table stored under this table's root."""
        return ParquetTable(self.spark, self._root / name, schema)

    def version(self) -> TableVersion:
        """Return the latest version, or version 0 for a missing table. Raises if unreadable."""
        manifest_files = (self._root / "versions").names()
        if not manifest_files:
            return TableVersion()
        manifest = json.loads(
            (self._root / "versions" / manifest_files[-1]).read_text()
        )
        return TableVersion(manifest["number"], manifest["folders"], manifest["marks"])

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally limited to ``days``. A missing table is empty."""
        return self.scan(self.version().folders_of(days))

    def append(
        self, rows: DataFrame | SplitOutput, batch: Batch | None = None, **metadata: Any
    ) -> None:
        """Append rows unless their batch has already been committed."""
        base = self.version()
        if not base.includes(batch):
            staged = (
                self._take(rows) if isinstance(rows, SplitOutput) else self.stage(rows)
            )
            self.extend(base, staged, batch, **metadata)

    @contextmanager
    def split_off(
        self, rows: DataFrame, condition: Column, other: ParquetTable
    ) -> Iterator[list[SplitOutput]]:
        """In one pass, write rows matching ``condition`` for ``other`` and the rest for this table.

        Append each output to its table inside the ``with`` block. In each output, columns that
        are not in the target table's schema are null.
        """
        is_match = condition.eqNullSafe(True)
        own_cols = self.schema.names
        other_cols = other.schema.names
        masked_cols = {
            c: when(is_match == (c in other_cols), col(c))
            for c in {*own_cols} ^ {*other_cols}
        }
        all_cols = list(dict.fromkeys(own_cols + other_cols))
        staging_dir = self._root.draft()
        tagged_rows = rows.withColumns({"leaves": is_match, **masked_cols}).select(
            *all_cols, "leaves"
        )
        schema = tagged_rows.drop("leaves").schema
        try:
            with conf_set(rows.sparkSession, _CONCURRENT_WRITERS_CONF):
                write_parquet(tagged_rows, staging_dir, split_by="leaves")
            yield [
                SplitOutput(staging_dir / f"leaves={value}", schema)
                for value in ("true", "false")
            ]
        finally:
            staging_dir.remove()

    def append_batches(self, rows: DataFrame) -> None:
        """Append complete batches, skipping any ``batch_id`` that is already committed."""
        base = self.version()
        new_rows, batch_ranges = base.new_batches(rows)
        if new_rows is not None:
            self.extend(base, self.stage(new_rows), batch_ranges=batch_ranges)

    def extend(
        self,
        base: TableVersion,
        staged: Sequence[str],
        batch: Batch | None = None,
        **metadata: Any,
    ) -> None:
        """Commit staged folders, then compact inactive partitions and small folders in the rest."""
        self.publish(base, staged, batch=batch, **metadata)
        active_partitions = _group_folders_by_day(staged)
        to_compact = []
        for day, folders in _group_folders_by_day([*base.folders, *staged]).items():
            if active_partitions and day not in active_partitions and len(folders) > 1:
                to_compact += folders
            elif len(folders) > self._max_pieces:
                to_compact += self._smallest(folders)
        if to_compact:
            self.rewrite(self.version(), to_compact)

    def replace(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        days: Collection[date] | None = None,
        **metadata: Any,
    ) -> None:
        """Overwrite the table or the given partitions. ``rows`` may be derived from this table."""
        base = self.version()
        if not base.includes(batch):
            self.publish(
                base, self.stage(rows), base.folders_of(days), batch, **metadata
            )

    def rewrite(
        self,
        base: TableVersion,
        folders: Sequence[str],
        transform: Transform = _identity,
        **metadata: Any,
    ) -> None:
        """Apply ``transform`` to the rows in ``folders``, writing one new folder per partition."""
        self.publish(
            base,
            self.stage(self._fold(transform(self.scan(folders)))),
            folders,
            **metadata,
        )

    def compact(self) -> None:
        """Compact each partition that spans multiple folders into a few large files."""
        base = self.version()
        fragmented = [
            folders
            for folders in _group_folders_by_day(base.folders).values()
            if len(folders) > 1
        ]
        if fragmented:
            self.rewrite(base, [name for folders in fragmented for name in folders])

    def folders_with(self, base: TableVersion, rows: DataFrame) -> list[str]:
        """Return the folders that may contain the given rows."""
        if self._day_of is None:
            return [] if rows.isEmpty() else list(base.folders)
        return base.folders_of(self.days_of(rows))

    def days_of(self, rows: DataFrame) -> set[date]:
        """Return the distinct partition dates of the given rows."""
        return {day for (day,) in rows.select(self._day()).distinct().collect()}

    def scan(self, folders: Sequence[str]) -> DataFrame:
        """Read the given committed or staged folders."""
        if not folders:
            return create_empty_df(self.spark, self.schema)
        paths = (str(self._root / name) for name in folders)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def stage(self, rows: DataFrame) -> list[str]:
        """Write rows to new folders that stay invisible to readers until committed."""
        conformed_rows = rows.select(self.schema.names).to(self.schema.toNullable())
        folders = self._write(conformed_rows, f"data/{uuid4().hex}")
        self._written.update(folders)
        return folders

    def publish(
        self,
        base: TableVersion,
        added: Sequence[str],
        removed: Sequence[str] = (),
        batch: Batch | None = None,
        **metadata: Any,
    ) -> None:
        """Commit the version after ``base``. Fails if a concurrent writer committed it first."""
        if batch is not None:
            metadata[batch.stream] = batch.number
        folders = sorted({*base.folders, *added} - {*removed})
        version = TableVersion(base.number + 1, folders, {**base.marks, **metadata})
        (self._root / _version_file(version)).create_text(json.dumps(asdict(version)))
        self.retire([*removed, _version_file(base)])
        self._written.add(_version_file(version))

    def retire(self, names: Sequence[str]) -> None:
        """Mark files as obsolete if this instance wrote them, and delete those past retention."""
        self._replaced_at.update(
            dict.fromkeys(self._written.intersection(names), time.monotonic())
        )
        self._written.difference_update(names)
        self._remove_replaced(self._keep_seconds)

    def purge(self) -> list[SharedPath]:
        """Delete this instance's obsolete files now and return orphaned folders from other runs."""
        self._remove_replaced(0)
        existing = [f"data/{name}" for name in (self._root / "data").names()]
        if self._day_of is not None:
            existing = [
                f"{name}/{day}"
                for name in existing
                for day in (self._root / name).names()
            ]
        return [
            self._root / name
            for name in sorted({*existing} - {*self.version().folders})
        ]

    def _remove_replaced(self, retention_seconds: float) -> None:
        for name, replaced_at in list(self._replaced_at.items()):
            if time.monotonic() - replaced_at >= retention_seconds:
                (self._root / name).remove()
                del self._replaced_at[name]

    def _take(self, rows: SplitOutput) -> list[str]:
        """Stage a split output by moving its folder, falling back to rewriting its rows."""
        if not rows.folder.exists():
            return []
        if not self._can_move_in(rows):
            return self.stage(
                self.spark.read.schema(rows.schema).parquet(str(rows.folder))
            )
        name = f"data/{uuid4().hex}"
        (self._root / "data").create_folder()
        rows.folder.move_to(self._root / name)
        self._written.add(name)
        return [name]

    def _can_move_in(self, rows: SplitOutput) -> bool:
        types_match = all(
            rows.schema[column.name].dataType == column.dataType
            for column in self.schema
        )
        return (
            types_match
            and self._day_of is None
            and rows.folder.shares_file_system(self._root)
        )

    def _write(self, rows: DataFrame, name: str) -> list[str]:
        target = self._root / name
        if self._day_of is None:
            write_parquet(rows, target)
            return [name]
        rows = rows.withColumn("day", self._day())
        if rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
            # Let AQE coalesce small partitions into one file each and split large ones.
            rows = rows.hint("rebalance", "day")
        write_parquet(rows, target, split_by="day")
        return [f"{name}/{day}" for day in target.names()]

    def _smallest(self, folders: Sequence[str]) -> list[str]:
        """Select folders to compact, skipping large ones until the rest are comparable in size."""
        cached_counts = self._row_counts
        self._row_counts = row_counts = {
            f: cached_counts.get(f) or self.scan([f]).count() for f in folders
        }
        selected: list[str] = []
        for folder in sorted(folders, key=row_counts.get):
            if len(selected) < 2 or row_counts[folder] <= _MERGE_RATIO * sum(
                map(row_counts.get, selected)
            ):
                selected.append(folder)
        return selected

    def _day(self) -> Column:
        # Clamp to Python's date range, since producers can send timestamps outside it.
        min_date, max_date = (
            lit(str(day)).cast("date") for day in (date.min, date.max)
        )
        return least(greatest(utc_day(self._day_of), min_date), max_date)


def _group_folders_by_day(folders: Sequence[str]) -> dict[str, list[str]]:
    """Group folders by partition date. An unpartitioned table's folders form a single group."""
    groups = defaultdict(list)
    for name in folders:
        groups[name.partition("=")[2]].append(name)
    return groups


def _version_file(version: TableVersion) -> str:
    return f"versions/{version.number:012d}.json"
