"""Score and profile stores backed by a relational database."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unhex

from payvigil.operators.lookups import ended_between
from payvigil.operators.profiles import SKETCH_COLUMN, as_mergeable, merge_profiles
from payvigil.operators.scoring import with_baselines
from payvigil.schemas import PROFILES, SCORES, TableSpec
from payvigil.session import cached
from payvigil.sources.database import Database, DatabaseTable
from payvigil.sources.handover import Handover
from payvigil.sources.parquet_table import Batch, Transform

_SKETCHES = TableSpec(
    "sketches", {"user_id": "bigint", SKETCH_COLUMN: "string"}, key=["user_id"]
)
_PROGRESS = TableSpec(
    "progress", {"stream_id": "string", "batch_id": "bigint"}, key=["stream_id"]
)
_HANDOVER = TableSpec(
    "handover",
    {"log_partition": "bigint", "log_offset": "bigint", "latest_event": "bigint"},
    key=["log_partition"],
    optional=("latest_event",),
)


class DatabaseScores:
    """A JDBC-backed :class:`~payvigil.sources.stores.ScoreStore`, indexed for common lookups."""

    def __init__(self, database: Database, name: str = SCORES.name) -> None:
        self._database = database
        indexes = ["window_end", "risk_level", "fraud_probability DESC"]
        self._table = DatabaseTable(database, SCORES, name, indexes)

    def read(self) -> DataFrame:
        # Partition by time to avoid skew when one user accounts for much of the table.
        return self._table.read(split_by="window_end")

    def ended_between(self, start: datetime, end: datetime) -> DataFrame:
        return self.read().where(ended_between(start, end))

    def append(self, scores: DataFrame) -> bool:
        with self._table.staged(scores) as staging:
            return self._table.insert_new(staging, split_by="window_start") > 0

    def upsert(self, scores: DataFrame) -> None:
        with self._table.staged(scores) as staging:
            self._database.execute(*self._table.upsert_sql(staging))

    def rewrite(self, start: datetime, end: datetime, transform: Transform) -> None:
        self.upsert(transform(self.ended_between(start, end)))

    def replace(self, scores: DataFrame) -> None:
        with self._table.staged(scores) as staging:
            self._database.execute(*self._table.replace_sql(staging))

    def drop(self) -> None:
        self._table.drop_if_present()

    def reset(self) -> None:
        self.drop()
        self._table.create_if_absent()


class DatabaseProfiles:
    """A JDBC-backed :class:`~payvigil.sources.stores.ProfileStore` with separate state tables.

    These are updated in the same transaction as the profiles: ``<name>_sketches`` holds the
    country sketches, ``<name>_progress`` the last merged batch ID for each stream, and
    ``<name>_handover`` the last offsets read by a backfill.
    """

    def __init__(self, database: Database, name: str = PROFILES.name) -> None:
        self._database = database
        self._profiles = DatabaseTable(
            database, PROFILES, name, indexes=["last_updated"]
        )
        self._sketches = DatabaseTable(database, _SKETCHES, f"{name}_{_SKETCHES.name}")
        self._progress = DatabaseTable(database, _PROGRESS, f"{name}_{_PROGRESS.name}")
        self._handover = DatabaseTable(database, _HANDOVER, f"{name}_{_HANDOVER.name}")

    def read(self) -> DataFrame:
        return self._profiles.read(split_by="user_id")

    @contextmanager
    def baselines_for(self, windows: DataFrame) -> Iterator[DataFrame]:
        with self._profiles.matching(windows) as profiles:
            yield with_baselines(windows, profiles)

    def handover(self) -> Handover:
        return Handover(self._handover.read(split_by="log_partition").collect())

    def merge(self, deltas: DataFrame, batch: Batch) -> bool:
        progress_table = self._progress.name
        stream_literal = "'" + batch.stream.replace("'", "''") + "'"
        last_batch_id = self._progress.value(
            "batch_id", f"stream_id = {stream_literal}"
        )
        if (
            last_batch_id is not None and int(last_batch_id) >= batch.number
        ) or deltas.isEmpty():
            return False

        self._progress.create_if_absent()
        with (
            self._profiles.matching(deltas) as profiles,
            self._sketches.matching(deltas) as sketches,
        ):
            existing = profiles.join(
                sketches.withColumn(SKETCH_COLUMN, unhex(SKETCH_COLUMN)),
                "user_id",
                "left",
            )
            self._write(
                merge_profiles(as_mergeable(deltas).unionByName(existing)),
                DatabaseTable.upsert_sql,
                f"DELETE FROM {progress_table} WHERE stream_id = {stream_literal}",
                f"INSERT INTO {progress_table} VALUES ({stream_literal}, {batch.number})",
            )
        return True

    def replace(self, profiles: DataFrame, handover: Handover = Handover()) -> None:
        self._handover.create_if_absent()
        positions = (
            str(tuple(row)).replace("None", "NULL") for row in handover.positions
        )
        self._write(
            as_mergeable(profiles),
            DatabaseTable.replace_sql,
            f"DELETE FROM {self._handover.name}",
            *(f"INSERT INTO {self._handover.name} VALUES {row}" for row in positions),
        )

    def drop(self) -> None:
        for table in (self._profiles, self._sketches, self._progress, self._handover):
            table.drop_if_present()

    def reset(self) -> None:
        self.drop()
        self._profiles.create_if_absent()

    def _write(
        self,
        df: DataFrame,
        build_sql: Callable[[DatabaseTable, str], list[str]],
        *extra_sql: str,
    ) -> None:
        sketches = df.where(col(SKETCH_COLUMN).isNotNull()).withColumn(
            SKETCH_COLUMN, F.hex(SKETCH_COLUMN)
        )
        with (
            cached(df),
            self._profiles.staged(df) as profile_staging,
            self._sketches.staged(sketches) as sketch_staging,
        ):
            self._database.execute(
                *build_sql(self._profiles, profile_staging),
                *build_sql(self._sketches, sketch_staging),
                *extra_sql,
            )
