"""Per-run job context that isolates working tables from the inputs and from other runs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from payvigil.sources.database import Database, embedded_database
from payvigil.sources.database_stores import DatabaseProfiles, DatabaseScores
from payvigil.sources.datasets import read_table, stream_table
from payvigil.sources.inbox import Inbox
from payvigil.sources.parquet_table import ParquetTable
from payvigil.sources.stores import ProfileTable, ScoreTable, open_reject_table
from payvigil.streaming.replay import replay_by_day
from payvigil.streaming.runner import (
    read_output,
    sized_for,
    get_entries_per_task,
    to_parquet,
)
from payvigil.workspace import create_job_folder

# Arrival timestamp column for each feed.
_ARRIVAL_TIME_COLUMNS = {
    "payments": "received_at",
    "payment_messages": "broker_time",
    "misdated_messages": "broker_time",
}
# Repartition keys that distribute each feed evenly, even when it is skewed toward one user.
_DISTRIBUTION_KEYS = {
    "payments": ["user_id", "event_time"],
    "payment_messages": ["log_partition", "log_offset"],
}
_BATCH_BYTES = 256 << 30


class JobContext:
    """Reads inputs from ``data_dir`` and creates outputs in a new shared directory."""

    def __init__(self, spark: SparkSession, data_dir: str, job: str) -> None:
        self._spark, self._data_dir = spark, data_dir
        self.folder = create_job_folder(spark, job)
        self.checkpoint = self.folder / "checkpoint"
        self.output = self.folder / "output"

    def read(self, name: str) -> DataFrame:
        """Read an input table."""
        return read_table(self._spark, self._data_dir, name)

    def backlog(self, name: str) -> DataFrame:
        """Stream an input table in a single micro-batch."""
        return stream_table(self._spark, self._data_dir, name)

    def even_backlog(self, name: str, windows_per_row: int = 1) -> DataFrame:
        """Return :meth:`backlog`, repartitioned if any task would exceed twice its target load.

        A Parquet row group is read by one task regardless of size, and that task would hold all its
        windows. Start the stream inside :meth:`sized_for`, which configures the parallelism.
        """
        with self.sized_for(name, windows_per_row):
            partition_counts = self.read(name).groupBy(spark_partition_id()).count()
            max_partition_rows = partition_counts.agg(F.max("count")).first()[0] or 0
        if max_partition_rows * windows_per_row <= 2 * get_entries_per_task(
            self._spark
        ):
            return self.backlog(name)
        return self.backlog(name).repartition(*_DISTRIBUTION_KEYS[name])

    def backlog_in_batches(self, name: str) -> DataFrame:
        """Stream an input table in bounded micro-batches, for jobs that cannot have late data."""
        return stream_table(self._spark, self._data_dir, name, _BATCH_BYTES)

    def day_by_day(self, name: str, *columns: str) -> tuple[DataFrame, Iterator[date]]:
        """Return a stream and an iterator that replays one day of the feed into it per step.

        If ``columns`` are given, only those columns and the arrival time are included.
        """
        df = self.read(name)
        arrival_col = _ARRIVAL_TIME_COLUMNS[name]
        df = df.select(*columns, arrival_col) if columns else df
        inbox = self.inbox(df.schema)
        return inbox.stream(), replay_by_day(df, arrival_col, inbox)

    def sized_for(
        self, name: str, windows_per_row: int = 1
    ) -> AbstractContextManager[None]:
        """Scale parallelism to a feed's estimated window count for streams started in the block."""
        return sized_for(self._spark, self.read(name).count() * windows_per_row)

    def inbox(self, schema: StructType) -> Inbox:
        return Inbox(self._spark, self.folder / "inbox", schema)

    def drain(self, stream: DataFrame) -> None:
        """Start or resume a stream, append all available data to the run's output, and stop."""
        to_parquet(stream, self.output, self.checkpoint).awaitTermination()

    def drained(self, stream: DataFrame) -> DataFrame:
        """Read the rows that a stream has appended to the run's output."""
        return read_output(self._spark, self.output, stream.schema)

    def table(
        self, name: str, schema: str | StructType, day_of: str | None = None
    ) -> ParquetTable:
        return ParquetTable(self._spark, self.folder / name, schema, day_of)

    def rejects(self) -> ParquetTable:
        return open_reject_table(self._spark, self.folder / "rejects")

    def empty_scores(self) -> ScoreTable:
        return ScoreTable(self._spark, self.folder / "scores")

    def empty_profiles(self) -> ProfileTable:
        return ProfileTable(self._spark, self.folder / "profiles")

    def stored_scores(self) -> ScoreTable:
        """Create a score table seeded from the ``stored_scores`` input."""
        scores = self.empty_scores()
        scores.replace(self.read("stored_scores"))
        return scores

    def stored_profiles(self) -> ProfileTable:
        """Create a profile table seeded from the ``stored_profiles`` input."""
        profiles = self.empty_profiles()
        profiles.replace(self.read("stored_profiles"))
        return profiles

    @contextmanager
    def database_stores(
        self, database: Database | None
    ) -> Iterator[tuple[DatabaseScores, DatabaseProfiles]]:
        """Yield uniquely named score and profile stores, and drop their tables on exit.

        Uses ``database`` if given, falling back to the database in the session config and then
        to an embedded one.
        """
        database = database or Database.from_settings(self._spark)
        with ExitStack() as cleanup:
            database = database or cleanup.enter_context(embedded_database(self._spark))
            run_id = uuid4().hex
            scores = DatabaseScores(database, f"scores_{run_id}")
            profiles = DatabaseProfiles(database, f"profiles_{run_id}")
            cleanup.callback(scores.drop)
            cleanup.callback(profiles.drop)
            yield scores, profiles
