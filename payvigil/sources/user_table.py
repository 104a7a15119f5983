"""Bucketed Parquet tables with a few rows per user, for lookups and appends in each micro-batch."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from payvigil.session import conf_set
from payvigil.sources.files import WRITE_CONF
from payvigil.sources.parquet_table import ParquetTable, SplitOutput

# Session config key for a new table's bucket count. Defaults to the number of cores.
BUCKETS_SETTING = "spark.payvigil.userBuckets"
_MAX_INLINE_USER_IDS = 1_000


class UserTable(ParquetTable):
    """A table whose folders are all bucketed and sorted by ``user_id``.

    Spark can aggregate and join on ``user_id`` without shuffling the table.
    """

    def covering(self, users: DataFrame) -> DataFrame:
        """Return a superset of the given users' rows, pushing down a filter for small user sets."""
        user_ids = (
            users.select("user_id").dropna().limit(_MAX_INLINE_USER_IDS + 1).collect()
        )
        if len(user_ids) > _MAX_INLINE_USER_IDS:
            return self.read()
        id_literals = ", ".join(f"{user_id}L" for (user_id,) in user_ids)
        return self.read().where(f"user_id IN ({id_literals})" if user_ids else "false")

    def scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return super().scan(folders)
        location = self._root.qualified() / f"{{{','.join(folders)}}}"
        with _temp_table_name(self.spark) as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({self.schema.toDDL()}) USING parquet "
                f"CLUSTERED BY (user_id) SORTED BY (user_id) INTO {_parse_bucket_count(folders[0])} BUCKETS "
                f"LOCATION {location.sql_literal()}"
            )
            return self.spark.table(table_name)

    def _can_move_in(self, rows: SplitOutput) -> bool:
        return False

    def _write(self, rows: DataFrame, name: str) -> list[str]:
        spark = rows.sparkSession
        existing_folders = self.version().folders
        configured_buckets = spark.conf.get(
            BUCKETS_SETTING, str(spark.sparkContext.defaultParallelism)
        )
        num_buckets = (
            _parse_bucket_count(existing_folders[0])
            if existing_folders
            else int(configured_buckets)
        )
        folder = f"{name}-{num_buckets}"
        target = self._root.qualified() / folder
        writer = rows.repartition(num_buckets, "user_id").write.bucketBy(
            num_buckets, "user_id"
        )
        with conf_set(spark, WRITE_CONF), _temp_table_name(spark) as table_name:
            writer.sortBy("user_id").saveAsTable(
                table_name, "parquet", path=str(target)
            )
        return [folder]


def _parse_bucket_count(folder: str) -> int:
    return int(folder.rpartition("-")[2])


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, since Spark tracks bucketing only in its catalog."""
    name = f"payvigil_buckets_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
