"""User data erasure for Parquet tables, including data files from older table versions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from payvigil.operators.joins import lookup_join
from payvigil.operators.messages import decode
from payvigil.sources.files import SharedPath
from payvigil.sources.parquet_table import ParquetTable


def erase_users(table: ParquetTable, users: DataFrame) -> list[SharedPath]:
    """Atomically delete all rows for the given users, rewriting only the affected daily partitions.

    Superseded files written by this ``table`` instance are deleted immediately, even if they have
    active readers. Files from earlier runs are returned instead, and must be deleted to complete
    the erasure.
    """
    user_ids = users.select("user_id").distinct()
    base_version = table.version()

    def join_user_ids(df: DataFrame, how: str) -> DataFrame:
        return lookup_join(with_user_id(df), user_ids, ["user_id"], how)

    if affected_dirs := table.folders_with(
        base_version, join_user_ids(table.scan(base_version.folders), "left_semi")
    ):
        table.rewrite(
            base_version, affected_dirs, lambda df: join_user_ids(df, "left_anti")
        )
    return table.purge()


def with_user_id(df: DataFrame) -> DataFrame:
    """Add a missing ``user_id`` column by decoding the raw payload; null if the payload has none."""
    return df if "user_id" in df.columns else decode(df).select(*df.columns, "user_id")
