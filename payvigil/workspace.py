"""Working folders on storage shared by all executors.

Writing intermediate results there as Parquet truncates lineage, survives executor loss and gives
the optimizer accurate size statistics for the next step.
"""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from payvigil.session import conf_set, is_local_mode
from payvigil.sources.files import SharedPath, write_parquet

_log = logging.getLogger(__name__)

# Clean up shuffle files as soon as the output is written instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> SharedPath:
    """The folder named by ``spark.checkpoint.dir``; on a single machine, a new one if unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="payvigil-"))
        folder = sc.getCheckpointDir()
    return SharedPath(spark, folder)


def create_job_folder(spark: SparkSession, job: str) -> SharedPath:
    """Return a unique folder for the tables and streaming checkpoints of one job run."""
    folder = _unique_folder_path(spark, job)
    _log.info("the %s tables of this run are in %s", job, folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> SharedPath:
    """Create a temporary folder that is deleted when the application exits."""
    folder = _unique_folder_path(spark, "scratch")
    folder.create_temporary()
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back so later steps do not recompute it."""
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession) / "rows")


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of :func:`materialize` whose tables are deleted when the context exits."""
    folder = create_scratch_folder(spark)
    try:
        yield lambda rows: _write_and_read(rows, folder / uuid4().hex)
    finally:
        folder.remove()


class IterationState:
    """Materializes the state of an iterative job between iterations."""

    def __init__(self, spark: SparkSession) -> None:
        self._folder = create_scratch_folder(spark)
        self._steps = 0

    def advance(self, rows: DataFrame) -> DataFrame:
        """Write and return the next state. The previous state is deleted and cannot be read."""
        self._steps += 1
        state = _write_and_read(rows, self._folder / f"step-{self._steps}")
        (self._folder / f"step-{self._steps - 1}").remove()
        return state


def _unique_folder_path(spark: SparkSession, prefix: str) -> SharedPath:
    return get_shared_folder(spark) / "payvigil" / f"{prefix}-{uuid4().hex}"


def _write_and_read(rows: DataFrame, folder: SharedPath) -> DataFrame:
    with conf_set(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        write_parquet(rows, folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(str(folder))
