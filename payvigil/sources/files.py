"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

from payvigil.session import conf_set

# Spark's default INT96 timestamp encoding is larger and has no statistics for data skipping.
WRITE_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def write_parquet(
    rows: DataFrame,
    path: str | SharedPath,
    split_by: str | None = None,
    **options: int | str,
) -> None:
    """Write Parquet to a directory that must not exist, optionally partitioned by ``split_by``."""
    with conf_set(rows.sparkSession, WRITE_CONF):
        rows.write.options(**options).parquet(str(path), partitionBy=split_by)


class SharedPath:
    """A local, HDFS or object-store path, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str | SharedPath) -> None:
        self.spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self._text}/{name}")

    def sql_literal(self) -> str:
        """Return this path as an escaped SQL string literal."""
        return "'" + self._text.replace("\\", "\\\\").replace("'", "\\'") + "'"

    def qualified(self) -> SharedPath:
        """Fully qualify this path, as the catalog resolves relative paths against the warehouse."""
        fs, path = self._resolve()
        return SharedPath(self.spark, fs.makeQualified(path).toString())

    def draft(self) -> SharedPath:
        """Return a unique staging path in this directory, hidden from readers."""
        return self / f"_draft-{uuid4().hex}"

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        # Fetch all paths as one string; a Py4J call per entry would slow down micro-batches.
        entries = self._hadoop("fs.FileUtil").stat2Paths(fs.listStatus(path))
        lines = (
            self.spark._jvm.scala.Predef.genericWrapArray(entries)
            .mkString("\n")
            .splitlines()
        )
        names = (line.rpartition("/")[2] for line in lines)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create a file atomically by writing to a staging path and renaming it."""
        staging_path = SharedPath(
            self.spark, self._resolve()[1].getParent().toString()
        ).draft()
        fs, path = staging_path._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        staging_path.move_to(self)

    def create_folder(self) -> None:
        fs, path = self._resolve()
        if not fs.exists(path):
            fs.mkdirs(path)

    def create_temporary(self) -> None:
        """Create this directory, which must not exist, and delete it on application exit."""
        fs, path = self._resolve()
        if fs.exists(path):
            raise FileExistsError(self._text)
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def shares_file_system(self, other: SharedPath) -> bool:
        return self._resolve()[0].getUri().equals(other._resolve()[0].getUri())

    def move_to(self, target: SharedPath) -> None:
        """Rename this file or directory. An existing target is never overwritten."""
        fs, path = target._resolve()
        if fs.exists(path):
            raise FileExistsError(str(target))
        if not fs.rename(self._resolve()[1], path):
            raise OSError(f"cannot move {self} to {target}")

    def remove(self) -> None:
        """Delete this path recursively. Only use on paths created by the current job."""
        fs, path = self._resolve()
        fs.delete(path, True)

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        path = self._hadoop("fs.Path")(self._text)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _hadoop(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, f"org.apache.hadoop.{class_name}")
