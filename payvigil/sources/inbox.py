"""A landing directory for numbered Parquet deliveries, readable as a file stream source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructType

from payvigil.sources.files import SharedPath, write_parquet

_PREFIX = "delivery-"


class Inbox:
    """A landing directory of ``delivery-<n>`` subdirectories, each moved in once fully written."""

    def __init__(
        self, spark: SparkSession, path: str | SharedPath, schema: str | StructType
    ):
        self.spark = spark
        self.folder = SharedPath(spark, path)
        self.folder.create_folder()
        self._schema = schema

    def last_delivery(self) -> int:
        """Return the latest delivery number, or 0 if there are no deliveries."""
        names = (name for name in self.folder.names() if name.startswith(_PREFIX))
        return max((int(name.removeprefix(_PREFIX)) for name in names), default=0)

    def receive(self, source_dir: SharedPath) -> None:
        """Move a directory in as the next delivery. It must be on the same file system."""
        source_dir.move_to(self.folder / f"{_PREFIX}{self.last_delivery() + 1}")

    def deliver(self, df: DataFrame) -> None:
        """Write a DataFrame as the next delivery."""
        staging_path = self.folder.draft()
        write_parquet(df, staging_path)
        self.receive(staging_path)

    def read(self) -> DataFrame:
        """Read all rows delivered so far."""
        reader = self.spark.read.schema(self._schema)
        return reader.parquet(str(self.folder), recursiveFileLookup=True)

    def stream(self, after: int = 0) -> DataFrame:
        """Stream deliveries numbered higher than ``after``. Earlier files are not opened."""
        reader = self.spark.readStream.schema(self._schema)
        df = reader.parquet(str(self.folder), recursiveFileLookup=True)
        if not after:
            return df
        delivery_number = regexp_extract(
            "_metadata.file_path", rf".*/{_PREFIX}(\d+)/", 1
        )
        return df.where(delivery_number.try_cast("bigint") > after)
