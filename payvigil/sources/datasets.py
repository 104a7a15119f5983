"""Input tables stored in a data directory as ``<name>.parquet`` files or directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payvigil.sources.files import write_parquet


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def write_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Write a new table to the data directory. An existing table is never overwritten."""
    write_parquet(df, f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream an input table in place, in one micro-batch unless limited by ``batch_bytes``."""
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
