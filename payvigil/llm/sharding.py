"""Split a DataFrame into contiguous shards of approximately equal size in bytes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from payvigil.llm.arrays import counts_to_offsets
from payvigil.llm.tasks import Columns, map_partitions
from payvigil.sources.files import write_parquet
from payvigil.workspace import materialize


def text_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null), plus one byte for a separator."""
    return zeroifnull(octet_length("text")).cast("long") + 1


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column | None = None,
    order_by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add or replace each row's ``shard`` and ``slot`` (position in the shard), both zero-based.

    Rows are sorted by ``order_by`` and split into equal byte ranges, with each row assigned by its
    midpoint. A shard therefore deviates from its target size by at most one row, and may be empty
    next to a row larger than the target. Sizes default to :func:`text_size`; null or non-positive
    sizes count as 1. Null keys sort first. Ties and duplicate rows get consecutive positions in
    arbitrary order. Empty input returns no rows.
    """
    size = greatest(text_size() if size is None else size, lit(1)).cast("long")
    # Break ties by input partition so that even a hot key is spread across range partitions.
    sort_keys = [*(col("row")[name] for name in order_by), "origin"]
    partitioned = (
        df.select(struct("*"), size, spark_partition_id())
        .toDF("row", "size", "origin")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("row", "size", spark_partition_id().alias("range"))
    )
    schema = StructType(
        [*partitioned.schema, *StructType.fromDDL("bytes_before long, rank long")]
    )
    # Every action resamples the range boundaries, so totals must come from a materialized table.
    indexed, total_bytes = _with_global_offsets(
        materialize(map_partitions(partitioned, _prefix_sums, schema))
    )
    twice_midpoint = "CAST(2 * bytes_before + size AS DECIMAL(20))"
    indexed = indexed.withColumn(
        "shard",
        expr(f"int({twice_midpoint} * {num_shards} DIV {2 * max(total_bytes, 1)})"),
    )
    # Small enough to broadcast: one row per shard.
    shard_starts = broadcast(
        indexed.groupBy("shard").agg(F.min("rank").alias("opening"))
    )
    slot = col("rank") - col("opening")
    row = col("row").withField("shard", col("shard")).withField("slot", slot)
    return indexed.join(shard_starts, "shard").select(row.alias("row")).select("row.*")


def write_shards(df: DataFrame, path: str) -> None:
    """Write a new Parquet directory partitioned by shard, with file names sorting in slot order."""
    ordered = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    write_parquet(ordered, path, split_by="shard")


def _prefix_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    byte_offset = row_offset = 0
    for batch in batches:
        sums = byte_offset + counts_to_offsets(batch["size"].to_numpy())
        yield *batch.columns, sums[:-1], row_offset + np.arange(len(batch))
        byte_offset = sums[-1]
        row_offset = row_offset + len(batch)


def _with_global_offsets(df: DataFrame) -> tuple[DataFrame, int]:
    """Convert per-partition prefix sums to global offsets, and also return the total bytes."""
    totals = (
        df.groupBy("range").agg(F.sum("size"), count("*")).toArrow().sort_by("range")
    )
    partition_ids, sizes, counts = (column.to_numpy() for column in totals.columns)
    offsets = {
        "range": partition_ids,
        "bytes": counts_to_offsets(sizes)[:-1],
        "rows": counts_to_offsets(counts)[:-1],
    }
    offsets_df = broadcast(df.sparkSession.createDataFrame(pa.table(offsets)))
    global_offsets = {
        "bytes_before": expr("bytes_before + bytes"),
        "rank": expr("rank + rows"),
    }
    return df.join(offsets_df, "range").withColumns(global_offsets), int(sizes.sum())
