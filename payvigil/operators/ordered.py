"""Skew-resistant ordered calculations that avoid sorting all of a key's rows in one task.

A window partitioned by user sends all rows of a pooled account to one task. These operators split
each key into range buckets (minutes, days, amount ranges), process the buckets in parallel, and
combine the results using one summary row per bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, isnotnull, lag, lead, lit, when

from payvigil.functions.values import amount_bucket


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def add_preceding_aggregates(
    df: DataFrame,
    columns: Sequence[str],
    *,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    aggregate: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Add ``<column>_before``: the sum, minimum or maximum over the key's preceding rows.

    The result is null if no rows precede. ``bucket`` must be non-decreasing along ``order``.
    """
    df = df.withColumns({"_bucket": bucket, "_own": lit(True)})
    preceding_buckets = preceding_frame(Window.partitionBy(*keys).orderBy("_bucket"))
    prefix_aggregates = (
        df.groupBy(*keys, "_bucket")
        .agg(*(aggregate(name).alias(name) for name in columns))
        .withColumns(
            {name: aggregate(name).over(preceding_buckets) for name in columns}
        )
        .withColumn("_own", lit(False))
    )
    preceding_rows = preceding_frame(
        Window.partitionBy(*keys, "_bucket").orderBy("_own", *order)
    )
    return (
        df.unionByName(prefix_aggregates, allowMissingColumns=True)
        .withColumns(
            {f"{name}_before": aggregate(name).over(preceding_rows) for name in columns}
        )
        .where("_own")
        .drop("_bucket", "_own")
    )


def find_adjacent_pairs(
    df: DataFrame,
    position: Column,
    *,
    keys: Sequence[str],
    buckets: Sequence[Column],
    where: Column,
) -> DataFrame:
    """Return each key's consecutive (``previous``, ``current``) positions that satisfy ``where``.

    Positions must be unique per key. ``buckets`` go from coarse to fine and must be non-decreasing
    in ``position``. Only each bucket's first and last positions are compared across buckets at the
    next coarser level; interior pairs stay in their own window partition.
    """
    bucket_cols = [f"_bucket{depth}" for depth in range(len(buckets))]
    is_boundary = col("_on_border")
    pairs = df.select(
        *keys,
        *(
            bucket.alias(name)
            for name, bucket in zip(bucket_cols, buckets, strict=True)
        ),
        lit(None).alias("previous"),
        position.alias("current"),
        lit(True).alias("_on_border"),
    )
    for depth in range(len(bucket_cols), -1, -1):
        interior_keys = (when(~is_boundary, col(name)) for name in bucket_cols[depth:])
        window = Window.partitionBy(
            *keys, *bucket_cols[:depth], *interior_keys
        ).orderBy("current")
        prev_position = lag("current").over(window)
        next_position = lead("current").over(window)
        pairs = pairs.withColumns(
            {
                "previous": coalesce("previous", prev_position),
                "_on_border": is_boundary
                & (prev_position.isNull() | next_position.isNull()),
            }
        ).where(is_boundary | where)
    return pairs.where(isnotnull("previous") & where).select(
        *keys, "previous", "current"
    )


def lower_median(df: DataFrame, key: str, column: str) -> DataFrame:
    """Compute the exact median per key, taking the lower middle value for an even count.

    Values must be finite. Bucket counts locate the bucket containing the median, and only that
    bucket's distinct values are sorted.
    """
    bucket = amount_bucket(col(column)).alias("_band")
    value_counts = df.groupBy(key, column).count().select("*", bucket)
    bucket_counts = (
        df.groupBy(key, bucket)
        .count()
        .withColumn("_rank", ceil(F.sum("count").over(Window.partitionBy(key)) / 2))
    )
    median_bucket = _find_row_at_rank(bucket_counts, [key], "_band").drop("count")
    candidates = value_counts.join(median_bucket, [key, "_band"])
    return _find_row_at_rank(candidates, [key, "_band"], column).select(key, column)


def _find_row_at_rank(counts: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep the row where the running count reaches ``_rank``, and make the rank relative to it."""
    running_count = F.sum("count").over(
        cumulative_frame(Window.partitionBy(*keys).orderBy(order))
    )
    relative_rank = col("_rank") - (running_count - col("count"))
    return counts.withColumn("_rank", relative_rank).where(
        col("_rank").between(1, col("count"))
    )


def top_n_per_group(
    df: DataFrame,
    n: int,
    *,
    keys: Sequence[str],
    order: Sequence[Column | str],
    rank: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in the column named by ``rank``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark applies the
    limit in every task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank, row_number).where(col(rank) <= n)
