"""Build lifetime spending profiles from payments and merge partial profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    current_timestamp,
    greatest,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    try_divide,
    when,
)

from payvigil.functions.clock import utc_day
from payvigil.functions.sketches import location_sketch
from payvigil.functions.values import is_finite
from payvigil.operators.ordered import cumulative_frame
from payvigil.schemas import PROFILES

# A mergeable profile includes the HLL sketch for its distinct country count, if available.
SKETCH_COLUMN = "location_sketch"
MERGEABLE_SCHEMA = f"{PROFILES.schema}, {SKETCH_COLUMN} binary"


def aggregate_spending(payments: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each user's count, sum, mean and maximum, in batch or cumulatively over a stream."""
    return payments.groupBy("user_id").agg(
        F.count("*").alias("total_transactions"),
        F.sum("amount").alias("total_amount"),
        avg("amount").alias("avg_transaction_amount"),
        F.max("amount").alias("max_transaction_amount"),
        *extra_aggs,
    )


def build_profiles(payments: DataFrame) -> DataFrame:
    """Build mergeable user profiles from only these payments, stamped with the current time."""
    return (
        aggregate_spending(payments, location_sketch().alias(SKETCH_COLUMN))
        .withColumn("distinct_locations", hll_sketch_estimate(SKETCH_COLUMN))
        .withColumn("last_updated", current_timestamp())
        .transform(as_mergeable)
    )


def as_mergeable(profiles: DataFrame) -> DataFrame:
    """Select the profile columns and the sketch, using null if the sketch column is missing."""
    sketch = (
        col(SKETCH_COLUMN)
        if SKETCH_COLUMN in profiles.columns
        else lit(None).cast("binary")
    )
    return profiles.select(*PROFILES.columns, sketch.alias(SKETCH_COLUMN))


def is_valid_delta() -> Column:
    """Check whether a profile delta has a user and finite amounts, making it safe to merge."""
    return col("user_id").isNotNull() & is_finite(
        "total_amount", "max_transaction_amount"
    )


def mean_amount(total: Column, count: Column) -> Column:
    """Return the mean payment amount, or 0 for a profile without payments."""
    return coalesce(try_divide(total, count), lit(0.0))


def merged_mean(keep_single: bool) -> Column:
    """Return the aggregate expression for the mean amount in :func:`merge_profiles`."""
    mean = mean_amount(F.sum("total_amount"), F.sum("total_transactions"))
    single_row_mean = when(F.count("*") == 1, F.max("avg_transaction_amount"))
    return single_row_mean.otherwise(mean) if keep_single else mean


def merge_profiles(parts: DataFrame, *, keep_single: bool = False) -> DataFrame:
    """Merge partial profiles into one row per user. The merge is associative and commutative.

    The mean is recomputed from the merged totals, except that ``keep_single`` preserves it for
    users with only one row. Distinct countries are estimated from the HLL sketches. A row without
    a sketch cannot be included in the union, so its count serves as a lower bound.
    """
    sketch = when(F.count(SKETCH_COLUMN) > 0, hll_union_agg(SKETCH_COLUMN))
    location_count = greatest(F.max("distinct_locations"), hll_sketch_estimate(sketch))
    return parts.groupBy("user_id").agg(
        F.sum("total_transactions").alias("total_transactions"),
        F.sum("total_amount").alias("total_amount"),
        merged_mean(keep_single).alias("avg_transaction_amount"),
        F.max("max_transaction_amount").alias("max_transaction_amount"),
        location_count.alias("distinct_locations"),
        F.max("last_updated").alias("last_updated"),
        sketch.alias(SKETCH_COLUMN),
    )


def daily_summaries(payments: DataFrame) -> DataFrame:
    """Aggregate payments into one bounded-size row per user and arrival date."""
    return payments.groupBy(
        "user_id", utc_day("received_at").alias("delivery_day")
    ).agg(
        F.count("*").alias("day_transactions"),
        F.sum("amount").alias("day_amount"),
        location_sketch().alias(SKETCH_COLUMN),
    )


def build_cumulative_profiles(summaries: DataFrame) -> DataFrame:
    """Compute each user's running totals and distinct country count by day from daily summaries."""
    # Partitioning by user is safe from skew: even a hot key has only one summary per day.
    cumulative_window = cumulative_frame(
        Window.partitionBy("user_id").orderBy("delivery_day")
    )
    return summaries.select(
        "user_id",
        "delivery_day",
        F.sum("day_transactions").over(cumulative_window).alias("total_transactions"),
        F.sum("day_amount").over(cumulative_window).alias("total_amount"),
        hll_sketch_estimate(SKETCH_COLUMN).alias("day_locations"),
        hll_sketch_estimate(hll_union_agg(SKETCH_COLUMN).over(cumulative_window)).alias(
            "distinct_locations"
        ),
    )
