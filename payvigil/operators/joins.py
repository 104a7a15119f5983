"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from payvigil.functions.values import sum_or_zero

# Session config key for the maximum estimated broadcast size, and its default.
BROADCAST_SETTING = "spark.payvigil.broadcastBytes"
_BROADCAST_BYTES = 32 << 20
_FIELD_BYTES, _ROW_OVERHEAD_BYTES = 8, 32

# Hot keys are split into salt buckets, each targeting at most 1 / _TOTAL_SALT_BUCKETS of all rows.
_TOTAL_SALT_BUCKETS = 4_096
_MIN_ROWS_PER_SALT = 1_000


def lookup_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join facts to a dimension so that AQE can broadcast it or split skewed partitions.

    Spark splits a skewed partition only when both inputs come directly from a shuffle and no
    downstream step relies on the join's partitioning. An input just aggregated by the same key
    prevents this. Adding the key's hash to the join keys forces a fresh shuffle on both sides.
    """
    key_hash = F.hash(*keys)
    return (
        facts.withColumn("_lane", key_hash)
        .join(dimension.withColumn("_lane", key_hash), [*keys, "_lane"], how)
        .drop("_lane")
    )


def salted_lookup_join(
    payments: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    weight: str,
    how: str = "left",
) -> DataFrame:
    """Join payments to a materialized dimension, salting hot keys if it is too large to broadcast.

    ``weight`` names the column with each dimension row's expected number of matching payments.
    A broadcast avoids shuffling the payments. Otherwise each hot key gets salt buckets in
    proportion to its weight, and only those keys' dimension rows are replicated. Inaccurate
    weights can cause skew but never change the result.
    """
    keys = list(keys)
    size_bytes, total_weight = dimension.agg(
        _estimate_size_bytes(dimension), sum_or_zero(weight)
    ).first()
    if size_bytes <= _get_broadcast_threshold(dimension):
        return payments.join(broadcast(dimension), keys, how)

    rows_per_salt = max(total_weight / _TOTAL_SALT_BUCKETS, _MIN_ROWS_PER_SALT)
    num_salts = greatest(ceil(col(weight) / rows_per_salt), lit(1))
    # Each hot key holds over 1 / _TOTAL_SALT_BUCKETS of the weight, which bounds this broadcast.
    hot_keys = broadcast(
        dimension.where(num_salts > 1).select(*keys, num_salts.alias("_lanes"))
    )
    salted = payments.join(hot_keys, keys, "left").withColumn(
        "_lane", _payment_salt(coalesce("_lanes", lit(1)))
    )
    replicated = dimension.withColumn("_lane", _explode_salts(num_salts))
    return salted.join(replicated, [*keys, "_lane"], how).drop("_lane", "_lanes")


def _payment_salt(num_salts: int | Column) -> Column:
    """Return a salt in ``[0, num_salts)`` that, unlike a random one, is stable across task retries.

    The hash includes the input partition ID so that even exact duplicates are spread out.
    """
    return pmod(F.hash(spark_partition_id(), "event_time"), lit(num_salts))


def _explode_salts(num_salts: int | Column) -> Column:
    """Replicate a row once for each possible value of :func:`_payment_salt`."""
    return explode(sequence(lit(0), lit(num_salts) - 1))


def can_broadcast(df: DataFrame) -> bool:
    """Scan a DataFrame and return whether its estimated size is within the broadcast threshold."""
    return df.agg(_estimate_size_bytes(df)).first()[0] <= _get_broadcast_threshold(df)


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_SETTING, str(_BROADCAST_BYTES)))


def _estimate_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate that estimates in-memory size, including variable-length fields."""
    size_bytes = count("*") * (_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns))
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_bytes += sum_or_zero(octet_length(field.name))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            size_bytes += sum_or_zero(octet_length(to_json(field.name)))
    return size_bytes
