"""Tests for lookup joins: row preservation, broadcast size checks and key skew handling."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import (
    array,
    col,
    lit,
    nullif,
    repeat,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from payvigil.operators.joins import (
    BROADCAST_SETTING,
    salted_lookup_join,
    can_broadcast,
    lookup_join,
)
from payvigil.session import conf_set
from tests.builders import NO_BROADCAST_CONF, table, values

ROWS = 90_000
MANY_PARTITIONS_CONF = NO_BROADCAST_CONF | {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_skewed_payments(spark, copies=False):
    """Build payments where user 0 has a third of the rows, all duplicates if `copies` is set."""
    row_id = col("id")
    is_hot_key = col("id") % 3 == 0
    return spark.range(ROWS, numPartitions=32).select(
        when(is_hot_key, 0).otherwise(row_id % 5_000).alias("user_id"),
        timestamp_seconds(when(is_hot_key & copies, 0).otherwise(row_id)).alias(
            "event_time"
        ),
    )


def max_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    assert sum(sizes) == ROWS
    return max(sizes) / ROWS


@pytest.mark.parametrize("copies", [False, True])
def test_salted_join_distributes_hot_key_across_partitions(spark, copies):
    payments_df = make_skewed_payments(spark, copies)
    with conf_set(spark, MANY_PARTITIONS_CONF):
        users_df = payments_df.groupBy("user_id").count()
        joined_df = salted_lookup_join(
            payments_df, users_df, ["user_id"], "count", "inner"
        )
        assert max_partition_share(joined_df) < 0.12


def test_lookup_join_allows_aqe_skew_join_optimization(spark):
    payments_df = make_skewed_payments(spark)
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with conf_set(spark, MANY_PARTITIONS_CONF | low_threshold_conf):
        joined_df = lookup_join(
            payments_df, payments_df.groupBy("user_id").count(), ["user_id"]
        )
        assert joined_df.toArrow().num_rows == ROWS
        assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("conf", [{}, NO_BROADCAST_CONF], ids=["broadcast", "salted"])
def test_salted_join_matches_plain_join_with_bad_weights_and_unmatched_keys(
    spark, conf, how
):
    payments_df = make_skewed_payments(spark).withColumn(
        "user_id", nullif("user_id", lit(9))
    )
    weights = [(0, 1), (1, 10**6), (2, 0), (3, None), (4, -5), (None, 10**6), (-1, 7)]
    users_df = table(spark, "user_id bigint, weight bigint", weights)

    def collect_counts(df):
        return values(
            df.groupBy("user_id", "weight").count(), "user_id", "weight", "count"
        )

    with conf_set(spark, conf):
        actual = collect_counts(
            salted_lookup_join(payments_df, users_df, ["user_id"], "weight", how)
        )
    assert actual == collect_counts(payments_df.join(users_df, "user_id", how))


def test_can_broadcast_accounts_for_long_strings_and_nested_values(spark):
    small_df = spark.range(10)
    long_text = repeat(lit("é"), 1_000)
    with conf_set(spark, {BROADCAST_SETTING: "15000"}):
        assert can_broadcast(small_df)
        assert not can_broadcast(spark.range(1_000))
        assert not can_broadcast(small_df.withColumn("text", long_text))
        assert not can_broadcast(small_df.withColumn("texts", array(long_text)))
