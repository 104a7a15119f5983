"""With a third of all rows in one user's minute, no partition exceeds three times the mean size."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from payvigil.operators.behaviour import quick_country_changes, rolling_bursts
from payvigil.schemas import PAYMENT_SCHEMA
from payvigil.session import conf_set
from payvigil.sources.inbox import Inbox
from payvigil.streaming.followups import FollowUps
from tests.builders import NO_BROADCAST_CONF

NUM_PARTITIONS = 16
FIXED_SHUFFLE_CONF = NO_BROADCAST_CONF | {
    "spark.sql.shuffle.partitions": str(NUM_PARTITIONS),
    "spark.sql.adaptive.enabled": "false",
}


def make_hot_key_payments(spark, num_rows: int):
    """Build payments where user 0 has a burst in the first minute and a third of rows in the next."""
    gap_expr = f"IF(id % 3 = 0, 1, 9) * {60_000_000 // num_rows}"
    return spark.range(num_rows).selectExpr(
        "string(id) AS transaction_id",
        "IF(id < 6 OR id % 3 = 0, 0, id) AS user_id",
        f"timestamp_micros(IF(id < 6, id, 60000000 + id * {gap_expr})) AS event_time",
        "1D AS amount",
        "string(id % 2) AS country",
    )


def get_shuffle_partition_sizes(plan):
    """Yield the row count per partition for each shuffle in a physical plan."""
    if plan.nodeName() == "Exchange":
        yield [len(rows) for rows in plan.execute().toJavaRDD().glom().collect()]
    for child_index in range(plan.children().size()):
        yield from get_shuffle_partition_sizes(plan.children().apply(child_index))


@pytest.mark.parametrize("operator", [rolling_bursts, quick_country_changes])
def test_shuffles_stay_balanced_with_hot_key(spark, operator):
    with conf_set(spark, FIXED_SHUFFLE_CONF):
        plan = (
            operator(make_hot_key_payments(spark, 90_000))
            ._jdf.queryExecution()
            .executedPlan()
        )
        sizes_by_shuffle = list(get_shuffle_partition_sizes(plan))
    assert all(
        max(sizes) <= 3 * sum(sizes) / NUM_PARTITIONS for sizes in sizes_by_shuffle
    )
    assert sizes_by_shuffle


def test_burst_followups_are_balanced_across_partitions(spark, tmp_path, monkeypatch):
    inbox = Inbox(spark, f"{tmp_path}/feed", PAYMENT_SCHEMA)
    partition_sizes = {}
    inbox.deliver(make_hot_key_payments(spark, 60_000))

    def record_partition_sizes(matches_df, _):
        partition_sizes.update(
            matches_df.groupBy(spark_partition_id()).count().collect()
        )

    followups = FollowUps(spark, f"{tmp_path}/followups")
    monkeypatch.setattr(followups.matches, "append", record_partition_sizes)
    with conf_set(spark, FIXED_SHUFFLE_CONF):
        followups.start(inbox.stream(), f"{tmp_path}/checkpoint").awaitTermination()
    assert sum(partition_sizes.values()) == 19_998
    assert (
        max(partition_sizes.values()) + 40_000 / NUM_PARTITIONS
        <= 3 * 60_000 / NUM_PARTITIONS
    )
