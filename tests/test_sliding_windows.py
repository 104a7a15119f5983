"""Sliding windows shuffle narrow rows, yet close and aggregate like Spark's built-in windows."""

from __future__ import annotations

import math

from pyspark.sql.functions import col, window

from payvigil.functions.clock import DAY
from payvigil.operators.activity import window_aggregates
from payvigil.schemas import RECEIVED_PAYMENT_SCHEMA, WINDOW_COLUMNS
from payvigil.sources.inbox import Inbox
from payvigil.streaming.runner import read_output, to_parquet
from payvigil.streaming.windows import sliding_bursts
from tests.builders import payment, payments, values
from tests.test_backlogs import nodes


def test_shuffle_schema_has_one_timestamp_and_one_sum(spark, tmp_path):
    inbox = Inbox(spark, f"{tmp_path}/feed", RECEIVED_PAYMENT_SCHEMA)
    inbox.deliver(payments(spark, [payment(1, 0)]))
    query = to_parquet(
        sliding_bursts(inbox.stream()), tmp_path / "out", tmp_path / "checkpoint"
    )
    query.awaitTermination()
    plan = query._jsq.streamingQuery().lastExecution().executedPlan()
    [shuffle] = [node for node in nodes(plan) if node.nodeName() == "Exchange"]
    types = [field.dataType().typeName() for field in shuffle.schema().fields()]
    assert sorted(types) == ["double", "long", "long", "long", "timestamp"]


def test_bursts_match_builtin_window_aggregation_after_each_batch(spark, tmp_path):
    inbox = Inbox(spark, f"{tmp_path}/feed", RECEIVED_PAYMENT_SCHEMA)
    reference_df = (
        inbox.stream()
        .where("event_time IS NOT NULL")
        .withWatermark("event_time", "2 minutes")
        .groupBy("user_id", window("event_time", "60 seconds", "15 seconds"))
        .agg(*window_aggregates())
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
        .where("tx_count > 5")
    )

    def run_and_collect(stream_df, name):
        to_parquet(
            stream_df, tmp_path / name, tmp_path / f"{name}-checkpoint"
        ).awaitTermination()
        return values(
            read_output(spark, tmp_path / name, stream_df.schema), *WINDOW_COLUMNS
        )

    amounts = {
        None: [0.1],
        1: [0.1, None, 0.7],
        2: [None],
        3: [math.nan],
        4: [math.inf],
        5: [-0.0],
    }
    edge_cases = [
        payment(user, 0, amount) for user, group in amounts.items() for amount in group
    ] * 6
    # Each step is (batch, cumulative windows emitted per user). The first window ends at second 15.
    steps = [
        ([], 0),
        ([*edge_cases, payment(1, 0, event_time=None), payment(9, 134.999999)], 0),
        ([payment(1, 14.999999), payment(1, 15), payment(9, 135)], 1),
        ([*edge_cases, payment(9, DAY)], 4),
    ]
    for rows, windows_per_user in steps:
        inbox.deliver(payments(spark, rows))
        bursts = run_and_collect(sliding_bursts(inbox.stream()), "bursts")
        assert repr(bursts) == repr(run_and_collect(reference_df, "plain"))
        assert len(bursts) == windows_per_user * len(amounts)
