"""Late capture reads each micro-batch once and routes every valid payment to exactly one table."""

from __future__ import annotations

import math

import pytest

from payvigil.functions.clock import DAY
from payvigil.schemas import PAYMENT_SCHEMA, RECEIVED_PAYMENT_SCHEMA
from payvigil.sources.inbox import Inbox
from payvigil.sources.parquet_table import ParquetTable
from payvigil.sources.user_table import UserTable
from payvigil.streaming.intake import start_late_capture
from tests.builders import at, payment, payments, values

LATE_SCHEMA = (
    "user_id bigint, event_time timestamp, amount double, closed_through timestamp"
)


@pytest.fixture
def capture(spark, tmp_path):
    """Return a function that delivers payments and runs the stream until they are routed."""
    inbox = Inbox(spark, f"{tmp_path}/feed", RECEIVED_PAYMENT_SCHEMA)

    def run_batch(rows, on_time, late):
        inbox.deliver(payments(spark, rows))
        query = start_late_capture(
            inbox.stream(), on_time, late, f"{tmp_path}/checkpoint"
        )
        query.awaitTermination()
        return query

    return run_batch


def test_batch_runs_one_job_and_populates_only_target_columns(spark, tmp_path, capture):
    on_time = ParquetTable(spark, f"{tmp_path}/on_time", PAYMENT_SCHEMA)
    late = ParquetTable(spark, f"{tmp_path}/late", LATE_SCHEMA)
    for seconds in ([0, 200], [59, 60]):
        query = capture([payment(1, second) for second in seconds], on_time, late)
        assert (
            len(spark.sparkContext.statusTracker().getJobIdsForGroup(query.runId)) == 1
        )
    stored_df = spark.read.parquet(f"{tmp_path}/late/data/*")
    assert values(stored_df, "event_time", "merchant") == [(at(59), None)]
    assert not list(tmp_path.rglob("_draft-*"))


@pytest.mark.parametrize(
    ("kind", "schema", "day_of"),
    [
        (ParquetTable, LATE_SCHEMA, None),
        (ParquetTable, LATE_SCHEMA, "event_time"),
        (ParquetTable, LATE_SCHEMA.replace("double", "float"), None),
        (UserTable, LATE_SCHEMA, None),
    ],
    ids=["plain", "by-day", "retyped", "bucketed"],
)
def test_keeps_duplicates_and_ignores_invalid_or_empty_batches(
    spark, tmp_path, capture, kind, schema, day_of
):
    on_time, late = (
        kind(spark, f"{tmp_path}/{name}", schema, day_of) for name in ("a", "b")
    )
    invalid = [
        payment(None, DAY),
        payment(1, DAY, math.nan),
        payment(1, 0, event_time=None),
    ]
    late_duplicates = [payment(1, 59, transaction_id=None)] * 2
    for rows in (
        [],
        [payment(1, 200)],
        invalid,
        late_duplicates,
        [payment(1, 0), payment(1, 60)],
    ):
        capture(rows, on_time, late)
    assert values(on_time.read(), "event_time", "amount") == [
        (at(60), 10.0),
        (at(200), 10.0),
    ]
    late_rows = values(late.read(), "event_time", "closed_through")
    assert late_rows == [(at(second), at(60)) for second in (0, 59, 59)]
