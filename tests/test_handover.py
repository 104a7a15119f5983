"""Test that data covered by a backfill is not reprocessed."""

from __future__ import annotations

import pytest
from payvigil.functions.clock import DAY
from payvigil.plans.live import jobs
from payvigil.schemas import MESSAGE_SCHEMA
from payvigil.sources.datasets import write_table
from tests.builders import at, payload, payment, table, values


@pytest.mark.parametrize(
    ("last_seconds", "closed"), [([], [0]), ([5], [0]), ([359], [0]), ([360], [0, 180])]
)
def test_finds_latest_event_without_decoding_backfilled_messages(
    spark, tmp_path, monkeypatch, last_seconds, closed
):
    # Synthetic (arrival day, event) pairs, including a duplicate, a null user and a null payload.
    events = [
        (0, payment(1, 0)),
        (0, payment(1, 0)),
        (3, payment(1, 180)),
        (3, payment(None, DAY)),
    ]
    events += [(5, None), *((5, payment(2, second)) for second in last_seconds)]
    rows = [
        (0, n, at(day * DAY), event and payload(event))
        for n, (day, event) in enumerate(events)
    ]
    write_table(table(spark, MESSAGE_SCHEMA, rows), str(tmp_path), "payment_messages")
    decode, decoded_counts = jobs.decode, []
    monkeypatch.setattr(
        jobs, "decode", lambda log: decoded_counts.append(log.count()) or decode(log)
    )
    scores = jobs.backfill_handover(spark, str(tmp_path))
    actual = values(scores, "window_start", "total_transactions")
    assert actual == [(at(second), 3) for second in closed]
    assert decoded_counts == [1 + len(last_seconds)]
