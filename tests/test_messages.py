"""Tests for payload decoding and encoding, and for the folder and Kafka message logs."""

from __future__ import annotations

import json
import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader

from payvigil.operators.messages import (
    decode,
    encode,
    parse_event_time,
    reject_future_payments,
    rejected,
)
from payvigil.schemas import PAYLOAD_FIELDS
from payvigil.session import conf_set
from payvigil.sources.message_log import FolderLog, KafkaLog
from tests.awkward_tables import MALFORMED_PAYLOADS
from tests.builders import at, messages, payment, payments, table, values


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_malformed_payloads_are_rejected_with_raw_bytes_and_reason(spark, ansi):
    with conf_set(spark, {"spark.sql.ansi.enabled": ansi}):
        rejected_df = rejected(decode(messages(spark, MALFORMED_PAYLOADS)))
        rejected_rows = values(rejected_df, "log_offset", "payload", "reason")
    assert [payload for _, payload, _ in rejected_rows] == MALFORMED_PAYLOADS[:-1]
    expected_reasons = Counter(empty=2, malformed=7, no_user=5, no_time=2, no_amount=2)
    assert Counter(reason for *_, reason in rejected_rows) == expected_reasons


def test_type_mismatch_nulls_only_the_affected_field(spark):
    # Synthetic payload with a deliberately mistyped amount.
    payload = b'{"user_id": 7, "amount": "2.5", "extra": [1], "country": "FR"}'
    decoded_df = decode(messages(spark, [payload]))
    assert values(decoded_df, "user_id", "amount", "country") == [(7, None, "FR")]


@pytest.mark.parametrize(
    ("text", "time"),
    [
        ("2025-03-05T00:00:30Z", at(30)),
        ("2025-03-05 00:00:30", at(30)),
        ("2025-03-05T01:00:30.123456+01:00", at(30.123456)),
        ("2025-03-04T19:00:30.1234569-05:00", at(30.123456)),
        ("2025-02-30T00:00:00Z", None),
        ("2025", None),
        ("12:30", None),
        ("now", None),
    ],
)
def test_parse_event_time_defaults_to_utc(spark, text, time):
    parsed_df = spark.range(1).select(parse_event_time(lit(text)).alias("time"))
    assert values(parsed_df, "time") == [(time,)]


def test_future_payments_are_rejected_only_beyond_allowed_clock_skew(spark):
    df = decode(
        messages(spark, [payment(1, 60), payment(2, 60.000001), payment(3, 99, None)])
    )
    assert values(reject_future_payments(df, 60), "user_id", "reason") == [
        (1, None),
        (2, "future_time"),
        (3, "no_amount"),
    ]


def test_encoded_payload_contains_all_fields_in_order(spark):
    edge_case = payment(None, 0.25, math.inf, merchant='say "hi"\n')
    [(payload,)] = values(encode(payments(spark, [edge_case])), "payload")
    fields = json.loads(payload)
    assert b"\n" not in payload
    assert list(fields) == list(PAYLOAD_FIELDS)
    assert (fields["user_id"], fields["amount"]) == (None, None)
    assert fields["timestamp"] == "2025-03-05T00:00:00.250000+00:00"


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.builds(
            payment,
            st.none() | st.integers(-(2**63), 2**63 - 1),
            st.floats(-2e9, 2e9),
            st.none() | st.floats(allow_nan=False, allow_infinity=False),
            merchant=st.none() | st.text(),
            is_fraud_simulated=st.none() | st.booleans(),
        ),
        min_size=20,
    )
)
def test_encode_decode_round_trip(spark, rows):
    df = payments(spark, rows).drop("received_at")
    assert values(decode(encode(df)), *df.columns) == values(df, *df.columns)


def test_folder_log_assigns_unique_partition_offset_pairs(spark, tmp_path):
    log = FolderLog(spark, str(tmp_path))
    for _ in range(2):
        log.publish(encode(payments(spark, [payment(1, 0)] * 5)).repartition(2))
    assert len(set(values(log.read(), "log_partition", "log_offset"))) == 10


def test_kafka_log_forwards_options_and_renames_connector_columns(spark, monkeypatch):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    kafka_df = table(spark, schema, [(None, b"{}", 2, 9, at(1))])
    calls = []

    def record_options(builder, **options):
        calls.append(options)
        return builder

    def fake_action(_, **options):
        calls[-1] |= options
        return kafka_df

    for builder, action in (
        (DataFrameReader, "load"),
        (DataStreamReader, "load"),
        (DataFrameWriter, "save"),
    ):
        monkeypatch.setattr(builder, "options", record_options)
        monkeypatch.setattr(builder, action, fake_action)

    # Dummy broker address, used only in this test.
    log = KafkaLog(spark, "broker.invalid:9092", "pay", {"minPartitions": "64"})
    for df in (log.read(), log.subscribe("latest", "unused")):
        assert df.columns == ["log_partition", "log_offset", "broker_time", "payload"]
        assert values(df, *df.columns) == [(2, 9, at(1), b"{}")]
    log.publish(df)
    common_options = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "minPartitions": "64",
    }
    assert calls == [
        common_options | {"subscribe": "pay"},
        common_options | {"subscribe": "pay", "startingOffsets": "latest"},
        common_options | {"topic": "pay"},
    ]
