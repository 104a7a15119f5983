"""Test data builders for payments, messages, profiles and scores."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from payvigil.operators.joins import BROADCAST_SETTING
from payvigil.schemas import MESSAGE_SCHEMA, PROFILES, RECEIVED_PAYMENT_SCHEMA, SCORES

START = datetime(2025, 3, 5, tzinfo=UTC)

# Disable broadcast joins so small tables use the same join strategy as large ones.
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_SETTING: "0",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    names = [name for name, _ in fields]
    records = [
        r if isinstance(r, Mapping) else dict(zip(names, r, strict=True)) for r in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(fields))


def table(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, with timestamps in UTC."""
    result = df.select(*columns).orderBy(*columns).toArrow()
    return list(zip(*(column.to_pylist() for column in result.columns), strict=True))


def list_files(directory: Path) -> set[Path]:
    return {path for path in directory.rglob("*") if path.is_file()}


def payment(
    user: int | None, second: float, amount: float | None = 10.0, **changes
) -> dict:
    return {
        "transaction_id": f"t-{user}-{second}",
        "user_id": user,
        "event_time": at(second),
        "amount": amount,
        "currency": "GBP",
        "country": "GB",
        "device": "mobile",
        "merchant": "shop",
        "is_fraud_simulated": False,
        "received_at": at(second + 1),
        **changes,
    }


def payments(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return table(spark, RECEIVED_PAYMENT_SCHEMA, rows)


def payload(row: Mapping) -> bytes:
    """Serialize a payment to the JSON payload a producer would send."""
    fields = {
        name: value for name, value in row.items() if not isinstance(value, datetime)
    }
    event_time = row["event_time"]
    return json.dumps(
        {"timestamp": event_time and event_time.isoformat(), **fields}
    ).encode()


def messages(
    spark: SparkSession, contents: Iterable[Mapping | bytes | None]
) -> DataFrame:
    payloads = (payload(c) if isinstance(c, Mapping) else c for c in contents)
    return table(
        spark, MESSAGE_SCHEMA, ((0, n, START, p) for n, p in enumerate(payloads))
    )


def profile(user: int | None, count: int, total: float, **changes) -> dict:
    mean = total / count if count else 0.0
    row = (user, count, total, mean, mean, 1, START)
    return dict(zip(PROFILES.columns, row, strict=True)) | changes


def profiles(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return table(spark, PROFILES.schema, rows)


def score(user: int | None, second: float, **changes) -> dict:
    row = (
        user,
        at(second),
        at(second + 60),
        6,
        300.0,
        50.0,
        1.0,
        1.0,
        0.0,
        0.0,
        0.4,
        "MEDIUM",
    )
    return dict(zip(SCORES.columns, row, strict=True)) | changes


def scores(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return table(spark, SCORES.schema, rows)
