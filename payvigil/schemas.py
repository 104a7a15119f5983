"""Schemas for messages and for the score and profile tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

# Schema of a message log record, read from either a broker topic or a directory.
MESSAGE_SCHEMA = (
    "log_partition bigint, log_offset bigint, broker_time timestamp, payload binary"
)

# JSON payload fields, in serialization order.
PAYLOAD_FIELDS = {
    "transaction_id": "string",
    "user_id": "bigint",
    "timestamp": "string",
    "amount": "double",
    "currency": "string",
    "country": "string",
    "device": "string",
    "merchant": "string",
    "is_fraud_simulated": "boolean",
}

# Decoded payment schemas, without and with the arrival timestamp.
PAYMENT_SCHEMA = (
    "transaction_id string, user_id bigint, event_time timestamp, amount double, currency string, "
    "country string, device string, merchant string, is_fraud_simulated boolean"
)
RECEIVED_PAYMENT_SCHEMA = f"{PAYMENT_SCHEMA}, received_at timestamp"

WINDOW_KEY = ["user_id", "window_start"]
WINDOW_COLUMNS = [*WINDOW_KEY, "window_end", "tx_count", "sum_amount", "avg_amount"]
SIGNAL_COLUMNS = ["velocity_prob", "amount_prob", "deviation_prob"]


def to_ddl(types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in types.items())


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints, independent of the storage backend."""

    name: str
    types: Mapping[str, str]
    key: list[str]
    optional: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def required(self) -> list[str]:
        return [name for name in self.types if name not in self.optional]

    @property
    def schema(self) -> str:
        return to_ddl(self.types)


SCORES = TableSpec(
    name="scores",
    types={
        "user_id": "bigint",
        "window_start": "timestamp",
        "window_end": "timestamp",
        "tx_count": "bigint",
        "sum_amount": "double",
        "avg_amount": "double",
        "amount_deviation_ratio": "double",
        "velocity_prob": "double",
        "amount_prob": "double",
        "deviation_prob": "double",
        "fraud_probability": "double",
        "risk_level": "string",
    },
    key=WINDOW_KEY,
    optional=("amount_deviation_ratio",),
    max_lengths={"risk_level": 10},
)

PROFILES = TableSpec(
    name="profiles",
    types={
        "user_id": "bigint",
        "total_transactions": "bigint",
        "total_amount": "double",
        "avg_transaction_amount": "double",
        "max_transaction_amount": "double",
        "distinct_locations": "bigint",
        "last_updated": "timestamp",
    },
    key=["user_id"],
)
