"""Serialize, parse and validate JSON payment payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode_outer,
    from_json,
    inline_outer,
    isnotnull,
    json_object_keys,
    length,
    lit,
    struct,
    to_json,
    try_validate_utf8,
    when,
)

from payvigil.functions.clock import seconds_between
from payvigil.functions.values import is_finite
from payvigil.schemas import MESSAGE_SCHEMA, PAYLOAD_FIELDS, to_ddl

REJECT_SCHEMA = f"{MESSAGE_SCHEMA}, reason string"

_LOG_METADATA_COLUMNS = ("log_partition", "log_offset", "broker_time")
_STRICT_JSON_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}
_LOCAL_TIME_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONE_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def parse_event_time(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, defaulting to UTC. Return null for any other input.

    A plain cast would also accept ``2025`` or ``12:30``, and would use the session time zone.
    """
    return (
        when(text.rlike(rf"{_LOCAL_TIME_PATTERN}{_ZONE_OFFSET_PATTERN}\z"), text)
        .when(text.rlike(rf"{_LOCAL_TIME_PATTERN}\z"), concat(text, lit("Z")))
        .try_cast("timestamp_ltz")
    )


def decode(messages: DataFrame) -> DataFrame:
    """Parse each ``payload``, adding payment fields, ``event_time`` and a rejection ``reason``.

    Invalid input never fails the job: a field of the wrong type becomes null, as do all fields
    of a payload that is not a UTF-8 JSON object. ``reason`` is null for a valid payment.
    """
    text = try_validate_utf8(col("payload").cast("string"))
    # Filters are not pushed through a generator, so each payload is parsed once, not per field.
    fields = inline_outer(
        array(from_json(text, to_ddl(PAYLOAD_FIELDS), _STRICT_JSON_OPTIONS))
    )
    is_missing_user = col("user_id").isNull()
    reason = (
        when(payload_bytes() == 0, "empty")
        .when(is_missing_user & json_object_keys(text).isNull(), "malformed")
        .when(is_missing_user, "no_user")
        .when(col("event_time").isNull(), "no_time")
        .when(~is_finite("amount"), "no_amount")
    )
    event_time = explode_outer(array(parse_event_time(col("timestamp_text"))))
    return (
        messages.select("*", fields)
        .withColumnRenamed("timestamp", "timestamp_text")
        .withColumn("event_time", event_time)
        .withColumn("reason", reason)
    )


def reject_future_payments(
    decoded: DataFrame, max_lead_seconds: int | None
) -> DataFrame:
    """Reject payments whose event time is more than ``max_lead_seconds`` after the broker time."""
    if max_lead_seconds is None:
        return decoded
    is_future = seconds_between("broker_time", "event_time") > max_lead_seconds
    return decoded.withColumn(
        "reason", coalesce("reason", when(is_future, "future_time"))
    )


def prune_for_cache(decoded: DataFrame, *fields: str) -> DataFrame:
    """Prune decoded messages before caching them for :func:`filter_accepted` and :func:`rejected`.

    Only rejected messages keep their payload. Payment columns not in ``fields`` are dropped.
    """
    payload = when(isnotnull("reason"), col("payload")).alias("payload")
    return decoded.select(*_LOG_METADATA_COLUMNS, payload, *fields, "reason")


def payload_bytes() -> Column:
    """Return the payload size in bytes, or 0 for a null payload."""
    return coalesce(length("payload"), lit(0)).cast("bigint")


def filter_accepted(decoded: DataFrame) -> DataFrame:
    """Return the accepted messages, which all have a user, an event time and a finite amount."""
    return decoded.where(col("reason").isNull()).drop("payload", "reason")


def rejected(decoded: DataFrame) -> DataFrame:
    """Return the rejected messages with their raw payload and rejection reason."""
    return decoded.where(col("reason").isNotNull()).select(
        *_LOG_METADATA_COLUMNS, "payload", "reason"
    )


def encode(payments: DataFrame) -> DataFrame:
    """Serialize each payment to a single-line JSON ``payload``, including null fields.

    JSON has no NaN or infinity, so such amounts become null. The encoding is otherwise lossless.
    """
    normalized = payments.withColumns(
        {
            "timestamp": col("event_time"),
            "amount": when(is_finite("amount"), col("amount")),
        }
    )
    json_line = to_json(struct(*PAYLOAD_FIELDS), _LOSSLESS_JSON_OPTIONS)
    return normalized.select(json_line.cast("binary").alias("payload"))
