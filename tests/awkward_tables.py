"""Small synthetic input tables covering the edge cases that their constraints allow.

Timestamps cluster around window, watermark and day boundaries. Numbers include NaN, infinities and
extreme values, strings differ only in case and whitespace, and one hot user has a third of the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from payvigil.functions.clock import DAY
from payvigil.schemas import (
    MESSAGE_SCHEMA,
    PROFILES,
    RECEIVED_PAYMENT_SCHEMA,
    SCORES,
    SIGNAL_COLUMNS,
    WINDOW_COLUMNS,
    to_ddl,
)
from tests.builders import START, arrow_table, at, payload, payment, profile, score

HOT_USER_ID = 7
USERS = [HOT_USER_ID] * 6 + [0, -3, 2**63 - 1, -(2**63), *range(20, 28)]
NON_FINITE_VALUES = [math.nan, math.inf, -math.inf]
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Synthetic payloads that are deliberately malformed.
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"  ",
    b"{}",
    b"null",
    b"42",
    b"gateway timed out",
    b'[{"user_id": 1}]',
    b'{"user_id": 1, "timestamp": "2025-03-05T10:00:00Z", "amount": 5',
    b'{"user_id": 1, "timestamp": "2025-03-05T10:00:00Z", "amount": 5, "merchant": "\xe9"}',
    b'{"user_id": "1", "timestamp": "2025-03-05T10:00:00Z", "amount": 5}',
    b'{"user_id": 1.0, "timestamp": "2025-03-05T10:00:00Z", "amount": 5}',
    b'{"user_id": 9223372036854775808, "timestamp": "2025-03-05T10:00:00Z", "amount": 5}',
    b'{"User_ID": 1, "inner": {"user_id": 1}, "timestamp": "2025-03-05T10:00:00Z", "amount": 5}',
    b'{"user_id": 1, "timestamp": "2025-02-30T10:00:00Z", "amount": 5}',
    b'{"user_id": 1, "timestamp": "now", "amount": 5}',
    b'{"user_id": 1, "timestamp": "2025-03-05T10:00:00Z", "amount": "5"}',
    b'{"user_id": 1, "timestamp": "2025-03-05T10:00:00Z", "amount": "NaN"}',
    b'{"user_id": 1, "timestamp": "2025-03-05 10:00:00", "amount": 5, "is_fraud_simulated": "no"}',
]


def _maybe_edge_case(
    random: Random, default: object, edge_cases: Sequence, probability: float = 0.04
) -> object:
    return random.choice(edge_cases) if random.random() < probability else default


def _generate_payments(random: Random) -> Iterator[dict]:
    for index in range(900):
        second = random.choice([DAY, DAY, 2 * DAY, 40_000, 43_600])
        second += random.randrange(-420, 240, 15)
        second += _maybe_edge_case(random, 0, [-1e-6, 1e-6, 0.0005, 7.25], 0.3)
        user_id = random.choice(USERS)
        amount = round(random.uniform(5, 90), 2) * _maybe_edge_case(
            random, 1, [8, 40, 0.01], 0.12
        )
        row = payment(
            user_id,
            second,
            (
                -amount
                if user_id == -3
                else _maybe_edge_case(random, amount, [0.0, -0.0, -20.5, 1.005])
            ),
            transaction_id=_maybe_edge_case(
                random, f"t{index}", ["", "T1", "t1", "t1 "]
            ),
            currency=_maybe_edge_case(random, "GBP", ["EUR", "gbp", " usd", ""], 0.2),
            country=_maybe_edge_case(
                random, "GB", ["FR", "fr ", "DE", "", "  ", "Éire", "\tGB"], 0.3
            ),
            device=_maybe_edge_case(
                random, "mobile", ["Mobile ", "tablet", "", "unknown"], 0.3
            ),
            merchant=random.choice(
                ["shop", "Shop", "", 'say "hi"\n', "Café", "Café", "😀"]
            ),
            is_fraud_simulated=random.random() < 0.15,
            received_at=at(second + random.choice([-30, 0, 0, 15, 120, 180, 420])),
        )
        if user_id == 20:
            row["amount"] = _maybe_edge_case(
                random, row["amount"], NON_FINITE_VALUES, 0.2
            )
        if random.random() < 0.15:
            row[random.choice(list(row)[:-1])] = None
        yield row
        if random.random() < 0.1:
            yield row | random.choice(
                [{}, {"amount": 1.5}, {"received_at": at(2 * DAY + 500)}]
            )
    yield payment(21, 100, 1e300)
    yield payment(22, 100, event_time=EPOCH)
    for second in [*range(-3_600, -3_590), -3_500, *range(-20, 20, 3)]:
        yield payment(23, 100, event_time=EPOCH + timedelta(seconds=second))
    yield payment(None, 100, None)
    yield payment(30, 100, None, country=None)
    yield from [payment(31, 200, 25.0, is_fraud_simulated=True)] * 40


def _generate_messages(random: Random) -> Iterator[tuple]:
    timezones = [
        UTC,
        UTC,
        timezone(timedelta(hours=5, minutes=30)),
        timezone(timedelta(hours=-5)),
    ]
    pre_epoch_payment = payment(22, 100, event_time=EPOCH - timedelta(seconds=3_599.5))
    records = [
        (at(random.randrange(3 * DAY)), malformed)
        for malformed in MALFORMED_PAYLOADS * 2
    ]
    for row in [*_generate_payments(random), pre_epoch_payment]:
        if row["amount"] is None or math.isfinite(row["amount"]):
            timestamp = row["event_time"] and row["event_time"].astimezone(
                random.choice(timezones)
            )
            records.append(
                (row["received_at"], payload(row | {"event_time": timestamp}))
            )
    offsets = {0: 0, 1: 2**21 - 100, 5: 2**42 - 100}
    for timestamp, raw_payload in records:
        partition = random.choice(list(offsets))
        offsets[partition] += _maybe_edge_case(random, 1, [2, 5, 2**22], 0.02)
        yield partition, offsets[partition], timestamp, raw_payload


def _generate_misdated_messages(random: Random) -> Iterator[tuple]:
    yield from _generate_messages(random)
    for offset, lead_seconds in enumerate(
        [119.999_999, 120, 120.000_001, 3_600, 75 * 365 * DAY]
    ):
        yield 9, offset, at(600), payload(payment(23, 600 + lead_seconds))


def _generate_window_keys(
    random: Random, half_day_offsets: Sequence[int], count: int
) -> list[tuple[int, int]]:
    keys = (
        (
            random.choice(USERS),
            random.choice(half_day_offsets) * DAY // 2 + 60 * random.randrange(-12, 12),
        )
        for _ in range(count)
    )
    return list(dict.fromkeys(keys))


def _score(random: Random, user_id: int, second: float) -> dict:
    tx_count = _maybe_edge_case(random, random.randint(1, 9), [0, 30, 5_000, 2**40])
    total = round(random.uniform(-50, 2_000), 2)
    row = score(
        user_id,
        second,
        tx_count=tx_count,
        sum_amount=_maybe_edge_case(
            random, total, [0.0, -1e6, 1e300, *NON_FINITE_VALUES], 0.03
        ),
        avg_amount=_maybe_edge_case(
            random, total / max(tx_count, 1), [1e300, *NON_FINITE_VALUES]
        ),
        amount_deviation_ratio=_maybe_edge_case(
            random, random.uniform(0, 6), [None, *NON_FINITE_VALUES], 0.1
        ),
        fraud_probability=_maybe_edge_case(
            random,
            random.choice([0.0, 0.0001, 0.01, 0.1, 0.4, 0.5152, 0.6, 0.8]),
            NON_FINITE_VALUES,
        ),
        risk_level=_maybe_edge_case(
            random,
            random.choice(["LOW", "MEDIUM", "HIGH"]),
            ["medium", "HIGH ", "", "😀" * 10],
            0.1,
        ),
    )
    for column in SIGNAL_COLUMNS:
        row[column] = _maybe_edge_case(
            random, random.choice([0.0, 0.5, 1.0, random.random()]), NON_FINITE_VALUES
        )
    return row


def _generate_stored_scores(random: Random) -> Iterator[dict]:
    for user_id, second in _generate_window_keys(
        random, [-40, -27, -24, -22, -14, -12, 2], 700
    ):
        yield _score(random, user_id, second)
    yield score(HOT_USER_ID, (EPOCH - START).total_seconds() - 90.5, risk_level="OLD")


def _generate_staged_scores(random: Random) -> Iterator[dict]:
    for index, (user_id, second) in enumerate(
        random.choices(_generate_window_keys(random, [-12], 90), k=200)
    ):
        row = _score(random, user_id, second)
        row["risk_level"] = _maybe_edge_case(
            random, row["risk_level"], ["LOW" + " " * 8, "é" * 11], 0.1
        )
        if random.random() < 0.2:
            row[random.choice(SCORES.columns)] = None
        yield row | {"stage_id": (index * 37) % 200}


def _generate_closed_windows(random: Random) -> Iterator[dict]:
    for user_id, second in _generate_window_keys(random, [1, 2, 4], 300):
        row = _score(random, user_id, second) | {"batch_id": random.choice([3, 4, 9])}
        if random.random() < 0.08:
            row[random.choice(["user_id", "sum_amount", "avg_amount"])] = None
        yield from [row] * _maybe_edge_case(random, 1, [2, 3], 0.1)


def _generate_stored_profiles(random: Random) -> Iterator[dict]:
    means = {
        HOT_USER_ID: 40.0,
        0: 0.0,
        -3: -12.0,
        2**63 - 1: 5e-324,
        20: math.nan,
        21: math.inf,
    }
    for user_id, mean in (
        means | {22: 55.5, 23: 300.0, 24: 8.0, 90: 17.0, 91: math.nan}
    ).items():
        tx_count = 0 if user_id == 0 else random.randint(1, 50)
        updated_at = at(-7 * DAY + random.choice([-1e-6, 0, 9 * DAY]))
        yield profile(
            user_id,
            tx_count,
            mean * tx_count + 1,
            avg_transaction_amount=mean,
            last_updated=updated_at,
        ) | {"distinct_locations": random.choice([0, 2, 30])}


def _generate_profile_deltas(random: Random) -> Iterator[dict]:
    for batch_id, second in [(8, DAY // 2), (2, DAY), (5, DAY), (6, 2 * DAY + 1e-6)]:
        for user_id in random.sample([None, *dict.fromkeys(USERS)], 10):
            tx_count = 0 if user_id == 0 else random.randint(1, 9)
            row = profile(
                user_id,
                tx_count,
                round(random.uniform(-90, 900), 2),
                last_updated=at(second),
            )
            for column in (
                "total_amount",
                "avg_transaction_amount",
                "max_transaction_amount",
            ):
                row[column] = _maybe_edge_case(
                    random, row[column], [None, -4.0, *NON_FINITE_VALUES], 0.12
                )
            yield from [row | {"batch_id": batch_id}] * (2 if batch_id == 2 else 1)


def _generate_watched_users(random: Random) -> Iterator[tuple]:
    for user_id in [HOT_USER_ID, HOT_USER_ID, 0, 20, 21, 21, 25, 999, None, None]:
        yield user_id, random.choice(
            [None, at(-12 * DAY), at(-12 * DAY - 1e-6), at(0)]
        ), None


def _generate_risk_settings(_: Random) -> Iterator[tuple]:
    yield 1, "standard", 60, 5, 1000, 3.0, 0.8, 0.4, 0.4, 0.4, 0.2
    yield 2, None, 60, 5, 1000, 3.0, 0.8, 0.4, 0.4, 0.4, 0.2
    yield 3, "odd length", 7, 1, 100, 0.5, 0.2, 0.5, 0.9, 0.9, 0.9
    yield 4, "decades", 2**31 - 1, 2, 50, 1.0, 0.9, 0.1, 1.5, -0.2, 0.0
    yield 5, "no length", 0, 5, 1000, 3.0, 0.8, 0.4, 0.4, 0.4, 0.2
    yield 6, "no threshold", 60, 5, 1000, math.nan, 0.8, 0.4, 0.4, 0.4, 0.2
    yield 7, "endless weight", 60, 5, 1000, 3.0, 0.8, 0.4, math.inf, 0.4, 0.2


def _generate_events(random: Random) -> Iterator[tuple]:
    for row in _generate_payments(random):
        timestamp = row["event_time"] and row["event_time"].replace(tzinfo=None)
        yield random.randrange(500), timestamp, row["user_id"], row["amount"]


_WINDOW_SCHEMA = to_ddl({name: SCORES.types[name] for name in WINDOW_COLUMNS})
_TABLES = {
    "payments": (RECEIVED_PAYMENT_SCHEMA, _generate_payments),
    "payment_messages": (MESSAGE_SCHEMA, _generate_messages),
    "misdated_messages": (MESSAGE_SCHEMA, _generate_misdated_messages),
    "stored_scores": (SCORES.schema, _generate_stored_scores),
    "staged_scores": (f"stage_id bigint, {SCORES.schema}", _generate_staged_scores),
    "closed_windows": (f"{_WINDOW_SCHEMA}, batch_id bigint", _generate_closed_windows),
    "stored_profiles": (PROFILES.schema, _generate_stored_profiles),
    "profile_deltas": (f"{PROFILES.schema}, batch_id bigint", _generate_profile_deltas),
    "watched_users": (
        "user_id bigint, listed_at timestamp, reason string",
        _generate_watched_users,
    ),
    "risk_settings": (
        "setting_id bigint, setting_name string, window_seconds int, velocity_threshold int, "
        "amount_threshold int, deviation_threshold double, high_risk_threshold double, "
        "medium_risk_threshold double, velocity_weight double, amount_weight double, "
        "deviation_weight double",
        _generate_risk_settings,
    ),
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, value double",
        _generate_events,
    ),
}


def write_input_tables(folder: Path, with_rows: bool = True, seed: int = 1) -> str:
    """Write each input table to ``folder`` in random row order and return the folder path."""
    for name, (schema, generate_rows) in _TABLES.items():
        random = Random(f"{name}-{seed}")
        rows = list(generate_rows(random)) if with_rows else []
        random.shuffle(rows)
        pq.write_table(arrow_table(schema, rows), folder / f"{name}.parquet")
    return str(folder)
