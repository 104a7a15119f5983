"""Validation, normalisation and aggregation helpers for numeric and string columns."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    log1p,
    nullif,
    signum,
    trim,
    when,
)

_BUCKETS_PER_LOG_UNIT = 16


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions, lit(False))


def is_finite(*values: Column | str) -> Column:
    """Return true where none of the values is null, NaN or infinite. Never returns null."""
    columns = [col(value) if isinstance(value, str) else value for value in values]
    return all_of(c.isNotNull() & (c > -math.inf) & (c < math.inf) for c in columns)


def is_positive_finite(value: Column) -> Column:
    """Return true where the value is finite and greater than zero. Never returns null."""
    return is_finite(value) & (value > 0)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to ``[lower, upper]``, mapping null to the lower bound."""
    return least(greatest(value, lit(lower)), lit(upper))


def amount_bucket(amount: Column) -> Column:
    """Return a log-scale bucket index, non-decreasing in the amount. Buckets are about 6% wide."""
    return floor(signum(amount) * log1p(F.abs(amount)) * _BUCKETS_PER_LOG_UNIT)


def clean_code(text: Column | str) -> Column:
    """Trim and uppercase a country, device or currency code, returning null if it is empty."""
    return nullif(F.upper(trim(text)), lit(""))


def is_labelled_fraud() -> Column:
    """Return the payment's fraud label, treating null as not fraud."""
    return coalesce("is_fraud_simulated", lit(False))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def sum_where(condition: Column, column: str) -> Column:
    """Sum a column over the rows matching a condition, returning 0 if none match."""
    return sum_or_zero(when(condition, col(column)))
