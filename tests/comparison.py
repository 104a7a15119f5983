"""Helpers for comparing Spark results with reference SQL run on the same tables."""

from __future__ import annotations

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from payvigil.plans.definitions import load_definition


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with a view for each Parquet table in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


def expected(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition and return its result."""
    return run_sql(load_definition(name), data_dir)


def assert_same_rows(
    actual: DataFrame | pa.Table, reference: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual, reference = _normalize_types(actual), _normalize_types(reference)
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in reference.schema
    ]
    assert actual.num_rows == reference.num_rows
    for got, want in zip(_sorted_rows(actual), _sorted_rows(reference), strict=True):
        assert all(
            map(_is_close, got, want)
        ), f"{actual.column_names}\n got {got}\nwant {want}"


def _normalize_types(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields = [
        (c.name, pa.timestamp("us", "UTC") if getattr(c.type, "tz", None) else c.type)
        for c in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    key_indices = sorted(
        range(len(columns)), key=lambda i: pa.types.is_floating(columns[i].type)
    )

    def sort_key(row: Sequence) -> list[str]:
        values = (row[i] for i in key_indices)
        return [f"{v + 0.0:.7g}" if isinstance(v, float) else repr(v) for v in values]

    return sorted(
        zip(*(column.to_pylist() for column in columns), strict=True), key=sort_key
    )


def _is_close(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        both_nan = math.isnan(got) and math.isnan(want)
        return both_nan or math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want
