"""JDBC reads and writes for PostgreSQL or Derby tables with a primary key.

Spark's overwrite mode drops the primary key and leaves the table temporarily empty, and its append
mode duplicates rows on task retries. To avoid both, executors write to a staging table, and a
single transaction moves the rows into the target table.
"""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, shiftright, when

from payvigil.functions.values import clamp
from payvigil.schemas import TableSpec
from payvigil.session import create_empty_df

_JDBC_DRIVERS = {
    "postgresql": "org.postgresql.Driver",
    "derby": "org.apache.derby.jdbc.EmbeddedDriver",
}
_SQL_TYPES = {
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "timestamp": "TIMESTAMP",
}
_MAX_VARCHAR_LENGTH = 32_672
_DERBY_DROPPED_SQLSTATE = "08006"

# Derby rejects NaN and infinities, so they are clamped to finite values. An extra bitmask column
# holds two bits per double column to restore the original values on read.
_NON_FINITE = "non_finite"
_NON_FINITE_CODES = {1: math.nan, 2: math.inf, 3: -math.inf}
_ALL_ROWS_PREDICATE = "1 = 1"


@dataclass(frozen=True)
class Database:
    """A database's JDBC URL, credentials and per-job connection limit."""

    spark: SparkSession = field(repr=False)
    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8

    def __post_init__(self) -> None:
        if not self.url.startswith(
            tuple(f"jdbc:{dialect}:" for dialect in _JDBC_DRIVERS)
        ):
            raise ValueError(
                f"the JDBC URL must name one of: {', '.join(_JDBC_DRIVERS)}"
            )

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """Build from ``spark.payvigil.jdbc.{url,user,password}``; return None if no URL is set."""
        url, user, password = (
            spark.conf.get(f"spark.payvigil.jdbc.{name}", None)
            for name in ("url", "user", "password")
        )
        return cls(spark, url, user, password) if url else None

    @property
    def kind(self) -> str:
        return self.url.split(":")[1]

    @property
    def properties(self) -> dict[str, str]:
        options = {
            "driver": _JDBC_DRIVERS[self.kind],
            "user": self.user,
            "password": self.password,
        }
        return {name: value for name, value in options.items() if value is not None}

    def execute(self, *statements: str) -> int:
        """Run statements in one transaction and return the last one's affected row count."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                counts = [
                    connection.createStatement().executeLargeUpdate(s)
                    for s in statements
                ]
                connection.commit()
            except BaseException:
                connection.rollback()
                raise
        return counts[-1]

    def value(self, query: str) -> str | None:
        """Return the first value of a query result as a string, or None if there are no rows."""
        with self._connection() as connection:
            result_set = connection.createStatement().executeQuery(query)
            return result_set.getString(1) if result_set.next() else None

    def count(self, table: str) -> int:
        return int(self.value(f"SELECT COUNT(*) FROM {table}"))

    def has_table(self, name: str) -> bool:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name.lower()
            )
            return metadata.getTables(None, connection.getSchema(), name, None).next()

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        jvm = self.spark._jvm
        props = jvm.java.util.Properties()
        props.putAll(self.properties)
        # Only the context class loader can load JARs added with --jars or --packages.
        loader = jvm.Thread.currentThread().getContextClassLoader()
        connection = (
            loader.loadClass(props["driver"]).newInstance().connect(self.url, props)
        )
        try:
            yield connection
        finally:
            connection.close()


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary in-memory Derby database, which tasks can only access in local mode."""
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            "separate executors cannot reach an embedded database; name a server"
        )
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:payvigil_{uuid4().hex}"
    with Database(spark, f"{url};create=true")._connection():
        pass
    try:
        yield Database(spark, url, connections=2)
    finally:
        try:
            with Database(spark, f"{url};drop=true")._connection():
                pass
        except Py4JJavaError as exc:
            # Derby raises an exception even when the drop succeeds.
            if exc.java_exception.getSQLState() != _DERBY_DROPPED_SQLSTATE:
                raise


class DatabaseTable:
    """A JDBC table with the primary key and NOT NULL constraints defined by its spec."""

    def __init__(
        self,
        database: Database,
        spec: TableSpec,
        name: str,
        indexes: Sequence[str] = (),
    ) -> None:
        if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
            raise ValueError(f"not a plain table name: {name!r}")
        self.database = database
        self.spec = spec
        self.name = name
        self._indexes = indexes
        double_columns = [
            name for name, data_type in spec.types.items() if data_type == "double"
        ]
        self._coded = double_columns if database.kind == "derby" else []
        self._stored_columns = (
            [*spec.columns, _NON_FINITE] if self._coded else spec.columns
        )

    def exists(self) -> bool:
        return self.database.has_table(self.name)

    def create_if_absent(self) -> None:
        if not self.exists():
            key = ", ".join(self.spec.key)
            column_ddl = self._column_list(self._stored_columns)
            self.database.execute(
                f"CREATE TABLE {self.name} ({column_ddl}, PRIMARY KEY ({key}))",
                *(
                    f"CREATE INDEX {self.name}_ix{i} ON {self.name} ({index})"
                    for i, index in enumerate(self._indexes)
                ),
            )

    def drop_if_present(self) -> None:
        if self.exists():
            self.database.execute(f"DROP TABLE {self.name}")

    def value(
        self, expression: str, predicate: str = _ALL_ROWS_PREDICATE
    ) -> str | None:
        """Select a single value as a string, or return None if the table or row does not exist."""
        query = f"SELECT {expression} FROM {self.name} WHERE {predicate}"
        return self.database.value(query) if self.exists() else None

    def read(self, split_by: str) -> DataFrame:
        """Read in balanced range partitions of an indexed column; empty if the table is missing."""
        if not self.exists():
            return create_empty_df(self.database.spark, self.spec.schema)
        return self._scan(
            self.name, self._ranges(self.name, split_by, self.database.connections)
        )

    @contextmanager
    def matching(self, keys: DataFrame) -> Iterator[DataFrame]:
        """Yield rows matching ``keys``, joined in the database. Only readable inside the block."""
        if not self.exists():
            yield create_empty_df(self.database.spark, self.spec.schema)
            return
        key = self.spec.key
        with self._stage(
            keys.select(key).dropna().distinct(), self._column_list(key)
        ) as staging:
            keys_subquery = f"(SELECT DISTINCT {', '.join(key)} FROM {staging}) wanted"
            join_clause = (
                f"{keys_subquery} JOIN {self.name} ON {self._same_key('wanted')}"
            )
            predicates = self._ranges(staging, key[0], self.database.connections)
            yield self._scan(
                f"(SELECT {self.name}.* FROM {join_clause}) matching", predicates
            )

    def staged(self, df: DataFrame) -> AbstractContextManager[str]:
        """Write rows to a new staging table, yield its name, and drop it on exit."""
        self.create_if_absent()
        return self._stage(self._encoded(df), self._column_list(self._stored_columns))

    def insert_new(
        self, staging: str, split_by: str, transaction_rows: int = 250_000
    ) -> int:
        """Insert staged rows whose key is not yet in the table, and return the number inserted.

        Each range of the key column ``split_by`` is inserted in its own transaction to keep table
        locks short. The insert is idempotent, so it is safe to retry after a failure.
        """
        num_ranges = 1 + self.database.count(staging) // transaction_rows
        if num_ranges > 1:
            self.database.execute(
                f"CREATE INDEX {staging}_ix ON {staging} ({split_by})"
            )
        is_new = (
            f"NOT EXISTS (SELECT 1 FROM {self.name} WHERE {self._same_key(staging)})"
        )
        return sum(
            self.database.execute(
                self._lock_sql(), self._insert_sql(staging, f"{in_range} AND {is_new}")
            )
            for in_range in self._ranges(staging, split_by, num_ranges)
        )

    def upsert_sql(self, staging: str) -> list[str]:
        """Build the statements that upsert the staged rows by primary key."""
        is_staged = f"EXISTS (SELECT 1 FROM {staging} WHERE {self._same_key(staging)})"
        delete_sql = f"DELETE FROM {self.name} WHERE {is_staged}"
        return [self._lock_sql(), delete_sql, self._insert_sql(staging)]

    def replace_sql(self, staging: str) -> list[str]:
        """Build the statements that overwrite the table, preserving its primary key and indexes."""
        return [self._lock_sql(), f"DELETE FROM {self.name}", self._insert_sql(staging)]

    def _ranges(self, table: str, column: str, num_ranges: int) -> list[str]:
        """Build range predicates at a column's quantiles, found in one keyset pagination pass."""
        predicates = []
        lower_predicate = _ALL_ROWS_PREDICATE
        offset = (
            max(self.database.count(table) // num_ranges - 1, 0)
            if num_ranges > 1
            else 0
        )
        fetch_clause = f"ORDER BY {column} OFFSET {offset} ROWS FETCH FIRST 1 ROW ONLY"
        for _ in range(num_ranges - 1):
            upper_bound = self.database.value(
                f"SELECT {column} FROM {table} WHERE {lower_predicate} {fetch_clause}"
            )
            if upper_bound is None:
                break
            literal = (
                upper_bound
                if self.spec.types[column] == "bigint"
                else f"'{upper_bound}'"
            )
            predicates.append(f"{lower_predicate} AND {column} <= {literal}")
            lower_predicate = f"{column} > {literal}"
        return [*predicates, lower_predicate]

    def _scan(self, source: str, predicates: list[str]) -> DataFrame:
        database = self.database
        properties = database.properties | {"fetchsize": "10000"}
        reader = database.spark.read
        df = reader.jdbc(
            database.url, source, predicates=predicates, properties=properties
        )
        return self._decoded(df)

    @contextmanager
    def _stage(self, df: DataFrame, column_ddl: str) -> Iterator[str]:
        database = self.database
        staging = f"stage_{uuid4().hex}"
        database.execute(f"CREATE TABLE {staging} ({column_ddl})")
        try:
            (
                df.repartition(database.connections, *self.spec.key)
                .write.option("batchsize", 10_000)
                .jdbc(
                    database.url, staging, mode="append", properties=database.properties
                )
            )
            yield staging
        finally:
            database.execute(f"DROP TABLE {staging}")

    def _lock_sql(self) -> str:
        return f"LOCK TABLE {self.name} IN EXCLUSIVE MODE"

    def _insert_sql(self, staging: str, predicate: str = _ALL_ROWS_PREDICATE) -> str:
        # A task retried after committing stages its rows twice, so deduplicate with GROUP BY.
        key, columns = self.spec.key, self._stored_columns
        select_list = ", ".join(
            name if name in key else f"MAX({name})" for name in columns
        )
        return (
            f"INSERT INTO {self.name} ({', '.join(columns)}) "
            f"SELECT {select_list} FROM {staging} WHERE {predicate} GROUP BY {', '.join(key)}"
        )

    def _same_key(self, staging: str) -> str:
        return " AND ".join(
            f"{self.name}.{name} = {staging}.{name}" for name in self.spec.key
        )

    def _column_list(self, names: Sequence[str]) -> str:
        return ", ".join(f"{name} {self._column_type(name)}" for name in names)

    def _column_type(self, name: str) -> str:
        if name == _NON_FINITE:
            return "INTEGER DEFAULT 0"
        # Skip length limits on Derby, which counts UTF-16 code units and truncates trailing spaces.
        max_lengths = {} if self.database.kind == "derby" else self.spec.max_lengths
        varchar_type = f"VARCHAR({max_lengths.get(name, _MAX_VARCHAR_LENGTH)})"
        constraint = " NOT NULL" if name in self.spec.required else ""
        return _SQL_TYPES.get(self.spec.types[name], varchar_type) + constraint

    def _encoded(self, df: DataFrame) -> DataFrame:
        max_double = sys.float_info.max
        encoded = {_NON_FINITE: lit(0)}
        for i, name in enumerate(self._coded):
            encoded[name] = when(
                isnotnull(name), clamp(col(name), -max_double, max_double)
            )
            for code, value in _NON_FINITE_CODES.items():
                encoded[_NON_FINITE] += when(
                    col(name) == value, code << 2 * i
                ).otherwise(0)
        return df.withColumns(encoded).select(self._stored_columns)

    def _decoded(self, df: DataFrame) -> DataFrame:
        decoded = {name: col(name) for name in self.spec.columns}
        for i, name in enumerate(self._coded):
            bits = shiftright(_NON_FINITE, 2 * i).bitwiseAND(3)
            cases = (
                when(bits == code, value) for code, value in _NON_FINITE_CODES.items()
            )
            decoded[name] = coalesce(*cases, name)
        return df.select(*(value.alias(name) for name, value in decoded.items()))
