"""Result tables registered as typed tables in the Spark catalog for SQL access."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from payvigil.schemas import TableSpec
from payvigil.sources.files import SharedPath


class CatalogTable:
    """An external Parquet table whose key and required columns are stored as table properties."""

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        spec: TableSpec,
        path: str | SharedPath,
    ) -> None:
        self.spark, self.spec = spark, spec
        self.name = f"{namespace}.{spec.name}"
        self._namespace = namespace
        self._root = SharedPath(spark, path)

    def reset(self) -> None:
        """Drop the table if it exists and recreate it empty. Old data files are not deleted."""
        spec = self.spec
        location = self._root / f"{self.spec.name}-{uuid4().hex}"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._namespace} LOCATION {self._root.sql_literal()}"
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        location.create_folder()
        self.spark.sql(
            f"CREATE TABLE {self.name} ({spec.schema}) USING parquet "
            f"LOCATION {location.sql_literal()} "
            f"TBLPROPERTIES ('payvigil.key' = '{','.join(spec.key)}', "
            f"'payvigil.required' = '{','.join(spec.required)}')"
        )

    def load(self, df: DataFrame) -> None:
        """Append rows, matching columns by name."""
        df.select(self.spec.columns).write.insertInto(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def describe(self) -> DataFrame:
        """Return one row per column with its catalog metadata and non-null count."""
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        key_columns = properties["payvigil.key"].split(",")
        required_columns = properties["payvigil.required"].split(",")
        df = self.read()
        column_summaries = [
            struct(
                lit(self.spec.name).alias("table_name"),
                lit(column.name).alias("column_name"),
                lit(ordinal).alias("ordinal"),
                lit(column.dataType.simpleString()).alias("data_type"),
                lit(column.name in required_columns).alias("required"),
                lit(column.name in key_columns).alias("in_key"),
                count(column.name).alias("filled_rows"),
            )
            for ordinal, column in enumerate(df.schema, start=1)
        ]
        return df.agg(inline(array(*column_summaries)))
