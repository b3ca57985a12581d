"""A table store: catalog tables over Parquet folders, with declared schemas.

Each store is one Spark SQL database whose tables are external Parquet
tables under a root folder.  Tables are created with explicit DDL from the
table specs (bigint ids, date, ``timestamp_ntz``, ``decimal(12,2)`` money), so
what is read back has exactly the declared types.  Writes go through
``insertInto``, which resolves columns by position after an explicit cast to
the declared types.

Dropping a table removes only its catalog entry; clearing overwrites its
contents with no rows.  Both are Spark operations on the table, so the store
never deletes folders itself.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotawise.schema import TableSpec

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _ident(name: str) -> str:
    if not _IDENT.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The spec's columns, in order, cast to their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


class TableStore:
    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = _ident(database)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")

    def qualified(self, spec: TableSpec) -> str:
        return f"{self.database}.{_ident(spec.name)}"

    def location(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.name}"

    def _ddl_columns(self, spec: TableSpec) -> str:
        return ", ".join(f"{_ident(f.name)} {f.dataType.simpleString()}" for f in spec.schema.fields)

    def drop(self, spec: TableSpec) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(spec)}")

    def create(self, spec: TableSpec, *, if_not_exists: bool = False) -> None:
        guard = "IF NOT EXISTS " if if_not_exists else ""
        location = self.location(spec).replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {guard}{self.qualified(spec)} ({self._ddl_columns(spec)}) "
            f"USING parquet LOCATION '{location}'"
        )

    def ensure(self, spec: TableSpec) -> None:
        self.create(spec, if_not_exists=True)

    def clear(self, spec: TableSpec) -> None:
        empty = self.spark.createDataFrame([], spec.schema)
        empty.write.insertInto(self.qualified(spec), overwrite=True)

    def write(self, df: DataFrame, spec: TableSpec, *, overwrite: bool) -> None:
        conform(df, spec).write.insertInto(self.qualified(spec), overwrite=overwrite)

    def read(self, spec: TableSpec) -> DataFrame:
        self.spark.catalog.refreshTable(self.qualified(spec))
        return self.spark.table(self.qualified(spec))


def checksum(df: DataFrame) -> DataFrame:
    """One row: row count and an order-independent hash sum of all columns.

    Two multisets of rows are equal (up to hash collisions) exactly when
    these agree; computing it is one scan with a global aggregate, no
    shuffle of the rows themselves.
    """
    # The hash skips NULLs, so their places go in as well.
    h = F.xxhash64(*[F.col(c) for c in df.columns], *[F.col(c).isNull() for c in df.columns])
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(h.cast("decimal(38,0)")), F.lit(0)).cast("decimal(38,0)").alias("hash_sum"),
    )
