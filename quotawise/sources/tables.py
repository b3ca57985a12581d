"""Reading the source tables with their declared schemas.

A table is one Parquet dataset named after the table inside a data folder
(``<data_dir>/<name>.parquet``).  Reading applies the declared schema, so a
file whose types drift fails at read time instead of producing silently
different arithmetic later, and Parquet column pruning and filter pushdown
still reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quotawise.schema import SPECS, TableSpec


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec | str) -> DataFrame:
    """Read one table with its declared schema."""
    if isinstance(spec, str):
        spec = SPECS[spec]
    return spark.read.schema(spec.schema).parquet(table_path(data_dir, spec.name))


@dataclass(frozen=True)
class Tables:
    """The source tables of one data folder, read lazily."""

    spark: SparkSession
    data_dir: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in SPECS:
            return read_table(self.spark, self.data_dir, SPECS[name])
        raise AttributeError(name)


def load_tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)
