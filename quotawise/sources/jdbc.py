"""Extract from the operational relational database into the lake.

Each table is read with Spark's JDBC source in parallel ranges of a numeric
key column: the key's bounds are asked for first (one small pushed-down
aggregate), then ``numPartitions`` tasks each read one slice
``lower <= key < upper``.  Column types are fixed with ``customSchema`` and
timestamps come back without a time zone, so the lake gets exactly the
declared schemas (bigint ids, ``decimal(12,2)`` money, ``timestamp_ntz``).
The extracted tables are written to a table store, parents first.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from quotawise.schema import LOAD_ORDER, SPECS, TableSpec
from quotawise.sources.store import TableStore, conform

# The key column each table is split on for parallel reads.
RANGE_COLUMNS = {
    "agents": "agent_id",
    "products": "product_id",
    "sales_targets": "agent_id",
    # Not the agent: the busiest one would fill a single reader.
    "agent_sales": "sale_ts",
    "login_attempts": "attempt_id",
}


def _custom_schema(spec: TableSpec) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in spec.schema.fields)


def key_bounds(
    spark: SparkSession, url: str, table: str, column: str, properties: Mapping[str, str]
) -> tuple[int | None, int | None]:
    """min and max of the split column, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties)).first()
    values = {k.lower(): v for k, v in row.asDict().items()}
    return values["lo"], values["hi"]


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    spec: TableSpec,
    *,
    table: str | None = None,
    num_partitions: int = 8,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """One table read in ``num_partitions`` key ranges, with its declared schema."""
    props = dict(properties or {})
    source = table or spec.name
    column = RANGE_COLUMNS.get(spec.name)
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", source)
        .option("customSchema", _custom_schema(spec))
        .option("preferTimestampNTZ", "true")
        .option("fetchsize", "10000")
    )
    for key, value in props.items():
        reader = reader.option(key, value)
    if column is not None and num_partitions > 1:
        lo, hi = key_bounds(spark, url, source, column, props)
        if lo is not None and hi is not None and hi > lo:
            reader = (
                reader.option("partitionColumn", column)
                .option("lowerBound", str(lo))
                .option("upperBound", str(hi + 1 if isinstance(hi, int) else hi))
                .option("numPartitions", str(num_partitions))
            )
    return conform(reader.load(), spec)


def extract_to_lake(
    spark: SparkSession,
    url: str,
    store: TableStore,
    *,
    tables: Mapping[str, str] | None = None,
    num_partitions: int = 8,
    properties: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Copy the four source tables into ``store``, parents first; returns the stored tables."""
    names = tables or {n: n for n in LOAD_ORDER}
    out = {}
    for name in LOAD_ORDER:
        if name not in names:
            continue
        spec = SPECS[name]
        df = read_jdbc_table(
            spark, url, spec, table=names[name], num_partitions=num_partitions, properties=properties
        )
        store.ensure(spec)
        store.write(df, spec, overwrite=True)
        out[name] = store.read(spec)
    return out
