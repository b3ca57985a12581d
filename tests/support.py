"""Helpers shared by the tests: DuckDB views over the tables and row comparison."""

from __future__ import annotations

import datetime as _dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("agents", "products", "sales_targets", "agent_sales", "login_attempts")


def duck_connection(data_dir: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(df, con, sql: str, *, show: int = 5):
    """The DataFrame and the SQL result hold the same multiset of rows."""
    got = normalise(spark_rows(df))
    want = normalise(con.execute(sql).fetchall())
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected;\n"
        f"missing: {list(missing)[:show]}\nunexpected: {list(extra)[:show]}"
    )
    return sum(got.values())


def columns_of(df):
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
