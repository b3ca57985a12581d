"""Admission rules for the raw sales feed.

A raw row is rejected, first rule that applies, as

* ``null``            -- sale_ts, quantity or unit_price is NULL;
* ``unknown_agent``   -- agent_id is not in the agent table;
* ``unknown_product`` -- product_id is not in the product table.

The remaining rows that agree in all sale columns are one sale, kept with
the earliest recorded_at.  A key (sale_ts, agent_id, product_id) that still
carries several different sales is a clash: all its rows are rejected as
``key_clash``.  One aggregate per key decides both (min = max of quantity
and price means a single sale), so there is one shuffle of the valid rows,
keyed by a sale key that spreads even the busiest agent.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotawise.functions.time import ts_literal
from quotawise.schema import AGENT_SALES, TableSpec

SALE_KEY = ("sale_ts", "agent_id", "product_id")
SALE_COLUMNS = AGENT_SALES.columns


def row_rejections(sales: DataFrame, agents: DataFrame, products: DataFrame) -> DataFrame:
    """All sales rows with ``reason`` (NULL for rows that pass the row rules)."""
    known_agents = agents.select("agent_id", F.lit(True).alias("_agent_ok")).dropDuplicates(["agent_id"])
    known_products = products.select("product_id", F.lit(True).alias("_product_ok")).dropDuplicates(
        ["product_id"]
    )
    flagged = sales.join(known_agents, "agent_id", "left").join(known_products, "product_id", "left")
    reason = (
        F.when(
            F.col("sale_ts").isNull() | F.col("quantity").isNull() | F.col("unit_price").isNull(),
            "null",
        )
        .when(F.col("_agent_ok").isNull(), "unknown_agent")
        .when(F.col("_product_ok").isNull(), "unknown_product")
    )
    return flagged.select(*SALE_COLUMNS, reason.alias("reason"))


def key_summary(valid: DataFrame) -> DataFrame:
    """Per sale key: whether it clashes, and the kept sale when it does not."""
    return valid.groupBy(*SALE_KEY).agg(
        F.min("quantity").alias("quantity"),
        F.max("quantity").alias("_q_max"),
        F.min("unit_price").alias("unit_price"),
        F.max("unit_price").alias("_p_max"),
        F.min("recorded_at").alias("recorded_at"),
    ).withColumn(
        "clash", (F.col("quantity") != F.col("_q_max")) | (F.col("unit_price") != F.col("_p_max"))
    )


def ingest_sales(
    sales: DataFrame, agents: DataFrame, products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """(accepted sales, rejected rows with reason)."""
    return resolve_checked(row_rejections(sales, agents, products))


def resolve_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted sales and rejected rows from rows already checked by the row rules."""
    valid = checked.where(F.col("reason").isNull()).drop("reason")
    summary = key_summary(valid)
    accepted = summary.where(~F.col("clash")).select(*SALE_COLUMNS)
    clashing = summary.where(F.col("clash")).select(*SALE_KEY)
    clash_rows = valid.join(clashing, list(SALE_KEY), "left_semi").select(
        *SALE_COLUMNS, F.lit("key_clash").alias("reason")
    )
    rejected = checked.where(F.col("reason").isNotNull()).unionByName(clash_rows)
    return accepted, rejected


def apply_defaults(df: DataFrame, spec: TableSpec, now: _dt.datetime) -> DataFrame:
    """Add each defaulted column of ``spec`` that ``df`` lacks, filled with ``now``.

    A column that is present is never touched, even where it is NULL.
    """
    out = df
    for c in spec.defaults:
        if c not in df.columns:
            out = out.withColumn(c, ts_literal(now))
    return out
