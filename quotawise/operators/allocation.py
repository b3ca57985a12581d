"""One company goal shared among agents in whole amounts that add up to it."""

from __future__ import annotations

import datetime as _dt
import math
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotawise.functions.time import date_literal, ts_literal
from quotawise.operators.ingest import ingest_sales
from quotawise.operators.metrics import SUM_TYPE
from quotawise.operators.numbering import number_rows
from quotawise.session import require_checkpoint_dir


def year_sales(agents: DataFrame, products: DataFrame, sales: DataFrame, year: int) -> DataFrame:
    """agent_id and base_sales: every agent's revenue of a year from accepted sales, 0 at least."""
    start, end = (ts_literal(_dt.datetime(y, 1, 1)) for y in (year, year + 1))
    # The sale time is part of a sale's key, so a year can be cleaned on its own.
    accepted, _ = ingest_sales(sales.where((F.col("sale_ts") >= start) & (F.col("sale_ts") < end)), agents, products)
    sums = accepted.groupBy("agent_id").agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("net"))
    base = F.greatest(F.coalesce("net", F.lit(0)), F.lit(0)).cast(SUM_TYPE)
    return agents.select("agent_id").join(sums, "agent_id", "left").select("agent_id", base.alias("base_sales"))


def allocate_targets(base: DataFrame, year: int, growth: Decimal) -> DataFrame:
    """Share ``growth`` times all base sales, rounded down, in proportion to ``base_sales``.

    Shares are rounded down, and the units then missing go to the agents that lost most by
    it, ties to the smaller id.  Shares are compared by the exact remainders of whole-number
    division, for a goal below 10^18 and base sales below 10^15 an agent; larger amounts
    raise an error.  Without any sales all targets are 0.
    """
    require_checkpoint_dir(base.sparkSession)
    # Read three times: for the total, for the units missing, and for the result.
    base = base.checkpoint()
    total = Fraction(base.agg(F.sum("base_sales")).first()[0] or 0)
    goal = math.floor(total * Fraction(growth))
    # In steps of 1/10000, the smallest amount that base sales can differ by.
    steps = F.lit(Decimal(max(int(total * 10_000), 1))).cast("decimal(38,0)")
    part = (F.col("base_sales") * 10_000).cast("decimal(19,0)") * F.lit(Decimal(goal)).cast("decimal(18,0)")
    shares = base.withColumn("part", part.cast("decimal(38,0)")).withColumn("lost", F.col("part") % steps)
    shares = shares.withColumn("whole", F.call_function("div", F.col("part"), steps)).drop("part")
    missing = goal - int(shares.agg(F.sum(F.col("whole").cast("decimal(38,0)"))).first()[0] or 0)
    ranked = number_rows(shares, [F.desc("lost"), F.asc("agent_id")], name="place")
    target = F.col("whole") + F.when(F.col("place") <= missing, 1).otherwise(0)
    return ranked.select(
        "agent_id",
        date_literal(_dt.date(year, 1, 1)).alias("target_year"),
        "base_sales",
        target.cast("decimal(20,2)").alias("target_amount"),
    )
