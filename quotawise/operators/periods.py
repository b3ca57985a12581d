"""Target validity periods and the range match of sales against them.

A target row only stores when it starts; it stays valid until the agent's
next target, and the last one runs to ``OPEN_END``.  Periods are half-open,
``[from_date, to_date)``, so every instant after an agent's first target
belongs to exactly one period.

Because periods start and end on dates, the period of a sale depends only on
the sale's date.  Jobs that need a sum per day range-join their daily rows to
the periods.  Jobs that need a sum per period find the period first
(``assign_lines``): an agent has few sales on one day, so daily sums are nearly
as many as the sales, and every task would hold all of its own in memory.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotawise.functions.time import date_literal, midnight
from quotawise.schema import OPEN_END

# Parts that an agent's sales are joined to its periods in, so that a busy agent has several tasks.
SHARES = 4


def target_periods(targets: DataFrame, open_end: _dt.date = OPEN_END) -> DataFrame:
    """One row per agent and distinct start date: agent_id, from_date, to_date, target_amount.

    A start date given twice is one period carrying the larger amount.  The
    window is per agent over distinct start dates only, a group bounded by
    the number of dates, not by the number of target rows.
    """
    starts = (
        targets.where(F.col("target_year").isNotNull() & F.col("agent_id").isNotNull())
        .groupBy("agent_id", "target_year")
        .agg(F.max("target_amount").alias("target_amount"))
    )
    nxt = Window.partitionBy("agent_id").orderBy("target_year")
    return starts.select(
        "agent_id",
        F.col("target_year").alias("from_date"),
        F.coalesce(F.lead("target_year", 1).over(nxt), date_literal(open_end)).alias("to_date"),
        "target_amount",
    )


def in_period(ts_col: str = "sale_ts", p: str = "p") -> F.Column:
    """``from_date <= ts < to_date`` with dates taken as midnight."""
    ts = F.col(ts_col)
    return (ts >= midnight(F.col(f"{p}.from_date"))) & (ts < midnight(F.col(f"{p}.to_date")))


def assign_periods(
    rows: DataFrame, periods: DataFrame, ts_col: str = "sale_ts", *, keep_end: bool = False
) -> DataFrame:
    """Rows that fall in a period of their agent, with that period's from_date.

    An inner equi-join on ``agent_id`` with the range as a residual condition
    (never a nested loop).  A row matches at most one period.  Skew on one
    agent is left to adaptive execution's skew-join split of the row side.
    """
    r = rows.alias("r")
    p = periods.select("agent_id", "from_date", "to_date").alias("p")
    cond = (F.col("r.agent_id") == F.col("p.agent_id")) & in_period(f"r.{ts_col}", "p")
    extra = [F.col("p.from_date")] + ([F.col("p.to_date")] if keep_end else [])
    return r.join(p, cond, "inner").select("r.*", *extra)


def assign_days(
    daily: DataFrame, periods: DataFrame, day_col: str = "sale_date", *, keep_end: bool = False
) -> DataFrame:
    """Per-day rows with the from_date of the period holding the day."""
    d = daily.alias("d")
    p = periods.select("agent_id", "from_date", "to_date").alias("p")
    cond = (
        (F.col("d.agent_id") == F.col("p.agent_id"))
        & (F.col(f"d.{day_col}") >= F.col("p.from_date"))
        & (F.col(f"d.{day_col}") < F.col("p.to_date"))
    )
    extra = [F.col("p.from_date")] + ([F.col("p.to_date")] if keep_end else [])
    return d.join(p, cond, "inner").select("d.*", *extra)


def assign_lines(lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Sales lines with the from_date and to_date of their period, and the ``share`` they were joined in.

    All lines of an agent's product are in one share.  The periods are hashed and the lines
    stream past them, unsorted, so a task's memory depends on its periods, not on its lines.
    """
    share = F.pmod(F.hash("product_id"), F.lit(SHARES))
    dated = lines.where(F.col("sale_ts").isNotNull()).select(
        "agent_id", share.alias("share"), "product_id", F.to_date("sale_ts").alias("sale_date"), "net", "gross"
    )
    shares = F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share")
    held = periods.select("agent_id", shares, "from_date", "to_date").hint("shuffle_hash")
    inside = (F.col("sale_date") >= F.col("from_date")) & (F.col("sale_date") < F.col("to_date"))
    return dated.join(held, ["agent_id", "share"]).where(inside).drop("sale_date")


def carry_periods(daily: DataFrame, periods: DataFrame, day_col: str = "sale_date") -> DataFrame:
    """The same rows as ``assign_days``, at a cost that doesn't grow with the periods per agent.

    The join in ``assign_days`` compares every day of an agent with each of its periods, which
    suits the few that yearly targets give.  Here the days and the starts of periods are put
    in one order per agent, and the latest start is carried forward.  ``daily`` should hold
    few rows per agent and day, because an agent's days are ordered in one task.
    """
    start = F.struct("from_date", "to_date").alias("period")
    nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in daily.schema.fields if f.name != "agent_id"]
    starts = periods.select("agent_id", F.col("from_date").alias("at"), F.lit(0).alias("after"), start, *nothing)
    none = F.lit(None).cast(starts.schema["period"].dataType).alias("period")
    others = [F.col(f.name) for f in daily.schema.fields if f.name != "agent_id"]
    days = daily.select("agent_id", F.col(day_col).alias("at"), F.lit(1).alias("after"), none, *others)
    # A period that starts on a day holds that day.
    so_far = Window.partitionBy("agent_id").orderBy("at", "after").rowsBetween(Window.unboundedPreceding, 0)
    carried = starts.union(days).withColumn("period", F.last("period", ignorenulls=True).over(so_far))
    held = carried.where((F.col("after") == 1) & (F.col("at") < F.col("period.to_date")))
    return held.select(*daily.columns, F.col("period.from_date").alias("from_date"))
