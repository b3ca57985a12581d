"""What the dashboard leaves out, and what arrives after a period closed.

The dashboard silently drops sales of unknown products or agents, agents
without targets, sales without a time and sales outside every period.  These
operators account for those rows and for late arrivals, so a reader can
reconcile the dashboard with the raw feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotawise.functions.time import date_literal
from quotawise.operators.metrics import SUM_TYPE
from quotawise.operators.periods import assign_days, target_periods
from quotawise.schema import OPEN_END


def agents_missing_targets(agents: DataFrame, targets: DataFrame, sales: DataFrame) -> DataFrame:
    """Agents with no target row: agent_id, user_name, sales_rows (0 when none)."""
    lonely = agents.select("agent_id", "user_name").join(
        targets.select("agent_id"), "agent_id", "left_anti"
    )
    counts = sales.groupBy("agent_id").agg(F.count(F.lit(1)).alias("sales_rows"))
    return lonely.join(counts, "agent_id", "left").select(
        "agent_id", "user_name", F.coalesce(F.col("sales_rows"), F.lit(0)).cast("long").alias("sales_rows")
    )


def unassigned_sales(
    agents: DataFrame, products: DataFrame, targets: DataFrame, sales: DataFrame
) -> DataFrame:
    """agent_id, reason, rows, revenue for every sale the dashboard leaves out.

    Reasons, first that applies: unknown_product, unknown_agent, no_target,
    no_time, before_first_period, on_open_end.  Every reason depends only on
    the product, the agent and the sale date (periods start and end at
    midnight), so the feed is first summed per (agent, product, sale date)
    with a map-side partial aggregate, and only those sums meet the three
    one-row-per-key lookups.
    """
    revenue = F.col("quantity") * F.col("unit_price")
    daily = sales.groupBy("agent_id", "product_id", F.to_date("sale_ts").alias("_day")).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(revenue).alias("_revenue")
    )
    known_products = products.select("product_id", F.lit(True).alias("_has_product")).dropDuplicates(
        ["product_id"]
    )
    known_agents = agents.select("agent_id", F.lit(True).alias("_has_agent")).dropDuplicates(
        ["agent_id"]
    )
    first = (
        target_periods(targets)
        .groupBy("agent_id")
        .agg(F.min("from_date").alias("_first_from"))
    )
    # Summed again without the product, a busy agent has one row per day at the next join.
    s = (
        daily.join(known_products, "product_id", "left")
        .groupBy("agent_id", "_day", "_has_product")
        .agg(F.sum("_rows").alias("_rows"), F.sum("_revenue").alias("_revenue"))
        .join(known_agents, "agent_id", "left")
        .join(first, "agent_id", "left")
    )
    day = F.col("_day")
    reason = (
        F.when(F.col("_has_product").isNull(), "unknown_product")
        .when(F.col("_has_agent").isNull(), "unknown_agent")
        .when(F.col("_first_from").isNull(), "no_target")
        .when(day.isNull(), "no_time")
        .when(day < F.col("_first_from"), "before_first_period")
        .when(day >= date_literal(OPEN_END), "on_open_end")
    )
    return (
        s.select("agent_id", reason.alias("reason"), "_rows", "_revenue")
        .where(F.col("reason").isNotNull())
        .groupBy("agent_id", "reason")
        .agg(
            F.sum("_rows").cast("long").alias("rows"),
            F.sum("_revenue").cast(SUM_TYPE).alias("revenue"),
        )
    )


def late_sale_arrivals(products: DataFrame, targets: DataFrame, sales: DataFrame) -> DataFrame:
    """Per agent and period: lines recorded on or after the period's end.

    Lateness depends only on the days of the sale and of its arrival, so the lines
    recorded on a later day than sold are summed by those days before the range join.
    """
    priced = sales.join(products.select("product_id"), "product_id", "left_semi")
    by_day = (
        priced.where(F.col("sale_ts").isNotNull() & (F.to_date("recorded_at") > F.to_date("sale_ts")))
        .groupBy("agent_id", F.to_date("sale_ts").alias("sale_date"), F.to_date("recorded_at").alias("_arrived"))
        .agg(F.count(F.lit(1)).alias("_rows"), F.sum(F.col("quantity") * F.col("unit_price")).alias("_revenue"))
    )
    late = assign_days(by_day, target_periods(targets), keep_end=True).where(F.col("_arrived") >= F.col("to_date"))
    return late.groupBy("agent_id", "from_date").agg(
        F.sum("_rows").cast("long").alias("late_rows"),
        F.sum("_revenue").cast(SUM_TYPE).alias("late_revenue"),
        F.max(F.datediff("_arrived", "to_date")).cast("int").alias("max_delay_days"),
    )
