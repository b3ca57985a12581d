"""How revenue built up over time: when a target was reached, and what was known when.

Both jobs need running sums, and one agent may hold a large share of all sales.  So the lines
are summed within short stretches of an agent's time first (a day, or a month of arrival);
running over those few rows per agent is cheap, however many lines stand behind them.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotawise.functions.time import date_literal
from quotawise.operators.metrics import SUM_TYPE, discount_percent, sales_lines, target_band
from quotawise.operators.periods import assign_days, target_periods


def target_reached(agents: DataFrame, products: DataFrame, targets: DataFrame, sales: DataFrame) -> DataFrame:
    """Per known agent and period: the first instant at which running revenue met the target.

    Lines with the same time count together.  Revenue may fall again later, also below the
    target, which changes nothing; it may also peak within a day that ends below the target.
    """
    day = F.to_date("sale_ts").alias("sale_date")
    instants = (
        sales_lines(sales, products)
        .where("net IS NOT NULL AND sale_ts IS NOT NULL")
        .groupBy("agent_id", day, "sale_ts")
        .agg(F.sum("net").cast(SUM_TYPE).alias("net"))
    )
    within_day = Window.partitionBy("agent_id", "sale_date").orderBy("sale_ts")
    running = instants.withColumn("running", F.sum("net").over(within_day).cast(SUM_TYPE))
    days = running.groupBy("agent_id", "sale_date").agg(
        F.sum("net").cast(SUM_TYPE).alias("total"), F.max("running").alias("peak")
    )
    periods = target_periods(targets)
    earlier_days = (
        Window.partitionBy("agent_id", "from_date").orderBy("sale_date").rowsBetween(Window.unboundedPreceding, -1)
    )
    before = F.coalesce(F.sum("total").over(earlier_days), F.lit(Decimal(0))).cast(SUM_TYPE)
    goals = periods.select("agent_id", "from_date", "target_amount")
    # One day per period: the first one on which the target was met at any time.
    met = (
        assign_days(days, periods)
        .withColumn("before", before)
        .join(goals, ["agent_id", "from_date"])
        .where(F.col("before") + F.col("peak") >= F.col("target_amount"))
        .groupBy("agent_id", "from_date", "target_amount")
        .agg(F.min(F.struct("sale_date", "before")).alias("first"))
        .select("agent_id", "from_date", "target_amount", "first.*")
    )
    total = (F.col("before") + F.col("running")).cast(SUM_TYPE)
    moments = (
        running.join(met, ["agent_id", "sale_date"])
        .where(total >= F.col("target_amount"))
        .groupBy("agent_id", "from_date")
        .agg(F.min(F.struct("sale_ts", total.alias("total"))).alias("moment"))
    )
    known = goals.join(agents.select("agent_id"), "agent_id", "left_semi")
    return known.join(moments, ["agent_id", "from_date"], "left").select(
        "agent_id",
        "from_date",
        "target_amount",
        F.col("moment.sale_ts").alias("reached_at"),
        F.col("moment.total").alias("sales_at_reach"),
    )


def dashboard_history(
    agents: DataFrame,
    products: DataFrame,
    targets: DataFrame,
    sales: DataFrame,
    first: _dt.date,
    last: _dt.date,
    red_below: Decimal | None = Decimal("0.9"),
) -> DataFrame:
    """Every agent's current figures at each month end from ``first`` to ``last``.

    Only sales recorded by the end of that day count.  Each line is read once: sums per
    agent, period and month of arrival are added up over the months.  A period is followed until
    the one after it has ended too, since that one shows it as the previous period.
    """
    begin, end = date_literal(first), date_literal(last)
    arrived = F.greatest(F.last_day(F.to_date("recorded_at")), begin)
    terms = ["net", "gross", "markdown"]
    priced = sales.where("sale_ts IS NOT NULL").join(products.select("product_id", "list_price"), "product_id")
    daily = (
        priced.withColumn("net", F.col("quantity") * F.col("unit_price"))
        .withColumn("gross", F.col("quantity") * F.col("list_price"))
        .withColumn("markdown", F.col("gross") - F.col("net"))
        .groupBy("agent_id", F.to_date("sale_ts").alias("sale_date"), arrived.alias("month_end"))
        .agg(*[F.sum(t).alias(t) for t in terms])
        .where(F.col("month_end") <= end)
    )
    by_agent = Window.partitionBy("agent_id").orderBy("from_date")
    periods = target_periods(targets).select(
        "*",
        F.lead("to_date", 1).over(by_agent).alias("next_to"),
        (F.row_number().over(by_agent) == 1).alias("is_first"),
    )
    # A sale can be recorded before its period starts; it then counts from the first month on.
    start = F.greatest(F.last_day("from_date"), begin)
    sums = (
        assign_days(daily, periods)
        .groupBy("agent_id", "from_date", F.greatest("month_end", start).alias("month_end"))
        .agg(*[F.sum(t).alias(t) for t in terms])
    )
    followed = F.least(F.date_sub(F.coalesce("next_to", "to_date"), 1), end)
    months = F.when(start <= followed, F.sequence(start, followed, F.expr("INTERVAL 1 MONTH")))
    grid = periods.withColumn("month", F.explode(months)).withColumn("month_end", F.last_day("month"))
    so_far = Window.partitionBy("agent_id", "from_date").orderBy("month_end")
    shown = Window.partitionBy("agent_id", "month_end").orderBy("from_date")
    grown = grid.join(sums, ["agent_id", "from_date", "month_end"], "left").select(
        "agent_id", "from_date", "to_date", "target_amount", "month_end", *[F.sum(t).over(so_far).alias(t) for t in terms]
    )
    zero = F.lit(Decimal(0))
    revenue = F.coalesce("net", zero).cast(SUM_TYPE)
    current = grown.withColumn("previous", F.lag("net").over(shown)).where(
        (F.col("from_date") <= F.col("month_end")) & (F.col("month_end") < F.col("to_date"))
    )
    return current.join(agents.select("agent_id", "user_name"), "agent_id").select(
        "agent_id",
        "month_end",
        "user_name",
        "from_date",
        "target_amount",
        revenue.alias("sales"),
        F.coalesce("previous", zero).cast(SUM_TYPE).alias("sales_prev_year"),
        discount_percent(F.col("markdown"), F.col("gross")).alias("discount_percent"),
        target_band(revenue, F.col("target_amount"), red_below).alias("band"),
    )
