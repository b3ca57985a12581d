"""Revenue expected by the end of an agent's current period.

Two shares are learned from the sales known at the time, for all agents together:

* how much of a day's revenue has arrived a given number of days later, since some sales are
  recorded months late;
* how much of a year's revenue falls before each day of the year, from the latest full years.

An agent's revenue so far is raised by what has yet to arrive.  What is still to come is a
blend of two guesses: this year's pace carried on by the season's shares, and the agent's own
revenue of the same weeks a year ago, raised by the growth since then.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotawise.functions.time import date_literal, midnight, ts_literal
from quotawise.operators.metrics import SUM_TYPE
from quotawise.operators.periods import target_periods

# Sales are taken to be complete after so many days.
COMPLETE_DAYS = 200
SEASON_YEARS = 3


def arrived_shares(daily: DataFrame, today: _dt.date) -> DataFrame:
    """``age`` in days and the ``arrived`` share of revenue, from days old enough to be complete."""
    delay = F.least(F.greatest("delay", F.lit(0)), F.lit(COMPLETE_DAYS)).alias("age")
    complete = F.col("sale_date") < date_literal(today - _dt.timedelta(days=COMPLETE_DAYS))
    by_delay = daily.where(complete).groupBy(delay).agg(F.sum("net").cast("double").alias("net"))
    # At most one row per day of delay.
    ages = daily.sparkSession.range(COMPLETE_DAYS + 1).select(F.col("id").cast("int").alias("age"))
    everything = Window.orderBy("age")
    total = F.sum("net").over(everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return ages.join(by_delay, "age", "left").select("age", (F.sum("net").over(everything) / total).alias("arrived"))


def season(daily: DataFrame, today: _dt.date) -> DataFrame:
    """What each possible end ``day`` of the year (1 to 367) means for revenue from ``today`` on.

    ``passed`` and ``ahead`` are the shares of a year's revenue that fall before today and
    from today until that day, in the latest full years; ``growth`` is this year's revenue until
    today against last year's, the same in every row.
    """
    year, now = today.year, today.timetuple().tm_yday
    by_day = (
        daily.where(F.year("sale_date").between(year - SEASON_YEARS, year))
        .groupBy(F.year("sale_date").alias("year"), F.dayofyear("sale_date").alias("day"))
        .agg(F.sum("net").cast("double").alias("net"))
    )
    share = F.col("net") / F.sum("net").over(Window.partitionBy("year"))
    recent = (F.col("day") < now) & (F.col("year") >= year - 1)
    by_day = by_day.withColumn("share", share).groupBy("day").agg(
        F.sum(F.when(F.col("year") < year, F.col("share"))).alias("share"),
        F.sum(F.when(recent & (F.col("year") == year), F.col("net"))).alias("this_year"),
        F.sum(F.when(recent & (F.col("year") < year), F.col("net"))).alias("last_year"),
    )
    # One row per day of the year.
    days = daily.sparkSession.range(1, 368).select(F.col("id").cast("int").alias("day")).join(by_day, "day", "left")
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Without any history a year's revenue is spread evenly.
    before = F.coalesce(F.coalesce(F.sum("share").over(earlier), F.lit(0.0)) / F.sum("share").over(whole), (F.col("day") - 1) / 366.0)
    last_year = F.sum("last_year").over(whole)
    growth = F.when(last_year > 0, F.greatest(F.sum("this_year").over(whole) / last_year, F.lit(0.0)))
    placed = days.select("day", before.alias("before"), F.coalesce(growth, F.lit(1.0)).alias("growth"))
    passed = F.max(F.when(F.col("day") == now, F.col("before"))).over(whole)
    return placed.select("day", passed.alias("passed"), F.greatest(F.col("before") - passed, F.lit(0.0)).alias("ahead"), "growth")


def year_end_forecast(
    agents: DataFrame, products: DataFrame, targets: DataFrame, sales: DataFrame, as_of: _dt.datetime
) -> DataFrame:
    """Per agent with a period at ``as_of``: revenue so far, expected in all, and whether it meets the target.

    Only sales recorded before ``as_of`` are read.  The forecast reaches to the end of the
    period, or of the year if that comes first.
    """
    today, new_year = as_of.date(), _dt.date(as_of.year + 1, 1, 1)
    at, now = ts_literal(as_of), date_literal(as_of.date())
    known = revenue_by_delay(sales.where(F.col("recorded_at") < at), products)
    age = F.least(F.greatest(F.datediff(now, "sale_date"), F.lit(0)), F.lit(COMPLETE_DAYS))
    by_day = known.groupBy("agent_id", "sale_date").agg(F.sum("net").alias("net")).withColumn("age", age)
    raised = F.col("net").cast("double") / F.when(F.col("arrived") > 0, F.col("arrived")).otherwise(1.0)
    days = by_day.join(arrived_shares(known, today), "age", "left").withColumn("complete", raised)

    periods = target_periods(targets).where((midnight("from_date") <= at) & (at < midnight("to_date")))
    ends = F.least("to_date", date_literal(new_year))
    periods = periods.join(agents.select("agent_id"), "agent_id", "left_semi").withColumn("end", ends)
    in_period = (F.col("sale_date") >= F.col("from_date")) & (F.col("sale_date") < F.col("end"))
    a_year_ago = (F.col("sale_date") >= F.add_months(now, -12)) & (F.col("sale_date") < F.add_months("end", -12))
    sums = (
        days.join(periods.select("agent_id", "from_date", "end"), "agent_id")
        .groupBy("agent_id")
        .agg(
            F.sum(F.when(in_period, F.col("net"))).cast(SUM_TYPE).alias("net"),
            F.sum(F.when(in_period, F.col("complete"))).alias("complete"),
            # The pace counts sales of this year that belong to the period before, too.
            F.sum(F.when(F.year("sale_date") == as_of.year, F.col("complete"))).alias("pace"),
            F.sum(F.when(a_year_ago, F.col("complete"))).alias("a_year_ago"),
        )
    )
    end_day = F.when(F.col("end") == date_literal(new_year), F.lit(367)).otherwise(F.dayofyear("end"))
    rows = periods.withColumn("day", end_day).join(season(known, today), "day").join(sums, "agent_id", "left")
    complete, pace, a_year_ago = (F.coalesce(c, F.lit(0.0)) for c in ("complete", "pace", "a_year_ago"))
    # The more of the year has passed, the more this year's own pace counts.
    ahead = pace * F.col("ahead") + (1 - F.col("passed")) * a_year_ago * F.col("growth")
    expected = complete + ahead
    return rows.select(
        "agent_id",
        "from_date",
        "target_amount",
        F.coalesce("net", F.lit(0)).cast(SUM_TYPE).alias("sales_to_date"),
        expected.alias("forecast_sales"),
        (expected >= F.col("target_amount").cast("double")).alias("on_target"),
    )


def revenue_by_delay(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue of known products per agent, sale date and days until it was recorded."""
    dated = sales.select("*", F.to_date("sale_ts").alias("sale_date"), F.datediff("recorded_at", "sale_ts").alias("delay"))
    known = dated.join(products.select("product_id"), "product_id", "left_semi").where("sale_date IS NOT NULL")
    return known.groupBy("agent_id", "sale_date", "delay").agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("net"))
