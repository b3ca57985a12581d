"""Revenue, discount and target attainment per agent and period.

The KPI dashboard is the central view of the sales data: for every agent and
target period the revenue (quantity x unit price), the previous period's
revenue and the value-weighted discount against list price.  The plan here:

    sales --(product list price)--> lines
          --range join to periods--> dated lines  hash join + residual
          --sum per (agent, period)--> sums       partial + final aggregate
    agents x periods --left join--> sums --lag per agent--> dashboard

Money stays exact decimal until the discount ratio, which is a double.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotawise.functions.text import fixed, fixed_or_empty
from quotawise.functions.time import date_literal, midnight, ts_literal
from quotawise.operators.periods import assign_lines, target_periods

SUM_TYPE = T.DecimalType(35, 4)
LINE_TYPE = T.DecimalType(25, 4)


def _zero() -> Column:
    return F.lit(Decimal("0")).cast(SUM_TYPE)


def sales_lines(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales of known products with list price, net and gross value per line.

    ``net = quantity * unit_price`` and ``gross = quantity * list_price`` as
    exact ``decimal(25,4)``; NULL when a factor is NULL.
    """
    catalog = products.select("product_id", "list_price")
    lines = sales.join(catalog, "product_id", "inner")
    return lines.select(
        "sale_ts",
        "agent_id",
        "product_id",
        "quantity",
        "unit_price",
        "list_price",
        (F.col("quantity") * F.col("unit_price")).cast(LINE_TYPE).alias("net"),
        (F.col("quantity") * F.col("list_price")).cast(LINE_TYPE).alias("gross"),
    )


def daily_sums(lines: DataFrame) -> DataFrame:
    """Per agent and sale date: net, gross and markdown (gross - net) sums.

    Each sum skips lines where its terms are unknown.  Lines without a sale
    time belong to no period and are dropped here.
    """
    return (
        lines.where(F.col("sale_ts").isNotNull())
        .groupBy("agent_id", F.to_date("sale_ts").alias("sale_date"))
        .agg(
            F.sum("net").alias("net"),
            F.sum("gross").alias("gross"),
            F.sum(F.col("gross") - F.col("net")).alias("markdown"),
        )
    )


def period_sums(lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Per agent and period: sales (net), gross and markdown (gross - net) sums of its lines.

    Each sum skips lines where its terms are unknown.
    """
    wide = T.DecimalType(38, 4)
    return (
        assign_lines(lines, periods)
        .groupBy("agent_id", "from_date")
        .agg(
            F.sum("net").cast(SUM_TYPE).alias("sales"),
            F.sum("gross").cast(wide).alias("gross"),
            F.sum(F.col("gross") - F.col("net")).cast(wide).alias("markdown"),
        )
    )


def add_sums(sums: DataFrame) -> DataFrame:
    """One row per agent and period from the sums of several batches of sales."""
    wide = T.DecimalType(38, 4)
    return sums.groupBy("agent_id", "from_date").agg(
        F.sum("sales").cast(SUM_TYPE).alias("sales"),
        F.sum("gross").cast(wide).alias("gross"),
        F.sum("markdown").cast(wide).alias("markdown"),
    )


def discount_percent(markdown: Column, gross: Column) -> Column:
    """``100 * markdown / gross`` as a double; NULL when gross is 0 or NULL."""
    return F.when(
        gross != 0, (markdown * 100).cast("double") / gross.cast("double")
    ).cast("double")


def assemble_dashboard(agents: DataFrame, periods: DataFrame, sums: DataFrame) -> DataFrame:
    """Dashboard rows from periods and per-period sums (sales, gross, markdown).

    Periods of unknown agents drop out with the inner join; periods without
    sums keep NULL sales.  The previous-period revenue is a ``lag`` over the
    agent's periods, a window over a handful of rows per agent.
    """
    people = agents.select("agent_id", "user_name", "first_name", "last_name")
    base = people.join(periods, "agent_id", "inner").join(sums, ["agent_id", "from_date"], "left")
    prev = Window.partitionBy("agent_id").orderBy("from_date")
    return base.select(
        "agent_id",
        "user_name",
        "first_name",
        "last_name",
        "from_date",
        "to_date",
        "target_amount",
        F.col("sales").cast(SUM_TYPE).alias("sales"),
        F.lag("sales", 1, Decimal("0")).over(prev).cast(SUM_TYPE).alias("sales_prev_year"),
        discount_percent(F.col("markdown"), F.col("gross")).alias("discount_percent"),
    )


def kpi_dashboard(
    agents: DataFrame, products: DataFrame, targets: DataFrame, sales: DataFrame
) -> DataFrame:
    """One row per known agent and target period, with sales, previous sales and discount."""
    periods = target_periods(targets)
    sums = period_sums(sales_lines(sales, products), periods)
    return assemble_dashboard(agents, periods, sums)


def target_band(sales: Column, target: Column, red_below: Decimal | float | None = Decimal("0.9")) -> Column:
    """'red' below ``red_below`` of target, 'green' at or above it, else 'orange'.

    NULL when the target is NULL.  ``red_below=None`` gives only green and
    orange.
    """
    band = F.when(target.isNull(), F.lit(None).cast("string"))
    if red_below is not None:
        band = band.when(sales < target * F.lit(Decimal(str(red_below))), "red")
    return band.when(sales >= target, "green").otherwise("orange")


def _current_rows(kpi: DataFrame, as_of: _dt.datetime | str | None, inclusive_end: bool) -> DataFrame:
    at = ts_literal(as_of)
    start_ok = midnight(F.col("from_date")) <= at
    end = midnight(F.col("to_date"))
    end_ok = (at <= end) if inclusive_end else (at < end)
    rows = kpi.where(start_ok & end_ok)
    if not inclusive_end:
        return rows
    # A boundary instant matches the ending and the starting period; keep the
    # later one.  The rows are already partitioned by agent (the lag window),
    # and an agent has at most two qualifying periods, so a window max adds no
    # shuffle and gathers no large group.
    latest = F.max("from_date").over(Window.partitionBy("agent_id"))
    return rows.withColumn("_latest", latest).where(F.col("from_date") == F.col("_latest")).drop("_latest")


def earliest_needed_start(
    targets: DataFrame, as_of: _dt.datetime | str | None, *, inclusive_end: bool = False
):
    """The first day of sales that current figures at ``as_of`` depend on.

    Current figures need the current period and the one before it (for the
    previous-period revenue).  Returns the earliest start among those
    periods, computed from the small periods table (one value), or None when
    no agent has a current period.  Filtering the feed on
    ``sale_ts >= that day`` reaches the Parquet scan and skips older row
    groups without changing any current row.
    """
    periods = target_periods(targets)
    prev = Window.partitionBy("agent_id").orderBy("from_date")
    at = ts_literal(as_of)
    end = midnight(F.col("to_date"))
    current = (midnight(F.col("from_date")) <= at) & ((at <= end) if inclusive_end else (at < end))
    needed = periods.withColumn("_prev_from", F.lag("from_date").over(prev)).where(current)
    return needed.agg(F.min(F.coalesce("_prev_from", "from_date"))).first()[0]


def sales_from(sales: DataFrame, day) -> DataFrame:
    """Sales on or after ``day`` (all sales when ``day`` is None)."""
    if day is None:
        return sales
    return sales.where(F.col("sale_ts") >= midnight(date_literal(day)))


def current_metrics(
    kpi: DataFrame,
    as_of: _dt.datetime | str | None,
    *,
    red_below: Decimal | float | None = Decimal("0.9"),
    inclusive_end: bool = False,
) -> DataFrame:
    """Each agent's current period at ``as_of`` with zero-filled sales and band."""
    rows = _current_rows(kpi, as_of, inclusive_end)
    sales = F.coalesce(F.col("sales"), _zero())
    year = F.year("from_date")
    return rows.select(
        "agent_id",
        "user_name",
        year.alias("year"),
        (year - 1).alias("prev_year"),
        "target_amount",
        sales.alias("sales"),
        F.coalesce(F.col("sales_prev_year"), _zero()).alias("sales_prev_year"),
        "discount_percent",
        target_band(sales, F.col("target_amount"), red_below).alias("band"),
    )


def period_bands(kpi: DataFrame, red_below: Decimal | float | None = Decimal("0.9")) -> DataFrame:
    """Attainment and band for every agent and period."""
    sales = F.coalesce(F.col("sales"), _zero())
    target = F.col("target_amount")
    attainment = F.when(target != 0, sales.cast("double") / target.cast("double"))
    return kpi.select(
        "agent_id",
        "from_date",
        sales.alias("sales"),
        "target_amount",
        attainment.cast("double").alias("attainment"),
        target_band(sales, target, red_below).alias("band"),
    )


def band_counts(bands: DataFrame) -> DataFrame:
    """Periods and distinct agents per start year and band."""
    return bands.groupBy(F.year("from_date").alias("year"), "band").agg(
        F.count(F.lit(1)).alias("periods"), F.countDistinct("agent_id").alias("agents")
    )


def display_values(metrics: DataFrame, *keep: str) -> DataFrame:
    """Headline figures as the dashboard prints them (plus any ``keep`` columns)."""
    return metrics.select(
        "agent_id",
        *keep,
        F.col("year").cast("string").alias("year_text"),
        F.col("prev_year").cast("string").alias("prev_year_text"),
        fixed(F.col("sales"), 2).alias("sales_text"),
        fixed(F.col("sales_prev_year"), 2).alias("prev_sales_text"),
        fixed_or_empty(F.col("target_amount"), 2).alias("target_text"),
        F.when(
            F.col("discount_percent").isNotNull(),
            F.concat(fixed(F.col("discount_percent"), 2), F.lit("%")),
        )
        .otherwise(F.lit(""))
        .alias("discount_text"),
        "band",
    )


def product_discounts(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per product and sale year: lines, units, net and list value, weighted discount.

    The list price is one value per product, so the feed is summed before it meets the
    catalog; a best-selling product is combined in every map task.
    """
    known = F.when(F.col("unit_price").isNotNull(), F.col("quantity"))
    sums = (
        sales.where(F.col("sale_ts").isNotNull())
        .groupBy("product_id", F.year("sale_ts").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").cast(T.DecimalType(22, 2)).alias("units"),
            F.sum(known).cast(T.DecimalType(22, 2)).alias("_priced_units"),
            F.sum(F.col("quantity") * F.col("unit_price")).cast(SUM_TYPE).alias("revenue"),
        )
        .join(products.select("product_id", "product_name", "list_price"), "product_id", "inner")
        .withColumn("list_value", (F.col("units") * F.col("list_price")).cast(SUM_TYPE))
        .withColumn("_markdown", (F.col("_priced_units") * F.col("list_price")).cast(SUM_TYPE) - F.col("revenue"))
    )
    return sums.select(
        "product_id",
        "product_name",
        "year",
        "lines",
        "units",
        "revenue",
        "list_value",
        discount_percent(F.col("_markdown"), F.col("list_value")).alias("discount_percent"),
    )
