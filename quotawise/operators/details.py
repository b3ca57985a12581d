"""Per-agent sales detail: numbered lines, text blocks and HTML statements.

Line numbers run per agent, newest sale first.  A plain ``row_number`` window
would put the busiest agent's whole history into one task, so lines are
numbered within each day of an agent and start after the agent's lines of
later days.  Text blocks only show the newest ``max_lines`` lines of each
agent: that is a per-agent top-k, which Spark evaluates with a partial group
limit before the shuffle (each map task forwards at most k rows per agent), so
a hot agent never moves more than k rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotawise.functions.text import fixed_or_empty, html_escape, iso_date_text

DETAIL_COLUMNS = ("agent_id", "line_no", "user_name", "sale_ts", "product_name", "quantity", "unit_price")

# Day number of sales without a time: before every real day, so they come last.
NO_DAY = -(2**31)


def detail_order() -> list[Column]:
    """Newest sale first, NULL times last; ties by product, quantity, price."""
    return [
        F.col("sale_ts").desc_nulls_last(),
        F.col("product_id").asc_nulls_last(),
        F.col("quantity").asc_nulls_last(),
        F.col("unit_price").asc_nulls_last(),
    ]


def detail_lines(agents: DataFrame, products: DataFrame, sales: DataFrame) -> DataFrame:
    """Sales of known agents and products with user and product names (unnumbered)."""
    people = agents.select("agent_id", "user_name")
    names = products.select("product_id", "product_name")
    return sales.join(people, "agent_id", "inner").join(names, "product_id", "inner")


def sales_details(agents: DataFrame, products: DataFrame, sales: DataFrame) -> DataFrame:
    """Every line of every agent, numbered per agent from 1 (newest first)."""
    day = F.coalesce(F.unix_date(F.to_date("sale_ts")), F.lit(NO_DAY))
    lines = detail_lines(agents, products, sales).withColumn("day", day)
    later_days = (
        Window.partitionBy("agent_id")
        .orderBy(F.col("day").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # One row per agent and day: small next to the lines, also for the busiest agent.
    offsets = (
        lines.groupBy("agent_id", "day")
        .agg(F.count("*").alias("day_lines"))
        .select("agent_id", "day", F.coalesce(F.sum("day_lines").over(later_days), F.lit(0)).alias("before"))
    )
    within_day = Window.partitionBy("agent_id", "day").orderBy(*detail_order())
    numbered = lines.withColumn("in_day", F.row_number().over(within_day)).join(offsets, ["agent_id", "day"])
    return numbered.withColumn("line_no", F.col("before") + F.col("in_day")).select(*DETAIL_COLUMNS)


def newest_lines(lines: DataFrame, max_lines: int) -> DataFrame:
    """The first ``max_lines`` lines per agent in detail order, with their line_no."""
    w = Window.partitionBy("agent_id").orderBy(*detail_order())
    return lines.withColumn("line_no", F.row_number().over(w)).where(F.col("line_no") <= max_lines)


def detail_text_line(with_newline: bool = True) -> Column:
    """Tab-separated date, escaped product name, quantity (1 place), price (2 places)."""
    fields = F.concat_ws(
        "\t",
        iso_date_text("sale_ts"),
        F.coalesce(html_escape("product_name"), F.lit("")),
        fixed_or_empty("quantity", 1),
        fixed_or_empty("unit_price", 2),
    )
    return F.concat(fields, F.lit("\n")) if with_newline else fields


def join_in_line_order(line: Column) -> Column:
    """Aggregate: the lines of a (bounded) group joined in line_no order."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col("line_no"), line.alias("text"))))
    return F.array_join(F.transform(ordered, lambda s: s["text"]), "")


def line_counts(lines: DataFrame) -> DataFrame:
    return lines.groupBy("agent_id").agg(F.count(F.lit(1)).alias("line_count"))


def agent_detail_text(
    agents: DataFrame, products: DataFrame, sales: DataFrame, max_lines: int = 100
) -> DataFrame:
    """Per agent with a line: total line count and the newest lines as one text."""
    lines = detail_lines(agents, products, sales)
    top = newest_lines(lines, max_lines)
    text = top.groupBy("agent_id").agg(join_in_line_order(detail_text_line()).alias("details"))
    return line_counts(lines).join(text, "agent_id", "inner").select(
        "agent_id", "line_count", "details"
    )
