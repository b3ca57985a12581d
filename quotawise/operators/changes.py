"""Why revenue differs from the period before: products gained and lost, volume and discount."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotawise.operators.metrics import SUM_TYPE, sales_lines
from quotawise.operators.periods import assign_lines, target_periods


def revenue_change_drivers(agents: DataFrame, products: DataFrame, targets: DataFrame, sales: DataFrame) -> DataFrame:
    """Per known agent and period but the first: what changed its revenue since the one before.

    ``sales = sales_before + gained + lost + volume + discount``, exactly.  A product with
    lines in one of the two periods counts as gained or lost; for the others, volume is the
    change at list price and discount is the rest.  Lines without a quantity or price don't count.

    A product's revenue in a period is compared with its row before, which counts if that
    period ends where this one starts.  What was sold before and isn't compared is lost.  All
    sums keep the product in their key until the last step, which spreads a busy agent.
    """
    periods = target_periods(targets)
    known = sales.where("quantity IS NOT NULL AND unit_price IS NOT NULL")
    product = ["agent_id", "share", "product_id"]
    # The largest end is that of the period.  As a struct it makes Spark group by sorting, and
    # the comparison below uses the same order; hashed groups would take several times the memory.
    per_product = (
        assign_lines(sales_lines(known, products), periods)
        .groupBy(*product, "from_date")
        .agg(
            F.sum("net").cast(SUM_TYPE).alias("net"),
            F.coalesce(F.sum("gross"), F.lit(0)).cast(SUM_TYPE).alias("gross"),
            F.max(F.struct("to_date")).alias("end"),
        )
    )
    earlier = F.lag(F.struct("end.to_date", "net", "gross")).over(Window.partitionBy(*product).orderBy("from_date"))
    compared = per_product.withColumn("before", earlier)
    before = F.col("before")
    kept = F.coalesce(before["to_date"] == F.col("from_date"), F.lit(False))
    volume = F.col("gross") - before["gross"]

    def total(amount: Column, name: str) -> Column:
        return F.sum(amount).cast(SUM_TYPE).alias(name)

    sums = compared.groupBy("agent_id", "from_date").agg(
        total(F.col("net"), "sales"),
        total(F.when(kept, before["net"]), "compared"),
        total(F.when(~kept, F.col("net")), "gained"),
        total(F.when(kept, volume), "volume"),
        total(F.when(kept, F.col("net") - before["net"] - volume), "discount"),
    )
    own = periods.select("agent_id", "from_date").join(agents.select("agent_id"), "agent_id", "left_semi")
    in_order = Window.partitionBy("agent_id").orderBy("from_date")
    rows = (
        own.join(sums, ["agent_id", "from_date"], "left")
        .withColumn("sales_before", F.lag("sales").over(in_order))
        .withColumn("earlier", F.lag("from_date").over(in_order))
        .where("earlier IS NOT NULL")
        .withColumn("lost", F.coalesce("compared", F.lit(0)) - F.coalesce("sales_before", F.lit(0)))
    )
    amounts = ("sales", "sales_before", "gained", "lost", "volume", "discount")
    return rows.select("agent_id", "from_date", *[F.coalesce(c, F.lit(0)).cast(SUM_TYPE).alias(c) for c in amounts])
