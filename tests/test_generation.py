"""Generated sales and targets: ranges, reproducibility, independence from partitioning."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from quotawise.operators import generate as gen
from quotawise.operators import quality as q
from quotawise.schema import AGENT_SALES
from quotawise.sources.tables import load_tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_generated_sales_follow_the_rules(spark, sf_dir):
    t = load_tables(spark, sf_dir)
    sales = gen.generate_sales(t.agents, t.products, 2026, 42)
    chars = gen.username_characters(t.agents)
    n_products = t.products.count()
    expected = chars.where(F.col("code") < n_products).count()
    assert sales.count() == expected > 0
    joined = sales.join(chars, ["agent_id", "position"]).join(
        t.products.select("product_id", "list_price"), "product_id"
    )
    bad = joined.where(
        (F.to_date("sale_ts") != F.date_add(F.lit("2026-01-01").cast("date"), F.col("code")))
        | (F.date_format("sale_ts", "HH:mm:ss.SSS") < "09:00:00.000")
        | (F.date_format("sale_ts", "HH:mm:ss.SSS") > "16:59:59.999")
        | (F.col("quantity") < 1)
        | (F.col("quantity") > 23)
        | (F.col("quantity") != F.floor("quantity"))
        | (F.col("unit_price") > F.col("list_price"))
        | (F.col("unit_price") < F.round(F.col("list_price") * D("0.9"), 2))
    )
    assert bad.count() == 0
    # Whole milliseconds only.
    assert sales.where(F.unix_micros(F.col("sale_ts").cast("timestamp")) % 1000 != 0).count() == 0


def test_generated_sales_are_reproducible_under_any_partitioning(spark, sf_dir):
    t = load_tables(spark, sf_dir)
    one = gen.generate_sales(t.agents, t.products, 2026, 42)
    spread = gen.generate_sales(t.agents.repartition(7), t.products.repartition(3), 2026, 42)
    assert _rows(one) == _rows(spread)
    other_seed = gen.generate_sales(t.agents, t.products, 2026, 43)
    assert _rows(one) != _rows(other_seed)


def test_generated_sales_pass_key_checks(spark, sf_dir):
    t = load_tables(spark, sf_dir)
    sales = gen.generate_sales(t.agents, t.products, 2026, 42).withColumn("recorded_at", F.col("sale_ts"))
    sales = sales.select(*AGENT_SALES.columns)
    assert q.key_violations(sales, AGENT_SALES.primary_key).where("distinct_rows > 1").count() == 0
    assert q.null_violations(sales, AGENT_SALES.not_null).count() == 0


def test_generated_targets(spark, sf_dir):
    agents = load_tables(spark, sf_dir).agents
    targets = gen.generate_targets(agents, 2026)
    assert targets.count() == 3 * agents.count()
    amounts = {(r.target_year, r.target_amount) for r in targets.select("target_year", "target_amount").distinct().collect()}
    assert amounts == {
        (dt.date(2026, 1, 1), D("50000.00")),
        (dt.date(2025, 1, 1), D("47619.00")),
        (dt.date(2024, 1, 1), D("45351.00")),
    }
    assert gen.target_amounts(2001, 1700000, "1.05", 3)[2][1] == D("1541950")
