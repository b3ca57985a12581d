"""Keeping the published dashboard current: rebuilt from the cleaned feed, or by new sales alone."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotawise.functions.time import ts_literal
from quotawise.operators import ingest as ing
from quotawise.operators import metrics as m
from quotawise.operators import quality as q
from quotawise.operators.periods import target_periods
from quotawise.plans.loads import SALES_INGEST_SQL
from quotawise.plans.dashboard import KPI_DASHBOARD_SQL
from quotawise.schema import AGENT_SALES, AGENTS, LOAD_ORDER, PRODUCTS, SALES_TARGETS
from quotawise.session import store_root
from quotawise.sources.releases import Releases
from quotawise.sources.tables import load_tables

CLEAN_VIEW = "clean_sales_dashboard"


def refresh(releases: Releases, agents: DataFrame, products: DataFrame, targets: DataFrame, sales: DataFrame) -> DataFrame:
    """Publish clean sales, rejected rows and the dashboard over the clean sales together."""
    run = releases.begin()
    # Both sales tables come from the checked rows, so the feed goes through its joins once.
    checked = run.write("sales_checked", ing.row_rejections(sales, agents, products))
    accepted, rejected = ing.resolve_checked(checked)
    clean = run.write("sales_clean", accepted)
    run.write("sales_quarantine", rejected)
    run.write("sales_dashboard", m.kpi_dashboard(agents, products, targets, clean))
    run.publish()
    return releases.read("sales_dashboard")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the raw feed to the published dashboard, on clean sales only; view ``clean_sales_dashboard``."""
    t = load_tables(spark, data_dir)
    releases = Releases(spark, store_root(spark, "dashboard_refresh"))
    refresh(releases, t.agents, t.products, t.sales_targets, t.agent_sales).createOrReplaceTempView(CLEAN_VIEW)
    return spark.table(CLEAN_VIEW)


def add_new_sales(
    releases: Releases, agents: DataFrame, products: DataFrame, targets: DataFrame, sales: DataFrame, until: _dt.datetime
) -> DataFrame:
    """Bring the stored dashboard up to the sales recorded before ``until``.

    The sums per agent and period are stored beside the dashboard, with the instant up to
    which they count.  Only sales recorded since then are read and added, so a repeated call
    changes nothing.  An agent whose periods have moved is summed anew from all its sales.
    New prices in the catalog hold for new sales only.
    """
    last = releases.last()
    periods = target_periods(targets)
    known = sales.where(F.col("recorded_at") < ts_literal(until))

    def summed(rows: DataFrame) -> DataFrame:
        return m.period_sums(m.sales_lines(rows, products), periods)

    if last is None:
        parts = [summed(known)]
    elif ts_text(until) <= last.mark:
        return releases.read("sales_dashboard")
    else:
        dates = ["agent_id", "from_date", "to_date"]
        old, new = releases.read("target_periods").select(dates), periods.select(dates)
        moved = old.join(new, dates, "left_anti").union(new.join(old, dates, "left_anti")).select("agent_id").distinct()
        fresh = known.where(F.col("recorded_at") >= ts_literal(last.mark))
        parts = [
            releases.read("period_sums").join(moved, "agent_id", "left_anti"),
            summed(fresh.join(moved, "agent_id", "left_anti")),
        ]
        if moved.limit(1).count():
            parts.append(summed(known.join(moved, "agent_id", "left_semi")))
    run = releases.begin()
    sums = run.write("period_sums", m.add_sums(reduce(DataFrame.unionByName, parts)))
    stored_periods = run.write("target_periods", periods)
    run.write("sales_dashboard", m.assemble_dashboard(agents, stored_periods, sums))
    run.publish(ts_text(until))
    return releases.read("sales_dashboard")


def ts_text(value: _dt.datetime) -> str:
    """An instant as text that sorts by time."""
    return value.isoformat(sep=" ", timespec="microseconds")


def _sort_out_parent(rows: DataFrame, spec) -> DataFrame:
    """``reason`` in one word: null, length or not_unique."""
    kind = F.substring_index("reason", ":", 1)
    reason = F.when(kind == "not_null", "null").when(kind.isin("unique", "primary_key"), "not_unique").otherwise(kind)
    return q.with_reason(rows, spec).withColumn("reason", reason)


def _sort_out_targets(targets: DataFrame, agents: DataFrame) -> DataFrame:
    """Targets with a reason; of one agent's targets for one date the largest stays."""
    known = agents.select("agent_id", F.lit(True).alias("known"))
    missing = F.greatest(*[F.col(c).isNull() for c in SALES_TARGETS.not_null])
    reason = (
        F.when(missing, "null").when(F.col("known").isNull(), "unknown_agent").when(q.not_first_of_january(F.col("target_year")), "not_first_of_january")
    )
    rows = targets.join(known, "agent_id", "left").withColumn("reason", reason)
    largest = Window.partitionBy("agent_id", "target_year", "reason").orderBy(F.desc("target_amount"))
    later = F.when(F.row_number().over(largest) > 1, "not_unique")
    return rows.select(*SALES_TARGETS.columns, F.coalesce("reason", F.when(F.col("reason").isNull(), later)).alias("reason"))


def _sort_out_sales(sales: DataFrame, agents: DataFrame, products: DataFrame) -> DataFrame:
    """Sales with a reason; a sale's first delivery stays unless other sales share its key."""
    checked = ing.row_rejections(sales, agents, products)
    valid = checked.where("reason IS NULL")
    deliveries = Window.partitionBy(*ing.SALE_KEY, "quantity", "unit_price").orderBy("recorded_at")
    numbered = valid.withColumn("delivery", F.row_number().over(deliveries))
    sales_of_key = F.sum(F.when(F.col("delivery") == 1, 1)).over(Window.partitionBy(*ing.SALE_KEY))
    reason = F.when(F.col("delivery") > 1, "copy").when(sales_of_key > 1, "key_clash")
    return checked.where("reason IS NOT NULL").unionByName(
        numbered.select(*AGENT_SALES.columns, reason.alias("reason"))
    )


def load_with_reasons(releases: Releases, tables: dict[str, DataFrame]) -> DataFrame:
    """Store every row that keeps the constraints, parents first, and the others with their reason.

    Returns rows per table and outcome.  Raises, and publishes nothing, if the audit still
    finds a violation in what would be stored.
    """
    run = releases.begin()
    stored: dict[str, DataFrame] = {}
    counts = []
    for name in LOAD_ORDER:
        if name == "agents" or name == "products":
            rows = _sort_out_parent(tables[name], AGENTS if name == "agents" else PRODUCTS)
        elif name == "sales_targets":
            rows = _sort_out_targets(tables[name], stored["agents"])
        else:
            rows = _sort_out_sales(tables[name], stored["agents"], stored["products"])
        judged = run.write(f"{name}_judged", rows)
        stored[name] = run.write(name, judged.where("reason IS NULL").drop("reason"))
        run.write(f"{name}_quarantine", judged.where("reason IS NOT NULL"))
        outcome = F.coalesce("reason", F.lit("stored")).alias("outcome")
        counts.append(judged.groupBy(F.lit(name).alias("table_name"), outcome).agg(F.count("*").alias("rows")))
    broken = q.constraint_audit(stored).where("violations > 0").collect()
    if broken:
        raise RuntimeError(f"rows to be stored break constraints: {broken}")
    run.write("outcomes", reduce(DataFrame.unionByName, counts).coalesce(1))
    run.publish()
    return releases.read("outcomes")


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of the four tables; rows per table and outcome."""
    t = load_tables(spark, data_dir)
    releases = Releases(spark, store_root(spark, "load_with_quarantine"))
    return load_with_reasons(releases, {name: getattr(t, name) for name in LOAD_ORDER})


DASHBOARD_REFRESH_SQL = KPI_DASHBOARD_SQL.replace("FROM agent_sales s", f"FROM ({SALES_INGEST_SQL}) s")

LOAD_WITH_QUARANTINE_SQL = """
WITH a1 AS (
    SELECT *, CASE WHEN agent_id IS NULL OR first_name IS NULL OR last_name IS NULL OR user_name IS NULL OR secret IS NULL
                   THEN 'null'
                   WHEN length(first_name) > 100 OR length(last_name) > 100 OR length(user_name) > 128 OR length(secret) > 100
                   THEN 'length' END AS r
    FROM agents
),
a AS (
    SELECT agent_id, CASE WHEN r IS NOT NULL THEN r
        WHEN row_number() OVER (PARTITION BY r, lower(rtrim(user_name, ' ')) ORDER BY agent_id) > 1 THEN 'not_unique'
        ELSE 'stored' END AS outcome
    FROM a1
),
p1 AS (
    SELECT *, CASE WHEN product_id IS NULL OR sku IS NULL OR product_name IS NULL OR list_price IS NULL THEN 'null'
                   WHEN length(sku) > 30 OR length(product_name) > 100 OR coalesce(length(color), 0) > 100
                     OR coalesce(length(size), 0) > 30 THEN 'length' END AS r
    FROM products
),
p AS (
    SELECT product_id, CASE WHEN r IS NOT NULL THEN r
        WHEN row_number() OVER (PARTITION BY r, lower(rtrim(sku, ' ')) ORDER BY product_id) > 1 THEN 'not_unique'
        ELSE 'stored' END AS outcome
    FROM p1
),
t1 AS (
    SELECT *, CASE WHEN agent_id IS NULL OR target_year IS NULL OR target_amount IS NULL THEN 'null'
                   WHEN agent_id NOT IN (SELECT agent_id FROM a WHERE outcome = 'stored') THEN 'unknown_agent'
                   WHEN month(target_year) <> 1 OR day(target_year) <> 1 THEN 'not_first_of_january' END AS r
    FROM sales_targets
),
t AS (
    SELECT CASE WHEN r IS NOT NULL THEN r
        WHEN row_number() OVER (PARTITION BY r, agent_id, target_year ORDER BY target_amount DESC) > 1 THEN 'not_unique'
        ELSE 'stored' END AS outcome
    FROM t1
),
s1 AS (
    SELECT *, CASE WHEN sale_ts IS NULL OR quantity IS NULL OR unit_price IS NULL THEN 'null'
                   WHEN agent_id NOT IN (SELECT agent_id FROM a WHERE outcome = 'stored') THEN 'unknown_agent'
                   WHEN product_id NOT IN (SELECT product_id FROM p WHERE outcome = 'stored') THEN 'unknown_product' END AS r
    FROM agent_sales
),
s2 AS (
    SELECT sale_ts, agent_id, product_id, count(*) AS n FROM s1 WHERE r IS NULL
    GROUP BY sale_ts, agent_id, product_id, quantity, unit_price
),
s3 AS (SELECT count(*) AS sales, sum(n) AS n FROM s2 GROUP BY sale_ts, agent_id, product_id),
s AS (
    SELECT r AS outcome, count(*) AS n FROM s1 WHERE r IS NOT NULL GROUP BY r
    UNION ALL SELECT 'copy', sum(n - sales) FROM s3
    UNION ALL SELECT 'key_clash', sum(sales) FROM s3 WHERE sales > 1
    UNION ALL SELECT 'stored', count(*) FROM s3 WHERE sales = 1
)
SELECT 'agents' AS table_name, outcome, count(*) AS rows FROM a GROUP BY outcome
UNION ALL SELECT 'products', outcome, count(*) FROM p GROUP BY outcome
UNION ALL SELECT 'sales_targets', outcome, count(*) FROM t GROUP BY outcome
UNION ALL SELECT 'agent_sales', outcome, CAST(n AS BIGINT) FROM s WHERE n > 0
"""
