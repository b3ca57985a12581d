"""Jobs that set targets from results."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from quotawise.operators import allocation
from quotawise.plans.loads import SALES_INGEST_SQL
from quotawise.sources.tables import load_tables

YEAR = 2027
GROWTH = Decimal("1.05")


def target_allocation(spark: SparkSession, data_dir: str, *, year: int = YEAR, growth: Decimal = GROWTH) -> DataFrame:
    """Next year's targets: one goal shared in proportion to this year's accepted sales."""
    t = load_tables(spark, data_dir)
    base = allocation.year_sales(t.agents, t.products, t.agent_sales, year - 1)
    return allocation.allocate_targets(base, year, growth)


TARGET_ALLOCATION_SQL = f"""
WITH accepted AS ({SALES_INGEST_SQL}),
base AS (
    SELECT a.agent_id,
           CAST(greatest(coalesce(sum(s.quantity * s.unit_price), 0), 0) * 10000 AS HUGEINT) AS steps
    FROM agents a LEFT JOIN accepted s ON s.agent_id = a.agent_id AND year(s.sale_ts) = 2026
    GROUP BY a.agent_id
),
goal AS (SELECT CAST(sum(steps) AS HUGEINT) AS total, CAST(sum(steps) AS HUGEINT) * 105 // 1000000 AS goal FROM base),
shares AS (
    SELECT agent_id, steps, goal, CASE WHEN total = 0 THEN 0 ELSE steps * goal // total END AS whole,
           CASE WHEN total = 0 THEN 0 ELSE steps * goal % total END AS lost
    FROM base, goal
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY lost DESC, agent_id) AS place, goal - sum(whole) OVER () AS missing FROM shares
)
SELECT agent_id, DATE '2027-01-01' AS target_year, CAST(steps / 10000::DECIMAL(5,0) AS DECIMAL(35,4)) AS base_sales,
       CAST(whole + CASE WHEN place <= missing THEN 1 ELSE 0 END AS DECIMAL(20,2)) AS target_amount
FROM ranked
"""
