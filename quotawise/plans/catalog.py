"""Catalog jobs: how far under list price each product sells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotawise.operators import metrics as m
from quotawise.sources.tables import load_tables


def product_discount_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and sale year: lines, units, revenue, list value, weighted discount."""
    t = load_tables(spark, data_dir)
    return m.product_discounts(t.agent_sales, t.products)


PRODUCT_DISCOUNT_REPORT_SQL = """
WITH l AS (
    SELECT s.product_id, CAST(year(s.sale_ts) AS INTEGER) AS year, s.quantity,
           s.quantity * s.unit_price AS net, s.quantity * p.list_price AS gross
    FROM agent_sales s JOIN products p ON p.product_id = s.product_id
    WHERE s.sale_ts IS NOT NULL
)
SELECT l.product_id, p.product_name, l.year, count(*) AS lines,
       CAST(sum(l.quantity) AS DECIMAL(22,2)) AS units,
       CAST(sum(l.net) AS DECIMAL(35,4)) AS revenue,
       CAST(sum(l.gross) AS DECIMAL(35,4)) AS list_value,
       CASE WHEN sum(l.gross) <> 0
            THEN CAST(100 * sum(l.gross - l.net) AS DOUBLE) / CAST(sum(l.gross) AS DOUBLE) END
           AS discount_percent
FROM l JOIN products p ON p.product_id = l.product_id
GROUP BY l.product_id, p.product_name, l.year
"""
