"""Sales detail jobs: numbered lines, per-user lookup, text blocks, statements."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from quotawise.operators import details as dt
from quotawise.operators import statements as st
from quotawise.operators.metrics import current_metrics as metrics_at
from quotawise.plans.dashboard import AS_OF, RED_BELOW, agents_named, current_kpi, stored_user_name
from quotawise.sources.tables import load_tables

MAX_LINES = 100
PAGE_LINES = 500


def sales_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """All lines of all agents with product names, numbered newest first."""
    t = load_tables(spark, data_dir)
    return dt.sales_details(t.agents, t.products, t.agent_sales)


def details_for_user(
    spark: SparkSession, data_dir: str, *, name: str | None = None, agent_id: int = 1000
) -> DataFrame:
    """All sales lines of one user, looked up by a bound user name.

    Only the agents whose name matches are numbered: the name filter runs on
    the small agent table and the sales are semi-joined to it before the
    numbering, so one user's lookup does not rank the whole feed.
    """
    if name is None:
        name = stored_user_name(spark, data_dir, agent_id)
    t = load_tables(spark, data_dir)
    chosen = agents_named(t.agents, name)
    sales = t.agent_sales.join(chosen.select("agent_id"), "agent_id", "left_semi")
    return dt.sales_details(chosen, t.products, sales)


def agent_detail_text(spark: SparkSession, data_dir: str, *, max_lines: int = MAX_LINES) -> DataFrame:
    """Per agent: number of lines and the newest ``max_lines`` lines as tab-separated text."""
    t = load_tables(spark, data_dir)
    return dt.agent_detail_text(t.agents, t.products, t.agent_sales, max_lines)


def agent_statements(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: _dt.datetime = AS_OF,
    page_lines: int = PAGE_LINES,
) -> DataFrame:
    """The rendered HTML statement of every agent with a current period, in pages."""
    t = load_tables(spark, data_dir)
    kpi = current_kpi(t.agents, t.products, t.sales_targets, t.agent_sales, as_of)
    metrics = metrics_at(kpi, as_of, red_below=RED_BELOW)
    lines = dt.sales_details(t.agents, t.products, t.agent_sales)
    return st.agent_statements(metrics, lines, page_lines=page_lines)


_DETAIL_LINES_SQL = """
SELECT s.agent_id,
       row_number() OVER (PARTITION BY s.agent_id
                          ORDER BY s.sale_ts DESC NULLS LAST, s.product_id ASC NULLS LAST,
                                   s.quantity ASC NULLS LAST, s.unit_price ASC NULLS LAST) AS line_no,
       a.user_name, s.sale_ts, p.product_name, s.quantity, s.unit_price
FROM agent_sales s
JOIN agents a ON a.agent_id = s.agent_id
JOIN products p ON p.product_id = s.product_id
"""

SALES_DETAILS_SQL = _DETAIL_LINES_SQL

DETAILS_FOR_USER_SQL = f"""
WITH d AS ({_DETAIL_LINES_SQL})
SELECT d.* FROM d
WHERE lower(rtrim(d.user_name, ' ')) =
      (SELECT lower(rtrim(user_name, ' ')) FROM agents WHERE agent_id = 1000)
"""

AGENT_DETAIL_TEXT_SQL = f"""
WITH d AS ({_DETAIL_LINES_SQL}),
l AS (
    SELECT agent_id, line_no,
           coalesce(strftime(sale_ts, '%Y-%m-%d'), '') || chr(9) ||
           coalesce(replace(replace(replace(product_name, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '')
           || chr(9) ||
           coalesce(CAST(CAST(quantity AS DECIMAL(38,1)) AS VARCHAR), '') || chr(9) ||
           coalesce(CAST(CAST(unit_price AS DECIMAL(38,2)) AS VARCHAR), '') || chr(10) AS line
    FROM d
)
SELECT agent_id, count(*) AS line_count,
       string_agg(CASE WHEN line_no <= 100 THEN line END, '' ORDER BY line_no) AS details
FROM l GROUP BY agent_id
"""
