"""Jobs on how revenue built up: targets reached, and the dashboard as it was."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from quotawise.operators import changes
from quotawise.operators import forecast as fc
from quotawise.operators import progress as pr
from quotawise.plans.dashboard import AS_OF, KPI_DASHBOARD_SQL, RED_BELOW, TARGET_PERIODS_SQL
from quotawise.sources.tables import load_tables

FIRST_MONTH_END = _dt.date(2020, 1, 31)
LAST_MONTH_END = _dt.date(2026, 12, 31)


def target_reached(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each agent's running revenue first met the period's target."""
    t = load_tables(spark, data_dir)
    return pr.target_reached(t.agents, t.products, t.sales_targets, t.agent_sales)


def dashboard_history(
    spark: SparkSession,
    data_dir: str,
    *,
    first: _dt.date = FIRST_MONTH_END,
    last: _dt.date = LAST_MONTH_END,
    red_below: Decimal = RED_BELOW,
) -> DataFrame:
    """What every dashboard showed at each month end, from the sales recorded by then."""
    t = load_tables(spark, data_dir)
    return pr.dashboard_history(t.agents, t.products, t.sales_targets, t.agent_sales, first, last, red_below)


def year_end_forecast(spark: SparkSession, data_dir: str, *, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Each agent's expected revenue for the whole period, from what was known at ``as_of``."""
    t = load_tables(spark, data_dir)
    return fc.year_end_forecast(t.agents, t.products, t.sales_targets, t.agent_sales, as_of)


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each agent's revenue differs from the period before."""
    t = load_tables(spark, data_dir)
    return changes.revenue_change_drivers(t.agents, t.products, t.sales_targets, t.agent_sales)


TARGET_REACHED_SQL = f"""
WITH kpi AS ({KPI_DASHBOARD_SQL}),
moments AS (
    SELECT k.agent_id, k.from_date, k.target_amount, s.sale_ts,
           sum(sum(s.quantity * s.unit_price)) OVER (PARTITION BY k.agent_id, k.from_date ORDER BY s.sale_ts) AS running
    FROM kpi k
    JOIN agent_sales s ON s.agent_id = k.agent_id
     AND s.sale_ts >= CAST(k.from_date AS TIMESTAMP) AND s.sale_ts < CAST(k.to_date AS TIMESTAMP)
    JOIN products p ON p.product_id = s.product_id
    WHERE s.quantity * s.unit_price IS NOT NULL
    GROUP BY k.agent_id, k.from_date, k.target_amount, s.sale_ts
),
reached AS (
    SELECT agent_id, from_date, min(sale_ts) AS reached_at, arg_min(running, sale_ts) AS total
    FROM moments WHERE running >= target_amount GROUP BY agent_id, from_date
)
SELECT k.agent_id, k.from_date, k.target_amount, r.reached_at, CAST(r.total AS DECIMAL(35,4)) AS sales_at_reach
FROM kpi k LEFT JOIN reached r ON r.agent_id = k.agent_id AND r.from_date = k.from_date
"""

DASHBOARD_HISTORY_SQL = f"""
WITH periods AS ({TARGET_PERIODS_SQL}),
months AS (
    SELECT CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS month_end
    FROM (SELECT unnest(generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH)) AS m)
),
lines AS (
    SELECT t.agent_id, t.from_date, s.recorded_at,
           s.quantity * s.unit_price AS net, s.quantity * p.list_price AS gross
    FROM agent_sales s JOIN products p ON s.product_id = p.product_id
    JOIN periods t ON t.agent_id = s.agent_id
     AND s.sale_ts >= CAST(t.from_date AS TIMESTAMP) AND s.sale_ts < CAST(t.to_date AS TIMESTAMP)
),
sums AS (
    SELECT l.agent_id, l.from_date, m.month_end, sum(l.net) AS sales,
           sum(l.gross - l.net) AS markdown, sum(l.gross) AS gross
    FROM months m JOIN lines l ON l.recorded_at < CAST(m.month_end AS TIMESTAMP) + INTERVAL 1 DAY
    GROUP BY 1, 2, 3
),
numbered AS (
    SELECT *, lag(from_date) OVER (PARTITION BY agent_id ORDER BY from_date) AS prev_from FROM periods
),
shown AS (
    SELECT a.agent_id, m.month_end, a.user_name, t.from_date, t.target_amount,
           CAST(coalesce(s.sales, 0) AS DECIMAL(35,4)) AS sales,
           CAST(coalesce(p.sales, 0) AS DECIMAL(35,4)) AS sales_prev_year,
           CASE WHEN s.gross <> 0 THEN CAST(100 * s.markdown AS DOUBLE) / CAST(s.gross AS DOUBLE) END AS discount_percent
    FROM agents a JOIN numbered t ON t.agent_id = a.agent_id
    JOIN months m ON t.from_date <= m.month_end AND m.month_end < t.to_date
    LEFT JOIN sums s ON s.agent_id = t.agent_id AND s.from_date = t.from_date AND s.month_end = m.month_end
    LEFT JOIN sums p ON p.agent_id = t.agent_id AND p.from_date = t.prev_from AND p.month_end = m.month_end
)
SELECT *, CASE WHEN target_amount IS NULL THEN NULL
               WHEN sales < 0.9 * target_amount THEN 'red'
               WHEN sales >= target_amount THEN 'green' ELSE 'orange' END AS band
FROM shown
"""

REVENUE_CHANGE_DRIVERS_SQL = f"""
WITH kpi AS ({KPI_DASHBOARD_SQL}),
sums AS (
    SELECT k.agent_id, k.from_date, s.product_id,
           sum(s.quantity * s.unit_price) AS net, sum(s.quantity * p.list_price) AS gross
    FROM kpi k
    JOIN agent_sales s ON s.agent_id = k.agent_id AND s.sale_ts >= k.from_date AND s.sale_ts < k.to_date
    JOIN products p ON p.product_id = s.product_id
    WHERE s.quantity IS NOT NULL AND s.unit_price IS NOT NULL
    GROUP BY ALL
),
pairs AS (
    SELECT agent_id, from_date, lag(from_date) OVER (PARTITION BY agent_id ORDER BY from_date) AS before FROM kpi
),
moves AS (
    SELECT q.agent_id, q.from_date, s.product_id,
           max(s.net) FILTER (s.from_date = q.from_date) AS n1, max(s.gross) FILTER (s.from_date = q.from_date) AS g1,
           max(s.net) FILTER (s.from_date = q.before) AS n0, max(s.gross) FILTER (s.from_date = q.before) AS g0
    FROM pairs q LEFT JOIN sums s ON s.agent_id = q.agent_id AND (s.from_date = q.from_date OR s.from_date = q.before)
    WHERE q.before IS NOT NULL
    GROUP BY ALL
)
SELECT agent_id, from_date, coalesce(sum(n1), 0) AS sales, coalesce(sum(n0), 0) AS sales_before,
       coalesce(sum(n1) FILTER (n0 IS NULL), 0) AS gained, coalesce(-sum(n0) FILTER (n1 IS NULL), 0) AS lost,
       coalesce(sum(g1 - g0), 0) AS volume, coalesce(sum(n1 - n0 - g1 + g0), 0) AS discount
FROM moves GROUP BY agent_id, from_date
"""
