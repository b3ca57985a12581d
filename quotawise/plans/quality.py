"""Data-quality jobs: constraint checks, the audit report and coverage of the dashboard."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotawise.operators import coverage as cov
from quotawise.operators import quality as q
from quotawise.schema import AGENT_SALES, AGENTS, LOAD_ORDER, PRODUCTS, SPECS
from quotawise.sources.tables import load_tables


def source_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    t = load_tables(spark, data_dir)
    return {name: getattr(t, name) for name in LOAD_ORDER}


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per table and declared constraint, zero counts included."""
    return q.constraint_audit(source_tables(spark, data_dir))


def null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows with a NULL required column, naming the missing columns."""
    return q.null_violations(load_tables(spark, data_dir).agent_sales, AGENT_SALES.not_null)


def length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agent and product text values longer than their declared limit."""
    t = load_tables(spark, data_dir)
    return q.length_violations(t.agents, AGENTS).unionByName(q.length_violations(t.products, PRODUCTS))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales keys (time, agent, product) held by more than one row."""
    return q.key_violations(load_tables(spark, data_dir).agent_sales, AGENT_SALES.primary_key)


def folded_unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """User names and SKUs that collide once case and trailing spaces are ignored."""
    t = load_tables(spark, data_dir)
    names = q.folded_duplicates(t.agents, "user_name", "agent_id").select(
        F.lit("agents").alias("table_name"), "*"
    )
    skus = q.folded_duplicates(t.products, "sku", "product_id").select(
        F.lit("products").alias("table_name"), "*"
    )
    return names.unionByName(skus)


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """References to agents or products that do not exist, with row counts."""
    tables = source_tables(spark, data_dir)
    parts = []
    for child in ("sales_targets", "agent_sales"):
        for fk in SPECS[child].foreign_keys:
            missing = q.orphans(tables[child], fk.column, tables[fk.parent], fk.parent_column)
            parts.append(
                missing.select(
                    F.lit(child).alias("table_name"),
                    F.lit(fk.column).alias("column_name"),
                    "missing_id",
                    "rows",
                )
            )
    return reduce(DataFrame.unionByName, parts)


def target_date_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targets whose date is not 1 January."""
    targets = load_tables(spark, data_dir).sales_targets
    return q.check_violations(targets, q.not_first_of_january(F.col("target_year")))


def repeated_sale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows delivered more than once, identical in every column."""
    return q.repeated_rows(load_tables(spark, data_dir).agent_sales)


def agents_missing_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agents without any target, with their number of sales rows."""
    t = load_tables(spark, data_dir)
    return cov.agents_missing_targets(t.agents, t.sales_targets, t.agent_sales)


def unassigned_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the dashboard leaves out, by agent and reason, with their revenue."""
    t = load_tables(spark, data_dir)
    return cov.unassigned_sales(t.agents, t.products, t.sales_targets, t.agent_sales)


def late_sale_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines recorded after their period had closed, per agent and period."""
    t = load_tables(spark, data_dir)
    return cov.late_sale_arrivals(t.products, t.sales_targets, t.agent_sales)


# ---------------------------------------------------------------------------
# Plain SQL statements of the same results (DuckDB dialect), used as tests.
# ---------------------------------------------------------------------------


def _audit_sql() -> str:
    parts = []
    for name in LOAD_ORDER:
        spec = SPECS[name]
        for c in spec.not_null:
            parts.append(
                f"SELECT '{name}' AS table_name, 'not_null:{c}' AS constraint_name, "
                f"count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {name}"
            )
        for c, limit in spec.max_length.items():
            parts.append(
                f"SELECT '{name}', 'length:{c}', count(*) FILTER (WHERE length({c}) > {limit}) FROM {name}"
            )
        for c in spec.first_of_january:
            parts.append(
                f"SELECT '{name}', 'first_of_january', count(*) FILTER (WHERE {c} IS NOT NULL "
                f"AND NOT (month({c}) = 1 AND day({c}) = 1)) FROM {name}"
            )
        key = ", ".join(spec.primary_key)
        not_null_key = " AND ".join(f"{c} IS NOT NULL" for c in spec.primary_key)
        parts.append(
            f"SELECT '{name}', 'primary_key', count(*) FROM (SELECT {key} FROM {name} "
            f"WHERE {not_null_key} GROUP BY {key} HAVING count(*) > 1)"
        )
        for c in spec.folded_unique:
            parts.append(
                f"SELECT '{name}', 'unique:{c}', count(*) FROM (SELECT lower(rtrim({c}, ' ')) "
                f"FROM {name} WHERE {c} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"
            )
        for fk in spec.foreign_keys:
            parts.append(
                f"SELECT '{name}', 'foreign_key:{fk.column}', count(*) FROM {name} c "
                f"WHERE c.{fk.column} IS NOT NULL AND NOT EXISTS "
                f"(SELECT 1 FROM {fk.parent} p WHERE p.{fk.parent_column} = c.{fk.column})"
            )
    return "\nUNION ALL\n".join(parts)


CONSTRAINT_AUDIT_SQL = _audit_sql()

NULL_VIOLATIONS_SQL = """
SELECT *,
       list_concat(
           CASE WHEN sale_ts IS NULL THEN ['sale_ts'] ELSE []::VARCHAR[] END,
           CASE WHEN agent_id IS NULL THEN ['agent_id'] ELSE []::VARCHAR[] END,
           CASE WHEN product_id IS NULL THEN ['product_id'] ELSE []::VARCHAR[] END,
           CASE WHEN quantity IS NULL THEN ['quantity'] ELSE []::VARCHAR[] END,
           CASE WHEN unit_price IS NULL THEN ['unit_price'] ELSE []::VARCHAR[] END
       ) AS null_columns
FROM agent_sales
WHERE sale_ts IS NULL OR agent_id IS NULL OR product_id IS NULL
   OR quantity IS NULL OR unit_price IS NULL
"""


def _length_sql() -> str:
    parts = []
    for spec in (AGENTS, PRODUCTS):
        for c, limit in spec.max_length.items():
            parts.append(
                f"SELECT '{spec.name}' AS table_name, {spec.id_column} AS row_id, '{c}' AS column_name, "
                f"CAST(length({c}) AS INTEGER) AS length FROM {spec.name} WHERE length({c}) > {limit}"
            )
    return "\nUNION ALL\n".join(parts)


LENGTH_VIOLATIONS_SQL = _length_sql()

KEY_VIOLATIONS_SQL = """
WITH k AS (
    SELECT sale_ts, agent_id, product_id, count(*) AS copies
    FROM agent_sales
    WHERE sale_ts IS NOT NULL AND agent_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY 1, 2, 3 HAVING count(*) > 1
),
d AS (
    SELECT sale_ts, agent_id, product_id, count(*) AS distinct_rows
    FROM (SELECT DISTINCT * FROM agent_sales) GROUP BY 1, 2, 3
)
SELECT k.sale_ts, k.agent_id, k.product_id, k.copies, d.distinct_rows
FROM k JOIN d ON k.sale_ts = d.sale_ts AND k.agent_id = d.agent_id AND k.product_id = d.product_id
"""

FOLDED_UNIQUE_VIOLATIONS_SQL = """
SELECT 'agents' AS table_name, lower(rtrim(user_name, ' ')) AS folded_value, count(*) AS copies,
       list_sort(list(agent_id)) AS ids
FROM agents WHERE user_name IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'products', lower(rtrim(sku, ' ')), count(*), list_sort(list(product_id))
FROM products WHERE sku IS NOT NULL GROUP BY 2 HAVING count(*) > 1
"""

ORPHAN_ROWS_SQL = """
SELECT 'sales_targets' AS table_name, 'agent_id' AS column_name, agent_id AS missing_id, count(*) AS "rows"
FROM sales_targets WHERE agent_id IS NOT NULL AND agent_id NOT IN (SELECT agent_id FROM agents)
GROUP BY agent_id
UNION ALL
SELECT 'agent_sales', 'agent_id', agent_id, count(*)
FROM agent_sales WHERE agent_id IS NOT NULL AND agent_id NOT IN (SELECT agent_id FROM agents)
GROUP BY agent_id
UNION ALL
SELECT 'agent_sales', 'product_id', product_id, count(*)
FROM agent_sales WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
GROUP BY product_id
"""

TARGET_DATE_VIOLATIONS_SQL = """
SELECT agent_id, target_year, target_amount FROM sales_targets
WHERE target_year IS NOT NULL AND NOT (month(target_year) = 1 AND day(target_year) = 1)
"""

REPEATED_SALE_ROWS_SQL = """
SELECT sale_ts, agent_id, product_id, quantity, unit_price, recorded_at, count(*) AS copies
FROM agent_sales GROUP BY ALL HAVING count(*) > 1
"""

AGENTS_MISSING_TARGETS_SQL = """
SELECT a.agent_id, a.user_name,
       (SELECT count(*) FROM agent_sales s WHERE s.agent_id = a.agent_id) AS sales_rows
FROM agents a
WHERE NOT EXISTS (SELECT 1 FROM sales_targets t WHERE t.agent_id = a.agent_id)
"""

_PERIODS_SQL = """
SELECT agent_id, from_date,
       coalesce(lead(from_date) OVER (PARTITION BY agent_id ORDER BY from_date),
                DATE '2099-12-31') AS to_date
FROM (SELECT DISTINCT agent_id, target_year AS from_date FROM sales_targets
      WHERE agent_id IS NOT NULL AND target_year IS NOT NULL)
"""

UNASSIGNED_SALES_SQL = f"""
WITH periods AS ({_PERIODS_SQL}),
first AS (SELECT agent_id, min(from_date) AS f FROM periods GROUP BY agent_id),
r AS (
    SELECT s.agent_id, s.quantity * s.unit_price AS rev,
           CASE WHEN p.product_id IS NULL THEN 'unknown_product'
                WHEN a.agent_id IS NULL THEN 'unknown_agent'
                WHEN f.f IS NULL THEN 'no_target'
                WHEN s.sale_ts IS NULL THEN 'no_time'
                WHEN s.sale_ts < CAST(f.f AS TIMESTAMP) THEN 'before_first_period'
                WHEN s.sale_ts >= TIMESTAMP '2099-12-31 00:00:00' THEN 'on_open_end'
           END AS reason
    FROM agent_sales s
    LEFT JOIN products p ON p.product_id = s.product_id
    LEFT JOIN agents a ON a.agent_id = s.agent_id
    LEFT JOIN first f ON f.agent_id = s.agent_id
)
SELECT agent_id, reason, count(*) AS "rows", CAST(sum(rev) AS DECIMAL(35,4)) AS revenue
FROM r WHERE reason IS NOT NULL GROUP BY agent_id, reason
"""

LATE_SALE_ARRIVALS_SQL = f"""
WITH periods AS ({_PERIODS_SQL})
SELECT s.agent_id, t.from_date, count(*) AS late_rows,
       CAST(sum(s.quantity * s.unit_price) AS DECIMAL(35,4)) AS late_revenue,
       CAST(max(date_diff('day', CAST(t.to_date AS TIMESTAMP), s.recorded_at)) AS INTEGER)
           AS max_delay_days
FROM agent_sales s
JOIN products p ON p.product_id = s.product_id
JOIN periods t ON t.agent_id = s.agent_id
 AND s.sale_ts >= CAST(t.from_date AS TIMESTAMP) AND s.sale_ts < CAST(t.to_date AS TIMESTAMP)
WHERE s.recorded_at >= CAST(t.to_date AS TIMESTAMP)
GROUP BY s.agent_id, t.from_date
"""
