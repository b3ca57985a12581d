"""Dashboard jobs: KPI view, current figures, bands and the per-user entry points.

Every job is a function of ``(spark, data_dir)`` that reads the source tables
from ``data_dir`` and returns a lazy DataFrame.  Fixed report parameters (the
reporting instant, the red threshold) are keyword arguments with the
defaults the dashboard uses.  The ``*_SQL`` constants state the same results
in plain SQL over the five tables registered as views; the test suite runs
them on DuckDB as an independent check.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotawise.operators import metrics as m
from quotawise.operators.numbering import number_rows
from quotawise.operators.periods import assign_periods, target_periods as periods_of
from quotawise.sources.tables import load_tables

AS_OF = _dt.datetime(2026, 6, 15, 12, 0, 0)
BOUNDARY_AS_OF = _dt.datetime(2026, 1, 1, 0, 0, 0)
RED_BELOW = Decimal("0.9")
DASHBOARD_VIEW = "sales_dashboard"
CURRENT_VIEW = "current_sales_metrics"
AGENTS_VIEW = "signed_in_agents"


def sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale of a known product priced at charged (net) and list (gross) value."""
    t = load_tables(spark, data_dir)
    return m.sales_lines(t.agent_sales, t.products)


def target_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity periods built from the target table alone."""
    return periods_of(load_tables(spark, data_dir).sales_targets)


def sale_period_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale that falls in one of its agent's periods, tagged with the period start."""
    t = load_tables(spark, data_dir)
    return assign_periods(t.agent_sales, periods_of(t.sales_targets))


def kpi_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard view for every agent and period, published as a temp view.

    SQL users can query it as ``sales_dashboard`` in the same session.
    """
    t = load_tables(spark, data_dir)
    kpi = m.kpi_dashboard(t.agents, t.products, t.sales_targets, t.agent_sales)
    kpi.createOrReplaceTempView(DASHBOARD_VIEW)
    return spark.table(DASHBOARD_VIEW)


def drop_dashboard_view(spark: SparkSession) -> bool:
    """Remove the published dashboard view; True when it existed."""
    return spark.catalog.dropTempView(DASHBOARD_VIEW)


def _kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return m.kpi_dashboard(t.agents, t.products, t.sales_targets, t.agent_sales)


def current_kpi(
    agents: DataFrame,
    products: DataFrame,
    targets: DataFrame,
    sales: DataFrame,
    as_of: _dt.datetime,
    *,
    inclusive_end: bool = False,
) -> DataFrame:
    """Dashboard rows good for current figures at ``as_of``: the feed is cut at
    the earliest day those figures depend on before it is aggregated."""
    start = m.earliest_needed_start(targets, as_of, inclusive_end=inclusive_end)
    return m.kpi_dashboard(agents, products, targets, m.sales_from(sales, start))


def current_metrics(
    spark: SparkSession, data_dir: str, *, as_of: _dt.datetime = AS_OF, red_below: Decimal = RED_BELOW
) -> DataFrame:
    """Each agent's period at ``as_of`` (half-open test) with zero-filled sales and band."""
    t = load_tables(spark, data_dir)
    kpi = current_kpi(t.agents, t.products, t.sales_targets, t.agent_sales, as_of)
    return m.current_metrics(kpi, as_of, red_below=red_below)


def current_metrics_inclusive(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: _dt.datetime = BOUNDARY_AS_OF,
    red_below: Decimal = RED_BELOW,
) -> DataFrame:
    """Current metrics with the closed period test; the later period wins at a boundary."""
    t = load_tables(spark, data_dir)
    kpi = current_kpi(
        t.agents, t.products, t.sales_targets, t.agent_sales, as_of, inclusive_end=True
    )
    return m.current_metrics(kpi, as_of, red_below=red_below, inclusive_end=True)


def period_bands(spark: SparkSession, data_dir: str, *, red_below: Decimal = RED_BELOW) -> DataFrame:
    """Attainment and band for every period of every agent."""
    return m.period_bands(_kpi(spark, data_dir), red_below)


def band_counts(spark: SparkSession, data_dir: str, *, red_below: Decimal = RED_BELOW) -> DataFrame:
    """Number of periods and agents per start year and band."""
    return m.band_counts(m.period_bands(_kpi(spark, data_dir), red_below))


def dashboard_display_values(
    spark: SparkSession, data_dir: str, *, as_of: _dt.datetime = AS_OF
) -> DataFrame:
    """Current headline figures as display text."""
    return m.display_values(current_metrics(spark, data_dir, as_of=as_of))


def stored_user_name(spark: SparkSession, data_dir: str, agent_id: int) -> str | None:
    """The stored user name of one agent (a single value, looked up by id)."""
    row = (
        load_tables(spark, data_dir)
        .agents.where(F.col("agent_id") == agent_id)
        .select("user_name")
        .limit(1)
        .collect()
    )
    return row[0][0] if row else None


def dashboard_for_user(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str | None = None,
    agent_id: int = 1000,
    as_of: _dt.datetime = AS_OF,
) -> DataFrame:
    """Dashboard figures for one signed-in user, looked up by user name.

    Without ``name`` the job signs in as the stored user name of
    ``agent_id`` (the busiest agent by default).
    """
    if name is None:
        name = stored_user_name(spark, data_dir, agent_id)
    t = load_tables(spark, data_dir)
    chosen = agents_named(t.agents, name).select("agent_id")
    kpi = current_kpi(
        t.agents.join(chosen, "agent_id", "left_semi"),
        t.products,
        t.sales_targets.join(chosen, "agent_id", "left_semi"),
        t.agent_sales.join(chosen, "agent_id", "left_semi"),
        as_of,
    )
    return m.current_metrics(kpi, as_of, red_below=RED_BELOW)


def agents_named(agents: DataFrame, name: str | None) -> DataFrame:
    """Agents whose folded user name equals ``name``, given as a bound SQL parameter.

    Quotes or SQL text in ``name`` are data: the statement text is fixed.
    """
    spark = agents.sparkSession
    agents.createOrReplaceTempView(AGENTS_VIEW)
    return spark.sql(
        f"SELECT * FROM {AGENTS_VIEW} WHERE lower(rtrim(user_name)) = lower(rtrim(:name))",
        args={"name": name},
    )


# ---------------------------------------------------------------------------
# Plain SQL statements of the same results (DuckDB dialect), used as tests.
# ---------------------------------------------------------------------------

TARGET_PERIODS_SQL = """
WITH starts AS (
    SELECT agent_id, target_year AS from_date, max(target_amount) AS target_amount
    FROM sales_targets
    WHERE agent_id IS NOT NULL AND target_year IS NOT NULL
    GROUP BY agent_id, target_year
)
SELECT agent_id, from_date,
       coalesce(lead(from_date) OVER (PARTITION BY agent_id ORDER BY from_date),
                DATE '2099-12-31') AS to_date,
       target_amount
FROM starts
"""

SALES_LINES_SQL = """
SELECT s.sale_ts, s.agent_id, s.product_id, s.quantity, s.unit_price, p.list_price,
       CAST(s.quantity * s.unit_price AS DECIMAL(25,4)) AS net,
       CAST(s.quantity * p.list_price AS DECIMAL(25,4)) AS gross
FROM agent_sales s JOIN products p ON s.product_id = p.product_id
"""

SALE_PERIOD_ASSIGNMENT_SQL = f"""
WITH periods AS ({TARGET_PERIODS_SQL})
SELECT s.*, t.from_date
FROM agent_sales s JOIN periods t
  ON s.agent_id = t.agent_id
 AND s.sale_ts >= CAST(t.from_date AS TIMESTAMP) AND s.sale_ts < CAST(t.to_date AS TIMESTAMP)
"""

KPI_DASHBOARD_SQL = f"""
WITH periods AS ({TARGET_PERIODS_SQL}),
lines AS (
    SELECT s.agent_id, s.sale_ts,
           s.quantity * s.unit_price AS net, s.quantity * p.list_price AS gross
    FROM agent_sales s JOIN products p ON s.product_id = p.product_id
),
sums AS (
    SELECT t.agent_id, t.from_date, sum(l.net) AS sales,
           sum(l.gross - l.net) AS markdown, sum(l.gross) AS gross
    FROM periods t JOIN lines l
      ON l.agent_id = t.agent_id
     AND l.sale_ts >= CAST(t.from_date AS TIMESTAMP) AND l.sale_ts < CAST(t.to_date AS TIMESTAMP)
    GROUP BY t.agent_id, t.from_date
)
SELECT a.agent_id, a.user_name, a.first_name, a.last_name, t.from_date, t.to_date, t.target_amount,
       CAST(s.sales AS DECIMAL(35,4)) AS sales,
       CAST(lag(s.sales, 1, 0) OVER (PARTITION BY a.agent_id ORDER BY t.from_date) AS DECIMAL(35,4))
           AS sales_prev_year,
       CASE WHEN s.gross <> 0 THEN CAST(100 * s.markdown AS DOUBLE) / CAST(s.gross AS DOUBLE) END
           AS discount_percent
FROM agents a
JOIN periods t ON a.agent_id = t.agent_id
LEFT JOIN sums s ON s.agent_id = t.agent_id AND s.from_date = t.from_date
"""


def _current_sql(as_of: str, inclusive: bool) -> str:
    end_test = f"TIMESTAMP '{as_of}' <= CAST(to_date AS TIMESTAMP)" if inclusive else (
        f"TIMESTAMP '{as_of}' < CAST(to_date AS TIMESTAMP)"
    )
    return f"""
WITH kpi AS ({KPI_DASHBOARD_SQL}),
cur AS (
    SELECT *, row_number() OVER (PARTITION BY agent_id ORDER BY from_date DESC) AS pick
    FROM kpi
    WHERE CAST(from_date AS TIMESTAMP) <= TIMESTAMP '{as_of}' AND {end_test}
)
SELECT agent_id, user_name,
       CAST(year(from_date) AS INTEGER) AS year, CAST(year(from_date) - 1 AS INTEGER) AS prev_year,
       target_amount,
       CAST(coalesce(sales, 0) AS DECIMAL(35,4)) AS sales,
       CAST(coalesce(sales_prev_year, 0) AS DECIMAL(35,4)) AS sales_prev_year,
       discount_percent,
       CASE WHEN target_amount IS NULL THEN NULL
            WHEN coalesce(sales, 0) < 0.9 * target_amount THEN 'red'
            WHEN coalesce(sales, 0) >= target_amount THEN 'green'
            ELSE 'orange' END AS band
FROM cur WHERE pick = 1
"""


CURRENT_METRICS_SQL = _current_sql("2026-06-15 12:00:00", inclusive=False)
CURRENT_METRICS_INCLUSIVE_SQL = _current_sql("2026-01-01 00:00:00", inclusive=True)

PERIOD_BANDS_SQL = f"""
WITH kpi AS ({KPI_DASHBOARD_SQL})
SELECT agent_id, from_date, CAST(coalesce(sales, 0) AS DECIMAL(35,4)) AS sales, target_amount,
       CASE WHEN target_amount <> 0
            THEN CAST(coalesce(sales, 0) AS DOUBLE) / CAST(target_amount AS DOUBLE) END AS attainment,
       CASE WHEN target_amount IS NULL THEN NULL
            WHEN coalesce(sales, 0) < 0.9 * target_amount THEN 'red'
            WHEN coalesce(sales, 0) >= target_amount THEN 'green'
            ELSE 'orange' END AS band
FROM kpi
"""

BAND_COUNTS_SQL = f"""
WITH b AS ({PERIOD_BANDS_SQL})
SELECT CAST(year(from_date) AS INTEGER) AS year, band,
       count(*) AS periods, count(DISTINCT agent_id) AS agents
FROM b GROUP BY 1, 2
"""

DASHBOARD_DISPLAY_VALUES_SQL = f"""
WITH c AS ({CURRENT_METRICS_SQL})
SELECT agent_id, CAST(year AS VARCHAR) AS year_text, CAST(prev_year AS VARCHAR) AS prev_year_text,
       CAST(round(sales, 2) AS VARCHAR) AS sales_text,
       CAST(round(sales_prev_year, 2) AS VARCHAR) AS prev_sales_text,
       coalesce(CAST(target_amount AS VARCHAR), '') AS target_text,
       CASE WHEN discount_percent IS NULL THEN ''
            ELSE CAST(CAST(discount_percent AS DECIMAL(38,2)) AS VARCHAR) || '%' END AS discount_text,
       band
FROM c
"""

DASHBOARD_FOR_USER_SQL = f"""
WITH c AS ({CURRENT_METRICS_SQL})
SELECT c.* FROM c
WHERE lower(rtrim(c.user_name, ' ')) =
      (SELECT lower(rtrim(user_name, ' ')) FROM agents WHERE agent_id = 1000)
"""


def attainment_ranking(spark: SparkSession, data_dir: str, *, red_below: Decimal = RED_BELOW) -> DataFrame:
    """Agents ranked within each period start year by target attainment.

    rank 1 is the highest attainment; periods without a target attainment
    come last; ties go to the smaller agent_id.  A year holds every agent,
    so the ranking uses the skew-safe numbering rather than one window task
    per year.
    """
    bands = m.period_bands(_kpi(spark, data_dir), red_below)
    rows = bands.select(
        F.year("from_date").alias("year"), "agent_id", "from_date", "attainment", "band"
    )
    order = [F.col("attainment").desc_nulls_last(), F.col("agent_id").asc_nulls_last(), F.col("from_date")]
    return number_rows(rows, order, ["year"], name="rank")


ATTAINMENT_RANKING_SQL = f"""
WITH b AS ({PERIOD_BANDS_SQL})
SELECT CAST(year(from_date) AS INTEGER) AS year, agent_id, from_date, attainment, band,
       row_number() OVER (PARTITION BY year(from_date)
                          ORDER BY attainment DESC NULLS LAST, agent_id, from_date) AS rank
FROM b
"""
