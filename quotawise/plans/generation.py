"""Sample-data jobs: user-name characters, product lookup, targets and sales."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotawise.operators import generate as g
from quotawise.operators.quality import key_violations
from quotawise.plans.loads import append_checked, open_store
from quotawise.schema import AGENT_SALES, SALES_QUARANTINE, SALES_TARGETS
from quotawise.session import require_checkpoint_dir
from quotawise.sources.store import TableStore
from quotawise.sources.tables import load_tables

YEAR = 2026
SEED = 42
BASE = 50000
GROWTH = Decimal("1.05")
YEARS = 3


def username_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every code point of every user name with position and code."""
    return g.username_characters(load_tables(spark, data_dir).agents)


def product_at_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user-name character, the product at the offset given by its code."""
    t = load_tables(spark, data_dir)
    return g.product_at_position(t.agents, t.products)


def generate_targets(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    base: int = BASE,
    growth: Decimal = GROWTH,
    years: int = YEARS,
) -> DataFrame:
    """``years`` yearly targets per agent ending at ``year``.

    They are appended to the stored target table, unless a check fails.
    """
    agents = load_tables(spark, data_dir).agents
    targets = g.generate_targets(agents, year, base, growth, years)
    append_checked(open_store(spark, "generate_targets"), targets, SALES_TARGETS, {"agents": agents})
    return targets


def generate_sales(spark: SparkSession, data_dir: str, *, year: int = YEAR, seed: int = SEED) -> DataFrame:
    """Reproducible sample sales, one candidate per user-name character.

    They are appended to the stored sales table, as recorded at the time of sale.  Sales that
    share agent, product and time break its key; they are set aside in the quarantine table.
    """
    t = load_tables(spark, data_dir)
    require_checkpoint_dir(spark)
    # Checked, stored and returned: generated once.
    sales = g.generate_sales(t.agents, t.products, year, seed).checkpoint()
    feed = sales.withColumn("recorded_at", F.col("sale_ts")).select(*AGENT_SALES.columns)
    store_generated(open_store(spark, "generate_sales"), feed, {"agents": t.agents, "products": t.products})
    return sales


def store_generated(store: TableStore, feed: DataFrame, parents: dict[str, DataFrame]) -> None:
    """Append generated sales to the sales table, and those with a shared key to the quarantine."""
    key = list(AGENT_SALES.primary_key)
    shared = key_violations(feed.select(*key), key).select(*key)
    store.ensure(SALES_QUARANTINE)
    if append_checked(store, feed.join(shared, key, "left_anti"), AGENT_SALES, parents):
        clashing = feed.join(shared, key, "left_semi").withColumn("reason", F.lit("key_clash"))
        store.write(clashing, SALES_QUARANTINE, overwrite=False)


USERNAME_CHARACTERS_SQL = """
WITH n AS (
    SELECT agent_id, rtrim(user_name, ' ') AS nm FROM agents
),
e AS (
    SELECT agent_id, nm, unnest(generate_series(1, length(nm))) AS pos
    FROM n WHERE length(nm) >= 1
)
SELECT agent_id, CAST(pos AS INTEGER) AS position, substring(nm, pos, 1) AS ch,
       CAST(unicode(substring(nm, pos, 1)) AS INTEGER) AS code
FROM e
"""

PRODUCT_AT_POSITION_SQL = f"""
WITH c AS ({USERNAME_CHARACTERS_SQL}),
r AS (
    SELECT product_id, list_price, row_number() OVER (ORDER BY product_id) - 1 AS off
    FROM products
)
SELECT c.agent_id, c.position, r.product_id, r.list_price
FROM c JOIN r ON c.code = r.off
"""

GENERATE_TARGETS_SQL = """
WITH k AS (SELECT unnest(range(3)) AS k)
SELECT a.agent_id, make_date(2026 - CAST(k.k AS INTEGER), 1, 1) AS target_year,
       CAST(floor(50000 / pow(1.05, k.k)) AS DECIMAL(12,2)) AS target_amount
FROM agents a CROSS JOIN k
"""
