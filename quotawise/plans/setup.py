"""The whole sample-data setup as one job.

From an agent list and a product catalog: derive every agent's user name,
set rows that break a constraint aside with the reason, give the other agents ids from 1000 and products ids from 2000 in a stated order,
generate three years of targets and one year of sales, audit all four
tables, load the ones that pass into the store (parents first) and publish
the dashboard over the stored tables as a view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotawise.operators import generate as g
from quotawise.operators import identity as idn
from quotawise.operators import metrics as m
from quotawise.operators import quality as q
from quotawise.plans.loads import open_store, validated_load
from quotawise.schema import AGENT_SALES, AGENTS, LOAD_ORDER, PRODUCTS, SALES_TARGETS, SET_ASIDE, SPECS
from quotawise.session import require_checkpoint_dir
from quotawise.sources.tables import load_tables

SEED_YEAR = 2026
SEED = 42
AGENT_IDS_FROM = 1000
PRODUCT_IDS_FROM = 2000
SEED_VIEW = "seeded_sales_dashboard"


def checked_sources(agents: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """Agents with their derived user names, and products, each with the ``reason`` to leave it out."""
    names = idn.derive_usernames(agents).dropDuplicates(["agent_id"]).select(
        F.col("agent_id").alias("named_id"), F.col("derived_user_name").alias("user_name")
    )
    people = agents.drop("user_name").join(names, F.col("agent_id").eqNullSafe(F.col("named_id")), "left")
    people = people.select(*AGENTS.columns)
    return {"agents": q.with_reason(people, AGENTS), "products": q.with_reason(products, PRODUCTS)}


def seed_tables(people: DataFrame, products: DataFrame, *, year: int, seed: int) -> dict[str, DataFrame]:
    """The four seeded tables from valid agents (with user names) and products."""
    numbered = idn.assign_ids(people, idn.agent_identity_order(), AGENT_IDS_FROM)
    seeded_agents = numbered.select(
        F.col("new_id").alias("agent_id"), "first_name", "last_name", "user_name", "secret"
    )
    catalog = idn.assign_ids(products, [F.col("product_id").asc_nulls_last()], PRODUCT_IDS_FROM)
    seeded_products = catalog.drop("product_id").withColumnRenamed("new_id", "product_id").select(
        *PRODUCTS.columns
    )
    targets = g.generate_targets(seeded_agents, year).select(*SALES_TARGETS.columns)
    # The new product ids are consecutive in id order, so each offset is known.
    offsets = seeded_products.select(
        "product_id", "list_price", (F.col("product_id") - PRODUCT_IDS_FROM).alias("offset")
    )
    sales = (
        g.generate_sales(seeded_agents, seeded_products, year, seed, ranked=offsets)
        .withColumn("recorded_at", F.col("sale_ts"))
        .select(*AGENT_SALES.columns)
    )
    return {
        "agents": seeded_agents.select(*AGENTS.columns),
        "products": seeded_products,
        "sales_targets": targets,
        "agent_sales": sales,
    }


def seed_setup(spark: SparkSession, data_dir: str, *, year: int = SEED_YEAR, seed: int = SEED) -> DataFrame:
    """Derive, generate, audit and load the sample tables; report per table."""
    t = load_tables(spark, data_dir)
    store = open_store(spark, "seed_setup")
    require_checkpoint_dir(spark)
    valid = {}
    for name, rows in checked_sources(t.agents, t.products).items():
        rows = rows.checkpoint()
        store.ensure(SET_ASIDE[name])
        store.write(rows.where("reason IS NOT NULL"), SET_ASIDE[name], overwrite=True)
        valid[name] = rows.where("reason IS NULL").drop("reason")
    tables = seed_tables(valid["agents"], valid["products"], year=year, seed=seed)
    report = validated_load(store, tables)
    stored = {name: store.read(SPECS[name]) for name in LOAD_ORDER}
    m.kpi_dashboard(
        stored["agents"], stored["products"], stored["sales_targets"], stored["agent_sales"]
    ).createOrReplaceTempView(SEED_VIEW)
    return report
