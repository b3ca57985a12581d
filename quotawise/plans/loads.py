"""Loading jobs: validated load, repeatable reload, ingest with quarantine, upserts.

Each job writes to a table store (a Spark SQL database of Parquet tables
under the session's warehouse folder) and returns a DataFrame describing or
reading back what it stored.  Writes happen when the job function runs; the
returned DataFrame reads the store lazily.

Parquet tables have no transactions: a table is replaced by one overwrite,
and nothing guards against two writers at once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotawise.operators import generate as g
from quotawise.operators import ingest as ing
from quotawise.operators import quality as q
from quotawise.schema import (
    LOAD_ORDER,
    SALES_CHECKED,
    SALES_CLEAN,
    SALES_QUARANTINE,
    SALES_TARGETS,
    SPECS,
    TableSpec,
)
from quotawise.session import require_checkpoint_dir, store_root
from quotawise.sources.store import TableStore, checksum, conform
from quotawise.sources.tables import load_tables

LOAD_REPORT = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("violations", T.LongType(), False),
        T.StructField("written", T.BooleanType(), False),
        T.StructField("rows_written", T.LongType(), False),
    ]
)


def open_store(spark: SparkSession, job: str) -> TableStore:
    return TableStore(spark, store_root(spark, job), f"qw_{job}")


def audit_counts(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Total violations per table (one small collect of the audit report)."""
    report = q.constraint_audit(tables).groupBy("table_name").agg(F.sum("violations").alias("v"))
    return {r["table_name"]: int(r["v"]) for r in report.collect()}


def validated_load(store: TableStore, tables: dict[str, DataFrame]) -> DataFrame:
    """Write each table that passes its audit, parents first; report per table.

    A table with violations is not written at all and keeps its earlier
    contents.  A written table is replaced by exactly the input rows.
    """
    spark = store.spark
    totals = audit_counts(tables)
    report = []
    for name in LOAD_ORDER:
        if name not in tables:
            continue
        spec = SPECS[name]
        store.ensure(spec)
        violations = totals.get(name, 0)
        rows = 0
        if violations == 0:
            store.write(tables[name], spec, overwrite=True)
            rows = store.read(spec).count()
        report.append((name, violations, violations == 0, rows))
    return spark.createDataFrame(report, LOAD_REPORT)


def validated_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the four source tables and load the clean ones into the store."""
    t = load_tables(spark, data_dir)
    tables = {name: getattr(t, name) for name in LOAD_ORDER}
    return validated_load(open_store(spark, "validated_load"), tables)


def append_checked(store: TableStore, rows: DataFrame, spec: TableSpec, parents: dict[str, DataFrame]) -> bool:
    """Append ``rows`` to a stored table if they break none of its constraints.

    Raises ValueError, and writes nothing, if they do.  Rows whose keys are in the table already,
    such as those of an earlier run, aren't written again; returns whether the rows were written.
    """
    store.ensure(spec)
    key = list(spec.primary_key)
    broken = q.audit_table(rows, spec, parents).where("violations > 0").collect()
    if broken:
        raise ValueError(f"nothing was added to {spec.name}: {[(r.constraint_name, r.violations) for r in broken]}")
    if rows.join(store.read(spec).select(key), key, "left_semi").limit(1).count():
        return False
    store.write(rows, spec, overwrite=False)
    return True


def reset_and_reload(store: TableStore, tables: dict[str, DataFrame]) -> DataFrame:
    """Drop and create the tables, clear children first, reload parents first, compare.

    Returns table_name, rows_in, rows_stored.  The read-back is compared with
    the input by row count and an order-independent checksum; a mismatch
    raises.
    """
    spark = store.spark
    specs = [SPECS[n] for n in LOAD_ORDER if n in tables]
    for spec in reversed(specs):
        store.drop(spec)
    for spec in specs:
        store.create(spec)
    for spec in reversed(specs):
        store.clear(spec)
    for spec in specs:
        store.write(tables[spec.name], spec, overwrite=False)
    rows = []
    for spec in specs:
        want = checksum(conform(tables[spec.name], spec)).first()
        got = checksum(store.read(spec)).first()
        if (want["rows"], want["hash_sum"]) != (got["rows"], got["hash_sum"]):
            raise RuntimeError(f"read-back of {spec.name} differs from its input")
        rows.append((spec.name, int(want["rows"]), int(got["rows"])))
    schema = "table_name string, rows_in bigint, rows_stored bigint"
    return spark.createDataFrame(rows, schema)


def reset_and_reload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable setup of the four tables from the extracts in ``data_dir``."""
    t = load_tables(spark, data_dir)
    tables = {name: getattr(t, name) for name in LOAD_ORDER}
    return reset_and_reload(open_store(spark, "reset_and_reload"), tables)


def sales_ingest(store: TableStore, sales: DataFrame, agents: DataFrame, products: DataFrame) -> DataFrame:
    """Write accepted sales to the clean table and rejects to the quarantine.

    The checked rows are stored first: both tables come from them, so the feed
    goes through its joins once, and keys are resolved on evenly sized files
    instead of the partitions of a join by product.
    """
    store.ensure(SALES_CHECKED)
    store.write(ing.row_rejections(sales, agents, products), SALES_CHECKED, overwrite=True)
    accepted, rejected = ing.resolve_checked(store.read(SALES_CHECKED))
    for spec in (SALES_CLEAN, SALES_QUARANTINE):
        store.ensure(spec)
    store.write(accepted, SALES_CLEAN, overwrite=True)
    store.write(rejected, SALES_QUARANTINE, overwrite=True)
    return store.read(SALES_CLEAN)


def sales_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw feed: clean sales once each, the rest quarantined with a reason."""
    t = load_tables(spark, data_dir)
    return sales_ingest(open_store(spark, "sales_ingest"), t.agent_sales, t.agents, t.products)


def merge_targets(store: TableStore, new_rows: DataFrame) -> DataFrame:
    """Upsert ``new_rows`` into the stored target table keyed by agent and year.

    Stored rows whose (agent_id, target_year) is among the new rows are
    replaced; all others stay as they are.  Merging the same rows again
    changes nothing.  The merged rows are checkpointed before the table is
    overwritten, because the overwrite reads the table it replaces.
    """
    spark = store.spark
    store.ensure(SALES_TARGETS)
    current = store.read(SALES_TARGETS)
    fresh = new_rows.select("agent_id", "target_year", "target_amount").dropDuplicates(
        ["agent_id", "target_year"]
    )
    kept = current.join(fresh.select("agent_id", "target_year"), ["agent_id", "target_year"], "left_anti")
    merged = kept.unionByName(fresh)
    require_checkpoint_dir(spark)
    merged = merged.checkpoint(eager=True)
    store.write(merged, SALES_TARGETS, overwrite=True)
    return store.read(SALES_TARGETS)


def upsert_targets_job(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = 2027,
    base: int = 50000,
    growth: Decimal = Decimal("1.05"),
    years: int = 3,
) -> DataFrame:
    """Load the target extract into the store, then merge next years' targets."""
    t = load_tables(spark, data_dir)
    store = open_store(spark, "upsert_targets")
    store.ensure(SALES_TARGETS)
    store.write(t.sales_targets, SALES_TARGETS, overwrite=True)
    new_rows = g.generate_targets(t.agents, year, base, growth, years)
    return merge_targets(store, new_rows)


# ---------------------------------------------------------------------------
# Plain SQL statements of the same results (DuckDB dialect), used as tests.
# ---------------------------------------------------------------------------

_SALES_VERDICTS_SQL = """
SELECT s.*,
       CASE WHEN s.sale_ts IS NULL OR s.quantity IS NULL OR s.unit_price IS NULL THEN 'null'
            WHEN NOT EXISTS (SELECT 1 FROM agents a WHERE a.agent_id = s.agent_id) THEN 'unknown_agent'
            WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = s.product_id)
                THEN 'unknown_product'
       END AS reason
FROM agent_sales s
"""

SALES_INGEST_SQL = f"""
WITH r AS ({_SALES_VERDICTS_SQL}),
sales AS (
    SELECT sale_ts, agent_id, product_id, quantity, unit_price, min(recorded_at) AS recorded_at
    FROM r WHERE reason IS NULL GROUP BY 1, 2, 3, 4, 5
),
single AS (
    SELECT sale_ts, agent_id, product_id FROM sales GROUP BY 1, 2, 3 HAVING count(*) = 1
)
SELECT s.sale_ts, s.agent_id, s.product_id, s.quantity, s.unit_price, s.recorded_at
FROM sales s JOIN single k
  ON s.sale_ts = k.sale_ts AND s.agent_id = k.agent_id AND s.product_id = k.product_id
"""

SALES_QUARANTINE_SQL = f"""
WITH r AS ({_SALES_VERDICTS_SQL}),
sales AS (
    SELECT sale_ts, agent_id, product_id, quantity, unit_price
    FROM r WHERE reason IS NULL GROUP BY 1, 2, 3, 4, 5
),
clash AS (
    SELECT sale_ts, agent_id, product_id FROM sales GROUP BY 1, 2, 3 HAVING count(*) > 1
)
SELECT * FROM r WHERE reason IS NOT NULL
UNION ALL
SELECT r.sale_ts, r.agent_id, r.product_id, r.quantity, r.unit_price, r.recorded_at, 'key_clash'
FROM r JOIN clash c
  ON r.sale_ts = c.sale_ts AND r.agent_id = c.agent_id AND r.product_id = c.product_id
WHERE r.reason IS NULL
"""

UPSERT_TARGETS_SQL = """
WITH fresh AS (
    SELECT a.agent_id, make_date(2027 - CAST(k.k AS INTEGER), 1, 1) AS target_year,
           CAST(floor(50000 / pow(1.05, k.k)) AS DECIMAL(12,2)) AS target_amount
    FROM agents a CROSS JOIN (SELECT unnest(range(3)) AS k) k
)
SELECT t.agent_id, t.target_year, t.target_amount FROM sales_targets t
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.agent_id = t.agent_id AND f.target_year = t.target_year)
UNION ALL
SELECT agent_id, target_year, target_amount FROM fresh
"""

RESET_AND_RELOAD_SQL = """
SELECT 'agents' AS table_name, count(*) AS rows_in, count(*) AS rows_stored FROM agents
UNION ALL SELECT 'products', count(*), count(*) FROM products
UNION ALL SELECT 'sales_targets', count(*), count(*) FROM sales_targets
UNION ALL SELECT 'agent_sales', count(*), count(*) FROM agent_sales
"""
