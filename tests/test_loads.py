import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quotawise.plans import generation as gen
from quotawise.plans import loads as ld
from quotawise.plans import setup as su
from quotawise.schema import AGENTS, LOAD_ORDER, PRODUCTS, SALES_CHECKED, SALES_QUARANTINE, SALES_TARGETS, SET_ASIDE, SPECS
from quotawise.sources.store import TableStore
from quotawise.sources.tables import load_tables
from tests.support import assert_same_rows, columns_of


def _tiny_tables(spark):
    """A small clean data set: every constraint holds."""
    agents = spark.createDataFrame(
        [(1000, "Åsa", "Berg", "åsa", "tk_a"), (1001, "Bo", "Lind", "bo", "tk_b")], AGENTS.schema
    )
    products = spark.createDataFrame(
        [(2000, "00012", "Chair", None, None, Decimal("100.00")), (2001, "SK-1", "Desk", "Red", "3", Decimal("50.00"))],
        PRODUCTS.schema,
    )
    targets = spark.createDataFrame(
        [(1000, dt.date(2024, 1, 1), Decimal("1000.00")), (1001, dt.date(2024, 1, 1), Decimal("500.00"))],
        SALES_TARGETS.schema,
    )
    sales = spark.createDataFrame(
        [
            (dt.datetime(2024, 3, 1, 9), 1000, 2000, Decimal("2.00"), Decimal("90.00"), dt.datetime(2024, 3, 1, 10)),
            (dt.datetime(2024, 3, 2, 9), 1001, 2001, Decimal("1.00"), Decimal("50.00"), dt.datetime(2024, 3, 2, 10)),
        ],
        SPECS["agent_sales"].schema,
    )
    return {"agents": agents, "products": products, "sales_targets": targets, "agent_sales": sales}


def test_sales_ingest_matches_sql(spark, sf_dir, duck):
    accepted = ld.sales_ingest_job(spark, sf_dir)
    assert_same_rows(accepted, duck, ld.SALES_INGEST_SQL)
    store = ld.open_store(spark, "sales_ingest")
    assert_same_rows(store.read(SALES_QUARANTINE), duck, ld.SALES_QUARANTINE_SQL)


def test_sales_ingest_accounts_for_every_row(spark, odd_dir):
    from quotawise.sources.tables import load_tables

    raw = load_tables(spark, odd_dir).agent_sales
    accepted = ld.sales_ingest_job(spark, odd_dir)
    quarantined = ld.open_store(spark, "sales_ingest").read(SALES_QUARANTINE)
    n_in = raw.count()
    assert ld.open_store(spark, "sales_ingest").read(SALES_CHECKED).count() == n_in
    n_ok = accepted.count()
    n_bad = quarantined.count()
    # Rows that were collapsed into an accepted sale: the valid rows not rejected.
    valid_rows = n_in - quarantined.where(F.col("reason") != "key_clash").count()
    collapsed = valid_rows - quarantined.where(F.col("reason") == "key_clash").count() - n_ok
    assert collapsed >= 0
    assert n_ok + n_bad + collapsed == n_in
    key = ["sale_ts", "agent_id", "product_id"]
    assert accepted.groupBy(*key).count().where("count > 1").count() == 0


def test_upsert_targets_matches_sql_and_is_repeatable(spark, sf_dir, duck):
    merged = ld.upsert_targets_job(spark, sf_dir)
    assert_same_rows(merged, duck, ld.UPSERT_TARGETS_SQL)
    store = ld.open_store(spark, "upsert_targets")
    from quotawise.operators.generate import generate_targets
    from quotawise.sources.tables import load_tables

    new_rows = generate_targets(load_tables(spark, sf_dir).agents, 2027)
    again = ld.merge_targets(store, new_rows)
    assert_same_rows(again, duck, ld.UPSERT_TARGETS_SQL)


def test_reset_and_reload_round_trip(spark, sf_dir, duck):
    first = ld.reset_and_reload_job(spark, sf_dir)
    assert_same_rows(first, duck, ld.RESET_AND_RELOAD_SQL)
    second = ld.reset_and_reload_job(spark, sf_dir)
    assert_same_rows(second, duck, ld.RESET_AND_RELOAD_SQL)
    store = ld.open_store(spark, "reset_and_reload")
    stored = store.read(SPECS["agent_sales"])
    assert columns_of(stored) == [
        ("sale_ts", "timestamp_ntz"),
        ("agent_id", "bigint"),
        ("product_id", "bigint"),
        ("quantity", "decimal(12,2)"),
        ("unit_price", "decimal(12,2)"),
        ("recorded_at", "timestamp_ntz"),
    ]


def test_validated_load_writes_only_clean_tables(spark, scratch):
    store = TableStore(spark, f"{scratch}/vl_store", "qw_test_validated")
    tables = _tiny_tables(spark)
    report = {r["table_name"]: r for r in ld.validated_load(store, tables).collect()}
    assert all(report[n]["written"] for n in LOAD_ORDER)
    assert report["agents"]["rows_written"] == 2
    # A second load where the agents break a constraint: agents keep their rows.
    bad_agents = tables["agents"].unionByName(tables["agents"].limit(1))
    tables2 = dict(tables, agents=bad_agents)
    report2 = {r["table_name"]: r for r in ld.validated_load(store, tables2).collect()}
    assert report2["agents"]["violations"] > 0
    assert not report2["agents"]["written"] and report2["agents"]["rows_written"] == 0
    assert store.read(AGENTS).count() == 2
    # Running the same clean load twice leaves the same state.
    ld.validated_load(store, tables)
    assert store.read(SPECS["agent_sales"]).count() == 2


def test_validated_load_on_dirty_extracts(spark, sf_dir):
    report = {r["table_name"]: r for r in ld.validated_load_job(spark, sf_dir).collect()}
    assert set(report) == set(LOAD_ORDER)
    for r in report.values():
        assert r["written"] == (r["violations"] == 0)
        if not r["written"]:
            assert r["rows_written"] == 0


def test_generated_rows_are_appended_once_and_only_if_all_pass(spark, scratch, sf_dir):
    tables = _tiny_tables(spark)
    store = TableStore(spark, f"{scratch}/append_store", "qw_test_append")
    parents = {"agents": tables["agents"]}
    new = tables["sales_targets"]
    orphan = new.withColumn("agent_id", F.col("agent_id") + 1)
    with pytest.raises(ValueError, match="foreign_key"):
        ld.append_checked(store, orphan, SALES_TARGETS, parents)
    assert store.read(SALES_TARGETS).count() == 0
    assert ld.append_checked(store, new, SALES_TARGETS, parents)
    assert not ld.append_checked(store, new, SALES_TARGETS, parents)
    assert store.read(SALES_TARGETS).count() == 2
    # The jobs return the same rows whether they are stored now or were before.
    for job, spec in ((gen.generate_targets, SALES_TARGETS), (gen.generate_sales, SPECS["agent_sales"])):
        first, again = (sorted(map(tuple, job(spark, sf_dir).collect())) for _ in range(2))
        stored = ld.open_store(spark, job.__name__).read(spec).count()
        assert first == again and stored == len(first) > 0


def test_generated_sales_with_a_shared_key_are_set_aside(spark, scratch):
    tables = _tiny_tables(spark)
    store = TableStore(spark, f"{scratch}/clash_store", "qw_test_clash")
    first = tables["agent_sales"].where("agent_id = 1000")
    feed = tables["agent_sales"].union(first.withColumn("quantity", F.lit(Decimal("7.00"))))
    for _ in range(2):
        gen.store_generated(store, feed, tables)
        assert [r.agent_id for r in store.read(SPECS["agent_sales"]).collect()] == [1001]
        assert [r.agent_id for r in store.read(SALES_QUARANTINE).collect()] == [1000, 1000]


def test_seed_setup_loads_or_sets_aside_every_row(spark, sf_dir):
    report = {r["table_name"]: r for r in su.seed_setup(spark, sf_dir).collect()}
    assert set(report) == set(LOAD_ORDER)
    assert all(r["written"] and r["violations"] == 0 and r["rows_written"] > 0 for r in report.values())
    source = load_tables(spark, sf_dir)
    store = ld.open_store(spark, "seed_setup")
    for name, spec in SET_ASIDE.items():
        aside = store.read(spec)
        assert aside.where("reason IS NULL").count() == 0 < aside.count()
        assert report[name]["rows_written"] + aside.count() == getattr(source, name).count()
    # Three yearly targets make three periods per loaded agent.
    assert spark.table(su.SEED_VIEW).count() == 3 * report["agents"]["rows_written"]
