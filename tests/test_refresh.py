"""Published tables: whole runs only, repeatable, and kept current by new sales alone."""

import datetime as dt
import tempfile
from collections import Counter
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from quotawise.functions.time import ts_literal
from quotawise.operators.metrics import kpi_dashboard
from quotawise.plans import refresh as rf
from quotawise.schema import LOAD_ORDER
from quotawise.sources.releases import Releases
from quotawise.sources.tables import load_tables
from tests.support import assert_same_rows


@pytest.fixture()
def releases(spark):
    return Releases(spark, tempfile.mkdtemp(prefix="quotawise-releases-"))


def _bag(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("job,sql", [(rf.dashboard_refresh, rf.DASHBOARD_REFRESH_SQL), (rf.load_with_quarantine, rf.LOAD_WITH_QUARANTINE_SQL)])
def test_jobs_match_sql(spark, sf_dir, odd_dir, duck, duck_odd, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)


def test_a_second_refresh_leaves_equal_tables_and_copies_change_nothing(spark, sf_dir, releases):
    t = load_tables(spark, sf_dir)
    dims = (t.agents, t.products, t.sales_targets)
    tables = ("sales_clean", "sales_quarantine", "sales_dashboard")
    rf.refresh(releases, *dims, t.agent_sales)
    first = {name: _bag(releases.read(name)) for name in tables}
    rf.refresh(releases, *dims, t.agent_sales)
    assert {name: _bag(releases.read(name)) for name in tables} == first
    again = t.agent_sales.where("product_id % 7 = 0").withColumn("recorded_at", ts_literal("2030-01-01 00:00:00"))
    assert _bag(rf.refresh(releases, *dims, t.agent_sales.union(again))) == first["sales_dashboard"]


def test_a_failed_run_leaves_the_old_tables(spark, releases):
    with pytest.raises(LookupError):
        releases.read("t")
    run = releases.begin()
    run.write("t", spark.range(3))
    run.publish()
    half = releases.begin()
    half.write("t", spark.range(9))
    with pytest.raises(Exception, match="made up"):
        half.write("u", spark.range(9).select(F.raise_error(F.lit("made up")).cast("string").alias("x")))
    assert releases.read("t").count() == 3


def test_every_row_is_stored_or_set_aside(spark, odd_dir, releases):
    t = load_tables(spark, odd_dir)
    tables = {name: getattr(t, name) for name in LOAD_ORDER}
    outcomes = rf.load_with_reasons(releases, tables)
    for name, rows in tables.items():
        total = outcomes.where(F.col("table_name") == name).agg(F.sum("rows")).first()[0]
        assert total == rows.count() == releases.read(name).count() + releases.read(f"{name}_quarantine").count()


def test_new_sales_are_added_once_and_moved_periods_summed_anew(spark, sf_dir, releases):
    t = load_tables(spark, sf_dir)
    sales, targets = t.agent_sales, t.sales_targets
    dims = (t.agents, t.products)
    early, late, end = dt.datetime(2024, 5, 3), dt.datetime(2025, 9, 9), dt.datetime(2100, 1, 1)
    rf.add_new_sales(releases, *dims, targets, sales, early)

    def full(known, goals):
        return _bag(kpi_dashboard(*dims, goals, sales.where(F.col("recorded_at") < ts_literal(known))))

    merged = _bag(rf.add_new_sales(releases, *dims, targets, sales, late))
    assert merged == full(late, targets)
    assert _bag(rf.add_new_sales(releases, *dims, targets, sales, late)) == merged
    # One agent's periods move, another one's target only changes its amount.
    moved = targets.withColumn(
        "target_year", F.when(F.col("agent_id") == 1000, F.date_add("target_year", 31)).otherwise(F.col("target_year"))
    ).withColumn("target_amount", F.when(F.col("agent_id") == 1001, D("1.00")).otherwise(F.col("target_amount")))
    # Old sales of agents whose periods stay as they were are not read again.
    unread = sales.where((F.col("agent_id") == 1000) | (F.col("recorded_at") >= ts_literal(late)))
    assert _bag(rf.add_new_sales(releases, *dims, moved, unread, end)) == full(end, moved)
