"""Physical plans and skew behaviour of the operators."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotawise.operators.numbering import number_rows
from quotawise.plans import dashboard, details, loads, people, progress, quality
from quotawise.sources.tables import load_tables

PLAN_JOBS = [
    dashboard.kpi_dashboard,
    dashboard.current_metrics,
    dashboard.sale_period_assignment,
    details.agent_detail_text,
    details.agent_statements,
    people.match_credentials,
    people.failed_logins_by_user,
    quality.constraint_audit,
    quality.unassigned_sales,
    quality.late_sale_arrivals,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PLAN_JOBS, ids=[j.__name__ for j in PLAN_JOBS])
def test_no_cartesian_nested_loop_or_python(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{job.__name__} plan contains {bad}"


def test_dashboard_scan_prunes_columns_and_pre_aggregates(spark, sf_dir):
    df = dashboard.kpi_dashboard(spark, sf_dir)
    # The sales feed is summed per agent and period with a partial aggregate.
    assert "partial_sum" in _plan(df)
    text = df._jdf.queryExecution().simpleString()
    scan = re.search(r"agent_sales\.parquet\].*?PushedFilters: \[([^\]]*)\], ReadSchema: (struct<[^ ]*)", text)
    assert scan is not None
    pushed, schema = scan.groups()
    assert "IsNotNull(sale_ts)" in pushed
    assert schema.startswith("struct<sale_ts:timestamp_ntz,agent_id:bigint,product_id:bigint,quantity")
    assert "recorded_at" not in schema


def test_top_k_lines_use_group_limit(spark, sf_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(details.agent_detail_text(spark, sf_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("job", [details.sales_details, details.details_for_user])
def test_detail_lines_are_numbered_per_day_without_a_checkpoint(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    assert "ExistingRDD" not in plan
    assert re.search(r"row_number\(\) windowspecdefinition\(agent_id#\d+L?, day#\d+", plan)


def test_numbering_matches_row_number_with_a_hot_group(spark):
    base = spark.range(0, 20000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 97).alias("g"),
        (F.col("id") * 7919 % 1000).alias("k"),
        F.when(F.col("id") % 11 == 0, F.lit(None)).otherwise(F.col("id") % 13).alias("k2"),
        F.col("id"),
    )
    order = [F.col("k").desc_nulls_last(), F.col("k2").asc_nulls_last(), F.col("id")]
    numbered = number_rows(base, order, ["g"], name="n", num_partitions=16)
    w = Window.partitionBy("g").orderBy(*order)
    ref = numbered.withColumn("r", F.row_number().over(w))
    assert ref.where("n != r").count() == 0
    assert ref.count() == 20000
    # The hot group (a third of the rows) is spread over several range partitions.
    parts = (
        base.where("g = 1")
        .repartitionByRange(16, F.col("g"), *order)
        .select(F.spark_partition_id().alias("p"))
        .distinct()
        .count()
    )
    assert parts > 3


def test_numbering_is_independent_of_partition_count(spark, sf_dir):
    agents = load_tables(spark, sf_dir).agents.select("agent_id", "first_name", "last_name")
    order = [F.col("last_name").asc_nulls_last(), F.col("first_name").asc_nulls_last(), "agent_id"]
    a = {tuple(r) for r in number_rows(agents, order, num_partitions=3).collect()}
    b = {tuple(r) for r in number_rows(agents.repartition(5), order, num_partitions=11).collect()}
    assert a == b
    ids = sorted(r[-1] for r in a)
    assert ids == list(range(1, len(ids) + 1))


def test_periods_never_overlap_and_leave_no_gap(spark, sf_dir):
    periods = dashboard.target_periods(spark, sf_dir)
    w = Window.partitionBy("agent_id").orderBy("from_date")
    nxt = periods.withColumn("next_from", F.lead("from_date").over(w))
    assert nxt.where("next_from IS NOT NULL AND next_from != to_date").count() == 0
    assert nxt.where("next_from IS NULL AND to_date != DATE'2099-12-31'").count() == 0
    assert periods.where("to_date <= from_date").count() == 0


def test_period_revenue_sums_to_line_revenue(spark, sf_dir):
    total_kpi = dashboard.kpi_dashboard(spark, sf_dir).agg(F.sum("sales")).first()[0]
    assigned = dashboard.sale_period_assignment(spark, sf_dir)
    t = load_tables(spark, sf_dir)
    known = assigned.join(t.products.select("product_id"), "product_id", "left_semi").join(
        t.agents.select("agent_id"), "agent_id", "left_semi"
    )
    total_lines = known.agg(F.sum(F.col("quantity") * F.col("unit_price"))).first()[0]
    assert total_kpi == total_lines


def test_dashboard_does_not_depend_on_partitioning(spark, sf_dir):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = {tuple(r) for r in dashboard.kpi_dashboard(spark, sf_dir).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = {tuple(r) for r in dashboard.kpi_dashboard(spark, sf_dir).collect()}
    assert a == b


def test_ingest_plan_has_no_python(spark, sf_dir):
    t = load_tables(spark, sf_dir)
    from quotawise.operators.ingest import ingest_sales

    accepted, rejected = ingest_sales(t.agent_sales, t.agents, t.products)
    for df in (accepted, rejected):
        assert "EvalPython" not in _plan(df)
    assert loads.SALES_INGEST_SQL


def test_current_figures_cut_the_feed_in_the_scan(spark, sf_dir):
    df = dashboard.current_metrics(spark, sf_dir)
    text = df._jdf.queryExecution().simpleString()
    scan = re.search(r"agent_sales\.parquet\].*?PushedFilters: \[([^\]]*)\]", text)
    assert scan is not None and "GreaterThanOrEqual(sale_ts," in scan.group(1)
    # The cut never changes a current row: same rows as without it.
    t = load_tables(spark, sf_dir)
    from quotawise.operators import metrics as m

    uncut = m.current_metrics(
        m.kpi_dashboard(t.agents, t.products, t.sales_targets, t.agent_sales), dashboard.AS_OF
    )
    assert {tuple(r) for r in df.collect()} == {tuple(r) for r in uncut.collect()}


def _above_the_feed(df) -> list[str]:
    """The plan's operators between the scan of the sales and the result, lowest first."""
    lines = [(re.search(r"\w", x).start(), x) for x in _plan(df).splitlines() if re.search(r"\w", x)]
    at = next(i for i, (_, x) in enumerate(lines) if "agent_sales.parquet" in x)
    found, depth = [], lines[at][0]
    for indent, line in reversed(lines[:at]):
        if indent < depth:
            found.append(line)
            depth = indent
    return found


@pytest.mark.parametrize("job", [dashboard.kpi_dashboard, progress.revenue_change_drivers])
def test_sales_stream_to_their_periods(spark, sf_dir, job):
    # Sorting or grouping the sales before would hold all of a task's rows in memory.
    above = _above_the_feed(job(spark, sf_dir))
    to_join = above[: next(i for i, x in enumerate(above) if "ShuffledHashJoin" in x)]
    assert not [x for x in to_join if "Aggregate" in x or "Sort" in x]
