"""Running revenue, the dashboard's past and the forecast on small or altered inputs."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from quotawise.functions.time import ts_literal
from quotawise.operators import forecast as fc
from quotawise.operators.credentials import sign_ins_after_failures
from quotawise.operators.metrics import daily_sums, kpi_dashboard, sales_lines
from quotawise.operators.periods import assign_days, carry_periods, target_periods
from quotawise.operators.progress import dashboard_history, target_reached
from quotawise.plans import progress as pg
from quotawise.schema import AGENT_SALES, AGENTS, LOGIN_ATTEMPTS, PRODUCTS, SALES_TARGETS
from quotawise.sources.tables import load_tables


def _tables(spark, sales, targets):
    agents = spark.createDataFrame([(i, "Bo", "Lind", f"bo{i}", "tk") for i in (1, 2)], AGENTS.schema)
    products = spark.createDataFrame([(9, "A", "Chair", None, None, D("10.00"))], PRODUCTS.schema)
    return agents, products, spark.createDataFrame(targets, SALES_TARGETS.schema), spark.createDataFrame(sales, AGENT_SALES.schema)


def _sale(day, hour, price, agent=1, year=2024):
    at = dt.datetime(year, 1, day, hour)
    return (at, agent, 9, D("1.00"), D(price), at)


def test_target_met_between_returns(spark):
    """Made-up lines: equal times count together, and a return takes revenue back under the target."""
    sales = [_sale(1, 9, 60), _sale(2, 9, 30), _sale(2, 9, 15), _sale(2, 10, -40), _sale(3, 9, 100)]
    sales += [_sale(1, 9, 120, 2), _sale(1, 9, -50, 2), (None, 2, 9, D(9), D(99), dt.datetime(2024, 1, 1))]
    targets = [(1, dt.date(2024, 1, 1), D(100)), (2, dt.date(2024, 1, 1), D(100)), (1, dt.date(2025, 1, 1), None)]
    rows = target_reached(*_tables(spark, sales, targets)).orderBy("agent_id", "from_date").collect()
    assert [(r.agent_id, r.reached_at, r.sales_at_reach) for r in rows] == [
        (1, dt.datetime(2024, 1, 2, 9), D("105.0000")),
        (1, None, None),
        (2, None, None),
    ]


@pytest.mark.parametrize("month_end", [dt.date(2021, 2, 28), dt.date(2023, 12, 31), dt.date(2026, 1, 31)])
def test_history_equals_the_dashboard_of_that_day(spark, odd_dir, month_end):
    t = load_tables(spark, odd_dir)
    until = dt.datetime.combine(month_end + dt.timedelta(days=1), dt.time())
    known = t.agent_sales.where(F.col("recorded_at") < ts_literal(until))
    shown = dashboard_history(t.agents, t.products, t.sales_targets, t.agent_sales, dt.date(2020, 1, 31), dt.date(2026, 12, 31))
    then = kpi_dashboard(t.agents, t.products, t.sales_targets, known).where(
        (F.col("from_date") <= F.lit(month_end)) & (F.lit(month_end) < F.col("to_date"))
    )
    got = {r.agent_id: (r.from_date, r.sales, r.sales_prev_year) for r in shown.where(F.col("month_end") == F.lit(month_end)).collect()}
    want = {r.agent_id: (r.from_date, r.sales or D(0), r.sales_prev_year or D(0)) for r in then.collect()}
    assert got == want and got


def test_failures_are_counted_across_days(spark):
    # Made-up attempts: three failures over three days, a sign-in, then one more pair.
    agents = spark.createDataFrame([(1, "Bo", "Lind", "bo", "tk"), (2, "Bo", "Lind", "BO ", "tk2")], AGENTS.schema)
    tried = [(1, 1, "x"), (2, 2, None), (3, 3, "y"), (4, 3, "tk"), (5, 4, "tk"), (6, 5, "z"), (7, 9, "tk"), (8, 9, "tk2")]
    rows = [(i, dt.datetime(2026, 1, day, 8), "Bo", secret) for i, day, secret in tried]
    found = sign_ins_after_failures(spark.createDataFrame(rows, LOGIN_ATTEMPTS.schema), agents).orderBy("attempt_id").collect()
    assert [(r.attempt_id, r.agent_id, r.failures, r.first_failed_at.day) for r in found] == [(4, 1, 3, 1), (7, 1, 1, 5)]


def _actual(t, year_end):
    kpi = kpi_dashboard(t.agents, t.products, t.sales_targets, t.agent_sales.where(F.col("sale_ts") < ts_literal(year_end)))
    return {(r.agent_id, r.from_date): float(r.sales or 0) for r in kpi.collect()}


@pytest.mark.parametrize("as_of", [dt.datetime(2026, 6, 15, 12), dt.datetime(2025, 3, 1), dt.datetime(2024, 10, 1)])
def test_forecasts_come_close(spark, sf_dir, as_of):
    t = load_tables(spark, sf_dir)
    rows = fc.year_end_forecast(t.agents, t.products, t.sales_targets, t.agent_sales, as_of).collect()
    actual = _actual(t, dt.datetime(as_of.year + 1, 1, 1))
    assert len({r.agent_id for r in rows}) == len(rows) > 0
    error = sum(abs(r.forecast_sales - actual[r.agent_id, r.from_date]) for r in rows)
    share = error / sum(actual[r.agent_id, r.from_date] for r in rows)
    print("forecast error", as_of, share)
    assert share <= 0.3


def test_later_rows_change_no_forecast(spark, sf_dir):
    t = load_tables(spark, sf_dir)
    as_of = dt.datetime(2026, 6, 15, 12)
    known = t.agent_sales.where(F.col("recorded_at") < ts_literal(as_of))
    args = (t.agents, t.products, t.sales_targets)
    short = fc.year_end_forecast(*args, known, as_of).collect()
    assert sorted(map(tuple, short)) == sorted(map(tuple, pg.year_end_forecast(spark, sf_dir).collect()))


def test_no_sales_give_a_forecast_of_zero(spark):
    tables = _tables(spark, [], [(1, dt.date(2024, 1, 1), D(100)), (2, dt.date(2024, 1, 1), None)])
    rows = fc.year_end_forecast(*tables, dt.datetime(2024, 5, 1)).orderBy("agent_id").collect()
    assert [(r.sales_to_date, r.forecast_sales, r.on_target) for r in rows] == [(D(0), 0.0, False), (D(0), 0.0, None)]


def test_carried_periods_equal_the_join(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    daily = daily_sums(sales_lines(t.agent_sales, t.products))
    weekly = t.agents.select("agent_id", F.explode(F.sequence(F.lit(dt.date(2021, 1, 1)), F.lit(dt.date(2024, 6, 1)), F.expr("INTERVAL 7 DAYS"))).alias("target_year"))
    for targets in (t.sales_targets, weekly.withColumn("target_amount", F.lit(D("1.00")))):
        periods = target_periods(targets)
        want = sorted(map(tuple, assign_days(daily, periods).collect()), key=str)
        assert sorted(map(tuple, carry_periods(daily, periods).collect()), key=str) == want and want
