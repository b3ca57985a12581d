"""Dashboard and credential streams on small tables: late rows, stops and restarts."""

import datetime as dt
import tempfile
from collections import Counter
from decimal import Decimal as D

import pytest

from quotawise.operators.credentials import match_credentials
from quotawise.operators.metrics import kpi_dashboard
from quotawise.operators.periods import target_periods
from quotawise.schema import AGENT_SALES, AGENTS, LOGIN_ATTEMPTS, PRODUCTS, SALES_TARGETS
from quotawise.streaming.credentials import start_credential_stream, stored_outcomes
from quotawise.streaming.dashboard import DashboardLayout, start_dashboard_stream, stored_dashboard, update_batch


def _dims(spark):
    agents = spark.createDataFrame(
        [(1000, "Åsa", "Berg", "åsa", "tk_a"), (1001, "Bo", "Lind", "bo", "tk_b")], AGENTS.schema
    )
    products = spark.createDataFrame(
        [(2000, "00012", "Chair", None, None, D("100.00")), (2001, "SK-1", "Desk", "Red", "3", D("50.00"))],
        PRODUCTS.schema,
    )
    targets = spark.createDataFrame(
        [
            (1000, dt.date(2024, 1, 1), D("1000.00")),
            (1000, dt.date(2025, 1, 1), D("1100.00")),
            (1001, dt.date(2024, 1, 1), D("500.00")),
        ],
        SALES_TARGETS.schema,
    )
    return agents, products, targets


def test_dashboard_stream_counts_late_sales_once(spark):
    agents, products, targets = _dims(spark)
    early = [
        (dt.datetime(2024, 3, 1, 9), 1000, 2000, D("2.00"), D("90.00"), dt.datetime(2024, 3, 1, 10)),
        (dt.datetime(2025, 2, 1, 9), 1000, 2001, D("1.00"), D("50.00"), dt.datetime(2025, 2, 1, 10)),
    ]
    late = [
        # Sold in 2024, recorded in 2025: it belongs to the closed 2024 period.
        (dt.datetime(2024, 12, 30, 9), 1000, 2001, D("4.00"), D("45.00"), dt.datetime(2025, 3, 1, 10)),
        (dt.datetime(2024, 5, 1, 9), 1001, 2000, None, D("95.00"), dt.datetime(2025, 3, 1, 11)),
    ]
    root = tempfile.mkdtemp(prefix="quotawise-dash-stream-")
    landing, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    layout = DashboardLayout(f"{root}/store")

    def run():
        start_dashboard_stream(spark, landing, agents, products, targets, layout, checkpoint).awaitTermination()

    spark.createDataFrame(early, AGENT_SALES.schema).write.mode("append").parquet(landing)
    run()
    spark.createDataFrame(late, AGENT_SALES.schema).write.mode("append").parquet(landing)
    run()
    once = Counter(map(tuple, stored_dashboard(spark, layout, agents, targets).collect()))
    run()
    assert Counter(map(tuple, stored_dashboard(spark, layout, agents, targets).collect())) == once
    all_sales = spark.createDataFrame(early + late, AGENT_SALES.schema)
    assert once == Counter(map(tuple, kpi_dashboard(agents, products, targets, all_sales).collect()))


def test_dashboard_stream_survives_a_first_batch_outside_all_periods(spark):
    agents, products, targets = _dims(spark)
    periods = target_periods(targets)
    rows = [
        (dt.datetime(2023, 3, 1, 9), 1000, 2000, D("2.00"), D("90.00"), dt.datetime(2023, 3, 1, 10)),
        (dt.datetime(2024, 3, 1, 9), 1000, 2000, D("1.00"), D("90.00"), dt.datetime(2024, 3, 1, 10)),
    ]
    first, second = (spark.createDataFrame([r], AGENT_SALES.schema) for r in rows)
    layout = DashboardLayout(tempfile.mkdtemp(prefix="quotawise-dash-batches-"))
    update_batch(first, 0, agents, products, periods, layout)
    assert all(r.sales is None for r in stored_dashboard(spark, layout, agents, targets).collect())
    # The same batch twice counts once.
    for _ in range(2):
        update_batch(second, 1, agents, products, periods, layout)
    want = Counter(map(tuple, kpi_dashboard(agents, products, targets, first.union(second)).collect()))
    assert Counter(map(tuple, stored_dashboard(spark, layout, agents, targets).collect())) == want
    with pytest.raises(RuntimeError, match="missing"):
        update_batch(second, 3, agents, products, periods, layout)


def test_credential_stream_writes_each_outcome_once(spark):
    agents, _, _ = _dims(spark)
    # Made-up login attempts.
    attempts = [
        (1, dt.datetime(2026, 1, 1, 8), "ÅSA ", "tk_a"),
        (2, dt.datetime(2026, 1, 1, 9), "bo", "wrong"),
        (3, dt.datetime(2026, 1, 2, 9), None, "tk_b"),
        (4, dt.datetime(2026, 1, 3, 9), "bo'--", "tk_b"),
    ]
    root = tempfile.mkdtemp(prefix="quotawise-cred-stream-")
    landing, checkpoint, output = f"{root}/landing", f"{root}/checkpoint", f"{root}/outcomes"

    def run():
        start_credential_stream(spark, landing, agents, output, checkpoint).awaitTermination()

    spark.createDataFrame(attempts[:2], LOGIN_ATTEMPTS.schema).write.mode("append").parquet(landing)
    run()
    spark.createDataFrame(attempts[2:], LOGIN_ATTEMPTS.schema).write.mode("append").parquet(landing)
    run()
    run()
    got = Counter(map(tuple, stored_outcomes(spark, output).collect()))
    want = Counter(
        map(tuple, match_credentials(spark.createDataFrame(attempts, LOGIN_ATTEMPTS.schema), agents).collect())
    )
    assert got == want
    assert got[(1, True, 1000, "åsa")] == 1
