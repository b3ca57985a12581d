"""Ingest rules against a plain-Python statement of them, and batch replays."""

import datetime as dt
import tempfile
from collections import Counter, defaultdict
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quotawise.operators.ingest import ingest_sales
from quotawise.schema import AGENT_SALES, AGENTS, PRODUCTS
from quotawise.streaming.ingest import (
    IngestLayout,
    clean_sales,
    publish,
    published_quarantine,
    published_sales,
    quarantined_sales,
    start_sales_ingest,
)

# Made-up feed rows: few distinct values so copies and key clashes are common.
SALE = st.tuples(
    st.one_of(st.none(), st.sampled_from([dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 1, 2, 9)])),
    st.sampled_from([1, 2, 9]),
    st.sampled_from([10, 11, 99]),
    st.one_of(st.none(), st.sampled_from([D("1.00"), D("2.00")])),
    st.sampled_from([D("5.00"), D("6.00")]),
    st.sampled_from([dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)]),
)


def brute_force(rows):
    agents, products = {1, 2}, {10, 11}
    rejected, valid = [], []
    for r in rows:
        ts, agent, product, qty, price, rec = r
        if ts is None or qty is None or price is None:
            rejected.append(r + ("null",))
        elif agent not in agents:
            rejected.append(r + ("unknown_agent",))
        elif product not in products:
            rejected.append(r + ("unknown_product",))
        else:
            valid.append(r)
    sales = defaultdict(list)
    for r in valid:
        sales[r[:5]].append(r[5])
    per_key = defaultdict(set)
    for k in sales:
        per_key[k[:3]].add(k)
    accepted = []
    for key, variants in per_key.items():
        if len(variants) == 1:
            (k,) = variants
            accepted.append(k + (min(sales[k]),))
    clash_keys = {key for key, v in per_key.items() if len(v) > 1}
    rejected += [r + ("key_clash",) for r in valid if r[:3] in clash_keys]
    return Counter(accepted), Counter(rejected)


def _tables(spark):
    agents = spark.createDataFrame([(1, "a", "b", "u1", "s"), (2, "c", "d", "u2", "s")], AGENTS.schema)
    products = spark.createDataFrame(
        [(10, "p", "n", None, None, D("9.00")), (11, "q", "m", None, None, D("9.00"))], PRODUCTS.schema
    )
    return agents, products


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(SALE, max_size=30))
def test_ingest_matches_brute_force(spark, rows):
    agents, products = _tables(spark)
    feed = spark.createDataFrame(rows, AGENT_SALES.schema)
    accepted, rejected = ingest_sales(feed, agents, products)
    want_ok, want_bad = brute_force(rows)
    assert Counter(tuple(r) for r in accepted.collect()) == want_ok
    assert Counter(tuple(r) for r in rejected.collect()) == want_bad


def test_stream_restart_changes_nothing(spark):
    agents, products = _tables(spark)
    rows = [
        (dt.datetime(2024, 1, 1, 9), 1, 10, D("1.00"), D("5.00"), dt.datetime(2024, 2, 1)),
        (dt.datetime(2024, 1, 1, 9), 1, 10, D("1.00"), D("5.00"), dt.datetime(2024, 3, 1)),
        (dt.datetime(2024, 1, 2, 9), 2, 11, D("1.00"), D("5.00"), dt.datetime(2024, 2, 1)),
        (dt.datetime(2024, 1, 2, 9), 2, 11, D("2.00"), D("5.00"), dt.datetime(2024, 3, 1)),
        (None, 2, 11, D("2.00"), D("5.00"), dt.datetime(2024, 3, 1)),
    ]
    root = tempfile.mkdtemp(prefix="quotawise-ingest-")
    landing, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    layout = IngestLayout(f"{root}/log")

    def run():
        start_sales_ingest(spark, landing, agents, products, layout, checkpoint).awaitTermination()

    def state():
        return (
            Counter(map(tuple, clean_sales(spark, layout).collect())),
            Counter(map(tuple, quarantined_sales(spark, layout).collect())),
        )

    spark.createDataFrame(rows[:3], AGENT_SALES.schema).write.mode("append").parquet(landing)
    run()
    spark.createDataFrame(rows[3:], AGENT_SALES.schema).write.mode("append").parquet(landing)
    run()
    once = state()
    # Starting again with nothing new to read must not store anything twice.
    run()
    assert state() == once
    assert once == brute_force(rows)


def test_publishing_writes_only_months_with_new_rows(spark):
    agents, products = _tables(spark)
    landed = dt.datetime(2024, 6, 1)
    first = [
        (dt.datetime(2024, 1, 1, 9), 1, 10, D("1.00"), D("5.00"), landed),
        (dt.datetime(2024, 2, 1, 9), 2, 11, D("1.00"), D("5.00"), landed),
        (dt.datetime(2024, 3, 1, 9), 2, 11, D("1.00"), D("5.00"), landed),
        (None, 2, 11, D("2.00"), D("5.00"), landed),
    ]
    # A clash takes back the only accepted sale of February.
    second = [(dt.datetime(2024, 2, 1, 9), 2, 11, D("2.00"), D("5.00"), landed)]
    root = tempfile.mkdtemp(prefix="quotawise-publish-")
    layout = IngestLayout(f"{root}/log")

    def state():
        tables = published_sales(spark, layout), published_quarantine(spark, layout)
        return tuple(Counter(map(tuple, t.collect())) for t in tables)

    assert publish(spark, layout) == [] and state() == (Counter(), Counter())
    for rows, months in ((first, ["2024-01", "2024-02", "2024-03", "none"]), (second, ["2024-02"])):
        spark.createDataFrame(rows, AGENT_SALES.schema).write.mode("append").parquet(f"{root}/landing")
        start_sales_ingest(spark, f"{root}/landing", agents, products, layout, f"{root}/checkpoint").awaitTermination()
        assert publish(spark, layout) == months
        assert publish(spark, layout) == []
    assert state() == brute_force(first + second)
