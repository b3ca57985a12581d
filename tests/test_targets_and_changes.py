"""Shared goals, causes of revenue changes, and secrets tried on many accounts, on made-up rows."""

import datetime as dt
import random
from decimal import Decimal as D
from fractions import Fraction

import pytest

from quotawise.operators.allocation import allocate_targets, year_sales
from quotawise.operators.changes import revenue_change_drivers
from quotawise.operators.credentials import secret_spraying
from quotawise.schema import AGENT_SALES, AGENTS, LOGIN_ATTEMPTS, PRODUCTS, SALES_TARGETS
from quotawise.sources.tables import load_tables

BASE = "agent_id long, base_sales decimal(35,4)"


def _shared(spark, amounts, growth="1.05"):
    base = spark.createDataFrame([(i, D(a)) for i, a in enumerate(amounts)], BASE)
    rows = allocate_targets(base, 2027, D(growth)).orderBy("agent_id").collect()
    assert len(rows) == len(amounts)
    return [int(r.target_amount) for r in rows]


def test_missing_units_go_to_the_largest_remainders(spark):
    # A goal of 10 in three equal shares: the unit left over goes to the smallest id.
    assert _shared(spark, ["3.3334", "3.3334", "3.3334"], "1") == [4, 3, 3]
    assert _shared(spark, ["0", "0"]) == [0, 0]
    assert _shared(spark, []) == []


@pytest.mark.parametrize("scale", [1, 10**9])
def test_targets_add_up_and_keep_the_order(spark, scale):
    draw = random.Random(scale)
    amounts = [D(draw.choice([0, 1, 7, draw.randrange(10**9)])) * scale / 10_000 for _ in range(200)]
    got = _shared(spark, amounts)
    total = sum(map(Fraction, amounts))
    goal = int(total * Fraction("1.05"))
    assert sum(got) == goal
    assert all(0 <= Fraction(g) - (goal * Fraction(a) // total) <= 1 for g, a in zip(got, amounts))
    ordered = [g for _, g in sorted(zip(amounts, got))]
    assert ordered == sorted(got)


def test_sales_delivered_twice_change_no_target(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    once = year_sales(t.agents, t.products, t.agent_sales, 2024)
    twice = year_sales(t.agents, t.products, t.agent_sales.union(t.agent_sales), 2024)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.count() == t.agents.count()


def test_revenue_changes_are_explained(spark):
    agents = spark.createDataFrame([(1, "Bo", "Lind", "bo", "tk")], AGENTS.schema)
    products = spark.createDataFrame([(i, f"S{i}", "Chair", None, None, D(10)) for i in (1, 2, 3)], PRODUCTS.schema)
    targets = spark.createDataFrame([(a, dt.date(y, 1, 1), None) for a in (1, 5) for y in (2022, 2023, 2024, 2025)], SALES_TARGETS.schema)

    def sale(year, product, quantity, price):
        at = dt.datetime(year, 3, 1)
        return (at, 1, product, quantity and D(quantity), D(price), at)

    # Product 1 stays and is sold cheaper, 2 goes, 3 comes; a line without quantity is no line.
    lines = [sale(2022, 1, 2, 10), sale(2022, 2, 1, 9), sale(2023, 1, 3, 8), sale(2023, 3, 1, 10), sale(2023, 2, None, 9)]
    rows = revenue_change_drivers(agents, products, targets, spark.createDataFrame(lines, AGENT_SALES.schema))
    assert [tuple(map(int, r[2:])) for r in rows.orderBy("from_date").collect()] == [
        (34, 29, 10, -9, 10, -6),
        (0, 34, 0, -34, 0, 0),
        (0, 0, 0, 0, 0, 0),
    ]


def test_runs_of_one_secret_go_on_over_short_gaps(spark):
    # Made-up accounts and secrets: runs that cross stretches of days, and a gap of exactly a week.
    agents = spark.createDataFrame([(i, "A", "B", f"u{i}", "tk" if i == 3 else "own") for i in range(1, 6)], AGENTS.schema)
    start = dt.datetime(2026, 1, 7, 12)
    week = dt.timedelta(days=7)
    late = dt.timedelta(microseconds=1)
    tried = [(start, "u1", "tk"), (start + week, "U2 ", "tk"), (start + 2 * week, "u3", "tk"), (start + 2 * week, "u3", "tk")]
    tried += [(start + 3 * week + late, name, "tk") for name in ("u4", "u5", "nobody")]
    tried += [(start, name, "TK") for name in ("u1", "u1 ", "U1", None)] + [(start, f"u{i}", None) for i in range(5)]
    attempts = spark.createDataFrame([(i, *row) for i, row in enumerate(tried)], LOGIN_ATTEMPTS.schema)
    rows = secret_spraying(attempts, agents).collect()
    assert [tuple(r) for r in rows] == [(0, start, start + 2 * week, 4, 3, [3])]
    assert secret_spraying(attempts, agents, min_accounts=2).count() == 2
