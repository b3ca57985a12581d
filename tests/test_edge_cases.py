"""Small hand-built tables with known answers: boundaries, gaps, NULLs, zero prices."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from quotawise.functions.text import fixed, html_escape
from quotawise.operators import credentials as cr
from quotawise.operators import details as det
from quotawise.operators import generate as gen
from quotawise.operators import identity as idn
from quotawise.operators import ingest as ing
from quotawise.operators import metrics as m
from quotawise.operators import quality as q
from quotawise.operators import statements as st
from quotawise.schema import AGENT_SALES, AGENTS, LOGIN_ATTEMPTS, PRODUCTS, SALES_TARGETS


def ts(*a):
    return dt.datetime(*a)


@pytest.fixture(scope="module")
def edge(spark):
    agents = spark.createDataFrame(
        [(1000 + i, f"First{i}", f"Last{i}", f"user{i}", f"tk_{i}") for i in range(4)], AGENTS.schema
    )
    products = spark.createDataFrame(
        [
            (2000, "A1", "Chair & <Desk>", None, None, D("100.00")),
            (2001, "A2", "Lamp", "Red", "3", D("50.00")),
            (2002, "A3", "Free sample", None, None, D("0.00")),
        ],
        PRODUCTS.schema,
    )
    targets = spark.createDataFrame(
        [
            (1000, dt.date(2022, 1, 1), D("1000")),
            (1000, dt.date(2023, 1, 1), D("1000")),
            (1000, dt.date(2024, 1, 1), D("1000")),
            (1001, dt.date(2021, 1, 1), D("500")),
            (1001, dt.date(2024, 1, 1), D("500")),
            (1002, dt.date(2024, 1, 1), D("100")),
        ],
        SALES_TARGETS.schema,
    )
    rec = ts(2030, 1, 1)
    sales = spark.createDataFrame(
        [
            (ts(2021, 12, 31, 23, 59, 59, 999000), 1000, 2000, D("1"), D("100"), rec),
            (ts(2022, 1, 1), 1000, 2000, D("10"), D("90"), rec),
            (ts(2024, 1, 1), 1000, 2000, D("5"), D("100"), rec),
            (ts(2026, 3, 1, 12), 1000, 2001, D("10"), D("50"), rec),
            (ts(2023, 6, 1, 9), 1001, 2001, D("2"), D("55"), rec),
            (ts(2099, 12, 31), 1001, 2001, D("1"), D("50"), rec),
            (ts(2024, 5, 1, 10), 1002, 2002, D("1"), D("0"), rec),
            (ts(2024, 5, 1, 10), 1003, 2000, D("1"), D("95"), rec),
        ],
        AGENT_SALES.schema,
    )
    return agents, products, targets, sales


def test_dashboard_edge_rows(edge):
    kpi = m.kpi_dashboard(*edge)
    bands = m.period_bands(kpi)
    got = {
        (r.agent_id, r.from_date): r
        for r in kpi.join(bands.select("agent_id", "from_date", "band"), ["agent_id", "from_date"]).collect()
    }
    want = [
        (1000, dt.date(2022, 1, 1), dt.date(2023, 1, 1), D("900"), D("0"), 10.0, "orange"),
        (1000, dt.date(2023, 1, 1), dt.date(2024, 1, 1), None, D("900"), None, "red"),
        (1000, dt.date(2024, 1, 1), dt.date(2099, 12, 31), D("1000"), None, 0.0, "green"),
        (1001, dt.date(2021, 1, 1), dt.date(2024, 1, 1), D("110"), D("0"), -10.0, "red"),
        (1001, dt.date(2024, 1, 1), dt.date(2099, 12, 31), None, D("110"), None, "red"),
        (1002, dt.date(2024, 1, 1), dt.date(2099, 12, 31), D("0"), D("0"), None, "red"),
    ]
    assert len(got) == len(want)
    for agent, start, end, sales, prev, disc, band in want:
        r = got[(agent, start)]
        assert r.to_date == end
        assert r.sales == sales and r.sales_prev_year == prev
        assert (r.discount_percent is None and disc is None) or r.discount_percent == pytest.approx(disc)
        assert r.band == band


def test_two_bands_without_red(edge):
    bands = m.period_bands(m.kpi_dashboard(*edge), red_below=None)
    assert {r.band for r in bands.collect()} == {"orange", "green"}


def test_period_test_at_boundary(edge):
    kpi = m.kpi_dashboard(*edge).where("agent_id = 1000")
    half_open = m.current_metrics(kpi, ts(2024, 1, 1))
    assert [r.year for r in half_open.collect()] == [2024]
    inclusive = m.current_metrics(kpi, ts(2024, 1, 1), inclusive_end=True)
    assert [r.year for r in inclusive.collect()] == [2024]
    both = m._current_rows(kpi, ts(2024, 1, 1), inclusive_end=True)
    assert both.count() == 1
    raw = kpi.where(
        (F.col("from_date").cast("timestamp_ntz") <= F.lit("2024-01-01").cast("timestamp_ntz"))
        & (F.lit("2024-01-01").cast("timestamp_ntz") <= F.col("to_date").cast("timestamp_ntz"))
    )
    assert raw.count() == 2


def test_statement_for_agent_without_sales(edge, spark):
    agents, products, targets, sales = edge
    no_sales = sales.where("agent_id <> 1001")
    kpi = m.kpi_dashboard(agents, products, targets, no_sales)
    metrics = m.current_metrics(kpi, ts(2026, 6, 15, 12))
    lines = det.sales_details(agents, products, no_sales)
    out = {r.agent_id: r for r in st.agent_statements(metrics, lines).collect()}
    assert set(out) == {1000, 1001, 1002}
    assert "<p class=\"lines\">0 sales lines" in out[1001].html
    assert "<td>Sales</td><td>0.00</td>" in out[1001].html
    assert "<td>Discount</td><td></td>" in out[1001].html
    assert "Chair &amp; &lt;Desk&gt;" in out[1000].html


def test_statement_pages_hold_every_line_once(edge):
    agents, products, targets, sales = edge
    metrics = m.current_metrics(m.kpi_dashboard(agents, products, targets, sales), ts(2026, 6, 15, 12))
    lines = det.sales_details(agents, products, sales)
    whole = {r.agent_id: r.html for r in st.agent_statements(metrics, lines).collect()}
    counts = {r.agent_id: r["count"] for r in lines.groupBy("agent_id").count().collect()}
    pages = st.agent_statements(metrics, lines, page_lines=1).orderBy("agent_id", "page_no").collect()
    joined = {}
    for r in pages:
        joined[r.agent_id] = joined.get(r.agent_id, "") + r.html
    assert joined == whole
    assert max(counts.values()) >= 3
    for agent, html in whole.items():
        assert sum(r.agent_id == agent for r in pages) == max(1, counts.get(agent, 0))
        assert html.count("<tr><td>2") == counts.get(agent, 0)


def test_derived_usernames_fold_case(spark):
    people = spark.createDataFrame(
        [(1, "Mira", "Oak", "x", "s"), (2, "MIRA", "Elm", "x", "s"), (3, "Örn", "Ash", "x", "s")],
        AGENTS.schema,
    )
    got = {r.agent_id: r.derived_user_name for r in idn.derive_usernames(people).collect()}
    assert got == {1: "mira.oak", 2: "mira.elm", 3: "örn"}
    twice = spark.createDataFrame(
        [(1, "Mira", "Oak", None, "s"), (2, "Mira", "Oak", None, "s")], AGENTS.schema
    )
    named = twice.drop("user_name").join(idn.derive_usernames(twice), "agent_id").withColumnRenamed(
        "derived_user_name", "user_name"
    )
    dups = q.folded_duplicates(named, "user_name", "agent_id").collect()
    assert [(r.folded_value, r.copies, list(r.ids)) for r in dups] == [("mira.oak", 2, [1, 2])]


def test_defaults_fill_only_absent_columns(spark):
    now = ts(2026, 6, 15, 12)
    row = (ts(2024, 1, 1), 1, 2, D("1"), D("2"), ts(2024, 1, 1))
    with_null = spark.createDataFrame([(None,) + row[1:]], AGENT_SALES.schema)
    kept = ing.apply_defaults(with_null, AGENT_SALES, now)
    assert kept.first().sale_ts is None
    assert q.null_violations(kept, AGENT_SALES.not_null).first().null_columns == ["sale_ts"]
    filled = ing.apply_defaults(with_null.drop("sale_ts"), AGENT_SALES, now)
    assert filled.columns[-1] == "sale_ts" and filled.first().sale_ts == now


def test_length_range_and_foreign_key_checks(spark):
    long_sku = "S" * 31
    products = spark.createDataFrame(
        [(1, long_sku, "n", None, None, D("1.00")), (2, "ok", "n", None, None, D("2.00"))], PRODUCTS.schema
    )
    over = q.length_violations(products, PRODUCTS).collect()
    assert [(r.row_id, r.column_name, r.length) for r in over] == [(1, "sku", 31)]
    # A price that does not fit decimal(12,2) is a type violation.
    wide = spark.createDataFrame(
        [(7, "s", "n", None, None, D("12345678901.00")), (8, "t", "n", None, None, D("10.005"))],
        "product_id bigint, sku string, product_name string, color string, size string, list_price decimal(20,3)",
    )
    assert [(r.row_id, r.column_name) for r in q.type_violations(wide, PRODUCTS).collect()] == [(7, "list_price")]
    agents = spark.createDataFrame([(1, "a", "b", "c", "d")], AGENTS.schema)
    sales = spark.createDataFrame([(ts(2024, 1, 1), 1, 9999, D("1"), D("1"), ts(2024, 1, 1))], AGENT_SALES.schema)
    targets = spark.createDataFrame(
        [(9999, dt.date(2024, 1, 1), D("1")), (1, dt.date(2024, 2, 1), D("1")), (1, None, D("1"))],
        SALES_TARGETS.schema,
    )
    assert [r.missing_id for r in q.orphans(sales, "product_id", products, "product_id").collect()] == [9999]
    assert [r.missing_id for r in q.orphans(targets, "agent_id", agents, "agent_id").collect()] == [9999]
    bad_dates = q.check_violations(targets, q.not_first_of_january(F.col("target_year"))).collect()
    assert [r.target_year for r in bad_dates] == [dt.date(2024, 2, 1)]


def test_empty_user_name_and_positions(spark):
    agents = spark.createDataFrame(
        [(1, "a", "b", "", "s"), (2, "a", "b", "   ", "s"), (3, "a", "b", " åb ", "s")], AGENTS.schema
    )
    chars = gen.username_characters(agents).orderBy("agent_id", "position").collect()
    assert [(r.agent_id, r.position, r.ch, r.code) for r in chars] == [
        (3, 1, " ", 32),
        (3, 2, "å", 229),
        (3, 3, "b", 98),
    ]


def test_lookup_by_position(spark):
    products = spark.createDataFrame(
        [(p, f"s{p}", "n", None, None, D("1.00")) for p in (30, 10, 20)], PRODUCTS.schema
    )
    ranked = {r.offset: r.product_id for r in gen.ranked_products(products).collect()}
    assert ranked == {0: 10, 1: 20, 2: 30}
    agents = spark.createDataFrame([(1, "a", "b", "\x00\x02\x03", "s")], AGENTS.schema)
    picked = gen.product_at_position(agents, products).orderBy("position").collect()
    assert [(r.position, r.product_id) for r in picked] == [(1, 10), (2, 30)]


def test_credentials_treat_quotes_as_data(spark):
    agents = spark.createDataFrame(
        [(1, "a", "b", "o'hara", "Tk_1"), (2, "a", "b", "Bo ", "tk_2"), (3, "a", "b", "bo", "tk_2")],
        AGENTS.schema,
    )
    # Made-up login attempts, including an injection-shaped name.
    attempts = spark.createDataFrame(
        [
            (1, ts(2026, 1, 1), "o'hara", "tk_1"),
            (2, ts(2026, 1, 1), "O'HARA  ", "Tk_1"),
            (3, ts(2026, 1, 1), "x' OR '1'='1", "anything"),
            (4, ts(2026, 1, 1), "BO", "tk_2"),
            (5, ts(2026, 1, 1), None, "tk_2"),
            (6, ts(2026, 1, 1), "bo", None),
        ],
        LOGIN_ATTEMPTS.schema,
    )
    got = {r.attempt_id: (r.matched, r.agent_id, r.user_name) for r in cr.match_credentials(attempts, agents).collect()}
    assert got == {
        1: (False, None, None),
        2: (True, 1, "o'hara"),
        3: (False, None, None),
        4: (True, 2, "Bo "),
        5: (False, None, None),
        6: (False, None, None),
    }
    failed = {r.agent_id: r.failed_attempts for r in cr.failed_logins_by_user(attempts, agents).collect()}
    assert failed == {1: 1, 2: 1}
    assert sorted(r.attempt_id for r in cr.matched_attempts(attempts, agents).collect()) == [2, 4]
    assert sorted(r.attempt_id for r in cr.unmatched_attempts(attempts, agents).collect()) == [1, 3, 5, 6]
    flags = {r.attempt_id: (r.in_name, r.in_secret) for r in cr.suspicious_login_inputs(attempts).collect()}
    assert flags == {1: (True, False), 2: (True, False), 3: (True, False)}


def test_text_helpers(spark):
    row = spark.sql("SELECT 'a&b&<c>' AS s, CAST(1.005 AS decimal(12,3)) AS x, CAST(1234.5 AS decimal(12,2)) AS y").select(
        html_escape("s").alias("s"), fixed("x", 2).alias("x"), fixed("y", 2).alias("y")
    ).first()
    assert (row.s, row.x, row.y) == ("a&amp;b&amp;&lt;c&gt;", "1.01", "1234.50")


def test_current_instant_defaults_to_now(edge):
    kpi = m.kpi_dashboard(*edge)
    now = m.current_metrics(kpi, None).collect()
    # Every agent with targets has an open last period, so "now" finds one per agent.
    assert sorted(r.agent_id for r in now) == [1000, 1001, 1002]
