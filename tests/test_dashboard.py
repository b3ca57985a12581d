import pytest

from quotawise.plans.details import details_for_user
from quotawise.plans import dashboard as d
from tests.support import assert_same_rows, columns_of

SQL_CASES = [
    (d.sales_lines, d.SALES_LINES_SQL),
    (d.target_periods, d.TARGET_PERIODS_SQL),
    (d.sale_period_assignment, d.SALE_PERIOD_ASSIGNMENT_SQL),
    (d.kpi_dashboard, d.KPI_DASHBOARD_SQL),
    (d.current_metrics, d.CURRENT_METRICS_SQL),
    (d.current_metrics_inclusive, d.CURRENT_METRICS_INCLUSIVE_SQL),
    (d.period_bands, d.PERIOD_BANDS_SQL),
    (d.band_counts, d.BAND_COUNTS_SQL),
    (d.dashboard_display_values, d.DASHBOARD_DISPLAY_VALUES_SQL),
    (d.dashboard_for_user, d.DASHBOARD_FOR_USER_SQL),
    (d.attainment_ranking, d.ATTAINMENT_RANKING_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    n = assert_same_rows(job(spark, sf_dir), duck, sql)
    assert n > 0


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)


def test_kpi_columns(spark, sf_dir):
    assert columns_of(d.kpi_dashboard(spark, sf_dir)) == [
        ("agent_id", "bigint"),
        ("user_name", "string"),
        ("first_name", "string"),
        ("last_name", "string"),
        ("from_date", "date"),
        ("to_date", "date"),
        ("target_amount", "decimal(12,2)"),
        ("sales", "decimal(35,4)"),
        ("sales_prev_year", "decimal(35,4)"),
        ("discount_percent", "double"),
    ]


def test_current_metrics_columns(spark, sf_dir):
    assert columns_of(d.current_metrics(spark, sf_dir)) == [
        ("agent_id", "bigint"),
        ("user_name", "string"),
        ("year", "int"),
        ("prev_year", "int"),
        ("target_amount", "decimal(12,2)"),
        ("sales", "decimal(35,4)"),
        ("sales_prev_year", "decimal(35,4)"),
        ("discount_percent", "double"),
        ("band", "string"),
    ]


def test_published_view_is_queryable(spark, sf_dir):
    d.kpi_dashboard(spark, sf_dir)
    n = spark.sql(f"SELECT count(*) FROM {d.DASHBOARD_VIEW}").first()[0]
    assert n == d.kpi_dashboard(spark, sf_dir).count()


def test_view_can_be_dropped(spark, sf_dir):
    d.kpi_dashboard(spark, sf_dir)
    assert d.drop_dashboard_view(spark)
    assert not d.drop_dashboard_view(spark)


def test_bound_name_is_data(spark, sf_dir):
    # Made-up injection attempt: must match nothing and raise nothing.
    attack = "x' OR '1'='1"
    assert d.dashboard_for_user(spark, sf_dir, name=attack).count() == 0
    assert details_for_user(spark, sf_dir, name=attack).count() == 0
