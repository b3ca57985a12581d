"""Each job against an independently written SQL statement of its result (DuckDB)."""

import pytest

from quotawise.plans import catalog as cat
from quotawise.plans import details as dt
from quotawise.plans import generation as gen
from quotawise.plans import people as pp
from quotawise.plans import progress as pg
from quotawise.plans import quality as q
from quotawise.plans import targets as tg
from tests.support import assert_same_rows

CASES = [
    (dt.sales_details, dt.SALES_DETAILS_SQL),
    (dt.details_for_user, dt.DETAILS_FOR_USER_SQL),
    (dt.agent_detail_text, dt.AGENT_DETAIL_TEXT_SQL),
    (pp.derive_usernames, pp.DERIVE_USERNAMES_SQL),
    (pp.assign_ids, pp.ASSIGN_IDS_SQL),
    (pp.match_credentials, pp.MATCH_CREDENTIALS_SQL),
    (pp.failed_logins_by_user, pp.FAILED_LOGINS_BY_USER_SQL),
    (pp.suspicious_login_inputs, pp.SUSPICIOUS_LOGIN_INPUTS_SQL),
    (pp.sign_ins_after_failures, pp.SIGN_INS_AFTER_FAILURES_SQL),
    (pg.target_reached, pg.TARGET_REACHED_SQL),
    (pg.dashboard_history, pg.DASHBOARD_HISTORY_SQL),
    (pp.secret_spraying, pp.SECRET_SPRAYING_SQL),
    (pg.revenue_change_drivers, pg.REVENUE_CHANGE_DRIVERS_SQL),
    (tg.target_allocation, tg.TARGET_ALLOCATION_SQL),
    (gen.username_characters, gen.USERNAME_CHARACTERS_SQL),
    (gen.product_at_position, gen.PRODUCT_AT_POSITION_SQL),
    (gen.generate_targets, gen.GENERATE_TARGETS_SQL),
    (q.constraint_audit, q.CONSTRAINT_AUDIT_SQL),
    (q.null_violations, q.NULL_VIOLATIONS_SQL),
    (q.length_violations, q.LENGTH_VIOLATIONS_SQL),
    (q.key_violations, q.KEY_VIOLATIONS_SQL),
    (q.folded_unique_violations, q.FOLDED_UNIQUE_VIOLATIONS_SQL),
    (q.orphan_rows, q.ORPHAN_ROWS_SQL),
    (q.target_date_violations, q.TARGET_DATE_VIOLATIONS_SQL),
    (q.repeated_sale_rows, q.REPEATED_SALE_ROWS_SQL),
    (q.agents_missing_targets, q.AGENTS_MISSING_TARGETS_SQL),
    (q.unassigned_sales, q.UNASSIGNED_SALES_SQL),
    (q.late_sale_arrivals, q.LATE_SALE_ARRIVALS_SQL),
    (cat.product_discount_report, cat.PRODUCT_DISCOUNT_REPORT_SQL),
]
IDS = [job.__name__ for job, _ in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)
