"""The daily report's queries against result SQL run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from conftest import duck, sf_dir
from plantrack.operators import adherence as A
from plantrack.operators import closures as C
from plantrack.operators import reconcile as R
from plantrack.plans import report

CASES = [
    ("detect_closures", report.detect_closures, C.DETECT_CLOSURES_SQL),
    ("closure_log_for_day", report.closure_log_for_day, C.CLOSURE_LOG_FOR_DAY_SQL),
    ("closure_log_backfill", report.closure_history, C.CLOSURE_LOG_BACKFILL_SQL),
    ("normalize_plan", report.normalize_plan, R.NORMALIZE_PLAN_SQL),
    ("reconcile_plan", report.reconcile_plan, R.RECONCILE_PLAN_SQL),
    ("request_status", report.request_status, R.REQUEST_STATUS_SQL),
    ("portfolio_extracts", report.portfolio_extracts, R.PORTFOLIO_EXTRACTS_SQL),
    ("plan_dedup_losers", report.plan_dedup_losers, R.PLAN_DEDUP_LOSERS_SQL),
    ("plan_adherence_daily", report.plan_adherence_daily, A.PLAN_ADHERENCE_DAILY_SQL),
    ("plan_adherence_yearly", report.plan_adherence_yearly, A.PLAN_ADHERENCE_YEARLY_SQL),
    ("plan_adherence_monthly", report.plan_adherence_monthly, A.PLAN_ADHERENCE_MONTHLY_SQL),
    ("plan_adherence_monthly_by_year", report.plan_adherence_monthly_by_year, A.PLAN_ADHERENCE_MONTHLY_BY_YEAR_SQL),
    ("planned_volume", report.planned_volume, A.PLANNED_VOLUME_SQL),
    ("closed_volume", report.closed_volume, A.CLOSED_VOLUME_SQL),
    ("production_adherence_daily", report.production_adherence_daily, A.PRODUCTION_ADHERENCE_DAILY_SQL),
    ("production_adherence_true_ratio", report.production_adherence_true_ratio, A.PRODUCTION_ADHERENCE_TRUE_RATIO_SQL),
    ("production_adherence_total", report.production_adherence_total, A.PRODUCTION_ADHERENCE_TOTAL_SQL),
    ("production_adherence_monthly", report.production_adherence_monthly, A.PRODUCTION_ADHERENCE_MONTHLY_SQL),
    (
        "production_adherence_monthly_by_year",
        report.production_adherence_monthly_by_year,
        A.PRODUCTION_ADHERENCE_MONTHLY_BY_YEAR_SQL,
    ),
    ("plan_adherence_with_history", report.plan_adherence_with_history, A.PLAN_ADHERENCE_WITH_HISTORY_SQL),
    ("owner_plan_adherence_daily", report.owner_plan_adherence_daily, A.OWNER_PLAN_ADHERENCE_DAILY_SQL),
    ("team_plan_adherence_monthly", report.team_plan_adherence_monthly, A.TEAM_PLAN_ADHERENCE_MONTHLY_SQL),
    ("plan_adherence_rolling_7d", report.plan_adherence_rolling_7d, A.PLAN_ADHERENCE_ROLLING_7D_SQL),
    ("top_owners_by_closures_monthly", report.top_owners_by_closures_monthly, A.TOP_OWNERS_BY_CLOSURES_MONTHLY_SQL),
    ("adherence_month_pivot", report.adherence_month_pivot, A.ADHERENCE_MONTH_PIVOT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_result_sql(spark, folder, name, query, sql):
    root = sf_dir(folder)
    expected = duck(root).execute(sql)
    columns = [d[0] for d in expected.description]
    df = query(spark, root)
    assert_same_rows(df, expected.fetchall(), columns)
