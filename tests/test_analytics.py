"""Backlog, follow-up, stock and closure-history queries against result SQL in DuckDB."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from conftest import duck, sf_dir
from plantrack.operators import backlog as B
from plantrack.operators import closure_analytics as CA
from plantrack.operators import case_history as CH
from plantrack.operators import followups as FU
from plantrack.operators import plan_misses as M
from plantrack.operators import restatement as RS
from plantrack.operators import snapshot_flow as SF
from plantrack.operators import stock as ST
from plantrack.operators import stock_settlements as SS
from plantrack.operators import survival as SU
from plantrack.operators import versions as VH
from plantrack.plans import analytics, backlog_jobs, report

CASES = [
    ("backlog_daily_size", analytics.backlog_daily_size, B.BACKLOG_DAILY_SIZE_SQL),
    ("backlog_overdue_daily", analytics.backlog_overdue_daily, B.BACKLOG_OVERDUE_DAILY_SQL),
    ("backlog_age_profile", analytics.backlog_age_profile, B.BACKLOG_AGE_PROFILE_SQL),
    ("backlog_change_day_over_day", analytics.backlog_change_day_over_day, B.BACKLOG_CHANGE_DAY_OVER_DAY_SQL),
    ("backlog_rollup_cube", analytics.backlog_rollup_cube, B.BACKLOG_ROLLUP_CUBE_SQL),
    ("case_lifecycle", analytics.case_lifecycle, B.CASE_LIFECYCLE_SQL),
    ("claim_case_counts", analytics.claim_case_counts, B.CLAIM_CASE_COUNTS_SQL),
    ("owner_workload_daily", analytics.owner_workload_daily, B.OWNER_WORKLOAD_DAILY_SQL),
    ("request_phase_dwell", analytics.request_phase_dwell, B.REQUEST_PHASE_DWELL_SQL),
    ("reopened_requests", analytics.reopened_requests, B.REOPENED_REQUESTS_SQL),
    ("duplicate_snapshot_rows", analytics.duplicate_snapshot_rows, B.DUPLICATE_SNAPSHOT_ROWS_SQL),
    ("repeated_case_keys", analytics.repeated_case_keys, B.REPEATED_CASE_KEYS_SQL),
    ("late_snapshot_loads", analytics.late_snapshot_loads, B.LATE_SNAPSHOT_LOADS_SQL),
    ("null_join_key_audit", analytics.null_join_key_audit, B.NULL_JOIN_KEY_AUDIT_SQL),
    ("text_variant_audit", analytics.text_variant_audit, B.TEXT_VARIANT_AUDIT_SQL),
    ("plan_coverage_daily", analytics.plan_coverage_daily, B.PLAN_COVERAGE_DAILY_SQL),
    ("phase_transition_counts", analytics.phase_transition_counts, SF.PHASE_TRANSITION_COUNTS_SQL),
    ("vanished_cases", analytics.vanished_cases, SF.VANISHED_CASES_SQL),
    ("new_cases_daily", analytics.new_cases_daily, SF.NEW_CASES_DAILY_SQL),
    ("backlog_flow_balance", analytics.backlog_flow_balance, SF.BACKLOG_FLOW_BALANCE_SQL),
    ("followup_repeat_cases", analytics.followup_repeat_cases, FU.FOLLOWUP_REPEAT_CASES_SQL),
    ("followup_daily_volume", analytics.followup_daily_volume, FU.FOLLOWUP_DAILY_VOLUME_SQL),
    ("followup_next_contact_kept", analytics.followup_next_contact_kept, FU.FOLLOWUP_NEXT_CONTACT_KEPT_SQL),
    ("stock_on_date", analytics.stock_on_date, ST.STOCK_ON_DATE_SQL),
    ("stock_entries_by_day", analytics.stock_entries_by_day, ST.STOCK_ENTRIES_BY_DAY_SQL),
    ("stock_balance_monthly", analytics.stock_balance_monthly, SS.STOCK_BALANCE_MONTHLY_SQL),
    ("stock_open_aging", analytics.stock_open_aging, SS.STOCK_OPEN_AGING_SQL),
    ("closures_by_owner_daily", analytics.closures_by_owner_daily, CA.CLOSURES_BY_OWNER_DAILY_SQL),
    ("closures_cumulative_by_year", analytics.closures_cumulative_by_year, CA.CLOSURES_CUMULATIVE_BY_YEAR_SQL),
    ("time_to_close", analytics.time_to_close, CA.TIME_TO_CLOSE_SQL),
    ("closure_deadline_compliance", analytics.closure_deadline_compliance, CA.CLOSURE_DEADLINE_COMPLIANCE_SQL),
    ("unplanned_closures", analytics.unplanned_closures, CA.UNPLANNED_CLOSURES_SQL),
    ("owner_closure_share_monthly", analytics.owner_closure_share_monthly, CA.OWNER_CLOSURE_SHARE_MONTHLY_SQL),
    ("followup_after_closure_lag", analytics.followup_after_closure_lag, CA.FOLLOWUP_AFTER_CLOSURE_LAG_SQL),
    ("plan_phase_mismatch_daily", analytics.plan_phase_mismatch_daily, B.PLAN_PHASE_MISMATCH_DAILY_SQL),
    ("backlog_version_history", backlog_jobs.backlog_version_history, VH.BACKLOG_VERSION_HISTORY_SQL),
    ("closure_restatement_daily", analytics.closure_restatement_daily, RS.CLOSURE_RESTATEMENT_DAILY_SQL),
    ("request_survival_curve", analytics.request_survival_curve, SU.REQUEST_SURVIVAL_CURVE_SQL),
    ("case_phase_paths", analytics.case_phase_paths, CH.CASE_PHASE_PATHS_SQL),
    ("case_timeline", analytics.case_timeline, CH.CASE_TIMELINE_SQL),
    ("plan_miss_reasons", report.plan_miss_reasons, M.PLAN_MISS_REASONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_result_sql(spark, folder, name, query, sql):
    root = sf_dir(folder)
    expected = duck(root).execute(sql)
    columns = [d[0] for d in expected.description]
    assert_same_rows(query(spark, root), expected.fetchall(), columns)
