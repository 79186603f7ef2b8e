"""Backlog, follow-up, stock and closure-history queries, each taking (spark, tables folder)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantrack.operators import approx as X
from plantrack.operators import backlog as B
from plantrack.operators import case_history as CH
from plantrack.operators import closure_analytics as CA
from plantrack.operators import closures as C
from plantrack.operators import followups as FU
from plantrack.operators import restatement as RS
from plantrack.operators import snapshot_flow as SF
from plantrack.operators import stock as ST
from plantrack.operators import stock_settlements as SS
from plantrack.operators import survival as SU
from plantrack.plans.daily_run import read_closure_log
from plantrack.schemas import CLOSURE_COLUMNS, CLOSURE_LOG_SCHEMA, DEFAULT_PLAN_DAY, DEFAULT_STOCK_DAY, REQUEST_PHASE
from plantrack.sources import load_inputs, read_table


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "backlog_snapshots")


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    inp = load_inputs(spark, root)
    return {
        "backlog_snapshots": inp.backlog_snapshots,
        "plan_entries": inp.plan_entries,
        "follow_ups": inp.follow_ups,
    }


def backlog_daily_size(spark: SparkSession, root: str) -> DataFrame:
    """Backlog lines and distinct cases per export day, portfolio and phase."""
    return B.backlog_daily_size(_snapshots(spark, root))


def backlog_overdue_daily(spark: SparkSession, root: str) -> DataFrame:
    """Open and overdue cases per export day and portfolio."""
    return B.backlog_overdue_daily(_snapshots(spark, root))


def backlog_age_profile(spark: SparkSession, root: str) -> DataFrame:
    """Age of the open backlog per export day and portfolio."""
    return B.backlog_age_profile(_snapshots(spark, root))


def backlog_change_day_over_day(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day change in backlog lines per portfolio."""
    return B.backlog_change_day_over_day(_snapshots(spark, root))


def backlog_rollup_cube(spark: SparkSession, root: str, day: str | dt.date = DEFAULT_PLAN_DAY) -> DataFrame:
    """One export day's lines for every combination of portfolio, team and phase."""
    return B.backlog_rollup_cube(_snapshots(spark, root), day)


def case_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """First and last sighting of every case and its days in the request phase."""
    return B.case_lifecycle(_snapshots(spark, root))


def claim_case_counts(spark: SparkSession, root: str) -> DataFrame:
    """Case folders and backlog lines per claim number."""
    return B.claim_case_counts(_snapshots(spark, root))


def owner_workload_daily(spark: SparkSession, root: str) -> DataFrame:
    """Open request cases per owner and export day."""
    return B.owner_workload_daily(_snapshots(spark, root))


def request_phase_dwell(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive days each case spends in the request phase."""
    return B.request_phase_dwell(_snapshots(spark, root))


def reopened_requests(spark: SparkSession, root: str) -> DataFrame:
    """Cases that left the request phase and later came back."""
    return B.reopened_requests(_snapshots(spark, root))


def duplicate_snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated lines per export day."""
    return B.duplicate_snapshot_rows(_snapshots(spark, root))


def repeated_case_keys(spark: SparkSession, root: str) -> DataFrame:
    """Backlog keys repeated within one export."""
    return B.repeated_case_keys(_snapshots(spark, root))


def late_snapshot_loads(spark: SparkSession, root: str) -> DataFrame:
    """Export loads per day and team, flagging those too late for the next morning."""
    return B.late_snapshot_loads(_snapshots(spark, root))


def null_join_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Null counts of the columns the reports match and group on."""
    return B.null_join_key_audit(_tables(spark, root))


def text_variant_audit(spark: SparkSession, root: str) -> DataFrame:
    """Phase and portfolio spellings that differ from their usual form."""
    return B.text_variant_audit(_tables(spark, root))


def plan_coverage_daily(spark: SparkSession, root: str) -> DataFrame:
    """Share of each day's open request cases that the plan covered."""
    inp = load_inputs(spark, root)
    return B.plan_coverage_daily(inp.backlog_snapshots, inp.plan_entries)


def plan_phase_mismatch_daily(spark: SparkSession, root: str) -> DataFrame:
    """Plan lines whose planned phase is not the case's phase in that day's export."""
    inp = load_inputs(spark, root)
    return B.plan_phase_mismatch_daily(inp.backlog_snapshots, inp.plan_entries)


def phase_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Line pairs between phases from each export to the next."""
    return SF.phase_transition_counts(_snapshots(spark, root))


def vanished_cases(spark: SparkSession, root: str) -> DataFrame:
    """Lines gone from the next day's export."""
    return SF.vanished_cases(_snapshots(spark, root))


def new_cases_daily(spark: SparkSession, root: str) -> DataFrame:
    """Lines absent from the previous day's export."""
    return SF.new_cases_daily(_snapshots(spark, root))


def backlog_flow_balance(spark: SparkSession, root: str) -> DataFrame:
    """Opening, arriving, departing and closing keys between consecutive exports."""
    return SF.backlog_flow_balance(_snapshots(spark, root))


def followup_repeat_cases(spark: SparkSession, root: str) -> DataFrame:
    """Cases followed up on more than one day."""
    return FU.followup_repeat_cases(read_table(spark, root, "follow_ups"))


def followup_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Follow-up volume per day, mapped portfolio and channel."""
    return FU.followup_daily_volume(read_table(spark, root, "follow_ups"))


def followup_next_contact_kept(spark: SparkSession, root: str) -> DataFrame:
    """Agreed next contacts kept, missed or still pending, per mapped portfolio and month."""
    return FU.followup_next_contact_kept(read_table(spark, root, "follow_ups"))


def stock_on_date(spark: SparkSession, root: str, day: str = DEFAULT_STOCK_DAY) -> DataFrame:
    """Stock records typed with one entry date."""
    return ST.stock_on_date(read_table(spark, root, "stock_cnd"), day)


def stock_entries_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Stock records per readable entry day."""
    return ST.stock_entries_by_day(read_table(spark, root, "stock_cnd"))


def stock_balance_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Stock records open, entered and settled per mapped portfolio and month."""
    return SS.stock_balance_monthly(read_table(spark, root, "stock_cnd"), read_table(spark, root, "stock_settlements"))


def stock_open_aging(spark: SparkSession, root: str) -> DataFrame:
    """Open stock records per mapped portfolio and age band."""
    return SS.stock_open_aging(read_table(spark, root, "stock_cnd"), read_table(spark, root, "stock_settlements"))


def _request_closures(spark: SparkSession, root: str, closure_table: str | None) -> DataFrame:
    """Detected request closures of every plan day: from a maintained closure-log table when
    given (its request-stage rows), else derived from the snapshots."""
    if closure_table is None:
        return C.detect_closures_all_days(_snapshots(spark, root), counted=True)
    log = read_closure_log(spark, closure_table, CLOSURE_LOG_SCHEMA)
    return log.where(F.col("stage") == F.lit(REQUEST_PHASE)).select(*CLOSURE_COLUMNS)


def closures_by_owner_daily(spark: SparkSession, root: str, closure_table: str | None = None) -> DataFrame:
    """Closure-log rows per day, owner and stage over the whole history."""
    if closure_table is not None:
        return CA.closures_by_owner_daily(read_closure_log(spark, closure_table, CLOSURE_LOG_SCHEMA))
    inp = load_inputs(spark, root)
    return CA.closures_by_owner_daily(C.closure_log_all_days(inp.backlog_snapshots, inp.follow_ups, counted=True))


def closures_cumulative_by_year(spark: SparkSession, root: str, closure_table: str | None = None) -> DataFrame:
    """Daily request closures with a year-to-date total per mapped portfolio."""
    return CA.closures_cumulative_by_year(_request_closures(spark, root, closure_table))


def time_to_close(spark: SparkSession, root: str, closure_table: str | None = None) -> DataFrame:
    """Days from entry to request closure per mapped portfolio and closure month."""
    return CA.time_to_close(_request_closures(spark, root, closure_table))


def time_to_close_quantiles_approx(spark: SparkSession, root: str, closure_table: str | None = None) -> DataFrame:
    """Median and 90th percentile of days to close per mapped portfolio."""
    return CA.time_to_close_quantiles_approx(_request_closures(spark, root, closure_table))


def unplanned_closures(spark: SparkSession, root: str, closure_table: str | None = None) -> DataFrame:
    """Detected request closures with and without a plan line for their day."""
    plan = read_table(spark, root, "plan_entries")
    return CA.unplanned_closures(_request_closures(spark, root, closure_table), plan)


def closure_deadline_compliance(spark: SparkSession, root: str, closure_table: str | None = None) -> DataFrame:
    """Share of request closures made by their deadline, per mapped portfolio and closure month."""
    return CA.closure_deadline_compliance(_request_closures(spark, root, closure_table))


def owner_closure_share_monthly(spark: SparkSession, root: str, closure_table: str | None = None) -> DataFrame:
    """Each owner's share of a mapped portfolio's request closures per closure month."""
    return CA.owner_closure_share_monthly(_request_closures(spark, root, closure_table))


def followup_after_closure_lag(spark: SparkSession, root: str, closure_table: str | None = None) -> DataFrame:
    """Days from request closure to the case's first follow-up, per mapped portfolio and month."""
    follow_ups = read_table(spark, root, "follow_ups")
    return CA.followup_after_closure_lag(_request_closures(spark, root, closure_table), follow_ups)


def closure_audit_sample(
    spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 17, closure_table: str | None = None
) -> DataFrame:
    """A repeatable random sample of request closures for manual review."""
    return CA.closure_audit_sample(_request_closures(spark, root, closure_table), fraction, seed)


def distinct_cases_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct cases per export day and portfolio."""
    return X.distinct_cases_approx(_snapshots(spark, root))


def top_claims_approx(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Claim numbers carrying at least ``min_share`` of all backlog lines."""
    return X.top_claims_approx(_snapshots(spark, root), min_share)


def closure_volume_forecast(spark: SparkSession, root: str, horizon: int = 7) -> DataFrame:
    """Daily closed volume per mapped portfolio and stage for the days after the last export."""
    from plantrack.operators.forecast import closure_volume_forecast as forecast

    inp = load_inputs(spark, root)
    history = C.closure_log_all_days(inp.backlog_snapshots, inp.follow_ups, counted=True)
    return forecast(history, inp.backlog_snapshots, horizon=horizon)


def closure_restatement_daily(spark: SparkSession, root: str) -> DataFrame:
    """Closures per plan day and portfolio as reported in time and as they finally stand."""
    return RS.closure_restatement_daily(_snapshots(spark, root))


def request_survival_curve(spark: SparkSession, root: str) -> DataFrame:
    """Share of requests still open after a number of days, unfinished ones counted in."""
    return SU.request_survival_curve(_snapshots(spark, root))


def case_phase_paths(spark: SparkSession, root: str) -> DataFrame:
    """Paths of cases through the workflow phases, with the cases that take each."""
    return CH.case_phase_paths(_snapshots(spark, root))


def case_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every case's events from all tables in order."""
    inp = load_inputs(spark, root)
    return CH.case_timeline(inp.backlog_snapshots, inp.plan_entries, inp.follow_ups, inp.stock_cnd)
