"""The daily report's queries, each taking a Spark session and the folder of input tables.

Each function opens the inputs it needs with their declared schemas and returns a lazy
DataFrame; nothing runs until the caller writes or collects it. ``plan_day`` is always a
parameter, never read from the clock, so a run can be repeated for any past day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from plantrack.operators import adherence as A
from plantrack.operators import closures as C
from plantrack.operators import plan_misses as M
from plantrack.operators import reconcile as R
from plantrack.plans.daily_run import read_closure_log
from plantrack.schemas import CLOSURE_LOG_SCHEMA, DEFAULT_PLAN_DAY, EXTRACT_PORTFOLIOS
from plantrack.sources import load_inputs, read_table

Day = str | dt.date


def detect_closures(spark: SparkSession, root: str, plan_day: Day = DEFAULT_PLAN_DAY) -> DataFrame:
    """Requests closed on ``plan_day``, found by comparing that export with the next day's."""
    return C.detect_closures(read_table(spark, root, "backlog_snapshots"), plan_day)


def closure_log_for_day(spark: SparkSession, root: str, plan_day: Day = DEFAULT_PLAN_DAY) -> DataFrame:
    """The day's detected closures plus every follow-up row of that day."""
    inp = load_inputs(spark, root)
    return C.closure_log_for_day(inp.backlog_snapshots, inp.follow_ups, plan_day)


def closure_history(spark: SparkSession, root: str) -> DataFrame:
    """The closure log of every plan day the snapshots cover."""
    inp = load_inputs(spark, root)
    return C.closure_log_all_days(inp.backlog_snapshots, inp.follow_ups)


def normalize_plan(spark: SparkSession, root: str, plan_day: Day = DEFAULT_PLAN_DAY) -> DataFrame:
    """Plan lines up to the plan day with report portfolios and phases."""
    return R.normalize_plan(read_table(spark, root, "plan_entries"), plan_day)


def closure_history_source(spark: SparkSession, root: str, closure_table: str | None = None) -> DataFrame:
    """The closure history: read from a maintained closure-log table when one is given (its
    ``closed_on`` partitions are pruned by day filters), else derived from the snapshots."""
    if closure_table is not None:
        return read_closure_log(spark, closure_table, CLOSURE_LOG_SCHEMA)
    inp = load_inputs(spark, root)
    return C.closure_log_all_days(inp.backlog_snapshots, inp.follow_ups, counted=True)


def reconcile_plan(
    spark: SparkSession,
    root: str,
    plan_day: Day = DEFAULT_PLAN_DAY,
    history: bool = False,
    closure_table: str | None = None,
) -> DataFrame:
    """One line per planned item, marked with its closure on the plan day.

    ``history=True`` matches against the whole closure history instead of the plan day's
    log, so lines of earlier plan days can match closures of their own day; the history is
    read from ``closure_table`` when given.
    """
    inp = load_inputs(spark, root)
    closures = (
        closure_history_source(spark, root, closure_table)
        if history
        else C.closure_log_for_day(inp.backlog_snapshots, inp.follow_ups, plan_day, counted=True)
    )
    return R.reconcile_plan(R.normalize_plan(inp.plan_entries, plan_day), closures)


def request_status(
    spark: SparkSession,
    root: str,
    plan_day: Day = DEFAULT_PLAN_DAY,
    history: bool = False,
    closure_table: str | None = None,
) -> DataFrame:
    """Planned request lines with a closed / not-closed status."""
    return R.request_status(reconcile_plan(spark, root, plan_day, history=history, closure_table=closure_table))


def portfolio_extracts(
    spark: SparkSession,
    root: str,
    plan_day: Day = DEFAULT_PLAN_DAY,
    portfolios: tuple[str, ...] = EXTRACT_PORTFOLIOS,
) -> DataFrame:
    """The plan day's request lines of each extract portfolio, ranked by deadline."""
    return R.portfolio_extracts(request_status(spark, root, plan_day), plan_day, portfolios)


def plan_dedup_losers(spark: SparkSession, root: str, plan_day: Day = DEFAULT_PLAN_DAY) -> DataFrame:
    """Plan lines dropped by the one-line-per-item rule, with the line that was kept."""
    return R.plan_dedup_losers(normalize_plan(spark, root, plan_day))


def plan_adherence_daily(spark: SparkSession, root: str, plan_day: Day = DEFAULT_PLAN_DAY) -> DataFrame:
    """Share of planned requests closed as planned, per portfolio, phase and plan day."""
    return A.plan_adherence_daily(request_status(spark, root, plan_day))


def plan_adherence_yearly(spark: SparkSession, root: str, plan_day: Day = DEFAULT_PLAN_DAY) -> DataFrame:
    """Plan adherence per calendar year, as a ratio of summed daily counts."""
    return A.plan_adherence_yearly(plan_adherence_daily(spark, root, plan_day))


def plan_adherence_monthly(spark: SparkSession, root: str, plan_day: Day = DEFAULT_PLAN_DAY) -> DataFrame:
    """Plan adherence per month of the year, years merged, with the report's month labels."""
    return A.plan_adherence_monthly(plan_adherence_daily(spark, root, plan_day))


def plan_adherence_monthly_by_year(
    spark: SparkSession, root: str, plan_day: Day = DEFAULT_PLAN_DAY
) -> DataFrame:
    """Monthly plan adherence with years kept apart."""
    return A.plan_adherence_monthly(plan_adherence_daily(spark, root, plan_day), with_year=True)


def planned_volume(spark: SparkSession, root: str, plan_day: Day = DEFAULT_PLAN_DAY) -> DataFrame:
    """Count of plan lines per portfolio, phase and day up to the plan day."""
    return A.planned_volume(read_table(spark, root, "plan_entries"), plan_day)


def closed_volume(spark: SparkSession, root: str, plan_day: Day = DEFAULT_PLAN_DAY) -> DataFrame:
    """Count of the day's closure-log rows per mapped portfolio, stage and day."""
    inp = load_inputs(spark, root)
    return A.closed_volume(C.closure_log_for_day(inp.backlog_snapshots, inp.follow_ups, plan_day, counted=True))


def production_adherence_daily(
    spark: SparkSession, root: str, plan_day: Day = DEFAULT_PLAN_DAY, match_counts: bool = True
) -> DataFrame:
    """Planned against closed volume per portfolio, phase and day."""
    return A.production_adherence_daily(
        planned_volume(spark, root, plan_day), closed_volume(spark, root, plan_day), match_counts=match_counts
    )


def production_adherence_true_ratio(
    spark: SparkSession, root: str, plan_day: Day = DEFAULT_PLAN_DAY
) -> DataFrame:
    """Production adherence as a true closed-to-planned ratio."""
    return production_adherence_daily(spark, root, plan_day, match_counts=False)


def production_adherence_total(spark: SparkSession, root: str, plan_day: Day = DEFAULT_PLAN_DAY) -> DataFrame:
    """Production adherence per portfolio and phase over all plan days."""
    return A.production_adherence_total(production_adherence_daily(spark, root, plan_day))


def production_adherence_monthly(
    spark: SparkSession, root: str, plan_day: Day = DEFAULT_PLAN_DAY
) -> DataFrame:
    """Production adherence per month of the year, years merged."""
    return A.production_adherence_monthly(production_adherence_daily(spark, root, plan_day))


def production_adherence_monthly_by_year(
    spark: SparkSession, root: str, plan_day: Day = DEFAULT_PLAN_DAY
) -> DataFrame:
    """Monthly production adherence with years kept apart."""
    return A.production_adherence_monthly(production_adherence_daily(spark, root, plan_day), with_year=True)


# ------------------------------------------------------- against the closure history


def plan_adherence_with_history(
    spark: SparkSession, root: str, plan_day: Day = DEFAULT_PLAN_DAY, closure_table: str | None = None
) -> DataFrame:
    """Daily plan adherence matched against the whole closure history."""
    return A.plan_adherence_daily(request_status(spark, root, plan_day, history=True, closure_table=closure_table))


def owner_plan_adherence_daily(
    spark: SparkSession, root: str, plan_day: Day = DEFAULT_PLAN_DAY, closure_table: str | None = None
) -> DataFrame:
    """Plan adherence per owner and plan day against the closure history."""
    return A.owner_plan_adherence_daily(
        request_status(spark, root, plan_day, history=True, closure_table=closure_table)
    )


def team_plan_adherence_monthly(
    spark: SparkSession, root: str, plan_day: Day = DEFAULT_PLAN_DAY, closure_table: str | None = None
) -> DataFrame:
    """Plan adherence per team and calendar month against the closure history."""
    return A.team_plan_adherence_monthly(
        request_status(spark, root, plan_day, history=True, closure_table=closure_table)
    )


def plan_adherence_rolling_7d(
    spark: SparkSession, root: str, plan_day: Day = DEFAULT_PLAN_DAY, closure_table: str | None = None
) -> DataFrame:
    """Seven-day rolling plan adherence per portfolio against the closure history."""
    return A.plan_adherence_rolling_7d(plan_adherence_with_history(spark, root, plan_day, closure_table))


def top_owners_by_closures_monthly(
    spark: SparkSession,
    root: str,
    plan_day: Day = DEFAULT_PLAN_DAY,
    top: int = 5,
    closure_table: str | None = None,
) -> DataFrame:
    """Each month's top owners by planned requests closed as planned."""
    status = request_status(spark, root, plan_day, history=True, closure_table=closure_table)
    return A.top_owners_by_closures_monthly(status, top=top)


def adherence_month_pivot(
    spark: SparkSession, root: str, plan_day: Day = DEFAULT_PLAN_DAY, closure_table: str | None = None
) -> DataFrame:
    """Monthly plan adherence spread across twelve month columns per portfolio and year."""
    return A.adherence_month_pivot(plan_adherence_with_history(spark, root, plan_day, closure_table))


def plan_miss_reasons(
    spark: SparkSession, root: str, plan_day: Day = DEFAULT_PLAN_DAY, closure_table: str | None = None
) -> DataFrame:
    """Why each planned request that missed its plan day did so."""
    status = request_status(spark, root, plan_day, history=True, closure_table=closure_table)
    closures = closure_history_source(spark, root, closure_table)
    return M.plan_miss_reasons(status, closures, read_table(spark, root, "backlog_snapshots"))


def request_closure_propensity(spark: SparkSession, root: str, plan_day: Day = DEFAULT_PLAN_DAY) -> DataFrame:
    """Closure probability of the plan day's request lines, learnt from earlier plan days."""
    from plantrack.operators.propensity import request_closure_propensity as propensity

    return propensity(request_status(spark, root, plan_day, history=True), plan_day)
