"""Physical plans: filters reach the scan, no nested-loop joins, no Python in the hot paths."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

import pytest

from plantrack.operators import backlog
from plantrack.plans import analytics, report


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


CORE = [
    report.detect_closures,
    report.closure_history,
    report.reconcile_plan,
    report.plan_adherence_daily,
    report.plan_adherence_monthly,
    report.production_adherence_daily,
    report.production_adherence_total,
    report.plan_adherence_with_history,
    analytics.phase_transition_counts,
    analytics.backlog_flow_balance,
    analytics.claim_case_counts,
    analytics.unplanned_closures,
    analytics.stock_on_date,
]


@pytest.mark.parametrize("query", CORE, ids=[q.__name__ for q in CORE])
def test_no_nested_loops_or_python(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_day_filter_and_pruning_reach_the_scan(spark, sf001):
    plan = _plan(report.detect_closures(spark, sf001))
    assert "EqualTo(snapshot_date,2021-04-29), EqualNullSafe(phase,Solicitação)]" in plan
    assert "PushedFilters: [IsNotNull(snapshot_date), EqualTo(snapshot_date,2021-04-30)]" in plan
    # The next-day side reads only the key and the phase.
    assert "ReadSchema: struct<snapshot_date:date,case_id:bigint,entered_at:timestamp_ntz,claim_no:bigint,phase:string>" in plan


def test_plan_cutoff_reaches_the_scan(spark, sf001):
    plan = _plan(report.normalize_plan(spark, sf001))
    assert "LessThanOrEqual(plan_date,2021-04-29)" in plan


def test_stock_filter_reaches_the_scan(spark, sf001):
    plan = _plan(analytics.stock_on_date(spark, sf001))
    assert "EqualTo(entered_on,15/10/2019)" in plan


def test_a_case_is_not_held_once_per_day(spark, sf001):
    assert "hashpartitioning(case_id, snapshot_date" not in re.sub(r"#\d+L?", "", _plan(analytics.case_lifecycle(spark, sf001)))


@pytest.mark.parametrize("query", [analytics.duplicate_snapshot_rows, analytics.repeated_case_keys])
def test_lines_are_compared_without_moving_them_whole(spark, sf001, query):
    moved = re.findall(r"\) Exchange\nInput [^\n]*", _plan(query(spark, sf001)))
    assert moved and not any("owner" in columns for columns in moved)


def test_unlike_lines_are_not_taken_for_repeats(spark):
    day = dt.date(2021, 4, 1)
    texts = [("a", "b"), ("a1:b", None), (None, "a1:b"), ("a", "b"), ("-", None), (None, "-"), ("", None), (None, "")]
    lines = spark.createDataFrame([(day, *t) for t in texts], "snapshot_date date, team string, owner string")
    assert [tuple(r) for r in backlog.duplicate_snapshot_rows(lines).collect()] == [(day, 8, 7, 1)]


def test_ranked_rows_are_kept_as_a_compressed_table(spark, sf001):
    plan = _plan(analytics.case_timeline(spark, sf001))
    assert "Scan parquet" in plan and "ExistingRDD" not in plan
