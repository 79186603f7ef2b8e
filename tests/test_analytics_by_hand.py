"""Small made-up exports and plan lines, with each report's rows worked out by hand.

The exports of four days (the day before the last is missing) hold a null case, a null claim,
a repeated line, a null phase and mapped portfolios.
"""

from __future__ import annotations

import datetime as dt

import pytest

from plantrack.operators import adherence as A
from plantrack.operators import backlog as B
from plantrack.operators import closure_analytics as CA
from plantrack.operators import closures as C
from plantrack.operators import snapshot_flow as SF
from plantrack.schemas import BACKLOG_SNAPSHOTS, PLAN_ENTRIES

MON, TUE, WED, FRI = (dt.date(2021, 4, d) for d in (26, 27, 28, 30))
ENTERED, LATER = dt.datetime(2021, 1, 1), dt.datetime(2021, 1, 2)
REQ, FIN, REVIEW = "Solicitação", "Finalizado", "Análise"
PC, GC, MERGED = "PRESTAÇÃO DE CONTAS", "Grandes Causas", "Acorp e Grandes Causas"


@pytest.fixture(scope="module")
def snapshots(spark):
    lines = [
        (MON, 1, 10, PC, REQ), (MON, 2, None, PC, REQ), (MON, 3, 30, GC, REQ), (MON, None, 40, None, REQ), (MON, 4, 50, PC, REVIEW),
        (TUE, 1, 10, PC, REVIEW), (TUE, 2, None, PC, REQ), (TUE, 2, None, PC, REQ), (TUE, None, 40, None, FIN), (TUE, 4, 50, PC, None),
        (WED, 1, 10, PC, REQ), (WED, 5, 60, GC, REQ),
        (FRI, 1, 10, PC, REQ), (FRI, 2, None, PC, REQ),
    ]
    rows = [(day, case, ENTERED, claim, "RT", "T", LATER, phase, "O", portfolio, LATER) for day, case, claim, portfolio, phase in lines]
    return spark.createDataFrame(rows, BACKLOG_SNAPSHOTS)


@pytest.fixture(scope="module")
def plan(spark):
    lines = [
        (1, REQ, MON, ENTERED), (1, REQ, MON, ENTERED), (2, FIN, MON, ENTERED), (3, REQ, MON, LATER),
        (None, REQ, MON, ENTERED), (2, REQ, TUE, ENTERED), (5, REQ, FRI, ENTERED),
    ]
    rows = [(n, case, PC, "RT", "new", phase, "T", entered, LATER, day, "O") for n, (case, phase, day, entered) in enumerate(lines)]
    return spark.createDataFrame(rows, PLAN_ENTRIES)


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def _expected(*rows):
    return sorted(rows, key=repr)


def test_phase_transitions(snapshots):
    got = _rows(SF.phase_transition_counts(snapshots), "plan_day", "from_phase", "to_phase", "next_present", "pairs")
    assert got == _expected(
        (MON, REQ, REVIEW, True, 1), (MON, REQ, REQ, True, 2), (MON, REQ, None, False, 1), (MON, REQ, FIN, True, 1),
        (MON, REVIEW, None, True, 1), (TUE, REVIEW, REQ, True, 1), (TUE, REQ, None, False, 2), (TUE, FIN, None, False, 1),
        (TUE, None, None, False, 1),
    )


def test_reopened_requests(snapshots):
    """Case 5 is gone on Friday, but Thursday's export is missing, so it has not left."""
    got = _rows(B.reopened_requests(snapshots), "case_id", "first_exit", "reentry")
    assert got == _expected((1, MON, WED), (2, TUE, FRI))


def test_plan_coverage(snapshots, plan):
    got = _rows(B.plan_coverage_daily(snapshots, plan), "snapshot_date", "portfolio", "open_requests", "planned_requests", "coverage_pct")
    assert got == _expected(
        (MON, PC, 2, 1, 50.0), (MON, MERGED, 1, 1, 100.0), (TUE, PC, 1, 1, 100.0), (WED, PC, 1, 0, 0.0),
        (WED, MERGED, 1, 0, 0.0), (FRI, PC, 2, 0, 0.0),
    )


def test_unplanned_closures(snapshots, plan):
    """Case 3 is planned with another entry time, so its closure is not."""
    for counted in (False, True):
        closures = C.detect_closures_all_days(snapshots, counted=counted)
        got = _rows(CA.unplanned_closures(closures, plan), "closed_on", "portfolio", "closures", "planned", "unplanned")
        assert got == _expected((MON, PC, 1, 1, 0), (MON, MERGED, 1, 0, 1), (MON, None, 1, 0, 1), (TUE, PC, 2, 2, 0))


def test_rolling_week(spark):
    days = [("a", 1, 2, 1), ("a", 1, 1, 1), ("a", 7, 4, 0), ("a", 8, 1, 1), (None, 8, 0, 0)]
    daily = spark.createDataFrame(
        [(p, dt.date(2021, 4, d), n, closed) for p, d, n, closed in days],
        "portfolio string, plan_date date, allocated bigint, closed_in_plan bigint",
    )
    got = _rows(A.plan_adherence_rolling_7d(daily), "portfolio", "plan_date", "allocated_7d", "closed_7d", "adherence_pct_7d")
    assert got == _expected(
        ("a", dt.date(2021, 4, 1), 3, 2, 2 / 3 * 100), ("a", dt.date(2021, 4, 7), 7, 2, 2 / 7 * 100),
        ("a", dt.date(2021, 4, 8), 5, 1, 20.0), (None, dt.date(2021, 4, 8), 0, 0, None),
    )


def test_top_owners(spark):
    """Equal closures go by allocated lines, then by name with capitals first."""
    closed_and_open = {"a": (2, 0), "b": (1, 2), "c": (1, 1), "B": (1, 1), "d": (0, 1), "e": (0, 1), None: (9, 0)}
    rows = [
        (owner, MON, 7 if k < closed else None, 7)
        for owner, (closed, left) in closed_and_open.items() for k in range(closed + left)
    ]
    rows += [("a", dt.date(2021, 5, 3), None, None), ("a", None, 7, 7)]
    status = spark.createDataFrame(rows, "owner string, plan_date date, closed_id bigint, case_id bigint")
    got = _rows(A.top_owners_by_closures_monthly(status), "year", "month", "rank", "owner", "closed_in_plan", "allocated")
    assert got == _expected(
        (2021, 4, 1, "a", 2, 2), (2021, 4, 2, "b", 1, 3), (2021, 4, 3, "B", 1, 2), (2021, 4, 4, "c", 1, 2), (2021, 4, 5, "d", 0, 1),
        (2021, 5, 1, "a", 0, 0),
    )


def test_closures_by_their_deadline(spark):
    at = lambda day, hour: dt.datetime.combine(day, dt.time(hour))
    lines = [  # portfolio, deadline, closure day, copies
        (PC, at(TUE, 0), TUE, 2), (PC, at(FRI, 9), TUE, 1), (PC, at(MON, 23), TUE, 3), (PC, at(MON, 1), FRI, 1), (PC, None, FRI, 1),
        (GC, at(WED, 9), WED, 1), (MERGED, at(TUE, 9), WED, 1), (None, None, WED, 4), (PC, at(MON, 0), dt.date(2021, 5, 3), 1),
    ]
    closures = spark.createDataFrame(lines, "portfolio string, due_at timestamp_ntz, closed_on date, copies long")
    assert _rows(CA.closure_deadline_compliance(closures), "*") == _expected(
        (PC, 2021, 4, 8, 3, 4, 1, 300 / 7, 1.75), (MERGED, 2021, 4, 2, 1, 1, 0, 50.0, 1.0),
        (None, 2021, 4, 4, 0, 0, 4, None, None), (PC, 2021, 5, 1, 0, 1, 0, 0.0, 7.0),
    )
