"""Versions, restatements, survival, paths, timelines and missed plans on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from plantrack.operators import case_history as CH
from plantrack.operators import plan_misses as M
from plantrack.operators import restatement as RS
from plantrack.operators import survival as SU
from plantrack.operators import versions as VH
from plantrack.plans import backlog_jobs
from plantrack.schemas import BACKLOG_SNAPSHOTS, FOLLOW_UPS, PLAN_ENTRIES, STOCK_CND
from plantrack.sources import read_table

REQ, FIN, REVIEW = "Solicitação", "Finalizado", "Análise"
GC, CORP, MERGED = "Grandes Causas", "ASSUNTOS CORPORATIVOS", "Acorp e Grandes Causas"


def d(day: int) -> dt.date:
    return dt.date(2021, 4, day)


def _exports(spark, lines):
    """``lines``: (day of April, case_id, phase, portfolio, days until loaded)."""
    rows = []
    for day, case, phase, *more in lines:
        portfolio, late = (more + [None, 0][len(more):])[:2]
        loaded = dt.datetime(2021, 4, day, 6) + dt.timedelta(days=late)
        rows.append((d(day), case, None, None, "RT", "T", None, phase, "O", portfolio, loaded))
    return spark.createDataFrame(rows, BACKLOG_SNAPSHOTS)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_versions_end_with_gaps_and_with_other_copies(spark):
    exports = _exports(spark, [(1, 7, REQ), (2, 7, REQ), (3, 7, REQ), (3, 7, REQ), (4, 7, REQ), (6, 7, REQ), (1, None, None), (2, None, None)])
    got = _rows(VH.backlog_version_history(exports).select("case_id", "valid_from", "valid_to", "copies"))
    assert got == sorted(
        [(7, d(1), d(2), 1), (7, d(3), d(3), 2), (7, d(4), d(4), 1), (7, d(6), d(6), 1), (None, d(1), d(2), 1)], key=repr
    )


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_export_is_rebuilt_from_its_versions(spark, request, folder):
    root = request.getfixturevalue(folder)
    table = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "versions")
    history = backlog_jobs.write_version_history(spark, root, table)
    exports = read_table(spark, root, "backlog_snapshots").drop("loaded_at")
    one = backlog_jobs.rebuilt_export(spark, table, "2021-03-15")
    wanted = exports.where("snapshot_date = date '2021-03-15'")
    assert one.count() > 0 and one.exceptAll(wanted).isEmpty() and wanted.exceptAll(one).isEmpty()
    every = history.selectExpr("explode(sequence(valid_from, valid_to)) snapshot_date", *VH.VERSION_COLUMNS, "copies")
    every = every.selectExpr("*", "explode(array_repeat(1, int(copies)))").select(exports.columns)
    assert every.exceptAll(exports).isEmpty() and exports.exceptAll(every).isEmpty()


def test_late_exports_restate_closures(spark):
    exports = _exports(spark, [
        (1, 1, REQ, GC), (1, 2, REQ, GC), (1, 3, REQ, CORP), (1, 4, REQ, "P"), (1, 5, REQ, None, 5), (1, None, REQ, "P"),
        # Case 1 was loaded late and still open; case 2 in time and closed; case 4 late and closed twice.
        (2, 1, REQ, GC, 4), (2, 2, FIN, GC), (2, 3, REQ, CORP, 1), (2, 4, FIN, "P", 4), (2, 4, REVIEW, "P", 4),
    ])
    got = _rows(RS.closure_restatement_daily(exports))
    assert got == sorted([
        (d(1), MERGED, 2, 1, 1, 0),  # cases 1 and 2 reported, 2 stands
        (d(1), "P", 2, 3, 0, 0),  # case 4 once, then twice; the line without a case both times
        (d(1), None, 0, 1, 0, 1),  # case 5 itself came late
    ], key=repr)


def test_survival_equals_a_plain_estimate(spark, odd):
    exports = _exports(spark, [
        *[(day, 1, REQ, "P") for day in (1, 2, 3)],  # open before the first export
        *[(day, 2, REQ, "P") for day in (2, 3)], *[(day, 3, REQ, "P") for day in (2, 3, 4)],
        *[(day, 4, REQ, "P") for day in (3, 4, 5, 6)], *[(day, 5, REQ, "P") for day in (5, 6)], (2, 6, REQ, None), (4, 7, REVIEW, None),
    ])
    got = _rows(SU.request_survival_curve(exports))
    assert got == sorted([("P", 2, 4, 1, 0.75), ("P", 3, 2, 1, 0.375), (None, 1, 1, 1, 0.0)], key=repr)

    curve = SU.request_survival_curve(read_table(spark, odd, "backlog_snapshots")).orderBy("portfolio", "days").collect()
    left = {}
    for r in curve:
        left[r.portfolio] = left.get(r.portfolio, 1.0) * (1 - r.ended / r.at_risk)
        assert r.survival == pytest.approx(left[r.portfolio]) and 0 <= r.survival <= 1 and 0 < r.ended <= r.at_risk


def test_phase_paths(spark):
    exports = _exports(spark, [
        (1, 1, REQ), (2, 1, REQ), (4, 1, FIN), (1, 2, REQ), (3, 2, FIN), (3, 2, FIN), (1, 3, REQ), (1, 3, FIN), (2, 3, REQ),
        (4, 4, None), (4, None, REQ), (2, 5, REQ), (3, 5, FIN), (4, 5, REQ),
    ])
    assert _rows(CH.case_phase_paths(exports)) == sorted([
        (f"{REQ} > {FIN}", 2, 2, 1, 3.5), (f"{FIN} + {REQ} > {REQ}", 2, 1, 0, 2.0), (f"{REQ} > {FIN} > {REQ}", 3, 1, 1, 3.0),
    ], key=repr)


def test_timeline_orders_events_of_one_day(spark):
    exports = _exports(spark, [(1, 1, REQ), (2, 1, REQ), (3, 1, FIN), (3, 1, FIN), (5, 1, FIN)])
    plan = spark.createDataFrame([(n, 1, None, None, None, None, None, None, None, d(2), owner) for n, owner in enumerate([None, "B", "A", "A"])], PLAN_ENTRIES)
    follow_ups = spark.createDataFrame([(d(2), 1, *[None] * 7, "mail", None, None), (d(2), None, *[None] * 7, "mail", None, None)], FOLLOW_UPS)
    stock = spark.createDataFrame([(1, 1, "02/04/2021", None, None, "open", None), (2, 1, "soon", None, None, "open", None)], STOCK_CND)
    got = [tuple(r)[1:] for r in CH.case_timeline(exports, plan, follow_ups, stock).orderBy("position").collect()]
    assert got == [
        (1, d(1), "phase", REQ), (2, d(2), "certificate", "open"), (3, d(2), "planned", "A"), (4, d(2), "planned", "B"),
        (5, d(2), "planned", None), (6, d(2), "closed", "O"), (7, d(2), "followed up", "mail"), (8, d(3), "phase", FIN), (9, d(5), "phase", FIN),
    ]


def test_one_line_per_reason(spark):
    exports = _exports(spark, [(day, 8, REQ) for day in (1, 2, 3, 4, 5)] + [(1, 9, REVIEW)])
    closures = spark.createDataFrame(
        [(1, d(2), REQ), (1, d(3), REQ), (2, d(1), REQ), (2, d(3), REQ), (2, d(4), REQ), (3, d(1), REQ), (9, d(2), "Follow Up")],
        "case_id long, closed_on date, stage string",
    )
    lines = [(1, None, 2), (2, 1, 9), (3, 1, 2), (4, 2, 2), (5, 3, 2), (6, 8, 2), (7, 9, 2)]
    status = spark.createDataFrame(
        [(n, case, "P", "O", d(day), None) for n, case, day in lines] + [(99, 1, "P", "O", d(2), 1)],
        "entry_id long, case_id long, portfolio string, owner string, plan_date date, closed_id long",
    )
    got = {r.entry_id: (r.reason, r.closed_on) for r in M.plan_miss_reasons(status, closures, exports).collect()}
    assert got == {
        1: ("no case number", None), 2: ("day not covered", None), 3: ("entry time differs", d(2)), 4: ("closed later", d(3)),
        5: ("closed earlier", d(1)), 6: ("still open", None), 7: ("never a request", None),
    }
