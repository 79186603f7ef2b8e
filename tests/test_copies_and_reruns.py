"""Closure copies as counts, extracts as written, and a backfill whose exports change later.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from plantrack import sinks
from plantrack.operators import adherence as A
from plantrack.operators import closure_analytics as CA
from plantrack.operators import closures as C
from plantrack.plans import daily_run
from plantrack.schemas import BACKLOG_SNAPSHOTS, FOLLOW_UPS, PLAN_ENTRIES, REQUEST_PHASE, STOCK_CND

DAY = dt.date(2021, 4, 29)


def _line(day, case, phase=REQUEST_PHASE, portfolio="P"):
    known = {"snapshot_date": day, "case_id": case, "phase": phase, "portfolio": portfolio}
    return tuple(known.get(name) for name in BACKLOG_SNAPSHOTS.names)


def _tables(spark, root, snapshots, plan=()):
    for name, rows, schema in (
        ("backlog_snapshots", snapshots, BACKLOG_SNAPSHOTS),
        ("follow_ups", [], FOLLOW_UPS),
        ("plan_entries", list(plan), PLAN_ENTRIES),
        ("stock_cnd", [], STOCK_CND),
    ):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_keyless_lines_are_counted_not_repeated(spark):
    lines = [_line(DAY, None)] * 3000 + [_line(DAY + dt.timedelta(days=1), None, "Análise")] * 2500
    snapshots = spark.createDataFrame(lines, BACKLOG_SNAPSHOTS)
    counted = C.detect_closures_all_days(snapshots, counted=True)
    assert counted.count() == 3000
    by_day = CA.closures_cumulative_by_year(counted)
    assert [r.closures for r in by_day.collect()] == [3000 * 2500]
    assert "Generate" not in by_day._jdf.queryExecution().executedPlan().toString()
    assert A.closed_volume(counted).first().closed == 0  # no case number, so none is counted
    assert C.detect_closures(snapshots.limit(0), DAY).count() == 0
    assert C.detect_closures(snapshots, DAY).count() == 3000 * 2500
    kept = CA.closure_audit_sample(counted).count()
    assert abs(kept - 75_000) < 4 * (7_500_000 * 0.01 * 0.99) ** 0.5 + 1


def test_quantiles_count_copies(spark):
    rows = [(DAY, dt.datetime(2021, 4, 29) - dt.timedelta(days=d), "P", n) for d, n in ((1, 5), (2, 3), (9, 2))]
    closures = spark.createDataFrame(rows, "closed_on date, entered_at timestamp_ntz, portfolio string, copies bigint")
    assert [tuple(r) for r in CA.time_to_close_quantiles_approx(closures).collect()] == [("P", 10, 1, 9)]


def test_extracts_keep_order_names_and_reruns(spark, root):
    names = ("Grandes Contas", "GRANDES CONTAS", "Nenhuma")  # the first two differ only by case
    due = lambda i: dt.datetime(2021, 5, 1) + dt.timedelta(days=i * 7 % 50)
    plan = [
        tuple({"entry_id": i, "case_id": i, "portfolio": names[i % 2], "phase": REQUEST_PHASE, "plan_date": DAY,
               "due_at": due(i)}.get(n) for n in PLAN_ENTRIES.names)
        for i in range(100)
    ]
    _tables(spark, root, [], plan)
    out = f"{root}/out"
    assert daily_run.write_portfolio_extracts(spark, root, out, DAY, names).count() == 100
    current = {r.portfolio: r.path for r in spark.read.parquet(f"{out}/current").collect()}
    assert current.keys() == set(names) and len(set(current.values())) == 3
    for name in names:
        found = [(r.portfolio, r.position) for r in spark.read.parquet(current[name]).collect()]
        assert found == [(name, i + 1) for i in range(0 if name == "Nenhuma" else 50)]
    daily_run.write_portfolio_extracts(spark, root, out, DAY, names[:1])
    assert [r.portfolio for r in spark.read.parquet(f"{out}/current").collect()] == [names[0]]
    left = {name: spark.read.parquet(current[name]).count() for name in names}
    assert left[names[0]] > 0 and left[names[1]] == left[names[2]] == 0
    assert sinks.portfolio_slug("PRESTAÇÃO DE CONTAS") == "prestacao_de_contas"


def test_backfill_follows_late_and_emptied_exports(spark, root):
    after = [DAY + dt.timedelta(days=i) for i in range(3)]
    table = os.path.join(root, "log")
    closed = lambda: sorted((r.closed_on, r.case_id) for r in daily_run.backfill_closure_log(spark, root, table).collect())
    first = [_line(after[0], 1), _line(after[0], 2), _line(after[1], 2), _line(after[1], 3), _line(after[2], 4)]
    _tables(spark, root, first)
    assert closed() == [(after[0], 1), (after[1], 2), (after[1], 3)]
    late = first + [_line(after[1], 1)]  # case 1 was still open after all
    _tables(spark, root, late)
    assert closed() == [(after[1], 1), (after[1], 2), (after[1], 3)]
    assert closed() == [(after[1], 1), (after[1], 2), (after[1], 3)]
    _tables(spark, root, [line for line in late if line[0] != after[2]])  # the last export is withdrawn
    assert closed() == []
