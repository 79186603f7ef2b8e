"""The next day's plan: who keeps what, how the queue is dealt, and redrafts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import duck
from plantrack.operators import work_plan as WP
from plantrack.plans import backlog_jobs
from plantrack.schemas import BACKLOG_SNAPSHOTS

DAY = dt.date(2021, 4, 30)
REQ = "Solicitação"


def _exports(spark, lines):
    """``lines``: (case_id, team, owner, due day in May or None), all requests unless a phase follows."""
    rows = []
    for case, team, owner, due, *phase in lines:
        due_at = dt.datetime(2021, 5, due) if due else None
        rows.append((DAY, case, None, None, "RT", team, due_at, phase[0] if phase else REQ, owner, "P", dt.datetime(2021, 4, 30)))
    return spark.createDataFrame(rows, BACKLOG_SNAPSHOTS)


def test_lines_by_hand(spark):
    plan = WP.next_day_plan(_exports(spark, [
        (1, "A", "Ana ", 9), (1, "A", " Ana", 7), (2, "A", "Ana", None), (3, "A", "Rui", 5),
        (4, "A", "FILA GERAL", 8), (5, "A", None, 3), (6, "A", "  ", 4),
        (7, "B", "FILA GERAL", 1), (None, "A", "Ana", 1), (8, "A", "Ana", 1, "Análise"), (9, None, "Eva", 2), (10, None, "", 2),
    ]), DAY)
    got = {r.case_id: (r.team, r.holder, r.due_at and r.due_at.day, r.from_queue, r.assigned_owner) for r in plan.collect()}
    assert got == {
        1: ("A", "Ana", 7, False, "Ana"), 2: ("A", "Ana", None, False, "Ana"), 3: ("A", "Rui", 5, False, "Rui"),
        # Rui has one line, Ana two: the most urgent request goes to Rui, then both get one.
        5: ("A", None, 3, True, "Rui"), 6: ("A", "", 4, True, "Ana"), 4: ("A", "FILA GERAL", 8, True, "Rui"),
        7: ("B", "FILA GERAL", 1, True, None), 9: (None, "Eva", 2, False, "Eva"), 10: (None, "", 2, True, "Eva"),
    }
    assert {r.plan_date for r in plan.collect()} == {dt.date(2021, 5, 1)}


def _assert_even(rows):
    """Nobody who gets a queue line ends up more than one line above a colleague."""
    loads, dealt = Counter(), set()
    owners = {(r.team, r.holder) for r in rows if not r.from_queue}
    for r in rows:
        loads[r.team, r.assigned_owner] += 1
        if r.from_queue:
            has_owners = any(team == r.team for team, _ in owners)
            assert ((r.team, r.assigned_owner) in owners) if has_owners else r.assigned_owner is None
            dealt.add((r.team, r.assigned_owner))
    for team, owner in dealt:
        if owner is not None:
            assert loads[team, owner] <= 1 + min(loads[o] for o in owners if o[0] == team)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["A", "B", None]), st.sampled_from(["Ana", "Rui", "Eva", "FILA GERAL", None])), min_size=1, max_size=40))
def test_queue_is_dealt_evenly(spark, lines):
    rows = WP.next_day_plan(_exports(spark, [(n, team, owner, 1 + n % 9) for n, (team, owner) in enumerate(lines)]), DAY).collect()
    assert len(rows) == len(lines)
    _assert_even(rows)


def test_a_huge_queue_is_spread_over_tasks(spark):
    """One team's queue of 30,000 requests and three owners, one of them far ahead."""
    lines = [(n, "A", "FILA GERAL", None) for n in range(30_000)]
    lines += [(40_000 + n, "A", "Ana", None) for n in range(12_000)] + [(60_000, "A", "Rui", None), (60_001, "A", "Eva", None)]
    plan = WP.next_day_plan(_exports(spark, lines), DAY)
    loads = {r.assigned_owner: r["count"] for r in plan.groupBy("assigned_owner").count().collect()}
    assert loads.keys() == {"Ana", "Eva", "Rui"} and sorted(loads.values()) == [14_000, 14_001, 14_001]
    plain = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}  # as for tables too large to broadcast
    before = {key: spark.conf.get(key) for key in plain}
    try:
        for key, value in plain.items():
            spark.conf.set(key, value)
        tasks = WP.next_day_plan(_exports(spark, lines), DAY).where("from_queue").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert max(r["count"] for r in tasks) < 10_000


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_whole_export_and_redraft(spark, request, folder):
    root = request.getfixturevalue(folder)
    table = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "plan")
    backlog_jobs.write_next_day_plan(spark, root, table, DAY)
    backlog_jobs.write_next_day_plan(spark, root, table, "2021-04-29")
    plan = backlog_jobs.write_next_day_plan(spark, root, table, DAY)
    lines = duck(root).execute("""
        SELECT DATE '2021-05-01', case_id, team, trim(owner, ' ') AS holder, MIN(due_at),
               COALESCE(trim(owner, ' '), '') IN ('', 'FILA GERAL')
        FROM backlog_snapshots WHERE snapshot_date = DATE '2021-04-30' AND phase = 'Solicitação' AND case_id IS NOT NULL
        GROUP BY ALL""").fetchall()
    assert_same_rows(plan.drop("assigned_owner"), lines)
    _assert_even(plan.collect())
    both_days = spark.read.parquet(table)
    assert both_days.where("plan_date = date '2021-05-01'").count() == len(lines)
    assert both_days.select("plan_date").distinct().count() == 2
