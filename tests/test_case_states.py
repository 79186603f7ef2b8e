"""The stream of case states against result SQL, across a stop, a restart and late exports."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from compare import assert_same_rows
from conftest import duck
from plantrack.schemas import BACKLOG_SNAPSHOTS
from plantrack.sources import read_table
from plantrack.streaming.case_states import CASE_STATES_SQL, follow_case_states, read_case_states

REQ, FIN = "Solicitação", "Finalizado"


def _exports(spark, lines):
    rows = [(dt.date(2021, 4, day), case, None, claim, "RT", "T", None, phase, "O", "P", dt.datetime(2021, 5, 1)) for day, case, claim, phase in lines]
    return spark.createDataFrame(rows, BACKLOG_SNAPSHOTS)


def _folders():
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return [os.path.join(run, name) for name in ("landing", "table", "checkpoint")]


def test_states_by_hand(spark):
    landing, *folders = _folders()
    day = lambda n: n and dt.date(2021, 4, n)

    def arrive(*lines):
        _exports(spark, lines).coalesce(1).write.mode("append").parquet(landing)
        return {r[0]: tuple(r)[1:] for r in follow_case_states(spark, landing, *folders).collect()}

    first = arrive((1, 1, 10, REQ), (1, 2, 20, REQ), (1, 3, 30, FIN), (1, 3, 30, REQ), (2, 1, 10, REQ), (2, 1, 10, REQ))
    assert first == {
        1: (day(2), REQ, day(1), True, None), 2: (day(1), REQ, day(1), False, day(1)), 3: (day(1), f"{FIN} + {REQ}", day(1), False, day(1)),
    }
    # Only a line without a case shows that day 3 has an export: case 1 is gone, and so closed.
    second = arrive((3, None, None, REQ))
    assert second == first | {1: (day(2), REQ, day(1), False, day(2))}
    # A late row of day 2 takes case 2's closure back until day 3, when it is missing.
    assert arrive((2, 2, 20, REQ))[2] == (day(2), REQ, day(1), False, day(2))
    assert arrive((3, 2, 20, None), (4, 2, 20, None), (3, 2, 21, REQ))[2] == (day(4), None, day(4), True, day(3))


def test_history_is_a_short_table(spark):
    """Executors hold no case's history in memory, and a line that stays as it is costs one row."""
    landing, table, checkpoint = _folders()
    for days in (range(1, 11), range(16, 26), range(11, 16)):
        _exports(spark, [(day, case, 10, REQ) for day in days for case in range(20)]).write.mode("append").parquet(landing)
        follow_case_states(spark, landing, table, checkpoint)
    assert not os.path.exists(f"{checkpoint}/state")
    assert spark.read.parquet(f"{table}/runs/0").count() == 20


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_equals_the_batch_answer_after_a_restart(spark, request, folder):
    root = request.getfixturevalue(folder)
    exports = read_table(spark, root, "backlog_snapshots")
    landing, table, checkpoint = _folders()
    late = "pmod(xxhash64(case_id, snapshot_date), 5)"  # whole days of a case arrive out of order
    for part in (3, 0, 4):
        exports.where(f"{late} = {part}").repartition(2).write.mode("append").parquet(landing)
    follow_case_states(spark, landing, table, checkpoint, max_files_per_trigger=2)
    for part in (1, 2, 0):  # the last of them for a second time
        exports.where(f"{late} = {part}").coalesce(1).write.mode("append").parquet(landing)
    got = follow_case_states(spark, landing, table, checkpoint, max_files_per_trigger=2)
    expected = duck(root).execute(CASE_STATES_SQL)
    columns = [d[0] for d in expected.description]
    rows = expected.fetchall()
    assert_same_rows(got, rows, columns)
    assert_same_rows(read_case_states(spark, table), rows, columns)
