"""A hand-worked case: small made-up rows whose expected results were derived by hand.

The rows exercise null keys matching, vanished cases, repeated next-day keys, a negative
case id, ties in the one-line-per-item rule, mapped portfolios and phases, a null portfolio,
a null case id, a plan day after the cutoff, and lines of earlier plan days.
"""

from __future__ import annotations

import datetime as dt

import pytest

from plantrack.operators import adherence as A
from plantrack.operators import closures as C
from plantrack.operators import reconcile as R
from plantrack.schemas import BACKLOG_SNAPSHOTS, FOLLOW_UPS, PLAN_ENTRIES

D = dt.date(2021, 4, 29)
E = dt.datetime(2021, 1, 1)
REQ, FU, FIN = "Solicitação", "Follow Up", "Finalizado"
PC, PE, GC, AC, AGC = "PRESTAÇÃO DE CONTAS", "PLANOS ECONOMICOS", "Grandes Causas", "ASSUNTOS CORPORATIVOS", "Acorp e Grandes Causas"
LOADED = dt.datetime(2021, 4, 30, 6)


def _snap(day, case, claim, portfolio, phase):
    return (day, case, E, claim, "RT", "T", dt.datetime(2021, 5, 10), phase, "O", portfolio, LOADED)


@pytest.fixture(scope="module")
def golden(spark):
    nxt = D + dt.timedelta(days=1)
    snaps = [
        _snap(D, 1, 10, PC, REQ),
        _snap(D, 2, None, PC, REQ),
        _snap(D, 3, 30, PC, REQ),
        _snap(D, 4, 40, PE, REQ),
        _snap(D, 5, 50, GC, REQ),
        _snap(D, 6, 60, PE, "Análise"),
        _snap(D, -7, 70, PE, REQ),
        _snap(nxt, 1, 10, None, FIN),
        _snap(nxt, 2, None, None, REQ),
        _snap(nxt, 4, 40, None, "Análise"),
        _snap(nxt, 4, 40, None, FIN),
        _snap(nxt, 5, 50, None, None),
    ]
    fups = [(D, 8, E, None, AC, "RT", FIN, "T", "O", "telefone", None, "made-up note")]

    def plan(entry, case, portfolio, phase, day, due):
        return (entry, case, portfolio, "RT", "new", phase, "T", E, due, day, "O")

    def due(month, day):
        return dt.datetime(2021, month, day)

    lines = [
        plan(1, 1, PC, REQ, D, due(5, 10)),
        plan(2, 1, PC, REQ, D, due(5, 5)),
        plan(3, 2, PC, REQ, D, due(5, 10)),
        plan(4, 3, PC, REQ, D, None),
        plan(5, 3, PC, FIN, D, due(5, 1)),
        plan(6, 4, PE, REQ, D, due(5, 10)),
        plan(7, -7, PE, REQ, D, due(5, 10)),
        plan(8, 5, GC, REQ, D, due(5, 10)),
        plan(9, 8, AC, FIN, D, due(5, 10)),
        plan(10, 9, PE, REQ, D, due(5, 10)),
        plan(11, 9, PE, "Triagem", D, due(5, 20)),
        plan(12, 1, PC, REQ, dt.date(2021, 1, 15), due(5, 10)),
        plan(13, 10, PC, REQ, dt.date(2020, 1, 15), due(5, 10)),
        plan(14, 11, PC, REQ, dt.date(2021, 4, 30), due(5, 10)),
        plan(15, 12, None, REQ, D, due(5, 10)),
        plan(16, None, PE, REQ, dt.date(2021, 3, 10), due(5, 10)),
    ]
    s = spark.createDataFrame(snaps, BACKLOG_SNAPSHOTS)
    f = spark.createDataFrame(fups, FOLLOW_UPS)
    p = spark.createDataFrame(lines, PLAN_ENTRIES)
    log = C.closure_log_for_day(s, f, D)
    status = R.request_status(R.reconcile_plan(R.normalize_plan(p, D), log))
    return {"snaps": s, "fups": f, "plan": p, "log": log, "status": status}


def test_closures(golden):
    rows = C.detect_closures(golden["snaps"], D).collect()
    assert sorted(r.case_id for r in rows) == [-7, 1, 3, 4, 4, 5]
    assert golden["log"].count() == 7


def test_status_and_extracts(golden):
    status = {r.entry_id: r.status for r in golden["status"].collect()}
    assert status == {
        2: "Baixado", 3: "nao baixado", 4: "Baixado", 6: "Baixado", 7: "nao baixado", 8: "Baixado",
        12: "nao baixado", 13: "nao baixado", 15: "nao baixado", 16: "nao baixado",
    }
    extracts = R.portfolio_extracts(golden["status"], D).collect()
    by_portfolio: dict = {}
    for r in sorted(extracts, key=lambda r: r.position):
        by_portfolio.setdefault(r.portfolio, []).append(r.entry_id)
    assert by_portfolio == {PC: [2, 3, 4], PE: [6, 7]}
    kept = {r.entry_id for r in R.reconcile_plan(R.normalize_plan(golden["plan"], D), golden["log"]).collect()}
    assert 9 in kept and 11 in kept and 1 not in kept and 5 not in kept and 10 not in kept


def test_plan_adherence_reports(golden):
    daily = A.plan_adherence_daily(golden["status"])
    got = {(r.portfolio, r.plan_date): (r.allocated, r.closed_in_plan, r.adherence_label) for r in daily.collect()}
    assert got == {
        (AGC, D): (1, 1, "100.0%"),
        (PE, dt.date(2021, 3, 10)): (0, 0, "nan%"),
        (PE, D): (2, 2, "100.0%"),
        (PC, dt.date(2020, 1, 15)): (1, 0, "0.0%"),
        (PC, dt.date(2021, 1, 15)): (1, 0, "0.0%"),
        (PC, D): (3, 2, "66.66666666666666%"),
    }
    yearly = {(r.portfolio, r.year): (r.allocated, r.closed_in_plan, r.adherence_label) for r in A.plan_adherence_yearly(daily).collect()}
    assert yearly == {
        (AGC, 2021): (1, 1, "100.0%"),
        (PE, 2021): (2, 2, "100.0%"),
        (PC, 2020): (1, 0, "0.0%"),
        (PC, 2021): (4, 2, "50.0%"),
    }
    monthly = {(r.portfolio, r.period): (r.allocated, r.closed_in_plan, r.adherence_label) for r in A.plan_adherence_monthly(daily).collect()}
    assert monthly == {
        (AGC, "4"): (1, 1, "100.0%"),
        (PE, "3"): (0, 0, "nan%"),
        (PE, "4"): (2, 2, "100.0%"),
        (PC, "JAN"): (2, 0, "0.0%"),
        (PC, "4"): (3, 2, "66.66666666666666%"),
    }


def test_production_adherence_reports(golden):
    closed = {(r.portfolio, r.phase): r.closed for r in A.closed_volume(golden["log"]).collect()}
    assert closed == {(AGC, FU): 1, (AGC, REQ): 1, (PE, REQ): 3, (PC, REQ): 2}
    planned = A.planned_volume(golden["plan"], D)
    daily = A.production_adherence_daily(planned, A.closed_volume(golden["log"]))
    got = {(r.portfolio, r.phase, r.plan_date): (r.allocated, r.closed, r.adherence_label) for r in daily.collect()}
    assert got == {
        (AGC, FU, D): (1, 1, "100.0%"),
        (AGC, REQ, D): (1, 1, "100.0%"),
        (PE, REQ, dt.date(2021, 3, 10)): (0, None, "nan%"),
        (PE, REQ, D): (3, 3, "100.0%"),
        (PE, "Triagem", D): (1, None, "nan%"),
        (PC, FU, D): (1, None, "nan%"),
        (PC, REQ, dt.date(2020, 1, 15)): (1, None, "nan%"),
        (PC, REQ, dt.date(2021, 1, 15)): (1, None, "nan%"),
        (PC, REQ, D): (4, None, "nan%"),
    }
    total = {(r.portfolio, r.phase): (r.allocated, r.closed, r.adherence_label) for r in A.production_adherence_total(daily).collect()}
    assert total == {
        (AGC, FU): (1, 1, "100.0%"),
        (AGC, REQ): (1, 1, "100.0%"),
        (PE, REQ): (3, 3, "100.0%"),
        (PE, "Triagem"): (1, 0, "0.0%"),
        (PC, FU): (1, 0, "0.0%"),
        (PC, REQ): (6, 0, "0.0%"),
    }
    monthly = {(r.portfolio, r.phase, r.period): (r.allocated, r.closed, r.adherence_label) for r in A.production_adherence_monthly(daily).collect()}
    assert monthly == {
        (AGC, FU, "4"): (1, 1, "100.0%"),
        (AGC, REQ, "4"): (1, 1, "100.0%"),
        (PE, REQ, "3"): (0, 0, "nan%"),
        (PE, REQ, "4"): (3, 3, "100.0%"),
        (PE, "Triagem", "4"): (1, 0, "0.0%"),
        (PC, FU, "4"): (1, 0, "0.0%"),
        (PC, REQ, "JAN"): (2, 0, "0.0%"),
        (PC, REQ, "4"): (4, 0, "0.0%"),
    }
    true_ratio = A.production_adherence_daily(planned, A.closed_volume(golden["log"]), match_counts=False)
    pc = [r for r in true_ratio.collect() if (r.portfolio, r.phase, r.plan_date) == (PC, REQ, D)][0]
    assert (pc.allocated, pc.closed, pc.adherence_label) == (4, 2, "50.0%")


def test_plain_decimal_labels(spark):
    from pyspark.sql import functions as F

    from plantrack.functions import percent_label

    df = spark.createDataFrame([(0.0001,), (1e-7,), (12345678.5,), (1e20,), (None,), (33.33333333333333,)], "p double")
    got = [r[0] for r in df.select(percent_label(F.col("p"))).collect()]
    assert got == ["0.0001%", "0.0000001%", "12345678.5%", "100000000000000000000.0%", "nan%", "33.33333333333333%"]
