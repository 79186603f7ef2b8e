"""Laws the reports must satisfy, and closure detection against a brute-force pair join."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import rows_of
from conftest import sf_dir
from plantrack.operators import closures as C
from plantrack.operators import reconcile as R
from plantrack.plans import analytics, report
from plantrack.schemas import BACKLOG_SNAPSHOTS
from plantrack.sources import read_table

D = dt.date(2021, 4, 29)
PHASES = ["Solicitação", "Análise", None, " Solicitação"]


def _brute_force(rows):
    prev = [r for r in rows if r[0] == D]
    curr = [r for r in rows if r[0] == D + dt.timedelta(days=1)]
    out = []
    for p in prev:
        if p[7] != "Solicitação":
            continue
        partners = [c for c in curr if (c[1], c[2], c[3]) == (p[1], p[2], p[3])]
        if not partners:
            out.append(p[1])
        out.extend(p[1] for c in partners if c[7] != "Solicitação")
    return Counter(out)


snapshot_rows = st.lists(
    st.tuples(
        st.sampled_from([D, D + dt.timedelta(days=1)]),
        st.sampled_from([1, 2, None]),
        st.sampled_from([dt.datetime(2021, 1, 1), None]),
        st.sampled_from([10, None]),
        st.sampled_from(PHASES),
    ),
    max_size=14,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(snapshot_rows)
def test_detect_closures_matches_pair_join(spark, rows):
    full = [(d, c, e, k, "RT", "T", None, ph, "O", "P", dt.datetime(2021, 5, 1)) for d, c, e, k, ph in rows]
    df = spark.createDataFrame(full, BACKLOG_SNAPSHOTS)
    got = Counter(r.case_id for r in C.detect_closures(df, D).collect())
    assert got == _brute_force(full)
    # Every-day detection covers a day only when the next day's export exists.
    if any(r[0] != D for r in full) and any(r[0] == D for r in full):
        every_day = Counter(r.case_id for r in C.detect_closures_all_days(df).where(F.col("closed_on") == D).collect())
        assert every_day == got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_laws(spark, folder):
    root = sf_dir(folder)
    daily = report.plan_adherence_daily(spark, root).collect()
    assert all(r.closed_in_plan <= r.allocated for r in daily)
    yearly = report.plan_adherence_yearly(spark, root).collect()
    assert sum(r.allocated for r in yearly) == sum(r.allocated for r in daily)
    assert sum(r.closed_in_plan for r in yearly) == sum(r.closed_in_plan for r in daily)
    merged = {(r.portfolio, r.phase, r.period): (r.allocated, r.closed_in_plan) for r in report.plan_adherence_monthly(spark, root).collect()}
    summed: Counter = Counter()
    closed: Counter = Counter()
    for r in report.plan_adherence_monthly_by_year(spark, root).collect():
        summed[(r.portfolio, r.phase, r.period)] += r.allocated
        closed[(r.portfolio, r.phase, r.period)] += r.closed_in_plan
    assert merged == {k: (summed[k], closed[k]) for k in summed}
    prod = report.production_adherence_daily(spark, root).collect()
    assert all(r.adherence_pct in (None, 100.0) for r in prod)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_one_line_per_item_and_losers(spark, folder):
    root = sf_dir(folder)
    reconciled = report.reconcile_plan(spark, root)
    keys = reconciled.select(*[F.coalesce(F.col(c).cast("string"), F.lit("<null>")) for c in R.ITEM_KEY])
    assert keys.distinct().count() == reconciled.count()
    losers = report.plan_dedup_losers(spark, root).count()
    assert losers + reconciled.count() == report.normalize_plan(spark, root).count()


def test_flow_balance_law(spark, odd):
    for r in analytics.backlog_flow_balance(spark, odd).collect():
        assert r.closing == r.opening + r.arrivals - r.departures


def test_closures_survive_repartitioning(spark, odd):
    snaps = read_table(spark, odd, "backlog_snapshots")
    base = Counter(rows_of(C.detect_closures_all_days(snaps)))
    shuffled = snaps.repartition(13, F.rand(7))
    assert Counter(rows_of(C.detect_closures_all_days(shuffled))) == base
