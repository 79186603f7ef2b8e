"""Approximate and sampling queries checked against exact brute-force answers."""

from __future__ import annotations

import math

import pytest

from conftest import duck, sf_dir
from plantrack.plans import analytics


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_cases_within_error(spark, folder):
    root = sf_dir(folder)
    exact = {
        (d, p): n
        for d, p, n in duck(root)
        .execute(
            "SELECT snapshot_date, portfolio, COUNT(DISTINCT case_id) FROM backlog_snapshots GROUP BY 1, 2"
        )
        .fetchall()
    }
    got = {(r[0], r[1]): r[2] for r in analytics.distinct_cases_approx(spark, root).collect()}
    assert set(got) == set(exact)
    within = 0
    for key, n in exact.items():
        a = got[key]
        if n <= 100:
            assert a == n, key
        err = abs(a - n) / n if n else float(a != 0)
        assert err <= 0.15, key
        within += err <= 0.05
    assert within >= 0.95 * len(exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_claims_thresholds(spark, folder):
    root = sf_dir(folder)
    con = duck(root)
    total = con.execute("SELECT COUNT(*) FROM backlog_snapshots").fetchall()[0][0]
    counts = dict(
        con.execute(
            "SELECT claim_no, COUNT(*) FROM backlog_snapshots WHERE claim_no IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    got = {r[0]: r[1] for r in analytics.top_claims_approx(spark, root).collect()}
    for claim, n in counts.items():
        if n >= 0.01 * total:
            assert claim in got
        if n < 0.005 * total:
            assert claim not in got
    for claim, approx_lines in got.items():
        assert abs(approx_lines - counts[claim]) <= 0.001 * total
    assert got, "the collective claim must be reported"


def test_quantiles_are_group_values_with_bounded_rank(spark, sf001):
    from plantrack.operators.closure_analytics import TIME_TO_CLOSE_SQL

    days_sql = TIME_TO_CLOSE_SQL.split("SELECT portfolio, CAST(year")[0] + " SELECT portfolio, days FROM d"
    groups: dict = {}
    for p, d in duck(sf001).execute(days_sql).fetchall():
        groups.setdefault(p, []).append(d)
    rows = analytics.time_to_close_quantiles_approx(spark, sf001).collect()
    assert {r.portfolio for r in rows} == set(groups)
    for r in rows:
        values = sorted(groups[r.portfolio])
        n = len(values)
        assert r.closures == n
        for q, v in ((0.5, r.p50_days), (0.9, r.p90_days)):
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_audit_sample_is_repeatable_sub_multiset(spark, sf001):
    from collections import Counter

    from plantrack.operators import closures as C
    from plantrack.sources import read_table

    population = C.detect_closures_all_days(read_table(spark, sf001, "backlog_snapshots"))
    a = analytics.closure_audit_sample(spark, sf001, seed=5)
    b = analytics.closure_audit_sample(spark, sf001, seed=5)
    rows_a = Counter(tuple(r) for r in a.collect())
    assert rows_a == Counter(tuple(r) for r in b.collect())
    from plantrack.operators.closure_analytics import _mapped

    pop = Counter(tuple(r) for r in _mapped(population).collect())
    assert not (rows_a - pop)
    per_portfolio_pop = Counter(k[1] for k in pop.elements())
    per_portfolio_got = Counter(k[1] for k in rows_a.elements())
    for p, n in per_portfolio_pop.items():
        expected = n * 0.01
        assert abs(per_portfolio_got.get(p, 0) - expected) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
