"""Forecast and propensity: brute-force method check and held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from conftest import duck
from plantrack.operators import closures as C
from plantrack.operators.forecast import closure_volume_forecast
from plantrack.operators.propensity import fit_propensity, propensity_features, score_propensity
from plantrack.plans import analytics, report
from plantrack.sources import load_inputs


def test_forecast_equals_fading_weekday_means(spark, sf001):
    got = {(r.portfolio, r.stage, r.forecast_date): r.forecast_closed for r in analytics.closure_volume_forecast(spark, sf001).collect()}
    con = duck(sf001)
    history = con.execute(
        "WITH " + C.CLOSURE_HISTORY_CTE + " SELECT CASE WHEN portfolio IN ('ASSUNTOS CORPORATIVOS', 'Grandes Causas') "
        "THEN 'Acorp e Grandes Causas' ELSE portfolio END, stage, closed_on, COUNT(case_id) FROM closure_history "
        "WHERE portfolio IS NOT NULL GROUP BY 1, 2, 3"
    ).fetchall()
    days = sorted(r[0] for r in con.execute("WITH " + C.ALL_CLOSURES_CTE + " SELECT plan_day FROM plan_days").fetchall())
    last_export = con.execute("SELECT MAX(snapshot_date) FROM backlog_snapshots").fetchall()[0][0]
    weight = {d: 0.5 ** ((days[-1] - d).days / 28) for d in days}
    counts = defaultdict(int)
    series = set()
    for p, s, d, n in history:
        if d in weight:
            counts[(p, s, d)] += n
            series.add((p, s))
    want = {}
    for p, s in series:
        for k in range(1, 8):
            fd = last_export + dt.timedelta(days=k)
            same = [d for d in days if d.weekday() == fd.weekday()]
            want[(p, s, fd)] = sum(counts[(p, s, d)] * weight[d] for d in same) / sum(weight[d] for d in same)
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert math.isclose(got[key], value, rel_tol=1e-9), key


def test_forecast_covers_every_day_after_a_short_history(spark, sf001):
    inp = load_inputs(spark, sf001)
    snaps = inp.backlog_snapshots.where("snapshot_date >= date'2021-04-27'")
    rows = closure_volume_forecast(C.closure_log_all_days(snaps, inp.follow_ups), snaps).collect()
    per_series = defaultdict(list)
    for r in rows:
        per_series[(r.portfolio, r.stage)].append(r)
    assert per_series
    for found in per_series.values():
        assert sorted(r.forecast_date for r in found) == [dt.date(2021, 5, d) for d in range(1, 8)]
        seen = [r.forecast_closed for r in found if r.basis_days]
        assert len(seen) == 3
        for r in found:
            assert r.basis_days or min(seen) <= r.forecast_closed <= max(seen)


def test_forecast_beats_zero_on_held_out_week(spark, sf001):
    inp = load_inputs(spark, sf001)
    cutoff = dt.date(2021, 4, 22)
    snaps = inp.backlog_snapshots.where(f"snapshot_date <= date'{cutoff}'")
    history = C.closure_log_all_days(snaps, inp.follow_ups)
    fc = {(r.portfolio, r.stage, r.forecast_date): r.forecast_closed for r in closure_volume_forecast(history, snaps).collect()}
    actual = defaultdict(int)
    full = C.closure_log_all_days(inp.backlog_snapshots, inp.follow_ups)
    for r in full.where(f"closed_on > date'{cutoff}'").collect():
        key = (r.portfolio if r.portfolio not in ("ASSUNTOS CORPORATIVOS", "Grandes Causas") else "Acorp e Grandes Causas", r.stage, r.closed_on)
        if r.case_id is not None:
            actual[key] += 1
    keys = [k for k in fc if k in actual or k[2] <= dt.date(2021, 4, 29)]
    model_err = sum(abs(fc[k] - actual.get(k, 0)) for k in keys)
    zero_err = sum(actual.get(k, 0) for k in keys)
    assert model_err < zero_err


def _log_loss(rows, p_of):
    eps = 1e-12
    total = 0.0
    for r in rows:
        p = min(max(p_of(r), eps), 1 - eps)
        total -= r.label * math.log(p) + (1 - r.label) * math.log(1 - p)
    return total / len(rows)


def test_propensity_held_out_beats_base_rate(spark, sf001):
    status = report.request_status(spark, sf001, "2021-04-29", history=True)
    feats = propensity_features(status)
    train = feats.where("plan_date < date'2021-04-01'")
    test = feats.where("plan_date >= date'2021-04-01' AND plan_date < date'2021-04-29'")
    model = fit_propensity(train)
    scored = score_propensity(model, test).collect()
    base = train.agg({"label": "avg"}).first()[0]
    assert _log_loss(scored, lambda r: r.close_probability) <= _log_loss(scored, lambda r: base)


def test_propensity_scores_plan_day_lines(spark, sf001):
    out = report.request_closure_propensity(spark, sf001)
    rows = out.collect()
    assert rows and all(r.plan_date == dt.date(2021, 4, 29) for r in rows)
    assert all(0.0 <= r.close_probability <= 1.0 for r in rows)
    n_lines = report.request_status(spark, sf001, history=True).where("plan_date = date'2021-04-29'").count()
    assert len(rows) == n_lines
