"""A key holding most lines: results stay exact when AQE splits its skewed partitions."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
from collections import Counter

import pytest

from compare import rows_of
from plantrack.operators import backlog as B
from plantrack.operators import closures as C
from plantrack.schemas import BACKLOG_SNAPSHOTS

D = dt.date(2021, 4, 29)


@pytest.fixture()
def skew_conf(spark):
    keys = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _hot_snapshots(spark):
    # Made-up lines: 3000 request lines of one all-null key on the plan day, that key three
    # times the next day (two not in request), and 200 ordinary keys closing once each.
    E = dt.datetime(2021, 1, 1)
    rows = [(D, None, None, None, "RT", f"T{i % 7}", None, "Solicitação", f"O{i % 11}", "P", E) for i in range(3000)]
    nxt = D + dt.timedelta(days=1)
    rows += [(nxt, None, None, None, "RT", "T", None, ph, "O", "P", E) for ph in ("Solicitação", "Análise", None)]
    for k in range(200):
        rows.append((D, k, E, 7700000001, "RT", "T", None, "Solicitação", "O", "P", E))
        rows.append((nxt, k, E, 7700000001, "RT", "T", None, "Finalizado", "O", "P", E))
    return spark.createDataFrame(rows, BACKLOG_SNAPSHOTS).repartition(8)


def test_hot_key_closures_exact_under_skew_splitting(spark, skew_conf):
    snaps = _hot_snapshots(spark)
    got = C.detect_closures_all_days(snaps)
    counts = Counter(r.case_id for r in got.collect())
    assert counts[None] == 3000 * 2
    assert all(counts[k] == 1 for k in range(200))
    assert sum(counts.values()) == 6000 + 200
    single = Counter(rows_of(C.detect_closures(snaps, D)))
    assert single == Counter(rows_of(got))
    # The hot key's partition of the left side was split across tasks.
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        got.explain()
    assert "SortMergeJoin(skew=true)" in buf.getvalue()


def test_hot_claim_counts_exact(spark, skew_conf):
    snaps = _hot_snapshots(spark)
    row = [r for r in B.claim_case_counts(snaps).collect() if r.claim_no == 7700000001][0]
    assert (row.cases, row.lines) == (200, 400)
