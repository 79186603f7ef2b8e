"""Jobs that write: reruns replace, restarts resume, empty days stay empty, manifests count."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from compare import _norm, assert_same_rows, rows_of


def rows_of_sql(rows):
    return [tuple(_norm(x) for x in r) for r in rows]
from conftest import duck
from plantrack.operators import closures as C
from plantrack.operators import validation as V
from plantrack.plans import daily_run


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_closure_log_partition_rerun_and_empty_day(spark, sf001):
    table = os.path.join(_fresh(), "closure_log")
    first = daily_run.write_closure_log_for_day(spark, sf001, table, "2021-04-29")
    first_rows, schema = first.count(), first.schema
    again = daily_run.write_closure_log_for_day(spark, sf001, table, "2021-04-29")
    assert_same_rows(again, duck(sf001).execute(C.CLOSURE_LOG_FOR_DAY_SQL).fetchall())
    assert first_rows == again.count()
    # A day without exports or follow-ups leaves an empty partition, and other days stay.
    empty = daily_run.write_closure_log_for_day(spark, sf001, table, "2019-01-01")
    assert empty.count() == 0
    table_rows = daily_run.read_closure_log(spark, table, schema)
    assert table_rows.count() == again.count()


def test_backfill_resumes_without_loss_or_doubling(spark, sf001):
    table = os.path.join(_fresh(), "closure_history")
    partial = daily_run.backfill_closure_log(spark, sf001, table, max_days=60).count()
    full_sql = duck(sf001).execute(C.CLOSURE_LOG_BACKFILL_SQL).fetchall()
    assert 0 < partial < len(full_sql)
    resumed = Counter(rows_of(daily_run.backfill_closure_log(spark, sf001, table)))
    assert resumed == Counter(tuple(r) for r in rows_of_sql(full_sql))
    rerun = daily_run.backfill_closure_log(spark, sf001, table)
    assert Counter(rows_of(rerun)) == resumed


def test_validated_plan_split(spark, sf001, odd):
    for root in (sf001, odd):
        out = _fresh()
        quarantine = daily_run.write_validated_plan(spark, root, out)
        assert_same_rows(quarantine, duck(root).execute(V.VALIDATE_PLAN_ENTRIES_SQL).fetchall())
        validated = spark.read.parquet(os.path.join(out, "validated_plan"))
        total = duck(root).execute("SELECT COUNT(*) FROM plan_entries").fetchall()[0][0]
        assert validated.count() + quarantine.count() == total


def test_daily_report_manifest_and_rerun(spark, sf001):
    out = _fresh()
    want = dict(duck(sf001).execute(daily_run.DAILY_REPORT_RUN_SQL).fetchall())
    got = {r.output: r.rows for r in daily_run.run_daily_report(spark, sf001, out).collect()}
    assert got == want
    again = {r.output: r.rows for r in daily_run.run_daily_report(spark, sf001, out).collect()}
    assert again == want


def test_empty_extract_is_still_written(spark, sf001):
    out = _fresh()
    manifest = daily_run.run_daily_report(spark, sf001, out, plan_day="2020-01-05")
    rows = {r.output: r.rows for r in manifest.collect()}
    assert rows["extract_prestacao_de_contas"] == 0
    assert os.path.isdir(os.path.join(out, "extracts", "plan_day=2020-01-05", "prestacao_de_contas"))


def test_linked_claim_groups_match_union_find(spark, odd):
    con = duck(odd)
    edges = con.execute(
        "SELECT DISTINCT case_id, claim_no FROM (SELECT case_id, claim_no FROM backlog_snapshots "
        "UNION ALL SELECT case_id, claim_no FROM follow_ups) WHERE case_id IS NOT NULL AND claim_no IS NOT NULL"
    ).fetchall()
    nodes = [r[0] for r in con.execute(
        "SELECT DISTINCT case_id FROM (SELECT case_id FROM backlog_snapshots UNION ALL "
        "SELECT case_id FROM follow_ups) WHERE case_id IS NOT NULL"
    ).fetchall()]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_case = {}
    for case, claim in edges:
        if claim in first_case:
            a, b = find(case), find(first_case[claim])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_case[claim] = case
    groups: dict = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = []
    for members in groups.values():
        g = min(members)
        want += [(m, g, len(members)) for m in members]
    got = daily_run.linked_claim_groups(spark, odd)
    assert_same_rows(got, want)


def test_history_queries_read_a_maintained_closure_table(spark, sf001):
    from plantrack.plans import report

    table = os.path.join(_fresh(), "closure_history")
    daily_run.backfill_closure_log(spark, sf001, table).count()
    for query in (report.plan_adherence_with_history, report.owner_plan_adherence_daily, report.adherence_month_pivot):
        derived = Counter(rows_of(query(spark, sf001)))
        stored = Counter(rows_of(query(spark, sf001, closure_table=table)))
        assert derived == stored, query.__name__


def test_closure_analytics_read_a_maintained_closure_table(spark, sf001):
    from plantrack.plans import analytics

    table = os.path.join(_fresh(), "closure_history")
    daily_run.backfill_closure_log(spark, sf001, table).count()
    for query in (analytics.closures_by_owner_daily, analytics.time_to_close, analytics.unplanned_closures):
        assert Counter(rows_of(query(spark, sf001))) == Counter(rows_of(query(spark, sf001, closure_table=table)))
