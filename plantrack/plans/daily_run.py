"""Jobs that write: the day's closure log, the history backfill, plan validation, and the
whole daily report with its manifest.

Outputs live under an output folder given by the caller; when none is given they go to a
fresh folder under the session's shared checkpoint folder. Every write replaces what it
owns, so rerunning a day, or restarting after a failure, never doubles an output.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantrack import sinks
from plantrack.functions import as_date
from plantrack.operators import adherence as A
from plantrack.operators import closures as C
from plantrack.operators import graph as G
from plantrack.operators import reconcile as R
from plantrack.operators import stock as ST
from plantrack.operators import validation as V
from plantrack.runtime import path_exists, scratch_folder
from plantrack.schemas import CLOSURE_LOG_COLUMNS, CLOSURE_LOG_SCHEMA, DEFAULT_PLAN_DAY, DEFAULT_STOCK_DAY, EXTRACT_PORTFOLIOS
from plantrack.sources import load_inputs, read_table

Day = str | dt.date
_ONE_DAY = dt.timedelta(days=1)
_PROGRESS = "plan_day date, mark string"
_CURRENT = "portfolio string, path string"


def read_closure_log(spark: SparkSession, table_root: str, schema) -> DataFrame:
    """Read the closure-log table (partitioned by ``closed_on``) with its declared schema."""
    rows = spark.read.schema(schema).option("basePath", table_root).parquet(table_root)
    return rows.select(*CLOSURE_LOG_COLUMNS)


def write_closure_log_for_day(
    spark: SparkSession, root: str, table_root: str, plan_day: Day = DEFAULT_PLAN_DAY
) -> DataFrame:
    """Write the day's closure log as its ``closed_on`` partition and return what was written."""
    inp = load_inputs(spark, root)
    log = C.closure_log_for_day(inp.backlog_snapshots, inp.follow_ups, plan_day)
    path = sinks.write_day_partition(log, table_root, "closed_on", plan_day)
    written = spark.read.schema(log.drop("closed_on").schema).parquet(path)
    return written.withColumn("closed_on", F.lit(as_date(plan_day))).select(*CLOSURE_LOG_COLUMNS)


def closure_log_for_day_job(spark: SparkSession, root: str, plan_day: Day = DEFAULT_PLAN_DAY) -> DataFrame:
    """The day's closure log written to a fresh closure-log table, read back from it."""
    return write_closure_log_for_day(spark, root, scratch_folder(spark, "closure_log"), plan_day)


def _day_marks(rows: DataFrame, day: str) -> dict[dt.date, str]:
    """A mark per calendar day that changes when the day's rows do, in whatever order they lie."""
    marks = rows.groupBy(day).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).alias("mark")
    )
    return {r[day]: f"{r.n}:{r.mark}" for r in marks.collect()}


def backfill_closure_log(spark: SparkSession, root: str, table_root: str, max_days: int | None = None) -> DataFrame:
    """Bring the closure log of every plan day up to date, all outstanding days in one job.

    A progress table holds, per plan day, a mark of the exports and follow-ups it was computed
    from. Days that are new, or whose inputs have changed since (an export that loaded late),
    are computed and replace their own partitions only; a day left without closures or without
    its exports is emptied. Progress is recorded last, so a restart redoes unrecorded days and
    none is lost or doubled. ``max_days`` bounds the days of one call, to catch up in steps.
    """
    inp = load_inputs(spark, root)
    exports = _day_marks(inp.backlog_snapshots, "snapshot_date")
    contacts = _day_marks(inp.follow_ups, "followup_day")
    marks = {
        day: f"{mark}/{exports[day + _ONE_DAY]}/{contacts.get(day)}"
        for day, mark in exports.items()
        if day is not None and day + _ONE_DAY in exports
    }
    progress_path = f"{table_root.rstrip('/')}/_progress"
    done = {}
    if path_exists(spark, f"{progress_path}/_SUCCESS"):
        done = {r.plan_day: r.mark for r in spark.read.schema(_PROGRESS).parquet(progress_path).collect()}
    outstanding = sorted(day for day in marks.keys() | done.keys() if marks.get(day) != done.get(day))[:max_days]
    if not outstanding:
        return read_closure_log(spark, table_root, CLOSURE_LOG_SCHEMA)

    days = [F.lit(day) for day in outstanding]
    with_next = [F.lit(day) for day in sorted({d for day in outstanding for d in (day, day + _ONE_DAY)})]
    snapshots = inp.backlog_snapshots.where(F.col("snapshot_date").isin(with_next))
    follow_ups = inp.follow_ups.where(F.col("followup_day").isin(days))
    log = C.closure_log_all_days(snapshots, follow_ups).where(F.col("closed_on").isin(days))
    stored = set()
    if any(path_exists(spark, sinks.day_partition_path(table_root, "closed_on", day)) for day in outstanding):
        old = read_closure_log(spark, table_root, CLOSURE_LOG_SCHEMA).where(F.col("closed_on").isin(days))
        stored = {r.closed_on for r in old.select("closed_on").distinct().collect()}
    sinks.write_days(log, table_root, "closed_on")
    if stored:
        again = log.where(F.col("closed_on").isin([F.lit(day) for day in stored]))
        for day in stored - {r.closed_on for r in again.select("closed_on").distinct().collect()}:
            sinks.write_day_partition(log, table_root, "closed_on", day)
    for day in outstanding:
        done[day] = marks.get(day)
    recorded = [(day, mark) for day, mark in sorted(done.items()) if mark is not None]
    spark.createDataFrame(recorded, _PROGRESS).coalesce(1).write.mode("overwrite").parquet(progress_path)
    return read_closure_log(spark, table_root, CLOSURE_LOG_SCHEMA)


def closure_log_backfill_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole closure-log history written to a fresh table, read back from it."""
    return backfill_closure_log(spark, root, scratch_folder(spark, "closure_history"))


def write_validated_plan(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Write failing plan lines with reasons to a quarantine table and passing lines to the
    validated plan table; return the quarantine rows."""
    plan = read_table(spark, root, "plan_entries")
    quarantine = sinks.write_table(V.validate_plan_entries(plan), f"{out_root.rstrip('/')}/quarantine")
    sinks.write_table(V.passing_plan_entries(plan), f"{out_root.rstrip('/')}/validated_plan")
    return spark.read.parquet(quarantine)


def validate_plan_entries(spark: SparkSession, root: str) -> DataFrame:
    """Plan lines missing a field the reports rely on, with the names of the missing fields."""
    return V.validate_plan_entries(read_table(spark, root, "plan_entries"))


def linked_claim_groups(spark: SparkSession, root: str) -> DataFrame:
    """Case folders grouped transitively through shared claim numbers."""
    inp = load_inputs(spark, root)
    return G.connected_case_groups([inp.backlog_snapshots, inp.follow_ups])


_REPORTS = (
    "plan_adherence_daily",
    "plan_adherence_yearly",
    "plan_adherence_monthly",
    "production_adherence_daily",
    "production_adherence_total",
    "production_adherence_monthly",
)


def run_daily_report(
    spark: SparkSession,
    root: str,
    out_root: str,
    plan_day: Day = DEFAULT_PLAN_DAY,
    portfolios: tuple[str, ...] = EXTRACT_PORTFOLIOS,
    stock_day: str = DEFAULT_STOCK_DAY,
    max_parallel_writes: int = 4,
) -> DataFrame:
    """Run the whole daily report for ``plan_day``; write every output; return a manifest.

    The closure log is written first and read back, so every later output reuses it
    instead of recomputing the snapshot comparison. The other outputs are independent
    small jobs, submitted from up to ``max_parallel_writes`` threads so the scheduler can
    run their stages side by side; each still replaces only its own folder, so a rerun after
    any failure is safe. The manifest has one row per output with the row count read back
    from what was written.
    """
    out = out_root.rstrip("/")
    day = as_date(plan_day).isoformat()
    inp = load_inputs(spark, root)
    log = write_closure_log_for_day(spark, root, f"{out}/closure_log", plan_day)
    status = R.request_status(R.reconcile_plan(R.normalize_plan(inp.plan_entries, plan_day), log)).persist()
    try:
        extracts = R.portfolio_extracts(status, plan_day, portfolios)
        daily = A.plan_adherence_daily(status)
        prod_daily = A.production_adherence_daily(A.planned_volume(inp.plan_entries, plan_day), A.closed_volume(log))
        reports = {
            "plan_adherence_daily": daily,
            "plan_adherence_yearly": A.plan_adherence_yearly(daily),
            "plan_adherence_monthly": A.plan_adherence_monthly(daily),
            "production_adherence_daily": prod_daily,
            "production_adherence_total": A.production_adherence_total(prod_daily),
            "production_adherence_monthly": A.production_adherence_monthly(prod_daily),
        }
        writes = {
            f"extract_{sinks.portfolio_slug(p)}": (
                lambda p=p: sinks.write_extracts(extracts, f"{out}/extracts/plan_day={day}", [p])[p]
            )
            for p in portfolios
        }
        for name in _REPORTS:
            writes[name] = lambda name=name: sinks.write_table(reports[name], f"{out}/{name}/plan_day={day}")
        writes["stock_on_date"] = lambda: sinks.write_table(
            ST.stock_on_date(inp.stock_cnd, stock_day), f"{out}/stock_on_date/plan_day={day}"
        )
        written = {"closure_log": sinks.day_partition_path(f"{out}/closure_log", "closed_on", plan_day)}
        written.update(_run_concurrently(writes, max_parallel_writes))
    finally:
        status.unpersist()
    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows")
        for name, path in written.items()
    ]
    manifest = counts[0]
    for c in counts[1:]:
        manifest = manifest.unionByName(c)
    return manifest


def _run_concurrently(writes: dict[str, Callable[[], str]], max_workers: int) -> dict[str, str]:
    """Run independent write actions from a few threads; re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=max(1, max_workers)) as pool:
        futures = {name: pool.submit(fn) for name, fn in writes.items()}
        return {name: f.result() for name, f in futures.items()}


def daily_report_run(spark: SparkSession, root: str, plan_day: Day = DEFAULT_PLAN_DAY) -> DataFrame:
    """The daily report written to a fresh output folder; returns its manifest of row counts."""
    return run_daily_report(spark, root, scratch_folder(spark, "daily_report"), plan_day)


def _count_sql(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS output, CAST(COUNT(*) AS BIGINT) AS rows FROM ({sql})"


def _daily_report_sql() -> str:
    from plantrack.operators import closures as C_
    from plantrack.operators import reconcile as R_
    from plantrack.operators import stock as ST_

    extract = R_.PORTFOLIO_EXTRACTS_SQL.replace(
        "portfolio IN ('PRESTAÇÃO DE CONTAS', 'PLANOS ECONOMICOS')", "portfolio = '{p}'"
    )
    parts = [
        _count_sql("closure_log", C_.CLOSURE_LOG_FOR_DAY_SQL),
        _count_sql("extract_prestacao_de_contas", extract.format(p="PRESTAÇÃO DE CONTAS")),
        _count_sql("extract_planos_economicos", extract.format(p="PLANOS ECONOMICOS")),
    ]
    for name in _REPORTS:
        parts.append(_count_sql(name, getattr(A, f"{name.upper()}_SQL")))
    parts.append(_count_sql("stock_on_date", ST_.STOCK_ON_DATE_SQL))
    return " UNION ALL ".join(parts)


# Result SQL (DuckDB): the manifest of the default day's report.
DAILY_REPORT_RUN_SQL = _daily_report_sql()


def validate_plan_entries_job(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine and validated plan tables written to a fresh folder; returns the quarantine."""
    return write_validated_plan(spark, root, scratch_folder(spark, "plan_validation"))


def write_portfolio_extracts(
    spark: SparkSession,
    root: str,
    out_root: str,
    plan_day: Day = DEFAULT_PLAN_DAY,
    portfolios: tuple[str, ...] = EXTRACT_PORTFOLIOS,
) -> DataFrame:
    """Write the plan day's request lines as one extract per requested portfolio; return them.

    A run replaces all extracts of the one before: a portfolio that it no longer asks for is left
    with an empty extract. The table ``current`` beside the extracts lists those of the latest run
    (portfolio, path); it is written last, so a rerun after a failure empties the same ones again.
    """
    inp = load_inputs(spark, root)
    log = C.closure_log_for_day(inp.backlog_snapshots, inp.follow_ups, plan_day, counted=True)
    status = R.request_status(R.reconcile_plan(R.normalize_plan(inp.plan_entries, plan_day), log))
    extracts = R.portfolio_extracts(status, plan_day, portfolios)
    listed = f"{out_root.rstrip('/')}/current"
    before = []
    if path_exists(spark, f"{listed}/_SUCCESS"):
        before = [r.portfolio for r in spark.read.schema(_CURRENT).parquet(listed).collect()]
    sinks.write_extracts(extracts.limit(0), out_root, [p for p in before if p not in portfolios])
    paths = sinks.write_extracts(extracts, out_root, portfolios)
    sinks.write_table(spark.createDataFrame(list(paths.items()), _CURRENT).coalesce(1), listed)
    return spark.read.schema(extracts.schema).parquet(*paths.values())


def portfolio_extracts(spark: SparkSession, root: str, plan_day: Day = DEFAULT_PLAN_DAY) -> DataFrame:
    """The plan day's extracts written to a fresh folder, one per portfolio; returns their rows."""
    return write_portfolio_extracts(spark, root, scratch_folder(spark, "extracts"), plan_day)


def write_portfolio_extract_workbooks(
    spark: SparkSession,
    root: str,
    out_root: str,
    plan_day: Day = DEFAULT_PLAN_DAY,
    portfolios: tuple[str, ...] = EXTRACT_PORTFOLIOS,
) -> DataFrame:
    """Write the plan day's extracts as one workbook per requested portfolio; return the
    writers' manifest (file, rows), itself stored as a table so the files are written once."""
    inp = load_inputs(spark, root)
    log = C.closure_log_for_day(inp.backlog_snapshots, inp.follow_ups, plan_day, counted=True)
    status = R.request_status(R.reconcile_plan(R.normalize_plan(inp.plan_entries, plan_day), log))
    extracts = R.portfolio_extracts(status, plan_day, portfolios)
    out = out_root.rstrip("/")
    manifest = sinks.write_extract_workbooks(extracts, f"{out}/workbooks", portfolios)
    return spark.read.parquet(sinks.write_table(manifest, f"{out}/manifest"))


def portfolio_extract_workbooks(spark: SparkSession, root: str, plan_day: Day = DEFAULT_PLAN_DAY) -> DataFrame:
    """The plan day's extracts written as workbooks to a fresh folder; returns the manifest."""
    return write_portfolio_extract_workbooks(spark, root, scratch_folder(spark, "extract_workbooks"), plan_day)
