"""Closure detection: compare a backlog export with the next day's, and build the closure log.

A request counts as closed on plan day P when a line of export P is in the request phase and
its key (case_id, entered_at, claim_no, nulls equal) is, on export P + 1, either absent or
present in another phase. Every matching next-day line that is not a request yields one
closure row, so repeated lines multiply closures exactly as a left join and filter would.

The pair join is never materialised. The next-day export is first aggregated per key into
two counts (lines, non-request lines), so the join's right side holds one row per key, and
AQE may split a hot key's left side across tasks. With ``counted=True`` a closed line stays one
row whose ``copies`` says how many closure rows it stands for, which is all that counts, sums
and key matches need. Only the log itself is written out row by row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantrack.functions import as_date, day_lit, is_exactly, null_safe_on
from plantrack.functions.days import repeat_rows
from plantrack.schemas import (
    CLOSURE_COLUMNS,
    CLOSURE_LOG_COLUMNS,
    FOLLOW_UP_STAGE,
    REQUEST_PHASE,
    SNAPSHOT_KEY,
)

_PREV_ATTRS = ("portfolio", "request_type", "phase", "team", "due_at", "owner")


def plan_days(snapshots: DataFrame) -> DataFrame:
    """Every day P such that the snapshots have rows for both P and P + 1 (column ``plan_day``).

    One row per calendar day, so the result is bounded by the covered date span, not by the
    data volume; joins against it may broadcast it safely.
    """
    days = snapshots.select(F.col("snapshot_date").alias("d")).distinct()
    nxt = days.select(F.date_sub("d", 1).alias("d"))
    return days.join(nxt, "d", "left_semi").select(F.col("d").alias("plan_day"))


def _next_day_counts(curr: DataFrame) -> DataFrame:
    """Per (plan_day, key) of the next-day export: its line count and non-request line count."""
    other = F.when(is_exactly("phase", REQUEST_PHASE), 0).otherwise(1)
    return curr.groupBy("plan_day", *SNAPSHOT_KEY).agg(
        F.count(F.lit(1)).alias("_next_lines"),
        F.sum(other).alias("_next_other"),
    )


def _closures_between(prev: DataFrame, curr: DataFrame) -> DataFrame:
    """Closed ``prev`` lines (with ``plan_day``) against ``curr`` lines of plan_day + 1.

    ``curr`` carries ``plan_day`` = its export day minus one. Output has CLOSURE_COLUMNS and
    ``copies``, the number of closure rows that the line stands for.
    """
    requests = prev.where(is_exactly("phase", REQUEST_PHASE)).select(
        "plan_day", *SNAPSHOT_KEY, *_PREV_ATTRS
    )
    counts = _next_day_counts(curr)
    right = counts.select(
        F.col("plan_day").alias("_n_plan_day"),
        *[F.col(k).alias(f"_n_{k}") for k in SNAPSHOT_KEY],
        "_next_lines",
        "_next_other",
    )
    cond = (requests["plan_day"] == right["_n_plan_day"]) & null_safe_on(
        requests, right, [(k, f"_n_{k}") for k in SNAPSHOT_KEY]
    )
    joined = requests.join(right, cond, "left")
    multiplicity = F.when(F.col("_next_lines").isNull(), F.lit(1)).otherwise(F.col("_next_other"))
    return joined.withColumn("copies", multiplicity.cast("bigint")).where(F.col("copies") > 0).select(
        "case_id",
        "portfolio",
        "request_type",
        F.col("phase").alias("phase_alloc"),
        F.col("team").alias("team_alloc"),
        "entered_at",
        "due_at",
        F.col("owner").alias("owner_alloc"),
        F.lit(REQUEST_PHASE).alias("stage"),
        F.col("plan_day").alias("closed_on"),
        "copies",
    )


def copies(closures: DataFrame) -> Column:
    """How many closure rows each row stands for: its ``copies``, or 1 in a table without them."""
    return F.col("copies") if "copies" in closures.columns else F.lit(1).cast("bigint")


def detect_closures(snapshots: DataFrame, plan_day: str | dt.date, counted: bool = False) -> DataFrame:
    """Requests closed on ``plan_day``: export ``plan_day`` compared with export ``plan_day + 1``.

    Both filters on ``snapshot_date`` reach the Parquet scan (or prune date partitions).
    """
    day = as_date(plan_day)
    nxt = day + dt.timedelta(days=1)
    prev = snapshots.where(F.col("snapshot_date") == day_lit(day)).withColumn("plan_day", day_lit(day))
    curr = (
        snapshots.where(F.col("snapshot_date") == day_lit(nxt))
        .select(*SNAPSHOT_KEY, "phase")
        .withColumn("plan_day", day_lit(day))
    )
    closed = _closures_between(prev, curr)
    return closed if counted else repeat_rows(closed, "copies")


def detect_closures_all_days(snapshots: DataFrame, counted: bool = False) -> DataFrame:
    """Closures of every plan day the snapshots cover, in one distributed pass.

    The export day is part of the join key (prev day P against next-day rows shifted back to
    P), so all days are paired by one shuffle rather than one job per day.
    """
    days = F.broadcast(plan_days(snapshots))
    prev = snapshots.join(days, snapshots["snapshot_date"] == days["plan_day"], "left_semi").withColumn(
        "plan_day", F.col("snapshot_date")
    )
    curr = snapshots.select(*SNAPSHOT_KEY, "phase", F.date_sub("snapshot_date", 1).alias("plan_day"))
    closed = _closures_between(prev, curr)
    return closed if counted else repeat_rows(closed, "copies")


def _follow_up_rows(follow_ups: DataFrame) -> DataFrame:
    """Follow-up sheet rows shaped as closure-log rows, dated by their sheet day."""
    return follow_ups.select(
        "case_id",
        "portfolio",
        "request_type",
        F.col("phase").alias("phase_alloc"),
        F.col("team").alias("team_alloc"),
        "entered_at",
        F.lit(None).cast("timestamp_ntz").alias("due_at"),
        F.col("owner").alias("owner_alloc"),
        F.lit(FOLLOW_UP_STAGE).alias("stage"),
        F.col("followup_day").alias("closed_on"),
        "claim_no",
        "channel",
        "next_contact_at",
        "note",
    )


def _with_log_columns(closures: DataFrame) -> DataFrame:
    return closures.select(
        *CLOSURE_COLUMNS,
        F.lit(None).cast("bigint").alias("claim_no"),
        F.lit(None).cast("string").alias("channel"),
        F.lit(None).cast("timestamp_ntz").alias("next_contact_at"),
        F.lit(None).cast("string").alias("note"),
        "copies",
    )


def _log(closures: DataFrame, follow_ups: DataFrame, counted: bool) -> DataFrame:
    if counted:
        rows = _follow_up_rows(follow_ups).withColumn("copies", F.lit(1).cast("bigint"))
        return _with_log_columns(closures).unionByName(rows).select(*CLOSURE_LOG_COLUMNS, "copies")
    closures = repeat_rows(_with_log_columns(closures), "copies")
    return closures.unionByName(_follow_up_rows(follow_ups)).select(*CLOSURE_LOG_COLUMNS)


def closure_log_for_day(
    snapshots: DataFrame, follow_ups: DataFrame, plan_day: str | dt.date, counted: bool = False
) -> DataFrame:
    """The day's closure log: detected closures plus every follow-up row of that day, unfiltered."""
    fups = follow_ups.where(F.col("followup_day") == day_lit(plan_day))
    return _log(detect_closures(snapshots, plan_day, counted=True), fups, counted)


def closure_log_all_days(snapshots: DataFrame, follow_ups: DataFrame, counted: bool = False) -> DataFrame:
    """The closure log of every plan day the snapshots cover, as one lazy DataFrame.

    Follow-ups of days that are not plan days are left out, as no daily run covers them.
    """
    days = F.broadcast(plan_days(snapshots))
    fups = follow_ups.join(days, follow_ups["followup_day"] == days["plan_day"], "left_semi")
    return _log(detect_closures_all_days(snapshots, counted=True), fups, counted)


_CLOSURE_SELECT = """
SELECT p.case_id, p.portfolio, p.request_type, p.phase AS phase_alloc, p.team AS team_alloc,
       p.entered_at, p.due_at, p.owner AS owner_alloc, 'Solicitação' AS stage, {closed_on} AS closed_on
"""

# Result SQL (DuckDB): closures of the default plan day, as a brute-force pair join.
DETECT_CLOSURES_SQL = (
    _CLOSURE_SELECT.format(closed_on="DATE '2021-04-29'")
    + """
FROM (SELECT * FROM backlog_snapshots WHERE snapshot_date = DATE '2021-04-29') p
LEFT JOIN (SELECT case_id, entered_at, claim_no, phase FROM backlog_snapshots
           WHERE snapshot_date = DATE '2021-04-30') c
  ON p.case_id IS NOT DISTINCT FROM c.case_id
 AND p.entered_at IS NOT DISTINCT FROM c.entered_at
 AND p.claim_no IS NOT DISTINCT FROM c.claim_no
WHERE p.phase = 'Solicitação' AND c.phase IS DISTINCT FROM 'Solicitação'
"""
)

# Result SQL (DuckDB) fragment: the plan days and the closures of all of them.
ALL_CLOSURES_CTE = (
    """
plan_days AS (
  SELECT DISTINCT snapshot_date AS plan_day FROM backlog_snapshots
  WHERE snapshot_date + 1 IN (SELECT snapshot_date FROM backlog_snapshots)
), all_closures AS ("""
    + _CLOSURE_SELECT.format(closed_on="p.snapshot_date")
    + """
  FROM backlog_snapshots p
  JOIN plan_days d ON p.snapshot_date = d.plan_day
  LEFT JOIN backlog_snapshots c
    ON c.snapshot_date = p.snapshot_date + 1
   AND p.case_id IS NOT DISTINCT FROM c.case_id
   AND p.entered_at IS NOT DISTINCT FROM c.entered_at
   AND p.claim_no IS NOT DISTINCT FROM c.claim_no
  WHERE p.phase = 'Solicitação' AND c.phase IS DISTINCT FROM 'Solicitação'
)"""
)

_FOLLOW_UP_SELECT = """
SELECT case_id, portfolio, request_type, phase AS phase_alloc, team AS team_alloc, entered_at,
       CAST(NULL AS TIMESTAMP) AS due_at, owner AS owner_alloc, 'Follow Up' AS stage,
       followup_day AS closed_on, claim_no, channel, next_contact_at, note
FROM follow_ups
"""

_NULL_EXTRAS = (
    ", CAST(NULL AS BIGINT) AS claim_no, CAST(NULL AS VARCHAR) AS channel, "
    "CAST(NULL AS TIMESTAMP) AS next_contact_at, CAST(NULL AS VARCHAR) AS note"
)

# Result SQL (DuckDB) fragment: the default day's closure log as CTE ``closure_log``.
CLOSURE_LOG_CTE = (
    "closure_log AS (SELECT *"
    + _NULL_EXTRAS
    + " FROM ("
    + DETECT_CLOSURES_SQL
    + ") dc UNION ALL "
    + _FOLLOW_UP_SELECT
    + " WHERE followup_day = DATE '2021-04-29')"
)

# Result SQL (DuckDB): the default day's closure log.
CLOSURE_LOG_FOR_DAY_SQL = "WITH " + CLOSURE_LOG_CTE + " SELECT * FROM closure_log"

# Result SQL (DuckDB) fragment: closure log of all plan days as CTE ``closure_history``.
CLOSURE_HISTORY_CTE = (
    ALL_CLOSURES_CTE
    + ", closure_history AS (SELECT *"
    + _NULL_EXTRAS
    + " FROM all_closures UNION ALL "
    + _FOLLOW_UP_SELECT
    + " WHERE followup_day IN (SELECT plan_day FROM plan_days))"
)

# Result SQL (DuckDB): the whole closure-log history.
CLOSURE_LOG_BACKFILL_SQL = "WITH " + CLOSURE_HISTORY_CTE + " SELECT * FROM closure_history"
