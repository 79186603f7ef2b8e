"""What happened to each case: the paths through the phases, and one timeline from all tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantrack.functions.days import day_runs
from plantrack.functions.ranking import group_positions
from plantrack.operators.closures import ALL_CLOSURES_CTE, detect_closures_all_days
from plantrack.operators.stock import ENTRY_DAY_SQL, parse_entry_day

#: Events of a timeline in the order in which those of one day stand.
EVENTS = ("certificate", "phase", "planned", "closed", "followed up")


def case_phase_paths(snapshots: DataFrame) -> DataFrame:
    """Paths of cases through the phases: how many take each, how many are still there, how long.

    A case in several phases on one day is in a state of its own ("A + B"). Days without the case
    do not interrupt a path. Only the days on which a case's state changes are gathered.
    """
    daily = (
        snapshots.where(F.col("case_id").isNotNull() & F.col("phase").isNotNull())
        .groupBy("case_id", "snapshot_date")
        .agg(F.array_join(F.array_sort(F.collect_set("phase")), " + ").alias("state"))
    )
    before = F.lag("state").over(Window.partitionBy("case_id").orderBy("snapshot_date"))
    change = F.when(~before.eqNullSafe(F.col("state")), F.struct("snapshot_date", "state"))
    cases = (
        daily.withColumn("_change", change)
        .groupBy("case_id")
        .agg(
            F.sort_array(F.collect_list("_change"))["state"].alias("_states"),
            F.min("snapshot_date").alias("_first"),
            F.max("snapshot_date").alias("_last"),
        )
    )
    last_export = snapshots.agg(F.max("snapshot_date").alias("day")).scalar()
    return cases.groupBy(F.array_join("_states", " > ").alias("path"), F.size("_states").alias("steps")).agg(
        F.count(F.lit(1)).alias("cases"),
        F.count_if(F.col("_last") == last_export).alias("open_cases"),
        F.avg(F.datediff("_last", "_first") + 1).alias("avg_days"),
    )


def case_timeline(snapshots: DataFrame, plan: DataFrame, follow_ups: DataFrame, stock: DataFrame) -> DataFrame:
    """Every case's events in order: certificates, phases begun, plans, closures, follow-ups.

    Equal events of one day count once. Events without a case or a readable day are left out.
    """
    phases = snapshots.select("case_id", "phase", "snapshot_date").where(F.col("phase").isNotNull()).distinct()
    sources = {
        "certificate": stock.select("case_id", parse_entry_day(F.col("entered_on")), "situation"),
        "phase": day_runs(phases, ["case_id", "phase"]).select("case_id", "run_start", "phase"),
        "planned": plan.select("case_id", "plan_date", "owner"),
        "closed": detect_closures_all_days(snapshots, counted=True).select("case_id", "closed_on", "owner_alloc"),
        "followed up": follow_ups.select("case_id", "followup_day", "channel"),
    }
    events = None
    for order, event in enumerate(EVENTS):
        rows = sources[event].toDF("case_id", "event_day", "detail").withColumns({"event": F.lit(event), "_order": F.lit(order)})
        events = rows if events is None else events.unionByName(rows)
    events = events.where(F.col("case_id").isNotNull() & F.col("event_day").isNotNull()).distinct()
    in_order = [F.col("event_day"), F.col("_order"), F.col("detail").asc_nulls_last()]
    return group_positions(events, ["case_id"], in_order).select("case_id", "position", "event_day", "event", "detail")


# Result SQL (DuckDB): paths through the phases with their cases.
CASE_PHASE_PATHS_SQL = """
WITH daily AS (
  SELECT case_id, snapshot_date AS d, STRING_AGG(phase, ' + ' ORDER BY phase) AS state
  FROM (SELECT DISTINCT case_id, snapshot_date, phase FROM backlog_snapshots WHERE case_id IS NOT NULL AND phase IS NOT NULL)
  GROUP BY 1, 2
), marked AS (SELECT *, LAG(state) OVER (PARTITION BY case_id ORDER BY d) IS DISTINCT FROM state AS changed FROM daily),
cases AS (
  SELECT case_id, STRING_AGG(state, ' > ' ORDER BY d) FILTER (WHERE changed) AS path,
         CAST(COUNT(*) FILTER (WHERE changed) AS INTEGER) AS steps, MIN(d) AS first_day, MAX(d) AS last_day
  FROM marked GROUP BY 1
)
SELECT path, steps, COUNT(*) AS cases,
       COUNT(*) FILTER (WHERE last_day = (SELECT MAX(snapshot_date) FROM backlog_snapshots)) AS open_cases,
       CAST(SUM(last_day - first_day + 1) AS DOUBLE) / COUNT(*) AS avg_days
FROM cases GROUP BY 1, 2"""

# Result SQL (DuckDB): all events of all cases in order.
CASE_TIMELINE_SQL = (
    "WITH "
    + ALL_CLOSURES_CTE
    + """, phases AS (SELECT DISTINCT case_id, snapshot_date AS d, phase FROM backlog_snapshots WHERE phase IS NOT NULL),
events AS (
  SELECT case_id, """
    + ENTRY_DAY_SQL
    + """ AS event_day, 'certificate' AS event, 0 AS o, situation AS detail FROM (SELECT *, trim(entered_on) AS t FROM stock_cnd)
  UNION SELECT case_id, d, 'phase', 1, phase FROM phases p
    WHERE NOT EXISTS (SELECT 1 FROM phases q WHERE q.case_id = p.case_id AND q.phase = p.phase AND q.d = p.d - 1)
  UNION SELECT case_id, plan_date, 'planned', 2, owner FROM plan_entries
  UNION SELECT case_id, closed_on, 'closed', 3, owner_alloc FROM all_closures
  UNION SELECT case_id, followup_day, 'followed up', 4, channel FROM follow_ups
)
SELECT case_id, CAST(ROW_NUMBER() OVER (PARTITION BY case_id ORDER BY event_day, o, detail NULLS LAST) AS INTEGER) AS position,
       event_day, event, detail
FROM events WHERE case_id IS NOT NULL AND event_day IS NOT NULL"""
)
