"""Why planned requests did not count as closed on their plan day, line by line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantrack.functions import is_exactly
from plantrack.operators.closures import plan_days
from plantrack.operators.reconcile import STATUS_HISTORY_CTES
from plantrack.schemas import REQUEST_PHASE

_LINE = ("entry_id", "case_id", "portfolio", "owner", "plan_date")


def _nearest_closures(lines: DataFrame, closures: DataFrame) -> DataFrame:
    """For each case and plan date of ``lines``: a closure on that day, the last before, the next after.

    Both sides shrink to one row per case and day and are read in order of days, so no line is
    ever paired with all closures of its case.
    """
    planned = lines.select("case_id", F.col("plan_date").alias("day"), F.lit(None).cast("date").alias("closed"))
    closed = closures.select("case_id", F.col("closed_on").alias("day"), F.col("closed_on").alias("closed"))
    days = planned.unionByName(closed).where("case_id is not null").groupBy("case_id", "day").agg(F.max("closed").alias("same_day"))
    in_order = Window.partitionBy("case_id").orderBy("day")
    return days.select(
        "case_id",
        F.col("day").alias("plan_date"),
        "same_day",
        F.max("same_day").over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.min("same_day").over(in_order.rowsBetween(1, Window.unboundedFollowing)).alias("later"),
    )


def plan_miss_reasons(status: DataFrame, closures: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Planned request lines without a matching closure, each with the first reason that holds.

    ``status`` and ``closures`` cover the whole closure history. ``closed_on`` is the closure that
    the reason speaks of: on the plan day itself (the entry time differs), else the nearest later
    one, else the nearest earlier one.
    """
    missed = status.where(F.col("closed_id").isNull()).select(*_LINE)
    nearest = _nearest_closures(missed, closures.where(is_exactly("stage", REQUEST_PHASE)))
    requests = snapshots.where(is_exactly("phase", REQUEST_PHASE)).select("case_id").distinct()
    days = F.broadcast(plan_days(snapshots).withColumn("_covered", F.lit(True)))  # a row per calendar day
    reason = F.when(F.col("case_id").isNull(), "no case number").when(F.col("_covered").isNull(), "day not covered")
    for column, text in (("same_day", "entry time differs"), ("later", "closed later"), ("earlier", "closed earlier")):
        reason = reason.when(F.col(column).isNotNull(), text)
    reason = reason.when(F.col("_request"), "still open").otherwise("never a request")
    closed_on = F.when(reason.isin("entry time differs", "closed later", "closed earlier"), F.coalesce("same_day", "later", "earlier"))
    return (
        missed.join(days, missed["plan_date"] == days["plan_day"], "left")
        .join(nearest, ["case_id", "plan_date"], "left")
        .join(requests.withColumn("_request", F.lit(True)), "case_id", "left")
        .select(*_LINE, reason.alias("reason"), closed_on.alias("closed_on"))
    )


# Result SQL (DuckDB): each missed line with the closures of its case looked up one by one.
PLAN_MISS_REASONS_SQL = (
    STATUS_HISTORY_CTES
    + """, r AS (SELECT case_id, closed_on FROM closure_history WHERE stage = 'Solicitação'),
found AS (
  SELECT entry_id, case_id, portfolio, owner, plan_date,
    plan_date IN (SELECT plan_day FROM plan_days) AS covered,
    (SELECT MAX(closed_on) FROM r WHERE r.case_id = s.case_id AND closed_on = plan_date) AS same_day,
    (SELECT MIN(closed_on) FROM r WHERE r.case_id = s.case_id AND closed_on > plan_date) AS later,
    (SELECT MAX(closed_on) FROM r WHERE r.case_id = s.case_id AND closed_on < plan_date) AS earlier,
    EXISTS (SELECT 1 FROM backlog_snapshots b WHERE b.case_id = s.case_id AND b.phase = 'Solicitação') AS request
  FROM status s WHERE closed_id IS NULL
)
SELECT entry_id, case_id, portfolio, owner, plan_date,
  CASE WHEN case_id IS NULL THEN 'no case number' WHEN NOT covered THEN 'day not covered'
       WHEN same_day IS NOT NULL THEN 'entry time differs' WHEN later IS NOT NULL THEN 'closed later'
       WHEN earlier IS NOT NULL THEN 'closed earlier' WHEN request THEN 'still open' ELSE 'never a request' END AS reason,
  CASE WHEN case_id IS NOT NULL AND covered THEN COALESCE(same_day, later, earlier) END AS closed_on
FROM found"""
)
