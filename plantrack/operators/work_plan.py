"""Draft of the next day's work plan from one day's open requests.

Requests that someone holds stay with that person. Those of the shared queue go to the owners
of the same team: the least loaded are filled up first, level by level, until nothing is left.
How many requests each owner gets follows from the owners' loads alone, one row per person; the
requests themselves are only ranked and matched, place by place, so a team with a huge queue is
spread over as many tasks as any other data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantrack.functions import as_date, day_lit, is_exactly, null_safe_on
from plantrack.functions.days import repeat_rows
from plantrack.functions.ranking import group_positions
from plantrack.schemas import REQUEST_PHASE, SHARED_QUEUE

PLAN_DRAFT_COLUMNS = ("plan_date", "case_id", "team", "holder", "due_at", "from_queue", "assigned_owner")


def places_in_teams(loads: DataFrame, waiting: DataFrame) -> DataFrame:
    """How many waiting requests each owner of a team takes.

    ``loads`` has ``team``, ``owner`` and ``load``, ``waiting`` has ``team`` and ``requests``.
    The least loaded owners are raised to one common level; what is left over gives one more to
    the first of them. Adds ``places`` (above 0) to the owners who take any.
    """
    ranked = Window.partitionBy("team").orderBy("load", "owner").rowsBetween(Window.unboundedPreceding, 0)
    team = Window.partitionBy("team")
    named = waiting.select(F.col("team").alias("_team"), "requests")
    owners = (
        loads.join(named, loads["team"].eqNullSafe(named["_team"]))
        .withColumn("_rank", F.count(F.lit(1)).over(ranked))
        .withColumn("_held", F.sum("load").over(ranked))
        # Raising all owners before this one to its load takes no more requests than there are.
        .withColumn("_filled", F.col("_rank") * F.col("load") - F.col("_held") <= F.col("requests"))
        .withColumn("_owners", F.sum(F.when(F.col("_filled"), 1).otherwise(0)).over(team))
        .withColumn("_total", F.col("requests") + F.sum(F.when(F.col("_filled"), F.col("load")).otherwise(0)).over(team))
    )
    more = F.when(F.col("_rank") <= F.col("_total") % F.col("_owners"), 1).otherwise(0)
    places = F.expr("_total div _owners") - F.col("load") + more
    return owners.where("_filled").select(*loads.columns, places.alias("places")).where("places > 0")


def next_day_plan(snapshots: DataFrame, day: str | dt.date) -> DataFrame:
    """One row per open request line of export ``day``, with who should work on it the day after.

    A line is a distinct case, team and holder (owner without spaces at the ends). Lines without
    a holder, or held by the shared queue, are dealt to their team's owners so that nobody who
    gets one ends up more than one line above a colleague; urgent ones go first to the least
    loaded. ``assigned_owner`` is null where a team has only the queue.
    """
    lines = (
        snapshots.where((F.col("snapshot_date") == day_lit(day)) & is_exactly("phase", REQUEST_PHASE))
        .where(F.col("case_id").isNotNull())
        .groupBy("case_id", "team", F.trim("owner").alias("holder"))
        .agg(F.min("due_at").alias("due_at"))
        .withColumn("plan_date", day_lit(as_date(day) + dt.timedelta(days=1)))
        .withColumn("from_queue", F.coalesce(F.col("holder").isin("", SHARED_QUEUE), F.lit(True)))
    )
    held = lines.where(~F.col("from_queue")).withColumn("assigned_owner", F.col("holder"))
    queue = lines.where("from_queue")

    loads = held.groupBy("team", F.col("holder").alias("owner")).agg(F.count(F.lit(1)).alias("load"))
    waiting = queue.groupBy("team").agg(F.count(F.lit(1)).alias("requests"))
    places = repeat_rows(places_in_teams(loads, waiting), "places", number="_nth").select(
        F.col("team").alias("_team"), F.col("owner").alias("assigned_owner"), (F.col("load") + F.col("_nth")).alias("_load")
    )
    places = group_positions(places, ["_team"], [F.col("_load"), F.col("assigned_owner")], name="_place")
    urgency = [F.col("due_at").asc_nulls_last(), F.col("case_id"), F.col("holder")]
    queue = group_positions(queue, ["team"], urgency)
    dealt = queue.join(places, null_safe_on(queue, places, [("team", "_team"), ("position", "_place")]), "left")
    return held.select(*PLAN_DRAFT_COLUMNS).unionByName(dealt.select(*PLAN_DRAFT_COLUMNS))
