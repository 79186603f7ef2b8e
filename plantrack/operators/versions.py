"""The daily exports as a table of versions: each distinct line once per spell of equal days.

Most lines are the same from one export to the next, so their history is far smaller than the
exports, and still complete: any day's export can be rebuilt from it, repeated lines included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantrack.functions import day_lit
from plantrack.functions.days import day_runs, repeat_rows
from plantrack.schemas import BACKLOG_SNAPSHOTS

#: What makes two lines the same version, nulls equal.
VERSION_COLUMNS = tuple(f.name for f in BACKLOG_SNAPSHOTS.fields if f.name not in ("snapshot_date", "loaded_at"))


def backlog_version_history(snapshots: DataFrame) -> DataFrame:
    """One row per version and run of consecutive days on which it has the same number of copies.

    ``valid_from`` and ``valid_to`` are the run's first and last day. A day without the version,
    or with more or fewer copies of it, ends the run.
    """
    daily = snapshots.groupBy(*VERSION_COLUMNS, "snapshot_date").agg(F.count(F.lit(1)).alias("copies"))
    return day_runs(daily, [*VERSION_COLUMNS, "copies"]).select(
        *VERSION_COLUMNS, F.col("run_start").alias("valid_from"), F.col("run_end").alias("valid_to"), "copies"
    )


def export_on(history: DataFrame, day: str | dt.date) -> DataFrame:
    """The export of ``day`` rebuilt from its version history: the same lines, as often.

    The day filter reaches the scan, where files sorted by validity skip most of their rows.
    """
    valid = history.where((F.col("valid_from") <= day_lit(day)) & (F.col("valid_to") >= day_lit(day)))
    return repeat_rows(valid, "copies").select(day_lit(day).alias("snapshot_date"), *VERSION_COLUMNS)


_VERSION = ", ".join(VERSION_COLUMNS)

# Result SQL (DuckDB): versions of backlog lines with their validity and copies.
BACKLOG_VERSION_HISTORY_SQL = f"""
WITH daily AS (SELECT {_VERSION}, snapshot_date AS d, COUNT(*) AS copies FROM backlog_snapshots GROUP BY ALL),
marked AS (
  SELECT x.*, NOT EXISTS (SELECT 1 FROM daily y WHERE y.d = x.d - 1 AND y.copies = x.copies
    AND {" AND ".join(f"y.{c} IS NOT DISTINCT FROM x.{c}" for c in VERSION_COLUMNS)}) AS starts
  FROM daily x
), runs AS (SELECT *, SUM(CAST(starts AS INTEGER)) OVER (PARTITION BY {_VERSION}, copies ORDER BY d) AS run FROM marked)
SELECT {_VERSION}, MIN(d) AS valid_from, MAX(d) AS valid_to, copies FROM runs GROUP BY {_VERSION}, copies, run"""
