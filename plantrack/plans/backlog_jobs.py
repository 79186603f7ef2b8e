"""Jobs that keep tables derived from the backlog exports: the work plan draft and the version history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantrack import sinks
from plantrack.functions import as_date
from plantrack.operators import versions as VH
from plantrack.operators import work_plan as WP
from plantrack.runtime import scratch_folder
from plantrack.schemas import DEFAULT_EXPORT_DAY
from plantrack.sources import read_table

Day = str | dt.date


def write_next_day_plan(spark: SparkSession, root: str, table_root: str, day: Day = DEFAULT_EXPORT_DAY) -> DataFrame:
    """Draft the plan for the day after export ``day``, in place of any earlier draft for it."""
    plan_date = as_date(day) + dt.timedelta(days=1)
    draft = WP.next_day_plan(read_table(spark, root, "backlog_snapshots"), day)
    path = sinks.write_day_partition(draft, table_root, "plan_date", plan_date)
    written = spark.read.schema(draft.drop("plan_date").schema).parquet(path)
    return written.withColumn("plan_date", F.lit(plan_date)).select(*WP.PLAN_DRAFT_COLUMNS)


def next_day_plan(spark: SparkSession, root: str, day: Day = DEFAULT_EXPORT_DAY) -> DataFrame:
    """The next day's plan written to a fresh table, read back from it."""
    return write_next_day_plan(spark, root, scratch_folder(spark, "work_plan"), day)


def write_version_history(spark: SparkSession, root: str, table_path: str) -> DataFrame:
    """Write the exports' version history; rows lie in order of validity, so a day's read skips files and row groups."""
    history = VH.backlog_version_history(read_table(spark, root, "backlog_snapshots"))
    sinks.write_table(history.sortWithinPartitions("valid_from", "valid_to"), table_path)
    return spark.read.schema(history.schema).parquet(table_path)


def backlog_version_history(spark: SparkSession, root: str) -> DataFrame:
    """The version history written to a fresh table, read back from it."""
    return write_version_history(spark, root, scratch_folder(spark, "version_history"))


def rebuilt_export(spark: SparkSession, table_path: str, day: Day) -> DataFrame:
    """The export of ``day`` from a table that :func:`write_version_history` wrote."""
    return VH.export_on(spark.read.parquet(table_path), day)
