"""Runs of consecutive days, and rows repeated as often as a column says."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one step of an expansion makes of a row at most.
ROWS_PER_STEP = 1000


def day_runs(days: DataFrame, keys: Sequence[str], *measures: Column, day: str = "snapshot_date") -> DataFrame:
    """One row per key and maximal run of consecutive days: ``run_start``, ``run_end``, ``measures``.

    ``days`` has one row per key and day, so a window holds at most one row per calendar day.
    Null keys group together. The day less its rank among the key's days is the same all along
    a run and changes after each gap.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(day))
    return (
        days.withColumn("_run", F.date_sub(day, rank))
        .groupBy(*keys, "_run")
        .agg(F.min(day).alias("run_start"), F.max(day).alias("run_end"), *measures)
        .drop("_run")
    )


def repeat_rows(rows: DataFrame, times: str, number: str | None = None) -> DataFrame:
    """Each row as often as its column ``times`` says (never if 0), which goes.

    ``number``, when named, counts a row's repeats from 1. Large counts are expanded in steps of
    a bounded size, so no row ever carries a long array.
    """
    steps = rows.where(F.col(times) > 0).withColumn(
        "_from", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(times).cast("bigint"), F.lit(ROWS_PER_STEP).cast("bigint")))
    )
    last = F.least(F.col("_from") + (ROWS_PER_STEP - 1), F.col(times).cast("bigint"))
    repeated = steps.withColumn("_number", F.explode(F.sequence("_from", last))).drop("_from", times)
    return repeated.withColumnRenamed("_number", number) if number else repeated.drop("_number")
