"""Forecast of daily closed volume per mapped portfolio and stage.

Method: a weekday profile over the whole history, in which a day counts half as much for each
``half_life`` days of age. For each series (portfolio, stage) and weekday, the forecast is the
weighted mean of the closed volume over the plan days of that weekday, a day without closures
counting as 0. A weekday that the history lacks gets the series' mean over all days. The
forecast covers the ``horizon`` days after the last export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantrack.operators.adherence import closed_volume
from plantrack.operators.closures import plan_days


def closure_volume_forecast(
    closure_log: DataFrame, snapshots: DataFrame, horizon: int = 7, half_life: int = 28
) -> DataFrame:
    """Rows (portfolio, stage, forecast_date, weekday, forecast_closed, basis_days).

    ``closure_log`` is the closure history; ``snapshots`` gives the plan days (history days)
    and the last export day. ``basis_days`` is the number of history days of that weekday,
    0 where the mean over all days stands in. Every series gets all ``horizon`` days.
    """
    # Plan days are one row per calendar day, so windows over all of them are small.
    every = Window.partitionBy()
    days = (
        plan_days(snapshots)
        .withColumn("_age", F.datediff(F.max("plan_day").over(every), "plan_day"))
        .withColumn("_raw", F.pow(F.lit(0.5), F.col("_age") / half_life))
        .select("plan_day", (F.col("_raw") / F.sum("_raw").over(every)).alias("weight"))
    )
    weekdays = days.groupBy(F.dayofweek("plan_day").alias("weekday")).agg(
        F.count(F.lit(1)).alias("basis_days"), F.sum("weight").alias("weekday_weight")
    )
    sums = (
        closed_volume(closure_log)
        .join(days, F.col("plan_date") == F.col("plan_day"))
        .groupBy("portfolio", F.col("phase").alias("stage"), F.dayofweek("plan_day").alias("weekday"))
        .agg(F.sum(F.col("closed") * F.col("weight")).alias("closed_sum"))
    )
    series = sums.groupBy("portfolio", "stage").agg(F.sum("closed_sum").alias("daily_mean"))
    profile = (
        series.withColumn("weekday", F.explode(F.sequence(F.lit(1), F.lit(7))))
        .join(sums, ["portfolio", "stage", "weekday"], "left")
        .join(weekdays, "weekday", "left")
        .withColumn("_mean", F.try_divide(F.coalesce("closed_sum", F.lit(0.0)), F.col("weekday_weight")))
    )
    last_export = snapshots.agg(F.max("snapshot_date").alias("last_export"))
    dates = last_export.select(
        F.explode(F.sequence(F.date_add("last_export", 1), F.date_add("last_export", horizon))).alias(
            "forecast_date"
        )
    ).withColumn("weekday", F.dayofweek("forecast_date"))
    return profile.join(dates, "weekday").select(
        "portfolio",
        "stage",
        "forecast_date",
        "weekday",
        F.coalesce("_mean", "daily_mean").alias("forecast_closed"),
        F.coalesce("basis_days", F.lit(0)).alias("basis_days"),
    )
