"""Follow-up sheet analytics: repeat contacts, daily volume per channel, kept next contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantrack.functions import map_exact
from plantrack.schemas import PORTFOLIO_MAP


def followup_repeat_cases(follow_ups: DataFrame) -> DataFrame:
    """Cases followed up on at least two distinct days, with contacts and first / last day."""
    per_day = (
        follow_ups.where(F.col("case_id").isNotNull())
        .groupBy("case_id", "followup_day")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    out = per_day.groupBy("case_id").agg(
        F.count(F.lit(1)).cast("int").alias("followup_days"),
        F.sum("_n").cast("bigint").alias("contacts"),
        F.min("followup_day").alias("first_day"),
        F.max("followup_day").alias("last_day"),
    )
    return out.where(F.col("followup_days") >= 2)


def followup_daily_volume(follow_ups: DataFrame) -> DataFrame:
    """Follow-up rows and distinct cases per day, mapped portfolio and contact channel."""
    return follow_ups.groupBy(
        "followup_day", map_exact("portfolio", PORTFOLIO_MAP).alias("portfolio"), "channel"
    ).agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("case_id").alias("cases"))



def followup_next_contact_kept(follow_ups: DataFrame) -> DataFrame:
    """Whether the next contact agreed in a follow-up happened by the agreed day.

    For each follow-up row of an identified case with an agreed ``next_contact_at``, the
    next contact is the case's first follow-up on a strictly later sheet day. The promise is
    kept when that day is on or before the agreed day; pending when there is none yet and
    the agreed day lies after the last sheet day in the data; missed otherwise. Per mapped
    portfolio and month of the follow-up: promises, kept, missed, pending, and the mean days
    from the follow-up to the next contact where there is one.

    The next contact day is computed once per distinct (case, day), so a case's window holds
    at most one row per calendar day, and joined back to the promise rows on that unique key.
    """
    keyed = follow_ups.where(F.col("case_id").isNotNull() & F.col("followup_day").isNotNull())
    days = keyed.select("case_id", "followup_day").distinct()
    strictly_later = (
        Window.partitionBy("case_id").orderBy(F.unix_date("followup_day")).rangeBetween(1, Window.unboundedFollowing)
    )
    next_days = days.select(
        F.col("case_id").alias("_x_case"),
        F.col("followup_day").alias("_x_day"),
        F.min("followup_day").over(strictly_later).alias("_next_day"),
    )
    promises = (
        keyed.where(F.col("next_contact_at").isNotNull())
        .groupBy(
            "case_id",
            "followup_day",
            map_exact("portfolio", PORTFOLIO_MAP).alias("portfolio"),
            F.to_date("next_contact_at").alias("_agreed"),
        )
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    # One value: the last sheet day of the data, the horizon for pending promises.
    last_day = follow_ups.agg(F.max("followup_day")).first()[0]
    joined = promises.join(
        next_days, (F.col("case_id") == F.col("_x_case")) & (F.col("followup_day") == F.col("_x_day"))
    )
    kept = F.col("_next_day").isNotNull() & (F.col("_next_day") <= F.col("_agreed"))
    pending = ~kept & (F.col("_agreed") > F.lit(last_day))
    gap = F.datediff("_next_day", "followup_day")
    out = joined.groupBy("portfolio", F.year("followup_day").alias("year"), F.month("followup_day").alias("month")).agg(
        F.sum("_n").alias("promised"),
        F.sum(F.when(kept, F.col("_n")).otherwise(0)).alias("kept"),
        F.sum(F.when(pending, F.col("_n")).otherwise(0)).alias("pending"),
        (F.sum(F.col("_n") * gap) / F.sum(F.when(gap.isNotNull(), F.col("_n")))).alias("avg_days_to_next"),
    )
    return out.select(
        "portfolio",
        "year",
        "month",
        "promised",
        "kept",
        (F.col("promised") - F.col("kept") - F.col("pending")).alias("missed"),
        "pending",
        "avg_days_to_next",
    )


_MAPPED = (
    "CASE WHEN portfolio IN ('ASSUNTOS CORPORATIVOS', 'Grandes Causas') THEN 'Acorp e Grandes Causas' "
    "ELSE portfolio END"
)

# Result SQL (DuckDB): cases followed up on several days.
FOLLOWUP_REPEAT_CASES_SQL = """
SELECT case_id, CAST(COUNT(DISTINCT followup_day) AS INTEGER) AS followup_days, COUNT(*) AS contacts,
       MIN(followup_day) AS first_day, MAX(followup_day) AS last_day
FROM follow_ups WHERE case_id IS NOT NULL GROUP BY 1 HAVING COUNT(DISTINCT followup_day) >= 2"""

# Result SQL (DuckDB): follow-up volume per day, portfolio and channel.
FOLLOWUP_DAILY_VOLUME_SQL = f"""
SELECT followup_day, {_MAPPED} AS portfolio, channel, COUNT(*) AS rows, COUNT(DISTINCT case_id) AS cases
FROM follow_ups GROUP BY 1, 2, 3"""

# Result SQL (DuckDB): agreed next contacts kept, missed or pending.
FOLLOWUP_NEXT_CONTACT_KEPT_SQL = f"""
WITH f AS (SELECT * FROM follow_ups WHERE case_id IS NOT NULL AND followup_day IS NOT NULL),
p AS (SELECT {_MAPPED} AS portfolio, followup_day, CAST(next_contact_at AS DATE) AS agreed,
             (SELECT MIN(g.followup_day) FROM f g
              WHERE g.case_id = f.case_id AND g.followup_day > f.followup_day) AS next_day
      FROM f WHERE next_contact_at IS NOT NULL),
c AS (SELECT *, COALESCE(next_day <= agreed, false) AS kept,
             NOT COALESCE(next_day <= agreed, false)
             AND agreed > (SELECT MAX(followup_day) FROM follow_ups) AS pending
      FROM p)
SELECT portfolio, CAST(year(followup_day) AS INTEGER) AS year, CAST(month(followup_day) AS INTEGER) AS month,
       COUNT(*) AS promised, COUNT(*) FILTER (WHERE kept) AS kept,
       COUNT(*) - COUNT(*) FILTER (WHERE kept) - COUNT(*) FILTER (WHERE pending) AS missed,
       COUNT(*) FILTER (WHERE pending) AS pending,
       AVG(next_day - followup_day) AS avg_days_to_next
FROM c GROUP BY 1, 2, 3"""
