"""How long requests stay open, with those not yet finished counted in.

Leaving out unfinished requests would make the backlog look faster than it is. The estimate
(Kaplan-Meier) keeps each of them among those at risk for as long as it has been watched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantrack.functions import is_exactly, map_exact
from plantrack.functions.days import day_runs
from plantrack.operators.backlog import REQUEST_PHASE_DWELL_SQL
from plantrack.schemas import PORTFOLIO_MAP, REQUEST_PHASE


def request_survival_curve(snapshots: DataFrame) -> DataFrame:
    """Per mapped portfolio and length in days at which spells in the request phase ended:
    how many were still at risk, how many ended, and the share that survives beyond.

    A spell counts for the portfolio of its first day. Spells already open on the first export
    are left out, as their start is unseen; those open on the last one are unfinished. Spells are
    reduced to counts per length first, so the running product covers at most one row per day.
    """
    span = snapshots.agg(F.min("snapshot_date").alias("first"), F.max("snapshot_date").alias("last"))
    days = (
        snapshots.where(F.col("case_id").isNotNull() & is_exactly("phase", REQUEST_PHASE))
        .groupBy("case_id", "snapshot_date")
        .agg(F.min(map_exact("portfolio", PORTFOLIO_MAP)).alias("portfolio"))
    )
    spells = day_runs(days, ["case_id"], F.min_by("portfolio", "snapshot_date").alias("portfolio"))
    lengths = (
        spells.where(F.col("run_start") > span.select("first").scalar())
        .groupBy("portfolio", (F.datediff("run_end", "run_start") + 1).alias("days"))
        .agg(F.count(F.lit(1)).alias("spells"), F.count_if(F.col("run_end") < span.select("last").scalar()).alias("ended"))
    )
    longest_first = Window.partitionBy("portfolio").orderBy(F.desc("days"))
    so_far = Window.partitionBy("portfolio").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return (
        lengths.withColumn("at_risk", F.sum("spells").over(longest_first))
        .withColumn("survival", F.product(1 - F.col("ended") / F.col("at_risk")).over(so_far))
        .where("ended > 0")
        .select("portfolio", "days", "at_risk", "ended", "survival")
    )


# Result SQL (DuckDB): the estimate from each spell, with the product taken in order of length.
REQUEST_SURVIVAL_CURVE_SQL = (
    "WITH dwell AS ("
    + REQUEST_PHASE_DWELL_SQL
    + """), spells AS (
  SELECT run_days, run_end < (SELECT MAX(snapshot_date) FROM backlog_snapshots) AS over, (
    SELECT MIN(CASE WHEN s.portfolio IN ('ASSUNTOS CORPORATIVOS', 'Grandes Causas') THEN 'Acorp e Grandes Causas'
                    ELSE s.portfolio END)
    FROM backlog_snapshots s
    WHERE s.case_id = dwell.case_id AND s.snapshot_date = run_start AND s.phase = 'Solicitação') AS portfolio
  FROM dwell WHERE run_start > (SELECT MIN(snapshot_date) FROM backlog_snapshots)
), ends AS (
  SELECT DISTINCT e.portfolio, e.run_days AS days,
    (SELECT COUNT(*) FROM spells r WHERE r.portfolio IS NOT DISTINCT FROM e.portfolio AND r.run_days >= e.run_days) AS at_risk,
    (SELECT COUNT(*) FROM spells r WHERE r.portfolio IS NOT DISTINCT FROM e.portfolio AND r.run_days = e.run_days AND r.over) AS ended
  FROM spells e WHERE e.over
), factors AS (
  SELECT *, LIST(1 - CAST(ended AS DOUBLE) / at_risk) OVER (PARTITION BY portfolio ORDER BY days) AS so_far FROM ends
)
SELECT portfolio, days, at_risk, ended, LIST_REDUCE(so_far, lambda x, y: x * y) AS survival FROM factors"""
)
