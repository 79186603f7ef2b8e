"""How exports that load late change a day's closures after its report has run.

Two clocks matter: the export day, and when a row reached the table. A plan day's report sees
only the rows loaded by its cutoff; the same comparison over the whole table is the final word.
Both are read off one pass: next-day lines are counted per key twice, once in all and once as
known at the cutoff of the plan day they are compared for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantrack.functions import is_exactly, map_exact, null_safe_on
from plantrack.operators.closures import plan_days
from plantrack.schemas import PORTFOLIO_MAP, REQUEST_PHASE, SNAPSHOT_KEY

#: A plan day's report takes what was loaded before this many days after the plan day began.
REPORT_AFTER_DAYS = 3


def closure_restatement_daily(snapshots: DataFrame, report_after_days: int = REPORT_AFTER_DAYS) -> DataFrame:
    """Per plan day and mapped portfolio: closures as reported and as they finally stand.

    ``withdrawn_cases`` were reported closed in the portfolio and are closed in none in the end;
    ``added_cases`` are closed in the end and were in no portfolio's report. A request whose
    next-day lines were still missing at the cutoff was reported closed.
    """
    days = F.broadcast(plan_days(snapshots))  # a row per calendar day
    known = F.col("loaded_at") < F.date_add("plan_day", report_after_days).cast("timestamp_ntz")
    other = ~is_exactly("phase", REQUEST_PHASE)
    following = (
        snapshots.withColumn("plan_day", F.date_sub("snapshot_date", 1))
        .groupBy("plan_day", *SNAPSHOT_KEY)
        .agg(
            F.count_if(known).alias("_known"), F.count_if(known & other).alias("_known_other"),
            F.count(F.lit(1)).alias("_all"), F.count_if(other).alias("_all_other"),
        )
        .withColumnsRenamed({c: f"_next_{c}" for c in ("plan_day", *SNAPSHOT_KEY)})
    )
    requests = (
        snapshots.where(is_exactly("phase", REQUEST_PHASE))
        .withColumnRenamed("snapshot_date", "plan_day")
        .join(days, "plan_day", "left_semi")
        .select("plan_day", *SNAPSHOT_KEY, map_exact("portfolio", PORTFOLIO_MAP).alias("portfolio"), known.alias("_in_report"))
    )
    same_key = null_safe_on(requests, following, [(c, f"_next_{c}") for c in ("plan_day", *SNAPSHOT_KEY)])
    closed = lambda lines, others: F.when(F.coalesce(lines, F.lit(0)) == 0, 1).otherwise(others)
    per_case = (
        requests.join(following, same_key, "left")
        .groupBy("plan_day", "case_id", "portfolio")
        .agg(
            F.sum(F.when(F.col("_in_report"), closed(F.col("_known"), F.col("_known_other"))).otherwise(0)).alias("reported"),
            F.sum(closed(F.col("_all"), F.col("_all_other"))).alias("final"),
        )
        .where("reported > 0 or final > 0")
    )
    # A case's portfolios on one day: a handful of rows.
    in_any = Window.partitionBy("plan_day", "case_id")
    return (
        per_case.withColumn("_ever_reported", F.max("reported").over(in_any) > 0)
        .withColumn("_ever_final", F.max("final").over(in_any) > 0)
        .groupBy("plan_day", "portfolio")
        .agg(
            F.sum("reported").alias("reported_closures"),
            F.sum("final").alias("final_closures"),
            F.count_if(F.expr("case_id is not null and not _ever_final")).alias("withdrawn_cases"),
            F.count_if(F.expr("case_id is not null and not _ever_reported")).alias("added_cases"),
        )
    )


# Result SQL (DuckDB): closures as reported and as they stand, as two pair joins.
CLOSURE_RESTATEMENT_DAILY_SQL = """
WITH days AS (SELECT DISTINCT snapshot_date FROM backlog_snapshots),
pairs AS (
  SELECT p.snapshot_date AS plan_day, p.case_id, p.loaded_at < p.snapshot_date + 3 AS p_known, {portfolio} AS portfolio,
         c.phase AS next_phase, c.snapshot_date IS NOT NULL AS paired, c.loaded_at < p.snapshot_date + 3 AS c_known, p.rowid AS line
  FROM (SELECT *, ROW_NUMBER() OVER () AS rowid FROM backlog_snapshots) p LEFT JOIN backlog_snapshots c
    ON c.snapshot_date = p.snapshot_date + 1 AND c.case_id IS NOT DISTINCT FROM p.case_id
   AND c.entered_at IS NOT DISTINCT FROM p.entered_at AND c.claim_no IS NOT DISTINCT FROM p.claim_no
  WHERE p.phase = 'Solicitação' AND p.snapshot_date + 1 IN (SELECT snapshot_date FROM days)
), final AS (SELECT plan_day, case_id, portfolio FROM pairs WHERE next_phase IS DISTINCT FROM 'Solicitação'),
reported AS (
  SELECT plan_day, case_id, portfolio FROM pairs WHERE p_known AND c_known AND next_phase IS DISTINCT FROM 'Solicitação'
  UNION ALL
  SELECT ANY_VALUE(plan_day), ANY_VALUE(case_id), ANY_VALUE(portfolio) FROM pairs WHERE p_known
  GROUP BY line HAVING NOT BOOL_OR(paired AND c_known)
), both_ AS (
  SELECT plan_day, portfolio, case_id, 1 AS r, 0 AS f FROM reported
  UNION ALL SELECT plan_day, portfolio, case_id, 0, 1 FROM final
)
SELECT plan_day, portfolio, CAST(SUM(r) AS BIGINT) AS reported_closures, CAST(SUM(f) AS BIGINT) AS final_closures,
       COUNT(DISTINCT CASE WHEN r = 1 AND (plan_day, case_id) NOT IN (SELECT (plan_day, case_id) FROM final WHERE case_id IS NOT NULL)
                           THEN case_id END) AS withdrawn_cases,
       COUNT(DISTINCT CASE WHEN f = 1 AND (plan_day, case_id) NOT IN (SELECT (plan_day, case_id) FROM reported WHERE case_id IS NOT NULL)
                           THEN case_id END) AS added_cases
FROM both_ GROUP BY plan_day, portfolio""".replace(
    "{portfolio}",
    "CASE WHEN p.portfolio IN ('ASSUNTOS CORPORATIVOS', 'Grandes Causas') THEN 'Acorp e Grandes Causas' ELSE p.portfolio END",
)
