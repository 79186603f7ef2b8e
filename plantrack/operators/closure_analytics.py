"""Analytics over the closure history: who closes, how fast, how much, and what was unplanned.

Inputs are the closures of every plan day (``closures.detect_closures_all_days``) or the
whole closure log (``closures.closure_log_all_days``), computed in one distributed pass. A row
with ``copies`` counts that often; without that column, once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantrack.functions import is_exactly, map_exact
from plantrack.functions.days import repeat_rows
from plantrack.operators.closures import ALL_CLOSURES_CTE, CLOSURE_HISTORY_CTE, copies
from plantrack.schemas import CLOSURE_COLUMNS, PORTFOLIO_MAP, REQUEST_PHASE


def _mapped(closures: DataFrame) -> DataFrame:
    return closures.withColumn("portfolio", map_exact("portfolio", PORTFOLIO_MAP))


def closures_by_owner_daily(closure_log: DataFrame) -> DataFrame:
    """Closure-log rows and distinct cases per day, owner (exact text) and stage."""
    return closure_log.groupBy("closed_on", "owner_alloc", "stage").agg(
        F.sum(copies(closure_log)).alias("closures"), F.countDistinct("case_id").alias("cases")
    )


def closures_cumulative_by_year(closures: DataFrame) -> DataFrame:
    """Daily request closures per mapped portfolio with a running total inside each year.

    The running sum runs over the per-day counts, one row per portfolio and day.
    """
    per_day = _mapped(closures).groupBy("portfolio", "closed_on").agg(F.sum(copies(closures)).alias("closures"))
    w = (
        Window.partitionBy("portfolio", F.year("closed_on"))
        .orderBy("closed_on")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per_day.withColumn("ytd_closures", F.sum("closures").over(w).cast("bigint"))


def _days_to_close(closures: DataFrame) -> DataFrame:
    return _mapped(closures).where(F.col("entered_at").isNotNull()).withColumn(
        "days", F.datediff("closed_on", F.to_date("entered_at"))
    )


def time_to_close(closures: DataFrame) -> DataFrame:
    """Days from entry to request closure per mapped portfolio and closure month."""
    rows = _days_to_close(closures)
    return rows.groupBy("portfolio", F.year("closed_on").alias("year"), F.month("closed_on").alias("month")).agg(
        F.sum(copies(closures)).alias("closures"),
        (F.sum(F.col("days") * copies(closures)) / F.sum(copies(closures))).alias("avg_days"),
        F.min("days").cast("int").alias("min_days"),
        F.max("days").cast("int").alias("max_days"),
    )


def closure_deadline_compliance(closures: DataFrame) -> DataFrame:
    """Request closures on time, late and without a deadline, per mapped portfolio and closure month.

    A closure on the day of its deadline is on time, whatever the hour.
    """
    rows = _mapped(closures).withColumns({"days_late": F.datediff("closed_on", F.to_date("due_at")), "n": copies(closures)})
    count = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    late = F.col("days_late") > 0
    out = rows.groupBy("portfolio", F.year("closed_on").alias("year"), F.month("closed_on").alias("month")).agg(
        F.sum("n").alias("closures"),
        count(F.col("days_late") <= 0).alias("on_time"),
        count(late).alias("late"),
        count(F.col("days_late").isNull()).alias("no_deadline"),
        F.sum(F.when(late, F.col("days_late") * F.col("n"))).alias("sum_days_late"),
    )
    return out.select(
        "portfolio", "year", "month", "closures", "on_time", "late", "no_deadline",
        F.try_divide(F.col("on_time") * 100.0, F.col("on_time") + F.col("late")).cast("double").alias("on_time_pct"),
        F.try_divide("sum_days_late", "late").alias("avg_days_late"),
    )


def time_to_close_quantiles_approx(closures: DataFrame) -> DataFrame:
    """Median and 90th percentile of days to close per mapped portfolio, as values that occur.

    Closures are first counted per portfolio and number of days; the ranks are running sums
    over those few rows.
    """
    per_days = _days_to_close(closures).groupBy("portfolio", "days").agg(F.sum(copies(closures)).alias("_n"))
    whole = Window.partitionBy("portfolio")
    ranked = per_days.withColumns({
        "_rank": F.sum("_n").over(whole.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "_all": F.sum("_n").over(whole),
    })
    reached = lambda q: F.min(F.when(F.col("_rank") >= F.col("_all") * q, F.col("days"))).cast("int")
    return ranked.groupBy("portfolio").agg(
        F.sum("_n").alias("closures"), reached(0.5).alias("p50_days"), reached(0.9).alias("p90_days")
    )


def unplanned_closures(closures: DataFrame, plan: DataFrame) -> DataFrame:
    """Per day and mapped portfolio: detected request closures, planned ones and unplanned ones.

    A closure is planned when a request-phase plan line has its case, entry time and the
    closure day as plan day. The plan side is reduced to distinct keys, so it never fans out.
    """
    planned_keys = (
        plan.where(
            is_exactly("phase", REQUEST_PHASE)
            & F.col("case_id").isNotNull()
            & F.col("entered_at").isNotNull()
            & F.col("plan_date").isNotNull()
        )
        .select(F.col("case_id").alias("_k_case"), F.col("entered_at").alias("_k_entered"), F.col("plan_date").alias("_k_day"))
        .distinct()
        .withColumn("_hit", F.lit(1))
    )
    rows = _mapped(closures).select("closed_on", "portfolio", "case_id", "entered_at", copies(closures).alias("copies"))
    joined = rows.join(
        planned_keys,
        (F.col("case_id") == F.col("_k_case"))
        & (F.col("entered_at") == F.col("_k_entered"))
        & (F.col("closed_on") == F.col("_k_day")),
        "left",
    )
    out = joined.groupBy("closed_on", "portfolio").agg(
        F.sum("copies").alias("closures"),
        F.sum(F.when(F.col("_hit").isNotNull(), F.col("copies")).otherwise(0)).alias("planned"),
    )
    return out.withColumn("unplanned", F.col("closures") - F.col("planned"))


def closure_audit_sample(closures: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Keep each closure row independently with probability ``fraction``, repeatably.

    The draw for a row is a hash of the seed, the row's values and its copy number among
    identical rows, so it does not depend on partitioning or task order, and repeats are
    drawn separately. Identical rows are first counted (one shuffle); only drawn copies
    become rows again.
    """
    counted = _mapped(closures).groupBy(*CLOSURE_COLUMNS).agg(F.sum(copies(closures)).alias("_n"))
    # Map a 64-bit hash to [0, 1): take its low 53 bits as a fraction.
    draw = F.pmod(F.xxhash64(F.lit(seed), *CLOSURE_COLUMNS, "_copy"), F.lit(1 << 53)).cast("double") / float(1 << 53)
    return repeat_rows(counted, "_n", number="_copy").where(draw < fraction).select(*CLOSURE_COLUMNS)


def owner_closure_share_monthly(closures: DataFrame) -> DataFrame:
    """Each owner's share of a mapped portfolio's request closures in a closure month.

    Owners are compared as exact text (a null owner is its own group). Closures are
    counted per owner first; the per-month totals come from those few rows and are joined
    back, so no task ever holds a whole portfolio-month.
    """
    per_owner = (
        _mapped(closures)
        .groupBy(
            "portfolio",
            F.year("closed_on").alias("year"),
            F.month("closed_on").alias("month"),
            F.col("owner_alloc").alias("owner"),
        )
        .agg(F.sum(copies(closures)).alias("closures"))
    )
    totals = per_owner.groupBy(
        F.col("portfolio").alias("_t_portfolio"), F.col("year").alias("_t_year"), F.col("month").alias("_t_month")
    ).agg(F.sum("closures").alias("_total"))
    joined = per_owner.join(
        totals,
        F.col("portfolio").eqNullSafe(F.col("_t_portfolio"))
        & (F.col("year") == F.col("_t_year"))
        & (F.col("month") == F.col("_t_month")),
    )
    return joined.select(
        "portfolio",
        "year",
        "month",
        "owner",
        "closures",
        F.col("_total").alias("portfolio_closures"),
        (F.col("closures") * 100.0 / F.col("_total")).alias("share_pct"),
    )


def followup_after_closure_lag(closures: DataFrame, follow_ups: DataFrame) -> DataFrame:
    """Days from a request closure to the case's first follow-up on or after the closure day.

    Per mapped portfolio and closure month, over closures of identified cases (non-null
    ``case_id``): closures, those followed up, and the mean and largest lag in days.

    This is a forward as-of match on ``case_id``. Both sides are first reduced to distinct
    (case, day) rows (closures keep their multiplicity as a count), so a case's window holds
    at most two rows per calendar day however many lines the case has, and no pair of
    closure and follow-up rows is ever formed.
    """
    closed = (
        _mapped(closures)
        .where(F.col("case_id").isNotNull())
        .groupBy("case_id", F.col("closed_on").alias("day"), "portfolio")
        .agg(F.sum(copies(closures)).alias("_n"))
        .withColumn("_fu_day", F.lit(None).cast("date"))
    )
    contacted = (
        follow_ups.where(F.col("case_id").isNotNull() & F.col("followup_day").isNotNull())
        .select("case_id", F.col("followup_day").alias("day"))
        .distinct()
        .select(
            "case_id",
            "day",
            F.lit(None).cast("string").alias("portfolio"),
            F.lit(None).cast("bigint").alias("_n"),
            F.col("day").alias("_fu_day"),
        )
    )
    # RANGE from the current day onward includes same-day follow-ups.
    later = Window.partitionBy("case_id").orderBy("day").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    matched = (
        closed.unionByName(contacted)
        .withColumn("_first_fu", F.min("_fu_day").over(later))
        .where(F.col("_n").isNotNull())
        .withColumn("_lag", F.datediff("_first_fu", "day"))
    )
    followed = F.col("_lag").isNotNull()
    return matched.groupBy("portfolio", F.year("day").alias("year"), F.month("day").alias("month")).agg(
        F.sum("_n").alias("closures"),
        F.sum(F.when(followed, F.col("_n")).otherwise(0)).alias("followed_up"),
        (F.sum(F.col("_n") * F.col("_lag")) / F.sum(F.when(followed, F.col("_n")))).alias("avg_lag_days"),
        F.max("_lag").alias("max_lag_days"),
    )


_MAPPED = (
    "CASE WHEN portfolio IN ('ASSUNTOS CORPORATIVOS', 'Grandes Causas') THEN 'Acorp e Grandes Causas' "
    "ELSE portfolio END"
)

# Result SQL (DuckDB): closure-log rows per day, owner and stage.
CLOSURES_BY_OWNER_DAILY_SQL = (
    "WITH "
    + CLOSURE_HISTORY_CTE
    + """ SELECT closed_on, owner_alloc, stage, COUNT(*) AS closures, COUNT(DISTINCT case_id) AS cases
FROM closure_history GROUP BY 1, 2, 3"""
)

# Result SQL (DuckDB): daily closures with a year-to-date running total.
CLOSURES_CUMULATIVE_BY_YEAR_SQL = (
    "WITH "
    + ALL_CLOSURES_CTE
    + f""", per AS (SELECT {_MAPPED} AS portfolio, closed_on, COUNT(*) AS closures FROM all_closures GROUP BY 1, 2)
SELECT portfolio, closed_on, closures,
       CAST(SUM(closures) OVER (PARTITION BY portfolio, year(closed_on) ORDER BY closed_on) AS BIGINT) AS ytd_closures
FROM per"""
)

# Result SQL (DuckDB): request closures by their deadline.
CLOSURE_DEADLINE_COMPLIANCE_SQL = (
    "WITH "
    + ALL_CLOSURES_CTE
    + f""", d AS (SELECT {_MAPPED} AS portfolio, closed_on, closed_on - CAST(due_at AS DATE) AS days FROM all_closures)
SELECT portfolio, CAST(year(closed_on) AS INT) AS year, CAST(month(closed_on) AS INT) AS month, COUNT(*) AS closures,
       COUNT(*) FILTER (days <= 0) AS on_time, COUNT(*) FILTER (days > 0) AS late, COUNT(*) FILTER (days IS NULL) AS no_deadline,
       COUNT(*) FILTER (days <= 0) * 100.0::DOUBLE / NULLIF(COUNT(days), 0) AS on_time_pct, AVG(days) FILTER (days > 0) AS avg_days_late
FROM d GROUP BY 1, 2, 3"""
)

_DAYS_CTE = f""", d AS (SELECT {_MAPPED} AS portfolio, closed_on, closed_on - CAST(entered_at AS DATE) AS days
           FROM all_closures WHERE entered_at IS NOT NULL)"""

# Result SQL (DuckDB): days to close per portfolio and closure month.
TIME_TO_CLOSE_SQL = (
    "WITH "
    + ALL_CLOSURES_CTE
    + _DAYS_CTE
    + """
SELECT portfolio, CAST(year(closed_on) AS INTEGER) AS year, CAST(month(closed_on) AS INTEGER) AS month,
       COUNT(*) AS closures, AVG(days) AS avg_days, CAST(MIN(days) AS INTEGER) AS min_days,
       CAST(MAX(days) AS INTEGER) AS max_days
FROM d GROUP BY 1, 2, 3"""
)

# Result SQL (DuckDB): planned and unplanned request closures per day and portfolio.
UNPLANNED_CLOSURES_SQL = (
    "WITH "
    + ALL_CLOSURES_CTE
    + f""", c AS (SELECT {_MAPPED} AS portfolio, closed_on, case_id, entered_at FROM all_closures),
p AS (SELECT DISTINCT case_id, entered_at, plan_date FROM plan_entries WHERE phase = 'Solicitação'),
m AS (SELECT c.*, EXISTS (SELECT 1 FROM p WHERE p.case_id = c.case_id AND p.entered_at = c.entered_at
                                              AND p.plan_date = c.closed_on) AS hit FROM c)
SELECT closed_on, portfolio, COUNT(*) AS closures, COUNT(*) FILTER (WHERE hit) AS planned,
       COUNT(*) - COUNT(*) FILTER (WHERE hit) AS unplanned
FROM m GROUP BY 1, 2"""
)

# Result SQL (DuckDB): each owner's share of a portfolio's monthly request closures.
OWNER_CLOSURE_SHARE_MONTHLY_SQL = (
    "WITH "
    + ALL_CLOSURES_CTE
    + f""", o AS (SELECT {_MAPPED} AS portfolio, CAST(year(closed_on) AS INTEGER) AS year,
                CAST(month(closed_on) AS INTEGER) AS month, owner_alloc AS owner, COUNT(*) AS closures
         FROM all_closures GROUP BY 1, 2, 3, 4)
SELECT portfolio, year, month, owner, closures,
       CAST(SUM(closures) OVER (PARTITION BY portfolio, year, month) AS BIGINT) AS portfolio_closures,
       CAST(closures AS DOUBLE) * 100.0 / SUM(closures) OVER (PARTITION BY portfolio, year, month) AS share_pct
FROM o"""
)

# Result SQL (DuckDB): lag from request closure to the case's first later follow-up.
FOLLOWUP_AFTER_CLOSURE_LAG_SQL = (
    "WITH "
    + ALL_CLOSURES_CTE
    + f""", c AS (SELECT {_MAPPED} AS portfolio, case_id, closed_on FROM all_closures WHERE case_id IS NOT NULL),
f AS (SELECT DISTINCT case_id, followup_day FROM follow_ups
      WHERE case_id IS NOT NULL AND followup_day IS NOT NULL),
m AS (SELECT c.portfolio, c.closed_on,
             (SELECT MIN(f.followup_day) FROM f WHERE f.case_id = c.case_id AND f.followup_day >= c.closed_on)
               - c.closed_on AS lag
      FROM c)
SELECT portfolio, CAST(year(closed_on) AS INTEGER) AS year, CAST(month(closed_on) AS INTEGER) AS month,
       COUNT(*) AS closures, COUNT(lag) AS followed_up, AVG(lag) AS avg_lag_days,
       CAST(MAX(lag) AS INTEGER) AS max_lag_days
FROM m GROUP BY 1, 2, 3"""
)
