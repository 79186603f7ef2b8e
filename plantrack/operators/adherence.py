"""Adherence reports: case-level (plan adherence) and volume-level (production adherence).

Daily reports aggregate rows once; every rollup (year, month, all time) re-aggregates the
small daily result rather than the rows, so a rollup costs one tiny extra shuffle. Grouping
drops rows with a null key first, and ratios divide before multiplying by 100.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantrack.functions import day_lit, drop_null_keys, map_exact, month_label, percent, percent_label
from plantrack.operators.closures import CLOSURE_LOG_CTE, copies
from plantrack.operators.reconcile import (
    NORMALIZED_CTE,
    STATUS_DAY_CTES,
    STATUS_HISTORY_CTES,
    map_plan_values,
)
from plantrack.schemas import PORTFOLIO_MAP

_DAY_KEYS = ("portfolio", "phase", "plan_date")


def _with_ratio(df: DataFrame, numerator: str, denominator: str, label: bool = True) -> DataFrame:
    out = df.withColumn("adherence_pct", percent(numerator, denominator))
    return out.withColumn("adherence_label", percent_label("adherence_pct")) if label else out


# ---------------------------------------------------------------- plan adherence


def plan_adherence_daily(status: DataFrame) -> DataFrame:
    """Per portfolio, phase and plan day: planned requests and those closed as planned.

    ``allocated`` counts non-null case ids (so it may be 0); ``closed_in_plan`` counts
    non-null closure markers, negative ids included.
    """
    daily = (
        drop_null_keys(status, _DAY_KEYS)
        .groupBy(*_DAY_KEYS)
        .agg(F.count("case_id").alias("allocated"), F.count("closed_id").alias("closed_in_plan"))
    )
    return _with_ratio(daily, "closed_in_plan", "allocated")


def _plan_rollup(daily: DataFrame, period_cols: list, label_month: bool) -> DataFrame:
    grouped = daily.groupBy("portfolio", "phase", *period_cols).agg(
        F.sum("allocated").cast("bigint").alias("allocated"),
        F.sum("closed_in_plan").cast("bigint").alias("closed_in_plan"),
    )
    out = _with_ratio(grouped, "closed_in_plan", "allocated")
    if label_month:
        out = out.withColumn("period", month_label("month"))
    return out


def plan_adherence_yearly(daily: DataFrame) -> DataFrame:
    """Daily plan adherence summed per calendar year: a ratio of sums, not a mean of ratios."""
    out = _plan_rollup(daily, [F.year("plan_date").alias("year")], label_month=False)
    return out.select("portfolio", "phase", "year", "allocated", "closed_in_plan", "adherence_pct", "adherence_label")


def plan_adherence_monthly(daily: DataFrame, with_year: bool = False) -> DataFrame:
    """Daily plan adherence summed per month of the year, labelled ``JAN``, ``2`` … ``12``.

    By default months of different years merge, as the report does; ``with_year=True``
    keeps them apart and adds ``year`` and ``month``.
    """
    periods = [F.month("plan_date").alias("month")]
    if with_year:
        periods = [F.year("plan_date").alias("year")] + periods
    out = _plan_rollup(daily, periods, label_month=True)
    lead = ["portfolio", "phase"] + (["year", "month"] if with_year else [])
    return out.select(*lead, "period", "allocated", "closed_in_plan", "adherence_pct", "adherence_label")


# ---------------------------------------------------------- production adherence


def planned_volume(plan: DataFrame, plan_day: str | dt.date) -> DataFrame:
    """Plan lines per portfolio, phase and day up to ``plan_day``: every phase, no deduplication."""
    lines = map_plan_values(plan.where(F.col("plan_date") <= day_lit(plan_day)))
    return drop_null_keys(lines, _DAY_KEYS).groupBy(*_DAY_KEYS).agg(F.count("case_id").alias("allocated"))


def closed_volume(closure_log: DataFrame) -> DataFrame:
    """Closure-log rows per mapped portfolio, stage and day, planned or not."""
    rows = closure_log.select(
        map_exact("portfolio", PORTFOLIO_MAP).alias("portfolio"),
        F.col("stage").alias("phase"),
        F.col("closed_on").alias("plan_date"),
        F.when(F.col("case_id").isNotNull(), copies(closure_log)).otherwise(0).alias("copies"),
    )
    return drop_null_keys(rows, _DAY_KEYS).groupBy(*_DAY_KEYS).agg(F.sum("copies").alias("closed"))


def production_adherence_daily(planned: DataFrame, closed: DataFrame, match_counts: bool = True) -> DataFrame:
    """Planned volume left-joined to closed volume per portfolio, phase and day.

    With ``match_counts`` (the report's behaviour) the count itself is a join key, so a
    group whose counts differ gets a null ``closed``; ``match_counts=False`` gives the true
    ratio, which may exceed 100. Closed volume is one row per group, so the join never fans
    out; it is small (days x portfolios x stages) and AQE broadcasts it when it fits.
    """
    right = closed.select(
        F.col("portfolio").alias("_r_portfolio"),
        F.col("phase").alias("_r_phase"),
        F.col("plan_date").alias("_r_plan_date"),
        "closed",
    )
    cond = (
        (planned["portfolio"] == right["_r_portfolio"])
        & (planned["phase"] == right["_r_phase"])
        & (planned["plan_date"] == right["_r_plan_date"])
    )
    if match_counts:
        cond = cond & (planned["allocated"] == right["closed"])
    joined = planned.join(right, cond, "left").select(*_DAY_KEYS, "allocated", "closed")
    return _with_ratio(joined, "closed", "allocated")


def _production_rollup(daily: DataFrame, period_cols: list) -> DataFrame:
    grouped = daily.groupBy("portfolio", "phase", *period_cols).agg(
        F.sum("allocated").cast("bigint").alias("allocated"),
        F.coalesce(F.sum("closed"), F.lit(0)).cast("bigint").alias("closed"),
    )
    return _with_ratio(grouped, "closed", "allocated")


def production_adherence_total(daily: DataFrame) -> DataFrame:
    """Production adherence per portfolio and phase over all plan days (missing closed = 0)."""
    out = _production_rollup(daily, [])
    return out.select("portfolio", "phase", "allocated", "closed", "adherence_pct", "adherence_label")


def production_adherence_monthly(daily: DataFrame, with_year: bool = False) -> DataFrame:
    """Production adherence per month of the year (years merged unless ``with_year``)."""
    periods = [F.month("plan_date").alias("month")]
    if with_year:
        periods = [F.year("plan_date").alias("year")] + periods
    out = _production_rollup(daily, periods).withColumn("period", month_label("month"))
    lead = ["portfolio", "phase"] + (["year", "month"] if with_year else [])
    return out.select(*lead, "period", "allocated", "closed", "adherence_pct", "adherence_label")


# ------------------------------------------------------- against the closure history


def owner_plan_adherence_daily(status: DataFrame) -> DataFrame:
    """Plan adherence per owner (exact text) and plan day."""
    rows = drop_null_keys(status, ["owner", "plan_date"])
    out = rows.groupBy("owner", "plan_date").agg(
        F.count("case_id").alias("allocated"), F.count("closed_id").alias("closed_in_plan")
    )
    return _with_ratio(out, "closed_in_plan", "allocated", label=False)


def team_plan_adherence_monthly(status: DataFrame) -> DataFrame:
    """Plan adherence per team and calendar month (year and month kept apart)."""
    rows = drop_null_keys(status, ["team", "plan_date"])
    out = rows.groupBy("team", F.year("plan_date").alias("year"), F.month("plan_date").alias("month")).agg(
        F.count("case_id").alias("allocated"), F.count("closed_id").alias("closed_in_plan")
    )
    return _with_ratio(out, "closed_in_plan", "allocated", label=False)


def plan_adherence_rolling_7d(daily: DataFrame) -> DataFrame:
    """Seven-calendar-day rolling adherence per portfolio, all phases together.

    The window runs over the small per-(portfolio, day) result, keyed by day number so the
    frame is calendar days (gaps allowed), not rows.
    """
    per_day = daily.groupBy("portfolio", "plan_date").agg(
        F.sum("allocated").alias("_a"), F.sum("closed_in_plan").alias("_c")
    )
    w = Window.partitionBy("portfolio").orderBy(F.unix_date("plan_date")).rangeBetween(-6, 0)
    out = per_day.select(
        "portfolio",
        "plan_date",
        F.sum("_a").over(w).cast("bigint").alias("allocated_7d"),
        F.sum("_c").over(w).cast("bigint").alias("closed_7d"),
    )
    return out.withColumn("adherence_pct_7d", percent("closed_7d", "allocated_7d"))


def top_owners_by_closures_monthly(status: DataFrame, top: int = 5) -> DataFrame:
    """Each month's ``top`` owners by planned requests closed as planned (a top-k report)."""
    rows = drop_null_keys(status, ["owner", "plan_date"])
    per_owner = rows.groupBy(
        F.year("plan_date").alias("year"), F.month("plan_date").alias("month"), "owner"
    ).agg(F.count("closed_id").alias("closed_in_plan"), F.count("case_id").alias("allocated"))
    w = Window.partitionBy("year", "month").orderBy(
        F.col("closed_in_plan").desc(), F.col("allocated").desc(), F.col("owner").asc()
    )
    ranked = per_owner.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return ranked.select("year", "month", "rank", "owner", "closed_in_plan", "allocated")


def adherence_month_pivot(daily: DataFrame) -> DataFrame:
    """One row per portfolio and year with the monthly adherence ratio in columns m01 … m12.

    A conditional sum per month inside one aggregation replaces a pivot: one shuffle, and no
    extra job to discover the pivot values.
    """
    month = F.month("plan_date")
    cols = []
    for m in range(1, 13):
        num = F.sum(F.when(month == m, F.col("closed_in_plan")))
        den = F.sum(F.when(month == m, F.col("allocated")))
        cols.append(percent(num, den).alias(f"m{m:02d}"))
    return daily.groupBy("portfolio", F.year("plan_date").alias("year")).agg(*cols)


# --------------------------------------------------------------- result SQL (DuckDB)


def _pct_sql(n: str, d: str) -> str:
    return f"CAST({n} AS DOUBLE) / NULLIF({d}, 0) * 100"


def _labelled_sql(n: str, d: str) -> str:
    pct = _pct_sql(n, d)
    return f"{pct} AS adherence_pct, COALESCE(CAST({pct} AS VARCHAR), 'nan') || '%' AS adherence_label"


_MONTH_LABEL_SQL = "CASE WHEN month = 1 THEN 'JAN' ELSE CAST(month AS VARCHAR) END AS period"

_DAILY_CTE = """
daily AS (
  SELECT portfolio, phase, plan_date, COUNT(case_id) AS allocated, COUNT(closed_id) AS closed_in_plan
  FROM status WHERE portfolio IS NOT NULL AND phase IS NOT NULL AND plan_date IS NOT NULL
  GROUP BY portfolio, phase, plan_date
)"""

_PLAN_DAILY_SELECT = (
    " SELECT portfolio, phase, plan_date, allocated, closed_in_plan, "
    + _labelled_sql("closed_in_plan", "allocated")
    + " FROM daily"
)

_PLAN_YEARLY_SELECT = (
    """ SELECT portfolio, phase, year, allocated, closed_in_plan, """
    + _labelled_sql("closed_in_plan", "allocated")
    + """ FROM (
  SELECT portfolio, phase, CAST(year(plan_date) AS INTEGER) AS year,
         CAST(SUM(allocated) AS BIGINT) AS allocated, CAST(SUM(closed_in_plan) AS BIGINT) AS closed_in_plan
  FROM daily GROUP BY 1, 2, 3)"""
)


def _plan_monthly_select(with_year: bool) -> str:
    year = "CAST(year(plan_date) AS INTEGER) AS year, " if with_year else ""
    lead = "portfolio, phase, year, month, " if with_year else "portfolio, phase, "
    groups = "1, 2, 3, 4" if with_year else "1, 2, 3"
    return (
        f" SELECT {lead}{_MONTH_LABEL_SQL}, allocated, closed_in_plan, "
        + _labelled_sql("closed_in_plan", "allocated")
        + f""" FROM (
  SELECT portfolio, phase, {year}CAST(month(plan_date) AS INTEGER) AS month,
         CAST(SUM(allocated) AS BIGINT) AS allocated, CAST(SUM(closed_in_plan) AS BIGINT) AS closed_in_plan
  FROM daily GROUP BY {groups})"""
    )


_DAY = STATUS_DAY_CTES + ", " + _DAILY_CTE
_HISTORY = STATUS_HISTORY_CTES + ", " + _DAILY_CTE

# Result SQL (DuckDB): plan adherence per portfolio, phase and day.
PLAN_ADHERENCE_DAILY_SQL = _DAY + _PLAN_DAILY_SELECT
# Result SQL (DuckDB): plan adherence per calendar year.
PLAN_ADHERENCE_YEARLY_SQL = _DAY + _PLAN_YEARLY_SELECT
# Result SQL (DuckDB): plan adherence per month of the year, years merged.
PLAN_ADHERENCE_MONTHLY_SQL = _DAY + _plan_monthly_select(False)
# Result SQL (DuckDB): plan adherence per year and month.
PLAN_ADHERENCE_MONTHLY_BY_YEAR_SQL = _DAY + _plan_monthly_select(True)
# Result SQL (DuckDB): daily plan adherence against the whole closure history.
PLAN_ADHERENCE_WITH_HISTORY_SQL = _HISTORY + _PLAN_DAILY_SELECT

_PLANNED_CTE = """
planned AS (
  SELECT portfolio, phase, plan_date, COUNT(case_id) AS allocated FROM normalized
  WHERE portfolio IS NOT NULL AND phase IS NOT NULL AND plan_date IS NOT NULL
  GROUP BY portfolio, phase, plan_date
)"""

_CLOSED_CTE = """
closed_vol AS (
  SELECT portfolio, phase, plan_date, COUNT(case_id) AS closed FROM (
    SELECT CASE WHEN portfolio IN ('ASSUNTOS CORPORATIVOS', 'Grandes Causas') THEN 'Acorp e Grandes Causas'
                ELSE portfolio END AS portfolio,
           stage AS phase, closed_on AS plan_date, case_id
    FROM closure_log)
  WHERE portfolio IS NOT NULL AND phase IS NOT NULL AND plan_date IS NOT NULL
  GROUP BY portfolio, phase, plan_date
)"""


def _production_daily_cte(match_counts: bool) -> str:
    extra = " AND p.allocated = c.closed" if match_counts else ""
    return f"""
prod_daily AS (
  SELECT p.portfolio, p.phase, p.plan_date, p.allocated, c.closed
  FROM planned p LEFT JOIN closed_vol c
    ON p.portfolio = c.portfolio AND p.phase = c.phase AND p.plan_date = c.plan_date{extra}
)"""


_PROD = (
    "WITH "
    + CLOSURE_LOG_CTE
    + ", "
    + NORMALIZED_CTE
    + ", "
    + _PLANNED_CTE
    + ", "
    + _CLOSED_CTE
    + ", "
    + _production_daily_cte(True)
)

# Result SQL (DuckDB): planned volume.
PLANNED_VOLUME_SQL = "WITH " + NORMALIZED_CTE + ", " + _PLANNED_CTE + " SELECT * FROM planned"
# Result SQL (DuckDB): closed volume of the default day.
CLOSED_VOLUME_SQL = "WITH " + CLOSURE_LOG_CTE + ", " + _CLOSED_CTE + " SELECT * FROM closed_vol"

_PROD_DAILY_SELECT = (
    " SELECT portfolio, phase, plan_date, allocated, closed, " + _labelled_sql("closed", "allocated") + " FROM prod_daily"
)
# Result SQL (DuckDB): production adherence with the count as a join key.
PRODUCTION_ADHERENCE_DAILY_SQL = _PROD + _PROD_DAILY_SELECT
# Result SQL (DuckDB): production adherence as a true ratio.
PRODUCTION_ADHERENCE_TRUE_RATIO_SQL = _PROD.replace(" AND p.allocated = c.closed", "") + _PROD_DAILY_SELECT
# Result SQL (DuckDB): production adherence over all days.
PRODUCTION_ADHERENCE_TOTAL_SQL = (
    _PROD
    + " SELECT portfolio, phase, allocated, closed, "
    + _labelled_sql("closed", "allocated")
    + """ FROM (
  SELECT portfolio, phase, CAST(SUM(allocated) AS BIGINT) AS allocated,
         CAST(COALESCE(SUM(closed), 0) AS BIGINT) AS closed
  FROM prod_daily GROUP BY 1, 2)"""
)


def _production_monthly_select(with_year: bool) -> str:
    year = "CAST(year(plan_date) AS INTEGER) AS year, " if with_year else ""
    lead = "portfolio, phase, year, month, " if with_year else "portfolio, phase, "
    groups = "1, 2, 3, 4" if with_year else "1, 2, 3"
    return (
        f" SELECT {lead}{_MONTH_LABEL_SQL}, allocated, closed, "
        + _labelled_sql("closed", "allocated")
        + f""" FROM (
  SELECT portfolio, phase, {year}CAST(month(plan_date) AS INTEGER) AS month,
         CAST(SUM(allocated) AS BIGINT) AS allocated, CAST(COALESCE(SUM(closed), 0) AS BIGINT) AS closed
  FROM prod_daily GROUP BY {groups})"""
    )


# Result SQL (DuckDB): production adherence per month of the year, years merged.
PRODUCTION_ADHERENCE_MONTHLY_SQL = _PROD + _production_monthly_select(False)
# Result SQL (DuckDB): production adherence per year and month.
PRODUCTION_ADHERENCE_MONTHLY_BY_YEAR_SQL = _PROD + _production_monthly_select(True)

# Result SQL (DuckDB): plan adherence per owner and day against the history.
OWNER_PLAN_ADHERENCE_DAILY_SQL = (
    STATUS_HISTORY_CTES
    + " SELECT owner, plan_date, allocated, closed_in_plan, "
    + _pct_sql("closed_in_plan", "allocated")
    + """ AS adherence_pct FROM (
  SELECT owner, plan_date, COUNT(case_id) AS allocated, COUNT(closed_id) AS closed_in_plan
  FROM status WHERE owner IS NOT NULL AND plan_date IS NOT NULL GROUP BY 1, 2)"""
)

# Result SQL (DuckDB): plan adherence per team and calendar month against the history.
TEAM_PLAN_ADHERENCE_MONTHLY_SQL = (
    STATUS_HISTORY_CTES
    + " SELECT team, year, month, allocated, closed_in_plan, "
    + _pct_sql("closed_in_plan", "allocated")
    + """ AS adherence_pct FROM (
  SELECT team, CAST(year(plan_date) AS INTEGER) AS year, CAST(month(plan_date) AS INTEGER) AS month,
         COUNT(case_id) AS allocated, COUNT(closed_id) AS closed_in_plan
  FROM status WHERE team IS NOT NULL AND plan_date IS NOT NULL GROUP BY 1, 2, 3)"""
)

# Result SQL (DuckDB): seven-day rolling adherence per portfolio (self-join on a day range).
PLAN_ADHERENCE_ROLLING_7D_SQL = (
    _HISTORY
    + """, per_day AS (
  SELECT portfolio, plan_date, SUM(allocated) AS a, SUM(closed_in_plan) AS c FROM daily GROUP BY 1, 2
)
SELECT x.portfolio, x.plan_date, CAST(SUM(y.a) AS BIGINT) AS allocated_7d, CAST(SUM(y.c) AS BIGINT) AS closed_7d,
       CAST(SUM(y.c) AS DOUBLE) / NULLIF(SUM(y.a), 0) * 100 AS adherence_pct_7d
FROM per_day x JOIN per_day y
  ON x.portfolio = y.portfolio AND y.plan_date BETWEEN x.plan_date - 6 AND x.plan_date
GROUP BY x.portfolio, x.plan_date"""
)

# Result SQL (DuckDB): each month's top five owners by closures as planned.
TOP_OWNERS_BY_CLOSURES_MONTHLY_SQL = (
    STATUS_HISTORY_CTES
    + """, per_owner AS (
  SELECT CAST(year(plan_date) AS INTEGER) AS year, CAST(month(plan_date) AS INTEGER) AS month, owner,
         COUNT(closed_id) AS closed_in_plan, COUNT(case_id) AS allocated
  FROM status WHERE owner IS NOT NULL AND plan_date IS NOT NULL GROUP BY 1, 2, 3
)
SELECT year, month, rank, owner, closed_in_plan, allocated FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY year, month
                ORDER BY closed_in_plan DESC, allocated DESC, owner ASC) AS INTEGER) AS rank
  FROM per_owner) WHERE rank <= 5"""
)

# Result SQL (DuckDB): monthly adherence spread over twelve columns per portfolio and year.
ADHERENCE_MONTH_PIVOT_SQL = (
    _HISTORY
    + """, per_month AS (
  SELECT portfolio, CAST(year(plan_date) AS INTEGER) AS year, CAST(month(plan_date) AS INTEGER) AS month,
         CAST(SUM(closed_in_plan) AS DOUBLE) / NULLIF(SUM(allocated), 0) * 100 AS ratio
  FROM daily GROUP BY 1, 2, 3
)
SELECT portfolio, year, """
    + ", ".join(f"MAX(ratio) FILTER (WHERE month = {m}) AS m{m:02d}" for m in range(1, 13))
    + " FROM per_month GROUP BY portfolio, year"
)
