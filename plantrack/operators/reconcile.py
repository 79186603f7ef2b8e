"""Plan side of the report: normalise the plan, match it to closures, keep one line per item.

The one-line-per-item rule orders lines by plan columns only, and every copy a closure join
could create is identical, so the plan is deduplicated first and then matched against the
*distinct* closure keys. The result is the same as join-then-deduplicate, without the fan-out.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantrack.functions import day_lit, is_exactly, keep_first, map_exact, null_safe_on
from plantrack.functions.ranking import group_positions
from plantrack.operators.closures import CLOSURE_HISTORY_CTE, CLOSURE_LOG_CTE
from plantrack.schemas import (
    EXTRACT_PORTFOLIOS,
    PLAN_COLUMNS,
    PLAN_PHASE_MAP,
    PORTFOLIO_MAP,
    REQUEST_PHASE,
    STATUS_CLOSED,
    STATUS_OPEN,
)

# Lines equal or both-null on these columns are one planned item.
ITEM_KEY = ("case_id", "request_type", "plan_date", "entered_at", "owner")


def item_order() -> list:
    """Which line of an item wins: phase descending, then due_at ascending, then plan order."""
    return [F.col("phase").desc_nulls_last(), F.col("due_at").asc_nulls_last(), F.col("entry_id").asc()]


def map_plan_values(plan: DataFrame) -> DataFrame:
    """Apply the portfolio and phase value mappings (exact whole values only)."""
    return plan.withColumns(
        {"portfolio": map_exact("portfolio", PORTFOLIO_MAP), "phase": map_exact("phase", PLAN_PHASE_MAP)}
    )


def normalize_plan(plan: DataFrame, plan_day: str | dt.date) -> DataFrame:
    """Plan lines up to ``plan_day`` with report portfolios and phases; null plan days drop.

    The cutoff is on a raw column, so it is pushed to the Parquet scan.
    """
    return map_plan_values(plan.where(F.col("plan_date") <= day_lit(plan_day))).select(*PLAN_COLUMNS)


def _closure_keys(closures: DataFrame) -> DataFrame:
    return (
        closures.select(
            F.col("case_id").alias("_c_case_id"),
            F.col("stage").alias("_c_stage"),
            F.col("closed_on").alias("_c_closed_on"),
            F.col("entered_at").alias("_c_entered_at"),
        )
        .distinct()
        .withColumn("_c_hit", F.lit(True))
    )


def reconcile_plan(normalized: DataFrame, closures: DataFrame) -> DataFrame:
    """One line per planned item, with ``closed_id`` set when a closure matches the line.

    A line matches a closure row on case_id, phase = stage, plan_date = closed_on and
    entered_at, nulls equal. ``closures`` may be one day's log or the whole history.
    """
    kept = keep_first(normalized, ITEM_KEY, item_order())
    keys = _closure_keys(closures)
    cond = null_safe_on(
        kept,
        keys,
        [("case_id", "_c_case_id"), ("phase", "_c_stage"), ("plan_date", "_c_closed_on"), ("entered_at", "_c_entered_at")],
    )
    joined = kept.join(keys, cond, "left")
    return joined.select(
        *PLAN_COLUMNS,
        F.when(F.col("_c_hit"), F.col("case_id")).cast("bigint").alias("closed_id"),
    )


def request_status(reconciled: DataFrame) -> DataFrame:
    """Request-phase lines (chosen after deduplication) with a closed / not-closed status.

    A matched negative case id is 'not closed' yet still counts as matched downstream.
    """
    status = F.when(F.col("closed_id") >= 0, F.lit(STATUS_CLOSED)).otherwise(F.lit(STATUS_OPEN))
    return reconciled.where(is_exactly("phase", REQUEST_PHASE)).withColumn("status", status)


def portfolio_extracts(
    status: DataFrame, plan_day: str | dt.date, portfolios: Sequence[str] = EXTRACT_PORTFOLIOS
) -> DataFrame:
    """The plan day's request lines of the chosen portfolios, each ranked by deadline.

    ``position`` is the 1-based rank within a portfolio by due_at (nulls last), then entry_id.
    """
    rows = status.where((F.col("plan_date") == day_lit(plan_day)) & F.col("portfolio").isin(list(portfolios)))
    order = [F.col("due_at").asc_nulls_last(), F.col("entry_id").asc()]
    return group_positions(rows, ["portfolio"], order)


def plan_dedup_losers(normalized: DataFrame) -> DataFrame:
    """Lines dropped by the one-line-per-item rule, each with the entry_id of its item's winner.

    Winners come from the same partial top-1 as ``reconcile_plan`` (one row per item), and
    every line is joined to its item's winner, so a large item is one winner row on the
    right of a join rather than one group held by a single window task.
    """
    winners = keep_first(normalized, ITEM_KEY, item_order()).select(
        *[F.col(c).alias(f"_w_{c}") for c in ITEM_KEY], F.col("entry_id").alias("kept_entry_id")
    )
    cond = null_safe_on(normalized, winners, [(c, f"_w_{c}") for c in ITEM_KEY])
    joined = normalized.join(winners, cond, "inner")
    return joined.where(F.col("entry_id") != F.col("kept_entry_id")).select(
        "entry_id", "kept_entry_id", "phase", "due_at", "owner"
    )


# Result SQL (DuckDB) fragment: the default day's normalised plan as CTE ``normalized``.
NORMALIZED_CTE = """
normalized AS (
  SELECT entry_id, case_id,
         CASE WHEN portfolio IN ('ASSUNTOS CORPORATIVOS', 'Grandes Causas') THEN 'Acorp e Grandes Causas'
              ELSE portfolio END AS portfolio,
         request_type, demand_type,
         CASE WHEN phase = 'Finalizado' THEN 'Follow Up' ELSE phase END AS phase,
         team, entered_at, due_at, plan_date, owner
  FROM plan_entries WHERE plan_date <= DATE '2021-04-29'
)"""

# Result SQL (DuckDB) fragment: join every normalised line to the closure rows named by
# ``{closures}``, then keep the first line of each item (CTEs ``reconciled`` and ``status``).
_RECONCILED_CTE = """
reconciled AS (
  SELECT entry_id, case_id, portfolio, request_type, demand_type, phase, team, entered_at, due_at,
         plan_date, owner, closed_id
  FROM (
    SELECT n.*, CASE WHEN c.closed_on IS NOT NULL THEN n.case_id END AS closed_id,
           ROW_NUMBER() OVER (
             PARTITION BY n.case_id, n.request_type, n.plan_date, n.entered_at, n.owner
             ORDER BY n.phase DESC NULLS LAST, n.due_at ASC NULLS LAST, n.entry_id ASC) AS rn
    FROM normalized n LEFT JOIN {closures} c
      ON n.case_id IS NOT DISTINCT FROM c.case_id AND n.phase IS NOT DISTINCT FROM c.stage
     AND n.plan_date IS NOT DISTINCT FROM c.closed_on AND n.entered_at IS NOT DISTINCT FROM c.entered_at
  ) WHERE rn = 1
), status AS (
  SELECT *, CASE WHEN closed_id >= 0 THEN 'Baixado' ELSE 'nao baixado' END AS status
  FROM reconciled WHERE phase = 'Solicitação'
)"""

RECONCILED_DAY_CTE = _RECONCILED_CTE.format(closures="closure_log")
RECONCILED_HISTORY_CTE = _RECONCILED_CTE.format(closures="closure_history")

# Result SQL (DuckDB): the normalised plan.
NORMALIZE_PLAN_SQL = "WITH " + NORMALIZED_CTE + " SELECT * FROM normalized"

# Result SQL (DuckDB) fragment: everything up to the day's request status lines.
STATUS_DAY_CTES = "WITH " + CLOSURE_LOG_CTE + ", " + NORMALIZED_CTE + ", " + RECONCILED_DAY_CTE

# Result SQL (DuckDB) fragment: request status lines matched against the whole history.
STATUS_HISTORY_CTES = "WITH " + CLOSURE_HISTORY_CTE + ", " + NORMALIZED_CTE + ", " + RECONCILED_HISTORY_CTE

# Result SQL (DuckDB): one line per planned item with its closure marker.
RECONCILE_PLAN_SQL = STATUS_DAY_CTES + " SELECT * FROM reconciled"

# Result SQL (DuckDB): request lines with status.
REQUEST_STATUS_SQL = STATUS_DAY_CTES + " SELECT * FROM status"

# Result SQL (DuckDB): the two default portfolio extracts with their positions.
PORTFOLIO_EXTRACTS_SQL = (
    STATUS_DAY_CTES
    + """
SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY portfolio ORDER BY due_at ASC NULLS LAST, entry_id) AS INTEGER)
          AS position
FROM status
WHERE plan_date = DATE '2021-04-29' AND portfolio IN ('PRESTAÇÃO DE CONTAS', 'PLANOS ECONOMICOS')
"""
)

# Result SQL (DuckDB): dropped lines with their item's winner.
PLAN_DEDUP_LOSERS_SQL = (
    "WITH "
    + NORMALIZED_CTE
    + """, ranked AS (
  SELECT entry_id, phase, due_at, owner,
         ROW_NUMBER() OVER w AS rn, FIRST_VALUE(entry_id) OVER w AS kept_entry_id
  FROM normalized
  WINDOW w AS (PARTITION BY case_id, request_type, plan_date, entered_at, owner
               ORDER BY phase DESC NULLS LAST, due_at ASC NULLS LAST, entry_id ASC
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT entry_id, kept_entry_id, phase, due_at, owner FROM ranked WHERE rn > 1
"""
)
