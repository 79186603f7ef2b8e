"""Plan validation: lines missing a field the reports match or group on are quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fields the reports match or group plan lines on, in the order reasons list them.
REQUIRED_PLAN_FIELDS = ("case_id", "portfolio", "phase", "entered_at", "plan_date")


def _reason() -> F.Column:
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_PLAN_FIELDS])


def validate_plan_entries(plan: DataFrame) -> DataFrame:
    """One row per failing line: ``entry_id`` and the comma-joined names of its null fields."""
    return plan.select("entry_id", _reason().alias("reason")).where(F.col("reason") != "")


def passing_plan_entries(plan: DataFrame) -> DataFrame:
    """Plan lines with every required field present, unchanged."""
    cond = None
    for c in REQUIRED_PLAN_FIELDS:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return plan.where(cond)


# Result SQL (DuckDB): failing plan lines with their reasons.
VALIDATE_PLAN_ENTRIES_SQL = (
    "SELECT entry_id, concat_ws(',', "
    + ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in REQUIRED_PLAN_FIELDS)
    + ") AS reason FROM plan_entries WHERE "
    + " OR ".join(f"{c} IS NULL" for c in REQUIRED_PLAN_FIELDS)
)
