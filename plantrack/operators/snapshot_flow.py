"""Movement between consecutive exports: phase transitions, vanished and new lines, key flow.

All four compare export P with export P + 1 on the null-safe key (case_id, entered_at,
claim_no) for every plan day at once, with the day inside the join or grouping key. Both
sides are aggregated per key before they meet, so repeated lines become counts and no
pair of lines is ever materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantrack.functions import null_safe_on
from plantrack.operators.closures import plan_days
from plantrack.schemas import SNAPSHOT_KEY


def _on_plan_days(snapshots: DataFrame) -> DataFrame:
    days = F.broadcast(plan_days(snapshots))
    return snapshots.join(days, snapshots["snapshot_date"] == days["plan_day"], "left_semi")


def _renamed_keys(df: DataFrame, day_col: str, prefix: str) -> DataFrame:
    return df.select(
        F.col(day_col).alias(f"{prefix}day"), *[F.col(k).alias(f"{prefix}{k}") for k in SNAPSHOT_KEY], *[
            c for c in df.columns if c not in SNAPSHOT_KEY and c != day_col
        ]
    )


def _key_cond(left: DataFrame, right: DataFrame, lday: str, rprefix: str):
    return (left[lday] == right[f"{rprefix}day"]) & null_safe_on(
        left, right, [(k, f"{rprefix}{k}") for k in SNAPSHOT_KEY]
    )


def phase_transition_counts(snapshots: DataFrame) -> DataFrame:
    """Line pairs per plan day, phase on export P and phase on export P + 1.

    Unpaired lines of export P count once with a null ``to_phase`` and ``next_present`` false.
    Pairs of a key are (lines of P in a phase) x (lines of P + 1 in a phase), from two
    per-key aggregates.
    """
    prev = (
        _on_plan_days(snapshots)
        .groupBy(F.col("snapshot_date").alias("plan_day"), *SNAPSHOT_KEY, F.col("phase").alias("from_phase"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    curr = snapshots.groupBy(
        F.date_sub("snapshot_date", 1).alias("plan_day"), *SNAPSHOT_KEY, F.col("phase").alias("to_phase")
    ).agg(F.count(F.lit(1)).alias("_n"))
    right = _renamed_keys(curr, "plan_day", "_r_")
    joined = prev.join(right, _key_cond(prev, right, "plan_day", "_r_"), "left")
    present = F.col("_r_day").isNotNull()
    pairs = F.when(present, F.col("_c") * F.col("_n")).otherwise(F.col("_c"))
    return joined.groupBy(
        "plan_day", "from_phase", F.col("to_phase"), present.alias("next_present")
    ).agg(F.sum(pairs).cast("bigint").alias("pairs"))


def vanished_cases(snapshots: DataFrame) -> DataFrame:
    """Lines of export P whose key is absent from export P + 1, per plan day, portfolio and phase."""
    prev = (
        _on_plan_days(snapshots)
        .groupBy(F.col("snapshot_date").alias("plan_day"), *SNAPSHOT_KEY, "portfolio", "phase")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    curr_keys = snapshots.select(F.date_sub("snapshot_date", 1).alias("plan_day"), *SNAPSHOT_KEY).distinct()
    right = _renamed_keys(curr_keys, "plan_day", "_r_")
    gone = prev.join(right, _key_cond(prev, right, "plan_day", "_r_"), "left_anti")
    return gone.groupBy("plan_day", "portfolio", "phase").agg(F.sum("_c").cast("bigint").alias("vanished"))


def new_cases_daily(snapshots: DataFrame) -> DataFrame:
    """Lines of export D whose key is absent from export D - 1, per day and portfolio."""
    days = F.broadcast(plan_days(snapshots).select(F.date_add("plan_day", 1).alias("_d")))
    curr = (
        snapshots.join(days, snapshots["snapshot_date"] == days["_d"], "left_semi")
        .groupBy("snapshot_date", *SNAPSHOT_KEY, "portfolio")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    prev_keys = snapshots.select(F.date_add("snapshot_date", 1).alias("_day"), *SNAPSHOT_KEY).distinct()
    right = _renamed_keys(prev_keys, "_day", "_r_")
    new = curr.join(right, _key_cond(curr, right, "snapshot_date", "_r_"), "left_anti")
    return new.groupBy("snapshot_date", "portfolio").agg(F.sum("_c").cast("bigint").alias("arrivals"))


def backlog_flow_balance(snapshots: DataFrame) -> DataFrame:
    """Opening keys, arrivals, departures and closing keys for every plan day.

    No join at all: each line is tagged as "in P" for its own day and "in P + 1" for the day
    before, one grouping per (plan day, key) merges the tags, and a second sums them.
    """
    as_prev = snapshots.select(
        F.col("snapshot_date").alias("plan_day"), *SNAPSHOT_KEY, F.lit(1).alias("_p"), F.lit(0).alias("_n")
    )
    as_next = snapshots.select(
        F.date_sub("snapshot_date", 1).alias("plan_day"), *SNAPSHOT_KEY, F.lit(0).alias("_p"), F.lit(1).alias("_n")
    )
    days = F.broadcast(plan_days(snapshots))
    tagged = as_prev.unionByName(as_next).join(days, "plan_day", "left_semi")
    per_key = tagged.groupBy("plan_day", *SNAPSHOT_KEY).agg(F.max("_p").alias("p"), F.max("_n").alias("n"))
    return per_key.groupBy("plan_day").agg(
        F.sum("p").cast("bigint").alias("opening"),
        F.sum(F.when((F.col("n") == 1) & (F.col("p") == 0), 1).otherwise(0)).cast("bigint").alias("arrivals"),
        F.sum(F.when((F.col("p") == 1) & (F.col("n") == 0), 1).otherwise(0)).cast("bigint").alias("departures"),
        F.sum("n").cast("bigint").alias("closing"),
    )


_PLAN_DAYS_CTE = """
plan_days AS (
  SELECT DISTINCT snapshot_date AS plan_day FROM backlog_snapshots
  WHERE snapshot_date + 1 IN (SELECT snapshot_date FROM backlog_snapshots)
)"""

_SAME_KEY = """p.case_id IS NOT DISTINCT FROM c.case_id AND p.entered_at IS NOT DISTINCT FROM c.entered_at
   AND p.claim_no IS NOT DISTINCT FROM c.claim_no"""

# Result SQL (DuckDB): brute-force pair join grouped by phases.
PHASE_TRANSITION_COUNTS_SQL = f"""WITH {_PLAN_DAYS_CTE}
SELECT p.snapshot_date AS plan_day, p.phase AS from_phase, c.phase AS to_phase,
       c.snapshot_date IS NOT NULL AS next_present, COUNT(*) AS pairs
FROM backlog_snapshots p JOIN plan_days d ON p.snapshot_date = d.plan_day
LEFT JOIN backlog_snapshots c ON c.snapshot_date = p.snapshot_date + 1 AND {_SAME_KEY}
GROUP BY 1, 2, 3, 4"""

# Result SQL (DuckDB): lines whose key is gone from the next export.
VANISHED_CASES_SQL = f"""WITH {_PLAN_DAYS_CTE}
SELECT p.snapshot_date AS plan_day, p.portfolio, p.phase, COUNT(*) AS vanished
FROM backlog_snapshots p JOIN plan_days d ON p.snapshot_date = d.plan_day
WHERE NOT EXISTS (SELECT 1 FROM backlog_snapshots c WHERE c.snapshot_date = p.snapshot_date + 1 AND {_SAME_KEY})
GROUP BY 1, 2, 3"""

# Result SQL (DuckDB): lines whose key was absent from the previous export.
NEW_CASES_DAILY_SQL = f"""WITH {_PLAN_DAYS_CTE}
SELECT c.snapshot_date, c.portfolio, COUNT(*) AS arrivals
FROM backlog_snapshots c JOIN plan_days d ON c.snapshot_date = d.plan_day + 1
WHERE NOT EXISTS (SELECT 1 FROM backlog_snapshots p WHERE p.snapshot_date = c.snapshot_date - 1 AND {_SAME_KEY})
GROUP BY 1, 2"""

# Result SQL (DuckDB): key sets per export compared with EXCEPT (nulls equal).
BACKLOG_FLOW_BALANCE_SQL = f"""WITH {_PLAN_DAYS_CTE},
keys AS (SELECT DISTINCT snapshot_date, case_id, entered_at, claim_no FROM backlog_snapshots)
SELECT d.plan_day,
  (SELECT COUNT(*) FROM keys k WHERE k.snapshot_date = d.plan_day) AS opening,
  (SELECT COUNT(*) FROM (SELECT case_id, entered_at, claim_no FROM keys WHERE snapshot_date = d.plan_day + 1
                         EXCEPT SELECT case_id, entered_at, claim_no FROM keys WHERE snapshot_date = d.plan_day)) AS arrivals,
  (SELECT COUNT(*) FROM (SELECT case_id, entered_at, claim_no FROM keys WHERE snapshot_date = d.plan_day
                         EXCEPT SELECT case_id, entered_at, claim_no FROM keys WHERE snapshot_date = d.plan_day + 1)) AS departures,
  (SELECT COUNT(*) FROM keys k WHERE k.snapshot_date = d.plan_day + 1) AS closing
FROM plan_days d"""
