"""Approximate backlog statistics with stated error bounds, using bounded-size sketches.

Sketches keep a fixed-size summary per group and task, so the shuffle carries summaries
instead of items. Where the answer must be exact (small groups, the final heavy-hitter
counts) a second, filtered pass computes it exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantrack.functions import null_safe_on

_GROUP = ("snapshot_date", "portfolio")


def distinct_cases_approx(snapshots: DataFrame, rsd: float = 0.02, exact_up_to: int = 400) -> DataFrame:
    """Approximate distinct non-null cases per export day and raw portfolio.

    HyperLogLog++ (``approx_count_distinct``) with relative standard deviation ``rsd``
    answers every group; groups whose estimate is at most ``exact_up_to`` are recounted
    exactly, so small groups (certainly those of 100 cases or fewer) are never estimates.
    """
    approx = snapshots.groupBy(*_GROUP).agg(F.approx_count_distinct("case_id", rsd).alias("approx_cases"))
    large = approx.where(F.col("approx_cases") > exact_up_to)
    small_keys = approx.where(F.col("approx_cases") <= exact_up_to).select(
        F.col("snapshot_date").alias("_k_date"), F.col("portfolio").alias("_k_portfolio")
    )
    small_rows = snapshots.join(
        small_keys, null_safe_on(snapshots, small_keys, [("snapshot_date", "_k_date"), ("portfolio", "_k_portfolio")]),
        "left_semi",
    )
    exact = small_rows.groupBy(*_GROUP).agg(F.countDistinct("case_id").alias("approx_cases"))
    return large.unionByName(exact)


def top_claims_approx(snapshots: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Claim numbers holding at least ``min_share`` of all backlog lines, with their line counts.

    Pass 1 finds candidates with Spark's frequent-items sketch (Karp-Schenker-Papadimitriou)
    at half the threshold: it never misses an item above its support, and its result is
    bounded by 1 / support items whatever the data size. Pass 2 counts the candidates
    exactly in one scan, with all other lines in one remainder group for the total, so the
    reported counts are exact and no claim below the threshold is reported.
    """
    claims = snapshots.where(F.col("claim_no").isNotNull()).select("claim_no")
    support = min_share / 2.0
    found = claims.stat.freqItems(["claim_no"], support=support).first()
    candidates = [int(c) for c in (found[0] if found is not None else []) if c is not None]
    bucket = F.when(F.col("claim_no").isin(candidates), F.col("claim_no")) if candidates else F.lit(None).cast("bigint")
    counts = snapshots.groupBy(bucket.alias("claim_no")).agg(F.count(F.lit(1)).alias("lines"))
    # At most len(candidates) + 1 rows: a single-partition window over them is trivial.
    total = F.sum("lines").over(Window.partitionBy())
    shares = counts.withColumn("_total", total)
    return shares.where(
        F.col("claim_no").isNotNull() & (F.col("lines") >= F.col("_total") * F.lit(min_share))
    ).select("claim_no", F.col("lines").alias("approx_lines"))
