"""Connected groups of case folders linked through shared claim numbers.

Each claim links its cases to the smallest case that carries it: one edge per distinct
case-claim pair, never a list of case pairs, so a claim shared by a third of all cases costs
one row per case. :func:`component_roots` then finds the groups.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantrack.operators.components import component_roots


def connected_case_groups(tables: list[DataFrame]) -> DataFrame:
    """One row per case id: ``group_id`` = smallest case id of its group, ``group_size``."""
    pairs = reduce(DataFrame.unionByName, [t.select("case_id", "claim_no") for t in tables])
    pairs = pairs.where("case_id is not null").distinct()
    first = pairs.where("claim_no is not null").groupBy("claim_no").agg(F.min("case_id").alias("first_case"))
    roots = component_roots(pairs.join(first, "claim_no").select("case_id", "first_case"))
    groups = (
        pairs.select("case_id").distinct()
        .join(roots, F.col("case_id") == F.col("node"), "left")
        .select("case_id", F.coalesce("root", "case_id").alias("group_id"))
    )
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("case_id", "group_id", "group_size")
