"""Connected components of a graph given as an edge table.

Alternating large-star and small-star steps: each node tells its neighbours the smallest id
it knows, first its larger neighbours, then its smaller ones. Every step keeps the
components intact and the graph turns into one star per component, in a number of steps
that grows with the logarithm of the longest chain. A step is one aggregation with map-side
combine and one join on the node id, so a node with very many neighbours is never gathered
in one task: the skewed side of the join can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantrack.runtime import remove_scratch, scratch_folder, written_table


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    both = both.toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (
        both.where("other > node")
        .join(least, "node")
        .select(F.col("other").alias("high"), F.least("least", "node").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    return (
        edges.join(least, "high")
        .where("low > least")
        .select(F.col("low").alias("high"), F.col("least").alias("low"))
        .union(least)
        .distinct()
    )


def component_roots(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for each node of ``edges`` that is not the smallest of its component.

    ``edges`` holds two columns of long ids, in any order and direction. Rows with a null end
    and loops are ignored; ``root`` is the smallest id reachable. Nodes missing from the
    result are their own root.
    """
    spark = edges.sparkSession
    folder = scratch_folder(spark, "components")
    a, b = (F.col(f"`{c}`").cast("long") for c in edges.columns)
    current = written_table(
        edges.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(),
        f"{folder}/0",
    )
    seen, step = None, 0
    while True:
        mark = current.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
        ).first()
        if mark == seen:
            return current.toDF("node", "root")
        seen, step = mark, step + 1
        current = written_table(_small_star(_large_star(current)), f"{folder}/{step}")
        if step > 1:
            remove_scratch(spark, f"{folder}/{step - 2}")
