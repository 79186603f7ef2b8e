"""Mix sources to target weights by repeating documents a random number of times.

Each source has a rate: how often its documents should appear on average. A document's number
of copies is drawn from the Poisson distribution with that mean, by looking up a hash of the
document in the distribution's cumulative table. The draw needs no coordination, is the same
in every run, and comes out right on average for every part of a source. Copies are then
dealt over all partitions by another hash and sorted by it: a random order of the whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantrack.runtime import scratch_folder, written_table

#: A larger mean is drawn as the sum of several draws, as its table would underflow.
LARGEST_MEAN = 100


def _uniform(*key: Column | str) -> Column:
    """A number from 0 to 1, with 53 random bits."""
    return F.shiftrightunsigned(F.xxhash64(*key), 11) / F.lit(float(1 << 53))


def _cumulative_table(mean: Column) -> Column:
    """The Poisson distribution function at 0, 1, 2 ... until it is 1 to double precision."""
    last = F.ceil(mean + 10 * F.sqrt(mean) + 20)
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("table"))

    def step(state: Column, k: Column) -> Column:
        p = state.p * mean / k
        return F.struct(p.alias("p"), F.concat(state.table, F.array(F.element_at(state.table, -1) + p)).alias("table"))

    return F.aggregate(F.sequence(F.lit(1).cast("long"), last), start, step, lambda state: state.table)


def source_rates(docs: DataFrame, weights: DataFrame | None = None, source_col: str = "source") -> DataFrame:
    """``(source, documents, rate)``: how often each source's documents should appear.

    ``weights`` has columns ``source`` and ``weight``; sources without a weight above 0 are
    left out of the mix. By default a source weighs the square root of its size, which brings
    small sources forward. The rates keep the expected number of documents, as long as a
    source with a weight has any. A null source is a source of its own.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.count(F.lit(1)).alias("documents"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.sqrt("documents"))
    else:
        given = weights.groupBy(F.col("source").alias("given")).agg(F.sum("weight").cast("double").alias("weight"))
        weighed = sizes.join(given, F.col("source").eqNullSafe(F.col("given")), "left").drop("given")
        weighed = weighed.withColumn("weight", F.when(F.col("weight") > 0, F.col("weight")).otherwise(0.0))
    total = weighed.agg(F.sum("documents").alias("all_documents"), F.sum("weight").alias("all_weights"))
    rate = F.col("weight") / F.col("all_weights") * F.col("all_documents") / F.col("documents")
    return weighed.join(F.broadcast(total)).select("source", "documents", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def mix_sources(
    docs: DataFrame, weights: DataFrame | None = None, seed: int = 0, id_col: str = "doc_id", source_col: str = "source"
) -> DataFrame:
    """The rows of ``docs`` repeated to their sources' weights, in random order.

    See :func:`source_rates` for ``weights``. The columns are those of ``docs``, and ``copy``
    numbers a row's copies from 1; a column of that name is replaced. Equal ids of a source
    draw equal numbers; rows without an id draw by all their columns.
    """
    rates = source_rates(docs, weights, source_col).where("rate > 0")
    draws = F.ceil(F.col("rate") / LARGEST_MEAN)
    tables = rates.select(
        F.struct("source").alias("mix_source"), draws.alias("mix_draws"), _cumulative_table(F.col("rate") / draws).alias("mix_table")
    )
    # Written and read again, the table has a known size: Spark sends it to all tasks if small.
    tables = written_table(tables, f"{scratch_folder(docs.sparkSession, 'source-rates')}/rates")
    docs = docs.drop("copy")
    named = docs.select("*", F.struct(F.col(source_col).alias("source")).alias("mixed_source"))
    whole_row = F.xxhash64(*(F.col(f"`{c}`") for c in docs.columns))
    key = F.when(F.col(id_col).isNull(), whole_row).otherwise(F.xxhash64(id_col))
    copies = F.aggregate(
        F.sequence(F.lit(1).cast("long"), F.col("mix_draws")), F.lit(0),
        lambda n, k: n + F.size(F.filter("mix_table", lambda p: p <= _uniform(F.lit(seed), F.col("mix_key"), k))),
    )
    order = F.xxhash64(F.lit(seed), F.lit("order"), F.col("mix_key"), F.col("copy"))
    return (
        named.join(tables, F.col("mixed_source").eqNullSafe(F.col("mix_source")))
        .withColumn("mix_key", key)
        .withColumn("mix_copies", copies)
        .where("mix_copies > 0")
        .select(*(F.col(f"`{c}`") for c in docs.columns), "mix_key", F.explode(F.sequence(F.lit(1), F.col("mix_copies"))).alias("copy"))
        .withColumn("mix_order", order)
        .repartition("mix_order")
        .sortWithinPartitions("mix_order")
        .drop("mix_key", "mix_order")
    )


def mixed_documents(spark, tables: str) -> DataFrame:
    """The ``documents`` mixed so that each source weighs the square root of its size."""
    return mix_sources(spark.read.parquet(f"{tables}/documents.parquet"))
