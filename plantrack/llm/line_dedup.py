"""Drop lines that many documents share, with an index that follows additions and deletions.

The index has two parts. An exact table holds a reference for each document and line, as rows
that add or take back one; the lines that enough documents share are counted from it, once for
each change. Cuckoo filters, sharded by line, hold those lines too. Texts are read against the filters first, so only
lines that are probably shared are looked up in the exact table. A deletion takes references
back and lines out of the filters, after which texts read as if the document had never been
there.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantrack.llm.cuckoo import CuckooFilter
from plantrack.runtime import scratch_folder, written_table

SPACE = " \t\n\v\f\r"
REFERENCE = "line binary, id bigint, change int"
FILTER = "shard int, filter binary"
SHARED = "line binary, documents bigint, keeper bigint"
#: Each shard's filter goes to so many tasks, which share the shard's lines.
SPREAD = 32
#: Lines with more than this part of all references are looked up in a broadcast table, which
#: has fewer rows than this. Its rows would otherwise meet in one task for each line.
COMMON = 100_000


def line_key(line: str, shortest: int) -> bytes | None:
    """What equal lines share, or nothing for a line that is too short."""
    line = line.strip(SPACE)
    return hashlib.md5(line.encode().lower()).digest() if len(line) >= shortest else None


class LineIndex:
    """Which lines are shared by how many documents.

    A line's key is the line without white space at its ends and with A-Z lower-cased; keys
    of fewer than ``shortest`` characters are never shared. A key is shared when at least
    ``documents`` documents hold it. Tables are written to ``folder``.
    """

    def __init__(self, spark: SparkSession, folder: str, shards: int, shortest: int = 20, documents: int = 3):
        self.spark, self.folder, self.shards = spark, folder, shards
        self.shortest, self.documents, self.version = shortest, documents, 0
        self.references = spark.createDataFrame([], REFERENCE)
        self.filters = spark.createDataFrame([], FILTER)
        self.shared = spark.createDataFrame([], SHARED)

    def _lines(self, docs: DataFrame) -> DataFrame:
        """Each document's keys, once each."""
        shortest = self.shortest

        def keys(batches):
            for batch in batches:
                ids, found = [], []
                for id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    if id is not None and text:
                        own = {line_key(x, shortest) for x in text.split("\n")} - {None}
                        found += own
                        ids += [id] * len(own)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found, pa.binary()), pa.array(ids, pa.int64())], ["line", "id"]
                )

        return docs.mapInArrow(keys, "line binary, id bigint")

    def _count(self) -> DataFrame:
        """The shared lines, with their number of documents and the largest of them."""
        live = self.references.groupBy("line", "id").agg(F.sum("change").alias("held")).where("held > 0")
        counts = live.groupBy("line").agg(F.count(F.lit(1)).alias("documents"), F.max("id").alias("keeper"))
        return counts.where(F.col("documents") >= self.documents)

    def _shard(self):
        return F.pmod(F.xxhash64("line"), F.lit(self.shards)).cast("int")

    def _change(self, changes: DataFrame) -> None:
        self.version += 1
        self.references = self.references.unionAll(written_table(changes, f"{self.folder}/references-{self.version}"))
        before, self.shared = self.shared, written_table(self._count(), f"{self.folder}/shared-{self.version}")
        flag = lambda t, name: t.select("line", F.lit(True).alias(name))
        turned = (
            flag(self.shared, "now").join(flag(before, "then"), "line", "full_outer").where("now is null or then is null")
            .select(self._shard().alias("shard"), F.xxhash64("line").alias("key"), F.col("now").isNotNull().alias("now"))
        )

        def update(_, old, new):
            filter = CuckooFilter(old.column("filter")[0].as_py() if len(old) else None)
            key, now = new.column("key").to_numpy(), new.column("now").to_numpy()
            filter.delete(key[~now])
            filter.insert(key[now])
            shard = (old if len(old) else new).column("shard")[0].as_py()
            return pa.table({"shard": pa.array([shard], pa.int32()), "filter": [filter.to_bytes()]})

        filters = self.filters.groupBy("shard").cogroup(turned.groupBy("shard")).applyInArrow(update, FILTER)
        self.filters = written_table(filters, f"{self.folder}/filters-{self.version}")

    def add(self, docs: DataFrame) -> None:
        """Count the lines of new documents: columns ``id`` and ``text``."""
        self._change(self._lines(docs).withColumn("change", F.lit(1)))

    def delete(self, docs: DataFrame) -> None:
        """Take back the lines of documents that were added before: columns ``id`` and ``text``."""
        self._change(self._lines(docs).withColumn("change", F.lit(-1)))

    def _probable(self, lines: DataFrame) -> DataFrame:
        """The lines that the filters know, and a few that they take for known ones."""
        none = F.lit(None)
        filters = self.filters.select(
            "shard", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"), "filter",
            none.cast("binary").alias("line"), none.cast("long").alias("id"), none.cast("long").alias("key"),
        )
        rows = lines.select(
            self._shard().alias("shard"), F.pmod(F.hash("id"), F.lit(SPREAD)).alias("part"),
            none.cast("binary").alias("filter"), "line", "id", F.xxhash64("line").alias("key"),
        )

        def probe(batches):
            at, filter = None, CuckooFilter()
            for batch in batches:
                shards = batch.column(0).to_numpy()
                cuts = np.flatnonzero(np.append(True, shards[1:] != shards[:-1])) if len(shards) else []
                keep = np.zeros(len(shards), bool)
                for a, b in zip(cuts, [*cuts[1:], len(shards)]):
                    if shards[a] != at:
                        at, filter = shards[a], CuckooFilter()
                    while a < b and batch.column(2)[a].is_valid:
                        filter = CuckooFilter(batch.column(2)[a].as_py())
                        a += 1
                    keep[a:b] = filter.contains(batch.column(5).slice(a, b - a).to_numpy(zero_copy_only=False))
                yield batch.select(["line", "id"]).filter(pa.array(keep))

        together = filters.unionAll(rows).repartition("shard", "part")
        return together.sortWithinPartitions("shard", F.col("filter").isNull()).mapInArrow(probe, "line binary, id bigint")

    def _keepers(self, lines: DataFrame) -> DataFrame:
        """``lines`` with the document that keeps each; lines that are not shared go."""
        common = F.col("documents") * COMMON > self.references.count()
        keepers = lambda t, line, keeper: t.select(F.col("line").alias(line), F.col("keeper").alias(keeper))
        found = lines.join(F.broadcast(keepers(self.shared.where(common), "line", "common keeper")), "line", "left")
        # Rows found already get a longer key: it equals no line and spreads them over all tasks.
        spread = F.concat("line", F.col("id").cast("string").cast("binary"))
        found = found.withColumn("rare line", F.when(F.col("common keeper").isNull(), F.col("line")).otherwise(spread))
        found = found.join(keepers(self.shared.where(~common), "rare line", "rare keeper"), "rare line", "left")
        return found.select("line", "id", F.coalesce("common keeper", "rare keeper").alias("keeper")).where("keeper is not null")

    def drop_shared_lines(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``docs`` without their shared lines, except in the largest document that holds each.

        The columns stay, and a column ``lines`` is added, or replaced, with the numbers
        ``total`` and ``dropped``. Lines end at line feeds; a null or empty text is one empty
        line and stays as it is. Rows without an id stay whole.
        """
        texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        drops = (
            self._keepers(self._probable(self._lines(texts))).where("id < keeper")
            .groupBy("id").agg(F.collect_set("line").alias("drops"))
        )
        drops = written_table(drops, f"{scratch_folder(self.spark, 'line-drops')}/drops")
        total = "struct<total: bigint, dropped: bigint>"
        joined = (
            docs.withColumn("lines", F.lit(None).cast(total)).alias("d")
            .join(drops, F.col(f"d.{id_col}").cast("long") == drops.id, "left").select("d.*", drops.drops.alias("lines to drop"))
        )
        names, shortest = joined.columns[:-1], self.shortest
        text_at, lines_at = names.index(text_col), names.index("lines")

        def cut(batches):
            for batch in batches:
                texts, counts = [], []
                for text, drop in zip(batch.column(text_at).to_pylist(), batch.column(len(names)).to_pylist()):
                    lines = (text or "").split("\n")
                    drop = set(drop or ())
                    left = [x for x in lines if line_key(x, shortest) not in drop] if drop else lines
                    texts.append(text if len(left) == len(lines) else "\n".join(left))
                    counts.append({"total": len(lines), "dropped": len(lines) - len(left)})
                columns = list(batch.columns[:-1])
                columns[text_at] = pa.array(texts, batch.schema.field(text_at).type)
                columns[lines_at] = pa.array(counts, batch.schema.field(lines_at).type)
                yield pa.RecordBatch.from_arrays(columns, names)

        return joined.mapInArrow(cut, joined.drop("lines to drop").schema)


def without_shared_lines(docs: DataFrame, shard_documents: int = 50_000) -> DataFrame:
    """``docs`` without the lines that they share, by an index of their own lines."""
    spark = docs.sparkSession
    index = LineIndex(spark, scratch_folder(spark, "line-index"), 1 + docs.count() // shard_documents)
    index.add(docs.select(F.col("doc_id").cast("long").alias("id"), "text"))
    return index.drop_shared_lines(docs)


def document_lines(spark, tables: str) -> DataFrame:
    """How many lines of each of the ``documents`` are dropped as shared, and what is left."""
    out = without_shared_lines(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    return out.select(
        "doc_id", F.col("lines.total").alias("n_lines"), F.col("lines.dropped").alias("n_dropped"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
    )
