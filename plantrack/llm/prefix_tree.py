"""The prefix tree of conversations that begin with turns of one another.

A continued conversation is the first turns of an earlier one followed by turns of its own. Its
text is never put together. Every original turn gets the fingerprint of its conversation up to
there, a hash product that can be composed: the fingerprint of a borrowed head followed by own
turns follows from those of the two originals. Equal fingerprints at equal depth make a node.
Each member also brings a reference to its last turn (by content) and to its parent node; a node
whose members differ in either is a chance collision, and the tree is built anew with another
multiplier. So members are equal turn by turn, and not only by their hashes.

Sums over subtrees need no walk through the tree. A conversation is the smallest member of the
lower end of its path only, so every node below another is counted once, through the conversation
that owns it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantrack.llm.arrays import BASE
from plantrack.runtime import scratch_folder, written_table

_TURN = "conv_id bigint, part int, place bigint, fingerprint bigint, size bigint, upto bigint, turn_a bigint, turn_b bigint"
_NODE = ["depth", "node"]


def _power(multiplier: int, exponents: np.ndarray) -> np.ndarray:
    """``multiplier`` to each of the exponents, modulo 2**64."""
    out, square, left = np.ones(len(exponents), np.uint64), multiplier, exponents.astype(np.int64)
    while left.any():
        out[left & 1 == 1] *= np.uint64(square)
        square, left = square * square % (1 << 64), left >> 1
    return out


def _inverse(multiplier: int) -> int:
    return pow(multiplier, -1, 1 << 64)


def _digests(roles: list[str], texts: list[str]) -> np.ndarray:
    """A reference to each turn by its content: 128 bits of a SHA-256, as two integers."""
    found = [hashlib.sha256(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass")).digest()[:16] for role, text in zip(roles, texts)]
    return np.frombuffer(b"".join(found), np.uint64).reshape(-1, 2)


def _measured(turns: DataFrame, multiplier: int) -> DataFrame:
    """Each turn's place in its conversation, and fingerprint and bytes of the texts up to there.

    Tasks hold ranges of turns, so a very long conversation is shared out over several; ``place``
    and what follows from it then count from the task's first turn of the conversation.
    """
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    ranges = turns.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "role", "text")
    inverse = _inverse(multiplier)

    def measure(batches):
        part, last, place, fingerprint, upto = TaskContext.get().partitionId(), None, 0, np.uint64(0), 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            if not len(ids):
                continue
            texts = batch.column(2)
            references = _digests(batch.column(1).to_pylist(), texts.to_pylist())
            sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]).astype(np.int64)
            if ids[0] != last:
                place, fingerprint, upto = 0, np.uint64(0), 0
            begins = np.append(True, ids[1:] != ids[:-1])
            first = np.flatnonzero(begins)[np.cumsum(begins) - 1]
            carried = first == 0
            places = np.arange(1, len(ids) + 1) - first + carried * place

            def running(values, before):
                sums = np.cumsum(values, dtype=values.dtype)
                return sums - (sums - values)[first] + np.where(carried, before, before.dtype.type(0))

            scaled = running(references[:, 0] * _power(inverse, places), fingerprint * _power(inverse, np.array([place]))[0])
            products, sums = scaled * _power(multiplier, places), running(sizes, np.int64(upto))
            last, place, fingerprint, upto = ids[-1], int(places[-1]), products[-1], int(sums[-1])
            columns = [ids, np.full(len(ids), part, np.int32), places, products.view(np.int64), sizes, sums, *np.ascontiguousarray(references.T).view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in _TURN.split(", ")])

    return ranges.mapInArrow(measure, _TURN)


def _continuation(multiplier: int):
    """The fingerprint after ``steps`` turns more, when those that led from ``cut`` to ``own`` follow ``head`` instead."""

    @F.pandas_udf("long")
    def continued(head: pd.Series, own: pd.Series, cut: pd.Series, steps: pd.Series) -> pd.Series:
        head, own, cut = (x.to_numpy().view(np.uint64) for x in (head, own, cut))
        return pd.Series((own + (head - cut) * _power(multiplier, steps.to_numpy())).view(np.int64))

    return continued


def _joined_ranges(turns: DataFrame, multiplier: int) -> DataFrame:
    """Places and fingerprints counted from the start of conversations that several tasks have measured.

    There is at most one such conversation at each border between two tasks, so the few rows that
    come to the driver are bounded by the number of tasks.
    """
    spark = turns.sparkSession
    pieces = turns.groupBy("conv_id", "part").agg(F.max(F.struct("place", "fingerprint", "upto")).alias("whole"))
    broken = pieces.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("conv_id")
    before, at = [], None
    for conv_id, part, (place, fingerprint, upto) in sorted(map(tuple, pieces.join(broken, "conv_id").collect())):
        if conv_id != at:
            at, total = conv_id, (0, 0, 0)
        before.append((conv_id, part, total[0], int(np.uint64(total[1]).view(np.int64)), total[2]))
        product = (fingerprint + total[1] * pow(multiplier, place, 1 << 64)) % (1 << 64)
        total = (total[0] + place, product, total[2] + upto)
    starts = spark.createDataFrame(before, "conv_id bigint, part int, _place bigint, _fingerprint bigint, _upto bigint")
    zero = F.lit(0).cast("bigint")
    placed = turns.join(F.broadcast(starts), ["conv_id", "part"], "left").na.fill(0, ["_place", "_fingerprint", "_upto"])
    fingerprint = _continuation(multiplier)("_fingerprint", "fingerprint", zero, "place")
    return placed.select(
        "conv_id", (F.col("place") + F.col("_place")).alias("place"), fingerprint.alias("fingerprint"),
        "size", (F.col("upto") + F.col("_upto")).alias("upto"), "turn_a", "turn_b",
    )


def _continued(turns: DataFrame, forks: DataFrame, multiplier: int) -> DataFrame:
    """A row per conversation and depth: its node there, the parent node, and the last turn."""
    last = F.max(F.struct("place", "fingerprint", "upto"))
    own = forks.join(turns, "conv_id")
    head = forks.join(turns.withColumnRenamed("conv_id", "base_id"), "base_id").where("place <= head")
    cuts = own.where("place <= head").groupBy("conv_id").agg(last.alias("cut"))
    heads = head.groupBy("conv_id").agg(last.alias("base"))
    none = F.struct(*[F.lit(0).cast("bigint").alias(c) for c in ("place", "fingerprint", "upto")])
    tail = (
        own.where("place > head").join(cuts, "conv_id", "left").join(heads, "conv_id", "left")
        .withColumns({"cut": F.coalesce("cut", none), "base": F.coalesce("base", none), "steps": F.col("place") - F.col("head")})
        .select(
            "conv_id", (F.col("base.place") + F.col("steps")).alias("depth"),
            _continuation(multiplier)("base.fingerprint", "fingerprint", "cut.fingerprint", "steps").alias("node"),
            "size", (F.col("base.upto") + F.col("upto") - F.col("cut.upto")).alias("upto"), "turn_a", "turn_b",
        )
    )
    rows = head.select("conv_id", F.col("place").alias("depth"), F.col("fingerprint").alias("node"), "size", "upto", "turn_a", "turn_b").unionByName(tail)
    inverse = np.uint64(_inverse(multiplier))

    @F.pandas_udf("long")
    def parent(node: pd.Series, turn: pd.Series) -> pd.Series:
        return pd.Series(((node.to_numpy().view(np.uint64) - turn.to_numpy().view(np.uint64)) * inverse).view(np.int64))

    zero = F.lit(0).cast("bigint")
    roots = forks.select("conv_id", *[zero.alias(c) for c in ("depth", "node", "size", "upto", "turn_a", "turn_b", "parent")])
    return rows.withColumn("parent", parent("node", "turn_a")).unionByName(roots)


def prefix_tree(turns: DataFrame, forks: DataFrame, multiplier: int = BASE) -> tuple[DataFrame, DataFrame]:
    """The tree's nodes, and the node at which each conversation ends.

    ``turns`` has the original turns (``conv_id``, a whole number, ``turn``, ``role``, ``text``), ordered by
    ``turn``, null first, equal ones by role and text. Null roles and texts are empty; turns without
    a conversation are left out; repeated rows are turns of their own. ``forks`` has a row for each
    conversation to build: ``conv_id``, and the ``head`` first turns that it takes from ``base_id``
    (fewer if it has fewer) in place of its own first ``head`` turns.

    Nodes: ``depth`` and ``node`` (which name it), ``conv_id`` (the smallest member), ``parent_conv_id``
    (that of the parent; null for the root), ``n_convs``, ``n_children``, ``n_leaves`` and ``saved`` (bytes
    of text in the subtree that members share with a smaller one, i.e. need not be stored again).
    Without conversations there is no node, not even a root.
    """
    folder = scratch_folder(turns.sparkSession, "prefix-tree")
    turns = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    forks = forks.select(*[F.col(c).cast("bigint") for c in ("conv_id", "base_id", "head")])
    while True:
        measured = written_table(_measured(turns, multiplier), f"{folder}/{multiplier}/turns")
        rows = _continued(_joined_ranges(measured, multiplier), forks, multiplier)
        rows = written_table(rows, f"{folder}/{multiplier}/rows")
        same = ["parent", "turn_a", "turn_b"]
        nodes = rows.groupBy(*_NODE).agg(
            F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("n_convs"),
            *[F.min(c).alias(c) for c in same], *[F.max(c).alias(f"{c}_max") for c in same],
        )
        nodes = written_table(nodes, f"{folder}/{multiplier}/nodes")
        if nodes.where(" or ".join(f"{c} <> {c}_max" for c in same)).isEmpty():
            break
        multiplier = (multiplier * BASE + 2) % (1 << 64) | 1

    below = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("node"))
    nodes = nodes.join(below.agg(F.count(F.lit(1)).alias("n_children")), _NODE, "left").na.fill(0, ["n_children"])
    owner = nodes.select(*_NODE, "first", (F.col("n_children") == 0).alias("leaf"))
    end = F.max(F.struct("depth", "node", (F.col("leaf") & (F.col("first") == F.col("conv_id"))).alias("owns_leaf"))).alias("end")
    shared = F.sum(F.when(F.col("first") == F.col("conv_id"), 0).otherwise(F.col("size"))).alias("shared")
    paths = written_table(rows.join(owner, _NODE).groupBy("conv_id").agg(end, shared), f"{folder}/paths")

    still_shared = F.greatest(F.col("shared") - (F.col("upto") - F.col("size")), F.lit(0))
    sums = rows.join(paths, "conv_id").groupBy(*_NODE).agg(
        F.count_if("end.owns_leaf").alias("n_leaves"), F.sum(still_shared).alias("saved")
    )
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("first").alias("parent_conv_id"))
    tree = nodes.join(sums, _NODE).join(parents, ["depth", "parent"], "left").select(
        *_NODE, F.col("first").alias("conv_id"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved"
    )
    return tree, paths.select("conv_id", "end.depth", "end.node")


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids of the conversations that end at each node, joined by commas.

    Ids are first joined in short runs, then the runs of a node stream through one digest, so
    memory does not grow with the number of equal conversations.
    """
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")), ",")
    runs = ends.groupBy(*_NODE, F.expr("conv_id div 4096").alias("run")).agg(ids.alias("ids"))
    in_order = runs.repartition(*_NODE).sortWithinPartitions(*_NODE, "run")

    def digest(batches):
        at, running = None, None
        for batch in batches:
            done = []
            for depth, node, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (depth, node) == at:
                    running.update(b"," + ids.encode())
                    continue
                if at:
                    done.append((*at, running.hexdigest()))
                at, running = (depth, node), hashlib.sha256(ids.encode())
            yield _digest_rows(done)
        if at:
            yield _digest_rows([(*at, running.hexdigest())])

    return in_order.mapInArrow(digest, "depth bigint, node bigint, ends_sha256 string")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"depth": pa.int64(), "node": pa.int64(), "ends_sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds.values())], list(kinds))


def tree_summary(turns: DataFrame, forks: DataFrame) -> DataFrame:
    """The nodes of the prefix tree, each with a digest of the conversations that end there."""
    tree, ends = prefix_tree(turns, forks)
    nobody = F.sha2(F.lit("").cast("binary"), 256)
    return tree.join(id_digests(ends), _NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", nobody).alias("ends_sha256"),
    )
