"""Group vectors that point the same way, by joining them in low-dimensional blocks.

Vectors are scaled to length one, rotated so that no direction stands out, and split into
blocks of dimensions. A cosine bounds the squared distance of two vectors; shared out over
the blocks, at least one block of a similar pair stays within its share. So pairs are looked
for in each block alone, and what any block finds is verified on the whole vectors.

Vectors are ordered by slabs, as wide as a block's range, and packed into tiles of some
thousand. Each pair of tiles is compared once, leaving out the blocks in which the tiles lie
too far apart. Tiles are read again for each comparison and never shuffled, so the disk that
this takes grows with the vectors and not with their pairs. Comparing returns counts and the
edges of small forests, never pairs. Equal vectors are compared as one.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantrack.operators.components import component_roots
from plantrack.runtime import release_shuffles, scratch_folder, written_table

BLOCKS, PART, STRIP = 4, 4096, 1024


@cache
def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(7).normal(size=(size, size)))[0]


def _shares(size: int) -> list[slice]:
    ends = np.linspace(0, size, min(BLOCKS, size) + 1).astype(int)
    return [slice(a, b) for a, b in zip(ends[:-1], ends[1:])]


def _reach(cosine: float, size: int) -> float:
    """The range of a block of vectors that have ``size`` dimensions."""
    return float(np.sqrt((2 - 2 * cosine) / min(BLOCKS, size))) + 1e-9


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _tiles(classes: DataFrame, cosine: float) -> DataFrame:
    """``(size, id, copies, x)``: up to PART vectors in a row; those that have no direction are left out."""
    kind = "float" if classes.schema["vector"].dataType.elementType.typeName() == "float" else "double"
    number = np.dtype("f4" if kind == "float" else "f8")

    def place(batches):
        for batch in batches:
            lengths = pc.list_value_length(batch.column("vector"))
            for size in filter(None, pc.unique(lengths).to_pylist()):
                rows = batch.filter(pc.equal(lengths, size))
                x = rows.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                directed = np.isfinite(x).all(1) & x.any(1)
                turned = _unit(x[directed].astype(float)) @ _rotation(size)
                slabs = np.floor(turned[:, [s.start for s in _shares(size)]] / _reach(cosine, size)).astype(np.int32)
                rows = rows.filter(pa.array(directed))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(slabs), size, np.int32)), pa.array(list(slabs), pa.list_(pa.int32())), *rows.columns],
                    ["size", "slabs", *rows.schema.names],
                )

    def pack(batches):
        held, size = [], None

        def tile():
            id, copies, x = (np.concatenate(c) for c in zip(*held))
            return pa.RecordBatch.from_pylist(
                [{"size": size, "id": id, "copies": copies, "x": x.astype(number).tobytes()}], packed
            )

        for batch in batches:
            sizes = batch.column("size").to_numpy()
            at = 0
            while at < len(sizes):
                room = PART - sum(len(h[0]) for h in held)
                if held and (sizes[at] != size or not room):
                    yield tile()
                    held, room = [], PART
                size = int(sizes[at])
                end = at + min(room, int(np.searchsorted(sizes[at:], size, "right")))
                rows = batch.slice(at, end - at)
                x = rows.column("vector").flatten().to_numpy()
                held.append((rows.column("id").to_numpy(), rows.column("copies").to_numpy(), x))
                at = end
        if held:
            yield tile()

    packed = pa.schema(
        {"size": pa.int32(), "id": pa.list_(pa.int64()), "copies": pa.list_(pa.int64()), "x": pa.binary()}
    )
    vectors = classes.select(F.col("first").alias("id"), "copies", F.col("vector").cast(f"array<{kind}>").alias("vector"))
    placed = vectors.mapInArrow(place, f"size int, slabs array<int>, id bigint, copies bigint, vector array<{kind}>")
    order = ["size", "slabs", "id"]
    return (
        placed.repartitionByRange(-(-classes.count() // PART) or 1, *order).sortWithinPartitions(*order)
        .select("size", "id", "copies", "vector")
        .mapInArrow(pack, "size int, id array<bigint>, copies array<bigint>, x binary")
        .withColumn("tile", F.monotonically_increasing_id())
    )


class _Tile:
    """Unit vectors with their places in each block of dimensions."""

    def __init__(self, size: int, id: np.ndarray, copies: np.ndarray, x: bytes):
        self.id, self.copies = id, copies
        self.x = _unit(np.frombuffer(x, np.dtype(f"f{len(x) // len(id) // size}")).reshape(-1, size).astype(float))
        turned = self.x @ _rotation(size)
        self.blocks = [turned[:, s].astype(np.float32) for s in _shares(size)]


def _gap(a: np.ndarray, b: np.ndarray) -> float:
    """The least squared distance that a point among ``a`` can have from one among ``b``, by their bounds."""
    apart = np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)).clip(0)
    return float((apart**2).sum())


def _compare(a: _Tile, b: _Tile, cosine: float, same: bool):
    """``(ids, numbers of links, None)`` and ``(ids, None, other ids)`` of the links between two tiles."""
    size = a.x.shape[1]
    reach = _reach(cosine, size) ** 2 + 1e-5
    sides = []
    for p, q in zip(a.blocks, b.blocks):
        if _gap(p, q) <= reach:
            # Each product of these rows is the squared distance of two vectors in the block.
            p = np.column_stack([p, (p**2).sum(1), np.ones(len(p), np.float32)])
            q = np.column_stack([-2 * q, np.ones(len(q), np.float32), (q**2).sum(1)])
            sides.append((p, q.T.copy()))
    counts, edges = [np.zeros(len(t.id), np.int64) for t in (a, b)], []
    for start in range(0, len(a.id) if sides else 0, STRIP):
        near = np.zeros((len(a.id[start : start + STRIP]), len(b.id)), bool)
        for p, q in sides:
            near |= p[start : start + STRIP] @ q <= reach
        left, right = np.nonzero(near)
        for k in range(0, len(left), 1 << 16):
            i, j = left[k : k + (1 << 16)] + start, right[k : k + (1 << 16)]
            linked = ((a.x[i] * b.x[j]).sum(1) >= cosine) & (a.id[i] != b.id[j])
            if same:
                linked &= i < j
            i, j = i[linked], j[linked]
            if len(i):
                counts[0] += np.bincount(i, b.copies[j], len(a.id)).astype(np.int64)
                counts[1] += np.bincount(j, a.copies[i], len(b.id)).astype(np.int64)
                edges.append(_forest(a.id[i], b.id[j]))
    if edges:
        yield from ((t.id[n > 0], n[n > 0], None) for t, n in zip((a, b), counts))
        first, second = _forest(*(np.concatenate(c) for c in zip(*edges)))
        yield first, None, second


def _forest(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few edges that connect what the links between ``first`` and ``second`` connect."""
    nodes, at = np.unique(np.concatenate([first, second]), return_inverse=True)
    a, b = at[: len(first)], at[len(first) :]
    root = np.arange(len(nodes))
    edges = []
    while True:
        least = root.copy()
        np.minimum.at(least, a, root[b])
        np.minimum.at(least, b, root[a])
        moved = least < root
        if not moved.any():
            break
        edges.append((nodes[moved], nodes[least[moved]]))
        root = least
    return tuple(np.concatenate(c) for c in zip(*edges))


def _links(tiles: DataFrame, cosine: float) -> DataFrame:
    """``(id, links, other)``: partial counts of links, and edges where ``other`` is not null."""
    columns = ["tile", "size", "id", "copies", "x"]

    def compare(batches):
        for batch in batches:
            for k in range(len(batch)):
                (at, a), (other, b) = (
                    (row[0].as_py(), (row[1].as_py(), row[2].values.to_numpy(), row[3].values.to_numpy(), row[4].as_py()))
                    for row in ([batch.column(c)[k] for c in range(n, n + 5)] for n in (0, 5))
                )
                if a[0] != b[0]:
                    continue
                for found in _compare(_Tile(*a), _Tile(*b), cosine, at == other):
                    yield pa.RecordBatch.from_arrays(
                        [pa.nulls(len(found[0]), pa.int64()) if c is None else pa.array(c) for c in found],
                        ["id", "links", "other"],
                    )

    others = tiles.select(*(F.col(c).alias(f"other_{c}") for c in columns))
    pairs = tiles.select(*columns).crossJoin(others).where("tile <= other_tile")
    return pairs.mapInArrow(compare, "id bigint, links bigint, other bigint")


def similar_vector_groups(
    vectors: DataFrame, cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row.

    Vectors link if their cosine, in double precision, is at least ``cosine``. ``n_links``
    counts the other vectors linked directly; ``component_id`` is the smallest id reachable
    by links, and the vector with that id is ``kept``. Null and zero vectors, those with null
    or non-finite components, and vectors of different lengths do not link. Rows without an
    id link with nothing and are not kept.
    """
    spark = vectors.sparkSession
    folder = scratch_folder(spark, "vector-groups")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    classes = rows.where("id is not null and vector is not null").groupBy("vector").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")
    )
    classes = written_table(classes, f"{folder}/classes")
    tiles = written_table(_tiles(classes, cosine), f"{folder}/tiles")
    release_shuffles(spark)
    links = written_table(_links(tiles, cosine), f"{folder}/links")

    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    roots = component_roots(links.where("other is not null").select("id", "other"))
    directed = tiles.select(F.explode(F.arrays_zip("id", "copies")).alias("row")).select("row.id", "row.copies")
    found = (
        directed.join(counts, "id", "left").join(roots, F.col("id") == F.col("node"), "left")
        .select(F.col("id").alias("first"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("root", "id").alias("root"))
    )
    named = rows.join(classes.select("vector", "first"), "vector", "left").where("id is not null")
    return (
        named.join(found, "first", "left")
        .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "id").alias("component_id"))
        .union(rows.where("id is null").select("id", F.lit(0), F.lit(None)))
        .select(F.col("id").alias(id_col), "n_links", "component_id", F.coalesce(F.expr("id = component_id"), F.lit(False)).alias("kept"))
    )


def embedding_groups(spark, tables: str) -> DataFrame:
    """Groups of ``embeddings`` with a cosine of 0.9 or more."""
    return similar_vector_groups(spark.read.parquet(f"{tables}/embeddings.parquet"))
