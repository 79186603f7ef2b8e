"""Group documents whose sets of word shingles are similar, with parity sketches.

A set of shingles is hashed into a sketch of bits, each shingle flipping one bit. Two
sketches then differ in at most as many bits as the sets differ in shingles. A similarity
bounds that difference by the sets' sizes, so within a band of sizes a sketch is cut into
more parts than two similar sets can differ in: at least one part must be equal. Sketches are
long and nearly empty, so a part is kept as the XOR of hashes of its set bits. Documents meet
on equal parts, and pairs that meet are verified on their exact sets.

Pairs are not enumerated within a group that meets on a part. Its members are first compared
with the most central one, whose own parts are shared most widely: the text that others were
copied from, as a rule. Only members that this leaves in different components are compared
pair by pair.

Similar sets share more than one part, as many more as parts are spare. So each set leaves out
that many of its most common parts: of the parts that two similar sets share, the rarest is left
out by neither. What large families of texts have in common thus rarely brings them together.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantrack.llm.arrays import byte_table, mix, pieces, shingles, word_spans
from plantrack.operators.components import component_roots
from plantrack.runtime import release_shuffles, remove_scratch, scratch_folder, written_table

WORD_TABLE = byte_table(b"\x20\x09\x0a\x0b\x0c\x0d")
#: There is a spare part for so many others.
SPARE = 4
#: Words of a sketch that are compared before the rest.
FIRST_WORDS = 16


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's set of ``size``-word shingles, sorted; fewer words make one shingle."""
    for _, _, data, offsets in pieces(texts):
        hashes, _, _, bounds = word_spans(data, offsets, WORD_TABLE)
        runs = shingles(hashes, size)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= size:
                yield np.unique(runs[a : b - size + 1])
            else:
                yield shingles(hashes[a:b], b - a)[: int(b > a)]


def set_id(found: np.ndarray) -> int | None:
    """One 64-bit number for a whole set; none for an empty one."""
    if not len(found):
        return None
    return int(mix(np.array([np.bitwise_xor.reduce(mix(found)) + np.uint64(len(found))]))[0].astype(np.int64))


@cache
def _bands(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower ends of the size bands, and the largest difference of similar sets that meet in each.

    A set is at most ``100 / percent`` times as large as a similar smaller one, so it lies in
    the same band or the next.
    """
    ends = [1]
    while ends[-1] < 1 << 40:
        ends.append(ends[-1] * 100 // percent + 1)
    top = np.array(ends[1:], dtype=object) - 1
    differ = (top + top * 100 // percent) * (100 - percent) // (100 + percent)
    return np.array(ends), differ.astype(np.int64)


def sketch_parts(found: np.ndarray, percent: int) -> tuple[np.ndarray, list[int]]:
    """The keys on which a set meets similar sets of its own size band and the one below.

    A key's lowest bit tells the two bands apart. For each of them also: how many of the set's most
    common keys it may still leave out.
    """
    left_out = [0, 0]
    if not len(found) or percent == 100:  # equal sets need not meet
        return np.empty(0, np.int64), left_out
    ends, differ = _bands(percent)
    own = int(np.searchsorted(ends, len(found), "right")) - 1
    keys = []
    for band in range(max(0, own - 1), own + 1):
        if not differ[band]:
            continue  # only equal sets are similar here
        spare = int(differ[band]) // SPARE
        parts = int(differ[band]) + 1 + spare
        place = ((found >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)  # in order, as ``found``
        first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        bits, filled = np.zeros(parts, np.uint64), np.zeros(parts, bool)
        bits[place[first]] = np.bitwise_xor.reduceat(mix(found), first)
        filled[place[first]] = True
        keyed = mix(bits ^ mix(np.arange(parts, dtype=np.uint64) + np.uint64(band << 40)))
        keyed = keyed >> np.uint64(1) << np.uint64(1) | np.uint64(band & 1)
        # Empty parts are the most common ones, and the first to leave out.
        empty = parts - int(filled.sum())
        keys.append(keyed[filled] if empty <= spare else keyed)
        left_out[band & 1] = max(0, spare - empty)
    return (np.concatenate(keys).view(np.int64) if keys else np.empty(0, np.int64)), left_out


def whole_sketch(found: np.ndarray) -> np.ndarray:
    """The set's sketch in about as many bits as it has shingles (a power of two)."""
    size = 64 << max(0, len(found) - 1 >> 6).bit_length()
    flips = np.bincount((found & np.uint64(size - 1)).astype(np.int64), minlength=size).astype(np.uint8) & 1
    return np.packbits(flips, bitorder="little").view(np.int64)


def _list_array(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    values = np.concatenate(arrays) if arrays else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))


def _sketches(texts: DataFrame, size: int, percent: int) -> DataFrame:
    def sketch(batches):
        for batch in batches:
            sets, parts, ids, bits, spare = [], [], [], [], []
            for found in shingle_sets(batch.column(1), size):
                sets.append(len(found))
                ids.append(set_id(found))
                keys, left_out = sketch_parts(found, percent)
                parts.append(keys)
                spare.append(left_out)
                bits.append(whole_sketch(found))
            columns = [batch.column(0), pa.array(sets, pa.int64()), pa.array(ids, pa.int64()), *map(_list_array, (bits, parts))]
            columns.append(pa.array(spare, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "set_id", "bits", "parts", "spare"])

    kinds = "id bigint, n_shingles bigint, set_id bigint, bits array<bigint>, parts array<bigint>, spare array<int>"
    return texts.mapInArrow(sketch, kinds)


def _exact_sets(texts: DataFrame, size: int) -> DataFrame:
    def sets(batches):
        for batch in batches:
            found = list(shingle_sets(batch.column(1), size))
            ids = pa.array([set_id(x) for x in found], pa.int64())
            yield pa.RecordBatch.from_arrays([ids, _list_array(found)], ["set_id", "shingles"])

    return texts.mapInArrow(sets, "set_id bigint, shingles array<bigint>")


def _folded(bits, other, percent: int):
    """A sketch halved until it is as short as the other one, as often as similar sets can need."""
    def halved(bits):
        half = F.size(bits) / 2
        left, right = F.slice(bits, 1, half.cast("int")), F.slice(bits, half.cast("int") + 1, half.cast("int"))
        return F.when(F.size(bits) > F.size(other), F.zip_with(left, right, lambda x, y: x.bitwiseXOR(y))).otherwise(bits)

    times = (99 // percent).bit_length()
    return halved(bits) if times < 2 else F.aggregate(F.array_repeat(F.lit(0), times), bits, lambda x, _: halved(x))


def _possible(percent: int):
    """Whether two sketches differ in no more bits than those of similar sets can."""
    apart = F.zip_with(
        _folded(F.col("bits_a"), F.col("bits_b"), percent), _folded(F.col("bits_b"), F.col("bits_a"), percent),
        lambda x, y: F.bit_count(x.bitwiseXOR(y)),
    )
    differ = F.aggregate(apart, F.lit(0), lambda n, x: n + x)
    most = (F.col("size_a") + F.col("size_b")) * (100 - percent)
    # Some words of two sketches differ in no more bits than all do; most pairs need no other look.
    words = [F.bit_count(F.get("bits_a", F.lit(k)).bitwiseXOR(F.get("bits_b", F.lit(k)))) for k in range(FIRST_WORDS)]
    first = reduce(operator.add, [F.coalesce(word, F.lit(0)) for word in words])
    soon = (F.size("bits_a") != F.size("bits_b")) | (first * (100 + percent) <= most)
    return soon & (differ * (100 + percent) <= most)


def _similar(pairs: DataFrame, texts: DataFrame, owners: DataFrame, size: int, percent: int, folder: str) -> DataFrame:
    """The pairs ``(a, b)`` whose exact sets are similar."""
    pairs = written_table(pairs, f"{folder}/pairs")
    sets = pairs.select("a").union(pairs.select("b")).distinct().toDF("set_id")
    ids = owners.join(sets, "set_id").select("id").distinct()
    sets = written_table(_exact_sets(texts.join(ids, "id").select("id", "text"), size), f"{folder}/sets")
    sets = sets.where("set_id is not null")
    release_shuffles(pairs.sparkSession)
    joined = pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
    joined = joined.select("a", "b", F.size("of_a") + F.size("of_b"), F.size(F.array_intersect("of_a", "of_b")))
    similar = joined.toDF("a", "b", "both", "same").where(f"100 * same >= {percent} * (both - same)")
    similar = written_table(similar.select("a", "b"), f"{folder}/similar")
    remove_scratch(pairs.sparkSession, f"{folder}/sets")
    release_shuffles(pairs.sparkSession)
    return similar


def similar_text_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each row of ``docs``.

    Words are runs of characters other than white space, with A-Z lower-cased. Two documents
    link when the Jaccard similarity of their sets of ``shingle_words``-word shingles is at
    least ``percent`` hundredths; ``component_id`` is the smallest id reachable by links. A
    text with fewer words is one shingle. Texts without words (null, empty or blank) and rows
    without an id link with nothing. Rows that repeat an id count as that document.
    Shingles and sets are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    folder = scratch_folder(spark, "shingle-join")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = written_table(_sketches(texts, shingle_words, percent), f"{folder}/sketches")
    slim = written_table(sketches.drop("parts"), f"{folder}/documents")

    same_part = Window.partitionBy("part")
    met = (
        sketches.where("id is not null and set_id is not null")
        .select(F.explode("parts").alias("part"), "set_id")
        .withColumns({
            "before": F.lag("set_id").over(same_part.orderBy("set_id")),
            "least": F.min("set_id").over(same_part),
            "most": F.max("set_id").over(same_part),
            "members": F.count(F.lit(1)).over(same_part),
        })
        .where("least < most and (before is null or before < set_id)")
        .select("part", "set_id", "members")
    )
    met = written_table(met, f"{folder}/met")
    remove_scratch(spark, f"{folder}/sketches")
    release_shuffles(spark)

    owners = written_table(
        slim.join(met.select("set_id").distinct(), "set_id")
        .groupBy("set_id").agg(F.min("id").alias("id"), F.first("n_shingles").alias("size"), F.first("bits").alias("bits"), F.first("spare").alias("spare")),
        f"{folder}/owners",
    )
    band = F.col("part").bitwiseAND(1)
    commonest = Window.partitionBy("set_id", band).orderBy(F.desc("members"), "part")
    met = met.join(owners.select("set_id", "spare"), "set_id").withColumn("rank", F.row_number().over(commonest))
    met = written_table(met.where(F.col("rank") > F.get("spare", band.cast("int"))).select("part", "set_id", "members"), f"{folder}/rare")
    release_shuffles(spark)
    wholes = owners.select("set_id", "size", "bits")
    named = lambda table, end: table.select(*(F.col(c).alias(f"{c}_{end}") for c in ("set_id", "size", "bits")))
    pair = (F.least("set_id_a", "set_id_b").alias("a"), F.greatest("set_id_a", "set_id_b").alias("b"))
    central = met.groupBy("set_id").agg(F.sum("members").alias("shared"))
    centres = met.join(central, "set_id").groupBy("part").agg(F.max_by("set_id", F.struct("shared", "set_id")).alias("set_id_b"))
    first = (
        met.select("part", F.col("set_id").alias("set_id_a")).join(centres, "part").where("set_id_a != set_id_b")
        .select("set_id_a", "set_id_b").distinct()
        .join(named(wholes, "a"), "set_id_a").join(named(wholes, "b"), "set_id_b").where(_possible(percent)).select(*pair)
    )
    links = _similar(first, texts, owners, shingle_words, percent, f"{folder}/first")
    roots = component_roots(links)

    placed = (
        met.join(roots, F.col("set_id") == F.col("node"), "left")
        .select("part", "set_id", F.coalesce("root", "set_id").alias("root"))
    )
    apart = placed.groupBy("part").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most")
    placed = written_table(placed.join(apart, "part").join(wholes, "set_id"), f"{folder}/apart")
    release_shuffles(spark)
    one, other = (placed.select("part", "least", *(F.col(c).alias(f"{c}_{end}") for c in ("root", "set_id", "size", "bits"))) for end in "ab")
    # The larger root of a pair is not its part's least one, so groups of one component drop out.
    other = other.where("root_b > least")
    met_again = (F.col("one.part") == F.col("other.part")) & F.expr("root_a < root_b") & _possible(percent)
    rest = one.alias("one").join(other.alias("other"), met_again).select(*pair).distinct()
    rest = _similar(rest, texts, owners, shingle_words, percent, f"{folder}/rest")
    roots = component_roots(links.union(rest))

    grouped = slim.join(roots, F.col("set_id") == F.col("node"), "left").select(
        "id", "n_shingles", F.coalesce("root", "set_id").alias("root")
    )
    first = grouped.where("root is not null").groupBy("root").agg(F.min("id").alias("first_id"))
    return grouped.join(first, "root", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("first_id", "id")).alias("component_id"),
    )


def document_groups(spark, tables: str) -> DataFrame:
    """Groups of ``documents`` that share at least 85 % of their four-word shingles."""
    return similar_text_groups(spark.read.parquet(f"{tables}/documents.parquet"), 4, 85)
