"""Cut passages out of texts that an earlier document already holds.

A passage repeats if a string of 50 bytes of it also starts in a document with a smaller id.
Every string of 50 bytes is filed in a bucket: the 16-byte gram within it that hashes lowest,
which is the same gram wherever the string stands. Neighbouring strings mostly share their
gram, so a bucket gets short runs of text, not single positions.

Only buckets with more than one document go on. Runs with equal bytes are first counted as
one, with the smallest document. The strings within a bucket's runs are then told apart by
bucket-pointer refinement: buckets of short grams are refined by sorting on the bucket
numbers at a later offset, and the refined numbers serve the next, longer step.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantrack.llm.arrays import BASE_INVERSE, mix, pieces, powers, prefix_sums
from plantrack.runtime import release_shuffles, remove_scratch, scratch_folder, written_table

LENGTH, GRAM = 50, 16
#: Strings that one run starts at most; a run's repeats are the bits of one number.
RUN = 32
CHUNK_BYTES = 1 << 20
#: Buckets are refined in so many groups, one after the other, to need less room on disk.
GROUPS = 4


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    step = 1
    while step * 2 <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(buckets, first starts, end starts, texts)`` of the runs of a piece."""
    sums = prefix_sums(data)
    count = len(data) - LENGTH + 1
    if count < 1:
        return np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * powers(BASE_INVERSE, len(sums))[: len(sums) - GRAM])
    bucket = _lowest(grams, LENGTH - GRAM + 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:count]
    whole = offsets[text + 1] - np.arange(count) >= LENGTH
    fresh = np.ones(count, bool)
    fresh[1:] = (bucket[1:] != bucket[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])
    first = np.flatnonzero(fresh)
    end = np.append(first[1:], count)
    first, end = first[whole[first]], end[whole[first]]
    parts = -(-(end - first) // RUN)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first, last = np.repeat(first, parts) + part * RUN, np.repeat(end, parts)
    return bucket[first], first, np.minimum(first + RUN, last), text[first]


def _buckets(docs: DataFrame) -> DataFrame:
    """Each document's buckets, once each."""

    def file(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, _, data, offsets in pieces(batch.column(1)):
                bucket, _, _, text = _runs(data, offsets)
                fresh = np.ones(len(text), bool)
                fresh[1:] = (bucket[1:] != bucket[:-1]) | (text[1:] != text[:-1])
                columns = [pa.array(bucket[fresh].view(np.int64)), pa.array(ids[text[fresh] + row])]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "id"])

    return docs.select("id", "text").mapInArrow(file, "bucket bigint, id bigint")


def _shared_runs(docs: DataFrame) -> DataFrame:
    """The runs of each text that lie in its ``buckets``, as rows with their bytes."""

    def cut(batches):
        for batch in batches:
            ids, versions = (batch.column(k).to_numpy() for k in (0, 1))
            wanted, ends = batch.column(3).flatten().to_numpy().view(np.uint64), batch.column(3).offsets.to_numpy()
            ends = ends - ends[0]
            for row, _, data, offsets in pieces(batch.column(2)):
                bucket, first, end, text = _runs(data, offsets)
                cuts = np.searchsorted(text, np.arange(len(offsets)))
                shared = np.zeros(len(text), bool)
                for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]), row):
                    shared[a:b] = np.isin(bucket[a:b], wanted[ends[k] : ends[k + 1]])
                bucket, first, end, text = (x[shared] for x in (bucket, first, end, text))
                size = end - first + LENGTH - 1
                where = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - first, size)
                ends_of = pa.py_buffer(np.concatenate([[0], np.cumsum(size)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    pa.array(bucket.view(np.int64)),
                    pa.array(ids[text + row]),
                    pa.array(versions[text + row]),
                    pa.array((first - offsets[text]).astype(np.int64)),
                    pa.Array.from_buffers(pa.binary(), len(size), [None, ends_of, pa.py_buffer(data[where])]),
                ], ["bucket", "id", "version", "start", "bytes"])

    schema = "bucket bigint, id bigint, version bigint, start bigint, bytes binary"
    return docs.mapInArrow(cut, schema)


def refined_buckets(data: np.ndarray, length: int, wanted: np.ndarray) -> np.ndarray:
    """For each ``wanted`` position a number of the string of ``length`` bytes that starts there.

    Equal strings get equal numbers. Buckets of 8-byte grams are refined by sorting on the
    bucket at a later offset. Each step numbers only positions that a later step looks at.
    Strings run on past the end as zeros; ``length`` is at least 8.
    """
    padded = np.append(data, np.zeros(length, np.uint8)).astype(np.int64)
    steps, depth = [], 8
    while depth < length:
        steps.append(min(depth, length - depth))
        depth += steps[-1]
    needed = [np.zeros(len(padded), bool)]
    needed[0][wanted] = True
    for step in reversed(steps):
        needed.append(needed[-1].copy())
        needed[-1][step:] |= needed[-2][:-step]
    needed.reverse()

    bucket = np.zeros(len(padded), np.int64)
    for k in range(8):
        bucket[: len(padded) - k] |= padded[k:] << (8 * k)
    for step, here in zip([0, *steps], needed):
        at = np.flatnonzero(here)
        key = bucket[at] * np.int64(len(padded) + 1) + bucket[np.minimum(at + step, len(padded) - 1)] if step else bucket[at]
        bucket[at] = np.unique(key, return_inverse=True)[1]
    return bucket[wanted]


def _repeats(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
    """For each run, the strings in it that a smaller document of its bucket also holds."""
    table = pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
    bucket, run, owner = (table.column(k).to_numpy() for k in range(3))
    marks = np.zeros(len(run), np.int64)
    alone = np.ones(len(run) + 1, bool)
    alone[1:-1] = bucket[1:] != bucket[:-1]
    shared = np.flatnonzero(~(alone[1:] & alone[:-1]))  # a bucket with one run has nothing to compare
    if len(shared):
        ((_, _, data, offsets),) = pieces(table.column(3).take(pa.array(shared)), 1 << 62)
        size = np.diff(offsets) - LENGTH + 1
        row = np.repeat(np.arange(len(size)), size)
        bit = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        string = refined_buckets(data, LENGTH, offsets[row] + bit)
        row = shared[row]
        least = np.full(string.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, string, owner[row])
        again = least[string] < owner[row]
        np.bitwise_or.at(marks, row[again], np.int64(1) << bit[again])
    return pa.RecordBatch.from_arrays([pa.array(run), pa.array(owner), pa.array(marks)], ["run", "owner", "marks"])


def _refine(runs: DataFrame) -> DataFrame:
    """``(run, owner, marks)`` from distinct runs; rows of a bucket stand together."""

    def refine(batches):
        held, size = [], 0
        for batch in filter(len, batches):
            bucket = batch.column(0).to_numpy()
            ends = np.concatenate([[0], np.cumsum(pc.binary_length(batch.column(3)).to_numpy())])
            before = held[-1].column(0)[-1].as_py() if held else None
            start = 0
            for fresh in np.flatnonzero(np.append(bucket[0] != before, bucket[1:] != bucket[:-1])):
                if size + ends[fresh] - ends[start] >= CHUNK_BYTES:
                    held.append(batch.slice(start, fresh - start))
                    yield _repeats(held)
                    held, size, start = [], 0, fresh
            held.append(batch.slice(start))
            size += ends[-1] - ends[start]
        if held:
            yield _repeats(held)

    return runs.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        refine, "run bigint, owner bigint, marks bigint"
    )


def _cut(docs: DataFrame) -> DataFrame:
    """``(id, n_bytes, spans, kept)`` of texts with their ``marks``: starts and repeated strings."""

    def cut(batches):
        for batch in batches:
            ids, spans, kept, sizes = batch.column(0), [], [], []
            for text, marks in zip(batch.column(1).cast(pa.binary()), batch.column(2)):
                data = np.frombuffer(text.as_py() or b"", np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                if marks.is_valid and len(marks):
                    start, bits = (marks.values.field(k).to_numpy() for k in (0, 1))
                    k, bit = np.nonzero((bits[:, None] >> np.arange(RUN)) & 1)
                    np.add.at(change, start[k] + bit, 1)
                    np.add.at(change, start[k] + bit + LENGTH, -1)
                gone = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
                edges = np.flatnonzero(gone[1:] != gone[:-1])
                spans.append([{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])])
                kept.append(data[~gone[1:-1]].tobytes())
                sizes.append(len(data))
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns = [ids, pa.array(sizes, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_bytes", "spans", "kept"])

    schema = "id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
    return docs.mapInArrow(cut, schema)


def cut_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, spans, kept)`` for each row: what was cut and the bytes that stay.

    Texts are taken as UTF-8 bytes. Each byte goes that lies in a string of 50 bytes which
    also starts in a row with a smaller id; strings are compared as they stand in the input,
    and none runs over the end of a text. ``spans`` are the cut stretches, as byte positions.
    Null texts count as empty. Rows without an id stay whole and cut nothing elsewhere. Rows
    that repeat an id cut nothing from each other.
    """
    spark = docs.sparkSession
    folder = scratch_folder(spark, "repeated-passages")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    versioned = texts.select("id", F.xxhash64("text").alias("version"), "text")
    named = versioned.where("id is not null and text is not null")

    bucket = Window.partitionBy("bucket")
    shared = (
        _buckets(named)
        .withColumns({"least": F.min("id").over(bucket), "most": F.max("id").over(bucket)})
        .where("least < most")
        .groupBy("id").agg(F.collect_set("bucket").alias("buckets"))
    )
    shared = written_table(shared, f"{folder}/buckets")
    release_shuffles(spark)

    runs = written_table(
        _shared_runs(named.join(shared, "id").select("id", "version", "text", "buckets")), f"{folder}/runs"
    )
    remove_scratch(spark, f"{folder}/buckets")
    release_shuffles(spark)

    marks = []
    for group in range(GROUPS):
        some = runs.where(F.pmod("bucket", F.lit(GROUPS)) == group).withColumn("run", F.xxhash64("bytes"))
        distinct = some.groupBy("bucket", "run").agg(F.min("id").alias("owner"), F.min("bytes").alias("bytes"))
        refined = written_table(_refine(distinct.select("bucket", "run", "owner", "bytes")), f"{folder}/refined-{group}")
        whole = F.expr(f"shiftrightunsigned({(1 << RUN) - 1}L, {RUN + LENGTH - 1} - size)")
        marked = (
            some.select("run", "id", "version", "start", F.length("bytes").alias("size")).join(refined, "run")
            .select("id", "version", "start", F.when(F.col("owner") < F.col("id"), whole).otherwise(F.col("marks")).alias("marks"))
            .where("marks != 0")
        )
        marks.append(written_table(marked, f"{folder}/marks-{group}"))
        remove_scratch(spark, f"{folder}/refined-{group}")
        release_shuffles(spark)
    remove_scratch(spark, f"{folder}/runs")
    marks = (
        reduce(DataFrame.unionAll, marks)
        .groupBy("id", "version").agg(F.collect_list(F.struct("start", "marks")).alias("marks"))
    )
    marks = written_table(marks, f"{folder}/marks")
    for group in range(GROUPS):
        remove_scratch(spark, f"{folder}/marks-{group}")
    release_shuffles(spark)
    return _cut(versioned.join(marks, ["id", "version"], "left").select("id", "text", "marks")).withColumnRenamed(
        "id", id_col
    )


def document_repeats(spark, tables: str) -> DataFrame:
    """How much of each of the ``documents`` earlier documents already hold, and what is left."""
    cut = cut_repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
