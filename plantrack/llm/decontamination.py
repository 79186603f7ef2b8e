"""Find test passages of benchmarks in training texts.

Test items are cut into phrases of ten words. Each shard of training texts is tokenised
whole and indexed (:mod:`plantrack.llm.fm_index`); the index holds the stretches whose
neighbouring words also stand side by side in some phrase, as no others can hold one. All
phrases are then searched in the index, and the words they cover merged into spans.

Phrases reach the tasks in blocks of a fixed size, so a benchmark of any size can be used.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantrack.llm.arrays import byte_table, pieces, shingles, word_spans
from plantrack.llm.fm_index import FmIndex

WORD_TABLE = byte_table(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
SPAN = "first_word int, end_word int, first_byte int, end_byte int"
FOUND = f"struct<n_words: bigint, spans: array<struct<{SPAN}>>, items: array<string>>"
ARROW_FOUND = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([(x.split()[0], pa.int32()) for x in SPAN.split(", ")]))),
    ("items", pa.list_(pa.string())),
])


@dataclass
class Phrases:
    """Distinct phrases as rows of symbols, the words they stand for, and the items of each."""

    symbols: np.ndarray
    lengths: np.ndarray
    vocabulary: np.ndarray
    neighbours: np.ndarray
    item_ends: np.ndarray
    items: np.ndarray


def _member(values: np.ndarray, ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(ordered, values), max(0, len(ordered) - 1))
    return at, (ordered[at] == values) if len(ordered) else np.zeros(len(values), bool)


def _windows(benchmark: DataFrame, size: int) -> DataFrame:
    """``(words, items)``: each distinct phrase as its words' hashes, with the ids of its items."""

    def cut(batches):
        for batch in batches:
            ids, found = [], []
            for row, _, data, offsets in pieces(batch.column(1)):
                hashes, _, _, bounds = word_spans(data, offsets, WORD_TABLE)
                for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    for i in range(a, max(b - size, a) + 1 if b > a else a):
                        ids.append(batch.column(0)[row + k].as_py())
                        found.append(hashes[i : min(i + size, b)].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.string()), pa.array(found, pa.list_(pa.int64()))], ["item", "words"]
            )

    return (
        benchmark.mapInArrow(cut, "item string, words array<bigint>")
        .groupBy("words").agg(F.collect_set("item").alias("items"))
    )


def _phrases(rows: list) -> Phrases:
    words = [np.array(r.words).view(np.uint64) for r in rows]
    lengths = np.array([len(w) for w in words])
    vocabulary = np.unique(np.concatenate(words))
    symbols = np.zeros((len(words), lengths.max()), np.int64)
    for row, w in zip(symbols, words):
        row[: len(w)] = np.searchsorted(vocabulary, w) + 1
    neighbours = np.unique(np.concatenate([shingles(w, 2) for w in words]))
    return Phrases(
        symbols, lengths, vocabulary, neighbours, np.cumsum([0, *(len(r.items) for r in rows)]),
        np.array([x for r in rows for x in r.items], dtype=object),
    )


def _stretches(hashes: np.ndarray, bounds: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """``(symbols, word numbers)`` of the stretches that may hold a phrase, a 0 after each."""
    symbol, known = _member(hashes, phrases.vocabulary)
    joined = np.zeros(len(hashes) + 1, bool)  # word i with word i - 1
    joined[1:-1] = known[1:] & known[:-1]
    joined[np.minimum(bounds, len(hashes))] = False
    pairs = np.flatnonzero(joined)
    joined[pairs] = _member(
        shingles(np.stack([hashes[pairs - 1], hashes[pairs]], 1).ravel(), 2)[::2], phrases.neighbours
    )[1]
    first = np.flatnonzero(known & ~joined[:-1])
    end = np.flatnonzero(known & ~joined[1:]) + 1
    long = end - first >= phrases.lengths.min()
    first, size = first[long], (end - first)[long] + 1
    word = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - first, size)
    out = np.append(symbol, 0)[word] + 1
    out[np.cumsum(size) - 1] = 0
    return out, word


def _search(texts: pa.Array, phrases: Phrases) -> list[dict]:
    """The words and passages found in each text of a shard."""
    found, symbols, at, starts, ends, rows = [], [], [], [], [], []
    total = 0
    for _, _, data, offsets in pieces(texts):
        hashes, first, last, bounds = word_spans(data, offsets, WORD_TABLE)
        found += [{"n_words": int(n), "spans": [], "items": []} for n in np.diff(bounds)]
        out, word = _stretches(hashes, bounds, phrases)
        row = np.searchsorted(bounds, np.minimum(word, len(hashes) - 1), "right") - 1
        word = np.minimum(word, len(hashes) - 1)
        symbols.append(out)
        at.append(word - bounds[row])
        starts.append(first[word] - offsets[row])
        ends.append(last[word] - offsets[row])
        rows.append(row + total)
        total += len(bounds) - 1
    symbols = np.concatenate(symbols) if symbols else np.empty(0, np.int64)
    if not len(symbols):
        return found
    at, starts, ends, rows = map(np.concatenate, (at, starts, ends, rows))
    phrase, where = FmIndex(symbols, len(phrases.vocabulary)).find(phrases.symbols, phrases.lengths)
    covered = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(covered, where, 1)
    np.add.at(covered, where + phrases.lengths[phrase], -1)
    covered = np.concatenate([[False], np.cumsum(covered)[:-1] > 0, [False]])
    for a, b in zip(np.flatnonzero(covered[1:] & ~covered[:-1]), np.flatnonzero(covered[:-1] & ~covered[1:])):
        found[rows[a]]["spans"].append((int(at[a]), int(at[b - 1]) + 1, int(starts[a]), int(ends[b - 1])))
    for row, k in np.unique(np.stack([rows[where], phrase], 1), axis=0):
        found[row]["items"] += list(phrases.items[phrases.item_ends[k] : phrases.item_ends[k + 1]])
    return found


def _merged(old: dict | None, new: dict) -> dict:
    """Join what two blocks of phrases have found in a text; touching spans become one."""
    spans: list[tuple] = []
    before = [tuple(s.values()) for s in old["spans"]] if old else []
    for span in sorted(before + new["spans"]):
        if spans and span[0] <= spans[-1][1]:
            if span[1] > spans[-1][1]:
                spans[-1] = (spans[-1][0], span[1], spans[-1][2], span[3])
        else:
            spans.append(span)
    names = [x.split()[0] for x in SPAN.split(", ")]
    return {
        "n_words": new["n_words"],
        "spans": [dict(zip(names, s)) for s in spans],
        "items": sorted({*new["items"], *(old["items"] if old else [])}),
    }


def mark_test_passages(
    docs: DataFrame, benchmark: DataFrame, phrase_words: int = 10, text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", block: int = 100_000,
) -> DataFrame:
    """``docs`` with a column ``test_passages``: ``n_words``, ``spans`` and ``items``.

    Words are runs of letters and digits (every character beyond ASCII counts as a letter),
    with A-Z lower-cased. A phrase is ``phrase_words`` neighbouring words of an item, or the
    whole item if it is shorter. ``spans`` are the merged stretches of words that lie in an
    occurrence of a phrase, by word numbers and by UTF-8 byte positions of the text; ``items``
    are the sorted ids, as text, of the items with such phrases. Null and empty texts have no
    words; items without words are never found; items without an id are found but not listed.
    A column of the name ``test_passages`` in ``docs`` is replaced.
    """
    windows = _windows(benchmark.select(F.col(item_col).cast("string"), F.col(item_text_col)), phrase_words)
    blocks = max(1, -(-windows.count() // block))
    out = docs.withColumn("test_passages", F.lit(None).cast(FOUND))
    text, last = docs.columns.index(text_col), out.columns.index("test_passages")
    for k in range(blocks):
        rows = windows.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == k).collect()
        phrases = _phrases(rows) if rows else _phrases([_NoPhrase])

        def search(batches, phrases=phrases):
            for batch in batches:
                found = map(_merged, batch.column(last).to_pylist(), _search(batch.column(text), phrases))
                yield batch.set_column(last, "test_passages", pa.array(list(found), ARROW_FOUND))

        out = out.mapInArrow(search, out.schema)
    return out


class _NoPhrase:
    """Stands for a benchmark without words: a phrase that no text holds."""

    words = [0] * 2
    items: list[str] = []


def document_test_passages(spark, tables: str) -> DataFrame:
    """Which ``documents`` hold passages of ``benchmark`` items, and how much of them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = mark_test_passages(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    hit = F.aggregate("test_passages.spans", F.lit(0).cast("long"), lambda n, s: n + s.end_word - s.first_word)
    return found.select(
        "doc_id",
        "test_passages.n_words",
        hit.alias("n_hit"),
        F.size("test_passages.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "test_passages.items"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
