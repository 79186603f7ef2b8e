"""Group spelling variants: words one edit apart, each pointing to its commoner form.

Comparing all words is out of the question, and the words one edit away from a word are too many
to list: any letter may stand anywhere. So letters are first hashed to a few symbols. Two words
one edit apart have reduced words at most one edit apart, and over a few symbols all neighbours of
a reduced word can be listed. They are joined with the reduced vocabulary, and whatever meets is
compared letter by letter. Reduced words travel as 64-bit hashes of their symbols; a neighbour's
hash follows from the word's own without spelling it out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantrack.llm.arrays import BASE, BASE_INVERSE
from plantrack.runtime import scratch_folder, written_table

#: Symbols that letters are hashed to. Fewer mean fewer neighbours to list but more words to compare.
SYMBOLS = 6
#: A word is an unbroken run of these letters, A-Z in lower case.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Neighbours that are listed at once.
LISTED = 1 << 22

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """The words of each text in column ``word``, a row each, beside the other columns. Null texts have none."""
    others = [c for c in texts.columns if c not in (text_col, "word")]
    rows = texts.select(*others, F.explode(F.regexp_extract_all(text_col, F.lit(LETTERS), F.lit(0))).alias("word"))
    lower = F.when(F.col("word").rlike("[A-Z]"), F.translate("word", _UPPER, _LOWER)).otherwise(F.col("word"))
    return rows.withColumn("word", lower)


def _by_length(words: list[str], symbols: int):
    """``(rows, matrix)`` for the words of each length: their symbols, a row each."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    reduced = (letters * np.uint64(BASE) >> np.uint64(40)) % np.uint64(symbols)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        step = max(1, LISTED // (int(length) * symbols + 1))
        for k in range(0, len(rows), step):
            part = rows[k : k + step]
            yield part, reduced[starts[part][:, None] + np.arange(length)]


def _powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(n, BASE, np.uint64)))


def reduced_hashes(words: list[str], symbols: int = SYMBOLS) -> np.ndarray:
    """A hash of each word's symbols."""
    out = np.zeros(len(words), np.uint64)
    for rows, matrix in _by_length(words, symbols):
        out[rows] = ((matrix + np.uint64(1)) * _powers(matrix.shape[1])[:-1]).sum(1, dtype=np.uint64)
    return out


def neighbour_hashes(words: list[str], symbols: int = SYMBOLS):
    """Pairs of hashes: each reduced word with itself and with every word one edit away, each once.

    Deleting any symbol of a run, or inserting one beside its like, gives the same word; only the
    first such edit is listed.
    """
    one, any_symbol = np.uint64(1), np.arange(symbols, dtype=np.uint64)
    for _, x in _by_length(words, symbols):
        n = x.shape[1]
        power = _powers(n)
        sums = np.concatenate([np.zeros((len(x), 1), np.uint64), np.cumsum((x + one) * power[:-1], 1, dtype=np.uint64)], 1)
        own, after = sums[:, -1:], sums[:, -1:] - sums
        before = np.concatenate([np.full((len(x), 1), symbols, np.uint64), x], 1)
        deleted = sums[:, :-1] + after[:, 1:] * np.uint64(BASE_INVERSE)
        replaced = own[:, :, None] + (any_symbol - x[:, :, None]) * power[:-1, None]
        inserted = (sums + after * np.uint64(BASE))[:, :, None] + (any_symbol + one) * power[:, None]
        for hashes, wanted in (
            (own, np.ones_like(own, bool)),
            (deleted, x != before[:, :-1]),
            (replaced, any_symbol != x[:, :, None]),
            (inserted, any_symbol != before[:, :, None]),
        ):
            row = np.nonzero(wanted)[0]
            yield own[row, 0], hashes[wanted]


def _reduced(words: DataFrame, symbols: int) -> DataFrame:
    def reduce(batches):
        for batch in batches:
            hashes = reduced_hashes(batch.column(0).to_pylist(), symbols).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hashes)], ["word", "n", "reduced"])

    return words.select("word", "n").mapInArrow(reduce, "word string, n bigint, reduced bigint")


def _neighbours(words: DataFrame, symbols: int) -> DataFrame:
    """Each pair of neighbouring reduced words from one of its sides."""

    def neighbours(batches):
        for batch in batches:
            for own, near in neighbour_hashes(batch.column("word").to_pylist(), symbols):
                own, near = own.view(np.int64), near.view(np.int64)
                kept = near >= own
                yield pa.RecordBatch.from_arrays([pa.array(own[kept]), pa.array(near[kept])], ["own", "near"])

    return words.mapInArrow(neighbours, "own bigint, near bigint")


def near_words(vocabulary: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """Pairs of words (``word``, ``near``, ``near_n``) that differ by one letter added, missing or replaced.

    ``vocabulary`` has distinct words and their counts ``n``; each pair is returned both ways.
    """
    reduced = _reduced(vocabulary, symbols)
    spelt = reduced.groupBy("reduced").agg(F.min("word").alias("word"))
    one = reduced.select(F.struct("word", "n").alias("a"), F.col("reduced").alias("own"))
    other = reduced.select(F.struct("word", "n").alias("b"), F.col("reduced").alias("near"))
    differ = F.expr("levenshtein(a.word, b.word, 1) = 1 and (own < near or a.word < b.word)")
    met = _neighbours(spelt.select("word"), symbols).join(other, "near")
    pairs = met.join(one, "own").where(differ)
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p")
    return pairs.select(both).select(F.col("p.a.word").alias("word"), F.col("p.b.word").alias("near"), F.col("p.b.n").alias("near_n"))


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """Where each word of ``forms`` (``word``, ``form``) ends when forms are followed to the last.

    Every round doubles the steps that a word has taken. A form is at least twice as common as
    its word, so there are few steps, and very few rounds.
    """
    at = written_table(forms.select("word", F.col("form").alias("root")), f"{folder}/0")
    moved, number = True, 0
    while moved:
        number += 1
        further = at.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        step = at.join(further, "root", "left").select("word", F.coalesce("_further", "root").alias("root"), F.col("_further").isNotNull().alias("moved"))
        stepped = written_table(step, f"{folder}/{number}")
        moved, at = not stepped.where("moved").isEmpty(), stepped.drop("moved")
    return at


def spelling_variants(words: DataFrame, least_letters: int = 5, least_count: int = 3, symbols: int = SYMBOLS) -> DataFrame:
    """One row per distinct word that is long and common enough, with its commoner spelling.

    ``words`` has a row per occurrence in column ``word``; nulls and other columns are left out.
    ``n`` counts a word's occurrences and ``n_near`` the words one edit away. ``form`` is the most
    common of these (of equally common ones the first in code-point order) if it is at least twice
    as common as the word, else null, and ``form_n`` its count; ``root`` is the last of the word's
    forms, or the word itself. An empty table gives no rows.
    """
    folder = scratch_folder(words.sparkSession, "spelling")
    vocabulary = (
        words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)
    )
    vocabulary = written_table(vocabulary, f"{folder}/vocabulary")
    near = near_words(vocabulary, symbols).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("_best")
    )
    common = -F.col("_best.n") >= 2 * F.col("n")
    found = vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("_best.word")).alias("form"), F.when(common, -F.col("_best.n")).alias("form_n"),
    )
    found = written_table(found, f"{folder}/forms")
    roots = _roots(found.where("form is not null"), f"{folder}/roots")
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
