"""Language identification learned from labelled texts.

A text is its counts of character n-grams, hashed into a fixed number of bins and weighted by
TF-IDF. A multinomial logistic regression is trained on them with the follow-the-regularised-
leader rule, whose L1 part keeps weights of useless bins at zero and whose L2 part keeps the
rest small. Scores are then calibrated with one temperature, fitted on rows kept out of the
training.

Document frequencies count every labelled text. The regression itself is trained on a bounded
random sample, with as many texts from each language. There, copies of a text count once.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS, LONGEST = 1 << 13, 3
UNKNOWN = "und"
ROWS = 128


@cache
def _letters() -> np.ndarray:
    """For each code point itself if it is a letter, else a space."""
    points = np.arange(0x110000, dtype=np.uint32)
    return np.where([chr(c).isalpha() for c in range(0x110000)], points, np.uint32(32))


def ngram_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(counts, has letters)`` for runs of rows: each text's n-grams of letters by bin."""
    for start in range(0, len(texts), ROWS):
        rows = [(x or "").lower() for x in texts.slice(start, ROWS).to_pylist()]
        counts, lettered = np.zeros((len(rows), BINS), np.float32), np.zeros(len(rows), bool)
        for k, text in enumerate(rows):
            points = _letters()[np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)]
            lettered[k] = (points != 32).any()
            gram = np.zeros(len(points), np.uint32)
            for size in range(LONGEST):
                gram = gram[: len(points) - size] * np.uint32(0x01000193) + points[size:] * np.uint32(0x9E3779B1)
                counts[k] += np.bincount((gram ^ (gram >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(19), minlength=BINS)
        yield counts, lettered


def log_counts(counts: np.ndarray) -> np.ndarray:
    """Counts of any size in two bytes each."""
    return np.log1p(counts, dtype=np.float32).astype(np.float16)


@dataclass
class LanguageModel:
    """Weights by bin and language, with the bins' document-frequency weights."""

    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def features(self, logs: np.ndarray) -> np.ndarray:
        """Features from :func:`log_counts`."""
        x = logs * self.rarity
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return softmax((features @ self.weights + self.bias) / self.temperature)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True, initial=-1e30))
    return x / x.sum(axis=1, keepdims=True)


def fit_regression(
    x: np.ndarray, y: np.ndarray, classes: int, epochs: int = 6, rate: float = 0.5, l1: float = 0.01, l2: float = 0.01,
    features: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias by follow-the-regularised-leader with an elastic net, in small batches.

    ``features`` turns rows of ``x`` into features, one batch at a time, so ``x`` can be compact.
    """
    lean, squares = np.zeros((x.shape[1] + 1, classes), np.float32), np.zeros((x.shape[1] + 1, classes), np.float32)
    weights = np.zeros_like(lean)
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for rows in np.array_split(order.permutation(len(x)), max(1, len(x) // 16)):
            batch = np.hstack([features(x[rows]), np.ones((len(rows), 1), np.float32)])
            gradient = batch.T @ (softmax(batch @ weights) - np.eye(classes, dtype=np.float32)[y[rows]])
            grown = squares + gradient**2
            lean += gradient - (np.sqrt(grown) - np.sqrt(squares)) / rate * weights
            squares = grown
            weights = np.sign(lean) * np.maximum(np.abs(lean) - l1, 0) / -((1 + np.sqrt(squares)) / rate + l2)
    return weights[:-1], weights[-1]


def _document_frequency(texts: DataFrame) -> np.ndarray:
    def count(batches):
        seen = np.zeros(BINS, np.int64)
        for batch in batches:
            for counts, _ in ngram_counts(batch.column(0)):
                seen += (counts > 0).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BINS)), pa.array(seen)], ["bin", "texts"])

    seen = np.zeros(BINS)
    for row in texts.mapInArrow(count, "bin bigint, texts bigint").groupBy("bin").agg(F.sum("texts").alias("texts")).collect():
        seen[row.bin] = row.texts
    return seen


def train_language_model(labelled: DataFrame, sample: int = 6_000, least: int = 30) -> LanguageModel:
    """Learn from columns ``text`` and ``lang``; rows with a null in either are left out.

    ``sample`` bounds the texts (about) that the regression is trained on; each language gets
    an equal share, of at least ``least`` texts even where many languages then exceed the bound.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.xxhash64("text")).alias("texts"))
    sizes = sizes.orderBy("lang").collect()
    languages = sorted(r["lang"] for r in sizes)
    seen = _document_frequency(labelled.select("text"))
    rarity = np.log((1 + sum(r["rows"] for r in sizes)) / (1 + seen)).astype(np.float32) + 1
    model = LanguageModel(languages, rarity, np.zeros((BINS, len(languages)), np.float32), np.zeros(len(languages), np.float32))
    if not languages:
        return model

    share = F.create_map(*(F.lit(v) for r in sizes for v in (r["lang"], min(1.0, max(sample / len(sizes), least) / r["texts"]))))
    draw = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)

    def pack(batches):
        for batch in batches:
            packed = []
            for counts, lettered in ngram_counts(batch.column(0)):
                packed += [zlib.compress(x.tobytes(), 1) if ok else None for x, ok in zip(log_counts(counts), lettered)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(packed, pa.binary())], ["lang", "counts"])

    drawn = labelled.where(draw < share[F.col("lang")]).distinct()
    rows = drawn.mapInArrow(pack, "lang string, counts binary").where("counts is not null").collect()
    rows.sort(key=lambda r: (r.counts, r.lang))
    if not rows:
        return model
    y = np.searchsorted(languages, [r.lang for r in rows])
    kept_out = np.random.default_rng(1).random(len(rows)) < 0.2
    kept_out[np.unique(y, return_index=True)[1]] = False  # one text of each language is trained on at least
    order, n = np.argsort(kept_out, kind="stable"), int((~kept_out).sum())  # so that both parts are slices, not copies
    x, y = np.empty((len(rows), BINS), np.float16), y[order]
    for logs, k in zip(x, order):
        logs[:] = np.frombuffer(zlib.decompress(rows[k].counts), np.float16)
    del rows
    model.weights, model.bias = fit_regression(x[:n], y[:n], len(languages), features=model.features)
    if n < len(x):
        unseen = model.features(x[n:])

        def surprise(temperature):
            model.temperature = temperature
            p = model.probabilities(unseen)
            return -np.log(np.maximum(p[np.arange(len(p)), y[n:]], 1e-12)).sum()

        model.temperature = float(min(np.geomspace(0.05, 5, 60), key=surprise))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``language``: its ``code`` and ``score``, a probability.

    Only the text counts. A null text, or one without a letter, gets the code ``und`` and the
    score 0, as does every text if the model knows no language. A column of the name
    ``language`` is replaced.
    """
    out = docs.withColumn("language", F.lit(None).cast("struct<code: string, score: double>"))
    text_at, language_at = docs.columns.index(text_col), out.columns.index("language")
    names = np.array(model.languages, dtype=object)

    def identify(batches):
        for batch in batches:
            codes, scores = [], []
            for counts, lettered in ngram_counts(batch.column(text_at)):
                known = lettered & bool(len(names))
                p = model.probabilities(model.features(log_counts(counts))) if len(names) else np.zeros((len(counts), 1))
                codes += [names[k] if ok else UNKNOWN for k, ok in zip(p.argmax(axis=1), known)]
                scores += np.where(known, p.max(axis=1), 0).astype(float).tolist()
            language = pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(scores, pa.float64())], ["code", "score"])
            yield batch.set_column(language_at, "language", language)

    return out.mapInArrow(identify, out.schema)


def document_languages(spark, tables: str) -> DataFrame:
    """The language of each of the ``documents``, learned from three quarters of them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_language_model(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", F.col("language.code").alias("lang_pred"), "language.score"
    )
