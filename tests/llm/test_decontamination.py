"""Benchmark passages found in texts against a plain search. All texts are made up."""

import hashlib
import random
import re

import numpy as np
import pytest

from plantrack.llm import decontamination
from plantrack.llm.fm_index import FmIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, size=10):
    have, hit, ids = words(text), set(), set()
    for item, item_text in items:
        w = words(item_text)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            phrase = w[i : i + size]
            for k in range(len(have) - len(phrase) + 1):
                if have[k : k + len(phrase)] == phrase:
                    hit |= set(range(k, k + len(phrase)))
                    ids.add(str(item))
    return len(have), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hit)


def sample():
    rng = random.Random(3)
    vocabulary = "the of é 12 a ß Ünd and x-y Zed it's".split()
    some = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(i, " ".join(some(n))) for i, n in enumerate([40, 25, 10, 9, 11, 30])]
    items += [(20, "only"), (21, "two Words"), (22, ""), (23, None), (24, items[0][1]), (3, "same id again")]
    docs = [None, "", "...", "Only", "two, words! two words only", "same id", "same; ID\nagain"]
    for _ in range(60):
        w = some(rng.randrange(1, 80))
        for _ in range(rng.randrange(3)):
            source = (items[rng.randrange(6)][1]).split()
            a = rng.randrange(len(source))
            k = rng.randrange(len(w))
            w[k:k] = source[a : a + rng.randrange(5, 30)]
        docs.append(", ".join(w).upper() if rng.random() < 0.2 else " ".join(w))
    return list(enumerate(docs)), items


@pytest.mark.parametrize("block", [100_000, 20])
def test_passages_equal_plain_search(spark, tmp_path, monkeypatch, block):
    docs, items = sample()
    spark.createDataFrame(docs, "doc_id long, text string").repartition(2).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    mark = decontamination.mark_test_passages
    monkeypatch.setattr(decontamination, "mark_test_passages", lambda d, b: mark(d, b, block=block))
    got = decontamination.document_test_passages(spark, str(tmp_path)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == {i: expected(t, items) for i, t in docs}


def test_byte_spans_cut_out_the_passage(spark):
    docs = spark.createDataFrame([("É: x, One two THREE. y", 1, "old")], "text string, id int, test_passages string")
    items = spark.createDataFrame([("q", "one two three")], "item_id string, text string")
    row = decontamination.mark_test_passages(docs, items).first()
    (span,) = row.test_passages.spans
    assert row.text.encode()[span.first_byte : span.end_byte] == b"One two THREE"
    assert (span.first_word, span.end_word, row.id) == (2, 5, 1)


def test_empty_benchmark_and_no_documents(spark):
    docs = spark.createDataFrame([("a b",)], "text string")
    none = spark.createDataFrame([], "item_id string, text string")
    assert decontamination.mark_test_passages(docs, none).first().test_passages.spans == []
    assert decontamination.mark_test_passages(docs.limit(0), none).collect() == []


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    text = rng.integers(0, 4, 3000)
    text[-1] = 0
    phrases = rng.integers(1, 4, (50, 6))
    lengths = rng.integers(1, 7, 50)
    phrase, at = FmIndex(text, 3).find(phrases, lengths)
    want = {
        (p, i) for p in range(50) for i in range(len(text) - lengths[p] + 1)
        if (text[i : i + lengths[p]] == phrases[p, : lengths[p]]).all()
    }
    assert sorted(zip(phrase.tolist(), at.tolist())) == sorted(want)
