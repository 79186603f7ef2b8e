"""Near words and their forms against comparing every pair, on made-up words."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from plantrack.llm.spelling import neighbour_hashes, reduced_hashes, spelling_variants, text_words


def _near(a: str, b: str) -> bool:
    """One letter added, missing or replaced."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(a == b[:k] + b[k + 1 :] for k in range(len(b)))


def _expected(words):
    counts = {w: n for w, n in Counter(w for w in words if w is not None).items() if len(w) >= 5 and n >= 3}
    found = {}
    for word, n in counts.items():
        near = sorted((-counts[w], w) for w in counts if _near(word, w))
        best = near[0] if near and -near[0][0] >= 2 * n else (None, None)
        found[word] = (best[1], n, len(near), -best[0] if best[0] else None)
    rows = []
    for word, (form, n, n_near, form_n) in found.items():
        root = word
        while found[root][0] is not None:
            root = found[root][0]
        rows.append((word, form, root, n, n_near, form_n))
    return sorted(rows)


@settings(max_examples=200, deadline=None)
@given(st.text("abcdé", min_size=1, max_size=9), st.integers(0, 9), st.sampled_from("abcdéz"), st.sampled_from(["add", "drop", "replace"]))
def test_a_reduced_word_meets_every_near_word(word, at, letter, edit):
    at %= len(word)
    other = word[:at] + ("" if edit == "drop" else letter) + word[at + (edit != "add") :]
    every = np.concatenate([near for _, near in neighbour_hashes([word])]).tolist()
    listed = set(every)
    assert len(every) == len(listed)
    if other:
        assert reduced_hashes([other])[0] in listed


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    stems = ["".join(rng.choices("aeiourst", k=rng.randint(4, 8))) for _ in range(60)] + ["é" * 5, "é" * 6, "x" * 3000, "x" * 2999 + "y"]
    words = []
    for stem in stems:
        for _ in range(rng.randint(1, 4)):
            at = rng.randrange(len(stem) + 1)
            variant = stem[:at] + rng.choice(["", "a", "ß", "e"]) + stem[at + rng.randint(0, 1) :]
            words += [variant] * rng.randint(1, 40)
        words += [stem] * rng.choice([2, 3, 6, 50, 100])
    # A chain of ever commoner forms, and two equally common ones.
    words += ["kette"] * 3 + ["ketten"] * 6 + ["kettens"] * 12 + ["kettensa"] * 24 + ["kettensau"] * 48 + ["wolke"] * 3 + ["wolken"] * 9 + ["wolkes"] * 9
    words += [None, None, None, "", ""]
    rng.shuffle(words)
    table = spark.createDataFrame([(w, "x", 1) for w in words], "word string, root string, n int")
    got = sorted(tuple(r) for r in spelling_variants(table).collect())
    assert got == _expected(words)
    assert dict((r[0], r[2]) for r in got)["kette"] == "kettensau"
    assert got == sorted(tuple(r) for r in spelling_variants(table, symbols=2).collect())


def test_words_of_texts(spark):
    texts = spark.createDataFrame([(1, "Ein ÉCOLE-Haus, ein×mal 2x"), (2, None), (3, ""), (4, "12 34")], "word int, text string")
    assert [r.word for r in text_words(texts).collect()] == ["ein", "École", "haus", "ein×mal", "x"]


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []
