"""Groups of similar texts against a comparison of every pair. All texts are made up."""

import random
import re

import pytest

from plantrack.llm.shingle_join import similar_text_groups


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def expected(rows, size, percent):
    sets = {i: shingle_set(t, size) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {(i, len(sets[i]), find(i)) for i in ids}


def texts():
    rng = random.Random(5)
    word = lambda: rng.choice("ab cd é f the of on Zu x\x00y 12".split()) + rng.choice(["", "q", "r", "st", "u"])
    rows = [None, "", " \n\t", "One", "one", "one two", "ONE  two\n", "a b c d e", "a b c d e f"]
    for n in (12, 40, 90, 300, 2500):
        base = [word() for _ in range(n)]
        for changes in [0, 0, 1, 1, 2, 3, *range(n // 60, n // 12, max(1, n // 60))]:
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy[rng.randrange(3) :]))
        rows.append(" ".join(base[: n // 2] + [word() for _ in range(n // 2)]))
    return [(7 * i % 1000 - 20, t) for i, t in enumerate(rows)]


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_groups_equal_comparing_every_pair(spark, size, percent):
    rows = texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = similar_text_groups(docs, size, percent).collect()
    assert {tuple(r) for r in got} == expected(rows, size, percent)
    assert len(got) == len(rows)


def test_a_large_family_around_the_threshold(spark):
    """Copies of one text, each with changes of its own: most pairs are just not similar, a few are."""
    rng = random.Random(8)
    base = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    rows = []
    for k in range(150):
        copy = list(base)
        for at in rng.sample(range(400), 11 + k % 7):
            copy[at] = f"v{rng.randrange(10**6)}"
        rows.append((k, " ".join(copy)))
    for k in range(0, 150, 15):  # closer relatives of some
        rows.append((1000 + k, rows[k][1].replace("w1", "u1", 3)))
    wanted = expected(rows, 5, 80)
    assert 50 < len({root for _, _, root in wanted}) < 160
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert {tuple(r) for r in similar_text_groups(docs, 5, 80).collect()} == wanted


def test_missing_ids_repeated_rows_and_no_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text), (3, None)], "doc_id long, text string")
    got = sorted(similar_text_groups(docs).collect(), key=str)
    assert [tuple(r) for r in got] == [(1, 26, 1), (1, 26, 1), (2, 26, 1), (3, 0, 3), (None, 26, None)]
    assert similar_text_groups(docs.limit(0)).collect() == []


@pytest.mark.parametrize("percent, groups", [(40, [0, 0, 0, 3]), (100, [0, 1, 0, 3])])
def test_sets_of_very_different_sizes_and_equal_sets(spark, percent, groups):
    words = [f"w{k}" for k in range(160)]
    texts = [" ".join(words[:64]), " ".join(words), " ".join(words[63::-1]), "something else"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = similar_text_groups(docs, 1, percent).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == groups
