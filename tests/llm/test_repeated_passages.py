"""Repeated passages against a search of every 50-byte string. All texts are made up."""

import random

import numpy as np

from plantrack.llm.repeated_passages import cut_repeated_passages, refined_buckets


def expected(rows):
    first = {}
    data = [(i, (t or "").encode()) for i, t in rows]
    for i, d in data:
        for k in range(len(d) - 49 if i is not None else 0):
            first[d[k : k + 50]] = min(first.get(d[k : k + 50], i), i)
    out = []
    for i, d in data:
        gone = [False] * len(d)
        for k in range(len(d) - 49 if i is not None else 0):
            if first[d[k : k + 50]] < i:
                gone[k : k + 50] = [True] * 50
        edges = [k for k in range(len(d) + 1) if (gone[k] if k < len(d) else False) != (gone[k - 1] if k else False)]
        kept = bytes(x for x, g in zip(d, gone) if not g)
        out.append((i, len(d), tuple(zip(edges[::2], edges[1::2])), kept))
    return out


def texts():
    rng = random.Random(2)
    some = lambda n: "".join(rng.choice("abcdé fgh\n") for _ in range(n))
    base = [some(n) for n in (49, 50, 51, 200, 900, 4000)]
    rows = [None, "", "a" * 49, "a" * 50, "a" * 300, "ab" * 90, "a" * 120 + "b" + "a" * 70]
    for _ in range(60):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            source = rng.choice(base)
            a = rng.randrange(len(source))
            parts += [some(rng.randrange(30)), source[a : a + rng.randrange(20, 400)]]
        rows.append("".join(parts))
    ids = rng.sample(range(-30, 500), len(rows))
    return [*zip(ids, rows), (ids[9], base[4]), (ids[9], base[4]), (None, base[4]), (None, None)]


def test_cuts_equal_a_search_of_every_string(spark):
    rows = texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = [(r[0], r[1], tuple(map(tuple, r[2])), bytes(r[3])) for r in cut_repeated_passages(docs).collect()]
    assert sorted(got, key=repr) == sorted(expected(rows), key=repr)


def test_no_documents(spark):
    assert cut_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_refined_buckets_tell_strings_apart():
    data = np.random.default_rng(0).integers(97, 99, 3000).astype(np.uint8)
    wanted = np.arange(0, 2900, 3)
    got = refined_buckets(data, 13, wanted).tolist()
    strings = [data[i : i + 13].tobytes() for i in wanted]
    assert len(set(zip(got, strings))) == len(set(got)) == len(set(strings)) < len(strings)
