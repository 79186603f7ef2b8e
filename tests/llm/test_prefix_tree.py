"""The prefix tree against conversations put together and compared in plain Python, on made-up turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from plantrack.llm.prefix_tree import _joined_ranges, _measured, prefix_tree, tree_summary

TURNS = "conv_id long, turn int, role string, text string, depth string"
FORKS = "conv_id long, base_id long, head int"


def _expected(turns, forks):
    own = defaultdict(list)
    for conv, turn, role, text in turns:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(rows)] for c, rows in own.items()}
    built = {c: own.get(base, [])[:head] + own.get(c, [])[head:] for c, base, head in forks}
    members = defaultdict(list)
    for conv, path in built.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(built[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(convs), len(node), parent, len(convs), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def _made_up(seed):
    rng = random.Random(seed)
    turns = []
    for conv in range(-3, 60):
        if conv % 11 == 7:
            continue
        copied = random.Random(conv % 4)
        for turn in range(copied.randint(0, 7)):
            turns.append((conv, turn if rng.random() > 0.1 else None, copied.choice(["user", "assistant", None]), copied.choice(["", None, "ja", "nein", "é" * 40])))
    turns += turns[:9] + [(5, n, "user", f"{n % 3}") for n in range(300)] + [(10, n, "user", f"{n % 3}") for n in range(301)]
    ids = sorted({t[0] for t in turns}) + [1000, 1001]
    return turns, [(c, rng.choice(ids + [77777]), rng.choice([0, 1, 2, 5, 8, 200])) for c in ids]


@pytest.mark.parametrize("seed", [1, 2])
def test_tree_equals_conversations_put_together(spark, seed):
    turns, forks = _made_up(seed)
    frame = spark.createDataFrame([(*t, "x") for t in turns] + [(None, 1, "user", "lost", "x")], TURNS)
    got = tree_summary(frame, spark.createDataFrame(forks, FORKS)).collect()
    assert sorted(map(tuple, got), key=repr) == _expected(turns, forks)


def test_colliding_fingerprints_are_told_apart(spark):
    """With the multiplier 1, turns in another order have the same fingerprint."""
    turns = [(1, 1, "user", "a"), (1, 2, "user", "b"), (2, 1, "user", "b"), (2, 2, "user", "a"), (3, 1, "user", "a")]
    frame = spark.createDataFrame([(*t, None) for t in turns], TURNS)
    tree, ends = prefix_tree(frame, spark.createDataFrame([(c, c, 0) for c in (1, 2, 3)], FORKS), multiplier=1)
    assert sorted((r.depth, r.conv_id, r.n_convs) for r in tree.collect()) == [(0, 1, 3), (1, 1, 2), (1, 2, 1), (2, 1, 1), (2, 2, 1)]
    assert ends.count() == 3


def test_a_long_conversation_is_measured_by_several_tasks(spark):
    rows = [(7, n, "user", str(n), None) for n in range(5000)] + [(8, 0, "user", "0", None)]
    turns = spark.createDataFrame(rows, TURNS).select("conv_id", "turn", "role", "text")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        measured = _measured(turns, 3).persist()
        assert measured.where("conv_id = 7").select("part").distinct().count() > 2
        got = _joined_ranges(measured, 3).where("conv_id = 7").orderBy("place").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [r.place for r in got] == list(range(1, 5001)) and got[-1].upto == sum(len(str(n)) for n in range(5000))
    product = 0
    for r in got:
        product = (product * 3 + r.turn_a) % (1 << 64)
        assert np.int64(r.fingerprint).view(np.uint64) == product


def test_no_conversations(spark):
    assert tree_summary(spark.createDataFrame([], TURNS), spark.createDataFrame([], FORKS)).collect() == []
