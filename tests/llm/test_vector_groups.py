"""Groups of similar vectors against comparing every pair. All vectors are made up."""

import numpy as np
import pytest

from plantrack.llm import vector_groups
from plantrack.llm.vector_groups import similar_vector_groups


def sample():
    rng = np.random.default_rng(5)
    x = list(rng.normal(size=(300, 24)))
    for k in range(6):
        x += [x[k] * rng.uniform(0.1, 9) + rng.normal(size=24) * rng.uniform(0, 0.6) for _ in range(60)]
    x += [x[9]] * 40
    for size in (1, 2, 3):
        x += list(rng.normal(size=(15, size)))
    rows = [(int(i) - 100, [float(np.float32(v)) for v in vector]) for i, vector in zip(rng.permutation(len(x)), x)]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] + [1.0] * 23]
    return [*rows, *((5000 + i, v) for i, v in enumerate(odd * 2)), (None, rows[0][1])]


def expected(rows, cosine):
    unit = {}
    for i, v in rows:
        x = np.array([np.nan if c is None else c for c in v or ()], float)
        if i is not None and len(x) and np.isfinite(x).all() and x.any():
            unit[i] = x / np.linalg.norm(x)
    links = {i: [j for j in unit if j != i and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= cosine] for i in unit}
    root = {i: i for i, _ in rows}
    for start in sorted(unit):
        stack = [start] if root[start] == start else []
        while stack:
            for j in links[stack.pop()]:
                if root[j] > start:
                    root[j] = start
                    stack.append(j)
    return {(i, len(links.get(i, ())), root[i], i is not None and root[i] == i) for i, _ in rows}


@pytest.mark.parametrize("cosine, part", [(0.9, 4096), (0.8, 50)])
def test_groups_equal_comparing_every_pair(spark, monkeypatch, cosine, part):
    monkeypatch.setattr(vector_groups, "PART", part)
    rows = sample()
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    got = similar_vector_groups(df, cosine).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == expected(rows, cosine)


def test_no_vectors(spark):
    assert similar_vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []


def test_vectors_are_not_shuffled_for_each_comparison(spark, monkeypatch):
    """What is kept on disk must grow with the vectors, not with the pairs of them that are compared."""
    monkeypatch.setattr(vector_groups, "PART", 50)
    x = np.random.default_rng(1).normal(size=(1000, 8))
    classes = spark.createDataFrame([(i, 1, v.tolist()) for i, v in enumerate(x)], "first long, copies long, vector array<float>")
    tiles = vector_groups._tiles(classes, 0.9).localCheckpoint()
    held = [i for row in tiles.collect() for i in row.id]
    assert sorted(held) == list(range(1000)) and tiles.count() > 10
    plan = vector_groups._links(tiles, 0.9)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.replace("BroadcastExchange", "")
