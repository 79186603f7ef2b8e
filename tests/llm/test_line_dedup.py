"""Shared lines dropped, against a plain count. All texts are made up."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from plantrack.llm import line_dedup
from plantrack.llm.cuckoo import CuckooFilter
from plantrack.llm.line_dedup import LineIndex, document_lines, without_shared_lines
from plantrack.runtime import scratch_folder


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))


def expected(rows):
    held = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= 20:
                held[key(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        left = [x for x in lines if i is None or len(held[key(x)]) < 3 or i == max(held[key(x)])]
        out.append((i, text and "\n".join(left), len(lines), len(lines) - len(left)))
    return sorted(out, key=repr)


def rows(n=150):
    rng = random.Random(4)
    lines = [f"{'É' if k % 3 else 'Common'} line number {k} of the pool" for k in range(40)]
    lines += ["short", "", " ", "exactly 20 letters!!", "19 letters are not!", "\xa0 keeps odd spaces here"]
    made = [(7 * i % n, "\n".join(rng.choice(["", " ", "\t"]) + (x.upper() if rng.random() < 0.2 else x) + rng.choice(["", "\r"])
             for x in rng.choices(lines, k=rng.randrange(1, 9)))) for i in range(n)]
    return [*made, (500, None), (501, ""), (None, made[0][1]), made[3]]


def result(df):
    return sorted(((r.doc_id, r.text, r.lines.total, r.lines.dropped) for r in df.collect()), key=repr)


@pytest.mark.parametrize("common", [1, 20, 100_000])
def test_lines_equal_a_plain_count(spark, monkeypatch, common):
    """Whether no line, some lines or every line counts as a very common one."""
    monkeypatch.setattr(line_dedup, "COMMON", common)
    docs = spark.createDataFrame(rows(), "doc_id long, text string").repartition(3)
    assert result(without_shared_lines(docs, 40)) == expected(rows())


def test_report_of_documents(spark, tmp_path):
    made = [*rows(), (600, "A long line of a long text.\n" * 50_000)]
    spark.createDataFrame(made, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = [(r.doc_id, r.n_lines, r.n_dropped, r.kept_sha256) for r in document_lines(spark, str(tmp_path)).collect()]
    want = [(i, n, dropped, hashlib.sha256((text or "").encode()).hexdigest()) for i, text, n, dropped in expected(made)]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_deletion_undoes_addition(spark):
    made = [r for r in rows(60) if r[0] is not None][:-1]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    named = docs.withColumnRenamed("doc_id", "id")
    index = LineIndex(spark, scratch_folder(spark, "test-index"), 2)
    index.add(named.where("id < 30"))
    index.add(named.where("id >= 30"))
    assert result(index.drop_shared_lines(docs)) == expected(made)
    index.delete(named.where("id >= 30"))
    early = [r for r in made if r[0] < 30]
    assert result(index.drop_shared_lines(docs.where("doc_id < 30"))) == expected(early)


def test_no_documents_and_clashing_columns(spark):
    docs = spark.createDataFrame([("a", 1, 5, "x")], "text string, doc_id int, id int, lines string")
    assert without_shared_lines(docs).first().asDict(True) == {
        "text": "a", "doc_id": 1, "id": 5, "lines": {"total": 1, "dropped": 0}
    }
    assert without_shared_lines(docs.limit(0)).collect() == []


def test_filter_forgets_what_is_deleted():
    keys = np.random.default_rng(0).integers(-(1 << 62), 1 << 62, 40_000)
    filter = CuckooFilter()
    filter.insert(keys[:30_000])
    filter = CuckooFilter(filter.to_bytes())
    assert filter.contains(keys[:30_000]).all()
    assert filter.contains(keys[30_000:]).mean() < 0.001
    filter.delete(keys[:20_000])
    assert filter.contains(keys[20_000:30_000]).all()
    assert filter.contains(keys[:20_000]).mean() < 0.001
