"""Archives written and read back. All pages are made up for the test."""

import base64
import hashlib
import random

import pytest

from plantrack.llm.web_archive import DICTIONARY_FRAME, read_archives, write_archives


def sample():
    rng = random.Random(1)
    body = lambda: "<p>" + " ".join(rng.choice(["eins", "zwei", "drei\r\n", "WARC/1.1"]) for _ in range(rng.randrange(200)))
    rows = [(i, f"http://a.example/{i}", body()) for i in range(300)]
    rows += [(400 + i, None, rows[i][2]) for i in range(20)] + [(7000, "http://b.example/\r\nx: y", rows[0][2])]
    return [*rows, (900, "u", None), (901, "u", ""), (-3, "u", "é" * 300_000), rows[5]]


@pytest.mark.parametrize("shortest", [0, 1])
def test_records_read_back(spark, tmp_path, shortest):
    rows = sample()
    folder = f"{tmp_path}/archive"
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder, shortest_revisit=shortest)
    largest = {}
    for i, _, html in rows:
        largest[html or ""] = max(i, largest.get(html or "", i))
    want = []
    for i, _, html in rows:
        data = (html or "").encode()
        first = largest[html or ""] if len(data) >= shortest else i
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.append((i, len(data), digest, *(("response", None, data) if first == i else ("revisit", first, None))))
    got = [(*r[:5], r.payload and bytes(r.payload) if r.payload != b"" else b"") for r in read_archives(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    heads = [int.from_bytes(p.read_bytes()[:4], "little") for p in (tmp_path / "archive").glob("*.warc.zst")]
    assert DICTIONARY_FRAME in heads


def test_no_pages_and_pages_without_an_id(spark, tmp_path):
    pages = spark.createDataFrame([(None, None, "x"), (None, "u", "y"), (1, "u", "y")], "page_id long, url string, html string")
    write_archives(pages, f"{tmp_path}/a")
    got = {(r.page_id, r.record_type, r.refers_to) for r in read_archives(spark, f"{tmp_path}/a").collect()}
    assert got == {(None, "response", None), (None, "revisit", 1), (1, "response", None)}
    write_archives(pages.limit(0), f"{tmp_path}/b")
    assert read_archives(spark, f"{tmp_path}/b").collect() == []


@pytest.mark.parametrize("pages", [1, 2])
def test_small_archives_have_a_dictionary(spark, tmp_path, pages):
    rows = [(i, "u", f"page {i}") for i in range(pages)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/a")
    files = [p.read_bytes() for p in (tmp_path / "a").glob("*.warc.zst")]
    assert files and all(int.from_bytes(f[:4], "little") == DICTIONARY_FRAME for f in files if f)
    assert sorted(bytes(r.payload) for r in read_archives(spark, f"{tmp_path}/a").collect()) == [r[2].encode() for r in rows]
