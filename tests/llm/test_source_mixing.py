"""Mixing: shares, repeatability and the distribution of copies, on made-up rows."""

import math
from collections import Counter

from pyspark.sql import functions as F

from plantrack.llm.source_mixing import mix_sources, source_rates


def docs(spark, sizes):
    rows = [(f"{s}-{i}", s) for s, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "text string, source string")
    return df.withColumn("doc_id", F.xxhash64("text"))


def test_shares_follow_weights(spark):
    df = docs(spark, {"a": 6000, "b": 3000, None: 900, "c": 100, "left out": 50})
    weights = spark.createDataFrame([("a", 0.3), ("b", 0.3), (None, 0.2), ("c", 0.2), ("gone", 0.0)], "source string, weight double")
    got = Counter(r.source for r in mix_sources(df, weights).select("source").collect())
    total = 10_050
    for source, share, size in (("a", 0.3, 6000), ("b", 0.3, 3000), (None, 0.2, 900), ("c", 0.2, 100)):
        rate = share * total / size
        assert abs(got[source] - share * total) < 5 * math.sqrt(rate * size)
    assert "left out" not in got


def test_copies_are_poisson(spark):
    df = docs(spark, {"a": 20_000, "b": 20})
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "source string, weight double")
    rate = {r.source: r.rate for r in source_rates(df, weights).collect()}
    assert abs(rate["a"] - 0.5005) < 1e-9 and abs(rate["b"] - 500.5) < 1e-6
    copies = Counter(r.doc_id for r in mix_sources(df, weights).where("source = 'a'").collect())
    counts = Counter(copies.values())
    for k in (1, 2, 3):
        want = 20_000 * math.exp(-rate["a"]) * rate["a"] ** k / math.factorial(k)
        assert abs(counts[k] - want) < 5 * math.sqrt(want)
    large = Counter(r.doc_id for r in mix_sources(df, weights).where("source = 'b'").collect()).values()
    assert len(large) == 20 and all(abs(n - 500.5) < 6 * math.sqrt(500.5) for n in large)


def test_repeatable_order_and_clashing_columns(spark):
    df = docs(spark, {"a": 200, "b": 40}).withColumns({"copy": F.lit("old"), "rate": F.lit(1)})
    one, two = mix_sources(df).collect(), mix_sources(df.repartition(5)).collect()
    assert sorted(one) == sorted(two) and one[0].asDict().keys() == {"text", "source", "doc_id", "rate", "copy"}
    places = [i for i, r in enumerate(one) if r.source == "b"]
    assert len(places) > 20 and max(places) - min(places) > len(one) // 2
    assert sorted(mix_sources(df, seed=1).collect()) != sorted(one)
    assert mix_sources(df.limit(0)).collect() == []
    nulls = spark.createDataFrame([(None, None, None)] * 3, "doc_id long, source string, text string")
    assert len(mix_sources(nulls).collect()) % 3 == 0
