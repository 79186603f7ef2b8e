"""Stages of the corpus pipeline. All texts are made up."""

from corpus_pipeline import drop_test_passages


def test_short_benchmark_items_only_drop_documents_that_consist_of_them(spark, tmp_path):
    long = "one two three four five six seven eight nine ten eleven"
    items = [("a", "Yes"), ("b", "in Paris"), ("c", long), ("d", None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = ["yes, we met in Paris last year", "In Paris!", "yes", f"so {long[4:]} and much more " + "text " * 50, "other", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.doc_id for r in drop_test_passages(spark, docs, str(tmp_path)).collect()) == [0, 4, 5]
