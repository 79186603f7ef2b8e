"""Language identification: held-out accuracy, and odd rows made up for the test."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from plantrack.llm.language_id import document_languages, fit_regression, identify_languages, ngram_counts, softmax, train_language_model


@pytest.fixture(scope="module")
def scored(spark):
    tables = f"{data_root()}/sf0.01"
    got = document_languages(spark, tables).cache()
    return got.join(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang"), "doc_id")


def test_held_out_accuracy_and_calibration(scored):
    rows = scored.where("held_out").collect()
    right = np.array([r.lang == r.lang_pred for r in rows])
    assert len(rows) > 150 and right.mean() > 0.97
    assert abs(right.mean() - np.mean([r.score for r in rows])) < 0.05


def test_odd_rows(spark):
    made = [("the cat and the dog", "en")] * 5 + [("die Katze und der Hund", "de")] * 5 + [(None, "en"), ("x", None), ("...", "de")]
    docs = spark.createDataFrame(made, "text string, lang string").withColumn("language", F.lit(1))
    model = train_language_model(docs)
    assert model.languages == ["de", "en"]
    texts = [None, "", "123 !", "der Hund", "THE DOG", "the cat " * 200_000]
    got = identify_languages(spark.createDataFrame([(t,) for t in texts], "text string"), model).collect()
    assert [r.language.code for r in got] == ["und", "und", "und", "de", "en", "en"]
    assert all(0 <= r.language.score <= 1 for r in got)
    assert identify_languages(docs, train_language_model(docs.limit(0))).first().language.code == "und"
    assert identify_languages(docs.limit(0), model).collect() == []


def test_copies_neither_displace_nor_swell_the_sample(spark, monkeypatch):
    trained = []

    def fit(x, y, *args, **kwargs):
        trained.append(np.bincount(y))
        return fit_regression(x, y, *args, **kwargs)

    monkeypatch.setattr("plantrack.llm.language_id.fit_regression", fit)
    words = [chr(97 + k // 8) + chr(105 + k % 8) for k in range(60)]
    english, german = [f"the cat and the {w}" for w in words], [f"die Katze und der {w}" for w in words]
    made = [(t, "en") for t in english + ["all of this is copied"] * 3_000] + [(t, "de") for t in german]
    train_language_model(spark.createDataFrame(made, "text string, lang string"), sample=1_000)
    assert all(35 < n <= 61 for n in trained[0])


def test_every_language_is_learned(spark):
    docs = spark.range(201).selectExpr("concat('word ', translate(id, '0123456789', 'abcdefghij')) as text", "concat('l', id) as lang")
    assert len(train_language_model(docs).languages) == 201


def test_long_texts_are_trained_on_their_full_counts(spark, monkeypatch):
    trained = []

    def fit(x, y, classes, features):
        trained.append((features(x), features.__self__.rarity))
        return fit_regression(x, y, classes, features=features)

    monkeypatch.setattr("plantrack.llm.language_id.fit_regression", fit)
    text = "the cat and " * 2_000 + "a quick brown fox"
    train_language_model(spark.createDataFrame([(text, "en")], "text string, lang string"))
    (got, rarity), = trained
    want = np.log1p(next(ngram_counts(pa.array([text])))[0]) * rarity
    assert np.abs(got - want / np.linalg.norm(want)).max() < 1e-3


def test_regression_keeps_useless_weights_at_zero():
    rng = np.random.default_rng(0)
    y = rng.integers(0, 3, 600)
    x = np.hstack([np.eye(3)[y] + rng.normal(0, 0.1, (600, 3)), rng.normal(0, 0.01, (600, 20))]).astype(np.float32)
    weights, bias = fit_regression(x, y, 3, l1=1.0)
    assert (softmax(x @ weights + bias).argmax(1) == y).mean() > 0.99
    assert (weights[3:] == 0).mean() > 0.9
