"""Prepare a corpus for training: five stages, each on what the one before has kept.

``documents`` has the columns doc_id, text, lang, source and n_chars. Between stages the
documents are written as Parquet to the folder named by ``spark.checkpoint.dir``, so a lost
executor never sends the work back by more than one stage.
"""

from __future__ import annotations

from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantrack.llm.decontamination import mark_test_passages
from plantrack.llm.language_id import UNKNOWN, identify_languages, train_language_model
from plantrack.llm.line_dedup import without_shared_lines
from plantrack.llm.shingle_join import similar_text_groups
from plantrack.llm.source_mixing import mix_sources
from plantrack.runtime import scratch_folder, written_table

#: Texts whose most likely language is less likely than this are no language's prose.
LEAST_SCORE = 0.5
#: Benchmark items of fewer words also occur by chance.
PHRASE_WORDS = 10
#: Documents that travel to a Python worker at once. Texts are long; Spark's usual 10,000 of them take much memory.
BATCH_DOCUMENTS = 1_000


def in_small_batches(stage):
    """Let a stage's Python workers get few documents at a time. The session keeps the setting."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_DOCUMENTS)
        return stage(spark, docs, tables)

    return run_stage


@in_small_batches
def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose text is recognisably in one of the corpus's languages."""
    known = identify_languages(docs, train_language_model(docs))
    return known.where((F.col("language.code") != UNKNOWN) & (F.col("language.score") >= LEAST_SCORE)).drop("language")


@in_small_batches
def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without lines that three or more of them share; emptied ones go."""
    left = without_shared_lines(docs).where("lines.dropped = 0 or trim(text) != ''").drop("lines")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


@in_small_batches
def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The first document of each group of similar ones; those without an id stay."""
    groups = similar_text_groups(docs.select("doc_id", "text"), shingle_words=5, percent=80)
    others = groups.where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


@in_small_batches
def drop_test_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item and do not mostly consist of a short one."""
    items = spark.read.parquet(f"{tables}/benchmark.parquet")
    n_words = F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    left = mark_test_passages(docs, items.where(n_words >= PHRASE_WORDS), PHRASE_WORDS).where(F.size("test_passages.spans") == 0)
    # Written in between, as two searches in one task would keep twice as many Python workers.
    left = written_table(left.drop("test_passages"), scratch_folder(spark, "without-passages"))
    marked = mark_test_passages(left, items.where(n_words < PHRASE_WORDS), PHRASE_WORDS)
    mostly = F.exists("test_passages.spans", lambda s: 2 * (s.end_word - s.first_word) > F.col("test_passages.n_words"))
    return marked.where(~mostly).drop("test_passages")


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents repeated so that each source weighs the square root of its size, in random order."""
    return mix_sources(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_shared_lines),
    ("similar documents", keep_one_of_similar),
    ("benchmark decontamination", drop_test_passages),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages applied to ``documents`` in the folder ``tables``."""
    folder = scratch_folder(spark, "corpus")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        docs = written_table(stage(spark, docs, tables), f"{folder}/{number}")
    return STAGES[-1][1](spark, docs, tables)
