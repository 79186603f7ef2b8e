"""Structured Streaming jobs over arriving exports and follow-up sheets.

Each job reads a landing folder as a file stream with a declared schema, keeps its progress
in a checkpoint folder, and writes in a way that a replayed micro-batch replaces rather
than repeats: the file sink's commit log, or per-batch and per-day partition overwrites.
All of them accept exports that arrive days late; none uses a watermark that would drop them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantrack import sinks
from plantrack.functions import map_exact
from plantrack.operators import closures as C
from plantrack.runtime import path_exists
from plantrack.schemas import BACKLOG_SNAPSHOTS, CLOSURE_COLUMNS, FOLLOW_UPS, PORTFOLIO_MAP

_SNAPSHOT_COLUMNS = [f.name for f in BACKLOG_SNAPSHOTS.fields]
_ONE_DAY = dt.timedelta(days=1)


def _file_stream(spark: SparkSession, landing: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def ingest_snapshots(
    spark: SparkSession,
    landing: str,
    table_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append every arriving export row once to a table partitioned by ``snapshot_date``.

    The Parquet file sink records each committed batch in the table's metadata log, so a
    restarted query neither rewrites a committed batch nor loses an uncommitted one, and
    readers of the table only see committed files. Repeated source rows stay repeated.
    Runs until the landing folder is drained (available-now trigger), then returns the table.
    """
    query = (
        _file_stream(spark, landing, BACKLOG_SNAPSHOTS, max_files_per_trigger)
        .writeStream.format("parquet")
        .partitionBy("snapshot_date")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(table_root)
    )
    query.awaitTermination()
    return spark.read.schema(BACKLOG_SNAPSHOTS).parquet(table_root).select(*_SNAPSHOT_COLUMNS)


def _closure_batch_writer(spark: SparkSession, staged_root: str, out_root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # 1. Stage the batch under its own id: a replay of this id overwrites, never appends.
        (
            batch.drop("loaded_at")  # closures do not depend on it
            .withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("compression", "zstd")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("snapshot_date", "batch_id")
            .parquet(staged_root)
        )
        # 2. Export days touched by the batch (bounded by the calendar; one column of its
        #    files) and the plan days they affect: a day's own comparison and the previous
        #    day's. Only those days' folders are listed, however many days are staged.
        dated = batch.where("snapshot_date is not null").select("snapshot_date").distinct()
        touched = [r.snapshot_date for r in dated.collect()]
        if not touched:
            return
        affected = sorted({d for t in touched for d in (t, t - _ONE_DAY)})
        wanted = [F.lit(d) for d in affected]
        compared = sorted({d for a in affected for d in (a, a + _ONE_DAY)})
        folders = [sinks.day_partition_path(staged_root, "snapshot_date", d) for d in compared]
        staged = spark.read.schema(BACKLOG_SNAPSHOTS).option("basePath", staged_root)
        snaps = staged.parquet(*(f for f in folders if path_exists(spark, f))).drop("loaded_at")
        ready = [r.plan_day for r in C.plan_days(snaps).where(F.col("plan_day").isin(wanted)).collect()]
        if not ready:
            return
        closures = (
            C.detect_closures_all_days(snaps).where(F.col("closed_on").isin([F.lit(d) for d in ready])).persist()
        )
        try:
            # 3. Replace the affected days' partitions; a day left without closures is emptied.
            sinks.write_days(closures, out_root, "closed_on")
            with_rows = {r.closed_on for r in closures.select("closed_on").distinct().collect()}
            for day in ready:
                if day not in with_rows:
                    sinks.write_day_partition(closures, out_root, "closed_on", day)
        finally:
            closures.unpersist()

    return write


def detect_closures_stream(
    spark: SparkSession,
    landing: str,
    state_root: str,
    out_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = 1,
) -> DataFrame:
    """Detect request closures as exports arrive, late exports included.

    Arriving rows are staged in a table partitioned by export day and batch id. After each
    batch, every plan day whose comparison could have changed (the touched export days and
    the days before them) is recomputed from the staged rows, if both of its exports are
    present, and its partition of the closure table is replaced. The final table equals
    the closures of every plan day computed in one batch job.
    """
    staged_root = f"{state_root.rstrip('/')}/snapshots"
    query = (
        _file_stream(spark, landing, BACKLOG_SNAPSHOTS, max_files_per_trigger)
        .writeStream.foreachBatch(_closure_batch_writer(spark, staged_root, out_root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    schema = C.detect_closures_all_days(spark.createDataFrame([], BACKLOG_SNAPSHOTS)).schema
    return spark.read.schema(schema).option("basePath", out_root).parquet(out_root).select(*CLOSURE_COLUMNS)


def followup_volume_stream(
    spark: SparkSession,
    landing: str,
    out_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running follow-up counts per day and mapped portfolio as sheets arrive, in any order.

    A stateful streaming aggregation keeps one count per (day, portfolio) in the state store
    (bounded by days x portfolios, not by rows) with no watermark, so no late row is
    dropped. Each batch rewrites the small count table from the complete state, keyed by day
    and portfolio; the checkpoint makes a restart resume without losing or recounting rows.
    """
    counts = (
        _file_stream(spark, landing, FOLLOW_UPS, max_files_per_trigger)
        .groupBy("followup_day", map_exact("portfolio", PORTFOLIO_MAP).alias("portfolio"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("followup_day").parquet(out_root)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(out_root).select("followup_day", "portfolio", "rows")

