"""Every case's current state, kept up to date while backlog exports arrive in any order.

Beside the table of states lies the history that it follows from: for each line of a case and each
phase, the runs of days in which the exports had it. Lines stay as they are for days or weeks, so
the history has far fewer rows than the exports. Each batch adds its rows to it, and an export that
loads late simply fills in its day. The days that have an export at all are kept too: a case that
is gone leaves the backlog, and a request that vanished counts as closed, when another case's rows
show that the next export has come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantrack.functions import is_exactly
from plantrack.operators.closures import ALL_CLOSURES_CTE
from plantrack.runtime import path_exists, written_table
from plantrack.schemas import BACKLOG_SNAPSHOTS, REQUEST_PHASE, SNAPSHOT_KEY

#: Days count from 1970-01-01.
_RUNS = "case_id bigint, entered_at timestamp_ntz, claim_no bigint, phase string, first int, last int"

STATE_COLUMNS = ("case_id", "last_day", "state", "state_since", "in_backlog", "last_closed_on")


def _with_start(runs: DataFrame, *by: str) -> DataFrame:
    """``runs`` with the day since which the runs of the same ``by`` have no gap (column ``start``)."""
    order = Window.partitionBy(*by).orderBy("first")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = runs.withColumn("start", F.when(before.isNull() | (F.col("first") > before + 1), F.col("first")))
    return starts.withColumn("start", F.max("start").over(order))


def _joined(runs: DataFrame) -> DataFrame:
    """Runs of equal lines that touch or overlap, as one run each; repeated rows change nothing."""
    line = [*SNAPSHOT_KEY, "phase"]
    whole = _with_start(runs.repartition("case_id"), *line).groupBy(*line, "start").agg(F.max("last").alias("last"))
    return whole.select(*line, F.col("start").alias("first"), "last")


def _states(runs: DataFrame, days: DataFrame) -> DataFrame:
    """Where each case stands, from the whole history and the days that have an export."""
    exported = days.agg(F.collect_set("day").alias("exported"))  # a number per calendar day
    request = is_exactly("phase", REQUEST_PHASE)
    # A request is closed on its last day if there is a next export, and on any day before one on
    # which its line is there in another phase as well.
    arrival = F.when(request, F.col("last")).otherwise(F.col("first"))
    other = F.max(F.when(~request, F.col("last"))).over(Window.partitionBy(*SNAPSHOT_KEY).orderBy(arrival))
    closed = F.when(F.array_contains("exported", F.col("last") + 1), F.col("last")).when(
        other > F.col("first"), F.least("last", other) - 1
    )
    lines = runs.repartition("case_id").crossJoin(F.broadcast(exported)).select(
        *runs.columns,
        F.when(request, closed).alias("closed"),
        (F.col("last") == F.array_max("exported")).alias("in_backlog"),
    )
    phases = _with_start(lines, "case_id", "phase").groupBy("case_id", "phase").agg(
        F.max("last").alias("last"),
        F.max_by("start", "last").alias("start"),
        F.max("closed").alias("closed"),
        F.max("in_backlog").alias("in_backlog"),
    )
    cases = phases.groupBy("case_id").agg(
        F.max("last").alias("latest"),
        F.max("closed").alias("closed"),
        F.max("in_backlog").alias("in_backlog"),
        F.collect_list(F.struct("phase", "start", "last")).alias("phases"),
    )
    now = F.filter("phases", lambda p: p.phase.isNotNull() & (p.last == F.col("latest")))
    # The state began when the last of its phases did, or when the last other phase had ended.
    since = F.transform(
        F.filter("phases", lambda p: p.phase.isNotNull() | (F.size("now") == 0)),
        lambda p: F.when(p.last == F.col("latest"), p.start).otherwise(p.last + 1),
    )
    return cases.withColumn("now", now).select(
        "case_id",
        F.date_from_unix_date("latest").alias("last_day"),
        F.when(F.size("now") > 0, F.array_join(F.array_sort("now.phase"), " + ")).alias("state"),
        F.date_from_unix_date(F.array_max(since)).alias("state_since"),
        "in_backlog",
        F.date_from_unix_date("closed").alias("last_closed_on"),
    )


def _slot(table_root: str, part: str, batch_id: int) -> str:
    """Batches write to two folders in turn, so each reads the one before it whole."""
    return f"{table_root}/{part}/{batch_id % 2}"


def _state_writer(spark: SparkSession, table_root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        new_days = batch.select("day").distinct().persist()
        try:
            # Rows without a case only show that their day has an export.
            runs = batch.where("case_id is not null").select(
                *SNAPSHOT_KEY, "phase", F.col("day").alias("first"), F.col("day").alias("last")
            )
            days = new_days
            if batch_id:
                earlier = spark.read.schema("day int, batch_id int").parquet(f"{table_root}/days")
                days = new_days.union(earlier.where(F.col("batch_id") < batch_id).select("day"))
                runs = runs.unionByName(spark.read.schema(_RUNS).parquet(_slot(table_root, "runs", batch_id - 1)))
            history = written_table(_joined(runs), _slot(table_root, "runs", batch_id))
            _states(history, days).write.mode("overwrite").parquet(_slot(table_root, "states", batch_id))
            # Last, as the sign that the batch's tables are whole. A replay writes them again.
            new_days.coalesce(1).write.mode("overwrite").parquet(f"{table_root}/days/batch_id={batch_id}")
        finally:
            new_days.unpersist()

    return write


def read_case_states(spark: SparkSession, table_root: str) -> DataFrame:
    """The table of current states as the last finished batch left it, one row per case."""
    days = spark.read.schema("day int, batch_id int").parquet(f"{table_root}/days")
    last = days.agg(F.max("batch_id")).first()[0]
    return spark.read.parquet(_slot(table_root, "states", last)).select(*STATE_COLUMNS)


def follow_case_states(
    spark: SparkSession, landing: str, table_root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Bring the table of case states up to date with the exports in ``landing``; return it.

    Per case: its last day, its phases that day ("A + B" if several, null if none), since when it
    has been seen daily in that state, whether it is in the latest export, and the last plan day on
    which a request of it closed. A restart resumes from the checkpoint; the result depends neither
    on the order of arrival nor on repeated rows. An empty landing folder gives no table to return.
    """
    root = table_root.rstrip("/")
    reader = spark.readStream.schema(BACKLOG_SNAPSHOTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(landing)
        .select(*SNAPSHOT_KEY, "phase", F.unix_date("snapshot_date").alias("day"))
        .writeStream.foreachBatch(_state_writer(spark, root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not path_exists(spark, f"{root}/days"):
        raise FileNotFoundError(f"no export has arrived in {landing}")
    return read_case_states(spark, root)


# Result SQL (DuckDB): the state of every case after all exports.
CASE_STATES_SQL = (
    "WITH "
    + ALL_CLOSURES_CTE
    + """, daily AS (
  SELECT case_id, snapshot_date AS d, STRING_AGG(DISTINCT phase, ' + ' ORDER BY phase) AS state
  FROM backlog_snapshots WHERE case_id IS NOT NULL GROUP BY 1, 2
), ends AS (SELECT case_id, MAX(d) AS last_day, MAX_BY(COALESCE(state, ''), d) AS state FROM daily GROUP BY 1),
since AS (
  SELECT e.case_id, MIN(x.d) AS state_since FROM ends e JOIN daily x USING (case_id)
  WHERE (SELECT COUNT(*) FROM daily y WHERE y.case_id = e.case_id AND y.d >= x.d AND COALESCE(y.state, '') = e.state) = e.last_day - x.d + 1
  GROUP BY 1
)
SELECT case_id, last_day, NULLIF(state, '') AS state, state_since,
       last_day = (SELECT MAX(snapshot_date) FROM backlog_snapshots) AS in_backlog,
       (SELECT MAX(closed_on) FROM all_closures c WHERE c.case_id = ends.case_id) AS last_closed_on
FROM ends JOIN since USING (case_id)"""
)
