"""Backlog analytics over the daily exports: size, age, overdue work, churn and data quality.

Distinct counts that share a grouping are computed in two aggregation steps (first per
item, then per group) instead of several ``count(distinct)`` in one aggregate, which Spark
would expand into one copy of every row per distinct expression. Every step is a hash
aggregation with a map-side partial combine, so a hot portfolio or claim costs one partial
row per task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantrack.functions import day_lit, is_exactly, map_exact
from plantrack.schemas import PORTFOLIO_MAP, REQUEST_PHASE, SNAPSHOT_KEY


def _midnight(day_col: str) -> F.Column:
    return F.col(day_col).cast("timestamp_ntz")


def backlog_daily_size(snapshots: DataFrame) -> DataFrame:
    """Lines and distinct cases per export day, raw portfolio and raw phase (nulls grouped)."""
    return snapshots.groupBy("snapshot_date", "portfolio", "phase").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("case_id").alias("cases")
    )


def _per_case_flag(rows: DataFrame, keys: list[str], flag: F.Column, count_name: str, flag_name: str) -> DataFrame:
    per_case = rows.groupBy(*keys, "case_id").agg(F.max(flag.cast("int")).alias("_flag"))
    return per_case.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name), F.sum("_flag").cast("bigint").alias(flag_name)
    )


def backlog_overdue_daily(snapshots: DataFrame) -> DataFrame:
    """Open and overdue distinct cases per export day and raw portfolio.

    A case is overdue on day D if one of its lines is due before midnight starting D.
    """
    rows = snapshots.where(F.col("case_id").isNotNull())
    overdue = F.coalesce(F.col("due_at") < _midnight("snapshot_date"), F.lit(False))
    return _per_case_flag(rows, ["snapshot_date", "portfolio"], overdue, "open_cases", "overdue_cases")


def owner_workload_daily(snapshots: DataFrame) -> DataFrame:
    """Open request cases and overdue ones per export day and owner (exact text)."""
    rows = snapshots.where(F.col("case_id").isNotNull() & is_exactly("phase", REQUEST_PHASE))
    overdue = F.coalesce(F.col("due_at") < _midnight("snapshot_date"), F.lit(False))
    return _per_case_flag(rows, ["snapshot_date", "owner"], overdue, "requests", "overdue")


def backlog_age_profile(snapshots: DataFrame) -> DataFrame:
    """Age in days of the open backlog per export day and raw portfolio.

    Each distinct (day, portfolio, case, entry time) counts once.
    """
    items = (
        snapshots.where(F.col("case_id").isNotNull() & F.col("entered_at").isNotNull())
        .select("snapshot_date", "portfolio", "case_id", "entered_at")
        .distinct()
    )
    age = F.datediff("snapshot_date", F.to_date("entered_at"))
    return items.groupBy("snapshot_date", "portfolio").agg(
        F.count(F.lit(1)).alias("cases"), F.avg(age).alias("avg_age"), F.max(age).cast("int").alias("max_age")
    )


def backlog_change_day_over_day(snapshots: DataFrame) -> DataFrame:
    """Lines per portfolio and day next to the same portfolio's lines on the previous day.

    The previous count is 0 when that day has an export without the portfolio, and null
    when there is no export that day at all. Both sides are already aggregated.
    """
    per_day = snapshots.groupBy("portfolio", "snapshot_date").agg(F.count(F.lit(1)).alias("lines"))
    prev = per_day.select(
        F.col("portfolio").alias("_p_portfolio"),
        F.date_add("snapshot_date", 1).alias("_p_date"),
        F.col("lines").alias("_p_lines"),
    )
    # One row per export day: bounded by the calendar, safe to broadcast.
    days = F.broadcast(snapshots.select(F.date_add("snapshot_date", 1).alias("_d_next")).distinct())
    joined = per_day.join(
        prev,
        per_day["portfolio"].eqNullSafe(prev["_p_portfolio"]) & (per_day["snapshot_date"] == prev["_p_date"]),
        "left",
    ).join(days, F.col("snapshot_date") == F.col("_d_next"), "left")
    prev_lines = F.when(F.col("_p_lines").isNotNull(), F.col("_p_lines")).when(
        F.col("_d_next").isNotNull(), F.lit(0).cast("bigint")
    )
    return joined.select(
        "portfolio",
        "snapshot_date",
        "lines",
        prev_lines.alias("prev_lines"),
        (F.col("lines") - prev_lines).alias("change"),
    )


def backlog_rollup_cube(snapshots: DataFrame, day: str | dt.date) -> DataFrame:
    """Lines of one export day for every subset of (portfolio, team, phase), with subtotals.

    ``level`` is Spark's grouping id: bit 4 portfolio, 2 team, 1 phase rolled up.
    """
    rows = snapshots.where(F.col("snapshot_date") == day_lit(day))
    cube = rows.cube("portfolio", "team", "phase").agg(
        F.grouping_id().cast("int").alias("level"), F.count(F.lit(1)).alias("lines")
    )
    return cube.select("portfolio", "team", "phase", "level", "lines")


def case_lifecycle(snapshots: DataFrame) -> DataFrame:
    """First and last export day of every case, days present, and days in the request phase."""
    # A month's days are bits of one number, so a case takes a row per month and not one per day.
    bit = F.expr("shiftleft(1L, day(snapshot_date))")
    per_month = (
        snapshots.where(F.col("case_id").isNotNull())
        .groupBy("case_id", F.trunc("snapshot_date", "month"))
        .agg(
            F.min("snapshot_date").alias("_first"),
            F.max("snapshot_date").alias("_last"),
            F.bit_or(bit).alias("_days"),
            F.bit_or(F.when(is_exactly("phase", REQUEST_PHASE), bit).otherwise(0)).alias("_requests"),
        )
    )
    return per_month.groupBy("case_id").agg(
        F.min("_first").alias("first_seen"),
        F.max("_last").alias("last_seen"),
        F.sum(F.bit_count("_days")).cast("int").alias("days_present"),
        F.sum(F.bit_count("_requests")).cast("int").alias("request_days"),
    )


def claim_case_counts(snapshots: DataFrame) -> DataFrame:
    """Distinct cases, lines and first export day per claim number.

    The distinct count first aggregates on (claim, case), so a claim holding a tenth of all
    lines is spread over many tasks before its final one-row merge.
    """
    rows = snapshots.where(F.col("claim_no").isNotNull())
    per_case = rows.groupBy("claim_no", "case_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("snapshot_date").alias("_first")
    )
    return per_case.groupBy("claim_no").agg(
        F.count("case_id").alias("cases"),
        F.sum("_lines").cast("bigint").alias("lines"),
        F.min("_first").alias("first_seen"),
    )


def request_phase_dwell(snapshots: DataFrame) -> DataFrame:
    """Runs of consecutive export days each case spends in the request phase.

    Gaps-and-islands: within a case, day number minus row number is constant along a run.
    The window holds one row per case and day, so its size is bounded by the day span.
    """
    days = (
        snapshots.where(F.col("case_id").isNotNull() & is_exactly("phase", REQUEST_PHASE))
        .select("case_id", "snapshot_date")
        .distinct()
    )
    w = Window.partitionBy("case_id").orderBy("snapshot_date")
    islands = days.withColumn("_grp", F.date_sub("snapshot_date", F.row_number().over(w)))
    return islands.groupBy("case_id", "_grp").agg(
        F.min("snapshot_date").alias("run_start"),
        F.max("snapshot_date").alias("run_end"),
        F.count(F.lit(1)).cast("int").alias("run_days"),
    ).drop("_grp")


def reopened_requests(snapshots: DataFrame) -> DataFrame:
    """Cases that left the request phase (with the next export present) and later returned."""
    in_request = (
        snapshots.where(F.col("case_id").isNotNull() & is_exactly("phase", REQUEST_PHASE))
        .select("case_id", F.col("snapshot_date").alias("d"))
        .distinct()
    )
    # One row per export day: bounded by the calendar, safe to broadcast.
    export_days = F.broadcast(snapshots.select(F.col("snapshot_date").alias("_e")).distinct())
    candidates = in_request.join(export_days, F.date_add("d", 1) == F.col("_e"), "left_semi")
    nxt = in_request.select(F.col("case_id").alias("_n_case"), F.date_sub("d", 1).alias("_n_d"))
    exits = candidates.join(
        nxt, (F.col("case_id") == F.col("_n_case")) & (F.col("d") == F.col("_n_d")), "left_anti"
    )
    first_exit = exits.groupBy("case_id").agg(F.min("d").alias("first_exit"))
    later = in_request.join(first_exit, "case_id").where(F.col("d") > F.col("first_exit"))
    return later.groupBy("case_id", "first_exit").agg(F.min("d").alias("reentry"))


def _digest(columns: list[str]) -> F.Column:
    """16 bytes of the SHA-256 digest of the columns' values (nulls equal), to compare lines without moving them whole.

    Every value is preceded by its length, so different values never give the same text.
    """
    texts = [F.col(f"`{c}`").cast("string") for c in columns]
    sized = [F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.substring(F.unhex(F.sha2(F.concat(*sized), 256)), 1, 16)


def duplicate_snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Lines, distinct lines (all columns, nulls equal) and exact repeats per export day."""
    line = _digest([c for c in snapshots.columns if c != "snapshot_date"])
    distinct_rows = snapshots.groupBy("snapshot_date", line.alias("_line")).agg(F.count(F.lit(1)).alias("_n"))
    per_day = distinct_rows.groupBy("snapshot_date").agg(
        F.sum("_n").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("distinct_lines")
    )
    return per_day.withColumn("repeated", F.col("lines") - F.col("distinct_lines"))


def repeated_case_keys(snapshots: DataFrame) -> DataFrame:
    """Backlog keys occurring more than once in one export, with their distinct lines and phases."""
    key = ["snapshot_date", *SNAPSHOT_KEY]
    line = _digest([c for c in snapshots.columns if c not in (*key, "phase")])
    distinct_rows = snapshots.groupBy(*key, "phase", line.alias("_line")).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct_rows.groupBy(*key).agg(
        F.sum("_n").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.countDistinct("phase").alias("phases"),
    )
    return per_key.where(F.col("lines") > 1)


def late_snapshot_loads(snapshots: DataFrame) -> DataFrame:
    """Load times of each export day and team, flagging loads too late for the next morning.

    Late means the last row arrived at or after midnight two days after the export day.
    """
    per_team = snapshots.groupBy("snapshot_date", "team").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )
    start = _midnight("snapshot_date")
    micros = F.timestamp_diff("MICROSECOND", start, F.col("last_loaded"))
    return per_team.select(
        "snapshot_date",
        "team",
        "lines",
        "first_loaded",
        "last_loaded",
        (micros.cast("double") / F.lit(3_600_000_000.0)).alias("delay_hours"),
        (F.col("last_loaded") >= F.date_add("snapshot_date", 2).cast("timestamp_ntz")).alias("late"),
    )


_AUDITED = {
    "backlog_snapshots": ("case_id", "entered_at", "claim_no", "phase", "portfolio"),
    "plan_entries": ("case_id", "entered_at", "phase", "plan_date", "portfolio", "owner"),
    "follow_ups": ("case_id", "entered_at", "portfolio"),
}


def null_join_key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls in the columns the reports match and group on: one aggregate per table, unpivoted."""
    parts = []
    for name, columns in _AUDITED.items():
        df = tables[name]
        agg = df.agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns],
        )
        stacked = agg.select(
            F.lit(name).alias("table_name"),
            F.col("rows"),
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns])
            ).alias("_c"),
        )
        parts.append(stacked.select("table_name", "_c.column_name", "rows", "_c.null_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def plan_coverage_daily(snapshots: DataFrame, plan: DataFrame) -> DataFrame:
    """Share of each day's open request cases that the plan covered, per mapped portfolio.

    The plan side is reduced to distinct (case, day) request lines before the join.
    """
    open_cases = (
        snapshots.where(F.col("case_id").isNotNull() & is_exactly("phase", REQUEST_PHASE))
        .select("snapshot_date", map_exact("portfolio", PORTFOLIO_MAP).alias("portfolio"), "case_id")
        .distinct()
    )
    planned = (
        plan.where(F.col("case_id").isNotNull() & F.col("plan_date").isNotNull() & is_exactly("phase", REQUEST_PHASE))
        .select(F.col("case_id").alias("_p_case"), F.col("plan_date").alias("_p_day"))
        .distinct()
        .withColumn("_hit", F.lit(1))
    )
    joined = open_cases.join(
        planned, (F.col("case_id") == F.col("_p_case")) & (F.col("snapshot_date") == F.col("_p_day")), "left"
    )
    out = joined.groupBy("snapshot_date", "portfolio").agg(
        F.count(F.lit(1)).alias("open_requests"), F.count("_hit").alias("planned_requests")
    )
    return out.withColumn(
        "coverage_pct", F.try_divide(F.col("planned_requests").cast("double"), F.col("open_requests")) * 100.0
    )


def plan_phase_mismatch_daily(snapshots: DataFrame, plan: DataFrame) -> DataFrame:
    """Plan lines checked against the case's phase in the export of their plan day.

    Per plan day that has an export and mapped plan portfolio, over lines with a case: how
    many lines there are, how many cases appear in that day's export, how many of those
    have an export line in exactly the planned phase, and how many are in another phase
    only. The export side is reduced to distinct (day, case) and (day, case, phase) keys
    before the two left joins, so plan lines never fan out.
    """
    export_days = F.broadcast(snapshots.select(F.col("snapshot_date").alias("_e")).distinct())
    lines = (
        plan.where(F.col("case_id").isNotNull() & F.col("plan_date").isNotNull())
        .join(export_days, F.col("plan_date") == F.col("_e"), "left_semi")
        .select("plan_date", map_exact("portfolio", PORTFOLIO_MAP).alias("portfolio"), "case_id", "phase")
    )
    keyed = snapshots.where(F.col("case_id").isNotNull())
    present = keyed.select(F.col("snapshot_date").alias("_s_day"), F.col("case_id").alias("_s_case")).distinct()
    phased = (
        keyed.where(F.col("phase").isNotNull())
        .select(
            F.col("snapshot_date").alias("_m_day"), F.col("case_id").alias("_m_case"), F.col("phase").alias("_m_phase")
        )
        .distinct()
        .withColumn("_match", F.lit(1))
    )
    joined = lines.join(
        present, (F.col("plan_date") == F.col("_s_day")) & (F.col("case_id") == F.col("_s_case")), "left"
    ).join(
        phased,
        (F.col("plan_date") == F.col("_m_day"))
        & (F.col("case_id") == F.col("_m_case"))
        & (F.col("phase") == F.col("_m_phase")),
        "left",
    )
    out = joined.groupBy("plan_date", "portfolio").agg(
        F.count(F.lit(1)).alias("plan_lines"),
        F.count("_s_case").alias("in_export"),
        F.count("_match").alias("phase_match"),
    )
    return out.withColumn("phase_mismatch", F.col("in_export") - F.col("phase_match")).withColumn(
        "not_in_export", F.col("plan_lines") - F.col("in_export")
    )


def text_variant_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Phase and portfolio spellings that differ from their class's usual form.

    A class is the set of values equal after folding (trim, single spaces, lower case,
    accents dropped). Values are first reduced to distinct (value, rows) in Spark; only those
    few distinct spellings go through the Python fold, vectorised with Arrow.
    """
    from plantrack.functions.text import fold_text

    parts = []
    for name in ("backlog_snapshots", "plan_entries", "follow_ups"):
        for column in ("phase", "portfolio"):
            counts = (
                tables[name]
                .where(F.col(column).isNotNull())
                .groupBy(F.col(column).alias("raw_value"))
                .agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "raw_value", "rows")
            )
            parts.append(counts)
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    folded = values.withColumn("_fold", fold_text(F.col("raw_value")))
    w = Window.partitionBy("table_name", "column_name", "_fold").orderBy(
        F.col("rows").desc(), F.col("raw_value").asc()
    )
    ranked = folded.withColumn("canonical_value", F.first("raw_value").over(w))
    return ranked.where(F.col("raw_value") != F.col("canonical_value")).select(
        "table_name", "column_name", "raw_value", "canonical_value", "rows"
    )


# --------------------------------------------------------------- result SQL (DuckDB)

_MAPPED_PORTFOLIO_SQL = (
    "CASE WHEN portfolio IN ('ASSUNTOS CORPORATIVOS', 'Grandes Causas') THEN 'Acorp e Grandes Causas' "
    "ELSE portfolio END"
)

# Result SQL (DuckDB): lines and distinct cases per day, portfolio and phase.
BACKLOG_DAILY_SIZE_SQL = """
SELECT snapshot_date, portfolio, phase, COUNT(*) AS lines, COUNT(DISTINCT case_id) AS cases
FROM backlog_snapshots GROUP BY 1, 2, 3"""

# Result SQL (DuckDB): open and overdue cases per day and portfolio.
BACKLOG_OVERDUE_DAILY_SQL = """
SELECT snapshot_date, portfolio, COUNT(DISTINCT case_id) AS open_cases,
       COUNT(DISTINCT case_id) FILTER (WHERE due_at < CAST(snapshot_date AS TIMESTAMP)) AS overdue_cases
FROM backlog_snapshots WHERE case_id IS NOT NULL GROUP BY 1, 2"""

# Result SQL (DuckDB): open request cases per day and owner.
OWNER_WORKLOAD_DAILY_SQL = """
SELECT snapshot_date, owner, COUNT(DISTINCT case_id) AS requests,
       COUNT(DISTINCT case_id) FILTER (WHERE due_at < CAST(snapshot_date AS TIMESTAMP)) AS overdue
FROM backlog_snapshots WHERE case_id IS NOT NULL AND phase = 'Solicitação' GROUP BY 1, 2"""

# Result SQL (DuckDB): backlog age per day and portfolio.
BACKLOG_AGE_PROFILE_SQL = """
SELECT snapshot_date, portfolio, COUNT(*) AS cases, AVG(age) AS avg_age, CAST(MAX(age) AS INTEGER) AS max_age
FROM (SELECT DISTINCT snapshot_date, portfolio, case_id, entered_at,
             snapshot_date - CAST(entered_at AS DATE) AS age
      FROM backlog_snapshots WHERE case_id IS NOT NULL AND entered_at IS NOT NULL)
GROUP BY 1, 2"""

# Result SQL (DuckDB): day-over-day change in lines per portfolio.
BACKLOG_CHANGE_DAY_OVER_DAY_SQL = """
WITH per_day AS (SELECT portfolio, snapshot_date, COUNT(*) AS lines FROM backlog_snapshots GROUP BY 1, 2),
days AS (SELECT DISTINCT snapshot_date FROM backlog_snapshots),
j AS (
  SELECT a.portfolio, a.snapshot_date, a.lines,
         CASE WHEN b.lines IS NOT NULL THEN b.lines
              WHEN a.snapshot_date - 1 IN (SELECT snapshot_date FROM days) THEN 0 END AS prev_lines
  FROM per_day a LEFT JOIN per_day b
    ON a.portfolio IS NOT DISTINCT FROM b.portfolio AND b.snapshot_date = a.snapshot_date - 1)
SELECT portfolio, snapshot_date, lines, CAST(prev_lines AS BIGINT) AS prev_lines,
       CAST(lines - prev_lines AS BIGINT) AS change FROM j"""

# Result SQL (DuckDB): cube of one day's lines.
BACKLOG_ROLLUP_CUBE_SQL = """
SELECT portfolio, team, phase, CAST(GROUPING(portfolio, team, phase) AS INTEGER) AS level, COUNT(*) AS lines
FROM backlog_snapshots WHERE snapshot_date = DATE '2021-04-29'
GROUP BY CUBE (portfolio, team, phase)"""

# Result SQL (DuckDB): first and last sighting of every case.
CASE_LIFECYCLE_SQL = """
SELECT case_id, MIN(snapshot_date) AS first_seen, MAX(snapshot_date) AS last_seen,
       CAST(COUNT(DISTINCT snapshot_date) AS INTEGER) AS days_present,
       CAST(COUNT(DISTINCT snapshot_date) FILTER (WHERE phase = 'Solicitação') AS INTEGER) AS request_days
FROM backlog_snapshots WHERE case_id IS NOT NULL GROUP BY 1"""

# Result SQL (DuckDB): cases and lines per claim number.
CLAIM_CASE_COUNTS_SQL = """
SELECT claim_no, COUNT(DISTINCT case_id) AS cases, COUNT(*) AS lines, MIN(snapshot_date) AS first_seen
FROM backlog_snapshots WHERE claim_no IS NOT NULL GROUP BY 1"""

# Result SQL (DuckDB): runs of consecutive request days per case.
REQUEST_PHASE_DWELL_SQL = """
SELECT case_id, MIN(d) AS run_start, MAX(d) AS run_end, CAST(COUNT(*) AS INTEGER) AS run_days
FROM (SELECT case_id, d, d - CAST(ROW_NUMBER() OVER (PARTITION BY case_id ORDER BY d) AS INTEGER) AS grp
      FROM (SELECT DISTINCT case_id, snapshot_date AS d FROM backlog_snapshots
            WHERE case_id IS NOT NULL AND phase = 'Solicitação'))
GROUP BY case_id, grp"""

# Result SQL (DuckDB): cases that left the request phase and came back.
REOPENED_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT case_id, snapshot_date AS d FROM backlog_snapshots
           WHERE case_id IS NOT NULL AND phase = 'Solicitação'),
days AS (SELECT DISTINCT snapshot_date FROM backlog_snapshots),
ex AS (SELECT case_id, MIN(d) AS first_exit FROM r
       WHERE d + 1 IN (SELECT snapshot_date FROM days)
         AND NOT EXISTS (SELECT 1 FROM r r2 WHERE r2.case_id = r.case_id AND r2.d = r.d + 1)
       GROUP BY 1)
SELECT ex.case_id, ex.first_exit, MIN(r.d) AS reentry
FROM ex JOIN r ON r.case_id = ex.case_id AND r.d > ex.first_exit GROUP BY 1, 2"""

# Result SQL (DuckDB): exact repeats per export day.
DUPLICATE_SNAPSHOT_ROWS_SQL = """
WITH d AS (SELECT snapshot_date, COUNT(*) AS distinct_lines FROM (SELECT DISTINCT * FROM backlog_snapshots) GROUP BY 1),
l AS (SELECT snapshot_date, COUNT(*) AS lines FROM backlog_snapshots GROUP BY 1)
SELECT l.snapshot_date, lines, distinct_lines, lines - distinct_lines AS repeated FROM l JOIN d USING (snapshot_date)"""

# Result SQL (DuckDB): keys repeated within one export.
REPEATED_CASE_KEYS_SQL = """
WITH k AS (SELECT snapshot_date, case_id, entered_at, claim_no, COUNT(*) AS lines, COUNT(DISTINCT phase) AS phases
           FROM backlog_snapshots GROUP BY 1, 2, 3, 4 HAVING COUNT(*) > 1),
dl AS (SELECT snapshot_date, case_id, entered_at, claim_no, COUNT(*) AS distinct_lines
       FROM (SELECT DISTINCT * FROM backlog_snapshots) GROUP BY 1, 2, 3, 4)
SELECT k.snapshot_date, k.case_id, k.entered_at, k.claim_no, k.lines, dl.distinct_lines, k.phases
FROM k JOIN dl ON k.snapshot_date = dl.snapshot_date AND k.case_id IS NOT DISTINCT FROM dl.case_id
 AND k.entered_at IS NOT DISTINCT FROM dl.entered_at AND k.claim_no IS NOT DISTINCT FROM dl.claim_no"""

# Result SQL (DuckDB): load delay per export day and team.
LATE_SNAPSHOT_LOADS_SQL = """
SELECT snapshot_date, team, COUNT(*) AS lines, MIN(loaded_at) AS first_loaded, MAX(loaded_at) AS last_loaded,
       CAST(epoch_us(MAX(loaded_at)) - epoch_us(CAST(snapshot_date AS TIMESTAMP)) AS DOUBLE) / 3600000000.0
         AS delay_hours,
       MAX(loaded_at) >= CAST(snapshot_date + 2 AS TIMESTAMP) AS late
FROM backlog_snapshots GROUP BY 1, 2"""

# Result SQL (DuckDB): null counts of matched and grouped columns.
NULL_JOIN_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE {c} IS NULL) "
    f"AS null_rows FROM {t}"
    for t, cols in _AUDITED.items()
    for c in cols
)

# Result SQL (DuckDB): plan coverage of the open request backlog.
PLAN_COVERAGE_DAILY_SQL = f"""
WITH o AS (SELECT DISTINCT snapshot_date, {_MAPPED_PORTFOLIO_SQL} AS portfolio, case_id
           FROM backlog_snapshots WHERE case_id IS NOT NULL AND phase = 'Solicitação'),
p AS (SELECT DISTINCT case_id, plan_date FROM plan_entries WHERE phase = 'Solicitação')
SELECT snapshot_date, portfolio, COUNT(*) AS open_requests, COUNT(p.case_id) AS planned_requests,
       CAST(COUNT(p.case_id) AS DOUBLE) / COUNT(*) * 100 AS coverage_pct
FROM o LEFT JOIN p ON p.case_id = o.case_id AND p.plan_date = o.snapshot_date
GROUP BY 1, 2"""

_FOLD_SQL = "strip_accents(lower(regexp_replace(trim(raw_value), ' +', ' ', 'g')))"

# Result SQL (DuckDB): spelling variants of phases and portfolios.
TEXT_VARIANT_AUDIT_SQL = (
    "WITH v AS ("
    + " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS raw_value, COUNT(*) AS rows "
        f"FROM {t} WHERE {c} IS NOT NULL GROUP BY 3"
        for t in ("backlog_snapshots", "plan_entries", "follow_ups")
        for c in ("phase", "portfolio")
    )
    + f"""),
f AS (SELECT *, FIRST_VALUE(raw_value) OVER (PARTITION BY table_name, column_name, {_FOLD_SQL}
                                             ORDER BY rows DESC, raw_value ASC) AS canonical_value FROM v)
SELECT table_name, column_name, raw_value, canonical_value, rows FROM f WHERE raw_value <> canonical_value"""
)

# Result SQL (DuckDB): plan lines against the case's phase in their plan day's export.
PLAN_PHASE_MISMATCH_DAILY_SQL = f"""
WITH e AS (SELECT DISTINCT snapshot_date, case_id FROM backlog_snapshots WHERE case_id IS NOT NULL),
ep AS (SELECT DISTINCT snapshot_date, case_id, phase FROM backlog_snapshots
       WHERE case_id IS NOT NULL AND phase IS NOT NULL),
l AS (SELECT plan_date, {_MAPPED_PORTFOLIO_SQL} AS portfolio, case_id, phase FROM plan_entries
      WHERE case_id IS NOT NULL AND plan_date IS NOT NULL
        AND plan_date IN (SELECT snapshot_date FROM backlog_snapshots)),
m AS (SELECT l.plan_date, l.portfolio,
             EXISTS (SELECT 1 FROM e WHERE e.snapshot_date = l.plan_date AND e.case_id = l.case_id) AS seen,
             EXISTS (SELECT 1 FROM ep WHERE ep.snapshot_date = l.plan_date AND ep.case_id = l.case_id
                                        AND ep.phase = l.phase) AS same
      FROM l)
SELECT plan_date, portfolio, COUNT(*) AS plan_lines, COUNT(*) FILTER (WHERE seen) AS in_export,
       COUNT(*) FILTER (WHERE same) AS phase_match,
       COUNT(*) FILTER (WHERE seen) - COUNT(*) FILTER (WHERE same) AS phase_mismatch,
       COUNT(*) - COUNT(*) FILTER (WHERE seen) AS not_in_export
FROM m GROUP BY 1, 2"""
