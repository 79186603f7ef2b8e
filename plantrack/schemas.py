"""Declared schemas of the report's inputs and the literal values that carry meaning.

Every input is read with one of these schemas rather than an inferred one, so a file
with a drifted type fails at read time instead of silently changing a report.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The phase the report tracks, the stage stamped on follow-up rows, and the plan
# phase that is renamed to it (exact text, accents and case included).
REQUEST_PHASE = "Solicitação"
FOLLOW_UP_STAGE = "Follow Up"
FINISHED_PHASE = "Finalizado"

# Portfolio value mapping ("de-para"): both source portfolios become the merged one.
MERGED_PORTFOLIO = "Acorp e Grandes Causas"
PORTFOLIO_MAP = {
    "ASSUNTOS CORPORATIVOS": MERGED_PORTFOLIO,
    "Grandes Causas": MERGED_PORTFOLIO,
}
# Phase value mapping applied to the plan only.
PLAN_PHASE_MAP = {FINISHED_PHASE: FOLLOW_UP_STAGE}

# Portfolios that get their own extract of the plan day, in the report's order.
EXTRACT_PORTFOLIOS = ("PRESTAÇÃO DE CONTAS", "PLANOS ECONOMICOS")

# Status texts of a planned request line: closed, not closed.
STATUS_CLOSED = "Baixado"
STATUS_OPEN = "nao baixado"

# Label of January in the monthly reports; other months keep their number.
JANUARY_LABEL = "JAN"

# The three columns that identify a backlog line across two exports.
SNAPSHOT_KEY = ("case_id", "entered_at", "claim_no")

# Owner name under which a team's unassigned requests stand.
SHARED_QUEUE = "FILA GERAL"

# Default plan day of the report, the export that follows it, and default entry date of the stock filter.
DEFAULT_PLAN_DAY = "2021-04-29"
DEFAULT_EXPORT_DAY = "2021-04-30"
DEFAULT_STOCK_DAY = "15/10/2019"

BACKLOG_SNAPSHOTS = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("case_id", T.LongType()),
        T.StructField("entered_at", T.TimestampNTZType()),
        T.StructField("claim_no", T.LongType()),
        T.StructField("request_type", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("due_at", T.TimestampNTZType()),
        T.StructField("phase", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("portfolio", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

PLAN_ENTRIES = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("case_id", T.LongType()),
        T.StructField("portfolio", T.StringType()),
        T.StructField("request_type", T.StringType()),
        T.StructField("demand_type", T.StringType()),
        T.StructField("phase", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("entered_at", T.TimestampNTZType()),
        T.StructField("due_at", T.TimestampNTZType()),
        T.StructField("plan_date", T.DateType()),
        T.StructField("owner", T.StringType()),
    ]
)

FOLLOW_UPS = T.StructType(
    [
        T.StructField("followup_day", T.DateType()),
        T.StructField("case_id", T.LongType()),
        T.StructField("entered_at", T.TimestampNTZType()),
        T.StructField("claim_no", T.LongType()),
        T.StructField("portfolio", T.StringType()),
        T.StructField("request_type", T.StringType()),
        T.StructField("phase", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("next_contact_at", T.TimestampNTZType()),
        T.StructField("note", T.StringType()),
    ]
)

STOCK_CND = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("case_id", T.LongType()),
        T.StructField("entered_on", T.StringType()),
        T.StructField("portfolio", T.StringType()),
        T.StructField("certificate_no", T.StringType()),
        T.StructField("situation", T.StringType()),
        T.StructField("amount", T.DoubleType()),
    ]
)

STOCK_SETTLEMENTS = T.StructType(
    [
        T.StructField("settlement_id", T.LongType()),
        T.StructField("record_id", T.LongType()),
        T.StructField("issued_on", T.DateType()),
        T.StructField("settled_on", T.DateType()),
    ]
)

TABLE_SCHEMAS = {
    "backlog_snapshots": BACKLOG_SNAPSHOTS,
    "plan_entries": PLAN_ENTRIES,
    "follow_ups": FOLLOW_UPS,
    "stock_cnd": STOCK_CND,
    "stock_settlements": STOCK_SETTLEMENTS,
}

# Output schema of a closure log row (detected closures and follow-ups together).
CLOSURE_COLUMNS = (
    "case_id",
    "portfolio",
    "request_type",
    "phase_alloc",
    "team_alloc",
    "entered_at",
    "due_at",
    "owner_alloc",
    "stage",
    "closed_on",
)
FOLLOW_UP_EXTRA_COLUMNS = ("claim_no", "channel", "next_contact_at", "note")
CLOSURE_LOG_COLUMNS = CLOSURE_COLUMNS + FOLLOW_UP_EXTRA_COLUMNS

PLAN_COLUMNS = tuple(f.name for f in PLAN_ENTRIES.fields)

# Schema of the closure-log table (detected closures and follow-up rows together).
CLOSURE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("case_id", T.LongType()),
        T.StructField("portfolio", T.StringType()),
        T.StructField("request_type", T.StringType()),
        T.StructField("phase_alloc", T.StringType()),
        T.StructField("team_alloc", T.StringType()),
        T.StructField("entered_at", T.TimestampNTZType()),
        T.StructField("due_at", T.TimestampNTZType()),
        T.StructField("owner_alloc", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("closed_on", T.DateType()),
        T.StructField("claim_no", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("next_contact_at", T.TimestampNTZType()),
        T.StructField("note", T.StringType()),
    ]
)
