"""Certificate stock: records of one typed entry date, and records per readable entry day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantrack.schemas import DEFAULT_STOCK_DAY


def stock_on_date(stock: DataFrame, day: str = DEFAULT_STOCK_DAY) -> DataFrame:
    """Stock records whose entry date, as typed, equals ``day`` exactly.

    The column is text, so this is a string equality that reaches the scan (or the JDBC
    query) as a pushed filter; no value is parsed.
    """
    return stock.where(F.col("entered_on") == F.lit(day))


def parse_entry_day(text: F.Column) -> F.Column:
    """Read a typed entry date: ``dd/MM/yyyy``, ``dd/MM/yyyy HH:mm:ss`` or ``yyyy-MM-dd``.

    Surrounding spaces are ignored; the time part is ignored; anything else, or an invalid
    calendar date, reads as null. Built-in expressions only, so it stays in generated code.
    """
    t = F.trim(text)
    day_first = t.rlike(r"^\d{2}/\d{2}/\d{4}$")
    day_first_time = t.rlike(r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}$")
    iso = t.rlike(r"^\d{4}-\d{2}-\d{2}$")
    return (
        F.when(day_first, F.try_to_date(t, "dd/MM/yyyy"))
        .when(day_first_time, F.try_to_date(F.substring(t, 1, 10), "dd/MM/yyyy"))
        .when(iso, F.try_to_date(t, "yyyy-MM-dd"))
    )


def stock_entries_by_day(stock: DataFrame) -> DataFrame:
    """Records and total amount per readable entry day; unreadable dates share the null day.

    Amounts are summed as decimals, so the total does not depend on the order in which
    partitions are combined.
    """
    return stock.groupBy(parse_entry_day(F.col("entered_on")).alias("entry_day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("amount").cast("decimal(38,6)")).cast("double").alias("amount_total"),
    )


# Result SQL (DuckDB): stock records typed with the default date.
STOCK_ON_DATE_SQL = "SELECT * FROM stock_cnd WHERE entered_on = '15/10/2019'"

# Result SQL (DuckDB) fragment: the entry day typed in text ``t``.
ENTRY_DAY_SQL = r"""CASE
        WHEN regexp_full_match(t, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(t, '%d/%m/%Y') AS DATE)
        WHEN regexp_full_match(t, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}')
          THEN CAST(try_strptime(substr(t, 1, 10), '%d/%m/%Y') AS DATE)
        WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS DATE)
      END"""

# Result SQL (DuckDB): stock records per readable entry day.
STOCK_ENTRIES_BY_DAY_SQL = (
    """
WITH s AS (SELECT trim(entered_on) AS t, amount FROM stock_cnd),
p AS (SELECT """
    + ENTRY_DAY_SQL
    + """ AS entry_day, amount FROM s)
SELECT entry_day, COUNT(*) AS records, CAST(SUM(CAST(amount AS DECIMAL(38, 6))) AS DOUBLE) AS amount_total
FROM p GROUP BY 1"""
)
