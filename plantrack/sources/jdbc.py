"""Partitioned JDBC read of the certificate stock table.

The table and column names of the office database contain spaces, so they are quoted in
the dialect's style. The read is split into ``num_partitions`` ranges of ``record_id``:
Spark issues one query per range, each a task, so executors read the table in parallel and
every row falls in exactly one range. Filters on the result (``stock_on_date``) are pushed
into those queries.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Database column for each stock column; the entry date keeps the database's header.
STOCK_DB_COLUMNS = {
    "record_id": "record_id",
    "case_id": "case_id",
    "entered_on": "Data Entrada",
    "portfolio": "portfolio",
    "certificate_no": "certificate_no",
    "situation": "situation",
    "amount": "amount",
}


def quote(name: str, quotes: tuple[str, str] = ('"', '"')) -> str:
    """Quote an identifier (``"BASE CND"``, or ``[BASE CND]`` with bracket quotes)."""
    open_q, close_q = quotes
    return f"{open_q}{name.replace(close_q, close_q * 2)}{close_q}"


def stock_query(table: str, columns: Mapping[str, str], quotes: tuple[str, str] = ('"', '"')) -> str:
    """A derived table selecting and renaming the stock columns from the quoted table."""
    select = ", ".join(f"{quote(db, quotes)} AS {quote(col, quotes)}" for col, db in columns.items())
    return f"(SELECT {select} FROM {quote(table, quotes)}) stock"


def read_stock_table(
    spark: SparkSession,
    url: str,
    table: str = "BASE CND",
    num_partitions: int = 8,
    properties: Mapping[str, str] | None = None,
    columns: Mapping[str, str] = STOCK_DB_COLUMNS,
    quotes: tuple[str, str] = ('"', '"'),
) -> DataFrame:
    """Read the whole stock table in ``num_partitions`` parallel ranges of ``record_id``.

    The range bounds come from one small MIN/MAX query; values outside them still land in
    the first or last partition, so no row is lost or read twice.
    """
    props = dict(properties or {})
    derived = stock_query(table, columns, quotes)
    rid = quote("record_id", quotes)
    bounds = spark.read.jdbc(url, f"(SELECT MIN({rid}) AS lo, MAX({rid}) AS hi FROM {derived}) b", properties=props)
    row = bounds.first()
    lo, hi = (row["lo"], row["hi"]) if row is not None else (None, None)
    if lo is None:
        return spark.read.jdbc(url, derived, properties=props)
    return spark.read.jdbc(
        url,
        derived,
        column="record_id",
        lowerBound=int(lo),
        upperBound=int(hi) + 1,
        numPartitions=num_partitions,
        properties=props,
    )
