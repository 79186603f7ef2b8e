"""Writers at the edge of the report: dated partitions, per-portfolio extracts, plain tables.

Every writer replaces what it owns (a day's partition, one extract, one table) so a rerun
never appends a second copy, and a failed run can simply be run again.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import unicodedata
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantrack.functions import as_date
from plantrack.schemas import EXTRACT_PORTFOLIOS


def day_partition_path(table_root: str, column: str, day: str | dt.date) -> str:
    """Folder of one day's partition of a table partitioned by ``column``."""
    return f"{table_root.rstrip('/')}/{column}={as_date(day).isoformat()}"


def write_day_partition(df: DataFrame, table_root: str, column: str, day: str | dt.date) -> str:
    """Replace the ``column = day`` partition of a table with ``df`` (which may be empty).

    Writing to the partition's own folder with overwrite clears that day only, including a
    day that has become empty, and leaves every other day untouched.
    """
    path = day_partition_path(table_root, column, day)
    df.where(F.col(column) == F.lit(as_date(day))).drop(column).write.mode("overwrite").parquet(path)
    return path


def write_days(df: DataFrame, table_root: str, column: str) -> None:
    """Replace, for every day present in ``df``, that day's partition (dynamic overwrite).

    Rows are rebalanced by day first, so each day is written by a few tasks of the advisory
    size (AQE splits a heavy day and merges light ones) rather than every task writing a
    small file into every day it happens to hold.
    """
    (
        df.hint("rebalance", column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(table_root)
    )


def write_table(df: DataFrame, path: str) -> str:
    """Replace a whole table."""
    df.write.mode("overwrite").parquet(path)
    return path


def portfolio_slug(portfolio: str) -> str:
    """File-name-safe form of a portfolio name: accents dropped, words joined by '_'.

    Names other than the usual extracts' also get a digest of the exact name, as several may
    differ only in case, accents or spaces.
    """
    decomposed = unicodedata.normalize("NFD", portfolio)
    plain = "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower()
    slug = re.sub(r"[^a-z0-9]+", "_", plain).strip("_")
    if portfolio in EXTRACT_PORTFOLIOS:
        return slug
    return f"{slug}_{hashlib.sha256(portfolio.encode()).hexdigest()[:16]}"


def write_extracts(
    extracts: DataFrame, out_root: str, portfolios: Sequence[str], fmt: str = "parquet"
) -> dict[str, str]:
    """Write one extract per requested portfolio, in ``position`` order, replacing the last.

    The loop runs over the requested portfolio names (a parameter list), not over data.
    Each extract is one file, sorted in the task that writes it; a portfolio with no rows
    still gets an extract holding only the header and schema.
    """
    paths = {}
    for portfolio in portfolios:
        path = f"{out_root.rstrip('/')}/{portfolio_slug(portfolio)}"
        rows = extracts.where(F.col("portfolio") == F.lit(portfolio)).repartition(1).sortWithinPartitions("position")
        writer = rows.write.mode("overwrite")
        if fmt == "csv":
            writer.option("header", True).csv(path)
        else:
            writer.parquet(path)
        paths[portfolio] = path
    return paths


def write_extract_workbooks(
    extracts: DataFrame, out_root: str, portfolios: Sequence[str], headers: Sequence[str] | None = None
) -> DataFrame:
    """One workbook per requested portfolio, rows in ``position`` order, written by executors.

    A requested portfolio without rows still gets a header-only workbook. Returns the
    writers' manifest (file, rows).
    """
    from plantrack.sources import workbooks as W

    columns = [c for c in extracts.columns if c != "position"]
    named = extracts.where(F.col("portfolio").isin(list(portfolios))).withColumn(
        "_file", _slug_column(F.col("portfolio"), portfolios)
    )
    return W.write_workbooks(
        named,
        out_root,
        "_file",
        columns,
        list(headers) if headers else columns,
        ["position"],
        always=[portfolio_slug(p) for p in portfolios],
    )


def _slug_column(col, portfolios: Sequence[str]):
    expr = None
    for p in portfolios:
        expr = F.when(col == F.lit(p), F.lit(portfolio_slug(p))) if expr is None else expr.when(
            col == F.lit(p), F.lit(portfolio_slug(p))
        )
    return expr
