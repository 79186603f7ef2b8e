"""Parquet inputs read with their declared schemas.

Reading with a declared schema (instead of inferring one) means Spark never opens the
files on the driver to guess types, and a file whose types drifted fails loudly. Column
pruning and filter pushdown still apply: every operator selects only what it needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from plantrack.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder holding one ``<name>.parquet`` per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


@dataclass(frozen=True)
class Inputs:
    """The four inputs of the daily report, as lazy DataFrames."""

    backlog_snapshots: DataFrame
    plan_entries: DataFrame
    follow_ups: DataFrame
    stock_cnd: DataFrame


def load_inputs(spark: SparkSession, root: str) -> Inputs:
    """Lazily open every input table under ``root``; nothing is read until an action."""
    return Inputs(
        backlog_snapshots=read_table(spark, root, "backlog_snapshots"),
        plan_entries=read_table(spark, root, "plan_entries"),
        follow_ups=read_table(spark, root, "follow_ups"),
        stock_cnd=read_table(spark, root, "stock_cnd"),
    )
