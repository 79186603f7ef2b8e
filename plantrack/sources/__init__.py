"""Readers for the report's inputs: Parquet tables, workbooks and a JDBC table."""

from plantrack.sources.tables import read_table, load_inputs, Inputs

__all__ = ["read_table", "load_inputs", "Inputs"]
