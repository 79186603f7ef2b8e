"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(repr(v))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def rows_of(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same_rows(spark_df, duck_rows, columns=None):
    """Multiset equality of a Spark DataFrame and DuckDB tuples, with a readable diff."""
    if columns is not None:
        assert spark_df.columns == list(columns), spark_df.columns
    got = Counter(rows_of(spark_df))
    want = Counter(tuple(_norm(x) for x in r) for r in duck_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
