"""Text folding for spelling-variant detection.

Spark has no built-in Unicode decomposition, so the fold runs as an Arrow-batched pandas UDF.
It is only ever applied to distinct values (a few dozen spellings per column), never to rows.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACES = re.compile(r" +")


def fold_value(value: str | None) -> str | None:
    """Trim spaces, collapse inner runs of spaces, lower-case, decompose and drop combining marks."""
    if value is None:
        return None
    text = _SPACES.sub(" ", value.strip(" ")).lower()
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


def _fold_batch(values: pd.Series) -> pd.Series:
    return values.map(fold_value, na_action="ignore")


def fold_text(col: Column) -> Column:
    """``fold_value`` as an Arrow-batched pandas UDF over a string column."""
    return F.pandas_udf(_fold_batch, T.StringType())(col)
