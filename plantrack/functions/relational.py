"""Column helpers for the places where the report's semantics differ from Spark's defaults.

All of them are built-in expressions, so they stay inside whole-stage code generation:
null-safe key matching, exact whole-value mapping, null-dropping grouping, percentages
that are null instead of failing on a zero denominator, and the report's text labels.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantrack.schemas import JANUARY_LABEL


def as_date(day: str | dt.date | dt.datetime) -> dt.date:
    """Normalise a day parameter given as ISO text, date or datetime to a ``date``."""
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day))


def day_lit(day: str | dt.date | dt.datetime) -> Column:
    """A ``DATE`` literal; passing the day as a literal lets Catalyst fold and push it."""
    return F.lit(as_date(day))


def null_safe_on(left: DataFrame, right: DataFrame, pairs: Iterable[tuple[str, str]]) -> Column:
    """AND of ``left.a <=> right.b`` over column pairs: nulls match nulls.

    Spark still plans this as an equi-join (each key becomes ``coalesce`` plus ``isnull``),
    so it shuffles or broadcasts like any hash key instead of falling back to a nested loop.
    """
    cond = None
    for lcol, rcol in pairs:
        term = left[lcol].eqNullSafe(right[rcol])
        cond = term if cond is None else cond & term
    if cond is None:
        raise ValueError("null_safe_on needs at least one column pair")
    return cond


def map_exact(col: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace whole values found in ``mapping``; every other value, and null, passes through."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for old, new in mapping.items():
        expr = F.when(c == F.lit(old), F.lit(new)) if expr is None else expr.when(c == F.lit(old), F.lit(new))
    return c if expr is None else expr.otherwise(c)


def is_exactly(col: Column | str, value: str) -> Column:
    """``col = value`` that is false (not null) for a null column."""
    c = F.col(col) if isinstance(col, str) else col
    return c.eqNullSafe(F.lit(value))


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any grouping key, as the report's grouping does."""
    return df.dropna(how="any", subset=list(keys))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator * 100``, dividing first; null when the denominator is 0.

    ``try_divide`` returns null on a zero denominator where ANSI division would fail.
    """
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(n.cast("double"), d.cast("double")) * F.lit(100.0)


def plain_decimal_text(value: Column) -> Column:
    """Shortest round-trip decimal text of a double, never in scientific notation.

    Spark renders doubles below 1e-3 or from 1e7 up as ``1.0E-4``; this rewrites that form
    into positional digits (``0.0001``), keeping at least one digit after the point.
    """
    s = value.cast("string")
    mantissa = F.substring_index(s, "E", 1)
    exponent = F.substring_index(s, "E", -1).cast("int")
    sign = F.when(mantissa.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    unsigned = F.regexp_replace(mantissa, "^-", "")
    digits = F.regexp_replace(F.regexp_replace(unsigned, "\\.", ""), "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    n_digits = F.length(digits)
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    int_part = F.when(
        n_digits <= exponent + 1, F.rpad(digits, exponent + 1, "0")
    ).otherwise(F.substring(digits, 1, exponent + 1))
    frac_part = F.when(n_digits <= exponent + 1, F.lit("0")).otherwise(F.substr(digits, exponent + 2))
    large = F.concat(int_part, F.lit("."), frac_part)
    scientific = F.concat(sign, F.when(exponent < 0, small).otherwise(large))
    return F.when(s.contains("E"), scientific).otherwise(s)


def percent_label(pct: Column | str) -> Column:
    """The report's percentage text: the ratio's digits then ``%``; ``nan%`` when undefined."""
    p = F.col(pct) if isinstance(pct, str) else pct
    return F.concat(F.coalesce(plain_decimal_text(p), F.lit("nan")), F.lit("%"))


def month_label(month: Column | str) -> Column:
    """Month label of the monthly reports: ``JAN`` for 1, the month number as text otherwise."""
    m = F.col(month) if isinstance(month, str) else month
    return F.when(m == 1, F.lit(JANUARY_LABEL)).otherwise(m.cast("string"))


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group in ``order``; null keys group together.

    ``row_number() == 1`` lets Spark insert a partial top-1 (``WindowGroupLimit``) before the
    shuffle, so a hot group sends one row per map task rather than all of its rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
