"""Column-level helpers shared by the operators."""

from plantrack.functions.relational import (
    as_date,
    day_lit,
    drop_null_keys,
    is_exactly,
    keep_first,
    map_exact,
    month_label,
    null_safe_on,
    percent,
    percent_label,
    plain_decimal_text,
)

__all__ = [
    "as_date",
    "day_lit",
    "drop_null_keys",
    "is_exactly",
    "keep_first",
    "map_exact",
    "month_label",
    "null_safe_on",
    "percent",
    "percent_label",
    "plain_decimal_text",
]
