"""Reusable column expressions: name quoting, lenient casts and parsers."""

from roadprep.functions.columns import (
    col,
    data_type,
    has_columns,
    replace_columns,
    require_columns,
    string_columns,
)
from roadprep.functions.values import (
    contains_any,
    date_from_text,
    decimal_number,
    hour_from_text,
    int_truncating,
    is_integral,
    is_numeric,
    normalized_text,
    ratio_rounded,
    time_from_text,
)

__all__ = [
    "col", "data_type", "has_columns", "replace_columns", "require_columns",
    "string_columns", "contains_any", "date_from_text", "decimal_number",
    "hour_from_text", "int_truncating", "is_integral", "is_numeric",
    "normalized_text", "ratio_rounded", "time_from_text",
]
