"""Column expressions for lenient reading of messy values.

Every expression here is built from ``pyspark.sql.functions`` so it runs inside
whole-stage codegen, and none of them raises on bad input whatever the
session's ANSI setting: text that is not a number, a date or a time of day
becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal number, optionally signed, with an optional exponent,
# possibly surrounded by white space.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Day-first and ISO dates with two-digit day and month and a four-digit year.
DAY_FIRST_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Hour 00-23 and minute 00-59, with optional seconds 00-59.
HOUR_MINUTE = r"^([01][0-9]|2[0-3]):[0-5][0-9]$"
HOUR_MINUTE_SECOND = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
            T.DoubleType, T.DecimalType)
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, _NUMERIC)


def is_integral(dtype: T.DataType) -> bool:
    return isinstance(dtype, _INTEGRAL)


def decimal_number(c: Column, dtype: T.DataType) -> Column:
    """Read a value as a double.

    Numbers are widened as they are (NaN stays NaN). Text must be a plain
    decimal number, white space around it ignored; anything else, such as
    ``NA`` or ``Unknown``, gives NULL.
    """
    if is_numeric(dtype) or isinstance(dtype, T.BooleanType):
        return c.cast("double")
    text = c.cast("string")
    # The cast itself ignores surrounding white space; the pattern only
    # rejects what is not a plain decimal (NaN, Infinity, type suffixes).
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def int_truncating(c: Column, dtype: T.DataType) -> Column:
    """Cast to int, truncating toward zero.

    NULL, NaN, text that is not a number and values outside the int range all
    give NULL instead of an error.
    """
    if is_integral(dtype):
        return c.try_cast("int")
    if isinstance(dtype, T.BooleanType):
        return c.cast("int")
    number = decimal_number(c, dtype)
    return F.when(~F.isnan(number), number.try_cast("int"))


def normalized_text(c: Column) -> Column:
    """Trim U+0020 spaces at both ends, then lowercase."""
    return F.lower(F.trim(c))


def date_from_text(c: Column, dtype: T.DataType) -> Column:
    """Parse ``dd/MM/yyyy``, else ``yyyy-MM-dd``, else NULL.

    Each pattern must match the whole text with its exact field widths and
    name a real calendar date.
    """
    if isinstance(dtype, T.DateType):
        return c
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(c)
    text = c.cast("string")
    return F.coalesce(
        F.when(text.rlike(DAY_FIRST_DATE), F.try_to_date(text, "dd/MM/yyyy")),
        F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd")),
    )


def time_from_text(c: Column, dtype: T.DataType) -> Column:
    """Parse ``HH:mm``, else ``HH:mm:ss``, else NULL, as a timestamp on 1970-01-01.

    The timestamp is in the session time zone. A value already typed as a
    timestamp (as CSV inference may produce) keeps only its time of day, so
    the date is 1970-01-01 whatever day the data was read.
    """
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        text = F.date_format(c, "HH:mm:ss")
    else:
        text = c.cast("string")
    return F.coalesce(
        F.when(text.rlike(HOUR_MINUTE), F.try_to_timestamp(text, F.lit("HH:mm"))),
        F.when(text.rlike(HOUR_MINUTE_SECOND), F.try_to_timestamp(text, F.lit("HH:mm:ss"))),
    )


def hour_from_text(c: Column, dtype: T.DataType) -> Column:
    """Hour of day, 0-23, of a time read by :func:`time_from_text`."""
    return F.hour(time_from_text(c, dtype)).cast("int")


def ratio_rounded(numerator: Column, denominator: Column, integral: bool) -> Column:
    """``numerator / denominator`` rounded to 2 places, halves away from zero.

    For whole numbers the rounding is done in exact integer arithmetic on the
    quotient; otherwise on the double quotient.
    """
    if integral:
        a = numerator.cast("long")
        b = denominator.cast("long")
        hundredths = F.floor((F.abs(a) * 200 + b) / (b * 2))
        return (F.signum(a) * hundredths / F.lit(100.0)).cast("double")
    return F.round(F.try_divide(numerator.cast("double"), denominator.cast("double")), 2)


def contains_any(c: Column, words: list[str] | tuple[str, ...]) -> Column:
    """True when the text holds any of the words as a plain substring."""
    cond = None
    for w in words:
        term = c.contains(w)
        cond = term if cond is None else (cond | term)
    return cond if cond is not None else F.lit(False)
