"""Cleaning steps: missing labels, text fill and trim, validity, duplicates,
case, dates, times and integer casts.

Every step is a ``DataFrame -> DataFrame`` function built from column
expressions. Filters stay declarative so Catalyst can push them into the scan;
text steps change all their columns in one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadprep.functions import (
    col,
    data_type,
    date_from_text,
    decimal_number,
    has_columns,
    int_truncating,
    replace_columns,
    require_columns,
    string_columns,
    time_from_text,
)
from roadprep.preset import ACCIDENTS, DATE_STD, TIME_STD, AccidentPreset


def drop_missing_label(df: DataFrame, label: str = ACCIDENTS.label) -> DataFrame:
    """Remove rows whose label is NULL; empty or blank labels stay."""
    require_columns(df, label)
    return df.where(col(label).isNotNull())


def fill_strings(df: DataFrame, value: str = ACCIDENTS.fill_value,
                 columns: list[str] | None = None) -> DataFrame:
    """Replace NULL by ``value`` in every string column (or the given ones)."""
    names = string_columns(df) if columns is None else list(columns)
    return replace_columns(df, {n: F.coalesce(col(n), F.lit(value)) for n in names})


def trim_strings(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Strip leading and trailing U+0020 spaces; tabs and no-break spaces stay."""
    names = string_columns(df) if columns is None else list(columns)
    return replace_columns(df, {n: F.trim(col(n)) for n in names})


def lowercase_strings(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Lowercase text by Unicode rules, independent of locale.

    With ``columns`` given, only those that are still strings are changed, so
    a column that an earlier step turned into a number is left alone.
    """
    strings = set(string_columns(df))
    names = [n for n in (columns if columns is not None else strings) if n in strings]
    return replace_columns(df, {n: F.lower(col(n)) for n in names})


def in_range(df: DataFrame, name: str, low: float | None, high: float | None) -> Column:
    """NULL passes; otherwise the value read as a number lies within the bounds.

    Text that is not a number fails, and so does NaN.
    """
    value = decimal_number(col(name), data_type(df, name))
    # NaN orders above every number, so an upper bound (infinite when none is
    # given) also rejects it.
    lo = F.lit(float("-inf") if low is None else float(low))
    hi = F.lit(float("inf") if high is None else float(high))
    return col(name).isNull() | F.coalesce(value.between(lo, hi), F.lit(False))


def geo_filter(df: DataFrame, latitude: str = ACCIDENTS.latitude,
               longitude: str = ACCIDENTS.longitude,
               latitude_range: tuple[float, float] = ACCIDENTS.latitude_range,
               longitude_range: tuple[float, float] = ACCIDENTS.longitude_range) -> DataFrame:
    """Keep rows with coordinates missing or within range.

    Applies only when both coordinate columns exist; otherwise every row stays.
    """
    if not has_columns(df, latitude, longitude):
        return df
    return df.where(in_range(df, latitude, *latitude_range)
                    & in_range(df, longitude, *longitude_range))


def range_filter(df: DataFrame, name: str = ACCIDENTS.speed_limit,
                 bounds: tuple[float, float] = ACCIDENTS.speed_range) -> DataFrame:
    """Keep rows whose value is NULL or within ``bounds``, bounds included."""
    require_columns(df, name)
    return df.where(in_range(df, name, *bounds))


def non_negative_filter(df: DataFrame,
                        columns: tuple[str, ...] = ACCIDENTS.count_columns) -> DataFrame:
    """Keep rows whose counts are NULL or at least 0."""
    require_columns(df, *columns)
    cond = F.lit(True)
    for n in columns:
        cond = cond & in_range(df, n, 0.0, None)
    return df.where(cond)


def validity_rules(df: DataFrame, preset: AccidentPreset = ACCIDENTS) -> list[tuple[str, Column]]:
    """The row rules of cleaning, in order, as ``(reason, passes)`` pairs.

    Rules whose columns are absent are left out, as the filters skip them.
    """
    rules: list[tuple[str, Column]] = []
    if has_columns(df, preset.latitude, preset.longitude):
        rules.append(("bad_latitude", in_range(df, preset.latitude, *preset.latitude_range)))
        rules.append(("bad_longitude", in_range(df, preset.longitude, *preset.longitude_range)))
    if has_columns(df, preset.speed_limit):
        rules.append(("bad_speed_limit", in_range(df, preset.speed_limit, *preset.speed_range)))
    if has_columns(df, preset.vehicles):
        rules.append(("negative_vehicles", in_range(df, preset.vehicles, 0.0, None)))
    if has_columns(df, preset.casualties):
        rules.append(("negative_casualties", in_range(df, preset.casualties, 0.0, None)))
    return rules


def first_failed_rule(rules: list[tuple[str, Column]]) -> Column:
    """The reason of the first rule a row fails, NULL when it passes them all."""
    reason = F.lit(None).cast("string")
    for name, passes in reversed(rules):
        reason = F.when(~passes, F.lit(name)).otherwise(reason)
    return reason


def apply_validity_filters(df: DataFrame, preset: AccidentPreset = ACCIDENTS) -> DataFrame:
    """geo_filter, range_filter and non_negative_filter in one predicate."""
    cond = F.lit(True)
    for _, passes in validity_rules(df, preset):
        cond = cond & passes
    return df.where(cond)


def dedup_by_key(df: DataFrame, key: str = ACCIDENTS.key) -> DataFrame:
    """Keep one whole row per key; all NULL keys form one key.

    Keys compare exactly. The survivor is the row whose other columns, in
    column order, are smallest, so the choice is the same for any
    partitioning. The grouping aggregates partially before the shuffle, so a
    key holding a large share of the rows is reduced map-side instead of
    landing in one task.
    """
    require_columns(df, key)
    others = [n for n in df.columns if n != key]
    if not others:
        return df.dropDuplicates([key])
    kept = df.groupBy(col(key).alias(key)).agg(
        F.min(F.struct(*[col(n).alias(n) for n in others])).alias("__row"))
    return kept.select(*[col(key) if n == key else F.col("__row")[n].alias(n) for n in df.columns])


def dedup_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; NULL equals NULL and NaN equals NaN."""
    return df.distinct()


def parse_date(df: DataFrame, source: str = ACCIDENTS.date, target: str = DATE_STD) -> DataFrame:
    """Append ``target``: the date read as ``dd/MM/yyyy``, else ``yyyy-MM-dd``."""
    require_columns(df, source)
    return replace_columns(df, {target: date_from_text(col(source), data_type(df, source))})


def parse_time(df: DataFrame, source: str = ACCIDENTS.time, target: str = TIME_STD) -> DataFrame:
    """Append ``target``: the time of day as a timestamp on 1970-01-01."""
    require_columns(df, source)
    return replace_columns(df, {target: time_from_text(col(source), data_type(df, source))})


def cast_ints(df: DataFrame, columns: tuple[str, ...] = ACCIDENTS.int_columns) -> DataFrame:
    """Cast the present columns to int, truncating, with bad values as NULL."""
    names = [n for n in columns if n in df.columns]
    return replace_columns(df, {n: int_truncating(col(n), data_type(df, n)) for n in names})


def cast_doubles(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Read the present columns as decimal numbers; bad text becomes NULL."""
    names = [n for n in columns if n in df.columns]
    return replace_columns(df, {n: decimal_number(col(n), data_type(df, n)) for n in names})
