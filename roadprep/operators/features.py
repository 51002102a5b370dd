"""Model features: numeric coordinates, hour, calendar fields, part of day,
vehicle ratio, severity score and the high-risk flag.

Each feature is a column expression appended in one projection. Sources can be
given as expressions, so the same feature runs on clean rows (from the parsed
``Date_std`` and ``Time_std``) and on raw rows (parsing the text on the fly).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadprep.functions import (
    col,
    contains_any,
    data_type,
    date_from_text,
    decimal_number,
    is_integral,
    normalized_text,
    ratio_rounded,
    replace_columns,
    require_columns,
    time_from_text,
)
from roadprep.operators.clean import cast_doubles, cast_ints
from roadprep.preset import (
    ACCIDENTS,
    DATE_STD,
    HIGH_RISK,
    HOUR_OF_DAY,
    IS_WEEKEND,
    MONTH,
    QUARTER,
    SEVERITY_SCORE,
    TIME_PERIOD,
    TIME_STD,
    VEHICLES_PER_CASUALTY,
    AccidentPreset,
)


def date_source(df: DataFrame, preset: AccidentPreset = ACCIDENTS) -> Column:
    """The parsed date: ``Date_std`` when present, else parsed from the text."""
    if DATE_STD in df.columns:
        return col(DATE_STD)
    require_columns(df, preset.date)
    return date_from_text(col(preset.date), data_type(df, preset.date))


def hour_source(df: DataFrame, preset: AccidentPreset = ACCIDENTS) -> Column:
    """The hour of day: ``Hour_of_Day``, else from ``Time_std``, else from the text."""
    if HOUR_OF_DAY in df.columns:
        return col(HOUR_OF_DAY)
    if TIME_STD in df.columns:
        return F.hour(col(TIME_STD)).cast("int")
    require_columns(df, preset.time)
    return F.hour(time_from_text(col(preset.time), data_type(df, preset.time))).cast("int")


def cast_coordinates(df: DataFrame, preset: AccidentPreset = ACCIDENTS) -> DataFrame:
    """Latitude and longitude as double; placeholders become NULL, ranges unchecked."""
    require_columns(df, preset.latitude, preset.longitude)
    return cast_doubles(df, (preset.latitude, preset.longitude))


def coerce_numeric(df: DataFrame, preset: AccidentPreset = ACCIDENTS) -> DataFrame:
    """Counts, speed, year and hour to int and coordinates to double, where present."""
    ints = tuple(n for n in (*preset.int_columns, HOUR_OF_DAY) if n in df.columns)
    return cast_doubles(cast_ints(df, ints), (preset.latitude, preset.longitude))


def hour_of_day(df: DataFrame, preset: AccidentPreset = ACCIDENTS) -> DataFrame:
    """Append ``Hour_of_Day``, 0-23, NULL where there is no time."""
    return replace_columns(df, {HOUR_OF_DAY: hour_source(df, preset)})


def day_of_week(df: DataFrame, preset: AccidentPreset = ACCIDENTS,
                target: str | None = None) -> DataFrame:
    """Set the weekday number, 1 Sunday to 7 Saturday, of the parsed date.

    By default the weekday column is replaced in place; the old text is not
    consulted.
    """
    return replace_columns(df, {target or preset.weekday: F.dayofweek(date_source(df, preset))})


def is_weekend(df: DataFrame, preset: AccidentPreset = ACCIDENTS) -> DataFrame:
    """Append ``Is_Weekend``: 1 on Saturdays and Sundays, else 0 (also for no date)."""
    flag = F.when(F.dayofweek(date_source(df, preset)).isin(1, 7), F.lit(1)).otherwise(F.lit(0))
    return replace_columns(df, {IS_WEEKEND: flag})


def month_quarter(df: DataFrame, preset: AccidentPreset = ACCIDENTS) -> DataFrame:
    """Append ``Month`` and ``Quarter`` of the parsed date; NULL without a date."""
    d = date_source(df, preset)
    return replace_columns(df, {MONTH: F.month(d), QUARTER: F.quarter(d)})


def day_part(hour: Column, preset: AccidentPreset = ACCIDENTS) -> Column:
    """Name of the part of day of an hour; bounds included; default otherwise."""
    expr = None
    for name, lo, hi in preset.day_parts:
        cond = hour.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(preset.default_day_part))


def time_period(df: DataFrame, preset: AccidentPreset = ACCIDENTS) -> DataFrame:
    """Append ``Time_Period``: morning, afternoon, evening, else night."""
    return replace_columns(df, {TIME_PERIOD: day_part(hour_source(df, preset), preset)})


def vehicles_per_casualty(df: DataFrame, preset: AccidentPreset = ACCIDENTS) -> Column:
    vehicles, casualties = col(preset.vehicles), col(preset.casualties)
    integral = (is_integral(data_type(df, preset.vehicles))
                and is_integral(data_type(df, preset.casualties)))
    v = decimal_number(vehicles, data_type(df, preset.vehicles))
    c = decimal_number(casualties, data_type(df, preset.casualties))
    ratio = ratio_rounded(vehicles if integral else v, casualties if integral else c, integral)
    return F.when(c > 0, ratio).otherwise(v)


def safe_ratio(df: DataFrame, preset: AccidentPreset = ACCIDENTS) -> DataFrame:
    """Append ``Vehicles_Per_Casualty``: vehicles / casualties to 2 places when
    casualties are above 0, else the vehicle count as double."""
    require_columns(df, preset.vehicles, preset.casualties)
    return replace_columns(df, {VEHICLES_PER_CASUALTY: vehicles_per_casualty(df, preset)})


def severity_score(label: Column, preset: AccidentPreset = ACCIDENTS) -> Column:
    expr = None
    for name, score in preset.severity_scores:
        cond = label == F.lit(name)
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return expr.otherwise(F.lit(0))


def ordinal_score(df: DataFrame, preset: AccidentPreset = ACCIDENTS) -> DataFrame:
    """Append ``Severity_Score`` from the trimmed, lowercased label; others score 0."""
    require_columns(df, preset.label)
    return replace_columns(df, {SEVERITY_SCORE: severity_score(normalized_text(col(preset.label)), preset)})


def high_risk(df: DataFrame, preset: AccidentPreset = ACCIDENTS) -> Column:
    weather = F.lower(col(preset.weather))
    surface = F.lower(col(preset.surface))
    light = F.lower(col(preset.light))
    cond = (contains_any(weather, preset.risk_weather_words)
            & contains_any(surface, preset.risk_surface_words)
            & contains_any(light, preset.risk_light_words))
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def keyword_flag(df: DataFrame, preset: AccidentPreset = ACCIDENTS) -> DataFrame:
    """Append ``High_Risk_Conditions``: 1 for bad weather and a bad surface in
    the dark at once, by plain substrings after lowercasing; NULL matches nothing."""
    require_columns(df, preset.weather, preset.surface, preset.light)
    return replace_columns(df, {HIGH_RISK: high_risk(df, preset)})


def drop_columns(df: DataFrame, names: tuple[str, ...] = ACCIDENTS.dropped_columns) -> DataFrame:
    """Drop whichever of the named columns exist, matching names exactly."""
    gone = set(names)
    return df.select(*[col(n) for n in df.columns if n not in gone])
