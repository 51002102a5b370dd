"""The feature stage: clean, reduced rows to the model table.

Features are appended in a fixed order after the clean columns: hour, the five
category codes, weekend flag, month, quarter, part of day, vehicle ratio,
severity score and the high-risk flag; the weekday text is replaced by its
number in place. The category dictionary is learned from the input rows
unless a stored one is given.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadprep.functions import col
from roadprep.operators.encode import category_dictionary, index_encode
from roadprep.operators.features import (
    cast_coordinates,
    coerce_numeric,
    day_of_week,
    hour_of_day,
    is_weekend,
    keyword_flag,
    month_quarter,
    ordinal_score,
    safe_ratio,
    time_period,
)
from roadprep.operators.profile import derived_null_check
from roadprep.preset import ACCIDENTS, HOUR_OF_DAY, AccidentPreset
from roadprep.session import Workspace


@dataclass
class FeatureResult:
    table: DataFrame
    dictionary: DataFrame
    null_check: DataFrame
    hour_histogram: DataFrame

    def reports(self) -> dict[str, DataFrame]:
        return {"derived_null_check": self.null_check, "hour_histogram": self.hour_histogram,
                "category_dictionary": self.dictionary}


def numeric_and_hour(df: DataFrame, preset: AccidentPreset = ACCIDENTS) -> DataFrame:
    """Numeric coordinates and ``Hour_of_Day``: the columns the training table
    gains before the other features."""
    return hour_of_day(cast_coordinates(df, preset), preset)


def featurize_accidents(df: DataFrame, dictionary: DataFrame | None = None,
                        preset: AccidentPreset = ACCIDENTS, workspace: Workspace | None = None) -> FeatureResult:
    """Derive every model feature of clean, reduced accident rows.

    A dictionary learned here is staged in ``workspace``.
    """
    base = coerce_numeric(numeric_and_hour(df, preset), preset)
    workspace = workspace or Workspace(df.sparkSession)
    learned = dictionary if dictionary is not None else workspace.stage(
        category_dictionary(base, preset.category_columns), "dictionary")
    out = index_encode(base, learned, preset.category_columns)
    out = day_of_week(out, preset)
    out = is_weekend(out, preset)
    out = month_quarter(out, preset)
    out = time_period(out, preset)
    out = safe_ratio(out, preset)
    out = ordinal_score(out, preset)
    out = keyword_flag(out, preset)
    null_check = derived_null_check(base, {
        "latitude_nulls": col(preset.latitude),
        "longitude_nulls": col(preset.longitude),
        "hour_nulls": col(HOUR_OF_DAY)})
    histogram = base.groupBy(HOUR_OF_DAY).agg(F.count(F.lit(1)).alias("n_rows"))
    return FeatureResult(table=out, dictionary=learned, null_check=null_check,
                         hour_histogram=histogram)
