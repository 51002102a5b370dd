"""Schemas and readers of the accident tables.

The accident file, its arrival feed and the raw CSV export are read by name
from a folder of Parquet tables. Declared schemas let streams and CSV reads
skip inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RECORDS = "accident_records"
FEED = "accident_feed"
CSV_FILES = "accident_csv_files"
EXPORT_FILES = "accident_export_files"

# The 33 columns of an exported accident report, in export order.
ACCIDENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("accident_index", T.StringType()),
    ("first_road_class", T.StringType()),
    ("first_road_number", T.IntegerType()),
    ("second_road_class", T.StringType()),
    ("second_road_number", T.IntegerType()),
    ("accident_severity", T.StringType()),
    ("carriageway_hazards", T.StringType()),
    ("accident_date", T.StringType()),
    ("day_of_week", T.StringType()),
    ("did_police_officer_attend_scene_of_accident", T.DoubleType()),
    ("junction_control", T.StringType()),
    ("junction_detail", T.StringType()),
    ("latitude", T.StringType()),
    ("light_conditions", T.StringType()),
    ("local_authority_district", T.StringType()),
    ("local_authority_highway", T.StringType()),
    ("location_easting_osgr", T.LongType()),
    ("location_northing_osgr", T.LongType()),
    ("longitude", T.StringType()),
    ("lsoa_of_accident_location", T.StringType()),
    ("number_of_casualties", T.IntegerType()),
    ("number_of_vehicles", T.IntegerType()),
    ("pedestrian_crossing_physical_facilities", T.StringType()),
    ("police_force", T.StringType()),
    ("road_surface_conditions", T.StringType()),
    ("road_type", T.StringType()),
    ("special_conditions_at_site", T.StringType()),
    ("speed_limit", T.DoubleType()),
    ("accident_time", T.StringType()),
    ("urban_or_rural_area", T.StringType()),
    ("weather_conditions", T.StringType()),
    ("accident_year", T.IntegerType()),
    ("in_scotland", T.StringType()),
]

ACCIDENT_COLUMNS = [name for name, _ in ACCIDENT_FIELDS]

ACCIDENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ACCIDENT_FIELDS])

FEED_SCHEMA = T.StructType(
    [T.StructField("feed_seq", T.LongType(), True),
     T.StructField("received_at", T.TimestampType(), True)]
    + list(ACCIDENT_SCHEMA.fields))

CSV_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_number", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])


# Columns of the original export whose names are more than another case of ours.
EXPORT_NAMES = {"Date": "accident_date", "Time": "accident_time", "Year": "accident_year",
                "Local_Authority_(District)": "local_authority_district",
                "Local_Authority_(Highway)": "local_authority_highway"}


def table_name(name: str) -> str:
    """The accident table's name of a column of an original export."""
    return EXPORT_NAMES.get(name, name.lower())


def export_schema(header: list[str]) -> T.StructType:
    """The types of an original export with this header, under its own names."""
    types = dict(ACCIDENT_FIELDS)
    own = [table_name(name) for name in header]
    if "accident_severity" not in own:
        raise ValueError("the header lacks Accident_Severity, so no record has a label")
    if unknown := [name for name, known in zip(header, own) if known not in types]:
        raise ValueError(f"the header has unknown columns: {unknown}")
    return T.StructType([T.StructField(name, types[known], True) for name, known in zip(header, own)])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a tables folder by name."""
    return spark.read.parquet(table_path(folder, name))
