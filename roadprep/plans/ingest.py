"""Ingest exported accident CSV files into a typed table.

Files are read with the declared accident schema, never inferred, so a
malformed record cannot change a column's type for everyone else: records
with the wrong field count or a value that does not parse go to a quarantine
table with file name, record text and reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadprep.functions import col
from roadprep.session import Workspace, replace_output
from roadprep.sources.csv import header_names, ingest_csv
from roadprep.sources.csv_records import read_records
from roadprep.sources.tables import ACCIDENT_SCHEMA, export_schema


def ingest_accident_files(spark: SparkSession, folder: str, output: str, source_column: str | None = None,
                          own_names: bool = False) -> tuple[DataFrame, DataFrame]:
    """Write ``output/typed`` and ``output/quarantine`` and return both tables.

    With ``own_names`` the typed table has the names of the files' own header, which must
    be those of the original export.
    """
    with Workspace(spark) as workspace:
        headers, records = read_records(spark, folder, source_column, workspace.stage)
        header = header_names(headers)
        schema = export_schema(header) if own_names else ACCIDENT_SCHEMA
        parsed = workspace.stage(ingest_csv(records, schema, header), "parsed")
        typed = parsed.where("reason is null").select(*[col(name) for name in schema.names], "source_file")
        rejected = parsed.where("reason is not null").select("source_file", "record", "reason")
        replace_output(typed.write, typed, f"{output}/typed")
        replace_output(rejected.write, rejected, f"{output}/quarantine")
    return spark.read.parquet(f"{output}/typed"), spark.read.parquet(f"{output}/quarantine")
