"""Sources and sinks: the accident tables and CSV files."""

from roadprep.sources.csv import (
    ingest_csv,
    lossy_frame,
    read_csv_inferred,
    read_lines,
    write_lossy_csv,
    written_data_lines,
)
from roadprep.sources.tables import (
    ACCIDENT_COLUMNS,
    ACCIDENT_SCHEMA,
    CSV_FILES,
    CSV_LINES_SCHEMA,
    FEED,
    FEED_SCHEMA,
    RECORDS,
    read_table,
    table_path,
)

__all__ = [name for name in dir() if not name.startswith("_")]
