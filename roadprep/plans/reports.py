"""Saving the side reports of a job as small tables.

Every report is a bounded aggregate (one row, or one row per class, group or
hour), written as a Parquet table named after it under a job's report
folder, where later runs and people can read it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from roadprep.session import replace_output

log = logging.getLogger("roadprep")


def save_reports(reports: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Write each report to ``folder/<name>``, replacing an earlier run's."""
    paths = {}
    for name, df in reports.items():
        path = f"{folder.rstrip('/')}/{name}"
        replace_output(df.write, df, path)
        paths[name] = path
        log.info("report %s written to %s", name, path)
    return paths
