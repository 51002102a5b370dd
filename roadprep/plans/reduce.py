"""The reduction stage: drop administrative columns, report the group summary.

The summary is a side output: the rows pass through with the eight columns
removed. All three reports are lazy DataFrames that cost nothing unless used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from roadprep.operators.features import drop_columns
from roadprep.operators.summarize import group_count, group_summary, top_groups
from roadprep.plans.reports import save_reports
from roadprep.session import replace_output
from roadprep.preset import ACCIDENTS, AccidentPreset


@dataclass
class ReduceResult:
    rows: DataFrame
    summary: DataFrame
    top: DataFrame
    n_groups: DataFrame

    def save_reports(self, folder: str, top_k: int = 10) -> None:
        """Write the summary once; the top groups and the group count are read
        from the written summary, a table of one row per group."""
        path = f"{folder.rstrip('/')}/group_summary"
        replace_output(self.summary.write, self.summary, path)
        written = self.summary.sparkSession.read.parquet(path)
        save_reports({"top_groups": top_groups(written, top_k), "group_count": group_count(written)}, folder)


def reduce_accidents(df: DataFrame, preset: AccidentPreset = ACCIDENTS,
                     top_k: int = 10) -> ReduceResult:
    """Drop the preset's administrative columns and report the road and
    weather summary of the same rows."""
    summary = group_summary(df, preset.group_keys, preset.casualties, preset.speed_limit)
    return ReduceResult(
        rows=drop_columns(df, preset.dropped_columns),
        summary=summary,
        top=top_groups(summary, top_k, preset.group_keys),
        n_groups=group_count(summary),
    )
