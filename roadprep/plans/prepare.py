"""The whole job: raw accident file to the balanced training table as CSV.

clean -> balance -> drop administrative columns -> features -> CSV folder.
The balanced rows are staged once: the class counts, the road and weather
summary, the category dictionary and the final table all read them, and the
balancing draw is not repeated per action.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadprep.operators.sample import balance_classes, class_counts
from roadprep.plans.clean import CleanResult, clean_accidents
from roadprep.plans.featurize import FeatureResult, featurize_accidents, numeric_and_hour
from roadprep.plans.reduce import ReduceResult, reduce_accidents
from roadprep.plans.reports import save_reports
from roadprep.preset import ACCIDENTS, AccidentPreset
from roadprep.session import Workspace
from roadprep.sources.csv import write_lossy_csv


@dataclass
class TrainingResult:
    table: DataFrame
    cleaned: CleanResult
    balanced: DataFrame
    reduced: ReduceResult
    features: FeatureResult | None
    class_counts_before: DataFrame
    class_counts_after: DataFrame

    def reports(self) -> dict[str, DataFrame]:
        """Cleaning audit and NULL profiles, class counts before and after
        balancing, and the road and weather summary of the balanced rows."""
        out = dict(self.cleaned.reports())
        out["class_counts"] = (
            self.class_counts_before.withColumn("stage", F.lit("clean"))
            .unionByName(self.class_counts_after.withColumn("stage", F.lit("balanced"))))
        out["balanced_group_summary"] = self.reduced.summary
        return out


def balanced_clean_rows(raw: DataFrame, preset: AccidentPreset = ACCIDENTS, seed: int | None = None,
                        workspace: Workspace | None = None) -> tuple[CleanResult, DataFrame]:
    """Clean the raw rows, then undersample the classes; the draw is staged."""
    cleaned = clean_accidents(raw, preset, workspace=workspace)
    balanced = balance_classes(cleaned.clean, preset.classes, preset.label,
                               preset.seed if seed is None else seed)
    return cleaned, cleaned.workspace.stage(balanced, "balanced")


def prepare_training_table(raw: DataFrame, output_path: str | None = None,
                           preset: AccidentPreset = ACCIDENTS, with_features: bool = True,
                           seed: int | None = None, report_path: str | None = None,
                           workspace: Workspace | None = None) -> TrainingResult:
    """Run the whole job; write the table as headed CSV parts when a path is given.

    With ``with_features`` off the table is the plain training table: the
    balanced, reduced rows with numeric coordinates and the hour only.
    The output folder is replaced whole on every run. The reports are written
    under ``report_path`` when given. The result reads tables staged in
    ``workspace``.
    """
    cleaned, balanced = balanced_clean_rows(raw, preset, seed, workspace)
    reduced = reduce_accidents(balanced, preset)
    if with_features:
        features = featurize_accidents(reduced.rows, None, preset, cleaned.workspace)
        table = features.table
    else:
        features = None
        table = numeric_and_hour(reduced.rows, preset)
    if output_path is not None:
        write_lossy_csv(table, output_path)
    result = TrainingResult(
        table=table,
        cleaned=cleaned,
        balanced=balanced,
        reduced=reduced,
        features=features,
        class_counts_before=class_counts(cleaned.clean, preset.label),
        class_counts_after=class_counts(balanced, preset.label),
    )
    if report_path is not None:
        save_reports(result.reports(), report_path)
    return result
