"""Learn the state applied to newly arriving accidents.

The outlier fences of the deduplicated valid rows and the category dictionary
of the clean table are learned once from the accident table and stored as
tables; new rows are then capped and encoded with them and never relearned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadprep.operators.encode import category_dictionary
from roadprep.plans.clean import clean_accidents
from roadprep.preset import ACCIDENTS, AccidentPreset
from roadprep.session import Workspace
from roadprep.streaming.feed import save_state


def learn_state(records: DataFrame, folder: str, preset: AccidentPreset = ACCIDENTS) -> None:
    """Fit fences and dictionary on the accident table and store them in ``folder``."""
    with Workspace(records.sparkSession) as workspace:
        cleaned = clean_accidents(records, preset, workspace=workspace, store_clean=False)
        save_state(cleaned.fences, category_dictionary(cleaned.clean, preset.category_columns), folder)
