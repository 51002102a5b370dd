"""A severity classifier learned from the training table, stored and applied to arriving accidents.

The model is stored with the outlier fences and category codes its training rows were
made with, and new rows are capped and encoded by those; nothing is learned from them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadprep.functions import col, replace_columns, string_columns
from roadprep.operators.outliers import capped, fences_as_dict
from roadprep.operators.sample import balance_classes, label_of
from roadprep.plans.clean import deduplicated_rows, fit_fences, standardize
from roadprep.plans.featurize import featurize_accidents
from roadprep.plans.prepare import prepare_training_table
from roadprep.preset import ACCIDENTS, DATE_STD, HIGH_RISK, HOUR_OF_DAY, IS_WEEKEND, MONTH, AccidentPreset
from roadprep.session import Workspace, claim_output
from roadprep.streaming.feed import clean_messages, save_state

#: Years whose models are learned side by side, as each consists of many short Spark jobs.
YEARS_AT_ONCE = 4


def _inputs(table: DataFrame, preset: AccidentPreset) -> DataFrame:
    """``table`` with the vector the model reads; a missing value or unseen category is -1."""
    names = [*preset.capped_columns, HOUR_OF_DAY, MONTH, IS_WEEKEND, HIGH_RISK,
             *(f"{name}_idx" for name in preset.category_columns)]
    filled = table.select("*", *[F.coalesce(col(name).cast("double"), F.lit(-1.0)).alias(f"__in_{i}")
                                 for i, name in enumerate(names)])
    columns = [f"__in_{i}" for i in range(len(names))]
    return VectorAssembler(inputCols=columns, outputCol="__inputs").transform(filled).drop(*columns)


def train_severity_model(records: DataFrame, folder: str, preset: AccidentPreset = ACCIDENTS) -> None:
    """Learn severity from the balanced training rows; store model, fences and category codes in ``folder``."""
    with Workspace(records.sparkSession) as workspace:
        result = prepare_training_table(records, preset=preset, workspace=workspace)
        save_state(result.cleaned.fences, result.features.dictionary, folder)
        model = _fit_forest(result.table, preset, workspace)
        claim_output(records.sparkSession, f"{folder}/model")
        model.write().overwrite().save(f"{folder}/model")


def _fit_forest(table: DataFrame, preset: AccidentPreset, workspace: Workspace,
                trees: int = 60) -> RandomForestClassificationModel:
    """A forest for the classes of the preset, also where ``table`` lacks some of them."""
    number = F.array_position(F.array(*map(F.lit, preset.classes)), label_of(table, preset.label)) - 1
    label = number.cast("double").alias("__label", metadata={
        "ml_attr": {"type": "nominal", "name": "__label", "vals": list(preset.classes)}})
    rows = workspace.stage(_inputs(table, preset).select("__inputs", label), "inputs")
    return RandomForestClassifier(featuresCol="__inputs", labelCol="__label", numTrees=trees, maxDepth=7,
                                  seed=preset.seed).fit(rows)


def _limited(rows: DataFrame, fences: dict[str, tuple[float, float]], preset: AccidentPreset) -> DataFrame:
    """``rows`` with the measures capped to ``fences``, as integers."""
    return replace_columns(rows, {
        name: capped(col(name).cast("double"), *fences[name]).try_cast("int") for name in preset.capped_columns})


def predict_severity(messages: DataFrame, folder: str, preset: AccidentPreset = ACCIDENTS) -> DataFrame:
    """The probability of each severity class for every message that passes the cleaning rules."""
    spark = messages.sparkSession
    fences = fences_as_dict(spark.read.parquet(f"{folder}/fences"))
    model = RandomForestClassificationModel.load(f"{folder}/model")
    cleaned = clean_messages(messages, preset)
    table = featurize_accidents(_limited(cleaned, fences, preset), spark.read.parquet(f"{folder}/dictionary"), preset).table
    scored = model.setPredictionCol("").setRawPredictionCol("").setProbabilityCol("__chances").transform(
        _inputs(table, preset))
    chances = vector_to_array("__chances")
    scored = scored.select("feed_seq", *[F.coalesce(F.get(chances, F.lit(i)), F.lit(0.0)).alias(f"p_{name}")
                                         for i, name in enumerate(preset.classes)])
    best = F.greatest(*[f"p_{name}" for name in preset.classes])
    return scored.withColumn("predicted_severity", F.coalesce(
        *[F.when(F.col(f"p_{name}") == best, F.lit(name)) for name in preset.classes]))


def backtest_severity(records: DataFrame, preset: AccidentPreset = ACCIDENTS, trees: int = 30) -> DataFrame:
    """How a model of all earlier years labels the accidents of each year after the first.

    Records are cleaned once, without capping; those without a date or one of the preset's
    labels are left out. Fences, category codes and model of a year are learned from the years
    before it: their rows are capped, balanced and given features as the training table is. A
    class that no earlier year has is never predicted.

    Returns test_year, actual, predicted and n_accidents for every combination of labels. The
    loop is over calendar years, and nine counts a year are all that reaches the driver.
    """
    spark = records.sparkSession
    year, label = F.year(DATE_STD), label_of(records, preset.label)
    with Workspace(spark) as workspace:
        rows = standardize(deduplicated_rows(records, preset), string_columns(records), preset)
        rows = workspace.stage(rows.where(year.isNotNull() & label.isin(*preset.classes)), "clean")
        years = sorted(r.year for r in rows.select(year.alias("year")).distinct().collect())[1:]

        def test(tested: int) -> list[tuple[int, str, str, int]]:
            return _tested_labels(rows.where(year < tested), rows.where(year == tested), tested, preset, trees)

        with ThreadPoolExecutor(YEARS_AT_ONCE) as pool:
            counts = [row for some in pool.map(inheritable_thread_target(spark)(test), years) for row in some]
    every = [(tested, actual, predicted, 0) for tested in years for actual in preset.classes for predicted in preset.classes]
    return (spark.createDataFrame(every + counts, "test_year int, actual string, predicted string, n_accidents long")
            .groupBy("test_year", "actual", "predicted").agg(F.sum("n_accidents").alias("n_accidents")))


def _tested_labels(earlier: DataFrame, tested: DataFrame, year: int, preset: AccidentPreset,
                   trees: int) -> list[tuple[int, str, str, int]]:
    """Year, actual label, label predicted from the ``earlier`` rows, and how many ``tested`` rows have both."""
    with Workspace(earlier.sparkSession) as workspace:
        fences = fences_as_dict(fit_fences(earlier, preset))
        balanced = balance_classes(_limited(earlier, fences, preset), preset.classes, preset.label, preset.seed)
        features = featurize_accidents(workspace.stage(balanced, "balanced"), None, preset, workspace)
        model = _fit_forest(features.table, preset, workspace, trees)
        table = featurize_accidents(_limited(tested, fences, preset), features.dictionary, preset).table
        scored = model.setPredictionCol("__class").transform(_inputs(table, preset))
        counts = scored.groupBy(label_of(table, preset.label).alias("actual"), "__class").count().collect()
    return [(year, r["actual"], preset.classes[int(r["__class"])], r["count"]) for r in counts]
