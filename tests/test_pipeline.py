"""Laws of the whole job on the smallest tables."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from roadprep.operators.sample import class_counts
from roadprep.plans import jobs, predict
from roadprep.plans.prepare import prepare_training_table

TRAINING_COLUMNS = [
    "accident_index", "first_road_class", "first_road_number", "second_road_class",
    "second_road_number", "accident_severity", "carriageway_hazards", "day_of_week",
    "did_police_officer_attend_scene_of_accident", "junction_control", "junction_detail",
    "latitude", "light_conditions", "longitude", "number_of_casualties", "number_of_vehicles",
    "pedestrian_crossing_physical_facilities", "road_surface_conditions", "road_type",
    "special_conditions_at_site", "speed_limit", "urban_or_rural_area", "weather_conditions",
    "accident_year", "in_scotland", "Date_std", "Time_std", "Hour_of_Day", "road_type_idx",
    "weather_conditions_idx", "road_surface_conditions_idx", "light_conditions_idx",
    "urban_or_rural_area_idx", "Is_Weekend", "Month", "Quarter", "Time_Period",
    "Vehicles_Per_Casualty", "Severity_Score", "High_Risk_Conditions"]


def _rows(df):
    return sorted((tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)
                   for r in df.collect()), key=str)


def test_training_table_laws(spark, tables_small, tmp_path):
    raw = jobs.records(spark, tables_small)
    result = prepare_training_table(raw, str(tmp_path / "csv"), report_path=str(tmp_path / "reports"))
    table = result.table
    assert table.columns == TRAINING_COLUMNS
    clean_sizes = {r["label"]: r["n_rows"] for r in class_counts(result.cleaned.clean).collect()}
    m = min(clean_sizes.values())
    sizes = {r["label"]: r["n_rows"] for r in class_counts(table).collect()}
    assert sizes == {c: m for c in ("slight", "serious", "fatal") if c in clean_sizes}
    kept = ["accident_index", "road_type", "number_of_casualties", "accident_severity"]
    assert table.select(kept).exceptAll(result.cleaned.clean.select(kept)).count() == 0
    bad = table.where(
        (F.col("Hour_of_Day") != F.hour("Time_std"))
        | (F.col("day_of_week") != F.dayofweek("Date_std"))
        | (F.col("Month") != F.month("Date_std"))
        | ((F.col("Is_Weekend") == 1) != F.dayofweek("Date_std").isin(1, 7)))
    assert bad.count() == 0
    for c in ("road_type", "weather_conditions", "road_surface_conditions", "light_conditions",
              "urban_or_rural_area"):
        k = table.select(c).distinct().count()
        codes = {r[0] for r in table.select(f"{c}_idx").distinct().collect()}
        assert codes == set(range(k))
    lines = spark.read.text(str(tmp_path / "csv")).where(F.col("value") != ",".join(TRAINING_COLUMNS))
    assert lines.count() == table.count()
    audit = spark.read.parquet(str(tmp_path / "reports" / "cleaning_report")).collect()[0]
    assert audit.rows_after == result.cleaned.clean.count()


def test_job_is_repeatable_and_partition_independent(spark, tables_small, tmp_path):
    raw = jobs.records(spark, tables_small)
    a = prepare_training_table(raw).table
    b = prepare_training_table(raw.repartition(5)).table
    assert _rows(a) == _rows(b)


def test_clean_table_laws(spark, tables_small):
    clean = jobs.clean_accidents(spark, tables_small)
    assert clean.where(~F.col("latitude").try_cast("double").between(-90, 90)).count() == 0
    strings = [f.name for f in clean.schema.fields if f.dataType.typeName() == "string"]
    nulls = clean.agg(*[F.count(F.when(F.col(n).isNull(), 1)).alias(n) for n in strings]).collect()[0]
    assert all(v == 0 for v in nulls)
    assert [f.dataType.typeName() for f in clean.schema.fields if f.name in
            ("speed_limit", "number_of_vehicles", "number_of_casualties", "accident_year")] == ["integer"] * 4


def test_road_and_weather_ranking(spark, tables_small):
    """Against pandas: rows that clean, one per key."""
    rows = jobs.records(spark, tables_small).dropna(subset=["accident_severity"]).toPandas()
    number = {n: pd.to_numeric(rows[n].str.strip(), errors="coerce") for n in ("latitude", "longitude")}
    rows = rows[number["latitude"].between(-90, 90) & number["longitude"].between(-180, 180)
                & (rows.speed_limit.isna() | rows.speed_limit.between(0, 150))
                & ~(rows.number_of_vehicles < 0) & ~(rows.number_of_casualties < 0)]
    rows["key"] = rows.accident_index.fillna("Unknown").str.strip(" ")
    for name in ("road_type", "weather_conditions"):
        rows[name] = rows[name].fillna("Unknown").str.strip(" ").str.lower()
    sizes = rows.drop_duplicates("key").groupby(["road_type", "weather_conditions"]).size()
    found = jobs.entry_top_road_weather(spark, tables_small).collect()
    assert len(found) == 10
    for row in found:
        assert abs(row.total_accidents - sizes[row.road_type, row.weather_conditions]) <= max(2, 0.02 * len(rows))
    assert sum(r.total_accidents for r in found) >= sizes.nlargest(10).sum() - 0.02 * len(rows)


def test_reduced_and_featured_tables(spark, tables_small):
    raw = jobs.records(spark, tables_small)
    reduced = jobs.reduce_accidents(spark, tables_small)
    assert len(reduced.columns) == 25 and reduced.count() == raw.count()
    featured = jobs.featurize_accidents(spark, tables_small)
    assert featured.columns == TRAINING_COLUMNS
    assert featured.count() == jobs.clean_accidents(spark, tables_small).count()
    plain = jobs.training_table_without_features(spark, tables_small)
    assert plain.columns[-1] == "Hour_of_Day" and set(plain.columns) < set(TRAINING_COLUMNS)
    summary = jobs.balanced_group_summary(spark, tables_small).collect()
    assert sum(r.total_accidents for r in summary) == plain.count()


def test_severity_model_scores_new_messages_as_stored(spark, tables, tmp_path):
    predict.train_severity_model(jobs.records(spark, tables), str(tmp_path / "model"))
    feed = jobs.feed(spark, tables).dropDuplicates(["feed_seq"])
    again = feed.withColumn("feed_seq", -F.col("feed_seq")).withColumn("accident_index", F.lit("other"))
    scored = predict.predict_severity(feed.union(again), str(tmp_path / "model"))
    found = {r.feed_seq: r for r in scored.collect()}
    assert all(abs(r.p_slight + r.p_serious + r.p_fatal - 1) < 1e-6 for r in found.values())
    assert all(r[1:] == found[-seq][1:] for seq, r in found.items())
    labels = {r.feed_seq: r.label for r in feed.select("feed_seq", F.lower(F.trim("accident_severity")).alias("label")).collect()}
    mean = {label: np.mean([r.p_fatal for seq, r in found.items() if labels.get(seq) == label])
            for label in ("slight", "fatal")}
    assert mean["fatal"] > mean["slight"]
