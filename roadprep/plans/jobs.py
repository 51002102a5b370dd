"""Ready-to-run jobs over a folder of accident tables.

Each job takes the session and the folder holding ``accident_records``,
``accident_feed`` and ``accident_csv_files`` as Parquet, runs one question or
stage over the whole tables, and returns the result as a lazy DataFrame. Jobs
that write output take an optional target folder; without one they write
under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadprep.functions import col, data_type, date_from_text, decimal_number, normalized_text
from roadprep.operators import clean as cl
from roadprep.operators import (dependencies, drift, encode, features, linkage, nearby, outliers, profile, sample, series,
                                summarize, upsert, weights)
from roadprep.operators.features import date_source, day_part, high_risk, hour_source
from roadprep.plans import fences, predict
from roadprep.plans.clean import clean_accidents as run_cleaning
from roadprep.plans.clean import clean_uncapped, cleaning_audit_only
from roadprep.plans.clean import null_counts_after_clean as count_nulls_after_clean
from roadprep.plans.featurize import featurize_accidents as run_features
from roadprep.plans.ingest import ingest_accident_files
from roadprep.plans.prepare import balanced_clean_rows, prepare_training_table as run_job
from roadprep.plans.reduce import reduce_accidents as run_reduction
from roadprep.plans.reports import save_reports
from roadprep.preset import ACCIDENTS, DATE_STD, EXPORTED_ACCIDENTS, IS_WEEKEND, TIME_PERIOD, AccidentPreset
from roadprep.session import Workspace, latest_version, replace_output, scratch_path, stage, write_version
from roadprep.streaming.feed import arrival_day
from roadprep.sources import csv as csv_io
from roadprep.sources.tables import ACCIDENT_COLUMNS, CSV_FILES, FEED, RECORDS, read_table, table_name

P = ACCIDENTS


def records(spark: SparkSession, tables: str) -> DataFrame:
    """The raw accident table."""
    return read_table(spark, tables, RECORDS)


def feed(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, FEED)


# Cleaning steps, each over the whole raw table.

def drop_missing_label(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows that carry a severity label."""
    return cl.drop_missing_label(records(spark, tables))


def fill_strings(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows with missing text replaced by the fill value."""
    return cl.fill_strings(records(spark, tables), P.fill_value)


def trim_strings(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows with text trimmed of spaces."""
    return cl.trim_strings(records(spark, tables))


def geo_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows with missing or valid coordinates."""
    return cl.geo_filter(records(spark, tables))


def range_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows with a missing or plausible speed limit."""
    return cl.range_filter(records(spark, tables))


def non_negative_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows whose vehicle and casualty counts are missing or not negative."""
    return cl.non_negative_filter(records(spark, tables))


def dedup_by_key(spark: SparkSession, tables: str) -> DataFrame:
    """One raw row per accident key."""
    return cl.dedup_by_key(records(spark, tables))


def dedup_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct raw row once."""
    return cl.dedup_rows(records(spark, tables))


def lowercase_strings(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows with all text lowercased."""
    return cl.lowercase_strings(records(spark, tables))


def parse_date(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows with the parsed accident date appended."""
    return cl.parse_date(records(spark, tables))


def parse_time(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows with the parsed time of day appended."""
    return cl.parse_time(records(spark, tables))


def cast_ints(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows with speed, counts and year as truncated ints."""
    return cl.cast_ints(records(spark, tables))


def iqr_fences(spark: SparkSession, tables: str) -> DataFrame:
    """Outlier fences of the raw measures from approximate quartiles."""
    return outliers.iqr_fences(records(spark, tables))


def iqr_fences_exact(spark: SparkSession, tables: str) -> DataFrame:
    """Outlier fences of the raw measures from exact quartiles."""
    return outliers.iqr_fences_exact(records(spark, tables))


def cap_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows with the measures clamped to fences learned from them."""
    df = records(spark, tables)
    return outliers.cap_outliers(df, outliers.iqr_fences(df))


def fence_capping_report(spark: SparkSession, tables: str) -> DataFrame:
    """How many raw values fall below, above, are missing or stay per fence."""
    df = records(spark, tables)
    return outliers.fence_capping_report(df, outliers.iqr_fences(df))


# Class balancing.

def take_per_class(spark: SparkSession, tables: str, n: int = 500) -> DataFrame:
    """Up to ``n`` raw rows of each listed severity class, fixed by the seed."""
    return sample.take_per_class(records(spark, tables), n)


def union_classes(spark: SparkSession, tables: str) -> DataFrame:
    """All raw rows of the listed classes, repeats kept.

    The class subsets of one table are disjoint, so their concatenation is a
    single ``isin`` filter: one scan instead of one per class.
    """
    df = records(spark, tables)
    return df.where(sample.label_of(df).isin(list(P.classes)))


def balance_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows undersampled to the smallest class, fixed by the seed."""
    return sample.balance_classes(records(spark, tables))


def class_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows per severity class."""
    return sample.class_counts(records(spark, tables))


def minority_count(spark: SparkSession, tables: str) -> DataFrame:
    """Size of the smallest severity class present."""
    return sample.minority_count(records(spark, tables))


# Features over raw rows (text parsed on the fly).

def time_period(spark: SparkSession, tables: str) -> DataFrame:
    return features.time_period(records(spark, tables))


def safe_ratio(spark: SparkSession, tables: str) -> DataFrame:
    return features.safe_ratio(records(spark, tables))


def ordinal_score(spark: SparkSession, tables: str) -> DataFrame:
    return features.ordinal_score(records(spark, tables))


def keyword_flag(spark: SparkSession, tables: str) -> DataFrame:
    return features.keyword_flag(records(spark, tables))


def cast_coordinates(spark: SparkSession, tables: str) -> DataFrame:
    return features.cast_coordinates(records(spark, tables))


def hour_of_day(spark: SparkSession, tables: str) -> DataFrame:
    return features.hour_of_day(records(spark, tables))


def coerce_numeric(spark: SparkSession, tables: str) -> DataFrame:
    return features.coerce_numeric(records(spark, tables))


def day_of_week(spark: SparkSession, tables: str) -> DataFrame:
    return features.day_of_week(records(spark, tables))


def is_weekend(spark: SparkSession, tables: str) -> DataFrame:
    return features.is_weekend(records(spark, tables))


def month_quarter(spark: SparkSession, tables: str) -> DataFrame:
    return features.month_quarter(records(spark, tables))


def category_dictionary(spark: SparkSession, tables: str) -> DataFrame:
    """Code table of the five condition columns of the raw rows."""
    return encode.category_dictionary(records(spark, tables))


def index_encode(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows with the condition columns encoded by their own dictionary."""
    df = records(spark, tables)
    return encode.index_encode(df, stage(encode.category_dictionary(df), "category_dictionary"))


# Reports over raw rows.

def preview(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The first ``n`` raw rows in key order (UTF-8 bytes), NULL keys last."""
    return records(spark, tables).orderBy(F.asc_nulls_last(P.key)).limit(n)


def table_shape(spark: SparkSession, tables: str) -> DataFrame:
    """Row and column counts of the three accident tables."""
    return profile.table_shape({name: read_table(spark, tables, name)
                                for name in (RECORDS, FEED, CSV_FILES)})


def null_counts(spark: SparkSession, tables: str) -> DataFrame:
    return profile.null_counts(records(spark, tables))


def total_nulls(spark: SparkSession, tables: str) -> DataFrame:
    return profile.total_nulls(records(spark, tables))


def derived_null_check(spark: SparkSession, tables: str) -> DataFrame:
    """Rows whose coordinates or hour come out NULL after conversion."""
    df = records(spark, tables)
    return profile.derived_null_check(df, {
        "latitude_nulls": decimal_number(col(P.latitude), data_type(df, P.latitude)),
        "longitude_nulls": decimal_number(col(P.longitude), data_type(df, P.longitude)),
        "hour_nulls": hour_source(df),
    })


def group_summary(spark: SparkSession, tables: str) -> DataFrame:
    return summarize.group_summary(records(spark, tables))


def top_groups(spark: SparkSession, tables: str) -> DataFrame:
    return summarize.top_groups(summarize.group_summary(records(spark, tables)))


def group_count(spark: SparkSession, tables: str) -> DataFrame:
    return summarize.group_count(summarize.group_summary(records(spark, tables)))


def hour_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows per hour of day, every hour present, NULL included."""
    df = records(spark, tables)
    return summarize.count_by(df, {"Hour_of_Day": hour_source(df)})


def duplicate_key_report(spark: SparkSession, tables: str) -> DataFrame:
    return summarize.duplicate_key_report(records(spark, tables))


def severity_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled raw rows per hour of day and severity class."""
    df = records(spark, tables)
    label = sample.label_of(df)
    return summarize.count_by(df.where(label.isNotNull()),
                              {"Hour_of_Day": hour_source(df), "label": label})


def severity_by_time_period(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled raw rows per part of day, weekend flag and severity class."""
    df = records(spark, tables)
    label = sample.label_of(df)
    weekend = F.when(F.dayofweek(date_source(df)).isin(1, 7), 1).otherwise(0)
    return summarize.count_by(df.where(label.isNotNull()), {
        TIME_PERIOD: day_part(hour_source(df)), IS_WEEKEND: weekend, "label": label})


def high_risk_severity_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Fatal and serious shares of high-risk and other labelled raw rows."""
    df = records(spark, tables)
    label = sample.label_of(df)
    return summarize.severity_rates(df.where(label.isNotNull()), high_risk(df),
                                    "High_Risk_Conditions", label)


def severity_by_road_class(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled raw rows per first road class, with per-class counts and shares."""
    df = records(spark, tables)
    label = sample.label_of(df)
    return summarize.severity_rates(df.where(label.isNotNull()), normalized_text(col("first_road_class")),
                                    "first_road_class", label)


def district_severity_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled raw rows per police force and district (trimmed, lowercased),
    with per-class counts and the fatal and serious shares."""
    df = records(spark, tables)
    label = sample.label_of(df)
    return summarize.severity_rates_by(df.where(label.isNotNull()), {
        "police_force": normalized_text(col("police_force")),
        "local_authority_district": normalized_text(col("local_authority_district"))}, label)


def monthly_accident_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows per calendar year, month and severity class."""
    df = records(spark, tables)
    d = date_from_text(col(P.date), data_type(df, P.date))
    return summarize.count_by(df, {"year": F.year(d), "month": F.month(d),
                                   "label": normalized_text(col(P.label))})


# Stages and the whole job.

def clean_accidents(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The clean accident table, written with its audit and NULL profiles."""
    target = output or scratch_path(spark, "cleaned")
    with Workspace(spark) as workspace:
        cleaned = run_cleaning(records(spark, tables), clean_path=f"{target}/clean", workspace=workspace)
        save_reports(cleaned.reports(), f"{target}/reports")
    return spark.read.parquet(f"{target}/clean")


def cleaning_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Every row and NULL that cleaning removes or fills, in one row."""
    return cleaning_audit_only(records(spark, tables))


def null_counts_after_clean(spark: SparkSession, tables: str) -> DataFrame:
    return count_nulls_after_clean(records(spark, tables))


def invalid_row_quarantine(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Rows cleaning rejects, with reasons; written beside the clean table."""
    target = output or scratch_path(spark, "cleaned")
    with Workspace(spark) as workspace:
        cleaned = run_cleaning(records(spark, tables), clean_path=f"{target}/clean", workspace=workspace)
        replace_output(cleaned.quarantine.write, cleaned.quarantine, f"{target}/quarantine")
    return spark.read.parquet(f"{target}/quarantine")


def entry_top_road_weather(spark: SparkSession, tables: str) -> DataFrame:
    """The ten road type and weather combinations with the most clean accidents."""
    rows = clean_uncapped(records(spark, tables), (P.road_type, P.weather, P.casualties, P.speed_limit))
    return summarize.top_groups(summarize.group_summary(rows, normalize_keys=False))


def reduce_accidents(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Raw rows without the administrative columns; the summary is reported."""
    reduced = run_reduction(records(spark, tables))
    reduced.save_reports(output or scratch_path(spark, "reduction_reports"))
    return reduced.rows


def featurize_accidents(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Every model feature of every clean accident, without balancing."""
    target = output or scratch_path(spark, "features")
    with Workspace(spark) as workspace:
        reduced = run_reduction(run_cleaning(records(spark, tables), workspace=workspace).clean)
        featured = run_features(reduced.rows, workspace=workspace)
        save_reports(featured.reports() | {"table": featured.table}, target)
    return spark.read.parquet(f"{target}/table")


def balanced_group_summary(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The road and weather summary of the balanced training rows."""
    target = output or scratch_path(spark, "balanced_group_summary")
    with Workspace(spark) as workspace:
        _, balanced = balanced_clean_rows(records(spark, tables), workspace=workspace)
        save_reports({"summary": summarize.group_summary(balanced, normalize_keys=False)}, target)
    return spark.read.parquet(f"{target}/summary")


def write_training_table(raw: DataFrame, target: str, preset: AccidentPreset = P,
                         with_features: bool = True) -> DataFrame:
    """The whole job: the training table under ``target`` as CSV parts and, typed, as Parquet, with its reports."""
    with Workspace(raw.sparkSession) as workspace:
        result = run_job(raw, f"{target}/csv", preset, with_features,
                         report_path=f"{target}/reports", workspace=workspace)
        replace_output(result.table.write, result.table, f"{target}/table")
    return raw.sparkSession.read.parquet(f"{target}/table")


def prepare_training_table(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The training table of all accident records, also written as CSV parts."""
    return write_training_table(records(spark, tables), output or scratch_path(spark, "training_table"))


def training_table_without_features(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The training table without the later features, also written as CSV parts."""
    return write_training_table(records(spark, tables), output or scratch_path(spark, "training_table_plain"),
                                with_features=False)


def training_table_from_csv(spark: SparkSession, folder: str, output: str | None = None,
                            source_column: str | None = None) -> DataFrame:
    """From exported CSV files under their original header to the training table.

    Malformed records go to ``quarantine`` beside it, with file name, record text and reason.
    """
    target = output or scratch_path(spark, "training_table_csv")
    typed, _ = ingest_accident_files(spark, folder, f"{target}/ingested", source_column, own_names=True)
    return write_training_table(typed.drop("source_file"), target, EXPORTED_ACCIDENTS)


def write_accident_csv(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write the raw table in the lossy CSV format and return its data lines."""
    df = records(spark, tables)
    target = output or scratch_path(spark, "accident_csv")
    csv_io.write_lossy_csv(df, target)
    return csv_io.written_data_lines(spark, target, df.columns)


# The arrival feed.

def feed_latest_version(spark: SparkSession, tables: str) -> DataFrame:
    """The newest message of each accident key in the feed."""
    return upsert.latest_per_key(feed(spark, tables))


# Arrival delay bands, in days after the accident date: name, first day, last day.
DELAY_BANDS = (("before_accident", None, -1), ("same_day", 0, 0), ("within_week", 1, 7),
               ("within_month", 8, 30), ("within_half_year", 31, 182), ("later", 183, None))


def feed_arrival_delay(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct feed messages per band of days between accident date and arrival.

    The arrival day is the UTC date of ``received_at``; messages whose accident
    date does not parse form the ``unknown_date`` band. Useful for choosing
    how late a stream must still accept a message.
    """
    messages = feed(spark, tables).dropDuplicates(["feed_seq"])
    days = F.datediff(arrival_day(F.col("received_at")),
                      date_from_text(col(P.date), data_type(messages, P.date)))
    band = F.when(days.isNull(), F.lit("unknown_date"))
    for name, lo, hi in DELAY_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (days >= lo)
        if hi is not None:
            cond = cond & (days <= hi)
        band = band.when(cond, F.lit(name))
    return messages.groupBy(band.alias("delay_band")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.min(days).alias("min_days"), F.max(days).alias("max_days"))


def merge_feed_into_accidents(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Upsert the feed into the stored accident table by key.

    The stored table is the one an earlier run left at ``output``; the first run
    starts from the raw records. A run that stops leaves the stored table as it was.
    """
    target = output or scratch_path(spark, "accidents_current")
    stored = latest_version(spark, target)
    merged = upsert.merge_latest(records(spark, tables) if stored is None else stored,
                                 upsert.latest_per_key(feed(spark, tables)))
    return write_version(merged, target).drop(upsert.UPDATED_SEQ)


def consolidate_accidents(spark: SparkSession, tables: str, exports: str, original_exports: str,
                          output: str | None = None, source_column: str | None = None) -> DataFrame:
    """One current accident table from the accident file, two folders of CSV exports and the feed.

    ``original_exports`` holds files under the original header, ``exports`` those under the
    table's own names. Rows that are equal in every column count once, whichever source has
    them; then the latest message of each key replaces its rows. The table at
    ``output``/table is taken in as well, so files and messages may come again, and it stays
    as it was if a run stops. Malformed records go to the quarantine of their folder.
    """
    target = output or scratch_path(spark, "accidents_consolidated")
    rows = records(spark, tables).select(*ACCIDENT_COLUMNS)
    for folder, original in ((exports, False), (original_exports, True)):
        typed, _ = ingest_accident_files(spark, folder, f"{target}/{'original_exports' if original else 'exports'}",
                                         source_column, own_names=original)
        typed = typed.drop("source_file")
        rows = rows.unionByName(typed.select(*(col(name).alias(table_name(name)) for name in typed.columns)))
    stored = latest_version(spark, f"{target}/table")
    if stored is not None:
        rows = rows.unionByName(stored, allowMissingColumns=True)
    merged = upsert.merge_latest(rows.distinct(), upsert.latest_per_key(feed(spark, tables)))
    return write_version(merged, f"{target}/table").drop(upsert.UPDATED_SEQ)


def predict_severity(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Severity probabilities of every distinct feed message, by a model of the accident records."""
    target = output or scratch_path(spark, "severity_model")
    predict.train_severity_model(records(spark, tables), target)
    return predict.predict_severity(feed(spark, tables).dropDuplicates(["feed_seq"]), target)


def severity_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """How well severity is predicted year by year, by models of the accidents before it."""
    return predict.backtest_severity(records(spark, tables))


# More questions about the records.

def force_year_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Accidents and fatal share per police force and year, to see whether reporting changes."""
    label = sample.label_of(records(spark, tables))
    fatal, labelled = F.count_if(label == "fatal"), F.count(col(P.label))
    return (records(spark, tables).groupBy(F.trim("police_force").alias("police_force"), col(P.year))
            .agg(F.count("*").alias("n_rows"), labelled.alias("n_labelled"), fatal.alias("n_fatal"),
                 F.try_divide(fatal.cast("double"), labelled.cast("double")).alias("fatal_share")))


def severity_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """How often the newest message of an accident changes its severity."""
    new = upsert.latest_per_key(feed(spark, tables).select(P.key, "received_at", "feed_seq", P.label))
    new = new.select(P.key, normalized_text(col(P.label)).alias("new_label"))
    old = records(spark, tables).select(P.key, normalized_text(col(P.label)).alias("old_label")).distinct()
    return old.join(new, P.key).groupBy("old_label", "new_label").agg(F.count("*").alias("n_accidents"))


def severity_information(spark: SparkSession, tables: str) -> DataFrame:
    """Mutual information of every column with severity in bits, beyond what chance gives."""
    df = records(spark, tables)
    return summarize.label_information(df.where(col(P.label).isNotNull()), P.label)


def column_dependencies(spark: SparkSession, tables: str) -> DataFrame:
    """Columns that follow from one or two others, as evidence for dropping them from the training table."""
    return dependencies.determined_columns(records(spark, tables), P.key)


def accident_hotspots(spark: SparkSession, tables: str) -> DataFrame:
    """Accidents per square kilometre by severity, with those in the squares around."""
    df = records(spark, tables)
    cell = [F.floor(F.col(f"location_{side}_osgr") / 1000).alias(name)
            for side, name in (("easting", "cell_east"), ("northing", "cell_north"))]
    label = sample.label_of(df)
    worst = F.max(F.when(label == "fatal", 2).when(label == "serious", 1).otherwise(0))
    located = df.dropna(subset=[P.key, "location_easting_osgr", "location_northing_osgr"])
    cells = (located.groupBy(*cell, col(P.key)).agg(worst.alias("worst")).groupBy("cell_east", "cell_north")
             .agg(F.count("*").alias("n_accidents"), F.count_if(F.col("worst") == 2).alias("n_fatal"),
                  F.count_if(F.col("worst") == 1).alias("n_serious")))
    return summarize.with_neighbours(cells, "n_accidents", "n_around")


def arrival_month(received_at: Column) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(arrival_day(received_at), "month")


def current_fences(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Outlier fences as of the end of each month of arrivals.

    The accident records are the stock; each month of distinct messages is summed up once in
    the folder ``output``, where later months can be added.
    """
    target = output or scratch_path(spark, "fences")
    columns = list(P.capped_columns)
    stock = records(spark, tables).select(*columns, F.lit(None).cast("date").alias("month"))
    messages = feed(spark, tables).dropDuplicates(["feed_seq"]).select(*columns, arrival_month(F.col("received_at")).alias("month"))
    fences.add_months(stock.unionByName(messages), F.col("month"), target)
    return fences.fences_by_month(spark, target)


def feed_drift(spark: SparkSession, tables: str) -> DataFrame:
    """How far each month's messages differ from the stored accidents, column by column."""
    text = {name: normalized_text(col(name)) for name in (*P.category_columns, P.label)}
    numbers = {name: col(name) for name in P.capped_columns}
    return drift.value_drift(records(spark, tables), feed(spark, tables).dropDuplicates(["feed_seq"]),
                             arrival_month(F.col("received_at")), text | numbers)


def balancing_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Weights that balance the severity classes while road types and times of day keep their shares."""
    df = records(spark, tables)
    labelled = df.withColumn(P.label, normalized_text(col(P.label))).where(col(P.label).isin(*P.classes))
    road_type = F.coalesce(normalized_text(col(P.road_type)), F.lit("unknown"))
    return weights.balancing_weights(labelled, P.label, {P.road_type: road_type, TIME_PERIOD: day_part(hour_source(df))})


def reporting_breaks(spark: SparkSession, tables: str) -> DataFrame:
    """Months in which a police force's accident numbers changed level for good."""
    df = records(spark, tables)
    month = F.trunc(date_from_text(col(P.date), data_type(df, P.date)), "month")
    counts = (df.select(F.trim("police_force").alias("police_force"), month.alias("month"), col(P.key)).dropna()
              .groupBy("police_force", "month").agg(F.count_distinct(col(P.key)).alias("n")))
    return series.level_runs(counts, "police_force").withColumnsRenamed({"n": "n_accidents", "mean": "monthly_mean"})


def earlier_accidents_nearby(spark: SparkSession, tables: str) -> DataFrame:
    """Each accident report with the accidents within a kilometre in the year before it."""
    df = records(spark, tables)
    names = {"key": P.key, "day": DATE_STD, "east": "location_easting_osgr", "north": "location_northing_osgr"}
    severe = F.coalesce(sample.label_of(df).isin("serious", "fatal"), F.lit(False))
    reports = (cl.parse_date(df).select(*(col(name).alias(own) for own, name in names.items()), severe.alias("severe")).dropna()
               .groupBy(*names).agg(F.max("severe").alias("severe")))
    return nearby.earlier_nearby(stage(reports, "accident_reports")).withColumnsRenamed(names)


def accident_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Stretches and areas of any shape where accidents lie close together."""
    df = records(spark, tables)
    return nearby.dense_clusters(df.select(
        col(P.key).alias("key"), F.col("location_easting_osgr").alias("east"), F.col("location_northing_osgr").alias("north"),
        F.coalesce(sample.label_of(df) == "fatal", F.lit(False)).alias("fatal")).dropna())


def link_reports_without_key(spark: SparkSession, tables: str) -> DataFrame:
    """The stored accident that each feed message probably describes, whatever key it carries."""
    df = records(spark, tables)
    text = ("local_authority_district", "first_road_class", "junction_detail", P.road_type, P.light, P.weather, P.surface, P.label)
    compared = {"day": date_from_text(col(P.date), data_type(df, P.date)),
                "place": F.concat(F.col("location_easting_osgr"), F.lit(" "), F.col("location_northing_osgr")),
                "hour": hour_source(df), P.vehicles: col(P.vehicles), P.casualties: col(P.casualties),
                "first_road_number": col("first_road_number")} | {name: normalized_text(col(name)) for name in text}
    return linkage.link_records(feed(spark, tables).dropDuplicates(["feed_seq"]), df, "feed_seq", P.key, compared,
                                [("day", "local_authority_district"), ("place",)])
