"""Grouped reports: road and weather summary, hour and severity breakdowns,
duplicate keys.

All are ``groupBy`` aggregates over few, low-cardinality keys, so Spark
pre-aggregates in every task (map-side combine) and shuffles only one partial
row per group and task; a hot group costs no more than a cold one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadprep.functions import col, data_type, decimal_number, normalized_text
from roadprep.preset import ACCIDENTS

SUMMARY_COLUMNS = ["total_accidents", "avg_casualties", "avg_speed_limit"]


def group_summary(df: DataFrame, keys: tuple[str, ...] = ACCIDENTS.group_keys,
                  casualties: str = ACCIDENTS.casualties,
                  speed_limit: str = ACCIDENTS.speed_limit,
                  normalize_keys: bool = True) -> DataFrame:
    """Per group: row count and the means of casualties and speed limit.

    Keys are trimmed and lowercased unless ``normalize_keys`` is off (the
    clean table already is). NULL is a key of its own. Means skip NULL,
    propagate NaN, and are rounded to 2 places, halves away from zero.
    """
    key_exprs = [(normalized_text(col(k)) if normalize_keys else col(k)).alias(k) for k in keys]
    cas = decimal_number(col(casualties), data_type(df, casualties))
    spd = decimal_number(col(speed_limit), data_type(df, speed_limit))
    return df.groupBy(*key_exprs).agg(
        F.count(F.lit(1)).alias("total_accidents"),
        F.round(F.avg(cas), 2).alias("avg_casualties"),
        F.round(F.avg(spd), 2).alias("avg_speed_limit"))


def top_groups(summary: DataFrame, k: int = 10,
               keys: tuple[str, ...] = ACCIDENTS.group_keys) -> DataFrame:
    """The ``k`` largest groups of a summary; ties broken by the keys.

    ``orderBy().limit()`` plans as a take-ordered operator that keeps only
    ``k`` rows per task.
    """
    return summary.orderBy(F.desc("total_accidents"), *[F.asc_nulls_first(k_) for k_ in keys]).limit(k)


def group_count(summary: DataFrame) -> DataFrame:
    """Number of groups of a summary, groups with NULL keys included."""
    return summary.agg(F.count(F.lit(1)).alias("n_groups"))


def count_by(df: DataFrame, keys: dict[str, Column], name: str = "n_rows") -> DataFrame:
    """Rows per combination of the given key expressions; NULL is a key value."""
    return df.groupBy(*[e.alias(k) for k, e in keys.items()]).agg(F.count(F.lit(1)).alias(name))


def severity_rates(df: DataFrame, flag: Column, flag_name: str, label: Column) -> DataFrame:
    """Per flag value: rows, per-class counts and the fatal and serious shares."""
    return severity_rates_by(df, {flag_name: flag}, label)


def severity_rates_by(df: DataFrame, keys: dict[str, Column], label: Column) -> DataFrame:
    """Per key combination: rows, per-class counts and the fatal and serious shares."""
    counts = df.groupBy(*[e.alias(k) for k, e in keys.items()]).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(label == "fatal", 1)).alias("n_fatal"),
        F.count(F.when(label == "serious", 1)).alias("n_serious"),
        F.count(F.when(label == "slight", 1)).alias("n_slight"))
    return counts.select(
        "*",
        (F.col("n_fatal") / F.col("n_rows")).alias("fatal_share"),
        (F.col("n_serious") / F.col("n_rows")).alias("serious_share"))


def duplicate_key_report(df: DataFrame, key: str = ACCIDENTS.key) -> DataFrame:
    """Keys occurring in more than one row, with their row and version counts.

    Distinct rows are counted first (partial aggregation folds exact copies
    before the shuffle); the per-key counts then run over the distinct rows.
    """
    versions = df.groupBy(*[col(n) for n in df.columns]).agg(F.count(F.lit(1)).alias("__m"))
    per_key = versions.groupBy(col(key).alias(key)).agg(
        F.sum("__m").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
    return per_key.where(F.col("n_rows") > 1)


def label_information(df: DataFrame, label: str) -> DataFrame:
    """Mutual information in bits of every other column with ``label``, per column.

    Text is compared trimmed and lowercased; NULL is a value of its own. ``excess`` is
    what remains after the information that chance gives a column with so many
    values. Counts are aggregated per (column, value, label), so no column's values
    gather in one task.
    """
    names = [name for name in df.columns if name != label]
    kinds = dict(df.dtypes)

    def value(name: str) -> Column:
        return normalized_text(col(name)) if kinds[name] == "string" else col(name).cast("string")

    cells = (df.select(value(label).alias("label"), F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), value(name).alias("value")) for name in names])).alias("cell"))
        .groupBy("cell.column_name", "cell.value", "label").agg(F.count("*").alias("n")))
    values = cells.groupBy("column_name", "value").agg(
        F.sum("n").alias("n_value"), F.sum(F.col("n") * F.log2("n")).alias("joint"))
    columns = values.groupBy("column_name").agg(
        F.count("*").alias("n_values"), F.sum("n_value").alias("total"), F.sum("joint").alias("joint"),
        F.sum(F.col("n_value") * F.log2("n_value")).alias("own"))
    labels = df.groupBy(value(label).alias("label")).agg(F.count("*").alias("n")).agg(
        F.count("*").alias("k"), F.coalesce(F.sum(F.col("n") * F.log2("n")), F.lit(0.0)).alias("labels"))
    every = df.sparkSession.createDataFrame([(name,) for name in names], "column_name string")
    found = every.join(columns, "column_name", "left").join(F.broadcast(labels))
    total = F.col("total")
    information = F.when(F.col("n_values") == 1, F.lit(0.0)).otherwise(
        (F.col("joint") - F.col("own") - F.col("labels")) / total + F.log2(total))
    chance = (F.col("n_values") - 1) * (F.col("k") - 1) / (2 * total * math.log(2))
    return found.select("column_name", F.coalesce("n_values", F.lit(0)).alias("n_values"),
                        F.coalesce(information, F.lit(0.0)).alias("information"),
                        F.coalesce(information - chance, F.lit(0.0)).alias("excess"))


def with_neighbours(cells: DataFrame, count: str, around: str) -> DataFrame:
    """Grid cells with ``around``: the sum of ``count`` over the cell and its eight neighbours.

    Each cell sends its count to nine cells, and only cells that exist keep the sum.
    """
    steps = F.array(*[F.struct(F.lit(i).alias("east"), F.lit(j).alias("north")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    others = [name for name in cells.columns if name not in ("cell_east", "cell_north")]
    own = (F.col("step.east") == 0) & (F.col("step.north") == 0)
    sent = cells.select("*", F.explode(steps).alias("step"))
    return (sent.groupBy((F.col("cell_east") + F.col("step.east")).alias("cell_east"),
                         (F.col("cell_north") + F.col("step.north")).alias("cell_north"))
            .agg(*[F.max(F.when(own, F.col(name))).alias(name) for name in others], F.sum(count).alias(around))
            .where(F.col(count).isNotNull()))
