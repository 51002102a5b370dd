"""Outlier fences learned from quartiles, and capping to them.

Fitting returns a small table with one row per column (``column_name``, the
quartiles and the fences) that can be stored and applied to other rows.
Applying reads that bounded table into literals, so the capped plan does not
carry the fitting plan with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from roadprep.functions import col, data_type, decimal_number, replace_columns
from roadprep.preset import ACCIDENTS

FENCE_COLUMNS = ["column_name", "q1", "q3", "lower_fence", "upper_fence"]


def _values(df: DataFrame, name: str) -> Column:
    """The column as double with NaN turned into NULL, so quartiles skip it."""
    v = decimal_number(col(name), data_type(df, name))
    return F.nanvl(v, F.lit(None).cast("double"))


def _with_fences(quartiles: DataFrame, width: float) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return quartiles.select(
        "column_name", "q1", "q3",
        (F.col("q1") - F.lit(width) * iqr).alias("lower_fence"),
        (F.col("q3") + F.lit(width) * iqr).alias("upper_fence"))


def quartile_aggregates(df: DataFrame, columns: tuple[str, ...],
                        relative_error: float = ACCIDENTS.quantile_error) -> list[Column]:
    """Global aggregates ``q0, q1, ...``: the approximate quartile pair of each column.

    ``percentile_approx`` keeps a bounded sketch per task and merges sketches,
    so the cost does not grow with the number of distinct values. The
    aggregates can run in their own job or be observed during another write.
    """
    accuracy = max(1, int(round(1.0 / relative_error)))
    return [F.percentile_approx(_values(df, n), [0.25, 0.75], accuracy).alias(f"q{i}")
            for i, n in enumerate(columns)]


def fence_rows(columns: tuple[str, ...], quartiles: dict,
               width: float = ACCIDENTS.fence_width) -> list[tuple]:
    """Fence table rows from the collected values of :func:`quartile_aggregates`."""
    rows = []
    for i, name in enumerate(columns):
        pair = quartiles.get(f"q{i}")
        q1, q3 = (None, None) if pair is None else (float(pair[0]), float(pair[1]))
        if q1 is None:
            rows.append((name, None, None, None, None))
        else:
            rows.append((name, q1, q3, q1 - width * (q3 - q1), q3 + width * (q3 - q1)))
    return rows


FENCE_SCHEMA = "column_name string, q1 double, q3 double, lower_fence double, upper_fence double"


def iqr_fences(df: DataFrame, columns: tuple[str, ...] = ACCIDENTS.capped_columns,
               relative_error: float = ACCIDENTS.quantile_error,
               width: float = ACCIDENTS.fence_width) -> DataFrame:
    """Fences from approximate quartiles, all columns in one aggregate."""
    wide = df.agg(*quartile_aggregates(df, columns, relative_error))
    stacked = wide.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"),
                 F.col(f"q{i}")[0].cast("double").alias("q1"),
                 F.col(f"q{i}")[1].cast("double").alias("q3"))
        for i, n in enumerate(columns)])).alias("s")).select("s.*")
    return _with_fences(stacked, width)


def iqr_fences_exact(df: DataFrame, columns: tuple[str, ...] = ACCIDENTS.capped_columns,
                     width: float = ACCIDENTS.fence_width) -> DataFrame:
    """Fences from exact quartiles.

    q1 is the smallest value with at least a quarter of the values at or
    below it, q3 likewise for three quarters. Values are first counted per
    distinct value (partial aggregation before the shuffle), so the running
    sums run over the distinct-value histogram, not over the rows.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"), _values(df, n).alias("v")) for n in columns
    ])).alias("s")).select("s.*").where(F.col("v").isNotNull())
    hist = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("m"))
    w = Window.partitionBy("column_name").orderBy("v")
    cum = (hist.withColumn("cum", F.sum("m").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("n", F.sum("m").over(Window.partitionBy("column_name"))))
    quartiles = cum.groupBy("column_name").agg(
        F.min(F.when(F.col("cum") >= F.col("n") * 0.25, F.col("v"))).alias("q1"),
        F.min(F.when(F.col("cum") >= F.col("n") * 0.75, F.col("v"))).alias("q3"))
    names = df.sparkSession.createDataFrame([(n,) for n in columns], "column_name string")
    # Columns without any value still get a row, with NULL quartiles.
    full = names.join(F.broadcast(quartiles), "column_name", "left")
    return _with_fences(full, width)


def fences_as_dict(fences: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    """Collect a fitted fence table (one row per column, so bounded) to literals."""
    return {r["column_name"]: (r["lower_fence"], r["upper_fence"]) for r in fences.collect()}


def capped(value: Column, low: float | None, high: float | None) -> Column:
    """Clamp a double to ``[low, high]``; NULL stays NULL, NaN counts as high."""
    if low is None or high is None:
        return value
    return (F.when(value.isNull(), value)
            .when(value < F.lit(low), F.lit(low))
            .when(value > F.lit(high), F.lit(high))
            .otherwise(value))


def cap_outliers(df: DataFrame, fences: DataFrame | dict) -> DataFrame:
    """Clamp each fenced column to its fences, as double, keeping every row.

    A column whose fences are NULL (it had no values) is only turned into
    double.
    """
    bounds = fences if isinstance(fences, dict) else fences_as_dict(fences)
    exprs = {}
    for name, (low, high) in bounds.items():
        if name in df.columns:
            exprs[name] = capped(decimal_number(col(name), data_type(df, name)), low, high)
    return replace_columns(df, exprs)


def fence_capping_report(df: DataFrame, fences: DataFrame | dict) -> DataFrame:
    """Per fenced column: its fences and how many values fall below, above
    (NaN included), are NULL or stay. The four counts sum to the row count."""
    bounds = fences if isinstance(fences, dict) else fences_as_dict(fences)
    parts = []
    for name, (low, high) in bounds.items():
        v = decimal_number(col(name), data_type(df, name))
        below = v < F.lit(low) if low is not None else F.lit(False)
        above = v > F.lit(high) if high is not None else F.lit(False)
        parts.append(F.struct(
            F.lit(name).alias("column_name"),
            F.lit(low).cast("double").alias("lower_fence"),
            F.lit(high).cast("double").alias("upper_fence"),
            F.count(F.when(v.isNotNull() & below, 1)).alias("n_below"),
            F.count(F.when(v.isNotNull() & above, 1)).alias("n_above"),
            F.count(F.when(v.isNull(), 1)).alias("n_null"),
            F.count(F.when(v.isNotNull() & ~below & ~above, 1)).alias("n_within")))
    return df.agg(F.array(*parts).alias("r")).select(F.explode("r").alias("s")).select("s.*")
