"""Profiling: table shape and NULL counts.

Each report is a single global aggregate, so Spark computes partial counts in
every task and merges one small row per task; no row data moves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadprep.functions import col


def null_count_expr(name: str) -> Column:
    """NULL cells of one column; 0, not NULL, on an empty table."""
    return F.count(F.when(col(name).isNull(), F.lit(1)))


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row holding each column's NULL count under that column's name.

    NaN, empty text and placeholders such as ``NA`` are values, not NULL.
    """
    names = list(columns) if columns is not None else df.columns
    return df.agg(*[null_count_expr(n).alias(n) for n in names])


def total_null_expr(names: list[str]) -> Column:
    return reduce(lambda a, b: a + b, [null_count_expr(n) for n in names], F.lit(0).cast("long"))


def total_nulls(df: DataFrame) -> DataFrame:
    """One row: the NULL cells of the whole table."""
    return df.agg(total_null_expr(df.columns).cast("long").alias("total_nulls"))


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table: its row and column counts."""
    rows = [
        df.agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(name).alias("table_name"), "n_rows",
                F.lit(len(df.columns)).cast("int").alias("n_columns"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, rows)


def derived_null_check(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """One row counting the rows where each derived expression is NULL.

    ``exprs`` maps an output name to the conversion whose failures are counted,
    so the check runs on raw rows without materialising the converted table.
    """
    return df.agg(*[F.count(F.when(e.isNull(), F.lit(1))).alias(n) for n, e in exprs.items()])
