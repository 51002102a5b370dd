"""Outlier fences that follow arriving reports without rereading earlier ones.

Each month of arrivals is summed up once in a small sketch of every measure. Sketches merge,
so the fences as of any month follow from those of all months before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadprep.functions import col, data_type, decimal_number
from roadprep.preset import ACCIDENTS
from roadprep.session import claim_output

#: Size of a sketch. Ranks are off by about 1 / 1,000 of all values, however many sketches are merged.
SKETCH_SIZE = 4_000


def add_months(rows: DataFrame, month: Column, store: str, columns: tuple[str, ...] = ACCIDENTS.capped_columns) -> None:
    """Sum up the rows by month (a date) and put the sketches into the folder ``store``.

    A month is added whole: adding it again replaces what was there. Rows with a NULL month
    are the stock that every month builds on.
    """
    claim_output(rows.sparkSession, store)
    values = F.explode(F.array(*(
        F.struct(F.lit(name).alias("column_name"),
                 F.nanvl(decimal_number(col(name), data_type(rows, name)), F.lit(None).cast("double")).alias("value"))
        for name in columns))).alias("cell")
    sums = (rows.select(month.alias("month"), values).select("month", "cell.*").groupBy("month", "column_name")
            .agg(F.count("value").alias("n_values"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch")))
    (sums.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(store))


def fences_by_month(spark: SparkSession, store: str, width: float = ACCIDENTS.fence_width) -> DataFrame:
    """as_of_month, column_name, n_values, quartiles and fences, from the stock and all months up to each."""
    so_far = Window.partitionBy("column_name").orderBy(F.asc_nulls_first("month"))
    merged = spark.read.parquet(store).select(
        "month", "column_name", F.sum("n_values").over(so_far).alias("n_values"),
        F.kll_merge_agg_double("sketch").over(so_far).alias("sketch")).where("month is not null")
    q1, q3 = (F.when(F.col("n_values") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(part))) for part in (0.25, 0.75))
    return (merged.select(F.col("month").cast("date").alias("as_of_month"), "column_name", "n_values", q1.alias("q1"), q3.alias("q3"))
            .withColumns({"lower_fence": F.col("q1") - width * (F.col("q3") - F.col("q1")),
                          "upper_fence": F.col("q3") + width * (F.col("q3") - F.col("q1"))}))
