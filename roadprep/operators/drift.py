"""How far new rows differ from the rows that something was learned from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_drift(stored: DataFrame, new: DataFrame, period: Column, columns: dict[str, Column]) -> DataFrame:
    """One row per period of ``new`` and column: how its values differ from those of ``stored``.

    ``columns`` gives each compared column as an expression that both frames can evaluate.
    NULL and NaN are values of their own. Both frames are first counted by value. Returns
    month (the period), column_name, n_messages, n_unseen (rows whose value ``stored`` does not
    have) and divergence, the Jensen-Shannon divergence in bits: 0 for equal shares, 1 if no
    value is common.
    """
    values = F.explode(F.array(*(F.struct(F.lit(name).alias("column_name"), column.cast("string").alias("value"))
                                 for name, column in columns.items()))).alias("cell")
    old = (stored.select(values).select("cell.*").groupBy("column_name", "value").agg(F.count("*").alias("n_old")))
    now = (new.select(period.alias("month"), values).select("month", "cell.*")
           .groupBy("month", "column_name", "value").agg(F.count("*").alias("n_new")))
    n_stored = stored.count()
    both = now.join(old.withColumnRenamed("column_name", "column").withColumnRenamed("value", "known"),
                    (F.col("column_name") == F.col("column")) & F.col("value").eqNullSafe(F.col("known")), "left")
    totals = now.groupBy("month", "column_name").agg(F.sum("n_new").alias("n_messages"))
    p, q = F.coalesce(F.col("n_old"), F.lit(0)) / F.lit(float(n_stored or 1)), F.col("n_new") / F.col("n_messages")
    middle = (p + q) / 2
    # What only stored rows have contributes half its share; it is the rest of the shares met here.
    part = q * F.log2(q / middle) + F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0)
    rest = F.lit(1.0 if n_stored else 0.0) - F.sum(p)
    return (both.join(totals, ["month", "column_name"]).groupBy("month", "column_name")
            .agg(F.max("n_messages").alias("n_messages"),
                 F.sum(F.when(F.col("n_old").isNull(), F.col("n_new")).otherwise(0)).alias("n_unseen"),
                 F.greatest(F.lit(0.0), F.least(F.lit(1.0), (F.sum(part) + rest) / 2)).alias("divergence")))
