"""Level changes and sudden months in series of monthly counts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def level_runs(counts: DataFrame, key: str, month: str = "month", count: str = "n") -> DataFrame:
    """Each key's months cut where its counts change level for good.

    ``counts`` has one row for each key and month with a count; other months are 0. Months
    run from the first to the last of all keys. The cuts are those of the best description
    of the counts as Poisson distributed around a constant level in each run, every run
    costing the logarithm of the number of months. A series has one row per month, so one
    task handles each key. Returns the key, first_month, last_month, n and mean.
    """
    first, months = counts.agg(F.min(month), F.months_between(F.max(month), F.min(month)).cast("int") + 1).first()
    if first is None:
        months = 0

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        values = np.zeros(months)
        days = pd.to_datetime(rows["month"])
        np.add.at(values, (days.dt.year - first.year) * 12 + days.dt.month - first.month, rows["n"])
        starts = best_cuts(values)
        ends = [*starts[1:], months]
        calendar = pd.date_range(first, periods=months, freq="MS").date
        totals = [int(values[a:b].sum()) for a, b in zip(starts, ends)]
        return pd.DataFrame({"key": rows["key"].iloc[0], "first_month": [calendar[a] for a in starts],
                             "last_month": [calendar[b - 1] for b in ends], "n": totals,
                             "mean": [total / (b - a) for total, a, b in zip(totals, starts, ends)]})

    named = counts.select(F.col(key).alias("key"), F.col(month).alias("month"), F.col(count).alias("n"))
    runs = named.groupBy("key").applyInPandas(cut, "key string, first_month date, last_month date, n long, mean double")
    return runs.withColumnRenamed("key", key)


def best_cuts(values: np.ndarray) -> list[int]:
    """Where the runs of the cheapest division of a series begin."""
    size, total = len(values), np.concatenate([[0.0], np.cumsum(values)])
    cost, begin = np.zeros(size + 1), np.zeros(size + 1, int)
    for end in range(1, size + 1):
        sums, lengths = total[end] - total[:end], end - np.arange(end)
        price = cost[:end] + np.log(size) - sums * np.log(np.where(sums > 0, sums, 1) / lengths)
        begin[end] = np.flatnonzero(price <= price.min() + 1e-9)[0]
        cost[end] = price[begin[end]]
    starts = [size]
    while starts[0]:
        starts.insert(0, int(begin[starts[0]]))
    return starts[:-1]


def sudden_months(counts: DataFrame, key: str, threshold: float = 1.5) -> DataFrame:
    """Months in which a key has far more or fewer than in the 12 months before.

    ``counts`` has the key, month (its first day) and n; other months are 0. A month is judged
    once the key has been seen for 12 months and any key has a count in a later month, so a
    key that falls silent is judged too. Square roots of counts vary about alike at any
    level, so ``threshold`` bounds the difference of those of n and of the mean before.
    Returns the key, month, n, expected (that mean) and alarm, 'jump' or 'drop'.
    """
    last = counts.agg(F.max("month")).first()[0]
    seen = (counts.groupBy(key).agg(F.min("month").alias("first"))
            .where(F.col("first") < F.lit(last).cast("date"))
            .select(key, "first", F.explode(F.sequence("first", F.add_months(F.lit(last).cast("date"), -1), F.expr("interval 1 month")))
                    .alias("month")))
    before = Window.partitionBy(key).orderBy("month").rowsBetween(-12, -1)
    judged = (seen.join(counts.select(key, "month", "n"), [key, "month"], "left").fillna(0, ["n"])
              .withColumn("expected", F.sum("n").over(before) / 12).where(F.col("month") >= F.add_months("first", 12)))
    return (judged.where(F.abs(F.sqrt("n") - F.sqrt("expected")) > threshold)
            .select(key, "month", "n", "expected", F.when(F.col("n") < F.col("expected"), "drop").otherwise("jump").alias("alarm")))
