"""Row weights that balance one column while others keep their shares."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most combinations of values that are weighted. Their counts are the only thing that leaves the tasks.
MOST_COMBINATIONS = 1_000_000

ROUNDS, PRECISION = 10_000, 1e-9


def balancing_weights(df: DataFrame, balanced: str, kept: dict[str, Column]) -> DataFrame:
    """One row per combination of ``balanced`` and the ``kept`` columns: n_rows and the weight of each row.

    Weighted so, every value of ``balanced`` has the same total, and every value of a kept
    column has its own row count. Each weight is a product of one positive factor for each
    of the combination's values, found by proportional fitting: in turn, the factors of one
    column are scaled until its totals are right. Raises an error where no such weights
    exist, as for a class that occurs with a single value only.
    """
    names = [balanced, *kept]
    rows = df.groupBy(balanced, *(column.alias(name) for name, column in kept.items())).agg(F.count("*").alias("n_rows"))
    cells = rows.limit(MOST_COMBINATIONS + 1).collect()
    if len(cells) > MOST_COMBINATIONS:
        raise ValueError(f"more than {MOST_COMBINATIONS} combinations of values; group the values first")
    schema = rows.schema.add("weight", "double")
    if not cells:
        return df.sparkSession.createDataFrame([], schema)
    sizes = np.array([cell.n_rows for cell in cells], float)
    places, goals = [], []
    for name in names:
        values = {value: i for i, value in enumerate(dict.fromkeys(cell[name] for cell in cells))}
        places.append(np.array([values[cell[name]] for cell in cells]))
        goals.append(np.full(len(values), sizes.sum() / len(values)) if name == balanced else np.bincount(places[-1], sizes))
    weights = np.ones(len(cells))
    for _ in range(ROUNDS):
        for place, goal in zip(places, goals):
            weights *= (goal / np.bincount(place, sizes * weights))[place]
        if all(np.allclose(np.bincount(place, sizes * weights), goal, PRECISION, 0) for place, goal in zip(places, goals)):
            return df.sparkSession.createDataFrame([(*cell, float(weight)) for cell, weight in zip(cells, weights)], schema)
    raise ValueError(f"no weights balance {balanced} and keep the shares of {', '.join(kept)}")
