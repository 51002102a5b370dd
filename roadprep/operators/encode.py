"""Category dictionaries and integer index encoding.

The dictionary is a plain table (``column_name``, ``value``, ``index``) that can
be stored and applied to later rows. Applying it never relearns: a value not
in the dictionary encodes as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadprep.functions import col, normalized_text
from roadprep.preset import ACCIDENTS


def category_dictionary(df: DataFrame, columns: tuple[str, ...] = ACCIDENTS.category_columns,
                        normalize: bool = True) -> DataFrame:
    """Distinct non-NULL values per column, numbered from 0 in UTF-8 byte order.

    Values are trimmed of spaces and lowercased unless ``normalize`` is off;
    non-string values are cast to string. The distinct runs with map-side
    partial aggregation, and the numbering runs over distinct values only.
    """
    present = [c for c in columns if c in df.columns]
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 (normalized_text(col(c).cast("string")) if normalize
                  else col(c).cast("string")).alias("value"))
        for c in present])).alias("p")).select("p.*")
    distinct = pairs.where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return distinct.select("column_name", "value",
                           (F.row_number().over(w) - 1).cast("int").alias("index"))


def index_encode(df: DataFrame, dictionary: DataFrame,
                 columns: tuple[str, ...] = ACCIDENTS.category_columns,
                 normalize: bool = True, suffix: str = "_idx") -> DataFrame:
    """Append ``<column>_idx``: the value's index in the dictionary.

    NULL or unseen values give NULL; a value listed twice has its smallest index.
    The dictionary is left-joined once per column. Give it as a stored table
    (see ``roadprep.session``): Spark then knows its size and decides by
    itself whether to broadcast it.
    """
    out = df
    for i, c in enumerate(c for c in columns if c in df.columns):
        key = normalized_text(col(c).cast("string")) if normalize else col(c).cast("string")
        side = (dictionary.where(F.col("column_name") == c).groupBy(F.col("value").alias(f"__value_{i}"))
                .agg(F.min("index").cast("int").alias(c + suffix)))
        out = out.join(side, key == F.col(f"__value_{i}"), "left").drop(f"__value_{i}")
    return out
