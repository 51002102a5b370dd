"""Newest version per key and upserting a feed of versions into a table.

A message's version is ordered by (``received_at``, ``feed_seq``); redelivered
copies are identical, so the newest version of a key is well defined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadprep.functions import col
from roadprep.preset import ACCIDENTS

UPDATED_AT = "updated_at"
UPDATED_SEQ = "updated_seq"


def latest_per_key(df: DataFrame, key: str = ACCIDENTS.key,
                   order: tuple[str, ...] = ("received_at", "feed_seq")) -> DataFrame:
    """One row per key: the one greatest in ``order``, all columns unchanged.

    ``max`` over a struct led by the ordering columns aggregates partially in
    every task, so a key with many versions never gathers them in one place.
    """
    rest = [n for n in df.columns if n != key and n not in order]
    best = df.groupBy(col(key).alias(key)).agg(
        F.max(F.struct(*[col(n).alias(n) for n in (*order, *rest)])).alias("__v"))
    return best.select(*[col(key) if n == key else F.col("__v")[n].alias(n) for n in df.columns])


def merge_latest(table: DataFrame, latest: DataFrame, key: str = ACCIDENTS.key) -> DataFrame:
    """Replace every row of ``table`` whose key has a newer version in ``latest``.

    ``latest`` holds messages with ``received_at`` and ``feed_seq``. A row that came
    from an earlier merge carries both as ``updated_at`` and ``updated_seq`` and
    stays if it is the newer one, so merging late or again never brings back an
    old version. Rows whose key is absent from ``latest`` stay unchanged, repeats
    included; NULL keys never match. The result has the columns of ``table``
    plus these two, NULL for rows never updated.
    """
    columns = [n for n in table.columns if n not in (UPDATED_AT, UPDATED_SEQ)]
    for name, kind in ((UPDATED_AT, "timestamp"), (UPDATED_SEQ, "long")):
        if name not in table.columns:
            table = table.withColumn(name, F.lit(None).cast(kind))
    table = table.select(*[col(n) for n in columns], UPDATED_AT, UPDATED_SEQ)
    fresh = latest.select(*[col(n) for n in columns], F.col("received_at").alias(UPDATED_AT),
                          F.col("feed_seq").alias(UPDATED_SEQ)).where(col(key).isNotNull())
    merged = table.where(F.col(UPDATED_AT).isNotNull()).unionByName(fresh)
    newest = latest_per_key(merged, key, (UPDATED_AT, UPDATED_SEQ))
    original = table.where(F.col(UPDATED_AT).isNull())
    keys = newest.select(col(key).alias("__key"))
    # NULL keys go round the join, which would gather them all in one task.
    kept = original.where(col(key).isNotNull()).join(keys, col(key) == F.col("__key"), "left_anti")
    return kept.unionByName(original.where(col(key).isNull())).unionByName(newest)
