"""Class counts and exact, reproducible per-class undersampling.

``take_per_class`` draws exactly ``min(n, class size)`` rows of each listed
class without gathering a class into one task:

1. every row gets a seeded 64-bit hash of its content and a bucket, the top
   20 bits of that hash;
2. one aggregate counts rows per (class, bucket) -- at most classes x 2^20
   rows, however large the input;
3. a running sum over that small table finds, per class, the bucket where the
   n-th row falls and how many rows come before it (one row per class, which
   is collected as literals);
4. rows in earlier buckets are taken as they stream by, with no shuffle;
5. only the boundary bucket (about class size / 2^20 rows) is ranked. Its
   identical copies are first merged with a count, so a hot group of copies
   is pre-aggregated before the shuffle and never ranked row by row.

The rows drawn depend only on the seed and the row contents, never on
partitioning or the number of runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from roadprep.functions import col, normalized_text
from roadprep.preset import ACCIDENTS

BUCKET_BITS = 20
# Copies of one row beyond this many are generated in separate chunks.
COPY_CHUNK = 4096

_LABEL = "__label"
_HASH = "__hash"
_BUCKET = "__bucket"


def label_of(df: DataFrame, label: str = ACCIDENTS.label) -> Column:
    """The class of a row: its label trimmed of spaces and lowercased."""
    return normalized_text(col(label))


def class_counts(df: DataFrame, label: str = ACCIDENTS.label) -> DataFrame:
    """Rows per class, case and padding ignored; NULL forms its own row."""
    return df.groupBy(label_of(df, label).alias("label")).agg(F.count(F.lit(1)).alias("n_rows"))


def minority_count(df: DataFrame, label: str = ACCIDENTS.label) -> DataFrame:
    """The smallest row count among the non-NULL classes present; 0 if none."""
    counts = class_counts(df, label).where(F.col("label").isNotNull())
    return counts.agg(F.coalesce(F.min("n_rows"), F.lit(0).cast("long")).alias("minority_count"))


def union_classes(frames: list[DataFrame]) -> DataFrame:
    """Concatenate class subsets by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def _hashed(df: DataFrame, label: str, seed: int) -> DataFrame:
    content = [col(n) for n in df.columns]
    h = F.xxhash64(F.lit(seed), *content)
    return df.select(*content, label_of(df, label).alias(_LABEL), h.alias(_HASH),
                     F.shiftrightunsigned(h, 64 - BUCKET_BITS).alias(_BUCKET))


def _bucket_counts(hashed: DataFrame) -> DataFrame:
    return hashed.groupBy(_LABEL, _BUCKET).agg(F.count(F.lit(1)).alias("m"))


def _boundaries(bucket_counts: DataFrame, quotas: dict[str, int]) -> dict[str, tuple[int, int] | None]:
    """Per class: (boundary bucket, rows before it), or None to take the class whole.

    The result has at most one row per listed class, so collecting it is
    bounded.
    """
    listed = bucket_counts.where(F.col(_LABEL).isin(list(quotas)))
    w = Window.partitionBy(_LABEL).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, 0)
    quota = F.create_map(*[x for k, v in quotas.items() for x in (F.lit(k), F.lit(int(v)))])
    running = (listed.withColumn("cum", F.sum("m").over(w))
               .withColumn("quota", quota[F.col(_LABEL)]))
    edge = (running.where(F.col("cum") >= F.col("quota"))
            .groupBy(_LABEL)
            .agg(F.min(F.struct(F.col(_BUCKET).alias("b"),
                                (F.col("cum") - F.col("m")).alias("before"))).alias("e")))
    found = {r[_LABEL]: (r["e"]["b"], r["e"]["before"]) for r in edge.collect()}
    return {k: found.get(k) for k in quotas}


def _draw(hashed: DataFrame, columns: list[str], quotas: dict[str, int],
          edges: dict[str, tuple[int, int] | None]) -> DataFrame:
    # Per class: the first bucket not taken whole (beyond every bucket when
    # the class is taken whole), and how many rows it still has to give.
    limit = {}
    need = {}
    for cls, quota in quotas.items():
        if quota <= 0:
            continue
        e = edges.get(cls)
        if e is None:
            limit[cls] = 1 << BUCKET_BITS
        else:
            limit[cls] = int(e[0])
            need[cls] = int(quota - e[1])
    if not limit:
        return hashed.where(F.lit(False)).select(*[col(n) for n in columns])
    edge_of = F.create_map(*[x for k, v in limit.items() for x in (F.lit(k), F.lit(v).cast("long"))])
    marked = hashed.withColumn("__edge", edge_of[F.col(_LABEL)])
    taken = marked.where(F.col(_BUCKET) < F.col("__edge")).select(*[col(n) for n in columns])
    if not need:
        return taken

    # Boundary buckets only: merge copies, rank distinct rows, then emit as
    # many copies of each as the class still needs.
    need_of = F.create_map(*[x for k, v in need.items() for x in (F.lit(k), F.lit(v).cast("long"))])
    edge_rows = marked.where(F.col(_BUCKET) == F.col("__edge"))
    merged = edge_rows.groupBy(_LABEL, _HASH, *[col(n) for n in columns]).agg(
        F.count(F.lit(1)).alias("__m"))
    order = Window.partitionBy(_LABEL).orderBy(_HASH, *[col(n) for n in columns])
    before = F.coalesce(F.sum("__m").over(order.rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0))
    ranked = merged.withColumn("__take", F.least(F.col("__m"), need_of[F.col(_LABEL)] - before))
    ranked = ranked.where(F.col("__take") > 0)
    chunks = ranked.withColumn("__chunk", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("__take") - 1) / COPY_CHUNK).cast("long"))))
    copies = chunks.withColumn("__copy", F.explode(F.sequence(
        F.lit(1).cast("long"),
        F.least(F.lit(COPY_CHUNK).cast("long"),
                F.col("__take") - F.col("__chunk") * COPY_CHUNK))))
    return taken.unionByName(copies.select(*[col(n) for n in columns]))


def take_per_class(df: DataFrame, n: int, classes: tuple[str, ...] = ACCIDENTS.classes,
                   label: str = ACCIDENTS.label, seed: int = ACCIDENTS.seed) -> DataFrame:
    """Up to ``n`` rows of each listed class, unchanged, no row used twice.

    Other labels and NULL give nothing. The draw is fixed by ``seed``.
    """
    columns = df.columns
    hashed = _hashed(df, label, seed)
    quotas = {c: int(n) for c in classes}
    edges = _boundaries(_bucket_counts(hashed), quotas)
    return _draw(hashed, columns, quotas, edges)


def balance_classes(df: DataFrame, classes: tuple[str, ...] = ACCIDENTS.classes,
                    label: str = ACCIDENTS.label, seed: int = ACCIDENTS.seed) -> DataFrame:
    """Undersample each listed class to the size of the smallest class present.

    The minimum runs over every non-NULL label present, listed or not; an
    absent class is not a zero. Labels outside ``classes`` and NULL are
    dropped. An empty input gives an empty output. The same aggregate yields
    both the class sizes and the bucket counts of the draw.
    """
    columns = df.columns
    hashed = _hashed(df, label, seed)
    counts = _bucket_counts(hashed).cache()
    try:
        row = (counts.where(F.col(_LABEL).isNotNull()).groupBy(_LABEL)
               .agg(F.sum("m").alias("n")).agg(F.min("n").alias("m")).collect()[0])
        minority = int(row["m"] or 0)
        quotas = {c: minority for c in classes}
        edges = _boundaries(counts, quotas) if minority > 0 else {}
    finally:
        counts.unpersist()
    if minority == 0:
        return df.where(F.lit(False))
    return _draw(hashed, columns, quotas, edges)
