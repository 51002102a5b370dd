"""Exact search for the vectors with the largest inner products with each query."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadprep.session import checkpoint

#: Rows of vectors and of queries that one task compares.
BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 2_048

#: Parts into which the vectors are divided by length.
BANDS = 16

#: Vectors from which the rotation is found. Any rotation gives the same result.
ROTATION_SAMPLE = 4_096

#: Rotated components in the partial sums.
LEADING = 16

#: Vectors compared at once: few at first, while nothing can be ruled out.
FIRST_STEP, LAST_STEP = 64, 2_048


def top_inner_products(queries: DataFrame, vectors: DataFrame, count: int = 20) -> DataFrame:
    """The ``count`` largest integer inner products of each query with all other vectors.

    Both tables have vec_id and vector (an array of integers). A vector never meets
    its own vec_id. Equal scores go to the smaller vec_id. Rows with a NULL vec_id,
    vector or component take no part; shorter vectors end in zeros. Equal query rows are
    one query; different vectors under one vec_id are ranked each on their own. Returns
    query_id, rank (from 1), vec_id and score. Other columns are ignored.

    Vectors are divided into bands by length. Every query first searches the longest
    band. The lowest score it then holds rules out bands whose length cannot reach it, and
    only the others are sent to it. Within a block, vectors come by descending length too.
    """
    queries, vectors = _usable(queries).distinct(), _usable(vectors)
    rows = vectors.agg(F.max(F.size("vector")), F.percentile_approx("length", [1 - i / BANDS for i in range(1, BANDS)], 1000)).first()
    width = max(rows[0] or 0, queries.agg(F.max(F.size("vector"))).first()[0] or 0)
    edges = [*(rows[1] or [0.0] * (BANDS - 1)), 0.0]   # the least length in each band
    band = sum(((F.col("length") < edge).cast("int") for edge in edges[:-1]), F.lit(0))
    held = {r.band: r["count"] for r in vectors.groupBy(band.alias("band")).count().collect()}
    blocks = [-(-held.get(i, 0) // BLOCK_VECTORS) for i in range(BANDS)]
    first = [sum(blocks[:i]) for i in range(BANDS + 1)]
    query_blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(ROTATION_SAMPLE).select("vector").toArrow()
    rotation = find_rotation(_matrix(sample.column("vector"), width))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        place, found, score = nearest(
            left.column("vec_id").to_numpy(), _matrix(left.column("vector"), width),
            right.column("vec_id").to_numpy(), _matrix(right.column("vector"), width), rotation, count,
            left.column("least").to_numpy())
        return pa.table({"query_id": left.column("vec_id").take(pa.array(place)),
                         "query": left.column("query").take(pa.array(place)), "vec_id": found, "score": score})

    def best_of(asked: DataFrame) -> DataFrame:
        pairs = asked.select(F.col("query_block").alias("asked_by"), "block").distinct()
        sent = placed.join(pairs, "block")
        return (asked.groupBy("query_block", "block").cogroup(sent.groupBy("asked_by", "block"))
                .applyInArrow(search, "query_id long, query long, vec_id long, score long"))

    number = F.element_at(F.array(*map(F.lit, blocks)), F.col("band") + 1)
    before = F.element_at(F.array(*map(F.lit, first)), F.col("band") + 1)
    placed = (vectors.withColumn("band", band)
              .select((before + F.pmod(F.xxhash64("vec_id"), number)).cast("int").alias("block"), "vec_id", "vector"))
    queries = queries.withColumn("query", F.xxhash64("vec_id", "vector"))
    asked = queries.withColumn("least", F.lit(float("-inf")))
    longest = next((i for i in range(BANDS) if blocks[i]), 0)
    start = checkpoint(_ranked(best_of(asked_blocks(asked, [0] * BANDS, first, longest, longest + 1, query_blocks)), count))
    least = start.filter(F.col("rank") == count).select("query", F.col("score").cast("double").alias("least"))
    asked = queries.join(least, "query", "left").fillna(float("-inf"), ["least"])
    rest = best_of(asked_blocks(asked, [0.0, *edges], first, longest + 1, BANDS, query_blocks))
    return (_ranked(start.drop("rank").unionByName(rest), count)
            .select("query_id", "rank", "vec_id", "score"))


def asked_blocks(queries: DataFrame, most: list[float], first: list[int], begin: int, end: int,
                 query_blocks: int) -> DataFrame:
    """Each query once for every block of the bands ``begin`` to ``end`` that may hold a better vector.

    ``most`` is the greatest length in each band and ``first`` its first block. Queries that
    need the same bands share blocks.
    """
    reach = sum(((F.col("length") * most[i] * (1 + 1e-9) >= F.col("least")).cast("int") for i in range(begin, end)), F.lit(0))
    stop = F.element_at(F.array(*map(F.lit, first)), F.lit(begin + 1) + F.col("reach"))
    return (queries.withColumn("reach", reach).withColumn("stop", stop).filter(F.col("stop") > first[begin])
            .select((F.col("reach") * query_blocks + F.pmod("query", F.lit(query_blocks))).cast("int").alias("query_block"),
                    F.explode(F.sequence(F.lit(first[begin]), F.col("stop") - 1)).alias("block"),
                    "query", "vec_id", "vector", "least"))


def _ranked(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def _usable(table: DataFrame) -> DataFrame:
    return (table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<bigint>").alias("vector"))
            .filter("vec_id is not null and vector is not null and not exists(vector, x -> x is null)")
            .withColumn("length", F.expr("sqrt(aggregate(vector, 0D, (sum, x) -> sum + double(x) * double(x)))")))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    sizes = np.diff(column.offsets.to_numpy())
    result = np.zeros((len(column), width), np.int64)
    result[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return result


def find_rotation(vectors: np.ndarray) -> np.ndarray:
    """Right singular vectors: after this rotation the first components hold most of the length."""
    return np.linalg.svd(vectors.astype(float), full_matrices=True)[2].T if vectors.size else np.eye(vectors.shape[1])


def nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray,
            count: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place of the query, vector id and score of the best vectors of a block for every query.

    Scores below ``least``, one number for each query, are not wanted.
    """
    lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    query_lengths = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
    turned, turned_queries = vectors @ rotation, queries @ rotation
    rest, query_rest = (np.sqrt((part[:, LEADING:] ** 2).sum(axis=1)) for part in (turned, turned_queries))
    largest = query_lengths.max(initial=0) * lengths.max(initial=0)
    if largest < 2 ** 53:                              # then sums of doubles are exact, and much faster
        vectors, queries = vectors.astype(float), queries.astype(float)
    margin = 1e-9 * largest
    best = [np.empty(0, np.int64)] * 3                 # place of the query, vector id, score
    least = least.copy()                               # the lowest score that is still wanted
    begin, step = 0, FIRST_STEP
    while begin < len(ids):
        some = slice(begin, begin + step)
        open_ = np.flatnonzero(query_lengths * lengths[begin] + margin >= least)
        if not len(open_):
            break
        bound = turned_queries[open_, :LEADING] @ turned[some, :LEADING].T + np.outer(query_rest[open_], rest[some])
        possible = (bound + margin >= least[open_, None]) & (query_ids[open_, None] != ids[None, some])
        rows, columns = possible.any(axis=1), possible.any(axis=0)
        scores = queries[open_[rows]] @ vectors[some][columns].T
        row, column = np.nonzero(possible[np.ix_(rows, columns)] & (scores >= least[open_[rows], None]))
        best = [np.concatenate(pair) for pair in zip(best, (
            open_[rows][row], ids[some][columns][column], scores[row, column].astype(np.int64)))]
        order = np.lexsort((best[1], -best[2], best[0]))
        place = best[0][order]
        heads = np.searchsorted(place, np.arange(len(queries)))
        rank = np.arange(len(place)) - heads[place]
        best, rank = [part[order[rank < count]] for part in best], rank[rank < count]
        full = rank == count - 1
        least[best[0][full]] = np.maximum(least[best[0][full]], best[2][full])
        begin, step = begin + step, min(2 * step, LAST_STEP)
    return best[0], best[1], best[2]
