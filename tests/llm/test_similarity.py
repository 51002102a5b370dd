"""Fingerprints, near-duplicate groups and vector search against brute force."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from roadprep.llm import imatch, inner_product, simhash
from roadprep.operators.components import connected_components
from roadprep.llm.xxh64 import xxh64_spans
from tests.llm.odd_rows import documents, odd_texts


def groups_of(nodes, links):
    root = {node: node for node in nodes}

    def find(node):
        while root[node] != node:
            node = root[node]
        return node

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {node: find(node) for node in nodes}


def test_xxh64_equals_the_library():
    random_ = np.random.default_rng(2)
    data = random_.integers(0, 255, 500).astype(np.uint8)
    starts = random_.integers(0, 380, 300)
    ends = starts + random_.integers(0, 120, 300)
    found = xxh64_spans(data, starts, ends, 42).tolist()
    assert found == [xxhash.xxh64_intdigest(data[a:b].tobytes(), 42) for a, b in zip(starts, ends)]


def slow_simhash(text, width=3):
    words = (text or "").translate({i: i + 32 for i in range(65, 91)}).encode().split()
    size = min(width, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + size]), 42) for i in range(len(words) - size + 1)] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))


def test_near_duplicate_groups(spark):
    rows = odd_texts()
    for max_bits in (0, 2, 12):
        found = simhash.near_duplicate_groups(documents(spark, rows), 3, max_bits).collect()
        prints = {doc_id: slow_simhash(text) for doc_id, text in rows if doc_id is not None}
        links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= max_bits]
        expected = groups_of(prints, links)
        assert len(found) == len(rows)
        assert all(r.component_id == expected.get(r.doc_id) for r in found)
        assert all(r.fingerprint % 2 ** 64 == prints[r.doc_id] for r in found if r.doc_id is not None)
    assert simhash.near_duplicate_groups(documents(spark, []), 3, 2).count() == 0


def test_thresholds_cover_the_distance():
    cost, thresholds = simhash.allocate([[0, 5, 9, 20], [0, 1, 2, 30], [0, 4, 8, 9]], 0)
    assert sum(thresholds) == 0 and cost == min(
        a + b + c for i, a in enumerate([0, 5, 9, 20], -1) for j, b in enumerate([0, 1, 2, 30], -1)
        for k, c in enumerate([0, 4, 8, 9], -1) if i + j + k == 0)


def test_components_of_a_long_path_and_a_star(spark):
    draw = random.Random(4)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(5, 5), (None, 3), (50, 51), (51, 50)]
    draw.shuffle(links)
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert found == groups_of({node for link in real for node in link}, real)


def test_fingerprints_follow_edits(spark):
    rows = [(doc_id, text) for doc_id, text in odd_texts() if doc_id is not None]
    frame = documents(spark, rows).withColumn("half", F.expr("substring(text, 1, int(length(text) / 2))"))
    lexicon = imatch.learn_lexicon(frame)
    found = (imatch.fingerprint_texts(frame, {"whole": "text", "edited": "half"}, lexicon)
             .withColumn("near", imatch.likeness("whole", "edited")).collect())
    prints = {r.doc_id: bytes(r.whole) for r in found}
    assert prints[3] == prints[7] and prints[1] == prints[2] == prints[4] == bytes(2 * imatch.HASHES)
    assert len({prints[i] for i in (3, 5, 6, 8, 12)}) == 5
    near = {r.doc_id: r.near for r in found}
    assert near[1] == 1.0 and 0 < near[12] <= 1 and all(0 <= value <= 1 for value in near.values())


def test_top_inner_products(spark, monkeypatch):
    monkeypatch.setattr(inner_product, "BLOCK_VECTORS", 150)
    monkeypatch.setattr(inner_product, "BLOCK_QUERIES", 20)
    random_ = np.random.default_rng(6)
    vectors = {i: random_.integers(-6, 7, 9).tolist() for i in range(400)}
    vectors |= {i: vectors[3] for i in range(400, 440)} | {500: [], 501: [2 ** 31, 5]}
    rows = [(i, vector, "x") for i, vector in vectors.items()] + [(600, None, "x"), (601, [1, None], "x"), (None, [1], "x")]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, score string")
    found = inner_product.top_inner_products(table.filter("vec_id % 20 = 0"), table, 5).collect()
    expected = []
    for query in (i for i in vectors if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(vectors[query], vector)), i) for i, vector in vectors.items() if i != query)
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert inner_product.top_inner_products(table.limit(0), table.limit(0), 5).count() == 0

    repeated = spark.createDataFrame([(20, [1, 0]), (20, [1, 0]), (20, [0, 1])], "vec_id long, vector array<long>")
    ranks = sorted(r["rank"] for r in inner_product.top_inner_products(repeated, table, 5).collect())
    assert ranks == [rank for rank in range(1, 6) for _ in range(2)]


def test_short_vectors_are_not_sent_to_queries_with_better_ones(spark, monkeypatch):
    monkeypatch.setattr(inner_product, "BLOCK_VECTORS", 20)
    asked, ask = [], inner_product.asked_blocks

    def counted(*arguments):
        asked.append(ask(*arguments))
        return asked[-1]

    monkeypatch.setattr(inner_product, "asked_blocks", counted)
    random_ = np.random.default_rng(8)
    vectors = (random_.normal(size=(640, 4)) * np.geomspace(5000, 5, 640)[:, None]).astype(int)
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(vectors)], "vec_id long, vector array<long>")
    found = {(r.query_id, r["rank"]): r.score for r in
             inner_product.top_inner_products(table.filter("vec_id % 20 = 0"), table, 3).collect()}
    for query in range(0, 640, 20):
        scores = np.sort(np.delete(vectors @ vectors[query], query))[::-1]
        assert [found[query, rank] for rank in (1, 2, 3)] == scores[:3].tolist()
    blocks = sum(part.select("query_block", "block", "vec_id").count() for part in asked)
    assert blocks < 32 * 32 / 2                                   # 32 queries and 32 blocks
