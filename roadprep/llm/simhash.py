"""SimHash near-duplicates: fingerprints, links within a few bits, and their groups."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadprep.operators.components import connected_components
from roadprep.llm.ragged import LOWER, find_words, ranges, text_blocks
from roadprep.llm.xxh64 import xxh64_spans
from roadprep.session import checkpoint

BITS = 64

#: Fingerprints from which candidate counts are estimated. They steer cost only, never results.
ESTIMATE_SAMPLE = 4_000

#: Small enough for the arrays of a block's shingles to stay in a core's cache.
_BLOCK_BYTES = 1 << 19


class Partition(NamedTuple):
    """Bits searched together, and how many of them may differ (none searched below 0)."""

    bits: tuple[int, ...]
    threshold: int


def near_duplicate_groups(documents: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint of every document and the group that near-equal fingerprints join it to.

    Two documents are linked if their fingerprints differ in at most ``max_bits``
    bits; a group is everything reachable over links. Returns doc_id, fingerprint
    (long) and component_id, the smallest doc_id of the group. Texts without words
    have fingerprint 0 and are linked like any other. A row with a NULL doc_id is
    linked to nothing and has a NULL component_id. Other columns are ignored.
    """
    prints = checkpoint(fingerprints(documents, words))
    distinct = checkpoint(prints.filter("doc_id is not null").groupBy("fingerprint")
                          .agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(near_links(distinct, max_bits))
    named = (distinct.join(groups, distinct["first_id"] == groups["node"], "left")
             .select(F.col("fingerprint").alias("print"), F.coalesce("component", "first_id").alias("component_id")))
    matches = (F.col("fingerprint") == F.col("print")) & F.col("doc_id").isNotNull()
    return prints.join(named, matches, "left").select("doc_id", "fingerprint", "component_id")


def fingerprints(documents: DataFrame, words: int) -> DataFrame:
    """doc_id and 64-bit SimHash of every text over shingles of ``words`` lower-cased words."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [np.empty(0, np.uint64)]
            for block in text_blocks(batch.column("text"), _BLOCK_BYTES):
                prints.append(text_fingerprints(LOWER[block.data], block.bounds, words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate(prints).view(np.int64))],
                ["doc_id", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(compute, f"doc_id {kind}, fingerprint long")


def text_fingerprints(data: np.ndarray, bounds: np.ndarray, words: int) -> np.ndarray:
    """Bit b is set if it is set in more than half of the hashes of a text's shingles.

    A shingle is ``words`` words joined by spaces, or all words of a shorter text; a
    text without words has fingerprint 0.
    """
    found = find_words(data, bounds)
    sizes = found.ends - found.starts
    after = np.cumsum(sizes + 1)                       # each word with one space after it
    starts, ends = after - sizes - 1, after - 1
    joined = np.full(int(after[-1]) if len(after) else 0, 0x20, np.uint8)
    joined[ranges(starts, sizes)] = data[ranges(found.starts, sizes)]
    counts = np.diff(found.first)
    width = np.minimum(counts, words)
    shingles = np.where(counts > 0, counts - width + 1, 0)
    head = ranges(found.first[:-1], shingles)
    hashes = xxh64_spans(joined, starts[head], ends[head + np.repeat(width, shingles) - 1], seed=42)
    return majority(hashes, shingles)


def majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of ``counts`` hashes, the bits set in more than half of them."""
    result = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return result
    heads = (np.cumsum(counts) - counts)[full]
    for bit in map(np.uint64, range(BITS)):
        ones = np.add.reduceat((hashes >> bit & np.uint64(1)).astype(np.int64), heads)
        result[full] |= (2 * ones > counts[full]).astype(np.uint64) << bit
    return result


def near_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) of first_id whose fingerprints differ in at most ``max_bits`` bits.

    If the partitions' thresholds add up to ``max_bits`` less their number plus one,
    two fingerprints within ``max_bits`` are within the threshold of at least one
    partition. Each fingerprint is therefore looked up by its bits in each
    partition and by every change to them within the threshold; what is found is
    compared in full. A pair found in several partitions comes more than once.
    """
    partitions = plan_partitions(distinct, max_bits)
    value = F.col("fingerprint")
    stored, probes = [], []
    for number, partition in enumerate(partitions):
        if partition.threshold < 0:
            continue
        key = value.bitwiseAND(F.lit(_signed(_mask(partition.bits))))
        stored.append(F.struct(F.lit(number).alias("partition"), key.alias("bits")))
        for size in range(partition.threshold + 1):
            for changed in combinations(partition.bits, size):
                flipped = key.bitwiseXOR(F.lit(_signed(_mask(changed))))
                probes.append(F.struct(F.lit(number).alias("partition"), flipped.alias("bits")))
    left = _exploded(distinct, stored, "a", "left")
    right = _exploded(distinct, probes, "b", "right")
    found = left.join(right, ["partition", "bits"]).filter(
        (F.col("left") < F.col("right"))
        & (F.bit_count(F.col("left").bitwiseXOR(F.col("right"))) <= max_bits))
    return found.select("a", "b")


def _exploded(distinct: DataFrame, keys: list[Column], name: str, value: str) -> DataFrame:
    return (distinct.select(F.col("first_id").alias(name), F.col("fingerprint").alias(value),
                            F.explode(F.array(*keys)).alias("key"))
            .select(name, value, "key.partition", "key.bits"))


def _mask(bits: tuple[int, ...]) -> int:
    return sum(1 << bit for bit in bits)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def plan_partitions(distinct: DataFrame, max_bits: int) -> list[Partition]:
    """The cheapest partitions and thresholds by estimated candidates and probes."""
    count, together = bit_counts(distinct)
    if count < 2:
        return [Partition(tuple(range(BITS)), max_bits)]
    order = distinct.orderBy(F.xxhash64("fingerprint")).limit(ESTIMATE_SAMPLE)
    sample = np.array([row[0] for row in order.select("fingerprint").collect()], np.int64).view(np.uint64)
    plans = []
    for number in range(2, max_bits + 3):
        groups = group_bits(count, together, number)
        costs = [[partition_cost(sample, count, group, threshold) for threshold in range(-1, max_bits + 1)]
                 for group in groups]
        cost, thresholds = allocate(costs, max_bits - number + 1)
        plans.append((cost, [Partition(*pair) for pair in zip(groups, thresholds)]))
    return min(plans, key=lambda plan: plan[0])[1]


def bit_counts(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each two bits how many have both."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together, total = np.zeros((BITS, BITS), np.int64), 0
        for batch in batches:
            total += len(batch)
            values = np.ascontiguousarray(batch.column(0).to_numpy())
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            bits = bits.astype(np.float32)
            together += (bits.T @ bits).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(BITS)), *map(pa.array, together), pa.array(np.full(BITS, total))], ["bit", *columns])

    columns = [*(f"with_{bit}" for bit in range(BITS)), "total"]
    schema = ", ".join(f"{name} long" for name in ["bit", *columns])
    sums = distinct.select("fingerprint").mapInArrow(count, schema).groupBy("bit").agg(
        *(F.sum(name).alias(name) for name in columns))
    rows = np.array(sorted(sums.collect()), np.int64).reshape(-1, BITS + 2)
    return int(rows[0, -1]) if len(rows) else 0, rows[:, 1:-1]


def group_bits(count: int, together: np.ndarray, number: int) -> list[tuple[int, ...]]:
    """``number`` groups of about equal size that keep correlated bits together."""
    share = np.diag(together) / count
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs((together / count - np.outer(share, share)) / np.outer(spread, spread))
    free, groups = set(range(BITS)), []
    for index in range(number, 0, -1):
        size = -(-len(free) // index)
        group = [max(free, key=lambda bit: (related[bit, sorted(free)].sum(), -bit))]
        free.discard(group[0])
        while len(group) < size:
            best = max(free, key=lambda bit: (related[bit, group].sum(), -bit))
            group.append(best)
            free.discard(best)
        groups.append(tuple(sorted(group)))
    return groups


def partition_cost(sample: np.ndarray, count: int, bits: tuple[int, ...], threshold: int) -> float:
    """Estimated candidate pairs plus keys to look up, with this threshold on these bits."""
    if threshold < 0:
        return 0.0
    keys = float(sum(_choose(len(bits), size) for size in range(threshold + 1)))
    own = np.sort(sample & np.uint64(_mask(bits)))
    close = 0
    for value in own:
        close += int((np.bitwise_count(own ^ value) <= threshold).sum()) - 1
    rate = max(close / max(len(own) * (len(own) - 1), 1), keys / 2.0 ** len(bits))
    return count * (count - 1) / 2 * rate + count * keys


def _choose(total: int, size: int) -> int:
    result = 1
    for i in range(size):
        result = result * (total - i) // (i + 1)
    return result


def allocate(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Thresholds (from -1) with this sum and the least total cost, by dynamic programming."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for row in costs:
        after: dict[int, tuple[float, list[int]]] = {}
        for reached, (cost, thresholds) in best.items():
            for threshold, more in enumerate(row, -1):
                key, option = reached + threshold, (cost + more, [*thresholds, threshold])
                if key not in after or option[0] < after[key][0]:
                    after[key] = option
        best = after
    return best[total]
