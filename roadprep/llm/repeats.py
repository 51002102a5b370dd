"""A count-min sketch that tells which keys of a corpus may occur more than once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadprep.llm.ragged import pack, scramble, unpack

#: Counters that one reducer holds at a time: a segment of one row of the sketch.
SEGMENT_BITS = 20

#: Keys a task gathers before it sends their counters on.
GATHERED_KEYS = 1 << 22


class RepeatedKeys:
    """Which counters of each row of the sketch reached two.

    A key's count is at most the least of its counters, so a key that occurs twice is
    always reported; one that occurs once is reported only if it shares a counter
    with other keys in every row.
    """

    def __init__(self, rows: int, width_bits: int):
        self.width_bits = width_bits
        self.flags = np.zeros((rows, 1 << width_bits - 3), np.uint8)

    def __contains__(self, key: int) -> bool:
        return bool(self.maybe(np.array([key], np.uint64))[0])

    def maybe(self, keys: np.ndarray) -> np.ndarray:
        result = np.ones(len(keys), bool)
        for row, flags in enumerate(self.flags):
            slots = counter(keys, row, self.width_bits)
            result &= (flags[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        return result


def counter(keys: np.ndarray, row: int, width_bits: int) -> np.ndarray:
    """The counter of each key in a row of the sketch."""
    return scramble(keys + np.uint64(row), row + 1) >> np.uint64(64 - width_bits)


def find_repeated(documents: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
                  rows: int, width_bits: int) -> tuple[RepeatedKeys, int]:
    """Sketch of the keys of all rows, and how many keys there are.

    Every task sends the counters it raised, sorted and as compressed gaps, at most
    twice each. Reducers add them up by segment. The result has a fixed size,
    ``rows`` * 2 ** ``width_bits`` bits, whatever the size of the corpus; a larger
    corpus makes it report more keys that occur only once.
    """
    segment_bits = min(SEGMENT_BITS, width_bits)
    segments = 1 << width_bits - segment_bits

    def raised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys in gathered(keys for batch in batches for keys in keys_of(batch)):
            for row in range(rows):
                slots = np.sort(counter(keys, row, width_bits))
                if len(slots) > 2:
                    slots = slots[np.append([True, True], slots[2:] != slots[:-2])]
                cuts = np.searchsorted(slots, np.arange(segments + 1, dtype=np.uint64) << np.uint64(segment_bits))
                used = np.flatnonzero(np.diff(cuts))
                gaps = []
                for segment in used:
                    part = slots[cuts[segment]:cuts[segment + 1]] - np.uint64(segment << segment_bits)
                    gaps.append(pack(np.diff(part, prepend=np.uint64(0)).astype(np.uint32)))
                total = np.zeros(len(used), np.int64)
                total[:1] = len(keys) if row == 0 else 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array((used + row * segments).astype(np.int32)), pa.array(np.diff(cuts)[used]),
                     pa.array(gaps, pa.binary()), pa.array(total)], ["segment", "size", "gaps", "keys"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, counts, keys = None, np.zeros(1 << segment_bits, np.uint8), 0
        for batch in batches:
            for segment, size, gaps, more in zip(*(column.to_pylist() for column in batch.columns)):
                if segment != current:
                    if current is not None:
                        yield _flags(current, counts, keys)
                    current, keys = segment, 0
                    counts[:] = 0
                keys += more
                steps = unpack(gaps, "u4", size)
                slots = np.cumsum(steps, dtype=np.int64)
                again = steps == 0
                again[0] = False
                for some in (slots[~again], slots[again]):
                    counts[some] = np.minimum(counts[some] + 1, 2)
        if current is not None:
            yield _flags(current, counts, keys)

    parts = (documents.mapInArrow(raised, "segment int, size long, gaps binary, keys long")
             .repartition("segment").sortWithinPartitions("segment")
             .mapInArrow(merged, "segment int, flags binary, keys long"))
    result, total = RepeatedKeys(rows, width_bits), 0
    size = 1 << segment_bits - 3
    for segment, flags, keys in parts.collect():
        row, place = divmod(segment, segments)
        result.flags[row, place * size:(place + 1) * size] = unpack(flags, "u1", size)
        total += keys
    return result, total


def _flags(segment: int, counts: np.ndarray, keys: int) -> pa.RecordBatch:
    flags = pack(np.packbits(counts > 1, bitorder="little"))
    return pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), pa.array([flags], pa.binary()),
                                       pa.array([keys], pa.int64())], ["segment", "flags", "keys"])


def gathered(parts: Iterator[np.ndarray], size: int = GATHERED_KEYS) -> Iterator[np.ndarray]:
    """The same values in larger arrays."""
    held, count = [], 0
    for part in parts:
        held.append(part)
        count += len(part)
        if count >= size:
            yield np.concatenate(held)
            held, count = [], 0
    if count:
        yield np.concatenate(held)
