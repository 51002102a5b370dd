"""Document fingerprints from the terms of middling rarity (I-Match).

Terms that almost every document has say little about one, and terms that almost no
other has change with any edit. The lexicon keeps what lies between. A fingerprint
hashes a document's sorted distinct lexicon terms once as a whole and once for each
of many random parts of the lexicon, so edited copies still agree in some parts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from roadprep.llm.ragged import LOWER, find_words, hash_spans, pack, ranges, scramble, text_blocks, unpack
from roadprep.llm.repeats import counter

#: Terms are runs of ASCII letters and digits and of all other characters beyond ASCII.
BETWEEN_TERMS = np.array([not (chr(byte).isalnum() or byte > 127) for byte in range(256)])

#: The lexicon is cut at random into so many parts, of which so many are hashed.
PARTS = ((1, 1), (16, 7), (128, 24), (512, 64), (4096, 32))
HASHES = sum(used for _, used in PARTS)

#: Counters of the term table. Terms that share one add up: with 300 terms a document,
#: that lifts a term's share of documents by less than 0.0001, however large the corpus.
TABLE_BITS = 22
_SEGMENT_BITS = 18


def learn_lexicon(documents: DataFrame, min_idf: float = math.log(10), max_idf: float = math.log(1000)) -> np.ndarray:
    """Flags of the term counters whose inverse document frequency lies in the band.

    The default keeps terms in a thousandth to a tenth of all documents. The table
    has a fixed size of 512 KB, and every whole text counts.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << TABLE_BITS, np.uint32)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                row, terms = distinct_terms(block.data, block.bounds)
                slots = np.sort(row << TABLE_BITS | counter(terms, 0, TABLE_BITS).astype(np.int64))
                slots = slots[np.append([True], slots[1:] != slots[:-1])[:len(slots)]]
                slots &= (1 << TABLE_BITS) - 1
                np.add.at(counts, slots, 1)
        parts = [pack(part.astype(np.int64)) for part in counts.reshape(-1, 1 << _SEGMENT_BITS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())],
                                         ["segment", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, counts in zip(*(column.to_pylist() for column in batch.columns)):
                part = unpack(counts, "i8", 1 << _SEGMENT_BITS)
                sums[segment] = sums[segment] + part if segment in sums else part
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array(sums, pa.int32()), pa.array(map(pack, sums.values()), pa.binary())], ["segment", "counts"])

    schema = "segment int, counts binary"
    total = documents.count()
    summed = documents.select("text").mapInArrow(count, schema).repartition("segment").mapInArrow(add, schema)
    result = np.zeros((1 << TABLE_BITS - _SEGMENT_BITS, 1 << _SEGMENT_BITS), bool)
    for segment, counts in summed.collect():
        share = unpack(counts, "i8", 1 << _SEGMENT_BITS)
        result[segment] = (share >= total * math.exp(-max_idf)) & (share <= total * math.exp(-min_idf)) & (share > 0)
    return np.packbits(result, bitorder="little")


def fingerprint_texts(frame: DataFrame, texts: Mapping[str, str], lexicon: np.ndarray,
                      keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns, and for each new name the fingerprint (binary) of a text column.

    Equal texts have equal fingerprints. A text without lexicon terms is described by
    all its terms instead; NULL and texts without any term have an all-zero
    fingerprint.
    """
    lexicon = frame.sparkSession.sparkContext.broadcast(lexicon)
    keep, columns = list(keep), list(dict.fromkeys([*keep, *texts.values()]))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result = [batch.column(columns.index(name)) for name in keep]
            for source in texts.values():
                prints = [fingerprints(block.data, block.bounds, lexicon.value).tobytes()
                          for block in text_blocks(batch.column(columns.index(source)))]
                width = pa.binary(2 * HASHES)
                result.append(pa.Array.from_buffers(width, len(batch), [None, pa.py_buffer(b"".join(prints))])
                              .cast(pa.binary()))
            yield pa.RecordBatch.from_arrays(result, [*keep, *texts])

    fields = [f"`{name}` {frame.schema[name].dataType.simpleString()}" for name in keep]
    return frame.select(*columns).mapInArrow(compute, ", ".join([*fields, *(f"`{name}` binary" for name in texts)]))


def distinct_terms(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each distinct term of each text, sorted."""
    data = LOWER[data]
    found = find_words(data, bounds, BETWEEN_TERMS)
    terms = hash_spans(data, found.starts, found.ends)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(found.first))
    order = np.lexsort((terms, row))
    row, terms = row[order], terms[order]
    new = np.append([True], (row[1:] != row[:-1]) | (terms[1:] != terms[:-1]))[:len(row)]
    return row[new], terms[new]


def fingerprints(data: np.ndarray, bounds: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    """A row of 16-bit hashes for each text: the whole lexicon, then random parts of it. 0: no terms there."""
    texts = len(bounds) - 1
    row, terms = distinct_terms(data, bounds)
    slots = counter(terms, 0, TABLE_BITS).astype(np.int64)
    inside = (lexicon[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)
    inside |= np.bincount(row[inside], minlength=texts)[row] == 0
    row, terms = row[inside], terms[inside]
    result, column = np.zeros((texts, HASHES), np.uint16), 0
    for number, (parts, used) in enumerate(PARTS):
        part = (scramble(terms + np.uint64(number), 2) % np.uint64(parts)).astype(np.int64)
        chosen = np.flatnonzero(part < used)
        place = row[chosen] * used + part[chosen]
        order = np.argsort(place, kind="stable")       # terms stay sorted within each part
        place, members = place[order], terms[chosen[order]]
        heads = np.flatnonzero(np.append([True], place[1:] != place[:-1])[:len(place)])
        if len(heads):
            counts = np.diff(heads, append=len(place))
            rank = ranges(np.zeros(len(heads), np.int64), counts).astype(np.uint64)
            hashed = scramble(np.add.reduceat(scramble(members + rank), heads), 1)
            text, part = np.divmod(place[heads], used)
            result[text, column + part] = hashed % np.uint64(65535) + np.uint64(1)
        column += used
    return result


@F.pandas_udf(DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """Share of equal hashes (0 to 1), among those for which either text has terms. Two empty texts are alike."""
    left, right = (np.frombuffer(b"".join(side), np.uint16).reshape(-1, HASHES) for side in (left, right))
    present = ((left > 0) | (right > 0)).sum(axis=1)
    equal = ((left == right) & (left > 0)).sum(axis=1)
    return pd.Series(np.where(present > 0, equal / np.maximum(present, 1), 1.0))
