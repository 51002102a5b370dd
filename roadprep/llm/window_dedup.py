"""Removal of word sequences that occurred earlier in the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadprep.llm.ragged import (covered, find_words, hash_spans, hash_windows, join_words, pack, text_blocks,
                                 unpack, window_starts)
from roadprep.llm.repeats import find_repeated
from roadprep.llm.spans import BLOCK_DOCUMENTS, PACKED_SCHEMA, block_spans, make_spans, pack_spans, spans_by_document

#: Rows and bits of the sketch: 2 * 2 ** 28 counters, 64 MB once only repeats are kept.
SKETCH = (2, 28)

#: Windows of the corpus for each group that is compared exactly.
GROUP_WINDOWS = 1 << 22

#: Repeated windows a task gathers before it sends them on.
GATHERED_WINDOWS = 1 << 20

_ENTRY = np.dtype([("key", "u8"), ("check", "u8"), ("doc_id", "i8"), ("place", "i4")])
_GROUP_SCHEMA = "bucket int, settled boolean, size long, key binary, check binary, doc_id binary, place binary"


def remove_repeated_windows(documents: DataFrame, words: int = 20, sketch: tuple[int, int] = SKETCH) -> DataFrame:
    """Remove every word covered by a window of ``words`` words that also starts earlier.

    Earlier means in a document with a smaller doc_id, or before it in the same one.
    Windows are judged on the texts as given. Words are runs of bytes other than
    ASCII white space, compared as they are. A first pass counts all windows in a
    count-min sketch; a second compares, by 128-bit hash, those that may repeat.

    Returns doc_id, n_words, n_removed and text (the kept words joined by one space),
    one row per document row. A NULL text has no words. A document with a NULL
    doc_id is returned whole and makes nothing else repeat. Other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = documents.filter("doc_id is not null")

    def keys_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for block in text_blocks(batch.column("text")):
            found = find_words(block.data, block.bounds)
            windows = hash_windows(hash_spans(block.data, found.starts, found.ends), words)
            yield windows[window_starts(found.first, words)]

    repeated, total = find_repeated(known, keys_of, *sketch)
    repeated = documents.sparkSession.sparkContext.broadcast(repeated)
    buckets = max(1, -(-total // GROUP_WINDOWS))
    blocks = max(1, -(-documents.count() // BLOCK_DOCUMENTS))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for block in text_blocks(batch.column("text")):
                found = find_words(block.data, block.bounds)
                hashes = hash_spans(block.data, found.starts, found.ends)
                at = window_starts(found.first, words)
                keys = hash_windows(hashes, words)[at]
                maybe = repeated.value.maybe(keys)
                at = at[maybe]
                row = np.searchsorted(found.first, at, "right") - 1
                entries = np.empty(len(at), _ENTRY)
                entries["key"], entries["check"] = keys[maybe], hash_windows(hashes, words, 1)[at]
                entries["doc_id"], entries["place"] = ids[block.first + row], at - found.first[row]
                held.append(entries)
                count += len(entries)
                if count >= GATHERED_WINDOWS:
                    yield from _by_bucket(np.concatenate(held), buckets)
                    held, count = [], 0
        if count:
            yield from _by_bucket(np.concatenate(held), buckets)

    def later_windows(table: pa.Table) -> pa.Table:
        first, settled = [np.empty(0, _ENTRY)], [np.empty(0, _ENTRY)]
        for row in table.to_pylist():
            (settled if row["settled"] else first).append(_read(row))
        _, later = split_first(np.concatenate(first))
        later = np.concatenate([later, *settled])
        return pack_spans(make_spans(later["doc_id"], later["place"], later["place"] + words), blocks)

    spans = spans_by_document(known.mapInArrow(candidates, _GROUP_SCHEMA).groupBy("bucket")
                              .applyInArrow(later_windows, PACKED_SCHEMA))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                found = find_words(block.data, block.bounds)
                starts, ends = block_spans(batch, block.first, block.stop, found.first[:-1], found.first[1:])
                gone = covered(starts, ends, len(found.starts))
                gone_before = np.concatenate([[0], np.cumsum(gone)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[block.first:block.stop], pa.array(np.diff(found.first)),
                     pa.array(np.diff(gone_before[found.first])), join_words(block.data, found, ~gone)],
                    ["doc_id", "n_words", "n_removed", "text"])

    return documents.join(spans, "doc_id", "left").mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, text string")


def split_first(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The earliest entry of each window, and all others."""
    entries = entries[np.lexsort((entries["place"], entries["doc_id"], entries["check"], entries["key"]))]
    later = np.zeros(len(entries), bool)
    later[1:] = ((entries["key"][1:] == entries["key"][:-1]) & (entries["check"][1:] == entries["check"][:-1]))
    return entries[~later], entries[later]


def _by_bucket(entries: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """One row for each bucket of windows.

    Of windows that repeat within the task only the earliest needs comparing with
    other tasks; the rest are settled. So however common a window is, each task
    sends it once.
    """
    rows = []
    for part, settled in zip(split_first(entries), (False, True)):
        bucket = (part["key"] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        for number in np.flatnonzero(np.diff(cuts)):
            some = part[order[cuts[number]:cuts[number + 1]]]
            hashes = [b"", b""] if settled else [pack(np.ascontiguousarray(some[name])) for name in ("key", "check")]
            rows.append((int(number), settled, len(some), *hashes,
                         *(pack(np.ascontiguousarray(some[name])) for name in ("doc_id", "place"))))
    names = [part.split()[0] for part in _GROUP_SCHEMA.split(", ")]
    types = [pa.int32(), pa.bool_(), pa.int64(), *[pa.binary()] * 4]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)


def _read(row: dict) -> np.ndarray:
    entries = np.zeros(row["size"], _ENTRY)
    for name in ("doc_id", "place") if row["settled"] else _ENTRY.names:
        entries[name] = unpack(row[name], _ENTRY[name].str, row["size"])
    return entries
