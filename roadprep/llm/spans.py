"""Spans to remove from documents, found in many places and brought together by document.

What repeats in a corpus is found by key, so the spans of one document come from many
tasks. They travel packed, by blocks of documents, and are merged there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadprep.llm.ragged import pack, unpack

SPAN = np.dtype([("doc_id", "i8"), ("start", "i8"), ("end", "i8")])
PACKED_SCHEMA = "block int, size long, doc_id binary, start binary, end binary"

#: Documents whose spans are merged together.
BLOCK_DOCUMENTS = 10_000


def make_spans(doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    spans = np.empty(len(doc_ids), SPAN)
    spans["doc_id"], spans["start"], spans["end"] = doc_ids, starts, ends
    return spans


def pack_spans(spans: np.ndarray, blocks: int) -> pa.Table:
    """One row for each block of documents that has spans."""
    spans = merge_spans(spans)
    block = spans["doc_id"] % blocks
    order = np.argsort(block, kind="stable")
    spans, block = spans[order], block[order]
    cuts = np.searchsorted(block, np.arange(blocks + 1))
    used = np.flatnonzero(np.diff(cuts))
    columns = {name: pa.array([pack(np.ascontiguousarray(spans[name][cuts[i]:cuts[i + 1]])) for i in used], pa.binary())
               for name in SPAN.names}
    return pa.table({"block": pa.array(used, pa.int32()), "size": pa.array(np.diff(cuts)[used], pa.int64()), **columns})


def spans_by_document(packed: DataFrame) -> DataFrame:
    """One row per document: doc_id, and starts and ends of its merged spans as 64-bit integers in binary."""
    def gather(table: pa.Table) -> pa.Table:
        spans = [np.empty(0, SPAN)]
        for row in table.to_pylist():
            spans.append(make_spans(*(unpack(row[name], "i8", row["size"]) for name in SPAN.names)))
        spans = merge_spans(np.concatenate(spans))
        heads = np.flatnonzero(np.append([True], spans["doc_id"][1:] != spans["doc_id"][:-1])[:len(spans)])
        cuts = [*heads.tolist(), len(spans)]
        sides = [[spans[name][a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])] for name in ("start", "end")]
        return pa.table({"doc_id": spans["doc_id"][heads], "starts": pa.array(sides[0], pa.binary()),
                         "ends": pa.array(sides[1], pa.binary())})

    return packed.groupBy("block").applyInArrow(gather, "doc_id long, starts binary, ends binary")


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Sorted spans, those that overlap or touch made one."""
    if not len(spans):
        return spans
    spans = spans[np.lexsort((spans["start"], spans["doc_id"]))]
    heads = np.append([True], spans["doc_id"][1:] != spans["doc_id"][:-1])
    shift = (np.cumsum(heads) - 1) * (int(spans["end"].max()) + 2)  # so that the furthest end holds within a document
    reach = np.maximum.accumulate(spans["end"] + shift)
    new = np.flatnonzero(np.append([True], (spans["start"] + shift)[1:] > reach[:-1]))
    last = np.append(new[1:], len(spans)) - 1
    return make_spans(spans["doc_id"][new], spans["start"][new], (reach - shift)[last])


def block_spans(batch: pa.RecordBatch, first: int, stop: int, offsets: np.ndarray,
                limits: np.ndarray) -> Iterator[np.ndarray]:
    """Starts and ends of the spans of rows ``first`` to ``stop``, moved by each row's offset."""
    for side in ("starts", "ends"):
        parts = batch.column(side)[first:stop].to_pylist()
        moved = [np.minimum(np.frombuffer(part, np.int64) + offset, limit)
                 for part, offset, limit in zip(parts, offsets, limits) if part]
        yield np.concatenate([np.empty(0, np.int64), *moved])
