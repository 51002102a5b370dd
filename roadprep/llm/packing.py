"""Packing of whole documents into training sequences by vector best fit."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadprep.llm.ragged import ranges, text_blocks
from roadprep.llm.token_counts import PIECE_BLOCK_BYTES, distinct_pieces, read_vocabulary, split_pieces, tokenize

#: Documents packed together. Each group leaves at most a few sequences part empty.
GROUP_DOCUMENTS = 10_000


class Capacity(NamedTuple):
    """What a sequence can hold, and how much each kind of room left over counts in the choice.

    ``attention`` limits the sum of squared piece lengths, the cost of attention
    that stays within each document.
    """

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 ** 2
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


def pack_documents(documents: DataFrame, vocabulary: str, capacity: Capacity = Capacity(), end_id: int = 0,
                   group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """Place every document in a sequence, cutting only those longer than a sequence.

    A document is its token ids and ``end_id``. One longer than ``capacity.tokens``
    is cut into full pieces, after a first piece with the rest. Pieces are placed
    longest first, each in the open sequence where it leaves the least weighted
    norm of free tokens, documents and attention, if it fits in all three.

    Returns one row per piece: doc_id, piece (from 0), start (ids of the document
    before it), length, ids_crc32 (of its ids as little-endian 32-bit integers),
    sequence_id and offset (its place in the sequence). A NULL or empty text is
    ``end_id`` alone; rows with a NULL or repeated doc_id are documents of their
    own; other columns are ignored.
    """
    if capacity.tokens ** 2 > capacity.attention or capacity.documents < 1:
        raise ValueError("a sequence must have room for one piece of its full length")
    groups = max(1, -(-documents.count() // group_documents))
    pieces = cut_documents(documents, vocabulary, capacity.tokens, end_id)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def pack(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        order = np.argsort(-lengths, kind="stable")
        sequence, offset = best_fit(lengths[order], capacity)
        table = table.take(pa.array(order))
        group = table.column("group").to_numpy().astype(np.int64)
        return (table.drop_columns("group")
                .append_column("sequence_id", pa.array(group << 32 | sequence))
                .append_column("offset", pa.array(offset)))

    shuffled = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "ids_crc32"), F.lit(groups)).cast("int"))
    return shuffled.groupBy("group").applyInArrow(
        pack, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def cut_documents(documents: DataFrame, vocabulary: str, max_tokens: int, end_id: int) -> DataFrame:
    """Length and checksum of every piece of every document, by whole texts."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = read_vocabulary(vocabulary)
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for block in text_blocks(batch.column("text"), PIECE_BLOCK_BYTES):
                split = split_pieces(block.data, block.bounds, bpe.special)
                kind, starts, ends = distinct_pieces(block.data, split)
                ids, counts = tokenize(block.data, starts, ends, bpe)
                places = np.cumsum(counts) - counts
                ids, before = ids.astype("<u4"), np.concatenate([[0], np.cumsum(counts[kind])])
                for i in range(block.stop - block.first):
                    own = kind[split.first[i]:split.first[i + 1]]
                    text = np.append(ids[ranges(places[own], counts[own])], np.uint32(end_id)).astype("<u4")
                    start = 0
                    for piece, length in enumerate(piece_lengths(before[split.first[i + 1]] - before[split.first[i]] + 1,
                                                                 max_tokens)):
                        rows.append((block.first + i, piece, start, length,
                                     zlib.crc32(text[start:start + length])))
                        start += length
            row, piece, start, length, checksum = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)),
                 pa.array(start), pa.array(length), pa.array(checksum)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def piece_lengths(tokens: int, most: int) -> list[int]:
    """The rest first, then full pieces."""
    full, rest = divmod(int(tokens), most)
    return [rest] * (rest > 0) + [most] * full


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, in the order given.

    Open sequences with the same room are kept together by free tokens. The search
    goes up from the tightest fit and ends when free tokens alone weigh more than
    the best sequence found.
    """
    by_tokens, by_documents, by_attention = (
        weight / size ** 2 for weight, size in zip(capacity.weights, capacity[:3]))
    rooms: dict[int, dict[tuple[int, int], list[int]]] = defaultdict(dict)
    levels = 0                                         # bit n: some open sequence has n free tokens
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened = 0
    for i, length in enumerate(lengths.tolist()):
        cost = length * length
        best, chosen = float("inf"), None
        above = levels >> length << length
        while above:
            free = (above & -above).bit_length() - 1
            slack = by_tokens * (free - length) ** 2
            if slack >= best:
                break
            for documents, attention in rooms[free]:
                if documents and attention >= cost:
                    norm = slack + by_documents * (documents - 1) ** 2 + by_attention * (attention - cost) ** 2
                    if norm < best:
                        best, chosen = norm, (free, documents, attention)
            above &= above - 1
        if chosen is None:
            number, opened = opened, opened + 1
            chosen = capacity[:3]
        else:
            free, *room = chosen
            same = rooms[free][tuple(room)]
            number = same.pop()
            if not same:
                del rooms[free][tuple(room)]
                if not rooms[free]:
                    levels &= ~(1 << free)
        free, documents, attention = chosen
        sequence[i], offset[i] = number, capacity.tokens - free
        if free > length:
            rooms[free - length].setdefault((documents - 1, attention - cost), []).append(number)
            levels |= 1 << free - length
    return sequence, offset
