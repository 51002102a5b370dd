"""Texts of an Arrow batch as flat numpy arrays.

The text operators work on the UTF-8 bytes of many documents at once: one byte
array, the bounds of each document in it, and the bounds of each word. That
keeps Python objects out of the inner loops, and a block of bounded size keeps
the temporary arrays small however long a document or a batch is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once, so that its arrays stay in a core's cache. A longer document is a block of its own.
BLOCK_BYTES = 1 << 18

#: Space, and tab to carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: A-Z become a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64)


class Block(NamedTuple):
    """Rows ``first`` to ``stop`` of a batch; row i of them is data[bounds[i]:bounds[i + 1]]."""

    first: int
    stop: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Start and end of each word in a block's data; row i has words first[i] to first[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Blocks of whole texts with at most ``limit`` bytes, or one longer text. NULL reads as empty."""
    if not len(column):
        return
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)
    bounds = bounds[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        stop = min(stop, len(column))
        yield Block(row, stop, data[bounds[row]:bounds[stop]], bounds[row:stop + 1] - bounds[row])
        row = stop


def find_words(data: np.ndarray, bounds: np.ndarray, gaps: np.ndarray = WHITE_SPACE) -> Words:
    """Maximal runs of bytes outside ``gaps``; no run crosses the bounds of a text."""
    solid = ~gaps[data]
    starts, ends = solid.copy(), solid.copy()
    starts[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    starts[inner] = solid[inner]
    ends[inner - 1] = solid[inner - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(starts, ends, np.searchsorted(starts, bounds))


def byte_lanes(data: np.ndarray) -> np.ndarray:
    """At each position the eight bytes from there as one integer; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded.data, strides=(1,))


def scramble(values: np.ndarray, kind: int = 0) -> np.ndarray:
    """A one-to-one mixing of 64-bit integers."""
    values = (values ^ (values >> np.uint64(32))) * _ODD[kind % 3]
    values = (values ^ (values >> np.uint64(29))) * _ODD[(kind + 1) % 3]
    return values ^ (values >> np.uint64(32))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span."""
    lanes = byte_lanes(data)
    left = ends - starts
    result = scramble(lanes[starts] & _LOW_BYTES[np.minimum(left, 8)] ^ left.astype(np.uint64) * _ODD[2])
    rest = np.flatnonzero(left > 8)
    offset = 8
    while len(rest):
        size = np.minimum(left[rest] - offset, 8)
        result[rest] = scramble(result[rest] * _ODD[1] ^ lanes[starts[rest] + offset] & _LOW_BYTES[size])
        offset += 8
        rest = rest[left[rest] > offset]
    return result


def hash_windows(values: np.ndarray, size: int, kind: int = 0) -> np.ndarray:
    """Hash of every ``size`` consecutive values, in order; window i starts at value i."""
    if len(values) < size:
        return np.empty(0, np.uint64)
    power, covered, result = values, 1, None
    width = 0
    while True:
        if size & covered:
            if result is None:
                result, width = power, covered
            else:
                result = _join(result, power[width:], kind)
                width += covered
        if 2 * covered > size:
            return scramble(result[:len(values) - size + 1], kind)
        power = _join(power, power[covered:], kind)
        covered *= 2


def _join(left: np.ndarray, right: np.ndarray, kind: int) -> np.ndarray:
    left = left[:len(right)]
    right = right[:len(left)]
    mixed = left * _ODD[kind % 3] + (right ^ (right >> np.uint64(31))) * _ODD[(kind + 1) % 3]
    return mixed ^ (mixed >> np.uint64(30))


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """Index of each first word (or byte) of a window of ``size`` that stays in its text."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    return ranges(first[:-1], counts)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... (counts[0] values), starts[1], ..."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(starts - before, counts)


def covered(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Which of ``length`` places lie in at least one of the spans."""
    depth = np.zeros(length + 1, np.int32)
    np.add.at(depth, starts, 1)
    np.subtract.at(depth, ends, 1)
    return np.cumsum(depth[:-1]) > 0


def text_column(data: np.ndarray, lengths: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """An Arrow column of the consecutive texts with these lengths."""
    bounds = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))]
    column = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
    return column.cast(kind or pa.binary())


def pack(values: np.ndarray) -> bytes:
    """The values as compressed bytes, one plane for each byte of the type."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True) if len(values) else b""


def unpack(data: bytes, kind: str, count: int) -> np.ndarray:
    if not count:
        return np.empty(0, kind)
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, count * width, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, count).T).view(kind).reshape(count)


def join_words(data: np.ndarray, words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space, as an Arrow string column."""
    row = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))[keep]
    starts, sizes = words.starts[keep], (words.ends - words.starts)[keep]
    gap = np.append(row[1:] == row[:-1], False)[:len(row)].astype(np.int64)
    after = np.cumsum(sizes + gap)
    joined = np.full(int(after[-1]) if len(after) else 0, 0x20, np.uint8)
    joined[ranges(after - gap - sizes, sizes)] = data[ranges(starts, sizes)]
    lengths = np.bincount(row, sizes + gap, len(words.first) - 1).astype(np.int64)
    return text_column(joined, lengths, pa.string())
