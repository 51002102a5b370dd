"""XXH64 of many byte spans at once.

Spark's ``xxhash64`` gives the same numbers for whole columns; this is for
overlapping spans inside texts, which would be too many to make rows of.
"""

from __future__ import annotations

import numpy as np

from roadprep.llm.ragged import byte_lanes

#: The five primes of the XXH64 definition.
PRIMES = np.array([11400714785074694791, 14029467366897019727, 1609587929392839161,
                   9650029242287828579, 2870177450012600261], np.uint64)
_1, _2, _3, _4, _5 = PRIMES


def _turn(values: np.ndarray, bits: int) -> np.ndarray:
    return values << np.uint64(bits) | values >> np.uint64(64 - bits)


def _round(lane: np.ndarray, state: np.ndarray | np.uint64 = np.uint64(0)) -> np.ndarray:
    return _turn(state + lane * _2, 31) * _1


def xxh64_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    """XXH64 with ``seed`` of data[start:end] for every span."""
    with np.errstate(over="ignore"):
        lanes, seed = byte_lanes(data), np.uint64(seed)
        size = ends - starts
        result = np.full(len(starts), seed + _5, np.uint64)
        at = starts.copy()
        long = np.flatnonzero(size >= 32)
        if len(long):
            result[long] = _stripes(lanes, at[long], size[long], seed)
            at[long] += size[long] & ~31
        result += size.astype(np.uint64)
        rest = ends - at
        left = np.flatnonzero(rest >= 8)
        while len(left):
            result[left] = _turn(result[left] ^ _round(lanes[at[left]]), 27) * _1 + _4
            at[left] += 8
            left = left[ends[left] - at[left] >= 8]
        left = np.flatnonzero(ends - at >= 4)
        lane = lanes[at[left]] & np.uint64(0xFFFFFFFF)
        result[left] = _turn(result[left] ^ lane * _1, 23) * _2 + _3
        at[left] += 4
        for _ in range(3):
            left = np.flatnonzero(ends > at)
            result[left] = _turn(result[left] ^ data[at[left]] * _5, 11) * _1
            at[left] += 1
        result = (result ^ result >> np.uint64(33)) * _2
        result = (result ^ result >> np.uint64(29)) * _3
        return result ^ result >> np.uint64(32)


def _stripes(lanes: np.ndarray, at: np.ndarray, size: np.ndarray, seed: np.uint64) -> np.ndarray:
    """State after all whole stripes of 32 bytes."""
    states = [np.full(len(at), start, np.uint64) for start in (seed + _1 + _2, seed + _2, seed, seed - _1)]
    live, offset = np.arange(len(at)), 0
    while len(live):
        for i, state in enumerate(states):
            state[live] = _round(lanes[at[live] + offset + 8 * i], state[live])
        offset += 32
        live = live[size[live] - offset >= 32]
    result = sum(_turn(state, bits) for state, bits in zip(states, (1, 7, 12, 18)))
    for state in states:
        result = (result ^ _round(state)) * _1 + _4
    return result
