"""Token counts of whole texts under a byte-level BPE vocabulary.

Texts are cut into pieces (words with their leading space, numbers, symbol
runs, white space) with array operations over code points. Each distinct piece
of a block is tokenised once: the pieces lie end to end in one symbol array,
and every round joins the pair of lowest rank of each piece in all pieces at
once, until no piece has a pair left that the vocabulary joins.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from roadprep.llm.ragged import hash_spans, ranges, scramble, text_blocks

#: Bytes of text whose pieces are tokenised together.
PIECE_BLOCK_BYTES = 1 << 22

LETTER, NUMBER, SPACE = 1, 2, 3
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class Vocabulary(NamedTuple):
    """What a byte-level BPE file says, as arrays."""

    symbols: np.ndarray        # id of each single byte
    pairs: list[np.ndarray]    # hash tables of joinable pairs, probed in turn
    ranks: list[np.ndarray]    # their ranks
    joined: np.ndarray         # id that the pair of each rank becomes
    special: list[tuple[bytes, int]]


class Pieces(NamedTuple):
    """Start and end of each piece in a block's data; row i has pieces first[i] to first[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def count_tokens(documents: DataFrame, vocabulary: str, limit: int) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    ``vocabulary`` is the JSON text of a byte-level BPE tokenizer. No begin or end
    tokens are added; a special token's own string inside a text counts as that
    token. Returns doc_id, n_bytes, n_tokens and over_limit, one row per document
    row. A NULL or empty text has 0 tokens; other columns are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = read_vocabulary(vocabulary)
        for batch in batches:
            sizes, tokens = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for block in text_blocks(batch.column("text"), PIECE_BLOCK_BYTES):
                pieces = split_pieces(block.data, block.bounds, bpe.special)
                kind, starts, ends = distinct_pieces(block.data, pieces)
                _, lengths = tokenize(block.data, starts, ends, bpe)
                before = np.concatenate([[0], np.cumsum(lengths[kind])])
                tokens.append(np.diff(before[pieces.first]))
                sizes.append(np.diff(block.bounds))
            total = np.concatenate(tokens)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate(sizes)), pa.array(total), pa.array(total > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


@functools.lru_cache(maxsize=4)
def read_vocabulary(text: str) -> Vocabulary:
    """Arrays of a byte-level BPE tokenizer file."""
    content = json.loads(text)
    if content["model"]["type"] != "BPE" or (content.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
        raise ValueError("the vocabulary must be a byte-level BPE tokenizer")
    ids = content["model"]["vocab"]
    letters = byte_letters()
    merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in content["model"]["merges"]]
    keys = np.array([ids[left] << 32 | ids[right] for left, right in merges], np.uint64)
    joined = np.array([ids[left + right] for left, right in merges], np.int64)
    pairs, ranks, rest = [], [], np.arange(len(keys))
    while len(rest):
        slots = _slot(keys[rest], len(pairs))
        table = np.full(1 << 17, -1, np.int64)
        table[slots[::-1]] = rest[::-1]
        pairs.append(np.where(table < 0, np.uint64(2**64 - 1), keys[table]))
        ranks.append(table)
        rest = rest[table[slots] != rest]
    special = [(token["content"].encode(), token["id"]) for token in content.get("added_tokens", [])]
    return Vocabulary(np.array([ids[letter] for letter in letters], np.int64), pairs, ranks, joined, special)


def byte_letters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(byte if byte in own else next(others)) for byte in range(256)]


def _slot(keys: np.ndarray, level: int) -> np.ndarray:
    return (scramble(keys, level) >> np.uint64(47)).astype(np.int64)


def pair_ranks(left: np.ndarray, right: np.ndarray, bpe: Vocabulary) -> np.ndarray:
    """Rank at which each pair of symbols is joined; the number of ranks if it never is."""
    keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
    result = np.full(len(keys), len(bpe.joined), np.int64)
    for level, (pairs, ranks) in enumerate(zip(bpe.pairs, bpe.ranks)):
        slots = _slot(keys, level)
        found = pairs[slots] == keys
        result[found] = ranks[slots[found]]
    return result


def tokenize(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
             bpe: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pieces end to end, and the number of tokens of each piece."""
    counts = ends - starts
    symbols = bpe.symbols[data[ranges(starts, counts)]]
    piece = np.repeat(np.arange(len(starts)), counts)
    for content, number in bpe.special:
        same = np.flatnonzero(counts == len(content))
        for i in same[data[starts[same]] == content[0]]:
            if data[starts[i]:ends[i]].tobytes() == content:
                inside = piece == i
                symbols[inside] = -1
                symbols[np.argmax(inside)] = number
    keep = symbols >= 0
    symbols, piece = symbols[keep], piece[keep]
    done_symbols, done_pieces = [], []
    never = len(bpe.joined)
    rank = _ranks_within(symbols, piece, bpe)
    while len(symbols):
        heads = np.flatnonzero(np.diff(piece, prepend=-1))
        sizes = np.diff(heads, append=len(piece))
        lowest = np.minimum.reduceat(rank, heads)
        open_ = np.repeat(lowest < never, sizes)
        done_symbols.append(symbols[~open_])
        done_pieces.append(piece[~open_])
        joins = (rank == np.repeat(lowest, sizes))[open_]
        symbols, piece, rank = symbols[open_], piece[open_], rank[open_]
        if not len(symbols):
            break
        at = np.flatnonzero(joins)
        run = np.flatnonzero(np.diff(at, prepend=-2) != 1)          # in 'aaa' only every other pair joins
        at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
        symbols[at] = bpe.joined[rank[at]]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        place = (np.cumsum(keep) - 1)[at]
        symbols, piece, rank = symbols[keep], piece[keep], rank[keep]
        changed = np.concatenate([place, place[place > 0] - 1])
        rank[changed] = _ranks_at(changed, symbols, piece, bpe)
    symbols = np.concatenate(done_symbols) if done_symbols else np.empty(0, np.int64)
    piece = np.concatenate(done_pieces) if done_pieces else np.empty(0, np.int64)
    order = np.argsort(piece, kind="stable")
    return symbols[order], np.bincount(piece, minlength=len(starts))


def _ranks_within(symbols: np.ndarray, piece: np.ndarray, bpe: Vocabulary) -> np.ndarray:
    return _ranks_at(np.arange(len(symbols)), symbols, piece, bpe)


def _ranks_at(places: np.ndarray, symbols: np.ndarray, piece: np.ndarray, bpe: Vocabulary) -> np.ndarray:
    """Rank of the pair that begins at each place; pairs don't cross pieces."""
    after = np.minimum(places + 1, len(symbols) - 1)
    result = pair_ranks(symbols[places], symbols[after], bpe)
    result[(piece[places] != piece[after]) | (after == places)] = len(bpe.joined)
    return result


def distinct_pieces(data: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each piece the number of its text, and one start and end for each distinct text."""
    kind, texts = pd.factorize(hash_spans(data, pieces.starts, pieces.ends))
    example = np.empty(len(texts), np.int64)
    example[kind[::-1]] = np.arange(len(kind))[::-1]
    return kind, pieces.starts[example], pieces.ends[example]


@functools.cache
def character_classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or (0) other.

    Tokenizers may know an older Unicode version than ``regex`` does, so each letter
    and number is put to their own splitter: it keeps one in a piece with its kind.
    """
    every = "".join(map(chr, [*range(0xD800), *[0xE000] * 0x800, *range(0xE000, 0x110000)]))
    table = np.zeros(0x110000, np.uint8)
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for kind, pattern, partner in ((LETTER, r"\p{L}", "a"), (NUMBER, r"\p{N}", "1")):
        members = regex.findall(pattern, every)
        kept = [start // 3 for _, (start, end) in split("".join(f"{partner}{x}!" for x in members))
                if start % 3 == 0 and end == start + 2]
        table[[ord(members[i]) for i in kept]] = kind
    table[[ord(x) for x in regex.findall(r"\p{White_Space}", every)]] = SPACE
    return table


def split_pieces(data: np.ndarray, bounds: np.ndarray, special: list[tuple[bytes, int]] = ()) -> Pieces:
    """Cut texts as byte-level BPE does before it joins bytes.

    A piece is a run of letters, of numbers or of other characters, each with one
    space before it if there is one; an English contraction such as 's; or white
    space. White space before a word leaves its last character to a piece of its
    own unless that is the word's own space.
    """
    cuts, fixed = bounds, np.empty(0, np.int64)
    text = data.tobytes()
    if found := [(at, at + len(content)) for content, _ in special for at in _find(text, content)]:
        spans = np.array(found)
        row = np.searchsorted(bounds, spans, "right")
        spans = spans[np.searchsorted(bounds, spans[:, 1] - 1, "right") == row[:, 0]]
        fixed = spans[:, 0]
        cuts = np.sort(np.concatenate([bounds, spans.ravel()]), kind="stable")
        inside = np.concatenate([np.arange(a + 1, b) for a, b in spans]) if len(spans) else fixed
    points = np.frombuffer(text.decode().encode("utf-32-le"), np.uint32)
    if not len(points):
        return Pieces(np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(bounds), np.int64))
    place = np.flatnonzero((data & 0xC0) != 0x80)                  # of each code point
    head = np.zeros(len(points) + 1, bool)
    head[np.searchsorted(place, cuts)] = True                      # a text begins here
    head[[0, -1]] = True
    kind = character_classes()[points]
    before = np.concatenate([[0], kind[:-1]])
    blank = kind == SPACE
    plain_space = np.concatenate([[False], points[:-1] == 0x20]) & ~head[:-1]
    start = np.where(blank, before != SPACE, (kind != before) & ~plain_space)
    last_blank = blank & ~np.concatenate([blank[1:], [True]]) & ~head[1:]
    start |= last_blank | head[:-1]
    quotes = np.flatnonzero((points == 0x27) & start & ~plain_space)
    if len(quotes):
        _cut_contractions(points, head, start, quotes)
    starts = place[start]
    if len(fixed):
        starts = np.setdiff1d(starts, inside)
    return Pieces(starts, np.append(starts[1:], len(data)), np.searchsorted(starts, bounds))


def _find(text: bytes, content: bytes) -> Iterator[int]:
    at = text.find(content)
    while at >= 0:
        yield at
        at = text.find(content, at + len(content))


def _cut_contractions(points: np.ndarray, head: np.ndarray, start: np.ndarray, quotes: np.ndarray) -> None:
    """Keep the letters of a contraction with its apostrophe, and begin a new piece after them."""
    for letters in CONTRACTIONS:
        fits = quotes[quotes + len(letters) < len(points)]
        for i, letter in enumerate(letters, 1):
            fits = fits[(points[fits + i] == ord(letter)) & ~head[fits + i]]
        start[fits + 1] = False
        after = fits + len(letters) + 1
        after = after[after < len(points)]
        letter_follows = character_classes()[points[after]] == LETTER
        start[after[letter_follows]] = True
