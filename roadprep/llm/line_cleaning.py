"""Line-first cleaning: lines that are no prose go, then documents that lose too much.

Web pages mix prose with menus, notices and debris. Judged as a whole, a good article with
a long menu looks bad and a menu with one sentence looks fair. Each line is judged on its
own instead, and a document by how much of its text is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadprep.llm.ragged import (WHITE_SPACE, Block, Words, covered, find_words, hash_spans, hash_windows, ranges,
                                 scramble, text_blocks, text_column, window_starts)


@dataclass(frozen=True)
class LineRules:
    """When a line fails, and when a document does.

    ``marked``: share of words with a symbol or a doubled ``!`` or ``?`` from which on a line
    is debris. ``unended``: words from which on a line must end like a sentence, a heading or
    a list does. ``separators``: share of words without any letter or digit from which on a
    line is a menu. ``boilerplate``: pattern of notices, matched in any case. ``lost``: share
    of its words that a document may lose. ``min_words``, ``repeated``: a document fails as a
    whole with fewer words, or a larger share of words in sequences that it repeats.
    """

    marked: float = 0.25
    unended: int = 20
    separators: float = 0.25
    boilerplate: str = (r"all rights reserved|accept (all )?cookies|uses? cookies|privacy policy|terms of (use|service)"
                        r"|enable javascript|subscribe to our|sign up for our|lorem ipsum|powered by \w+$")
    lost: float = 0.3
    min_words: int = 10
    repeated: float = 0.2


RULES = LineRules()

#: Words in a sequence whose repetition counts.
SEQUENCE = 5

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

#: Last bytes of a finished line: punctuation, closing quotes and brackets, and letters beyond ASCII.
_ENDINGS = np.zeros(256, bool)
_ENDINGS[[*b".!?:;,\"')]}", *range(128, 256)]] = True

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_lines_removed",
          "n_words_removed")
_SCHEMA = f"doc_id long, {', '.join(f'{name} long' for name in COUNTS)}, base_failed boolean, kept boolean, text string"


def clean_lines(documents: DataFrame, rules: LineRules = RULES) -> DataFrame:
    """Remove the lines of every document that fail a rule, and tell which documents to keep.

    Lines end at a line feed, words at ASCII white space. Returns one row per document row:
    doc_id; n_words; word_chars, characters in words; n_symbols, characters of ``#*$%&|<>``;
    n_dup_lines, lines with a word that repeat an earlier line; n_repeat_words, words in
    sequences of five that the text has twice or more; n_lines, lines with a word;
    n_lines_removed and n_words_removed; base_failed, whether the document fails as a whole;
    kept, false for these and where too many words went; text, the lines that passed. Counts
    are those of the text as given. A NULL text is empty, and an empty one fails. Other
    columns are ignored.
    """
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                columns = judged(block, rules)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[block.first:block.stop], *columns.values()],
                                                 ["doc_id", *columns])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(clean, _SCHEMA)


def judged(block: Block, rules: LineRules) -> dict[str, pa.Array]:
    """The result columns of a block of texts, but doc_id."""
    data, bounds = block.data, block.bounds
    words = find_words(data, bounds)
    starts, ends, first = split_lines(data, bounds)
    has_word, failed, sizes = failed_lines(data, starts, ends, words, rules)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    new_character = ((data & 0xC0) != 0x80) & ~WHITE_SPACE[data]
    counts = {
        "n_words": np.diff(words.first), "word_chars": sums(new_character, bounds[:-1], bounds[1:]),
        "n_symbols": sums(SYMBOLS[data], bounds[:-1], bounds[1:]),
        "n_dup_lines": np.diff(running(has_word & repeats(hash_spans(data, starts, ends), row)[0])[first]),
        "n_repeat_words": repeated_words(data, words),
        "n_lines": np.diff(running(has_word)[first]), "n_lines_removed": np.diff(running(failed)[first]),
        "n_words_removed": np.diff(running(np.where(failed, sizes, 0))[first])}
    base_failed = ((counts["n_words"] < rules.min_words)
                   | (counts["n_repeat_words"] > rules.repeated * counts["n_words"]))
    kept = ~base_failed & (counts["n_words_removed"] <= rules.lost * counts["n_words"])
    left = ~failed
    lengths = ends[left] - starts[left] + 1                     # each with its line feed, but the last of a text
    lengths[np.append(row[left][1:] != row[left][:-1], True)[:len(lengths)]] -= 1
    text = data[ranges(starts[left], lengths)]
    return {**{name: pa.array(values, pa.int64()) for name, values in counts.items()}, "base_failed": pa.array(base_failed),
            "kept": pa.array(kept),
            "text": text_column(text, np.bincount(row[left], lengths, len(first) - 1).astype(np.int64), pa.string())}


def split_lines(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each line, without its line feed, and the first line of each text."""
    feeds = np.flatnonzero(data == 0x0A)
    return (np.sort(np.concatenate([bounds[:-1], feeds + 1])), np.sort(np.concatenate([feeds, bounds[1:]])),
            np.searchsorted(feeds, bounds) + np.arange(len(bounds)))


def failed_lines(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: Words,
                 rules: LineRules) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which lines have a word, which of them fail a rule, and how many words each has."""
    doubled = np.zeros(len(data), bool)
    doubled[1:] = (data[1:] == data[:-1]) & ((data[1:] == 0x21) | (data[1:] == 0x3F))
    marked = sums(SYMBOLS[data] | doubled, words.starts, words.ends) > 0
    bare = sums(_LETTERS[data], words.starts, words.ends) == 0
    begin, stop = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    sizes = stop - begin
    has_word = sizes > 0
    last = words.ends[np.maximum(stop - 1, 0)] - 1 if len(words.ends) else np.zeros(len(starts), np.int64)
    ended = _ENDINGS[data[last]] if len(data) else has_word
    lines = text_column(data[ranges(starts, ends - starts)], ends - starts, pa.string())
    notice = pc.match_substring_regex(lines, rules.boilerplate, ignore_case=True).to_numpy(zero_copy_only=False)
    failed = ((sums(marked, begin, stop) >= rules.marked * sizes) | (sums(bare, begin, stop) >= rules.separators * sizes)
              | (sizes >= rules.unended) & ~ended | notice)
    return has_word, has_word & failed, sizes


def repeated_words(data: np.ndarray, words: Words) -> np.ndarray:
    """Words of each text in sequences that it has twice or more."""
    at = window_starts(words.first, SEQUENCE)
    keys = hash_windows(hash_spans(data, words.starts, words.ends), SEQUENCE)[at]
    later, twice = repeats(keys, np.searchsorted(words.first, at, "right") - 1)
    at = at[twice]
    return np.diff(running(covered(at, at + SEQUENCE, len(words.starts)))[words.first])


def repeats(keys: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys an earlier place of the same row has, and which any other place has."""
    keys = scramble(keys ^ scramble(row.astype(np.uint64), 1))
    order = np.argsort(keys, kind="stable")
    same = np.append(keys[order][1:] == keys[order][:-1], False)[:len(keys)]
    later, twice = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same[:-1]
    twice[order] = same
    return later, later | twice


def running(values: np.ndarray) -> np.ndarray:
    """Sums of the values before each place and of all."""
    return np.concatenate([[0], np.cumsum(values)])


def sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = running(values)
    return total[ends] - total[starts]
