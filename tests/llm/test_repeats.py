"""Removal of repeated passages against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from roadprep.llm import suffix_dedup, window_dedup
from roadprep.llm.spans import make_spans, merge_spans
from tests.llm.odd_rows import documents, odd_texts, sentences

SKETCH = (2, 16)


def expected_bytes(rows, length):
    seen, result = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        own = {data[i:i + length] for i in range(len(data) - length + 1)}
        if doc_id is not None:
            for i in range(len(data) - length + 1):
                if data[i:i + length] in seen:
                    gone[i:i + length] = b"\1" * length
            seen |= own
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(gone)))
        result.append((doc_id, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return result


def by_id(rows):
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, *map(str, row[1:])))


@pytest.mark.parametrize("length", [16, 50])
def test_strings_of_earlier_documents_are_removed(spark, length):
    rows = odd_texts()
    found = suffix_dedup.remove_earlier_strings(documents(spark, rows), length, SKETCH)
    result = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()]
    assert by_id(result) == by_id(expected_bytes(rows, length))


def test_texts_that_share_only_shorter_strings_stay_whole(spark):
    shared = "this made-up phrase is shared by two texts"
    draw = random.Random(4)
    rows = [(1, f"first one says {shared} and goes on"), (2, f"another has {shared}, then ends")]
    rows += [(10 + i, "".join(draw.choice("abcdefgh ") for _ in range(400))) for i in range(40)]
    for some in (rows[:2], rows[2:], rows):
        found = suffix_dedup.remove_earlier_strings(documents(spark, some), 50, (2, 4))
        result = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()]
        assert by_id(result) == by_id(expected_bytes(some, 50)) and not any(row[2] for row in result)


def test_a_passage_in_many_documents_spreads_over_groups(spark, monkeypatch):
    passage = " ".join(sentences(1, 3))
    rows = [(i, f"{sentences(100 + i, 1)[0]}{i} {passage} {i}{sentences(900 + i, 1)[0]}") for i in range(120)]
    table = documents(spark, rows)
    texts = [text.encode() for _, text in rows]
    data, bounds = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])

    def most_different(keys, starts, windows):
        found = {(key, data[start:start + count + 49].tobytes()) for key, start, count in zip(keys, starts, windows)}
        return max(Counter(key for key, _ in found).values())

    crowded = suffix_dedup.crowded_minimisers(table, 50, 20)
    assert most_different(*suffix_dedup.stretches(data, bounds, 50)) > 100
    assert most_different(*suffix_dedup.dealt_stretches(data, bounds, 50, crowded)) < 20
    monkeypatch.setattr(suffix_dedup, "CROWDED_STRETCHES", 20)
    found = suffix_dedup.remove_earlier_strings(table, 50, SKETCH)
    result = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()]
    assert by_id(result) == by_id(expected_bytes(rows, 50))


def test_kept_text_has_whole_characters_and_other_columns_are_carried(spark):
    rows = [(1, "x" * 20 + "é"), (2, "x" * 20 + "è tail")]
    found = suffix_dedup.remove_earlier_strings(documents(spark, rows), 21, SKETCH, carry=True)
    result = {r.doc_id: r for r in found.collect()}
    assert result[2].kept == b"\xa8 tail" and result[2].text == " tail"
    assert result[2]["columns"].score == "score" and result[1].text == rows[0][1]


def test_repeated_windows_are_removed(spark):
    rows, words, seen, expected = odd_texts(), 8, set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        parts = re.findall("[^\x20\x09-\x0d]+", text or "")
        gone = [False] * len(parts)
        for i in range(len(parts) - words + 1) if doc_id is not None else ():
            window = tuple(parts[i:i + words])
            if window in seen:
                gone[i:i + words] = [True] * words
            seen.add(window)
        expected.append((doc_id, len(parts), sum(gone), " ".join(p for p, g in zip(parts, gone) if not g)))
    found = window_dedup.remove_repeated_windows(documents(spark, rows), words, SKETCH)
    assert by_id(map(tuple, found.collect())) == by_id(expected)


def test_empty_tables(spark):
    none = documents(spark, []).limit(0)
    assert suffix_dedup.remove_earlier_strings(none, 50, SKETCH).count() == 0
    assert window_dedup.remove_repeated_windows(none, 20, SKETCH).count() == 0


def test_suffix_ranks_and_nearest_smaller():
    random = np.random.default_rng(3)
    text = random.integers(97, 99, 80).astype(np.uint8)
    data = text.tobytes() + bytes(20)
    strings = [data[i:i + 13] for i in range(80)]
    assert suffix_dedup.suffix_ranks(text, 13).tolist() == [sorted(set(strings)).index(x) for x in strings]
    values = random.integers(0, 6, 50)
    nearest = [max((j for j in range(i) if values[j] < values[i]), default=-1) for i in range(50)]
    assert suffix_dedup.previous_smaller(values).tolist() == nearest


def test_spans_merge_within_documents():
    spans = make_spans(np.array([1, 1, 1, 2, 2]), np.array([5, 0, 20, 0, 3]), np.array([9, 6, 21, 2, 4]))
    assert merge_spans(spans).tolist() == [(1, 0, 9), (1, 20, 21), (2, 0, 2), (2, 3, 4)]
