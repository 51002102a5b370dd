"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadprep.llm import spelling
from tests.llm.odd_rows import documents, odd_texts


def near(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts, min_length, min_count):
    counts = {word: n for word, n in counts.items() if len(word) >= min_length and n >= min_count}
    found, rows = {}, []
    for word, n in counts.items():
        others = [other for other in counts if near(word, other)]
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        found[word] = (best if best and counts[best] >= 2 * n else None, len(others))
    for word, (form, n_near) in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        rows.append((word, form, root, counts[word], n_near, counts[form] if form else None))
    return sorted(rows)


def made_up_words(count):
    """Words over few letters, so that many are near each other."""
    draw, counts = random.Random(6), {}
    while len(counts) < count:
        word = "".join(draw.choice("abé") for _ in range(draw.randint(4, 8)))
        counts[word] = int(2 ** draw.uniform(0, 9))
    return counts | {"letter": 900, "leter": 300, "lette": 100, "letters": 30, "xletters": 9, "日本語日本": 5, "日本語本": 12}


@pytest.mark.parametrize("group_words", [1 << 16, 64])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, group_words):
    monkeypatch.setattr(spelling, "GROUP_WORDS", group_words)
    monkeypatch.setattr(spelling, "SEARCHES", 100)
    counts = made_up_words(500)
    table = spark.createDataFrame([*counts.items(), (None, 50)], "word string, n long").withColumn("form", F.lit("x"))
    result = sorted(map(tuple, spelling.spelling_variants(table, 4, 3).collect()))
    assert result == expected(counts, 4, 3)
    assert {row[2] for row in result if row[0] in ("letters", "lette", "leter")} == {"letter"}


def test_words_are_counted_over_all_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED_WORDS", 50)
    rows = odd_texts() + [(900, "Élan ÀÿÿÀ ÷x× naïve NAÏVE ſ ĉa")]
    lower = {i: i + 32 for i in range(65, 91)}
    counts = Counter(word for _, text in rows for word in re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(lower)))
    assert dict(spelling.count_words(documents(spark, rows)).collect()) == counts
    assert spelling.spelling_variants(spelling.count_words(documents(spark, []))).count() == 0
