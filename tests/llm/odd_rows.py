"""Small made-up documents with everything that real tables hold now and then."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: Columns named like those that the operators add or use on the way.
CLASHING = ("score", "fingerprint", "component_id", "tokens", "rate", "columns", "starts", "ends", "kept", "block", "key")

SCHEMA = "doc_id long, text string, lang string, " + ", ".join(f"{name} string" for name in CLASHING)


def sentences(seed: int, count: int, words: int = 12) -> list[str]:
    """Made-up sentences over a small vocabulary."""
    draw = random.Random(seed)
    vocabulary = [f"{a}{b}" for a in ("ta", "ke", "lo", "mi", "sú", "wer") for b in ("ran", "del", "fo", "ß", "nic", "p")]
    return [" ".join(draw.choice(vocabulary) for _ in range(words)) + "." for _ in range(count)]


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, shared passages, one long text, NULL, empty and blank ones, and a missing id."""
    own = sentences(1, 60)
    shared = " ".join(sentences(2, 4))
    rows: list[tuple[int | None, str | None]] = [
        (3, " ".join(own[:5])), (7, " ".join(own[:5])), (1, None), (2, ""), (4, " \n\t "), (5, "one"), (6, "two words"),
        (8, f"{own[6]} {shared} {own[7]}"), (9, f"{own[8]}\n{shared}\n{own[9]}"), (10, " ".join(own[:4]) + " Changed end."),
        (11, "word " * 300), (12, " ".join(sentences(3, 400))), (None, " ".join(own[:5])), (None, None),
        (13, "a  b c\x0bd 日本語 text 😀 <|endoftext|> it's 42%"), (-5, shared), (2**40, own[11])]
    return rows + [(20 + i, " ".join(own[12 + i:15 + i])) for i in range(30)]


def documents(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    return spark.createDataFrame([(doc_id, text, "en", *CLASHING) for doc_id, text in rows], SCHEMA).repartition(3)
