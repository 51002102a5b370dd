"""Line-first cleaning against plain counts and rules."""

from __future__ import annotations

import re
from collections import Counter

from roadprep.llm.line_cleaning import COUNTS, RULES, clean_lines
from tests.llm.odd_rows import documents, odd_texts, sentences


def words_of(text):
    return re.findall("[^\x20\x09-\x0d]+", text)


def failed(line):
    """Whether a line with a word fails a rule."""
    words = words_of(line)
    marked = sum(bool(re.search(r"[#*$%&|<>]|!!|\?\?", word)) for word in words)
    bare = sum(not re.search("[A-Za-z0-9\x80-\U0010ffff]", word) for word in words)
    unended = len(words) >= RULES.unended and not re.search("[.!?:;,\"')\\]}\x80-\U0010ffff]$", words[-1])
    return bool(words) and (marked >= RULES.marked * len(words) or bare >= RULES.separators * len(words) or unended
                            or bool(re.search(RULES.boilerplate, line, re.I)))


def expected(doc_id, text):
    text = text or ""
    words, lines = words_of(text), text.split("\n")
    full = [line for line in lines if words_of(line)]
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(5)}
    gone = [line for line in full if failed(line)]
    lost = sum(len(words_of(line)) for line in gone)
    counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)),
              len(repeated), len(full), len(gone), lost)
    base_failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (doc_id, *counts, base_failed, not base_failed and lost <= RULES.lost * len(words),
            "\n".join(line for line in lines if not failed(line)))


def test_lines_and_documents_are_judged(spark):
    prose = sentences(8, 12)
    # Made-up debris for the test.
    rows = odd_texts() + [
        (700, "\n".join([*prose[:8], "Home | News | Contact", "All rights reserved.", "", " \t"])),
        (701, "\n".join(["Home > Shop > Shoes", *["buy*** now$$$ cheap%%%"] * 4, prose[0], prose[0]])),
        (702, "\r\n".join([prose[1], "WOW!! WOW!!", prose[2] * 3])), (703, "\n\n"), (704, "\n" + prose[3] + "\n"),
        (705, " ".join(["unfinished"] + prose[4].rstrip(".").split() * 2)), (706, "a b c d e " * 3 + "f g h i j k l m n o p q"),
        (707, "! ? . , ; : - _ + =\n" + prose[5])]
    found = clean_lines(documents(spark, rows))
    assert found.columns == ["doc_id", *COUNTS, "base_failed", "kept", "text"]
    key = lambda row: (row[0] is None, row[0] or 0, str(row))
    result = sorted(map(tuple, found.collect()), key=key)
    assert result == sorted((expected(*row) for row in rows), key=key)
    kept = {row[0]: row[-2] for row in result}
    assert kept[700] and not kept[701]
    assert clean_lines(documents(spark, [])).count() == 0
