"""Spelling variants of one word, found with indexes of the vocabulary.

Two words one edit apart agree in a whole half: either the first or the second half of
one is found unchanged at the same end of the other. So words are dealt out by their
halves, and each group searches its own words: one half must match exactly, the other may
hold one error.

The search runs over the suffixes of the words written one after the other with a
delimiter between them. Suffixes that begin with the letters matched so far are an interval
of ranks, and a letter more in front gives the next interval. An index of the words extends
matches to the left, one of the reversed words to the right.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadprep.llm.ragged import LOWER, find_words, ranges, text_blocks, text_column
from roadprep.session import checkpoint

#: Words in a group that is searched together, each counted once for every half it is dealt by.
GROUP_WORDS = 1 << 16

#: Searches that go on at the same time.
SEARCHES = 1 << 12

#: Different words a task counts before it sends them on.
COUNTED_WORDS = 1 << 20

_FOUND_SCHEMA = "word string, n long, n_near long, best struct<less: long, form: string>"


def count_words(documents: DataFrame) -> DataFrame:
    """word and n: how often each word occurs in all texts.

    Words are runs of the letters A-Z, a-z and those from U+00C0 to U+00FF, with A-Z in
    lower case. A NULL text has none. Each task adds up its own words first.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                words = _words(block.data, block.bounds)
                held.append(_added([pa.table([words, np.ones(len(words), np.int64)], _COUNTS)]))
                size += len(held[-1])
                if size > COUNTED_WORDS:
                    yield from _added(held).to_batches()
                    held, size = [], 0
        yield from _added(held).to_batches()

    return (documents.select("text").mapInArrow(counted, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _words(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Every word of the texts in order; the letters beyond ASCII are the byte 0xC3 and one more."""
    lead = data == 0xC3
    letter = lead | ((data | 0x20) >= 0x61) & ((data | 0x20) <= 0x7A)
    letter[1:] |= lead[:-1]
    data = np.where(letter, LOWER[data], np.uint8(0x20))
    found = find_words(data, bounds)
    sizes = found.ends - found.starts
    return text_column(data[ranges(found.starts, sizes)], sizes, pa.string())


_COUNTS = pa.schema([("word", pa.string()), ("n", pa.int64())])


def _added(tables: list[pa.Table]) -> pa.Table:
    total = pa.concat_tables([_COUNTS.empty_table(), *tables]).group_by("word").aggregate([("n", "sum")])
    return total.select(["word", "n_sum"]).rename_columns(_COUNTS.names)


def spelling_variants(words: DataFrame, min_length: int = 5, min_count: int = 3, dominance: int = 2) -> DataFrame:
    """For each word the more frequent one that it is probably a variant of.

    ``words`` has word and n; words with fewer than ``min_length`` characters or
    ``min_count`` occurrences are left out, and so are NULLs. Two words are near if one
    inserted, deleted or replaced character turns one into the other. Returns word; form,
    its near word with the largest n (ties: the first in code-point order), if that is at
    least ``dominance`` times its own, else NULL; root, where following forms ends; n;
    n_near, how many words are near; form_n. Rows that repeat a word are added up. Other
    columns are ignored. ``min_length`` must be at least 2, ``dominance`` at least 2.
    """
    if min_length < 2 or dominance < 2:
        raise ValueError("min_length and dominance must be at least 2")
    words = checkpoint(words.groupBy("word").agg(F.sum("n").alias("n"))
                       .where((F.length("word") >= min_length) & (F.col("n") >= min_count)))
    groups = max(1, -(-4 * words.count() // GROUP_WORDS))
    best = F.min("best")
    near = (dealt_words(words, groups).groupBy("bucket").applyInArrow(_near_words, _FOUND_SCHEMA)
            .groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best")))
    known = checkpoint(near.withColumn("strong", -F.col("best.less") >= dominance * F.col("n"))
                       .select("word", F.when(F.col("strong"), F.col("best.form")).alias("form"), "n", "n_near",
                               F.when(F.col("strong"), -F.col("best.less")).alias("form_n")))
    roots = last_forms(known.where("form is not null").select("word", "form"))
    return (known.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def dealt_words(words: DataFrame, groups: int) -> DataFrame:
    """Each word in the groups where others may look for it, and where it ``asks`` for them.

    A word of length L looks for others with its first L // 2 characters or its last ones. A
    word one character longer or shorter may be cut one place further on, so each is dealt
    out by two lengths at each end. At the ``front`` words are written backwards.
    """
    halves = []
    for front, text, own in ((True, F.reverse("word"), F.floor(F.length("word") / 2)),
                             (False, F.col("word"), F.ceil(F.length("word") / 2))):
        other = F.when((F.length("word") % 2 == 0) == F.lit(front), own - 1).otherwise(own + 1)
        for size, asks in ((own, True), (other, False)):
            key = F.substring(text, F.length("word") - size + 1, size)
            halves.append(F.struct(F.lit(front).alias("front"), F.lit(asks).alias("asks"), text.alias("text"),
                                   size.cast("int").alias("size"),
                                   F.pmod(F.xxhash64(F.lit(front), key), F.lit(groups)).cast("int").alias("bucket")))
    return words.select("word", "n", F.inline(F.array(*halves)))


def last_forms(forms: DataFrame) -> DataFrame:
    """word and root: where the chain of forms from each word ends.

    Each round follows twice as many steps as all before. A form occurs more often by a
    factor, so chains and rounds are short.
    """
    roots, moved = forms.withColumnRenamed("form", "root"), True
    while moved:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = checkpoint(roots.join(onward, "root", "left")
                           .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        moved = bool(roots.agg(F.max("moved")).first()[0])
        roots = roots.drop("moved")
    return roots


def _near_words(table: pa.Table) -> pa.Table:
    """For each word that asks in this group: n, how many near words it has here, and the best."""
    results = []
    for front in (True, False):
        rows = table.filter(pc.equal(table["front"], front)).sort_by([("text", "ascending"), ("asks", "descending")])
        texts = rows["text"].to_pylist()
        first = np.array([i == 0 or texts[i] != texts[i - 1] for i in range(len(texts))], bool)
        rows = rows.filter(pa.array(first))
        if not len(rows):
            continue
        texts, words = rows["text"].to_pylist(), rows["word"].to_pylist()
        index = WordIndex(texts)
        asking = np.flatnonzero(rows["asks"].to_numpy())
        if not len(asking):
            continue
        sizes, counts = rows["size"].to_numpy(), rows["n"].to_numpy()
        found = [index.one_error_before(some, sizes[some])
                 for some in np.array_split(asking, -(-len(asking) // SEARCHES))]
        asker, other = (np.concatenate(side) for side in zip(*found))
        if not front:                       # those with the same first half are found from the front
            same = [words[b].startswith(words[a][:len(words[a]) - size])
                    for a, b, size in zip(asker.tolist(), other.tolist(), sizes[asker].tolist())]
            asker, other = (side[~np.array(same, bool)] for side in (asker, other))
        place = np.empty(len(words), np.int64)
        place[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
        order = np.lexsort((place[other], -counts[other], asker))
        asker, other = asker[order], other[order]
        heads = np.searchsorted(asker, asking)
        near = np.searchsorted(asker, asking, "right") - heads
        best = [{"less": -int(counts[other[head]]), "form": words[other[head]]} if some else None
                for head, some in zip(heads.tolist(), near.tolist())]
        results.append(pa.table({"word": rows["word"].take(asking), "n": counts[asking], "n_near": near,
                                 "best": pa.array(best, _BEST)}))
    return pa.concat_tables(results) if results else _FOUND.empty_table()


_BEST = pa.struct([("less", pa.int64()), ("form", pa.string())])
_FOUND = pa.schema([("word", pa.string()), ("n", pa.int64()), ("n_near", pa.int64()), ("best", _BEST)])


class WordIndex:
    """Ranks of all suffixes of distinct words in ascending order, with delimiters between them.

    ``steps`` holds the letter before each suffix with the suffix's rank, sorted. How many
    of them are below (letter, rank) is the rank that follows when the letter is put in
    front. Suffixes that begin with a delimiter come first, in the order of the words.
    """

    def __init__(self, words: list[str]):
        text = np.frombuffer(("\0" + "\0".join(words) + "\0").encode("utf-32-le"), np.uint32)
        self.letters, text = np.unique(text, return_inverse=True)
        self.text, self.size = text, len(text)
        delimiters = np.flatnonzero(text == 0)
        self.starts, self.ends = delimiters[:-1] + 1, delimiters[1:]
        ranks, width = text, 1
        while True:
            after = np.concatenate([ranks[width:] + 1, np.zeros(min(width, self.size), np.int64)])[:self.size]
            values, ranks = np.unique(ranks * (self.size + 1) + after, return_inverse=True)
            if len(values) == self.size:
                break
            width *= 2
        self.steps = np.sort(np.roll(text, 1) * (self.size + 1) + ranks)

    def extend(self, letters: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after putting a letter in front."""
        letters = letters * (self.size + 1)
        return np.searchsorted(self.steps, letters + low), np.searchsorted(self.steps, letters + high)

    def one_error_before(self, asking: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of an asking word and another with the same last ``sizes`` letters and one error before them."""
        place = self.ends[asking].copy()                           # letters before it are still to match
        low, high = np.zeros(len(asking), np.int64), np.full(len(asking), len(self.ends) + 1)
        for step in range(int(sizes.max(initial=0))):
            on = step < sizes
            place[on] -= 1
            low[on], high[on] = self.extend(self.text[place[on]], low[on], high[on])
        first, word = self.starts[asking], np.arange(len(asking))
        erred = []
        letters = np.arange(1, len(self.letters))
        while len(word):
            inside = place > first
            erred.append((word[inside], place[inside] - 1, low[inside], high[inside]))         # a letter less
            many = np.repeat(np.arange(len(word)), len(letters))
            letter = np.tile(letters, len(word))
            begin, end = self.extend(letter, low[many], high[many])
            some = begin < end
            many, letter, begin, end = many[some], letter[some], begin[some], end[some]
            erred.append((word[many], place[many], begin, end))                                # a letter more
            other = inside[many] & (self.text[place[many] - 1] != letter)
            erred.append((word[many[other]], place[many[other]] - 1, begin[other], end[other]))  # another letter
            word, place, low, high, first = (side[inside] for side in (word, place - 1, low, high, first))
            low, high = self.extend(self.text[place], low, high)
        return self._finish(asking, *(np.concatenate(side) for side in zip(*erred)))

    def _finish(self, asking: np.ndarray, word: np.ndarray, place: np.ndarray, low: np.ndarray,
                high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Match the rest of each word exactly, and the delimiter before it."""
        done = []
        while len(word):
            at_start = place == self.starts[asking[word]]
            low, high = self.extend(self.text[place - 1], low, high)
            found = low < high
            ended = found & at_start
            done.append((word[ended], low[ended]))
            word, place, low, high = (side[found & ~at_start] for side in (word, place - 1, low, high))
        word, row = (np.concatenate([np.empty(0, np.int64), *side]) for side in zip(*done))
        return np.divmod(np.unique(asking[word] * self.size + row - 1), self.size)
