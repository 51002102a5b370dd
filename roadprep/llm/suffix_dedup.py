"""Removal of byte strings that an earlier document already has, by longest previous factors.

Sorting every suffix of a corpus would move it many times over. Strings of the
wanted length are dealt out instead by their minimiser, the least hash among
their short substrings: equal strings have equal minimisers, and neighbouring
strings mostly share one, so a stretch of text travels once. Only stretches whose
minimiser may repeat (see ``repeats``) are sent. Suffixes are then sorted within
each minimiser, and the nearest earlier documents on both sides of a suffix in
that order show whether its string is a copy.

Where a passage that very many documents share begins or ends, stretches also hold
text of their own, so one minimiser has about as many different stretches as there
are such documents. The strings of these minimisers are dealt out one by one, by
their own hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadprep.llm.ragged import (byte_lanes, covered, hash_spans, pack, ranges, scramble, text_blocks, text_column,
                                 unpack)
from roadprep.llm.repeats import find_repeated
from roadprep.llm.spans import (BLOCK_DOCUMENTS, PACKED_SCHEMA, SPAN, block_spans, make_spans, pack_spans,
                                spans_by_document)

#: Bytes whose hash is compared to choose a minimiser.
GRAM = 16

#: Rows and bits of the sketch of minimisers: 2 * 2 ** 27 counters, 32 MB once only repeats are kept.
SKETCH = (2, 27)

#: Stretches of the corpus for each group whose suffixes are sorted.
GROUP_STRETCHES = 1 << 20

#: Bytes of stretches that a task gathers before it sends them on.
GATHERED_BYTES = 1 << 25

#: Bytes whose suffixes are sorted at once, if no single minimiser has more.
SORTED_BYTES = 1 << 18

#: Different stretches from which on a minimiser's strings are dealt out one by one.
CROWDED_STRETCHES = 1 << 14

#: How many of those the sample that finds such minimisers holds. It steers cost only, never results.
SAMPLED_STRETCHES = 100

#: Known copies that a task sends to one group together.
SETTLED_TOGETHER = 1 << 16

_STRETCH = np.dtype([("key", "u8"), ("doc_id", "i8"), ("start", "i8"), ("windows", "i8")])
_GROUP_SCHEMA = "bucket int, size long, bytes long, key binary, doc_id binary, start binary, windows binary, text binary"


def remove_earlier_strings(documents: DataFrame, length: int = 50, sketch: tuple[int, int] = SKETCH,
                           carry: bool = False) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that a smaller doc_id also has.

    Texts are UTF-8 bytes; strings stay within a document and are judged on the texts
    as given, so the first document keeps its copy. Returns doc_id, n_bytes,
    n_removed, n_spans (maximal removed runs), kept (the remaining bytes) and text
    (its whole characters), one row per document row. A NULL text is empty. A
    document with a NULL doc_id is returned whole and makes nothing else a copy;
    rows with the same doc_id are never copies of each other. With ``carry`` a
    struct named columns holds all columns of the row but text; otherwise they are
    ignored. ``length`` must be at least 16.
    """
    if length < GRAM:
        raise ValueError(f"length must be at least {GRAM}")
    others = [F.col(f"`{name}`") for name in documents.columns if name != "text"] if carry else [F.lit(None).alias("none")]
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.struct(*others).alias("columns"))
    known = documents.filter("doc_id is not null").select("doc_id", "text")

    crowded = crowded_minimisers(known, length, CROWDED_STRETCHES)

    def keys_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for block in text_blocks(batch.column("text")):
            yield dealt_stretches(block.data, block.bounds, length, crowded)[0]

    repeated, total = find_repeated(known, keys_of, *sketch)
    repeated = documents.sparkSession.sparkContext.broadcast(repeated)
    buckets = max(1, -(-total // GROUP_STRETCHES))
    blocks = max(1, -(-documents.count() // BLOCK_DOCUMENTS))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts, size = [], [], 0
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for block in text_blocks(batch.column("text")):
                keys, starts, windows = dealt_stretches(block.data, block.bounds, length, crowded)
                maybe = repeated.value.maybe(keys)
                keys, starts, windows = keys[maybe], starts[maybe], windows[maybe]
                row = np.searchsorted(block.bounds, starts, "right") - 1
                found = np.empty(len(keys), _STRETCH)
                found["key"], found["doc_id"], found["windows"] = keys, ids[block.first + row], windows
                found["start"] = starts - block.bounds[row]
                held.append(found)
                texts.append(block.data[ranges(starts, windows + length - 1)])
                size += len(texts[-1])
                if size >= GATHERED_BYTES:
                    yield from _by_bucket(np.concatenate(held), np.concatenate(texts), length, buckets)
                    held, texts, size = [], [], 0
        if size:
            yield from _by_bucket(np.concatenate(held), np.concatenate(texts), length, buckets)

    def copies(table: pa.Table) -> pa.Table:
        found, texts, settled = [np.empty(0, _STRETCH)], [np.empty(0, np.uint8)], [np.empty(0, SPAN)]
        for row in table.to_pylist():
            columns = {name: unpack(row[name], _STRETCH[name].str, row["size"])
                       for name in _STRETCH.names if row[name] is not None}
            part = np.zeros(row["size"], _STRETCH)
            for name, column in columns.items():
                part[name] = column
            if row["text"] is None:
                settled.append(_spans(part, length))
            else:
                found.append(part)
                texts.append(np.frombuffer(pa.decompress(row["text"], row["bytes"], codec="zstd"), np.uint8))
        found = earlier_copies(np.concatenate(found), np.concatenate(texts), length)
        return pack_spans(np.concatenate([*settled, found]), blocks)

    spans = spans_by_document(known.mapInArrow(candidates, _GROUP_SCHEMA).groupBy("bucket")
                              .applyInArrow(copies, PACKED_SCHEMA))
    schema = (StructType().add("doc_id", "long").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
              .add("kept", "binary").add("text", "string").add(documents.schema["columns"]))
    result = documents.join(spans, "doc_id", "left").mapInArrow(_remove, schema)
    return result if carry else result.drop("columns")


def stretches(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser, first start and number of consecutive strings of ``length`` bytes that share it."""
    places = len(data) - length + 1
    if places < 1:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    lanes = byte_lanes(data)
    least = scramble(lanes[:-8] ^ scramble(lanes[8:], 1))          # hash of the 16 bytes from each place
    reach, width = 1, length - GRAM + 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    least = least[:places]
    last = np.maximum(bounds[1:] - length + 1, bounds[:-1])        # from here on a string would leave its text
    edges = np.concatenate([bounds[:-1], last])
    new = np.append([True], least[1:] != least[:-1])
    new[edges[edges < places]] = True
    heads = np.flatnonzero(new)
    inside = heads < last[np.searchsorted(bounds, heads, "right") - 1]
    return least[heads[inside]], heads[inside], np.diff(heads, append=places)[inside]


def crowded_minimisers(documents: DataFrame, length: int, limit: int) -> np.ndarray:
    """Minimisers that have about ``limit`` different stretches or more, judged by a sample of the documents."""
    share = min(1.0, SAMPLED_STRETCHES / limit)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                keys, starts, windows = stretches(block.data, block.bounds, length)
                check = hash_spans(block.data, starts, starts + windows + length - 1)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(check.view(np.int64))],
                                                 ["key", "stretch"])

    keys = (documents.sample(share, seed=0).mapInArrow(found, "key long, stretch long").distinct()
            .groupBy("key").count().filter(F.col("count") >= limit * share).select("key").collect())
    return np.array([row.key for row in keys], np.int64).view(np.uint64)


def dealt_stretches(data: np.ndarray, bounds: np.ndarray, length: int,
                    crowded: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``stretches``, but every string of a ``crowded`` minimiser on its own, with its hash as the key."""
    keys, starts, windows = stretches(data, bounds, length)
    split = np.isin(keys, crowded)
    if not split.any():
        return keys, starts, windows
    single = ranges(starts[split], windows[split])
    return (np.concatenate([keys[~split], hash_spans(data, single, single + length)]),
            np.concatenate([starts[~split], single]),
            np.concatenate([windows[~split], np.ones(len(single), np.int64)]))


def _spans(found: np.ndarray, length: int) -> np.ndarray:
    return make_spans(found["doc_id"], found["start"], found["start"] + found["windows"] + length - 1)


def fold_equal(found: np.ndarray, texts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order that puts equal stretches together by doc_id, the first of each, and who has a smaller doc_id's text."""
    ends = np.cumsum(found["windows"] + length - 1)
    check = hash_spans(texts, ends - found["windows"] - length + 1, ends)
    order = np.lexsort((found["doc_id"], check, found["key"]))
    keys, check, ids = found["key"][order], check[order], found["doc_id"][order]
    heads = np.flatnonzero(np.append([True], (keys[1:] != keys[:-1]) | (check[1:] != check[:-1]))[:len(order)])
    first = np.repeat(heads, np.diff(heads, append=len(order)))
    return order, first, ids > ids[first]


def earlier_copies(found: np.ndarray, texts: np.ndarray, length: int) -> np.ndarray:
    """Spans of the strings that a stretch of a smaller doc_id also has.

    Equal stretches are folded into one with the smallest doc_id. What differs, but
    has the same minimiser, is compared by sorting suffixes.
    """
    if not len(found):
        return np.empty(0, SPAN)
    order, first, later = fold_equal(found, texts, length)
    result = [_spans(found[order[later]], length)]
    sizes = found["windows"] + length - 1
    places = np.cumsum(sizes) - sizes
    heads = np.unique(first)
    distinct = order[heads]
    keys = found["key"][distinct]
    same = np.append(keys[1:] == keys[:-1], False)
    same[1:] |= same[:-1].copy()
    several, heads = distinct[same], heads[same]
    keys = found["key"][several]
    part = np.cumsum(sizes[several]) // SORTED_BYTES
    new_key = np.append([True], keys[1:] != keys[:-1])[:len(keys)]
    part = part[np.maximum.accumulate(np.where(new_key, np.arange(len(keys)), 0))] if len(keys) else part
    for cut in np.split(np.arange(len(several)), np.flatnonzero(np.diff(part)) + 1) if len(several) else ():
        some, head = several[cut], heads[cut]
        text = texts[ranges(places[some], sizes[some])]
        begins = np.cumsum(sizes[some]) - sizes[some]
        windows = found["windows"][some]
        starts = ranges(begins, windows)
        owner = np.repeat(np.arange(len(some)), windows)
        copied = has_earlier_match(text, starts, found["doc_id"][some][owner], length)
        if not copied.any():
            continue
        owner, offset = owner[copied], (starts - begins[owner])[copied]
        begin = np.append([True], (owner[1:] != owner[:-1]) | (offset[1:] != offset[:-1] + 1))[:len(owner)]
        begin = np.flatnonzero(begin)
        last = np.append(begin[1:], len(owner)) - 1
        # the same document may hold the stretch more than once: its spans go to each
        members = np.searchsorted(first, head[owner[begin]], "right") - head[owner[begin]]
        which = ranges(head[owner[begin]], members)
        span = np.repeat(np.arange(len(begin)), members)
        own = ~later[which]
        which, span = order[which[own]], span[own]
        place = found["start"][which]
        result.append(make_spans(found["doc_id"][which], place + offset[begin][span],
                                 place + offset[last][span] + length))
    return np.concatenate(result)


def has_earlier_match(text: np.ndarray, starts: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """Whether the longest previous factor at each start reaches ``length``.

    Previous means of a smaller owner. In suffix order the longest match with any of
    them is with the nearest on the left or on the right.
    """
    order, ranks = _sorted(suffix_ranks(text, length)[starts], len(text).bit_length())
    owners = owners[order]
    left = previous_smaller(owners)
    right = len(owners) - 1 - previous_smaller(owners[::-1])[::-1]
    found = (left >= 0) & (ranks[left] == ranks)
    inside = right < len(owners)
    found |= inside & (ranks[np.where(inside, right, 0)] == ranks)
    result = np.empty(len(order), bool)
    result[order] = found
    return result


def suffix_ranks(text: np.ndarray, length: int) -> np.ndarray:
    """Rank of the suffix at each place by its first ``length`` bytes, by prefix doubling.

    Zeros follow the end of the text. ``length`` is at least 5.
    """
    ranks, width = _dense(byte_lanes(text)[:-1].byteswap() >> np.uint64(24), 40), 5
    size = len(text).bit_length()
    while width < length:
        step = min(width, length - width)
        after = np.concatenate([ranks[step:] + np.uint64(1), np.zeros(step, np.uint64)])[:len(ranks)]
        ranks = _dense(ranks << np.uint64(size) | after, 2 * size)
        width += step
    return ranks


def _dense(values: np.ndarray, bits: int) -> np.ndarray:
    """0 for the least value, 1 for the next, and so on."""
    order, ordered = _sorted(values, bits)
    ranks = np.empty(len(values), np.uint64)
    ranks[order] = np.cumsum(np.append([False], ordered[1:] != ordered[:-1])[:len(values)])
    return ranks


def _sorted(values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Stable order of values below 2 ** ``bits``, and the values in that order.

    Sorting values that carry their place in the low bits is several times faster
    than sorting places; it is done where both fit in 64 bits.
    """
    size = len(values).bit_length()
    if bits + size > 64:
        order = np.argsort(values, kind="stable")
        return order, values[order]
    both = np.sort(values << np.uint64(size) | np.arange(len(values), dtype=np.uint64))
    return (both & np.uint64((1 << size) - 1)).astype(np.int64), both >> np.uint64(size)


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Place of the nearest smaller value before each, or -1.

    Every place first points to its neighbour; while that one is not smaller, the
    place takes over the pointer found there.
    """
    before = np.arange(-1, len(values))
    before[-1] = -1                                    # place -1, smaller than all
    open_ = np.arange(1, len(values))
    open_ = open_[values[open_ - 1] >= values[open_]]
    while len(open_):
        before[open_] = before[before[open_]]
        at = before[open_]
        open_ = open_[(at >= 0) & (values[at] >= values[open_])]
    return before[:-1]


def _by_bucket(found: np.ndarray, texts: np.ndarray, length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """One row for each bucket of stretches, and one for those already known to be copies.

    Of equal stretches within the task only those of the smallest doc_id need
    comparing with other tasks, so a text that a third of all documents share is
    sent once by each task. The others are copies whatever group they go to, so they
    are spread evenly.
    """
    order, _, later = fold_equal(found, texts, length)
    sizes = found["windows"] + length - 1
    places = np.cumsum(sizes) - sizes
    rows = []
    for settled in (False, True):
        some = np.sort(order[later == settled])
        if settled:
            bucket = (found["key"][some[:1]] % np.uint64(buckets)).astype(np.int64)
            bucket = (bucket + np.arange(len(some)) // SETTLED_TOGETHER) % buckets
        else:
            bucket = (found["key"][some] % np.uint64(buckets)).astype(np.int64)
        by_bucket = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[by_bucket], np.arange(buckets + 1))
        for number in np.flatnonzero(np.diff(cuts)):
            own = some[by_bucket[cuts[number]:cuts[number + 1]]]
            part = found[own]
            columns = [pack(np.ascontiguousarray(part[name])) for name in _STRETCH.names]
            text = None
            if settled:
                columns[0] = None
            else:
                text = pa.compress(texts[ranges(places[own], sizes[own])].tobytes(), codec="zstd", asbytes=True)
            rows.append((int(number), len(own), int(sizes[own].sum()), *columns, text))
    names = [part.split()[0] for part in _GROUP_SCHEMA.split(", ")]
    types = [pa.int32(), pa.int64(), pa.int64(), *[pa.binary()] * 5]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            data, bounds = block.data, block.bounds
            starts, ends = block_spans(batch, block.first, block.stop, bounds[:-1], bounds[1:])
            gone = covered(starts, ends, len(data))
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            heads = bounds[:-1][bounds[:-1] < len(data)]
            begins[heads] = gone[heads]
            per_text = [np.diff(np.concatenate([[0], np.cumsum(mask)])[bounds]) for mask in (gone, begins)]
            letters = np.flatnonzero((data & 0xC0) != 0x80)
            cut = np.logical_or.reduceat(gone, letters) if len(letters) else np.empty(0, bool)
            whole = ~np.repeat(cut, np.diff(letters, append=len(data)))
            whole_sizes = np.diff(np.concatenate([[0], np.cumsum(whole)])[bounds])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[block.first:block.stop], pa.array(np.diff(bounds)),
                 *map(pa.array, per_text), text_column(data[~gone], np.diff(bounds) - per_text[0]),
                 text_column(data[whole], whole_sizes, pa.string()), batch.column("columns")[block.first:block.stop]],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "text", "columns"])
