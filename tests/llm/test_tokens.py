"""Token counts and packing against the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from roadprep.llm import packing, token_counts
from roadprep.llm.jobs import byte_vocabulary
from roadprep.llm.ragged import text_blocks
from tests.llm.odd_rows import documents, odd_texts

#: Made-up fragments that sit on the borders of the splitting rules.
FRAGMENTS = ["'", "'s", "'re", "'ll", "t", " ", "  ", "\n", "\t", "the", "Z", "12", "!", "é", " ", "　", "\x85",
             "====", "aaaa", "中文", "😀", "<|endoftext|>", "<|", "​", "²", "٣", "\r\n", "՘"]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_the_library(library):
    draw = random.Random(5)
    texts = ["".join(draw.choices(FRAGMENTS, k=draw.randint(0, 12))) for _ in range(4000)] + ["", "=" * 3000, "ab" * 900]
    bpe, found = token_counts.read_vocabulary(byte_vocabulary()), []
    for block in text_blocks(pa.array(texts), 5000):
        pieces = token_counts.split_pieces(block.data, block.bounds, bpe.special)
        kind, starts, ends = token_counts.distinct_pieces(block.data, pieces)
        ids, counts = token_counts.tokenize(block.data, starts, ends, bpe)
        parts = np.split(ids, np.cumsum(counts)[:-1])
        found += [[int(x) for piece in kind[a:b] for x in parts[piece]] for a, b in zip(pieces.first, pieces.first[1:])]
    assert found == [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]


def test_counts(spark, library):
    rows = odd_texts()
    found = token_counts.count_tokens(documents(spark, rows), byte_vocabulary(), limit=20).collect()
    expected = []
    for doc_id, text in rows:
        tokens = len(library.encode(text or "", add_special_tokens=False).ids)
        expected.append((doc_id, len((text or "").encode()), tokens, tokens > 20))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert token_counts.count_tokens(documents(spark, []), byte_vocabulary(), 20).count() == 0


@pytest.mark.parametrize("capacity", [packing.Capacity(64, 64, 64 ** 2), packing.Capacity(64, 3, 64 ** 2),
                                      packing.Capacity(64, 64, 4200, (1.0, 0.5, 0.5))])
def test_packing_round_trip(spark, library, capacity):
    rows = [row for row in odd_texts() if row[0] is not None]
    found = packing.pack_documents(documents(spark, rows), byte_vocabulary(), capacity, group_documents=20).collect()
    texts, sequences, total = dict(rows), defaultdict(list), defaultdict(int)
    for piece in sorted(found, key=lambda piece: (piece.doc_id, piece.piece)):
        ids = np.array([*library.encode(texts[piece.doc_id] or "", add_special_tokens=False).ids, 0], "<u4")
        assert piece.start == total[piece.doc_id]
        assert zlib.crc32(ids[piece.start:piece.start + piece.length].tobytes()) == piece.ids_crc32
        total[piece.doc_id] += piece.length
        assert total[piece.doc_id] <= len(ids)
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    assert set(total) == set(texts)
    for pieces in sequences.values():
        pieces.sort()
        assert [offset for offset, _ in pieces] == [sum(size for _, size in pieces[:i]) for i in range(len(pieces))]
        assert len(pieces) <= capacity.documents and sum(size for _, size in pieces) <= capacity.tokens
        assert sum(size ** 2 for _, size in pieces) <= capacity.attention


def test_best_fit_fills_sequences():
    lengths = np.sort(np.random.default_rng(1).integers(1, 900, 3000))[::-1]
    sequence, _ = packing.best_fit(lengths, packing.Capacity())
    assert sequence.max() + 1 <= np.ceil(lengths.sum() / 2048) * 1.01 + 1


def test_packing_of_nothing(spark):
    assert packing.pack_documents(documents(spark, []), byte_vocabulary()).count() == 0
