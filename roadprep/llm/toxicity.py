"""Toxicity scores from logistic regression over hashed word n-grams, learned by FTRL-proximal."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadprep.llm.imatch import BETWEEN_TERMS
from roadprep.llm.ragged import LOWER, find_words, hash_spans, hash_windows, scramble, text_blocks, window_starts
from roadprep.llm.training import labelled_sample

#: Bytes of a word that stand for its stem.
STEM_BYTES = 5


class Rates(NamedTuple):
    """FTRL-proximal settings: learning rate, its smoothing, and the L1 and L2 penalties."""

    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.5
    epochs: int = 4


class Weights(NamedTuple):
    """Sorted 64-bit features with a weight other than zero, and the bias."""

    keys: np.ndarray
    values: np.ndarray
    bias: float


def learn_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", rates: Rates = Rates(),
                   min_documents: int = 3) -> Weights:
    """Fit sparse weights on a bounded sample of labelled documents (see ``training``).

    Features in fewer than ``min_documents`` sampled documents are left out. Without
    any labelled document every score is 0.5.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = []
            for block in text_blocks(batch.column("text")):
                row, found = features(block.data, block.bounds)
                cuts = np.searchsorted(row, np.arange(1, len(block.bounds) - 1))
                keys += [_distinct(part).tobytes() for part in np.split(found, cuts)]
            yield pa.RecordBatch.from_arrays([batch.column("turn"), batch.column("label"), pa.array(keys, pa.binary())],
                                             ["turn", "label", "keys"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(batch.column("label").to_pylist(),
                                                        batch.column("keys").to_pylist())]
        weights = fit([np.frombuffer(keys, np.uint64) for _, keys in rows], [label for label, _ in rows],
                      rates, min_documents)
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, *weights.keys.view(np.int64).tolist()], pa.int64()),
             pa.array([weights.bias, *weights.values])], ["feature", "weight"])

    sample = labelled_sample(documents, labels, F.col(label).cast("int"))
    sample = sample.mapInArrow(extract, "turn long, label int, keys binary")
    rows = (sample.repartition(1).sortWithinPartitions("turn")
            .mapInArrow(train, "feature long, weight double").collect())
    bias = sum(weight for feature, weight in rows if feature is None)
    pairs = np.array([row for row in rows if row[0] is not None], [("key", "i8"), ("value", "f8")])
    keys = pairs["key"].view(np.uint64) if len(pairs) else np.empty(0, np.uint64)
    order = np.argsort(keys)
    return Weights(keys[order], pairs["value"][order], bias)


def score_toxicity(documents: DataFrame, weights: Weights) -> DataFrame:
    """doc_id and score (0 to 1) of every whole text. NULL and empty texts get the bias alone."""
    weights = documents.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [predict(block.data, block.bounds, weights.value) for block in text_blocks(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate([[], *scores]))],
                                             ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and 64-bit key of every word, stem, pair of neighbours and pair with one word between."""
    data = LOWER[data]
    found = find_words(data, bounds, BETWEEN_TERMS)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(found.first))
    words = hash_spans(data, found.starts, found.ends)
    stems = hash_spans(data, found.starts, np.minimum(found.ends, found.starts + STEM_BYTES))
    pairs, gaps = window_starts(found.first, 2), window_starts(found.first, 3)
    rows = np.concatenate([row, row, row[pairs], row[gaps]])
    keys = np.concatenate([words, scramble(stems, 1), hash_windows(words, 2)[pairs],
                           scramble(words[gaps] * np.uint64(3) + words[gaps + 2], 2)])
    order = np.argsort(rows, kind="stable")
    return rows[order], keys[order]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append([True], values[1:] != values[:-1])[:len(values)]]


def fit(documents: list[np.ndarray], labels: list[int], rates: Rates, min_documents: int) -> Weights:
    """FTRL-proximal over the documents in order: each coordinate has its own rate, and L1 keeps most at zero."""
    every = np.sort(np.concatenate([np.empty(0, np.uint64), *documents]))
    heads = np.flatnonzero(np.append([True], every[1:] != every[:-1])[:len(every)])
    keys = every[heads[np.diff(heads, append=len(every)) >= min_documents]]
    rows = []
    for document in documents:
        place = np.minimum(np.searchsorted(keys, document), max(len(keys) - 1, 0))
        place = place[keys[place] == document] if len(keys) else place[:0]
        rows.append(np.append(place, len(keys)))                   # the bias is the last coordinate
    total, squares = np.zeros(len(keys) + 1), np.zeros(len(keys) + 1)
    penalty = np.full(len(keys) + 1, rates.l1)
    penalty[-1] = 0

    def weight(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(total[at]) * np.maximum(np.abs(total[at]) - penalty[at], 0)
        return -shrunk / ((rates.beta + np.sqrt(squares[at])) / rates.alpha + rates.l2)

    for _ in range(rates.epochs):
        for at, label in zip(rows, labels):
            now = weight(at)
            gradient = _logistic(now.sum()) - label
            step = (np.sqrt(squares[at] + gradient ** 2) - np.sqrt(squares[at])) / rates.alpha
            total[at] += gradient - step * now
            squares[at] += gradient ** 2
    final = weight(slice(None))
    used = np.flatnonzero(final[:-1])
    return Weights(keys[used], final[used], float(final[-1]))


def _logistic(value: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(value, -35, 35)))


def predict(data: np.ndarray, bounds: np.ndarray, weights: Weights) -> np.ndarray:
    """Score of each text of a block; a feature counts once however often it occurs."""
    texts = len(bounds) - 1
    row, keys = features(data, bounds)
    if not len(weights.keys):
        return np.full(texts, _logistic(weights.bias))
    coarse = np.zeros(1 << 16, bool)                               # passes few of the features without a weight
    coarse[weights.keys >> np.uint64(48)] = True
    maybe = coarse[keys >> np.uint64(48)]
    row, keys = row[maybe], keys[maybe]
    place = np.minimum(np.searchsorted(weights.keys, keys), len(weights.keys) - 1)
    hit = weights.keys[place] == keys
    pairs = _distinct(row[hit] * len(weights.keys) + place[hit])
    sums = np.bincount(pairs // len(weights.keys), weights.values[pairs % len(weights.keys)], texts)
    return _logistic(sums + weights.bias)
