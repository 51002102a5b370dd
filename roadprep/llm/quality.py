"""Quality scores by attention-based multiple-instance learning.

Labels say whether a document is good, not which part of it is bad. Each passage is
encoded on its own; gated attention, learned from the document labels, decides how
much each passage counts; and the weighted passages are scored together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadprep.llm.ragged import LOWER, find_words, hash_spans, text_blocks
from roadprep.llm.training import labelled_sample

#: Words in a passage; a text's last passage may be shorter.
PASSAGE_WORDS = 32

#: Width of a passage's encoding, and of the attention layer.
ENCODED, ATTENTION = 16, 8

EPOCHS, BATCH, RATE = 30, 64, 0.01

#: Class of every byte: 0 lower case, 1 upper case, 2 digit, 3 sentence mark, 4 other symbol, 5 beyond ASCII, 6 blank.
BYTE_CLASSES = np.array([
    5 if byte > 127 else 6 if byte <= 32 else 2 if chr(byte).isdigit() else 1 if chr(byte).isupper()
    else 0 if chr(byte).islower() else 3 if chr(byte) in ".,;:!?'\"()-" else 4 for byte in range(256)], np.uint8)
MEASURES = 11

Model = dict[str, np.ndarray]


def learn_quality(documents: DataFrame, labels: DataFrame, label: str = "quality") -> Model:
    """Fit the model on a bounded sample of labelled documents (see ``training``).

    Without any labelled document every score is 0.5.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for block in text_blocks(batch.column("text")):
                measures, first = measure_passages(block.data, block.bounds)
                found += [part.astype(np.float32).tobytes() for part in np.split(measures, first[1:-1])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("turn"), batch.column("label"), pa.array(found, pa.binary())],
                ["turn", "label", "passages"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(batch.column("label").to_pylist(),
                                                        batch.column("passages").to_pylist())]
        model = fit([np.frombuffer(passages, np.float32).reshape(-1, MEASURES) for _, passages in rows],
                    np.array([label for label, _ in rows], float))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(model)), pa.array([list(part.shape) for part in model.values()], pa.list_(pa.int32())),
             pa.array([part.ravel().tolist() for part in model.values()], pa.list_(pa.float64()))],
            ["name", "shape", "numbers"])

    sample = labelled_sample(documents, labels, F.col(label).cast("int"))
    sample = sample.mapInArrow(extract, "turn long, label int, passages binary")
    rows = (sample.repartition(1).sortWithinPartitions("turn")
            .mapInArrow(train, "name string, shape array<int>, numbers array<double>").collect())
    return {name: np.array(numbers).reshape(shape) for name, shape, numbers in rows} or fit([], np.empty(0))


def score_quality(documents: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1) of every whole text; NULL and empty texts are one passage without words."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(batch_scores(batch.column("text"), model))],
                                             ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def keep_good(documents: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """The documents whose score is at least ``threshold``, with all their columns."""
    place = documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(batch_scores(batch.column(place), model) >= threshold))

    return documents.mapInArrow(keep, documents.schema)


def batch_scores(texts: pa.Array, model: Model) -> np.ndarray:
    scores = []
    for block in text_blocks(texts):
        measures, first = measure_passages(block.data, block.bounds)
        scores.append(predict(measures, first, model)["score"])
    return np.concatenate([[], *scores])


def measure_passages(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Measures of every passage, and the first passage of each text and one past the last.

    Shares of seven classes of bytes, mean word length, share of words equal to the
    one before, share of words that end in a symbol, and length.
    """
    found = find_words(data, bounds)
    counts = np.diff(found.first)
    passages = np.maximum(-(-counts // PASSAGE_WORDS), 1)
    first = np.concatenate([[0], np.cumsum(passages)])
    result = np.zeros((first[-1], MEASURES))
    if not len(found.starts):
        return result, first
    row = np.repeat(np.arange(len(counts)), counts)
    passage = first[row] + (np.arange(len(row)) - found.first[row]) // PASSAGE_WORDS
    heads = np.flatnonzero(np.append([True], passage[1:] != passage[:-1]))
    used, words = passage[heads], np.diff(heads, append=len(passage))
    starts, last = found.starts[heads], np.append(heads[1:], len(passage)) - 1
    sizes = found.ends[last] - starts
    classes = BYTE_CLASSES[data]
    for kind in range(7):
        before = np.concatenate([[0], np.cumsum(classes == kind)])
        result[used, kind] = (before[found.ends[last]] - before[starts]) / sizes
    hashes = hash_spans(LOWER[data], found.starts, found.ends)
    same = np.append([False], (hashes[1:] == hashes[:-1]) & (passage[1:] == passage[:-1]))
    symbol = classes[found.ends - 1] == 4
    result[used, 7] = np.add.reduceat(found.ends - found.starts, heads) / words / 10
    result[used, 8] = np.add.reduceat(same.astype(float), heads) / words
    result[used, 9] = np.add.reduceat(symbol.astype(float), heads) / words
    result[used, 10] = words / PASSAGE_WORDS
    return result, first


def predict(measures: np.ndarray, first: np.ndarray, model: Model) -> dict[str, np.ndarray]:
    """Every layer for the texts whose passages begin at ``first``."""
    heads, counts = first[:-1], np.diff(first)
    scaled = (measures - model["mean"]) / model["spread"]
    encoded = np.tanh(scaled @ model["encode"] + model["encode_bias"])
    view, gate = np.tanh(encoded @ model["view"]), 1 / (1 + np.exp(-(encoded @ model["gate"])))
    focus = (view * gate) @ model["focus"]
    weight = np.exp(focus - np.repeat(np.maximum.reduceat(focus, heads), counts))
    weight /= np.repeat(np.add.reduceat(weight, heads), counts)
    document = np.add.reduceat(encoded * weight[:, None], heads, axis=0)
    score = 1 / (1 + np.exp(-np.clip(document @ model["judge"] + model["judge_bias"], -35, 35)))
    return {"scaled": scaled, "encoded": encoded, "view": view, "gate": gate, "weight": weight,
            "document": document, "score": score}


def gradients(layers: dict[str, np.ndarray], first: np.ndarray, labels: np.ndarray, model: Model) -> Model:
    """Gradient of the mean log loss by each part of the model."""
    counts = np.diff(first)
    error = (layers["score"] - labels) / len(labels)
    encoded, weight, view, gate = (layers[name] for name in ("encoded", "weight", "view", "gate"))
    by_document = np.repeat(np.outer(error, model["judge"]), counts, axis=0)
    worth = (by_document * encoded).sum(axis=1)
    mean_worth = np.repeat(np.add.reduceat(weight * worth, first[:-1]), counts)
    by_focus = weight * (worth - mean_worth)
    by_view = np.outer(by_focus, model["focus"]) * gate * (1 - view ** 2)
    by_gate = np.outer(by_focus, model["focus"]) * view * gate * (1 - gate)
    by_encoded = by_document * weight[:, None] + by_view @ model["view"].T + by_gate @ model["gate"].T
    by_scaled = by_encoded * (1 - encoded ** 2)
    return {"encode": layers["scaled"].T @ by_scaled, "encode_bias": by_scaled.sum(axis=0),
            "view": encoded.T @ by_view, "gate": encoded.T @ by_gate, "focus": (view * gate).T @ by_focus,
            "judge": layers["document"].T @ error, "judge_bias": np.array([error.sum()])}


def fit(documents: list[np.ndarray], labels: np.ndarray) -> Model:
    """Adam over shuffled batches of documents, from a fixed seed."""
    random = np.random.default_rng(7)
    every = np.concatenate([np.zeros((1, MEASURES)), *documents])
    model = {"encode": random.normal(0, 0.3, (MEASURES, ENCODED)), "encode_bias": np.zeros(ENCODED),
             "view": random.normal(0, 0.3, (ENCODED, ATTENTION)), "gate": random.normal(0, 0.3, (ENCODED, ATTENTION)),
             "focus": random.normal(0, 0.3, ATTENTION), "judge": random.normal(0, 0.3, ENCODED),
             "judge_bias": np.zeros(1)}
    if not documents:
        model["judge"][:] = 0
    fixed = {"mean": every.mean(axis=0), "spread": every.std(axis=0) + 1e-3}
    moments = {name: (np.zeros_like(part), np.zeros_like(part)) for name, part in model.items()}
    step = 0
    for _ in range(EPOCHS):
        order = random.permutation(len(documents))
        for begin in range(0, len(order), BATCH):
            some = order[begin:begin + BATCH]
            first = np.concatenate([[0], np.cumsum([len(documents[i]) for i in some])])
            layers = predict(np.concatenate([documents[i] for i in some]), first, model | fixed)
            step += 1
            for name, slope in gradients(layers, first, labels[some], model).items():
                mean, square = moments[name]
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope ** 2 - square)
                size = RATE * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
                model[name] -= size * mean / (np.sqrt(square) + 1e-8)
    return model | fixed
