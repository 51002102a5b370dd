"""Classifiers by held-out accuracy, and mixing by the totals it reaches."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadprep.llm import mixing, quality, toxicity
from tests.llm.odd_rows import documents, odd_texts, sentences


def labelled_texts(count: int = 240):
    """Made-up documents: a fifth insult with invented words, a fifth shout in one passage."""
    draw, rows, labels = random.Random(9), [], []
    for i in range(count):
        text, toxic, good = sentences(1000 + i, 8), int(i % 5 == 0), int(i % 5 != 1)
        if toxic:
            text[draw.randrange(8)] += " you " + draw.choice(["grobnik", "zulwort", "grobniks"]) + "."
        if not good:
            text[3:5] = [" ".join(word.upper() + "!!" for word in line.split()) for line in text[3:5] * 2]
        rows.append((i, " ".join(text)))
        labels.append((i, good, toxic))
    return rows, labels


@pytest.fixture(scope="module")
def corpus(spark):
    rows, labels = labelled_texts()
    return documents(spark, rows + [(None, None), (900, None), (901, ""), (902, "word " * 9000)]), \
        spark.createDataFrame(labels + [(901, None, None), (902, None, None)], "doc_id long, quality int, toxic int"), labels


def accuracy(scores, labels, place, threshold):
    found = {r.doc_id: r.score for r in scores.collect()}
    assert len(found) == 244 and all(0 <= score <= 1 for score in found.values())
    held_out = [label for label in labels if label[0] % 4 == 3 or label[0] % 20 < 2]
    return np.mean([(found[label[0]] >= threshold) == bool(label[place]) for label in held_out])


def test_toxicity(corpus):
    table, labels, truth = corpus
    weights = toxicity.learn_toxicity(table, labels.filter("doc_id % 4 <> 3 and doc_id % 20 >= 2"))
    assert 0 < len(weights.keys) < 2000
    assert accuracy(toxicity.score_toxicity(table, weights), truth, 2, 0.3) >= 0.95


def test_quality(corpus):
    table, labels, truth = corpus
    model = quality.learn_quality(table, labels.filter("doc_id % 4 <> 3 and doc_id % 20 >= 2"))
    assert accuracy(quality.score_quality(table, model), truth, 1, 0.5) >= 0.95
    kept = quality.keep_good(table, model)
    assert kept.columns == table.columns and 150 < kept.count() < 240


def test_quality_gradients():
    random_ = np.random.default_rng(1)
    passages = [random_.normal(size=(size, quality.MEASURES)) for size in (1, 3, 2)]
    first, labels = np.array([0, 1, 4, 6]), np.array([1.0, 0.0, 1.0])
    model = {name: part + random_.normal(0, 0.1, part.shape) for name, part in quality.fit(passages, labels).items()}

    def loss():
        score = quality.predict(np.concatenate(passages), first, model)["score"]
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    slopes = quality.gradients(quality.predict(np.concatenate(passages), first, model), first, labels, model)
    for name, slope in slopes.items():
        at = tuple(0 for _ in model[name].shape)
        model[name][at] += 1e-5
        up = loss()
        model[name][at] -= 2e-5
        assert (up - loss()) / 2e-5 == pytest.approx(slope[at], abs=1e-5)
        model[name][at] += 1e-5


def test_classifiers_without_labels_or_documents(spark):
    table, labels = documents(spark, odd_texts()), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    weights, model = toxicity.learn_toxicity(table, labels), quality.learn_quality(table, labels)
    assert toxicity.score_toxicity(table, weights).count() == quality.score_quality(table, model).count() == table.count()
    assert quality.keep_good(table.limit(0), model).count() == 0


def test_mixing_reaches_targets(spark):
    rows, labels = labelled_texts()
    table = documents(spark, rows + [(None, "stray text"), (900, None)])
    domains = spark.createDataFrame([(i, "toxic" if toxic else "standard") for i, _, toxic in labels if i % 3],
                                    "doc_id long, domain string")
    rates = mixing.mixing_rates(table, domains, {"standard": 0.95, "toxic": 0.05, "unseen": 0.5})
    found = rates.collect()
    assert len(found) == 242 and all(0 <= r.rate <= 1 for r in found)
    held = {name: sum(r.tokens * r.rate * r.likelihoods[name] for r in found) for name in ("standard", "toxic")}
    assert held["toxic"] / sum(held.values()) == pytest.approx(0.05, abs=0.01)
    drawn = mixing.draw_documents(table, rates)
    assert drawn.columns == table.columns
    kept = {r.doc_id for r in drawn.select("doc_id").collect()}
    assert len(kept) < 242 and np.mean([i in kept for i, _, toxic in labels if not toxic]) > 0.95


def test_rates_equal_a_plain_least_squares_fit(spark):
    random_ = np.random.default_rng(4)
    likely = random_.dirichlet([0.2, 0.2, 0.2], 300)
    tokens = random_.integers(1, 900, 300)
    rows = [(i, int(n), *map(float, part)) for i, (n, part) in enumerate(zip(tokens, likely))]
    table = spark.createDataFrame(rows, "doc_id long, tokens long, likely_0 double, likely_1 double, likely_2 double")
    columns, weights = [F.col(f"likely_{i}") for i in range(3)], np.array([0.6, 0.3, 0.1])
    total = 0.5 * tokens.sum()
    found = {r.doc_id: r.rate for r in mixing.fit_rates(table, columns, list(weights), 1.0, total).collect()}
    totals = (tokens * [found[i] for i in range(300)]) @ likely
    rates = np.ones(300)
    for _ in range(20_000):
        gaps = (tokens * rates) @ likely - total * weights
        rates = np.clip(rates - likely @ gaps / tokens.sum(), 0, 1)
    assert np.abs((tokens * rates) @ likely - total * weights).max() < 1e-3 * total
    assert np.abs(totals - total * weights).max() < 1e-3 * total
    with pytest.warns(UserWarning, match="miss a target"):
        mixing.fit_rates(table, columns, [0.001, 0.001, 0.998], 1.0, float(tokens.sum()))


def test_mixing_without_labels(spark):
    none = spark.createDataFrame([], "doc_id long, domain string")
    table = documents(spark, odd_texts())
    assert {r.rate for r in mixing.mixing_rates(table, none, {"standard": 1.0}).collect()} == {1.0}
    assert mixing.mixing_rates(table.limit(0), none, {"standard": 1.0}).count() == 0


def test_rates_above_one_repeat_documents(spark):
    table = documents(spark, [(1, "a"), (2, "b"), (None, "c")])
    rates = spark.createDataFrame([(1, 3.0), (2, 0.0), (None, 1.0)], "doc_id long, rate double")
    assert sorted(r.text for r in mixing.draw_documents(table, rates).collect()) == ["a", "a", "a", "c"]
