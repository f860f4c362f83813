"""Text quality from positive and unlabelled examples.

The classifier sees trusted good texts and web text without labels, never a
text labelled as bad.  It minimises the non-negative unbiased risk: the loss of
the positives as positives, plus the loss of the unlabelled texts as negatives
less what the positives among them add to it, which is kept from falling below
zero.  The share of positives (the class prior) is estimated from a first fit:
no set of texts can hold a smaller part of the unlabelled than the prior times
its part of the positives, so the smallest such ratio over the upper sets of
the score bounds it.

Features are shares of kinds of characters and measures of repetition; they
cover the whole text.  NULL and empty texts have all features zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import drawn, texts

SYMBOLS = np.array([c for c in range(33, 127) if not chr(c).isalnum()])


def features(text: bytes) -> list[float]:
    """Shares of each ASCII symbol, capitals, digits and other bytes; word length, variety and repetition."""
    words = text.split()
    if not words:
        return [0.0] * (len(SYMBOLS) + 8)
    count = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size, n = len(text), len(words)
    again = sum(map(bytes.__eq__, words, words[1:]))
    return [*np.sqrt(count[SYMBOLS] / size).tolist(), np.sqrt(count[65:91].sum() / size), np.sqrt(count[48:58].sum() / size),
            count[128:].sum() / size, np.log1p(size / n), np.log1p(n) / 10, len(set(words)) / n ** 0.8, np.sqrt(again / n), 1.0]


@dataclass
class QualityModel:
    """Two-layer network on standardised features."""

    mean: np.ndarray
    spread: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    prior: float

    def hidden(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(np.clip((x - self.mean) / self.spread, -8, 8) @ self.inner)

    def score(self, x: np.ndarray) -> np.ndarray:
        h = self.hidden(x)
        return 1 / (1 + np.exp(-np.clip(h @ self.outer[:-1] + self.outer[-1], -30, 30)))


def minimise(positive: np.ndarray, unlabelled: np.ndarray, prior: float, units: int = 16, rounds: int = 400) -> QualityModel:
    """Minimise the non-negative risk with the sigmoid loss's smooth cousin, the logistic loss, by Adam."""
    rng, x = np.random.default_rng(0), np.concatenate([positive, unlabelled])
    n = len(positive)
    spread = x.std(axis=0)
    model = QualityModel(x.mean(axis=0), np.where(spread > 1e-9, spread, 1.0), rng.normal(0, 0.2, (x.shape[1], units)),
                         np.zeros(units + 1), prior)
    x = np.clip((x - model.mean) / model.spread, -8, 8)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in (model.inner, model.outer)]
    for step in range(1, rounds + 1):
        h = np.tanh(x @ model.inner)
        p = 1 / (1 + np.exp(-np.clip(h @ model.outer[:-1] + model.outer[-1], -30, 30)))
        negative = -np.log(1 - p + 1e-9)
        push = np.zeros(len(x))
        if negative[n:].mean() - prior * negative[:n].mean() >= 0:
            push[n:] = p[n:] / (len(x) - n)
            push[:n] = prior * (p[:n] - 1 - p[:n]) / n
        else:  # the risk of the negatives is over-fitted: go back on that part alone
            push[n:] = -p[n:] / (len(x) - n)
            push[:n] = prior * p[:n] / n
        slopes = (x.T @ (np.outer(push, model.outer[:-1]) * (1 - h * h)) + 1e-4 * model.inner,
                  np.append(h.T @ push, push.sum()) + 1e-4 * model.outer)
        for w, slope, (m, v) in zip((model.inner, model.outer), slopes, moments):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope ** 2 - v)
            w -= 0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return model


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Upper bound of the share of positives among the unlabelled, from held-out halves."""
    rng = np.random.default_rng(1)
    positive, unlabelled = rng.permutation(positive), rng.permutation(unlabelled)
    model = minimise(positive[::2], unlabelled[::2], 0.5, rounds=200)
    p, u = np.sort(model.score(positive[1::2])), np.sort(model.score(unlabelled[1::2]))
    cuts = p[(np.linspace(0.01, 0.9, 60) * len(p)).astype(int)]
    inside = [(1 - np.searchsorted(s, cuts) / len(s)) for s in (u, p)]
    slack = np.sqrt(0.25 / len(u)) + np.sqrt(0.25 / len(p))
    return float(np.clip(((inside[0] + slack) / np.maximum(inside[1], 1e-9)).min() - slack, 0.05, 0.99))


def train(docs: DataFrame, trusted: DataFrame, unlabelled: DataFrame, sample: int = 5000) -> QualityModel | None:
    """A model fitted on up to ``sample`` trusted and as many unlabelled documents (frames with doc_id).

    The samples are chosen by a hash of the id.  None if either is empty.
    """
    good, web = (drawn(ids.where("doc_id is not null").select("doc_id").distinct(), sample, "doc_id")
                 .withColumn("trusted", F.lit(kind)) for ids, kind in ((trusted, True), (unlabelled, False)))
    rows = docs.select("doc_id", "text").join(F.broadcast(good.union(web)), "doc_id")
    rows = sorted(rows.select("doc_id", "trusted", _features()("text").alias("x")).collect())
    both = [np.array([r.x for r in rows if r.trusted == kind]) for kind in (True, False)]
    if min(map(len, both)) < 10:
        return None
    return minimise(*both, estimate_prior(*both))


def _features():
    @F.arrow_udf("array<double>")
    def measure(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([features(t) for t in texts(column)], pa.list_(pa.float64()))

    return measure


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1, higher is better); without a model every score is 0.5.

    A column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            if shared.value is None or not len(column):
                yield pa.array([0.5] * len(column), pa.float64())
            else:
                yield pa.array(shared.value.score(np.array([features(t) for t in texts(column)])))

    return docs.withColumn("quality_score", score(F.col("text")))
