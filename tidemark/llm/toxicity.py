"""Toxic spans and document scores from a linear-chain conditional random field.

Labels mark whole documents.  Offending tokens are found first: among words and
word beginnings, those are chosen one after another that occur in the most toxic
documents not yet explained and in (almost) no clean one.  The field is then
trained on sequences of words, with their occurrences in toxic documents
labelled as offending.  It has two states, a weight for each chosen word or
beginning, and weights for following words' states.

For a text, forward and backward sums give each word's probability of being
offending.  What exceeds the probability of a word among others without known
features adds up to the document's evidence, so plain words add nothing however
many there are.  A logistic curve fitted on the labelled sample turns the evidence
into a score; words above one half are returned with their offsets.

NULL and empty texts have no evidence and get the score of a text without
offending words.  Without a toxic or a clean labelled document every score is 0.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain as joined

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import Memo, drawn, short_batches, thrifty, words_by_text

RESULT = "struct<score:double,spans:array<struct<start:int,end:int,probability:double>>>"
NO_LETTERS = re.compile(r"[\W\d_]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
BEGINNINGS = (4, 5, 6)


def parts(word: bytes) -> list[str]:
    """The features of a word: its letters in lower case, and their beginnings, each with a mark of its kind."""
    letters = NO_LETTERS.sub("", word.decode(errors="replace").lower())
    return [f"={letters}", *(letters[:n] for n in BEGINNINGS if len(letters) >= n)] if letters else []


@dataclass
class Chain:
    """A trained field and the curve that turns evidence into a score."""

    weights: dict[str, float] = field(default_factory=dict)
    background: float = -6.0  # evidence of a word with no known feature
    arcs: np.ndarray = field(default_factory=lambda: np.ones((2, 2)))
    slope: float = 0.0
    offset: float = -30.0

    def evidence(self, word: bytes) -> float:
        return self.background + sum([self.weights.get(p, 0.0) for p in parts(word)])

    def total(self, chance: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Logarithm of each sequence's evidence, from its words' probabilities."""
        plain = marginals(np.full(401, self.background), np.array([401]), self.arcs)[200]
        return np.log(sums(np.maximum(chance - plain, 0), lengths) + 1e-4)


def forward_backward(evidence: np.ndarray, lengths: np.ndarray, arcs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of the offending state from the words up to each word, and from those after it.

    ``evidence`` holds the sequences one after another.  All sequences advance
    one word at a time together, the longest first.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
    before, after = np.empty_like(evidence), np.zeros_like(evidence)
    (a00, a01), (a10, a11) = arcs
    odds = None
    for step, m in enumerate(active.tolist()):
        at = starts[:m] + step
        if odds is None:
            odds = evidence[at]
        else:
            ratio = np.exp(np.clip(odds[:m], -30, 30))
            odds = evidence[at] + np.log((a01 + a11 * ratio) / (a00 + a10 * ratio))
        before[at] = odds
    for step in range(len(active) - 2, -1, -1):
        at = starts[:active[step + 1]] + step
        ratio = np.exp(np.clip(evidence[at + 1] + after[at + 1], -30, 30))
        after[at] = np.log((a10 + a11 * ratio) / (a00 + a01 * ratio))
    return before, after


def marginals(evidence: np.ndarray, lengths: np.ndarray, arcs: np.ndarray) -> np.ndarray:
    before, after = forward_backward(evidence, lengths, arcs)
    return 1 / (1 + np.exp(-np.clip(before + after, -50, 50)))


def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum over each of the sequences that lie one after another."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    ends = np.cumsum(lengths)
    return np.maximum(total[ends] - total[ends - lengths], 0)


def offending_features(feature: np.ndarray, document: np.ndarray, toxic: np.ndarray, names: list[str]) -> list[int]:
    """Features that explain the toxic documents, from distinct pairs (feature, document)."""
    clean = np.bincount(feature[~toxic[document]], minlength=len(names)) / max(1, (~toxic).sum())
    length = np.array([len(n) for n in names])
    everywhere = np.bincount(feature[toxic[document]], minlength=len(names)).astype(float)
    everywhere[clean > 0.02 * everywhere / max(1, toxic.sum())] = 0
    left, chosen, floor = toxic.copy(), [], max(3, toxic.sum() // 500)
    while True:
        found = np.bincount(feature[left[document]], minlength=len(names)) * (everywhere > 0)
        best = np.flatnonzero(found >= 0.98 * found.max())  # of those that explain as many, the most specific
        k = int(best[np.argmax(length[best])])
        if found[k] < floor:
            break
        chosen.append(k)
        left[document[feature == k]] = False
    if not chosen:
        return []
    # as frequent ones whose documents were explained before them, unless they only vary a chosen one
    for k in np.argsort(-everywhere, kind="stable"):
        if everywhere[k] < max(floor, 0.5 * min(everywhere[chosen])):
            return chosen
        name = names[k].lstrip("=")
        if not any(name.startswith(names[c].lstrip("=")) or names[c].lstrip("=").startswith(name) for c in chosen):
            same = np.flatnonzero(everywhere >= 0.98 * everywhere[k])
            same = [i for i in same.tolist() if names[i].lstrip("=").startswith(name)]
            chosen.append(max(same, key=lambda i: length[i]))
    return chosen


def fit(sample: list[tuple[bytes, bool]], rounds: int = 60) -> Chain:
    """Train on (text, toxic) pairs."""
    toxic = np.array([t for _, t in sample], bool)
    if not len(sample) or toxic.all() or not toxic.any():
        return Chain()
    words: dict[bytes, int] = {}
    sequences = [np.array([words.setdefault(w, len(words)) for w in text.lower().split()], np.int32) for text, _ in sample]
    names: dict[str, int] = {}
    packed, count = array("i"), array("i")
    for word in words:
        own = parts(word)
        packed.extend(names.setdefault(p, len(names)) for p in own)
        count.append(len(own))
    flat, count = np.array(packed, np.int32), np.array(count, np.int32)
    owner = np.repeat(np.arange(len(count), dtype=np.int32), count)
    lengths = np.array([len(s) for s in sequences])
    tokens, document = np.concatenate(sequences), np.repeat(np.arange(len(sequences), dtype=np.int32), lengths)

    ends = np.cumsum(count)
    present = []  # the distinct features of each document
    for sequence in sequences:
        own = np.unique(sequence)
        size = count[own]
        present.append(np.unique(flat[np.repeat(ends[own] - np.cumsum(size), size) + np.arange(size.sum())]))
    where = np.repeat(np.arange(len(present), dtype=np.int32), [len(p) for p in present])
    chosen = offending_features(np.concatenate(present), where, toxic, list(names))
    del present, where
    marked = np.zeros(len(words), bool)
    used = np.isin(flat, chosen)  # only these features get weights: others would spread blame to like words
    flat, owner = flat[used], owner[used]
    marked[owner] = True
    labels = marked[tokens] & toxic[document]

    pieces = [min(100, n - at) for n in lengths.tolist() for at in range(0, n, 100)]  # shorter chains train faster
    pieces = np.array(pieces, np.int64)
    use = np.repeat(sums(marked[tokens], pieces) > 0, pieces)  # the others hold no feature to learn from
    inner = np.ones(len(tokens), bool)
    inner[np.cumsum(pieces) - 1] = False
    inner = np.flatnonzero(inner)  # words with a following one in their piece
    pairs = np.bincount(2 * labels[inner] + labels[inner + 1], minlength=4).reshape(2, 2) + 1.0
    arcs = pairs / pairs.sum(axis=1, keepdims=True)
    pieces = pieces[sums(marked[tokens], pieces) > 0]
    weights, total, bias = np.zeros(len(names)), np.full(len(names), 1e-3), Chain.background
    for _ in range(rounds):
        score = np.bincount(owner, weights[flat], minlength=len(words)) + bias
        missed = np.bincount(tokens[use], labels[use] - marginals(score[tokens[use]], pieces, arcs), minlength=len(words))
        step = np.bincount(flat, missed[owner], minlength=len(names)) - 1e-2 * weights
        total += step ** 2
        weights += 2.0 * step / np.sqrt(total)
    kept = {n: float(weights[k]) for n, k in names.items() if weights[k]}
    chain = Chain(kept, bias, arcs)
    score = np.array([chain.evidence(w) for w in words])
    chain.slope, chain.offset = curve(chain.total(marginals(score[tokens], lengths, arcs), lengths), toxic)
    return chain


def curve(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a weak pull to zero."""
    table, w = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(table @ w, -30, 30)))
        slope = table.T @ (p - y) + 0.1 * w
        w -= np.linalg.solve((table * (p * (1 - p))[:, None]).T @ table + 0.1 * np.eye(2), slope)
    return float(w[0]), float(w[1])


def score_texts(chain: Chain, known: Memo, column: pa.Array) -> list[dict]:
    """Score and spans of every text of an Arrow column, some thousand texts at a time to bound memory."""
    return [row for k in range(0, len(column), 2500) for row in _score_texts(chain, known, column.slice(k, 2500))]


def _score_texts(chain: Chain, known: Memo, column: pa.Array) -> list[dict]:
    lengths, found = [], [np.zeros(0)]
    for words in words_by_text(column):
        lengths += map(len, words)
        found.append(np.array([*map(known.__getitem__, joined.from_iterable(words))], np.float64))
    lengths, evidence = np.array(lengths, np.int64), np.concatenate(found)
    chance = marginals(evidence, lengths, chain.arcs)
    score = 1 / (1 + np.exp(-np.clip(chain.slope * chain.total(chance, lengths) + chain.offset, -50, 50)))
    rows = [{"score": float(s), "spans": []} for s in score]
    ends = np.cumsum(lengths)
    hits = np.flatnonzero(chance >= 0.5)
    for row in np.unique(np.searchsorted(ends, hits, "right")).tolist():
        own = chance[ends[row] - lengths[row]:ends[row]]
        rows[row]["spans"] = [{"start": m.start(), "end": m.end(), "probability": float(p)}
                              for m, p in zip(WORD.finditer(column[row].as_py()), own.tolist()) if p >= 0.5]
    return rows


def train(docs: DataFrame, labels: DataFrame, sample: int = 2000) -> Chain:
    """A field trained on up to ``sample`` toxic and as many clean labelled documents.

    ``labels`` has doc_id and toxic (0 or 1).  The sample is chosen by a hash
    of the id; the documents are read in full.
    """
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    clean, toxic = (drawn(known.where(F.col("toxic") == kind).distinct(), sample, "doc_id") for kind in (0, 1))
    rows = docs.select("doc_id", "text").join(F.broadcast(clean.union(toxic)), "doc_id")
    rows = rows.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "toxic").collect()
    return fit([(r.text.encode(), r.toxic == 1) for r in sorted(rows)])


def score_toxicity(docs: DataFrame, chain: Chain) -> DataFrame:
    """``docs`` with ``toxicity``: a struct of score (0 to 1) and offending spans in code points.

    A column named ``toxicity`` is replaced.
    """
    short_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    @F.arrow_udf(RESULT)
    def tag(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = Memo(shared.value.evidence)
        span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())])
        for column in thrifty(columns):
            yield pa.array(score_texts(shared.value, known, column),
                           pa.struct([("score", pa.float64()), ("spans", pa.list_(span))]))

    return docs.withColumn("toxicity", tag(F.col("text")))


def drop_toxic(docs: DataFrame, chain: Chain, threshold: float = 0.5) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more."""
    scored = docs.select(F.struct("*").alias("row"), "text")
    return score_toxicity(scored, chain).where(F.col("toxicity.score") < threshold).select("row.*")
