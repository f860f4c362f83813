"""Scores whole documents by a gated recurrent language model trained on the corpus.

A text's tokens are its words (A-Z in lower case) and one end mark.  Word counts
come from all training documents and are kept in a table as large as the
vocabulary.  The output softmax is factored: a token's class first, then the
token within its class.  The most frequent words fall into classes of like
frequency with weights of their own; every other word belongs to a class by its
shape (length and kind of characters) and has there its share of the counts, so
any word, known or not, has a probability.

The recurrent network is trained in numpy by truncated backpropagation: it gets
a start from passages of a bounded sample, then every task goes on from there
with all words of all its training documents, and the tasks' weights are
averaged.  Training and scoring carry the state across windows, so a document of
any length is learned from and scored as a whole.

A bounded number of frequent words (``frequent``) is sent to all tasks; the
counts of rarer ones are joined in by a 64-bit hash of the word.  NULL and empty
texts consist of the end mark alone.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import drawn, texts, thrifty, words_by_text
from tidemark.session import checkpointed

END = b""
GROUPS, GROUP = 22, 22  # classes of frequent words and words in each
SHAPES = 12
UNITS, WIDTH = 16, 16  # of the recurrent state and of a word's vector
WINDOW, SPAN = 32, 64  # words that a gradient passes through, and words of a passage for the start


def shape(word: bytes) -> int:
    """Class of a word outside the frequent ones: letters only, last or inner symbols, other scripts; and length."""
    kind = 0 if word.isalpha() else 1 if word[:-1].isalpha() else 2 if word[-1:].isalpha() or word[-1:] > b"\x7f" else 3
    return 3 * kind + (len(word) > 6) + (len(word) > 10)


@dataclass
class Lookup:
    """The frequent words by rank; by rank, too, the unit of each and the logarithm of its count (raised by one half).

    The last entry of both arrays is for all other words.
    """

    ranks: dict[bytes, int]
    units: np.ndarray
    shares: np.ndarray

    def find(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Unit and rank of each word; the rank is -1 for words that are not frequent."""
        ranks = np.fromiter(map(self.ranks.get, words, repeat(-1)), np.int32, len(words))
        units = self.units[ranks]
        for k in np.flatnonzero(ranks < 0).tolist():
            units[k] = GROUPS * GROUP + shape(words[k])
        return units, ranks


@dataclass
class Vocabulary:
    """Counts of the frequent words, and totals of the shape classes and of all training tokens."""

    counts: dict[bytes, int]  # the most frequent first
    tokens: int
    distinct: int
    shape_tokens: np.ndarray
    shape_distinct: np.ndarray

    def __post_init__(self):
        self.modelled = {w: k for k, w in enumerate(list(self.counts)[:GROUPS * GROUP])}
        for word, count in list(self.counts.items())[:GROUPS * GROUP]:
            self.shape_tokens[shape(word)] -= count
            self.shape_distinct[shape(word)] -= 1
        self.room = np.log(self.shape_tokens + 0.5 * (self.shape_distinct + 1))

    def unit(self, word: bytes) -> int:
        """What the network sees of a word: its number, or that of its shape after all numbers."""
        return self.modelled.get(word, GROUPS * GROUP + shape(word))

    def lookup(self) -> Lookup:
        return Lookup({w: k for k, w in enumerate(self.counts)}, np.array([*map(self.unit, self.counts), 0], np.int32),
                      np.append(np.log(np.array([*self.counts.values()], np.float64) + 0.5), 0))


def softmax(x: np.ndarray) -> np.ndarray:
    """Shares within each column; overwrites ``x``."""
    x -= x.max(axis=0)
    np.exp(x, out=x)
    x /= x.sum(axis=0)
    return x


def log_share(x: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Logarithm of the share that ``row`` names in each column; overwrites ``x``."""
    x -= x.max(axis=0)
    own = x[row, np.arange(len(row))]
    return own - np.log(np.exp(x, out=x).sum(axis=0))


class Network:
    """Word vectors, one gated recurrent layer and the class-factored output."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.w = weights

    @staticmethod
    def fresh(vocabulary: Vocabulary) -> Network:
        """Small random weights; the output starts at the corpus frequencies."""
        rng, units = np.random.default_rng(7), GROUPS * GROUP + SHAPES
        frequent = np.full(GROUPS * GROUP, 0.01)
        frequent[:len(vocabulary.modelled)] += [vocabulary.counts[w] for w in vocabulary.modelled]
        groups = frequent.reshape(GROUPS, GROUP)
        normal = lambda *size: rng.normal(0, 0.1, size)
        weights = {"vectors": normal(units, WIDTH), "input": normal(WIDTH, 3 * UNITS), "state": normal(UNITS, 3 * UNITS),
                   "bias": np.zeros(3 * UNITS), "classes": np.zeros((UNITS, GROUPS + SHAPES)),
                   "class_bias": np.log(np.concatenate([groups.sum(axis=1), vocabulary.shape_tokens + 0.5])),
                   "words": np.zeros((GROUPS, UNITS, GROUP)), "word_bias": np.log(groups)}
        return Network({k: v.astype(np.float32) for k, v in weights.items()})

    def inputs(self) -> np.ndarray:
        """What each unit adds to the update gate, the reset gate and the candidate: row ``unit`` of each of the three parts."""
        return self.parts(self.w["vectors"] @ self.w["input"] + self.w["bias"])

    @staticmethod
    def parts(x: np.ndarray) -> np.ndarray:
        """The columns of the two gates and the candidate as arrays of their own."""
        return np.ascontiguousarray(x.reshape(len(x), 3, UNITS).transpose(1, 0, 2))

    @staticmethod
    def advance(x: np.ndarray, h: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The state after ``h``, and the old state's part in the candidate.

        ``x`` holds the inputs' parts; the gates and the candidate take their place.
        """
        y = h @ state
        gates, candidate = x[:2], x[2]
        gates += y[:2]
        np.negative(gates, out=gates)
        np.exp(gates, out=gates)
        gates += 1
        np.reciprocal(gates, out=gates)
        candidate += gates[1] * y[2]
        np.tanh(candidate, out=candidate)
        h = h - candidate
        h *= gates[0]
        h += candidate
        return h, y[2]

    @staticmethod
    def by_class(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, slice]]]:
        """An order in which units of one class lie together, their classes, and where each class of frequent words lies."""
        group = np.where(units < GROUPS * GROUP, units // GROUP, GROUPS + units - GROUPS * GROUP).astype(np.int16)
        order = np.argsort(group, kind="stable")
        group = group[order]
        edges = np.searchsorted(group, np.arange(GROUPS + 1))
        return order, group, [(g, slice(edges[g], edges[g + 1])) for g in np.flatnonzero(np.diff(edges)).tolist()]

    def logits(self, flat: np.ndarray, present: list[tuple[int, slice]]) -> tuple[np.ndarray, np.ndarray]:
        """One column for each state: weights of all classes, and of the words of its own class if that has words."""
        classes = self.w["classes"].T @ flat.T
        classes += self.w["class_bias"][:, None]
        words = np.empty((GROUP, present[-1][1].stop if present else 0), flat.dtype)
        for g, own in present:
            np.add(self.w["words"][g].T @ flat[own].T, self.w["word_bias"][g][:, None], out=words[:, own])
        return classes, words

    def log_likelihood(self, states: np.ndarray, units: np.ndarray) -> np.ndarray:
        """Natural log-probability of each unit after its state; for shapes, that of the class."""
        order, group, present = self.by_class(units)
        classes, words = self.logits(states[order], present)
        found = log_share(classes, group)
        found[:words.shape[1]] += log_share(words, units[order[:words.shape[1]]] % GROUP)
        out = np.empty_like(found)
        out[order] = found
        return out

    def score(self, units: np.ndarray, lengths: np.ndarray, first: int) -> np.ndarray:
        """Log-likelihood of each of the sequences that lie one after another in ``units``.

        All advance together, the longest first, in windows; the state carries over.
        """
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
        inputs, state = self.inputs(), self.parts(self.w["state"])
        h, total, at = np.zeros((len(lengths), UNITS), np.float32), np.zeros(len(lengths)), 0
        before = np.full(len(lengths), first)
        while at < len(active):
            stop = min(len(active), at + max(4, 60_000 // int(active[at])))
            states, seen, rows = [], [], []
            for step in range(at, stop):
                m = int(active[step])
                h, _ = self.advance(inputs.take(before[:m], axis=1), h[:m], state)
                before = units[starts[:m] + step]
                states.append(h)
                seen.append(before)
                rows.append(np.arange(m))
            found = self.log_likelihood(np.concatenate(states), np.concatenate(seen))
            total += np.bincount(np.concatenate(rows), found, minlength=len(total))
            at = stop
        out = np.empty(len(lengths))
        out[order] = total
        return out

    def gradient(self, units: np.ndarray, before: np.ndarray, h: np.ndarray) -> tuple[dict, np.ndarray]:
        """Mean gradient over one window of columns of ``units`` (-1: none), and the state after it."""
        w, slopes, (steps, width) = self.w, {}, units.shape
        inputs = np.concatenate([before[None], np.maximum(units[:-1], 0)])
        table, state = self.inputs(), self.parts(w["state"])
        x = table.reshape(-1, UNITS).take(inputs[:, None] + len(w["vectors"]) * np.arange(3)[:, None], axis=0)
        states, part = np.empty((steps + 1, width, UNITS), h.dtype), np.empty((steps, width, UNITS), h.dtype)
        states[0] = h
        for step in range(steps):
            states[step + 1], part[step] = self.advance(x[step], states[step], state)

        used = np.flatnonzero(units >= 0)
        unit = units.ravel()[used]
        order, group, present = self.by_class(unit)  # words of one class lie together
        used, unit = used[order], unit[order]
        flat, n = states[1:].reshape(-1, UNITS)[used], max(1, len(used))
        classes, words = self.logits(flat, present)
        p = softmax(classes)
        p[group, np.arange(len(group))] -= 1
        slopes["classes"], slopes["class_bias"], back = (p @ flat).T, p.sum(axis=1), p.T @ w["classes"].T
        p = softmax(words)
        p[unit[:p.shape[1]] % GROUP, np.arange(p.shape[1])] -= 1
        slopes["words"], slopes["word_bias"] = np.zeros_like(w["words"]), np.zeros_like(w["word_bias"])
        for g, own in present:
            slopes["words"][g], slopes["word_bias"][g] = (p[:, own] @ flat[own]).T, p[:, own].sum(axis=1)
            back[own] += p[:, own].T @ w["words"][g].T
        into = np.zeros_like(part)
        into.reshape(-1, UNITS)[used] = back

        # What the slope of a state is multiplied by on its way to the gates and the candidate, for all steps at once.
        keep, reset, candidate = x[:, 0], x[:, 1], x[:, 2]
        to_candidate = (1 - keep) * (1 - candidate * candidate)
        d_state = np.empty((steps, width, 3, UNITS), h.dtype)
        np.multiply((states[:-1] - candidate) * keep, 1 - keep, out=d_state[:, :, 0])
        np.multiply(to_candidate, reset, out=d_state[:, :, 2])
        np.multiply(d_state[:, :, 2] * part, 1 - reset, out=d_state[:, :, 1])
        dh, turned = np.zeros_like(h), w["state"].T.copy()
        for step in range(steps - 1, -1, -1):
            dh += into[step]
            into[step] = dh
            d_state[step] *= dh[:, None]
            dh *= keep[step]
            dh += d_state[step].reshape(width, -1) @ turned
        slopes["state"] = states[:-1].reshape(-1, UNITS).T @ d_state.reshape(-1, 3 * UNITS)
        d_input = d_state
        np.multiply(into, to_candidate, out=d_input[:, :, 2])
        inputs = inputs.ravel().astype(np.int16)
        order = np.argsort(inputs, kind="stable")
        unit = inputs[order]
        starts = np.flatnonzero(np.diff(unit, prepend=-1))
        unit, d_input = unit[starts], np.add.reduceat(d_input.reshape(-1, 3 * UNITS)[order], starts)  # one row for each unit
        slopes["input"], slopes["bias"] = w["vectors"][unit].T @ d_input, d_input.sum(axis=0)
        slopes["vectors"] = np.zeros_like(w["vectors"])
        slopes["vectors"][unit] = d_input @ w["input"].T
        return {k: v / n for k, v in slopes.items()}, states[-1].copy()

    def train(self, spans: np.ndarray, first: int, passes: int = 1, rate: float = 0.005, batch: int = 128) -> Network:
        """Adam steps over rows of units (-1 after a text's end), ``passes`` times; returns a new network."""
        net = Network({k: v.copy() for k, v in self.w.items()})
        steps = Steps(net)
        for _ in range(passes):
            for at in range(0, len(spans), batch):
                rows = spans[at:at + batch].T
                h, before = np.zeros((rows.shape[1], UNITS), np.float32), np.full(rows.shape[1], first)
                for start in range(0, len(rows), WINDOW):
                    window = rows[start:start + WINDOW]
                    slopes, h = net.gradient(window, before, h)
                    before = np.maximum(window[-1], 0)
                    steps.take(slopes, rate)
        return net

    def train_whole(self, sequences: Iterator[np.ndarray], first: int, rate: float = 0.002, batch: int = 128) -> Network:
        """Adam steps over all units of all ``sequences``, ``batch`` of them side by side; returns a new network.

        A sequence's state carries over from window to window; where one ends, the next takes its place.
        A window that is not full, as when the last long texts remain, moves the weights by its share.
        """
        net = Network({k: v.copy() for k, v in self.w.items()})
        steps, places = Steps(net), [(s, 0) for s in islice(sequences, batch)]
        h, before = np.zeros((len(places), UNITS), np.float32), np.full(len(places), first)
        while places:
            window = np.full((len(places), WINDOW), -1)
            for row, (sequence, at) in zip(window, places):
                own = sequence[at:at + WINDOW]
                row[:len(own)] = own
            slopes, h = net.gradient(window.T, before, h)
            steps.take(slopes, rate * np.count_nonzero(window >= 0) / (batch * WINDOW))
            before, left = window[:, -1].copy(), []
            for k, (sequence, at) in enumerate(places):
                if at + WINDOW < len(sequence):
                    places[k] = sequence, at + WINDOW
                elif (following := next(sequences, None)) is not None:
                    places[k], h[k], before[k] = (following, 0), 0, first
                else:
                    left.append(k)
            if left:
                h, before = np.delete(h, left, axis=0), np.delete(before, left)
                places = [p for k, p in enumerate(places) if k not in set(left)]
        return net

    def packed(self) -> bytes:
        return np.concatenate([v.ravel() for v in self.w.values()]).astype(np.float32).tobytes()

    def unpacked(self, content: bytes) -> Network:
        """A network of this one's layout with the weights in ``content``."""
        flat, at, out = np.frombuffer(content, np.float32), 0, {}
        for name, value in self.w.items():
            out[name] = flat[at:at + value.size].reshape(value.shape).copy()
            at += value.size
        return Network(out)


class Steps:
    """Adam steps on a network's weights."""

    def __init__(self, net: Network):
        self.net, self.count = net, 0
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.w.items()}

    def take(self, slopes: dict[str, np.ndarray], rate: float) -> None:
        self.count += 1
        even, wide = 1 - 0.9 ** self.count, (1 - 0.99 ** self.count) ** 0.5
        for k, (m, v) in self.moments.items():
            slope = slopes[k]
            m += 0.1 * (slope - m)
            slope *= slope
            slope -= v
            slope *= 0.01
            v += slope
            size = np.sqrt(v, out=slope)
            size /= wide
            size += 1e-6
            np.divide(m, size, out=size)
            size *= rate / even
            self.net.w[k] -= size


def count_words(docs: DataFrame) -> DataFrame:
    """Rows (word, shape, count) of all tokens of ``text``; counted in each task first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in texts(batch.column(0)):
                found.update(text.lower().split())
                found[END] += 1
                if len(found) > 500_000:
                    yield rows(found)
                    found.clear()
        yield rows(found)

    def rows(found: Counter) -> pa.RecordBatch:
        return pa.record_batch([pa.array(list(found), pa.binary()), pa.array([shape(w) for w in found], pa.int32()),
                                pa.array(list(found.values()), pa.int64())], ["word", "shape", "count"])

    return (docs.select("text").mapInArrow(count, "word binary, shape int, count long")
            .groupBy("word").agg(F.first("shape").alias("shape"), F.sum("count").alias("count")))


def read_vocabulary(counts: DataFrame, frequent: int) -> Vocabulary:
    """Totals by shape, and the most frequent words with their counts, ``frequent`` at most.

    The words are cut off at a count found from a histogram, so no more than
    these come to the driver.
    """
    tokens, distinct = np.zeros(SHAPES), np.zeros(SHAPES)
    for row in counts.groupBy("shape").agg(F.sum("count").alias("tokens"), F.count("*").alias("words")).collect():
        tokens[row["shape"]], distinct[row["shape"]] = row["tokens"], row["words"]
    level, room, cut = F.floor(F.log2("count") * 64), frequent, 1 << 20
    for row in sorted(counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).collect(), reverse=True):
        room -= row["words"]
        if room < 0:
            break
        cut = row["level"]
    top = counts.where(level >= cut).select("word", "count").collect()
    top = sorted(((r["count"], bytes(r["word"])) for r in top), key=lambda r: (-r[0], r[1]))
    return Vocabulary({word: count for count, word in top}, int(tokens.sum()), int(distinct.sum()), tokens, distinct)


def spans_of(column: pa.Array, lookup: Lookup) -> np.ndarray:
    """One row of SPAN units from each text, starting at a place chosen by the text's hash; -1 after the end."""
    out = np.full((len(column), SPAN), -1)
    for row, text in zip(out, texts(column)):
        words = [*text.lower().split(), END]
        at = xxhash.xxh64_intdigest(text) % max(1, len(words) - SPAN + 1)
        own, _ = lookup.find(words[at:at + SPAN])
        row[:len(own)] = own
    return out


def found_by_text(column: pa.Array, lookup: Lookup) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]]:
    """Tokens, their units and ranks, and the texts' lengths, of some texts at a time."""
    for words in words_by_text(column):
        flat = [w for text in words for w in (*text, END)]
        yield flat, *lookup.find(flat), np.array([len(text) + 1 for text in words])


def train(docs: DataFrame, vocabulary: Vocabulary, lookup: Broadcast | None = None, sample: int = 4000) -> Network:
    """Train on ``docs``: first on passages of ``sample`` of them on the driver, then on all of them, whole, in their tasks."""
    context = docs.sparkSession.sparkContext
    lookup = lookup or context.broadcast(vocabulary.lookup())
    net, first = Network.fresh(vocabulary), vocabulary.unit(END)

    @F.arrow_udf("array<int>")
    def cut(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array(list(spans_of(column, lookup.value).astype(np.int32)), pa.list_(pa.int32()))

    first_rows = drawn(docs.select(F.xxhash64("text").alias("key"), "text"), sample, "key").select(cut(F.col("text")).alias("units")).collect()
    if not first_rows:
        return net
    net = net.train(np.array([r.units for r in first_rows]), first, passes=6)
    start = context.broadcast((net.w, first))

    def packed(weights: bytes, words: float) -> pa.RecordBatch:
        task = TaskContext.get().partitionId()
        return pa.record_batch([pa.array([weights]), pa.array([float(words)]), pa.array([task], pa.int32())],
                               ["weights", "words", "task"])

    def continued(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (weights, begin), seen = start.value, 0

        def sequences() -> Iterator[np.ndarray]:
            nonlocal seen
            for batch in thrifty(batches):
                for _, units, _, lengths in found_by_text(batch.column(0), lookup.value):
                    seen += len(units)
                    yield from np.split(units, np.cumsum(lengths[:-1]))

        net = Network(weights).train_whole(sequences(), begin)
        if seen:
            yield packed(net.packed(), seen)

    def averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, words = 0, 0.0
        for batch in batches:
            for weights, n in zip(batch["weights"].to_pylist(), batch["words"].to_pylist()):
                total, words = total + n * np.frombuffer(weights, np.float32).astype(np.float64), words + n
        if words:
            yield packed((total / words).astype(np.float32).tobytes(), words)

    kind = "weights binary, words double, task int"
    found = docs.select("text").mapInArrow(continued, kind).repartition(16, "task").mapInArrow(averaged, kind)
    return net.unpacked(bytes(found.repartition(1).mapInArrow(averaged, kind).first()["weights"]))


def _scorer(lookup: Broadcast, shared: Broadcast):
    """A column function: number of tokens, known ones, sums for base and model, and hashes of rare words."""
    kind = pa.struct([("tokens", pa.int64()), ("known", pa.int64()), ("base", pa.float64()), ("model", pa.float64()),
                      ("rare", pa.list_(pa.int64()))])

    @F.arrow_udf("struct<tokens:long,known:long,base:double,model:double,rare:array<long>>")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        (room, weights), find = shared.value, lookup.value
        net, first = Network(weights), int(find.find([END])[0][0])
        room = np.concatenate([np.zeros(GROUPS * GROUP), room])
        for column in columns:
            lengths, unit, sums, rare = [], [np.zeros(0, np.int32)], [np.zeros((4, 0))], []
            for flat, seen, ranks, own in found_by_text(column, find):
                share, unseen = find.shares[ranks], ranks < 0
                rare += (xxhash.xxh64_intdigest(flat[k], 42) for k in np.flatnonzero(unseen).tolist())
                owner = np.repeat(np.arange(len(own)), own)
                sums.append(np.stack([np.bincount(owner, x, minlength=len(own)) for x in (
                    ~unseen, unseen, share, np.where(seen < GROUPS * GROUP, 0, share - room[seen]))]))
                unit.append(seen)
                lengths += own.tolist()
            lengths, (known, unknown, base, model) = np.array(lengths, np.int64), np.concatenate(sums, axis=1)
            ends = np.concatenate([[0], np.cumsum(unknown)]).astype(np.int32)
            yield pa.StructArray.from_arrays(
                [pa.array(lengths), pa.array(known.astype(np.int64)), pa.array(base),
                 pa.array(net.score(np.concatenate(unit), lengths, first) + model),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.array(rare, np.uint64).view(np.int64)))],
                fields=list(kind))

    return score


def score_documents(docs: DataFrame, held_out: Column, frequent: int = 200_000) -> DataFrame:
    """Rows (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score), one for each row of ``docs``.

    The model learns from the rows where ``held_out`` is not true.  Both scores
    are log10-probabilities of the text: ``base_score`` by word counts alone
    (each raised by one half, with room for one unknown word), ``score`` by the
    network.
    """
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = rows.where("not held_out")
    counts = checkpointed(count_words(training))
    vocabulary = read_vocabulary(counts, frequent)
    context = docs.sparkSession.sparkContext
    lookup = context.broadcast(vocabulary.lookup())
    net = train(training, vocabulary, lookup)
    shared = context.broadcast((vocabulary.room, net.w))
    scored = checkpointed(rows.select("doc_id", "held_out", F.monotonically_increasing_id().alias("row"),
                                      _scorer(lookup, shared)(F.col("text")).alias("s")))
    keyed = counts.select(F.xxhash64("word").alias("key"), "count")
    rare = (scored.select("row", F.explode("s.rare").alias("key")).join(keyed, "key", "left").groupBy("row")
            .agg(F.sum(F.log(F.coalesce("count", F.lit(0)) + 0.5)).alias("share"), F.count("count").alias("known")))
    share, scale = F.coalesce("share", F.lit(0.0)), float(np.log(10))
    room = float(np.log(vocabulary.tokens + 0.5 * (vocabulary.distinct + 1)))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", F.col("s.tokens").alias("n_tokens"),
        (F.col("s.known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        ((F.col("s.base") + share - room * F.col("s.tokens")) / scale).alias("base_score"),
        ((F.col("s.model") + share) / scale).alias("score"))
