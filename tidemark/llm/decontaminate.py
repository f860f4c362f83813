"""Finds benchmark items inside documents by SimHash windows and verifies them.

Words are lower-cased (A-Z) and stripped of punctuation at their ends; five
words make a shingle.  A window of a document as long as an item counts as that
item when the weighted Jaccard similarity of their shingles (each with its
number of occurrences) is at least ``similarity``.  For an item longer than the
document, the whole document is the window.

For every stretch of a document in which enough shingles occur in the
benchmark, SimHash fingerprints of all item-sized windows are taken from
running sums.  Fingerprints are looked up in a multi-index: 64 bits fall into
eight blocks, and any fingerprint within ``radius`` bits agrees with the
window's in some block up to ``radius // 8`` bits, so none within the radius is
missed.  Candidates are verified by their exact similarity.

A stretch is left out only where no window can reach the similarity: a window
needs at least ``2 s / (1 + s)`` of an item's shingles.  The benchmark is read in blocks
of ``block_items`` items, each sent to all tasks, so its size has no limit.
NULL and empty texts contain nothing; empty items match nothing; an item of
fewer than five words is one shingle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import light
from tidemark.llm.words import Memo, rolling_hashes, short_batches, texts, thrifty, word_hash
from tidemark.session import checkpointed

MATCH = "array<struct<item_id:long,similarity:double,first_word:long,n_words:long>>"
SIZE = 5
EDGES = b"".join(bytes([c]) for c in range(33, 127) if not chr(c).isalnum())
#: For each number of differing bits, the bytes with at most so many bits set.
BALLS = [np.flatnonzero(np.bitwise_count(np.arange(256)) <= r) for r in range(9)]

_WORDS = Memo(lambda word: word_hash(word.strip(EDGES) or word))


def hashed_words(text: bytes) -> np.ndarray:
    words = text.lower().split()
    return np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words))


def bits(hashes: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones for each hash."""
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def packed(majority: np.ndarray) -> np.ndarray:
    return np.packbits(majority, axis=1, bitorder="little").view(np.uint64).ravel()


def similarity_of(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity of two bags."""
    shared = sum((a & b).values())
    return shared / (a.total() + b.total() - shared)


class BenchmarkIndex:
    """One block of benchmark items, ready to be searched for in documents."""

    def __init__(self, items: list[tuple[int, bytes]], similarity: float, radius: int):
        self.similarity, self.radius = similarity, radius
        self.by_length: dict[int, list[int]] = {}
        self.ids, self.bags, prints = [], [], []
        for item, text in items:
            words = hashed_words(text)
            if not len(words):
                continue
            shingles = rolling_hashes(words, SIZE)
            self.by_length.setdefault(len(words), []).append(len(self.ids))
            self.ids.append(item)
            self.bags.append(Counter(shingles.tolist()))
            prints.append(packed(2 * bits(shingles).sum(axis=0, keepdims=True, dtype=np.int64) > len(shingles))[0])
        self.prints = np.array(prints, np.uint64)
        self.known = {n: np.unique(np.array([s for k in own for s in self.bags[k]], np.uint64))
                      for n, own in self.by_length.items()}
        all_known = np.unique(np.concatenate([*self.known.values(), np.zeros(0, np.uint64)]))
        self.all_known, self.seen = all_known, np.zeros(1 << 20, bool)
        self.seen[all_known & np.uint64((1 << 20) - 1)] = True
        self.blocks: list[dict[int, list[int]]] = [{} for _ in range(8)]
        for k, values in enumerate(self.prints[:, None].view(np.uint8).reshape(-1, 8)):
            for block, value in enumerate(values.tolist()):
                self.blocks[block].setdefault(value, []).append(k)

    def within_radius(self, fingerprint: np.uint64) -> set[int]:
        """Items whose fingerprint differs in at most ``radius`` bits."""
        near: set[int] = set()
        for block, value in enumerate(np.array([fingerprint]).view(np.uint8).tolist()):
            for other in (BALLS[self.radius // 8] ^ value).tolist():
                near.update(self.blocks[block].get(other, ()))
        found = np.fromiter(near, np.int64, len(near))
        return set(found[np.bitwise_count(self.prints[found] ^ fingerprint) <= self.radius].tolist())

    def matches(self, text: bytes) -> list[tuple[int, float, int, int]]:
        """For each item found: its id, the best similarity, and the window's first word and length."""
        words = hashed_words(text)
        best: dict[int, tuple[float, int, int]] = {}
        shingles = rolling_hashes(words, SIZE) if len(words) >= SIZE else words[:0]
        marked = np.flatnonzero(self.seen[shingles & np.uint64((1 << 20) - 1)])
        marked = marked[among(shingles[marked], self.all_known)]
        for length, items in self.by_length.items():
            if length < SIZE:
                self._whole_runs(words, length, items, best)
                continue
            if length > len(words):
                self._whole_document(shingles, marked, length, items, best)
                continue
            m = length - SIZE + 1
            least = int(np.ceil(2 * self.similarity * m / (1 + self.similarity) - 1e-9))
            if len(marked) < least:
                continue
            own = marked[among(shingles[marked], self.known[length])]
            if len(own) < least:
                continue
            last = own[least - 1:]
            dense = last - own[:len(own) - least + 1] < m  # so many shared shingles fit in one window
            starts = np.unique(np.concatenate([np.arange(max(0, b - m + 1), min(a, len(shingles) - m) + 1) for a, b in
                                               zip(own[:len(dense)][dense], last[dense])] or [own[:0]]))
            if not len(starts):
                continue
            low, high = int(starts[0]), int(starts[-1]) + m
            sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits(shingles[low:high]), axis=0, dtype=np.int32)])
            windows = packed(2 * (sums[starts - low + m] - sums[starts - low]) > m)
            for start, window in zip(starts.tolist(), windows):
                bag = None
                for k in self.within_radius(window).intersection(items):
                    bag = bag or Counter(shingles[start:start + m].tolist())
                    if (value := similarity_of(bag, self.bags[k])) >= self.similarity:
                        best[k] = max(best.get(k, (0.0, 0, 0)), (value, -start, length))
        return [(self.ids[k], value, -start, length) for k, (value, start, length) in sorted(best.items())]

    def _whole_document(self, shingles: np.ndarray, marked: np.ndarray, length: int, items: list[int], best: dict) -> None:
        """Items longer than the document, held against all of it."""
        m, n = length - SIZE + 1, len(shingles)
        least = int(np.ceil(self.similarity * (m + n) / (1 + self.similarity) - 1e-9))  # shingles to share
        if min(n, len(marked)) < least or np.count_nonzero(among(shingles[marked], self.known[length])) < least:
            return
        bag = Counter(shingles.tolist())
        for k in items:
            if (value := similarity_of(bag, self.bags[k])) >= self.similarity:
                best[k] = (value, 0, n + SIZE - 1)

    def _whole_runs(self, words: np.ndarray, length: int, items: list[int], best: dict) -> None:
        """Items too short for two shingles: the same words in a row."""
        if length >= SIZE or length > len(words):
            return
        runs = rolling_hashes(words, length)
        for k in items:
            at = np.flatnonzero(runs == np.uint64(next(iter(self.bags[k]))))
            if len(at):
                best[k] = (1.0, -int(at[0]), length)


def _search(shared: Broadcast, similarity: float, radius: int):
    """A column function giving the matches of a text with the broadcast items."""
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()),
                               ("first_word", pa.int64()), ("n_words", pa.int64())]))

    @F.arrow_udf(MATCH)
    def search(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = BenchmarkIndex(shared.value, similarity, radius)
        names = [field.name for field in kind.value_type]
        for column in thrifty(columns):
            yield pa.array([[dict(zip(names, m)) for m in index.matches(t)] for t in texts(column)], kind)
        _WORDS.clear()  # the worker process may go on with other work

    return search


def contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, radius: int = 23,
                 block_items: int = 20_000) -> DataFrame:
    """Rows (doc_id, item_id, similarity, first_word, n_words), one for each item found in a document.

    ``benchmark`` has item_id and text.  Repeated rows of a document repeat its matches.
    """
    spark = docs.sparkSession
    short_batches(spark)
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    blocks = max(1, -(-items.count() // block_items))
    items = checkpointed(items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))))
    found = None
    for block in range(blocks):
        rows = [(r.item_id, r.text.encode()) for r in items.where(F.col("block") == block).collect()]
        shared = spark.sparkContext.broadcast(sorted(rows, key=lambda r: (r[0] is None, r)))

        matches = docs.select("doc_id", F.explode(_search(shared, similarity, radius)(F.col("text"))).alias("match")).select("doc_id", "match.*")
        found = matches if found is None else found.union(matches)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows with a NULL id are judged by their text."""
    keyed = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("doc_id"), "text")
    leaks = contaminated(keyed, benchmark, similarity).select(F.col("doc_id").alias("leak")).distinct()
    leaks = light(checkpointed(leaks), 48)
    own = F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("text_key"))
    return docs.join(leaks, own.eqNullSafe(leaks["leak"]), "left_anti")
