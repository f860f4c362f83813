"""Finds set phrases: runs of words that occur together far more often than their parts would by chance.

Counting goes by prefix-free parsing.  A text becomes a stream of words, with a mark
wherever a piece ends, and is cut into chunks at every place where the hash of the next
OVERLAP words says so; a chunk runs on over those words, so that neighbours overlap by
them.  The cuts depend on content alone, so repeated passages give the same chunks, and
the dictionary of distinct chunks with their frequencies stands for the corpus.  Phrases
are counted inside each distinct chunk, weighted by its frequency; one that starts in
the overlap at the end is left to the next chunk, so every occurrence counts once.

A phrase can only be frequent if each of its word pairs is.  Pairs are counted by hash
first, and those that reach the limit are marked in a bitmap of fixed size, which all
tasks get.  It only spares work: pairs that share a bit with a frequent one are counted
too and dropped by their exact counts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import Memo, rolling_hashes, short_batches, texts, thrifty, word_hash
from tidemark.operators.patterns import top_k_per_group
from tidemark.session import checkpointed

MOST = 5  # words of a phrase
OVERLAP = MOST - 1
MARK = b"."  # ends a piece; no word holds it
PAIR = 40  # bits of a pair's hash
CHUNK = 32  # words of a chunk on average, without the overlap
#: A-Z in lower case, tabs as spaces, and MARK for each character that ends a piece.
READ = bytes(46 if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else b for b in range(256)).lower()
FLUSH = 1_000_000  # rows that a task adds up before it hands them on


def stream(text: bytes) -> list[bytes]:
    """The words of a text with MARK between its pieces, and OVERLAP of them after the last."""
    return text.translate(READ).replace(MARK, b" . ").split() + [MARK] * OVERLAP


def chunks(words: list[bytes], hashes: Memo) -> Iterator[bytes]:
    """The overlapping chunks of a stream."""
    runs = rolling_hashes(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)), OVERLAP)
    cuts = np.flatnonzero(runs[1:-1] % np.uint64(CHUNK) == 0) + 1
    for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(words) - OVERLAP]):
        if end > start:
            yield b" ".join(words[start:end + OVERLAP])


def _added(counts: dict[str, Counter], names: list[str]) -> pa.RecordBatch:
    """Rows of (lang, text, count), and no counts again."""
    langs = [lang for lang, own in counts.items() for _ in own]
    found, numbers = ([x for own in counts.values() for x in part(own)] for part in (Counter.keys, Counter.values))
    batch = pa.record_batch([pa.array(langs, pa.string()), pa.array(found, pa.binary()), pa.array(numbers, pa.int64())], names)
    counts.clear()
    return batch


def dictionary(docs: DataFrame) -> DataFrame:
    """The distinct chunks of ``docs`` with text and lang, and their frequencies: pages of them, compressed."""
    names = ["lang", "chunk", "frequency"]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts, size = Memo(word_hash), defaultdict(Counter), 0
        for batch in thrifty(batches):
            for lang, text in zip(batch["lang"].to_pylist(), texts(batch["text"])):
                counts[lang].update(chunks(stream(text), hashes))
                size += len(text)
                if size > 16 * FLUSH:
                    yield _added(counts, names)
                    size = 0
        yield _added(counts, names)

    rows = docs.select("text", "lang").mapInArrow(parse, "lang string, chunk binary, frequency long")
    # most chunks occur once: adding up again before the shuffle would find little
    rows = rows.repartition("lang", "chunk").groupBy("lang", "chunk").agg(F.sum("frequency").alias("frequency"))
    return rows.mapInArrow(written, "page binary")


def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch of rows as one page."""
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_batch(batch)
        yield pa.record_batch([pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["page"])


class Page:
    """Chunks of the dictionary, side by side: their words, and for each word the chunk's language and frequency."""

    def __init__(self, content: bytes, hashes: Memo):
        rows = pa.ipc.open_stream(content).read_all()
        parts = [chunk.split(b" ") for chunk in rows["chunk"].to_pylist()]
        sizes = np.array([len(p) for p in parts])
        self.words = [word for part in parts for word in part]
        self.langs = rows["lang"].to_pylist()
        self.chunk = np.repeat(np.arange(len(parts)), sizes)
        self.frequency = rows["frequency"].to_numpy()
        own = np.fromiter(map(hashes.__getitem__, self.words), np.uint64, len(self.words))
        #: words that are this chunk's to count, not the next one's
        self.own = (np.arange(len(own)) < (np.cumsum(sizes) - OVERLAP)[self.chunk]) & (own != np.uint64(hashes[MARK]))
        langs = np.array([hashes[lang.encode()] for lang in self.langs], np.uint64)
        #: a hash of each word with the next one, 0 where a piece ends between them
        self.pairs = (own[:-1] * np.uint64(3) ^ langs[self.chunk[:-1]]) * np.uint64(0x9E3779B97F4A7C15) ^ own[1:]
        self.pairs = self.pairs * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - PAIR)
        self.pairs += np.uint64(1)
        ends = own == np.uint64(hashes[MARK])
        self.pairs[ends[:-1] | ends[1:]] = 0

    def groups(self) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        """The places of all own words by language, apart for chunks that occur once, with the chunks' frequencies."""
        langs, code = np.unique(self.langs, return_inverse=True)
        places = np.flatnonzero(self.own)
        group = (code * 2 + (self.frequency > 1))[self.chunk[places]]
        order = np.argsort(group, kind="stable")
        edges = np.flatnonzero(np.diff(group[order], prepend=-1))
        for some in np.split(places[order], edges[1:]) if len(edges) else ():
            yield self.langs[self.chunk[some[0]]], some, self.frequency[self.chunk[some]]


def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[Page]:
    hashes = Memo(word_hash)
    for batch in thrifty(batches):
        for content in batch["page"].to_pylist():
            yield Page(content, hashes)


def frequent_pairs(chunked: DataFrame, least: int, bits: int) -> np.ndarray:
    """A bitmap of 2**``bits`` bits in which the hash of every pair that occurs ``least`` times is marked."""
    def added(hashed: list[np.ndarray], weights: list[np.ndarray]) -> pa.RecordBatch:
        pairs, place = np.unique(np.concatenate(hashed or [np.zeros(0, np.uint64)]), return_inverse=True)
        counts = np.bincount(place, np.concatenate(weights or [np.zeros(0)]), len(pairs)).astype(np.int64)
        hashed.clear()
        weights.clear()
        return pa.record_batch([pa.array(pairs.view(np.int64)), pa.array(counts)], ["pair", "count"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed, weights, size = [], [], 0
        for page in pages(batches):
            used = np.flatnonzero(page.own[:-1] & (page.pairs != 0))
            hashed.append(page.pairs[used])
            weights.append(page.frequency[page.chunk[used]])
            size += len(used)
            if size > 4 * FLUSH:
                yield added(hashed, weights)
                size = 0
        yield added(hashed, weights)

    counted = chunked.mapInArrow(count, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count"))
    bit = F.expr(f"pair & {(1 << bits) - 1}")
    marked = counted.where(F.col("count") >= least).groupBy(F.shiftright(bit, 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(pair & 63 as int))")).alias("word"))
    out, found = np.zeros(1 << (bits - 6), np.int64), marked.toArrow()
    out[found["at"].to_numpy()] = found["word"].to_numpy()
    return out


def count_phrases(chunked: DataFrame, least: int, bits: int) -> DataFrame:
    """Rows (lang, phrase, count): all single words, and at least those longer phrases that occur ``least`` times."""
    names = ["lang", "phrase", "count"]
    shared = chunked.sparkSession.sparkContext.broadcast(frequent_pairs(chunked, least, bits))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked, counts = shared.value, defaultdict(Counter)
        for page in pages(batches):
            bit = page.pairs.view(np.int64) & ((len(marked) << 6) - 1)
            joined = (page.pairs != 0) & (marked[bit >> 6] >> (bit & 63) & 1 == 1)
            words = page.words
            for lang, starts, frequency in page.groups():
                own = counts[lang]
                for size in range(1, MOST + 1):
                    if size > 1:
                        longer = joined[starts + size - 2]
                        starts, frequency = starts[longer], frequency[longer]
                    found = [b" ".join(words[k:k + size]) for k in starts.tolist()] if size > 1 else [words[k] for k in starts.tolist()]
                    if len(frequency) and frequency[0] == 1:
                        own.update(found)
                    else:
                        for phrase, n in zip(found, frequency.tolist()):
                            own[phrase] += n
            if sum(map(len, counts.values())) > FLUSH:
                yield _added(counts, names)
        yield _added(counts, names)

    return chunked.mapInArrow(count, "lang string, phrase binary, count long").groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def _words(phrase: Column) -> Column:
    return F.split(phrase, " ")


def _part(start: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice("words", start, size), " ")


def collocations(docs: DataFrame, least: int = 100, cover: int = 100, top: int = 2000, bits: int = 26) -> DataFrame:
    """Rows (lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of two to five words of each language.

    ``docs`` has text and lang; languages are counted apart, NULL as ``und``.  Pieces end at
    ``.,;:!?`` and line breaks, words at spaces and tabs.  A phrase occurs ``a`` times,
    ``least`` or more, its two parts ``l`` and ``r`` times, all words ``n`` times.  Its score
    is 1000 * a * n / (l * r), rounded down, at the cut where that is least.  Phrases inside
    a longer one that occurs at least ``cover`` percent as often are left out.  NULL and empty
    texts hold no words.
    """
    short_batches(docs.sparkSession)
    named = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    counts = checkpointed(count_phrases(checkpointed(dictionary(named)), least, bits))
    totals = counts.where(~F.contains("phrase", F.lit(b" "))).groupBy("lang").agg(F.sum("count").alias("n"))
    known = counts.where(F.col("count") >= least).select("lang", F.col("phrase").cast("string").alias("phrase"), F.col("count").alias("a"))
    phrases = known.withColumn("words", _words(F.col("phrase"))).where(F.size("words") > 1)

    longer = phrases.where(F.size("words") > 2).select("lang", F.explode(F.array(
        _part(1, F.size("words") - 1), _part(2, F.size("words") - 1))).alias("phrase"), F.col("a").alias("longer"))
    # whatever holds the phrase and more words around it is no more frequent than with one word more
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    left = phrases.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < cover * F.col("a"))).drop("longer")

    cuts = left.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(1, F.col("k")).alias("first"),
                       _part(F.col("k") + 1, F.size("words") - F.col("k")).alias("rest"))
    part = lambda name, count: known.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
    cuts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(F.broadcast(totals), "lang")
    score = F.expr("cast(1000 as decimal(4,0)) * cast(a as decimal(16,0)) * cast(n as decimal(16,0)) div "
                   "(cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    best = best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    ranked = top_k_per_group(best, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
