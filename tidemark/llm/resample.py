"""Draws the documents that look most like a target corpus, by importance resampling.

Texts are read as bags of hashed features: all runs of one to ``longest`` words,
repeats counted, each in bucket crc32 modulo ``buckets``.  A bucket gains by being
commoner in the target than in the corpus; a document's weight is the mean gain of
its features.  With Gumbel noise from a hash of its id added, the documents of the
highest scores are a draw without replacement in proportion to the weights.

The score that just makes it is found by weighted median-of-medians selection: each
partition gives the median of its remaining keys, the median of these weighted by
the partitions' sizes splits all keys, and at least a quarter of them drops out.
Only the winners are sorted.

Words are runs of a-z, 0-9 and characters beyond ASCII; A-Z count in lower case.
NULL and empty texts have no features and weight 0.  A row without ``doc_id`` has no
score and is never drawn.  Rows of equal score and id are drawn in any order, but
never more of them than there is room for.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import short_batches, texts, thrifty
from tidemark.operators.patterns import ordered_positions
from tidemark.session import checkpointed

#: Keeps digits, letters and bytes beyond ASCII, in lower case; all else becomes a space.
PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
KEY = ["best", "doc_id", "row"]  # ascending: the first keys win


def words_of(text: bytes) -> list[bytes]:
    return text.translate(PLAIN).split()


def features(words: list[bytes], longest: int, buckets: int) -> np.ndarray:
    """The bucket of every run of one to ``longest`` words."""
    runs = (map(b" ".join, zip(*(words[k:] for k in range(size)))) for size in range(1, longest + 1))
    return np.fromiter(map(crc32, chain.from_iterable(runs)), np.int64) % buckets


def bucket_counts(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all ``docs`` fall in each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in thrifty(batches):
            for text in texts(batch.column(0)):
                total += np.bincount(features(words_of(text), longest, buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "count"])

    found = docs.select("text").mapInArrow(count, "bucket long, count long").groupBy("bucket").agg(F.sum("count"))
    out = np.zeros(buckets, np.int64)
    for bucket, number in found.collect():
        out[bucket] = number
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log-ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    s, t = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t)))
                     for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def weigher(gain: np.ndarray, longest: int):
    """A column function: words, features and weight of a text."""
    @F.arrow_udf("struct<n_words:long,n_features:long,weight:long>")
    def weigh(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in thrifty(columns):
            out = np.zeros((3, len(column)), np.int64)
            for k, text in enumerate(texts(column)):
                words = words_of(text)
                own = gain[features(words, longest, len(gain))]
                out[:, k] = len(words), len(own), own.sum() // max(1, len(own))
            yield pa.StructArray.from_arrays(list(map(pa.array, out)), ["n_words", "n_features", "weight"])

    return weigh


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, from the first 32 bits of a hash of seed and id."""
    head = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8)
    return F.floor(-1000 * F.log(-F.log((F.conv(head, 16, 10).cast("double") + 0.5) / 4294967296.0)))


def key_at(keys: DataFrame, place: int, few: int = 20_000) -> tuple[int, ...]:
    """The key that stands at ``place`` (from 1) in ascending order; all columns are integers without NULL."""
    names, low, high = keys.columns, None, None
    whole = F.struct(*names)
    bound = lambda key: F.struct(*(F.lit(v).cast("long").alias(n) for n, v in zip(names, key)))

    def median(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if rows is not None and len(rows):
            values = [rows[n].to_numpy() for n in names]
            middle = np.lexsort(values[::-1])[(len(rows) - 1) // 2]
            yield pa.record_batch([*(pa.array(v[middle:middle + 1]) for v in values), pa.array([len(rows)])], [*names, "size"])

    kind = ", ".join(f"{n} long" for n in (*names, "size"))
    while True:
        rest = keys
        if low is not None:
            rest = rest.where(whole > bound(low))
        if high is not None:
            rest = rest.where(whole <= bound(high))
        middles = sorted(tuple(r) for r in rest.mapInArrow(median, kind).collect())
        sizes = np.cumsum([m[-1] for m in middles])
        if sizes[-1] <= few:
            return sorted(tuple(r) for r in rest.collect())[place - 1]
        pivot = middles[int(np.searchsorted(sizes, (sizes[-1] + 1) // 2))][:-1]
        below = rest.where(whole <= bound(pivot)).count()
        if place <= below:
            high = pivot
        else:
            low, place = pivot, place - below


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, longest: int = 2,
             buckets: int = 10_000, seed: int = 7, few: int = 20_000) -> DataFrame:
    """Rows (doc_id, n_features, weight, score, rank), one for each row of ``docs``.

    ``percent`` of the documents with ``least_words`` words or more are drawn; these have a
    ``rank``, 1 for the highest score, equal scores by ``doc_id``.  ``few`` keys are sorted at once.
    """
    short_batches(docs.sparkSession)
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    rows = docs.select("doc_id", weigher(gain, longest)(F.col("text")).alias("w")).select("doc_id", "w.*")
    rows = checkpointed(rows.withColumns({"score": F.col("weight") + noise(F.col("doc_id"), seed),
                                          "row": F.monotonically_increasing_id()}))
    keys = rows.where((F.col("n_words") >= least_words) & F.col("score").isNotNull()).select(
        (-F.col("score")).alias("best"), F.col("doc_id").cast("long").alias("doc_id"), "row")
    wanted = keys.count() * percent // 100
    out = rows.select("doc_id", "n_features", "weight", "score", "row")
    if not wanted:
        return out.withColumn("rank", F.lit(None).cast("long")).drop("row")
    last = F.struct(*(F.lit(v).cast("long").alias(n) for n, v in zip(KEY, key_at(keys, wanted, few))))
    drawn = ordered_positions(keys.where(F.struct(*KEY) <= last), [], KEY, "row")
    return out.join(drawn.select("row", F.col("position").cast("long").alias("rank")), "row", "left").drop("row")
