"""Small helpers shared by the text operators: word splitting, hashing and a bounded cache.

A *word* is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return; only A-Z are lower-cased.  On
UTF-8 bytes these are exactly ``bytes.split()`` and ``bytes.lower()``.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
SPARK_BATCH = str(64 << 20)


def short_batches(spark: SparkSession, size: int = 4 << 20) -> None:
    """Have Spark send texts to Python about ``size`` bytes at a time, unless the session sets its own bound.

    Spark's own bound of 64 MB takes several times as much in every worker process.
    """
    if spark.conf.get(BATCH_BYTES).rstrip("b") == SPARK_BATCH:
        spark.conf.set(BATCH_BYTES, str(size))


_HELD: dict[str, object] = {}


def held(key: str, make: Callable) -> object:
    """``make()``, kept in this worker process for later tasks until it turns to other work."""
    if key not in _HELD:
        _HELD.clear()
        _HELD[key] = make()
    return _HELD[key]


def thrifty(batches: Iterable, keep: str = "") -> Iterator:
    """The batches of a task, which uses no more of what is ``held`` than ``keep``.

    Worker processes live on, and would hold the memory of earlier tasks while others run.
    """
    for key in _HELD.keys() - {keep}:
        del _HELD[key]
    give_back()
    yield from batches
    give_back()


def give_back() -> None:
    """Return freed memory to the system, as far as its C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


class Memo(dict):
    """Cache of ``make(key)``, emptied when it holds ``limit`` keys; long keys are not kept."""

    def __init__(self, make: Callable, limit: int = 150_000, longest: int = 64):
        super().__init__()
        self.make, self.limit, self.longest = make, limit, longest

    def __missing__(self, key):
        value = self.make(key)
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value


def texts(column: pa.Array) -> Iterable[bytes]:
    """The UTF-8 bytes of each text of an Arrow column; NULL counts as empty."""
    return (value or b"" for value in column.cast(pa.large_binary()).to_pylist())


def words_by_text(column: pa.Array, texts_at_once: int = 500) -> Iterable[list[list[bytes]]]:
    """The lower-cased words of each text, a few texts at a time to bound memory."""
    for at in range(0, len(column), texts_at_once):
        yield [text.lower().split() for text in texts(column.slice(at, texts_at_once))]


def word_hash(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word)


def rolling_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, from the words' 64-bit hashes.

    A text of fewer words gives one hash of all its words, an empty one none.
    """
    size = min(size, len(words))
    if not size:
        return np.zeros(0, np.uint64)
    n = len(words) - size + 1
    out = np.zeros(n, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            out = (out ^ words[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(29)
    return out


def drawn(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """At most ``size`` rows, those of the smallest hashes of ``keys``.

    A first cut by the hash leaves little more than ``size`` rows to sort,
    however many there are; it is wide enough to be practically sure of them.
    """
    order = F.xxhash64(*keys)
    share = min(1.0, (size + 10 * size ** 0.5 + 100) / max(1, rows.count()))
    cut = int((share - 0.5) * 2.0 ** 64) if share < 1 else (1 << 63) - 1
    return rows.where(order <= min(cut, (1 << 63) - 1)).orderBy(order, *keys).limit(size)


def remainder(doc_id: Column, folds: int = 5) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds
