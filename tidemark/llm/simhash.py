"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint has 64 bits; a bit is set if it is set in more than half of the
64-bit hashes of the text's word shingles.  Two fingerprints are linked when
they differ in at most ``max_bits`` bits, and documents are grouped by the
connected components of these links.

Linking works on distinct fingerprints, so exact copies cost nothing.  The 64
bits are cut into ``max_bits + 2`` or more blocks; fingerprints within the
distance agree in at least two (or more) whole blocks, so every link lies in a
bucket keyed by some choice of equal blocks.  In a bucket, a table of Hamming
distances to reference fingerprints (the pivots) discards pairs: by the
triangle inequality two fingerprints differ in no fewer bits than any of their
coordinates does.  The bucket is sorted by the first coordinate, so a
comparison ends where that one alone is too far; survivors are verified
exactly.  A bucket returns a spanning forest of its links, never all pairs, and
a bucket above ``tile`` rows is split into pairs of tiles that go to different
tasks.

Texts without words have fingerprint zero, which links like any other.  Rows
with a NULL id keep their group through the fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components, light
from tidemark.llm.words import short_batches, texts, thrifty
from tidemark.session import checkpointed

LANES = np.uint64(0x0101010101010101)
#: Reference fingerprints: multiples of the golden ratio's 64-bit fraction.
PIVOTS = np.arange(1, 13, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def majority(hashes: np.ndarray) -> int:
    """The bits set in more than half of the hashes, as an unsigned integer."""
    if not len(hashes):
        return 0
    counts, steps = np.zeros(64, np.int64), np.arange(0, len(hashes), 255)
    for k in range(8):  # each of a word's eight bytes counts one bit, for up to 255 hashes at a time
        lanes = np.add.reduceat((hashes >> np.uint64(k)) & LANES, steps)
        counts[k::8] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint_of(text: bytes, size: int) -> int:
    """Fingerprint of one text's ``size``-word shingles, repeats included; seed 42."""
    words = text.lower().split()
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    if not words:
        return 0
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    return majority(np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends[size - 1:] or ends[-1:])], np.uint64))


def fingerprint(text: Column, size: int = 4) -> Column:
    """The fingerprint of a text as a signed 64-bit integer; ``size`` words make a shingle."""
    @F.arrow_udf("long")
    def compute(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in thrifty(columns):
            found = np.array([fingerprint_of(t, size) for t in texts(column)], np.uint64)
            yield pa.array(found.view(np.int64))

    return compute(text)


def bucket_links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between fingerprints with equal keys."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    order = np.lexsort((table[:, 0], keys))
    keys, prints, table = keys[order], prints[order], table[order]
    root = np.arange(len(keys))

    def top(k: int) -> int:
        while root[k] != k:
            root[k] = root[root[k]]
            k = root[k]
        return k

    linked, active, step = [], np.arange(len(keys)), 0
    while True:
        step += 1
        active = active[active + step < len(keys)]
        near = active + step
        active = active[(keys[active] == keys[near]) & (table[near, 0] - table[active, 0] <= max_bits)]
        if not len(active):
            break
        a = active[root[active] != root[active + step]]
        a = a[np.abs(table[a] - table[a + step]).max(axis=1) <= max_bits] if len(a) else a
        a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= max_bits]
        for i in a.tolist():
            x, y = top(i), top(i + step)
            if x != y:
                root[max(x, y)] = min(x, y)
                linked.append((i, i + step))
        if len(a):
            while not np.array_equal(root, up := root[root]):
                root[:] = up
    pairs = np.array(linked, np.int64).reshape(-1, 2)
    return prints[pairs[:, 0]], prints[pairs[:, 1]]


def near_links(prints: DataFrame, max_bits: int = 4, tile: int = 4096) -> DataFrame:
    """Links (left, right) that connect all fingerprints within ``max_bits``.

    ``prints`` has one row for each distinct ``fingerprint``.  The links are
    enough to connect whatever is within the distance through others.
    """
    count = prints.count()
    blocks = max_bits + 2  # more blocks make longer keys, so buckets stay small as rows grow
    while count >> (64 * (blocks - max_bits) // blocks) > 8 and blocks < max_bits + 4:
        blocks += 1
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [sum((1 << edges[k + 1]) - (1 << edges[k]) for k in chosen)
             for chosen in combinations(range(blocks), blocks - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = prints.select("fingerprint", F.posexplode(F.array(*(F.lit(m) for m in signed))).alias("part", "mask"))
    keyed = keyed.select("fingerprint", F.xxhash64("part", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("key"))
    large = (keyed.groupBy("key").count().where(F.col("count") > tile)
             .select("key", F.ceil(F.col("count") / tile).cast("int").alias("tiles")))
    own = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.col("tiles")).cast("int")
    split = (keyed.join(large, "key", "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
             .withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select("fingerprint", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("key")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def linked(rows: np.ndarray) -> pa.RecordBatch:
            pairs = bucket_links(rows[0], rows[1].view(np.uint64), max_bits)
            return pa.record_batch([pa.array(p.view(np.int64)) for p in pairs], ["left", "right"])

        for batch in batches:
            held.append(np.stack([batch["key"].to_numpy(), batch["fingerprint"].to_numpy()]))
            if sum(h.shape[1] for h in held) < 200_000:
                continue
            rows = np.concatenate(held, axis=1)
            whole = int(np.searchsorted(rows[0], rows[0, -1]))  # the last bucket may go on in the next batch
            if whole:
                yield linked(rows[:, :whole])
            held = [rows[:, whole:]]
        if held:
            yield linked(np.concatenate(held, axis=1))

    rows = split.repartition("key").sortWithinPartitions("key")
    return rows.mapInArrow(link, "left long, right long")


def near_duplicates(docs: DataFrame, size: int = 4, max_bits: int = 4) -> DataFrame:
    """Rows (doc_id, fingerprint, component_id, text_key), one for each row of ``docs``.

    component_id is the smallest doc_id that is reachable through links, the
    document itself included.  text_key hashes the text, to tell rows of one
    id apart.
    """
    short_batches(docs.sparkSession)
    found = checkpointed(docs.select("doc_id", fingerprint(F.col("text"), size).alias("fingerprint"),
                                     F.xxhash64("text").alias("text_key")))
    prints = checkpointed(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    joined = components(near_links(prints.select("fingerprint"), max_bits), "left", "right")
    roots = prints.join(joined, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    least = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    grouped = roots.join(least, "root").select("fingerprint", "component_id")
    return found.join(grouped, "fingerprint").select("doc_id", "fingerprint", "component_id", "text_key")


def drop_near_duplicates(docs: DataFrame, size: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each group, that of the smallest id; other columns stay as they are.

    Rows with a NULL id go if their group has a document with an id.
    """
    groups = near_duplicates(docs.select("doc_id", "text"), size, max_bits)
    copies = light(checkpointed(groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.struct("doc_id", "text_key").alias("copy")).distinct()), 48)
    own = F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("text_key"))
    return docs.join(copies, own.eqNullSafe(copies["copy"]), "left_anti")
