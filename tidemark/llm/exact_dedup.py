"""Exact duplicates through an index of live digests behind cuckoo filters.

Texts are equal when they are identical after each run of ASCII white space is
replaced by one space; their SHA-256 digests stand for them.  The index is
split into shards by digest.  A shard keeps short tags of its digests in a
cuckoo filter; a tag that is found is verified against the content kept in the
same bucket (the full digest with its smallest document id and counts).  Tags
move between their two buckets to make room; when that fails the filter
doubles and is filled anew from the stored keys.  Digests can be deleted, so a
stored index can follow a changing corpus.

Every task first indexes its own rows, so a text that makes up a large share
of the corpus reaches a shard as one row from each task.  NULL texts count as
empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import light
from tidemark.session import checkpointed

INDEX = "text_sha256 string, keep_id long, keep_rows long, group_size long"
SLOTS = 4  # tags in a bucket


class CuckooIndex:
    """Digests (bytes) with a mutable record each; lookups pass the tags first."""

    def __init__(self, buckets: int = 1024):
        self.size = 0
        self._empty(buckets)

    def _empty(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.tags: list[list[int]] = [[] for _ in range(buckets)]
        self.content: list[list[list]] = [[] for _ in range(buckets)]

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        tag = int.from_bytes(digest[:2], "little")
        first = int.from_bytes(digest[8:16], "little") & self.mask
        return tag, first, self._other(first, tag)

    def _other(self, bucket: int, tag: int) -> int:
        return bucket ^ ((tag * 0x5BD1E995 + 1) & self.mask)

    def get(self, digest: bytes) -> list | None:
        """The record stored with ``digest``, or None."""
        tag, first, second = self._places(digest)
        for bucket in (first, second):
            if tag in self.tags[bucket]:
                for entry in self.content[bucket]:
                    if entry[0] == digest:
                        return entry[1]
        return None

    def insert(self, digest: bytes, record: list) -> None:
        """Store a digest that is not in the index yet."""
        self.size += 1
        if not self._place([digest, record]):
            self._grow()

    def _place(self, entry: list) -> bool:
        tag, first, second = self._places(entry[0])
        bucket = first if len(self.tags[first]) <= len(self.tags[second]) else second
        for turn in range(500):
            self.tags[bucket].append(tag)
            self.content[bucket].append(entry)
            if len(self.tags[bucket]) <= SLOTS:
                return True
            k = turn % SLOTS  # one of the earlier entries moves to its other bucket
            tag, entry = self.tags[bucket].pop(k), self.content[bucket].pop(k)
            bucket = self._other(bucket, tag)
        self.tags[bucket].append(tag)  # kept until the filter is filled anew
        self.content[bucket].append(entry)
        return False

    def _grow(self) -> None:
        buckets = len(self.tags)
        while True:
            buckets *= 2
            entries = list(self.entries())
            self._empty(buckets)
            placed = [self._place(entry) for entry in entries]
            if all(placed):
                return

    def delete(self, digest: bytes) -> bool:
        """Remove a digest; False if it is not there."""
        _, first, second = self._places(digest)
        for bucket in (first, second):
            for k, entry in enumerate(self.content[bucket]):
                if entry[0] == digest:
                    del self.tags[bucket][k], self.content[bucket][k]
                    self.size -= 1
                    return True
        return False

    def entries(self) -> Iterator[list]:
        for bucket in self.content:
            yield from bucket


def normalized(text: Column) -> Column:
    """A text with each run of ASCII white space as one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index rows of INDEX's columns; negative group sizes delete.  Yields one row for each live digest."""
    index = CuckooIndex()
    for batch in batches:
        for digest, keep, rows, size in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            key = bytes.fromhex(digest)
            known = index.get(key)
            if known is None:
                index.insert(key, [keep, rows, size])
                continue
            known[2] += size
            if keep == known[0]:
                known[1] += rows
            elif known[0] is None or (keep is not None and keep < known[0]):
                known[:2] = keep, rows
    gone = [key for key, record in index.entries() if record[2] <= 0]
    for key in gone:
        index.delete(key)
    found: list = []
    for key, record in index.entries():
        found.append((key.hex(), *record))
        if len(found) == 20_000:
            yield _batch(found)
            found = []
    yield _batch(found)


def _batch(rows: list) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64()]
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                           ["text_sha256", "keep_id", "keep_rows", "group_size"])


def merge_index(rows: DataFrame, shard_rows: int = 500_000) -> DataFrame:
    """One row for each live digest of ``rows`` (columns of INDEX), merged shard by shard."""
    spark = rows.sparkSession
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows.count() // shard_rows + 1)
    return rows.repartition(shards, "text_sha256").mapInArrow(_merge, INDEX)


def build_index(digests: DataFrame) -> DataFrame:
    """The index of rows (text_sha256, doc_id): keeper, rows of the keeper and group size of each digest."""
    own = digests.select("text_sha256", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("keep_rows"),
                         F.lit(1).cast("long").alias("group_size")).mapInArrow(_merge, INDEX)
    return merge_index(checkpointed(own))


def withdraw(index: DataFrame, digests: DataFrame) -> DataFrame:
    """``index`` without the digests (text_sha256) of ``digests``; unknown ones change nothing."""
    gone = digests.select("text_sha256").distinct().join(index, "text_sha256")
    taken = gone.select("text_sha256", "keep_id", "keep_rows", -F.col("group_size"))
    return merge_index(index.select("text_sha256", "keep_id", "keep_rows", "group_size").union(taken))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, text_sha256, keep_id, group_size, kept), one for each row of ``docs``.

    keep_id is the smallest doc_id among equal texts.  Repeated rows of the
    keeper are all marked kept; keep_rows says how many there are.
    """
    digests = checkpointed(docs.select("doc_id", F.sha2(normalized(F.col("text")), 256).alias("text_sha256")))
    return digests.join(build_index(digests), "text_sha256").withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each set of equal texts, that of the smallest id.

    If the keeper's row is itself repeated, one of its rows stays.
    """
    judged = exact_duplicates(docs.select("doc_id", "text"))
    copies = light(checkpointed(judged.where("not kept or keep_rows > 1").select(
        F.struct("doc_id", "text_sha256").alias("copy"), "kept").distinct()), 128)
    own = F.struct(docs["doc_id"], F.sha2(normalized(docs["text"]), 256).alias("text_sha256"))
    single = docs.join(copies, own.eqNullSafe(copies["copy"]), "left_anti")
    repeated = docs.join(copies.where("kept"), own.eqNullSafe(copies["copy"]), "left_semi")
    once = repeated.withColumn("copy of", normalized(F.col("text"))).dropDuplicates(["doc_id", "copy of"])
    return single.union(once.select(*docs.columns))
