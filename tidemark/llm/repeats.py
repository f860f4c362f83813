"""Removes passages that an earlier document holds too, by sorting suffixes.

A byte goes if it is covered by a string of LENGTH bytes that also starts in a document
with a smaller id.  To find these strings, suffixes are sorted so that equal ones meet.

Not every suffix needs to travel.  Each string of LENGTH bytes has an anchor: the place in
it where LEAD bytes have the least hash, the first of equal ones.  Equal strings have their
anchor at the same distance, and neighbouring strings mostly share one.  So only suffixes
that start at an anchor are sent, each with the bytes that its strings reach to either side.

Splitters sampled from the data range-partition them by their leading bytes.  Equal leads
meet in one bucket, so no comparison has to cross its boundary, unless a lead is so common
that several splitters equal it: its strings are then sent one by one and divided over all
buckets between these splitters, equal strings to the same one.  Each bucket is sorted by
multikey quicksort, eight bytes at a time, and only ties are compared further.

Before anything is sent, each task drops what it has seen in a document of a smaller id: a
passage with very many copies leaves each task a few times only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import short_batches, texts, thrifty

LENGTH = 50
LEAD = 12
REACH = LENGTH - LEAD  # farthest that an anchor lies from the start of its string
HALF = LENGTH // 2
#: A suffix at an anchor: bytes from REACH before it to LENGTH after it, zero where none of its strings reach;
#: where it stands in its document, how much further equal neighbours go on, and its strings' distances to it.
RECORD = np.dtype([("text", "u1", REACH + LENGTH), ("doc", "i8"), ("version", "i4"), ("first", "i4"), ("more", "i4"),
                   ("far", "u1"), ("near", "u1")])
LAST = (1 << 63) - 1


def anchors(text: np.ndarray) -> np.ndarray:
    """For each start of a string of LENGTH bytes, the place of its anchor; ``text`` is shorter than 16 MB."""
    eight = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    least = eight[:8 - LEAD] * np.uint64(0x9E3779B97F4A7C15) + eight[LEAD - 8:] * np.uint64(0xC2B2AE3D27D4EB4F)
    least ^= least >> np.uint64(29)
    least *= np.uint64(0xBF58476D1CE4E5B9)
    least &= np.uint64(0xFFFFFFFFFF000000)
    least |= np.arange(len(least), dtype=np.uint64)
    size = 1
    while size < REACH + 1:
        step = min(size, REACH + 1 - size)
        least, size = np.minimum(least[:-step], least[step:]), size + step
    return (least & np.uint64(0xFFFFFF)).astype(np.int64)


def suffixes(pieces: list[tuple[bytes, int, int, int]]) -> np.ndarray:
    """The records of (text, doc, version, offset) pieces of documents."""
    pieces = [p for p in pieces if len(p[0]) >= LENGTH]
    if not pieces:
        return np.zeros(0, RECORD)
    text = np.frombuffer(b"".join(p[0] for p in pieces), np.uint8)
    sizes = np.array([len(p[0]) for p in pieces])
    ends = np.cumsum(sizes)
    place = anchors(text)
    owner = np.repeat(np.arange(len(pieces)), sizes)[:len(place)]
    starts = np.flatnonzero(np.arange(LENGTH, len(text) + 1) <= ends[owner])
    edges = np.flatnonzero(np.diff(place[starts], prepend=-1))
    low, high = starts[edges], starts[np.append(edges[1:], len(starts)) - 1]
    at, owner = place[low], owner[low]
    out = np.zeros(len(at), RECORD)
    padded = np.concatenate([np.zeros(REACH, np.uint8), text, np.zeros(LENGTH, np.uint8)])
    out["text"] = np.lib.stride_tricks.sliding_window_view(padded, REACH + LENGTH)[at]
    out["far"], out["near"] = at - low, at - high
    cut(out)
    doc, version, offset = np.array([p[1:] for p in pieces], np.int64).T
    out["doc"], out["version"] = doc[owner], version[owner]
    out["first"] = at - (ends - sizes)[owner] + offset[owner]
    same = (owner[1:] == owner[:-1]) & alike(out[1:], out[:-1])
    first = np.flatnonzero(np.append(True, ~same))  # equal neighbours, as in long runs of one character, become one
    out["more"][first] = out["first"][np.append(first[1:], len(out)) - 1] - out["first"][first]
    return out[first]


def reached(records: np.ndarray) -> np.ndarray:
    """For each byte of each record, whether one of its strings reaches it."""
    column = np.arange(REACH + LENGTH, dtype=np.uint8)
    return (column >= REACH - records["far"][:, None]) & (column < REACH + LENGTH - records["near"][:, None])


def cut(records: np.ndarray) -> None:
    """Set the bytes that no string of a record reaches to zero."""
    records["text"] *= reached(records)


def alike(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether records hold the same strings."""
    return (one["far"] == other["far"]) & (one["near"] == other["near"]) & (one["text"] == other["text"]).all(axis=1)


def chars(text: np.ndarray, start: int, end: int) -> Iterator[np.ndarray]:
    """Columns ``start`` to ``end`` of rows of bytes, eight at a time, as numbers of the same order."""
    for k in range(start, end, 8):
        k = min(k, end - 8)
        yield np.ascontiguousarray(text[:, k:k + 8]).view(">u8")[:, 0].astype(np.uint64)


def ties(columns: Iterator[np.ndarray], runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose ``runs`` and ``columns`` equal another row's, sorted, and the number of each one's group.

    Multikey quicksort: sort by one character; only rows that tie go on to the next.
    """
    rows = np.arange(len(runs))
    for column in columns:
        key = column[rows]
        order = np.lexsort((key, runs))
        rows, key, runs = rows[order], key[order], runs[order]
        new = np.append(True, (runs[1:] != runs[:-1]) | (key[1:] != key[:-1]))[:len(rows)]
        kept = ~(new & np.append(new[1:], True)[:len(rows)])
        rows, runs = rows[kept], np.cumsum(new)[kept]
    return rows, runs


def least_of(runs: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each row, the least of ``values`` in its run; equal runs lie together."""
    edges = np.flatnonzero(np.diff(runs, prepend=-1))
    return np.repeat(np.minimum.reduceat(values, edges), np.diff(np.append(edges, len(runs)))) if len(runs) else values


def known(records: np.ndarray) -> np.ndarray:
    """Whether all strings of a record are those of a record of a smaller document."""
    rows, runs = ties(chars(records["text"], 0, REACH + LENGTH), records["far"].astype(np.int64) * 256 + records["near"])
    out = np.zeros(len(records), bool)
    out[rows] = records["doc"][rows] > least_of(runs, records["doc"][rows])
    return out


def repeats(records: np.ndarray) -> pa.RecordBatch:
    """The spans that strings of smaller documents cover, from all records of a bucket."""
    low, high = np.full(len(records), 255), np.full(len(records), -1)
    # a string holds HALF bytes from its anchor on, or more than HALF before it: only records that share these can match
    for start, end, distances in ((0, HALF, range(HALF + 1)), (-HALF - 1, LEAD, range(HALF + 1, REACH + 1))):
        able = np.flatnonzero((records["near"] <= distances[-1]) & (records["far"] >= distances[0]))
        rows, runs = ties(chars(records["text"][able], REACH + start, REACH + end), np.zeros(len(able), np.int64))
        doc = records["doc"][able[rows]]
        several = least_of(runs, doc) != -least_of(runs, -doc)
        rows, runs = able[rows[several]], runs[several]
        own = records[rows]
        for distance in distances:
            having = np.flatnonzero((own["near"] <= distance) & (distance <= own["far"]))
            text = own["text"][having, REACH - distance:REACH - distance + LENGTH]
            found, group = ties(chars(text, 0, LENGTH), runs[having])
            doc = own["doc"][having[found]]
            found = rows[having[found[doc > least_of(group, doc)]]]
            low[found], high[found] = np.minimum(low[found], distance), distance
    marked = high >= 0  # neighbours lie less than LENGTH apart, so the strings of a record cover one span
    own, low, high = records[marked], low[marked], high[marked]
    return spans(own, high, low)


def spans(records: np.ndarray, far: np.ndarray, near: np.ndarray) -> pa.RecordBatch:
    """What the strings at distances ``far`` to ``near`` from their anchors cover."""
    start, end = records["first"] - far.astype(np.int32), records["first"] + records["more"] - near.astype(np.int32) + LENGTH
    return pa.record_batch([pa.array(np.ascontiguousarray(a)) for a in (records["doc"], records["version"], start, end)],
                           ["doc", "version", "start", "end"])


def packed(records: np.ndarray) -> bytes:
    """Records compressed column by column, without the bytes that no string reaches."""
    rest = [np.ascontiguousarray(records[name]).tobytes() for name in RECORD.names[1:]]
    return zstandard.compress(b"".join([*rest, records["text"][reached(records)].tobytes()]), 9)


def unpacked(content: bytes, size: int) -> np.ndarray:
    out, at = np.zeros(size, RECORD), 0
    content = zstandard.decompress(content)
    for name in RECORD.names[1:]:
        out[name] = np.frombuffer(content, RECORD[name], size, at)
        at += size * RECORD[name].itemsize
    held = reached(out)
    out["text"][held] = np.frombuffer(content, np.uint8, np.count_nonzero(held), at)
    return out


def leads_of(records: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(records["text"][:, REACH:REACH + LEAD]).view(f"S{LEAD}")[:, 0]


def bucketed(records: np.ndarray, splitters: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The records of each bucket; those of leads that equal several splitters divided string by string."""
    leads = leads_of(records)
    low, high = np.searchsorted(splitters, leads, "left"), np.searchsorted(splitters, leads, "right")
    hot = np.flatnonzero(high - low > 1)
    if len(hot):
        each = records["far"][hot].astype(np.int64) - records["near"][hot] + 1
        rows = np.repeat(hot, each)
        strings = records[rows]
        strings["near"] += (np.arange(len(rows)) - np.repeat(np.cumsum(each) - each, each)).astype(np.uint8)
        strings["far"] = strings["near"]
        cut(strings)
        mixed = np.zeros(len(rows), np.uint64)
        for char in chars(strings["text"], 0, REACH + LENGTH):
            mixed = (mixed ^ char) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        spread = low[rows] + (mixed % (high - low)[rows].astype(np.uint64)).astype(np.int64)
        rest = np.delete(np.arange(len(records)), hot)
        records, low = np.concatenate([records[rest], strings]), np.concatenate([low[rest], spread])
        leads = leads_of(records)
    order = np.lexsort((leads, low))  # like texts side by side take less room
    records, low = records[order], low[order]
    edges = np.flatnonzero(np.diff(low, prepend=-1))
    for start, end in zip(edges, np.append(edges[1:], len(low))):
        yield int(low[start]), records[start:end]


def slabs(batches: Iterator[pa.RecordBatch], slab: int) -> Iterator[list[tuple[bytes, int, int, int]]]:
    """Documents, about ``slab`` bytes at a time; longer ones in pieces that overlap by all but one byte of a string."""
    held, size = [], 0
    for batch in thrifty(batches):
        for doc, version, text in zip(batch["doc"].to_pylist(), batch["version"].to_pylist(), texts(batch["text"])):
            for at in range(0, max(1, len(text) - LENGTH + 1), slab):
                piece = text[at:at + slab + LENGTH - 1]
                held.append((piece, doc, version, at))
                size += len(piece)
                if size >= slab:
                    yield held
                    held, size = [], 0
    yield held


def splitters_of(rows: DataFrame, buckets: int, share: float) -> np.ndarray:
    """Leads that divide the suffixes into ``buckets`` of about the same size, from a twentieth of those of a ``share`` of texts."""
    def some(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = [leads_of(suffixes([(text[:1 << 22], 0, 0, 0)])) for text in texts(column)]
            yield pa.array([np.random.default_rng(len(f)).permutation(f)[:1 + len(f) // 20].tolist() for f in found], pa.list_(pa.binary()))

    drawn = F.pmod(F.xxhash64("doc", "version"), F.lit(1 << 20)) < share * (1 << 20)
    leads = rows.where(drawn).select(F.explode(F.arrow_udf(some, "array<binary>")("text")).alias("lead")).toArrow()["lead"]
    leads = np.sort(np.array(leads.to_pylist(), f"S{LEAD}"))
    return leads[np.arange(1, buckets) * len(leads) // buckets] if len(leads) else leads


def repeated_spans(rows: DataFrame, bucket: int = 8 << 20, slab: int = 4 << 20) -> DataFrame:
    """Rows (doc, version, spans): the parts of each text of (doc, version, text) that smaller docs hold too.

    Spans are (start, end) in bytes and may overlap.  A task cuts ``slab`` bytes of text into suffixes at once,
    and sorts those of ``bucket`` bytes.
    """
    total, count = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count("*")).first()
    buckets = 1 + total // bucket
    splitters = splitters_of(rows, buckets, (1000 + 20 * buckets) / max(1, count))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces in slabs(batches, slab):
            records = suffixes(pieces)
            seen = known(records)
            parts = [*bucketed(records[~seen], splitters)]
            if seen.any():
                parts.append((-1 - int(records["doc"][seen][0] % buckets), records[seen]))
            yield pa.record_batch([pa.array([b for b, _ in parts], pa.int64()), pa.array([len(r) for _, r in parts], pa.int64()),
                                   pa.array([packed(r) for _, r in parts], pa.binary())], ["bucket", "size", "records"])

    def compare(parts: pa.Table) -> pa.Table:
        records = np.concatenate([unpacked(r, n) for r, n in zip(parts["records"].to_pylist(), parts["size"].to_pylist())])
        if parts["bucket"][0].as_py() < 0:  # a task found these in a smaller document already
            return pa.Table.from_batches([spans(records, records["far"], records["near"])])
        return pa.Table.from_batches([repeats(records)])

    sent = rows.mapInArrow(send, "bucket long, size long, records binary")
    found = sent.groupBy("bucket").applyInArrow(compare, "doc long, version int, start int, end int")
    return found.groupBy("doc", "version").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def without(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Size of each compressed text, what is left of it without its spans, and how many bytes and runs these make."""
    for column, removed in columns:
        kept, counts = [], np.zeros((3, len(column)), np.int64)
        for k, (content, found) in enumerate(zip(column.to_pylist(), removed)):
            text, left, at = zstandard.decompress(content), [], 0
            counts[0, k] = len(text)
            if found.is_valid:
                start, end = (found.values.field(i).to_numpy() for i in (0, 1))
                order = np.argsort(start, kind="stable")
                start, reach = start[order], np.maximum.accumulate(end[order])
                new = np.flatnonzero(np.append(True, start[1:] > reach[:-1]))
                for low, high in zip(start[new].tolist(), reach[np.append(new[1:], len(start)) - 1].tolist()):
                    left.append(text[at:low])
                    counts[1:, k] += high - low, 1
                    at = high
            left.append(text[at:])
            kept.append(b"".join(left))
        yield pa.StructArray.from_arrays([pa.array(kept, pa.binary()), *map(pa.array, counts)], ["kept", "n_bytes", "n_removed", "n_spans"])


def compressed(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in thrifty(columns):
        yield pa.array([zstandard.compress(text, 9) for text in texts(column)], pa.binary())


def without_repeats(docs: DataFrame, bucket: int = 8 << 20, slab: int = 4 << 20) -> DataFrame:
    """``docs`` with ``repeats``: the bytes ``kept`` of the text, its size, the number removed and of the maximal runs they make.

    Every row stays; a column named ``repeats`` is replaced.  NULL texts count as empty.  Rows without ``doc_id``
    come after all others and, like rows of one id, take nothing from each other.
    """
    short_batches(docs.sparkSession)
    doc = F.coalesce(docs["doc_id"].cast("long"), F.lit(LAST))
    shared = docs.groupBy(doc).count().where("count > 1")
    # a hash tells the texts of one id apart; where no two rows share one, it would only take room
    version = F.lit(0) if shared.isEmpty() else F.hash(docs["text"])
    found = repeated_spans(docs.select(doc.alias("doc"), version.alias("version"), "text"), bucket, slab)
    found = found.select(*(F.col(c).alias(f"repeats {c}") for c in found.columns))
    docs = docs.drop("repeats").withColumns({"repeats text": F.arrow_udf(compressed, "binary")(docs["text"]),
                                             "own doc": doc, "own version": version})
    joined = docs.join(found, (F.col("own doc") == F.col("repeats doc")) & (F.col("own version") == F.col("repeats version")), "left")
    shorten = F.arrow_udf(without, "struct<kept:binary,n_bytes:long,n_removed:long,n_spans:long>")
    return joined.withColumn("repeats", shorten("repeats text", "repeats spans")).drop(
        "repeats text", "own doc", "own version", *found.columns)
