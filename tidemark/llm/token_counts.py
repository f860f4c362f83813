"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

A text longer than a chunk is encoded piece by piece, so memory stays bounded
by the chunk and not by the text.  Neighbouring chunks overlap; each yields
the byte offsets at which its tokens end.  The chunks are spliced at an offset
that both have and that is a token boundary in any context: a visible ASCII
character followed by white space.  The split pattern never matches across
such a place, since white space can only begin a match or fill it, and no
special token holds white space.  Where an overlap has no such place, as
inside a very long run of letters, it is widened until it has one or reaches
the end of the text.

NULL texts count as empty and have no tokens.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bpe import byte_letters
from tidemark.llm.words import held, thrifty

#: The split pattern of byte-level vocabularies of this kind.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TokenCounter:
    """Counts the tokens of texts by a byte-level tokenizer file (JSON)."""

    def __init__(self, content: bytes, chunk: int = 32_768, overlap: int = 512):
        spec = json.loads(content)
        byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i
                 for token, i in spec["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.sizes = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for token, i in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
            self.sizes[i] = len(token)
        self.chunk, self.overlap = chunk, overlap

    def ends(self, data: bytes, start: int, stop: int) -> np.ndarray:
        """Offsets in ``data`` at which the tokens of ``data[start:stop]`` end."""
        tokens = self.encoding.encode(data[start:stop].decode(), allowed_special="all")
        return start + np.cumsum(self.sizes[tokens])

    def count(self, text: str) -> int:
        if len(text) <= self.chunk // 4:  # at most four bytes a character
            return len(self.encoding.encode(text, allowed_special="all"))
        data = text.encode()
        edge = lambda at: next((k for k in range(at, len(data)) if data[k] & 0xC0 != 0x80), len(data))
        total, spliced, width = 0, 0, self.overlap
        stop = edge(self.chunk + width)
        left = self.ends(data, 0, stop)
        while stop < len(data):
            start = edge(max(spliced, stop - width))
            following = edge(start + self.chunk + self.overlap)
            right = self.ends(data, start, following)
            common = np.intersect1d(left, right, assume_unique=True)
            common = [p for p in common[common < stop].tolist()
                      if 32 < data[p - 1] < 127 and (data[p] == 32 or 9 <= data[p] <= 13)]
            if not common:
                width *= 2
                stop = edge(stop + width)
                left = self.ends(data, spliced, stop)
                continue
            total += int(np.searchsorted(left, common[0], "right") - np.searchsorted(left, spliced, "right"))
            spliced, left, stop, width = common[0], right, following, self.overlap
        return total + int(len(left) - np.searchsorted(left, spliced, "right"))


def token_counter(spark: SparkSession, path: str, chunk: int = 32_768, overlap: int = 512):
    """A column function giving the number of tokens of a text by the tokenizer file at ``path``.

    ``chunk`` and ``overlap`` are in bytes.  The file is read on the driver and broadcast.
    """
    with open(path, "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        key = f"{hashlib.sha256(shared.value).hexdigest()} {chunk} {overlap}"
        counter = held(key, lambda: TokenCounter(shared.value, chunk, overlap))
        for column in thrifty(columns, key):
            yield pa.array([counter.count(text or "") for text in column.to_pylist()], pa.int64())

    return count


def count_tokens(spark: SparkSession, docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Columns of these names are replaced.
    """
    text: Column = F.coalesce("text", F.lit(""))
    return (docs.withColumn("n_tokens", token_counter(spark, tokenizer)(text))
            .withColumns({"n_bytes": F.octet_length(text).cast("long"), "over_limit": F.col("n_tokens") > limit}))
