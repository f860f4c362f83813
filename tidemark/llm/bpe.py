"""Byte-pair encoding through a tokenization automaton.

The merge list is compiled into a deterministic automaton over tokens that
accepts exactly the token sequences the merges produce.  It starts as one
state that accepts every sequence of base symbols.  Each merge ``a b -> c``
is then built in as a gadget: arcs labelled ``a`` are led to a copy of their
target that lacks the arc ``b``, and an arc ``c`` takes the way ``a b`` took
before.  All arcs with one label lead to one state, so there are at most as
many states as merges, and an arc exists for ``c`` wherever it exists for
``a`` at that time; rows of the transition table are filled from this rule
when they are first used.  A word has exactly one accepted path, which is its
encoding; the labels of the arcs are the decoded text.

NULL texts count as empty and give no tokens.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from functools import cached_property
from itertools import accumulate
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import Memo, held, short_batches, thrifty

END = "\0"  # stands for the suffix that marks a word's last symbol
SPACE = r"\t-\r \x85\xa0  -     　"  # Unicode white space
#: How a word-level vocabulary splits text: English contractions, runs of letters, single digits, the rest.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^" + SPACE + r"\p{L}\p{N}]+"


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself where it is visible, else one from 256 on."""
    letters, spare = [], 256
    for byte in range(256):
        visible = 33 <= byte <= 126 or 161 <= byte <= 172 or 174 <= byte
        letters.append(chr(byte if visible else spare))
        spare += not visible
    return letters


class TokenAutomaton:
    """The automaton of one merge list; ``path`` walks a word through it."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], suffix: str = ""):
        def label(token: str) -> str:
            return token.removesuffix(suffix) + END if suffix and token.endswith(suffix) else token

        self.tokens = {label(token): i for token, i in vocabulary.items()}
        size = max(vocabulary.values()) + 1
        self.left, self.made, self.state = [0] * size, [0] * size, [0] * size
        self.parent, self.without, self.born = [0], [-1], [0]
        for step, (a, b) in enumerate(merges, 1):
            a, b = label(a), label(b)
            first, second, joined = self.tokens[a], self.tokens[b], self.tokens[a + b]
            before, target = self.state[first], self.state[second]
            if not self.arc_exists(before, second):
                continue  # no sequence holds this pair any more
            self.state[first] = len(self.parent)
            self.parent.append(before)
            self.without.append(second)
            self.born.append(step)
            self.left[joined], self.made[joined], self.state[joined] = first, step, target
        # every prefix of a token, with the longest token it starts with; and each token's next shorter one
        self.starts: dict[str, int] = {}
        self.shorter, self.length = [-1] * size, [0] * size
        for name in sorted(self.tokens, key=len):
            token, known = self.tokens[name], -1
            for end in range(1, len(name)):
                known = self.starts.setdefault(name[:end], known)
            self.shorter[token], self.length[token], self.starts[name] = known, len(name), token
        for name in sorted(self.starts, key=len):  # a prefix may have been met before a token inside it
            if name not in self.tokens:
                self.starts[name] = self.starts.get(name[:-1], -1)
        self.table: dict[int, bool] = {}  # whether an arc exists, by state and token
        self.index_gadgets()

    def arc_exists(self, state: int, token: int) -> bool:
        """Whether ``state`` has an arc ``token``, walking back through the gadgets that made them."""
        while True:
            if self.made[token] >= self.born[state]:
                if not self.made[token]:
                    return True
                token = self.left[token]
            elif self.without[state] == token:
                return False
            else:
                state = self.parent[state]

    def index_gadgets(self) -> None:
        """Number the states so that copies of a state follow it in one interval.

        ``cuts`` lists, by token, the intervals of states that lack its arc;
        the intervals of one token never overlap, so a search finds the one
        that can hold a state.
        """
        n = len(self.parent)
        below = [1] * n
        for state in range(n - 1, 0, -1):
            below[self.parent[state]] += below[state]
        self.number, free = [0] * n, [1] * n
        for state in range(1, n):
            up = self.parent[state]
            self.number[state] = self.number[up] + free[up]
            free[up] += below[state]
        self.cuts: dict[int, list[tuple[int, int, int]]] = {}
        for state in range(1, n):
            first = self.number[state]
            self.cuts.setdefault(self.without[state], []).append((first, first + below[state], self.born[state]))
        for cut in self.cuts.values():
            cut.sort()

    def accepts(self, state: int, token: int) -> bool:
        """The same as ``arc_exists`` in a few searches, once all gadgets are built."""
        number, since = self.number[state], self.born[-1]
        while True:
            cut = self.cuts.get(token, ())
            k = bisect_right(cut, number, key=itemgetter(0)) - 1
            if k >= 0 and number < cut[k][1] and cut[k][2] <= since:
                return False
            if not self.made[token]:
                return True
            since, token = self.made[token], self.left[token]

    def path(self, word: str) -> list[int]:
        """The arc labels of the accepted path of ``word``."""
        at, state, size, walked = 0, 0, len(word), []
        table, longest, length = self.table, self.starts.get, self.length
        closed = {size - 1} if word.endswith(END) else set()  # no token is the end mark alone
        while at < size:
            token = -1
            for end in range(at + 1, size + 1):
                found = longest(word[at:end])
                if found is None:
                    break
                token = found
            while token >= 0:
                if at + length[token] not in closed:
                    cell = state << 32 | token
                    arc = table.get(cell)
                    if arc is None:
                        if len(table) > 500_000:
                            table.clear()
                        arc = table[cell] = self.accepts(state, token)
                    if arc:
                        break
                token = self.shorter[token]
            if token >= 0:
                walked.append((at, state, token))
                at, state = at + length[token], self.state[token]
            elif walked:
                closed.add(at)
                at, state, _ = walked.pop()
            else:
                raise ValueError(f"no path for {word[:50]!r}")
        return [token for _, _, token in walked]


class WordTokenizer:
    """Reads a tokenizer file of the word-end kind and encodes whole texts."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        model = spec["model"]
        self.content = content
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        labels = {i: t for t, i in (model["vocab"] | self.special).items()}
        self.labels = pa.array([labels.get(i, "") for i in range(max(labels) + 1)])
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.pieces, self.space = regex.compile(PIECES), regex.compile(f"[{SPACE}]+")
        self.letters = byte_letters()
        self.words = Memo(self.encode_word)
        self.chunks = Memo(self.encode_chunk)

    @cached_property
    def automaton(self) -> TokenAutomaton:
        """Compiled when a word is first encoded; decoding does without."""
        model = json.loads(self.content)["model"]
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        return TokenAutomaton(model["vocab"], merges, model.get("end_of_word_suffix") or "")

    def encode_word(self, word: str) -> bytes:
        letters = self.letters
        return array("i", self.automaton.path("".join([letters[b] for b in word.encode()]) + END)).tobytes()

    def encode_chunk(self, chunk: str) -> bytes:
        """Token ids of a run of characters without white space, as packed 32-bit integers."""
        parts = self.marks.split(chunk)
        out = []
        for k, part in enumerate(parts):
            if k % 2:
                out.append(array("i", [self.special[part]]).tobytes())
            else:
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                out += map(self.words.__getitem__, self.pieces.findall(part))
        return b"".join(out)

    def encode(self, column: pa.Array) -> pa.Array:
        """Token ids of every text of an Arrow column, a few texts at a time to bound memory."""
        return pa.concat_arrays([self._encode(column.slice(k, 500)) for k in range(0, len(column), 500)]
                                or [pa.array([], pa.list_(pa.int32()))])

    def _encode(self, column: pa.Array) -> pa.Array:
        # str.split() also splits at these four separators, which are no white space here
        rare = pc.fill_null(pc.match_substring_regex(column, "[\x1c-\x1f]"), False).to_pylist()
        packed = [b"".join(map(self.chunks.__getitem__, self.space.split(text) if odd else text.split()))
                  for text, odd in zip((t or "" for t in column.to_pylist()), rare, strict=True)]
        ends = np.fromiter(accumulate((len(p) // 4 for p in packed), initial=0), np.int64, len(packed) + 1)
        ids = np.frombuffer(b"".join(packed), np.int32)
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))

    def decode(self, column: pa.Array) -> pa.Array:
        """The arc labels of every list of ids, joined by spaces."""
        return pa.concat_arrays([self._decode(column.slice(k, 1000)) for k in range(0, len(column), 1000)]
                                or [pa.array([], pa.string())])

    def _decode(self, column: pa.Array) -> pa.Array:
        column = pc.fill_null(column, pa.scalar([], column.type))
        labels = self.labels.take(column.flatten())
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(column).to_numpy(zero_copy_only=False))])
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), labels), " ")


class BpeCodec:
    """Column functions that encode and decode by a tokenizer file, read once on the driver.

    The file (a few MB) is broadcast, so executors need no access to its folder.
    """

    def __init__(self, spark: SparkSession, path: str):
        short_batches(spark)
        with open(path, "rb") as file:
            content = file.read()
        shared, key = spark.sparkContext.broadcast(content), hashlib.sha256(content).hexdigest()

        @F.arrow_udf("array<int>")
        def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = held(key, lambda: WordTokenizer(shared.value))  # compiling it takes seconds
            for column in thrifty(columns, key):
                yield tokenizer.encode(column)
            tokenizer.chunks.clear()  # the worker process may go on with other work
            tokenizer.words.clear()

        @F.arrow_udf("string")
        def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = held(key, lambda: WordTokenizer(shared.value))  # compiling it takes seconds
            for column in thrifty(columns, key):
                yield tokenizer.decode(column)

        self._encode, self._decode = encode, decode

    def encode(self, text: Column) -> Column:
        """Token ids of a text."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The text that token ids stand for: their labels, joined by spaces."""
        return self._decode(ids)


def encode_documents(spark: SparkSession, docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with ``token_ids``, the encoding of ``text``; every row and other column stays.

    A column named ``token_ids`` is replaced.
    """
    return docs.withColumn("token_ids", BpeCodec(spark, tokenizer).encode(F.col("text")))


def round_trip(spark: SparkSession, docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded``, the text those ids decode to."""
    encoded = encode_documents(spark, docs, tokenizer)
    return encoded.withColumn("decoded", BpeCodec(spark, tokenizer).decode(F.col("token_ids")))
