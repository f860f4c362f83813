"""Tests of importance resampling against a plain reading of its rules.  All texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from tidemark.llm import resample

WORDS = ["Ban", "cor", "Élan", "x9", "漢字", "del", "It's", "a-b"]


def plain_features(text: str | None) -> tuple[int, list[int]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = words + [" ".join(p) for p in zip(words, words[1:])]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def expected(docs: list, target: list) -> dict:
    corpus, wanted = Counter(), Counter()
    for _, text in docs:
        corpus.update(plain_features(text)[1])
    for text in target:
        wanted.update(plain_features(text)[1])
    s, t = sum(corpus.values()) + 10000, sum(wanted.values()) + 10000
    out, long_enough = {}, []
    for doc_id, text in docs:
        n, found = plain_features(text)
        gain = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in found]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc_id] = [len(found), weight, score, None]
        if n >= 20:
            long_enough.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(long_enough)[:25 * len(long_enough) // 100], 1):
        out[doc_id][3] = rank
    return out


@pytest.mark.parametrize("few", [3, 20_000])
def test_draw_equals_the_rules(spark, few):
    rng = random.Random(3)
    docs = [(k, " ".join(rng.choice(WORDS) for _ in range(rng.randint(0, 60)))) for k in range(300)]
    docs += [(300, None), (301, ""), (302, "ban " * 5000), (303, ". , ;"), (304, docs[0][1]), (305, docs[0][1])]
    target = ["ban cor ban cor", "del", None]
    found = resample.resample(spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int"),
                              spark.createDataFrame([(t,) for t in target], "text string"), few=few)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {r.doc_id: list(r)[1:] for r in found.collect()} == expected(docs, target)


def test_rows_without_id_and_equal_rows(spark):
    text = "ban cor del fim " * 6
    docs = spark.createDataFrame([(None, text)] * 3 + [(5, text)] * 8, "doc_id long, text string")
    rows = resample.resample(docs, docs.limit(0), few=2).collect()
    assert len(rows) == 11
    assert sorted(r["rank"] for r in rows if r["rank"]) == [1, 2]
    assert all(r["rank"] is None and r["score"] is None for r in rows if r.doc_id is None)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert resample.resample(docs, docs).collect() == []
