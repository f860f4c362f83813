"""Tests of the removal of repeated passages against a plain search for every string.  All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tidemark.llm import repeats

SIGNS = "abcdefgh  \n漢é"


def expected(docs: list) -> dict:
    first, out = {}, {}
    texts = {i: (t or "").encode() for i, t in docs}
    for doc, text in texts.items():
        for p in range(len(text) - 49):
            first[text[p:p + 50]] = min(doc, first.get(text[p:p + 50], doc))
    for doc, text in texts.items():
        gone = np.zeros(len(text) + 1, int)
        for p in range(len(text) - 49):
            if first[text[p:p + 50]] < doc:
                gone[p:p + 50] = 1
        out[doc] = (bytes(b for b, g in zip(text, gone) if not g), int(gone.sum()), int((np.diff(gone, prepend=0) == 1).sum()))
    return out


def passages(seed: int) -> list:
    rng = random.Random(seed)
    text = lambda n: "".join(rng.choice(SIGNS) for _ in range(n))
    common, long = text(70), text(600)
    docs = []
    for k in range(120):
        cut = rng.randint(0, 300)
        part = rng.choice(["", common, common, common[:50], common[3:52], long, long[cut:cut + rng.randint(40, 200)]])
        docs.append((k * 3 % 121, text(rng.randint(0, 90)) + part + text(rng.randint(0, 90)) + rng.choice(["", part])))
    docs += [(500, docs[3][1]), (200, docs[3][1]), (201, "a" * 400), (202, "b" + "a" * 90), (203, "ab" * 60), (204, "xab" * 30 + "ab" * 30),
             (205, None), (206, ""), (207, "\0" * 60), (208, "\0" * 61), (209, "a" * 49)]
    return docs


@pytest.mark.parametrize("slab, bucket", [(4 << 20, 8 << 20), (300, 200)])
def test_kept_bytes_equal_a_plain_search(spark, slab, bucket):
    docs = passages(bucket)
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, spans string")
    found = repeats.without_repeats(table, bucket, slab)
    assert found.columns == ["doc_id", "text", "spans", "repeats"]
    found = {r.doc_id: (bytes(r.repeats.kept), r.repeats.n_removed, r.repeats.n_spans) for r in found.collect()}
    assert found == expected(docs)


def test_common_leads_are_divided_without_loss():
    docs = [(t.encode(), i, 0, 0) for i, t in passages(1) if t]
    records = repeats.suffixes(docs)
    leads = np.sort(repeats.leads_of(records))
    common = leads[np.argmax(np.searchsorted(leads, leads, "right") - np.searchsorted(leads, leads, "left"))]

    def covered(parts) -> set:
        return {(d, p) for r in parts for d, s, e in zip(*(repeats.repeats(r)[c].to_pylist() for c in ("doc", "start", "end")))
                for p in range(s, e)}

    divided = dict(repeats.bucketed(records, np.array([common] * 6)))
    assert len(divided) > 4
    assert covered(divided.values()) == covered([records])


def test_rows_without_id_and_rows_of_one_id(spark):
    text = "".join(random.Random(2).choice(SIGNS[:8]) for _ in range(80))
    docs = spark.createDataFrame([(None, text), (None, text), (4, text), (4, text), (4, text + "!")], "doc_id long, text string")
    removed = sorted((r.doc_id or 0, r.repeats.n_removed) for r in repeats.without_repeats(docs).collect())
    assert removed == [(0, 80), (0, 80), (4, 0), (4, 0), (4, 0)]


def test_empty_table(spark):
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
