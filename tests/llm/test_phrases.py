"""Tests of phrase mining against a plain count of all phrases.  All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tidemark.llm import phrases

WORDS = ["ban", "Cor", "del", "fim", "gol", "hap", "ünd", "x'y"]


def expected(docs: list, least: int, top: int) -> list[tuple]:
    found, total = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            found.update((lang, *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in found.items() if a >= least and len(p) > 2}
    rows = []
    for (lang, *words), a in frequent.items():
        inside = (b for (other, *longer), b in frequent.items() if other == lang and len(longer) > len(words) and
                  any(longer[i:i + len(words)] == words for i in range(len(longer))))
        if any(b >= a for b in inside):
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = found[lang, *words[:k]], found[lang, *words[k:]]
            cuts.append((1000 * a * total[lang] // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        rows.append((lang, -score, -a, " ".join(words).encode(), left, right, total[lang]))
    rank, out = Counter(), []
    for lang, score, a, phrase, left, right, n in sorted(rows):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, n, -score))
    return out


@pytest.mark.parametrize("bits", [6, 26])
def test_phrases_equal_a_plain_count(spark, bits):
    rng = random.Random(4)
    passage = " ".join(rng.choice(WORDS) for _ in range(200))

    def text() -> str:
        own = [rng.choice(WORDS) + rng.choice(["", "", "", "", ",", ".", "\n", "\t", "  "]) for _ in range(rng.randint(0, 80))]
        return " ".join(own + [passage] * (rng.random() < 0.3))

    docs = [(rng.choice(["en", "fr", None]), text()) for _ in range(150)]
    docs += [("en", None), ("en", ""), ("de", "..,"), ("fr", "ban " * 3000), ("en", "ban cor del\x1cfim. " * 40)]
    table = spark.createDataFrame([(t, lang, 1) for lang, t in docs], "text string, lang string, rank int")
    found = [tuple(r) for r in phrases.collocations(table, least=12, top=300, bits=bits).collect()]
    wanted = expected(docs, 12, 300)
    assert len(wanted) > 300
    assert sorted(found) == sorted(wanted)


def test_scores_are_exact_beyond_64_bits(spark):
    ours = spark.sql("select cast(1000 as decimal(4,0)) * cast(3000000000001L as decimal(16,0)) * cast(90000000000007L as decimal(16,0)) "
                     "div (cast(3000000000003L as decimal(18,0)) * cast(4000000000001L as decimal(18,0))) as score").first()["score"]
    assert ours == 1000 * 3000000000001 * 90000000000007 // (3000000000003 * 4000000000001)


def test_chunks_cover_a_stream_once():
    rng = random.Random(5)
    words = phrases.stream(" ".join(rng.choice(WORDS) for _ in range(3000)).encode())
    parts = [c.split(b" ") for c in phrases.chunks(words, phrases.Memo(phrases.word_hash))]
    assert len(parts) > 50
    assert [w for p in parts for w in p[:-phrases.OVERLAP]] == words[:-phrases.OVERLAP]
    assert all(a[-phrases.OVERLAP:] == b[:phrases.OVERLAP] for a, b in zip(parts, parts[1:]))


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
