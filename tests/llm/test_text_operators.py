"""Tests of the language-model operators against brute force, round trips and held-out texts.

All texts are made up for the tests, those with insults, addresses and card numbers too.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tidemark.llm import (bpe, decontaminate, exact_dedup, html_text, jobs, language_model, privacy, quality, simhash,
                          token_counts, toxicity)
from tidemark.llm.components import components

WORDS = [a + b for a in ("ban", "cor", "del", "fim", "gol", "hap") for b in ("a", "et", "ino", "ur", "ys", "ok", "em")]


def text_of(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


ODD_TEXTS = ["", " ", "a", "A'S don't", "x<|endoftext|>Y", "ΟΣ É é", "tab\there\x1cthere\x85end", "漢字 한 👍🏽", "1234 !!??", "z" * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a repeated row, a NULL text, a NULL id, and columns named like the operators' own."""
    base = text_of(1, 120)
    near = base.split()
    near[60] = "changed"
    rows = [(3, base), (1, base.replace(" ", "  ")), (2, " ".join(near)), (4, text_of(2, 90)), (4, text_of(2, 90)),
            (5, None), (6, ""), (7, text_of(3, 5)), (None, text_of(4, 40)), (8, text_of(5, 3000))]
    return spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, kept string, component_id int")


def test_encoding_and_decoding_equal_the_library():
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    with open(path, "rb") as file:
        own = bpe.WordTokenizer(file.read())
    library = Tokenizer.from_file(path)
    rng = random.Random(5)
    mixed = ["".join(rng.choice("abcdeTH'sΣ09 \x1céß漢.!") for _ in range(rng.randint(0, 40))) for _ in range(500)]
    texts = ODD_TEXTS + mixed + [text_of(k, 50) for k in range(20)]
    ids = own.encode(pa.array(texts))
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert ids.to_pylist() == expected
    assert own.decode(ids).to_pylist() == [library.decode(e, skip_special_tokens=False) for e in expected]


def test_automaton_accepts_only_what_merges_produce():
    vocabulary = {t: k for k, t in enumerate(["a", "b", "ab", "aa", "aab", "bb"])}
    merges = [("a", "b"), ("a", "a"), ("a", "ab"), ("b", "b")]
    automaton = bpe.TokenAutomaton(vocabulary, merges)

    def merged(word: str) -> list[str]:
        tokens = list(word)
        for pair in merges:
            k = 0
            while k < len(tokens) - 1:
                if (tokens[k], tokens[k + 1]) == pair:
                    tokens[k:k + 2] = ["".join(pair)]
                k += 1
        return tokens

    for n in range(1, 9):
        for bits in range(2 ** n):
            word = "".join("ab"[bits >> k & 1] for k in range(n))
            assert [list(vocabulary)[t] for t in automaton.path(word)] == merged(word)


def test_token_counts_are_the_same_for_any_chunk_size():
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, "rb") as file:
        counter = token_counts.TokenCounter(file.read(), chunk=200, overlap=20)
    texts = ODD_TEXTS + [text_of(9, 2000), "é漢 " * 900, "q" * 4000 + " end", "\n \n" * 700]
    assert [counter.count(t) for t in texts] == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


def test_fingerprints_equal_bitwise_majority(spark, docs):
    found = docs.select("text", simhash.fingerprint(F.col("text")).alias("f")).collect()
    for row in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert row.f % 2 ** 64 == want


@pytest.mark.parametrize("tile", [4096, 16])
def test_links_connect_what_brute_force_connects(spark, tile):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(300)}
    for start in list(prints)[:40]:
        for _ in range(6):
            start ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6)))
            prints.add(start)
    prints = sorted(prints)
    frame = spark.createDataFrame([(p - 2 ** 64 if p >> 63 else p,) for p in prints], "fingerprint long")
    found = components(simhash.near_links(frame, 4, tile), "left", "right").collect()
    root = {p: p for p in prints}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for k, a in enumerate(prints):
        for b in prints[:k]:
            if (a ^ b).bit_count() <= 4:
                root[top(a)] = top(b)
    groups = lambda pairs: {frozenset(x for x, r in pairs if r == one) for one in {r for _, r in pairs}}
    wanted = {g for g in groups([(p, top(p)) for p in prints]) if len(g) > 1}
    assert groups([(r.node % 2 ** 64, r.root) for r in found]) == wanted


def test_near_duplicates_keep_one_of_each_group(docs):
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs, max_bits=12).collect() if r.doc_id}
    assert groups[3] == groups[2] == groups[1] == 1 and groups[4] == 4 and groups[5] == groups[6] == 5
    kept = simhash.drop_near_duplicates(docs, max_bits=12)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 4, 4, 5, 7, None, 8])


def test_exact_duplicates(docs):
    rows = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs).collect()}
    assert (rows[3].keep_id, rows[3].group_size, rows[3].kept) == (1, 2, False)
    assert (rows[6].keep_id, rows[6].kept, rows[5].kept) == (5, False, True)
    assert rows[5].text_sha256 == hashlib.sha256(b"").hexdigest()
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 2, 4, 5, 7, None, 8])


def test_cuckoo_index_follows_inserts_and_deletes():
    index, live, rng = exact_dedup.CuckooIndex(buckets=2), {}, random.Random(1)
    for k in range(4000):
        digest = hashlib.sha256(str(rng.randrange(1500)).encode()).digest()
        if digest in live and rng.random() < 0.4:
            assert index.delete(digest)
            del live[digest]
        elif digest not in live:
            live[digest] = [k]
            index.insert(digest, live[digest])
        assert index.get(digest) == live.get(digest)
    assert index.size == len(live) and {bytes(d): r for d, r in index.entries()} == live


def test_withdrawn_digests_leave_the_index(docs):
    index = exact_dedup.build_index(exact_dedup.exact_duplicates(docs).select("text_sha256", "doc_id"))
    gone = index.where("keep_id = 1").select("text_sha256")
    left = exact_dedup.withdraw(index, gone)
    assert left.count() == index.count() - 1 and not left.where("keep_id = 1").count()


def test_benchmark_items_are_found_in_documents(spark):
    items = [(k, text_of(100 + k, n)) for k, n in enumerate([30, 45, 12, 3])] + [(9, ""), (10, None)]
    edited = items[1][1].split()
    edited[0] = "other"
    rows = [(1, f"{text_of(7, 200)} {items[0][1].upper()} {text_of(8, 900)}"), (2, " ".join(edited)), (3, text_of(11, 500)),
            (4, f"zebra {items[3][1]}, zebra"), (5, None), (6, "")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontaminate.contaminated(docs, bench, block_items=2).collect()}
    assert set(found) == {(1, 0), (2, 1), (4, 3)}
    assert (found[1, 0].first_word, found[1, 0].n_words, found[1, 0].similarity) == (200, 30, 1.0)
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, bench).collect()} == {3, 5, 6}


def test_shortened_benchmark_items_are_found(spark):
    """A document that is an item without its last words is shorter than the item."""
    item = text_of(300, 40).split()
    rows = [(1, " ".join(item[:37])), (2, " ".join(item[:20])), (3, text_of(301, 37)), (4, " ".join(item[:3]))]
    bench = spark.createDataFrame([(5, " ".join(item))], "item_id long, text string")
    found = decontaminate.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert [(r.doc_id, r.item_id, r.first_word, r.n_words) for r in found] == [(1, 5, 0, 37)]
    assert np.isclose(found[0].similarity, 33 / 36)


def test_page_text_without_template(spark):
    def page(k: int) -> str:
        return (f"<html><head><title>t</title><script>x='</p>'</script></head><body><nav><a>Home</a></nav><div class=top><p>Site news</p></div>"
                f"<div class='c1'><h1>Head {k}</h1><p>One &amp; <b>two</b>\n {text_of(k, 60)}<p>Three<br>{k}</p><p>Filed under news</div>"
                f"<div class='comments'><p>Nice!</p></div><footer>&copy; us</footer></body></html>")

    rows = [(k, f"http://host.example/{k}", page(k)) for k in range(8)]
    rows += [(20, None, None), (21, "http://alone.example/", "<p>Just this"), (22, "bad url", "")]
    found = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == f"Head 3\n\nOne & two {text_of(3, 60)}\n\nThree 3"
    assert (found[20], found[21], found[22]) == ("", "Just this", "")


def test_page_text_of_a_host_with_several_layouts(spark):
    """Empty pages and pages built in another way leave each layout's own template in force."""
    first = lambda k: f"<body><div class=top><p>Site news</p></div><div class=c1><p>{text_of(k, 60)}</p><p>Filed under news</p></div></body>"
    second = lambda k: f"<body><div class=box><div class=c2><p>{text_of(k, 60)}</p></div><div class=end><p>Made with care</p></div></div></body>"
    rows = [(k, (first if k < 10 else second)(k)) for k in range(20)] + [(20, None), (21, ""), (22, f"<table><tr><td>{text_of(22, 9)}</table>")]
    pages = spark.createDataFrame([(k, "http://host.example/", page) for k, page in rows], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert found == {k: text_of(k, 60) for k in range(20)} | {20: "", 21: "", 22: text_of(22, 9)}


def test_toxicity_on_held_out_texts(spark):
    def text(k: int) -> str:
        words = text_of(k, 60).split()
        if k % 3 == 0:
            words[k % 50] = ("Nitwit!", "grobianest", "grobianur")[k // 3 % 3]
        return " ".join(words)

    chain = toxicity.fit([(text(k).encode(), k % 3 == 0) for k in range(300)])
    rows = [(k, text(k)) for k in range(300, 400)] + [(-1, None), (-2, "")]
    scored = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), chain).collect()
    assert [r.doc_id for r in scored if r.toxicity.score >= 0.5] == [k for k in range(300, 400) if k % 3 == 0]
    for row in scored:
        for span in row.toxicity.spans:
            assert row.text[span.start:span.end].lower().startswith(("nitwit", "grobian"))
    assert toxicity.fit([]).slope == 0 and toxicity.fit([(b"a", True)]).slope == 0


def test_toxicity_of_clean_texts_does_not_grow_with_length():
    text = lambda k: f"{text_of(k, 60)} {'nitwit' if k % 3 == 0 else 'fellow'} {text_of(k + 1000, 20)}"
    chain = toxicity.fit([(text(k).encode(), k % 3 == 0) for k in range(300)])
    clean = text_of(5, 100_000)
    short, long, toxic = toxicity.score_texts(chain, toxicity.Memo(chain.evidence), pa.array([text_of(6, 80), clean, f"{clean} nitwit {clean}"]))
    assert long["score"] < 0.5 and abs(long["score"] - short["score"]) < 0.01
    assert toxic["score"] >= 0.5 and len(toxic["spans"]) == 1


def test_chain_marginals_equal_enumeration():
    evidence, arcs = np.array([0.3, -1.0, 2.0, 0.5]), np.array([[0.9, 0.1], [0.4, 0.6]])
    total, on = 0.0, np.zeros(4)
    for states in np.ndindex(2, 2, 2, 2):
        p = np.exp(evidence @ states) * np.prod([arcs[a, b] for a, b in zip(states, states[1:])])
        total, on = total + p, on + p * np.array(states)
    both = toxicity.marginals(np.concatenate([evidence[:1], evidence]), np.array([1, 4]), arcs)
    assert np.allclose(both[1:], on / total) and np.isclose(both[0], 1 / (1 + np.exp(-0.3)))


def test_quality_from_positive_and_unlabelled_texts():
    good = lambda k: text_of(k, 80).encode()
    bad = lambda k: " ".join(f"{w}$$$" for w in text_of(k, 80).split()).encode()
    positive = np.array([quality.features(good(k)) for k in range(1500)])
    unlabelled = np.array([quality.features(bad(k) if k % 4 == 0 else good(k)) for k in range(1500, 3500)])
    prior = quality.estimate_prior(positive, unlabelled)
    model = quality.minimise(positive, unlabelled, prior)
    assert 0.6 < prior < 0.9
    assert (model.score(np.array([quality.features(good(k)) for k in range(4000, 4050)])) > 0.5).mean() > 0.95
    assert (model.score(np.array([quality.features(bad(k)) for k in range(4000, 4050)])) < 0.3).all()


def test_quality_is_learned_where_every_document_has_a_label(spark, tmp_path):
    rows = [(k, text_of(k, 80) if k % 2 else " ".join(f"{w}$$$" for w in text_of(k, 80).split())) for k in range(1200)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, k % 2, 0) for k, _ in rows], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    held = jobs.quality_scores(spark, str(tmp_path)).where("held_out").collect()
    assert sum(r.predicted == r.doc_id % 2 for r in held) > 0.95 * len(held)


def test_language_model_counts_and_gain(spark):
    def text(k: int) -> str:  # each word is followed by one of two, so context tells more than counts
        rng, at, out = random.Random(k), k % 40, []
        for _ in range(80):
            out.append(WORDS[at])
            at = (3 * at + rng.randint(0, 1)) % len(WORDS)
        return " ".join(out)

    rows = [(k, text(k)) for k in range(400)] + [(1000, None), (1001, "Unseen wordsonly")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in language_model.score_documents(docs, F.col("doc_id") % 5 == 1, frequent=20).collect()}
    count = Counter(w for k, t in rows if k % 5 != 1 for w in (*(t or "").lower().split(), "<end>"))
    total, room = sum(count.values()), sum(count.values()) + 0.5 * (len(count) + 1)
    for k in (1, 7, 1000, 1001):
        words = [*(dict(rows)[k] or "").lower().split(), "<end>"]
        base = sum(np.log10((count[w] + 0.5) / room) for w in words)
        assert np.isclose(found[k].base_score, base) and found[k].train_tokens == total
        assert (found[k].n_tokens, found[k].n_known) == (len(words), sum(w in count for w in words))
    held = [r for r in found.values() if r.held_out and r.doc_id < 1000]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_language_model_learns_from_all_words_of_a_text(spark):
    """What follows a word is learned from thousands of words a text; a short passage of each shows too little of it."""
    docs = spark.createDataFrame([(k, "tick tock " * 30_000) for k in range(8)], "doc_id long, text string").coalesce(1)
    vocabulary = language_model.read_vocabulary(language_model.count_words(docs), 1000)
    net = language_model.train(docs, vocabulary)
    units = np.array([vocabulary.unit(w) for w in [b"tick", b"tock"] * 200])
    loss = -net.score(units, np.array([len(units)]), vocabulary.unit(b""))[0] / len(units)
    assert loss < 0.1


def test_one_lookup_tells_unit_and_count_of_any_word():
    counts = {f"w{k}".encode(): 2000 - k for k in range(600)} | {b"": 9}
    vocabulary = language_model.Vocabulary(counts, 2000, 900, np.full(12, 9e5), np.full(12, 900.0))
    words = [b"w3", b"never-seen", b"", b"w599", b"unseenword", b"w3"]
    lookup = vocabulary.lookup()
    units, ranks = lookup.find(words)
    assert units.tolist() == [vocabulary.unit(w) for w in words] and ranks.tolist() == [3, -1, 600, 599, -1, 3]
    assert np.allclose(lookup.shares[ranks], [np.log(counts[w] + 0.5) if w in counts else 0 for w in words])


def test_gradient_equals_finite_differences():
    counts = {w.encode(): 50 - k for k, w in enumerate(WORDS)} | {b"": 9}
    vocabulary = language_model.Vocabulary(counts, 2000, 43, np.full(12, 9000.0), np.full(12, 60.0))
    net = language_model.Network({k: v.astype(float) + np.random.default_rng(1).normal(0, 0.1, v.shape)
                                  for k, v in language_model.Network.fresh(vocabulary).w.items()})
    rare = language_model.GROUPS * language_model.GROUP + 3
    units, start = np.array([[1, 5], [3, -1], [rare, -1]]), np.array([0, 0])
    slopes, _ = net.gradient(units, start, np.zeros((2, language_model.UNITS)))
    loss = lambda: -(net.score(np.array([1, 3, rare]), np.array([3]), 0)[0] + net.score(np.array([5]), np.array([1]), 0)[0]) / 4
    for name, at in (("state", (3, 7)), ("input", (2, 40)), ("vectors", (1, 3)), ("classes", (4, 0)), ("words", (0, 2, 3))):
        old = net.w[name][at]
        net.w[name][at] = old + 1e-5
        up = loss()
        net.w[name][at] = old - 1e-5
        down = loss()
        net.w[name][at] = old
        assert np.isclose(slopes[name][at], (up - down) / 2e-5, atol=1e-4)


def test_private_spans_and_disclosing_terms(spark):
    rows = [(k, f"{text_of(k, 6)} Quillfeather of {WORDS[k]} wrote pat.doe@mail.example.org about {text_of(k + 50, 6)}") for k in range(6)]
    rows += [(100 + k, text_of(200 + k, 30)) for k in range(40)]
    rows += [(200, "call +1 (555) 010-0199, pay 4111 1111 1111 1111, not 4111 1111 1111 1112, from 10.0.0.1 or 10.0.0.300"), (201, None), (202, "")]
    found = {r.doc_id: r for r in privacy.find_private(spark.createDataFrame(rows, "doc_id long, text string")).withColumn(
        "clean", privacy.redacted(F.col("text"), F.col("private"))).collect()}
    text = dict(rows)
    assert [(s.kind, text[200][s.start:s.end]) for s in found[200].private] == [
        ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-0199")]
    assert {text[2][s.start:s.end] for s in found[2].private} >= {"pat.doe@mail.example.org", "Quillfeather"}
    assert found[2].clean.count("[email]") == 1 and "Quillfeather" not in found[2].clean
    assert not found[110].private and not found[201].private and not found[202].private


def test_copies_do_not_hide_disclosing_terms(spark):
    """The name and the address are made up."""
    rows = [(k, f"{text_of(k, 9)} Quillfeather {text_of(k + 50, 9)} pat.doe@mail.example.org") for k in (0, 1, *[2] * 60)]
    rows += [(100 + k, text_of(200 + k, 30)) for k in range(300)]
    found = privacy.find_private(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id < 100").collect()
    assert len(found) == 62
    assert all("Quillfeather" in {r.text[s.start:s.end] for s in r.private} for r in found)


def test_disclosing_terms_are_marked_far_from_their_entity(spark):
    """The name and the address are made up."""
    rows = [(k, f"By Quillfeather. {text_of(k, 300)} QUILLFEATHER {text_of(k + 50, 300)} pat.doe@mail.example.org") for k in range(4)]
    rows += [(100 + k, "By " + text_of(200 + k, 30)) for k in range(40)]
    found = privacy.find_private(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id < 100").collect()
    for row in found:
        assert [row.text[s.start:s.end] for s in row.private] == ["pat.doe@mail.example.org", "Quillfeather", "QUILLFEATHER"]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert simhash.near_duplicates(none).count() == exact_dedup.exact_duplicates(none).count() == 0
    assert decontaminate.contaminated(none, bench).count() == privacy.find_private(none).count() == 0
    assert language_model.score_documents(none, F.lit(False)).count() == 0
    assert toxicity.score_toxicity(none, toxicity.Chain()).count() == quality.score_quality(none, None).count() == 0
    assert html_text.extract_text(spark.createDataFrame([], "url string, html string")).count() == 0
    assert bpe.round_trip(spark, none, tokenizer("word_bpe_49k.json")).count() == 0


def test_pattern_matches_equal_those_of_plain_expressions(spark):
    """Addresses and numbers are made up."""
    rng = random.Random(11)
    parts = ["pat.doe@mail.example.org", "x@y", "a@b.c.d", "@", "10.0.0.1", "10.0.0.300", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+1 (555) 010-0199", "+", "12", "\n", "漢字", "Lee", ".", "-", " "]
    rows = [(k, "".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randint(0, 12)))) for k in range(400)]

    def luhn(digits: str) -> bool:
        return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0

    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15)}
    for row in privacy.find_private(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        expected = [(kind, m.start(), m.end()) for kind, (pattern, check) in rules.items() for m in re.finditer(pattern, row.text) if check(m[0])]
        assert [(s.kind, s.start, s.end) for s in row.private if s.kind != "term"] == expected


def test_short_names_disclose_and_many_entities_of_one_text_count_once(spark):
    """The names and addresses are made up."""
    rows = [(k, f"Lee {text_of(k, 9)} pat.doe@mail.example.org") for k in range(4)]
    rows += [(100 + k, text_of(200 + k, 30)) for k in range(40)]
    rows += [(200 + k, f"Kim {text_of(k, 3000)} " + " ".join(f"a{n}@list.example.org" for n in range(1500))) for k in range(4)]
    found = privacy.find_private(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id < 100 or doc_id >= 200").collect()
    for row in found:
        assert ("Lee" if row.doc_id < 100 else "Kim") in {row.text[s.start:s.end] for s in row.private if s.kind == "term"}
