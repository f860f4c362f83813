"""The jobs over a folder of tables and the pipeline from raw documents to tokens, on a small corpus built here."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from tidemark.llm import jobs

WORDS = [a + b for a in ("ban", "cor", "del", "fim", "gol", "hap") for b in ("a", "et", "ino", "ur", "ys", "ok", "em")]
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


def text_of(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


def toxic_text(k: int) -> str:
    words = text_of(k, 60).split()
    words[k % 50] = "nitwit"
    return " ".join(words)


ITEM = text_of(7000, 40)
TEXTS = {k: toxic_text(k) if k % 3 == 0 else text_of(k, 60) for k in range(300)} | {
    1000: text_of(1, 60).replace(" ", " \t"),  # equal to document 1
    1001: text_of(5000, 2000), 1002: text_of(5000, 2000) + " more",  # near copies
    1003: f"{text_of(6000, 30)} {ITEM} {text_of(6001, 30)}",  # holds a benchmark item
    1004: None, 1005: "", 1006: " \n", 1007: "É漢字 <|endoftext|> don't",
    # Made-up contact data for the test.
    1008: "Écrire: ann@example.org, 10.0.0.1 or 300.1.1.1, +49 (30) 1234-567, 4111 1111 1111 1111, 4111 1111 1111 1112"}


def store(spark, folder, documents):
    rows = [(k, text, "en", "web", len(text or "")) for k, text in documents.items()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, 1, int(k % 3 == 0)) for k in documents if k < 300]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    store(spark, folder, TEXTS)
    return folder


def rows_of(job, spark, folder) -> dict:
    rows = job(spark, folder).collect()
    assert len(rows) == len(TEXTS)
    return {r.doc_id: tuple(r)[1:] for r in rows}


def test_digests_of_tokens_equal_the_library(spark, corpus):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = {}
    for k, text in TEXTS.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected[k] = len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False))
    assert rows_of(jobs.encoded_documents, spark, corpus) == expected


def test_token_counts_equal_the_library(spark, corpus):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    counts = {k: len(library.encode(text or "", add_special_tokens=False).ids) for k, text in TEXTS.items()}
    assert rows_of(jobs.document_token_counts, spark, corpus) == {
        k: (len((text or "").encode()), counts[k], counts[k] > 512) for k, text in TEXTS.items()}


def test_fingerprints_and_groups(spark, corpus):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, bool(words)))]
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {k: fingerprint(text) for k, text in TEXTS.items()}
    group = {k: k for k in prints}
    for _ in range(3):
        group = {k: min(group[o] for o in prints if (prints[k] ^ prints[o]).bit_count() <= 4) for k in prints}
    assert rows_of(jobs.near_duplicate_groups, spark, corpus) == {k: (f"{prints[k]:016x}", group[k]) for k in prints}


def test_keepers_of_equal_texts(spark, corpus):
    plain = {k: re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for k, text in TEXTS.items()}
    same = lambda k: [o for o in plain if plain[o] == plain[k]]
    assert rows_of(jobs.exact_duplicate_groups, spark, corpus) == {
        k: (min(same(k)), len(same(k)), k == min(same(k)), sha(plain[k])) for k in plain}


def test_counts_and_digest_of_private_data(spark, corpus):
    text = TEXTS[1008]
    place = lambda kind, found: f"{kind}:{text.index(found)}:{text.index(found) + len(found)}"
    base = ",".join([place("email", "ann@example.org"), place("ip", "10.0.0.1"), place("phone", "+49 (30) 1234-567")])
    got = rows_of(jobs.private_spans, spark, corpus)
    # The two card numbers have only ", " between them, which ends the first.
    card = place("card", "4111 1111 1111 1111")
    assert got[1008][:5] == (1, 1, 1, 1, sha(",".join([*base.split(",")[:2], card, base.split(",")[2]])))
    assert got[1004][:5] == (0, 0, 0, 0, sha(""))


def test_pipeline_drops_what_it_should_and_encodes_the_rest(spark, corpus):
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, corpus).collect()}
    gone = {k for k in range(300) if k % 3 == 0} | {1000, 1002, 1003, 1005, 1006}
    assert sorted(kept) == sorted(set(TEXTS) - gone)
    assert all(kept[k].decoded is not None and kept[k].token_ids for k in kept if TEXTS[k])


def test_pipeline_of_an_empty_corpus(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
