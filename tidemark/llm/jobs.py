"""The language-model data jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame.

``documents`` has doc_id and text, ``labels`` has doc_id, quality and toxic,
``benchmark`` has item_id and text, ``pages`` has page_id, url and html.
Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (bpe, decontaminate, exact_dedup, html_text, language_model, phrases, privacy, quality, repeats,
                          resample, simhash, token_counts, toxicity)
from tidemark.llm.words import remainder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every text, and digests of its token ids and of what they decode to."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    coded = bpe.round_trip(spark, docs, tokenizer_file("word_bpe_49k.json"))
    ids = F.coalesce("token_ids", F.array().cast("array<int>"))
    return coded.select("doc_id", F.size(ids).cast("long").alias("n_tokens"),
                        digest(F.array_join(ids.cast("array<string>"), " ")).alias("ids_sha256"),
                        digest(F.col("decoded")).alias("decoded_sha256"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every text by word counts and by the language model, one fifth held out of training."""
    docs = _table(spark, data_dir, "documents")
    return language_model.score_documents(docs, remainder(F.col("doc_id")) == 1)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every text, and whether it exceeds a context of 512 tokens."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(spark, docs, tokenizer_file("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id of its group of near-duplicates."""
    groups = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents: one row for each document and item."""
    return decontaminate.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    texts = html_text.extract_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def toxicity_chain(spark: SparkSession, data_dir: str) -> toxicity.Chain:
    """The toxicity model, trained on the labels outside the held-out fifth."""
    labels = _table(spark, data_dir, "labels").where(remainder(F.col("doc_id")) != 0)
    return toxicity.train(_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document with its offending spans; one fifth is held out of training."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_chain(spark, data_dir))
    score = F.col("toxicity.score")
    return scored.select("doc_id", F.coalesce(remainder(F.col("doc_id")) == 0, F.lit(False)).alias("held_out"),
                         score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), "toxicity.spans")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keeper and size of every document's group of equal texts."""
    groups = exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from good ones and from all, read without labels; one fifth is held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels")
    learned = remainder(F.col("doc_id")) != 0
    model = quality.train(docs, labels.where((F.col("quality") == 1) & learned), docs.where(learned))
    return quality.score_quality(docs, model).select(
        "doc_id", F.coalesce(remainder(F.col("doc_id")) == 0, F.lit(False)).alias("held_out"),
        F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the pattern matches, and all spans."""
    found = privacy.find_private(_table(spark, data_dir, "documents").select("doc_id", "text"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("private", lambda s: s["kind"] == kind)).cast("long")
    counts = [number(kind).alias(f"n_{kind}") for kind in privacy.PATTERNS]
    base = joined(F.filter("private", lambda s: s["kind"] != "term"))
    return found.select("doc_id", *counts, digest(base).alias("base_sha256"), joined(F.col("private")).alias("spans"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight and score of every document by likeness to the benchmark, and the rank of the quarter that is drawn."""
    return resample.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def set_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest set phrases of each language."""
    return phrases.collocations(_table(spark, data_dir, "documents"))


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every text without the passages of 50 bytes or more that an earlier document holds."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return repeats.without_repeats(docs).select("doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans",
                                                digest(F.col("repeats.kept")).alias("kept_sha256"))
