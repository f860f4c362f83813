"""Cleans a corpus and encodes it: toxic documents, copies, near copies and benchmark leaks go, the rest becomes tokens.

``STAGES`` lists (name, function) pairs.  A function takes (spark, docs,
data_dir), where ``docs`` is what the stage before kept, and returns a
DataFrame; all but the last return the columns of ``docs``.  ``run`` applies the
stages to the ``documents`` table, each written before the next reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, decontaminate, exact_dedup, simhash, toxicity
from tidemark.llm.jobs import tokenizer_file
from tidemark.llm.words import remainder
from tidemark.session import shared_root


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labels outside the held-out fifth, scores below one half."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(remainder(F.col("doc_id")) != 0)
    return toxicity.drop_toxic(docs, toxicity.train(docs, labels))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each set of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by fingerprints of four-word shingles that differ in four bits or fewer."""
    return simhash.drop_near_duplicates(docs, size=4, max_bits=4)


def without_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their token ids and the text these decode to."""
    return bpe.round_trip(spark, docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark leaks", without_leaks),
    ("tokens", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``; each stage's rows are kept in the shared work folder."""
    folder = f"{shared_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
