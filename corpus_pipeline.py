"""Corpus preparation in stages: quality, near copies, benchmark leaks, secrets, token pieces.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps;
the last returns their encoded form.  The result of every stage is written as
Parquet and read again by the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from birdstream.llm import decontamination, ranking, secret_scan, simhash, unigram
from birdstream.llm.common import read, stored


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that reach the quality threshold learnt from the labels."""
    return ranking.preferred_documents(docs, read(spark, data_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.without_near_duplicates(docs, shingle=4, max_bits=4)


def unleaked_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without items of the benchmark."""
    return decontamination.without_benchmark_items(docs, read(spark, data_dir, "benchmark"))


def redacted_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, their secrets replaced."""
    return secret_scan.redacted(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return unigram.encoded_and_checked(docs, model)


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", unleaked_documents),
    ("secret redaction", redacted_documents),
    ("token pieces", encoded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents of a data folder."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
