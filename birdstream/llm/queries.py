"""The corpus operators as jobs over a data folder: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from birdstream.llm import (
    alignment,
    decontamination,
    language_model,
    ranking,
    rules,
    secret_scan,
    simhash,
    token_files,
    toxicity,
    unigram,
)
from birdstream.llm.common import crc_fold, read


def tokenizer_file(name: str) -> str:
    """A file in the folder of public tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document, and whether weighted quality rules keep it."""
    return rules.quality_verdicts(read(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out to measure it."""
    held_out = crc_fold(F.col("doc_id"), 4) == 2
    scored = ranking.scored_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where secrets stand in every document, by known forms and by randomness."""
    return secret_scan.scan(read(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out to measure it."""
    held_out = crc_fold(F.col("doc_id"), 3) == 1
    documents = read(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(documents, read(spark, data_dir, "labels").where(~held_out))
    scored = toxicity.toxicity_scores(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under n-grams learnt from four fifths of them."""
    documents = read(spark, data_dir, "documents")
    held_out = crc_fold(F.col("doc_id"), 5) == 1
    scored = language_model.score_texts(documents, documents.where(~held_out), learnt=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and the group of near copies it belongs to."""
    return simhash.near_duplicates(read(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return decontamination.contained_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the corpus's compressed token files."""
    tokens = token_files.encode_corpus(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return tokens.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, each decoded again to check it."""
    return unigram.encoded_and_checked(read(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual its matches are."""
    aligned = alignment.alignments(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.coalesce(F.sha2("groups", 256), F.lit(""))
    sums = alignment.with_link_counts(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links"))
    return sums.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
