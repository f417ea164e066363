"""Corpus jobs over the tables of a data folder: each takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanflow.llm import (
    bpe,
    conversation_trie,
    fingerprints,
    importance,
    jaccard_join,
    language_model,
    line_dedup,
    mixing,
    page_text,
    sharding,
    token_files,
    toxicity,
    vector_search,
)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of word shingles and near-duplicate group."""
    return jaccard_join.near_duplicates(_documents(spark, folder))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without line runs that repeat an earlier passage."""
    return line_dedup.drop_repeated_lines(_documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from each document, with its source's size and target."""
    return mixing.mix_copies(_documents(spark, folder)).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's calibrated toxicity, learned from four fifths of the labelled ones."""
    return toxicity.score_documents(_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def byte_bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's byte-level BPE tokens, and the digest of what they decode to."""
    return bpe.encode_documents(_documents(spark, folder), bpe.default_ranks())


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard and its place there."""
    return sharding.assign_shards(_documents(spark, folder))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, and how like it those of its edited text and of the next document are."""
    return fingerprints.fingerprint_documents(_documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest others of every fiftieth vector."""
    return vector_search.nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How usual each document's word pairs are in the other documents."""
    return language_model.backoff_scores(_documents(spark, folder))


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place, size and checksum of each document's token ids, as read back from compressed files."""
    return token_files.stored_documents(_documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's weight by how like the benchmark its words are, and the rank of the tenth drawn by it."""
    return importance.resample(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct beginnings of conversations that continue the opening of their hundred's first one."""
    turns = spark.read.parquet(f"{folder}/conversations.parquet")
    return conversation_trie.prefix_trie(conversation_trie.with_shared_openings(turns))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    return page_text.extract_articles(spark.read.parquet(f"{folder}/pages.parquet"))
