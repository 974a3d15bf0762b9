"""Corpus jobs over a folder of Parquet tables; each takes a session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm import (
    exact_dedup,
    hard_negatives,
    jaccard_join,
    language_model,
    lexical_search,
    licenses,
    main_text,
    packing,
    quality,
    segmentation,
    sharding,
    substring_dedup,
    token_counts,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(file: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces, packed into sequences of 1,024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents read like those that people labelled as good."""
    return quality.quality_verdicts(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def ranked_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """The four best ways to spell every document in sentencepiece tokens."""
    return segmentation.ranked_spellings(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))


def licensed_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Licence texts and notices inside documents."""
    return licenses.licensed_passages(_table(spark, folder, "documents"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of 16, and its place there."""
    return sharding.shard_documents(_table(spark, folder, "documents"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that chains of almost equal texts connect."""
    return jaccard_join.document_components(_table(spark, folder, "documents"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the same text, and which of them stays."""
    return exact_dedup.document_groups(_table(spark, folder, "documents"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return substring_dedup.remove_repeated_passages(_table(spark, folder, "documents")).select("doc_id", "text", "removed")


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's length in sentencepiece tokens."""
    return token_counts.with_token_counts(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is after reading four fifths of the corpus."""
    return language_model.score_documents(_table(spark, folder, "documents"))


def extract_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, without what stands around it."""
    return main_text.main_texts(_table(spark, folder, "pages"))


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item's words best, to find leaked items."""
    return lexical_search.ranked_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def mine_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Training triplets from embeddings: every fiftieth row, its nearest of the same label, and close rows of others.

    Every seventh label is moved on by one first, which makes the labels disagree with the vectors here and there.
    """
    vectors = _table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 50 == 0)
