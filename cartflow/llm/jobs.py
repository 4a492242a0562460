"""The operators applied to whole stored tables: each job takes a session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.llm import bpe, decontaminate, html, jaccard, language, minhash, neighbours, repeats, secrets, suffixes

TOKENIZER_FILE = "word_bpe_49k.json"


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _held_out(doc_id: str = "doc_id") -> F.Column:
    """A fixed quarter of all documents, by a checksum of the id, from which no model learns."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learned_languages(spark: SparkSession, base_dir: str) -> language.Languages:
    """The languages labelled in ``documents``, without the quarter held out for testing."""
    return language.learn(_table(spark, base_dir, "documents").where(~_held_out()))


def tokenize_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of every document and digests of its ids and decoded text, for budgeting and for comparing tokenizer releases."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return bpe.token_digests(bpe.encode_texts(_table(spark, base_dir, "documents"), path))


def scan_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials that every document holds."""
    return secrets.secret_report(secrets.find_secrets(_table(spark, base_dir, "documents")))


def find_benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, so that a score on it would say nothing."""
    return decontaminate.find_leaks(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def identify_document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main language of every document; ``held_out`` marks those on which accuracy can be measured."""
    docs = _table(spark, base_dir, "documents")
    found = language.identify_languages(docs, learned_languages(spark, base_dir))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "languages")


def remove_repeated_suffixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte passages of earlier ones: sizes, and a digest of the rest."""
    found = suffixes.remove_repeated_bytes(_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def remove_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words that occurred before: sizes, and a digest of the rest."""
    found = repeats.remove_repeats(_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def extract_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article of every page, without what surrounds it."""
    found = html.extract_main_text(_table(spark, base_dir, "pages"), keep=("url",))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def group_similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies to which every document belongs."""
    return jaccard.similar_documents(_table(spark, base_dir, "documents"))


def search_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbours.nearest_neighbours(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def keep_first_of_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies of every document, and whether it is the one to keep."""
    found = minhash.near_copies(_table(spark, base_dir, "documents"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
