"""Corpus jobs over the tables of a data folder, each with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (bpe, centroids, compression, credentials, mixing, near_text, near_vectors, pages, quality,
               sharding, suffixes, word_runs)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts of known forms, their digest, and all spans."""
    found = credentials.find_secrets(table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(credentials.span_list(F.col("base_spans")), 256).alias("base_sha256"),
                        credentials.span_list(F.col("secret_spans")).alias("spans"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents in 40 shards along a curve through source, language and length."""
    body = F.coalesce("text", F.lit(""))
    docs = table(spark, data_dir, "documents").select(
        "doc_id", "source", "lang", "n_chars", (F.octet_length(body) + 16).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"))
    placed = sharding.hilbert_shards(docs, ["source", "lang", "n_chars"], ["doc_id", "text_crc32"], 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the word vocabulary and decode it again, as digests."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    coded = bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return coded.select("doc_id", F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources to their target weights takes."""
    mixed = mixing.mix_sources(table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document and hold it against the quality rules."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                      "n_repeat_words", "base_failed", "kept", "failed_rules")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 85 % of their three-word shingles, and keep the first of each group."""
    return near_text.near_duplicates(table(spark, data_dir, "documents"), width=3, percent=85)


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings of one label with a cosine of 0.93 or more, and keep the first of each group."""
    return near_vectors.near_vectors(table(spark, data_dir, "embeddings"))


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    texts = pages.extract_articles(table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove strings of 400 bytes that occur twice or more in the corpus, as digests of what is left."""
    left = suffixes.remove_repeated_strings(table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def remove_later_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of 50 words from all documents but the first that holds them, as digests of what is left."""
    left = word_runs.remove_repeated_words(table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is of good quality, learnt from three quarters of the labelled ones."""
    quarter = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").where(quarter != 2)
    scored = compression.score(docs, compression.fit(docs, labels))
    return scored.select("doc_id", (quarter == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every embedding of 64 numbers to one of 40 centroids, with a digest of the centroid."""
    found = centroids.cluster_vectors(table(spark, data_dir, "embeddings"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
