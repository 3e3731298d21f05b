"""From raw documents to training tokens, stage by stage.

Each stage takes ``(spark, docs, data_dir)``, where ``docs`` is what the stage before it
kept, and returns a DataFrame.  ``run`` writes every stage's result as Parquet and
reads it again for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welldex.llm import bpe, credentials, mixing, near_text, quality
from welldex.session import written


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass all quality rules."""
    judged = quality.judge(docs.select(F.struct("*").alias("doc"), "text"))
    return judged.where("kept").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one of equal rows."""
    kept = near_text.near_duplicates(docs).where("kept").select("doc_id").distinct()
    one = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return one.select(docs.columns).union(docs.where("doc_id is null"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every credential in the texts by a mask."""
    found = credentials.find_secrets(docs.select(F.struct("*").alias("doc"), "text"))
    masked = credentials.redact(F.col("text"), F.col("secret_spans"))
    new = {"text": F.col("masked"), "n_chars": F.length("masked").cast(docs.schema["n_chars"].dataType)}
    return found.withColumn("masked", masked).select(*(new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources reach their target weights.

    A document appears as many times as the mix takes it, rounded to whole copies.
    Documents without an id are told apart by source and text.
    """
    key = F.struct("doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("source", "text")).alias("text"))
    known = docs.select(F.struct("*").alias("doc"), key.alias("key"), "text", "source")
    copies = (mixing.mix_sources(known.select("key", "text", "source"), "key").groupBy(F.col("key").alias("id"))
              .agg(F.round(F.try_divide(F.sum("taken"), F.sum("size"))).cast("int").alias("copies")).where("copies > 0"))
    return (known.join(copies, F.col("key") == F.col("id"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn the texts into token ids, stored as unsigned 32-bit numbers."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = bpe.encode_texts(docs.select("doc_id", "source", "lang", "text"), tokenizer, decode=False)
    return coded.select("doc_id", "source", "lang", F.expr("octet_length(token_ids) div 4").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source_mix", mix_to_weights),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the last one's result."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
