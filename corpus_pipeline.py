"""Prepare a document corpus for training, stage by stage.

Every stage takes the documents that the one before kept, is written as Parquet and
read again by the next one.  All but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import byte_bpe, decontamination, ngram_join, quality, secrets
from tessera.llm.queries import tokenizer_file
from tessera.session import new_folder


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.withColumn("_score", quality.quality_score(spark, F.col("text"), model)).where("_score >= 0.5").drop("_score")


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id; texts without words all stay."""
    marked = docs.withColumn("_text", F.xxhash64("text"))
    linked = ngram_join.link_documents(marked.select("doc_id", "_text", "text"), similarity=80, words_each=5)
    first = linked.where("set_class is not null").groupBy("set_class").agg(F.min(F.struct("doc_id", "_text")).alias("kept")).select("kept.*")
    kept = first.select(F.col("doc_id").alias("_id"), F.col("_text").alias("_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_hash"))
    with_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    one = marked.where(with_words).join(kept, same).dropDuplicates(["doc_id", "_text"])
    return one.select(*docs.columns).unionByName(docs.where(~with_words))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark items inside."""
    found = decontamination.find_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where(F.size("leaks") == 0).drop("leaks")


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a mark."""
    found = secrets.find_secrets(docs).withColumn("text", secrets.redact(F.col("text"), F.col("secrets"))).drop("secrets")
    return found.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, packed as little-endian 32-bit integers."""
    return byte_bpe.encode_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken")).select("doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_copy),
    ("benchmark decontamination", drop_leaks),
    ("secret scans", redact_secrets),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens that all stages make of the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
