"""Each operation over a folder of tables, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import byte_bpe, decontamination, language_model, lexical_search, ngram_join, quality, secrets, token_counts, url_rules, warc

URL_RULES = (
    url_rules.listed_rule("allow", "org", "/"),
    url_rules.listed_rule("block", "example.org", "/es/"),
    url_rules.listed_rule("block", "example.org", "/en/1"),
    url_rules.listed_rule("allow", "com", "/fr/"),
    url_rules.listed_rule("block", "com", "/de/"),
    *map(url_rules.host_word_rule, url_rules.BLOCKED_HOST_WORDS),
)
TOKEN_LIMIT = 512


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """Remainder of the CRC-32 of an id's decimal text; a null id falls into fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out from training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(fold(F.col("doc_id"), 3) != 1)
    model = quality.fit_quality(docs, labels)
    scored = docs.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), quality.quality_score(spark, F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by its URL."""
    judged = url_rules.judge_urls(table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "url_verdict.*")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    bpe = byte_bpe.ByteBpe(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded = docs.select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    decoded = encoded.select("*", bpe.decode(F.col("ids")).alias("bytes"))
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and whether they pass the limit of a short context."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), token_counts.token_count(spark, F.col("text"), tokenizer_file("byte_bpe_50k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of secrets in every document, as counts and text."""
    found = secrets.find_secrets(table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    return found.select("doc_id", *map(count, secrets.BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Documents tied together by a 3-gram similarity of 90 percent or more, named by the smallest id of each group."""
    linked = ngram_join.link_documents(table(spark, folder, "documents").select("doc_id", "text"), similarity=90, words_each=3)
    least = linked.where("set_class is not null").groupBy("set_class").agg(F.min("doc_id").alias("component_id"))
    return linked.join(least, "set_class", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold most of a benchmark item, with the item and the share they hold."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_items(docs, table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of every document; a seventh of the ids is held out from training."""
    held_out = lambda: fold(F.col("doc_id"), 7) == 2
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = language_model.score_documents(docs, ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best by the words they share."""
    index, n_docs = lexical_search.build_index(table(spark, folder, "documents"))
    return lexical_search.search(index, n_docs, table(spark, folder, "benchmark"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives, as their records say when read back."""
    archives = warc.write_archives(table(spark, folder, "pages"))
    records = warc.read_archives(spark, archives, payloads=False)
    return records.select(F.col("record_id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("bigint"))


BENCHMARK_SEARCH_SQL = """
WITH words AS (
    SELECT row, doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term
    FROM (SELECT row_number() OVER () AS row, doc_id, text FROM documents)
), asked AS (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term
    FROM (SELECT DISTINCT item_id, text FROM benchmark)
), size AS (
    SELECT count(DISTINCT row) AS n, count(*) AS total FROM words
), lengths AS (
    SELECT row, 25 + (75 * count(*) * any_value(n)) // any_value(total) AS m FROM words, size GROUP BY row
), weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(n) + 2) / (2 * count(DISTINCT row) + 1)))::BIGINT AS w FROM words, size GROUP BY term
), counts AS (
    SELECT row, doc_id, term, count(*) AS tf FROM words GROUP BY ALL
), scored AS (
    SELECT item_id, row, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM asked JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (row)
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id NULLS LAST)::INT AS rank, doc_id, score
FROM scored WHERE score > 0
QUALIFY rank <= 10
"""
