"""Token ids and counts against the public tokenizer libraries."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import byte_bpe, queries, token_counts
from tessera.llm.pretokens import SPLIT_PATTERN
from tests.llm.helpers import ODD_TEXTS, documents

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def reference():
    with open(RANKS, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def mixed_texts(n: int) -> list[str]:
    rng = random.Random(3)
    parts = ["'s", "'re", "'", "'ll", "s", "t", " ", "  ", "\n", "\r\t", "!", "1", "é", "中", "the", " the", "’", "<|endoftext|>", "'T", "\u00a0", "'d", "🙂", "\u0301"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(n)]


def test_ids_equal_the_library(reference):
    texts = mixed_texts(5000)
    tokens = tuple(byte_bpe.read_ranks(RANKS))
    for text, packed in zip(texts, byte_bpe.encode_texts(texts, tokens)):
        assert np.frombuffer(packed, "<u4").tolist() == reference.encode_ordinary(text)
        assert byte_bpe.decode_ids(packed, tokens) == text.encode()


def test_counts_equal_the_library():
    texts = mixed_texts(5000)
    with open(VOCABULARY, encoding="utf-8") as f:
        counts = token_counts.count_texts(texts, f.read())
    found = Tokenizer.from_file(VOCABULARY).encode_batch(texts, add_special_tokens=False)
    assert counts.tolist() == [len(e.ids) for e in found]


def test_columns_over_odd_rows(spark, reference):
    docs = documents(spark).withColumn("token_ids", F.lit("old"))
    rows = byte_bpe.encode_documents(docs, RANKS).withColumn("ids", byte_bpe.token_ids(F.col("token_ids"))).collect()
    assert len(rows) == len(ODD_TEXTS)
    for r in rows:
        assert r.ids == reference.encode_ordinary(r.text or "")
        assert r.n_tokens == len(r.ids)
    counts = docs.select("text", token_counts.token_count(spark, F.col("text"), VOCABULARY).alias("n")).collect()
    library = Tokenizer.from_file(VOCABULARY)
    assert all(r.n == len(library.encode(r.text or "", add_special_tokens=False).ids) for r in counts)
    assert byte_bpe.encode_documents(docs.limit(0), RANKS).count() == 0


def test_spans_and_cut_characters(spark):
    bpe = byte_bpe.ByteBpe(spark, RANKS)
    docs = documents(spark, [(1, "a 🦜 é!"), (2, None)]).withColumn("ids", bpe.encode(F.col("text")))
    row, empty = docs.select("doc_id", bpe.spans(F.col("text"), F.col("ids")).alias("spans"), bpe.decode_text(F.col("ids")).alias("whole"), bpe.decode_text(F.expr("substring(ids, 1, 8)")).alias("cut")).orderBy("doc_id").collect()
    assert row.whole == "a 🦜 é!" and row.cut.startswith("a ") and "\ufffd" in row.cut
    assert row.spans[0] == [0, 1] and row.spans[-1] == [5, 6]
    assert sorted({i for a, b in row.spans for i in range(a, b)}) == list(range(6))
    assert empty.spans == [] and empty.whole == ""


def test_queries_cover_every_document(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    whole = {(r.doc_id, r.sha) for r in docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("sha")).collect()}
    assert {(r.doc_id, r.decoded_sha256) for r in queries.document_tokens(spark, sf0001).collect()} == whole
    assert queries.document_token_counts(spark, sf0001).count() == docs.count()
