"""The stages of the corpus pipeline, each on what the one before kept."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import byte_bpe
from tests.llm.helpers import documents
from tests.llm.test_ngram_join import near_copies


def test_run_keeps_clean_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    result = corpus_pipeline.run(spark, sf0001)
    assert docs.count() / 2 < result.count() < docs.count()
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    same = [b"".join(tokens[i] for i in np.frombuffer(r.token_ids, "<u4")).decode() == texts[r.doc_id] for r in result.collect()]
    assert sum(same) > 0.9 * len(same)


def test_one_copy_stays(spark, sf0001):
    rows = [(5, "some words that stand here"), (3, "Some words  that stand here"), (3, "Some words  that stand here"), (4, ""), (6, None), (None, "no id at all in here"), *((100 + i, t) for i, t in enumerate(near_copies(90)[:8]))]
    docs = documents(spark, rows)
    kept = corpus_pipeline.keep_one_copy(spark, docs, sf0001)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.select("doc_id").collect()) == [(False, 3), (False, 4), (False, 6), (False, 100), (True, 0)]
    assert corpus_pipeline.redact_secrets(spark, docs, sf0001).where(F.col("text").isNull()).count() == 1
