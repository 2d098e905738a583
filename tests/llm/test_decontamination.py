"""Test items inside documents against comparing every item with every document."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tessera.llm import decontamination, queries
from tests.llm.helpers import ODD_TEXTS, documents
from tests.llm.test_ngram_join import shingle_set


def expected(docs, items):
    sets = [(i, shingle_set(t, 5)) for i, t in items]
    return {(d, i) for d, t in docs for i, s in sets if s and 100 * len(s & shingle_set(t, 5)) >= 80 * len(s)}


def test_finds_items_of_every_size(spark, monkeypatch):
    rng = random.Random(9)
    word = lambda: f"w{rng.randrange(3000)}"
    items = [(i, " ".join(word() for _ in range(rng.choice([5, 9, 12, 13, 20, 40, 70, 150])))) for i in range(60)] + [(None, "no id but five words"), (70, None), (71, ""), (72, "one")]
    docs = list(ODD_TEXTS)
    for i in range(200):
        body = [word() for _ in range(rng.randrange(0, 3000))]
        cut = rng.randrange(len(body) + 1)
        inside = items[i % 60][1].upper().split() if i % 2 else []
        if i % 4 == 3 and len(inside) > 30:
            inside[len(inside) // 2] = "changed"
        docs.append((100 + i, " ".join(body[:cut] + inside + body[cut:])))
    table = documents(spark, docs).withColumn("leaks", F.lit("old"))
    wanted = spark.createDataFrame([*items, items[0]], "item_id long, text string").withColumn("doc_id", F.lit(0))
    for limit in (decontamination.ITEM_BYTES, 4000):
        monkeypatch.setattr(decontamination, "ITEM_BYTES", limit)
        rows = decontamination.find_items(table, wanted).select("doc_id", F.explode("leaks").alias("l")).collect()
        assert {(r.doc_id, r.l.item_id) for r in rows} == expected(docs, items)
        assert len(rows) >= 90
    assert decontamination.find_items(table, wanted.limit(0)).where(F.size("leaks") > 0).count() == 0
    assert decontamination.find_items(table.limit(0), wanted).count() == 0


def test_query_equals_all_pairs(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()
    assert {(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, sf0001).collect()} == expected(docs, items)
