"""Links between documents against comparing every pair."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tessera.llm import minhash, ngram_join, queries
from tests.llm.helpers import ODD_TEXTS, documents


def shingle_set(text: str | None, size: int) -> set[tuple[str, ...]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def classes(texts: list[str | None], size: int, similarity: int) -> list[int]:
    """For each text the first position that links lead to."""
    sets, label = [shingle_set(t, size) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= similarity * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def near_copies(n: int) -> list[str]:
    """A text and copies with ever more words changed."""
    rng = random.Random(5)
    base = [f"w{rng.randrange(10_000)}" for _ in range(150)]
    return [" ".join(f"x{rng.randrange(10**6)}" if rng.random() < i / n * 0.06 else w for w in base) for i in range(n)]


def test_classes_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "TILE_ROWS", 16)  # so that the group is cut into tiles
    texts = [t for _, t in ODD_TEXTS] + near_copies(90) + ["a b c d", "A  b\tc d", "a b c e", "b", "B"]
    docs = documents(spark, list(enumerate(texts))).withColumn("set_class", F.lit("own"))
    for similarity, size in ((90, 3), (80, 5)):
        rows = ngram_join.link_documents(docs, similarity, size).orderBy("doc_id").collect()
        assert [r.n_shingles for r in rows] == [len(shingle_set(t, size)) for t in texts]
        first = {}
        found = [first.setdefault(r.set_class, r.doc_id) if r.set_class is not None else r.doc_id for r in rows]
        assert found == classes(texts, size, similarity)
        assert 5 < len(set(found)) < 90
    assert ngram_join.link_documents(docs.limit(0)).count() == 0


def test_query_equals_all_pairs(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").orderBy("doc_id").select("doc_id", "text").collect()
    expected = {r.doc_id: rows[c].doc_id for r, c in zip(rows, classes([r.text for r in rows], 3, 90))}
    assert {r.doc_id: r.component_id for r in queries.document_links(spark, sf0001).collect()} == expected


def test_fingerprints_estimate_similarity(spark):
    texts = near_copies(40) + [t for _, t in ODD_TEXTS]
    docs = documents(spark, list(enumerate(texts))).select("text", minhash.fingerprint(spark, F.col("text")).alias("f"))
    pairs = docs.crossJoin(docs.select(F.col("text").alias("other"), F.col("f").alias("g"))).withColumn("like", minhash.likeness(spark, F.col("f"), F.col("g"))).collect()
    for r in pairs:
        a, b = shingle_set(r.text, 5), shingle_set(r.other, 5)
        exact = len(a & b) / len(a | b) if a | b else 1.0
        assert abs(r.like - exact) < 0.2
        assert r.text != r.other or r.like == 1


def test_short_texts_have_fingerprints_of_their_own(spark):
    docs = documents(spark, [(i, f"word{i}") for i in range(3000)]).select(minhash.fingerprint(spark, F.col("text")).alias("f"))
    assert docs.distinct().count() == 3000
