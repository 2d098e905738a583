"""Ranked search against SQL that scores every document, and against a plain loop on made-up rows."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tessera.llm import lexical_search, queries
from tests.llm.helpers import documents
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_scoring_every_document(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(queries.benchmark_search(spark, base), duck(base), queries.BENCHMARK_SEARCH_SQL)


def test_pruned_search_equals_the_full_one():
    rng = np.random.default_rng(5)
    n_docs = 5000
    lengths = rng.integers(5, 60, n_docs)
    ids = lexical_search.pa.array(rng.permutation(n_docs))
    hashes = [np.minimum(rng.zipf(1.3, n), 400).astype(np.int64) for n in lengths]
    head, *rows = lexical_search.pack_shard(0, hashes, lengths, ids, (n_docs, int(lengths.sum())))
    norms = np.array(head.to_pylist()[0]["norms"])
    counts = np.zeros((401, n_docs), dtype=np.int64)
    for i, words in zip(ids.to_pylist(), hashes):
        np.add.at(counts[:, i], words, 1)
    lists = {}
    for row in (r for batch in rows for r in batch.to_pylist()):
        weight = 1 + int(1000 * np.log(n_docs / row["n_docs"]))
        lists[row["term"]] = weight, lambda row=row, weight=weight: lexical_search.PostingList(row["blocks"], row["packed"], row["n_docs"], weight, norms)
    unopened = 0
    for _ in range(60):
        asked = {int(t): int(n) for t, n in zip(rng.choice(list(lists), 8, replace=False), rng.integers(1, 4, 8))}
        fresh = {t: lists[t][1]() for t in asked}
        best, scores = lexical_search.best_documents([(fresh[t], n) for t, n in asked.items()], n_docs, 10)
        full = sum(lists[t][0] * n * lexical_search.score_part(counts[t], norms) for t, n in asked.items())
        expected = np.lexsort((np.arange(n_docs), -full))[:10]
        assert best.tolist() == expected[full[expected] > 0].tolist() and scores.tolist() == full[best].tolist()
        unopened += sum(int(p.closed.sum()) for p in fresh.values())
    assert unopened > 0


def test_odd_rows(spark):
    index, n_docs = lexical_search.build_index(documents(spark), shard_bytes=100)
    assert n_docs == 7
    # made up for the test
    asked = spark.createDataFrame([(1, "CAT the"), (1, "CAT the"), (2, "nothing-like-this"), (3, None), (4, ""), (None, "mat word"), (5, "中文字 ½")], "item_id long, text string")
    rows = {}
    for r in lexical_search.search(index, n_docs, asked, top=2).collect():
        rows.setdefault(r.item_id, []).append((r["rank"], r.doc_id))
    assert {k: sorted(v) for k, v in rows.items()} == {1: [(1, 1), (2, 1)], None: [(1, 7), (2, 1)], 5: [(1, 6)]}
    empty, none = lexical_search.build_index(documents(spark, []))
    assert none == 0 and lexical_search.search(empty, none, asked).count() == 0
    assert lexical_search.search(index, n_docs, asked.limit(0)).count() == 0
