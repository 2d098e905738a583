"""Retrieval jobs: reference SQL, a brute-force line chunker and split invariants."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tessera.plans import retrieval
from tests.oracle import assert_same, duck

CASES = [
    (retrieval.rag_folder_scan, retrieval.RAG_FOLDER_SCAN_SQL),
    (retrieval.vector_normalize, retrieval.VECTOR_NORMALIZE_SQL),
    (retrieval.cosine_topk_search, retrieval.COSINE_TOPK_SEARCH_SQL),
    (retrieval.rag_prompt_assembly, retrieval.RAG_PROMPT_ASSEMBLY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, base), duck(base), sql, rel=1e-9, absol=1e-9)


def _chunks(text: str, limit: int) -> list[tuple[int, str]]:
    pieces = [p + "\n" for p in text.split("\n")[:-1]] + [text.split("\n")[-1]]
    out: list[tuple[int, str]] = []
    cur, start, off = "", 0, 0
    for p in pieces:
        cur += p
        off += len(p.encode("utf-8"))
        if len(cur.encode("utf-8")) > limit:
            out.append((start, cur))
            cur, start = "", off
    if cur:
        if out:
            out[-1] = (out[-1][0], out[-1][1] + cur)
        else:
            out.append((0, cur))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_line_chunks_match_brute_force(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    files = duck(base).sql(
        "SELECT file_id, path, body FROM source_files WHERE lower(regexp_extract(path, '\\.([^./]*)$', 1)) = 'txt' AND body IS NOT NULL ORDER BY path"
    ).fetchall()
    want = []
    for file_id, _, body in files:
        for pos, text in _chunks(body, retrieval.CHUNK_BYTES):
            want.append((len(want), file_id, pos, text))
    got = [tuple(r) for r in retrieval.rag_chunk_files(spark, base).orderBy("chunk_no").collect()]
    assert got == want


def test_recursive_split_bounds_and_coverage():
    # made up for the test: paragraphs of numbered words
    text = "\n\n".join(" ".join(f"w{i}x{j}" for j in range(120)) for i in range(6))
    parts = retrieval.recursive_split(text, 500, 100)
    assert parts and all(len(p) <= 500 for p in parts)
    words = set(text.split())
    assert words == set(w for p in parts for w in p.split())
    assert retrieval.recursive_split("", 500, 100) == []
    assert retrieval.recursive_split("short text", 500, 100) == ["short text"]
    for before, after in zip(parts, parts[1:]):
        shared = max(n for n in range(101) if before.endswith(after[:n]))
        assert shared > 80  # whole words of up to seven characters fill the overlap


def test_recursive_split_prefers_paragraphs_then_lines_then_words():
    # made up for the test: each text has one boundary of the kind that should win
    assert retrieval.recursive_split("aa bb\n\ncc dd ee ff", 12, 2)[0] == "aa bb"
    assert retrieval.recursive_split("aa bb\ncc dd ee ff", 12, 2)[0] == "aa bb"
    assert retrieval.recursive_split("aa bb cc dd ee ff", 12, 2) == ["aa bb cc dd", "d ee ff"]
    assert retrieval.recursive_split("abcdefghij", 4, 1) == ["abcd", "defg", "ghij"]
    assert retrieval.recursive_split(" \n " * 400) == []


def test_recursive_split_runs_over_documents(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = retrieval.rag_recursive_split(spark, base).collect()
    assert rows and all(r["n_chars"] <= 500 for r in rows)


def test_topk_in_several_query_batches_equals_one_batch(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    q, d = retrieval._query_split(spark, base)
    one = sorted(tuple(r) for r in retrieval.topk_search(q, d, 5).collect())
    many = sorted(tuple(r) for r in retrieval.topk_search(q, d, 5, query_block=7, doc_block=40).collect())
    assert one == many


def test_nearest_rows_equal_scoring_every_pair():
    rng = np.random.default_rng(5)
    docs = rng.integers(-1, 3, (5000, 6)).astype(float)  # many equal directions and zero vectors
    docs[7], docs[9], docs[11] = 1e-170, 1e200, docs[7] * 1e-9
    queries = np.vstack([rng.normal(size=(700, 6)), docs[:40], np.zeros((1, 6))])
    found, similarity = retrieval.nearest_rows(queries, docs, 5)
    lengths = np.linalg.norm(docs, axis=1)
    for query, rows, near in zip(queries, found, similarity):
        length = np.linalg.norm(query)
        both = lengths * length
        with np.errstate(all="ignore"):
            every = np.where(both > 0, np.einsum("ij,j->i", docs, query) / np.where(both > 0, both, 1.0), 0.0)
        every[(lengths == 0) & (length == 0)] = 1.0
        best = np.lexsort((np.arange(len(docs)), -np.where(np.isnan(every), np.inf, every)))[:5]
        assert rows.tolist() == best.tolist()
        np.testing.assert_array_equal(near, every[best])
    few, _ = retrieval.nearest_rows(queries[:3], docs[:2], 5)
    assert (np.sort(few, axis=1)[:, :3] == -1).all() and set(few[0]) == {-1, 0, 1}


def test_topk_finds_every_query_among_copies(spark):
    rows = [(i, [1.0, float(i % 3), 0.0]) for i in range(90)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    queries = docs.where("vec_id < 6")
    found = {(r.query_id, r.rank): r.doc_id for r in retrieval.topk_search(queries, docs, 4, query_block=4, doc_block=50).collect()}
    assert found == {(q, rank): q % 3 + 3 * (rank - 1) for q in range(6) for rank in range(1, 5)}


def _sequential_batches(sizes: list[int], budget: int) -> list[int]:
    fill, batch, out = 0, 0, []
    for x in sizes:
        if fill > 0 and fill + x > budget:
            batch, fill = batch + 1, 0
        fill += x
        out.append(batch)
    return out


@pytest.mark.parametrize("budget", [512, 7, 1])
def test_token_budget_batches_match_sequential_fold(spark, budget):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    chunks = sorted((r["chunk_no"], r["text"]) for r in retrieval.rag_chunk_files(spark, base).collect())
    sizes = [max(len(t.split(" ")), 1) for _, t in chunks]
    want = list(zip([c for c, _ in chunks], _sequential_batches(sizes, budget), sizes))
    got = sorted(tuple(r) for r in retrieval.token_budget_batches(spark, base, budget=budget).collect())
    assert got == want


def test_greedy_batches_over_many_partitions(spark):
    from tessera.operators.ordered import greedy_batches

    # made up for the test: sizes around the budget, including rows larger than it
    sizes = [(i, (i * 37) % 23 + 1) for i in range(2000)]
    df = spark.createDataFrame(sizes, "k long, size int")
    got = [r["batch"] for r in greedy_batches(df, ["k"], "size", 20, partitions=16).orderBy("k").collect()]
    assert got == _sequential_batches([s for _, s in sizes], 20)


@pytest.mark.parametrize("budget", [512, 40])
def test_fill_in_middle_prompts_respect_budget(spark, budget):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    files = {fid: body for fid, body in duck(base).sql("SELECT file_id, body FROM source_files WHERE lower(path) LIKE '%.txt' AND body IS NOT NULL").fetchall()}
    rows = retrieval.fill_in_middle_prompt(spark, base, budget=budget).collect()
    assert {r["file_id"] for r in rows} == set(files)
    for r in rows:
        assert r["n_prefix"] + r["n_suffix"] + r["n_extra"] + 4 <= max(budget, 4)
        lines = files[r["file_id"]].split("\n")
        k = len(lines) // 2
        assert r["middle"] == lines[k]
        prefix_words = [w for w in ("\n".join(lines[:k]) + "\n" if k else "").split(" ")] if k else []
        kept = " ".join(prefix_words[len(prefix_words) - r["n_prefix"]:]) if r["n_prefix"] else ""
        assert retrieval.FIM_PREFIX + kept + retrieval.FIM_SUFFIX in r["prompt"]
        assert r["prompt"].endswith(retrieval.FIM_MIDDLE)


def test_rerank_orders_each_query_by_score(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = retrieval.rerank_table(spark, base).collect()
    hits = retrieval.cosine_topk_search(spark, base).collect()
    assert sorted((r["query_id"], r["doc_id"], r["retrieval_rank"]) for r in rows) == sorted((h["query_id"], h["doc_id"], h["rank"]) for h in hits)
    by_query: dict = {}
    for r in rows:
        by_query.setdefault(r["query_id"], []).append(r)
    for group in by_query.values():
        ordered = sorted(group, key=lambda r: (-r["score"], r["doc_id"]))
        assert [r["rerank"] for r in ordered] == list(range(1, len(group) + 1))
        for r in group:
            assert r["model_input"].startswith(retrieval.RERANK_BOS) and retrieval.RERANK_SEP in r["model_input"]
            assert -1e-9 <= r["score"] <= 1 + 1e-9
