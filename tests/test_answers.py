"""Answer prompts, infill candidates, kept logs and rendered tables against plain expectations."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.infill import infill_survivors, join_continuations
from tessera.plans import answers, bench, evaluation

TURNS = "conv_id long, turn int, sender string, value string, sent_at timestamp"


def test_prompts_hold_history_question_and_nearest_chunks(spark):
    # made up for the test: conversations with a follow-up question, without any question, and with a null text
    turns = spark.createDataFrame([
        (1, 0, "human", "where do otters sleep", None), (1, 1, "gpt", "otters sleep in rivers", None), (1, 2, "human", "and what about them in winter", None), (1, 3, "gpt", "not yet known", None),
        (2, 0, "gpt", "welcome", None),
        (3, 0, "human", "granite quarry", None), (3, 1, "human", None, None),
    ], TURNS)
    chunks = spark.createDataFrame([(0, "granite comes from a quarry"), (1, "otters sleep afloat in winter"), (2, "bread needs yeast"), (3, None)], "id long, text string")
    found = {r.conv_id: r for r in answers.answer_prompts(turns, chunks.where("text is not null"), k=1).collect()}
    assert set(found) == {1, 3} and all(r.n_context == 1 for r in found.values())
    assert found[1].prompt == (
        "The conversation so far:\nuser: where do otters sleep\nassistant: otters sleep in rivers\n\n"
        "Answer the question based only on the following context:\notters sleep afloat in winter\n\nQuestion: and what about them in winter\n"
    )
    assert found[3].prompt == "Answer the question based only on the following context:\ngranite comes from a quarry\n\nQuestion: granite quarry\n"


def test_continuations_count_together():
    # "re" begins "return" and "ret"; the likeliest of them takes all
    assert join_continuations(np.array([0.4, 0.3, 0.2, 0.1]), ["return", "x", "re", "ret"]) == pytest.approx([0.7, 0.3, 0, 0])
    assert join_continuations(np.array([0.5, 0.5]), ["", "a"]) == pytest.approx([0.5, 0.5])


def test_infill_rules():
    pieces = {1: "a", 2: "ab", 3: "c", 4: "d"}
    keep = lambda ids, p: dict(zip(*(x.tolist() for x in infill_survivors(np.array(ids), np.array(p), pieces, [0, 9]))))
    assert keep([1, 3, 0], [0.5, 0.3, 0.2]) == {0: 1.0}  # ends are likely
    assert keep([1, 3, 2, 0], [0.5, 0.3, 0.19, 0.01]) == pytest.approx({1: 0.69 / 0.7, 0: 0.01 / 0.7})  # 0.3 is less than a third
    assert keep([1, 3, 4], [0.19, 0.19, 0.19]) == {0: 1.0}  # no text token is likely enough


def test_infill_filter_on_rows(spark):
    random.seed(3)
    rows = [("m", 0, pos, 0, [random.gauss(0, 3) for _ in range(6)]) for pos in range(40)]
    logits = spark.createDataFrame(rows + rows[:5], "model_tag string, chunk long, pos int, token int, logits array<float>")
    pieces = [None, "a", "ab", "b", "abc", "c"]
    found: dict[int, dict[int, float]] = {}
    for r in evaluation.infill_filter(logits, spark.createDataFrame(list(enumerate(pieces)), "id int, piece string"), top_p=1.0).collect():
        assert r.id not in found.setdefault(r.pos, {})
        found[r.pos][r.id] = r.p
    for _, _, pos, _, x in rows:
        p = np.exp(np.array(x, dtype=np.float32).astype(float))
        order = np.argsort(-p)
        ids, kept = infill_survivors(order, (p / p.sum())[order], dict(enumerate(pieces)), [0])
        assert found[pos] == pytest.approx(dict(zip(ids.tolist(), kept.tolist())))
    assert any(len(f) > 1 for f in found.values()) and any(set(f) == {0} for f in found.values())


@pytest.fixture(scope="module")
def unsampled_base(spark, tmp_path_factory) -> str:
    """Tables made up for the test: two builds with equal settings, where the older one's run has no samples."""
    given, base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), str(tmp_path_factory.mktemp("unsampled"))
    run = spark.read.parquet(f"{given}/bench_results.parquet").where("n_prompt > 0 and n_gen = 0").limit(1).fillna("").fillna(0).fillna(False)
    old = {"run_id": F.lit(1), "build_commit": F.lit("aaaaaaa"), "build_number": F.lit(1), "samples_ns": F.array()}
    new = {"run_id": F.lit(2), "build_commit": F.lit("bbbbbbb"), "build_number": F.lit(2), "samples_ns": F.array(F.lit(1_000_000_000))}
    kinds = dict(run.dtypes)
    made = [run.withColumns({c: v.cast(kinds[c]) for c, v in x.items()}) for x in (old, new)]
    made[0].unionByName(made[1]).write.parquet(f"{base}/bench_results.parquet")
    commits = spark.read.parquet(f"{given}/commits.parquet")
    links = spark.createDataFrame([("a" * 40, None), ("b" * 40, "a" * 40)], "commit_hash string, parent_hash string")
    rest = commits.drop("commit_hash", "parent_hash").limit(1)
    links.crossJoin(rest).select(commits.columns).write.parquet(f"{base}/commits.parquet")
    return base


def test_builds_compare_without_samples(spark, unsampled_base):
    row = bench.bench_compare_builds(spark, unsampled_base).first()
    assert row.ts_base == 0 and row.ts_compare > 0 and row.speedup is None


def test_report_leaves_an_unknown_speedup_empty(spark, unsampled_base):
    lines = [r.line for r in bench.bench_report_render(spark, unsampled_base).orderBy("line_no").collect()]
    assert len(lines) == 3 and lines[2].split("|")[-4].strip() == "0.00" and lines[2].split("|")[-2].strip() == ""


def test_markdown_lines(spark):
    rows = spark.createDataFrame([("b", 10), ("a", None), ("b", 10)], "name string, n int")
    lines = [r.line for r in bench.to_markdown(rows, ["name", "n"], ["name"]).orderBy("line_no").collect()]
    assert lines == ["| name | n   |", "| ---- | --- |", "| a    |     |", "| b    | 10  |", "| b    | 10  |"]


def test_markdown_lines_are_numbered_over_many_ranges(spark):
    names = [f"n{i:03}" for i in range(300)]
    rows = spark.createDataFrame([(n,) for n in reversed(names)], "name string").repartition(5)
    lines = bench.to_markdown(rows, ["name"], ["name"]).orderBy("line_no").collect()
    assert [r.line_no for r in lines] == list(range(1, 303))
    assert [r.line for r in lines[2:]] == [f"| {n} |" for n in names]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_kept_log_gives_the_same_divergence(spark, folder, tmp_path):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    exact = {r.test_tag: r for r in evaluation.kl_divergence_summary(spark, base).collect()}
    kept = {r.test_tag: r for r in evaluation.stored_log_divergence(spark, base, str(tmp_path)).collect()}
    assert exact and set(kept) == set(exact)
    for tag, row in exact.items():
        assert kept[tag].n == row.n and kept[tag].mean_kld == pytest.approx(row.mean_kld, abs=1e-4)
        assert kept[tag].ppl_base == pytest.approx(row.ppl_base, rel=1e-3) and kept[tag].ppl_test == pytest.approx(row.ppl_test, rel=1e-9)
