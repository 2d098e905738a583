"""Catalogue jobs against reference SQL, and the shard check against broken plans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tessera.operators.ordered import greedy_cuts
from tessera.plans import tensors
from tessera.sources.tables import read_table
from tests.oracle import assert_same, duck

CASES = [
    (tensors.tensor_pattern_filter, tensors.TENSOR_PATTERN_FILTER_SQL),
    (tensors.tensor_catalog_report, tensors.TENSOR_CATALOG_REPORT_SQL),
    (tensors.shard_plan, tensors.SHARD_PLAN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, base), duck(base), sql, rel=1e-9, absol=1e-9)


def test_small_budget_gives_many_shards(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    cat = read_table(spark, base, "tensor_catalog")
    plan = tensors.shard_plan(spark, base, budget=50_000_000)
    rows = plan.collect()
    assert len(rows) == cat.count()
    assert max(r["shard"] for r in rows) > 2
    for r in rows:
        assert r["shard_bytes"] <= 50_000_000 or r["shard_tensors"] == 1


def test_shard_check_flags_missing_and_foreign_tensors(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    cat = read_table(spark, base, "tensor_catalog")
    plan = tensors.shard_plan(spark, base, budget=200_000_000)
    assert all(r["ok"] for r in tensors.check_shards(plan, cat).collect())
    dropped = plan.filter(F.col("tensor_name") != "output.weight")
    assert not any(r["ok"] for r in tensors.check_shards(dropped, cat).collect())
    # made up for the test: a tensor name that is not in the catalogue
    foreign = plan.unionByName(plan.limit(1).withColumn("tensor_name", F.lit("blk.999.unknown.weight")))
    flags = {r["shard"]: r["ok"] for r in tensors.check_shards(foreign, cat).collect()}
    assert False in flags.values()


def test_type_policy_rules(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = {r["tensor_name"]: r for r in tensors.tensor_type_policy(spark, base).collect()}
    n_layer = max(r["layer"] for r in rows.values() if r["layer"] is not None) + 1
    if "output.weight" in rows:
        assert rows["output.weight"]["target_type"] == "q6_K"
    for name, r in rows.items():
        if r["role"] == "ffn_down.weight":
            i = r["layer"]
            more = i < n_layer // 8 or i >= (n_layer * 7) // 8 or (i - n_layer // 8) % 3 == 2
            assert r["target_type"] == ("q6_K" if more else "q4_K"), name


@pytest.mark.parametrize("budget", [1, 7, 40, 10_000])
def test_cuts_equal_a_plain_loop(spark, budget):
    # made up for the test: sizes with zeros and some over the small budgets
    sizes = [(i * 37) % 11 if i % 13 else 0 for i in range(300)] + [50, 0, 0, 3]
    expected, cut, used, held = [], 1, 0, 0
    for size in sizes:
        if held and used + size > budget:
            cut, used, held = cut + 1, 0, 0
        expected.append(cut)
        used, held = used + size, held + 1
    rows = spark.createDataFrame(list(enumerate(sizes)), "i int, size long")
    assert [r.cut for r in greedy_cuts(rows, ["i"], "size", budget).orderBy("i").collect()] == expected


def test_no_tensors_no_shards(spark):
    nothing = spark.createDataFrame([], "tensor_name string, data_offset long, n_bytes long")
    assert tensors.shard_assign(nothing).count() == 0


def test_names_in_words(spark):
    names = ["blk.7.ffn_up.weight", "output.weight", "blk.0.attn_q.bias", "my_part.scale", None]
    rows = spark.createDataFrame([(n,) for n in names], "n string").select(tensors.name_in_words(F.col("n"))).collect()
    assert [r[0] for r in rows] == ['Block 7 Feed-Forward Network "Up" Weight', "Output Weight", "Block 0 Attention Query Bias", "My_part Scale", None]
