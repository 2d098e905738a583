"""N-gram tables: exact counts for any token, and what their shuffles carry."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tessera.operators import requests as R

# Made up for the test: null and empty tokens, halves of a character, and the control characters that n-gram texts use.
STREAMS = [
    (1, [b"a", None, b"", b"x\x1fy", b"\x1e", None, b"a", None, b""]),
    (2, [b"\xe4\xbd", b"\xa0", b"b\x1e", "é".encode(), b"\xf0", b"\x1f", b"a", None, b""]),
    (3, [b"a"]),
    (4, []),
    (5, [b"", b"", b"", b""]),
]


def streams(spark):
    return spark.createDataFrame(STREAMS, "req_id long, pieces array<binary>").withColumn("pieces", F.col("pieces").cast("array<string>"))


def counted(table) -> Counter:
    rows = table.select("n", F.col("ngram").cast("array<binary>"), F.col("next").cast("binary"), "cnt").collect()
    plain = lambda x: None if x is None else bytes(x)
    found = [((n, tuple(map(plain, ngram)), plain(token)), count) for n, ngram, token, count in rows]
    assert len(found) == len(dict(found))
    return Counter(dict(found))


EXPECTED = Counter((n, tuple(p[i - n : i]), p[i]) for _, p in STREAMS for n in range(1, 5) for i in range(n, len(p)))


def shuffles(table) -> list[str]:
    plan = table._jdf.queryExecution().executedPlan().toString()
    return [line.split("Exchange ")[1] for line in plan.splitlines() if "Exchange " in line]


def test_ngram_table_counts_any_token_exactly(spark):
    assert counted(R.ngram_table(streams(spark))) == EXPECTED
    assert counted(R.ngram_table(streams(spark), 2, 2)) == Counter({k: c for k, c in EXPECTED.items() if k[0] == 2})


def test_ngram_table_shuffles_texts_instead_of_arrays(spark):
    (shuffle,) = shuffles(R.ngram_table(streams(spark)))
    assert shuffle.startswith("hashpartitioning(text#")


def test_merged_tables_equal_the_table_of_all_streams(spark):
    odd, even = (R.ngram_table(streams(spark).where(F.col("req_id") % 2 == k)) for k in (1, 0))
    assert counted(R.merge_ngram_tables(odd, even)) == EXPECTED
    assert counted(R.merge_ngram_tables(even.drop("text"), odd)) == EXPECTED  # as a stored table comes back
    assert len(shuffles(R.merge_ngram_tables(odd, even))) == 2  # those of the two tables


def test_static_predictions_shuffle_each_candidate_once(spark):
    # made up for the test: a tie, a tie with an unknown token, and a key that only an unknown token follows
    rows = [(["a", "b"], "d", 2), (["a", "b"], "c", 2), (["a", "c"], None, 3), (["a", "c"], "x", 3), (["a", None], None, 1), (["b", "b"], "y", 1), (["b", "b"], "z", 4)]
    table = spark.createDataFrame([(2, *r) for r in rows] + [(1, ["a"], "b", 9)], "n int, ngram array<string>, next string, cnt long")
    found = R.static_predictions(table)
    assert {(*r.ngram, r.best, r.max_cnt, r.total, r.accepted) for r in found.collect()} == {
        ("a", "b", "c", 2, 4, True), ("a", "c", "x", 3, 6, True), ("a", None, None, 1, 1, False), ("b", "b", "z", 4, 5, True)
    }
    assert "min_by(" not in found._jdf.queryExecution().executedPlan().toString()  # it carries the token beside its rank
