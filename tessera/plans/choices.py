"""Benchmark choice scoring: common prefixes, padding, HellaSwag / Winogrande / multiple-choice scores."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.ordered import running_totals
from tessera.session import ship_package
from tessera.sources.tables import read_table

SAMPLE_SEED = 1


def _choices(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "choice_tokens").dropDuplicates(["task_id", "choice_id"])


def common_prefix_len(a: F.Column, b: F.Column) -> F.Column:
    """Length of the shared leading run of two arrays."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False))),
        F.struct(F.lit(0).alias("n"), F.lit(True).alias("run")),
        lambda acc, eq: F.struct(F.when(acc["run"] & eq, acc["n"] + 1).otherwise(acc["n"]).alias("n"), (acc["run"] & eq).alias("run")),
        lambda acc: acc["n"],
    )


def task_prefix(choices: DataFrame) -> DataFrame:
    """(task_id, prefix_len, n_choices, min_len): prefix shared by every choice of each task.

    Each choice is compared with the task's first choice (lowest choice_id); the
    prefix of the task is the smallest of those common prefixes.  The per-task
    reference row comes from a partial aggregate, so no task is collected whole.
    """
    ref = choices.groupBy("task_id").agg(
        F.min_by("tokens", "choice_id").alias("ref"), F.count(F.lit(1)).cast("int").alias("n_choices"), F.min(F.size("tokens")).cast("int").alias("min_len")
    )
    j = choices.select("task_id", "tokens").join(ref, "task_id")
    lcp = j.select("task_id", "n_choices", "min_len", common_prefix_len(F.col("ref"), F.col("tokens")).alias("lcp"))
    return lcp.groupBy("task_id").agg(F.min("lcp").cast("int").alias("prefix_len"), F.first("n_choices").alias("n_choices"), F.first("min_len").alias("min_len"))


def sequence_common_prefix(spark: SparkSession, base: str) -> DataFrame:
    return task_prefix(_choices(spark, base))


def mean_slice(arr: F.Column, start0: F.Column, stop0: F.Column) -> F.Column:
    """Mean of arr[start0:stop0] (0-based, stop exclusive); null when empty."""
    n = stop0 - start0
    part = F.slice(arr, start0 + 1, F.greatest(n, F.lit(0)))
    return F.when(n > 0, F.aggregate(part, F.lit(0.0).cast("double"), lambda acc, x: acc + x) / n)


def _with_prefix(choices: DataFrame) -> DataFrame:
    return choices.join(task_prefix(choices).select("task_id", "prefix_len", "min_len"), "task_id")


def _argmax_choice(scored: DataFrame, extra: list) -> DataFrame:
    return scored.groupBy("task_id").agg(
        F.max_by("choice_id", F.struct(F.col("score").isNotNull().alias("ok"), F.col("score").alias("s"), (-F.col("choice_id")).alias("c"))).alias("pred"),
        F.max("score").alias("best_score"),
        *extra,
    )


def hellaswag_score(spark: SparkSession, base: str) -> DataFrame:
    c = _with_prefix(_choices(spark, base).filter(F.col("suite") == "hellaswag"))
    scored = c.select("task_id", "choice_id", "gold", mean_slice(F.col("token_logprobs"), F.col("prefix_len"), F.size("token_logprobs")).alias("score"))
    g = _argmax_choice(scored, [F.max("gold").alias("gold")])
    return g.select("task_id", F.col("pred").cast("int"), F.col("gold").cast("int"), (F.col("pred") == F.col("gold")).alias("correct"), "best_score")


def winogrande_score(spark: SparkSession, base: str) -> DataFrame:
    c = _with_prefix(_choices(spark, base).filter(F.col("suite") == "winogrande"))
    ln = F.size("token_logprobs")
    skip = (F.col("min_len") - F.col("prefix_len")) > 3
    start = F.when(skip, F.col("prefix_len") + F.col("choice_len")).otherwise(F.col("prefix_len"))
    c = c.withColumn("start", start)
    last = F.when(ln - F.col("start") > 1, F.lit(1)).otherwise(F.lit(0))
    scored = c.select("task_id", "choice_id", "gold", mean_slice(F.col("token_logprobs"), F.col("start"), ln - last).alias("score"))
    g = scored.groupBy("task_id").agg(
        F.max(F.when(F.col("choice_id") == 0, F.col("score"))).alias("score_0"),
        F.max(F.when(F.col("choice_id") == 1, F.col("score"))).alias("score_1"),
        F.max("gold").alias("gold"),
    )
    pred = F.when(F.coalesce(F.col("score_0") > F.col("score_1"), F.lit(False)), F.lit(0)).otherwise(F.lit(1))
    return g.select("task_id", pred.alias("pred"), F.col("gold").cast("int"), (pred == F.col("gold")).alias("correct"), "score_0", "score_1")


def multiple_choice_score(spark: SparkSession, base: str) -> DataFrame:
    c = _with_prefix(_choices(spark, base).filter(F.col("suite") == "mc"))
    scored = c.select("task_id", "choice_id", "label", mean_slice(F.col("token_logprobs"), F.col("prefix_len"), F.size("token_logprobs")).alias("score"))
    g = scored.groupBy("task_id").agg(
        F.max_by(F.struct("choice_id", "label"), F.struct(F.col("score").isNotNull().alias("ok"), F.col("score").alias("s"), (-F.col("choice_id")).alias("c"))).alias("p"),
        F.count(F.lit(1)).cast("int").alias("n_choices"),
    )
    return g.select("task_id", "n_choices", F.col("p.choice_id").cast("int").alias("pred"), F.coalesce(F.col("p.label") == 1, F.lit(False)).alias("correct"))


def _all_scores(spark: SparkSession, base: str) -> DataFrame:
    h = hellaswag_score(spark, base).select("task_id", F.lit("hellaswag").alias("suite"), "correct")
    w = winogrande_score(spark, base).select("task_id", F.lit("winogrande").alias("suite"), "correct")
    m = multiple_choice_score(spark, base).select("task_id", F.lit("mc").alias("suite"), "correct")
    return h.unionByName(w).unionByName(m)


def choice_accuracy_summary(spark: SparkSession, base: str) -> DataFrame:
    scores = _all_scores(spark, base)
    per = scores.groupBy("suite").agg(F.count(F.lit(1)).alias("n_tasks"), F.avg(F.col("correct").cast("double")).alias("f"))
    choices = _choices(spark, base).join(scores.select("task_id"), "task_id", "left_semi").groupBy("suite").agg(F.count(F.lit(1)).alias("n_choices"))
    j = per.join(choices, "suite")
    return j.select(
        "suite",
        "n_tasks",
        (100 * F.col("f")).alias("accuracy"),
        F.when(F.col("n_tasks") >= 2, 100 * F.sqrt(F.col("f") * (1 - F.col("f")) / (F.col("n_tasks") - 1))).alias("acc_unc"),
        (100.0 * F.col("n_tasks") / F.col("n_choices")).alias("chance"),
    )


def running_accuracy(spark: SparkSession, base: str) -> DataFrame:
    scores = _all_scores(spark, base).withColumn("c", F.col("correct").cast("double"))
    run = running_totals(scores, ["suite"], ["task_id"], ["c"], index_col="k")
    return run.select("suite", "task_id", F.col("k").alias("n_so_far"), (100.0 * F.col("c_cum") / F.col("k")).alias("acc_so_far"))


def task_sample(spark: SparkSession, base: str, n: int = 400, seed: int = SAMPLE_SEED) -> DataFrame:
    """Seeded sample of n tasks per suite without replacement (order key md5('task_id|seed')).

    ``row_number() <= n`` is planned as a window group limit: each partition keeps
    its own best n per suite before the shuffle.
    """
    from pyspark.sql.window import Window

    tasks = _choices(spark, base).select("suite", "task_id").distinct()
    key = F.md5(F.concat_ws("|", F.col("task_id").cast("string"), F.lit(str(seed))))
    w = Window.partitionBy("suite").orderBy(key, F.col("task_id"))
    return tasks.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= n).select("suite", "task_id")


def token_pad_truncate(spark: SparkSession, base: str, max_len: int = 32, pad: int = -1) -> DataFrame:
    c = _choices(spark, base).select("task_id", "choice_id", "tokens", F.slice("tokens", 1, max_len).alias("seq"))
    lens = c.groupBy("task_id").agg(F.max(F.size("seq")).alias("L"))
    j = c.join(lens, "task_id")
    fill = F.col("L") - F.size("seq")
    return j.select(
        "task_id",
        "choice_id",
        F.concat("seq", F.array_repeat(F.lit(pad), fill)).alias("padded"),
        F.concat(F.array_repeat(F.lit(1), F.size("seq")), F.array_repeat(F.lit(0), fill)).alias("attention"),
        (F.size("tokens") > max_len).alias("truncated"),
    )


def longest_run(a: np.ndarray, b: np.ndarray) -> int:
    """Longest contiguous run of tokens present in both sequences (0 if none)."""
    if len(a) == 0 or len(b) == 0:
        return 0
    eq = a[:, None] == b[None, :]
    prev = np.zeros(len(b) + 1, dtype=np.int32)
    best = 0
    for i in range(len(a)):
        cur = np.zeros_like(prev)
        cur[1:] = np.where(eq[i], prev[:-1] + 1, 0)
        best = max(best, int(cur.max()))
        prev = cur
    return best


@F.pandas_udf(T.IntegerType())
def _run_len(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([longest_run(np.asarray(x if x is not None else [], dtype=np.int64), np.asarray(y if y is not None else [], dtype=np.int64)) for x, y in zip(a, b)], dtype="int32")


def longest_common_run(spark: SparkSession, base: str) -> DataFrame:
    """Longest common contiguous token run for every ordered pair of choices (a < b) of a task."""
    ship_package(spark)
    c = _choices(spark, base).select("task_id", "choice_id", "tokens")
    a = c.select("task_id", F.col("choice_id").alias("choice_a"), F.col("tokens").alias("ta"))
    b = c.select("task_id", F.col("choice_id").alias("choice_b"), F.col("tokens").alias("tb"))
    pairs = a.join(b, "task_id").filter(F.col("choice_a") < F.col("choice_b"))
    out = pairs.select("task_id", "choice_a", "choice_b", _run_len("ta", "tb").alias("run_len"), F.size("tb").alias("lb"))
    return out.select("task_id", "choice_a", "choice_b", "run_len", F.when(F.col("lb") > 0, F.col("run_len") / F.col("lb")).alias("similarity"))


# ------------------------------------------------------------------ reference SQL

CHOICES = "(SELECT DISTINCT ON (task_id, choice_id) * FROM choice_tokens)"

PREFIX_SQL = f"""
WITH c AS {CHOICES},
t AS (SELECT task_id, count(*) AS n_choices, min(len(tokens)) AS min_len FROM c GROUP BY task_id),
p AS (SELECT c.task_id, i, count(DISTINCT c.tokens[i]) AS nd, count(*) AS nh FROM c, LATERAL (SELECT unnest(range(1, len(c.tokens) + 1)) AS i) GROUP BY ALL),
f AS (SELECT p.task_id, min(p.i) AS bad FROM p JOIN t USING (task_id) WHERE p.nd > 1 OR p.nh < t.n_choices GROUP BY p.task_id)
SELECT task_id, CAST(coalesce(f.bad - 1, t.min_len) AS INTEGER) AS prefix_len, CAST(n_choices AS INTEGER) AS n_choices, CAST(min_len AS INTEGER) AS min_len
FROM t LEFT JOIN f USING (task_id)
"""

SEQUENCE_COMMON_PREFIX_SQL = PREFIX_SQL


def _mean_sql(start: str, stop: str) -> str:
    return f"CASE WHEN ({stop}) - ({start}) > 0 THEN list_sum(token_logprobs[({start}) + 1 : ({stop})]) / (({stop}) - ({start})) END"


HELLASWAG_SCORE_SQL = f"""
WITH c AS (SELECT * FROM {CHOICES} JOIN ({PREFIX_SQL}) USING (task_id) WHERE suite = 'hellaswag'),
s AS (SELECT task_id, choice_id, gold, {_mean_sql('prefix_len', 'len(token_logprobs)')} AS score FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY score IS NULL, score DESC, choice_id) AS rn FROM s)
SELECT task_id, CAST(max(CASE WHEN rn = 1 THEN choice_id END) AS INTEGER) AS pred, CAST(max(gold) AS INTEGER) AS gold,
       max(CASE WHEN rn = 1 THEN choice_id END) = max(gold) AS correct, max(score) AS best_score
FROM r GROUP BY task_id
"""

WINOGRANDE_SCORE_SQL = f"""
WITH c AS (SELECT *, CASE WHEN min_len - prefix_len > 3 THEN prefix_len + choice_len ELSE prefix_len END AS st
           FROM {CHOICES} JOIN ({PREFIX_SQL}) USING (task_id) WHERE suite = 'winogrande'),
s AS (SELECT task_id, choice_id, gold,
             {_mean_sql('st', 'len(token_logprobs) - CASE WHEN len(token_logprobs) - st > 1 THEN 1 ELSE 0 END')} AS score FROM c),
g AS (SELECT task_id, max(CASE WHEN choice_id = 0 THEN score END) AS score_0, max(CASE WHEN choice_id = 1 THEN score END) AS score_1, max(gold) AS gold FROM s GROUP BY task_id)
SELECT task_id, CASE WHEN coalesce(score_0 > score_1, false) THEN 0 ELSE 1 END AS pred, CAST(gold AS INTEGER) AS gold,
       (CASE WHEN coalesce(score_0 > score_1, false) THEN 0 ELSE 1 END) = gold AS correct, score_0, score_1
FROM g
"""

MULTIPLE_CHOICE_SCORE_SQL = f"""
WITH c AS (SELECT * FROM {CHOICES} JOIN ({PREFIX_SQL}) USING (task_id) WHERE suite = 'mc'),
s AS (SELECT task_id, choice_id, label, {_mean_sql('prefix_len', 'len(token_logprobs)')} AS score FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY score IS NULL, score DESC, choice_id) AS rn, count(*) OVER (PARTITION BY task_id) AS n FROM s)
SELECT task_id, CAST(n AS INTEGER) AS n_choices, CAST(choice_id AS INTEGER) AS pred, coalesce(label = 1, false) AS correct FROM r WHERE rn = 1
"""

ALL_SCORES_SQL = f"""
SELECT task_id, 'hellaswag' AS suite, correct FROM ({HELLASWAG_SCORE_SQL})
UNION ALL SELECT task_id, 'winogrande', correct FROM ({WINOGRANDE_SCORE_SQL})
UNION ALL SELECT task_id, 'mc', correct FROM ({MULTIPLE_CHOICE_SCORE_SQL})
"""

CHOICE_ACCURACY_SUMMARY_SQL = f"""
WITH s AS ({ALL_SCORES_SQL}),
p AS (SELECT suite, count(*) AS n_tasks, avg(CASE WHEN correct THEN 1.0 ELSE 0.0 END) AS f FROM s GROUP BY suite),
c AS (SELECT suite, count(*) AS n_choices FROM {CHOICES} WHERE task_id IN (SELECT task_id FROM s) GROUP BY suite)
SELECT suite, n_tasks, 100 * f AS accuracy, CASE WHEN n_tasks >= 2 THEN 100 * sqrt(f * (1 - f) / (n_tasks - 1)) END AS acc_unc,
       100.0 * n_tasks / n_choices AS chance
FROM p JOIN c USING (suite)
"""

RUNNING_ACCURACY_SQL = f"""
SELECT suite, task_id, row_number() OVER w AS n_so_far,
       100.0 * sum(CASE WHEN correct THEN 1 ELSE 0 END) OVER w / row_number() OVER w AS acc_so_far
FROM ({ALL_SCORES_SQL}) WINDOW w AS (PARTITION BY suite ORDER BY task_id ROWS UNBOUNDED PRECEDING)
"""

TASK_SAMPLE_SQL = f"""
SELECT suite, task_id FROM (
  SELECT suite, task_id, row_number() OVER (PARTITION BY suite ORDER BY md5(CAST(task_id AS VARCHAR) || '|1'), task_id) AS rn
  FROM (SELECT DISTINCT suite, task_id FROM {CHOICES})) WHERE rn <= 400
"""

TOKEN_PAD_TRUNCATE_SQL = f"""
WITH c AS (SELECT task_id, choice_id, tokens, tokens[1:32] AS seq FROM {CHOICES}),
l AS (SELECT task_id, max(len(seq)) AS L FROM c GROUP BY task_id)
SELECT task_id, choice_id,
       list_concat(seq, list_transform(range(L - len(seq)), lambda x: -1)) AS padded,
       list_concat(list_transform(range(len(seq)), lambda x: 1), list_transform(range(L - len(seq)), lambda x: 0)) AS attention,
       len(tokens) > 32 AS truncated
FROM c JOIN l USING (task_id)
"""
