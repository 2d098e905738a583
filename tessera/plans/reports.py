"""Reports that join evaluation quality with measured speed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.bench import _runs, run_stats
from tessera.plans.evaluation import kl_divergence_summary, perplexity_eval


def eval_to_bench_join(spark: SparkSession, base: str) -> DataFrame:
    """Perplexity, mean KL divergence and generation speed per evaluated model tag.

    Tags are matched to benchmark model types by containment of the upper-cased
    tag.  The match is resolved between the distinct tags and the distinct model
    types (both bounded by the number of models), then the runs are joined on
    the resolved type with an equi-join.
    """
    ppl = perplexity_eval(spark, base).select("model_tag", "ppl")
    kld = kl_divergence_summary(spark, base).select(F.col("test_tag").alias("model_tag"), "mean_kld")
    stats = run_stats(_runs(spark, base)).filter(F.col("n_prompt") == 0).select("model_type", "avg_ts")
    types = stats.select("model_type").distinct()
    tags = ppl.select("model_tag")
    matches = tags.join(types, F.instr(F.col("model_type"), F.upper(F.col("model_tag"))) > 0)
    speed = stats.join(matches, "model_type").groupBy("model_tag").agg(F.avg("avg_ts").alias("gen_tps"), F.count(F.lit(1)).alias("n_runs"))
    return ppl.join(speed, "model_tag").join(kld, "model_tag", "left").select("model_tag", "ppl", "mean_kld", "gen_tps", "n_runs")


# ------------------------------------------------------------------ reference SQL

def _eval_to_bench_sql() -> str:
    from tessera.plans.bench import RUNS
    from tessera.plans.evaluation import KL_SUMMARY_SQL, PERPLEXITY_SQL

    return f"""
WITH p AS ({PERPLEXITY_SQL}), k AS ({KL_SUMMARY_SQL}),
s AS (SELECT model_type, CASE WHEN len(samples_ns) > 0 THEN list_avg(list_transform(samples_ns, lambda x: 1e9 * (n_prompt + n_gen) / x)) ELSE 0 END AS avg_ts
      FROM {RUNS} WHERE n_prompt = 0),
g AS (SELECT p.model_tag, avg(s.avg_ts) AS gen_tps, count(*) AS n_runs FROM p JOIN s ON contains(s.model_type, upper(p.model_tag)) GROUP BY p.model_tag)
SELECT p.model_tag, p.ppl, k.mean_kld, g.gen_tps, g.n_runs FROM p JOIN g USING (model_tag) LEFT JOIN k ON k.test_tag = p.model_tag
"""


EVAL_TO_BENCH_JOIN_SQL = _eval_to_bench_sql()
