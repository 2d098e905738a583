"""Operators over logged logit rows: scoring, divergence and candidate filters.

Input rows are (model_tag, chunk, pos, token, logits array<float>).  Every
operator is row-local (HOF expressions inside whole-stage codegen) except the
base/test join of the divergence and the per-chunk history window of the
penalties, which are keyed by (chunk, pos) and (model_tag, chunk).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions import arrays as A

ROW_KEY = ["model_tag", "chunk", "pos"]


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per (model_tag, chunk, pos); repeated rows are identical copies.

    Compute what is needed from the logits first: a row of a real vocabulary is large, its results are small.
    """
    return df.dropDuplicates(ROW_KEY)


def scored_window(df: DataFrame, n_ctx: int = 128) -> DataFrame:
    """Keep the scored half of each context window: n_ctx/2 <= pos <= n_ctx-2."""
    first = n_ctx // 2
    return df.filter((F.col("pos") >= first) & (F.col("pos") <= n_ctx - 2))


def token_nll(df: DataFrame) -> DataFrame:
    """(model_tag, chunk, pos, nll) of every position, once."""
    return distinct_rows(df.select(*ROW_KEY, (-A.token_log_prob("logits", "token")).alias("nll")))


def perplexity(df: DataFrame, n_ctx: int = 128) -> DataFrame:
    """Per model: scored tokens, exp(mean nll) and its uncertainty."""
    scored = token_nll(scored_window(df, n_ctx))
    agg = scored.groupBy("model_tag").agg(
        F.count(F.lit(1)).alias("n_tokens"),
        F.avg("nll").alias("m"),
        F.avg(F.col("nll") * F.col("nll")).alias("m2"),
    )
    ppl = F.exp(F.col("m"))
    return agg.select(
        "model_tag",
        "n_tokens",
        ppl.alias("ppl"),
        F.when(F.col("n_tokens") >= 2, ppl * F.sqrt(F.greatest(F.col("m2") - F.col("m") * F.col("m"), F.lit(0.0)) / (F.col("n_tokens") - 1))).alias("ppl_unc"),
    )


def kl_rows(df: DataFrame, base_tag: str = "f16", n_ctx: int = 128, floor: float = -16.0) -> DataFrame:
    """Per-position KL divergence of every test model against the base model.

    Joins base and test rows on (chunk, pos).  The scored rows are laid out by that key
    once, which also serves to drop repeated rows, so every logit row moves a single time.
    """
    rows = distinct_rows(scored_window(df, n_ctx).repartition("chunk", "pos"))
    base = rows.filter(F.col("model_tag") == base_tag).select("chunk", "pos", "token", F.col("logits").alias("lb"))
    test = rows.filter(F.col("model_tag") != base_tag).select(F.col("model_tag").alias("test_tag"), "chunk", "pos", F.col("logits").alias("lt"))
    j = test.join(base, ["chunk", "pos"])
    j = j.select(
        "test_tag",
        "chunk",
        "pos",
        "token",
        A.log_softmax("lb").alias("pb"),
        A.log_softmax("lt").alias("pt"),
        A.argmax("lb").alias("ab"),
        A.argmax("lt").alias("at"),
    )
    kld = F.aggregate(
        F.zip_with("pb", "pt", lambda b, t: F.when(b > F.lit(floor), F.exp(b) * (b - t)).otherwise(F.lit(0.0))),
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + x,
    )
    lpb = F.element_at("pb", F.col("token") + 1)
    lpt = F.element_at("pt", F.col("token") + 1)
    return j.select(
        "test_tag",
        "chunk",
        "pos",
        kld.alias("kld"),
        (F.col("ab") == F.col("at")).alias("same_top"),
        (F.exp(lpt) - F.exp(lpb)).alias("dp"),
        (-lpb).alias("nll_base"),
        (-lpt).alias("nll_test"),
    )


def kl_summary(tokens: DataFrame) -> DataFrame:
    g = tokens.groupBy("test_tag").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("nll_base").alias("mb"),
        F.avg("nll_test").alias("mt"),
        F.avg(F.col("nll_test") - F.col("nll_base")).alias("ln_ratio"),
        F.avg("kld").alias("mean_kld"),
        F.stddev_pop("kld").alias("sd_kld"),
        F.avg("dp").alias("mean_dp"),
        F.avg(F.col("dp") * F.col("dp")).alias("m2_dp"),
        F.avg(F.col("same_top").cast("double")).alias("f"),
    )
    n1 = F.col("n") - 1
    return g.select(
        "test_tag",
        "n",
        F.exp("mb").alias("ppl_base"),
        F.exp("mt").alias("ppl_test"),
        "ln_ratio",
        "mean_kld",
        F.when(F.col("n") >= 2, F.col("sd_kld") / F.sqrt(n1)).alias("kld_unc"),
        "mean_dp",
        F.sqrt("m2_dp").alias("rms_dp"),
        (F.col("f") * 100).alias("same_top_pct"),
        F.when(F.col("n") >= 2, 100 * F.sqrt(F.col("f") * (1 - F.col("f")) / n1)).alias("same_top_unc"),
    )


# ---------------------------------------------------------------- candidate filters


def top_k(cands: Column, k: int) -> Column:
    """The k best candidates by logit (ties by smaller id); k <= 0 keeps all."""
    ordered = A.sort_by_logit(cands)
    return ordered if k <= 0 else F.slice(ordered, 1, k)


def top_p(cands_with_p: Column, p: float, min_keep: int = 1) -> Column:
    """Smallest most-likely prefix with cumulative p >= P and at least min_keep entries.

    Input must already be ordered by p descending with a ``p`` field.
    """
    if p >= 1.0:
        return cands_with_p
    m = A.prefix_count_reaching(F.transform(cands_with_p, lambda c: c["p"]), p, strict=False)
    keep = F.greatest(F.coalesce(m, F.size(cands_with_p)), F.lit(max(min_keep, 1)))
    return F.slice(cands_with_p, 1, keep)


def min_p(cands_sorted: Column, p: float, min_keep: int = 1) -> Column:
    """Candidates with logit >= max logit + ln p; at least the min_keep best.

    Input ordered by logit descending.
    """
    mx = F.aggregate(cands_sorted, F.lit(-math.inf), lambda acc, c: F.greatest(acc, c["logit"]))
    kept = A.let(mx, lambda m: F.filter(cands_sorted, lambda c: c["logit"] >= m + F.lit(math.log(p))))
    return A.let(kept, lambda k: F.when(F.size(k) >= min_keep, k).otherwise(F.slice(cands_sorted, 1, min_keep)))


def explode_kept(df: DataFrame, keys: list[str], arr: str, with_rank: bool = False) -> DataFrame:
    """One row for each kept candidate; repeated rows count once.

    Only the survivors' ids and probabilities are shuffled, never whole logit rows.
    """
    kept = df.select(*keys, F.transform(arr, lambda c: c["id"]).alias("_ids"), F.transform(arr, lambda c: c["p"]).alias("_ps")).dropDuplicates(keys)
    exploded = kept.select(*keys, F.posexplode(F.arrays_zip("_ids", "_ps")).alias("_r", "_c"))
    rank = [(F.col("_r") + 1).cast("int").alias("rank")] if with_rank else []
    return exploded.select(*keys, F.col("_c._ids").alias("id"), *rank, F.col("_c._ps").alias("p"))


def history_window(df: DataFrame, span: int) -> DataFrame:
    """Tokens of the same (model_tag, chunk) at positions pos-span .. pos-1, as an array."""
    w = Window.partitionBy("model_tag", "chunk").orderBy("pos").rangeBetween(-span, -1)
    return df.withColumn("history", F.collect_list("token").over(w))


def penalised(logits: Column, history: Column, repeat: float, freq: float, present: float) -> Column:
    """Repeat / frequency / presence penalties from a history of token ids."""
    return F.transform(
        logits,
        lambda x, i: F.when(
            F.size(F.filter(history, lambda t: t == i)) > 0,
            F.when(x.cast("double") <= 0, x.cast("double") * F.lit(repeat)).otherwise(x.cast("double") / F.lit(repeat))
            - F.size(F.filter(history, lambda t: t == i)).cast("double") * F.lit(freq)
            - F.lit(present),
        ).otherwise(x.cast("double")),
    )


def hash_unit(*cols: Column, seed: int) -> Column:
    """Deterministic uniform value in [0, 1) from the given columns and a seed."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 52)).cast("double") / F.lit(float(1 << 52))
