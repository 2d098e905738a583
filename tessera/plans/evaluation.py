"""Evaluation statistics over logged logits (perplexity, KL divergence, token probabilities)."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import arrays as A
from tessera.operators import logits as L
from tessera.operators.infill import infill_candidates
from tessera.operators.ordered import exact_percentiles, running_totals
from tessera.session import new_folder, ship_package
from tessera.sources.tables import read_table

PPL_LIMIT = 20.0


class QualityGateError(RuntimeError):
    """Raised when a model's perplexity is above the allowed limit."""


def _logits(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "logit_log")


# ------------------------------------------------------------------ perplexity


def perplexity_eval(spark: SparkSession, base: str, n_ctx: int = 128, gate: bool = False, limit: float = PPL_LIMIT) -> DataFrame:
    """Perplexity and its uncertainty per model over the second half of each window.

    With ``gate`` on, the job fails when any model's perplexity exceeds ``limit``.
    """
    res = L.perplexity(_logits(spark, base), n_ctx)
    if gate:
        check_gate(res, limit)
    return res


def check_gate(ppl: DataFrame, limit: float = PPL_LIMIT) -> None:
    bad = [r["model_tag"] for r in ppl.filter(F.col("ppl") > limit).select("model_tag").collect()]
    if bad:
        raise QualityGateError(f"perplexity above {limit} for: {', '.join(sorted(bad))}")


def quality_gate(spark: SparkSession, base: str, limit: float = PPL_LIMIT) -> DataFrame:
    """Pass or fail per model by the perplexity limit."""
    ppl = L.perplexity(_logits(spark, base))
    return ppl.select("model_tag", "ppl", (F.col("ppl") <= limit).alias("passed"))


def run_quality_gate(spark: SparkSession, base: str, limit: float = PPL_LIMIT) -> DataFrame:
    """The gate as a job step: returns the table, raises when any model fails."""
    res = quality_gate(spark, base, limit)
    if res.filter(~F.col("passed")).limit(1).count():
        raise QualityGateError("at least one model is above the perplexity limit")
    return res


def running_perplexity(spark: SparkSession, base: str, n_ctx: int = 128) -> DataFrame:
    """Perplexity after each chunk, in chunk order, per model."""
    scored = L.token_nll(L.scored_window(_logits(spark, base), n_ctx))
    per_chunk = scored.groupBy("model_tag", "chunk").agg(F.count(F.lit(1)).alias("n"), F.sum("nll").alias("s"))
    run = running_totals(per_chunk, ["model_tag"], ["chunk"], ["n", "s"], index_col="k")
    return run.select(
        "model_tag",
        "chunk",
        F.col("k").cast("int").alias("n_chunks_so_far"),
        F.col("n_cum").cast("long").alias("n_tokens_so_far"),
        F.exp(F.col("s_cum") / F.col("n_cum")).alias("ppl_so_far"),
    )


def strided_perplexity(spark: SparkSession, base: str, n_ctx: int = 64, stride: int = 32) -> DataFrame:
    """Perplexity over overlapping windows, scoring only the last ``stride`` positions of each.

    Each chunk of a model is one token sequence.  Windows start at k*stride while the
    window fits; window k scores positions [k*stride + n_ctx - stride, k*stride + n_ctx).
    """
    rows = L.token_nll(_logits(spark, base))
    lens = rows.groupBy("model_tag", "chunk").agg((F.max("pos") + 1).alias("len"))
    with_len = rows.join(lens, ["model_tag", "chunk"])
    # a position is scored by window k when k*stride + n_ctx - stride <= pos < k*stride + n_ctx
    # and the window fits inside the sequence: k*stride + n_ctx <= len
    k = F.floor((F.col("pos") - (n_ctx - stride)) / stride)
    scored = with_len.filter((F.col("pos") >= n_ctx - stride) & (k * stride + n_ctx <= F.col("len")))
    return scored.groupBy("model_tag").agg(
        F.countDistinct("chunk").alias("n_sequences"),
        F.count(F.lit(1)).alias("n_scored"),
        F.exp(F.avg("nll")).alias("ppl"),
    )


# ------------------------------------------------------------------ KL divergence


def kl_divergence_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Per-token KL divergence, same-top flag and probability shift of test models vs f16."""
    return L.kl_rows(_logits(spark, base))


def kl_divergence_summary(spark: SparkSession, base: str) -> DataFrame:
    return L.kl_summary(L.kl_rows(_logits(spark, base)))


KLD_QUANTILES = [99.9, 99.0, 90.0, 50.0, 10.0, 5.0, 1.0]
DP_QUANTILES = [99.9, 99.0, 95.0, 90.0, 75.0, 50.0, 25.0, 10.0, 5.0, 1.0, 0.1]


def _stat_name(prefix: str, q: float) -> str:
    return f"{prefix}_p{q:g}"


def kl_percentiles(spark: SparkSession, base: str, min_rows: int = 100) -> DataFrame:
    """Percentile table of KL divergence and probability shift per test model (n >= 100).

    Both measures are unpivoted into one (test_tag, measure, value) table so a
    single global ordering pass serves every percentile, maximum and minimum.
    """
    tokens = L.kl_rows(_logits(spark, base))
    long = tokens.select("test_tag", F.explode(F.array(
        F.struct(F.lit("kld").alias("measure"), F.col("kld").alias("value")),
        F.struct(F.lit("dp").alias("measure"), F.col("dp").alias("value")),
    )).alias("m")).select("test_tag", "m.measure", "m.value")
    wanted = sorted({q / 100.0 for q in KLD_QUANTILES + DP_QUANTILES} | {0.0, 1.0})
    pct = exact_percentiles(long, ["test_tag", "measure"], "value", wanted).filter(F.col("n") >= min_rows)
    names = [("kld", q, _stat_name("kld", q)) for q in KLD_QUANTILES] + [("dp", q, _stat_name("dp", q)) for q in DP_QUANTILES]
    names += [(m, 100.0, f"{m}_max") for m in ("kld", "dp")] + [(m, 0.0, f"{m}_min") for m in ("kld", "dp")]
    stat = None
    for m, q, name in names:
        cond = (F.col("measure") == m) & (F.abs(F.col("q") - q / 100.0) < 1e-12)
        stat = F.when(cond, F.lit(name)) if stat is None else stat.when(cond, F.lit(name))
    out = pct.select("test_tag", stat.alias("stat"), "value")
    return out.filter(F.col("stat").isNotNull())


def running_kl(spark: SparkSession, base: str) -> DataFrame:
    tokens = L.kl_rows(_logits(spark, base))
    per_chunk = tokens.groupBy("test_tag", "chunk").agg(
        F.count(F.lit(1)).alias("n"), F.sum("kld").alias("s"), F.sum(F.col("same_top").cast("double")).alias("t")
    )
    run = running_totals(per_chunk, ["test_tag"], ["chunk"], ["n", "s", "t"], index_col="k")
    return run.select(
        "test_tag",
        "chunk",
        F.col("n_cum").cast("long").alias("n_so_far"),
        (F.col("s_cum") / F.col("n_cum")).alias("mean_kld_so_far"),
        (100.0 * F.col("t_cum") / F.col("n_cum")).alias("same_top_pct_so_far"),
    )


# ------------------------------------------------------------------ row codes and probabilities


def coded_logits(rows: DataFrame, keys: list[str]) -> DataFrame:
    """16-bit log-probability codes per row with the row's floor and scale."""
    mx = F.array_max("lp")
    m = F.greatest(F.array_min("lp"), mx - 16.0)
    rows = rows.select(*keys, A.log_softmax("logits").alias("lp")).select(*keys, "lp", m.alias("min_lp"), ((mx - m) / 65535.0).alias("scale"))
    params = F.struct(F.col("min_lp").alias("m"), F.col("scale").alias("d"))
    codes = A.let(
        params,
        lambda b: F.transform(
            "lp", lambda x: F.when(b["d"] > 0, F.round((F.greatest(x, b["m"]) - b["m"]) / b["d"]).cast("int")).otherwise(F.lit(0))
        ),
    )
    return rows.select(*keys, "min_lp", "scale", codes.alias("codes"))


def logit_log_compress(spark: SparkSession, base: str) -> DataFrame:
    """The logged logits in 16-bit codes."""
    return coded_logits(L.distinct_rows(_logits(spark, base)), ["row_id"])


def decode_logprobs(min_lp: F.Column, scale: F.Column, codes: F.Column) -> F.Column:
    """Inverse of the 16-bit coding: min_lp + scale * code."""
    return F.transform(codes, lambda c: min_lp + scale * c.cast("double"))


def write_logit_log(logits: DataFrame, folder: str) -> None:
    """Keep logits for later comparisons: a quarter or less of their size, with a folder for each model.

    ``folder`` must be new.  Repeated rows are dropped when the log is used.
    """
    keys = ["model_tag", "chunk", "pos", "token"]
    coded_logits(logits.select(*keys, "logits"), keys).write.partitionBy("model_tag").parquet(folder)


def read_logit_log(spark: SparkSession, folder: str) -> DataFrame:
    """(model_tag, chunk, pos, token, logits) of a kept log; its log-probabilities serve as logits."""
    logits = decode_logprobs(F.col("min_lp"), F.col("scale"), F.col("codes"))
    return spark.read.parquet(folder).select(F.col("model_tag").cast("string"), "chunk", "pos", "token", logits.alias("logits"))


def stored_log_divergence(spark: SparkSession, base: str, out_dir: str | None = None, base_tag: str = "f16") -> DataFrame:
    """Whole job: keep the reference model's log, then compare the other models with the kept log instead of a new run."""
    out_dir = out_dir or new_folder(spark, "stored-logits")
    fresh = _logits(spark, base).select(*L.ROW_KEY, "token", A.to_double("logits").alias("logits"))
    write_logit_log(fresh.where(F.col("model_tag") == base_tag), f"{out_dir}/log")
    return L.kl_summary(L.kl_rows(read_logit_log(spark, f"{out_dir}/log").unionByName(fresh.where(F.col("model_tag") != base_tag)), base_tag))


def top_token_probs(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    rows = _logits(spark, base).select(*L.ROW_KEY, "token", A.softmax("logits").alias("probs"))
    ordered = F.array_sort(F.transform("probs", lambda p, i: F.struct((-p).alias("k"), i.cast("int").alias("id"), p.alias("p"))))
    top = F.transform(F.slice(ordered, 1, n), lambda s: F.struct(s["id"].alias("id"), s["p"].alias("p")))
    p_tok = F.element_at("probs", F.col("token") + 1)
    return L.distinct_rows(rows.select(
        *L.ROW_KEY,
        top.alias("top"),
        p_tok.alias("p_token"),
        A.let(p_tok, lambda pt: F.size(F.filter("probs", lambda p: p > pt)) + 1).cast("int").alias("rank_token"),
    ))


def greedy_token(spark: SparkSession, base: str) -> DataFrame:
    g = A.argmax("logits")
    return L.distinct_rows(_logits(spark, base).select(*L.ROW_KEY, g.alias("greedy"), (g == F.col("token")).alias("hit")))


def temperature_softmax(spark: SparkSession, base: str, t: float = 0.7) -> DataFrame:
    rows = L.distinct_rows(_logits(spark, base))
    if t <= 0:
        g = A.argmax("logits")
        probs = A.let(g, lambda gv: F.transform("logits", lambda x, i: F.when(i == gv, F.lit(1.0)).otherwise(F.lit(0.0))))
    else:
        probs = A.softmax("logits", t)
    out = rows.select(*L.ROW_KEY, probs.alias("probs"))
    return out.select(*L.ROW_KEY, "probs", A.entropy("probs").alias("entropy"))


def dynamic_temperature(spark: SparkSession, base: str, t: float = 0.8, spread: float = 0.5, exponent: float = 1.0) -> DataFrame:
    rows = L.distinct_rows(_logits(spark, base))
    tmin, tmax = max(0.0, t - spread), t + spread
    h = A.entropy(A.softmax("logits"))
    hmax = F.log(F.size("logits").cast("double"))
    temp = F.lit(tmin) + F.lit(tmax - tmin) * F.pow(h / hmax, F.lit(exponent))
    rows = rows.select(*L.ROW_KEY, "logits", temp.alias("temp"))
    scaled = A.let(F.col("temp"), lambda tv: F.transform("logits", lambda x: x.cast("double") / tv))
    rows = rows.select(*L.ROW_KEY, "temp", scaled.alias("z"))
    return rows.select(*L.ROW_KEY, "temp", A.softmax("z").alias("probs"))


# ------------------------------------------------------------------ candidate filters


def _cands(spark: SparkSession, base: str) -> DataFrame:
    return _logits(spark, base).select(*L.ROW_KEY, "token", A.candidates("logits").alias("c"))


def _stage(df: DataFrame, keep: list[str], steps) -> DataFrame:
    """Apply array steps one projection at a time so each step reads a plain column."""
    prev = "c"
    for name, fn in steps:
        df = df.select(*keep, fn(F.col(prev)).alias(name))
        prev = name
    return df


def top_k_filter(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    rows = _stage(_cands(spark, base), L.ROW_KEY, [("k1", lambda c: L.top_k(c, k)), ("kept", A.renormalise)])
    return L.explode_kept(rows, L.ROW_KEY, "kept", with_rank=True)


def top_p_filter(spark: SparkSession, base: str, p: float = 0.9, min_keep: int = 1) -> DataFrame:
    rows = _stage(
        _cands(spark, base),
        L.ROW_KEY,
        [("s0", lambda c: L.top_k(c, 0)), ("s", A.renormalise), ("kept", lambda c: L.top_p(c, p, min_keep))],
    )
    return L.explode_kept(rows, L.ROW_KEY, "kept", with_rank=True)


def min_p_filter(spark: SparkSession, base: str, p: float = 0.05, min_keep: int = 1) -> DataFrame:
    rows = _stage(
        _cands(spark, base),
        L.ROW_KEY,
        [("s0", lambda c: L.top_k(c, 0)), ("k1", lambda c: L.min_p(c, p, min_keep)), ("kept", A.renormalise)],
    )
    return L.explode_kept(rows, L.ROW_KEY, "kept")


def _typical_order(with_p: F.Column) -> F.Column:
    """Candidates (with p) ordered by |surprise - entropy| ascending, ties by smaller id."""
    h = F.aggregate(with_p, F.lit(0.0).cast("double"), lambda acc, c: acc - F.when(c["p"] > 0, c["p"] * F.log(c["p"])).otherwise(0.0))
    shifted = F.array_sort(
        A.let(
            h,
            lambda hv: F.transform(
                with_p, lambda c: F.struct(F.abs(-F.log(c["p"]) - hv).alias("k"), c["id"].alias("id"), c["logit"].alias("logit"), c["p"].alias("p"))
            ),
        )
    )
    return F.transform(shifted, lambda s: F.struct(s["id"].alias("id"), s["logit"].alias("logit"), s["p"].alias("p")))


def _typical_cut(ordered: F.Column, p: float, min_keep: int) -> F.Column:
    """Shortest prefix of the typical order whose cumulative p passes P, at least min_keep."""
    if p >= 1.0:
        return ordered
    m = A.prefix_count_reaching(F.transform(ordered, lambda c: c["p"]), p, strict=True)
    keep = F.greatest(F.coalesce(m, F.size(ordered)), F.lit(max(min_keep, 1)))
    return F.slice(ordered, 1, keep)


def typical_filter(spark: SparkSession, base: str, p: float = 0.9, min_keep: int = 1) -> DataFrame:
    rows = _stage(
        _cands(spark, base),
        L.ROW_KEY,
        [("s", A.renormalise), ("o", _typical_order), ("kept", lambda c: _typical_cut(c, p, min_keep))],
    )
    return L.explode_kept(rows, L.ROW_KEY, "kept")


def top_n_sigma_filter(spark: SparkSession, base: str, n: float = 1.0) -> DataFrame:
    rows = _logits(spark, base)
    sigma = A.pop_stddev("logits")
    mx = F.array_max("logits").cast("double")
    rows = rows.select(*L.ROW_KEY, A.candidates("logits").alias("c"), (mx - F.lit(n) * sigma).alias("cut"))
    rows = rows.select(*L.ROW_KEY, A.let(F.col("cut"), lambda cut: F.filter("c", lambda c: c["logit"] >= cut)).alias("k1"))
    rows = rows.select(*L.ROW_KEY, A.renormalise(F.col("k1")).alias("kept"))
    return L.explode_kept(rows, L.ROW_KEY, "kept")


XTC_SEED = 7


def xtc_filter(spark: SparkSession, base: str, threshold: float = 0.1, probability: float = 0.5, seed: int = XTC_SEED) -> DataFrame:
    """Exclude-top-choices: in affected rows drop every candidate with p >= t except the least likely."""
    rows = _cands(spark, base).select(*L.ROW_KEY, A.renormalise(F.col("c")).alias("s"))
    coin = L.hash_unit(F.col("model_tag"), F.col("chunk"), F.col("pos"), seed=seed)
    rows = rows.select(*L.ROW_KEY, "s", (coin < F.lit(probability)).alias("affected"))
    rows = rows.withColumn("above", F.filter("s", lambda c: c["p"] >= F.lit(threshold)))
    # the survivor among the top ones: smallest p, larger id on ties
    last = F.array_sort(F.transform("above", lambda c: F.struct(c["p"].alias("p"), (-c["id"]).alias("nid"))))[0]
    rows = rows.withColumn("survivor", -last["nid"])
    kept = F.when(
        F.col("affected") & (F.size("above") >= 2),
        A.let(F.col("survivor"), lambda sv: F.filter("s", lambda c: (c["p"] < F.lit(threshold)) | (c["id"] == sv))),
    ).otherwise(F.col("s"))
    rows = L.distinct_rows(rows.select(*L.ROW_KEY, "affected", kept.alias("kept")))
    out = rows.select(*L.ROW_KEY, "affected", F.explode("kept").alias("_c"))
    return out.select(*L.ROW_KEY, F.col("_c.id").alias("id"), F.col("_c.p").alias("p"), "affected")


def _id_logit(c: F.Column) -> F.Column:
    return F.transform(c, lambda x: F.struct(x["id"].alias("id"), x["logit"].alias("logit")))


def chain_steps(top_k: int = 40, typical_p: float = 1.0, top_p: float = 0.95, min_p: float = 0.05, temperature: float = 0.8):
    """The standard filter chain as staged steps, each over the survivors of the previous one."""
    typical = [] if typical_p >= 1.0 else [
        ("c2", A.renormalise),
        ("c3", _typical_order),
        ("c4", lambda c: _typical_cut(c, typical_p, 1)),
    ]
    return [
        ("c1", lambda c: L.top_k(c, top_k)),
        *typical,
        ("c5", lambda c: L.top_k(_id_logit(c), 0)),
        ("c6", A.renormalise),
        ("c7", lambda c: L.top_p(c, top_p, 1)),
        ("c8", lambda c: L.top_k(_id_logit(c), 0)),
        ("c9", lambda c: L.min_p(c, min_p, 1)),
        ("kept", lambda c: A.renormalise(c, temperature)),
    ]


def sampler_chain(spark: SparkSession, base: str) -> DataFrame:
    rows = _stage(_cands(spark, base), L.ROW_KEY, chain_steps())
    return L.explode_kept(rows, L.ROW_KEY, "kept")


def infill_filter(logits: DataFrame, vocab: DataFrame, top_k: int = 40, top_p: float = 0.95) -> DataFrame:
    """Candidates for the middle of a text at every logged position, out of the likeliest ones.

    ``vocab`` holds (id, piece) for each token; a null piece marks a token that ends a text.
    Only the vocabulary goes to the driver, and only survivors are shuffled.
    """
    pieces = {r["id"]: r["piece"] for r in vocab.select("id", "piece").collect()}
    ends = sorted(i for i, piece in pieces.items() if piece is None)
    if not ends:
        raise ValueError("the vocabulary has no token that ends a text")
    steps = [("c1", lambda c: L.top_k(c, top_k)), ("c2", A.renormalise), ("c3", lambda c: L.top_p(c, top_p)), ("c4", lambda c: A.renormalise(_id_logit(c)))]
    rows = _stage(logits.select(*L.ROW_KEY, A.candidates("logits").alias("c")), L.ROW_KEY, steps)
    return L.explode_kept(rows.select(*L.ROW_KEY, infill_candidates(logits.sparkSession, F.col("c4"), pieces, ends).alias("kept")), L.ROW_KEY, "kept")


DRAW_SEED = 1234


def seeded_token_draw(spark: SparkSession, base: str, seed: int = DRAW_SEED) -> DataFrame:
    """One token per position drawn from the chain's surviving distribution with a seeded uniform.

    The draw takes the first survivor (by p descending, smaller id on ties) whose
    cumulative probability passes u = hash(seed, row key).
    """
    rows = _stage(_cands(spark, base), [*L.ROW_KEY, "token"], chain_steps())
    u = L.hash_unit(F.col("model_tag"), F.col("chunk"), F.col("pos"), seed=seed)
    rows = rows.select(
        *L.ROW_KEY,
        "token",
        u.alias("u"),
        F.array_sort(F.transform("kept", lambda c: F.struct((-c["p"]).alias("k"), c["id"].alias("id"), c["p"].alias("p")))).alias("o"),
    )
    init = F.struct(F.lit(0.0).cast("double").alias("s"), F.lit(0).alias("i"), F.lit(None).cast("int").alias("m"))
    pick = A.let(
        F.col("u"),
        lambda uv: F.aggregate(
            "o",
            init,
            lambda acc, x: F.struct(
                (acc["s"] + x["p"]).alias("s"),
                (acc["i"] + 1).alias("i"),
                F.when(acc["m"].isNull() & (acc["s"] + x["p"] > uv), acc["i"] + 1).otherwise(acc["m"]).alias("m"),
            ),
        )["m"],
    )
    rows = rows.withColumn("pick", F.coalesce(pick, F.size("o")))
    drawn = F.element_at("o", F.col("pick"))["id"]
    return L.distinct_rows(rows.select(*L.ROW_KEY, "u", drawn.alias("drawn"), (drawn == F.col("token")).alias("hit")))


def repetition_penalties(spark: SparkSession, base: str, last_n: int = 64, repeat: float = 1.1, freq: float = 0.1, present: float = 0.2) -> DataFrame:
    rows = L.distinct_rows(_logits(spark, base).filter(F.col("model_tag") == "f16"))
    rows = L.history_window(rows, last_n)
    return rows.select("chunk", "pos", L.penalised(F.col("logits"), F.col("history"), repeat, freq, present).alias("logits"))


# ------------------------------------------------------------------ sequential folds per chunk


MIROSTAT_SCHEMA = T.StructType(
    [
        T.StructField("model_tag", T.StringType()),
        T.StructField("chunk", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("mu_before", T.DoubleType()),
        T.StructField("n_kept", T.IntegerType()),
        T.StructField("surprise", T.DoubleType()),
        T.StructField("mu_after", T.DoubleType()),
    ]
)


def _mirostat_fold(tau: float, eta: float):
    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos")
        mu = 2.0 * tau
        out = []
        for r in pdf.itertuples(index=False):
            x = np.asarray(r.logits, dtype=np.float64)
            p = np.exp(x - x.max())
            p /= p.sum()
            surprise_all = -np.log2(p)
            keep = surprise_all <= mu
            if not keep.any():
                keep[np.argmax(p)] = True
            pk = np.where(keep, p, 0.0)
            pk /= pk.sum()
            tok = int(r.token)
            s = float(-np.log2(pk[tok])) if keep[tok] else float(surprise_all[tok])
            after = mu - eta * (s - tau)
            out.append((r.model_tag, int(r.chunk), int(r.pos), mu, int(keep.sum()), s, after))
            mu = after
        return pd.DataFrame(out, columns=[f.name for f in MIROSTAT_SCHEMA.fields])

    return fold


def mirostat_replay(spark: SparkSession, base: str, tau: float = 5.0, eta: float = 0.1) -> DataFrame:
    """Mirostat v2 replay along each chunk: truncate by surprise, update the target with the observed token.

    Sequential within a chunk only (at most one context window of rows per group).
    """
    ship_package(spark)
    rows = L.distinct_rows(_logits(spark, base)).select("model_tag", "chunk", "pos", "token", "logits")
    return rows.groupBy("model_tag", "chunk").applyInPandas(_mirostat_fold(tau, eta), MIROSTAT_SCHEMA)


DRY_SCHEMA = T.StructType(
    [
        T.StructField("model_tag", T.StringType()),
        T.StructField("chunk", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("n_penalised", T.IntegerType()),
        T.StructField("max_repeat", T.IntegerType()),
        T.StructField("logits", T.ArrayType(T.DoubleType())),
    ]
)


def dry_adjust(history: list[int], logits: np.ndarray, multiplier: float, base: float, allowed: int, breakers: set[int]) -> tuple[np.ndarray, int, int]:
    """DRY penalty for one position given the tokens before it.

    For every earlier position e whose preceding tokens repeat the current suffix
    of the history for L >= allowed tokens (no breaker inside the match), the
    token that followed that earlier occurrence gets multiplier * base^(L - allowed);
    each token keeps its longest match.
    """
    n = len(history)
    best: dict[int, int] = {}
    for e in range(n - 1):
        nxt = history[e + 1]
        if nxt in breakers:
            continue
        length = 0
        while length <= e and history[e - length] == history[n - 1 - length] and history[e - length] not in breakers:
            length += 1
            if n - 1 - length < e - length + 1:
                break
        if length >= allowed:
            best[nxt] = max(best.get(nxt, 0), length)
    out = logits.astype(np.float64).copy()
    for tok, length in best.items():
        if 0 <= tok < len(out):
            out[tok] -= multiplier * base ** (length - allowed)
    return out, len(best), max(best.values()) if best else 0


def dry_penalty(spark: SparkSession, base: str, multiplier: float = 0.8, dry_base: float = 1.75, allowed: int = 2, breakers: tuple[int, ...] = (0,)) -> DataFrame:
    """DRY repeat penalty per logged position, history = earlier tokens of the same chunk."""
    brk = set(breakers)

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos")
        toks = pdf["token"].astype(int).tolist()
        out = []
        for i, r in enumerate(pdf.itertuples(index=False)):
            adj, n_pen, mx = dry_adjust(toks[:i], np.asarray(r.logits), multiplier, dry_base, allowed, brk)
            out.append((r.model_tag, int(r.chunk), int(r.pos), n_pen, mx, adj.tolist()))
        return pd.DataFrame(out, columns=[f.name for f in DRY_SCHEMA.fields])

    ship_package(spark)
    rows = L.distinct_rows(_logits(spark, base)).select("model_tag", "chunk", "pos", "token", "logits")
    return rows.groupBy("model_tag", "chunk").applyInPandas(fold, DRY_SCHEMA)


# ------------------------------------------------------------------ reference SQL

DISTINCT_LOGITS = "SELECT DISTINCT * FROM logit_log"

NLL_ROWS = f"""
  SELECT model_tag, chunk, pos, token,
         -(logits[token + 1]::DOUBLE - mx - ln(list_sum(list_transform(logits, lambda x: exp(x::DOUBLE - mx))))) AS nll
  FROM (SELECT *, list_max(logits)::DOUBLE AS mx FROM ({DISTINCT_LOGITS}) WHERE pos BETWEEN 64 AND 126)
"""

PERPLEXITY_SQL = f"""
SELECT model_tag, count(*) AS n_tokens, exp(avg(nll)) AS ppl,
       CASE WHEN count(*) >= 2 THEN exp(avg(nll)) * sqrt((avg(nll * nll) - avg(nll) * avg(nll)) / (count(*) - 1)) END AS ppl_unc
FROM ({NLL_ROWS}) GROUP BY model_tag
"""

QUALITY_GATE_SQL = f"SELECT model_tag, ppl, ppl <= 20 AS passed FROM ({PERPLEXITY_SQL})"

RUNNING_PERPLEXITY_SQL = f"""
SELECT model_tag, chunk,
       CAST(row_number() OVER w AS INTEGER) AS n_chunks_so_far,
       CAST(sum(n) OVER w AS BIGINT) AS n_tokens_so_far,
       exp(sum(s) OVER w / sum(n) OVER w) AS ppl_so_far
FROM (SELECT model_tag, chunk, count(*) AS n, sum(nll) AS s FROM ({NLL_ROWS}) GROUP BY model_tag, chunk)
WINDOW w AS (PARTITION BY model_tag ORDER BY chunk ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

KL_TOKENS_SQL = f"""
WITH d AS (SELECT *, list_transform(logits, lambda x: x::DOUBLE - (list_max(logits)::DOUBLE + ln(list_sum(list_transform(logits, lambda y: exp(y::DOUBLE - list_max(logits)::DOUBLE)))))) AS lp,
                  list_position(logits, list_max(logits)) - 1 AS am
           FROM ({DISTINCT_LOGITS}) WHERE pos BETWEEN 64 AND 126)
SELECT t.model_tag AS test_tag, t.chunk, t.pos,
       list_sum(list_transform(list_zip(b.lp, t.lp), lambda z: CASE WHEN z[1] > -16 THEN exp(z[1]) * (z[1] - z[2]) ELSE 0 END)) AS kld,
       b.am = t.am AS same_top,
       exp(t.lp[b.token + 1]) - exp(b.lp[b.token + 1]) AS dp,
       -b.lp[b.token + 1] AS nll_base,
       -t.lp[b.token + 1] AS nll_test
FROM d t JOIN d b ON b.model_tag = 'f16' AND t.model_tag <> 'f16' AND b.chunk = t.chunk AND b.pos = t.pos
"""

KL_SUMMARY_SQL = f"""
SELECT test_tag, count(*) AS n, exp(avg(nll_base)) AS ppl_base, exp(avg(nll_test)) AS ppl_test,
       avg(nll_test - nll_base) AS ln_ratio, avg(kld) AS mean_kld,
       CASE WHEN count(*) >= 2 THEN stddev_pop(kld) / sqrt(count(*) - 1) END AS kld_unc,
       avg(dp) AS mean_dp, sqrt(avg(dp * dp)) AS rms_dp,
       100 * avg(CASE WHEN same_top THEN 1.0 ELSE 0.0 END) AS same_top_pct,
       CASE WHEN count(*) >= 2 THEN 100 * sqrt(avg(CASE WHEN same_top THEN 1.0 ELSE 0.0 END) * (1 - avg(CASE WHEN same_top THEN 1.0 ELSE 0.0 END)) / (count(*) - 1)) END AS same_top_unc
FROM ({KL_TOKENS_SQL}) GROUP BY test_tag
"""

RUNNING_KL_SQL = f"""
SELECT test_tag, chunk, CAST(sum(n) OVER w AS BIGINT) AS n_so_far, sum(s) OVER w / sum(n) OVER w AS mean_kld_so_far,
       100.0 * sum(t) OVER w / sum(n) OVER w AS same_top_pct_so_far
FROM (SELECT test_tag, chunk, count(*) AS n, sum(kld) AS s, sum(CASE WHEN same_top THEN 1 ELSE 0 END) AS t FROM ({KL_TOKENS_SQL}) GROUP BY test_tag, chunk)
WINDOW w AS (PARTITION BY test_tag ORDER BY chunk ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def _pct_sql(col: str, qs: list[float]) -> str:
    parts = [f"SELECT test_tag, '{_stat_name(col, q)}' AS stat, quantile_cont({col}, {q / 100.0}) AS value FROM kt GROUP BY test_tag" for q in qs]
    parts.append(f"SELECT test_tag, '{col}_max', max({col}) FROM kt GROUP BY test_tag")
    parts.append(f"SELECT test_tag, '{col}_min', min({col}) FROM kt GROUP BY test_tag")
    return "\nUNION ALL ".join(parts)


KL_PERCENTILES_SQL = f"""
WITH kt0 AS ({KL_TOKENS_SQL}),
kt AS (SELECT * FROM kt0 WHERE test_tag IN (SELECT test_tag FROM kt0 GROUP BY test_tag HAVING count(*) >= 100))
{_pct_sql('kld', KLD_QUANTILES)}
UNION ALL
{_pct_sql('dp', DP_QUANTILES)}
"""

GREEDY_TOKEN_SQL = f"""
SELECT model_tag, chunk, pos, CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) AS greedy,
       list_position(logits, list_max(logits)) - 1 = token AS hit
FROM ({DISTINCT_LOGITS})
"""

LONG_PROBS = f"""
  SELECT model_tag, chunk, pos, token, CAST(i - 1 AS INTEGER) AS id, logits[i]::DOUBLE AS logit,
         exp(logits[i]::DOUBLE - list_max(logits)::DOUBLE) / list_sum(list_transform(logits, lambda x: exp(x::DOUBLE - list_max(logits)::DOUBLE))) AS p
  FROM ({DISTINCT_LOGITS}), range(1, 65) r(i)
"""

TOP_TOKEN_PROBS_SQL = f"""
WITH lp AS ({LONG_PROBS}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY model_tag, chunk, pos ORDER BY p DESC, id) AS rn FROM lp),
tok AS (SELECT model_tag, chunk, pos, max(CASE WHEN id = token THEN p END) AS p_token FROM lp GROUP BY ALL)
SELECT r.model_tag, r.chunk, r.pos,
       list(struct_pack(id := r.id, p := r.p) ORDER BY r.rn) FILTER (WHERE r.rn <= 3) AS top,
       any_value(t.p_token) AS p_token,
       CAST(1 + count(*) FILTER (WHERE r.p > t.p_token) AS INTEGER) AS rank_token
FROM ranked r JOIN tok t USING (model_tag, chunk, pos)
GROUP BY r.model_tag, r.chunk, r.pos
"""

TOP_K_FILTER_SQL = f"""
WITH lp AS ({LONG_PROBS}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY model_tag, chunk, pos ORDER BY logit DESC, id) AS rnk FROM lp)
SELECT model_tag, chunk, pos, id, CAST(rnk AS INTEGER) AS rank,
       exp(logit - mx) / sum(exp(logit - mx)) OVER (PARTITION BY model_tag, chunk, pos) AS p
FROM (SELECT *, max(logit) OVER (PARTITION BY model_tag, chunk, pos) AS mx FROM ranked WHERE rnk <= 10)
"""

TOP_P_FILTER_SQL = f"""
WITH lp AS ({LONG_PROBS}),
ranked AS (SELECT *, row_number() OVER w AS rnk, coalesce(sum(p) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
           FROM lp WINDOW w AS (PARTITION BY model_tag, chunk, pos ORDER BY p DESC, id))
SELECT model_tag, chunk, pos, id, CAST(rnk AS INTEGER) AS rank, p FROM ranked WHERE before < 0.9 OR rnk <= 1
"""

MIN_P_FILTER_SQL = f"""
WITH lp AS ({LONG_PROBS}),
kept AS (SELECT * FROM (SELECT *, max(logit) OVER (PARTITION BY model_tag, chunk, pos) AS mx FROM lp) WHERE logit >= mx + ln(0.05))
SELECT model_tag, chunk, pos, id, exp(logit - mx) / sum(exp(logit - mx)) OVER (PARTITION BY model_tag, chunk, pos) AS p FROM kept
"""

TYPICAL_FILTER_SQL = f"""
WITH lp AS ({LONG_PROBS}),
h AS (SELECT *, -sum(CASE WHEN p > 0 THEN p * ln(p) ELSE 0 END) OVER (PARTITION BY model_tag, chunk, pos) AS ent FROM lp),
ranked AS (SELECT *, row_number() OVER w AS rnk, coalesce(sum(p) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
           FROM h WINDOW w AS (PARTITION BY model_tag, chunk, pos ORDER BY abs(-ln(p) - ent), id))
SELECT model_tag, chunk, pos, id, p FROM ranked WHERE before <= 0.9 OR rnk <= 1
"""

TOP_N_SIGMA_FILTER_SQL = f"""
WITH lp AS ({LONG_PROBS}),
s AS (SELECT *, max(logit) OVER g AS mx, stddev_pop(logit) OVER g AS sd FROM lp WINDOW g AS (PARTITION BY model_tag, chunk, pos)),
kept AS (SELECT * FROM s WHERE logit >= mx - 1.0 * sd)
SELECT model_tag, chunk, pos, id, exp(logit - mx) / sum(exp(logit - mx)) OVER (PARTITION BY model_tag, chunk, pos) AS p FROM kept
"""

TEMPERATURE_SOFTMAX_SQL = f"""
WITH lp AS (SELECT model_tag, chunk, pos, id, exp(logit / 0.7 - mx) / sum(exp(logit / 0.7 - mx)) OVER (PARTITION BY model_tag, chunk, pos) AS p
            FROM (SELECT *, max(logit / 0.7) OVER (PARTITION BY model_tag, chunk, pos) AS mx FROM ({LONG_PROBS})))
SELECT model_tag, chunk, pos, list(p ORDER BY id) AS probs, -sum(CASE WHEN p > 0 THEN p * ln(p) ELSE 0 END) AS entropy
FROM lp GROUP BY model_tag, chunk, pos
"""

DYNAMIC_TEMPERATURE_SQL = f"""
WITH lp AS ({LONG_PROBS}),
t AS (SELECT model_tag, chunk, pos, 0.3 + 1.0 * (-sum(CASE WHEN p > 0 THEN p * ln(p) ELSE 0 END) / ln(64)) AS temp FROM lp GROUP BY ALL),
s AS (SELECT lp.model_tag, lp.chunk, lp.pos, lp.id, t.temp, lp.logit / t.temp AS z FROM lp JOIN t USING (model_tag, chunk, pos)),
q AS (SELECT *, exp(z - mx) / sum(exp(z - mx)) OVER (PARTITION BY model_tag, chunk, pos) AS p
      FROM (SELECT *, max(z) OVER (PARTITION BY model_tag, chunk, pos) AS mx FROM s))
SELECT model_tag, chunk, pos, any_value(temp) AS temp, list(p ORDER BY id) AS probs FROM q GROUP BY model_tag, chunk, pos
"""

REPETITION_PENALTIES_SQL = f"""
WITH d AS (SELECT * FROM ({DISTINCT_LOGITS}) WHERE model_tag = 'f16'),
h AS (SELECT a.chunk, a.pos, b.token AS tok, count(*) AS c
      FROM d a JOIN d b ON a.chunk = b.chunk AND b.pos BETWEEN a.pos - 64 AND a.pos - 1 GROUP BY ALL),
l AS (SELECT d.chunk, d.pos, r.i - 1 AS id, d.logits[r.i]::DOUBLE AS x FROM d, range(1, 65) r(i))
SELECT l.chunk, l.pos,
       list(CASE WHEN h.c IS NULL THEN l.x ELSE (CASE WHEN l.x <= 0 THEN l.x * 1.1 ELSE l.x / 1.1 END) - h.c * 0.1 - 0.2 END ORDER BY l.id) AS logits
FROM l LEFT JOIN h ON h.chunk = l.chunk AND h.pos = l.pos AND h.tok = l.id
GROUP BY l.chunk, l.pos
"""

LOGIT_LOG_COMPRESS_SQL = f"""
WITH d AS (SELECT row_id, list_transform(logits, lambda x: x::DOUBLE - (list_max(logits)::DOUBLE + ln(list_sum(list_transform(logits, lambda y: exp(y::DOUBLE - list_max(logits)::DOUBLE)))))) AS lp
           FROM ({DISTINCT_LOGITS})),
m AS (SELECT row_id, lp, greatest(list_min(lp), list_max(lp) - 16) AS min_lp, list_max(lp) AS mx FROM d)
SELECT row_id, min_lp, (mx - min_lp) / 65535 AS scale,
       list_transform(lp, lambda x: CASE WHEN mx - min_lp > 0 THEN CAST(round((greatest(x, min_lp) - min_lp) / ((mx - min_lp) / 65535)) AS INTEGER) ELSE 0 END) AS codes
FROM m
"""


# ------------------------------------------------------------------ token biases

#: Added to the logits of single tokens before sampling; minus infinity bans a token.
TOKEN_BIASES = {0: float("-inf"), 1: 1.5, 2: -1.0, 64: 5.0}


def with_biases(logits: F.Column, biases: dict[int, float]) -> F.Column:
    """Logits as doubles with each bias added to its token; ids outside the vocabulary are ignored."""

    def biased(x: F.Column, token: F.Column) -> F.Column:
        value = x.cast("double")
        changed = value
        for only, bias in biases.items():
            changed = F.when(token == only, value + F.lit(bias)).otherwise(changed)
        return changed

    return F.transform(logits, biased)


def logit_bias(spark: SparkSession, base: str, biases: dict[int, float] | None = None) -> DataFrame:
    """Probabilities and the greedy token of each position after fixed biases on chosen tokens."""
    rows = L.distinct_rows(_logits(spark, base).select(*L.ROW_KEY, "logits"))
    rows = rows.select(*L.ROW_KEY, with_biases(F.col("logits"), TOKEN_BIASES if biases is None else biases).alias("biased"))
    return rows.select(*L.ROW_KEY, A.softmax("biased").alias("probs"), A.argmax("biased").cast("int").alias("greedy"))
