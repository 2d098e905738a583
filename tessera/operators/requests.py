"""Operators over the server request event log."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Stop strings that end generation, in the order they are checked.
STOP_WORDS = ("</s>", "<|im_end|>", "###", "\nUser:", "<|eot_id|>")

# Control characters in an n-gram's text: one stands between tokens, one before a token in hexadecimal.
BETWEEN, CODED = "\x1f", "\x1e"


def distinct_events(df: DataFrame) -> DataFrame:
    """One row per event_id; repeated deliveries are identical copies.

    Copies share their request, so rows are clustered by req_id and deduplicated
    on (req_id, event_id) there: the per-request work that follows reuses that
    partitioning instead of shuffling all events a second time.
    """
    return df.repartition("req_id").dropDuplicates(["req_id", "event_id"])


def token_streams(events: DataFrame) -> DataFrame:
    """(req_id, pieces): pieces of the request's token events in (ts, event_id) order.

    Grouping is per request, so a group is bounded by one request's length.
    """
    tok = events.filter(F.col("kind") == "token").select("req_id", F.struct("ts", "event_id", "piece").alias("e"))
    return tok.groupBy("req_id").agg(F.transform(F.array_sort(F.collect_list("e")), lambda e: e["piece"]).alias("pieces"))


def stop_cut(text: Column, stops: tuple[str, ...] = STOP_WORDS) -> tuple[Column, Column, Column]:
    """(output, stopped, held) for generated text and a list of stop strings.

    A full stop string cuts the text at its earliest start; otherwise the longest
    text suffix that is a proper prefix of a stop string is held back.
    """
    positions = [F.instr(text, s) for s in stops]
    firsts = [F.when(p > 0, p) for p in positions]
    cut = F.least(*firsts) if len(firsts) > 1 else firsts[0]
    holds = [F.when(text.endswith(s[:n]), F.lit(n)).otherwise(F.lit(0)) for s in stops for n in range(1, len(s))]
    held = F.greatest(*holds) if len(holds) > 1 else holds[0]
    stopped = cut.isNotNull()
    out = F.when(stopped, text.substr(F.lit(1), cut - 1)).otherwise(text.substr(F.lit(1), F.char_length(text) - held))
    return out, stopped, F.when(stopped, F.lit(0)).otherwise(held).cast("int")


def ngram_row(*tokens: Column) -> Column:
    """struct<n, ngram, next> of a key's tokens and the next token."""
    return F.struct(F.lit(len(tokens) - 1).alias("n"), F.array(*tokens[:-1]).alias("ngram"), tokens[-1].alias("next"))


def ngram_rows(pieces: Column, n_min: int = 1, n_max: int = 4, row: Callable[..., Column] = ngram_row) -> Column:
    """array of one ``row`` for every (key of n tokens, next token) in a stream."""
    def entry(n: int):
        return lambda i: row(*[F.get(pieces, i - back) for back in range(n, -1, -1)])

    per_n = []
    for n in range(n_min, n_max + 1):
        idx = F.when(F.size(pieces) > n, F.sequence(F.lit(n), F.size(pieces) - 1)).otherwise(F.array().cast("array<int>"))
        per_n.append(F.transform(idx, entry(n)))
    return F.flatten(F.array(*per_n))


def _plain(text: Column) -> Column:
    return F.is_valid_utf8(text) & ~text.contains(BETWEEN) & ~text.contains(CODED)


def _as_texts(tokens: Column) -> Column:
    """Tokens as they stand in an n-gram's text: unchanged, or in hexadecimal where the text could not be split back into them."""
    coded = F.transform(tokens, lambda t: F.when(_plain(t), t).otherwise(F.concat(F.lit(CODED), F.coalesce(F.hex(t), F.lit("")))))
    return F.when(_plain(F.array_join(tokens, " ", CODED)), tokens).otherwise(coded)  # one look at all tokens is enough for most arrays


def _from_text(token: Column) -> Column:
    code = F.nullif(F.substr(token, F.lit(2)), F.lit(""))  # a null token has no code
    return F.when(token.startswith(CODED), F.unhex(code).cast("string")).otherwise(token)


def _with_tokens(counts: DataFrame, n_min: int = 1, n_max: int | None = None) -> DataFrame:
    """(text, n, ngram, next, cnt) of (text, cnt).

    If the longest key is known, coded tokens are read one by one: a lambda would keep
    the whole projection out of generated code, although few texts need it.
    """
    parts = F.split("text", BETWEEN)
    decoded = F.transform(parts, _from_text) if n_max is None else F.slice(F.array(*[_from_text(F.get(parts, i)) for i in range(n_max + 1)]), F.lit(1), F.size(parts))
    tokens = F.when(F.col("text").contains(CODED), decoded).otherwise(parts)
    size = F.size("tokens") - 1
    return counts.select("text", tokens.alias("tokens"), "cnt").select(
        "text", (F.lit(n_min) if n_min == n_max else size).alias("n"), F.slice("tokens", F.lit(1), size).alias("ngram"), F.element_at("tokens", -1).alias("next"), "cnt"
    )


def ngram_table(streams: DataFrame, n_min: int = 1, n_max: int = 4) -> DataFrame:
    """(text, n, ngram, next, cnt) over all streams; partial aggregation runs before the shuffle.

    ``text`` is the key with the next token.  Rows are grouped by it: in a shuffle
    an array of short tokens takes more than twice the room of their text.
    """
    coded = streams.select(_as_texts(F.col("pieces")).alias("pieces"))
    texts = coded.select(F.explode(ngram_rows(F.col("pieces"), n_min, n_max, lambda *tokens: F.concat_ws(BETWEEN, *tokens))).alias("text"))
    return _with_tokens(texts.groupBy("text").agg(F.count(F.lit(1)).alias("cnt")), n_min, n_max)


def merge_ngram_tables(*tables: DataFrame) -> DataFrame:
    """Union of n-gram tables with counts added; commutative and associative.

    Tables that still have their ``text`` are spread by it already and need no further shuffle.
    """
    text = F.array_join(_as_texts(F.concat("ngram", F.array("next"))), BETWEEN)
    counts = [(t if "text" in t.columns else t.withColumn("text", text)).select("text", "cnt") for t in tables]
    return _with_tokens(reduce(DataFrame.union, counts).groupBy("text").agg(F.sum("cnt").alias("cnt")))


def static_predictions(table: DataFrame, n: int = 2, min_total: int = 2, min_share_pct: int = 50) -> DataFrame:
    """Best continuation per key of size n: highest count, ties by smaller token (null last); confidence test."""
    t = table.filter(F.col("n") == n)
    rank = F.struct((-F.col("cnt")).alias("minus_cnt"), F.col("next").isNull().alias("unknown"), "next")
    g = t.groupBy("ngram").agg(F.min(rank).alias("first"), F.sum("cnt").alias("total"))
    g = g.select("ngram", F.col("first.next").alias("best"), (-F.col("first.minus_cnt")).alias("max_cnt"), "total")
    return g.withColumn("accepted", (F.col("total") >= min_total) & (100 * F.col("max_cnt") >= min_share_pct * F.col("total")))


def micros(c: Column) -> Column:
    return F.unix_micros(c)


def request_metrics(events: DataFrame) -> DataFrame:
    """Per request with a start: first-token latency, speeds, finish reason and truncation."""
    e = events
    agg = e.groupBy("req_id").agg(
        F.min_by(F.struct("ts", "tenant", "n_prompt"), F.when(F.col("kind") == "start", F.col("ts"))).alias("st"),
        F.max((F.col("kind") == "start").cast("int")).alias("has_start"),
        F.min(F.when(F.col("kind") == "token", F.col("ts"))).alias("t1"),
        F.max(F.when(F.col("kind") == "token", F.col("ts"))).alias("t_last"),
        F.sum((F.col("kind") == "token").cast("long")).alias("n_gen"),
        F.min_by(F.struct("ts", "finish", "truncated"), F.when(F.col("kind").isin("stop", "error"), F.struct("ts", "event_id"))).alias("end"),
    )
    agg = agg.filter(F.col("has_start") == 1)
    t0 = F.col("st.ts")
    t_end = F.coalesce(F.col("end.ts"), F.col("t_last"))
    ttft_ms = (micros(F.col("t1")) - micros(t0)) / 1000.0
    gen_s = (micros(t_end) - micros(F.col("t1"))) / 1e6
    return agg.select(
        "req_id",
        F.col("st.tenant").alias("tenant"),
        F.col("st.n_prompt").alias("n_prompt"),
        "n_gen",
        ttft_ms.alias("ttft_ms"),
        F.when(ttft_ms > 0, F.col("st.n_prompt") / (ttft_ms / 1000.0)).alias("prompt_tps"),
        F.when((F.col("n_gen") >= 2) & (gen_s > 0), (F.col("n_gen") - 1) / gen_s).alias("gen_tps"),
        F.coalesce(F.col("end.finish"), F.lit("abort")).alias("finish"),
        F.coalesce(F.col("end.truncated"), F.lit(False)).alias("truncated"),
        t0.alias("started_at"),
        F.col("end.ts").isNotNull().alias("ended"),
    )
