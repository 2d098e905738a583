"""Conversations as training windows of bounded length with a loss mask.

Prefix sums of turn tokens place every turn in a window; no turn is cut.  Each
window repeats the conversation's leading system turn and the last turns before
it, up to a budget.  Only assistant texts that are new in a window carry loss, so
every assistant text is trained on once.  Everything is a DataFrame expression.

The template is `<|im_start|>role`, a line break, the text, `<|im_end|>`, a line
break.  A backslash goes into control strings inside texts (`<|`, `</s>`, `[INST]`
and the like become `<\\|`, `<\\/s>`, `[\\INST]`), and reading takes it out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>\n", "<|br|>"
#: What follows `<` or `[` in the control strings of common chat templates.
CONTROL = r"\||/?s>|</?SYS>>|/?INST\]"
TURN_MARKUP_TOKENS = 5
BLOCK_TURNS = 64
FIRST = -(2**63)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({CONTROL})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({CONTROL})", "$1$2$3")


#: Scripts that are written without spaces between words.
UNSPACED = "".join(rf"\p{{Is{script}}}" for script in ("Han", "Hiragana", "Katakana", "Hangul", "Thai", "Lao", "Khmer", "Myanmar", "Tibetan"))


def text_tokens(text: Column) -> Column:
    """A stand-in for a tokenizer: up to eight letters or three digits count as one, and so does any other character.

    In scripts without spaces every letter counts, so a text can't hide its length in one long word.
    """
    return F.regexp_count(text, F.lit(rf"[\p{{L}}\p{{M}}&&[^{UNSPACED}]]{{1,8}}|\p{{N}}{{1,3}}|\S"))


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 256, tokens=text_tokens) -> DataFrame:
    """Windows of conversations given as `conv_id`, `turn`, `role`, `text`.

    Returns conv_id, window, formatted, loss (array of start and end in characters),
    n_repeated (turns at the front that an earlier window had) and n_tokens.  A window
    exceeds the budget only if a single turn, or the system turn, does.  Null roles and
    texts are empty; a null turn comes first; repeated rows stay, side by side.

    A long conversation is summed in blocks of turns, so no task needs all its texts.
    """
    order = ("turn", "role", "text")
    text = F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(FIRST)).alias("turn"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), (tokens(text) + TURN_MARKUP_TOKENS).cast("long").alias("cost")).withColumn("block", F.floor(F.col("turn") / BLOCK_TURNS))

    head = F.struct(*order, "cost")
    blocks = rows.groupBy("conv_id", "block").agg(F.sum("cost").alias("total"), F.min(F.when(F.col("role") == "system", head)).alias("system"), F.min(F.struct(*order)).alias("first"))
    whole = Window.partitionBy("conv_id").orderBy("block")
    leads = F.first("first").over(whole)["role"] == "system"
    blocks = blocks.select(
        F.col("conv_id").alias("of_conv"),
        F.col("block").alias("of_block"),
        F.coalesce(F.sum("total").over(whole.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("carried"),
        F.when(leads, F.first("system").over(whole)).alias("system"),
    )
    within = Window.partitionBy("conv_id", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("end", F.sum("cost").over(within)).join(blocks, F.col("conv_id").eqNullSafe(F.col("of_conv")) & F.col("block").eqNullSafe(F.col("of_block")))
    placed = placed.withColumn("end", F.col("end") + F.col("carried")).withColumn("start", F.col("end") - F.col("cost"))

    # turns inside one stride share a window; a turn across two strides has its own between them
    stride = F.greatest(F.lit(budget - history) - F.coalesce(F.col("system.cost"), F.lit(0)), F.lit(1))
    first, last = F.floor(F.col("start") / stride), F.floor((F.col("end") - 1) / stride)
    placed = placed.withColumn("window", first * 2 + F.when(first == last, 0).otherwise(1))
    grouped = placed.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(F.struct("start", "role", "text", "cost"))).alias("own"), F.max("end").alias("end"), F.first("system").alias("system")
    )
    tail = F.filter("own", lambda t: (F.col("end") - t["start"] <= history) & ((t["start"] > 0) | F.col("system").isNull()))
    following = Window.partitionBy("conv_id").orderBy("window")
    linked = grouped.withColumn("before", F.lag(tail).over(following))

    part = lambda fresh: lambda t: F.struct(escape(t["role"]).alias("role"), escape(t["text"]).alias("text"), t["cost"].alias("cost"), (F.lit(fresh) & (t["role"] == "assistant")).alias("loss"))
    none = F.array().cast("array<struct<role: string, text: string, cost: bigint, loss: boolean>>")
    system = F.when(F.col("before").isNotNull() & F.col("system").isNotNull(), F.transform(F.array("system"), part(False))).otherwise(none)
    repeated = F.concat(system, F.coalesce(F.transform("before", part(False)), none))
    parts = linked.select("conv_id", "window", repeated.alias("repeated"), F.transform("own", part(True)).alias("fresh")).withColumn("parts", F.concat("repeated", "fresh"))

    opening = lambda p: F.concat(F.lit(START), F.replace(p["role"], F.lit("\n"), F.lit(BREAK)), F.lit("\n"))
    begins = lambda a, p: a["at"] + F.length(opening(p))
    ends = lambda a, p: begins(a, p) + F.length(p["text"])
    step = lambda a, p: F.struct(
        (ends(a, p) + len(END)).alias("at"),
        F.when(p["loss"], F.concat(a["spans"], F.array(F.struct(begins(a, p).alias("start"), ends(a, p).alias("end"))))).otherwise(a["spans"]).alias("spans"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("spans"))
    return parts.select(
        "conv_id",
        "window",
        F.array_join(F.transform("parts", lambda p: F.concat(opening(p), p["text"], F.lit(END))), "").alias("formatted"),
        F.aggregate("parts", start, step, lambda a: a["spans"]).alias("loss"),
        F.size("repeated").alias("n_repeated"),
        F.aggregate("parts", F.lit(0).cast("long"), lambda a, p: a + p["cost"]).alias("n_tokens"),
    )


def read_turns(formatted: Column, n_repeated: Column) -> Column:
    """(role, text) of the turns that are new in a window, read from its formatted text."""
    pieces = F.split(formatted, r"\Q" + START + r"\E", -1)
    fresh = F.slice(pieces, n_repeated + 2, F.size(pieces))
    role = lambda p: F.replace(F.substring_index(p, "\n", 1), F.lit(BREAK), F.lit("\n"))
    body = lambda p: F.substring(p, F.length(F.substring_index(p, "\n", 1)) + 2, F.length(p) - F.length(F.substring_index(p, "\n", 1)) - 1 - len(END))
    return F.transform(fresh, lambda p: F.struct(unescape(role(p)).alias("role"), unescape(body(p)).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask."""
    return F.transform(loss, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"])))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What each conversation's windows hold, read back from the formatted text.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text, line break for
    each turn), loss_chars and loss_sha256 (of all text under the loss mask),
    formatted_chars and n_windows.
    """
    read = chat_windows(turns).select(
        "conv_id",
        "window",
        F.length("formatted").alias("chars"),
        read_turns(F.col("formatted"), F.col("n_repeated")).alias("turns"),
        F.array_join(read_loss(F.col("formatted"), F.col("loss")), "").alias("loss"),
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    windows = F.array_sort(F.collect_list(F.struct("window", lines.alias("lines"), "loss")))
    per = read.groupBy("conv_id").agg(F.sum(F.size("turns")).alias("n_turns"), windows.alias("windows"), F.sum("chars").alias("formatted_chars"), F.count("*").alias("n_windows"))
    loss = F.array_join("windows.loss", "")
    return per.select("conv_id", "n_turns", F.sha2(F.array_join("windows.lines", ""), 256).alias("turns_sha256"), F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars", "n_windows")
