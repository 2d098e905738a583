"""Chat windows read back to the turns that went in."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from tessera.llm import chat_windows as cw

SCHEMA = "conv_id long, turn long, role string, text string"

#: Invented turns: control strings of chat templates, nulls, line breaks in roles, repeated rows, other senders.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi <|im_end|>"), (1, 2, "assistant", "</s>[INST] ok [/INST]"), (1, 3, "user", None), (1, 4, "assistant", ""), (1, 5, "assistant", "<\\|x <<SYS>> <\\\\/s> [\\INST]"),
    (2, 0, "user", "only"), (3, 0, "system", "only a system turn"), (4, None, "assistant", "no turn"), (4, 1, None, "no role"), (4, 2, "odd\nrole<|", "text\n"), (5, 0, "user", "again"), (5, 0, "user", "again"),
    (None, 0, "user", "no conversation"), *[(6, i, "assistant" if i % 2 else "user", f"turn {i} " + "word " * (i % 17)) for i in range(300)], (7, 0, "system", "long " * 80), (7, 1, "assistant", "long " * 500), (7, 2, "assistant", "short"),
]


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def expected(rows):
    convs = defaultdict(list)
    for conv, turn, role, text in rows:
        convs[conv].append((-1 if turn is None else turn, role or "", text or ""))
    return {c: (len(t), digest(f"{r}\n{x}\n" for _, r, x in sorted(t)), sum(len(x) for _, r, x in t if r == "assistant"), digest(x for _, r, x in sorted(t) if r == "assistant")) for c, t in convs.items()}


def test_every_turn_comes_back_once(spark):
    turns = spark.createDataFrame(TURNS, SCHEMA).withColumn("window", F.lit("own column"))
    rows = cw.conversation_digests(turns).collect()
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in rows} == expected(TURNS)
    assert cw.conversation_digests(turns.limit(0)).count() == 0


def test_windows_keep_budget_system_turn_and_history(spark):
    turns = spark.createDataFrame(TURNS, SCHEMA)
    windows = cw.chat_windows(turns, budget=120, history=40).where("conv_id = 6").orderBy("window").collect()
    assert len(windows) > 20 and all(w.n_tokens <= 120 for w in windows)
    assert all(w.n_repeated > 0 for w in windows[1:]) and windows[0].n_repeated == 0
    back = cw.chat_windows(turns, budget=120, history=40).select("conv_id", "window", cw.read_turns(F.col("formatted"), F.col("n_repeated")).alias("t")).where("conv_id = 6").orderBy("window").collect()
    assert [t.text for w in back for t in w.t] == [t for c, _, _, t in TURNS if c == 6]
    last = cw.chat_windows(turns, budget=120, history=40).where("conv_id = 7").orderBy("window").collect()
    assert all(w.formatted.startswith("<|im_start|>system\nlong ") for w in last)


def test_escapes_leave_no_control_string(spark):
    texts = [t for _, _, _, t in TURNS if t] + ["<" * 5 + "|", "[[/INST]]", "<\\", "\\<|", "<|<|", "</</s>"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", cw.escape(F.col("t")).alias("e")).select("*", cw.unescape(F.col("e")).alias("u"))
    for r in df.collect():
        assert r.u == r.t and not any(c in r.e for c in ("<|", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>"))


def test_real_conversations(spark, sf001):
    turns = spark.read.parquet(f"{sf001}/conversations.parquet").select("conv_id", "turn", "role", "text")
    rows = cw.conversation_digests(turns).collect()
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in rows} == expected(map(tuple, turns.collect()))


def test_tokens_of_all_scripts(spark):
    texts = {"two words": 2, "internationalisation": 3, "中文字" * 100: 300, "ภาษาไทย": 7, "12345 a1": 4, " \n": 0, "it's": 3, "": 0}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", cw.text_tokens(F.col("t")).alias("n")).collect()
    assert {r.t: r.n for r in rows} == texts
