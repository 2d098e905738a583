"""Cases that earlier versions of these jobs got wrong."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from tessera.plans import  instructions, text


def test_training_text_keeps_the_common_split(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    split = {r.rec_id: r.split for r in instructions.training_split(spark, base).collect()}
    assert all(split[r.rec_id] == r.split for r in instructions.instruction_training_text(spark, base).select("rec_id", "split").collect())


def test_ideographs_are_words(spark):
    df = spark.createDataFrame([("中文 Été, x",)], "t string")
    assert df.select(text.normalize_words(F.col("t"))).first()[0] == ["中", "文", "ete", ",", "x"]


def best(counts: Counter, limits: tuple[int, int]) -> str | None:
    if not counts:
        return None
    most = max(counts.values())
    passes = sum(counts.values()) >= limits[0] and 100 * most >= limits[1] * sum(counts.values())
    return min(t for t, c in counts.items() if c == most) if passes else None
