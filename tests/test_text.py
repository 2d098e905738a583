"""Text jobs: SQL where it states the result, brute force and round trips elsewhere."""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.plans import reports, retrieval, text
from tests.oracle import assert_same, duck

CASES = [
    (text.utf8_validity, text.UTF8_VALIDITY_SQL),
    (retrieval.vector_pooling, retrieval.VECTOR_POOLING_SQL),
    (reports.eval_to_bench_join, reports.EVAL_TO_BENCH_JOIN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, base), duck(base), sql, rel=1e-9, absol=1e-9)


ESCAPES = {"n": "\n", "r": "\r", "t": "\t", "'": "'", '"': '"', "\\": "\\"}


def _decode(s: str) -> str:
    out, i = [], 0
    while i < len(s):
        c = s[i]
        if c != "\\" or i + 1 == len(s):
            out.append(c)
            i += 1
            continue
        nxt = s[i + 1]
        if nxt == "x" and re.fullmatch(r"[0-9a-fA-F]{2}", s[i + 2 : i + 4]):
            out.append(chr(int(s[i + 2 : i + 4], 16)))
            i += 4
        elif nxt in ESCAPES:
            out.append(ESCAPES[nxt])
            i += 2
        else:
            out.append(s[i : i + 2])
            i += 2
    return "".join(out)


def test_escape_decode_matches_brute_force(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    files = duck(base).sql("SELECT file_id, body FROM source_files WHERE lower(path) LIKE '%.txt' AND body IS NOT NULL").fetchall()
    want = sorted((fid, i, _decode(line)) for fid, body in files for i, line in enumerate(body.split("\n")) if line != "")
    got = sorted(tuple(r) for r in text.escape_decode(spark, base).collect())
    assert got == want


def test_escape_decoding_of_odd_lines(spark):
    # made up for the test: lines with every kind of escape
    lines = ["a\\nb", "tab\\there", "\\x41\\x7a", "keep \\q and \\", "\\\\n", "quote \\\" \\'", "\\x4", "plain"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r[0] for r in df.select(text.decode_escapes(F.col("line"))).collect()]
    assert got == [_decode(s) for s in lines]


def test_embedding_export_round_trips(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = {r["vec_id"]: r for r in retrieval.embedding_export(spark, base).collect()}
    for vec_id, emb in duck(base).sql("SELECT vec_id, embedding FROM embeddings").fetchall():
        row = got[vec_id]
        if emb is None:
            assert row["b64"] is None
            continue
        back = np.frombuffer(base64.b64decode(row["b64"]), dtype="<f4")
        assert np.array_equal(back, np.asarray(emb, dtype=np.float32))
        assert row["json_len"] == len(emb)


def test_pretokenize_is_lossless(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for family in text.PRETOKENIZE_PATTERNS:
        assert all(r["lossless"] for r in text.pretokenize_regex(spark, base, family).filter(F.col("pieces").isNotNull()).collect())


def test_word_normalize(spark):
    # made up for the test: accented words with punctuation and a control character
    df = spark.createDataFrame([("Héllo, Wörld!\u0007 Ça va?",)], "t string")
    assert df.select(text.normalize_words(F.col("t"))).first()[0] == ["hello", ",", "world", "!", "ca", "va", "?"]
