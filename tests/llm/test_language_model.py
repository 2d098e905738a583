"""The word score against plain counting, the context tree against its definition."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tessera.llm import language_model as lm
from tessera.llm.packing import text_slices
from tests.llm.helpers import ODD_TEXTS, documents


def tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["\0end"]


def check_base(rows, docs, trained):
    counts = Counter(t for d, text in docs if trained(d) for t in tokens(text))
    total, vocabulary = sum(counts.values()), len(counts)
    expected = sorted((d is None, d or 0, len(w := tokens(t)), sum(counts[x] > 0 for x in w), total, round(sum(math.log10((counts[x] + 1) / (total + vocabulary + 1)) for x in w), 4)) for d, t in docs)
    assert sorted((r.doc_id is None, r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in rows) == expected


def test_word_scores_equal_plain_counts(spark, sf0001, monkeypatch):
    monkeypatch.setattr(lm, "BLOCK_BYTES", 20_000)  # so that there are several blocks
    table = documents(spark).withColumn("score", F.lit("own"))
    check_base(lm.score_documents(table, F.col("doc_id") % 2 == 1).collect(), ODD_TEXTS, lambda d: d is not None and d % 2 == 1)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = lm.score_documents(docs, F.col("doc_id") % 3 > 0).collect()
    check_base(rows, [(r.doc_id, r.text) for r in docs.collect()], lambda d: d % 3 > 0)
    assert all(r.score < 0 and math.isfinite(r.score) for r in rows)
    assert lm.score_documents(docs.limit(0), F.lit(True)).count() == 0
    untaught = lm.score_documents(table, F.lit(False)).collect()
    assert all(r.train_tokens == 0 and r.n_known == 0 for r in untaught)


def own_estimate(bits: list[int]) -> float:
    ones, zeros = sum(bits), len(bits) - sum(bits)
    return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.log(math.pi) - math.lgamma(len(bits) + 1)


def mixture(history: list[tuple[tuple[int, ...], int]], path: tuple[int, ...], depth: int) -> float:
    """ln of the weighted probability of the bits seen below a context, straight from the definition."""
    own = own_estimate([b for context, b in history if context[: len(path)] == path])
    if len(path) == depth:
        return own
    below = sum(mixture(history, (*path, c), depth) for c in {context[len(path)] for context, _ in history if context[: len(path)] == path})
    return np.logaddexp(own, below) - math.log(2)


def codes_of(text: str, long: bool) -> list[int]:
    return [c for flat, offsets in text_slices(pa.array([text])) for c in lm.coded(flat, offsets, long)[0].tolist()]


def contexts_of(text: str) -> list[tuple[tuple[int, ...], int]]:
    """Each byte with the bytes before it, the latest first."""
    data = [lm.END] * lm.DEPTH + list(text.encode()) + [lm.END]
    return [(tuple(data[i - back] for back in range(1, lm.DEPTH + 1)), data[i]) for i in range(lm.DEPTH, len(data))]


def bits_at(seen, byte: int, level: int):
    return [(c, (b >> (7 - level)) & 1) for c, b in seen if b >> (8 - level) == byte >> (8 - level)]


def short_table(text: str) -> np.ndarray:
    counts = np.zeros(lm.CONTEXTS * 256, dtype=np.int64)
    np.add.at(counts, codes_of(text, long=False), 1)
    return lm.context_tree(counts)


def test_short_contexts_equal_their_definition():
    text = "abracadabra, alakazam"
    seen = [(tuple(b & 31 for b in context[: lm.TOP_DEPTH]), byte) for context, byte in contexts_of(text)]
    assert [((c >> 18, (c >> 13) & 31, (c >> 8) & 31), c & 255) for c in codes_of(text, long=False)] == seen
    table = short_table(text)
    assert np.allclose((10.0 ** table.astype(np.float64)).sum(axis=1), 1, atol=1e-5)
    for context in (seen[4][0], seen[-1][0], (1, 2, 30)):
        row = table[(context[0] << 10) | (context[1] << 5) | context[2]]
        for byte in (ord("a"), ord("z"), lm.END):
            total = 0.0
            for level in range(8):
                history, bit = bits_at(seen, byte, level), (byte >> (7 - level)) & 1
                total += mixture([*history, (context, bit)], (), lm.TOP_DEPTH) - mixture(history, (), lm.TOP_DEPTH)
            assert abs(total / math.log(10) - row[byte]) < 1e-4


def below(history, path, context, bit: int, top: float) -> float:
    """Probability of a bit in a long context: a node's own estimate (for a root what the table says) and its child's, by weight."""
    here = [b for c, b in history if c[: len(path)] == path]
    own = top if len(path) == lm.TOP_DEPTH else (here.count(bit) + 0.5) / (len(here) + 1)
    if len(path) == lm.DEPTH:
        return own
    weight = math.exp(own_estimate(here) - math.log(2) - mixture(history, path, lm.DEPTH))
    return weight * own + (1 - weight) * below(history, context[: len(path) + 1], context, bit, top)


def test_long_contexts_equal_their_definition():
    text, other = "abracadabra, alakazam, abracadabra! ", "a cadabra abrac"
    table = short_table(text)
    codes = np.array(codes_of(text, long=True) + codes_of(other, long=True))
    trained = np.repeat([1, 0], [len(text) + 1, len(other) + 1])
    distinct, index = np.unique(codes, return_inverse=True)
    scores = lm.subtrees(distinct, np.bincount(index, weights=trained), table)[index]
    seen = contexts_of(text)
    for (context, byte), score in zip(seen + contexts_of(other), scores):
        # a long context starts from the classes of the last three bytes; the next step tells the bytes themselves
        classes = [b & 31 for b in context[: lm.TOP_DEPTH]]
        row = 10.0 ** table[(classes[0] << 10) | (classes[1] << 5) | classes[2]].astype(np.float64)
        total = 0.0
        for level in range(8):
            bit, low, half = (byte >> (7 - level)) & 1, byte >> (8 - level) << (8 - level), 128 >> level
            top = row[low + half * bit : low + half * (bit + 1)].sum() / row[low : low + 2 * half].sum()
            tree = lambda c: (*(b & 31 for b in c[: lm.TOP_DEPTH]), c[: lm.TOP_DEPTH + 1], *c[lm.TOP_DEPTH + 1 : -1], c[-1] & 127)
            history = [(tree(c), b) for c, b in bits_at(seen, byte, level)]
            total += math.log10(below(history, tree(context)[: lm.TOP_DEPTH], tree(context), bit, top))
        assert abs(total - score) < 1e-4


def test_score_beats_word_frequencies_on_unseen_texts(spark, sf001):
    docs = spark.read.parquet(f"{os.path.dirname(sf001)}/sf0.1/documents.parquet")
    scored = lm.score_documents(docs, F.col("doc_id") % 7 != 2).where("doc_id % 7 = 2").agg(F.sum("score"), F.sum("base_score")).first()
    assert scored[0] > scored[1]
