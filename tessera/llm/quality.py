"""Document quality from supervised subword embeddings.

Words, word pairs and the character n-grams inside words are hashed to learned
vectors.  A document is the mean of its vectors, and a softmax layer on top tells
good from bad.  Training is stochastic gradient descent in numpy over a bounded
sample of labelled documents; scoring runs over every whole text on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.packing import mixed, run_hashes, segments
from tessera.llm.pretokens import char_slices
from tessera.session import ship_package

BUCKET_BITS = 18
CHAR_NGRAMS = (3, 5)
SPACE_POINTS = (9, 10, 11, 12, 13, 32)


def hashed_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(bucket of each feature, the text it belongs to) for a few texts, case kept."""
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    values = mixed(points.astype(np.uint64) + np.uint64(1))
    inside = ~np.isin(points, SPACE_POINTS)
    owner = np.repeat(np.arange(len(texts)), lengths)

    starts, ends = segments(inside, offsets)
    word = run_hashes(values, starts, ends)
    word_owner = owner[starts]
    pairs = word[:-1] * np.uint64(3) - word[1:] * np.uint64(3)  # a repeated word gives 0, whichever word it is
    within = word_owner[:-1] == word_owner[1:]
    # a repeated word counts once for each of its characters, or its own n-grams would drown it
    times = np.where(pairs == 0, (ends - starts)[1:], 1)[within]
    hashes = [word, np.repeat(mixed(pairs + np.uint64(7))[within], times)]
    owners = [word_owner, np.repeat(word_owner[:-1][within], times)]

    outside = np.concatenate([[0], np.cumsum(~inside)])
    for n in CHAR_NGRAMS:
        count = len(points) - n + 1
        if count <= 0:
            continue
        gram = np.zeros(count, dtype=np.uint64)
        for j in range(n):
            gram = gram * np.uint64(0x100000001B3) + values[j : j + count]
        # white space may stand at either end, as a word's border, but not inside
        keep = (outside[n - 1 : n - 1 + count] == outside[1 : 1 + count]) & (owner[:count] == owner[n - 1 :])
        hashes.append(mixed(gram[keep] + np.uint64(n)))
        owners.append(owner[:count][keep])
    return (np.concatenate(hashes) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.concatenate(owners)


@dataclass
class QualityModel:
    """What the learned vectors add to the log-odds of label 1, by bucket, and the bias."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability of label 1; a text without words gets the bias alone."""
        buckets, owners = hashed_features(texts)
        total = np.bincount(owners, weights=self.weights[buckets], minlength=len(texts))
        count = np.bincount(owners, minlength=len(texts))
        return 1 / (1 + np.exp(-(total / np.maximum(count, 1) + self.bias)))


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, dim: int = 8, epochs: int = 6, rate: float = 0.3, seed: int = 1) -> QualityModel:
    """Fit vectors and softmax layer to documents given as (distinct buckets, their shares of the document)."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dim, 1 / dim, size=(1 << BUCKET_BITS, dim)).astype(np.float32)
    layer = rng.uniform(-0.5, 0.5, size=(dim, 2)).astype(np.float32)
    bias = np.log(np.maximum(np.bincount(labels, minlength=2), 1) / max(len(labels), 1)).astype(np.float32)
    steps = np.full(1 << BUCKET_BITS, 1e-8, dtype=np.float32)  # squared gradients so far, which scale each vector's rate
    layer_steps = np.full_like(layer, 1e-8)
    for _ in range(epochs if len(rows) else 0):
        for i in rng.permutation(len(rows)):
            buckets, shares = rows[i]
            hidden = shares @ vectors[buckets]
            logits = hidden @ layer + bias
            wrong = np.exp(logits - logits.max())
            wrong /= wrong.sum()
            wrong[labels[i]] -= 1
            back = layer @ wrong
            gradient = np.outer(hidden, wrong)
            layer_steps += gradient**2
            layer -= rate * gradient / np.sqrt(layer_steps)
            steps[buckets] += shares**2 * float(back @ back)
            vectors[buckets] -= (rate * shares / np.sqrt(steps[buckets]))[:, None] * back
    odds = layer[:, 1] - layer[:, 0]
    return QualityModel((vectors @ odds).astype(np.float32), float(bias[1] - bias[0]))


def document_features(texts: list[str]) -> list[dict]:
    """Distinct buckets of each text and the share of its features that fall into them, packed."""
    out = []
    for text in texts:
        buckets, counts = np.unique(hashed_features([text])[0], return_counts=True) if text else (np.zeros(0), np.zeros(0))
        out.append({"buckets": buckets.astype("<i4").tobytes(), "shares": (counts / max(counts.sum(), 1)).astype("<f4").tobytes()})
    return out


def fit_quality(docs: DataFrame, labels: DataFrame, max_documents: int = 4000) -> QualityModel:
    """Learn from labelled documents (`doc_id`, `text` and `doc_id`, `quality`).

    At most about `max_documents` labelled documents are used, those with the
    smallest hashes of their ids, so the sample is the same on every run and does
    not depend on the order of rows.  Labels other than 0 and 1 and labels without
    an id are ignored.  Repeated labels count as often as they stand there.
    """
    spark = docs.sparkSession
    ship_package(spark)
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    chosen = usable.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_documents)

    @F.arrow_udf("struct<buckets: binary, shares: binary>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array(document_features([t or "" for t in texts.to_pylist()]), type=pa.struct([("buckets", pa.binary()), ("shares", pa.binary())]))

    # the sample's ids are few by its limit, so they go to the documents
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", features("text").alias("f"))
    rows = sorted(sample.collect(), key=lambda r: (r.doc_id, r.quality, r.f.buckets))
    packed = [(np.frombuffer(r.f.buckets, "<i4"), np.frombuffer(r.f.shares, "<f4")) for r in rows]
    return train(packed, np.array([r.quality for r in rows], dtype=np.int64))


def quality_score(spark: SparkSession, text: Column, model: QualityModel) -> Column:
    """Score of a text column between 0 and 1; null is an empty text."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        done = [shared.value.scores(part) for part in char_slices(texts)]
        return pa.array(np.concatenate(done) if done else [], type=pa.float64())

    return score(text)
