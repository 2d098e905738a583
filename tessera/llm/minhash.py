"""Document fingerprints: MinHash signatures over word shingles.

Each universal hash permutes the shingles of a text, and the smallest value under
each one makes up the signature.  Two signatures agree in about as many places as
the Jaccard similarity of the shingle sets.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.packing import mixed, shingles, text_slices, words
from tessera.session import ship_package

PERMUTATIONS = 128
SHINGLE_WORDS = 5


@lru_cache(4)
def permutations(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors and offsets of `count` hashes x -> a x + b modulo 2^32, one to one since a is odd."""
    rng = np.random.default_rng(7)
    return rng.integers(0, 2**31, count, dtype=np.uint32) * np.uint32(2) + np.uint32(1), rng.integers(0, 2**32, count, dtype=np.uint32)


def signatures(hashes: np.ndarray, offsets: np.ndarray, count: int = PERMUTATIONS) -> np.ndarray:
    """(texts, count) smallest values; a text without shingles has the largest value everywhere."""
    out = np.full((len(offsets) - 1, count), 0xFFFFFFFF, dtype=np.uint32)
    filled = np.diff(offsets) > 0
    if filled.any():
        x, starts = (hashes >> np.uint64(32)).astype(np.uint32), offsets[:-1][filled]
        for i, (a, b) in enumerate(zip(*permutations(count))):
            out[filled, i] = np.minimum.reduceat(x * a + b, starts)
    return out


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """(texts, bands) hashes of successive parts of the signatures."""
    rows = signature.shape[1] // bands
    parts = signature[:, : bands * rows].astype(np.uint64).reshape(len(signature), bands, rows)
    key = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2]).copy()
    for i in range(rows):
        key = mixed(key ^ parts[:, :, i])
    return key


def fingerprint(spark: SparkSession, text: Column, words_each: int = SHINGLE_WORDS) -> Column:
    """Two hexadecimal digits for each permutation: a hash of its smallest value.

    Case of A-Z and kinds of white space don't matter.  Null counts as an empty text.
    """
    ship_package(spark)

    @F.arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        done = []
        for data, offsets in text_slices(texts):
            # the last byte of a x + b follows from the last byte of x alone, so all bits are mixed first
            short = (mixed(signatures(*shingles(*words(data, offsets), words_each)).astype(np.uint64)) >> np.uint64(56)).astype(np.uint8)
            done += [row.tobytes().hex() for row in short]
        return pa.array(done, type=pa.string())

    return fingerprint(text)


def likeness(spark: SparkSession, a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two fingerprints, from 0 to 1; 0 if one is null.

    One place in 256 agrees by chance and is taken off.
    """
    ship_package(spark)

    @F.arrow_udf("double")
    def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a.to_pylist(), b.to_pylist()):
            same = np.mean(np.frombuffer(bytes.fromhex(x), np.uint8) == np.frombuffer(bytes.fromhex(y), np.uint8)) if x and y else 0.0
            out.append(max(0.0, (same * 256 - 1) / 255))
        return pa.array(out, type=pa.float64())

    return likeness(a, b)


def near_duplicates(docs: DataFrame, similarity: int = 80, words_each: int = SHINGLE_WORDS, text: str = "text") -> DataFrame:
    """docs with `copy_class`: documents of a class are linked by a Jaccard similarity of `similarity` percent or more.

    Signature bands meet in a Spark join, and the full shingle sets verify the links.
    """
    from tessera.llm.ngram_join import link_documents

    return link_documents(docs, similarity, words_each, text).withColumnRenamed("set_class", "copy_class").drop("n_shingles")
