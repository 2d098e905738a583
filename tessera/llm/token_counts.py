"""Count byte-pair tokens without producing them.

The symbols of a piece are a linked list; a heap holds the rank of each adjacent
pair.  The lowest rank is popped and merged until no pair has a rank, so a piece
has as many tokens as it had bytes, less its merges.
"""

from __future__ import annotations

import heapq
import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bytemap import BYTE_TO_CHAR
from tessera.llm.pretokens import PieceTable, char_slices
from tessera.session import ship_package


def merge_ranks(vocabulary: str) -> tuple[dict[tuple[str, str], int], list[str]]:
    """Rank of each mergeable pair and the special strings of a tokenizer file's JSON text."""
    model = json.loads(vocabulary)
    merges = (m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"])
    return {(a, b): rank for rank, (a, b) in enumerate(merges)}, [t["content"] for t in model["added_tokens"]]


def tokens_left(symbols: str, ranks: dict[tuple[str, str], int]) -> int:
    """Tokens that a piece's symbols come to once every ranked pair is merged, lowest rank first."""
    parts: list[str | None] = list(symbols)
    n = len(parts)
    after = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    heap = [(rank, i, parts[i], parts[i + 1]) for i in range(n - 1) if (rank := ranks.get((parts[i], parts[i + 1]))) is not None]
    heapq.heapify(heap)
    left = n
    while heap:
        _, i, a, b = heapq.heappop(heap)
        j = after[i]
        if parts[i] != a or j >= n or parts[j] != b:
            continue  # one side has merged meanwhile
        parts[i], parts[j] = a + b, None
        left -= 1
        after[i] = j = after[j]
        if j < n:
            before[j] = i
            if (rank := ranks.get((parts[i], parts[j]))) is not None:
                heapq.heappush(heap, (rank, i, parts[i], parts[j]))
        if (h := before[i]) >= 0 and (rank := ranks.get((parts[h], parts[i]))) is not None:
            heapq.heappush(heap, (rank, h, parts[h], parts[i]))
    return left


@lru_cache(2)
def counter(vocabulary: str) -> tuple[PieceTable, list[str]]:
    ranks, special = merge_ranks(vocabulary)
    count = lambda pieces: [tokens_left(p.encode().decode("latin-1").translate(BYTE_TO_CHAR), ranks) for p in pieces]
    return PieceTable(count), special


def count_texts(texts: list[str], vocabulary: str) -> np.ndarray:
    """Tokens of each text.  A special string inside a text is one token and parts what stands around it."""
    table, special = counter(vocabulary)
    extra, parts, owner = np.zeros(len(texts), dtype=np.int64), [], []
    for i, text in enumerate(texts):
        pieces = [text]
        for mark in special:
            if mark in text:
                split = [p.split(mark) for p in pieces]
                extra[i] += sum(len(s) - 1 for s in split)
                pieces = [p for s in split for p in s]
        parts += pieces
        owner += [i] * len(pieces)
    counts, index, offsets = table.pieces(parts)
    total = np.concatenate([[0], np.cumsum(np.array(counts, dtype=np.int64)[index])]) if counts else np.zeros(1, dtype=np.int64)
    np.add.at(extra, owner, total[offsets[1:]] - total[offsets[:-1]])
    return extra


def token_count(spark: SparkSession, text: Column, vocabulary_path: str) -> Column:
    """Tokens of a text column under a byte-level BPE tokenizer file (JSON).

    No begin or end token is counted and nothing is truncated; null counts as an
    empty text, which has no tokens.
    """
    ship_package(spark)
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        done = [count_texts(part, vocabulary.value) for part in char_slices(texts)]
        return pa.array(np.concatenate(done) if done else [], type=pa.int64())

    return count(text)
