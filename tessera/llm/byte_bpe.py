"""Byte-level BPE over Arrow batches: encode texts to ids with offsets, decode ids to bytes.

The tokenizers library merges the bytes, written as printable characters.  Rank
files list tokens only, so every way to join a token from two others becomes a
merge of that token's rank.  Ids travel packed as little-endian unsigned 32-bit
integers, four bytes a token, the form training files take.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from tessera.llm.bytemap import BYTE_TO_CHAR
from tessera.llm.pretokens import PieceTable, char_slices
from tessera.session import ship_package


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file (`base64 rank` on each line), in order of rank."""
    with open(path, "rb") as f:
        rows = [line.split() for line in f if line.strip()]
    tokens = sorted((int(rank), base64.b64decode(token)) for token, rank in rows)
    if [rank for rank, _ in tokens] != list(range(len(tokens))):
        raise ValueError(f"ranks in {path} are not 0 to {len(tokens) - 1}")
    return [token for _, token in tokens]


def printable(data: bytes) -> str:
    return data.decode("latin-1").translate(BYTE_TO_CHAR)


def build_tokenizer(tokens: list[bytes]) -> Tokenizer:
    """A tokenizer for single pieces of text whose ids are the ranks."""
    ranks = {token: rank for rank, token in enumerate(tokens)}
    merges = []
    for token in tokens:
        ways = [(ranks[a], ranks[b], a, b) for i in range(1, len(token)) if (a := token[:i]) in ranks and (b := token[i:]) in ranks]
        merges += [(printable(a), printable(b)) for _, _, a, b in sorted(ways)]
    return Tokenizer(models.BPE(vocab={printable(t): r for t, r in ranks.items()}, merges=merges, ignore_merges=True))


@lru_cache(2)
def encoder(tokens: tuple[bytes, ...]) -> PieceTable:
    tokenizer = build_tokenizer(list(tokens))

    def encode(pieces: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch([printable(p.encode()) for p in pieces], add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    return PieceTable(encode)


@lru_cache(2)
def token_lengths(tokens: tuple[bytes, ...]) -> np.ndarray:
    return np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens))


def encode_texts(texts: list[str], tokens: tuple[bytes, ...]) -> list[bytes]:
    """Packed ids of each text."""
    ids, index, offsets = encoder(tokens).pieces(texts)
    order = index.tolist()
    bounds = offsets.tolist()
    return [b"".join([ids[i] for i in order[a:b]]) for a, b in zip(bounds, bounds[1:])]


def decode_ids(packed: bytes, tokens: tuple[bytes, ...]) -> bytes:
    """The bytes that packed ids stand for."""
    return b"".join([tokens[i] for i in np.frombuffer(packed, dtype="<u4").tolist()])


def char_spans(text: str, packed: bytes, tokens: tuple[bytes, ...]) -> np.ndarray:
    """Start and end of each token in characters of the text.

    Tokens that share a character all cover it.
    """
    ends = np.cumsum(token_lengths(tokens)[np.frombuffer(packed, dtype="<u4")])
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    char = np.cumsum((data & 0xC0) != 0x80) - 1  # the character that each byte belongs to
    starts = np.concatenate([[0], ends[:-1]])[: len(ends)]
    return np.stack([char[starts], char[ends - 1] + 1], axis=1) if len(ends) else np.zeros((0, 2), dtype=np.int64)


class ByteBpe:
    """Column functions for one rank file."""

    def __init__(self, spark: SparkSession, ranks_path: str):
        ship_package(spark)
        self.tokens = spark.sparkContext.broadcast(tuple(read_ranks(ranks_path)))

    def encode(self, text: Column) -> Column:
        """Packed ids of a text column; no special tokens are read or added, null is an empty text."""
        tokens = self.tokens

        @F.arrow_udf("binary")
        def encode(texts: pa.Array) -> pa.Array:
            parts = char_slices(texts)
            return pa.array([ids for part in parts for ids in encode_texts(part, tokens.value)], type=pa.binary())

        return encode(text)

    def decode(self, ids: Column) -> Column:
        """The bytes of packed ids.  A slice of a text may begin or end inside a character, so bytes, not a string."""
        tokens = self.tokens

        @F.arrow_udf("binary")
        def decode(packed: pa.Array) -> pa.Array:
            return pa.array([decode_ids(p or b"", tokens.value) for p in packed.to_pylist()], type=pa.binary())

        return decode(ids)

    def decode_text(self, ids: Column) -> Column:
        """The decoded string; a character cut in two at either end becomes U+FFFD."""
        tokens = self.tokens

        @F.arrow_udf("string")
        def decode(packed: pa.Array) -> pa.Array:
            return pa.array([decode_ids(p or b"", tokens.value).decode("utf-8", "replace") for p in packed.to_pylist()], type=pa.string())

        return decode(ids)

    def spans(self, text: Column, ids: Column) -> Column:
        """[start, end) of each token in characters of its text."""
        tokens = self.tokens

        @F.arrow_udf("array<array<int>>")
        def spans(texts: pa.Array, packed: pa.Array) -> pa.Array:
            rows = [char_spans(t or "", p or b"", tokens.value).tolist() for t, p in zip(texts.to_pylist(), packed.to_pylist())]
            return pa.array(rows, type=pa.list_(pa.list_(pa.int32())))

        return spans(text, ids)


def token_ids(packed: Column) -> Column:
    """Packed ids as an array of integers."""
    n = F.length(packed) / 4
    part = lambda i: F.reverse(F.substring(F.hex(packed), i * 8 + 1, F.lit(8)))
    # each byte's two digits are in order, the bytes are not: reverse all digits, then mend the pairs
    number = lambda i: F.conv(F.regexp_replace(part(i), "(.)(.)", "$2$1"), 16, 10).cast("int")
    return F.when(n > 0, F.transform(F.sequence(F.lit(0), n.cast("int") - 1), number)).otherwise(F.array().cast("array<int>"))


def encode_documents(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """docs with `token_ids` (packed) and `n_tokens`; columns of those names are replaced."""
    bpe = ByteBpe(docs.sparkSession, ranks_path)
    kept = docs.drop("token_ids", "n_tokens")
    return kept.withColumn("token_ids", bpe.encode(F.col(text))).withColumn("n_tokens", (F.length("token_ids") / 4).cast("long"))
