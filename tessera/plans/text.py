"""Text preparation jobs: encoding checks, escape decoding, word normalisation, pre-token splits.

These are per-row Catalyst expressions (regular expressions, string functions
and higher-order array functions) that scale with the number of rows; only the
Unicode decomposition step runs as an Arrow-batched Python function.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.tables import read_table

# Backslash escapes resolved in prompt lists: the escape letter and the character it stands for.
SIMPLE_ESCAPES = {"n": "\n", "r": "\r", "t": "\t", "'": "'", '"': '"', "\\": "\\"}
ESCAPE_TOKEN = r"\\x[0-9a-fA-F]{2}|\\[\s\S]|\\$|[^\\]+"

# Pre-token patterns of two model families (byte-level BPE of GPT-2, and the
# Llama 3 pattern), written for Java regular expressions.
PRETOKENIZE_PATTERNS = {
    "gpt2": r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+",
    "llama3": r"(?i:'s|'t|'re|'ve|'m|'ll|'d)|[^\r\n\p{L}\p{N}]?\p{L}+|\p{N}{1,3}| ?[^\s\p{L}\p{N}]+[\r\n]*|\s*[\r\n]+|\s+(?!\S)|\s+",
}


def _files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "source_files")


def utf8_validity(spark: SparkSession, base: str) -> DataFrame:
    """Byte and character lengths of each text body, whether it is valid UTF-8, and size mismatches."""
    f = _files(spark, base).filter(F.col("body").isNotNull())
    nb = F.octet_length("body").cast("long")
    return f.select("file_id", nb.alias("n_bytes_utf8"), F.char_length("body").cast("long").alias("n_chars"), F.is_valid_utf8("body").alias("valid"), (nb != F.col("n_bytes")).alias("mismatch"))


def decode_escapes(text: Column) -> Column:
    """Resolve \\n \\r \\t \\' \\" \\\\ and \\xHH; other backslash sequences and a trailing backslash stay."""
    tokens = F.regexp_extract_all(text, F.lit(ESCAPE_TOKEN), 0)

    def one(tok: Column) -> Column:
        out = F.when(tok.startswith("\\x") & (F.length(tok) == 4), F.chr(F.conv(F.substring(tok, 3, 2), 16, 10).cast("long")))
        for letter, char in SIMPLE_ESCAPES.items():
            out = out.when(tok == F.lit("\\" + letter), F.lit(char))
        return out.otherwise(tok)

    return F.array_join(F.transform(tokens, one), "")


def escape_decode(spark: SparkSession, base: str) -> DataFrame:
    f = _files(spark, base).filter(F.lower(F.col("path")).endswith(".txt") & F.col("body").isNotNull())
    lines = f.select("file_id", F.posexplode(F.split("body", "\n")).alias("line_no", "line")).filter(F.col("line") != "")
    return lines.select("file_id", F.col("line_no").cast("int"), decode_escapes(F.col("line")).alias("decoded"))


@F.pandas_udf(T.StringType())
def nfd(texts: pd.Series) -> pd.Series:
    """Canonical decomposition (NFD), which Spark has no built-in function for."""
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFD", t))


def normalize_words(text: Column) -> Column:
    """Word-piece normalisation: accents decomposed and dropped, lower case, control characters
    removed, white space unified, and punctuation and ideographs split off as separate words."""
    t = F.regexp_replace(nfd(F.lower(text)), r"\p{Mn}", "")
    t = F.regexp_replace(t, r"[\p{Cc}\p{Cf}&&[^\t\n\r]]", "")
    t = F.regexp_replace(t, r"([\p{P}\p{S}\p{IsHan}])", " $1 ")
    return F.filter(F.split(F.trim(F.regexp_replace(t, r"\s+", " ")), " "), lambda w: w != "")


def word_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Normalised words of every document and their number."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    words = normalize_words(F.col("text"))
    return docs.select("doc_id", words.alias("words"), F.size(words).alias("n_words"))


def pretokenize(text: Column, family: str = "llama3") -> Column:
    return F.regexp_extract_all(text, F.lit(PRETOKENIZE_PATTERNS[family]), 0)


def pretokenize_regex(spark: SparkSession, base: str, family: str = "llama3") -> DataFrame:
    """Pre-token pieces of every document; the pieces concatenate back to the text."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    pieces = pretokenize(F.col("text"), family)
    return docs.select("doc_id", pieces.alias("pieces"), F.size(pieces).alias("n_pieces"), (F.array_join(pieces, "") == F.col("text")).alias("lossless"))


# ------------------------------------------------------------------ reference SQL

UTF8_VALIDITY_SQL = """
SELECT file_id, CAST(octet_length(encode(body)) AS BIGINT) AS n_bytes_utf8, CAST(length(body) AS BIGINT) AS n_chars, true AS valid,
       octet_length(encode(body)) <> n_bytes AS mismatch
FROM source_files WHERE body IS NOT NULL
"""
