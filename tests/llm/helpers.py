"""Small document tables that the tests build, odd rows included."""

from __future__ import annotations

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"

#: Made up for the tests: nulls, empty and very short texts, repeated rows and ids, control strings, other alphabets.
ODD_TEXTS = [
    (1, "The cat sat on the mat."),
    (1, "The cat sat on the mat."),
    (2, None),
    (3, ""),
    (4, " \n\t "),
    (None, "no id here"),
    (5, "one"),
    (6, "It's  we'll\n\n  they're 12345 ½ ... 中文字 🙂🙂 <|endoftext|> done"),
    (7, "word " * 30_000),
    (8, "x" * 50_000),
]


def documents(spark, rows=ODD_TEXTS):
    return spark.createDataFrame([(i, t, None, None, None if t is None else len(t)) for i, t in rows], DOCUMENT)
