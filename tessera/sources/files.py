"""Text and JSON files that other tools write or read: records one by one, numbered lines, framed parts."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

BROKEN = "_broken"


def json_texts(spark: SparkSession, path: str) -> DataFrame:
    """(raw) with the text of every record in a folder of JSON files, whole or broken.

    A file holds either one record per line or, if its first character is `[`, one array.
    Files with lines are split over tasks; an array is read whole by one task.  If an
    array isn't valid JSON, its lines count as records, so that only damaged ones are lost.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("at"))
    first = lines.where("start = 0").where(F.col("value").rlike(r"\S")).groupBy("file").agg(F.min_by("value", "at").alias("head"))
    arrays = first.where(F.ltrim("head").startswith("[")).select("file")
    records = lines.join(F.broadcast(arrays), "file", "left_anti").select(F.col("value").alias("raw"))  # as many names as there are files
    names = [unquote(r.file) for r in arrays.collect()]
    if names:
        texts = spark.read.text(names, wholetext=True).select("value", F.from_json("value", "array<string>").alias("items"))
        parts = F.transform(F.split("value", r"\r?\n"), lambda line: F.regexp_replace(line, r"^\s*[\[,]?\s*|\s*[,\]]?\s*$", ""))
        records = records.unionByName(texts.select(F.explode(F.coalesce("items", parts)).alias("raw")))
    return records.where(F.col("raw").rlike(r"\S"))


def read_json_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The fields of `schema` for every record of a folder of JSON files, with `raw` (its text) and `broken`.

    Missing fields are null.  Text that looks like a number stays text.  A record that
    isn't an object, breaks off or has a value that doesn't fit its type is broken.
    """
    parsed = F.from_json("raw", f"{schema}, {BROKEN} string", {"columnNameOfCorruptRecord": BROKEN})
    records = json_texts(spark, path).select("raw", parsed.alias("record"))
    return records.select("record.*", "raw").withColumn("broken", F.col(BROKEN).isNotNull()).drop(BROKEN)


def numbered_lines(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """(line_no, text) of a text file, or of a folder's files in order of their names, from 0; and the number of lines.

    Every split counts its own lines; one number per split gives the place of its first line.
    """
    checkpoint_root(spark)
    lines = spark.read.text(path).select(F.col("value").alias("text"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("at"))
    lines = lines.checkpoint()
    splits = lines.groupBy("file", "start").agg(F.min("at").alias("first"), F.count("*").alias("n")).orderBy("file", "start").collect()
    shifts, total = [], 0
    for split in splits:
        shifts.append((split.file, split.start, total - split.first))
        total += split.n
    shifts = F.broadcast(spark.createDataFrame(shifts, "file string, start bigint, shift bigint"))
    return lines.join(shifts, ["file", "start"]).select((F.col("at") + F.col("shift")).alias("line_no"), "text"), total


def write_lines(lines: DataFrame, path: str, head: str | None = None, tail: str | None = None, joint: str = "") -> None:
    """Write a column of texts to a folder of text files, each with a head and a tail line of its own.

    `joint` stands before every line but a file's first one.
    """

    def framed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = ""
        if head is not None:
            yield pa.RecordBatch.from_pydict({"line": [head]})
        for batch in batches:
            texts = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_pydict({"line": [(joint if i else before) + text for i, text in enumerate(texts)]}, schema=pa.schema([("line", pa.string())]))
            before = joint if texts else before
        if tail is not None:
            yield pa.RecordBatch.from_pydict({"line": [tail]})

    lines.mapInArrow(framed, "line string").write.text(path)


def csv_line(columns: list[Column]) -> Column:
    """One line of CSV: values quoted and their quotes doubled; null is nothing at all, so it differs from an empty text."""
    quoted = lambda c: F.concat(F.lit('"'), F.replace(c.cast("string"), F.lit('"'), F.lit('""')), F.lit('"'))
    return F.concat_ws(",", *(F.coalesce(quoted(c), F.lit("")) for c in columns))


def sql_literal(column: Column, kind: str) -> Column:
    """The value as standard SQL writes it; apostrophes in texts are doubled."""
    text = column.cast("string")
    if kind in ("string", "timestamp"):
        text = F.concat(F.lit("'"), F.replace(text, F.lit("'"), F.lit("''")), F.lit("'"))
    return F.coalesce(text, F.lit("NULL"))
