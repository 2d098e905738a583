"""Records from other tools' files: instruction data, benchmark tasks and load test prompts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.files import numbered_lines, read_json_records

INSTRUCTION_RECORD = "rec_id bigint, instruction string, output string, category string"
SHARED_CONVERSATION = "conv_id bigint, conversations array<struct<`from`: string, value: string>>"

LINES_PER_TASK = 6

#: A field of a comma-separated line; commas inside double quotes belong to it.
FIELD = r"""([^",]*+(?:"[^"]*+(?:"[^",]*+|$))*+)"""
CLOZE_LINE = f"^{FIELD},{FIELD},{FIELD},{FIELD},(.*)$"

#: Characters that part the words of a prompt: white space and these marks.
WORD_BREAKS = "[\\t-\\r \\u00a0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000\\ufeff,'\".?]"
LEAST_TOKENS, MOST_PROMPT_TOKENS, MOST_TOKENS = 4, 1024, 2048


def import_instructions(spark: SparkSession, files: str, out_dir: str) -> DataFrame:
    """Whole job: read instruction records from JSON files and write the `records` table for the training jobs.

    Broken records and ones without instruction or output go to the `rejected` table
    with their text and a reason.  Neither table may exist in ``out_dir`` yet.
    """
    read = read_json_records(spark, files, INSTRUCTION_RECORD)
    reason = F.when(F.col("broken"), "broken record").when(F.col("instruction").isNull(), "no instruction").when(F.col("output").isNull(), "no output")
    read = read.withColumn("reason", reason)
    read.where("reason is not null").select("raw", "reason").write.parquet(f"{out_dir}/rejected")
    read.where("reason is null").drop("raw", "broken", "reason").write.parquet(f"{out_dir}/records")
    return spark.read.parquet(f"{out_dir}/records")


def import_completion_tasks(spark: SparkSession, file: str) -> DataFrame:
    """Completion tasks from a text file with six lines each: context, number of the right ending, four endings."""
    lines, count = numbered_lines(spark, file)
    if count % LINES_PER_TASK:
        raise ValueError(f"{file} has {count} lines, not a multiple of {LINES_PER_TASK}")
    place = F.pmod("line_no", F.lit(LINES_PER_TASK))
    tasks = lines.groupBy(F.expr(f"line_no div {LINES_PER_TASK}").alias("task_no")).agg(F.array_sort(F.collect_list(F.struct(place.alias("place"), "text"))).alias("lines"))
    texts = F.col("lines.text")
    return tasks.select("task_no", texts[0].alias("context"), texts[1].cast("int").alias("gold"), F.slice(texts, 3, 4).alias("endings"))


def import_cloze_tasks(spark: SparkSession, file: str, out_dir: str) -> DataFrame:
    """Sentences with a gap and two options from a CSV file; lines that aren't one go to `rejected` with a reason.

    A line has index, sentence, two choices and the number of the right one.  Only the
    sentence may be quoted; the choices are taken as they stand.
    """
    fields = [F.regexp_extract("value", CLOZE_LINE, i) for i in range(1, 6)]
    lines = spark.read.text(file).select("value", F.col("value").rlike(CLOZE_LINE).alias("whole"), *(f.alias(name) for f, name in zip(fields, ("index", "sentence", "choice1", "choice2", "answer"))))
    sentence = F.when(F.col("sentence").startswith('"'), F.expr("substring(sentence, 2, char_length(sentence) - 2)")).otherwise(F.col("sentence"))
    lines = lines.withColumns({"sentence": sentence, "answer": F.regexp_extract("answer", r"^\s*([+-]?\d+)", 1).try_cast("int")})
    reason = F.when(~F.col("whole"), "fewer than five fields").when(~F.contains("sentence", F.lit("_")), "no gap").when(~F.coalesce(F.col("answer").isin(1, 2), F.lit(False)), "no answer")
    lines = lines.withColumn("reason", reason)
    lines.where("reason is not null").select("value", "reason").write.parquet(f"{out_dir}/rejected")
    gap = F.instr("sentence", "_")
    return lines.where("reason is null").select(
        F.col("index").try_cast("bigint").alias("index"),
        F.col("sentence").substr(F.lit(1), gap - 1).alias("before"),
        F.col("sentence").substr(gap + 1, F.length("sentence")).alias("after"),
        "choice1", "choice2", "answer",
    )


def prompt_size(text: Column) -> Column:
    """Rough number of a text's tokens: its pieces between white space and punctuation; a null text is one piece."""
    return (1 + F.coalesce(F.regexp_count(text, F.lit(WORD_BREAKS)), F.lit(0))).cast("int")


def import_load_test_prompts(spark: SparkSession, files: str) -> DataFrame:
    """Prompts of a size that suits a server load test: the first messages of conversations that a human opens."""
    talks = read_json_records(spark, files, SHARED_CONVERSATION).where(~F.col("broken") & (F.size("conversations") >= 2))
    first, second = F.get("conversations", F.lit(0)), F.get("conversations", F.lit(1))
    sized = talks.where(first["from"] == "human").select("conv_id", first["value"].alias("prompt"), prompt_size(first["value"]).alias("n_prompt_tokens"), prompt_size(second["value"]).alias("n_completion_tokens"))
    fits = (F.least("n_prompt_tokens", "n_completion_tokens") >= LEAST_TOKENS) & (F.col("n_prompt_tokens") <= MOST_PROMPT_TOKENS)
    return sized.where(fits & (F.col("n_prompt_tokens") + F.col("n_completion_tokens") <= MOST_TOKENS))
