"""Instruction-tuning data: prompt rendering, seeded splits, step plans, de-duplication, vocabulary."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import collapse_ws, strip_ws
from tessera.operators.ordered import running_totals
from tessera.session import new_folder
from tessera.sources.tables import read_table

# Prompt templates per model family, in lookup order; {CATEGORY}, {INPUT} and
# {OUTPUT} are filled with the trimmed record fields.
INSTRUCTION_TEMPLATES = {
    "EXAONE": (
        "[|system|]You are EXAONE model from LG AI Research, a helpful assistant.[|endofturn|]\n\n"
        "[|user|]\n[Category: {CATEGORY}]\n{INPUT}\n[|assistant|]{OUTPUT}[|endofturn|]"
    ),
    "LLAMA": (
        "<|begin_of_text|><|start_header_id|>system<|end_header_id|>\n"
        "Below is an instruction that describes a task, paired with an input that provides further context. "
        "Write a response that appropriately completes the request.<|eot_id|><|start_header_id|>user<|end_header_id|>\n\n"
        "[Category: {CATEGORY}]\n{INPUT}<|eot_id|><|start_header_id|>assistant<|end_header_id|>\n\n{OUTPUT}<|eot_id|>"
    ),
    "GEMMA": (
        "<bos><start_of_turn>system\n"
        "Below is an instruction that describes a task, paired with an input that provides further context. "
        "Write a response that appropriately completes the request.\n<end_of_turn>\n<start_of_turn>user\n"
        "[Category: {CATEGORY}]\n{INPUT}<end_of_turn>\n<start_of_turn>model\n{OUTPUT}\n<end_of_turn>"
    ),
    "ALPACA": (
        "Below is an instruction that describes a task, paired with an input that provides further context. "
        "Write a response that appropriately completes the request.\n"
        "[Category: {CATEGORY}]\n### Instruction:\n{INPUT}\n\n### Response:\n{OUTPUT}"
    ),
}

DEFAULT_MODEL = "alpaca-7b"
SPLIT_SEED = 42
TEST_FRACTION = 0.05


class UnknownModelFamily(ValueError):
    """No template family key is contained in the model name."""


def template_family(model_name: str) -> str:
    """First family key (in lookup order) contained in the model name, case-insensitively."""
    for key in INSTRUCTION_TEMPLATES:
        if key.lower() in model_name.lower():
            return key
    raise UnknownModelFamily(f"no prompt template for model {model_name!r}")


def render_instruction(df: DataFrame, family: str) -> F.Column:
    """The family's template filled with trimmed instruction, output and category ('' when null)."""
    tmpl = INSTRUCTION_TEMPLATES[family]
    values = {
        "CATEGORY": F.coalesce(strip_ws(F.col("category")), F.lit("")),
        "INPUT": strip_ws(F.col("instruction")),
        "OUTPUT": strip_ws(F.col("output")),
    }
    parts: list[F.Column] = []
    rest = tmpl
    while rest:
        positions = [(rest.find("{" + k + "}"), k) for k in values if rest.find("{" + k + "}") >= 0]
        if not positions:
            parts.append(F.lit(rest))
            break
        pos, key = min(positions)
        if pos:
            parts.append(F.lit(rest[:pos]))
        parts.append(values[key])
        rest = rest[pos + len(key) + 2 :]
    return F.concat(*parts)


def split_order(seed: int) -> F.Column:
    """Seeded, partition-independent order key of a record: md5 of 'rec_id|seed'."""
    return F.md5(F.concat_ws("|", F.col("rec_id").cast("string"), F.lit(str(seed))))


def test_size(n: int, fraction: float = TEST_FRACTION) -> int:
    return math.floor(fraction * n + 0.5)


def split_limit(keyed: DataFrame, n_test: int) -> Row | None:
    """The last of the n_test smallest (key, rec_id) pairs.

    Keys are hashes, so counting them by their first digits leaves one small part to sort.
    """
    if not n_test:
        return None
    start = F.substring("key", 1, 4)
    before = 0
    for part, n in sorted(keyed.groupBy(start).count().collect()):
        if before + n >= n_test:
            break
        before += n
    return keyed.where(start == part).orderBy("key", "rec_id").limit(n_test - before).agg(F.max(F.struct("key", "rec_id"))).first()[0]


def seeded_split(df: DataFrame, fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``split``: round(fraction * n) rows are 'test', those with the smallest seeded order keys.

    The key is a pure function of (seed, rec_id), so every row compares its own with
    the largest one that belongs to the test rows; nothing is sorted or joined as a whole.
    """
    key = split_order(seed)
    keyed = df.select(key.alias("key"), "rec_id")
    last = split_limit(keyed, test_size(keyed.count(), fraction))
    is_test = F.lit(False) if last is None else F.struct(key.alias("key"), "rec_id") <= F.struct(F.lit(last["key"]).alias("key"), F.lit(last["rec_id"]).cast("bigint").alias("rec_id"))
    return df.withColumn("split", F.when(is_test, "test").otherwise("train"))


def training_split(spark: SparkSession, base: str, fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED) -> DataFrame:
    """Seeded 95/5 train/test split of instruction records."""
    return seeded_split(read_table(spark, base, "instructions").select("rec_id"), fraction, seed).select("rec_id", "split")


def instruction_training_text(spark: SparkSession, base: str, model_name: str = DEFAULT_MODEL, out_dir: str | None = None) -> DataFrame:
    """Whole job: render records with the family template, reject incomplete ones, split and write.

    Writes ``train``, ``test`` and ``rejected`` tables under ``out_dir`` (a new
    folder for each run) and returns the written training text table read back.
    """
    family = template_family(model_name)
    rec = read_table(spark, base, "instructions")
    out_dir = out_dir or new_folder(spark, "instruction_training_text")
    bad = F.when(F.col("instruction").isNull(), F.lit("null instruction")).when(F.col("output").isNull(), F.lit("null output"))
    rec = seeded_split(rec).withColumn("reject_reason", bad)  # the same split as in training_split, whatever is rejected
    rejected = rec.filter(F.col("reject_reason").isNotNull()).select("rec_id", "source_file", "line_no", "reject_reason")
    good = rec.filter(F.col("reject_reason").isNull())
    split = good.select("rec_id", "category", render_instruction(good, family).alias("text"), "split")
    split.write.partitionBy("split").parquet(f"{out_dir}/text")
    rejected.write.parquet(f"{out_dir}/rejected")
    return spark.read.parquet(f"{out_dir}/text").select("rec_id", "category", "text", "split")


def dataset_split_sizes(spark: SparkSession, base: str) -> DataFrame:
    rec = read_table(spark, base, "instructions")
    cat = F.lower(strip_ws(F.col("category")))
    cat = F.when(cat.isNull() | (cat == ""), F.lit("(none)")).otherwise(cat)
    return (
        rec.withColumn("category_norm", cat)
        .groupBy("source_file", "category_norm")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.countDistinct(F.struct("instruction", "output")).alias("n_distinct_texts"),
            F.avg(F.char_length("output").cast("double")).alias("avg_output_chars"),
        )
    )


def _train_ranked(spark: SparkSession, base: str) -> tuple[DataFrame, int]:
    split = training_split(spark, base)
    train = split.filter(F.col("split") == "train").select("rec_id")
    ranked = running_totals(train, [], ["rec_id"], index_col="k1")
    return ranked, train.count()


def train_step_plan(
    spark: SparkSession, base: str, batch: int = 2, accum: int = 4, epochs: int = 3, save_steps: int = 500, eval_steps: int = 500
) -> DataFrame:
    """Epoch, optimiser step and micro-batch of each used training record."""
    ranked, n = _train_ranked(spark, base)
    per_step = batch * accum
    spe = n // per_step
    used = ranked.filter(F.col("k1") <= spe * per_step).withColumn("k", F.col("k1") - 1)
    plan = used.select("rec_id", "k", F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch"))
    step = (F.col("epoch") - 1) * spe + F.floor(F.col("k") / per_step) + 1
    return plan.select(
        "rec_id",
        F.col("epoch").cast("int"),
        step.cast("int").alias("step"),
        F.floor(F.col("k") / batch).cast("int").alias("micro_batch"),
        (step % save_steps == 0).alias("checkpoint"),
        (step % eval_steps == 0).alias("evaluate"),
    )


def learning_rate_table(spark: SparkSession, base: str, peak: float = 2e-4, warmup_ratio: float = 0.1, epochs: int = 3, per_step: int = 8) -> DataFrame:
    """Linear-with-warm-up and cosine learning rate for every optimiser step of the plan."""
    n = read_table(spark, base, "instructions").count()
    n_train = n - test_size(n)
    total = epochs * (n_train // per_step)
    warm = math.ceil(warmup_ratio * total)
    steps = spark.range(1, total + 1).select(F.col("id").cast("int").alias("step"))
    s = F.col("step").cast("double")
    denom = float(max(1, total - warm))
    lr = F.when(s <= warm, F.lit(peak) * s / F.lit(float(max(warm, 1)))).otherwise(F.lit(peak) * (F.lit(float(total)) - s) / denom)
    cos = F.when(s <= warm, F.lit(peak) * s / F.lit(float(max(warm, 1)))).otherwise(
        F.lit(peak) * 0.5 * (1 + F.cos(F.lit(math.pi) * (s - warm) / denom))
    )
    return steps.select("step", lr.alias("lr"), cos.alias("lr_cosine"))


def instruction_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Records whose normalised (instruction, output) repeats another record."""
    rec = read_table(spark, base, "instructions").filter(F.col("instruction").isNotNull() & F.col("output").isNotNull())
    norm = rec.select("rec_id", F.lower(collapse_ws(F.col("instruction"))).alias("ni"), collapse_ws(F.col("output")).alias("no"))
    groups = norm.groupBy("ni", "no").agg(F.min("rec_id").alias("keep_rec_id"), F.count(F.lit(1)).alias("group_size")).filter(F.col("group_size") >= 2)
    return norm.join(groups, ["ni", "no"]).select(
        "rec_id", "keep_rec_id", (F.col("rec_id") == F.col("keep_rec_id")).alias("is_kept"), "group_size"
    )


def corpus_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """Word vocabulary (runs of a-z after lower-casing) ranked by count, ties by word."""
    rec = read_table(spark, base, "instructions")
    words = rec.select(
        F.explode(
            F.concat(
                F.coalesce(F.regexp_extract_all(F.lower("instruction"), F.lit("[a-z]+"), 0), F.array().cast("array<string>")),
                F.coalesce(F.regexp_extract_all(F.lower("output"), F.lit("[a-z]+"), 0), F.array().cast("array<string>")),
            )
        ).alias("word")
    )
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    ranked = running_totals(counts.withColumn("_neg", -F.col("cnt")), [], ["_neg", "word"], index_col="k")
    return ranked.select((F.col("k") - 1).cast("int").alias("id"), "word", "cnt")


# ------------------------------------------------------------------ reference SQL

WS = "[ \\t\\n\\r\\f\\x0B]"

DATASET_SPLIT_SIZES_SQL = f"""
SELECT source_file, category_norm, count(*) AS n_records, count(DISTINCT row(instruction, output)) AS n_distinct_texts,
       avg(length(output))::DOUBLE AS avg_output_chars
FROM (SELECT *, CASE WHEN c IS NULL OR c = '' THEN '(none)' ELSE c END AS category_norm
      FROM (SELECT *, lower(regexp_replace(category, '^{WS}+|{WS}+$', '', 'g')) AS c FROM instructions))
GROUP BY source_file, category_norm
"""

INSTRUCTION_DEDUP_SQL = f"""
WITH n AS (SELECT rec_id,
                  lower(regexp_replace(regexp_replace(instruction, '{WS}+', ' ', 'g'), '^{WS}+|{WS}+$', '', 'g')) AS ni,
                  regexp_replace(regexp_replace(output, '{WS}+', ' ', 'g'), '^{WS}+|{WS}+$', '', 'g') AS no
           FROM instructions WHERE instruction IS NOT NULL AND output IS NOT NULL),
g AS (SELECT ni, no, min(rec_id) AS keep_rec_id, count(*) AS group_size FROM n GROUP BY ni, no HAVING count(*) >= 2)
SELECT rec_id, keep_rec_id, rec_id = keep_rec_id AS is_kept, group_size FROM n JOIN g USING (ni, no)
"""

CORPUS_VOCABULARY_SQL = """
WITH w AS (SELECT unnest(regexp_extract_all(lower(instruction), '[a-z]+')) AS word FROM instructions
           UNION ALL SELECT unnest(regexp_extract_all(lower(output), '[a-z]+')) FROM instructions),
c AS (SELECT word, count(*) AS cnt FROM w GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word::BLOB) - 1 AS INTEGER) AS id, word, cnt FROM c
"""

SPLIT_ROWS_SQL = """
SELECT rec_id, CASE WHEN row_number() OVER (ORDER BY md5(CAST(rec_id AS VARCHAR) || '|42'), rec_id) <= CAST(floor(0.05 * count(*) OVER () + 0.5) AS BIGINT)
                    THEN 'test' ELSE 'train' END AS split
FROM instructions
"""

TRAINING_SPLIT_SQL = SPLIT_ROWS_SQL

TRAIN_STEP_PLAN_SQL = f"""
WITH t AS (SELECT rec_id, row_number() OVER (ORDER BY rec_id) - 1 AS k, count(*) OVER () AS n FROM ({SPLIT_ROWS_SQL}) WHERE split = 'train'),
u AS (SELECT *, n // 8 AS spe FROM t WHERE k < (n // 8) * 8),
p AS (SELECT rec_id, k, spe, e.epoch FROM u, (SELECT unnest([1, 2, 3]) AS epoch) e)
SELECT rec_id, CAST(epoch AS INTEGER) AS epoch, CAST((epoch - 1) * spe + k // 8 + 1 AS INTEGER) AS step,
       CAST(k // 2 AS INTEGER) AS micro_batch,
       ((epoch - 1) * spe + k // 8 + 1) % 500 = 0 AS checkpoint, ((epoch - 1) * spe + k // 8 + 1) % 500 = 0 AS evaluate
FROM p
"""

LEARNING_RATE_TABLE_SQL = f"""
WITH n AS (SELECT 3 * (count(*) // 8) AS t FROM ({SPLIT_ROWS_SQL}) WHERE split = 'train'),
w AS (SELECT t, CAST(ceil(0.1 * t) AS BIGINT) AS w FROM n),
s AS (SELECT CAST(r.step AS INTEGER) AS step, t, w FROM w, range(1, t + 1) r(step))
SELECT step,
       CASE WHEN step <= w THEN 2e-4 * step / greatest(w, 1) ELSE 2e-4 * (t - step) / greatest(1, t - w) END AS lr,
       CASE WHEN step <= w THEN 2e-4 * step / greatest(w, 1) ELSE 2e-4 * 0.5 * (1 + cos(pi() * (step - w) / greatest(1, t - w))) END AS lr_cosine
FROM s
"""

INSTRUCTION_TRAINING_TEXT_SQL = f"""
WITH g AS (SELECT * FROM instructions WHERE instruction IS NOT NULL AND output IS NOT NULL),
s AS (SELECT rec_id, CASE WHEN row_number() OVER (ORDER BY md5(CAST(rec_id AS VARCHAR) || '|42'), rec_id) <= CAST(floor(0.05 * count(*) OVER () + 0.5) AS BIGINT)
                          THEN 'test' ELSE 'train' END AS split FROM instructions)
SELECT g.rec_id, g.category,
       'Below is an instruction that describes a task, paired with an input that provides further context. Write a response that appropriately completes the request.' || chr(10)
       || '[Category: ' || coalesce(regexp_replace(g.category, '^{WS}+|{WS}+$', '', 'g'), '') || ']' || chr(10)
       || '### Instruction:' || chr(10) || regexp_replace(g.instruction, '^{WS}+|{WS}+$', '', 'g') || chr(10) || chr(10)
       || '### Response:' || chr(10) || regexp_replace(g.output, '^{WS}+|{WS}+$', '', 'g') AS text,
       s.split
FROM g JOIN s USING (rec_id)
"""
