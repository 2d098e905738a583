"""Model file catalogue jobs: tensor selection, layer report, storage types and shards.

A catalogue row describes one tensor of one model file.  Jobs that only group or
filter run as plain aggregates.  The shard split is greedy in file order, but follows
precomputed links between possible shard starts, so no task needs all tensors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ordered import greedy_cuts
from tessera.sources.tables import read_table

INCLUDE = ("ffn_",)
EXCLUDE = ("exps",)
SHARD_BUDGET = 4_000_000_000
ALIGN = 32


def _catalog(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tensor_catalog")


def contains_any(name: Column, patterns: tuple[str, ...]) -> Column:
    out = F.lit(False)
    for p in patterns:
        out = out | (F.instr(name, p) > 0)
    return out


def pattern_keep(name: Column, include: tuple[str, ...], exclude: tuple[str, ...]) -> Column:
    """Exclude patterns win; with no include patterns every other tensor is kept."""
    kept = contains_any(name, include) if include else F.lit(True)
    return ~contains_any(name, exclude) & kept


def tensor_pattern_filter(spark: SparkSession, base: str, include: tuple[str, ...] = INCLUDE, exclude: tuple[str, ...] = EXCLUDE) -> DataFrame:
    cat = _catalog(spark, base)
    return cat.select("tensor_name", pattern_keep(F.col("tensor_name"), include, exclude).alias("kept"))


def layer_group(name: Column) -> Column:
    n = F.regexp_extract(name, r"^blk\.(\d+)\.", 1)
    return F.when(n != "", F.concat(F.lit("blk."), n)).otherwise(F.lit("base"))


def tensor_catalog_report(spark: SparkSession, base: str) -> DataFrame:
    cat = _catalog(spark, base)
    g = cat.groupBy(layer_group(F.col("tensor_name")).alias("grp")).agg(
        F.count(F.lit(1)).alias("n_tensors"), F.sum("n_elements").alias("n_elements"), F.min("data_offset").alias("first_offset")
    )
    total = cat.agg(F.sum("n_elements").alias("total"))
    return g.crossJoin(F.broadcast(total)).select(
        "grp", "n_tensors", "n_elements", (F.lit(100.0) * F.col("n_elements") / F.col("total")).alias("pct"), "first_offset"
    )


# What the parts of standard tensor names stand for.
TENSOR_WORDS = {
    "token_embd": "Token embedding",
    "pos_embd": "Position embedding",
    "output_norm": "Output normalization",
    "output": "Output",
    "attn_norm": "Attention normalization",
    "attn_norm_2": "Attention normalization",
    "attn_qkv": "Attention query-key-value",
    "attn_q": "Attention query",
    "attn_k": "Attention key",
    "attn_v": "Attention value",
    "attn_output": "Attention output",
    "ffn_norm": "Feed-forward network normalization",
    "ffn_up": 'Feed-forward network "up"',
    "ffn_gate": 'Feed-forward network "gate"',
    "ffn_down": 'Feed-forward network "down"',
    "ffn_gate_inp": "Expert-routing layer for the Feed-forward network in Mixture of Expert models",
    "ffn_gate_exp": 'Feed-forward network "gate" layer per expert in Mixture of Expert models',
    "ffn_down_exp": 'Feed-forward network "down" layer per expert in Mixture of Expert models',
    "ffn_up_exp": 'Feed-forward network "up" layer per expert in Mixture of Expert models',
    "ssm_in": "State space model input projections",
    "ssm_conv1d": "State space model rolling/shift",
    "ssm_x": "State space model selective parametrization",
    "ssm_a": "State space model state compression",
    "ssm_d": "State space model skip connection",
    "ssm_dt": "State space model time step",
    "ssm_out": "State space model output projection",
    "blk": "Block",
    "enc": "Encoder",
    "dec": "Decoder",
}


def name_in_words(name: Column) -> Column:
    """A dotted tensor name spelled out with capitals; parts without a known meaning stay as they are."""
    words = F.create_map(*(F.lit(x) for part, meaning in TENSOR_WORDS.items() for x in (part, meaning.title())))
    return F.array_join(F.transform(F.split(name, r"\."), lambda w: F.coalesce(words[F.lower(F.trim(w))], F.initcap(w))), " ")


def tensor_labels(spark: SparkSession, base: str) -> DataFrame:
    """Every tensor with its name in words, for reports that people read."""
    return _catalog(spark, base).select("tensor_name", name_in_words(F.col("tensor_name")).alias("label"), "storage_type", "n_elements")


# Storage type rules of the 4-bit medium mix: the value projection and the
# feed-forward down projection get 6-bit storage in the first and last eighth of
# the layers and in every third layer between; the output matrix gets 6-bit;
# one-dimensional tensors (norms, biases) stay f32; everything else 4-bit.
MIX_BASE = "q4_K"
MIX_MORE_BITS = "q6_K"
MIX_ROLES_MORE_BITS = ("attn_v.weight", "ffn_down.weight")


def use_more_bits(layer: Column, n_layer: Column) -> Column:
    eighth = F.floor(n_layer / 8)
    return (layer < eighth) | (layer >= F.floor(n_layer * 7 / 8)) | (((layer - eighth) % 3) == 2)


def tensor_type_policy(spark: SparkSession, base: str) -> DataFrame:
    """Storage type per tensor for the 4-bit medium mix, from its role and layer position."""
    cat = _catalog(spark, base)
    n_layer = cat.agg((F.max("layer") + 1).alias("n_layer"))
    role = F.regexp_replace(F.col("tensor_name"), r"^blk\.\d+\.", "")
    t = cat.crossJoin(F.broadcast(n_layer)).select("tensor_name", "layer", role.alias("role"), "storage_type", "shape", "n_layer")
    chosen = (
        F.when(F.size("shape") <= 1, F.lit("f32"))
        .when(F.col("tensor_name") == "output.weight", F.lit(MIX_MORE_BITS))
        .when(F.col("role").isin(*MIX_ROLES_MORE_BITS) & F.col("layer").isNotNull() & use_more_bits(F.col("layer"), F.col("n_layer")), F.lit(MIX_MORE_BITS))
        .otherwise(F.lit(MIX_BASE))
    )
    return t.select("tensor_name", "layer", "role", F.col("storage_type").alias("current_type"), chosen.alias("target_type"))


def shard_assign(catalog: DataFrame, budget: int = SHARD_BUDGET) -> DataFrame:
    """Greedy split of a model file's tensors, in file order, into shards of at most ``budget`` bytes."""
    size = (F.ceil(F.col("n_bytes") / ALIGN) * ALIGN).cast("long")
    rows = greedy_cuts(catalog.select("tensor_name", "data_offset", size.alias("size")), ["data_offset", "tensor_name"], "size", budget, "shard").checkpoint()
    totals = rows.groupBy("shard").agg(F.count(F.lit(1)).cast("int").alias("shard_tensors"), F.sum("size").alias("shard_bytes"))
    return rows.join(totals, "shard").select("tensor_name", F.col("shard").cast("int"), "shard_tensors", "shard_bytes")


def shard_plan(spark: SparkSession, base: str, budget: int = SHARD_BUDGET) -> DataFrame:
    """Which shard each tensor of the catalogue goes to, with the shard's size."""
    return shard_assign(_catalog(spark, base), budget)


def check_shards(plan: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per shard: whether it is complete and consistent against the catalogue.

    A set of shards can be merged when shard numbers run 1..N without gaps,
    every catalogue tensor is in exactly one shard, the tensor and byte counts
    recorded with each shard agree with its rows, and each shard's tensors are
    contiguous in file order.
    """
    cat = catalog.select("tensor_name", "data_offset", (F.ceil(F.col("n_bytes") / ALIGN) * ALIGN).cast("long").alias("size"))
    rows = plan.join(cat, "tensor_name", "full_outer")
    per_shard = rows.filter(F.col("shard").isNotNull()).groupBy("shard").agg(
        F.count(F.lit(1)).alias("n_tensors"),
        F.sum("size").alias("n_bytes"),
        F.count(F.when(F.col("data_offset").isNull(), 1)).alias("unknown_tensors"),
        F.countDistinct("tensor_name").alias("distinct_tensors"),
        F.max("shard_tensors").alias("recorded_tensors"),
        F.max("shard_bytes").alias("recorded_bytes"),
        F.min("data_offset").alias("first_offset"),
        F.max("data_offset").alias("last_offset"),
    )
    order = per_shard.select("shard", "first_offset", "last_offset")
    prev = order.select((F.col("shard") + 1).alias("shard"), F.col("last_offset").alias("prev_last"))
    missing = rows.agg(F.count(F.when(F.col("shard").isNull(), 1)).alias("missing_tensors"), F.max("shard").alias("n_shards"), F.countDistinct("shard").alias("found"))
    j = per_shard.join(prev, "shard", "left").crossJoin(F.broadcast(missing))
    ok = (
        (F.col("unknown_tensors") == 0)
        & (F.col("distinct_tensors") == F.col("n_tensors"))
        & (F.col("recorded_tensors") == F.col("n_tensors"))
        & (F.col("recorded_bytes") == F.col("n_bytes"))
        & (F.col("prev_last").isNull() | (F.col("prev_last") < F.col("first_offset")))
        & (F.col("n_shards") == F.col("found"))
        & (F.col("missing_tensors") == 0)
    )
    return j.select(
        F.col("shard").cast("int"), "n_tensors", "n_bytes", "unknown_tensors", "missing_tensors", F.col("n_shards").cast("int"), ok.alias("ok")
    )


def shard_merge_check(spark: SparkSession, base: str) -> DataFrame:
    """Check the shard plan of the catalogue before merging the shards back into one file."""
    cat = _catalog(spark, base)
    return check_shards(shard_plan(spark, base), cat)


# ------------------------------------------------------------------ reference SQL

TENSOR_PATTERN_FILTER_SQL = """
SELECT tensor_name, NOT contains(tensor_name, 'exps') AND contains(tensor_name, 'ffn_') AS kept FROM tensor_catalog
"""

TENSOR_CATALOG_REPORT_SQL = """
WITH g AS (SELECT CASE WHEN regexp_matches(tensor_name, '^blk\\.\\d+\\.') THEN 'blk.' || regexp_extract(tensor_name, '^blk\\.(\\d+)\\.', 1) ELSE 'base' END AS grp,
                  n_elements, data_offset FROM tensor_catalog)
SELECT grp, count(*) AS n_tensors, CAST(sum(n_elements) AS BIGINT) AS n_elements,
       100.0 * sum(n_elements) / (SELECT sum(n_elements) FROM tensor_catalog) AS pct, min(data_offset) AS first_offset
FROM g GROUP BY grp
"""

SHARD_PLAN_SQL = """
WITH RECURSIVE t AS (SELECT tensor_name, CAST(ceil(n_bytes / 32) * 32 AS BIGINT) AS size,
                            row_number() OVER (ORDER BY data_offset, tensor_name) AS i FROM tensor_catalog),
w(i, tensor_name, shard, used, cnt) AS (
  SELECT i, tensor_name, 1, size, 1 FROM t WHERE i = 1
  UNION ALL
  SELECT t.i, t.tensor_name,
         CASE WHEN w.cnt > 0 AND w.used + t.size > 4000000000 THEN w.shard + 1 ELSE w.shard END,
         CASE WHEN w.cnt > 0 AND w.used + t.size > 4000000000 THEN t.size ELSE w.used + t.size END,
         CASE WHEN w.cnt > 0 AND w.used + t.size > 4000000000 THEN 1 ELSE w.cnt + 1 END
  FROM w JOIN t ON t.i = w.i + 1)
SELECT w.tensor_name, CAST(w.shard AS INTEGER) AS shard,
       CAST(count(*) OVER (PARTITION BY w.shard) AS INTEGER) AS shard_tensors, CAST(sum(t.size) OVER (PARTITION BY w.shard) AS BIGINT) AS shard_bytes
FROM w JOIN t USING (i)
"""


# ------------------------------------------------------------------ content hashes

#: Hash kinds of a manifest that are checked; lines of other kinds are left out.
HASHES = {"sha256": lambda content: F.sha2(content, 256), "sha1": F.sha1}
MANIFEST_LINE = r"^\s*(\S+)\s+([0-9A-Fa-f]+)\s+(\S.*?)\s*$"


def manifest_entries(lines: DataFrame) -> DataFrame:
    """(tensor, kind, listed) from lines `<kind>  <hash>  <file>:<tensor>`; the first of several lines for a tensor and kind counts.

    Empty lines, comments and lines of another form are no entries.
    """
    part = lambda i: F.regexp_extract("line", MANIFEST_LINE, i)
    entries = lines.where(F.col("line").rlike(MANIFEST_LINE)).select("blob_id", part(1).alias("kind"), F.lower(part(2)).alias("hash"), part(3).alias("tensor"))
    return entries.where(F.col("kind").isin(*HASHES)).groupBy("tensor", "kind").agg(F.min_by("hash", "blob_id").alias("listed"))


def verify_manifest(tensors: DataFrame, lines: DataFrame) -> DataFrame:
    """Each stored tensor with its hash and a status: `ok`, `mismatch` (any listed hash differs) or `missing` (not listed).

    Contents are hashed where they are read; only hashes are joined.
    """
    name = F.concat_ws(":", "file_name", "tensor_name")
    hashed = tensors.select("file_name", "tensor_name", name.alias("tensor"), F.octet_length("content").cast("long").alias("n_bytes"), *(hash(F.col("content")).alias(kind) for kind, hash in HASHES.items()))
    listed = manifest_entries(lines).groupBy("tensor").pivot("kind", list(HASHES)).agg(F.first("listed"))
    joined = hashed.join(listed.select("tensor", *(F.col(kind).alias(f"listed_{kind}") for kind in HASHES)), "tensor", "left")
    same = F.array_compact(F.array(*(F.col(kind) == F.col(f"listed_{kind}") for kind in HASHES)))
    status = F.when(F.size(same) == 0, "missing").when(F.array_min(same), "ok").otherwise("mismatch")
    return joined.select("file_name", "tensor_name", "n_bytes", "sha256", F.size(same).alias("n_checked"), status.alias("status"))


def manifest_verify(spark: SparkSession, base: str) -> DataFrame:
    """Stored tensors of all model files against the manifest kept with them."""
    blobs = spark.read.parquet(f"{base}/tensor_blobs.parquet")
    return verify_manifest(blobs.where("kind = 'tensor'"), blobs.where("kind = 'manifest'").select("blob_id", "line"))


MANIFEST_VERIFY_SQL = r"""
WITH lines AS (
    SELECT blob_id, regexp_extract(line, '^\s*(\S+)\s+([0-9A-Fa-f]+)\s+(\S.*?)\s*$', ['kind', 'hash', 'tensor']) AS m FROM tensor_blobs WHERE kind = 'manifest'
), listed AS (
    SELECT m.tensor, m.kind, lower(arg_min(m.hash, blob_id)) AS hash FROM lines WHERE m.kind IN ('sha1', 'sha256') GROUP BY ALL
), tensors AS (
    SELECT blob_id, file_name, tensor_name, octet_length(content) AS n_bytes, sha256(content) AS sha256, sha1(content) AS sha1 FROM tensor_blobs WHERE kind = 'tensor'
)
SELECT file_name, tensor_name, n_bytes, t.sha256, count(l.hash)::INT AS n_checked,
    CASE WHEN count(l.hash) = 0 THEN 'missing' WHEN bool_and(l.hash = CASE l.kind WHEN 'sha1' THEN t.sha1 ELSE t.sha256 END) THEN 'ok' ELSE 'mismatch' END AS status
FROM tensors t LEFT JOIN listed l ON l.tensor = t.file_name || ':' || t.tensor_name
GROUP BY blob_id, file_name, tensor_name, n_bytes, t.sha256
"""


def file_digests(tensors: DataFrame) -> DataFrame:
    """(file_name, n_tensors, n_bytes, digest): one hash for each file over the hashes of its tensors in stored order.

    Only the tensors' hashes of a file come together, never their contents.
    """
    hashed = tensors.select("file_name", "blob_id", F.octet_length("content").alias("n"), F.sha2("content", 256).alias("hash"))
    files = hashed.groupBy("file_name").agg(F.count("*").alias("n_tensors"), F.sum("n").alias("n_bytes"), F.array_sort(F.collect_list(F.struct("blob_id", "hash"))).alias("hashes"))
    return files.select("file_name", "n_tensors", "n_bytes", F.sha2(F.array_join("hashes.hash", ""), 256).alias("digest"))


def model_file_digests(spark: SparkSession, base: str) -> DataFrame:
    """One hash for every model file, to tell equal copies apart from changed ones."""
    return file_digests(spark.read.parquet(f"{base}/tensor_blobs.parquet").where("kind = 'tensor'"))
