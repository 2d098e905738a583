"""Benchmark analytics: run statistics, build comparison, ancestry, grids, labels and reports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.graph import ancestor_closure
from tessera.operators.ordered import running_totals
from tessera.session import checkpoint_root, new_folder
from tessera.sources.files import csv_line, sql_literal, write_lines
from tessera.sources.tables import read_table

# Settings that must be equal for two runs to be compared.
SETTINGS = (
    "cpu_info", "gpu_info", "backends", "model_filename", "model_type", "model_size", "model_n_params", "n_batch", "n_ubatch",
    "n_threads", "cpu_mask", "cpu_strict", "poll", "type_k", "type_v", "n_gpu_layers", "split_mode", "main_gpu", "no_kv_offload",
    "flash_attn", "tensor_split", "use_mmap", "embeddings", "n_prompt", "n_gen",
)
SHOWN = ("model_type", "backends", "n_threads", "n_gpu_layers", "flash_attn", "n_batch")


def _runs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "bench_results").dropDuplicates(["run_id"])


def run_stats(runs: DataFrame) -> DataFrame:
    """Mean and sample deviation of time and of tokens per second over each run's samples."""
    s = F.col("samples_ns")
    n = F.size(s)
    toks = (F.col("n_prompt") + F.col("n_gen")).cast("double")
    ts = F.transform(s, lambda x: F.lit(1e9) * toks / x.cast("double"))
    r = runs.select("*", n.alias("n"), ts.alias("ts"))

    def mean(a):
        return F.when(F.col("n") > 0, F.aggregate(a, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double")) / F.col("n")).otherwise(F.lit(0.0))

    r = r.withColumn("avg_ns", mean(F.col("samples_ns"))).withColumn("avg_ts", mean(F.col("ts")))

    def sd(a, m):
        ss = F.aggregate(a, F.lit(0.0).cast("double"), lambda acc, x: acc + (x.cast("double") - m) * (x.cast("double") - m))
        return F.when(F.col("n") > 1, F.sqrt(ss / (F.col("n") - 1))).otherwise(F.lit(0.0))

    return r.withColumn("stddev_ns", sd(F.col("samples_ns"), F.col("avg_ns"))).withColumn("stddev_ts", sd(F.col("ts"), F.col("avg_ts")))


def bench_run_stats(spark: SparkSession, base: str) -> DataFrame:
    return run_stats(_runs(spark, base)).select("run_id", F.col("n").cast("int"), "avg_ns", "stddev_ns", "avg_ts", "stddev_ts")


def _commit_graph(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    commits = read_table(spark, base, "commits")
    edges = commits.filter(F.col("parent_hash").isNotNull()).select(F.col("commit_hash").alias("child"), F.col("parent_hash").alias("parent"))
    nodes = commits.groupBy("commit_hash").agg(F.max("committed_at").alias("committed_at"))
    return edges, nodes


def nearest_baseline(spark: SparkSession, base: str) -> DataFrame:
    """For every benchmarked build: nearest ancestor (breadth-first depth) that has bench rows.

    Ties at one depth go to the later commit; builds without such an ancestor get nulls.
    """
    runs = _runs(spark, base)
    builds = runs.select("build_commit").distinct()
    edges, nodes = _commit_graph(spark, base)
    full = nodes.select("commit_hash", F.substring("commit_hash", 1, 7).alias("build_commit"), "committed_at")
    measured = full.join(builds, "build_commit", "left_semi").select(F.col("commit_hash").alias("node"), "build_commit", "committed_at")
    reach = ancestor_closure(edges, stop=measured.select("node"))
    starts = measured.select(F.col("node"), F.col("build_commit").alias("start"))
    hits = reach.join(starts, "node").join(measured.withColumnRenamed("node", "anc"), "anc")
    best = hits.groupBy("start").agg(F.min_by(F.struct("build_commit", "depth"), F.struct(F.col("depth"), (-F.unix_micros("committed_at")).alias("t"))).alias("b"))
    return builds.join(best, builds.build_commit == best.start, "left").select(
        builds.build_commit, F.col("b.build_commit").alias("baseline_commit"), F.col("b.depth").cast("int").alias("depth")
    )


def bench_nearest_baseline(spark: SparkSession, base: str) -> DataFrame:
    return nearest_baseline(spark, base)


def newest_build(runs: DataFrame) -> str | None:
    row = runs.select(F.max_by("build_commit", F.struct("build_number", "build_commit")).alias("b")).first()
    return row["b"] if row else None


def bench_latest_unmeasured(spark: SparkSession, base: str, build: str | None = None) -> DataFrame:
    """Most recent benchmarked build (by build number) that is not an ancestor of ``build``."""
    runs = _runs(spark, base)
    build = build or newest_build(runs)
    edges, nodes = _commit_graph(spark, base)
    own = nodes.filter(F.substring("commit_hash", 1, 7) == F.lit(build)).select(F.col("commit_hash").alias("node"))
    reach = ancestor_closure(edges).join(own, "node", "left_semi").select(F.col("anc").alias("node"))
    anc = own.unionByName(reach).select(F.substring("node", 1, 7).alias("build_commit")).distinct()
    cands = runs.select("build_commit", "build_number").join(anc, "build_commit", "left_anti")
    latest = cands.agg(F.max_by("build_commit", F.struct("build_number", "build_commit")).alias("latest"))
    return latest.select(F.lit(build).alias("build"), "latest")


def test_name(n_prompt: F.Column, n_gen: F.Column) -> F.Column:
    return (
        F.when((n_prompt > 0) & (n_gen > 0), F.concat(F.lit("pp"), n_prompt.cast("string"), F.lit("+tg"), n_gen.cast("string")))
        .when(n_prompt > 0, F.concat(F.lit("pp"), n_prompt.cast("string")))
        .otherwise(F.concat(F.lit("tg"), n_gen.cast("string")))
    )


def compare_builds(runs: DataFrame, base_commit: str, compare_commit: str) -> DataFrame:
    """Speed-up per settings group: mean tokens/s of compare runs over base runs.

    Each side is reduced to (settings, mean avg_ts) before the join, which equals
    averaging over all joined run pairs of a settings group without forming them.
    The speed-up is null where no base run has samples, since their speed is 0.
    """
    stats = run_stats(runs)
    keys = list(SETTINGS)

    def side(commit: str, name: str) -> DataFrame:
        return stats.filter(F.col("build_commit") == commit).groupBy(*keys).agg(F.avg("avg_ts").alias(name))

    j = side(base_commit, "ts_base").join(side(compare_commit, "ts_compare"), keys)
    return j.select(
        *SHOWN, test_name(F.col("n_prompt"), F.col("n_gen")).alias("test"), "ts_base", "ts_compare", F.try_divide("ts_compare", "ts_base").alias("speedup"), *[k for k in keys if k not in SHOWN]
    )


def bench_compare_builds(spark: SparkSession, base: str, base_commit: str | None = None, compare_commit: str | None = None) -> DataFrame:
    runs = _runs(spark, base)
    compare_commit = compare_commit or newest_build(runs)
    if base_commit is None:
        row = nearest_baseline(spark, base).filter(F.col("build_commit") == compare_commit).first()
        base_commit = row["baseline_commit"] if row else None
    out = compare_builds(runs, base_commit or "", compare_commit)
    return out.select(*SHOWN, "test", "ts_base", "ts_compare", "speedup")


def bench_varying_properties(spark: SparkSession, base: str) -> DataFrame:
    runs = read_table(spark, base, "bench_results")
    agg = runs.agg(*[F.countDistinct(c).alias(c) for c in SETTINGS])
    long = agg.select(F.explode(F.array(*[F.struct(F.lit(c).alias("property"), F.col(c).cast("long").alias("n_values")) for c in SETTINGS])).alias("p"))
    return long.select("p.property", "p.n_values").filter(F.col("n_values") > 1)


def bench_param_grid(spark: SparkSession, base: str) -> DataFrame:
    """All test instances of the parameter lists; list values are the table's distinct values.

    The lists are collected as sorted distinct arrays in one aggregate (bounded by
    the number of distinct values) and expanded with explode.  Null is not a
    runnable setting, so it is not a list value.
    """
    runs = read_table(spark, base, "bench_results")
    lists = runs.agg(F.array_sort(F.collect_set("model_filename")).alias("models"), F.array_sort(F.collect_set("n_threads")).alias("threads"))
    g = lists.select(F.explode("models").alias("model_filename"), "threads")
    g = g.select("model_filename", F.explode("threads").alias("n_threads"))
    g = g.select("model_filename", "n_threads", F.lit(2048).alias("n_batch"), F.explode(F.array(F.lit(False), F.lit(True))).alias("flash_attn"))
    n_prompt, n_gen = 512, 128
    variants = []
    if n_prompt > 0:
        variants.append(F.struct(F.lit(n_prompt).alias("n_prompt"), F.lit(0).alias("n_gen")))
    if n_gen > 0:
        variants.append(F.struct(F.lit(0).alias("n_prompt"), F.lit(n_gen).alias("n_gen")))
    if n_prompt > 0 and n_gen > 0:
        variants.append(F.struct(F.lit(n_prompt).alias("n_prompt"), F.lit(n_gen).alias("n_gen")))
    g = g.select("*", F.explode(F.array(*variants)).alias("v"))
    return g.select("model_filename", F.col("n_threads").cast("int"), F.col("n_batch").cast("int"), "flash_attn", F.col("v.n_prompt").cast("int").alias("n_prompt"), F.col("v.n_gen").cast("int").alias("n_gen"))


def batched_throughput(spark: SparkSession, base: str) -> DataFrame:
    r = _runs(spark, base).filter(F.size("samples_ns") > 0)
    t = F.aggregate("samples_ns", F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double")) / F.size("samples_ns") / 1e9
    b = F.greatest(F.floor(F.col("n_batch") / 512), F.lit(1))
    r = r.select("run_id", "n_prompt", "n_gen", t.alias("t"), b.alias("B"))
    return r.select(
        "run_id",
        (F.col("B") * (F.col("n_prompt") + F.col("n_gen"))).cast("long").alias("n_kv"),
        F.when(F.col("n_gen") == 0, F.col("B") * F.col("n_prompt") / F.col("t")).alias("speed_pp"),
        F.when(F.col("n_prompt") == 0, F.col("B") * F.col("n_gen") / F.col("t")).alias("speed_tg"),
        (F.col("B") * (F.col("n_prompt") + F.col("n_gen")) / F.col("t")).alias("speed_total"),
    )


def count_label(n: F.Column) -> F.Column:
    """Short label: value in K, M, B or T (largest unit giving >= 1), 2 / 1 / 0 decimals below 10 / 100 / above."""
    units = [(1e12, "T"), (1e9, "B"), (1e6, "M"), (1e3, "K")]
    v = n.cast("double")
    scaled = None
    suffix = None
    for div, s in units:
        cond = v >= div
        scaled = F.when(cond, v / div) if scaled is None else scaled.when(cond, v / div)
        suffix = F.when(cond, F.lit(s)) if suffix is None else suffix.when(cond, F.lit(s))
    scaled = scaled.otherwise(v)
    suffix = suffix.otherwise(F.lit(""))
    txt = F.when(scaled < 10, F.format_string("%.2f", scaled)).when(scaled < 100, F.format_string("%.1f", scaled)).otherwise(F.format_string("%.0f", scaled))
    return F.concat(txt, suffix)


def human_readable_counts(spark: SparkSession, base: str) -> DataFrame:
    r = read_table(spark, base, "bench_results").groupBy("model_filename").agg(F.max("model_n_params").alias("p"), F.max("model_size").alias("s"))
    return r.select("model_filename", count_label(F.col("p")).alias("params_label"), F.round(F.col("s") / float(1 << 30), 2).alias("size_gib"))


def to_markdown(df: DataFrame, columns: list[str], order: list[str]) -> DataFrame:
    """Render a result as markdown lines: header, rule, rows, in order.

    Widths are the maximum cell length per column (one aggregate); each line is
    built with rpad and numbered by a running count.  Returns (line_no, line).
    """
    checkpoint_root(df.sparkSession)
    cells = df.select(*order, *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"_{c}") for c in columns]).checkpoint()  # read for the widths, then for the lines
    widths = cells.agg(*[F.greatest(F.max(F.char_length(f"_{c}")), F.lit(len(c)), F.lit(3)).alias(c) for c in columns]).first()
    header = "| " + " | ".join(c.ljust(widths[c]) for c in columns) + " |"
    rule = "| " + " | ".join("-" * widths[c] for c in columns) + " |"
    line = F.concat(F.lit("| "), F.concat_ws(" | ", *[F.rpad(f"_{c}", widths[c], " ") for c in columns]), F.lit(" |"))
    body = running_totals(cells.select(line.alias("line"), *order), [], [*order, "line"], index_col="row_no")
    spark = df.sparkSession
    head = spark.createDataFrame([(1, header), (2, rule)], "line_no int, line string")
    return head.unionByName(body.select((F.col("row_no") + 2).cast("int").alias("line_no"), "line"))


def bench_report_render(spark: SparkSession, base: str) -> DataFrame:
    """The build comparison as a markdown table with display rules (Yes/No, speed-up to 2 decimals)."""
    cmp = bench_compare_builds(spark, base)
    shown = cmp.select(
        "model_type",
        "backends",
        F.col("n_threads").cast("string").alias("threads"),
        F.when(F.col("flash_attn"), "Yes").otherwise("No").alias("fa"),
        "test",
        F.format_number("ts_base", 2).alias("t/s base"),
        F.format_number("ts_compare", 2).alias("t/s compare"),
        F.format_number("speedup", 2).alias("speedup"),
    )
    return to_markdown(shown, ["model_type", "backends", "threads", "fa", "test", "t/s base", "t/s compare", "speedup"], ["model_type", "backends", "threads", "fa", "test"])


# ------------------------------------------------------------------ reference SQL

RUNS = "(SELECT DISTINCT ON (run_id) * FROM bench_results)"

BENCH_RUN_STATS_SQL = f"""
WITH r AS (SELECT run_id, samples_ns, len(samples_ns) AS n,
                  list_transform(samples_ns, lambda x: 1e9 * (n_prompt + n_gen) / x) AS ts FROM {RUNS})
SELECT run_id, CAST(n AS INTEGER) AS n,
       CASE WHEN n > 0 THEN list_avg(samples_ns)::DOUBLE ELSE 0 END AS avg_ns,
       CASE WHEN n > 1 THEN list_stddev_samp(samples_ns) ELSE 0 END AS stddev_ns,
       CASE WHEN n > 0 THEN list_avg(ts) ELSE 0 END AS avg_ts,
       CASE WHEN n > 1 THEN list_stddev_samp(ts) ELSE 0 END AS stddev_ts
FROM r
"""

BENCH_VARYING_PROPERTIES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS property, count(DISTINCT {c}) AS n_values FROM bench_results HAVING count(DISTINCT {c}) > 1" for c in SETTINGS
)

BENCH_PARAM_GRID_SQL = """
SELECT m.model_filename, CAST(t.n_threads AS INTEGER) AS n_threads, 2048 AS n_batch, f.flash_attn, CAST(v.n_prompt AS INTEGER) AS n_prompt, CAST(v.n_gen AS INTEGER) AS n_gen
FROM (SELECT DISTINCT model_filename FROM bench_results WHERE model_filename IS NOT NULL) m,
     (SELECT DISTINCT n_threads FROM bench_results WHERE n_threads IS NOT NULL) t,
     (VALUES (false), (true)) f(flash_attn), (VALUES (512, 0), (0, 128), (512, 128)) v(n_prompt, n_gen)
"""

BATCHED_THROUGHPUT_SQL = f"""
WITH r AS (SELECT run_id, n_prompt, n_gen, list_avg(samples_ns) / 1e9 AS t, greatest(n_batch // 512, 1) AS b FROM {RUNS} WHERE len(samples_ns) > 0)
SELECT run_id, CAST(b * (n_prompt + n_gen) AS BIGINT) AS n_kv,
       CASE WHEN n_gen = 0 THEN b * n_prompt / t END AS speed_pp, CASE WHEN n_prompt = 0 THEN b * n_gen / t END AS speed_tg,
       b * (n_prompt + n_gen) / t AS speed_total
FROM r
"""

HUMAN_READABLE_COUNTS_SQL = """
WITH r AS (SELECT model_filename, max(model_n_params)::DOUBLE AS p, max(model_size) AS s FROM bench_results GROUP BY model_filename),
u AS (SELECT *, CASE WHEN p >= 1e12 THEN p / 1e12 WHEN p >= 1e9 THEN p / 1e9 WHEN p >= 1e6 THEN p / 1e6 WHEN p >= 1e3 THEN p / 1e3 ELSE p END AS v,
             CASE WHEN p >= 1e12 THEN 'T' WHEN p >= 1e9 THEN 'B' WHEN p >= 1e6 THEN 'M' WHEN p >= 1e3 THEN 'K' ELSE '' END AS sfx FROM r)
SELECT model_filename, CASE WHEN v < 10 THEN printf('%.2f', v) WHEN v < 100 THEN printf('%.1f', v) ELSE printf('%.0f', v) END || sfx AS params_label,
       round(s / 1073741824.0, 2) AS size_gib
FROM u
"""

BENCH_NEAREST_BASELINE_SQL = """
WITH RECURSIVE b AS (SELECT DISTINCT build_commit FROM bench_results),
n AS (SELECT commit_hash, max(committed_at) AS committed_at FROM commits GROUP BY commit_hash),
e AS (SELECT DISTINCT commit_hash, parent_hash FROM commits WHERE parent_hash IS NOT NULL),
w(start, node, depth) AS (
  SELECT b.build_commit, n.commit_hash, 0 FROM b JOIN n ON substr(n.commit_hash, 1, 7) = b.build_commit
  UNION
  SELECT w.start, e.parent_hash, w.depth + 1 FROM w JOIN e ON e.commit_hash = w.node
  WHERE w.depth = 0 OR substr(w.node, 1, 7) NOT IN (SELECT build_commit FROM b)),
m AS (SELECT start, node, min(depth) AS depth FROM w GROUP BY ALL),
h AS (SELECT m.start, substr(m.node, 1, 7) AS base, m.depth, n.committed_at FROM m JOIN n ON n.commit_hash = m.node
      WHERE m.depth > 0 AND substr(m.node, 1, 7) IN (SELECT build_commit FROM b)),
r AS (SELECT *, row_number() OVER (PARTITION BY start ORDER BY depth, committed_at DESC) AS rn FROM h)
SELECT b.build_commit, r.base AS baseline_commit, CAST(r.depth AS INTEGER) AS depth FROM b LEFT JOIN r ON r.start = b.build_commit AND r.rn = 1
"""

BENCH_LATEST_UNMEASURED_SQL = """
WITH RECURSIVE s AS (SELECT arg_max(build_commit, (build_number, build_commit)) AS build FROM bench_results),
e AS (SELECT DISTINCT commit_hash, parent_hash FROM commits WHERE parent_hash IS NOT NULL),
a(node) AS (SELECT DISTINCT commit_hash FROM commits, s WHERE substr(commit_hash, 1, 7) = s.build
            UNION SELECT e.parent_hash FROM a JOIN e ON e.commit_hash = a.node)
SELECT (SELECT build FROM s) AS build,
       (SELECT arg_max(build_commit, (build_number, build_commit)) FROM bench_results WHERE build_commit NOT IN (SELECT substr(node, 1, 7) FROM a)) AS latest
"""


EXPORTED_STATS = ("avg_ns", "stddev_ns", "avg_ts", "stddev_ts")


def export_runs(runs: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Write every run with its statistics as `csv`, `json`, `jsonl` and `sql` folders; returns what the first three give back.

    Each file stands for itself: CSV has a header, a JSON file is one array, and an SQL
    script creates the table before its inserts.  Null and empty text stay apart in all.
    """
    spark = runs.sparkSession
    stats = run_stats(runs)
    flat = [c for c in runs.columns if c != "samples_ns"] + list(EXPORTED_STATS)
    kinds = {c: kind for c, kind in stats.dtypes if c in flat}
    nested = stats.select(*flat, "samples_ns", F.col("ts").alias("samples_ts"))
    texts = F.to_json(F.struct("*"), {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})

    write_lines(stats.select(csv_line([F.col(c) for c in flat])), f"{out_dir}/csv", head=",".join(f'"{c}"' for c in flat))
    write_lines(nested.select(texts), f"{out_dir}/json", head="[", tail="]", joint=",")
    write_lines(nested.select(texts), f"{out_dir}/jsonl")
    sql_types = {"string": "VARCHAR", "double": "DOUBLE PRECISION", "int": "INTEGER"}
    table = ", ".join(f"{c} {sql_types.get(kinds[c], kinds[c].upper())}" for c in flat)
    values = F.concat_ws(", ", *(sql_literal(F.col(c), kinds[c]) for c in flat))
    write_lines(stats.select(F.concat(F.lit(f"INSERT INTO bench_results ({', '.join(flat)}) VALUES ("), values, F.lit(");"))), f"{out_dir}/sql", head=f"CREATE TABLE IF NOT EXISTS bench_results ({table});")

    schema = stats.select(*flat).schema
    never = uuid.uuid4().hex  # stands for null while CSV is read, so it must not be a value
    csv = {"header": True, "multiLine": True, "escape": '"', "nullValue": never}
    return {
        "csv": spark.read.schema(schema).options(**csv).csv(f"{out_dir}/csv"),
        "json": spark.read.schema(schema).option("multiLine", True).json(f"{out_dir}/json"),
        "jsonl": spark.read.schema(schema).json(f"{out_dir}/jsonl"),
    }


def bench_result_export(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: all benchmark runs as files for other tools, and what these files give back."""
    out_dir = out_dir or new_folder(spark, "bench_result_export")
    shown = ("run_id", "build_commit", "model_type", "cpu_info", "gpu_info", "n_threads", "flash_attn", "n_prompt", "n_gen", "avg_ts")
    formats = [read.select(F.lit(name).alias("format"), *shown) for name, read in export_runs(_runs(spark, base), out_dir).items()]
    return formats[0].unionByName(formats[1]).unionByName(formats[2])


BENCH_RESULT_EXPORT_SQL = """
WITH runs AS (
    SELECT DISTINCT ON (run_id) *, list_avg(list_transform(samples_ns, lambda ns: 1e9 * (n_prompt + n_gen) / ns)) AS speed FROM bench_results
)
SELECT format, run_id, build_commit, model_type, cpu_info, gpu_info, n_threads, flash_attn, n_prompt, n_gen, coalesce(speed, 0) AS avg_ts
FROM runs, (SELECT unnest(['csv', 'json', 'jsonl']) AS format)
"""
