"""A Merkle manifest of a table: one hash for the whole, and a short proof for every row.

The rows of each group are the leaves of a tree, and the groups' roots are the leaves
of an upper tree.  Every FAN_OUT neighbours are hashed together, level by level.  The
manifest stores one row for each such run of neighbours, linked to the run that its
own hash stands in.  A check climbs these links with a recursive query: on the way it
adds the neighbours' hashes to the row's proof and hashes them with what the row
gives now, so the end tells whether the row is still the one in the manifest.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import checkpoint_root, new_folder

FAN_OUT = 3
#: A run's id holds its level above LEVEL_BIT; the levels of the upper tree follow after UPPER.
LEVEL_BIT, UPPER = 57, 32
RECURSION_SETTINGS = {"spark.sql.cteRecursionRowLimit": "-1", "spark.sql.cteRecursionLevelLimit": str(2 * UPPER)}

NODE = "base bigint, size bigint, place bigint, digest binary, up bigint, up_slot int"
RUN = f"own bigint, digests binary, {NODE}, run bigint, slot int"

#: A stored stretch of the way up covers 2 ** DOUBLINGS runs, so that a climb takes few steps and keeps few rows between them.
DOUBLINGS = 2

CLIMB = """
WITH RECURSIVE climb (leaf, run, slot, siblings, top, folded) AS (
    SELECT leaf, run, slot, X'', digest, given FROM {leaves}
    UNION ALL
    SELECT leaf, next, way.slot, way.siblings, top, way.folded FROM (
        SELECT c.leaf, s.next, coalesce(s.top, c.top) AS top, aggregate(
            s.runs,
            named_struct('slot', c.slot, 'siblings', c.siblings, 'folded', c.folded),
            (a, r) -> named_struct(
                'slot', r.slot,
                'siblings', concat(a.siblings, substring(r.digests, 1, 32 * a.slot), substring(r.digests, 32 * a.slot + 33)),
                'folded', unhex(sha2(lower(hex(concat(substring(r.digests, 1, 32 * a.slot), a.folded, substring(r.digests, 32 * a.slot + 33)))), 256))
            )
        ) AS way
        FROM climb c JOIN {stretches} s ON c.run = s.own
    )
)
SELECT leaf, sha2(lower(hex(siblings)), 256) AS proof_sha256, lower(hex(top)) AS subroot, lower(hex(folded)) AS folded_root
FROM climb WHERE run IS NULL
"""


class Manifest(NamedTuple):
    """The folder of the stored leaves and runs, and the hash of the whole table (null if it is empty)."""

    folder: str
    root: str | None


def row_hash(*columns: str | Column) -> Column:
    """SHA-256 of the values one after another: `-` for null, else the size in bytes, a colon and the value as text."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256))


def numbered(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """rows with their `place` in this order, from 0, and the `part` of the order that they lie in.

    The order is cut into ranges, also within equal rows, so no task sees more than one range.
    """
    spark = rows.sparkSession
    rows.write.parquet(f"{folder}/rows")  # the sort reads its input twice
    order = [*order, "tie"]
    laid = spark.read.parquet(f"{folder}/rows").withColumn("tie", F.monotonically_increasing_id())
    laid = laid.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order)
    laid.drop("tie").withColumn("at", F.monotonically_increasing_id()).write.parquet(f"{folder}/ordered")
    laid = spark.read.parquet(f"{folder}/ordered").withColumn("part", F.shiftright("at", 33))
    starts, before = [], 0
    for part, n in sorted(laid.groupBy("part").count().collect()):  # one number for each range
        starts.append((part, before - (part << 33)))
        before += n
    shifts = F.broadcast(spark.createDataFrame(starts, "part bigint, shift bigint"))
    return laid.join(shifts, "part").withColumn("place", F.col("at") + F.col("shift")).drop("at", "shift")


def linked(nodes: DataFrame, level: int) -> DataFrame:
    """nodes with the `run` that they stand in and their `slot` there; a tree's top goes on to `up` and `up_slot`."""
    inner = F.col("size") > 1
    run = F.lit((level + 1) << LEVEL_BIT) + F.col("base") + F.expr(f"place div {FAN_OUT}")
    slot = F.pmod("place", F.lit(FAN_OUT)).cast("int")
    return nodes.withColumns({"run": F.when(inner, run).otherwise(F.col("up")), "slot": F.when(inner, slot).otherwise(F.col("up_slot"))})


def grow(nodes: DataFrame, folder: str, level: int, largest: int) -> None:
    """Store the runs above linked nodes, level by level; the place of a tree's first leaf (`base`) tells trees apart."""
    while largest > 1:
        level, largest = level + 1, -(-largest // FAN_OUT)
        runs = nodes.where("size > 1").groupBy(F.col("run").alias("own"), "base", F.ceil(F.col("size") / FAN_OUT).alias("size"), F.expr(f"place div {FAN_OUT}").alias("place"), "up", "up_slot")
        runs = runs.agg(F.aggregate(F.array_sort(F.collect_list(F.struct("slot", "digest"))), F.lit(b""), lambda all, node: F.concat(all, node["digest"])).alias("digests"))
        linked(runs.withColumn("digest", F.unhex(F.sha2(F.lower(F.hex("digests")), 256))), level).write.parquet(f"{folder}/runs/level={level}")
        nodes = nodes.sparkSession.read.parquet(f"{folder}/runs/level={level}")


def build_manifest(rows: DataFrame, group: str, key: str, leaf: str) -> Manifest:
    """The manifest of rows whose hashes stand in the binary column `leaf`.

    Groups follow in order of their text, null first; rows of a group by key, null
    first, then by hash.  Repeated rows are leaves of their own.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    folder = new_folder(spark, "manifest")
    group_text = F.coalesce(F.concat(F.lit(":"), F.col(group).cast("string")), F.lit("-"))
    placed = numbered(rows.select(F.struct("*").alias("row"), group_text.alias("group"), F.col(key).alias("key"), F.col(leaf).alias("digest")), ["group", "key", "digest"], f"{folder}/leaf-order")

    # a large group lies in many ranges, so its figures return to its rows by group and range
    pieces = placed.groupBy("group", "part").agg(F.min("place").alias("base"), F.count("*").alias("size"))
    groups = numbered(pieces.groupBy("group").agg(F.min("base").alias("first"), F.sum("size").alias("rows")), ["group"], f"{folder}/group-order").drop("part")
    n_groups, largest = groups.agg(F.count("*"), F.coalesce(F.max("rows"), F.lit(0))).first()
    top = {"base": F.lit(0).cast("bigint"), "size": F.lit(n_groups), "up": F.lit(None).cast("bigint"), "up_slot": F.lit(None).cast("int")}
    trees = linked(groups.withColumns(top), UPPER).select("group", F.col("first").alias("base"), F.col("rows").alias("size"), F.col("run").alias("up"), F.col("slot").alias("up_slot"))
    leaves = placed.join(pieces.select("group", "part").join(trees, "group"), ["group", "part"])
    leaves = leaves.select("row", F.col("place").alias("leaf"), "base", "size", (F.col("place") - F.col("base")).alias("place"), "digest", "up", "up_slot")
    linked(leaves, 0).write.parquet(f"{folder}/leaves")
    leaves = spark.read.parquet(f"{folder}/leaves")

    spark.createDataFrame([], RUN).write.parquet(f"{folder}/runs/level=0")
    grow(leaves.drop("row", "leaf"), folder, 0, largest)
    tops = leaves.select("size", "digest", "up", "up_slot").unionByName(stored_runs(spark, folder).select("size", "digest", "up", "up_slot")).where("size = 1")
    if n_groups > 1:
        number = (F.col("up") - F.lit((UPPER + 1) << LEVEL_BIT)) * FAN_OUT + F.col("up_slot")
        grow(linked(tops.select(number.alias("place"), "digest").withColumns(top), UPPER), folder, UPPER, n_groups)
        tops = stored_runs(spark, folder).where("run is null")
    write_stretches(spark, folder)
    root = tops.select(F.lower(F.hex("digest"))).first()
    return Manifest(folder, root and root[0])


def stored_runs(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(RUN).parquet(f"{folder}/runs")


def write_stretches(spark: SparkSession, folder: str) -> None:
    """For every run, the next ones on the way up in one row, with the top of the group's tree if they hold it."""
    top = F.when(F.shiftright("own", LEVEL_BIT) <= UPPER, F.col("digest"))
    stretches = stored_runs(spark, folder).select("own", F.array(F.struct("digests", "slot")).alias("runs"), top.alias("top"), F.col("run").alias("next"))
    for number in range(DOUBLINGS):
        above = stretches.select(F.col("own").alias("next"), F.col("runs").alias("more"), F.col("top").alias("higher"), F.col("next").alias("after"))
        joined = stretches.join(above, "next", "left")
        runs = F.concat("runs", F.coalesce("more", F.array().cast("array<struct<digests: binary, slot: int>>")))
        joined.select("own", runs.alias("runs"), F.coalesce("higher", "top").alias("top"), F.col("after").alias("next")).write.parquet(f"{folder}/stretches-{number}")
        stretches = spark.read.parquet(f"{folder}/stretches-{number}")


def check_rows(spark: SparkSession, manifest: Manifest, given: Column) -> DataFrame:
    """Whether each row of the manifest still has the hash that leads to the root.

    `given` is the row's hash as it is now, an expression over the struct `row` of the
    columns that the manifest was built from.  Returns `row`, `leaf` (the hash in the
    manifest), `subroot` (of its group), `root`, `proof_sha256` (of all neighbours' hashes on
    the way up, left to right), `folded_root` (what `given` leads to) and `verified`.
    """
    session = spark.newSession()  # the caller's limits on recursive queries stay as they are
    for name, value in RECURSION_SETTINGS.items():
        session.conf.set(name, value)
    leaves = session.read.parquet(f"{manifest.folder}/leaves").select("leaf", "run", "slot", "digest", given.alias("given"))
    out = new_folder(spark, "manifest-check")
    stretches = session.read.parquet(f"{manifest.folder}/stretches-{DOUBLINGS - 1}")
    session.sql(CLIMB, leaves=leaves, stretches=stretches).write.parquet(out)
    rows = spark.read.parquet(f"{manifest.folder}/leaves").select("leaf", "row", F.lower(F.hex("digest")).alias("digest"))
    checked = rows.join(spark.read.parquet(out), "leaf").withColumn("root", F.lit(manifest.root))
    return checked.select("row", F.col("digest").alias("leaf"), "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
