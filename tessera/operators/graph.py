"""Reachability over commit parent links by path doubling, as joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def ancestor_closure(edges: DataFrame, stop: DataFrame | None = None, max_rounds: int = 64) -> DataFrame:
    """(node, anc, depth): every ancestor of every node at its smallest depth (depth >= 1).

    ``edges`` holds (child, parent).  Each round joins the closure with itself
    (min-plus squaring), so paths of length up to 2^k are covered after k rounds
    and a history of depth D needs about log2(D) rounds instead of D.  Nodes in
    ``stop`` (column ``node``) may end a path but are never passed through, which
    makes the result the nearest reachable stop nodes of a breadth-first walk
    that does not expand them.  The closure is checkpointed every round, so the
    lineage stays one round deep.  Its size is bounded by nodes times ancestors,
    which depends on the commit history only, not on the benchmark data.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    r = edges.select(F.col("child").alias("node"), F.col("parent").alias("anc")).distinct().withColumn("depth", F.lit(1))
    r = r.checkpoint(eager=True)
    blocked = stop.select(F.col("node").alias("mid")).distinct() if stop is not None else None
    last = r.agg(F.count(F.lit(1)).alias("n"), F.sum("depth").alias("s")).first()
    for _ in range(max_rounds):
        left = r.select("node", F.col("anc").alias("mid"), F.col("depth").alias("d1"))
        if blocked is not None:
            left = left.join(blocked, "mid", "left_anti")
        right = r.select(F.col("node").alias("mid"), "anc", F.col("depth").alias("d2"))
        longer = left.join(right, "mid").select("node", "anc", (F.col("d1") + F.col("d2")).alias("depth"))
        r = r.unionByName(longer).groupBy("node", "anc").agg(F.min("depth").alias("depth")).checkpoint(eager=True)
        now = r.agg(F.count(F.lit(1)).alias("n"), F.sum("depth").alias("s")).first()
        if (now["n"], now["s"]) == (last["n"], last["s"]):
            break
        last = now
    return r
