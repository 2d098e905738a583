"""Ordered scans over a global sort order without a single-partition window.

A window without PARTITION BY (or partitioned by a handful of hot keys) sends
every row to one task.  The helpers here instead range-partition the rows on the
order key, checkpoint that layout to the shared checkpoint folder (so partition
numbers stay fixed and an executor loss recomputes nothing upstream), collect
one small summary row per partition, and finish with a per-partition
Arrow pass that adds the carried-in totals.  The driver only ever sees
two groups' numbers for each partition.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import checkpoint_root, ship_package


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def range_sorted(df: DataFrame, keys: Sequence[str | F.Column], partitions: int | None = None) -> DataFrame:
    """Range-partition and sort on ``keys``, then checkpoint the layout."""
    checkpoint_root(df.sparkSession)
    ship_package(df.sparkSession)
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    laid = df.repartitionByRange(_partitions(df, partitions), *cols).sortWithinPartitions(*cols)
    return laid.checkpoint(eager=True)


def _with_range(laid: DataFrame) -> DataFrame:
    """The rows with their range's number as last column: a task's own number differs from it once results are united."""
    return laid.withColumn("_range", F.spark_partition_id())


def _group_key(values: tuple) -> tuple:
    return tuple(None if (isinstance(v, float) and np.isnan(v)) else (v.item() if hasattr(v, "item") else v) for v in values)


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | F.Column],
    sum_cols: Sequence[str] = (),
    index_col: str = "idx",
    suffix: str = "_cum",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based row index and inclusive running sums per group in a total order.

    ``order_cols`` must make the order total within a group (add an id as tie-break).
    Output keeps every input column and adds ``index_col`` and ``<col><suffix>``
    for each summed column (summed as double).  Meant for narrow tables.
    """
    group_cols = list(group_cols)
    sum_cols = list(sum_cols)
    laid = range_sorted(df, [*group_cols, *order_cols], partitions)

    # only the first group of a range can go on from the range before, and only the last one can reach the next
    sums = [F.sum(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(sum_cols)]
    group = F.struct(*group_cols) if group_cols else F.struct(F.lit(0).alias("all"))
    pieces = laid.groupBy(F.spark_partition_id().alias("pid"), group.alias("g")).agg(F.count(F.lit(1)).alias("n"), *sums)
    piece = F.struct("g", "n", *(f"s{i}" for i in range(len(sum_cols))))
    ends = pieces.groupBy("pid").agg(F.min_by(piece, "g").alias("first"), F.max_by(piece, "g").alias("last")).orderBy("pid").collect()
    nothing = [0] + [0.0] * len(sum_cols)
    carry: dict[int, dict[tuple, tuple]] = {}
    group_so_far, total = None, nothing
    for r in ends:
        before = total if r["first"]["g"] == group_so_far else nothing
        carry[r["pid"]] = {tuple(r["first"]["g"]) if group_cols else (): tuple(before)}
        own = [r["last"]["n"], *(r["last"][f"s{i}"] or 0.0 for i in range(len(sum_cols)))]
        # a range of one group adds to what came before it
        total = [a + b for a, b in zip(before, own)] if r["first"]["g"] == r["last"]["g"] else own
        group_so_far = r["last"]["g"]

    out_schema = T.StructType(
        list(laid.schema.fields)
        + [T.StructField(index_col, T.LongType(), False)]
        + [T.StructField(f"{c}{suffix}", T.DoubleType(), True) for c in sum_cols]
    )

    def scan(batches):
        state = None
        for rb in batches:
            if rb.num_rows == 0:
                continue
            if state is None:
                state = {g: [v[0], *v[1:]] for g, v in carry.get(rb.column(rb.num_columns - 1)[0].as_py(), {}).items()}
            pdf = rb.select(group_cols + sum_cols).to_pandas() if (group_cols or sum_cols) else pd.DataFrame(index=range(rb.num_rows))
            idx = np.empty(rb.num_rows, dtype=np.int64)
            cums = [np.empty(rb.num_rows, dtype=np.float64) for _ in sum_cols]
            if group_cols:
                codes = pdf.groupby(group_cols, sort=False, dropna=False).ngroup().to_numpy()
                bounds = np.flatnonzero(np.diff(codes)) + 1
                starts = np.concatenate([[0], bounds])
                ends = np.concatenate([bounds, [rb.num_rows]])
                sums = [pdf[c].to_numpy(dtype=np.float64, na_value=0.0) for c in sum_cols]
                for start, end in zip(starts.tolist(), ends.tolist()):
                    g = _group_key(tuple(pdf[c].iloc[start] for c in group_cols))
                    st = state.get(g, [0] + [0.0] * len(sum_cols))
                    idx[start:end] = st[0] + np.arange(1, end - start + 1)
                    st[0] += end - start
                    for i in range(len(sum_cols)):
                        cs = np.cumsum(sums[i][start:end]) + st[i + 1]
                        cums[i][start:end] = cs
                        st[i + 1] = float(cs[-1])
                    state[g] = st
            else:
                st = state.get((), [0] + [0.0] * len(sum_cols))
                idx[:] = st[0] + np.arange(1, rb.num_rows + 1)
                st[0] += rb.num_rows
                for i, c in enumerate(sum_cols):
                    cs = np.cumsum(pdf[c].to_numpy(dtype=np.float64, na_value=0.0)) + st[i + 1]
                    cums[i][:] = cs
                    st[i + 1] = float(cs[-1])
                state[()] = st
            arrays = rb.columns[:-1] + [pa.array(idx, pa.int64())] + [pa.array(c, pa.float64()) for c in cums]
            yield pa.RecordBatch.from_arrays(arrays, schema=pa.schema([*list(rb.schema)[:-1], pa.field(index_col, pa.int64(), False), *[pa.field(f"{c}{suffix}", pa.float64()) for c in sum_cols]]))

    return _with_range(laid).mapInArrow(scan, out_schema)


def group_sizes(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"))


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Sequence[float],
    partitions: int | None = None,
) -> DataFrame:
    """Exact percentiles with linear interpolation at q*(n-1), per group, nulls ignored.

    Rows are globally ordered by (group, value) through ``running_totals``; only
    the two neighbouring ranks of each requested position are kept, so no group
    is ever gathered into one task.  Returns (group..., q, value, n).  Put several
    measures in one call by unpivoting them into (measure, value) rows first.
    """
    group_cols = list(group_cols)
    vals = df.select(*group_cols, F.col(value_col).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    ranked = running_totals(vals, group_cols, ["_v"], index_col="_rank", partitions=partitions)
    sizes = ranked.groupBy(*group_cols).agg(F.max("_rank").alias("n"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    wanted = sizes.select(*group_cols, "n", F.explode(qs).alias("q")).select(
        *group_cols,
        "n",
        "q",
        (F.col("q") * (F.col("n") - 1)).alias("_pos"),
    )
    wanted = wanted.select(
        *group_cols,
        "n",
        "q",
        "_pos",
        (F.floor("_pos") + 1).cast("long").alias("_lo"),
        (F.floor("_pos") + 2).cast("long").alias("_hi"),
    )
    needed = wanted.select(*group_cols, F.col("_lo").alias("_rank")).union(wanted.select(*group_cols, F.col("_hi").alias("_rank"))).distinct()
    picked = ranked.join(needed, [*group_cols, "_rank"], "left_semi").select(*group_cols, "_rank", "_v")
    lo = picked.withColumnRenamed("_rank", "_lo").withColumnRenamed("_v", "_vlo")
    hi = picked.withColumnRenamed("_rank", "_hi").withColumnRenamed("_v", "_vhi")
    res = wanted.join(lo, [*group_cols, "_lo"], "left").join(hi, [*group_cols, "_hi"], "left")
    frac = F.col("_pos") - F.floor("_pos")
    return res.select(
        *group_cols,
        "q",
        F.when(F.col("_vhi").isNull(), F.col("_vlo")).otherwise(F.col("_vlo") + frac * (F.col("_vhi") - F.col("_vlo"))).alias("value"),
        "n",
    )


def _greedy_step(fill: np.ndarray, starts: np.ndarray, x: int, budget: int) -> None:
    """One chunk of size ``x`` for every carried fill level at once (in place)."""
    new = (fill > 0) & (fill + x > budget)
    starts += new
    np.copyto(fill, np.minimum(np.where(new, x, fill + x), budget))


def greedy_batches(df: DataFrame, order_cols: Sequence[str | F.Column], size_col: str, budget: int, batch_col: str = "batch", partitions: int | None = None) -> DataFrame:
    """Number rows into consecutive batches of at most ``budget`` total size, greedily in order.

    A row joins the current batch unless the batch is non-empty and would pass
    the budget, then it opens the next batch (first batch 0); a row larger than
    the budget is a batch of its own.  Sizes are integers of at least 1.

    The fold runs in parallel without a single-task scan: the only state carried
    from row to row is the current batch's fill, and every fill of at least
    ``budget`` acts alike, so there are ``budget + 1`` states.  Each range
    partition first computes, for every possible fill at its start, the fill at
    its end and the number of batches it opens (one numpy vector step per row).
    The driver chains these small tables over the partitions (partitions times
    states numbers) and a second pass labels the rows from each partition's
    actual carried-in state.
    """
    laid = range_sorted(df, order_cols, partitions)
    states = budget + 1

    def summarise(batches):
        pid = TaskContext.get().partitionId()
        fill = np.arange(states, dtype=np.int64)
        starts = np.zeros(states, dtype=np.int64)
        for pdf in batches:
            for x in pdf[size_col].to_numpy(dtype=np.int64).tolist():
                _greedy_step(fill, starts, x, budget)
        yield pd.DataFrame({"pid": [pid], "end_fill": [fill.tolist()], "n_starts": [starts.tolist()]})

    summary = laid.select(size_col).mapInPandas(summarise, "pid int, end_fill array<long>, n_starts array<long>").collect()
    carry: dict[int, tuple[int, int]] = {}
    fill, batch = 0, 0
    for r in sorted(summary, key=lambda r: r["pid"]):
        carry[r["pid"]] = (fill, batch)
        fill, batch = int(r["end_fill"][fill]), batch + int(r["n_starts"][fill])

    out_schema = T.StructType(list(laid.schema.fields) + [T.StructField(batch_col, T.LongType(), False)])

    def label(batches):
        f = None
        for pdf in batches:
            if pdf.empty:
                continue
            ranges = pdf.pop("_range")
            if f is None:
                f, b = carry[ranges.iloc[0]]
            sizes = pdf[size_col].to_numpy(dtype=np.int64)
            out = np.empty(len(sizes), dtype=np.int64)
            for i, x in enumerate(sizes.tolist()):
                if f > 0 and f + x > budget:
                    b += 1
                    f = x
                else:
                    f += x
                f = min(f, budget)
                out[i] = b
            yield pdf.assign(**{batch_col: out})

    return _with_range(laid).mapInPandas(label, out_schema)


def greedy_cuts(df: DataFrame, order_cols: Sequence[str | F.Column], size_col: str, budget: int, cut_col: str = "cut", partitions: int | None = None) -> DataFrame:
    """Number rows into consecutive cuts (from 1) of at most ``budget`` total size, greedily in order, for budgets of any size.

    A row joins the current cut unless the cut holds a row and would pass the budget.
    Running totals tell for every row where the next cut would start if one started
    here.  These links are followed from the first row by doubling: each round joins
    twice as many steps, so the rounds grow with the logarithm of the number of cuts.
    """
    placed = running_totals(df, [], order_cols, [size_col], "_row", "_end", partitions).checkpoint()
    # a cut that starts at a row holds all rows that end within the budget from there
    start = F.col(f"{size_col}_end") - F.coalesce(F.col(size_col), F.lit(0))
    ends = placed.select(F.col(f"{size_col}_end").alias("at"), F.lit(1).alias("held"), F.lit(None).cast("long").alias("_row"))
    limits = placed.select((start + budget).alias("at"), F.lit(0).alias("held"), "_row")
    counted = running_totals(ends.unionByName(limits), [], ["at", F.col("held").desc()], ["held"], "_place", "_count", partitions)
    after = F.greatest(F.col("held_count").cast("long"), F.col("_row")) + 1
    n_rows = placed.count()
    links = counted.where("_row is not null").select("_row", after.alias("next")).where(F.col("next") <= n_rows).checkpoint()

    starts, found = placed.where("_row = 1").select("_row").checkpoint(), 0
    while (now := starts.count()) > found:
        found = now
        starts = starts.union(starts.join(links, "_row").select("next")).distinct().checkpoint()
        twice = links.select(F.col("_row").alias("next"), F.col("next").alias("then"))
        links = links.join(twice, "next").select("_row", F.col("then").alias("next")).checkpoint()

    opened = placed.join(starts.withColumn("_opens", F.lit(1)), "_row", "left")
    numbered = running_totals(opened, [], ["_row"], ["_opens"], "_again", "_count", partitions)
    return numbered.select(*df.columns, F.col("_opens_count").cast("long").alias(cut_col))
