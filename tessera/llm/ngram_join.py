"""Link documents whose word n-gram sets are alike, by a blocked sparse matrix product.

The matrix has a row for each different n-gram set and a column for each n-gram.
Its product with its own transpose holds the overlap of every two rows, and a pair
stays if the overlap reaches the bound that both sizes set.  Only blocks that can
hold such a pair are multiplied: rows meet in a block if a chain of agreeing
MinHash bands ties them, which misses a pair at the least similarity once in about
ten million.  Equal sets are one row, and large blocks are cut into tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.minhash import band_keys, signatures
from tessera.llm.packing import mixed, shingles, text_slices, words
from tessera.session import checkpoint_root, ship_package

BANDS = 32
TILE_ROWS = 512
COLUMNS_AT_ONCE = 4096
FILTER_BITS = 1 << 25


def band_rows(similarity: int) -> int:
    """Values in a band, so that two sets of the least similarity agree on a band with probability 0.4 or more."""
    return max(1, int(math.log(0.4) / math.log(min(similarity, 99) / 100)))


def set_rows(texts: pa.Array, words_each: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]]:
    """(shingles, offsets, key of each set, distinct shingles of each text) for slices of texts; the key of an empty set is 0."""
    for data, offsets in text_slices(texts):
        hashes, bounds = shingles(*words(data, offsets), words_each)
        sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        keys = np.array([mixed(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64)
        yield hashes, bounds, keys, sets


def overlap_links(rows: list[np.ndarray], other: list[np.ndarray], similarity: int) -> np.ndarray:
    """Boolean matrix of the pairs whose Jaccard similarity reaches `similarity` percent."""
    sizes = np.array([len(r) for r in rows + other])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, column, counts = np.unique(np.concatenate(rows + other), return_inverse=True, return_counts=True)
    shared = counts > 1  # a column with a single entry adds to no overlap
    number = np.cumsum(shared) - 1
    keep = shared[column]
    column, owner = number[column[keep]], owner[keep]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    overlap = np.zeros((len(rows), len(other)), dtype=np.float32)
    for first in range(0, int(shared.sum()), COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [first, first + COLUMNS_AT_ONCE])
        block = np.zeros((len(sizes), COLUMNS_AT_ONCE), dtype=np.float32)
        block[owner[a:b], column[a:b] - first] = 1
        overlap += block[: len(rows)] @ block[len(rows) :].T
    total = sizes[: len(rows), None] + sizes[None, len(rows) :]
    return overlap.astype(np.int64) * (100 + similarity) >= similarity * total


def forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that tie together what all links of a (rows, others) matrix tie together."""
    edges, open_rows, seen = [], set(range(linked.shape[0])), np.zeros(linked.shape[1], dtype=bool)
    while open_rows:
        stack = [open_rows.pop()]
        while stack:
            i = stack.pop()
            for j in np.flatnonzero(linked[i] & ~seen):
                seen[j] = True
                edges.append((i, int(j)))
                for k in np.flatnonzero(linked[:, j]):
                    if k in open_rows:
                        open_rows.remove(k)
                        edges.append((int(k), int(j)))
                        stack.append(int(k))
    return edges


def link_documents(docs: DataFrame, similarity: int = 90, words_each: int = 3, text: str = "text") -> DataFrame:
    """docs with `n_shingles` (size of the n-gram set) and `set_class`.

    Documents share a class if links lead from one to the other; two documents link if
    100 * overlap >= similarity * union.  Texts have A-Z lower-cased and are cut at
    ASCII white space; one with fewer words has its whole sequence as one n-gram.
    A text without words links with nothing: its class is null.  Sets are told apart
    by 64-bit hashes.  Columns named like the new ones are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    rows_each = band_rows(similarity)
    docs = docs.drop("n_shingles", "set_class")

    profile = pa.struct([("set_key", pa.int64()), ("n_shingles", pa.int64()), ("bands", pa.list_(pa.int64()))])

    @F.arrow_udf("struct<set_key: bigint, n_shingles: bigint, bands: array<bigint>>")
    def profiles(texts: pa.Array) -> pa.Array:
        out = []
        for hashes, bounds, keys, sets in set_rows(texts, words_each):
            bands = band_keys(signatures(hashes, bounds, BANDS * rows_each), BANDS).view(np.int64)
            out += [{"set_key": k, "n_shingles": len(s), "bands": b if len(s) else None} for k, s, b in zip(keys.view(np.int64).tolist(), sets, bands)]
        return pa.array(out, type=profile)

    kept = [c for c in docs.columns if c != text]
    profiled = docs.select(*kept, profiles(F.col(text)).alias("_profile")).select(*kept, "_profile.*").checkpoint()

    # one row for each different set and band; whoever shares a band is tied to the smallest key there
    banded = profiled.where("n_shingles > 0").groupBy("set_key").agg(F.first("bands").alias("bands")).select("set_key", F.explode("bands").alias("band"))
    least = banded.groupBy("band").agg(F.min("set_key").alias("least"), F.count("*").alias("n")).where("n > 1").drop("n")
    blocks = components(banded.join(least, "band").select(F.col("set_key").alias("a"), F.col("least").alias("b"))).withColumnRenamed("node", "set_key").checkpoint()

    # the full sets of rows in a block: a bitmap of fixed size tells which texts to take, the join settles it
    bit = F.pmod(F.col("set_key"), F.lit(FILTER_BITS)) + 1  # bitmaps count from 1
    maps = blocks.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()
    wanted = np.zeros(FILTER_BITS, dtype=bool)
    for m in maps:
        found = np.unpackbits(np.frombuffer(m.bits, dtype=np.uint8), bitorder="little")
        at = (m.part - 1) * len(found)
        wanted[at : at + len(found)] = found[: FILTER_BITS - at]
    shared = spark.sparkContext.broadcast(np.packbits(wanted))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(shared.value)
        for batch in batches:
            for _, _, keys, sets in set_rows(batch.column(0), words_each):
                keys = keys.view(np.int64)
                at = np.flatnonzero(wanted[keys % FILTER_BITS])
                yield pa.RecordBatch.from_arrays([pa.array(keys[at]), pa.array([sets[i].tobytes() for i in at], type=pa.binary())], names=["set_key", "shingles"])

    rows = docs.select(text).mapInArrow(members, "set_key bigint, shingles binary").groupBy("set_key").agg(F.first("shingles").alias("shingles"))
    sizes = blocks.groupBy("component").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("cuts"))
    placed = rows.join(blocks.join(sizes, "component"), "set_key").withColumn("cut", F.pmod(F.xxhash64("set_key"), F.col("cuts")).cast("int"))
    # small blocks share a task's group; of a large one, each pair of cuts is a tile
    tiles = F.transform(F.sequence(F.lit(0), F.col("cuts") - 1), lambda other: F.struct(F.least("cut", other).alias("i"), F.greatest("cut", other).alias("j")))
    n_groups = F.lit(int(spark.conf.get("spark.sql.shuffle.partitions")) * 16)

    def multiply(group: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, tile in group.groupby("component", sort=False):
            if len(tile) < 2:
                continue
            i, j = tile["i"].iloc[0], tile["j"].iloc[0]
            parts = [tile[tile["cut"] == cut] for cut in (i, j)]
            if not all(map(len, parts)):
                continue
            linked = overlap_links(*([np.frombuffer(s, np.uint64) for s in p["shingles"]] for p in parts), similarity)
            keys = [p["set_key"].to_numpy() for p in parts]
            links += [(keys[0][a], keys[1][b]) for a, b in forest(linked)]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    grouped = placed.select("set_key", "shingles", "component", "cut", F.when(F.col("cuts") > 1, F.col("component")).otherwise(F.pmod(F.xxhash64("component"), n_groups)).alias("bucket"), F.explode(tiles).alias("tile"))
    links = grouped.select("set_key", "shingles", "component", "cut", "bucket", "tile.*").groupBy("bucket", "i", "j").applyInPandas(multiply, "a bigint, b bigint")
    classes = components(links).select(F.col("node").alias("set_key"), F.col("component").alias("set_class"))
    classed = profiled.drop("bands").join(classes, "set_key", "left")
    return classed.withColumn("set_class", F.when(F.col("n_shingles") > 0, F.coalesce("set_class", "set_key"))).drop("set_key")
