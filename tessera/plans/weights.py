"""Weight matrices stored by row: merge low-rank adapters into them and pack them into 4-bit blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import new_folder, ship_package

PACK_BLOCK = 32


def adapter_changes(rows: DataFrame) -> DataFrame:
    """(tensor_id, row_no, change): what every adapter adds to each matrix row, its factors B and A multiplied and scaled.

    The scale is alpha over the rank, or 1 if alpha is 0.  Factor A of a matrix travels
    once to the rows of B that need it.  A factor without the other one, or of another
    rank, is an error.
    """
    matrix = ["adapter", "tensor_id"]
    a = rows.where("side = 'a'").groupBy(*matrix).agg(F.transform(F.array_sort(F.collect_list(F.struct("row_no", "vals"))), lambda r: r["vals"]).alias("a"))
    b = rows.where("side = 'b'").select(*matrix, "row_no", "alpha", F.col("vals").alias("b"))
    both = b.join(a, matrix, "full_outer")
    rank = F.size("b")
    scale = F.when(F.col("alpha") == 0, F.lit(1.0)).otherwise(F.col("alpha") / rank)
    zeros = F.transform(F.get("a", F.lit(0)), lambda x: F.lit(0.0))
    product = F.aggregate(F.arrays_zip("a", "b"), zeros, lambda sum, r: F.zip_with(sum, r["a"], lambda x, y: x + r["b"] * y.cast("double")))
    fits = F.coalesce(F.size("a") == rank, F.lit(False)) & F.col("a").isNotNull() & F.col("b").isNotNull()
    problem = F.raise_error(F.concat_ws(" ", F.lit("factors don't fit together: adapter"), "adapter", F.lit("tensor"), F.col("tensor_id").cast("string"))).cast("array<double>")
    return both.select("tensor_id", "row_no", F.when(fits, F.transform(product, lambda x: x * scale)).otherwise(problem).alias("change"))


def merge_adapters(rows: DataFrame) -> DataFrame:
    """(tensor_id, row_no, tensor_name, vals): the base matrices with the changes of all adapters added.

    Matrices without adapter stay as they are.  A change for a row that no base matrix has is an error.
    """
    changes = adapter_changes(rows).groupBy("tensor_id", "row_no").agg(F.collect_list("change").alias("changes"))  # one for each adapter
    base = rows.where("side = 'base'").select("tensor_id", "row_no", "tensor_name", "vals")
    merged = F.aggregate("changes", F.transform("vals", lambda x: x.cast("double")), lambda sum, change: F.zip_with(sum, change, lambda x, y: x + y))
    vals = F.when(F.col("changes").isNull(), F.col("vals")).otherwise(F.transform(merged, lambda x: x.cast("float")))
    missing = F.raise_error(F.concat_ws(" ", F.lit("no base row for tensor"), F.col("tensor_id").cast("string"), F.lit("row"), F.col("row_no").cast("string"))).cast("array<float>")
    joined = base.join(changes, ["tensor_id", "row_no"], "full_outer")
    return joined.select("tensor_id", "row_no", "tensor_name", F.when(F.col("vals").isNull(), missing).otherwise(vals).alias("vals"))


def lora_merge(spark: SparkSession, base: str) -> DataFrame:
    """All weight matrices with every adapter merged in."""
    return merge_adapters(spark.read.parquet(f"{base}/weight_rows.parquet"))


def pack_blocks(values: np.ndarray) -> list[bytes]:
    """18 bytes for each block of 32 values: the 16-bit scale, then two 4-bit codes a byte.

    The value of largest magnitude gets the code 0, so the scale is an eighth of it with the other sign.
    """
    blocks = values.astype(np.float64).reshape(-1, PACK_BLOCK)
    largest = blocks[np.arange(len(blocks)), np.abs(blocks).argmax(axis=1)]
    scale = largest / -8
    with np.errstate(over="ignore"):
        stored = scale.astype("<f2")
    if not np.isfinite(stored).all():
        raise ValueError("a block's scale isn't finite as a 16-bit number")
    steps = blocks / np.where(scale == 0, 1, scale)[:, None]
    codes = np.minimum(steps + 8.5, 15).astype(np.uint8)
    half = PACK_BLOCK // 2
    packed = np.concatenate([stored[:, None].view(np.uint8), codes[:, :half] | codes[:, half:] << 4], axis=1)
    return [row.tobytes() for row in packed]


def packed_row(spark: SparkSession, vals: Column) -> Column:
    """Array of the row's packed blocks in order; its length has to be a multiple of the block's."""
    ship_package(spark)

    @F.arrow_udf("array<binary>")
    def packed_row(rows: pa.Array) -> pa.Array:
        lengths = rows.value_lengths().to_numpy(zero_copy_only=False)
        if (lengths % PACK_BLOCK).any():
            raise ValueError(f"a row's length isn't a multiple of {PACK_BLOCK}")
        blocks = pack_blocks(rows.flatten().to_numpy(zero_copy_only=False))
        offsets = np.concatenate([[0], np.cumsum(lengths // PACK_BLOCK)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(blocks, type=pa.binary()))

    return packed_row(vals)


def quantized_weight_export(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: merge the adapters, pack every matrix row into 4-bit blocks and write the block table."""
    out_dir = out_dir or new_folder(spark, "quantized_weight_export")
    packed = lora_merge(spark, base).select("tensor_id", "row_no", "tensor_name", F.posexplode(packed_row(spark, F.col("vals"))).alias("block", "packed"))
    packed.select("tensor_id", "row_no", "block", "tensor_name", "packed").write.parquet(f"{out_dir}/blocks")
    return spark.read.parquet(f"{out_dir}/blocks")
