"""Explicit schemas and readers for the raw tables.

Every reader passes its schema to Spark so that a scan never infers types, and
returns a lazy DataFrame: projections and filters applied later reach the
Parquet scan (column pruning, pushed filters).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TOOL_CALL = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("arguments", T.StringType()),
        T.StructField("id", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "request_events": T.StructType(
        [
            T.StructField("event_id", T.LongType()),
            T.StructField("req_id", T.LongType()),
            T.StructField("tenant", T.StringType()),
            T.StructField("slot_id", T.IntegerType()),
            T.StructField("kind", T.StringType()),
            T.StructField("ts", T.TimestampType()),
            T.StructField("received_at", T.TimestampType()),
            T.StructField("n_prompt", T.IntegerType()),
            T.StructField("piece", T.StringType()),
            T.StructField("finish", T.StringType()),
            T.StructField("truncated", T.BooleanType()),
        ]
    ),
    "logit_log": T.StructType(
        [
            T.StructField("row_id", T.LongType()),
            T.StructField("model_tag", T.StringType()),
            T.StructField("chunk", T.LongType()),
            T.StructField("pos", T.IntegerType()),
            T.StructField("token", T.IntegerType()),
            T.StructField("logits", T.ArrayType(T.FloatType())),
        ]
    ),
    "activation_rows": T.StructType(
        [
            T.StructField("act_id", T.LongType()),
            T.StructField("dataset", T.StringType()),
            T.StructField("call_id", T.LongType()),
            T.StructField("tensor_raw", T.StringType()),
            T.StructField("expert_id", T.IntegerType()),
            T.StructField("n_tokens", T.IntegerType()),
            T.StructField("polarity", T.StringType()),
            T.StructField("pair_id", T.LongType()),
            T.StructField("vals", T.ArrayType(T.FloatType())),
        ]
    ),
    "tensor_catalog": T.StructType(
        [
            T.StructField("tensor_name", T.StringType()),
            T.StructField("storage_type", T.StringType()),
            T.StructField("shape", T.ArrayType(T.LongType())),
            T.StructField("n_elements", T.LongType()),
            T.StructField("n_bytes", T.LongType()),
            T.StructField("data_offset", T.LongType()),
            T.StructField("layer", T.IntegerType()),
        ]
    ),
    "commits": T.StructType(
        [
            T.StructField("commit_hash", T.StringType()),
            T.StructField("parent_hash", T.StringType()),
            T.StructField("committed_at", T.TimestampType()),
        ]
    ),
    "bench_results": T.StructType(
        [
            T.StructField("run_id", T.LongType()),
            T.StructField("build_commit", T.StringType()),
            T.StructField("build_number", T.IntegerType()),
            T.StructField("cpu_info", T.StringType()),
            T.StructField("gpu_info", T.StringType()),
            T.StructField("backends", T.StringType()),
            T.StructField("model_filename", T.StringType()),
            T.StructField("model_type", T.StringType()),
            T.StructField("model_size", T.LongType()),
            T.StructField("model_n_params", T.LongType()),
            T.StructField("n_batch", T.IntegerType()),
            T.StructField("n_ubatch", T.IntegerType()),
            T.StructField("n_threads", T.IntegerType()),
            T.StructField("cpu_mask", T.StringType()),
            T.StructField("cpu_strict", T.BooleanType()),
            T.StructField("poll", T.IntegerType()),
            T.StructField("type_k", T.StringType()),
            T.StructField("type_v", T.StringType()),
            T.StructField("n_gpu_layers", T.IntegerType()),
            T.StructField("split_mode", T.StringType()),
            T.StructField("main_gpu", T.IntegerType()),
            T.StructField("no_kv_offload", T.BooleanType()),
            T.StructField("flash_attn", T.BooleanType()),
            T.StructField("tensor_split", T.StringType()),
            T.StructField("use_mmap", T.BooleanType()),
            T.StructField("embeddings", T.BooleanType()),
            T.StructField("n_prompt", T.IntegerType()),
            T.StructField("n_gen", T.IntegerType()),
            T.StructField("test_time", T.TimestampType()),
            T.StructField("samples_ns", T.ArrayType(T.LongType())),
        ]
    ),
    "instructions": T.StructType(
        [
            T.StructField("rec_id", T.LongType()),
            T.StructField("instruction", T.StringType()),
            T.StructField("output", T.StringType()),
            T.StructField("category", T.StringType()),
            T.StructField("source_file", T.StringType()),
            T.StructField("line_no", T.IntegerType()),
        ]
    ),
    "chat_turns": T.StructType(
        [
            T.StructField("conv_id", T.LongType()),
            T.StructField("turn", T.IntegerType()),
            T.StructField("sender", T.StringType()),
            T.StructField("value", T.StringType()),
            T.StructField("tool_calls", T.ArrayType(TOOL_CALL)),
            T.StructField("sent_at", T.TimestampType()),
        ]
    ),
    "choice_tokens": T.StructType(
        [
            T.StructField("task_id", T.LongType()),
            T.StructField("suite", T.StringType()),
            T.StructField("choice_id", T.IntegerType()),
            T.StructField("gold", T.IntegerType()),
            T.StructField("label", T.IntegerType()),
            T.StructField("choice_len", T.IntegerType()),
            T.StructField("tokens", T.ArrayType(T.IntegerType())),
            T.StructField("token_logprobs", T.ArrayType(T.DoubleType())),
        ]
    ),
    "source_files": T.StructType(
        [
            T.StructField("file_id", T.LongType()),
            T.StructField("path", T.StringType()),
            T.StructField("body", T.StringType()),
            T.StructField("n_bytes", T.LongType()),
            T.StructField("modified_at", T.TimestampType()),
        ]
    ),
    "embeddings": T.StructType(
        [
            T.StructField("vec_id", T.LongType()),
            T.StructField("embedding", T.ArrayType(T.FloatType())),
            T.StructField("label", T.IntegerType()),
        ]
    ),
    "documents": T.StructType(
        [
            T.StructField("doc_id", T.LongType()),
            T.StructField("text", T.StringType()),
            T.StructField("lang", T.StringType()),
            T.StructField("source", T.StringType()),
            T.StructField("n_chars", T.LongType()),
        ]
    ),
}


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of a data folder, with its explicit schema when one is known."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def stream_table(spark: SparkSession, path: str, name: str, files_per_batch: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Read a folder as a stream of Parquet files with the table's explicit schema.

    ``file_glob`` limits the stream to matching file names in the folder.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(path)
