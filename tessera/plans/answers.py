"""Prompts that answer the latest question of every conversation from a document folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import map_role
from tessera.plans.chat import memory_from_turns
from tessera.plans.retrieval import TOP_K, assemble_prompts, chunk_table, folder_scan, hashed_embedding, topk_search
from tessera.session import ship_package
from tessera.sources.tables import read_table

HISTORY_MESSAGES = 4
HISTORY_WEIGHT = 0.5


def latest_questions(turns: DataFrame, messages: int = HISTORY_MESSAGES) -> DataFrame:
    """(conv_id, question, history) for each conversation with a user message.

    The question is the last user message, and the history holds up to ``messages``
    messages right before it.  What was said after the question is left out.
    """
    asked = turns.where((map_role(F.col("sender"), keep_unknown=False) == "user") & F.col("value").isNotNull()).groupBy("conv_id").agg(F.max("turn").alias("asked"))
    said = memory_from_turns(turns.join(asked, "conv_id").where("turn <= asked").drop("asked"), messages + 1)
    return said.select("conv_id", F.element_at("memory", -1)["content"].alias("question"), F.slice("memory", 1, F.size("memory") - 1).alias("history"))


def answer_prompts(turns: DataFrame, chunks: DataFrame, k: int = TOP_K, embed: Callable[[Column], Column] = hashed_embedding) -> DataFrame:
    """(conv_id, prompt, n_context): the k chunks nearest to each latest question, the history and the question as one prompt.

    ``chunks`` holds (id, text).  The history counts half as much as the question when
    chunks are searched, so that "and the second one?" still finds its subject.
    """
    ship_package(turns.sparkSession)
    asked = latest_questions(turns)
    spoken = F.array_join(F.transform("history", lambda m: F.coalesce(m["content"], F.lit(""))), "\n")
    sought = F.zip_with("own", "before", lambda q, h: q + HISTORY_WEIGHT * h)
    queries = asked.select("conv_id", embed(F.col("question")).alias("own"), embed(spoken).alias("before")).select(F.col("conv_id").alias("vec_id"), sought.alias("embedding"))
    docs = chunks.select(F.col("id").alias("vec_id"), embed(F.col("text")).alias("embedding"))
    prompts = assemble_prompts(topk_search(queries, docs, k), chunks, asked.select(F.col("conv_id").alias("id"), "question"))

    lines = F.array_join(F.transform("history", lambda m: F.concat_ws(": ", m["role"], m["content"])), "\n")
    before = F.when(F.size("history") > 0, F.concat(F.lit("The conversation so far:\n"), lines, F.lit("\n\n"))).otherwise(F.lit(""))
    told = asked.select(F.col("conv_id").alias("query_id"), before.alias("before"))
    return prompts.join(told, "query_id").select(F.col("query_id").alias("conv_id"), F.concat("before", "prompt").alias("prompt"), "n_context")


def conversation_rag_prompts(spark: SparkSession, base: str, k: int = TOP_K) -> DataFrame:
    """Whole job: answer prompts for all conversations from the chunks of the document folder."""
    turns = read_table(spark, base, "chat_turns").select("conv_id", "turn", "sender", "value", "sent_at").dropDuplicates(["conv_id", "turn"])
    taken, _ = folder_scan(read_table(spark, base, "source_files"))
    return answer_prompts(turns, chunk_table(taken).select(F.col("chunk_no").alias("id"), "text"), k)
