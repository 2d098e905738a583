"""Retrieval jobs: folder scan, chunking, vector index, normalisation, top-k search, prompts.

Exact top-k search compares every query with every document, but never as rows:
both are dealt into blocks, a task scores one pair of blocks with numpy and keeps the
k best per query, and a final merge per query picks the overall k best.  Matrix products
in single precision tell which documents can be among them; only these are scored exactly.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.arrays import let, normalize
from tessera.operators.ordered import running_totals
from tessera.session import new_folder, ship_package
from tessera.sources.tables import read_table

TAKEN_SUFFIXES = ("txt", "pdf")
CHUNK_BYTES = 64
TOP_K = 5
QUERY_MODULUS = 10
QUERY_BLOCK, DOC_BLOCK = 65536, 131072
QUERY_TILE, DOC_TILE = 512, 2048  # multiplied at once, so that the products stay in a core's cache
PAIRS_AT_ONCE = 65536
MAXABS_TARGET = 32760.0
SPLIT_SIZE = 500
SPLIT_OVERLAP = 100
SPLIT_SEPARATORS = ("\n\n", "\n", " ")
WORD_START = re.compile(r"(?<=\s)\S")
EMBED_DIM = 64
ANSWER_TEMPLATE_HEAD = "Answer the question based only on the following context:\n"
ANSWER_TEMPLATE_QUESTION = "\n\nQuestion: "


# ------------------------------------------------------------------ folder scan


def read_document_folder(spark: SparkSession, folder: str) -> DataFrame:
    """A folder of files as (file_id, path, body, n_bytes, modified_at); PDF bodies are null.

    Reads with the binary file source (recursive), decodes text files as UTF-8
    and keeps the raw bytes out of the result.
    """
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    is_pdf = F.lower(F.col("path")).endswith(".pdf")
    return raw.select(
        F.xxhash64("path").alias("file_id"),
        "path",
        F.when(is_pdf, F.lit(None).cast("string")).otherwise(F.decode("content", "UTF-8")).alias("body"),
        F.col("length").alias("n_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def _suffix(path: Column) -> Column:
    return F.lower(F.regexp_extract(path, r"\.([^./]*)$", 1))


def folder_scan(files: DataFrame, pdf_text: Callable[[Column], Column] | None = None) -> tuple[DataFrame, DataFrame]:
    """Taken files (txt and pdf by suffix, any case) and skipped files with the reason.

    ``pdf_text`` maps the path column to extracted text; without it PDF text is null.
    """
    suffix = _suffix(F.col("path"))
    taken = files.filter(suffix.isin(*TAKEN_SUFFIXES))
    text = F.when(suffix == "txt", F.col("body")).otherwise(pdf_text(F.col("path")) if pdf_text else F.lit(None).cast("string"))
    out = taken.select("file_id", "path", suffix.alias("kind"), text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
    skipped = files.filter(~suffix.isin(*TAKEN_SUFFIXES)).select(
        "file_id", "path", F.when(suffix == "", F.lit("no suffix")).otherwise(F.concat(F.lit("suffix ."), suffix, F.lit(" not taken"))).alias("reason")
    )
    return out, skipped


def rag_folder_scan(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Scan the document table; skipped files are written with their reason next to the job output."""
    taken, skipped = folder_scan(read_table(spark, base, "source_files"))
    out_dir = out_dir or new_folder(spark, "rag_folder_scan")
    skipped.write.parquet(f"{out_dir}/skipped")
    return taken


# ------------------------------------------------------------------ line chunks

def cut_lines(text: str, limit: int = CHUNK_BYTES) -> list[dict]:
    """Chunks of whole lines, each the shortest run of lines longer than ``limit`` bytes of UTF-8.

    A rest of at most ``limit`` bytes joins the last chunk.  ``filepos`` is the
    offset of a chunk's first byte.  An empty text has no chunks.
    """
    data, starts = text.encode(), [0]
    while (line_end := data.find(b"\n", starts[-1] + limit)) >= 0:
        starts.append(line_end + 1)
    if len(starts) > 1 and len(data) - starts[-1] <= limit:
        starts.pop()
    return [{"filepos": start, "text": data[start:end].decode()} for start, end in zip(starts, [*starts[1:], len(data)]) if end > start]


def line_chunks(text: Column, limit: int = CHUNK_BYTES) -> Column:
    """The chunks that ``cut_lines`` makes of each text; null for a null text."""

    @F.pandas_udf("array<struct<filepos:bigint,text:string>>")
    def cut(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else cut_lines(t, limit))

    return cut(text)


def chunk_table(taken: DataFrame, limit: int = CHUNK_BYTES) -> DataFrame:
    """(chunk_no, file_id, filepos, text): chunks numbered over files in path order.

    The global numbering is a range-partitioned running count, not a single-task window.
    """
    ship_package(taken.sparkSession)
    rows = taken.filter(F.col("text").isNotNull()).select("file_id", "path", F.explode(line_chunks(F.col("text"), limit)).alias("c"))
    rows = rows.select("file_id", "path", F.col("c.filepos").alias("filepos"), F.col("c.text").alias("text"))
    numbered = running_totals(rows, [], ["path", "filepos"], index_col="chunk_no")
    return numbered.select((F.col("chunk_no") - 1).alias("chunk_no"), "file_id", "filepos", "text")


def rag_chunk_files(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: scan, chunk by lines and write the chunk table; returns the written table."""
    taken, _ = folder_scan(read_table(spark, base, "source_files"))
    out_dir = out_dir or new_folder(spark, "rag_chunk_files")
    chunk_table(taken).write.parquet(f"{out_dir}/chunks")
    return spark.read.parquet(f"{out_dir}/chunks")


# ------------------------------------------------------------------ recursive split


def recursive_split(text: str, size: int = SPLIT_SIZE, overlap: int = SPLIT_OVERLAP, separators: tuple[str, ...] = SPLIT_SEPARATORS) -> list[str]:
    """Chunks of at most ``size`` characters, each repeating up to ``overlap`` characters of the one before.

    A chunk ends after the last separator within reach, the first kind in ``separators``
    that occurs there.  The next one starts at the first word within the overlap, or
    inside a word that fills it.  White space around a chunk is dropped.
    """
    chunks, start = [], 0
    while start < len(text):
        end = start + size
        if end < len(text):
            found = ((text.rfind(sep, start + overlap, end), sep) for sep in (*separators, ""))
            end = next(at + len(sep) for at, sep in found if at >= 0)
        chunks.append(text[start:end].strip())
        if end >= len(text):
            break
        word = WORD_START.search(text, end - overlap, end)
        start = word.start() if word else end - overlap
    return [chunk for chunk in chunks if chunk]


def recursive_chunks(text: Column, size: int = SPLIT_SIZE, overlap: int = SPLIT_OVERLAP) -> Column:
    """Arrow-batched per-document split; each document is one row, so work spreads by rows."""

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def split(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else recursive_split(t, size, overlap))

    return split(text)


def rag_recursive_split(spark: SparkSession, base: str) -> DataFrame:
    """Every document split into chunks of at most 500 characters with 100 characters overlap."""
    ship_package(spark)
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    parts = docs.select("doc_id", F.posexplode(recursive_chunks(F.col("text"))).alias("chunk_idx", "chunk"))
    return parts.select("doc_id", F.col("chunk_idx").cast("int"), "chunk", F.length("chunk").alias("n_chars"))


# ------------------------------------------------------------------ vectors


def maxabs_scaled(vec: Column, target: float = MAXABS_TARGET) -> Column:
    """The vector scaled so that its largest absolute value is ``target``; zeros stay zeros."""
    largest = F.array_max(F.transform(vec, lambda x: F.abs(x.cast("double"))))
    scaled = let(largest, lambda m: F.transform(vec, lambda x: F.when(m > 0, x.cast("double") / m * target).otherwise(F.lit(0.0))))
    return F.when(vec.isNotNull(), scaled)


def vector_normalize(spark: SparkSession, base: str) -> DataFrame:
    e = read_table(spark, base, "embeddings")
    return e.select("vec_id", normalize("embedding", 2).alias("v"), maxabs_scaled(F.col("embedding")).alias("v_maxabs"))


HITS_SCHEMA = "query_id long, doc_id long, similarity double"


def _equal_rows(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row of each distinct vector, and the number of its distinct vector for every row."""
    whole = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.itemsize * vectors.shape[1]))).ravel()
    _, first, number = np.unique(whole, return_index=True, return_inverse=True)
    return first, number


def _directions(vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Unit vectors in single precision; NaN where the length is zero or too extreme to divide by."""
    usable = (lengths > 1e-100) & (lengths < 1e100)
    return (vectors / np.where(usable, lengths, np.nan)[:, None]).astype(np.float32)


def nearest_rows(queries: np.ndarray, docs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per query the row numbers of its k most cosine-similar documents, best first, and the exact similarities.

    The smaller row number wins among equals, NaN counts as most similar, and -1 fills up
    where there are fewer documents.  A product in single precision only rules documents
    out, with room for its rounding.  A similarity doesn't depend on the other rows.
    """
    query_lengths, doc_lengths = np.array([np.linalg.norm(q) for q in queries]), np.linalg.norm(docs, axis=1)
    asked, held = _directions(queries, query_lengths), _directions(docs, doc_lengths)
    rounding = (docs.shape[1] + 8) * 2.0**-23
    products = np.empty(QUERY_TILE * DOC_TILE, dtype=np.float32)
    best, found = np.full((len(queries), k), -np.inf), np.full((len(queries), k), -1)

    def exact(q: np.ndarray, d: np.ndarray) -> np.ndarray:
        both = query_lengths[q] * doc_lengths[d]
        dots = [np.einsum("ij,ij->i", docs[d[i : i + PAIRS_AT_ONCE]], queries[q[i : i + PAIRS_AT_ONCE]]) for i in range(0, len(q), PAIRS_AT_ONCE)]
        similarity = np.where(both > 0, np.concatenate([*dots, []]) / np.where(both > 0, both, 1.0), 0.0)
        similarity[(query_lengths[q] == 0) & (doc_lengths[d] == 0)] = 1.0
        return similarity

    for top in range(0, len(queries), QUERY_TILE):
        for left in range(0, len(docs), DOC_TILE):
            some, others = asked[top : top + QUERY_TILE], held[left : left + DOC_TILE]
            near = np.matmul(some, others.T, out=products[: len(some) * len(others)].reshape(len(some), len(others)))
            reach = best[top : top + QUERY_TILE, -1] - rounding
            if left == 0 and near.shape[1] > k:  # nothing is known yet: the k best products set the limit
                reach = np.partition(np.where(np.isnan(near), -np.inf, near), -k, axis=1)[:, -k] - 2 * rounding
            q, d = np.divmod(np.flatnonzero(~(near < reach.astype(np.float32)[:, None])), len(others))
            if len(q) == 0:
                continue
            q, d = q + top, d + left
            score = exact(q, d)
            touched = np.unique(q)
            q, d = np.concatenate([q, np.repeat(touched, k)]), np.concatenate([d, found[touched].ravel()])
            score = np.concatenate([np.where(np.isnan(score), np.inf, score), best[touched].ravel()])
            order = np.lexsort((d, -score, q))
            kept = order[np.searchsorted(q[order], touched)[:, None] + np.arange(k)]
            best[touched], found[touched] = score[kept], d[kept]

    similarity = exact(np.repeat(np.arange(len(queries)), k), found.ravel()).reshape(found.shape) if len(docs) else best
    return found, similarity


def _best_in_blocks(k: int):
    """Per block of queries and block of documents: each query's k best, the smaller doc_id among equals."""

    def score(queries: pd.DataFrame, docs: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or docs.empty:
            return pd.DataFrame({"query_id": [], "doc_id": [], "similarity": []})
        docs = docs.sort_values("vec_id")
        ids, vectors = docs["vec_id"].to_numpy(dtype=np.int64), np.vstack(docs["embedding"].to_numpy()).astype(np.float64, copy=False)
        # of equal documents only the first k can be among the best, and equal queries find the same
        number = pd.Series(_equal_rows(vectors)[1])
        first = (number.groupby(number).cumcount() < k).to_numpy()
        if not first.all():
            ids, vectors = ids[first], vectors[first]
        asked = np.vstack(queries["embedding"].to_numpy()).astype(np.float64, copy=False)
        distinct, number = _equal_rows(asked)
        found, similarity = (x[number] for x in nearest_rows(asked[distinct], vectors, k))
        hit = found >= 0
        return pd.DataFrame({"query_id": np.repeat(queries["vec_id"].to_numpy(), k)[hit.ravel()], "doc_id": ids[found[hit]], "similarity": similarity[hit]})

    return score


def topk_search(queries: DataFrame, docs: DataFrame, k: int = TOP_K, query_block: int = QUERY_BLOCK, doc_block: int = DOC_BLOCK) -> DataFrame:
    """(query_id, rank, doc_id, similarity): the k most cosine-similar documents per query.

    ``queries`` and ``docs`` hold (vec_id, embedding).  Both are dealt into blocks of
    bounded size, and each pair of blocks is scored by one task, which keeps k documents
    per query.  No vector passes the driver.  Ties go to the smaller doc_id.  Queries are
    cut into smaller blocks when there would be too few pairs for all cores.
    """
    ship_package(queries.sparkSession)
    n_queries, n_doc = queries.count(), max(1, math.ceil(docs.count() / doc_block))
    wanted = math.ceil(4 * queries.sparkSession.sparkContext.defaultParallelism / n_doc)
    n_query = max(1, math.ceil(n_queries / query_block), min(wanted, math.ceil(n_queries / QUERY_TILE)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.select("vec_id", "embedding", own(n_query).alias("query_block"), each(n_doc).alias("doc_block"))
    held = docs.select("vec_id", "embedding", own(n_doc).alias("doc_block"), each(n_query).alias("query_block"))
    blocks = ["query_block", "doc_block"]
    tasks = 4 * n_query * n_doc  # with room to spare, so that few tasks get two pairs
    asked, held = asked.repartition(tasks, *blocks), held.repartition(tasks, *blocks)
    hits = asked.groupBy(*blocks).cogroup(held.groupBy(*blocks)).applyInPandas(_best_in_blocks(k), HITS_SCHEMA)
    w = Window.partitionBy("query_id").orderBy(F.col("similarity").desc(), F.col("doc_id"))
    ranked = hits.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int"), "doc_id", "similarity")


def _query_split(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    e = read_table(spark, base, "embeddings").filter(F.col("embedding").isNotNull()).select("vec_id", "embedding")
    is_query = (F.col("vec_id") % QUERY_MODULUS) == 0
    return e.filter(is_query), e.filter(~is_query)


def cosine_topk_search(spark: SparkSession, base: str, k: int = TOP_K) -> DataFrame:
    queries, docs = _query_split(spark, base)
    return topk_search(queries, docs, k)


def assemble_prompts(hits: DataFrame, texts: DataFrame, questions: DataFrame) -> DataFrame:
    """Answer prompt per query from its ranked hits' texts (rank order, blank-line joined)."""
    h = hits.join(texts.withColumnRenamed("id", "doc_id"), "doc_id", "left").select("query_id", "rank", F.coalesce("text", F.lit("")).alias("text"))
    ctx = h.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("rank", "text"))).alias("parts"))
    ctx = ctx.select("query_id", F.array_join(F.transform("parts", lambda p: p["text"]), "\n\n").alias("context"), F.size("parts").alias("n_context"))
    q = questions.withColumnRenamed("id", "query_id")
    j = ctx.join(q, "query_id", "left")
    prompt = F.concat(F.lit(ANSWER_TEMPLATE_HEAD), F.col("context"), F.lit(ANSWER_TEMPLATE_QUESTION), F.coalesce("question", F.lit("")), F.lit("\n"))
    return j.select("query_id", prompt.alias("prompt"), F.col("n_context").cast("int"))


def rag_prompt_assembly(spark: SparkSession, base: str, k: int = TOP_K) -> DataFrame:
    hits = cosine_topk_search(spark, base, k)
    docs = read_table(spark, base, "documents").select(F.col("doc_id").alias("id"), "text")
    return assemble_prompts(hits, docs, docs.withColumnRenamed("text", "question"))


# ------------------------------------------------------------------ index build


def _hashed_vector(text: str | None, dim: int) -> list[float] | None:
    import re
    import zlib

    if text is None:
        return None
    words = [w for w in re.split(r"[^\w]+", text.lower()) if w]
    counts = np.bincount([zlib.crc32(w.encode("utf-8")) % dim for w in words], minlength=dim).astype(np.float64)
    norm = np.sqrt((counts * counts).sum())
    return (counts / norm if norm > 0 else counts).tolist()


def hashed_embedding(text: Column, dim: int = EMBED_DIM) -> Column:
    """Unit-length hashed bag-of-words vector: a stand-in model when none is given.

    Words are hashed (CRC32) into ``dim`` buckets and counted with numpy, one
    Arrow batch of texts at a time, so the cost is linear in the words.
    """

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def embed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: _hashed_vector(t, dim))

    return embed(text)


def build_index(chunks: DataFrame, embed: Callable[[Column], Column] = hashed_embedding) -> DataFrame:
    """Vector index rows: chunk identity, text and the model's embedding of the text."""
    return chunks.select("chunk_no", "file_id", "filepos", "text", embed(F.col("text")).alias("embedding"))


def rag_index_build(spark: SparkSession, base: str, embed: Callable[[Column], Column] = hashed_embedding, out_dir: str | None = None) -> DataFrame:
    """Whole job: scan, chunk, embed with the given model function and write the index table."""
    taken, _ = folder_scan(read_table(spark, base, "source_files"))
    out_dir = out_dir or new_folder(spark, "rag_index_build")
    build_index(chunk_table(taken), embed).write.parquet(f"{out_dir}/index")
    return spark.read.parquet(f"{out_dir}/index")


# ------------------------------------------------------------------ reference SQL

RAG_FOLDER_SCAN_SQL = """
WITH f AS (SELECT *, lower(regexp_extract(path, '\\.([^./]*)$', 1)) AS kind FROM source_files)
SELECT file_id, path, kind, CASE WHEN kind = 'txt' THEN body END AS text, CAST(length(CASE WHEN kind = 'txt' THEN body END) AS BIGINT) AS n_chars
FROM f WHERE kind IN ('txt', 'pdf')
"""

VECTOR_NORMALIZE_SQL = """
WITH e AS (SELECT vec_id, embedding, sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) AS norm,
                  list_max(list_transform(embedding, lambda x: abs(x::DOUBLE))) AS m FROM embeddings)
SELECT vec_id,
       CASE WHEN embedding IS NULL THEN NULL WHEN norm > 0 THEN list_transform(embedding, lambda x: x::DOUBLE / norm) ELSE list_transform(embedding, lambda x: 0.0::DOUBLE) END AS v,
       CASE WHEN embedding IS NULL THEN NULL WHEN m > 0 THEN list_transform(embedding, lambda x: x::DOUBLE / m * 32760) ELSE list_transform(embedding, lambda x: 0.0::DOUBLE) END AS v_maxabs
FROM e
"""

COSINE_TOPK_SEARCH_SQL = """
WITH e AS (SELECT vec_id, embedding, sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) AS n FROM embeddings WHERE embedding IS NOT NULL),
p AS (SELECT q.vec_id AS query_id, d.vec_id AS doc_id,
             CASE WHEN q.n = 0 AND d.n = 0 THEN 1.0 WHEN q.n = 0 OR d.n = 0 THEN 0.0
                  ELSE list_sum(list_transform(range(len(q.embedding)), lambda i: q.embedding[i + 1]::DOUBLE * d.embedding[i + 1]::DOUBLE)) / (q.n * d.n) END AS similarity
      FROM e q JOIN e d ON q.vec_id % 10 = 0 AND d.vec_id % 10 <> 0),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, doc_id) AS rank FROM p)
SELECT query_id, CAST(rank AS INTEGER) AS rank, doc_id, similarity FROM r WHERE rank <= 5
"""

RAG_PROMPT_ASSEMBLY_SQL = f"""
WITH h AS ({COSINE_TOPK_SEARCH_SQL}),
t AS (SELECT h.query_id, h.rank, coalesce(d.text, '') AS text FROM h LEFT JOIN documents d ON d.doc_id = h.doc_id),
c AS (SELECT query_id, string_agg(text, chr(10) || chr(10) ORDER BY rank) AS context, count(*) AS n FROM t GROUP BY query_id)
SELECT c.query_id, 'Answer the question based only on the following context:' || chr(10) || c.context || chr(10) || chr(10) || 'Question: '
       || coalesce(q.text, '') || chr(10) AS prompt, CAST(c.n AS INTEGER) AS n_context
FROM c LEFT JOIN documents q ON q.doc_id = c.query_id
"""


# ------------------------------------------------------------------ export and pooling


@F.pandas_udf(T.StringType())
def float32_base64(vectors: pd.Series) -> pd.Series:
    """Standard base64 of the vector's float32 values in little-endian byte order."""
    import base64

    return vectors.map(lambda v: None if v is None else base64.b64encode(np.asarray(v, dtype="<f4").tobytes()).decode("ascii"))


def embedding_export(spark: SparkSession, base: str) -> DataFrame:
    e = read_table(spark, base, "embeddings")
    return e.select("vec_id", float32_base64(F.col("embedding")).alias("b64"), F.size("embedding").alias("json_len"))


def pool_vectors(df: DataFrame, key: str, order: str, vec: str) -> DataFrame:
    """Per sequence: token count, element-wise mean, first and last vector by ``order``."""
    from tessera.operators.vectors import assemble, long_values

    ends = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_tokens"), F.min_by(vec, order).alias("first_vec"), F.max_by(vec, order).alias("last_vec"))
    means = long_values(df, [key], vec).groupBy(key, "col").agg(F.avg("v").alias("m"))
    return ends.join(assemble(means, [key], "col", "m", "mean_vec"), key, "left").select(key, "n_tokens", "mean_vec", "first_vec", "last_vec")


def vector_pooling(spark: SparkSession, base: str) -> DataFrame:
    e = read_table(spark, base, "embeddings").filter(F.col("label").isNotNull())
    return pool_vectors(e, "label", "vec_id", "embedding")


VECTOR_POOLING_SQL = """
WITH e AS (SELECT * FROM embeddings WHERE label IS NOT NULL),
m AS (SELECT label, list(m ORDER BY col) AS mean_vec FROM (
        SELECT label, col, avg(v) AS m FROM (SELECT label, unnest(range(len(embedding))) AS col, unnest(embedding)::DOUBLE AS v FROM e) GROUP BY ALL)
      GROUP BY label),
f AS (SELECT label, count(*) AS n_tokens, arg_min(embedding, vec_id) AS first_vec, arg_max(embedding, vec_id) AS last_vec FROM e GROUP BY label)
SELECT f.label, f.n_tokens, m.mean_vec, f.first_vec, f.last_vec FROM f LEFT JOIN m USING (label)
"""


TOKEN_BUDGET = 512


def chunk_sizes(text: Column) -> Column:
    """Number of space-separated pieces of a chunk, at least 1."""
    return F.greatest(F.size(F.split(text, " ")), F.lit(1)).cast("int")


def token_budget_batches(spark: SparkSession, base: str, budget: int = TOKEN_BUDGET) -> DataFrame:
    """Chunks of the line chunker grouped greedily, in chunk order, into batches within the token budget."""
    from tessera.operators.ordered import greedy_batches

    taken, _ = folder_scan(read_table(spark, base, "source_files"))
    chunks = chunk_table(taken).select("chunk_no", chunk_sizes(F.col("text")).alias("size"))
    return greedy_batches(chunks, ["chunk_no"], "size", budget).select("chunk_no", "batch", "size")


# ------------------------------------------------------------------ fill-in-the-middle prompts

FIM_BUDGET = 512
# Control tokens of the fill-in-the-middle prompt layout: prefix, suffix, middle, file separator.
FIM_PREFIX, FIM_SUFFIX, FIM_MIDDLE, FIM_FILE_SEP = "<|fim_prefix|>", "<|fim_suffix|>", "<|fim_middle|>", "<|file_sep|>"


def _words(text: Column) -> Column:
    """Pieces between single spaces; runs of spaces give empty pieces, so joining restores them."""
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, " "))


def fim_prompts(files: DataFrame, extra: DataFrame, budget: int = FIM_BUDGET) -> DataFrame:
    """Code-completion prompts within a token budget (tokens = space-separated pieces).

    ``files`` holds (file_id, text); each file is cut at its middle line, which is
    the held-out target.  The prefix keeps its last tokens (at most three
    quarters of the budget less the 3 control tokens), the suffix its first
    tokens (at most a quarter less 2), and ``extra`` (file_id, extra) fills what
    is left, from its end.
    """
    lines = F.split("text", "\n")
    k = F.floor(F.size(lines) / 2).cast("int")
    cut = files.select(
        "file_id",
        F.when(k > 0, F.concat(F.array_join(F.slice(lines, 1, k), "\n"), F.lit("\n"))).otherwise(F.lit("")).alias("prefix"),
        F.element_at(lines, k + 1).alias("middle"),
        F.when(F.size(lines) > k + 1, F.concat(F.lit("\n"), F.array_join(F.slice(lines, k + 2, F.size(lines)), "\n"))).otherwise(F.lit("")).alias("suffix"),
    )
    pw, sw = _words(F.col("prefix")), _words(F.col("suffix"))
    quarter = budget // 4
    t = cut.select("file_id", "middle", pw.alias("pw"), sw.alias("sw"))
    t = t.select(
        "file_id", "middle", "pw", "sw",
        F.least(F.size("pw"), F.lit(3 * quarter - 3)).alias("n_prefix"),
        F.least(F.size("sw"), F.greatest(F.lit(0), F.lit(quarter - 2))).alias("n_suffix"),
    )
    t = t.join(extra, "file_id", "left").withColumn("ew", _words(F.coalesce("extra", F.lit(""))))
    room = F.greatest(F.lit(0), F.lit(budget) - F.col("n_prefix") - F.col("n_suffix") - 4)
    t = t.withColumn("n_extra", F.least(F.size("ew"), room))

    def tail(arr: str, n: str) -> Column:
        return F.when(F.col(n) > 0, F.slice(arr, F.size(arr) - F.col(n) + 1, F.col(n))).otherwise(F.array().cast("array<string>"))

    extra_text = F.when(F.col("n_extra") > 0, F.concat(F.lit(FIM_FILE_SEP), F.array_join(tail("ew", "n_extra"), " "), F.lit("\n"))).otherwise(F.lit(""))
    prompt = F.concat(
        extra_text,
        F.lit(FIM_PREFIX), F.array_join(tail("pw", "n_prefix"), " "),
        F.lit(FIM_SUFFIX), F.array_join(F.slice("sw", 1, F.col("n_suffix")), " "),
        F.lit(FIM_MIDDLE),
    )
    return t.select("file_id", prompt.alias("prompt"), "middle", F.col("n_prefix").cast("int"), F.col("n_suffix").cast("int"), F.col("n_extra").cast("int"))


def fill_in_middle_prompt(spark: SparkSession, base: str, budget: int = FIM_BUDGET) -> DataFrame:
    """Prompts for every text file, with the previous file's last chunk (path order) as extra context."""
    taken, _ = folder_scan(read_table(spark, base, "source_files"))
    files = taken.filter(F.col("text").isNotNull()).select("file_id", "text")
    chunks = chunk_table(taken)
    first = chunks.groupBy("file_id").agg(F.min("chunk_no").alias("first_chunk"))
    before = chunks.select((F.col("chunk_no") + 1).alias("first_chunk"), F.col("text").alias("extra"))
    extra = first.join(before, "first_chunk").select("file_id", "extra")
    return fim_prompts(files, extra, budget)


# ------------------------------------------------------------------ reranking

# Separator layout of a cross-encoder input: query and document as one sequence.
RERANK_BOS, RERANK_EOS, RERANK_SEP = "<s>", "</s>", "</s>[SEP]"


def rerank_input(query: Column, document: Column) -> Column:
    return F.concat(F.lit(RERANK_BOS), F.coalesce(query, F.lit("")), F.lit(RERANK_SEP), F.coalesce(document, F.lit("")), F.lit(RERANK_EOS))


def hashed_similarity(query: Column, document: Column) -> Column:
    """Stand-in relevance model: cosine of the hashed bag-of-words vectors of both texts."""
    a, b = hashed_embedding(F.coalesce(query, F.lit(""))), hashed_embedding(F.coalesce(document, F.lit("")))
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def rerank(pairs: DataFrame, texts: DataFrame, score: Callable[[Column, Column], Column] = hashed_similarity) -> DataFrame:
    """Format (query_id, doc_id, rank) pairs as model inputs, score them and rank by score per query.

    ``texts`` holds (id, text) for both queries and documents.  Each query has
    only its retrieved candidates, so the ranking window is bounded by k.
    """
    q = texts.select(F.col("id").alias("query_id"), F.col("text").alias("query_text"))
    d = texts.select(F.col("id").alias("doc_id"), F.col("text").alias("doc_text"))
    j = pairs.join(q, "query_id", "left").join(d, "doc_id", "left")
    scored = j.select(
        "query_id", "doc_id", F.col("rank").alias("retrieval_rank"),
        rerank_input(F.col("query_text"), F.col("doc_text")).alias("model_input"),
        score(F.col("query_text"), F.col("doc_text")).alias("score"),
    )
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("doc_id"))
    return scored.withColumn("rerank", F.row_number().over(w).cast("int"))


def rerank_table(spark: SparkSession, base: str, k: int = TOP_K, score: Callable[[Column, Column], Column] = hashed_similarity) -> DataFrame:
    """Retrieved documents of every query, reranked by the relevance model's score."""
    hits = cosine_topk_search(spark, base, k)
    texts = read_table(spark, base, "documents").select(F.col("doc_id").alias("id"), "text")
    return rerank(hits, texts, score)
