"""Ranked search for documents that share words with a query, over a sharded inverted index.

Documents are packed into shards of bounded size.  A shard lists for each term the
documents that hold it, in compressed blocks with the best score part of each block.
A query runs over every shard by itself (Block-Max MaxScore): lists whose best scores
together can't reach the current top are left out of the candidate search, and their
blocks are only unpacked for candidates that the block's best could still lift into
the top.  The shards' top lists are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.packing import BYTE_VALUES, LOWER, run_hashes, segments, text_slices
from tessera.session import checkpoint_root, new_folder, ship_package

SHARD_BYTES = 32 << 20
BLOCK = 128
QUERIES_AT_ONCE = 1000
FIRST_WINDOW = 512

#: Letters and digits of ASCII, and every byte of other characters.
IS_TERM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

BLOCK_ENTRY = np.dtype([("last", "<i4"), ("peak", "<i4"), ("start", "<i4"), ("gap_width", "u1"), ("count_width", "u1")])
INDEX = "shard bigint, term bigint, n_docs int, blocks binary, packed binary, ids array<bigint>, norms array<bigint>"
ARROW_INDEX = pa.schema([("shard", pa.int64()), ("term", pa.int64()), ("n_docs", pa.int32()), ("blocks", pa.binary()), ("packed", pa.binary()), ("ids", pa.list_(pa.int64())), ("norms", pa.list_(pa.int64()))])


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms (runs of letters and digits, A-Z lower-cased), and each text's offsets into them."""
    starts, ends = segments(IS_TERM[data], offsets)
    return run_hashes(BYTE_VALUES[LOWER[data]], starts, ends).view(np.int64), np.searchsorted(starts, offsets)


def term_hashes(spark: SparkSession, text: Column) -> Column:
    """Array of the text's terms as hashes, repeats included; a null text has none."""
    ship_package(spark)

    @F.arrow_udf("array<bigint>")
    def term_hashes(texts: pa.Array) -> pa.Array:
        return pa.array([hashes[a:b] for hashes, at in (terms(*s) for s in text_slices(texts)) for a, b in zip(at[:-1], at[1:])], type=pa.list_(pa.int64()))

    return term_hashes(text)


def corpus_size(docs: DataFrame, text: str = "text") -> tuple[int, int]:
    """Documents that have a term, and the terms of all documents together."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0, np.int64), *(np.diff(terms_at) for terms_at in (np.searchsorted(segments(IS_TERM[d], o)[0], o) for d, o in text_slices(texts)))]))

    sizes = docs.select(count(F.col(text)).alias("n")).agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    return sizes[0], sizes[1]


def score_part(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """What a term adds to a document's score before its weight; grows with its count and falls with the document's length."""
    return (1_000_000_000 * counts) // (1000 * counts + 8 * norms)


def width(most: np.ndarray) -> np.ndarray:
    """Bytes that hold the number: 1, 2 or 4."""
    return np.where(most < 1 << 8, 1, np.where(most < 1 << 16, 2, 4))


def put(out: np.ndarray, at: np.ndarray, values: np.ndarray, widths: np.ndarray) -> None:
    """Write each value as little-endian bytes of its width at its place."""
    for byte in range(4):
        use = widths > byte
        out[at[use] + byte] = values[use] >> (8 * byte) & 255


def binaries(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def pack_shard(shard: int, hashes: list[np.ndarray], lengths: np.ndarray, ids: pa.Array, size: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    """Index rows of one shard: a row without term for its documents, then a row for each term by hash.

    Documents are numbered by ascending id, so that the lower number wins a tie.
    """
    order = pc.sort_indices(ids).to_numpy()
    number = np.empty(len(order), dtype=np.int32)
    number[order] = np.arange(len(order), dtype=np.int32)
    norms = 25 + 75 * lengths[order] * size[0] // max(size[1], 1)
    head = [pa.array([shard]), pa.array([None], pa.int64()), pa.array([len(order)], pa.int32()), pa.array([b""]), pa.array([b""]), pa.array([ids.take(pa.array(order)).to_pylist()], pa.list_(pa.int64())), pa.array([norms], pa.list_(pa.int64()))]
    yield pa.RecordBatch.from_arrays(head, schema=ARROW_INDEX)

    term = np.concatenate(hashes)
    if not len(term):
        return
    owner = np.repeat(number, lengths)
    by_number = np.argsort(owner, kind="stable")
    term, owner = term[by_number], owner[by_number]
    by_term = np.argsort(term, kind="stable")
    term, owner = term[by_term], owner[by_term]
    # a posting for each term and document, with the count of the term
    first = np.flatnonzero(np.concatenate([[True], (term[1:] != term[:-1]) | (owner[1:] != owner[:-1])]))
    counts = np.diff(np.concatenate([first, [len(term)]]))
    term, owner = term[first], owner[first]
    lists = np.flatnonzero(np.concatenate([[True], term[1:] != term[:-1]]))
    sizes = np.diff(np.concatenate([lists, [len(term)]]))
    place = np.arange(len(term)) - np.repeat(lists, sizes)
    starts = np.flatnonzero(place % BLOCK == 0)
    ends = np.concatenate([starts[1:], [len(term)]])
    gaps = np.diff(owner, prepend=0)
    gaps[lists] = owner[lists]

    entries = np.zeros(len(starts), dtype=BLOCK_ENTRY)
    entries["last"] = owner[ends - 1]
    entries["peak"] = np.maximum.reduceat(score_part(counts, norms[owner]), starts)
    entries["gap_width"], entries["count_width"] = width(np.maximum.reduceat(gaps, starts)), width(np.maximum.reduceat(counts, starts))
    spans = ends - starts
    at = np.concatenate([[0], np.cumsum(spans * (entries["gap_width"].astype(np.int64) + entries["count_width"]))])
    owns = np.searchsorted(starts, lists)  # first block of each list
    blocks_each = np.diff(np.concatenate([owns, [len(starts)]]))
    entries["start"] = at[:-1] - np.repeat(at[owns], blocks_each)

    block = np.repeat(np.arange(len(starts)), spans)
    inside = np.arange(len(term)) - starts[block]
    gap_width, count_width = entries["gap_width"][block].astype(np.int64), entries["count_width"][block].astype(np.int64)
    packed = np.zeros(at[-1], dtype=np.uint8)
    put(packed, at[block] + inside * gap_width, gaps, gap_width)
    put(packed, at[block] + spans[block] * gap_width + inside * count_width, counts, count_width)

    n = len(lists)
    directory = binaries(entries.view(np.uint8), np.concatenate([owns, [len(starts)]]) * BLOCK_ENTRY.itemsize)
    none = pa.nulls(n, pa.list_(pa.int64()))
    rows = pa.RecordBatch.from_arrays([pa.array(np.full(n, shard)), pa.array(term[lists]), pa.array(sizes.astype(np.int32)), directory, binaries(packed, np.concatenate([at[owns], at[-1:]])), none, none], schema=ARROW_INDEX)
    for row in range(0, n, 50_000):
        yield rows.slice(row, 50_000)


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shard_bytes: int = SHARD_BYTES) -> tuple[DataFrame, int]:
    """An index of all documents, written to the shared folder, and the number of documents that have a term.

    Every row is a document, also with a repeated or null id.  A null text has no terms.
    A shard holds `shard_bytes` of text, or one longer text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    size = corpus_size(docs, text)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held = TaskContext.get().partitionId() << 32, 0
        hashes, lengths, ids = [], [], []

        def flush() -> Iterator[pa.RecordBatch]:
            return pack_shard(shard, hashes, np.concatenate(lengths), pa.concat_arrays(ids), size)

        for batch in batches:
            done = 0
            for data, offsets in text_slices(batch.column(1)):
                found, at = terms(data, offsets)
                hashes.append(found)
                lengths.append(np.diff(at))
                ids.append(batch.column(0).slice(done, len(offsets) - 1))
                done, held = done + len(offsets) - 1, held + len(data)
                if held >= shard_bytes:
                    yield from flush()
                    shard, held, hashes, lengths, ids = shard + 1, 0, [], [], []
        if ids:
            yield from flush()

    folder = new_folder(spark, "search-index")
    docs.select(F.col(doc_id).cast("bigint"), F.col(text)).mapInArrow(pack, INDEX).write.parquet(folder)
    return spark.read.schema(INDEX).parquet(folder), size[0]


class PostingList:
    """The documents of one term in a shard; a block is unpacked when it is first needed."""

    def __init__(self, blocks: bytes, packed: bytes, size: int, weight: int, norms: np.ndarray):
        self.entries, self.packed, self.weight, self.norms = np.frombuffer(blocks, BLOCK_ENTRY), packed, weight, norms
        self.last, self.peaks = self.entries["last"].astype(np.int64), self.entries["peak"].astype(np.int64) * weight
        self.docs, self.scores = np.empty(size, dtype=np.int64), np.empty(size, dtype=np.int64)
        self.closed = np.ones(len(self.entries), dtype=bool)

    def unpack(self, blocks: np.ndarray) -> None:
        for b in blocks[self.closed[blocks]]:
            entry, lo = self.entries[b], b * BLOCK
            hi = min(lo + BLOCK, len(self.docs))
            gaps = np.frombuffer(self.packed, f"<u{entry['gap_width']}", hi - lo, entry["start"])
            counts = np.frombuffer(self.packed, f"<u{entry['count_width']}", hi - lo, entry["start"] + gaps.nbytes).astype(np.int64)
            docs = self.docs[lo:hi] = np.cumsum(gaps, dtype=np.int64) + (self.last[b - 1] if b else 0)
            self.scores[lo:hi] = self.weight * score_part(counts, self.norms[docs])
            self.closed[b] = False

    def between(self, lo: int, hi: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents from lo up to hi, and what the term adds to their scores."""
        a, b = np.searchsorted(self.last, [lo, hi])
        self.unpack(np.arange(a, min(b + 1, len(self.last))))
        start, stop = a * BLOCK, min((b + 1) * BLOCK, len(self.docs))
        x, y = np.searchsorted(self.docs[start:stop], [lo, hi]) + start
        return self.docs[x:y], self.scores[x:y]

    def of(self, docs: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """What the term adds to the scores of documents that may stand in these blocks."""
        needed = np.unique(blocks)
        self.unpack(needed)
        out = np.zeros(len(docs), dtype=np.int64)
        for b in needed:
            mine = np.flatnonzero(blocks == b)
            lo, hi = b * BLOCK, min((b + 1) * BLOCK, len(self.docs))
            at = np.searchsorted(self.docs[lo:hi], docs[mine]) + lo
            out[mine] = np.where(self.docs[at] == docs[mine], self.scores[at], 0)
        return out


def best_documents(query: list[tuple[PostingList, int]], n_docs: int, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and scores of the `top` best documents for (list, times) pairs; scores are above 0, the lower number wins a tie."""
    query = sorted(query, key=lambda q: int(q[0].peaks.max()) * q[1])
    reach = np.cumsum([0] + [int(p.peaks.max()) * times for p, times in query])
    best, scores, bar = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    lo, window = 0, FIRST_WINDOW
    while lo < n_docs:
        hi = min(lo + window, n_docs)
        # documents that only the first `spare` lists hold can't pass the bar
        spare = int(np.searchsorted(reach, bar, side="right")) - 1
        total = np.zeros(hi - lo, dtype=np.int64)
        for postings, times in query[spare:]:
            docs, adds = postings.between(lo, hi)
            total[docs - lo] += adds * times
        found = np.flatnonzero(total)
        found = found[total[found] + reach[spare] > bar]
        for i in range(spare - 1, -1, -1):
            postings, times = query[i]
            block = np.searchsorted(postings.last, found + lo)
            listed = block < len(postings.last)
            peak = np.where(listed, postings.peaks[np.minimum(block, len(postings.last) - 1)], 0) * times
            keep = total[found] + peak + reach[i] > bar
            found, block, listed = found[keep], block[keep], listed[keep]
            total[found[listed]] += postings.of(found[listed] + lo, block[listed]) * times
        found = found[total[found] > bar]
        best, scores = np.concatenate([best, found + lo]), np.concatenate([scores, total[found]])
        order = np.lexsort((best, -scores))[:top]
        best, scores = best[order], scores[order]
        bar = int(scores[-1]) if len(scores) == top else 0
        lo, window = hi, window * 2
    return best, scores


def search(index: DataFrame, n_docs: int, queries: DataFrame, query_id: str = "item_id", text: str = "text", top: int = 10) -> DataFrame:
    """(query_id, rank, doc_id, score): the `top` best documents of each query, equal scores by ascending doc_id.

    Equal query rows count once; different texts with one id are one query.  A query
    without known terms has no rows.  A term weighs more the fewer documents hold it.
    """
    spark = index.sparkSession
    checkpoint_root(spark)
    asked = queries.select(F.col(query_id).alias("query"), F.col(text).alias("body")).distinct()
    words = asked.select("query", F.explode(term_hashes(spark, F.col("body"))).alias("term")).groupBy("query", "term").agg(F.count("*").alias("times"))
    words = words.checkpoint()
    parts = -(-asked.count() // QUERIES_AT_ONCE) or 1
    frequency = index.join(words.select("term").distinct(), "term").groupBy("term").agg(F.sum("n_docs").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("df") + 1))).alias("weight")
    wanted = words.join(frequency.select("term", weight), "term").groupBy("term", "weight", F.pmod(F.xxhash64("query"), F.lit(parts)).alias("part"))
    wanted = wanted.agg(F.collect_list(F.struct("query", "times")).alias("queries"))
    lists = index.join(wanted, "term").select("shard", "part", "n_docs", "blocks", "packed", "ids", "norms", "weight", "queries")
    none = F.lit(None)
    heads = index.where("term is null").select("shard", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))).alias("part"), "n_docs", "blocks", "packed", "ids", "norms", none.alias("weight"), none.alias("queries"))

    def search_shard(rows: pa.Table) -> pa.Table:
        out = {"query": [], "doc_id": [], "score": []}
        asked: dict[int | None, list[tuple[PostingList, int]]] = {}
        head = rows.filter(rows["ids"].is_valid()).slice(0, 1).to_pylist()[0]
        norms = np.array(head["norms"], dtype=np.int64)
        for row in rows.drop_columns(["ids", "norms"]).filter(rows["queries"].is_valid()).to_pylist():
            postings = PostingList(row["blocks"], row["packed"], row["n_docs"], row["weight"], norms)
            for q in row["queries"]:
                asked.setdefault(q["query"], []).append((postings, q["times"]))
        for query, lists in asked.items():
            best, scores = best_documents(lists, len(norms), top)
            out["query"] += [query] * len(best)
            out["doc_id"] += [head["ids"][d] for d in best]
            out["score"] += scores.tolist()
        return pa.table(out, schema=pa.schema([("query", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())]))

    found = lists.unionByName(heads).groupBy("shard", "part").applyInArrow(search_shard, "query bigint, doc_id bigint, score bigint")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))))
    return ranked.where(F.col("rank") <= top).select(F.col("query").alias(query_id), "rank", "doc_id", "score")
