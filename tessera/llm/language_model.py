"""Score texts with a byte-level context tree, next to a plain word-frequency score.

Context-tree weighting predicts each bit of a byte from the bytes before it.  Every
context length has a Krichevsky-Trofimov estimate, and all lengths are mixed by how
well each explained the training texts.  Contexts of up to `TOP_DEPTH` bytes know only
the last five bits of each, so they fit a table of fixed size that every executor holds.
Longer ones know whole bytes; they grow with the corpus and so does the list of its words.

Texts are therefore packed in blocks.  The distinct words and byte contexts of a block
are asked for through a shuffle: words by hash, contexts by their last three bytes, so
that a whole subtree meets in one place.  The answers come back to the block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.packing import LOWER, text_slices, words
from tessera.session import checkpoint_root, ship_package

TOP_DEPTH, CLASS_BITS = 3, 5
STEPS = (3 * TOP_DEPTH + 8, 8, 8, 7)  # bits that each longer context adds; the first also adds what the short one left out
DEPTH = TOP_DEPTH + len(STEPS)
CONTEXTS = 1 << (TOP_DEPTH * CLASS_BITS)
END = 255  # never a byte of UTF-8: stands after each text, and before it as context
BLOCK_BYTES = 9 << 20
BLOCKS_A_SLICE = 3

# Keys of words and contexts are 64-bit numbers, spread evenly, with the lowest bit left free.
ROOT_SHIFT = np.uint64(64 - TOP_DEPTH * CLASS_BITS)
REST_BITS = sum(STEPS) + 8
REST_SHIFT = np.uint64(64 - TOP_DEPTH * CLASS_BITS - REST_BITS)
SPREAD = 0x5A35  # odd, so it has an inverse modulo CONTEXTS
END_WORD = np.uint64(2)
WORDS, BYTES = 0, 1


def coded(data: np.ndarray, offsets: np.ndarray, long: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts and their ends as context * 256 + byte, and the texts' offsets into them."""
    lengths = np.diff(offsets)
    flat = np.full(len(data) + DEPTH * (len(lengths) + 1), END, dtype=np.int64)
    at = np.arange(len(data)) + DEPTH * (np.repeat(np.arange(len(lengths)), lengths) + 1)
    flat[at] = LOWER[data]
    before = [flat[DEPTH - back : len(flat) - back] for back in range(1, DEPTH + 1)]
    codes = np.zeros(len(flat) - DEPTH, dtype=np.int64)
    for byte in before[:TOP_DEPTH]:
        codes = (codes << CLASS_BITS) | (byte & ((1 << CLASS_BITS) - 1))
    if long:
        for byte in before[:TOP_DEPTH]:
            codes = (codes << (8 - CLASS_BITS)) | (byte >> CLASS_BITS)
        for byte, bits in zip(before[TOP_DEPTH:], (8, *STEPS[1:])):
            codes = (codes << bits) | (byte & ((1 << bits) - 1))
    codes = (codes << 8) | flat[DEPTH:]
    starts = offsets[:-1] + DEPTH * np.arange(len(lengths))
    keep = np.zeros(len(codes) + 1, dtype=np.int32)
    np.add.at(keep, starts, 1)
    np.add.at(keep, starts + lengths + 1, -1)
    return codes[np.cumsum(keep[:-1]) > 0], np.concatenate([[0], np.cumsum(lengths + 1)])


def log_gamma(x: np.ndarray) -> np.ndarray:
    """ln Gamma(x) for x > 0, by Stirling's series at x + 7."""
    shift = np.ones_like(x)
    for i in range(7):
        shift *= x + i
    y = x + 7
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - np.log(shift)


SMALL = 4096
SMALL_GAMMAS = {shift: log_gamma(np.arange(SMALL) + shift) for shift in (0.5, 1.0)}


def count_gamma(counts: np.ndarray, shift: float) -> np.ndarray:
    """ln Gamma(count + shift), looked up for small counts."""
    out = SMALL_GAMMAS[shift][np.minimum(counts, SMALL - 1).astype(np.int64)]
    large = counts >= SMALL
    out[large] = log_gamma(counts[large] + shift)
    return out


def estimate_bits(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """ln of the Krichevsky-Trofimov probability of bits with these counts; exactly 0 for none."""
    own = count_gamma(zeros, 0.5) + count_gamma(ones, 0.5) - math.log(math.pi) - count_gamma(zeros + ones, 1.0)
    own[zeros + ones == 0] = 0  # exactly, as thousands of empty nodes add up
    return own


def context_tree(counts: np.ndarray) -> np.ndarray:
    """log10 probability of each byte in each short context, from how often it stood there; shape (CONTEXTS, 256)."""
    side = 1 << CLASS_BITS
    table = np.zeros((CONTEXTS, 256), dtype=np.float32)
    for level in range(8):  # the bits of a byte, highest first
        bits = counts.reshape(CONTEXTS, 2 << level, -1).sum(axis=2, dtype=np.float64).reshape(*[side] * TOP_DEPTH, 1 << level, 2)
        estimates, weights, weighted = [], [], None
        for depth in range(TOP_DEPTH, -1, -1):
            estimate = estimate_bits(bits[..., 0], bits[..., 1])
            own = estimate if weighted is None else np.logaddexp(estimate, weighted) - math.log(2)
            weights.append(np.ones_like(own) if weighted is None else np.exp(estimate - math.log(2) - own))
            estimates.append((bits[..., 1] + 0.5) / (bits.sum(axis=-1) + 1))
            if depth:
                weighted, bits = own.sum(axis=depth - 1), bits.sum(axis=depth - 1)
        # from no context to the longest: what a depth leaves over goes to its children
        share = 1 - weights[-1]
        one = weights[-1] * estimates[-1]
        for estimate, weight in zip(estimates[-2::-1], weights[-2::-1]):
            axis = estimate.ndim - 2
            one = np.expand_dims(one, axis) + np.expand_dims(share, axis) * weight * estimate
            share = np.expand_dims(share, axis) * (1 - weight)
        both = np.log10(np.stack([1 - one, one], axis=-1)).reshape(CONTEXTS, 2 << level)
        table += np.repeat(both, 256 >> (level + 1), axis=1).astype(np.float32)
    return table


def subtrees(codes: np.ndarray, counts: np.ndarray, top: np.ndarray) -> np.ndarray:
    """log10 probability of each code, given all codes below their short contexts, sorted and distinct.

    A short context's own estimate is what the table `top` mixed for it.  Its weight and
    those of the longer contexts follow from the counts.
    """
    seen, number, parents = [codes], [counts.astype(np.float64)], []
    for bits in STEPS[::-1]:  # the same codes with the oldest byte forgotten
        shorter, index = np.unique((seen[-1] >> (8 + bits) << 8) | (seen[-1] & 255), return_inverse=True)
        seen.append(shorter)
        parents.append(index)
        number.append(np.bincount(index, weights=number[-1], minlength=len(shorter)))
    roots, root = np.unique(seen[-1] >> 8, return_inverse=True)
    below = np.concatenate([np.zeros((len(roots), 1)), np.cumsum(10.0 ** top[roots].astype(np.float64), axis=1)], axis=1)
    scores = np.zeros(len(codes))
    for level in range(8):
        nodes, firsts, weights, estimates, weighted = [], [], [], [], None
        for depth, (code, n) in enumerate(zip(seen, number)):
            prefix = code >> (8 - level)
            first = np.flatnonzero(np.concatenate([[True], prefix[1:] != prefix[:-1]]))
            node = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(code))))
            total, ones = np.add.reduceat(n, first), np.add.reduceat(n * ((code >> (7 - level)) & 1), first)
            own = estimate_bits(total - ones, ones)
            if weighted is None:
                weights.append(np.ones(len(own)))
                weighted = own
            else:
                children = np.bincount(node[parents[depth - 1][firsts[-1]]], weights=weighted, minlength=len(own))
                weighted = np.logaddexp(own, children) - math.log(2)
                weights.append(np.exp(own - math.log(2) - weighted))
            nodes.append(node)
            firsts.append(first)
            estimates.append((ones + 0.5) / (total + 1))
        low = (seen[-1][firsts[-1]] & 255) >> (8 - level) << (8 - level)
        at, half = root[firsts[-1]], 128 >> level
        whole = below[at, low + 2 * half] - below[at, low]
        one, share = weights[-1] * (below[at, low + 2 * half] - below[at, low + half]) / whole, 1 - weights[-1]
        for depth in range(len(STEPS) - 1, -1, -1):
            parent = nodes[depth + 1][parents[depth][firsts[depth]]]
            one = one[parent] + share[parent] * weights[depth] * estimates[depth]
            share = share[parent] * (1 - weights[depth])
        one = one[nodes[0]]
        scores += np.log10(np.where((codes >> (7 - level)) & 1, one, 1 - one))
    return scores


def train(texts: DataFrame) -> np.ndarray:
    """The table of short contexts from the single string column of `texts`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CONTEXTS * 256, dtype=np.int64)
        for batch in batches:
            for data, offsets in text_slices(batch.column(0)):
                np.add.at(counts, coded(data, offsets, long=False)[0], 1)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["code", "n"])

    ship_package(texts.sparkSession)
    rows = texts.mapInArrow(count, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(CONTEXTS * 256, dtype=np.int64)
    counts[rows.column("code").to_numpy()] = rows.column("n").to_numpy()
    return context_tree(counts)


def squeeze(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, the first bytes of all of them first."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T), codec="zstd", asbytes=True) if len(values) else b""


def unsqueeze(packed: bytes, n: int, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    data = pa.decompress(packed, decompressed_size=n * width, codec="zstd", asbytes=True) if n else b""
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, n).T).reshape(-1).view(kind)


def keys(kind: int, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the words or bytes of each text and its end, and the texts' offsets into them."""
    if kind == WORDS:
        hashes, bounds = words(data, offsets)
        return np.insert(hashes & ~np.uint64(1), bounds[1:], END_WORD), bounds + np.arange(len(bounds))
    codes, bounds = coded(data, offsets)
    root = ((codes >> REST_BITS) * SPREAD) & (CONTEXTS - 1)
    return (root.astype(np.uint64) << ROOT_SHIFT) | ((codes & ((1 << REST_BITS) - 1)).astype(np.uint64) << REST_SHIFT), bounds


def key_codes(found: np.ndarray) -> np.ndarray:
    """The codes that byte keys stand for."""
    root = ((found >> ROOT_SHIFT).astype(np.int64) * pow(SPREAD, -1, CONTEXTS)) & (CONTEXTS - 1)
    return (root << REST_BITS) | ((found >> REST_SHIFT).astype(np.int64) & ((1 << REST_BITS) - 1))


def block_keys(row: dict, kind: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """`keys` of a block's texts, a slice at a time."""
    ends = np.frombuffer(row["ends"], "<i8")
    data = pa.decompress(row["texts"], decompressed_size=int(ends[-1]), codec="zstd") if ends[-1] else pa.py_buffer(b"")
    for part, offsets in text_slices(pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(row["ends"]), data])):
        yield keys(kind, part, offsets)


def distinct_keys(row: dict, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """A block's distinct keys in order, and how often each stands in training texts."""
    learns, held, done = np.frombuffer(row["learns"], np.uint8).astype(np.uint64), [], 0
    for found, bounds in block_keys(row, kind):
        n = len(bounds) - 1
        held.append(np.unique(found | np.repeat(learns[done : done + n], np.diff(bounds)), return_counts=True))
        done += n
    found, index = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
    times = np.bincount(index, weights=np.concatenate([n for _, n in held])) * (found & np.uint64(1))
    first = np.flatnonzero(np.concatenate([[True], found[1:] >> np.uint64(1) != found[:-1] >> np.uint64(1)]))
    return found[first] & ~np.uint64(1), np.add.reduceat(times, first).astype("<u4")


def score_documents(docs: DataFrame, training: Column, text: str = "text") -> DataFrame:
    """Scores of documents, learnt from those where `training` is true.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score and score, both log10
    probabilities of the text with A-Z lower-cased.  Tokens are words parted by ASCII
    white space and one end; the base score adds one to every word's count.  A null
    text is an empty one and has only its end.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select("doc_id", F.coalesce(text, F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    table = spark.sparkContext.broadcast(train(docs.where("training").select("text")))

    def packed(number: int, held: list[tuple]) -> pa.RecordBatch:
        ids, learns, texts, lengths = zip(*held)
        ends = np.concatenate([[0], np.cumsum(np.concatenate(lengths))]).astype("<i8")
        row = {
            "block": (TaskContext.get().partitionId() << 32) + number,
            "doc_ids": [i for part in ids for i in part],
            "learns": np.array([x for part in learns for x in part], dtype=np.uint8).tobytes(),
            "ends": ends.tobytes(),
            "texts": pa.compress(b"".join(texts), codec="zstd", asbytes=True) if ends[-1] else b"",
        }
        types = [pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], type=t) for v, t in zip(row.values(), types)], names=list(row))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, number = [], 0, 0
        for batch in batches:
            done = 0
            for data, offsets in text_slices(batch.column(1)):
                rows = slice(done, done + len(offsets) - 1)
                held.append((batch.column(0)[rows].to_pylist(), batch.column(2)[rows].to_pylist(), data.tobytes(), np.diff(offsets)))
                done, size = rows.stop, size + len(data)
                if size > BLOCK_BYTES:
                    yield packed(number, held)
                    held, size, number = [], 0, number + 1
        if held:
            yield packed(number, held)

    blocks = docs.mapInArrow(pack, "block bigint, doc_ids array<bigint>, learns binary, ends binary, texts binary").checkpoint()
    # a task answers for a slice of all blocks' keys, so there are more slices the more blocks there are
    n_slices = min(max(int(spark.conf.get("spark.sql.shuffle.partitions")), blocks.count() // BLOCKS_A_SLICE), CONTEXTS)
    cuts = np.array([((i * CONTEXTS) // n_slices) << int(ROOT_SHIFT) for i in range(1, n_slices)], dtype=np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            for kind in (WORDS, BYTES):
                found, known = distinct_keys(row, kind)
                at = np.searchsorted(found, cuts)
                rows = [(kind, i, row["block"], len(k), squeeze(np.diff(k, prepend=np.uint64(0))), squeeze(n)) for i, (k, n) in enumerate(zip(np.split(found, at), np.split(known, at))) if len(k)]
                types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*rows), types)], names=["kind", "slice", "block", "n", "keys", "known"])

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        kind = asked["kind"].iloc[0]
        parts = [np.cumsum(unsqueeze(k, n, "<u8"), dtype=np.uint64) for k, n in zip(asked["keys"], asked["n"])]
        distinct, index = np.unique(np.concatenate(parts), return_inverse=True)
        known = np.concatenate([unsqueeze(k, n, "<u4") for k, n in zip(asked["known"], asked["n"])])
        told = counts = np.bincount(index, weights=known, minlength=len(distinct)).astype("<i8")
        if kind == BYTES:
            codes = key_codes(distinct)
            order = np.argsort(codes)
            told = np.empty(len(codes), dtype="<f2")  # three digits a byte are enough for a sum over a text
            told[order] = subtrees(codes[order], counts[order], table.value)
        answers = np.split(told[index], np.cumsum(asked["n"])[:-1])
        out = pd.DataFrame({"kind": kind, "slice": asked["slice"], "block": asked["block"], "n": asked["n"], "told": [squeeze(a) for a in answers], "vocabulary": 0, "total": 0})
        if kind == WORDS:
            out.loc[0, ["vocabulary", "total"]] = [int((counts > 0).sum()), int(counts.sum())]
        return out

    def tell(block: pd.DataFrame, answered: pd.DataFrame) -> pd.DataFrame:
        row, answered = block.iloc[0], answered.sort_values("slice")
        out = pd.DataFrame({"doc_id": pd.array(list(row["doc_ids"]), dtype="Int64")})
        for kind, dtype in ((WORDS, "<i8"), (BYTES, "<f2")):
            own = answered[answered["kind"] == kind]
            told = np.concatenate([unsqueeze(t, n, dtype) for t, n in zip(own["told"], own["n"])])
            slices, sums = [], []
            for found, bounds in block_keys(row, kind):
                few, index = np.unique(found, return_inverse=True)
                slices.append((few, index.astype(np.uint32), bounds))
            distinct = np.sort(np.concatenate([few for few, _, _ in slices]))  # sorting beats np.unique's hash table here
            distinct = distinct[np.concatenate([[True], distinct[1:] != distinct[:-1]])]
            for few, index, bounds in slices:
                values = told[np.searchsorted(distinct, few)].astype(np.float64)[index]
                add = lambda x: np.add.reduceat(x, bounds[:-1])
                sums.append((np.diff(bounds), add((values > 0).astype(np.int64)), add(np.log10(values + 1))) if kind == WORDS else (add(values),))
            for name, column in zip(("n_tokens", "n_known", "word_score") if kind == WORDS else ("score",), zip(*sums)):
                out[name] = np.concatenate(column)
        out["vocabulary"] = out["total"] = 0
        out.loc[0, ["vocabulary", "total"]] = [int(answered["vocabulary"].sum()), int(answered["total"].sum())]
        return out

    questions = blocks.mapInArrow(ask, "kind int, slice int, block bigint, n bigint, keys binary, known binary")
    answers = questions.groupBy("kind", "slice").applyInPandas(answer, "kind int, slice int, block bigint, n bigint, told binary, vocabulary bigint, total bigint")
    result = "doc_id bigint, n_tokens bigint, n_known bigint, word_score double, score double, vocabulary bigint, total bigint"
    told = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(tell, result).checkpoint()
    sizes = told.agg(F.coalesce(F.sum("total"), F.lit(0)).alias("n"), F.coalesce(F.sum("vocabulary"), F.lit(0)).alias("v")).first()
    base = F.col("word_score") - F.col("n_tokens") * math.log10(sizes.n + sizes.v + 1)
    return told.select("doc_id", "n_tokens", "n_known", F.lit(sizes.n).cast("bigint").alias("train_tokens"), base.alias("base_score"), "score")
