"""Find short test items inside long documents.

A document as a whole is nothing like a short item, so its shingles are cut into
windows for each class of item sizes: two neighbouring blocks, each as long as the
longest item of the class.  An item meets the windows that share its smallest
value under one of many hashes.  The exact share of the item's shingles that the
document holds then decides.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.minhash import SHINGLE_WORDS, permutations
from tessera.llm.packing import shingles, text_slices, words
from tessera.session import ship_package

HASHES = 64
SMALLEST_BLOCK = 8
ITEM_BYTES = 16 << 20


class ItemIndex:
    """Test items by size class, with their smallest value under each hash."""

    def __init__(self, items: list[tuple[int, str]], words_each: int = SHINGLE_WORDS):
        self.words_each = words_each
        self.ids = [i for i, _ in items]
        self.sets: list[np.ndarray] = []
        for data, offsets in text_slices(pa.array([t for _, t in items], type=pa.string())):
            hashes, bounds = shingles(*words(data, offsets), words_each)
            self.sets += [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        by_block = defaultdict(list)
        for i, s in enumerate(self.sets):
            if len(s):
                by_block[max(SMALLEST_BLOCK, 1 << (len(s) - 1).bit_length())].append(i)
        self.classes = {}
        for block, members in sorted(by_block.items()):
            low = [(self.sets[i] >> np.uint64(32)).astype(np.uint32) for i in members]
            smallest = np.array([[int((x * a + b).min()) for x in low] for a, b in zip(*permutations(HASHES))], dtype=np.uint32)
            order = np.argsort(smallest, axis=1)
            self.classes[block] = (np.take_along_axis(smallest, order, axis=1), np.array(members)[order])

    def candidates(self, hashes: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int]]:
        """(text, item) pairs that share a smallest value in a window."""
        found: set[tuple[int, int]] = set()
        counts = np.diff(bounds)
        filled = np.flatnonzero(counts)
        if not len(filled) or not self.classes:
            return found
        # where blocks of each size begin, counted in blocks of half the size
        layers, pieces, size = [], counts[filled], SMALLEST_BLOCK
        step = SMALLEST_BLOCK
        while size <= max(self.classes):
            blocks = -(-pieces // step)
            first = np.concatenate([[0], np.cumsum(pieces)[:-1]])
            owner = np.repeat(np.arange(len(pieces)), blocks)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            layers.append((size, first[owner] + place * step, owner, owner[1:] == owner[:-1]))
            pieces, size, step = blocks, size * 2, 2
        x = (hashes >> np.uint64(32)).astype(np.uint32)
        for i, (a, b) in enumerate(zip(*permutations(HASHES))):
            values = x * a + b
            for size, starts, owner, joined in layers:
                values = np.minimum.reduceat(values, starts)
                if size not in self.classes:
                    continue
                smallest, members = (t[i] for t in self.classes[size])
                window = values.copy()
                window[:-1][joined] = np.minimum(values[:-1], values[1:])[joined]
                left, right = np.searchsorted(smallest, window, "left"), np.searchsorted(smallest, window, "right")
                for j in np.flatnonzero(left < right):
                    found.update((int(filled[owner[j]]), int(m)) for m in members[left[j] : right[j]])
        return found

    def matches(self, texts: pa.Array, containment: int) -> list[list[dict]]:
        """Items of which each text holds at least `containment` percent."""
        out: list[list[dict]] = []
        for data, offsets in text_slices(texts):
            hashes, bounds = shingles(*words(data, offsets), self.words_each)
            rows: list[list[dict]] = [[] for _ in offsets[1:]]
            for text, item in sorted(self.candidates(hashes, bounds)):
                held = int(np.isin(self.sets[item], hashes[bounds[text] : bounds[text + 1]]).sum())
                if 100 * held >= containment * len(self.sets[item]):
                    rows[text].append({"item_id": self.ids[item], "containment": held / len(self.sets[item])})
            out += rows
        return out


def find_items(docs: DataFrame, items: DataFrame, containment: int = 80, text: str = "text") -> DataFrame:
    """docs with `leaks`: an array of (item_id, containment) of the test items inside each text.

    `items` holds item_id and text.  They go to the executors in parts of at most
    about ITEM_BYTES, with a pass over the documents for each part.  Items without
    words fit nothing; one with fewer than five words fits only a text that says just
    that.  Items without an id are reported with a null id.  A null text has no leaks.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // ITEM_BYTES + 1
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())]))

    def leaks(part: int):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        index = spark.sparkContext.broadcast(ItemIndex(sorted(map(tuple, rows), key=lambda r: (r[0] is None, r[0] or 0, r[1]))))

        @F.arrow_udf("array<struct<item_id: bigint, containment: double>>")
        def match(texts: pa.Array) -> pa.Array:
            return pa.array(index.value.matches(texts, containment), type=kind)

        return match(F.col(text))

    return docs.withColumn("leaks", F.concat(*[leaks(part) for part in range(parts)]))
