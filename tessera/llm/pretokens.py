"""Split texts the way byte-level BPE vocabularies expect, on flat arrays of code points.

The rule, as a regular expression:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

A corpus repeats its pieces, so each distinct piece is tokenized once per worker
and looked up by hash afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex

from tessera.llm.packing import mixed, run_hashes

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
OTHER, LETTER, NUMBER, SPACE = range(4)
SLICE_CHARS = 1 << 18
ROWS_AT_ONCE = 64
CACHED_PIECES = 250_000


@lru_cache(1)
def char_classes() -> np.ndarray:
    """The class of every code point."""
    points = [*range(0xD800), *range(0xE000, 0x110000)]
    everything = "".join(map(chr, points))
    classes = np.zeros(0x110000, dtype=np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for run in regex.finditer(pattern, everything):
            classes[points[run.start()] : points[run.end() - 1] + 1] = kind
    return classes


def piece_starts(points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces of texts begin; offsets cut the code points into non-empty texts."""
    n = len(points)
    kind = char_classes()[points]
    space = kind == SPACE
    begins = np.zeros(n + 1, dtype=bool)
    begins[offsets] = True
    start = np.empty(n, dtype=bool)
    start[0] = True
    # a class change starts a piece, unless a plain space already opened it
    start[1:] = (kind[1:] != kind[:-1]) & (space[1:] | (points[:-1] != 32))
    # the last space before a word parts from the spaces ahead of it
    parted = space[:-1] & ~space[1:] & ~begins[1:n]
    start[:-1] |= parted
    start |= begins[:n]

    quote = np.flatnonzero((points == 39) & start)
    if len(quote):
        padded = np.concatenate([points, np.zeros(2, dtype=points.dtype)])
        ends = np.searchsorted(offsets, quote, side="right")
        room = offsets[ends] - quote
        a, b = padded[quote + 1], padded[quote + 2]
        short = np.isin(a, [ord(c) for c in "stmd"]) & (room >= 2)
        long = np.zeros(len(quote), dtype=bool)
        for pair in ("re", "ve", "ll"):
            long |= (a == ord(pair[0])) & (b == ord(pair[1]))
        long &= room >= 3
        start[quote[short | long] + 1] = False
        after = np.concatenate([quote[short] + 2, quote[long] + 3])
        start[after[after < n]] = True
    return np.flatnonzero(start)


class PieceTable:
    """What `work` makes of each distinct piece, kept by hash up to a fixed number of pieces."""

    def __init__(self, work: Callable[[list[str]], list]):
        self.work = work
        self.known: dict[int, object] = {}

    def pieces(self, texts: list[str]) -> tuple[list, np.ndarray, np.ndarray]:
        """(results of distinct pieces, each piece's index into them, each text's offsets into the pieces)."""
        joined = "".join(texts)
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        if not joined:
            return [], np.zeros(0, dtype=np.int64), np.zeros(len(texts) + 1, dtype=np.int64)
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        starts = piece_starts(points, np.unique(offsets))
        ends = np.append(starts[1:], len(points))
        hashes = run_hashes(mixed(points.astype(np.uint64) + np.uint64(1)), starts, ends)
        distinct, first, index = np.unique(hashes, return_index=True, return_inverse=True)
        keys = distinct.tolist()
        known = self.known
        if len(known) > CACHED_PIECES:
            for key in list(islice(known, CACHED_PIECES // 2)):  # the oldest half
                del known[key]
        missing = [i for i, key in enumerate(keys) if key not in known]
        if missing:
            at = first[missing]
            found = self.work([joined[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())])
            known.update(zip((keys[i] for i in missing), found))
        return [known[key] for key in keys], index, np.searchsorted(starts, offsets)


def char_slices(texts: pa.Array, limit: int = SLICE_CHARS) -> Iterator[list[str]]:
    """Successive texts with at most `limit` characters together, unless one text is longer; null is an empty text."""
    held, size = [], 0
    for at in range(0, len(texts), ROWS_AT_ONCE):
        for text in texts.slice(at, ROWS_AT_ONCE).to_pylist():
            if held and size + len(text or "") > limit:
                yield held
                held, size = [], 0
            held.append(text or "")
            size += len(text or "")
    if held:
        yield held
