"""Texts of an Arrow batch as one flat byte array, with their words and word shingles as hashes.

Work on flat arrays costs a few nanoseconds a byte instead of a Python object for
each word.  A batch is taken in slices of a quarter of a megabyte, so memory follows the
longest single text (about 50 bytes for each of its bytes), never the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
SPACES = (9, 10, 11, 12, 13, 32)

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[list(SPACES)] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(20240301).integers(1, 2**63, size=256, dtype=np.uint64) | np.uint64(1)

_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE to the powers 0..n-1 modulo 2^64, and their inverses."""
    if len(_powers.get("up", ())) < n:
        size = max(n, SLICE_BYTES * 2)
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, offsets) of successive texts, together at most `limit` bytes unless one text is longer.

    A null text is an empty one.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if len(texts) == 0:
        return
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    flat = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield flat[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def segments(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of True that stays within one text."""
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(inside))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of values[start:end] for each run, the same wherever the run stands."""
    up, down = powers(len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased and parted by ASCII white space, and each text's offsets into them."""
    starts, ends = segments(~IS_SPACE[data], offsets)
    return run_hashes(BYTE_VALUES[LOWER[data]], starts, ends), np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of `size` successive words and each text's offsets into them.

    A text with fewer words has its whole sequence as one shingle, a text without words none.
    """
    counts = np.diff(offsets)
    left = np.repeat(offsets[1:], counts) - np.arange(len(hashes))
    factors = powers(size + 1)[0]
    out = np.zeros(len(hashes), dtype=np.uint64)
    for j in range(min(size, len(hashes))):
        n = len(hashes) - j
        out[:n] += np.where(left[:n] > j, hashes[j:] * factors[j + 1], np.uint64(0))
    keep = left >= size
    keep[offsets[:-1][(counts > 0) & (counts < size)]] = True
    kept = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return mixed(out[keep]), np.concatenate([[0], np.cumsum(kept)])
