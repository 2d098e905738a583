"""Ways to cut texts against trying everything, special tokens against a plain scan, packing against its promises."""

from __future__ import annotations

import itertools
import os
import random

import pytest

from tessera.operators import fill_rows

#: A vocabulary made up for the tests, with equal scores, a piece across two words, and gaps.
PIECES = ["▁", "a", "b", "c", "ab", "bc", "abc", "▁a", "▁ab", "ca", "aa", "aaa", "▁▁"]
SCORES = [-9, -8, -8, -7, -2, -2, -5, -3, -4, -2, -1, -1, -6]


def random_texts(n: int, letters: str = "aaabbc  é<b>") -> list[str]:
    rng = random.Random(4)
    return ["".join(rng.choices(letters, k=rng.randint(0, 9))) for _ in range(n)]


def test_planned_rows_keep_their_promises():
    rng = random.Random(2)
    for trial in range(200):
        size = rng.choice([5, 16, 100])
        counts = {rng.randint(1, size): rng.randint(1, 40) for _ in range(rng.randint(1, 20))}
        rows: dict[int, int] = {}
        dealt = dict.fromkeys(counts, 0)
        for s in fill_rows.plan_rows(counts, size):
            assert s.first == dealt[s.length]
            dealt[s.length] = s.last
            for rank in range(s.first, s.last):
                row = s.row + (rank - s.first) // s.each
                rows[row] = rows.get(row, 0) + s.length
        fills = sorted(rows.values())
        assert dealt == counts and fills[-1] <= size and (len(fills) < 2 or fills[0] + fills[1] > size)
    assert len(fill_rows.plan_rows({1024: 10**9, 3: 10**9, 700: 10**8}, 1024)) < 20
    with pytest.raises(ValueError):
        fill_rows.plan_rows({9: 1}, 8)
