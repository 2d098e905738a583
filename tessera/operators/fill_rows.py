"""Pack records of different lengths into rows of one size, by their lengths alone.

How many records there are of each length says how to fill all rows: the driver plans
with that histogram, whose size is the row's, and the records are then dealt to the
planned rows by their rank among those of equal length.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordered import running_totals


class Share(NamedTuple):
    """Records of one length from rank `first` up to `last`: `each` of them go to every row from `row` on."""

    length: int
    first: int
    last: int
    each: int
    row: int


def plan_rows(counts: dict[int, int], size: int) -> list[Share]:
    """Where the records of each length go: longest first, each into the fullest row that still has room for it.

    Rows that look alike are planned together, so the work doesn't grow with the counts.
    No two rows could be joined, since a row is only opened when no other has room.
    """
    shares: list[Share] = []
    room: dict[int, list[tuple[int, int]]] = {size: []}  # free places -> (first row, number of rows)
    opened = 0
    for length in sorted(counts, reverse=True):
        if not 0 <= length <= size:
            raise ValueError(f"a record of length {length} doesn't fit into a row of {size}")
        left, rank = counts[length], 0
        while left:
            free = min((f for f, rows in room.items() if rows and f >= length), default=None)
            if free is None:
                each = size // length
                room[size].append((opened, -(-left // each)))
                opened += -(-left // each)
                continue
            row, n = room[free].pop()
            each = min(free // length, left) if length else left
            used = min(n, left // each)
            if used < n:
                room[free].append((row + used, n - used))
            shares.append(Share(length, rank, rank + used * each, each, row))
            room.setdefault(free - each * length, []).append((row, used))
            left, rank = left - used * each, rank + used * each
    return shares


def fill_rows(records: DataFrame, group: str, key: str, length: str, size: int) -> DataFrame:
    """records with `pack`, the row of at most `size` that each goes to; every group has rows of its own."""
    spark = records.sparkSession
    counts: dict[str, dict[int, int]] = {}
    for r in records.groupBy(group, length).count().collect():  # at most `size` numbers for each group
        counts.setdefault(r[0], {})[r[1]] = r[2]
    shares = [(name, *share) for name, lengths in counts.items() for share in plan_rows(lengths, size)]
    shares = F.broadcast(spark.createDataFrame(shares, f"{group} string, {length} int, _first long, _last long, _each long, _row long"))
    ranked = running_totals(records.select(group, length, key), [group, length], [key], index_col="_rank").withColumn("_rank", F.col("_rank") - 1)
    placed = ranked.join(shares, [group, length]).where("_rank >= _first and _rank < _last")
    pack = F.col("_row") + F.expr("(_rank - _first) div _each")
    return records.join(placed.select(group, key, pack.alias("pack")), [group, key])
