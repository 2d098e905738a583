"""The manifest and its checks against a plain recursive version."""

from __future__ import annotations

import hashlib

import pytest

from tessera.llm import manifest

FIELDS = "doc_id long, source string, text string, row string, run long"


def digest(parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(found[-1][i : i + 3]) for i in range(0, len(found[-1]), 3)])
    return found


def proof(tree: list[list[str]], place: int) -> list[str]:
    siblings = []
    for nodes in tree[:-1]:
        first = place // 3 * 3
        siblings += [n for i, n in enumerate(nodes[first : first + 3], first) if i != place]
        place //= 3
    return siblings


def folded(tree: list[list[str]], place: int, given: str) -> str:
    for nodes in tree[:-1]:
        first = place // 3 * 3
        given = digest(given if i == place else n for i, n in enumerate(nodes[first : first + 3], first))
        place //= 3
    return given


def expected(rows: list[tuple]) -> list[tuple]:
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: sorted(((r[0] is not None, r[0] or 0, digest(map(field, r[:3])), r) for r in rows if r[1] == s), key=lambda x: x[:3]) for s in sources}
    trees = {s: levels([leaf for _, _, leaf, _ in leaves[s]]) for s in sources}
    upper = levels([trees[s][-1][0] for s in sources])
    out = []
    for number, s in enumerate(sources):
        for place, (_, _, leaf, row) in enumerate(leaves[s]):
            given = digest(map(field, (*row[:2], row[2] and row[2].replace("x", ""))))
            end = folded(upper, number, folded(trees[s], place, given))
            out.append((row[0], leaf, trees[s][-1][0], upper[-1][0], digest(proof(trees[s], place) + proof(upper, number)), end, end == upper[-1][0]))
    return out


def table(groups: dict) -> list[tuple]:
    """Rows made up for the test; every third text holds an x that the checked copy has lost."""
    return [(i * 7 % 1000, source, f"text {i}" + "x" * (i % 3 == 0), "row", i) for source, n in groups.items() for i in range(n)]


@pytest.mark.parametrize(
    "rows",
    [
        table({"a": 1, "b": 2, "c": 3, "d": 4, "é": 28, None: 5, "": 9, "Z": 82, "-": 1, ":": 10}),
        table({"only": 30}),
        table({"only": 1}),
        table({None: 1, "b": 1}),
        [(1, "a", "same", None, None)] * 20 + [(None, "a", None, None, None)] * 3 + [(None, None, "", None, None), (2, "a", "x" * 100_000, None, None)],
        [],
    ],
    ids=["groups", "one group", "one row", "lone rows", "repeated rows", "empty"],
)
def test_equals_plain_version(spark, rows):
    docs = spark.createDataFrame(rows, FIELDS)
    received = manifest.F.replace("text", manifest.F.lit("x"), manifest.F.lit(""))
    docs = docs.withColumns({"stored": manifest.row_hash("doc_id", "source", "text"), "received": manifest.row_hash("doc_id", "source", received)})
    built = manifest.build_manifest(docs, "source", "doc_id", "stored")
    checked = manifest.check_rows(spark, built, manifest.F.col("row.received")).select("row.doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")
    order = lambda r: tuple((v is not None, v or 0) for v in r)
    assert sorted(map(tuple, checked.collect()), key=order) == sorted(expected(rows), key=order)
