"""Merged and packed weights against numpy, manifests against SQL and hashlib, token biases, combined directions."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tessera.plans import evaluation, tensors, weights
from tests.oracle import assert_same, duck


@pytest.fixture(params=["sf0.001", "odd"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def merged_by_numpy(base: str) -> dict:
    rows = duck(base).sql("select adapter, tensor_id, side, row_no, alpha, vals from weight_rows").fetchall()
    matrices: dict = {}
    alphas = {}
    for adapter, tensor, side, row_no, alpha, vals in rows:
        matrices.setdefault((tensor, adapter, side), {})[row_no] = vals
        alphas[adapter] = alpha
    full = {key: np.array([rows[i] for i in sorted(rows)], dtype=np.float64) for key, rows in matrices.items()}
    out = {tensor: m.copy() for (tensor, _, side), m in full.items() if side == "base"}
    for (tensor, adapter, side), b in full.items():
        if side == "b":
            alpha, rank = alphas[adapter], b.shape[1]
            out[tensor] += (alpha / rank if alpha else 1.0) * b @ full[tensor, adapter, "a"]
    return {(tensor, i): row for tensor, m in out.items() for i, row in enumerate(m)}


def test_merge_equals_numpy(spark, base):
    expected = merged_by_numpy(base)
    rows = weights.lora_merge(spark, base).collect()
    assert len(rows) == len(expected)
    assert all(np.allclose(r.vals, expected[r.tensor_id, r.row_no], rtol=1e-5, atol=1e-6) for r in rows)
    packed = weights.quantized_weight_export(spark, base).collect()
    values = {(r.tensor_id, r.row_no): np.array(r.vals, dtype=np.float64) for r in rows}
    for r in packed:
        scale = float(np.frombuffer(bytes(r.packed), "<f2", 1)[0])
        codes = np.frombuffer(bytes(r.packed), np.uint8, 16, 2)
        back = scale * (np.concatenate([codes & 15, codes >> 4]).astype(np.float64) - 8)
        block = values[r.tensor_id, r.row_no][32 * r.block : 32 * r.block + 32]
        assert len(r.packed) == 18 and np.abs(back - block).max() <= abs(scale) * 1.01 + 1e-7
    assert len(packed) == 2 * len(rows)


def test_odd_factors(spark):
    # made up for the test: one matrix of two rows
    row = lambda side, row_no, vals, adapter="x", alpha=0.0, tensor=1: (adapter, tensor, "w", side, row_no, alpha, vals)
    table = lambda *rows: spark.createDataFrame(rows, "adapter string, tensor_id long, tensor_name string, side string, row_no int, alpha double, vals array<float>")
    base = [row("base", 0, [1.0, 2.0], ""), row("base", 1, [3.0, 4.0], "")]
    b = [row("b", 0, [1.0]), row("b", 1, [0.0])]
    merged = weights.merge_adapters(table(*base, *b, row("a", 0, [10.0, 20.0]), *[row(r[3], r[4], r[6], "y", 2.0) for r in b], row("a", 0, [1.0, 1.0], "y", 2.0)))
    assert {r.row_no: r.vals for r in merged.collect()} == {0: [13.0, 24.0], 1: [3.0, 4.0]}
    for bad in ([row("a", 0, [1.0, 1.0])], b, [*b, row("a", 0, [1.0, 1.0]), row("a", 1, [1.0, 1.0])], [row("b", 7, [1.0]), row("a", 0, [1.0, 1.0])]):
        with pytest.raises(PySparkException, match="factors don't fit|no base row"):
            weights.merge_adapters(table(*base, *bad)).collect()
    assert weights.pack_blocks(np.zeros(32))[0][2:] == b"\x88" * 16
    with pytest.raises(ValueError, match="finite"):
        weights.pack_blocks(np.full(32, 1e9))


def test_manifest(spark, base):
    assert_same(tensors.manifest_verify(spark, base), duck(base), tensors.MANIFEST_VERIFY_SQL)


def test_manifest_lines_and_file_digests(spark):
    # made up for the test
    blobs = spark.createDataFrame([(i, "f", n, bytearray(c)) for i, (n, c) in enumerate([("a", b""), ("b", b"x"), ("c", b"y"), ("d", b"z")])], "blob_id long, file_name string, tensor_name string, content binary")
    sha = lambda c: hashlib.sha256(c).hexdigest()
    lines = ["", "# note", f"sha256  {sha(b'').upper()}  f:a", f"sha256 {sha(b'x')}  f:b", "sha256 00 f:b", f"sha1 00  f:c", f"sha256 {sha(b'y')} f:c", "xxh64 00 f:d", f"sha256 {sha(b'z')}"]
    status = tensors.verify_manifest(blobs, spark.createDataFrame(list(enumerate(lines)), "blob_id long, line string")).collect()
    assert {r.tensor_name: (r.status, r.n_checked) for r in status} == {"a": ("ok", 1), "b": ("ok", 1), "c": ("mismatch", 2), "d": ("missing", 0)}
    digest = sha("".join(map(sha, (b"", b"x", b"y", b"z"))).encode())
    assert [tuple(r) for r in tensors.file_digests(blobs).collect()] == [("f", 4, 3, digest)]


def test_biased_tokens(spark, base):
    logged = duck(base).sql("select distinct on (model_tag, chunk, pos) model_tag, chunk, pos, logits from logit_log").fetchall()
    rows = {(r.model_tag, r.chunk, r.pos): r for r in evaluation.logit_bias(spark, base).collect()}
    assert len(rows) == len(logged)
    for *key, logits in logged:
        x = np.array(logits, dtype=np.float64)
        x[:3] += [-np.inf, 1.5, -1.0]
        p = np.exp(x - x.max())
        got = rows[tuple(key)]
        assert got.greedy == int(x.argmax()) and np.allclose(got.probs, p / p.sum(), rtol=1e-9) and got.probs[0] == 0
