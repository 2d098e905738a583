"""Candidate filters and replays against plain loops over the logged rows."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from tessera.plans import choices, evaluation
from tests.oracle import duck


@pytest.fixture(params=["sf0.001", "odd"], scope="module")
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def logged(base):
    rows = duck(base).sql("select distinct on (model_tag, chunk, pos) model_tag, chunk, pos, token, logits from logit_log").fetchall()
    return {tuple(key): (token, np.array(logits, dtype=np.float64)) for *key, token, logits in rows}


def softmax(x: np.ndarray) -> np.ndarray:
    p = np.exp(x - x.max())
    return p / p.sum()


def survivors(rows) -> dict:
    found = defaultdict(dict)
    for r in rows:
        assert r.id not in found[r.model_tag, r.chunk, r.pos]
        found[r.model_tag, r.chunk, r.pos][r.id] = r.p
    return found


def test_exclude_top_choices(spark, base, logged):
    rows = evaluation.xtc_filter(spark, base).collect()
    affected = {(r.model_tag, r.chunk, r.pos): r.affected for r in rows}
    found = survivors(rows)
    assert set(found) == set(logged) and 0.3 < np.mean(list(affected.values())) < 0.7
    for key, (_, logits) in logged.items():
        p = softmax(logits)
        top = [i for i in range(len(p)) if p[i] >= 0.1]
        dropped = set(top) - {min(top, key=lambda i: (p[i], -i))} if affected[key] and len(top) > 1 else set()
        assert set(found[key]) == set(range(len(p))) - dropped


def chain(logits: np.ndarray) -> dict[int, float]:
    """The best 40, then 95 % of the probability, then 5 % of the best one's, at temperature 0.8."""
    ids = sorted(range(len(logits)), key=lambda i: (-logits[i], i))[:40]
    mass = np.cumsum(softmax(logits[ids]))
    ids = ids[: int(np.searchsorted(mass, 0.95)) + 1]
    ids = [i for i in ids if logits[i] >= logits[ids[0]] + np.log(0.05)]
    return dict(zip(ids, softmax(logits[ids] / 0.8)))


def test_sampler_chain(spark, base, logged):
    found = survivors(evaluation.sampler_chain(spark, base).collect())
    assert set(found) == set(logged)
    for key, (_, logits) in logged.items():
        expected = chain(logits)
        assert set(found[key]) == set(expected) and all(found[key][i] == pytest.approx(p) for i, p in expected.items())


def test_seeded_draw_follows_the_chain(spark, base, logged):
    rows = evaluation.seeded_token_draw(spark, base).collect()
    assert len(rows) == len(logged)
    for r in rows:
        token, logits = logged[r.model_tag, r.chunk, r.pos]
        mass = 0.0
        for i, p in sorted(chain(logits).items(), key=lambda c: (-c[1], c[0])):
            mass += p
            if mass > r.u:
                break
        assert r.hit == (r.drawn == token) and (r.drawn == i or abs(mass - r.u) < 1e-9)


def test_strided_perplexity(spark, base, logged):
    sequences = defaultdict(dict)
    for (tag, chunk, pos), (token, logits) in logged.items():
        sequences[tag, chunk][pos] = -np.log(softmax(logits)[token])
    scored = defaultdict(list)
    for (tag, _), losses in sequences.items():
        length = max(losses) + 1
        for start in range(0, length - 64 + 1, 32):
            scored[tag] += [losses[pos] for pos in range(start + 32, start + 64) if pos in losses]
    rows = {r.model_tag: r for r in evaluation.strided_perplexity(spark, base).collect()}
    assert {t: r.n_scored for t, r in rows.items()} == {t: len(x) for t, x in scored.items()}
    assert all(rows[t].ppl == pytest.approx(np.exp(np.mean(x))) for t, x in scored.items())


def test_kl_percentiles(spark, base):
    by_model = defaultdict(list)
    for r in evaluation.kl_divergence_tokens(spark, base).collect():
        by_model[r.test_tag].append((r.kld, r.dp))
    rows = {(r.test_tag, r.stat): r.value for r in evaluation.kl_percentiles(spark, base).collect()}
    assert {t for t, _ in rows} == {t for t, x in by_model.items() if len(x) >= 100}
    for (tag, stat), value in rows.items():
        name, part = stat.split("_")
        values = [x[name == "dp"] for x in by_model[tag]]
        q = {"max": 100.0, "min": 0.0}.get(part) if part in ("max", "min") else float(part[1:])
        assert value == pytest.approx(np.percentile(values, q), abs=1e-12)


def test_longest_common_run(spark, base):
    tokens = defaultdict(dict)
    for task, choice, t in duck(base).sql("select task_id, choice_id, tokens from choice_tokens").fetchall():
        tokens[task][choice] = t
    rows = choices.longest_common_run(spark, base).collect()
    assert rows
    for r in rows[:300]:
        a, b = tokens[r.task_id][r.choice_a], tokens[r.task_id][r.choice_b]
        runs, best = [0] * (len(b) + 1), 0
        for x in a:
            runs = [0] + [runs[j] + 1 if x == y else 0 for j, y in enumerate(b)]
            best = max(best, *runs)
        assert r.run_len == best and r.similarity == (best / len(b) if b else None)
