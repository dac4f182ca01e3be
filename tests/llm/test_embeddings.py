"""Linked vectors against the cosine of every pair."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.test_components import union_find
from viewtrend.llm import embeddings


def groups(draw, n, size):
    """Vectors made up for the test: random ones, copies, scaled copies and near copies."""
    data = draw.standard_normal((n, size))
    data[n // 2 :] = data[draw.integers(0, n // 8, n - n // 2)] * draw.uniform(0.5, 2, (n - n // 2, 1))
    data[n // 2 :] += draw.standard_normal((n - n // 2, size)) * draw.choice([0, 0.1, 0.3, 0.5], (n - n // 2, 1))
    return data.astype(np.float32)


@pytest.mark.parametrize("block", [2048, 16])
def test_same_links_as_all_pairs(spark, block, monkeypatch):
    monkeypatch.setattr(embeddings, "KEY_SHARE", 64)
    monkeypatch.setattr(embeddings, "MISS", 1e-6)
    data = groups(np.random.default_rng(3), 600, 24)
    rows = [(i + 100, v.tolist(), 1) for i, v in enumerate(data)]
    odd = [None, [], [0.0] * 24, [1.0] * 23 + [math.nan], [1.0] * 23 + [math.inf], [1.0] * 23 + [None], [1.0] * 5]
    rows += [(i, v, 1) for i, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, links int")
    got = {r.vec_id: r for r in embeddings.near_duplicate_vectors(frame, block=block).collect()}
    x = data.astype(np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    np.fill_diagonal(near, False)
    component = union_find([(a + 100, b + 100) for a, b in zip(*np.nonzero(near))])
    for i in range(len(data)):
        want = component.get(i + 100, i + 100)
        assert tuple(got[i + 100]) == (i + 100, near[i].sum(), want, want == i + 100)
    assert [tuple(got[i]) for i in range(len(odd))] == [(i, 0, i, True) for i in range(len(odd))]


def test_bounds_keep_every_near_pair():
    draw = np.random.default_rng(1)
    for size in (3, 16, 64):
        data = groups(draw, 800, size).astype(np.float64)
        a, b = embeddings.near_pairs(data, data, embeddings.rotations(size, 1, 2), 0.9)
        unit = data / np.linalg.norm(data, axis=1, keepdims=True)
        assert set(zip(a.tolist(), b.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(unit @ unit.T >= 0.9))))


def test_estimate_is_unbiased():
    draw = np.random.default_rng(7)
    x, y = draw.standard_normal((2, 32))
    x, y = x / np.linalg.norm(x), y / np.linalg.norm(y)
    turns = embeddings.rotations(32, 4000, 5).reshape(32, 4000, 32)
    code = np.sign(np.einsum("i,irj->rj", x, turns))
    estimate = (code * np.einsum("i,irj->rj", y, turns)).sum(1) / (code * np.einsum("i,irj->rj", x, turns)).sum(1)
    assert abs(estimate.mean() - x @ y) < 4 * estimate.std() / math.sqrt(4000)


def test_nothing_usable(spark):
    frame = spark.createDataFrame([(1, None), (2, [0.0, 0.0])], "vec_id long, embedding array<double>")
    assert sorted(tuple(r) for r in embeddings.near_duplicate_vectors(frame).collect()) == [(1, 0, 1, True), (2, 0, 2, True)]
    assert embeddings.near_duplicate_vectors(frame.where("false")).collect() == []


def test_every_length_is_searched(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [2.0, 4.0]), (4, [1.0, 2.0, 0.0]), (5, [1.0, 2.0, 0.0]), (6, [1.0]), (7, None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(tuple(r) for r in embeddings.near_duplicate_vectors(frame).collect())
    linked = [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False), (4, 1, 4, True), (5, 1, 4, False)]
    assert got == [*linked, (6, 0, 6, True), (7, 0, 7, True)]
