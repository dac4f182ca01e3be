"""Connected components against union-find on small built graphs."""

from __future__ import annotations

import random

import pytest

from viewtrend.operators import components


def union_find(pairs):
    up = {}

    def root(x):
        up.setdefault(x, x)
        while up[x] != x:
            up[x] = up[up[x]]
            x = up[x]
        return x

    for a, b in pairs:
        x, y = root(a), root(b)
        up[max(x, y)] = min(x, y)
    return {x: root(x) for x in up}


def found(spark, pairs, kind="long"):
    rows = components.connected_components(spark.createDataFrame(pairs, f"a {kind}, b {kind}")).collect()
    assert len({r.node for r in rows}) == len(rows)
    return {r.node: r.component for r in rows}


def test_random_graphs(spark):
    rng = random.Random(5)
    pairs = [(a, b) for a, b in ((rng.randrange(400), rng.randrange(400)) for _ in range(260)) if a != b]
    assert found(spark, pairs) == union_find(pairs)


def test_long_chain_settles_in_few_rounds(spark, monkeypatch):
    names = [f"k{i:04d}" for i in range(1000)]
    random.Random(1).shuffle(names)
    pairs = list(zip(names, names[1:]))
    saved = []
    save = components.Scratch.save
    monkeypatch.setattr(components.Scratch, "save", lambda self, df, name: saved.append(name) or save(self, df, name))
    assert found(spark, pairs, "string") == union_find(pairs)
    assert saved.count("small") <= 12


def test_nulls_self_links_and_no_edges(spark):
    assert found(spark, [(None, 1), (2, 2), (3, 4), (4, 3), (3, 4)]) == {3: 3, 4: 3}
    assert found(spark, []) == {}


def test_star_of_one_node(spark):
    pairs = [(7, i) for i in range(2000) if i != 7]
    assert set(found(spark, pairs).values()) == {0}


@pytest.mark.parametrize("n", [1, 2])
def test_smallest_graphs(spark, n):
    pairs = [(i, i + 1) for i in range(n)]
    assert found(spark, pairs) == {i: 0 for i in range(n + 1)}
