"""Mixtures: targets, exact quotas, and results that do not depend on how rows are split."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from viewtrend.llm import mixing


def weigh(names):
    return {n: (3, 1, 2)[i % 3] for i, n in enumerate(names)}


def test_targets_stop_at_twice_the_size():
    sizes = {"a": 100, "b": 10, "c": 1000, None: 0}
    got = mixing.target_sizes(sizes, {"a": 3, "b": 1, "c": 2, None: 3}, 1000)
    assert got == {"a": 200.0, "b": 20.0, "c": 780.0, None: 0.0}
    assert mixing.target_sizes({"a": 10}, {"a": 1}, 100) == {"a": 20.0}
    assert mixing.target_sizes({}, {}, 0) == {}


def test_tree_meets_quotas_exactly_and_fills_shards_evenly():
    quotas, shards = [1, 700, 0, 33, 5], 7
    source = np.repeat(np.arange(5), quotas)
    rank = np.concatenate([np.arange(q) for q in quotas])
    got = mixing.QuotaTree(quotas, shards, 5).shard(source, rank)
    per_shard = np.bincount(got, minlength=shards)
    assert per_shard.sum() == sum(quotas) and np.ptp(per_shard) <= 2
    order = np.random.default_rng(0).permutation(len(rank))[:100]
    assert (mixing.QuotaTree(quotas, shards, 5).shard(source[order], rank[order]) == got[order]).all()


def test_permutation_is_one_to_one():
    for n in (1, 2, 3, 10, 97, 360):
        assert sorted(mixing.permuted(np.arange(n), np.full(n, n), 4)) == list(range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    sources = ["b", "a", "É", None, "big", "big", "big"]
    rows = [(i, "w " * int(rng.paretovariate(1.1) * 20), rng.choice(sources), "x") for i in range(3000)]
    rows += [(3000, None, "a", "x"), (3001, "", "none", "x"), (3002, "only one", "tiny", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string")


def test_mixture(docs):
    got = {r.doc_id: r for r in mixing.mixture(docs, weigh, 1.5, shards=5, block_words=500).collect()}
    rows = docs.collect()
    size = {r.doc_id: len((r.text or "").split()) for r in rows}
    total = Counter()
    for r in rows:
        total[r.source] += size[r.doc_id]
    names = sorted(total, key=lambda n: (n is None, n or ""))
    targets = mixing.target_sizes(total, weigh(names), 1.5 * sum(total.values()))
    taken = Counter()
    for r in rows:
        g = got[r.doc_id]
        assert (g.size, g.source_size, g.target) == (size[r.doc_id], total[r.source], targets[r.source])
        assert g.taken in (0, g.size, 2 * g.size) and (not g.size or len(g.shards) == g.taken // g.size)
        taken[r.source] += g.taken
    for name in total:
        if total[name] > 100:
            assert abs(taken[name] - targets[name]) <= 0.01 * targets[name]
    words = Counter()
    for g in got.values():
        for shard in g.shards:
            words[shard] += g.size
    assert set(words) == set(range(5))


def test_documents_larger_than_a_chunk_are_balanced_by_others(spark):
    """Each source has one document of two million words and 3,000 of a thousand."""
    sizes = F.when(F.col("id") < 4, 2_000_000).otherwise(1000).cast("int")
    docs = spark.range(12_004).select(F.col("id").alias("doc_id"), (F.col("id") % 4).cast("string").alias("source"), F.repeat(F.lit("w "), sizes).alias("text"))
    got = mixing.mixture(docs, lambda names: dict.fromkeys(names, 1), 0.6).groupBy("source_size", "target", F.col("doc_id") % 4).agg(F.sum("taken").alias("taken"))
    rows = got.collect()
    assert len(rows) == 4
    for r in rows:
        assert abs(r.taken - r.target) <= 0.01 * r.target


def test_rows_agree_for_any_split(docs):
    runs = [sorted(map(str, mixing.mixture(d, weigh, 1.5).collect())) for d in (docs, docs.repartition(7).select("source", "text", "doc_id"))]
    assert runs[0] == runs[1]


def test_take_mixture(docs):
    mixed = mixing.mixture(docs, weigh, 1.5)
    got = mixing.take_mixture(docs, mixed)
    assert got.columns == docs.columns
    assert Counter(r.doc_id for r in got.collect()) == Counter({r.doc_id: len(r.shards) for r in mixed.collect() if r.shards})


def test_empty_table(docs):
    assert mixing.mixture(docs.where("false"), weigh, 1.5).collect() == []
