"""Ranked search against a plain scan that scores every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from viewtrend.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(_LOWER))


def plain(docs: list[tuple], queries: list[tuple], top: int) -> list[tuple]:
    counts = [(i, Counter(words(text))) for i, text, *_ in docs]
    counts = [(i, c) for i, c in counts if c]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in queries:
        terms, scores = set(words(text)), []
        for i, c in counts:
            m = 50 + 50 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms)
            scores += [(-score, i)] if score > 0 else []
        rows += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top])]
    return rows


def corpus(n: int) -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(5)
    vocabulary = [f"w{int(rng.paretovariate(0.6)) % 3000}" for _ in range(4000)] + ["Öl", "öl", "The", "the", "漢字", "a1b2"]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 5, 60, 400]))), 7, "x") for i in range(n)]
    docs += [(n + i, docs[i % 5][1], 7, "x") for i in range(40)]  # copies, so that scores tie
    docs += [(n + 50, None, 7, "x"), (n + 51, " .,\x00- ", 7, "x"), (n + 52, "w1 the " * 50_000, 7, "x"), (0, "the w2 w2", 7, "x")]
    queries = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(1, 40)))) for i in range(25)]
    return docs, [*queries, (3, docs[3][1]), (100, None), (101, ""), (102, "unheard of"), (None, "the w1 w1 THE")]


@pytest.mark.parametrize("limits", [{}, {"MAX_WIDTH": 256, "TERMS_PER_PASS": 300, "_BLOCK_BITS": 4096}])
def test_equals_plain_scan(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(ranking, name, value)
    docs, queries = corpus(600)
    table = spark.createDataFrame(docs, "doc_id long, text string, score int, query string").repartition(4)
    found = ranking.rank_documents(table, spark.createDataFrame(queries, "item_id long, text string"), top=10)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain(docs, queries, 10), key=str)


def test_bounds_exclude_most_documents():
    docs, queries = corpus(600)
    asked = ranking.Queries([text for _, text in queries])
    texts = pa.array([text for _, text, *_ in docs], pa.string())
    batch = pa.RecordBatch.from_arrays([pa.array([d[0] for d in docs]), texts], ["id", "text"])
    blocks = [b for b in ranking._blocks(asked)(iter([batch]))]
    asked.weigh(len(docs), 100 * len(docs), {})
    bounds = np.hstack([ranking._bounds(asked, b["width"][0].as_py(), b["slices"][0].as_py(), b["lengths"][0].values.to_numpy()) for b in blocks])
    tenth = -np.sort(-bounds, axis=1)[:, 9:10]
    assert (bounds[:25] > 0.7 * tenth[:25]).mean() < 0.5


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranking.rank_documents(docs.where("false"), items, top=5).collect() == []
    assert ranking.rank_documents(docs, items.where("false"), top=5).collect() == []
