"""Source divergence against a plain count in Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from viewtrend.llm import divergence
from viewtrend.llm.perfect_hash import PerfectHash

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, part string"
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(docs: list[tuple], min_docs: int, top: int) -> list[tuple]:
    held, uses, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, _ in docs:
        words, lang, source = TERM.findall((text or "").translate(_LOWER)), lang or "", source or ""
        held[lang].update(set(words))
        uses[lang, source].update(words)
        groups[lang].add(source)
    rows = []
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= min_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}

        whole = shares(sum((uses[lang, s] for s in sources), Counter()))
        for source in sources:
            own = shares(uses[lang, source])
            apart = {s: sum(abs(own[t] - other[t]) for t in kept) for s in sources if s != source for other in [shares(uses[lang, s])]}
            above = {t: own[t] - whole[t] for t in kept if uses[lang, source][t] and own[t] > whole[t]}
            for part, values, limit in (("pair", apart, None), ("term", above, top)):
                order = sorted(values, key=lambda item: (-values[item], item.encode()))[:limit]
                rows += [(lang, source, part, item, values[item], i + 1) for i, item in enumerate(order)]
    return rows


def documents(n: int) -> list[tuple]:
    rng = random.Random(3)
    words = ["The", "the", "cat", "Ärger", "ärger", "naïve", "漢字", "x1y", "don't", "z\x00w", "e-mail", *[f"w{chr(97 + i)}" for i in range(26)]]
    docs = [(i, " ".join(rng.choices(words[i % 3 :: 1 + i % 2], k=rng.randrange(30))), rng.choice(["en", "de", None, ""]), rng.choice(["a", "b", "é", None]), "x") for i in range(n)]
    return [*docs, (1, None, "en", "only", "x"), (2, "", "no words", "a", "x"), (3, "rare", "fr", "a", "x"), (3, "rare", "fr", "b", "x"), (4, "long text " * 200_000, "en", "b", "x")]


@pytest.mark.parametrize("limits", [{}, {"SHARD_TERMS": 5, "TERMS_PER_PASS": 7, "MAX_COUNTERS": 3, "_SLICE_BYTES": 200}])
def test_equals_plain_count(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(divergence, name, value)
    docs = documents(400)
    found = divergence.source_divergence(spark.createDataFrame(docs, SCHEMA).repartition(5), min_docs=10, top=4)
    assert sorted(map(tuple, found.collect())) == sorted(plain(docs, 10, 4))


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA), min_docs=1, top=5).collect() == []


def test_shares_are_exact_for_large_counts():
    counts, total = np.array([0, 5, 8 * 10**15, 9 * 10**15 - 1, 123456789012345]), 9 * 10**15
    assert divergence.shares(counts, total).tolist() == [1 + 10**9 * c // total for c in counts.tolist()]


def test_perfect_hash_numbers_without_gaps_and_rejects_others():
    keys = [f"key {i}".encode() for i in range(20_000)]
    hashed = PerfectHash(pa.array(keys, pa.large_binary()))
    found = hashed.find(pa.array(keys, pa.large_binary()))
    assert sorted(found) == list(range(len(keys)))
    assert hashed.keys.take(pa.array(found)).to_pylist() == keys
    assert set(hashed.find(pa.array([b"", *[f"other {i}".encode() for i in range(20_000)]], pa.large_binary()))) == {-1}
    assert len(PerfectHash(pa.array([], pa.large_binary())).find(pa.array([b"a"], pa.large_binary()))) == 1
