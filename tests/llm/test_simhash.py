"""SimHash groups against fingerprints and links computed pair by pair."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from tests.test_components import union_find
from viewtrend.llm import simhash


def slow_fingerprint(text, k=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + k]) for i in range(len(words) - k + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints):
    """prints: {id: fingerprint}"""
    ids = sorted(prints)
    links = [(a, b) for i, a in enumerate(ids) for b in ids[i:] if (prints[a] ^ prints[b]).bit_count() <= 3]
    return union_find(links)


TEXTS = [None, "", " \t\n", "One", "one TWO", "one two\x0bthree", "ÀB Àb  àb x", "a b c a b c a b c d", "\x00 b\x1c c d", "e f g h i"]


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprint_by_definition(text):
    assert simhash.fingerprint(None if text is None else text.encode(), 3) == slow_fingerprint(text)


def test_fingerprint_of_long_text_is_the_same_in_pieces(monkeypatch):
    rng = random.Random(2)
    text = " ".join(rng.choice(["alpha", "Beta", "gamma", "d", "épsilon"]) for _ in range(3000))
    monkeypatch.setattr(simhash, "_PIECE_BYTES", 57)
    assert simhash.fingerprint(text.encode(), 3) == slow_fingerprint(text)


def flipped(rng, value, bits):
    for b in rng.sample(range(64), bits):
        value ^= 1 << b
    return value


@pytest.mark.parametrize("block", [4096, 8])
def test_links_connect_exactly_the_near_fingerprints(spark, block):
    rng = random.Random(9)
    values = {rng.getrandbits(64) for _ in range(60)} | {0}
    for v in list(values):
        values |= {flipped(rng, v, rng.choice([1, 2, 3, 4, 5])) for _ in range(rng.choice([0, 1, 6]))}
    prints = dict(enumerate(values))
    rows = [(i, int(np.uint64(v).view(np.int64))) for i, v in prints.items()]
    links = simhash.near_links(spark.createDataFrame(rows, "id long, fingerprint long"), block).collect()
    assert all((prints[r.a] ^ prints[r.b]).bit_count() <= 3 for r in links)
    linked = union_find([(r.a, r.b) for r in links])
    assert {i: linked.get(i, i) for i in prints} == slow_components(prints)


def test_dense_group_yields_fewer_links_than_members():
    rng = random.Random(4)
    prints = np.array(list({flipped(rng, 77, 1 + i % 2) >> 0 for i in range(1500)}), np.uint64)
    left, right = simhash.spanning_links(prints, 0)
    assert len(left) < len(prints) and len(set(right)) == len(right)


def test_documents(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(900)]
    base = [" ".join(rng.choices(words, k=400)) for _ in range(6)]
    texts = TEXTS + base * 2 + [b.replace(" w7 ", " w8 ") + " end" for b in base] + [base[0].upper()]
    rows = [(i + 10, t, "clash", 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component int")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i + 10: slow_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == prints
    assert {i: r.component for i, r in got.items()} == slow_components(prints)
    assert simhash.near_duplicates(docs.where("doc_id < 0")).collect() == []
