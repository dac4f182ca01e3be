"""Benchmark copies against a comparison of every item with every place of every document."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from viewtrend.llm import decontamination as d


@pytest.mark.parametrize("length", [13, 14, 15, 16])
def test_masks_hit_every_pattern_of_replaced_words(length):
    words = np.arange(1, length + 1, dtype=np.uint64)
    for places in itertools.combinations(range(length), length // 5):
        changed = words.copy()
        changed[list(places)] = 99
        assert any(
            np.any(d.seeds(words, np.array([length]), m)[0] == d.seeds(changed, np.array([length]), m)[0]) for m in d.MASKS
        )


@pytest.mark.parametrize("length", range(6, 13))
def test_short_items_are_found_with_any_fifth_of_their_words_replaced(length):
    item = [f"w{i}" for i in range(length)]
    index = d.SeedIndex([" ".join(item), " ".join(f"v{i}" for i in range(20))])
    changes = list(itertools.combinations(range(length), length // 5))
    texts = ["a b " + " ".join("x" if i in places else w for i, w in enumerate(item)) + " c" for places in changes]
    found = index.search(pa.array(texts))
    assert found == {(i, 0): (length, length - length // 5, 2, 0) for i in range(len(texts))}


@pytest.mark.parametrize("length", range(1, 6))
def test_the_shortest_items_are_found_on_request(length):
    item = " ".join(f"w{i}" for i in range(length))
    texts = pa.array([f"a {item} b", f"a {item[:-2]}b", item])
    assert d.SeedIndex([item]).search(texts) == {}
    found = d.SeedIndex([item], shortest=1).search(texts)
    assert {text for text, _ in found} == ({0, 1, 2} if length == 5 else {0, 2})
    assert found[0, 0] == (length, length, 1, 0)


def test_longest_agreement_by_brute_force():
    rng = random.Random(3)
    for _ in range(300):
        same = np.array([rng.random() < 0.75 for _ in range(rng.randrange(25))], bool)
        low, high = d.longest_agreement(same, 0.8)
        lengths = [j - i for i in range(len(same)) for j in range(i + 1, len(same) + 1) if same[i:j].mean() >= 0.8 - 1e-9]
        assert high - low == max(lengths, default=0)


def brute(docs, items):
    found = set()
    for i, text in docs:
        for k, item in items:
            a, b = (text or "").lower().split(), (item or "").lower().split()
            for shift in range(-len(b), len(a)):
                same = [0 <= p + shift < len(a) and a[p + shift] == b[p] for p in range(len(b))]
                same = same[max(0, -shift) : len(a) - shift]
                low, high = d.longest_agreement(np.array(same, bool), 0.8)
                if b and high - low >= min(13, len(b)):
                    found.add((i, k))
    return found


@pytest.mark.parametrize("per_pass", [2_000_000, 40])
def test_same_pairs_as_brute_force(spark, monkeypatch, per_pass):
    monkeypatch.setattr(d, "WORDS_PER_PASS", per_pass)
    rng = random.Random(8)
    vocabulary = [f"W{i}" for i in range(60)] + ["the"] * 20
    items = [(k, " ".join(rng.choices(vocabulary, k=rng.choice([13, 20, 45])))) for k in range(12)] + [(50, None), (51, ""), (52, "too short")]
    docs = [(100, None), (101, ""), (102, "the " * 500)]
    for i in range(60):
        words = rng.choices(vocabulary, k=rng.randrange(80))
        passage = rng.choice(items[:12])[1].lower().split()
        if i % 2:
            start = rng.randrange(len(passage) - 12)
            passage = passage[start : start + rng.choice([12, 13, 14, 40])]
            for place in rng.sample(range(len(passage)), rng.randrange(1 + len(passage) // 4)):
                passage[place] = "x"
            words[5:5] = passage
        docs.append((i, "\n".join(words)))
    made = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, words int")
    got = d.benchmark_copies(made, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == brute(docs, items[:14])
    assert len(got) == len({(r.doc_id, r.item_id) for r in got})
    for r in got:
        text, item = dict(docs)[r.doc_id].lower().split(), dict(items)[r.item_id].lower().split()
        pairs = list(zip(text[r.doc_start :][: r.words], item[r.item_start :][: r.words], strict=True))
        assert sum(a == b for a, b in pairs) == r.agreeing >= 0.8 * r.words


def test_repeated_items_and_empty_tables(spark):
    text = " ".join(f"word{i}" for i in range(20))
    docs = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    items = spark.createDataFrame([(7, text), (3, text)], "item_id long, text string")
    assert [(r.item_id, r.item_copies) for r in d.benchmark_copies(docs, items).collect()] == [(3, 2)] * 2
    assert d.benchmark_copies(docs.where("false"), items).collect() == []
    assert d.benchmark_copies(docs, items.where("false")).collect() == []
