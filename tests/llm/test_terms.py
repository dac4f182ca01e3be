"""Terms against a regular expression."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from viewtrend.llm import terms

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
KINDS = [(terms.LETTERS, r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"), (terms.LETTERS_AND_DIGITS, r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")]


@pytest.mark.parametrize("size", [2, 7, 1 << 20])
@pytest.mark.parametrize("member,pattern", KINDS)
def test_equals_regular_expression(monkeypatch, size, member, pattern):
    monkeypatch.setattr(terms, "PIECE_BYTES", size)
    rng = random.Random(size)
    texts = ["".join(rng.choices(["a", "B", "É", "漢", "9", " ", "-", "\x00", "{", "[", "~", "\x7f"], k=rng.randrange(20))) for _ in range(300)]
    texts += [None, "", "Long" * 100, None]
    want = [re.findall(pattern, (t or "").translate(_LOWER)) for t in texts]
    found, which, places = terms.find_terms(pa.array(texts, pa.string())[1:], member)
    assert [t.decode() for t in found.take(pa.array(which)).to_pylist()] == sum(want[1:], [])
    assert places.tolist() == [len(w) for w in want[1:]]
    assert len(set(found.to_pylist())) == len(found)


def test_hash_is_that_of_spark(spark):
    words = ["", "a", "漢字", "longer than thirty-two bytes, for the other branch"]
    want = [r[0] for r in spark.createDataFrame([(w,) for w in words], "w string").selectExpr("xxhash64(w)").collect()]
    assert terms.hash_terms(pa.array([w.encode() for w in words], pa.binary())).view("int64").tolist() == want
