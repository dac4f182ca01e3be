"""Token files: exact round trip, and the same ids as the library gives for whole texts."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from viewtrend.llm import tokens
from viewtrend.session import work_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def whole():
    tokenizer = Tokenizer.from_file(PATH)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_pieces_encode_like_whole_texts(whole):
    rng = random.Random(1)
    atoms = [" ", "  ", "\n", "\t", "\r\n", " ", "　", "\x1c", "\x85", "a", "Word", "it's", "'ll", "12", "é", "…", "!?", "漢字", "​", "\x00", "<|endoftext|>"]
    texts = ["".join(rng.choices(atoms, k=rng.randrange(12))) for _ in range(3000)]
    encoder = tokens.Encoder(PATH)
    assert encoder.cuts
    got = [np.frombuffer(b, encoder.kind).tolist() for b in encoder.encode(texts)]
    assert got == [whole(t) for t in texts]


def test_long_texts_are_cut_where_no_token_is(whole, monkeypatch):
    monkeypatch.setattr(tokens, "BATCH_CHARS", 20)
    rng = random.Random(4)
    atoms = [" ", "  ", "\n", "\n\n", "a", "Word", " it's", "12", " é", "…", "漢字 漢", "\x1c", "<|endoftext|>", " a b c"]
    texts = ["".join(rng.choices(atoms, k=rng.randrange(60))) for _ in range(1000)]
    encoder = tokens.Encoder(PATH)
    assert [np.frombuffer(b, encoder.kind).tolist() for b in encoder.encode(texts)] == [whole(t) for t in texts]


def test_other_tokenizers_encode_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = tokens.Encoder(path)
    assert not encoder.cuts
    assert np.frombuffer(next(encoder.encode(["Some Text"])), encoder.kind).tolist() == Tokenizer.from_file(path).encode("Some Text", add_special_tokens=False).ids


def test_round_trip(spark, whole):
    rng = random.Random(2)
    texts = {rng.randrange(10**12): t for t in [None, "", "one", "two  words\n", "x" * 5000, "long text " * 30_000] + [f"text {i}" for i in range(300)]}
    docs = spark.createDataFrame([(i, t, 0, "c") for i, t in texts.items()], "doc_id long, text string, part int, id string")
    folder = work_dir(spark, "tokens")
    parts = tokens.write_tokens(docs, folder, PATH, end=0)
    rows = sorted(tokens.read_tokens(spark, folder).collect())
    start = 0
    for row, (i, text) in zip(rows, sorted(texts.items()), strict=True):
        ids = [*whole(text or ""), 0]
        assert tuple(row) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert {r.bytes for r in parts.collect()} == {2}


def test_given_order(spark):
    docs = spark.createDataFrame([(i, "x" * i, -i) for i in range(50)], "doc_id long, text string, place int")
    folder = work_dir(spark, "tokens")
    tokens.write_tokens(docs, folder, PATH, order=[docs["place"]])
    assert [r.doc_id for r in sorted(tokens.read_tokens(spark, folder).collect(), key=lambda r: r.start)] == list(range(49, -1, -1))


def test_repeated_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "b"), (1, "a"), (1, "a"), (0, None)], "doc_id long, text string")
    folder = work_dir(spark, "tokens")
    tokens.write_tokens(docs, folder, PATH)
    assert [(r.doc_id, r.start) for r in sorted(tokens.read_tokens(spark, folder).collect())] == [(0, 0), (1, 1), (1, 3), (1, 5)]
    folder = work_dir(spark, "tokens")
    tokens.write_tokens(docs.where("false"), folder, PATH)
    assert tokens.read_tokens(spark, folder).collect() == []
