"""Token counts: the same as the library gives for whole texts, wherever these are cut."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from viewtrend.llm import token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def whole():
    processor = SentencePieceProcessor(model_file=PATH)
    return lambda text: len(processor.encode(text or ""))


@pytest.mark.parametrize("part", [1, 5, 40])
def test_parts_add_up_to_whole_texts(whole, monkeypatch, part):
    monkeypatch.setattr(token_counts, "PART_CHARS", part)
    monkeypatch.setattr(token_counts, "BATCH_CHARS", 100)
    rng = random.Random(part)
    atoms = [" ", "  ", "\n", "a", "the", "ing", "ation", "é", "漢字", "<s>", "</s>", "<unk>", "\x00", "▁", "\t", "Hello", "  the ", "....", "🙂", "​", "<0x0A>"]
    texts = ["".join(rng.choices(atoms, k=rng.randrange(25))) for _ in range(3000)]
    counter = token_counts.Counter(PATH)
    assert counter.cuts
    assert counter.count(texts).tolist() == [whole(t) for t in texts]


def test_counts_of_a_table(spark, whole):
    texts = [None, "", "one", "é 漢字", "</s>", "no boundary " * 40_000, "x" * 30_000, "one"]
    docs = spark.createDataFrame([(i // 2, t, 5, "b") for i, t in enumerate(texts)], "doc_id long, text string, n_bytes int, id string")
    found = sorted(map(tuple, token_counts.count_tokens(docs, PATH, limit=100).collect()))
    assert found == sorted((i // 2, len((t or "").encode()), whole(t), whole(t) > 100) for i, t in enumerate(texts))
    assert token_counts.count_tokens(docs.where("false"), PATH, limit=100).collect() == []
