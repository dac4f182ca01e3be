"""Balanced shards: contiguous, gapless, near equal, and the same for any split of the input."""

from __future__ import annotations

import random
import zlib

import pytest

from viewtrend.llm.sharding import balanced_shards

SCHEMA = "doc_id long, text string, shard string, size string"


def table(spark, texts, parts=3):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(parts)


def expected(texts, shards):
    sizes = [len((t or "").encode()) + 16 for t in texts]
    before, rows, slots = 0, [], {}
    for i, (t, size) in enumerate(zip(texts, sizes)):
        shard = min(shards - 1, int((before + size / 2) * (shards / sum(sizes))))
        slots[shard] = slots.get(shard, -1) + 1
        rows.append((i, size, zlib.crc32((t or "").encode()), shard, slots[shard]))
        before += size
    return rows


@pytest.mark.parametrize("parts", [1, 7])
def test_matches_one_pass_over_all_rows(spark, parts):
    rng = random.Random(3)
    texts = [rng.choice([None, "", "é", "word " * rng.randrange(60), "same text"]) for _ in range(500)] + ["long " * 4000]
    got = sorted(tuple(r) for r in balanced_shards(table(spark, texts, parts), 7).collect())
    assert got == expected(texts, 7)


def test_more_shards_than_rows_and_empty_table(spark):
    assert sorted(r.shard for r in balanced_shards(table(spark, ["a", "a"]), 5).collect()) == [1, 3]
    assert balanced_shards(table(spark, ["a"]).where("doc_id < 0"), 5).collect() == []
    with pytest.raises(ValueError):
        balanced_shards(table(spark, ["a"]), 0)


def test_repeated_and_null_ids_keep_every_row(spark):
    rows = [(1, "a"), (1, "a"), (1, None), (None, "b"), (None, "b")]
    got = balanced_shards(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert len(got) == 5
    for shard in (0, 1):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_runs_without_python_workers(spark):
    plan = balanced_shards(table(spark, ["a", "b"]), 2)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
