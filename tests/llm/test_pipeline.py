"""Stages of the corpus pipeline: what each keeps, and in which order.  All texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline
from viewtrend.session import work_dir

SCHEMA = "doc_id long, text string, lang string, source string, score double, lang_pred int"
VOCABULARY = [f"word{i}" for i in range(2000)]


def documents(spark, texts: list, sources: tuple = ("a", "b")):
    rows = [(i, t, "en", sources[i % len(sources)], i / 2, i) for i, t in enumerate(texts)]
    path = work_dir(spark, "documents")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def prose(seed: int, words: int = 60) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=words))


def check(kept, docs, ids: set) -> None:
    """The stage keeps exactly these documents, with all columns as they were."""
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == sorted(tuple(r) for r in docs.collect() if r.doc_id in ids)


@pytest.mark.parametrize("lang", [None, "en"])
def test_language_stage_drops_only_texts_without_letters(spark, lang):
    docs = documents(spark, ["the house", None, "", " 12 !", "é", "the dog"])
    docs = docs if lang else docs.selectExpr("doc_id", "text", "cast(null as string) lang", "source", "score", "lang_pred")
    check(pipeline.keep_known_languages(spark, docs, ""), docs, {0, 4, 5})


def test_duplicate_stage_keeps_one_of_each_group(spark):
    docs = documents(spark, [prose(1), prose(2), prose(1), prose(1).upper(), None, "", prose(3)])
    check(pipeline.keep_one_of_each_group(spark, docs, ""), docs, {0, 1, 4, 6})


def test_benchmark_stage_drops_documents_with_passages(spark):
    tables = work_dir(spark, "tables")
    spark.createDataFrame([(1, prose(7, 20)), (2, "word1 word2")], "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")
    docs = documents(spark, [prose(1), prose(2) + " " + prose(7, 20), "word1 word2 word3", None, prose(7, 15)])
    check(pipeline.drop_benchmark_leaks(spark, docs, tables), docs, {0, 2, 3})


def test_mixture_keeps_columns_and_the_token_files_its_order(spark):
    docs = documents(spark, [prose(i, 20) for i in range(400)], sources=("a", "b", "c", None))
    mixed = pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    path = work_dir(spark, "mixed")
    mixed.write.parquet(path)
    stored = spark.read.parquet(path)
    assert set(map(tuple, stored.collect())) <= set(map(tuple, docs.collect()))
    wanted = [r.doc_id for r in stored.select("doc_id", "_metadata.file_name", "_metadata.row_index").orderBy("file_name", "row_index").collect()]
    found = sorted(pipeline.write_token_files(spark, stored, "").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == wanted
    assert wanted != sorted(wanted)
