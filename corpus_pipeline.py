"""From raw documents to token files: language filter, near-duplicates, benchmark leaks, mixture, tokens.

Each stage takes the session, the documents that the stage before it kept, and the folder of the
tables.  All but the last return documents with their original columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtrend.llm import decontamination, language, mixing, simhash, tokens
from viewtrend.llm.queries import source_weights, tokenizer_path
from viewtrend.session import Scratch, work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose language can be told: texts that are NULL or without any letter go.

    If no document is labelled there is no language to tell, and the same texts go.
    """
    model = language.train(docs)
    if not model.languages:
        return language.with_letters(docs)
    found = language.identify(docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")), model)
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of near-duplicate documents, the one with the smallest id."""
    found = simhash.near_duplicates(docs, shingle=3)
    return docs.join(found.where(F.col("doc_id") == F.col("component")).select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    found = decontamination.benchmark_copies(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One and a half times all words, with target weights by source; documents can come twice."""
    return mixing.take_mixture(docs, mixing.mixture(docs, source_weights, share=1.5))


def write_token_files(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents as token files; returns the place, length and checksum of each from the files.

    The token files keep the order of the Parquet files that ``docs`` is read from, and so the
    shuffled shards of the mixture.
    """
    folder = work_dir(spark, "corpus")
    order = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    tokens.write_tokens(docs, folder, tokenizer_path(), end=0, order=order)
    return tokens.read_tokens(spark, folder)


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to table ``documents``; each stage's result is written before the next one reads it."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    before = []
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, tables), name.replace(" ", "-"))
        scratch.drop(*before)
        before = [docs]
    return docs
