"""The operators applied to the tables of a folder, each over all its rows and whole texts.

Every function takes the session and the folder that holds the tables, as ``NAME.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtrend.llm import chat, decontamination, divergence, embeddings, language, mixing, ranking, sharding, simhash
from viewtrend.llm import token_counts as counts
from viewtrend.llm import tokens, warc
from viewtrend.session import work_dir


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _part(id: str, parts: int) -> Column:
    """A fixed part of all rows, from 0, by the checksum of the id's digits."""
    return F.crc32(F.col(id).cast("string").cast("binary")) % parts


def tokenizer_path() -> str:
    """The byte-level tokenizer in the folder that environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_model_path() -> str:
    """The SentencePiece model in the folder that environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def embedding_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Vectors linked by a cosine of at least 0.9, and their groups."""
    return embeddings.near_duplicate_vectors(_table(spark, tables, "embeddings"), threshold=0.9)


def warc_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """All pages written to WARC archives and read back: size, digest and type of each record."""
    folder = work_dir(spark, "warc")
    warc.write_warc(_table(spark, tables, "pages"), folder)
    return warc.read_warc(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def source_weights(names: list) -> dict:
    """Weights 3, 1 and 2 in turn, in the order of the names."""
    return {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """A mixture of one and a half times all words, with sources weighing 3, 1 and 2 in turn."""
    return mixing.mixture(_table(spark, tables, "documents"), source_weights, share=1.5)


def chat_perspectives(spark: SparkSession, tables: str) -> DataFrame:
    """Every conversation as a training text of each of its participants."""
    return chat.rotate_perspectives(_table(spark, tables, "conversations"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold benchmark passages, and where."""
    return decontamination.benchmark_copies(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def token_files(spark: SparkSession, tables: str) -> DataFrame:
    """All documents written as token files and read back: place, length and checksum of each."""
    folder = work_dir(spark, "tokens")
    tokens.write_tokens(_table(spark, tables, "documents"), folder, tokenizer_path(), end=0)
    return tokens.read_tokens(spark, folder)


def document_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprints of all documents, and groups of those that differ in at most three bits."""
    found = simhash.near_duplicates(_table(spark, tables, "documents"), shingle=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, by a model that has not seen one in three of them."""
    docs = _table(spark, tables, "documents").select("doc_id", "text", "lang")
    held_out = _part("doc_id", 3) == 1
    model = language.train(docs.where(~held_out))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 40 contiguous shards of nearly equal byte size."""
    found = sharding.balanced_shards(_table(spark, tables, "documents"), shards=40)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4,096."""
    return counts.count_tokens(_table(spark, tables, "documents"), piece_model_path(), limit=4096)


def source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """How the sources of each language differ in words that stand in at least 30 of its documents."""
    return divergence.source_divergence(_table(spark, tables, "documents"), min_docs=30, top=50)


def ranked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranking.rank_documents(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"), top=50)
