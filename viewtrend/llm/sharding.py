"""Contiguous shards of nearly equal byte size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrend.llm.running_totals import running_totals
from viewtrend.session import Scratch


def balanced_shards(docs: DataFrame, shards: int, id: str = "doc_id", text: str = "text", overhead: int = 16) -> DataFrame:
    """Deal documents in the order of their id to ``shards`` contiguous shards of nearly equal size.

    A document's size is the UTF-8 length of its text (NULL: 0) plus ``overhead`` bytes.  Running
    totals of the sizes place every document on one line, which is cut at equal distances; a
    document belongs to the shard that holds its middle, so a shard differs from the target by
    at most half a document at each end.  Shards stay empty when one document spans several.

    Result: id, size, text_crc32 (of the UTF-8 bytes; NULL text: 0), shard (from 0) and slot (the
    document's position in its shard, from 0 without gaps).  Rows with the same id are ordered by
    checksum and size; NULL ids come first.  Other columns of ``docs`` are not read.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    scratch = Scratch(docs.sparkSession, "shards")
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(id).alias("id"),
        (F.octet_length(body) + F.lit(overhead)).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.lit(1).cast("long").alias("one"),
    )
    placed = running_totals(rows, ["id", "text_crc32", "size"], {"size": "bytes_before", "one": "rows_before"}, scratch)
    placed = scratch.save(placed, "placed")
    total = placed.agg(F.sum("size")).first()[0] or 1
    middle = (F.col("bytes_before") + F.col("size") / 2) * F.lit(shards / total)
    placed = placed.withColumn("shard", F.least(F.floor(middle), F.lit(shards - 1)).cast("int"))
    firsts = placed.groupBy("shard").agg(F.min("rows_before").alias("first_row"))
    return placed.join(firsts, "shard").select(
        F.col("id").alias(id), "size", "text_crc32", "shard", (F.col("rows_before") - F.col("first_row")).alias("slot")
    )
