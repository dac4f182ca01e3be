"""Similarity join of short texts by edit distance, without comparing all pairs.

If at most d edits turn one text into another and the first is cut into d + 1 segments, at least
one segment stands unchanged in the second, shifted by at most d places.  So the segments of the
reference texts are joined by equality with the substrings that can meet them, and only pairs that
share one are compared in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Edits allowed between texts of m and n characters: a fifth of the longer one.
LENGTHS_PER_EDIT = 5


def _segments(rows: DataFrame) -> DataFrame:
    """The segments of a text of ``n`` characters for ``d`` edits: number i, start (from 0) and length.

    Lengths differ by at most one, shorter segments first.
    """
    rows = rows.withColumn("i", F.explode(F.expr("sequence(0, d)")))
    rows = rows.withColumn("start", F.expr("i * (n div (d + 1)) + greatest(0, i - (d + 1 - n % (d + 1)))"))
    return rows.withColumn("length", F.expr("n div (d + 1) + if(i >= d + 1 - n % (d + 1), 1, 0)"))


def near_texts(texts: DataFrame, references: DataFrame) -> DataFrame:
    """All pairs whose edit distance is at most a fifth of the longer text: text, reference, distance.

    Both sides hold one column of distinct non-empty strings, ``text`` and ``reference``.  Edits are
    insertions, deletions and replacements of single characters (code points).
    """
    possible = f"sequence(cast(ceil(size * ({LENGTHS_PER_EDIT} - 1) / {LENGTHS_PER_EDIT}) as int), size * {LENGTHS_PER_EDIT} div ({LENGTHS_PER_EDIT} - 1))"
    edits = f"cast(greatest(size, partner) div {LENGTHS_PER_EDIT} as int)"

    known = references.select("reference", F.length("reference").alias("size"))
    known = known.withColumn("partner", F.explode(F.expr(possible))).select("reference", F.col("size").alias("n"), F.expr(edits).alias("d"))
    known = _segments(known.distinct()).select("reference", "n", "d", "i", F.expr("substring(reference, start + 1, length)").alias("piece"))

    # Only lengths that a reference has are worth a search; a long pasted text mostly meets none.
    lengths = references.select(F.length("reference").alias("partner")).distinct()
    asked = texts.select("text", F.length("text").alias("size")).withColumn("partner", F.explode(F.expr(possible))).join(lengths, "partner")
    asked = _segments(asked.select("text", "size", F.col("partner").alias("n"), F.expr(edits).alias("d")))
    places = F.expr("sequence(greatest(0, start - d), least(size - length, start + d))")
    asked = asked.where("greatest(0, start - d) <= least(size - length, start + d)").withColumn("place", F.explode(places))
    asked = asked.select("text", "n", "d", "i", F.expr("substring(text, place + 1, length)").alias("piece")).distinct()

    pairs = asked.join(known, ["n", "d", "i", "piece"]).select("text", "reference").distinct()
    compared = pairs.withColumn("distance", F.levenshtein("text", "reference"))
    return compared.where(f"distance * {LENGTHS_PER_EDIT} <= greatest(length(text), length(reference))")
