"""Genres for every searched keyword, so that nobody has to label them by hand before the trend job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtrend.functions.dates import DayRange
from viewtrend.functions.text import fold_spaces, lowercase_keyword, nfc
from viewtrend.operators import search as ops
from viewtrend.operators.joins import join_dimension
from viewtrend.plans.graph import keyword_genre_propagation
from viewtrend.plans.search import PERIODS
from viewtrend.session import Scratch, work_dir
from viewtrend.sinks.csv import write_csv
from viewtrend.sources.tables import read_dictionary, read_search_log


def _spelling(keyword: str) -> Column:
    """Form that spellings of a keyword share: Unicode NFC, lower case, single spaces."""
    return fold_spaces(lowercase_keyword(nfc(F.col(keyword))))


def label_keywords(keywords: DataFrame, dictionary: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Add genre and source to distinct lower-cased keywords.

    The source is the first that knows the keyword: a 'dictionary' entry with a genre, another
    'spelling' of such an entry, or 'cosearch' for ``suggestions`` (keyword, genre); else 'none' with
    a NULL genre.  Of several genres from one source, the smallest counts.
    """
    entries = dictionary.where("category is not null").withColumn("spelling", _spelling("keyword"))
    found = keywords.withColumn("spelling", _spelling("keyword"))
    for source, genres in {
        "dictionary": entries.groupBy("keyword").agg(F.min("category").alias("dictionary")),
        "spelling": entries.groupBy("spelling").agg(F.min("category").alias("by_spelling")),
        "cosearch": suggestions.groupBy("keyword").agg(F.min("genre").alias("cosearch")),
    }.items():
        found = join_dimension(found, genres, "spelling" if source == "spelling" else "keyword", "left")
    source = F.expr(
        "case when dictionary is not null then 'dictionary' when by_spelling is not null then 'spelling' "
        "when cosearch is not null then 'cosearch' else 'none' end"
    )
    return found.select(*keywords.columns, F.coalesce("dictionary", "by_spelling", "cosearch").alias("genre"), source.alias("source"))


def write_extended_dictionary(labelled: DataFrame, dictionary: DataFrame, path: str) -> None:
    """Write the dictionary with the newly labelled keywords as CSV, as the trend job reads it.

    Entries made by hand stay as they are, those without a genre included.  New ones are numbered
    above them; numbers are unique but leave gaps.
    """
    last = dictionary.agg(F.max(F.expr("try_cast(No as bigint)"))).first()[0] or 0
    number = (F.monotonically_increasing_id() + (last + 1)).cast("string")
    new = labelled.where("source in ('spelling', 'cosearch')").select(number.alias("No"), "keyword", F.col("genre").alias("category"))
    write_csv(dictionary.select("No", "keyword", "category").union(new), path, header=True)


def extended_dictionary(
    spark: SparkSession, tables_dir: str, ranges: Sequence[DayRange] = PERIODS, dictionary_path: str | None = None
) -> DataFrame:
    """Every submitted keyword with a genre, where it comes from, and how often it was searched.

    The extended dictionary is written to ``dictionary_path``, by default to a new folder of the
    shared work area.
    """
    search = ops.submitted(read_search_log(spark, tables_dir, ranges)).where("keyword != ''")
    counts = search.groupBy(lowercase_keyword("keyword").alias("keyword")).agg(F.count(F.lit(1)).alias("searches"))
    dictionary = read_dictionary(spark, tables_dir)
    labelled = label_keywords(counts, dictionary, keyword_genre_propagation(spark, tables_dir, ranges))
    labelled = Scratch(spark, "labelling").save(labelled.select("keyword", "genre", "source", "searches"), "labelled")
    write_extended_dictionary(labelled, dictionary, dictionary_path or work_dir(spark, "extended_dictionary"))
    return labelled
