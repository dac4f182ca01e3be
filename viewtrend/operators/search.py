"""Search-log operators: counting, dictionary enrichment, per-group winners and period pairing.

Every ranking here is written so the heavy work happens in hash aggregations with map-side
partial aggregation: per-group winners use ``min`` over a struct whose field order encodes
the tie-break, which merges partial results instead of sorting a whole group in one task.
A shared account that holds a large share of the rows therefore costs no more than its
number of distinct (month, keyword) combinations after the first aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtrend.functions.labels import change_flag, transition_label
from viewtrend.functions.text import lowercase_keyword
from viewtrend.operators.joins import join_dimension

SUBMIT = "enter"

def leaderboard_order() -> tuple[Column, ...]:
    """Leaderboard order: count descending, then keyword and action ascending with NULLs first."""
    return (F.col("count").desc(), F.col("keyword").asc_nulls_first(), F.col("category").asc_nulls_first())


def submitted(search: DataFrame) -> DataFrame:
    """Searches whose action is exactly 'enter' ('ENTER' and 'enter ' are other actions)."""
    return search.where(F.col("category") == F.lit(SUBMIT))


def keyword_key(lower: bool) -> Column:
    return lowercase_keyword("keyword") if lower else F.col("keyword")


def keyword_action_counts(search: DataFrame, lower: bool = True) -> DataFrame:
    """Rows with a non-null keyword per (keyword, category); NULL-keyword groups count 0."""
    return search.groupBy(keyword_key(lower).alias("keyword"), F.col("category")).agg(
        F.count("keyword").alias("count")
    )


def user_month_keyword_counts(search: DataFrame, lower: bool = False) -> DataFrame:
    """Non-null keywords per (keyword, user_id, month of log_day)."""
    return search.groupBy(
        keyword_key(lower).alias("keyword"), F.col("user_id"), F.month("log_day").alias("month")
    ).agg(F.count("keyword").alias("count"))


def genre_dimension(dictionary: DataFrame) -> DataFrame:
    """Dictionary as (keyword, genre), one row per dictionary row, genre verbatim."""
    return dictionary.select("keyword", F.col("category").alias("genre"))


def with_genre(facts: DataFrame, dictionary: DataFrame, how: str = "inner") -> DataFrame:
    """Attach genres by exact keyword equality, one output row per matching dictionary row."""
    return join_dimension(facts, genre_dimension(dictionary), "keyword", how)


def known_keywords(dictionary: DataFrame) -> DataFrame:
    """Distinct dictionary keywords, for existence tests that must not multiply rows."""
    return dictionary.select("keyword").distinct()


def winner_struct() -> Column:
    """Ordering key of a ranked (keyword, genre, count) row: smallest struct wins.

    Highest count first, then keyword, then genre, ascending; NULL fields sort first.
    """
    return F.struct((-F.col("count")).alias("neg_count"), F.col("keyword"), F.col("genre"))


def top_keyword_per_group(ranked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The winning (keyword, genre, count) row of each group."""
    w = ranked.groupBy(*keys).agg(F.min(winner_struct()).alias("_w"))
    return w.select(
        *keys, F.col("_w.keyword").alias("keyword"), F.col("_w.genre").alias("genre"), (-F.col("_w.neg_count")).alias("count")
    )


def top_k_per_group(ranked: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """The first ``k`` rows of each group in winner order, with rank 1..k.

    Planned as a window group limit, so each task keeps only k rows per group before the
    shuffle; ``ranked`` is already aggregated, so groups are bounded by their distinct keywords.
    """
    order = Window.partitionBy(*keys).orderBy(
        F.col("count").desc(), F.col("keyword").asc_nulls_first(), F.col("genre").asc_nulls_first()
    )
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def pair_periods(ranked: DataFrame, first: int = 6, second: int = 7, period: str = "month") -> DataFrame:
    """Per non-null user, the winners of two periods side by side and whether the genre changed.

    One aggregation per user replaces a self-join of the two period slices; users without a
    winner in both periods drop.
    """
    w = winner_struct()
    per_user = (
        ranked.where(F.col("user_id").isNotNull() & F.col(period).isin(first, second))
        .groupBy("user_id")
        .agg(
            F.min(F.when(F.col(period) == first, w)).alias("a"),
            F.min(F.when(F.col(period) == second, w)).alias("b"),
        )
        .where(F.col("a").isNotNull() & F.col("b").isNotNull())
    )
    return per_user.select(
        "user_id",
        F.col("a.keyword").alias(f"most_search_month{first}"),
        F.col("a.genre").alias(f"category_month{first}"),
        F.col("b.keyword").alias(f"most_search_month{second}"),
        F.col("b.genre").alias(f"category_month{second}"),
        change_flag("a.genre", "b.genre").alias("Trending_type"),
        transition_label("a.genre", "b.genre").alias("Previous"),
    )


def search_trend(search: DataFrame, dictionary: DataFrame, lower: bool = False, first: int = 6, second: int = 7) -> DataFrame:
    """Per user, the genre of the most searched known keyword in two months, and the change.

    Counts before joining (the join sees one row per user, month and keyword) and joins
    before ranking, so the winner is the top keyword that the dictionary knows.
    """
    counts = user_month_keyword_counts(submitted(search).where(F.col("user_id").isNotNull()), lower)
    ranked = with_genre(counts.where(F.col("keyword").isNotNull()), dictionary)
    return pair_periods(ranked, first, second)
