"""Related-keyword reports over the co-search graph and genre suggestions for the backlog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtrend.functions.dates import DayRange
from viewtrend.functions.text import lowercase_keyword
from viewtrend.operators import graph
from viewtrend.operators import search as search_ops
from viewtrend.operators.classify import predict_genres
from viewtrend.operators.joins import join_dimension
from viewtrend.plans.search import PERIODS
from viewtrend.sources.tables import read_dictionary, read_search_log


def _submitted_keywords(spark: SparkSession, tables_dir: str, ranges: Sequence[DayRange]) -> DataFrame:
    """Submitted searches of the ranges with a non-null keyword, keyword lower-cased."""
    search = search_ops.submitted(read_search_log(spark, tables_dir, ranges)).where(F.col("keyword").isNotNull())
    return search.withColumn("keyword", lowercase_keyword("keyword"))


def _members(spark: SparkSession, tables_dir: str, ranges: Sequence[DayRange]) -> DataFrame:
    search = _submitted_keywords(spark, tables_dir, ranges).where(
        (F.col("keyword") != "") & F.col("user_id").isNotNull() & (F.col("user_id") != "")
    )
    return graph.baskets(search)


def keyword_cosearch_pairs(spark: SparkSession, tables_dir: str, ranges: Sequence[DayRange] = PERIODS) -> DataFrame:
    """Pairs of keywords searched by one user on one day: baskets in common and distinct users."""
    pairs = graph.cosearch_pairs(_members(spark, tables_dir, ranges))
    return pairs.select(F.col("item_a").alias("keyword_a"), F.col("item_b").alias("keyword_b"), "support", "users")


def keyword_pair_lift(spark: SparkSession, tables_dir: str, ranges: Sequence[DayRange] = PERIODS) -> DataFrame:
    """Co-searched keyword pairs with their lift: support over what independent searching would give."""
    members = _members(spark, tables_dir, ranges)
    baskets = members.select("user", "day").distinct().count()
    held = members.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    a, b = (held.select(F.col("item").alias(f"item_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    pairs = graph.cosearch_pairs(members).join(a, "item_a").join(b, "item_b")
    lift = F.col("support") * F.lit(float(baskets)) / (F.col("n_a") * F.col("n_b"))
    return pairs.select(F.col("item_a").alias("keyword_a"), F.col("item_b").alias("keyword_b"), "support", lift.alias("lift"))


def keyword_cosearch_components(spark: SparkSession, tables_dir: str, ranges: Sequence[DayRange] = PERIODS) -> DataFrame:
    """Connected groups of co-searched keywords: smallest keyword of the group and its size."""
    comps = graph.connected_components(_members(spark, tables_dir, ranges))
    return comps.select(F.col("item").alias("keyword"), "component", "size")


def keyword_genre_propagation(
    spark: SparkSession, tables_dir: str, ranges: Sequence[DayRange] = PERIODS, max_rounds: int | None = None
) -> DataFrame:
    """Genre suggestions for keywords without a dictionary genre, spread over the co-search graph.

    Seeds are dictionary keywords with a genre (a keyword listed under two genres seeds the
    smallest).  Result: keyword, suggested genre, share of the votes it won, and the round in
    which it was reached (1 = searched together with a labelled keyword).
    """
    seeds = _training_labels(spark, tables_dir).select(F.col("keyword").alias("item"), F.col("genre").alias("label"))
    spread = graph.spread_labels(_members(spark, tables_dir, ranges), seeds, max_rounds)
    return spread.select(F.col("item").alias("keyword"), F.col("label").alias("genre"), "share", F.col("round").cast("int"))


def _training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One non-null genre per dictionary keyword (the smallest where a keyword is listed twice)."""
    d = read_dictionary(spark, tables_dir).where(F.col("category").isNotNull())
    return d.groupBy("keyword").agg(F.min("category").alias("genre"))


def keyword_genre_classifier(spark: SparkSession, tables_dir: str, ranges: Sequence[DayRange] = PERIODS) -> DataFrame:
    """A predicted genre for every submitted keyword from its searchers' genre profiles.

    Listed keywords are predicted without their own label (leave-one-out).
    """
    search = _submitted_keywords(spark, tables_dir, ranges)
    counts = search.groupBy(F.col("user_id").alias("user"), "keyword").agg(F.count(F.lit(1)).alias("n"))
    labels = _training_labels(spark, tables_dir)
    predicted = predict_genres(counts, labels)
    listed = search_ops.known_keywords(read_dictionary(spark, tables_dir)).withColumn("listed", F.lit(True))
    return join_dimension(predicted, listed, "keyword", "left").select(
        "keyword", F.coalesce(F.col("listed"), F.lit(False)).alias("listed"), "genre"
    )


# --- DuckDB statement of the pair counts (a plain self-join, fine for checking small data) --

KEYWORD_COSEARCH_PAIRS_SQL = """
WITH m AS (
  SELECT DISTINCT user_id, log_day, lower(keyword) AS keyword FROM search_log
  WHERE category = 'enter' AND keyword IS NOT NULL AND lower(keyword) <> '' AND user_id IS NOT NULL AND user_id <> ''
    AND (log_day BETWEEN DATE '2022-06-01' AND DATE '2022-06-14' OR log_day BETWEEN DATE '2022-07-01' AND DATE '2022-07-14')
)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, COUNT(*) AS support, COUNT(DISTINCT a.user_id) AS users
FROM m a JOIN m b ON a.user_id = b.user_id AND a.log_day = b.log_day AND a.keyword < b.keyword
GROUP BY 1, 2
"""

KEYWORD_PAIR_LIFT_SQL = KEYWORD_COSEARCH_PAIRS_SQL.split("SELECT a.keyword")[0].rstrip() + """,
k AS (SELECT keyword, COUNT(*) AS n FROM m GROUP BY keyword),
p AS (SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, COUNT(*) AS support
      FROM m a JOIN m b ON a.user_id = b.user_id AND a.log_day = b.log_day AND a.keyword < b.keyword GROUP BY 1, 2)
SELECT keyword_a, keyword_b, support,
       support * CAST((SELECT COUNT(*) FROM (SELECT DISTINCT user_id, log_day FROM m)) AS DOUBLE) / (x.n * y.n) AS lift
FROM p JOIN k x ON x.keyword = keyword_a JOIN k y ON y.keyword = keyword_b
"""
