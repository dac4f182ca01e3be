"""What searches reveal beyond counts: titles to suggest, misspellings, and second attempts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtrend.functions.dates import DayLike, DayRange, check_range
from viewtrend.functions.text import folded, lowercase_keyword
from viewtrend.operators import bursts
from viewtrend.operators import search as ops
from viewtrend.operators.matching import near_texts
from viewtrend.operators.recommend import recommend
from viewtrend.operators.sequences import next_events
from viewtrend.plans.search import JUNE, PERIODS, SUBMITTED_SQL
from viewtrend.session import Scratch
from viewtrend.sources.tables import read_dictionary, read_search_log


def title_recommendations(spark: SparkSession, tables_dir: str, start: DayLike = JUNE[0], end: DayLike = JUNE[1], top: int = 10) -> DataFrame:
    """Titles that each user has not searched yet, best first, learned from the submitted searches of a day range."""
    search = ops.submitted(read_search_log(spark, tables_dir, [check_range((start, end))])).where("user_id != '' and keyword != ''")
    found = recommend(search.select(F.col("user_id").alias("user"), lowercase_keyword("keyword").alias("item")), top)
    return found.select(F.col("user").alias("user_id"), "position", F.col("item").alias("keyword"))


def dictionary_near_matches(spark: SparkSession, tables_dir: str, ranges: Sequence[DayRange] = PERIODS) -> DataFrame:
    """For submitted keywords that the dictionary lacks, the nearest dictionary keywords by spelling.

    Spellings are compared without accents, case and extra spaces; up to a fifth of the characters
    may differ.  Equally near keywords get a row each.
    """
    scratch = Scratch(spark, "near-matches")
    search = ops.submitted(read_search_log(spark, tables_dir, ranges)).where("keyword is not null")
    known = ops.known_keywords(read_dictionary(spark, tables_dir))
    unknown = search.groupBy("keyword").agg(F.count(F.lit(1)).alias("searches")).join(known, "keyword", "left_anti")
    unknown = scratch.save(unknown.withColumn("text", folded(F.col("keyword"))).where("text != ''"), "unknown")
    known = scratch.save(known.select(F.col("keyword").alias("suggestion"), folded(F.col("keyword")).alias("reference")).where("reference != ''"), "known")

    near = near_texts(unknown.select("text").distinct(), known.select("reference").distinct())
    near = near.withColumn("least", F.min("distance").over(Window.partitionBy("text"))).where("distance = least")
    return unknown.join(near, "text").join(known, "reference").select("keyword", "suggestion", F.col("distance").cast("int"), "searches")


def plan_genre_interest(spark: SparkSession, tables_dir: str, ranges: Sequence[DayRange] = PERIODS) -> DataFrame:
    """Genres that holders of each subscription plan search, with their share there against that in all searches.

    An interest above 1 means more than usual.  A search counts once for each plan of the account.
    """
    search = ops.with_genre(ops.submitted(read_search_log(spark, tables_dir, ranges)), read_dictionary(spark, tables_dir))
    # Each search also counts once without a plan: those rows are the searches of all accounts.
    plans = F.expr("concat(array_distinct(filter(coalesce(user_plans, array()), p -> p is not null)), array(cast(null as string)))")
    per_user = search.select(F.explode(plans).alias("plan"), "genre", "user_id").groupBy("plan", "genre", "user_id").agg(F.count(F.lit(1)).alias("n"))
    found = per_user.groupBy("plan", "genre").agg(F.sum("n").alias("searches"), F.count("user_id").alias("users"))
    # What is left is one row per plan and genre.
    of_all = F.when(F.col("plan").isNull(), F.col("searches"))
    in_plan = F.col("searches") / F.sum("searches").over(Window.partitionBy("plan"))
    in_all = F.max(of_all).over(Window.partitionBy("genre")) / F.sum(of_all).over(Window.partitionBy(F.lit(0)))
    return found.withColumn("interest", in_plan / in_all).where("plan is not null").select("plan", "genre", "searches", "users", "interest")


def search_reformulations(spark: SparkSession, tables_dir: str, within_seconds: int = 1800, slice_seconds: int = 7200) -> DataFrame:
    """What users submit right after giving up on another keyword: how often, and how many users do."""
    search = read_search_log(spark, tables_dir).where("user_id != '' and keyword != ''")
    search = search.withColumn("keyword", lowercase_keyword("keyword"))
    steps = next_events(search, ["keyword", "category"], within_seconds, slice_seconds)
    steps = steps.where("category = 'quit' and next_category = 'enter' and keyword != next_keyword")
    per_user = steps.groupBy(F.col("keyword").alias("from_keyword"), F.col("next_keyword").alias("to_keyword"), "user_id").agg(F.count(F.lit(1)).alias("times"))
    return per_user.groupBy("from_keyword", "to_keyword").agg(F.sum("times").alias("times"), F.count(F.lit(1)).alias("users"))


def keyword_bursts(spark: SparkSession, tables_dir: str, factor: float = 3.0) -> DataFrame:
    """Days on which submitted searches for a keyword flared up to about ``factor`` times their usual share."""
    search = ops.submitted(read_search_log(spark, tables_dir)).where("keyword is not null")
    return bursts.keyword_bursts(search.select(lowercase_keyword("keyword").alias("keyword"), "log_day"), factor)


def genre_trend_by_platform(spark: SparkSession, tables_dir: str, ranges: Sequence[DayRange] = PERIODS, first: int = 6, second: int = 7) -> DataFrame:
    """Per platform, how many users moved from each June genre to each July genre, and their share.

    The genre is that of a user's most searched dictionary keyword on the platform.
    """
    search = ops.submitted(read_search_log(spark, tables_dir, ranges)).where("user_id is not null and keyword is not null")
    keys = ["platform", "user_id"]
    counts = search.groupBy(*keys, F.month("log_day").alias("month"), "keyword").agg(F.count(F.lit(1)).alias("count"))
    ranked = ops.with_genre(counts, read_dictionary(spark, tables_dir))
    winners = [F.min(F.when(F.col("month") == m, ops.winner_struct())).alias(f"w{m}") for m in (first, second)]
    users = ranked.groupBy(*keys).agg(*winners).where(f"w{first} is not null and w{second} is not null")
    genres = [F.col(f"w{m}.genre").alias(f"category_month{m}") for m in (first, second)]
    moved = users.groupBy("platform", *genres).agg(F.count(F.lit(1)).alias("users"))
    return moved.withColumn("share", F.col("users") / F.sum("users").over(Window.partitionBy("platform")))


# --- The same results as DuckDB statements --------------------------------------------------

SEARCH_REFORMULATIONS_SQL = """
SELECT from_keyword, to_keyword, COUNT(*) AS times, COUNT(DISTINCT user_id) AS users FROM (
  SELECT user_id, keyword AS from_keyword, category, event_time,
         lead(keyword) OVER w AS to_keyword, lead(category) OVER w AS next_category, lead(event_time) OVER w AS next_time
  FROM (SELECT DISTINCT event_id, event_time, user_id, lower(keyword) AS keyword, category
        FROM search_log WHERE user_id <> '' AND keyword <> '')
  WINDOW w AS (PARTITION BY user_id ORDER BY event_time, event_id))
WHERE category = 'quit' AND next_category = 'enter' AND from_keyword <> to_keyword AND next_time - event_time < INTERVAL 30 MINUTE
GROUP BY 1, 2
"""

GENRE_TREND_BY_PLATFORM_SQL = f"""
WITH winners AS (
  SELECT platform, user_id, month, genre FROM (
    SELECT platform, user_id, month, k.category AS genre,
           row_number() OVER (PARTITION BY platform, user_id, month ORDER BY n DESC, keyword, k.category NULLS FIRST) AS r
    FROM (SELECT platform, user_id, month(log_day) AS month, keyword, COUNT(*) AS n
          FROM ({SUBMITTED_SQL}) WHERE user_id IS NOT NULL AND keyword IS NOT NULL GROUP BY ALL)
    JOIN keyword_genre k USING (keyword))
  WHERE r = 1)
SELECT a.platform, a.genre AS category_month6, b.genre AS category_month7, COUNT(*) AS users,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY a.platform) AS share
FROM winners a JOIN winners b ON a.user_id = b.user_id AND a.platform IS NOT DISTINCT FROM b.platform
WHERE a.month = 6 AND b.month = 7 GROUP BY 1, 2, 3
"""

PLAN_GENRE_INTEREST_SQL = f"""
WITH j AS (SELECT user_id, user_plans, d.category AS genre FROM ({SUBMITTED_SQL}) s JOIN keyword_genre d ON s.keyword = d.keyword),
p AS (SELECT user_id, genre, unnest(list_distinct(user_plans)) AS plan FROM j),
a AS (SELECT genre, COUNT(*) / (SELECT COUNT(*) FROM j) AS share FROM j GROUP BY 1),
g AS (SELECT plan, genre, COUNT(*) AS searches, COUNT(DISTINCT user_id) AS users FROM p GROUP BY 1, 2)
SELECT plan, g.genre, searches, users, searches / SUM(searches) OVER (PARTITION BY plan) / share AS interest
FROM g JOIN a ON g.genre IS NOT DISTINCT FROM a.genre
"""
