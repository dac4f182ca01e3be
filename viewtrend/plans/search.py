"""Search-log reports: leaderboards, per-user winners, June-to-July trend and genre shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtrend.functions.dates import DayLike, DayRange, check_range
from viewtrend.functions.text import fold_spaces, lowercase_keyword, nfc
from viewtrend.operators import search as ops
from viewtrend.operators.forecast import hourly_forecast
from viewtrend.operators.joins import join_dimension
from viewtrend.session import Scratch
from viewtrend.sources.tables import read_dictionary, read_search_log

JUNE = ("2022-06-01", "2022-06-14")
JULY = ("2022-07-01", "2022-07-14")
PERIODS: tuple[DayRange, DayRange] = (JUNE, JULY)


def _search(spark: SparkSession, tables_dir: str, ranges: Sequence[DayRange] | None) -> DataFrame:
    return read_search_log(spark, tables_dir, ranges)


def keyword_leaderboard(spark: SparkSession, tables_dir: str, ranges: Sequence[DayRange] = PERIODS) -> DataFrame:
    """Searches per lower-cased keyword and action over the periods, ranked by count."""
    counts = ops.keyword_action_counts(_search(spark, tables_dir, ranges), lower=True)
    return counts.orderBy(*ops.leaderboard_order())


def labelled_leaderboard(spark: SparkSession, tables_dir: str, ranges: Sequence[DayRange] = PERIODS) -> DataFrame:
    """Leaderboard rows with the dictionary genre attached; NULL genre marks a keyword to label."""
    counts = ops.keyword_action_counts(_search(spark, tables_dir, ranges), lower=True)
    return ops.with_genre(counts, read_dictionary(spark, tables_dir), "left").select("keyword", "category", "count", "genre")


def top_n_keywords(spark: SparkSession, tables_dir: str, n: int = 30, ranges: Sequence[DayRange] = PERIODS) -> DataFrame:
    """The first ``n`` leaderboard rows with their position (a top-n sort, no global sort)."""
    counts = ops.keyword_action_counts(_search(spark, tables_dir, ranges), lower=True)
    top = counts.orderBy(*ops.leaderboard_order()).limit(n)
    position = F.row_number().over(Window.orderBy(*ops.leaderboard_order()))
    return top.select(position.alias("position"), "keyword", "category", "count")


def user_keyword_counts(spark: SparkSession, tables_dir: str, ranges: Sequence[DayRange] = PERIODS) -> DataFrame:
    """Submitted searches per verbatim keyword, user and month."""
    search = ops.submitted(_search(spark, tables_dir, ranges))
    return ops.user_month_keyword_counts(search).withColumn("month", F.col("month").cast("int"))


def _ranked(spark: SparkSession, tables_dir: str, ranges: Sequence[DayRange], lower: bool = False) -> DataFrame:
    search = ops.submitted(_search(spark, tables_dir, ranges))
    counts = ops.user_month_keyword_counts(search, lower).where(F.col("keyword").isNotNull())
    return ops.with_genre(counts, read_dictionary(spark, tables_dir))


def user_month_top_keyword(spark: SparkSession, tables_dir: str, ranges: Sequence[DayRange] = PERIODS) -> DataFrame:
    """Each user's most searched dictionary keyword per month, with its genre."""
    top = ops.top_keyword_per_group(_ranked(spark, tables_dir, ranges), ("user_id", "month"))
    return top.select("user_id", F.col("month").cast("int"), "keyword", "genre", "count")


def user_month_top_three_keywords(spark: SparkSession, tables_dir: str, ranges: Sequence[DayRange] = PERIODS) -> DataFrame:
    """Each user's three most searched dictionary keywords per month, ranked 1..3."""
    top = ops.top_k_per_group(_ranked(spark, tables_dir, ranges), ("user_id", "month"), 3)
    return top.select("user_id", F.col("month").cast("int"), F.col("rank").cast("int"), "keyword", "genre", "count")


def search_trend(spark: SparkSession, tables_dir: str, ranges: Sequence[DayRange] = PERIODS, first: int = 6, second: int = 7) -> DataFrame:
    """Per user, the genre of the most searched known keyword in June and July, and the change."""
    search = _search(spark, tables_dir, ranges)
    return ops.search_trend(search, read_dictionary(spark, tables_dir), lower=False, first=first, second=second)


def search_trend_lowercase(spark: SparkSession, tables_dir: str, ranges: Sequence[DayRange] = PERIODS) -> DataFrame:
    """The search trend with keywords lower-cased before counting and matching."""
    search = _search(spark, tables_dir, ranges)
    return ops.search_trend(search, read_dictionary(spark, tables_dir), lower=True)


def genre_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per (June genre, July genre) pair of their top searched keyword."""
    trend = search_trend(spark, tables_dir)
    return trend.groupBy("category_month6", "category_month7").agg(F.count(F.lit(1)).alias("users"))


def trend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose top genre changed or not, and their share of all trend rows."""
    per_type = search_trend(spark, tables_dir).groupBy("Trending_type").agg(F.count(F.lit(1)).alias("users"))
    # At most two rows ('Changed', 'Unchanged'), so a window over all of them is free.
    total = F.sum("users").over(Window.partitionBy())
    return per_type.select("Trending_type", "users", (F.col("users") / total).cast("double").alias("share"))


def genre_search_counts(spark: SparkSession, tables_dir: str, ranges: Sequence[DayRange] = PERIODS) -> DataFrame:
    """Submitted searches and distinct searchers per genre and month."""
    search = ops.submitted(_search(spark, tables_dir, ranges)).where(F.col("keyword").isNotNull())
    joined = ops.with_genre(search.select("keyword", "user_id", F.month("log_day").cast("int").alias("month")), read_dictionary(spark, tables_dir))
    return joined.groupBy("month", "genre").agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("user_id").alias("users")
    )


def user_genre_share(spark: SparkSession, tables_dir: str, ranges: Sequence[DayRange] = PERIODS) -> DataFrame:
    """Per user, the share of their dictionary-matched submitted searches on each genre."""
    search = ops.submitted(_search(spark, tables_dir, ranges)).where(
        F.col("keyword").isNotNull() & F.col("user_id").isNotNull()
    )
    # Count per (user, keyword) first so the join and the shuffle see one row per pair.
    per_keyword = search.groupBy("user_id", "keyword").agg(F.count(F.lit(1)).alias("n"))
    joined = ops.with_genre(per_keyword, read_dictionary(spark, tables_dir))
    per_genre = joined.groupBy("user_id", "genre").agg(F.sum("n").alias("searches"))
    user_total = F.sum("searches").over(Window.partitionBy("user_id"))
    return per_genre.select("user_id", "genre", "searches", (F.col("searches") / user_total).cast("double").alias("share"))


def unknown_keywords(spark: SparkSession, tables_dir: str, ranges: Sequence[DayRange] = PERIODS) -> DataFrame:
    """Submitted keywords with no dictionary entry, with searches, searchers and first/last day."""
    search = ops.submitted(_search(spark, tables_dir, ranges)).where(F.col("keyword").isNotNull())
    unknown = join_dimension(search, ops.known_keywords(read_dictionary(spark, tables_dir)), "keyword", "left_anti")
    return unknown.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_distinct("user_id").alias("users"),
        F.min("log_day").alias("first_day"),
        F.max("log_day").alias("last_day"),
    )


def dictionary_coverage(spark: SparkSession, tables_dir: str, ranges: Sequence[DayRange] = PERIODS) -> DataFrame:
    """Per month, the share of submitted searches whose keyword the dictionary knows."""
    search = ops.submitted(_search(spark, tables_dir, ranges)).where(F.col("keyword").isNotNull())
    known = ops.known_keywords(read_dictionary(spark, tables_dir)).withColumn("_known", F.lit(True))
    flagged = join_dimension(search.select("keyword", "log_day"), known, "keyword", "left")
    return (
        flagged.groupBy(F.month("log_day").cast("int").alias("month"))
        .agg(F.count(F.lit(1)).alias("searches"), F.count("_known").alias("matched"))
        .withColumn("coverage", (F.col("matched") / F.col("searches")).cast("double"))
    )


def rising_keywords(spark: SparkSession, tables_dir: str, first: DayRange = JUNE, second: DayRange = JULY) -> DataFrame:
    """Each keyword's submitted searches in the first period against the second."""
    f, s = check_range(first), check_range(second)
    search = ops.submitted(_search(spark, tables_dir, [f, s])).where(F.col("keyword").isNotNull())
    in_f = F.col("log_day").between(F.lit(f[0]), F.lit(f[1]))
    in_s = F.col("log_day").between(F.lit(s[0]), F.lit(s[1]))
    counts = search.groupBy(lowercase_keyword("keyword").alias("keyword")).agg(
        F.count(F.when(in_f, 1)).alias("first_count"), F.count(F.when(in_s, 1)).alias("second_count")
    )
    change = F.col("second_count") - F.col("first_count")
    return counts.select(
        "keyword",
        "first_count",
        "second_count",
        change.alias("change"),
        F.when(F.col("first_count") != 0, change / F.col("first_count")).cast("double").alias("growth"),
    )


def keyword_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily submitted searches and distinct searchers per lower-cased keyword."""
    search = ops.submitted(_search(spark, tables_dir, None)).where(F.col("keyword").isNotNull())
    return search.groupBy("log_day", lowercase_keyword("keyword").alias("keyword")).agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("user_id").alias("users")
    )


def daily_top_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most searched lower-cased keyword of each day, ties to the smallest keyword."""
    search = ops.submitted(_search(spark, tables_dir, None)).where(F.col("keyword").isNotNull())
    counts = search.groupBy("log_day", lowercase_keyword("keyword").alias("keyword")).agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("log_day").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("keyword"))).alias("_w"), F.sum("n").alias("day_searches")
    )
    return best.select("log_day", F.col("_w.keyword").alias("keyword"), (-F.col("_w.neg")).alias("searches"), "day_searches")


def keyword_action_rates(spark: SparkSession, tables_dir: str, ranges: Sequence[DayRange] = PERIODS) -> DataFrame:
    """Per lower-cased keyword, all searches, submitted ones and the submit rate."""
    search = _search(spark, tables_dir, ranges).where(F.col("keyword").isNotNull())
    counts = search.groupBy(lowercase_keyword("keyword").alias("keyword")).agg(
        F.count(F.lit(1)).alias("searches"), F.count(F.when(F.col("category") == ops.SUBMIT, 1)).alias("entered")
    )
    return counts.withColumn("enter_rate", (F.col("entered") / F.col("searches")).cast("double"))


def searches_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct search events and searchers by wall-clock hour of event_time and platform."""
    events = _search(spark, tables_dir, None).dropDuplicates(["event_id"])
    return events.groupBy(F.hour("event_time").cast("int").alias("hour"), "platform").agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("user_id").alias("users")
    )


def search_load_forecast(spark: SparkSession, tables_dir: str, first_day: DayLike = "2022-07-25") -> DataFrame:
    """Searches expected in each hour of the week that begins at ``first_day``, from the folders before it."""
    first, _ = check_range((first_day, first_day))
    search = _search(spark, tables_dir, None).where(F.col("log_day") < F.lit(first))
    since = search.agg(F.min("log_day")).first()[0] or first
    found = hourly_forecast(search, "event_id", "event_time", since, first)
    return found.select("hour_start", F.col("expected").alias("searches_forecast"))


def heavy_users(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` accounts with the most search rows and their share of all rows."""
    search = _search(spark, tables_dir, None)
    total = search.select(F.count(F.lit(1))).scalar()
    per_user = search.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("searches"))
    order = (F.col("searches").desc(), F.col("user_id").asc())
    top = per_user.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"),
        "user_id",
        "searches",
        (F.col("searches") / total).cast("double").alias("share"),
    )


def new_keywords_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keywords submitted for the first time in the log, per day of first appearance.

    A lower-cased keyword is new on the first log_day it is submitted; ``searches`` counts its
    submitted searches that day.  New titles show up here before they climb the leaderboard.
    """
    search = ops.submitted(_search(spark, tables_dir, None)).where(F.col("keyword").isNotNull())
    per_day = search.groupBy("log_day", lowercase_keyword("keyword").alias("keyword")).agg(F.count(F.lit(1)).alias("searches"))
    first = per_day.groupBy("keyword").agg(F.min(F.struct("log_day", "searches")).alias("_f"))
    return first.select(F.col("_f.log_day").alias("log_day"), "keyword", F.col("_f.searches").alias("searches"))


def platform_top_keywords(spark: SparkSession, tables_dir: str, k: int = 10, ranges: Sequence[DayRange] = PERIODS) -> DataFrame:
    """The ``k`` most submitted lower-cased keywords per platform (NULL platform included), ranked.

    Ties go to the smaller keyword.  Counting happens before ranking, so each platform's window
    sees one row per keyword.
    """
    search = ops.submitted(_search(spark, tables_dir, ranges)).where(F.col("keyword").isNotNull())
    counts = search.groupBy("platform", lowercase_keyword("keyword").alias("keyword")).agg(F.count(F.lit(1)).alias("searches"))
    order = Window.partitionBy("platform").orderBy(F.col("searches").desc(), F.col("keyword").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("platform", F.col("rank").cast("int"), "keyword", "searches")


def keyword_variant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keywords grouped by normal form (NFC, lower case, folded spaces) with variants and searches.

    Raw keywords are counted first; the Python normaliser then runs once per distinct raw
    keyword, never per search row.
    """
    raw = _search(spark, tables_dir, None).where(F.col("keyword").isNotNull()).groupBy("keyword").agg(
        F.count(F.lit(1)).alias("n")
    )
    normal = fold_spaces(lowercase_keyword(nfc(F.col("keyword"))))
    return raw.groupBy(normal.alias("normal_keyword")).agg(
        F.count(F.lit(1)).alias("variants"), F.sum("n").alias("searches")
    )


def approx_distinct_users_per_keyword(spark: SparkSession, tables_dir: str, ranges: Sequence[DayRange] = PERIODS, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct searchers per lower-cased submitted keyword (HyperLogLog++)."""
    search = ops.submitted(_search(spark, tables_dir, ranges)).where(F.col("keyword").isNotNull())
    return search.groupBy(lowercase_keyword("keyword").alias("keyword")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate")
    )


def approx_heavy_keywords(spark: SparkSession, tables_dir: str, ranges: Sequence[DayRange] = PERIODS, share: float = 0.01) -> DataFrame:
    """Keywords with at least ``share`` of all submitted searches, with their counts.

    Counted in one scan with partial aggregation, so the only state shuffled is one counter
    per distinct keyword and task.  The counts are saved, so the total and the filter
    read them instead of scanning the log again.
    """
    search = ops.submitted(_search(spark, tables_dir, ranges)).where(F.col("keyword").isNotNull())
    counts = search.groupBy(lowercase_keyword("keyword").alias("keyword")).agg(F.count(F.lit(1)).alias("n"))
    counts = Scratch(spark, "heavy-keywords").save(counts, "counts")
    total = counts.select(F.sum("n")).scalar()
    return counts.where(F.col("n") >= total * share).select("keyword", F.col("n").cast("double").alias("searches_estimate"))


def dictionary_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dictionary verbatim, flagging keywords listed twice and keywords without a genre."""
    return flag_dictionary(read_dictionary(spark, tables_dir))


def flag_dictionary(dictionary: DataFrame) -> DataFrame:
    """Add repeated_keyword (same exact keyword in several rows) and unlabelled (NULL genre)."""
    repeats = F.count(F.lit(1)).over(Window.partitionBy("keyword"))
    return dictionary.select(
        "No", "keyword", "category", (repeats > 1).alias("repeated_keyword"), F.col("category").isNull().alias("unlabelled")
    )


# --- DuckDB statements of the same results, over views named after the tables -------------

PERIOD_FILTER = (
    "(log_day BETWEEN DATE '2022-06-01' AND DATE '2022-06-14' OR log_day BETWEEN DATE '2022-07-01' AND DATE '2022-07-14')"
)

KEYWORD_LEADERBOARD_SQL = f"""
SELECT lower(keyword) AS keyword, category, COUNT(keyword) AS count
FROM search_log WHERE {PERIOD_FILTER}
GROUP BY 1, 2
ORDER BY count DESC, keyword ASC NULLS FIRST, category ASC NULLS FIRST
"""

LABELLED_LEADERBOARD_SQL = f"""
SELECT l.keyword, l.category, l.count, d.category AS genre
FROM (SELECT lower(keyword) AS keyword, category, COUNT(keyword) AS count
      FROM search_log WHERE {PERIOD_FILTER} GROUP BY 1, 2) l
LEFT JOIN keyword_genre d ON l.keyword = d.keyword
"""

TOP_N_KEYWORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, keyword ASC NULLS FIRST, category ASC NULLS FIRST) AS INT) AS position,
       keyword, category, count
FROM (SELECT lower(keyword) AS keyword, category, COUNT(keyword) AS count
      FROM search_log WHERE {PERIOD_FILTER} GROUP BY 1, 2)
ORDER BY position LIMIT 30
"""

SUBMITTED_SQL = f"SELECT * FROM search_log WHERE {PERIOD_FILTER} AND category = 'enter'"

USER_KEYWORD_COUNTS_SQL = f"""
SELECT keyword, user_id, CAST(month(log_day) AS INT) AS month, COUNT(keyword) AS count
FROM ({SUBMITTED_SQL}) GROUP BY 1, 2, 3
"""


def ranked_sql(keyword_expr: str = "keyword") -> str:
    """DuckDB: per (user, month, keyword) counts joined to the dictionary, with winner order."""
    return f"""
    SELECT c.user_id, c.month, c.keyword, d.category AS genre, c.count,
           row_number() OVER (PARTITION BY c.user_id, c.month
                              ORDER BY c.count DESC, c.keyword ASC NULLS FIRST, d.category ASC NULLS FIRST) AS rank
    FROM (SELECT user_id, CAST(month(log_day) AS INT) AS month, {keyword_expr} AS keyword, COUNT(keyword) AS count
          FROM ({SUBMITTED_SQL}) WHERE keyword IS NOT NULL GROUP BY 1, 2, 3) c
    JOIN keyword_genre d ON c.keyword = d.keyword
    """


USER_MONTH_TOP_KEYWORD_SQL = f"SELECT user_id, month, keyword, genre, count FROM ({ranked_sql()}) WHERE rank = 1"

USER_MONTH_TOP_THREE_KEYWORDS_SQL = f"""
SELECT user_id, month, CAST(rank AS INT) AS rank, keyword, genre, count FROM ({ranked_sql()}) WHERE rank <= 3
"""


def search_trend_sql(keyword_expr: str = "keyword") -> str:
    return f"""
    WITH w AS (SELECT * FROM ({ranked_sql(keyword_expr)}) WHERE rank = 1 AND user_id IS NOT NULL)
    SELECT a.user_id, a.keyword AS most_search_month6, a.genre AS category_month6,
           b.keyword AS most_search_month7, b.genre AS category_month7,
           CASE WHEN a.genre = b.genre THEN 'Unchanged' ELSE 'Changed' END AS Trending_type,
           CASE WHEN a.genre = b.genre THEN 'Unchanged' ELSE a.genre || '-' || b.genre END AS Previous
    FROM w a JOIN w b ON a.user_id = b.user_id AND a.month = 6 AND b.month = 7
    """


SEARCH_TREND_SQL = search_trend_sql()
SEARCH_TREND_LOWERCASE_SQL = search_trend_sql("lower(keyword)")

GENRE_TRANSITION_COUNTS_SQL = f"""
SELECT category_month6, category_month7, COUNT(*) AS users FROM ({SEARCH_TREND_SQL}) GROUP BY 1, 2
"""

TREND_SUMMARY_SQL = f"""
SELECT Trending_type, COUNT(*) AS users, CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER () AS share
FROM ({SEARCH_TREND_SQL}) GROUP BY 1
"""

GENRE_SEARCH_COUNTS_SQL = f"""
SELECT CAST(month(s.log_day) AS INT) AS month, d.category AS genre, COUNT(*) AS searches,
       COUNT(DISTINCT s.user_id) AS users
FROM ({SUBMITTED_SQL}) s JOIN keyword_genre d ON s.keyword = d.keyword
GROUP BY 1, 2
"""

USER_GENRE_SHARE_SQL = f"""
SELECT user_id, genre, searches, CAST(searches AS DOUBLE) / SUM(searches) OVER (PARTITION BY user_id) AS share
FROM (SELECT s.user_id, d.category AS genre, COUNT(*) AS searches
      FROM ({SUBMITTED_SQL}) s JOIN keyword_genre d ON s.keyword = d.keyword
      WHERE s.user_id IS NOT NULL GROUP BY 1, 2)
"""

UNKNOWN_KEYWORDS_SQL = f"""
SELECT keyword, COUNT(*) AS searches, COUNT(DISTINCT user_id) AS users, MIN(log_day) AS first_day,
       MAX(log_day) AS last_day
FROM ({SUBMITTED_SQL}) s
WHERE keyword IS NOT NULL AND NOT EXISTS (SELECT 1 FROM keyword_genre d WHERE d.keyword = s.keyword)
GROUP BY 1
"""

DICTIONARY_COVERAGE_SQL = f"""
SELECT CAST(month(log_day) AS INT) AS month, COUNT(*) AS searches,
       COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM keyword_genre d WHERE d.keyword = s.keyword)) AS matched,
       CAST(COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM keyword_genre d WHERE d.keyword = s.keyword)) AS DOUBLE)
         / COUNT(*) AS coverage
FROM ({SUBMITTED_SQL}) s WHERE keyword IS NOT NULL GROUP BY 1
"""

RISING_KEYWORDS_SQL = """
SELECT keyword, first_count, second_count, second_count - first_count AS change,
       CASE WHEN first_count <> 0 THEN CAST(second_count - first_count AS DOUBLE) / first_count END AS growth
FROM (SELECT lower(keyword) AS keyword,
             COUNT(*) FILTER (WHERE log_day BETWEEN DATE '2022-06-01' AND DATE '2022-06-14') AS first_count,
             COUNT(*) FILTER (WHERE log_day BETWEEN DATE '2022-07-01' AND DATE '2022-07-14') AS second_count
      FROM search_log
      WHERE category = 'enter' AND keyword IS NOT NULL
        AND (log_day BETWEEN DATE '2022-06-01' AND DATE '2022-06-14' OR log_day BETWEEN DATE '2022-07-01' AND DATE '2022-07-14')
      GROUP BY 1)
"""

KEYWORD_COUNTS_BY_DAY_SQL = """
SELECT log_day, lower(keyword) AS keyword, COUNT(*) AS searches, COUNT(DISTINCT user_id) AS users
FROM search_log WHERE category = 'enter' AND keyword IS NOT NULL GROUP BY 1, 2
"""

DAILY_TOP_KEYWORD_SQL = """
SELECT log_day, keyword, searches, day_searches FROM (
  SELECT log_day, keyword, n AS searches, SUM(n) OVER (PARTITION BY log_day) AS day_searches,
         row_number() OVER (PARTITION BY log_day ORDER BY n DESC, keyword) AS r
  FROM (SELECT log_day, lower(keyword) AS keyword, COUNT(*) AS n
        FROM search_log WHERE category = 'enter' AND keyword IS NOT NULL GROUP BY 1, 2))
WHERE r = 1
"""

KEYWORD_ACTION_RATES_SQL = f"""
SELECT keyword, searches, entered, CAST(entered AS DOUBLE) / searches AS enter_rate
FROM (SELECT lower(keyword) AS keyword, COUNT(*) AS searches, COUNT(*) FILTER (WHERE category = 'enter') AS entered
      FROM search_log WHERE {PERIOD_FILTER} AND keyword IS NOT NULL GROUP BY 1)
"""

SEARCHES_BY_HOUR_SQL = """
SELECT CAST(hour(event_time) AS INT) AS hour, platform, COUNT(DISTINCT event_id) AS searches,
       COUNT(DISTINCT user_id) AS users
FROM search_log GROUP BY 1, 2
"""

HEAVY_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY searches DESC, user_id) AS INT) AS position, user_id, searches,
       CAST(searches AS DOUBLE) / (SELECT COUNT(*) FROM search_log) AS share
FROM (SELECT user_id, COUNT(*) AS searches FROM search_log WHERE user_id IS NOT NULL GROUP BY 1)
ORDER BY position LIMIT 20
"""

KEYWORD_VARIANT_GROUPS_SQL = r"""
SELECT regexp_replace(regexp_replace(lower(nfc_normalize(keyword)), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')
         AS normal_keyword,
       COUNT(DISTINCT keyword) AS variants, COUNT(*) AS searches
FROM search_log WHERE keyword IS NOT NULL GROUP BY 1
"""

APPROX_DISTINCT_USERS_EXACT_SQL = f"""
SELECT lower(keyword) AS keyword, CAST(COUNT(DISTINCT user_id) AS DOUBLE) AS users_estimate
FROM ({SUBMITTED_SQL}) WHERE keyword IS NOT NULL GROUP BY 1
"""

APPROX_HEAVY_KEYWORDS_EXACT_SQL = f"""
SELECT keyword, CAST(n AS DOUBLE) AS searches_estimate
FROM (SELECT lower(keyword) AS keyword, COUNT(*) AS n FROM ({SUBMITTED_SQL}) WHERE keyword IS NOT NULL GROUP BY 1)
WHERE n >= 0.01 * (SELECT COUNT(*) FROM ({SUBMITTED_SQL}) WHERE keyword IS NOT NULL)
"""

DICTIONARY_LOAD_SQL = """
SELECT No, keyword, category, COUNT(*) OVER (PARTITION BY keyword) > 1 AS repeated_keyword,
       category IS NULL AS unlabelled
FROM keyword_genre
"""

NEW_KEYWORDS_BY_DAY_SQL = """
SELECT log_day, keyword, searches FROM (
  SELECT log_day, keyword, searches, row_number() OVER (PARTITION BY keyword ORDER BY log_day) AS r
  FROM (SELECT log_day, lower(keyword) AS keyword, COUNT(*) AS searches
        FROM search_log WHERE category = 'enter' AND keyword IS NOT NULL GROUP BY 1, 2))
WHERE r = 1
"""

PLATFORM_TOP_KEYWORDS_SQL = f"""
SELECT platform, CAST(r AS INT) AS rank, keyword, searches FROM (
  SELECT platform, keyword, searches, row_number() OVER (PARTITION BY platform ORDER BY searches DESC, keyword) AS r
  FROM (SELECT platform, lower(keyword) AS keyword, COUNT(*) AS searches
        FROM ({SUBMITTED_SQL}) WHERE keyword IS NOT NULL GROUP BY 1, 2))
WHERE r <= 10
"""
