"""Viewing-log reports: classified records, daily seconds, per-contract profiles and audits."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtrend.functions.content import ALL_CODES, is_mapped_code
from viewtrend.functions.dates import DayLike, DayRange, check_range, month_start
from viewtrend.functions.labels import activity_tier, change_flag, transition_label
from viewtrend.functions.sql import lit
from viewtrend.operators import viewing as ops
from viewtrend.operators.active import active_contracts, store_daily_summaries, trailing_ranges
from viewtrend.operators.churn import churn_scores
from viewtrend.operators.segments import segment
from viewtrend.session import work_dir
from viewtrend.sources.tables import lift_envelope, read_watch_log

APRIL = ("2022-04-01", "2022-04-30")

# Three weeks and two days of viewing, to tell who will watch in the week after.
HISTORY = ("2022-04-01", "2022-04-23")


def _views(spark: SparkSession, tables_dir: str, start: DayLike, end: DayLike) -> tuple[DataFrame, dt.date, int]:
    s, e = check_range((start, end))
    return ops.usable_views(read_watch_log(spark, tables_dir, [(s, e)])), s, (e - s).days + 1


def classified_views(spark: SparkSession, tables_dir: str, start: DayLike = APRIL[0], end: DayLike = APRIL[1]) -> DataFrame:
    """Viewing records of a day range labelled with their content type; unusable records removed."""
    views, _, _ = _views(spark, tables_dir, start, end)
    return views.select("Contract", "log_day", "Type", "TotalDuration")


def daily_duration(spark: SparkSession, tables_dir: str, start: DayLike = APRIL[0], end: DayLike = APRIL[1]) -> DataFrame:
    """Seconds watched per contract, content type and day."""
    views, _, _ = _views(spark, tables_dir, start, end)
    return ops.daily_duration(views).select("Contract", "Type", "log_day", "TotalDuration")


def pivot_duration(spark: SparkSession, tables_dir: str, start: DayLike = APRIL[0], end: DayLike = APRIL[1]) -> DataFrame:
    """One row per contract, one zero-filled seconds column per content type (always all five)."""
    views, _, _ = _views(spark, tables_dir, start, end)
    return ops.profile_totals(views).select("Contract", *ops.TYPE_COLUMNS)


def activity_count(spark: SparkSession, tables_dir: str, start: DayLike = APRIL[0], end: DayLike = APRIL[1]) -> DataFrame:
    """Distinct (content type, day) pairs per contract and the activity tier they give."""
    views, s, n = _views(spark, tables_dir, start, end)
    counts = ops.profile_totals(views, ("Contract",), F.datediff(F.col("log_day"), F.lit(s)), n)
    return counts.select("Contract", "Log_count", activity_tier("Log_count").alias("customer_activeness"))


def dominant_content_type(spark: SparkSession, tables_dir: str, start: DayLike = APRIL[0], end: DayLike = APRIL[1]) -> DataFrame:
    """Per contract, the content type with the most seconds (ties by fixed priority) and that amount."""
    views, _, _ = _views(spark, tables_dir, start, end)
    totals = ops.profile_totals(views)
    return totals.select(
        "Contract",
        ops.favourite_type().alias("most_watch"),
        F.greatest(*[F.col(c) for c in ops.TYPE_COLUMNS]).alias("max_duration"),
    )


def content_taste(spark: SparkSession, tables_dir: str, start: DayLike = APRIL[0], end: DayLike = APRIL[1]) -> DataFrame:
    """Per contract, the hyphen-joined set of content types with non-zero seconds."""
    views, _, _ = _views(spark, tables_dir, start, end)
    return ops.profile_totals(views).select("Contract", ops.taste_label().alias("customer_taste"))


def viewing_profile(spark: SparkSession, tables_dir: str, start: DayLike = APRIL[0], end: DayLike = APRIL[1]) -> DataFrame:
    """Per-contract profile: seconds per type, favourite type, taste set, activity count and tier."""
    views, s, n = _views(spark, tables_dir, start, end)
    return ops.viewing_profile(views, s, n)


def monthly_viewing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The viewing profile computed separately for every calendar month of the whole log."""
    views = ops.usable_views(read_watch_log(spark, tables_dir))
    keyed = views.withColumn("month_start", month_start("log_day"))
    day_index = F.dayofmonth("log_day") - 1
    totals = ops.profile_totals(keyed, ("month_start", "Contract"), day_index, 31)
    return ops.label_profile(totals, ("month_start", "Contract"))


def viewing_interest_change(
    spark: SparkSession,
    tables_dir: str,
    first: tuple[DayLike, DayLike] = ("2022-04-01", "2022-04-15"),
    second: tuple[DayLike, DayLike] = ("2022-04-16", "2022-04-30"),
) -> DataFrame:
    """Per contract, whether its favourite content type changed between two periods."""
    f, s = check_range(first), check_range(second)
    views = ops.usable_views(read_watch_log(spark, tables_dir, [f, s]))
    in_first = f"log_day BETWEEN {lit(f[0])} AND {lit(f[1])}"
    in_second = f"log_day BETWEEN {lit(s[0])} AND {lit(s[1])}"
    agg = views.groupBy("Contract").agg(
        *ops.type_total_columns(in_first, "_1"),
        *ops.type_total_columns(in_second, "_2"),
        F.expr(f"max({in_first})").alias("_in_1"),
        F.expr(f"max({in_second})").alias("_in_2"),
    )
    favourites = agg.where(F.col("_in_1") & F.col("_in_2")).select(
        "Contract", ops.favourite_type("_1").alias("most_watch_first"), ops.favourite_type("_2").alias("most_watch_second")
    )
    return favourites.select(
        "*",
        change_flag("most_watch_first", "most_watch_second").alias("Trending_type"),
        transition_label("most_watch_first", "most_watch_second").alias("Previous"),
    )


def unmapped_app_codes(spark: SparkSession, tables_dir: str, start: DayLike = APRIL[0], end: DayLike = APRIL[1]) -> DataFrame:
    """Audit of viewing records whose app code is outside the code map, per code."""
    s, e = check_range((start, end))
    lifted = lift_envelope(read_watch_log(spark, tables_dir, [(s, e)]))
    return (
        lifted.where(~is_mapped_code("AppName"))
        .groupBy("AppName")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("Contract").alias("contracts"),
            F.sum("TotalDuration").alias("total_duration"),
        )
    )


def content_type_daily_totals(spark: SparkSession, tables_dir: str, start: DayLike = APRIL[0], end: DayLike = APRIL[1]) -> DataFrame:
    """Service-wide seconds, records and distinct contracts per content type and day."""
    views, _, _ = _views(spark, tables_dir, start, end)
    return views.groupBy("log_day", "Type").agg(
        F.sum("TotalDuration").alias("total_duration"),
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("Contract").alias("contracts"),
    )


def taste_combination_counts(spark: SparkSession, tables_dir: str, start: DayLike = APRIL[0], end: DayLike = APRIL[1]) -> DataFrame:
    """How many contracts share each combination of watched content types."""
    return content_taste(spark, tables_dir, start, end).groupBy("customer_taste").agg(F.count(F.lit(1)).alias("contracts"))


def activeness_by_most_watch(spark: SparkSession, tables_dir: str, start: DayLike = APRIL[0], end: DayLike = APRIL[1]) -> DataFrame:
    """Contracts and seconds per (favourite content type, activity tier)."""
    profile = viewing_profile(spark, tables_dir, start, end)
    all_seconds = sum((F.col(c) for c in ops.TYPE_COLUMNS), F.lit(0).cast("bigint"))
    return profile.groupBy("most_watch", "customer_activeness").agg(
        F.count(F.lit(1)).alias("contracts"), F.sum(all_seconds).alias("total_duration")
    )


def approx_duration_quantiles(
    spark: SparkSession, tables_dir: str, start: DayLike = APRIL[0], end: DayLike = APRIL[1], accuracy: int = 10_000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of record seconds per content type.

    ``percentile_approx`` keeps a mergeable quantile summary per group (rank error about
    1/accuracy of n), so the work is one scan with partial aggregation.
    """
    views, _, _ = _views(spark, tables_dir, start, end)
    q = F.percentile_approx("TotalDuration", [0.5, 0.9, 0.99], accuracy)
    return (
        views.where(F.col("TotalDuration").isNotNull())
        .groupBy("Type")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("Type", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def approx_daily_active_contracts(spark: SparkSession, tables_dir: str, rsd: float = 0.0125) -> DataFrame:
    """Approximate distinct contracts with any viewing record per day (HyperLogLog++ sketches)."""
    lifted = lift_envelope(read_watch_log(spark, tables_dir))
    return (
        lifted.where(F.col("Contract").isNotNull())
        .groupBy("log_day")
        .agg(F.approx_count_distinct("Contract", rsd).cast("double").alias("contracts_estimate"))
    )


def contract_devices(spark: SparkSession, tables_dir: str, start: DayLike = APRIL[0], end: DayLike = APRIL[1]) -> DataFrame:
    """Per contract: distinct devices (MAC addresses) with usable viewing, records and seconds.

    Many devices on one contract point at shared, showroom or reseller contracts.  Usable
    records as in the profile (mapped code, real contract); NULL MACs are not devices.
    """
    s, e = check_range((start, end))
    lifted = lift_envelope(read_watch_log(spark, tables_dir, [(s, e)]))
    usable = lifted.where(is_mapped_code("AppName") & F.col("Contract").isNotNull() & (F.col("Contract") != "0"))
    return usable.groupBy("Contract").agg(
        F.count_distinct("Mac").alias("devices"),
        F.count(F.lit(1)).alias("records"),
        F.sum("TotalDuration").alias("total_duration"),
    )


def active_contracts_by_range(spark: SparkSession, tables_dir: str, ranges: Sequence[DayRange] | None = None) -> DataFrame:
    """Approximate active contracts of day ranges; by default the 1, 7 and 30 days up to each day of the log."""
    watch, path = read_watch_log(spark, tables_dir), work_dir(spark, "daily_contracts")
    days = [r.log_day for r in watch.select("log_day").distinct().collect()]
    store_daily_summaries(watch, path, days)
    return active_contracts(spark, path, trailing_ranges(days, (1, 7, 30)) if ranges is None else ranges)


def viewer_segments(spark: SparkSession, tables_dir: str, start: DayLike = APRIL[0], end: DayLike = APRIL[1], k: int = 5) -> DataFrame:
    """Contracts in ``k`` segments by the share of each content type in their seconds."""
    views, _, _ = _views(spark, tables_dir, start, end)
    return segment(ops.profile_totals(views.where("TotalDuration > 0")), list(ops.TYPE_COLUMNS), k)


def viewing_churn_scores(
    spark: SparkSession, tables_dir: str, start: DayLike = HISTORY[0], end: DayLike = HISTORY[1], horizon: int = 7
) -> DataFrame:
    """Per contract that watched in the history, how likely it is not to watch in the days after it."""
    s, e = check_range((start, end))
    return churn_scores(ops.usable_views(read_watch_log(spark, tables_dir, [(s, e)])), s, e, horizon)


def monthly_contract_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar month: contracts with usable viewing, how many of them watch again the next
    month, and how many did not watch the month before.

    Months are those present in the whole log; the last month's ``retained`` and the first
    month's ``new_contracts`` describe months outside the log and are NULL.  One scan: each
    contract's set of active months (at most the months of the log, however busy the
    contract) is gathered once, and every month is then checked against its neighbours.
    """
    views = ops.usable_views(read_watch_log(spark, tables_dir))
    months = views.groupBy("Contract").agg(F.collect_set(month_start("log_day")).alias("_months"))
    per_contract_month = months.select(F.explode("_months").alias("month_start"), "_months").select(
        "month_start",
        F.array_contains("_months", F.add_months("month_start", 1)).alias("_next"),
        F.array_contains("_months", F.add_months("month_start", -1)).alias("_prev"),
    )
    per_month = per_contract_month.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("active_contracts"),
        F.count(F.when(F.col("_next"), 1)).alias("retained"),
        F.count(F.when(~F.col("_prev"), 1)).alias("new_contracts"),
    )
    # One row per month, so a window over all rows is bounded by the span of the log.
    every_month = Window.partitionBy()
    first, last = F.min("month_start").over(every_month), F.max("month_start").over(every_month)
    return per_month.select(
        "month_start",
        "active_contracts",
        F.when(F.col("month_start") != last, F.col("retained")).alias("retained"),
        F.when(F.col("month_start") != first, F.col("new_contracts")).alias("new_contracts"),
    )


# --- DuckDB statements of the same results, over views named after the tables -------------


def usable_views_sql(day_filter: str) -> str:
    """DuckDB: usable viewing records (Contract, log_day, Type, TotalDuration) under ``day_filter``."""
    return f"""
    SELECT * FROM (
      SELECT _source.Contract AS Contract, log_day,
             CASE WHEN _source.AppName IN ('CHANNEL', 'DSHD', 'KPLUS', 'KPlus') THEN 'Television'
                  WHEN _source.AppName IN ('VOD', 'FIMS_RES', 'BHD_RES', 'VOD_RES', 'FIMS', 'BHD', 'DANET')
                       THEN 'Feature film'
                  WHEN _source.AppName = 'RELAX' THEN 'Entertainment'
                  WHEN _source.AppName = 'CHILD' THEN 'Kid'
                  WHEN _source.AppName = 'SPORT' THEN 'Sport' END AS Type,
             _source.TotalDuration AS TotalDuration
      FROM watch_log
      WHERE _source IS NOT NULL AND ({day_filter})
    ) WHERE Type IS NOT NULL AND Contract <> '0'
    """


APRIL_FILTER = "log_day BETWEEN DATE '2022-04-01' AND DATE '2022-04-30'"

TYPE_TOTALS_SQL = """
    CAST(COALESCE(SUM(TotalDuration) FILTER (WHERE Type = 'Entertainment'), 0) AS BIGINT) AS Entertainment,
    CAST(COALESCE(SUM(TotalDuration) FILTER (WHERE Type = 'Feature film'), 0) AS BIGINT) AS Feature_film,
    CAST(COALESCE(SUM(TotalDuration) FILTER (WHERE Type = 'Kid'), 0) AS BIGINT) AS Kid,
    CAST(COALESCE(SUM(TotalDuration) FILTER (WHERE Type = 'Sport'), 0) AS BIGINT) AS Sport,
    CAST(COALESCE(SUM(TotalDuration) FILTER (WHERE Type = 'Television'), 0) AS BIGINT) AS Television
"""

MOST_WATCH_SQL = """
    CASE greatest(Television, Feature_film, Entertainment, Kid, Sport)
         WHEN Television THEN 'Television' WHEN Feature_film THEN 'Feature film'
         WHEN Entertainment THEN 'Entertainment' WHEN Kid THEN 'Kid' ELSE 'Sport' END
"""

TASTE_SQL = """
    concat_ws('-', CASE WHEN Entertainment <> 0 THEN 'Entertainment' END,
                   CASE WHEN Feature_film <> 0 THEN 'Feature film' END,
                   CASE WHEN Kid <> 0 THEN 'Kid' END,
                   CASE WHEN Sport <> 0 THEN 'Sport' END,
                   CASE WHEN Television <> 0 THEN 'Television' END)
"""

CLASSIFIED_VIEWS_SQL = f"SELECT Contract, log_day, Type, TotalDuration FROM ({usable_views_sql(APRIL_FILTER)})"

DAILY_DURATION_SQL = f"""
SELECT Contract, Type, log_day, CAST(SUM(TotalDuration) AS BIGINT) AS TotalDuration
FROM ({usable_views_sql(APRIL_FILTER)}) GROUP BY Contract, Type, log_day
"""

PIVOT_DURATION_SQL = f"""
SELECT Contract, {TYPE_TOTALS_SQL} FROM ({usable_views_sql(APRIL_FILTER)}) GROUP BY Contract
"""

ACTIVITY_COUNT_SQL = f"""
SELECT Contract, n AS Log_count, CASE WHEN n > 4 THEN 'high' ELSE 'low' END AS customer_activeness
FROM (SELECT Contract, CAST(COUNT(DISTINCT (Type, log_day)) AS BIGINT) AS n
      FROM ({usable_views_sql(APRIL_FILTER)}) GROUP BY Contract)
"""

DOMINANT_CONTENT_TYPE_SQL = f"""
SELECT Contract, {MOST_WATCH_SQL} AS most_watch,
       greatest(Television, Feature_film, Entertainment, Kid, Sport) AS max_duration
FROM ({PIVOT_DURATION_SQL})
"""

CONTENT_TASTE_SQL = f"SELECT Contract, {TASTE_SQL} AS customer_taste FROM ({PIVOT_DURATION_SQL})"


def viewing_profile_sql(day_filter: str = APRIL_FILTER) -> str:
    return f"""
    SELECT Contract, Entertainment, Feature_film, Kid, Sport, Television,
           {MOST_WATCH_SQL} AS most_watch, {TASTE_SQL} AS customer_taste, Log_count,
           CASE WHEN Log_count > 4 THEN 'high' ELSE 'low' END AS customer_activeness
    FROM (SELECT Contract, {TYPE_TOTALS_SQL}, CAST(COUNT(DISTINCT (Type, log_day)) AS BIGINT) AS Log_count
          FROM ({usable_views_sql(day_filter)}) GROUP BY Contract)
    """


VIEWING_PROFILE_SQL = viewing_profile_sql()

MONTHLY_VIEWING_PROFILE_SQL = f"""
SELECT month_start, Contract, Entertainment, Feature_film, Kid, Sport, Television,
       {MOST_WATCH_SQL} AS most_watch, {TASTE_SQL} AS customer_taste, Log_count,
       CASE WHEN Log_count > 4 THEN 'high' ELSE 'low' END AS customer_activeness
FROM (SELECT CAST(date_trunc('month', log_day) AS DATE) AS month_start, Contract, {TYPE_TOTALS_SQL},
             CAST(COUNT(DISTINCT (Type, log_day)) AS BIGINT) AS Log_count
      FROM ({usable_views_sql("TRUE")}) GROUP BY 1, 2)
"""

VIEWING_INTEREST_CHANGE_SQL = f"""
WITH v AS ({usable_views_sql("log_day BETWEEN DATE '2022-04-01' AND DATE '2022-04-30'")}),
p AS (
  SELECT CASE WHEN log_day <= DATE '2022-04-15' THEN 1 ELSE 2 END AS period, * FROM v
),
t AS (SELECT period, Contract, {TYPE_TOTALS_SQL} FROM p GROUP BY period, Contract),
w AS (SELECT period, Contract, {MOST_WATCH_SQL} AS most_watch FROM t)
SELECT a.Contract, a.most_watch AS most_watch_first, b.most_watch AS most_watch_second,
       CASE WHEN a.most_watch = b.most_watch THEN 'Unchanged' ELSE 'Changed' END AS Trending_type,
       CASE WHEN a.most_watch = b.most_watch THEN 'Unchanged' ELSE a.most_watch || '-' || b.most_watch END AS Previous
FROM w a JOIN w b ON a.Contract = b.Contract AND a.period = 1 AND b.period = 2
"""

UNMAPPED_APP_CODES_SQL = f"""
SELECT _source.AppName AS AppName, COUNT(*) AS rows, COUNT(DISTINCT _source.Contract) AS contracts,
       CAST(SUM(_source.TotalDuration) AS BIGINT) AS total_duration
FROM watch_log
WHERE _source IS NOT NULL AND {APRIL_FILTER}
  AND (_source.AppName IS NULL OR _source.AppName NOT IN ({", ".join(repr(c) for c in ALL_CODES)}))
GROUP BY 1
"""

CONTENT_TYPE_DAILY_TOTALS_SQL = f"""
SELECT log_day, Type, CAST(SUM(TotalDuration) AS BIGINT) AS total_duration, COUNT(*) AS records,
       COUNT(DISTINCT Contract) AS contracts
FROM ({usable_views_sql(APRIL_FILTER)}) GROUP BY log_day, Type
"""

TASTE_COMBINATION_COUNTS_SQL = f"""
SELECT customer_taste, COUNT(*) AS contracts FROM ({CONTENT_TASTE_SQL}) GROUP BY customer_taste
"""

ACTIVENESS_BY_MOST_WATCH_SQL = f"""
SELECT most_watch, customer_activeness, COUNT(*) AS contracts,
       CAST(SUM(Entertainment + Feature_film + Kid + Sport + Television) AS BIGINT) AS total_duration
FROM ({VIEWING_PROFILE_SQL}) GROUP BY 1, 2
"""

MONTHLY_CONTRACT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT Contract, CAST(date_trunc('month', log_day) AS DATE) AS m FROM ({usable_views_sql("TRUE")})),
s AS (
  SELECT a.m AS month_start, COUNT(*) AS active_contracts,
         COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM a b WHERE b.Contract = a.Contract AND b.m = a.m + INTERVAL 1 MONTH))
           AS retained,
         COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM a b WHERE b.Contract = a.Contract AND b.m = a.m - INTERVAL 1 MONTH))
           AS new_contracts
  FROM a GROUP BY 1)
SELECT month_start, active_contracts,
       CASE WHEN month_start <> (SELECT max(month_start) FROM s) THEN retained END AS retained,
       CASE WHEN month_start <> (SELECT min(month_start) FROM s) THEN new_contracts END AS new_contracts
FROM s
"""

CONTRACT_DEVICES_SQL = f"""
SELECT _source.Contract AS Contract, COUNT(DISTINCT _source.Mac) AS devices, COUNT(*) AS records,
       CAST(SUM(_source.TotalDuration) AS BIGINT) AS total_duration
FROM watch_log
WHERE _source IS NOT NULL AND {APRIL_FILTER} AND _source.Contract <> '0'
  AND _source.AppName IN ({", ".join(repr(c) for c in ALL_CODES)})
GROUP BY 1
"""
