"""Log hygiene reports: landing views, de-duplication, quality counts, late arrivals, sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtrend.functions.dates import DayLike, DayRange, check_range
from viewtrend.operators import quality
from viewtrend.operators.reshape import flatten_structs
from viewtrend.operators.sessions import sessionize
from viewtrend.plans.search import PERIODS
from viewtrend.sources.tables import lift_envelope, read_search_log, read_watch_log


def watch_log_landing(spark: SparkSession, tables_dir: str, start: DayLike | None = None, end: DayLike | None = None) -> DataFrame:
    """Viewing rows with a body, flat: log_day and the four record fields (repeats kept)."""
    ranges = None if start is None and end is None else [check_range((start, end))]
    return lift_envelope(read_watch_log(spark, tables_dir, ranges))


def watch_log_quarantine(spark: SparkSession, tables_dir: str, start: DayLike | None = None, end: DayLike | None = None) -> DataFrame:
    """Viewing rows without a body, kept aside with their _id and log_day."""
    ranges = None if start is None and end is None else [check_range((start, end))]
    return read_watch_log(spark, tables_dir, ranges).where(F.col("_source").isNull()).select("_id", "log_day")


def search_log_landing(spark: SparkSession, tables_dir: str, ranges: Sequence[DayRange] = PERIODS) -> DataFrame:
    """Search rows of the requested day ranges, every column verbatim, each day once."""
    return read_search_log(spark, tables_dir, ranges)


def flatten_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole viewing log with the envelope struct flattened into _source_* columns."""
    return flatten_structs(read_watch_log(spark, tables_dir))


def search_log_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each search event once."""
    return quality.dedupe(read_search_log(spark, tables_dir), "event_id")


def watch_log_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each viewing record once."""
    return quality.dedupe(read_watch_log(spark, tables_dir), "_id")


def watch_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily data-quality counts of the viewing log."""
    return quality.watch_quality(read_watch_log(spark, tables_dir))


def search_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily data-quality counts of the search log."""
    return quality.search_quality(read_search_log(spark, tables_dir))


def late_arrival_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search rows whose event date differs from their folder day, per (event_day, log_day)."""
    return quality.late_arrivals(read_search_log(spark, tables_dir))


def search_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Per-user search sessions split by at least ``gap_minutes`` of silence."""
    search = read_search_log(spark, tables_dir).where(F.col("user_id").isNotNull())
    return sessionize(search, gap_seconds=gap_minutes * 60, event_id="event_id")


# --- DuckDB statements of the same results, over views named after the tables -------------

WATCH_LOG_LANDING_SQL = """
SELECT log_day, _source.Contract AS Contract, _source.Mac AS Mac, _source.TotalDuration AS TotalDuration,
       _source.AppName AS AppName
FROM watch_log WHERE _source IS NOT NULL
"""

WATCH_LOG_QUARANTINE_SQL = "SELECT _id, log_day FROM watch_log WHERE _source IS NULL"

SEARCH_LOG_LANDING_SQL = """
SELECT * FROM search_log
WHERE log_day BETWEEN DATE '2022-06-01' AND DATE '2022-06-14' OR log_day BETWEEN DATE '2022-07-01' AND DATE '2022-07-14'
"""

FLATTEN_ENVELOPE_SQL = """
SELECT _id, _index, _score, _type, log_day, _source.Contract AS _source_Contract, _source.Mac AS _source_Mac,
       _source.TotalDuration AS _source_TotalDuration, _source.AppName AS _source_AppName
FROM watch_log
"""

SEARCH_LOG_DEDUP_SQL = "SELECT DISTINCT * FROM search_log"

WATCH_LOG_DEDUP_SQL = "SELECT DISTINCT * FROM watch_log"

WATCH_QUALITY_REPORT_SQL = """
SELECT log_day, COUNT(*) AS rows, COUNT(*) - COUNT(DISTINCT _id) AS repeated_rows,
       COUNT(*) FILTER (WHERE _source IS NULL) AS null_source,
       COUNT(*) FILTER (WHERE _source IS NOT NULL AND _source.Contract IS NULL) AS null_contract,
       COUNT(*) FILTER (WHERE _source IS NOT NULL AND _source.Contract = '0') AS sentinel_contract,
       COUNT(*) FILTER (WHERE _source IS NOT NULL AND (_source.AppName IS NULL OR _source.AppName NOT IN
         ('CHANNEL', 'DSHD', 'KPLUS', 'KPlus', 'VOD', 'FIMS_RES', 'BHD_RES', 'VOD_RES', 'FIMS', 'BHD', 'DANET',
          'RELAX', 'CHILD', 'SPORT'))) AS unmapped_code,
       COUNT(*) FILTER (WHERE _source IS NOT NULL AND _source.TotalDuration IS NULL) AS null_duration,
       COUNT(*) FILTER (WHERE _source IS NOT NULL AND _source.TotalDuration < 0) AS negative_duration,
       COUNT(*) FILTER (WHERE _source IS NOT NULL AND _source.TotalDuration > 86400) AS over_day_duration
FROM watch_log GROUP BY log_day
"""

SEARCH_QUALITY_REPORT_SQL = """
SELECT log_day, COUNT(*) AS rows, COUNT(*) - COUNT(DISTINCT event_id) AS repeated_rows,
       COUNT(*) FILTER (WHERE user_id IS NULL) AS null_user,
       COUNT(*) FILTER (WHERE user_id = '') AS empty_user,
       COUNT(*) FILTER (WHERE keyword IS NULL) AS null_keyword,
       COUNT(*) FILTER (WHERE keyword = '') AS empty_keyword,
       COUNT(*) FILTER (WHERE CAST(event_time AS DATE) < log_day) AS late_rows,
       COUNT(*) FILTER (WHERE CAST(event_time AS DATE) > log_day) AS early_rows,
       COUNT(*) FILTER (WHERE category IS NULL OR category <> 'enter') AS not_enter
FROM search_log GROUP BY log_day
"""

LATE_ARRIVAL_SUMMARY_SQL = """
SELECT CAST(event_time AS DATE) AS event_day, log_day,
       CAST(date_diff('day', CAST(event_time AS DATE), log_day) AS INT) AS lag_days, COUNT(*) AS rows
FROM search_log WHERE CAST(event_time AS DATE) <> log_day GROUP BY 1, 2
"""

SEARCH_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM search_log WHERE user_id IS NOT NULL),
g AS (SELECT user_id, event_time, keyword,
             CASE WHEN lag(event_time) OVER w IS NULL
                    OR event_time - lag(event_time) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_time)),
s AS (SELECT *, SUM(new) OVER (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, MIN(event_time) AS session_start, MAX(event_time) AS session_end, COUNT(*) AS searches,
       COUNT(DISTINCT keyword) AS keywords
FROM s GROUP BY user_id, sid
"""
