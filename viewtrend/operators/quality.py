"""Data-quality counts and de-duplication of re-delivered rows.

Each report is one grouped aggregation per day.  The repeat count needs distinct ids per
day; Spark plans a single distinct aggregate as two hash-aggregation levels (by day and id,
then by day) without expanding rows, and both levels aggregate partially before shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrend.functions.content import ALL_CODES
from viewtrend.functions.sql import lit
from viewtrend.sources.daily_files import is_json_object

ONE_DAY_SECONDS = 86_400


def dedupe(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``; rows sharing a key are identical copies, so any copy may survive."""
    return df.dropDuplicates([key])


def _count_if_sql(condition: str) -> Column:
    return F.expr(f"count(CASE WHEN {condition} THEN 1 END)")


def watch_quality(watch_log: DataFrame) -> DataFrame:
    """Per log_day: rows, repeats, missing bodies, bad contracts, unmapped codes, odd durations."""
    body = "_source IS NOT NULL"
    mapped = ", ".join(lit(c) for c in ALL_CODES)
    return watch_log.groupBy("log_day").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.count_distinct("_id")).alias("repeated_rows"),
        _count_if_sql("_source IS NULL").alias("null_source"),
        _count_if_sql(f"{body} AND _source.Contract IS NULL").alias("null_contract"),
        _count_if_sql(f"{body} AND _source.Contract = '0'").alias("sentinel_contract"),
        _count_if_sql(f"{body} AND NOT coalesce(_source.AppName IN ({mapped}), false)").alias("unmapped_code"),
        _count_if_sql(f"{body} AND _source.TotalDuration IS NULL").alias("null_duration"),
        _count_if_sql(f"{body} AND _source.TotalDuration < 0").alias("negative_duration"),
        _count_if_sql(f"{body} AND _source.TotalDuration > {ONE_DAY_SECONDS}").alias("over_day_duration"),
    )


def event_day(event_time: str = "event_time") -> Column:
    """Calendar date of a wall-clock timestamp, never shifted by a time zone."""
    return F.to_date(F.col(event_time))


def search_quality(search_log: DataFrame) -> DataFrame:
    """Per log_day: rows, repeats, missing users and keywords, late and early events, non-submits."""
    return search_log.groupBy("log_day").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.count_distinct("event_id")).alias("repeated_rows"),
        _count_if_sql("user_id IS NULL").alias("null_user"),
        _count_if_sql("user_id = ''").alias("empty_user"),
        _count_if_sql("keyword IS NULL").alias("null_keyword"),
        _count_if_sql("keyword = ''").alias("empty_keyword"),
        _count_if_sql("to_date(event_time) < log_day").alias("late_rows"),
        _count_if_sql("to_date(event_time) > log_day").alias("early_rows"),
        _count_if_sql("NOT coalesce(category = 'enter', false)").alias("not_enter"),
    )


def late_arrivals(search_log: DataFrame) -> DataFrame:
    """Rows per (event_day, log_day) pair where the event's own date differs from its folder day."""
    dated = search_log.select(event_day().alias("event_day"), "log_day").where(F.col("event_day") != F.col("log_day"))
    return dated.groupBy("event_day", "log_day").agg(F.count(F.lit(1)).alias("rows")).select(
        "event_day", "log_day", F.datediff("log_day", "event_day").cast("int").alias("lag_days"), "rows"
    )


def line_counts(lines: DataFrame) -> DataFrame:
    """Per day, the lines of its viewing file: all, complete JSON objects, and malformed ones."""
    counted = lines.groupBy("log_day").agg(F.count(F.lit(1)).alias("lines"), F.count_if(is_json_object("line")).alias("records"))
    return counted.withColumn("malformed", F.col("lines") - F.col("records"))
