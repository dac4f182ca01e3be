"""Readers for the landed tables: one Parquet table per log with a ``log_day`` column.

Filters on ``log_day`` are plain date predicates, so Catalyst pushes them into the scan
(Parquet row-group statistics, or directory pruning when the table is partitioned by day).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtrend.functions.dates import DayRange, in_ranges


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_watch_log(spark: SparkSession, tables_dir: str, ranges: Sequence[DayRange] | None = None) -> DataFrame:
    """The viewing log, optionally restricted to day ranges."""
    df = spark.read.parquet(table_path(tables_dir, "watch_log"))
    return df if ranges is None else df.where(in_ranges("log_day", ranges))


def read_search_log(spark: SparkSession, tables_dir: str, ranges: Sequence[DayRange] | None = None) -> DataFrame:
    """The search log, optionally restricted to day ranges (each row once, even if ranges overlap)."""
    df = spark.read.parquet(table_path(tables_dir, "search_log"))
    return df if ranges is None else df.where(in_ranges("log_day", ranges))


def read_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyword dictionary table (No, keyword, category), every column a string."""
    return spark.read.parquet(table_path(tables_dir, "keyword_genre")).select(
        F.col("No").cast("string"), F.col("keyword").cast("string"), F.col("category").cast("string")
    )


def lift_envelope(watch_log: DataFrame) -> DataFrame:
    """Viewing rows with the record fields lifted out of the envelope; rows without a body drop."""
    return watch_log.where(F.col("_source").isNotNull()).select(
        "log_day",
        F.col("_source.Contract").alias("Contract"),
        F.col("_source.Mac").alias("Mac"),
        F.col("_source.TotalDuration").alias("TotalDuration"),
        F.col("_source.AppName").alias("AppName"),
    )
