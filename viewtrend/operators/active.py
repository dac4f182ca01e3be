"""Distinct active contracts of any range of days, from one stored summary per day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtrend.functions.dates import DayRange, check_range
from viewtrend.sinks.tables import replace_days

# Log2 of the places of a sketch; with 14 the standard error is 0.8 %.
SKETCH_BITS = 14


def store_daily_summaries(watch_log: DataFrame, path: str, days: Sequence[dt.date]) -> None:
    """Write a sketch of each day's active contracts; ``days``, those of ``watch_log``, are replaced.

    A contract is active on a day that has a record of it, whatever was watched.  NULL and the
    sentinel '0' are no contracts.
    """
    contract = F.when(F.col("_source.Contract") != "0", F.col("_source.Contract"))
    sketch = F.hll_sketch_agg(contract, F.lit(SKETCH_BITS)).alias("contracts")
    replace_days(watch_log.groupBy("log_day").agg(sketch), path, days)


def trailing_ranges(days: Sequence[dt.date], lengths: Sequence[int]) -> list[DayRange]:
    """For each day, the ranges of these lengths that end on it and don't begin before the first day."""
    spans = [(day - dt.timedelta(days=n - 1), day) for day in days for n in lengths]
    return [(first, last) for first, last in spans if first >= min(days)]


def active_contracts(spark: SparkSession, path: str, ranges: Sequence[DayRange]) -> DataFrame:
    """Estimated active contracts of each range: first_day, last_day, contracts_estimate.

    Reads the stored summaries only.  Every contract counts once, however many days it was active.
    """
    asked = spark.createDataFrame(sorted({check_range(r) for r in ranges}), "first_day date, last_day date")
    daily = asked.withColumn("log_day", F.explode(F.sequence("first_day", "last_day"))).join(spark.read.parquet(path), "log_day", "left")
    merged = daily.groupBy("first_day", "last_day").agg(F.hll_union_agg("contracts").alias("contracts"))
    estimate = F.coalesce(F.hll_sketch_estimate("contracts"), F.lit(0)).cast("double")
    return merged.select("first_day", "last_day", estimate.alias("contracts_estimate"))
