"""Forecast of hourly event counts from a weekly rhythm."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Weeks of history that a forecast looks back on.
WEEKS = 8

# Events that an hour of the week must have seen before its own mean weighs as much as what its
# weekday and its hour of the day suggest.
PRIOR_EVENTS = 400


def hourly_forecast(events: DataFrame, id: str, time: str, since: dt.date, first: dt.date, weeks: int = WEEKS) -> DataFrame:
    """Expected events in each hour of the seven days from ``first`` on: hour_start, expected.

    The log is complete from the day ``since`` on; events before it or from ``first`` on are not
    used.  Repeats of an ``id`` within an hour count once.  An hour's own mean over the past weeks
    is noisy where events are few, so it is drawn towards the weekday's mean times the share of that
    hour of the day.  Hours that nothing is known about get 0.
    """
    since = max(since, first - dt.timedelta(weeks=weeks))
    known = events.where((F.col(time) >= F.lit(since).cast("timestamp_ntz")) & (F.col(time) < F.lit(first).cast("timestamp_ntz")))
    past = known.groupBy(F.to_date(time).alias("day"), F.hour(time).alias("hour")).agg(F.countDistinct(id).alias("n"))
    past = past.groupBy(F.weekday("day").alias("weekday"), "hour").agg(F.sum("n").alias("n"))

    # From here on there is one row for each of the 168 hours of a week.
    days = max(0, (first - since).days)
    hours = events.sparkSession.range(168).selectExpr(
        f"cast(date'{first}' as timestamp_ntz) + make_dt_interval(0, cast(id as int)) as hour_start",
        f"weekday(date_add(date'{first}', cast(id div 24 as int))) as weekday",
        "cast(id % 24 as int) as hour",
        f"({days} + id div 24) div 7 as times",
    )
    week = hours.join(F.broadcast(past), ["weekday", "hour"], "left").na.fill(0, ["n"])
    total = lambda *by: F.sum("n").over(Window.partitionBy(*by or [F.lit(0)]))
    a_day = F.when(F.col("times") > 0, total("weekday") / F.col("times")).otherwise(total() / F.lit(max(1, days)))
    week = week.withColumn("usual", F.coalesce(F.try_divide(a_day * total("hour"), total()), F.lit(0.0)))
    drawn = F.col("usual") * (F.col("n") + PRIOR_EVENTS) / (F.col("times") * F.col("usual") + PRIOR_EVENTS)
    return week.select("hour_start", drawn.alias("expected"))
