"""Hourly forecast: better than repeating last week, and blind to what comes later."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, duck, spark_rows
from viewtrend.operators.forecast import hourly_forecast
from viewtrend.plans.search import search_load_forecast

BY_HOUR = "SELECT date_trunc('hour', event_time), COUNT(DISTINCT event_id) FROM search_log WHERE {} GROUP BY 1"
FIRST = dt.datetime(2022, 7, 25)
HOURS = [FIRST + dt.timedelta(hours=h) for h in range(168)]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_beats_the_week_before(spark, size):
    tables = data_dir(size)
    found = dict(spark_rows(search_load_forecast(spark, tables)))
    assert sorted(found) == HOURS and min(found.values()) >= 0
    con = duck(tables)
    actual = dict(con.execute(BY_HOUR.format("true")).fetchall())
    known = dict(con.execute(BY_HOUR.format("log_day < DATE '2022-07-25'")).fetchall())
    week = dt.timedelta(days=7)
    error = sum(abs(found[h] - actual.get(h, 0)) for h in HOURS)
    assert error <= 0.9 * sum(abs(known.get(h - week, 0) - actual.get(h, 0)) for h in HOURS)


def test_a_steady_rhythm_is_continued(spark):
    since = dt.date(2022, 7, 4)
    events = spark.range(21 * 24 * 50).selectExpr("id", "timestamp_ntz'2022-07-04' + make_dt_interval(0, cast(id div 50 as int)) as t")
    busy = events.where("hour(t) = 20 or id % 5 = 0")  # 50 events at 20:00, 10 in other hours
    twice = busy.union(busy)
    found = dict(spark_rows(hourly_forecast(twice, "id", "t", since, FIRST.date())))
    assert found == {h: pytest.approx(50 if h.hour == 20 else 10) for h in HOURS}
    later = busy.union(events.withColumn("t", F.expr("t + interval 21 days")))
    assert dict(spark_rows(hourly_forecast(later, "id", "t", since, FIRST.date()))) == pytest.approx(found)


def test_little_or_no_history(spark):
    one_day = spark.range(240).selectExpr("id", "timestamp_ntz'2022-07-24' + make_dt_interval(0, cast(id % 24 as int)) as t")
    found = dict(spark_rows(hourly_forecast(one_day, "id", "t", dt.date(2022, 7, 24), FIRST.date())))
    assert found == {h: pytest.approx(10) for h in HOURS}
    assert dict(spark_rows(hourly_forecast(one_day.limit(0), "id", "t", FIRST.date(), FIRST.date()))) == dict.fromkeys(HOURS, 0)
