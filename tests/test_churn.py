"""Churn scores: they order contracts rightly and know nothing of later days."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import data_dir, duck, spark_rows
from viewtrend.operators.churn import churn_scores
from viewtrend.operators.viewing import usable_views
from viewtrend.plans import viewing
from viewtrend.sources.tables import read_watch_log


def test_scores_order_leavers_before_stayers(spark):
    tables = data_dir("sf0.1")
    scores = dict(spark_rows(viewing.viewing_churn_scores(spark, tables)))
    views = viewing.usable_views_sql("log_day BETWEEN DATE '{}' AND DATE '{}'")
    con = duck(tables)
    before, after = ({c for (c,) in con.execute(f"SELECT DISTINCT Contract FROM ({views.format(*days)})").fetchall()} for days in (viewing.HISTORY, ("2022-04-24", "2022-04-30")))
    assert set(scores) == before and all(0 <= s <= 1 for s in scores.values())
    left, stayed = ([s for c, s in scores.items() if (c in after) == stays] for stays in (False, True))
    assert min(len(left), len(stayed)) >= 100
    right = sum((a > b) + (a == b) / 2 for a in left for b in stayed)
    assert right >= 0.65 * len(left) * len(stayed)


def test_later_rows_change_no_score(spark):
    views = usable_views(read_watch_log(spark, data_dir("sf0.01")))
    days = dt.date(2022, 4, 1), dt.date(2022, 4, 23)
    assert sorted(spark_rows(churn_scores(views, *days))) == sorted(spark_rows(churn_scores(views.where("log_day <= '2022-04-23'"), *days)))


def test_histories_with_nothing_to_learn(spark):
    schema = "Contract string, log_day date, Type string, TotalDuration long"
    days = dt.date(2022, 4, 1), dt.date(2022, 4, 10)
    views = spark.createDataFrame([("a", dt.date(2022, 4, 9), "Kid", 1), ("b", dt.date(2022, 4, 10), "Kid", None)], schema)
    scores = dict(spark_rows(churn_scores(views, *days)))
    assert scores["a"] > scores["b"] >= 0
    assert churn_scores(views.where("false"), *days).collect() == []
    with pytest.raises(ValueError, match="history"):
        churn_scores(views, days[0], dt.date(2022, 4, 7))
