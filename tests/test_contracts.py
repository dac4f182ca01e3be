"""Active contracts from daily summaries, and segments of contracts."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from tests.conftest import data_dir, duck, spark_rows
from viewtrend.operators.active import active_contracts, store_daily_summaries
from viewtrend.operators.segments import segment
from viewtrend.plans import viewing
from viewtrend.session import work_dir
from viewtrend.sources.tables import read_watch_log

ACTIVE = "SELECT COUNT(DISTINCT _source.Contract) FROM watch_log WHERE _source.Contract <> '0' AND log_day BETWEEN ? AND ?"


def test_every_range_is_within_five_percent(spark, tables_dir):
    con = duck(tables_dir)
    days = sorted(d for (d,) in con.execute("SELECT DISTINCT log_day FROM watch_log").fetchall())
    want = {(d - dt.timedelta(days=n - 1), d) for d in days for n in (1, 7, 30) if d - dt.timedelta(days=n - 1) >= days[0]}
    found = {(a, b): n for a, b, n in spark_rows(viewing.active_contracts_by_range(spark, tables_dir))}
    assert set(found) == want
    for days, estimate in found.items():
        exact = con.execute(ACTIVE, days).fetchone()[0]
        assert abs(estimate - exact) <= 0.05 * exact


def test_a_day_delivered_again_replaces_only_its_own_summary(spark):
    watch, path = read_watch_log(spark, data_dir("odd")), work_dir(spark, "summaries")
    first, other, empty = dt.date(2022, 4, 4), dt.date(2022, 4, 5), dt.date(1999, 1, 1)
    store_daily_summaries(watch.where("log_day <= '2022-04-05'"), path, [first, other])
    ask = lambda: {a: n for a, _, n in spark_rows(active_contracts(spark, path, [(first, first), (other, other), (empty, empty)]))}
    before = ask()
    store_daily_summaries(watch.where("log_day = '2022-04-04'").limit(0), path, [first])
    assert before[first] > 0 and ask() == {first: 0, other: before[other], empty: 0}


def test_segments_recover_planted_groups_under_any_split(spark):
    rng, types = random.Random(3), ["a", "b", "c"]
    middles = [(90, 5, 5), (5, 90, 5), (5, 5, 90), (45, 50, 5)]
    rows = [(f"{g}-{i}", *(max(0, m + rng.randrange(-4, 5)) for m in middle)) for g, middle in enumerate(middles) for i in range(40 + 30 * g)]
    table = spark.createDataFrame(rows, "name string, a long, b long, c long")
    found = {r.name: r.segment for r in segment(table, types, k=4).collect()}
    assert {name: 4 - int(name[0]) for name in found} == found
    again = segment(table.repartition(7).orderBy("b"), types, k=4)
    assert {r.name: r.segment for r in again.collect()} == found
    assert {r.segment for r in segment(table.where("name = '0-1'"), types).collect()} == {1}
    assert segment(table.where("false"), types).collect() == []


def test_spread_of_the_segments_is_near_the_best(spark):
    rows = viewing.viewer_segments(spark, data_dir("sf0.01")).toPandas()
    points, own = rows[["Entertainment", "Feature_film", "Kid", "Sport", "Television"]].to_numpy(), rows["segment"].to_numpy()
    assert np.allclose(points.sum(axis=1), 1) and set(own) == {1, 2, 3, 4, 5}
    assert (np.diff(np.bincount(own)[1:]) <= 0).all()
    spread = sum(((points[own == s] - points[own == s].mean(axis=0)) ** 2).sum() for s in set(own))
    random, best = np.random.default_rng(5), np.inf
    for _ in range(60):  # plain k-means on all contracts
        centres = points[random.choice(len(points), 5, replace=False)]
        for _ in range(40):
            near = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[near == s].mean(axis=0) if (near == s).any() else centres[s] for s in range(5)])
        best = min(best, ((points - centres[near]) ** 2).sum())
    assert spread <= 1.05 * best
