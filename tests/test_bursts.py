"""Keyword bursts against every possible choice of runs, and planted ones."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

import pytest

from viewtrend.operators.bursts import best_runs, keyword_bursts


def every_choice(counts: list[int], totals: list[int]) -> list[tuple[int, int]]:
    p, t = sum(counts) / sum(totals), len(totals)
    if 3 * p >= 1:
        return []
    gains = [r * math.log(3) + (d - r) * math.log((1 - 3 * p) / (1 - p)) for r, d in zip(counts, totals)]
    best = (0.0, 0, [])
    for n in range(1, t // 2 + 2):
        for edges in combinations(range(t + 1), 2 * n):  # runs don't touch, as edges are distinct
            runs = list(zip(edges[::2], edges[1::2]))
            value = sum(sum(gains[a:b]) - math.log(t) for a, b in runs)
            best = max(best, (value, -sum(b - a for a, b in runs), runs), key=lambda x: (round(x[0], 9), x[1]))
    return [(a, b - 1) for a, b in best[2]]


def test_runs_are_the_best_of_all():
    rng = random.Random(2)
    found = 0
    for _ in range(400):
        totals = [rng.randrange(20, 60) for _ in range(rng.randrange(1, 9))]
        counts = [rng.choice([0, 0, 1, 2, 12]) for _ in totals]
        days = [i for i, n in enumerate(counts) if n]
        if days:
            before = [sum(totals[:i]) for i in range(len(totals) + 1)]
            runs = best_runs(days, [counts[i] for i in days], before, 3.0)
            assert [(a, b) for a, b, *_ in runs] == every_choice(counts, totals)
            assert all(n == sum(counts[a : b + 1]) for a, b, n, _ in runs)
            found += len(runs)
    assert found > 50


def test_planted_burst(spark):
    day = lambda i: dt.date(2022, 6, 1) + dt.timedelta(days=i)
    rows = [("usual", day(i)) for i in range(40) for _ in range(100)] + [("event", day(i)) for i in range(40) for _ in range(20 if i in (7, 8) else 1)]
    rows += [("once", day(3))]
    found = keyword_bursts(spark.createDataFrame(rows, "keyword string, log_day date")).collect()
    assert [tuple(r)[:4] for r in found] == [("event", day(7), day(8), 40)]
    assert found[0].gain == pytest.approx(40 * math.log(3) + 200 * math.log((1 - 3 * 78 / 4079) / (1 - 78 / 4079)), abs=0.01)
    assert keyword_bursts(spark.createDataFrame([], "keyword string, log_day date")).collect() == []
