"""Days on which a keyword is searched far above its usual share, by a model with two states.

On usual days a keyword has its overall share p of all searches, in a burst ``factor`` times as
much.  The gain of a day is how much better the second explains it, in logarithms.  Bursts are the
runs of days with the largest total gain, less a fixed cost per run.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def best_runs(days: list[int], counts: list[int], before: list[int], factor: float) -> list[tuple[int, int, int, float]]:
    """The bursts of one keyword: first and last day, its searches, and gain.

    ``days`` are the numbers (from 0) of the days with the keyword, in order, and ``counts`` its
    searches on them.  ``before`` has the searches of all keywords before each day, and in all.
    """
    p = sum(counts) / before[-1]
    if factor * p >= 1:
        return []
    usual, more, cost = math.log((1 - factor * p) / (1 - p)), math.log(factor), math.log(len(before) - 1)
    # Days without the keyword only lose, so no run begins or ends on one; they count when a run spans them.
    value = lambda state: state[:2]  # sum of gains, and minus the days
    outside, inside = (0.0, 0, None), None  # the best runs before this day, and those that end on the last one
    for i, (day, count) in enumerate(zip(days, counts)):
        gain = count * more + (before[day + 1] - before[day] - count) * usual
        goes_on = []
        if inside is not None:
            gap = days[i - 1] + 1
            lost = (before[day] - before[gap]) * usual
            first, _, searches, own, rest = inside[2]
            goes_on = [(inside[0] + lost + gain, inside[1] - (day - gap) - 1, (first, day, searches + count, own + lost + gain, rest))]
            outside = max(outside, inside, key=value)
        starts = (outside[0] - cost + gain, outside[1] - 1, (day, day, count, gain, outside[2]))
        inside = max(starts, *goes_on, key=value) if goes_on else starts
    found, runs = [], max(outside, inside, key=value)[2]
    while runs is not None:
        *run, runs = runs
        found.append(tuple(run))
    return found[::-1]


def keyword_bursts(searches: DataFrame, factor: float = 3.0) -> DataFrame:
    """Bursts of every keyword of ``searches`` (keyword, log_day): keyword, first_day, last_day, searches, gain.

    Only days with searches count, and successive ones among them belong together.  A keyword's days
    are few however often it is searched, since they are counted before they meet.
    """
    daily = searches.groupBy("keyword", "log_day").agg(F.count(F.lit(1)).alias("n"))
    totals = sorted(daily.groupBy("log_day").agg(F.sum("n").alias("n")).collect())
    dates = [r.log_day for r in totals]
    before = [0]
    for r in totals:
        before.append(before[-1] + r.n)
    number = {day: i for i, day in enumerate(dates)}

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for keyword, days in zip(batch["keyword"], batch["days"]):
                own = sorted((number[d["log_day"]], d["n"]) for d in days)
                runs = best_runs([d for d, _ in own], [n for _, n in own], before, factor)
                rows += [(keyword, dates[first], dates[last], n, gain) for first, last, n, gain in runs]
            yield pd.DataFrame(rows, columns=["keyword", "first_day", "last_day", "searches", "gain"])

    series = daily.groupBy("keyword").agg(F.collect_list(F.struct("log_day", "n")).alias("days"))
    return series.mapInPandas(find, "keyword string, first_day date, last_day date, searches long, gain double")
