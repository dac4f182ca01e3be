"""Inclusive day ranges and the predicates that select them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewtrend.functions.sql import lit, ref

DayLike = str | dt.date
DayRange = tuple[DayLike, DayLike]


def to_day(value: DayLike) -> dt.date:
    """Parse 'YYYY-MM-DD', 'YYYYMMDD' or a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = value.strip()
    if len(text) == 8 and text.isdigit():
        return dt.datetime.strptime(text, "%Y%m%d").date()
    return dt.date.fromisoformat(text)


def check_range(day_range: DayRange) -> tuple[dt.date, dt.date]:
    """Return the range as dates; a reversed range is an error."""
    start, end = to_day(day_range[0]), to_day(day_range[1])
    if end < start:
        raise ValueError(f"reversed day range: {start} is after {end}")
    return start, end


def check_ranges(ranges: Sequence[DayRange]) -> list[tuple[dt.date, dt.date]]:
    if not ranges:
        raise ValueError("at least one day range is required")
    return [check_range(r) for r in ranges]


def days_of(ranges: Sequence[DayRange]) -> list[dt.date]:
    """Every day of the ranges, each once, in order."""
    days: set[dt.date] = set()
    for start, end in check_ranges(ranges):
        days.update(start + dt.timedelta(days=i) for i in range((end - start).days + 1))
    return sorted(days)


def in_ranges(day: str, ranges: Sequence[DayRange]) -> Column:
    """True when column ``day`` lies in at least one inclusive range.

    Built from typed date literals so Parquet min/max statistics and partition pruning apply;
    overlapping ranges still select each row once because this is a predicate, not a union.
    """
    parts = [f"({ref(day)} BETWEEN {lit(start)} AND {lit(end)})" for start, end in check_ranges(ranges)]
    return F.expr(" OR ".join(parts))


def month_start(day: Column | str) -> Column:
    c = F.col(day) if isinstance(day, str) else day
    return F.trunc(c, "month")
