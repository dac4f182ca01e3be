"""Consecutive events of each user, without sorting a busy account in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtrend.operators.sessions import micros


def next_events(
    events: DataFrame, columns: list[str], within_seconds: int, slice_seconds: int = 7200,
    user: str = "user_id", time: str = "event_time", event_id: str = "event_id",
) -> DataFrame:
    """Each event that is followed by another of the same user less than ``within_seconds`` later.

    Result: user, ``columns`` of the event, and those of the next one as ``next_NAME``.  Events are
    ordered by time, then id; copies of an event (same id, user and time) count once.

    Time is cut into slices, and each slice also gets the events that follow its end soon enough to
    be the next one.  So all pairs are found, whatever the slice length, by one shuffle and small
    sorts; a longer slice repeats fewer events.
    """
    length, reach = slice_seconds * 1_000_000, within_seconds * 1_000_000
    rows = events.select(user, event_id, micros(time).alias("_t"), *columns)
    first, own = (F.floor(x / F.lit(length)) for x in (F.col("_t") - reach + 1, F.col("_t")))
    rows = rows.withColumn("_own", own).withColumn("_slice", F.explode(F.sequence(first, own)))
    order = Window.partitionBy(user, "_slice").orderBy("_t", event_id)
    repeat = F.coalesce(F.lag(event_id).over(order) == F.col(event_id), F.lit(False))
    rows = rows.withColumn("_repeat", repeat).where("not _repeat")
    rows = rows.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns} | {"_next": F.lead("_t").over(order)})
    followed = (F.col("_slice") == F.col("_own")) & (F.col("_next") - F.col("_t") < reach)
    return rows.where(followed).select(user, *columns, *[f"next_{c}" for c in columns])
