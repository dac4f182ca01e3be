"""Gap-based sessions of each user's events, safe against one user holding a large share.

A plain window partitioned by user would sort a hot account's whole history in one task.
Instead the timeline is cut into fixed time buckets: sessions are first found inside each
(user, bucket) — many small, parallel sorts — and then stitched across bucket borders with
a second window over those local sessions, which are few (at most one per bucket plus one
per real session).  The distinct-keyword count is an aggregation keyed by session, so it
also never gathers a whole session's keywords in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtrend.session import Scratch

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def micros(col: str) -> F.Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp (no time-zone shift)."""
    return F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, {col})")


def sessionize(
    events: DataFrame,
    gap_seconds: int = 1800,
    bucket_seconds: int = 3600,
    user: str = "user_id",
    time: str = "event_time",
    item: str = "keyword",
    event_id: str | None = "event_id",
) -> DataFrame:
    """One row per session: user, session_start, session_end, searches, keywords.

    An event starts a new session when it follows the previous event of the same user by
    ``gap_seconds`` or more.  With ``event_id``, repeated copies of an event (same id, same
    user and time) count once: they sit next to each other in the (user, bucket) sort and the
    later copies are dropped there, so de-duplication costs no shuffle of its own.  Without
    it, ``events`` must already hold each event once.
    """
    gap = gap_seconds * 1_000_000
    cols = [user, time, item] + ([event_id] if event_id else [])
    e = events.select(*cols).withColumn("_t", micros(time))
    e = e.withColumn("_b", F.floor(F.col("_t") / (bucket_seconds * 1_000_000)))
    if event_id:
        order = Window.partitionBy(user, "_b").orderBy("_t", event_id)
        repeat = F.coalesce(F.lag(event_id).over(order) == F.col(event_id), F.lit(False))
        e = e.withColumn("_repeat", repeat).where(~F.col("_repeat")).drop("_repeat")
    local_w = Window.partitionBy(user, "_b").orderBy("_t", *([event_id] if event_id else []))
    prev = F.lag("_t").over(local_w)
    e = e.withColumn("_new", F.when(prev.isNull() | (F.col("_t") - prev >= gap), 1).otherwise(0))
    e = e.withColumn("_local", F.sum("_new").over(local_w.rowsBetween(Window.unboundedPreceding, 0)))

    # Per local session and item: the only event-level aggregate; everything after works on it.
    # Both the stitching and the final counts read it, so it is saved once rather than
    # recomputed (with a second shuffle of all events) for each of them.
    per_item = e.groupBy(user, "_b", "_local", item).agg(
        F.min("_t").alias("_s"),
        F.max("_t").alias("_e"),
        F.min(time).alias("_start"),
        F.max(time).alias("_end"),
        F.count(F.lit(1)).alias("_n"),
    )
    per_item = Scratch(events.sparkSession, "sessions").save(per_item, "per-item")
    local = per_item.groupBy(user, "_b", "_local").agg(
        F.min("_s").alias("_s"), F.max("_e").alias("_e"), F.min("_start").alias("_start")
    )
    stitch_w = Window.partitionBy(user).orderBy("_s")
    prev_end = F.lag("_e").over(stitch_w)
    local = local.withColumn("_new", F.when(prev_end.isNull() | (F.col("_s") - prev_end >= gap), 1).otherwise(0))
    local = local.withColumn("_sid", F.sum("_new").over(stitch_w.rowsBetween(Window.unboundedPreceding, 0)))
    first_start = F.first("_start").over(
        Window.partitionBy(user, "_sid").orderBy("_s").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    mapping = local.select(user, "_b", "_local", first_start.alias("session_start"))
    return (
        per_item.join(mapping, [user, "_b", "_local"])
        .groupBy(user, "session_start")
        .agg(
            F.max("_end").alias("session_end"),
            F.sum("_n").alias("searches"),
            F.count_distinct(item).alias("keywords"),
        )
    )
