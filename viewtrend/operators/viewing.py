"""Viewing-log operators: classify records, sum seconds, and build per-contract profiles.

The per-contract profile needs two kinds of numbers: seconds per content type and the count
of distinct (content type, day) pairs.  Both come out of ONE hash aggregation with map-side
partial aggregation: the distinct pairs are kept as a bitmap of days per content type
(``bit_or`` of ``1 << day``), so the count is the number of set bits.  That avoids a second
aggregation level or a distinct-aggregate expansion, and the state per contract is a few
longs however many records a contract has, which keeps a hot contract harmless.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrend.functions.content import (
    ALPHABETICAL,
    TIE_PRIORITY,
    column_name,
    content_type,
    is_mapped_code,
)
from viewtrend.functions.labels import activity_tier, dominant_label, nonzero_labels
from viewtrend.functions.sql import lit, ref
from viewtrend.sources.tables import lift_envelope

TYPE_COLUMNS: tuple[str, ...] = tuple(column_name(t) for t in ALPHABETICAL)


def usable_views(watch_log: DataFrame) -> DataFrame:
    """Lifted viewing rows with a mapped code and a real contract, labelled with ``Type``.

    Drops rows without a body, with an unmapped or NULL ``AppName``, a NULL ``Contract`` or the
    sentinel contract ``'0'``.  Other contracts stay verbatim ('' and trailing spaces too).
    Result columns: Contract, log_day, Type, TotalDuration.
    """
    lifted = lift_envelope(watch_log)
    return (
        lifted.where(is_mapped_code("AppName") & F.col("Contract").isNotNull() & (F.col("Contract") != "0"))
        .select("Contract", "log_day", content_type("AppName").alias("Type"), "TotalDuration")
    )


def daily_duration(views: DataFrame) -> DataFrame:
    """Seconds per (Contract, Type, log_day); NULL when every duration of the group is NULL."""
    return views.groupBy("Contract", "Type", "log_day").agg(F.sum("TotalDuration").alias("TotalDuration"))


def type_total_columns(condition: str | None = None, suffix: str = "") -> list[Column]:
    """Zero-filled seconds per content type, one aggregate column per type, alphabetical.

    ``condition`` is an optional SQL predicate that a row must also meet to count.
    """
    extra = f" AND ({condition})" if condition else ""
    return [
        F.expr(f"coalesce(sum(CASE WHEN Type = {lit(t)}{extra} THEN TotalDuration END), 0L)").alias(column_name(t) + suffix)
        for t in ALPHABETICAL
    ]


def _mask_columns(day: str, n_days: int) -> list[Column]:
    """One ``bit_or`` per (content type, 64-day word) of ``1 << day``; column ``day`` is 0-based."""
    words = max(1, math.ceil(n_days / 64))
    d = ref(day)
    cols = []
    for t_i, t in enumerate(ALPHABETICAL):
        for w in range(words):
            in_word = "" if words == 1 else f" AND {d} >= {w * 64} AND {d} < {(w + 1) * 64}"
            expr = f"bit_or(CASE WHEN Type = {lit(t)}{in_word} THEN shiftleft(1L, {d} - {w * 64}) END)"
            cols.append(F.expr(expr).alias(f"_days_{t_i}_{w}"))
    return cols


def profile_totals(
    views: DataFrame,
    keys: Sequence[str] = ("Contract",),
    day_index: Column | None = None,
    n_days: int | None = None,
) -> DataFrame:
    """Per group: zero-filled seconds per type and, when ``day_index`` is given, ``Log_count``.

    ``day_index`` maps ``log_day`` to 0 .. ``n_days - 1``; ``Log_count`` is the number of
    distinct (Type, day) pairs, pairs with zero or NULL seconds included.
    """
    totals = type_total_columns()
    if day_index is None:
        return views.groupBy(*keys).agg(*totals)
    words = max(1, math.ceil(n_days / 64))
    staged = views.select(*keys, "Type", "TotalDuration", day_index.cast("int").alias("_day"))
    masks = _mask_columns("_day", n_days)
    mask_names = [f"_days_{t_i}_{w}" for t_i in range(len(ALPHABETICAL)) for w in range(words)]
    log_count = F.expr(" + ".join(f"coalesce(bit_count({m}), 0)" for m in mask_names)).cast("bigint")
    agg = staged.groupBy(*keys).agg(*totals, *masks)
    return agg.select(*keys, *TYPE_COLUMNS, log_count.alias("Log_count"))


def favourite_type(suffix: str = "") -> Column:
    """Content type with the largest total; ties go Television, Feature film, Entertainment, Kid, Sport."""
    return dominant_label([(t, column_name(t) + suffix) for t in TIE_PRIORITY])


def taste_label(suffix: str = "") -> Column:
    """Types with a non-zero total, alphabetical, joined by '-'; '' when none."""
    return nonzero_labels([(t, column_name(t) + suffix) for t in ALPHABETICAL])


def label_profile(totals: DataFrame, keys: Sequence[str] = ("Contract",), activity_threshold: int = 4) -> DataFrame:
    """Add most_watch, customer_taste and customer_activeness to per-contract totals."""
    return totals.select(
        *keys,
        *TYPE_COLUMNS,
        favourite_type().alias("most_watch"),
        taste_label().alias("customer_taste"),
        F.col("Log_count"),
        activity_tier("Log_count", activity_threshold).alias("customer_activeness"),
    )


def viewing_profile(views: DataFrame, start, n_days: int, keys: Sequence[str] = ("Contract",)) -> DataFrame:
    """The per-contract viewing profile of usable views whose days start at ``start``."""
    day_index = F.datediff(F.col("log_day"), F.lit(start))
    return label_profile(profile_totals(views, keys, day_index, n_days), keys)
