"""Running totals over a whole table in a global order, without moving its rows to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtrend.session import Scratch


def running_totals(rows: DataFrame, order: list[str], measures: dict[str, str], scratch: Scratch) -> DataFrame:
    """``rows`` with, for each measure (column: new name), its total over all rows before this one.

    Rows are dealt by ranges of ``order`` and saved with the number of their range; the totals of
    the ranges (one row each) give every range its base, and a window inside the range adds the
    rest.  Rows equal in ``order`` come in any order.  Pass narrow rows: all columns are saved.
    """
    ranged = rows.repartitionByRange(*[F.col(c) for c in order]).withColumn("_range", F.spark_partition_id())
    ranged = scratch.save(ranged, "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_range").agg(*[F.sum(m).alias(f"_sum_{name}") for m, name in measures.items()])
    bases = totals.select(
        "_range", *[F.coalesce(F.sum(f"_sum_{n}").over(before), F.lit(0)).alias(f"_base_{n}") for n in measures.values()]
    )
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = ranged.withColumns({f"_in_{n}": F.coalesce(F.sum(m).over(within), F.lit(0)) for m, n in measures.items()})
    return inner.join(bases, "_range").select(
        *rows.columns, *[(F.col(f"_base_{n}") + F.col(f"_in_{n}")).alias(n) for n in measures.values()]
    )
