"""Parquet tables partitioned by day, and output-file control."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_by_day(df: DataFrame, path: str, day: str = "log_day", files_per_day: int | None = None) -> None:
    """Write rows into ``path`` partitioned by ``day``, replacing only the days present in ``df``.

    Uses dynamic partition overwrite: re-running a day rewrites that day's folder and leaves
    every other day untouched.  By default every task writes the days it holds, so a large
    day is written by many tasks in parallel.  ``files_per_day`` instead spreads each day over
    that many hash buckets of the row content, giving about that many files per day.
    """
    if files_per_day:
        bucket = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(files_per_day))
        df = df.repartition(F.col(day), bucket)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day)
        .parquet(path)
    )


def replace_days(df: DataFrame, path: str, days: Sequence[dt.date], day: str = "log_day", files_per_day: int | None = None) -> None:
    """Write ``df`` like :func:`write_by_day` and empty those of ``days`` that it has no rows for."""
    write_by_day(df, path, day, files_per_day)
    filled = {r[0] for r in df.select(day).distinct().collect()}
    empty = df.sparkSession.createDataFrame([], df.drop(day).schema)
    for missing in sorted(set(days) - filled):
        empty.write.mode("overwrite").parquet(f"{path}/{day}={missing:%Y-%m-%d}")


def shape_output(df: DataFrame, num_files: int | None = None, keys: Sequence[str] = ()) -> DataFrame:
    """Arrange partitions before a write.

    With ``keys``, rows sharing a key value go to the same partition (hash partitioning), so
    they land in the same file; with ``num_files``, there are at most that many partitions and
    therefore files.  With neither, the split is left as it is.
    """
    if keys:
        return df.repartition(num_files, *keys) if num_files else df.repartition(*keys)
    if num_files:
        return df.repartition(num_files)
    return df
