"""History of contract labels: which favourite type, taste and activity tier held from when to when.

The warehouse profile is overwritten on each run.  This table keeps what it said before: one row per
contract and run of days with the same labels.  Its folder holds

* ``closed/<yyyyMMdd>``: the runs that ended in the update to that day, never changed afterwards;
* ``open/0`` and ``open/1``: the runs that still last, with the totals behind their labels.  Updates
  write these two by turns, so one that was stopped finds what it began with;
* ``days/<yyyyMMdd>``: an empty file for each finished update.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtrend.functions.dates import DayLike, check_range, in_ranges
from viewtrend.operators import viewing as ops
from viewtrend.plans.viewing import APRIL, APRIL_FILTER, MOST_WATCH_SQL, TASTE_SQL, TYPE_TOTALS_SQL, usable_views_sql
from viewtrend.session import Scratch, list_names, touch, work_dir
from viewtrend.sources.tables import read_watch_log

LABELS = ("most_watch", "customer_taste", "customer_activeness")
TOTALS = (*ops.TYPE_COLUMNS, "Log_count")
HISTORY = ("Contract", *LABELS, "valid_from", "valid_to")


def label_runs(views: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """Runs of days over which the labels of a contract's growing totals stay the same.

    ``before`` holds the runs that were open when these views came in, with their totals and, as
    ``log_day``, the last day that they cover.  ``valid_to`` is NULL for runs that are still open.
    Views are summed by day first, so a contract has one row per day however much it watches.
    """
    daily = ops.profile_totals(views, ("Contract", "log_day"), F.lit(0), 1).withColumn("valid_from", F.lit(None).cast("date"))
    if before is not None:
        daily = daily.unionByName(before.select(daily.columns))
    by_day = Window.partitionBy("Contract").orderBy("log_day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = daily.select("Contract", "log_day", "valid_from", *[F.sum(c).over(so_far).alias(c) for c in TOTALS])
    labelled = ops.label_profile(totals, ("Contract", "log_day", "valid_from"))
    labels = F.struct(*LABELS)
    begins = F.when(~labels.eqNullSafe(F.lag(labels).over(by_day)), F.col("log_day"))
    runs = labelled.withColumn("begins", F.coalesce("valid_from", begins))
    runs = runs.withColumn("valid_from", F.last("begins", ignorenulls=True).over(so_far))
    runs = runs.groupBy("Contract", "valid_from").agg(F.max_by(F.struct(*LABELS, *TOTALS), "log_day").alias("last"))
    next_run = F.lead("valid_from").over(Window.partitionBy("Contract").orderBy("valid_from"))
    return runs.select("Contract", "last.*", "valid_from", F.date_sub(next_run, 1).alias("valid_to"))


def _updates(spark: SparkSession, table_path: str) -> list[dt.date]:
    return sorted(dt.datetime.strptime(n, "%Y%m%d").date() for n in list_names(spark, f"{table_path}/days") if n.isdigit())


def extend_history(watch_log: DataFrame, table_path: str, start: DayLike, day: DayLike) -> None:
    """Bring the history up to ``day``: close the runs whose labels changed and add their successors.

    The first update begins at ``start``, later ones at the day after the last update, so a day or a
    whole month can be added at once.  The latest update can be repeated, also with corrected views;
    an earlier day is an error.  ``watch_log`` may hold other days too.
    """
    spark = watch_log.sparkSession
    start, day = check_range((start, day))
    updates = _updates(spark, table_path)
    if updates and day < updates[-1]:
        raise ValueError(f"the history reaches {updates[-1]}; only its latest update can be repeated")
    earlier = [d for d in updates if d < day]
    before = None
    if earlier:
        start = earlier[-1] + dt.timedelta(days=1)
        before = spark.read.parquet(f"{table_path}/open/{(len(earlier) - 1) % 2}").withColumn("log_day", F.lit(earlier[-1]))
    scratch = Scratch(spark, "profile-history")
    views = ops.usable_views(watch_log.where(in_ranges("log_day", [(start, day)])))
    runs = scratch.save(label_runs(views, before), "runs")
    runs.where("valid_to is not null").select(*HISTORY).write.mode("overwrite").parquet(f"{table_path}/closed/{day:%Y%m%d}")
    runs.where("valid_to is null").write.mode("overwrite").parquet(f"{table_path}/open/{len(earlier) % 2}")
    touch(spark, f"{table_path}/days/{day:%Y%m%d}")
    scratch.drop(runs)


def read_history(spark: SparkSession, table_path: str) -> DataFrame:
    """The history as its latest finished update left it."""
    updates = _updates(spark, table_path)
    closed = spark.read.parquet(*[f"{table_path}/closed/{d:%Y%m%d}" for d in updates])
    return closed.union(spark.read.parquet(f"{table_path}/open/{(len(updates) - 1) % 2}").select(*HISTORY))


def profile_history(
    spark: SparkSession, tables_dir: str, start: DayLike = APRIL[0], end: DayLike = APRIL[1], table_path: str | None = None
) -> DataFrame:
    """Every change of a contract's favourite type, taste and activity tier, with its dates.

    Fills a new table up to the day before the last, then adds the last day as a daily run would.
    """
    first, last = check_range((start, end))
    path, watch = table_path or work_dir(spark, "profile_history"), read_watch_log(spark, tables_dir, [(first, last)])
    if first < last:
        extend_history(watch, path, first, last - dt.timedelta(days=1))
    extend_history(watch, path, first, last)
    return read_history(spark, path)


PROFILE_HISTORY_SQL = f"""
WITH days AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '{APRIL[0]}', DATE '{APRIL[1]}' + INTERVAL 1 DAY, INTERVAL 1 DAY)),
totals AS (
  SELECT Contract, day, {TYPE_TOTALS_SQL}, COUNT(DISTINCT (Type, log_day)) AS Log_count
  FROM ({usable_views_sql(APRIL_FILTER)}) JOIN days ON log_day <= day GROUP BY 1, 2
),
labels AS (
  SELECT Contract, day, {MOST_WATCH_SQL} AS most_watch, {TASTE_SQL} AS customer_taste,
         CASE WHEN Log_count > 4 THEN 'high' ELSE 'low' END AS customer_activeness
  FROM totals
),
runs AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY Contract, most_watch, customer_taste, customer_activeness ORDER BY day) AS INT) AS run
  FROM labels
)
SELECT Contract, most_watch, customer_taste, customer_activeness, MIN(day) AS valid_from, NULLIF(MAX(day), DATE '{APRIL[1]}') AS valid_to
FROM runs GROUP BY Contract, most_watch, customer_taste, customer_activeness, run
"""
