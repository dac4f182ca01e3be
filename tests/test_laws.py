"""Laws the reports must keep whatever the data: totals add up, keys are unique, and results do
not depend on how the input is split or ordered."""

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import spark_rows
from viewtrend.operators import search as search_ops
from viewtrend.operators import viewing as viewing_ops
from viewtrend.plans import search, viewing
from viewtrend.sources.tables import read_dictionary, read_search_log, read_watch_log


def test_pivot_totals_equal_input_seconds(spark, tables_dir):
    wide = viewing.pivot_duration(spark, tables_dir)
    total = wide.select(sum(F.col(c) for c in viewing_ops.TYPE_COLUMNS).alias("s")).agg(F.sum("s")).first()[0]
    views = viewing.classified_views(spark, tables_dir)
    assert total == views.agg(F.sum("TotalDuration")).first()[0]


def test_leaderboard_counts_sum_to_non_null_keywords(spark, tables_dir):
    board = search.keyword_leaderboard(spark, tables_dir)
    in_range = read_search_log(spark, tables_dir, search.PERIODS)
    assert board.agg(F.sum("count")).first()[0] == in_range.where(F.col("keyword").isNotNull()).count()


def test_report_keys_are_unique(spark, tables_dir):
    for df, key in (
        (search.search_trend(spark, tables_dir), ["user_id"]),
        (viewing.viewing_profile(spark, tables_dir), ["Contract"]),
        (search.user_month_top_keyword(spark, tables_dir), ["user_id", "month"]),
        (viewing.monthly_viewing_profile(spark, tables_dir), ["month_start", "Contract"]),
    ):
        assert df.groupBy(*key).count().where("count > 1").count() == 0


def test_results_do_not_depend_on_input_split_or_order(spark, tables_dir):
    watch = read_watch_log(spark, tables_dir, [viewing.APRIL])
    base = sorted(spark_rows(viewing_ops.viewing_profile(viewing_ops.usable_views(watch), dt.date(2022, 4, 1), 30)))
    search_rows = read_search_log(spark, tables_dir, search.PERIODS)
    dictionary = read_dictionary(spark, tables_dir)
    trend = sorted(spark_rows(search_ops.search_trend(search_rows, dictionary)))
    for n in (1, 13):
        shuffled = watch.repartition(n).sortWithinPartitions(F.col("_id").desc())
        again = viewing_ops.viewing_profile(viewing_ops.usable_views(shuffled), dt.date(2022, 4, 1), 30)
        assert sorted(spark_rows(again)) == base
        moved = search_rows.repartition(n).sortWithinPartitions(F.col("event_id").desc())
        assert sorted(spark_rows(search_ops.search_trend(moved, dictionary))) == trend
