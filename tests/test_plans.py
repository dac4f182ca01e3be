"""Physical plans: filters reach the scan, only needed columns are read, few shuffles, no Python."""

from tests.conftest import data_dir
from viewtrend.plans import logs, search, viewing

TABLES = data_dir("sf0.001")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(plan: str) -> int:
    return plan.count("Exchange hashpartitioning") + plan.count("Exchange rangepartitioning")


def test_profile_is_one_scan_and_one_shuffle(spark):
    plan = plan_of(viewing.viewing_profile(spark, TABLES))
    assert plan.count("FileScan parquet") == 1
    assert exchanges(plan) == 1
    assert "GreaterThanOrEqual(log_day,2022-04-01)" in plan and "LessThanOrEqual(log_day,2022-04-30)" in plan
    assert "ReadSchema: struct<_source:struct<Contract:string,TotalDuration:bigint,AppName:string>,log_day:date>" in plan
    assert "Python" not in plan


def test_trend_broadcasts_the_dictionary_and_runs_no_python(spark):
    plan = plan_of(search.search_trend(spark, TABLES))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "PushedFilters: [IsNotNull(category), Or(And(GreaterThanOrEqual(log_day,2022-06-01)" in plan
    assert "ReadSchema: struct<log_day:date,user_id:string,keyword:string,category:string>" in plan
    assert "Python" not in plan
    assert exchanges(plan) == 2


def test_leaderboard_reads_three_columns(spark):
    plan = plan_of(search.keyword_leaderboard(spark, TABLES))
    assert "ReadSchema: struct<log_day:date,keyword:string,category:string>" in plan
    assert "Python" not in plan


def test_top_three_limits_groups_before_the_window_shuffle(spark):
    plan = plan_of(search.user_month_top_three_keywords(spark, TABLES))
    assert "WindowGroupLimit" in plan


def test_top_n_keywords_does_not_sort_globally(spark):
    plan = plan_of(search.top_n_keywords(spark, TABLES))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_quality_report_counts_distinct_ids_without_expanding_rows(spark):
    plan = plan_of(logs.watch_quality_report(spark, TABLES))
    assert "Expand" not in plan
