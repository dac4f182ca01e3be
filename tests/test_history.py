"""Label history of contracts: in bulk, day by day, and repeated."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir, duck, spark_rows
from viewtrend.functions.dates import days_of
from viewtrend.plans import history, viewing
from viewtrend.session import work_dir
from viewtrend.sources.tables import read_watch_log


def test_history_matches_sql(spark, tables_dir):
    found, con = history.profile_history(spark, tables_dir), duck(tables_dir)
    assert_same_rows(found, con, history.PROFILE_HISTORY_SQL)
    now = found.where("valid_to is null").select("Contract", *history.LABELS)
    assert_same_rows(now, con, f"SELECT Contract, {', '.join(history.LABELS)} FROM ({viewing.VIEWING_PROFILE_SQL})")


def test_days_can_come_one_by_one_and_the_latest_again(spark):
    watch, path = read_watch_log(spark, data_dir("odd")), work_dir(spark, "history")
    days = days_of([("2022-04-01", "2022-04-06")])
    table = lambda p: sorted(map(str, spark_rows(history.read_history(spark, p))))
    for day in days:
        history.extend_history(watch, path, days[0], day)
    at_once = work_dir(spark, "history")
    history.extend_history(watch, at_once, days[0], days[-1])
    want = table(at_once)
    assert len(want) > 1 and table(path) == want

    history.extend_history(watch.where("log_day < '2022-04-06'"), path, days[0], days[-1])
    assert table(path) != want
    for _ in range(2):
        history.extend_history(watch, path, days[0], days[-1])
        assert table(path) == want
    with pytest.raises(ValueError, match="latest"):
        history.extend_history(watch, path, days[0], days[2])
