"""Command line: report by name and the viewing-profile job."""

import tempfile

from tests.conftest import assert_same_rows, data_dir, duck
from viewtrend import cli
from viewtrend.plans import search, viewing


def test_report_command_writes_the_report(spark):
    out = tempfile.mkdtemp(prefix="run-") + "/trend"
    cli.main(["report", "search_trend", "--tables", data_dir("sf0.001"), "--output", out])
    assert_same_rows(spark.read.parquet(out), duck(data_dir("sf0.001")), search.SEARCH_TREND_SQL)


def test_report_index_covers_profile(spark):
    from viewtrend.plans.reports import REPORTS

    assert REPORTS["viewing_profile"] is viewing.viewing_profile
    assert "search_sessions" in REPORTS and "keyword_cosearch_pairs" in REPORTS
