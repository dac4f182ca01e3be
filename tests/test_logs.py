"""Log hygiene reports against DuckDB statements of the same results."""

import pytest

from tests.conftest import assert_same_rows, duck, spark_rows
from viewtrend.plans import logs as plans

CASES = [
    (plans.watch_log_landing, plans.WATCH_LOG_LANDING_SQL),
    (plans.search_log_landing, plans.SEARCH_LOG_LANDING_SQL),
    (plans.flatten_envelope, plans.FLATTEN_ENVELOPE_SQL),
    (plans.search_log_dedup, plans.SEARCH_LOG_DEDUP_SQL),
    (plans.watch_log_dedup, plans.WATCH_LOG_DEDUP_SQL),
    (plans.watch_quality_report, plans.WATCH_QUALITY_REPORT_SQL),
    (plans.search_quality_report, plans.SEARCH_QUALITY_REPORT_SQL),
    (plans.late_arrival_summary, plans.LATE_ARRIVAL_SUMMARY_SQL),
    (plans.search_sessions, plans.SEARCH_SESSIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, tables_dir, query, sql):
    assert_same_rows(query(spark, tables_dir), duck(tables_dir), sql)


def test_landing_plus_quarantine_is_input(spark, tables_dir):
    landed = plans.watch_log_landing(spark, tables_dir).count()
    held = plans.watch_log_quarantine(spark, tables_dir).count()
    assert landed + held == spark.read.parquet(f"{tables_dir}/watch_log.parquet").count()


def test_sessions_do_not_depend_on_bucket_width(spark, tables_dir):
    from viewtrend.operators.sessions import sessionize
    from viewtrend.operators.quality import dedupe

    raw = spark.read.parquet(f"{tables_dir}/search_log.parquet").where("user_id IS NOT NULL")
    a = sorted(spark_rows(sessionize(raw, bucket_seconds=600)), key=repr)
    b = sorted(spark_rows(sessionize(raw, bucket_seconds=7 * 86400)), key=repr)
    c = sorted(spark_rows(sessionize(dedupe(raw, "event_id"), bucket_seconds=3600, event_id=None)), key=repr)
    assert a == b == c
