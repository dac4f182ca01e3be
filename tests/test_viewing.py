"""Viewing reports against DuckDB statements of the same results."""

import bisect

import pytest

from tests.conftest import assert_same_rows, duck, spark_rows
from viewtrend.plans import viewing as plans

CASES = [
    (plans.classified_views, plans.CLASSIFIED_VIEWS_SQL),
    (plans.daily_duration, plans.DAILY_DURATION_SQL),
    (plans.pivot_duration, plans.PIVOT_DURATION_SQL),
    (plans.activity_count, plans.ACTIVITY_COUNT_SQL),
    (plans.dominant_content_type, plans.DOMINANT_CONTENT_TYPE_SQL),
    (plans.content_taste, plans.CONTENT_TASTE_SQL),
    (plans.viewing_profile, plans.VIEWING_PROFILE_SQL),
    (plans.monthly_viewing_profile, plans.MONTHLY_VIEWING_PROFILE_SQL),
    (plans.viewing_interest_change, plans.VIEWING_INTEREST_CHANGE_SQL),
    (plans.unmapped_app_codes, plans.UNMAPPED_APP_CODES_SQL),
    (plans.content_type_daily_totals, plans.CONTENT_TYPE_DAILY_TOTALS_SQL),
    (plans.taste_combination_counts, plans.TASTE_COMBINATION_COUNTS_SQL),
    (plans.activeness_by_most_watch, plans.ACTIVENESS_BY_MOST_WATCH_SQL),
    (plans.monthly_contract_retention, plans.MONTHLY_CONTRACT_RETENTION_SQL),
    (plans.contract_devices, plans.CONTRACT_DEVICES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, tables_dir, query, sql):
    assert_same_rows(query(spark, tables_dir), duck(tables_dir), sql)


def test_approx_quantiles_within_one_percent_of_rank(spark, tables_dir):
    con = duck(tables_dir)
    durations = {}
    for t, d in con.execute(f"SELECT Type, TotalDuration FROM ({plans.usable_views_sql(plans.APRIL_FILTER)}) "
                            "WHERE TotalDuration IS NOT NULL").fetchall():
        durations.setdefault(t, []).append(d)
    got = {r[0]: r[1:] for r in spark_rows(plans.approx_duration_quantiles(spark, tables_dir))}
    assert set(got) == set(durations)
    for t, values in durations.items():
        values.sort()
        n = len(values)
        assert got[t][0] == n
        for q, value in zip((0.5, 0.9, 0.99), got[t][1:]):
            lo = bisect.bisect_left(values, value)
            hi = bisect.bisect_right(values, value)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (t, q, value)


def test_approx_daily_contracts_within_five_percent(spark, tables_dir):
    exact = dict(duck(tables_dir).execute(
        "SELECT log_day, COUNT(DISTINCT _source.Contract) FROM watch_log "
        "WHERE _source IS NOT NULL AND _source.Contract IS NOT NULL GROUP BY 1").fetchall())
    got = dict(spark_rows(plans.approx_daily_active_contracts(spark, tables_dir)))
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
