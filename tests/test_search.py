"""Search reports against DuckDB statements of the same results."""

import pytest

from tests.conftest import assert_same_rows, duck, spark_rows
from viewtrend.plans import search as plans

CASES = [
    (plans.keyword_leaderboard, plans.KEYWORD_LEADERBOARD_SQL, True),
    (plans.labelled_leaderboard, plans.LABELLED_LEADERBOARD_SQL, False),
    (plans.top_n_keywords, plans.TOP_N_KEYWORDS_SQL, True),
    (plans.user_keyword_counts, plans.USER_KEYWORD_COUNTS_SQL, False),
    (plans.user_month_top_keyword, plans.USER_MONTH_TOP_KEYWORD_SQL, False),
    (plans.user_month_top_three_keywords, plans.USER_MONTH_TOP_THREE_KEYWORDS_SQL, False),
    (plans.search_trend, plans.SEARCH_TREND_SQL, False),
    (plans.search_trend_lowercase, plans.SEARCH_TREND_LOWERCASE_SQL, False),
    (plans.genre_transition_counts, plans.GENRE_TRANSITION_COUNTS_SQL, False),
    (plans.trend_summary, plans.TREND_SUMMARY_SQL, False),
    (plans.genre_search_counts, plans.GENRE_SEARCH_COUNTS_SQL, False),
    (plans.user_genre_share, plans.USER_GENRE_SHARE_SQL, False),
    (plans.unknown_keywords, plans.UNKNOWN_KEYWORDS_SQL, False),
    (plans.dictionary_coverage, plans.DICTIONARY_COVERAGE_SQL, False),
    (plans.rising_keywords, plans.RISING_KEYWORDS_SQL, False),
    (plans.keyword_counts_by_day, plans.KEYWORD_COUNTS_BY_DAY_SQL, False),
    (plans.daily_top_keyword, plans.DAILY_TOP_KEYWORD_SQL, False),
    (plans.keyword_action_rates, plans.KEYWORD_ACTION_RATES_SQL, False),
    (plans.searches_by_hour, plans.SEARCHES_BY_HOUR_SQL, False),
    (plans.heavy_users, plans.HEAVY_USERS_SQL, True),
    (plans.keyword_variant_groups, plans.KEYWORD_VARIANT_GROUPS_SQL, False),
    (plans.approx_heavy_keywords, plans.APPROX_HEAVY_KEYWORDS_EXACT_SQL, False),
    (plans.dictionary_load, plans.DICTIONARY_LOAD_SQL, False),
    (plans.new_keywords_by_day, plans.NEW_KEYWORDS_BY_DAY_SQL, False),
    (plans.platform_top_keywords, plans.PLATFORM_TOP_KEYWORDS_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[q.__name__ for q, _, _ in CASES])
def test_matches_sql(spark, tables_dir, query, sql, ordered):
    assert_same_rows(query(spark, tables_dir), duck(tables_dir), sql, ordered=ordered)


def test_approx_distinct_users_within_bounds(spark, tables_dir):
    got = dict(spark_rows(plans.approx_distinct_users_per_keyword(spark, tables_dir)))
    exact = dict(duck(tables_dir).execute(plans.APPROX_DISTINCT_USERS_EXACT_SQL).fetchall())
    assert set(got) == set(exact)
    errors = [abs(got[k] - exact[k]) / max(exact[k], 1) for k in exact]
    assert max(errors, default=0) <= 0.25
    assert sum(e <= 0.10 for e in errors) >= 0.95 * len(errors)
