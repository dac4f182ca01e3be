"""Genres for searched keywords, and the dictionary that carries them to the trend job."""

from __future__ import annotations

import unicodedata

from tests.conftest import assert_same_rows, data_dir, duck, spark_rows
from viewtrend.operators.search import search_trend
from viewtrend.plans import discovery, labelling
from viewtrend.plans.graph import keyword_genre_propagation
from viewtrend.plans.search import SUBMITTED_SQL
from viewtrend.session import work_dir
from viewtrend.sources.daily_files import read_dictionary_csv
from viewtrend.sources.tables import read_dictionary, read_search_log


def spelling(text):
    return " ".join(unicodedata.normalize("NFC", text).lower().split())


def test_each_keyword_takes_the_first_source_that_knows_it(spark, tables_dir):
    path, con = work_dir(spark, "dictionary"), duck(tables_dir)
    found = spark_rows(labelling.extended_dictionary(spark, tables_dir, dictionary_path=path))
    entries = con.execute("SELECT keyword, category FROM keyword_genre WHERE category IS NOT NULL ORDER BY category DESC").fetchall()
    suggested = {k: g for k, g, *_ in spark_rows(keyword_genre_propagation(spark, tables_dir))}
    exact, spelled = dict(entries), {spelling(k): g for k, g in entries}
    want = []
    for keyword, n in con.execute(f"SELECT lower(keyword), COUNT(*) FROM ({SUBMITTED_SQL}) WHERE keyword <> '' GROUP BY 1").fetchall():
        known = {"dictionary": exact.get(keyword), "spelling": spelled.get(spelling(keyword)), "cosearch": suggested.get(keyword)}
        source, genre = next(((s, g) for s, g in known.items() if g is not None), ("none", None))
        want.append((keyword, genre, source, n))
    assert sorted(found, key=str) == sorted(want, key=str)
    assert {"dictionary", "spelling", "cosearch"} <= {row[2] for row in found}

    written = spark_rows(read_dictionary_csv(spark, path))
    by_hand = spark_rows(read_dictionary(spark, tables_dir))
    new = [row for row in written if row not in by_hand]
    assert sorted((k, g) for _, k, g in new) == sorted((k, g) for k, g, s, _ in found if s in ("spelling", "cosearch"))
    assert len(written) == len(by_hand) + len(new)
    numbers = [n for n, *_ in new]
    assert len(set(numbers)) == len(numbers) and not set(numbers) & {n for n, *_ in by_hand}


def test_the_trend_reads_the_extended_dictionary(spark):
    tables, path = data_dir("sf0.01"), work_dir(spark, "dictionary")
    labelling.extended_dictionary(spark, tables, dictionary_path=path)
    search = read_search_log(spark, tables, labelling.PERIODS)
    users = [search_trend(search, d, lower=True).count() for d in (read_dictionary(spark, tables), read_dictionary_csv(spark, path))]
    assert users[1] > users[0] > 0


def test_plan_interest_matches_sql(spark, tables_dir):
    assert_same_rows(discovery.plan_genre_interest(spark, tables_dir), duck(tables_dir), discovery.PLAN_GENRE_INTEREST_SQL)
