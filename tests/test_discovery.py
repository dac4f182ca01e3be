"""Suggestions, near spellings and second attempts against SQL, brute force and later searches."""

from __future__ import annotations

import random
import unicodedata
from itertools import islice

import pytest

from tests.conftest import assert_same_rows, data_dir, duck
from viewtrend.operators.matching import near_texts
from viewtrend.operators.recommend import recommend
from viewtrend.plans import discovery

CASES = [
    (discovery.search_reformulations, discovery.SEARCH_REFORMULATIONS_SQL),
    (discovery.genre_trend_by_platform, discovery.GENRE_TREND_BY_PLATFORM_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, tables_dir, query, sql):
    assert_same_rows(query(spark, tables_dir), duck(tables_dir), sql)


@pytest.mark.parametrize("seconds", [700, 1800, 86_400])
def test_slice_length_changes_no_reformulation(spark, seconds):
    tables = data_dir("sf0.01")
    found = discovery.search_reformulations(spark, tables, slice_seconds=seconds)
    assert_same_rows(found, duck(tables), discovery.SEARCH_REFORMULATIONS_SQL)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_texts_finds_every_pair(spark):
    rng = random.Random(4)
    words = lambda n: {"".join(rng.choices("abé漢", k=rng.choice([1, 2, 4, 5, 6, 9, 10, 14, 21]))) for _ in range(n)}
    left, right = words(300), words(150)
    left |= {w[:3] + "b" + w[4:] for w in right} | {w[1:] + "a" for w in right if len(w) > 4} | {"x" * 500}
    found = near_texts(spark.createDataFrame([(w,) for w in left], "text string"), spark.createDataFrame([(w,) for w in right], "reference string"))
    want = {(a, b, d) for a in left for b in right for d in [edit_distance(a, b) if abs(len(a) - len(b)) <= 6 else 10**6] if 5 * d <= max(len(a), len(b))}
    assert sorted(map(tuple, found.collect())) == sorted(want)


def fold(text: str) -> str:
    bare = "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")
    return " ".join(bare.lower().replace("đ", "d").split())


def test_near_matches_equal_a_comparison_of_all_pairs(spark, tables_dir):
    con = duck(tables_dir)
    submitted = f"SELECT keyword, COUNT(*) FROM ({discovery.SUBMITTED_SQL}) WHERE keyword IS NOT NULL AND keyword NOT IN (SELECT keyword FROM keyword_genre) GROUP BY 1"
    known = {k: fold(k) for (k,) in con.execute("SELECT DISTINCT keyword FROM keyword_genre").fetchall()}
    want = []
    for keyword, searches in con.execute(submitted).fetchall():
        own, near = fold(keyword), {}
        for other, text in known.items():
            longest = max(len(own), len(text))
            if own and text and 5 * abs(len(own) - len(text)) <= longest and 5 * (d := edit_distance(own, text)) <= longest:
                near[other] = d
        want += [(keyword, other, d, searches) for other, d in near.items() if d == min(near.values())]
    assert want
    assert sorted(map(tuple, discovery.dictionary_near_matches(spark, tables_dir).collect())) == sorted(want)


def test_recommendations_are_new_complete_and_without_gaps(spark):
    rng = random.Random(6)
    items = [f"i{n:02}" for n in range(40)]
    own = {f"u{n}": set(rng.sample(items[:30], rng.randrange(1, 6))) for n in range(60)}
    own |= {"shared": set(items[:35]), "all": set(items), "loner": {"only here"}}
    choices = spark.createDataFrame([(u, i) for u, chosen in own.items() for i in chosen for _ in range(2)], "user string, item string")
    found = {}
    for row in sorted(recommend(choices, top=10, basket=8, neighbours=5).collect()):
        found.setdefault(row.user, []).append((row.position, row.item))
    everything = set().union(*own.values())
    for user, chosen in own.items():
        listed = [i for _, i in found.get(user, [])]
        assert [p for p, _ in found.get(user, [])] == list(range(1, 1 + min(10, len(everything - chosen))))
        assert len(set(listed)) == len(listed) and not chosen & set(listed)


def test_recommendations_meet_later_searches(spark):
    tables = data_dir("sf0.1")
    lists = {}
    for row in sorted(discovery.title_recommendations(spark, tables).collect()):
        lists.setdefault(row.user_id, []).append(row.keyword)
    con = duck(tables)
    searches = "SELECT DISTINCT user_id, lower(keyword) FROM search_log WHERE category = 'enter' AND user_id <> '' AND keyword <> '' AND log_day BETWEEN '{}' AND '{}'"
    before, after, users = {}, {}, {}
    for found, days in ((before, ("2022-06-01", "2022-06-14")), (after, ("2022-07-01", "2022-07-14"))):
        for user, keyword in con.execute(searches.format(*days)).fetchall():
            found.setdefault(user, set()).add(keyword)
    for own in before.values():
        for keyword in own:
            users[keyword] = users.get(keyword, 0) + 1
    assert set(lists) == set(before)
    active = [u for u in before if u in after]
    assert sum(bool(after[u] & set(lists[u])) for u in active) > 0.4 * len(active)
    popular = sorted(users, key=lambda k: (-users[k], k))
    usual = {u: set(islice((k for k in popular if k not in own), 10)) for u, own in before.items()}
    assert sum(set(lists[u]) != usual[u] for u in lists) > 0.9 * len(lists)
