"""Hand-checked results on a small works table whose rows the test builds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storymetrics.functions.cells import kudos_rate
from storymetrics.operators import authors as A
from storymetrics.operators import engagement as E
from storymetrics.operators import stats as S
from storymetrics.operators import tags as T

SCHEMA = (
    "x bigint, work_id bigint, corpus string, author string, title string, date_published date, hits bigint, "
    "kudos bigint, bookmarks bigint, words bigint, current_chapter int, rating string, fandoms array<string>, "
    "relationships array<string>, warnings array<string>, categories array<string>"
)


def D(s):
    return dt.date.fromisoformat(s)


ROWS = [
    (1, 1, "A", "ann", "t1", D("2020-01-01"), 100, 10, 1, 1000, 1, "General Audiences", ["A"], ["X/Y"], ["No Archive Warnings Apply"], ["F/M"]),
    (2, 2, "A", "ann", "t1", D("2020-01-11"), 300, 15, 0, 3000, 2, "Mature", ["A", "B"], ["X & Y", "X/Y"], None, ["Gen"]),
    (3, 3, "A", "ann", "t2", D("2020-01-21"), 800, 20, 0, 2000, 1, "Mature", ["A"], ["X/Z"], ["Underage"], None),
    (4, 4, "A", "bob", "t3", D("2021-06-01"), 0, 0, 0, 50, 1, "Not Rated", ["A"], None, [], []),
    (5, 5, "A", "bob", "t4", D("2021-07-01"), None, 5, 0, None, None, "Explicit", None, [], None, None),
    (6, 6, "B", "cyd", "t5", D("2020-03-01"), 9000, 90, 2, 60000, 3, "Explicit", ["B"], ["X/Y"], None, None),
    (7, 7, "B", "Anonymous", "t6", D("2000-12-31"), 50, 5, 0, 100, 1, "Teen And Up Audiences", ["B"], ["Y/Z"], None, None),
    (8, 8, "B", "cyd", "t7", D("2020-03-01"), 1000, 100, 0, 101, 1, "Mature", ["B"], None, None, None),
]


@pytest.fixture(scope="module")
def works(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def by_key(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_yearly_engagement(works):
    got = by_key(E.yearly_engagement(works, after=2000).collect(), "corpus", "year")
    assert set(got) == {("A", 2020), ("A", 2021), ("B", 2020)}
    a20 = got[("A", 2020)]
    assert (a20.works, a20.hits, a20.kudos, a20.hits_per_work, a20.kudos_per_100_hits) == (3, 1200, 45, 400.0, 3.75)
    a21 = got[("A", 2021)]
    assert (a21.works, a21.hits, a21.kudos, a21.hits_per_work, a21.kudos_per_100_hits) == (2, 0, 5, 0.0, None)
    b20 = got[("B", 2020)]
    assert (b20.works, b20.hits, b20.kudos, b20.hits_per_work) == (2, 10000, 190, 5000.0)
    assert b20.kudos_per_100_hits == pytest.approx(1.9)


def test_kudos_rate_is_mean_of_ratios(works):
    first_three = works.where(F.col("x") <= 3)
    mean = first_three.select(F.avg(kudos_rate("kudos", "hits"))).first()[0]
    assert mean == pytest.approx(5.833333, abs=1e-6)


def test_hits_per_work_denominators(works):
    a = works.where(F.col("corpus") == "A")
    assert a.select((F.sum("hits") / F.count(F.lit(1)))).first()[0] == 240.0
    assert a.select(F.avg("hits")).first()[0] == 300.0


def test_author_profile_counts(works):
    titles = by_key(A.author_profile(works).collect(), "author")
    assert titles[("ann",)].hits_per_work == 600.0
    assert titles[("bob",)].total_words is None
    rows = by_key(A.author_profile(works, count="rows").collect(), "author")
    assert rows[("ann",)].hits_per_work == 400.0


def test_top_ten_percent(works):
    top = A.top_authors(works).collect()
    assert [(r.rank, r.author) for r in top] == [(1, "cyd")]


def test_crossover_flags(spark, works):
    tags = spark.createDataFrame([("A", "A", "A"), ("B", "B", "B")], "corpus string, search_tag string, home_fandom string")
    flags = E.with_home_fandom(works.where(F.col("corpus") == "A"), tags).select("x", E.crossover_flag().alias("c"))
    assert sorted(r.x for r in flags.collect() if r.c) == [2, 5]


def test_relationship_frequency_merges_ampersand(works):
    freq = {r.tag: r.n for r in T.tag_frequency(works, kinds=["relationships"], by=()).collect()}
    assert freq == {"X/Y": 4, "X/Z": 1, "Y/Z": 1}


def test_contrast_counts_each_work_once(works):
    one_show = works.withColumn("corpus", F.lit("all"))
    got = by_key(T.relationship_contrast(one_show, n=1).collect(), "contains")
    assert got[(True,)].works == 3 and got[(True,)].hits_per_work == pytest.approx(3133.333333, abs=1e-6)
    assert got[(False,)].works == 5 and got[(False,)].hits_per_work == pytest.approx(462.5)


@pytest.mark.parametrize("whole", [True, False])
def test_box_quartiles_after_bounds(works, whole):
    got = by_key(S.box_stats(works, "hits", ["corpus"], bounds=(0, 7000), whole_numbers=whole).collect(), "corpus")
    assert (got[("A",)].q1, got[("A",)].median, got[("A",)].q3) == (75.0, 200.0, 425.0)
    assert (got[("B",)].q1, got[("B",)].median, got[("B",)].q3) == (287.5, 525.0, 762.5)
    assert got[("A",)].n == 4 and got[("B",)].n == 2


def test_author_trend_and_correlation(spark, works):
    chosen = spark.createDataFrame([("ann",), ("bob",), ("cyd",)], "author string")
    trends = by_key(A.author_trends(works, chosen).collect(), "author", "metric")
    assert trends[("ann", "hits")].slope == pytest.approx(35.0)
    assert trends[("cyd", "hits")].slope is None
    corr = by_key(A.author_time_correlation(works, chosen, chosen.limit(0)).collect(), "author")
    assert corr[("ann",)].correlation == pytest.approx(0.970725, abs=1e-6)
    assert corr[("bob",)].correlation is None
    assert corr[("cyd",)].correlation is None


def test_top_authors_per_show(works):
    per_show = {(r.corpus, r.rank): r.author for r in A.top_authors(works, by=["corpus"]).collect()}
    assert per_show == {("A", 1): "ann", ("B", 1): "cyd"}
