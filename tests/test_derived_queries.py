"""Queries built on other queries, checked against plain-Python or NumPy recomputation of their inputs."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from storymetrics.plans import analysis as P
from storymetrics.plans import studies as St
from storymetrics.plans import text as X

from test_stats_and_ranking import numpy_density


@pytest.fixture(scope="module")
def freq(spark, sf001):
    return [r.asDict() for r in P.tag_frequency(spark, sf001).collect()]


def ranked(rows, key, n, order):
    groups = defaultdict(list)
    for r in rows:
        groups[key(r)].append(r)
    out = {}
    for k, rs in groups.items():
        for i, r in enumerate(sorted(rs, key=order)[:n]):
            out[(*k, i + 1)] = r
    return out


def test_top_tags_and_cloud_terms(spark, sf001, freq):
    expected = ranked(freq, lambda r: (r["corpus"], r["kind"]), 10, lambda r: (-r["n"], r["tag"]))
    got = {(r.corpus, r.kind, r.rank): (r.tag, r.n) for r in P.top_tags(spark, sf001).collect()}
    assert got == {k: (r["tag"], r["n"]) for k, r in expected.items()}
    frequent = [r for r in freq if r["kind"] == "other_tags" and r["n"] >= 10]
    expected = ranked(frequent, lambda r: (r["corpus"],), 30, lambda r: (-r["n"], r["tag"]))
    got = {(r.corpus, r.rank): (r.tag, r.n) for r in P.tag_cloud_terms(spark, sf001).collect()}
    assert got == {k: (r["tag"], r["n"]) for k, r in expected.items()}


def test_tag_lift_from_contrasts(spark, sf001):
    sides = {}
    for kind, job in (("warnings", P.warning_contrast), ("categories", P.category_contrast), ("relationships", P.relationship_contrast)):
        for r in job(spark, sf001).collect():
            sides.setdefault((r.corpus, kind, r.tag), {})[r.contains] = (r.works, r.hits_per_work)
    got = {(r.corpus, r.kind, r.tag): r for r in P.tag_lift(spark, sf001).collect()}
    assert set(got) == set(sides)
    for key, s in sides.items():
        w, wo = s.get(True, (0, None)), s.get(False, (0, None))
        r = got[key]
        assert (r.with_works, r.without_works) == (w[0], wo[0])
        assert r.prevalence == pytest.approx(w[0] / (w[0] + wo[0]))
        gap = None if w[1] is None or wo[1] is None else w[1] - wo[1]
        ratio = None if w[1] is None or not wo[1] else w[1] / wo[1]
        assert (r.hits_gap is None) == (gap is None) and (gap is None or r.hits_gap == pytest.approx(gap))
        assert (r.hits_ratio is None) == (ratio is None) and (ratio is None or r.hits_ratio == pytest.approx(ratio))


def test_word_frequency_sums_tokens(spark, sf001):
    counts = defaultdict(Counter)
    for r in X.clean_tokens(spark, sf001).collect():
        counts[r.corpus].update(r.tokens)
    got = {(r.corpus, r.word): r.n for r in X.word_frequency(spark, sf001).collect()}
    assert got == {(c, w): n for c, f in counts.items() for w, n in f.items()}


def test_density_query_matches_numpy(spark, sf001):
    values = {
        "all": [r.words_per_work for r in P.author_profile(spark, sf001).collect()],
        "top": [r.words_per_work for r in P.top_authors(spark, sf001).collect()],
    }
    grid = np.array([50000 * i / 511 for i in range(512)])
    exact = defaultdict(dict)
    for r in P.density(spark, sf001).collect():
        exact[r.cohort][r.i] = r.density
    binned = defaultdict(dict)
    for r in P.binned_density(spark, sf001).collect():
        binned[r.cohort][r.i] = r.density
    for cohort, vals in values.items():
        kept = [v for v in vals if v is not None and 0 <= v <= 50000]
        if len(kept) < 2:
            assert cohort not in exact
            continue
        expected = numpy_density(kept, grid)
        got = np.array([exact[cohort][i] for i in range(512)])
        assert np.allclose(got, expected, rtol=1e-9, atol=1e-15)
        approx = np.array([binned[cohort][i] for i in range(512)])
        assert np.all(np.abs(approx - expected) <= 0.01 * expected.max())


def test_violin_query_matches_numpy(spark, sf001):
    works = P.load_works(spark, sf001).collect()
    got = defaultdict(dict)
    for r in P.violin_stats(spark, sf001).collect():
        got[(r.metric, r.rating)][r.i] = (r.grid, r.density)
    for metric in ("hits", "kudos"):
        groups = defaultdict(list)
        for w in works:
            if w[metric] is not None:
                groups[w.rating].append(float(w[metric]))
        for rating, vals in groups.items():
            if len(vals) < 2:
                assert (metric, rating) not in got
                continue
            lo, hi = min(vals), max(vals)
            grid = np.array([lo + i * (hi - lo) / 511 for i in range(512)])
            expected = numpy_density(vals, grid)
            series = got[(metric, rating)]
            assert np.allclose([series[i][0] for i in range(512)], grid)
            assert np.allclose([series[i][1] for i in range(512)], expected, rtol=1e-9, atol=1e-15)


def test_readability_rollups(spark, sf001):
    scored = [r.asDict() for r in X.scored_works(spark, sf001).collect()]
    by_author = defaultdict(list)
    for r in scored:
        by_author[(r["corpus"], r["author"])].append(r)
    got = {(r.corpus, r.author): r for r in X.author_readability(spark, sf001).collect()}
    assert set(got) == set(by_author)
    for key, rows in by_author.items():
        g = got[key]
        titles = {r["title"] for r in rows}
        assert g.n_works == len(titles)
        assert g.hits == sum(r["hits"] or 0 for r in rows)
        grades = [r["grade_level"] for r in rows]
        mean_grade = None if any(x is None for x in grades) else sum(grades) / len(grades)
        assert (g.mean_grade is None) == (mean_grade is None) and (mean_grade is None or g.mean_grade == pytest.approx(mean_grade))
    cohorts = {(r.corpus, r.cohort): r for r in X.cohort_readability(spark, sf001).collect()}
    for corpus in {c for c, _ in by_author}:
        authors = [a for c, a in by_author if c == corpus]
        per_row = {a: sum(r["hits"] or 0 for r in by_author[(corpus, a)]) / len(by_author[(corpus, a)]) for a in authors}
        k = (len(authors) * 10 + 99) // 100
        top = sorted(authors, key=lambda a: (-per_row[a], a))[:k]
        assert cohorts[(corpus, "top")].authors == len(top)
        grades = [got[(corpus, a)].mean_grade for a in top if got[(corpus, a)].mean_grade is not None]
        expected = sum(grades) / len(grades) if grades else None
        value = cohorts[(corpus, "top")].mean_grade
        assert (value is None) == (expected is None) and (expected is None or value == pytest.approx(expected))


def test_report_sections_repeat_the_queries(spark, sf001):
    report = St.popularity_report(spark, sf001).where("section = 'yearly_engagement'").collect()
    got = {(r.corpus, r.key, r.metric): r.value for r in report}
    for r in P.yearly_engagement(spark, sf001).collect():
        assert got[(r.corpus, str(r.year), "hits")] == float(r.hits)
        value = got[(r.corpus, str(r.year), "kudos_per_100_hits")]
        assert (value is None and r.kudos_per_100_hits is None) or math.isclose(value, r.kudos_per_100_hits)
