"""Debuts, tag pairs and drivers of popularity against SQL, plain counting and numpy."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from pyspark.sql import functions as F

from helpers import canon_rows, duckdb_rows
from storymetrics.operators.drivers import PREDICTORS, RATINGS, least_squares
from storymetrics.operators.forecast import forecast_errors, predict, sums_of_products, train, with_traits
from storymetrics.operators.tags import tag_pairs
from storymetrics.plans import advice
from storymetrics.plans import analysis as P


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_debuts_match_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert canon_rows(advice.debut_reception(spark, data_dir).collect()) == canon_rows(duckdb_rows(data_dir, advice.DEBUT_RECEPTION_SQL))


def mean(values):
    known = [v for v in values if v is not None]
    return sum(known) / len(known) if known else None


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_tag_pairs_match_counting(spark, data_root, folder):
    works = P.load_works(spark, f"{data_root}/{folder}")
    shows = defaultdict(list)
    for r in works.select("corpus", "hits", "other_tags").collect():
        shows[r.corpus].append((r.hits, {t for t in r.other_tags or [] if t}))
    expected = []
    for corpus, own in shows.items():
        single = Counter(t for _, tags in own for t in tags)
        for (a, b), n in Counter(p for _, tags in own for p in combinations(sorted(tags), 2)).items():
            if n >= 10:
                both, one = ([h for h, tags in own if (a in tags) + (b in tags) == k] for k in (2, 1))
                expected.append((corpus, a, b, n, n * len(own) / (single[a] * single[b]), mean(both), mean(one)))
    assert expected or folder == "odd"
    assert canon_rows(tag_pairs(works).collect()) == canon_rows(expected)


def test_pairs_follow_a_worked_example(spark):
    # Made-up works: 20 of 40 have A, 16 have B, 10 have both.
    tags = [["B", "A", "A"]] * 10 + [["A", ""]] * 10 + [["B"]] * 6 + [None] * 14
    works = spark.createDataFrame([(i, "s", 10 if i < 10 else None, t) for i, t in enumerate(tags)], "x long, corpus string, hits long, other_tags array<string>")
    assert [tuple(r) for r in tag_pairs(works).collect()] == [("s", "A", "B", 10, 1.25, 10.0, None)]


def test_drivers_match_numpy(spark, sf001):
    got = defaultdict(dict)
    for r in advice.popularity_drivers(spark, sf001).collect():
        got[r.corpus][r.predictor] = r
    works = P.load_works(spark, sf001).join(P.work_flags(spark, sf001).drop("corpus", "work_id"), "x").collect()
    for corpus, found in got.items():
        assert set(found) == set(PREDICTORS)
        own = [r for r in works if r.corpus == corpus and None not in (r.hits, r.words, r.current_chapter, r.date_published) and r.rating in ("Not Rated", *RATINGS)]
        value = lambda r, p: 1 if p == "intercept" else r.date_published.toordinal() - 719163 if p == "published" else r.rating == p if p in RATINGS else r[p]
        used = [p for p in PREDICTORS if p == "intercept" or len({value(r, p) for r in own}) > 1]
        x = np.array([[float(value(r, p)) for p in used] for r in own])
        y = np.array([float(r.hits) for r in own])
        assert {r.works for r in found.values()} == {len(own)}
        assert all(found[p].coefficient is None for p in PREDICTORS if p not in used)
        scale = np.abs(x).max(axis=0)
        if np.linalg.matrix_rank(x / scale) < len(used):
            assert all(r.coefficient is None and r.std_error is None for r in found.values())
            continue
        b, *_ = np.linalg.lstsq(x / scale, y, rcond=None)
        variance = ((y - x / scale @ b) ** 2).sum() / (len(own) - len(used)) * np.linalg.inv((x / scale).T @ (x / scale)).diagonal()
        for p, coefficient, error in zip(used, b / scale, np.sqrt(variance) / scale, strict=True):
            assert found[p].coefficient == pytest.approx(coefficient, rel=1e-6, abs=1e-9 * abs(y).max())
            assert found[p].std_error == pytest.approx(error, rel=1e-6)


def test_dependent_and_constant_predictors():
    def fit(columns, hits):
        columns = {"intercept": [1] * len(hits), **columns}
        every = {**columns, "hits": hits}
        sums = {(a, b): sum(map(int.__mul__, u, v)) for a, u in every.items() for b, v in every.items()}
        return least_squares(sums, list(columns))

    assert fit({"a": [1, 2, 3], "b": [7, 7, 7]}, [2, 4, 6]) == {"intercept": (0.0, 0.0), "a": (2.0, 0.0), "b": (None, None)}
    assert fit({"a": [1, 2, 3, 5], "b": [2, 4, 6, 10]}, [2, 4, 6, 1]) == dict.fromkeys(["intercept", "a", "b"], (None, None))
    assert fit({"a": [1, 2]}, [3, 5]) == {"intercept": (1.0, None), "a": (2.0, None)}


def forecast(works):
    described = with_traits(works)
    return predict(described, train(sums_of_products(described)))


def test_forecast_learns_from_other_groups_only(spark, data_root):
    works = P.load_works(spark, f"{data_root}/odd")
    before = {r.x: r for r in forecast(works).collect()}
    assert set(before) == {r.x for r in works.where("hits >= 0").collect()}
    assert all(0 <= r.predicted_hits < float("inf") for r in before.values())
    own = F.pmod(F.coalesce("work_id", F.lit(0)), F.lit(5)) == 2
    after = forecast(works.withColumn("hits", F.when(own, F.col("hits") * 9 + 1).otherwise(F.col("hits")))).collect()
    same = [r.predicted_hits == pytest.approx(before[r.x].predicted_hits, rel=1e-9) for r in after if (r.work_id or 0) % 5 == 2]
    assert all(same) and same
    assert any(r.predicted_hits != pytest.approx(before[r.x].predicted_hits, rel=1e-3) for r in after if (r.work_id or 0) % 5 != 2)
    assert {r.predicted_hits for r in forecast(works.where(own)).collect()} == {None}


def test_forecast_beats_the_mean_of_each_show(spark, data_root):
    errors = forecast_errors(advice.hits_forecast(spark, f"{data_root}/sf0.1")).collect()
    total, plain = (sum(r.works * r[c] for r in errors) for c in ("squared_error", "variance"))
    assert total <= 0.95 * plain
