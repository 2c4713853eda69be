"""Distributed ranking and statistics against brute-force NumPy and window results on rows the test builds."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from storymetrics.operators import stats as S
from storymetrics.operators.ranking import number_rows, top_fraction
from storymetrics.plans import analysis as P


@pytest.fixture(scope="module")
def values(spark):
    rng = random.Random(7)
    rows = []
    for g, n in [("big", 600), ("mid", 37), ("two", 2), ("one", 1), ("flat", 5)]:
        for i in range(n):
            v = 3.0 if g == "flat" else float(rng.choice([rng.randint(0, 50), rng.gauss(500, 120)]))
            rows.append((g, i, v))
    return spark.createDataFrame(rows, "g string, id int, v double")


def test_number_rows_matches_window(values):
    order = [F.col("v").desc(), F.col("id").asc()]
    got = {(r.g, r.id): r.rank for r in number_rows(values, order, by=["g"]).collect()}
    w = Window.partitionBy("g").orderBy(*order)
    expected = {(r.g, r.id): r.rn for r in values.select("g", "id", F.row_number().over(w).alias("rn")).collect()}
    assert got == expected


def test_top_fraction_matches_a_full_sort(spark, values):
    # Ties at the cut, and a group of which nearly all values are missing.
    odd = spark.createDataFrame([("none", i, None if i % 20 else 1.0) for i in range(90)], "g string, id int, v double")
    rows = [r for r in values.unionByName(odd).collect()]
    for percent in (1, 10, 95):
        got = top_fraction(values.unionByName(odd), "v", ["id"], percent=percent, by=["g"]).collect()
        expected = set()
        for g in {r.g for r in rows}:
            own = sorted((r for r in rows if r.g == g), key=lambda r: (r.v is None, -(r.v or 0), r.id))
            expected |= {(g, r.id, i + 1) for i, r in enumerate(own[: (len(own) * percent + 99) // 100])}
        assert {(r.g, r.id, r.rank) for r in got} == expected and len(got) == len(expected)


def numpy_density(vals, grid):
    vals = np.asarray(vals, dtype=float)
    n = len(vals)
    sd = vals.std(ddof=1)
    q1, q3 = np.quantile(vals, [0.25, 0.75])
    b = min(sd, (q3 - q1) / 1.34)
    if not b > 0:
        b = next(x for x in (sd, abs(vals[0]), 1.0) if x > 0)
    h = 0.9 * b * n ** (-0.2)
    z = (grid[:, None] - vals[None, :]) / h
    return np.exp(-0.5 * z * z).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))


@pytest.mark.parametrize("binned", [False, True])
def test_density_matches_numpy(values, binned):
    grid = np.linspace(0, 1000, 512)
    got = S.density(values, "v", ["g"], bounds=(0, 1000), shared_grid=(0, 1000), binned=binned).collect()
    local = {r.g: [] for r in got}
    for r in values.where("v between 0 and 1000").collect():
        local.setdefault(r.g, []).append(r.v)
    assert {r.g for r in got} == {"big", "mid", "two", "flat"}
    for g in {r.g for r in got}:
        expected = numpy_density(local[g], grid)
        series = sorted((r.i, r.density) for r in got if r.g == g)
        assert [i for i, _ in series] == list(range(512))
        dens = np.array([d for _, d in series])
        tolerance = 0.01 * expected.max() if binned else 1e-9 * max(expected.max(), 1e-300)
        assert np.all(np.abs(dens - expected) <= tolerance + 1e-12)


def test_density_keeps_its_accuracy_in_the_tails(spark):
    rng = np.random.default_rng(5)
    # "far" has outliers many bandwidths away; "fine" lies where doubles are coarser than a cell is wide.
    data = {"far": [*rng.normal(0, 1, 3000), 30.0, 31.5, -25.0], "fine": [1e9 + k * 2.0**-22 for k in range(8)] * 5}
    df = spark.createDataFrame([(g, float(v)) for g, vs in data.items() for v in vs], "g string, v double")
    got = S.density(df, "v", ["g"]).collect()
    for g, vals in data.items():
        dens = np.array([d for _, d in sorted((r.i, r.density) for r in got if r.g == g)])
        grid = np.array([x for _, x in sorted((r.i, r.grid) for r in got if r.g == g)])
        expected = numpy_density(vals, grid)
        told = expected > 1e-280
        assert told.sum() > 100
        assert np.allclose(dens[told], expected[told], rtol=1e-9, atol=0)


def test_density_on_a_grid_shared_by_some_groups(spark):
    # "b" is flat and "c" has one value, which still widens the grid.
    data = {"a": [0.1] * 70 + [0.5, 0.9, 1.5] * 10, "b": [0.1, 0.1, 0.1], "c": [4.0], None: [0.2, 0.4]}
    df = spark.createDataFrame([(g, v) for g, vs in data.items() for v in vs] + [("a", None)], "g string, v double")
    got = S.density(df, "v", ["g"], grid_by=[]).collect()
    assert {r.g for r in got} == {"a", "b", None}
    grid = np.linspace(0.1, 4.0, 512)
    for g in ("a", None):
        series = sorted((r.i, r.grid, r.density) for r in got if r.g == g)
        assert np.allclose([x for _, x, _ in series], grid)
        assert np.allclose([d for _, _, d in series], numpy_density(data[g], grid), rtol=1e-9, atol=1e-12)
    h = 0.9 * 0.1 * 3 ** (-0.2)
    flat = min((r.i, r.density) for r in got if r.g == "b")
    assert flat == (0, pytest.approx(1 / (h * math.sqrt(2 * math.pi))))


def test_equal_values_are_one_weighted_row(spark):
    df = spark.range(1000).select(F.when(F.col("id") < 700, 0.0).otherwise(F.col("id").cast("double")).alias("v"))
    counted = S.counted_values(df, "v", [])
    assert counted.count() == 301
    assert counted.where("_v = 0").first()["_w"] == 700


def test_exact_quantiles_match_numpy(values):
    got = {r.g: r for r in S.exact_quantiles(values, "v", ["g"], [0.25, 0.5, 0.75]).collect()}
    for g in got:
        vals = [r.v for r in values.where(F.col("g") == g).collect()]
        expected = np.quantile(vals, [0.25, 0.5, 0.75])
        assert [got[g].q_0, got[g].q_1, got[g].q_2] == pytest.approx(list(expected))


def test_approx_quartiles_stay_within_rank_error(spark, sf001):
    approx = {r.corpus: r for r in P.approx_box_stats(spark, sf001).collect()}
    exact = {r.corpus: r for r in P.box_stats(spark, sf001).collect()}
    works = P.load_works(spark, sf001).where("hits between 0 and 7000")
    for corpus, a in approx.items():
        vals = np.sort(np.array([r.hits for r in works.where(F.col("corpus") == corpus).collect()], dtype=float))
        n = len(vals)
        assert a.n == exact[corpus].n == n
        for p, q in [(0.25, a.q1), (0.5, a.median), (0.75, a.q3)]:
            ranks = np.nonzero(vals == q)[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - p * n)) <= 0.01 * n + 1
        assert a.q1 <= a.median <= a.q3


def test_distinct_author_estimates(spark, sf001):
    est = {(r.corpus, r.year): r.authors_estimate for r in P.approx_distinct_authors(spark, sf001).collect()}
    exact = {(r.corpus, r.year): r.authors for r in P.yearly_engagement(spark, sf001).collect()}
    assert set(est) == set(exact)
    for key, value in exact.items():
        if value <= 100:
            assert est[key] == value
        assert abs(est[key] - value) <= 0.15 * value


def test_correlation_is_symmetric_and_bounded(spark):
    rows = [(i, float(i), float((i * 37) % 11)) for i in range(50)] + [(99, None, 1.0)]
    df = spark.createDataFrame(rows, "id int, a double, b double")
    from storymetrics.functions.aggregates import pearson

    r1, r2 = df.select(pearson("a", "b"), pearson("b", "a")).first()
    assert r1 == pytest.approx(r2) and -1 <= r1 <= 1
    assert r1 == pytest.approx(np.corrcoef([r[1] for r in rows[:50]], [r[2] for r in rows[:50]])[0, 1])
