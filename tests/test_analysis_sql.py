"""Each analysis job against its DuckDB statement over the raw export, on the stored test tables."""

from __future__ import annotations

import pytest

from storymetrics.plans import analysis as P

from helpers import canon_rows, duckdb_rows

CHECKED = [
    "works_per_corpus",
    "works_per_year",
    "yearly_engagement",
    "popularity_by_language",
    "popularity_by_rating",
    "kudos_by_rating",
    "top_works",
    "top_works_rating_mix",
    "metric_pairs",
    "work_flags",
    "crossover_popularity",
    "warning_contrast",
    "category_contrast",
    "author_profile",
    "repeat_authors",
    "top_authors",
    "prolific_top_authors",
    "repeat_top_authors",
    "cohort_rating_mix",
    "cohort_means",
    "author_trends",
    "author_time_correlation",
    "box_stats",
    "linear_trend",
    "correlation",
    "zscore_outliers",
    "density",
    "violin_stats",
    "length_popularity",
    "completion_popularity",
]


@pytest.mark.parametrize("name", CHECKED)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    got = canon_rows(getattr(P, name)(spark, data_dir).collect())
    expected = canon_rows(duckdb_rows(data_dir, getattr(P, name.upper() + "_SQL")))
    assert got == expected
