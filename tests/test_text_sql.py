"""Text jobs against their DuckDB statements on the stored test tables."""

from __future__ import annotations

import pytest

from storymetrics.plans import text as P

from helpers import canon_rows, duckdb_rows


@pytest.mark.parametrize(
    "name",
    ["text_statistics", "term_document_counts", "word_cloud_terms", "readability_scores", "scored_works", "author_readability", "cohort_readability"],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_text_job_matches_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    got = canon_rows(getattr(P, name)(spark, data_dir).collect())
    expected = canon_rows(duckdb_rows(data_dir, getattr(P, name.upper() + "_SQL")))
    assert got == expected
