"""Physical-plan checks: pruned scans, no Python outside HTML parsing, no single-partition windows."""

from __future__ import annotations

import pytest

from storymetrics.plans import analysis as P
from storymetrics.plans import text as X


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [P.yearly_engagement, P.author_profile, P.warning_contrast, P.tag_frequency, P.linear_trend])
def test_metadata_jobs_never_read_bodies(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scans and all("story_body" not in line for line in scans)


def test_counting_works_reads_two_columns_of_the_stored_table(spark, sf001):
    df = P.works_per_corpus(spark, sf001)
    assert all("munged_exports" in path for path in df.inputFiles())
    schemas = [line.split("ReadSchema: ")[1] for line in plan_text(df).splitlines() if "ReadSchema: " in line]
    read = [{c.split(":")[0] for c in s.split("struct<")[1].split(">")[0].split(",")} for s in schemas]
    assert read and all(columns - {"_tmp_metadata_row_index"} <= {"x", "corpus"} for columns in read)


def test_wide_columns_are_read_once(spark, sf001):
    plan = plan_text(P.load_works(spark, sf001))
    read = [line.split("ReadSchema: ")[1] for line in plan.splitlines() if "ReadSchema: " in line]
    assert len(read) == 2 and sum(r.startswith("struct<x:bigint,_tmp_metadata_row_index:bigint>") for r in read) == 1


@pytest.mark.parametrize("job", [P.warning_contrast, P.relationship_contrast, P.tag_lift])
def test_contrasts_read_the_works_once(spark, sf001, job):
    assert plan_text(job(spark, sf001)).count("Scan parquet") == plan_text(P.works_per_corpus(spark, sf001)).count("Scan parquet") == 2


def test_readability_needs_no_second_read_of_the_works(spark, sf001):
    per_row = X.scored_works(spark, sf001)
    assert plan_text(per_row).count("Scan parquet") == plan_text(P.load_works(spark, sf001)).count("Scan parquet")


@pytest.mark.parametrize("job", [P.yearly_engagement, P.top_works, X.word_cloud_terms, X.readability_table])
def test_no_python_evaluation(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert "PythonEval" not in plan and "MapInArrow" not in plan and "MapInPandas" not in plan


def test_pages_parse_in_one_arrow_pass(spark, sf001):
    from storymetrics.operators.crawl import classify
    from storymetrics.sources.html_pages import parse_pages
    from storymetrics.sources.tables import read_archive_pages

    plan = plan_text(classify(parse_pages(read_archive_pages(spark, sf001))))
    assert plan.count("MapInArrow") == 1 or plan.count("PythonMapInArrow") == 1


@pytest.mark.parametrize("job,limited", [(P.top_works, True), (X.fandom_top_words, True), (P.popularity_by_language, False)])
def test_top_k_windows_are_partitioned(spark, sf001, job, limited):
    df = job(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.splitlines() if "row_number()" in line and "Window [" in line]
    assert windows
    assert all("windowspecdefinition(corpus" in line for line in windows)
    assert ("WindowGroupLimit [corpus" in plan) == limited


def test_top_authors_has_no_row_number_window(spark, sf001):
    df = P.top_authors(spark, sf001)
    df.collect()
    assert "row_number()" not in df._jdf.queryExecution().executedPlan().toString()
