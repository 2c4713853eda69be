"""CSV files of both layouts, written by Python's csv module and read by the library."""

from __future__ import annotations

import csv

import pytest
from pyspark.sql import functions as F

from storymetrics import schema
from storymetrics.functions.lists import format_tag_list
from storymetrics.plans import crawl as P
from storymetrics.sources import exports as X


def write_csv(path, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as out:
        csv.writer(out).writerows(rows)


def test_tag_lists_are_printed_as_python_prints_them(spark):
    lists = [["A", "it's"], ["say \"it's\"", "back\\slash"], ["a\xa0b", "x​y\n", "caf\xe9 \U0001f600", "\U000e0067"], []]
    df = spark.createDataFrame([(i, tags) for i, tags in enumerate(lists)], "i int, tags array<string>")
    got = df.orderBy("i").select(format_tag_list("tags")).collect()
    assert [r[0] for r in got] == [repr(tags) for tags in lists]


def test_export_files_need_their_header(spark, tmp_path):
    cells = [f'cell {i}, "quoted"\nline' for i in range(23)]
    write_csv(tmp_path / "good" / "a.csv", [schema.EXPORT_HEADERS, cells])
    (row,) = X.read_works_csv(spark, str(tmp_path / "good")).collect()
    assert list(row) == ["a.csv", *cells]
    write_csv(tmp_path / "bad" / "a.csv", [schema.EXPORT_HEADERS[::-1], cells])
    with pytest.raises(Exception, match="(?i)header"):
        X.read_works_csv(spark, str(tmp_path / "bad")).collect()


def test_analysis_files_are_read_by_column_name(spark, tmp_path):
    names = [h.replace(" ", "_") for h in schema.EXPORT_HEADERS]
    values = {n: "NA" for n in names} | {"Title": 'Tea, "hot"\nand cold', "Hits": "12", "URL": "/works/7", "X": "3", "Search_Page": "2"}
    order = ["URL", "X", *[n for n in names if n != "URL"]]
    write_csv(tmp_path / "one.csv", [order, [values[n] for n in order]])
    write_csv(tmp_path / "two.csv", [["Search_Page", *order[::-1]], [values[n] for n in ["Search_Page", *order[::-1]]]])
    write_csv(tmp_path / "three.csv", [order[1:], [values[n] for n in order[1:]]])
    rows, rejected = X.read_analysis_csvs(spark, {n: str(tmp_path / f"{n}.csv") for n in ("one", "two", "three")})
    assert rejected == {"three": ["url"]}
    got = {r.corpus: r for r in rows.collect()}
    assert set(got) == {"one", "two"}
    for show, page in (("one", None), ("two", 2)):
        r = got[show]
        assert (r.x, r.x_1, r.search_page, r.hits, r.kudos, r.url, r.title, r.summary) == (3, None, page, 12, None, "/works/7", values["Title"], None)


def test_crawl_csv_holds_every_written_work_as_listed(spark, sf001):
    rows = P.crawl_store_to_csv(spark, sf001)
    works = P.crawl_store_to_works(spark, sf001)
    digits = lambda c: F.regexp_replace(c, ",", "").cast("long")
    got = rows.select("title", "url", digits("hits"), digits("kudos"), F.to_date("date_published", "dd MMM yyyy"), "chapters")
    expected = works.select("title", "url", "hits", "kudos", "date_published", "chapters")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
