"""Export cleaning and typing: DuckDB statements, golden cells and the quarantine law."""

from __future__ import annotations

import ast
import warnings

import pytest
from pyspark.sql import functions as F

from storymetrics.functions.cells import corpus_slug, parse_count, split_chapters
from storymetrics.functions.lists import format_tag_list, parse_tag_list
from storymetrics.plans import exports as P
from storymetrics.sources.exports import flatten_list_text, legacy_word_count

from helpers import canon_rows, duckdb_rows


@pytest.mark.parametrize("name", ["clean_legacy_exports", "quarantined_records"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_job_matches_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    got = canon_rows(getattr(P, name)(spark, data_dir).collect())
    expected = canon_rows(duckdb_rows(data_dir, getattr(P, name.upper() + "_SQL")))
    assert got == expected


def test_written_plus_quarantined_is_distinct_rows(spark, odd_dir):
    exports = spark.read.parquet(f"{odd_dir}/work_exports.parquet")
    works = P.normalize_exports(spark, odd_dir).count()
    bad = P.quarantined_records(spark, odd_dir).count()
    assert works + bad == exports.distinct().count()


def test_cells(spark):
    df = spark.createDataFrame(
        [('<dd class="words">1,234</dd>', "1,234", "N/A", "['A b', \"C's\"]", "3/10", "My Show (TV)")],
        "a string, b string, c string, d string, e string, f string",
    )
    current, total = split_chapters(F.col("e"))
    row = df.select(
        legacy_word_count("a"), parse_count(F.col("b")), parse_count(F.col("c")), flatten_list_text("d"), current, total,
        corpus_slug("f"), corpus_slug(F.lit("My%20Show")),
    ).first()
    assert tuple(row) == (1234, 1234, None, "A b Cs", 3, 10, "My_Show_TV", "My_20Show")


def test_list_literal_round_trip(spark):
    tags = [["a", "b, c", "it's", 'say "hi"', "back\\slash", "a b"], [], None]
    df = spark.createDataFrame([(t,) for t in tags], "t array<string>")
    back = df.select(parse_tag_list(F.when(F.col("t").isNull(), None).otherwise(format_tag_list("t"))).alias("p")).collect()
    assert [r.p for r in back] == tags


def test_list_literal_forms(spark):
    cells = ["['a', 'b, c', \"it's\"]", "[]", "Gen", "['a\\xa0b']", None, "['bell\\a', 'vt\\v', 'nul\\0', 'kept\\\\a']"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r.p for r in df.select(parse_tag_list("c").alias("p")).collect()]
    assert got == [["a", "b, c", "it's"], [], ["Gen"], ["a\u00a0b"], None, ["bell\x07", "vt\x0b", "nul\x00", "kept\\a"]]


def test_list_literals_read_as_python_reads_them(spark):
    literals = [
        r"['flag \U000e0067\U0001f3f4', '\101\7', 'kept \d \. ', 'tab\t\n\r\\', 'it\'s']",
        r"""["it's", 'say "hi"', "\u00e9\xa0", '', ' a, b ', '[x]']""",
        "[ 'a' ,\n'b' ]",
        "[" + ", ".join(["'tag'"] * 5000) + "]",
        "['" + r"\'" * 200 + "']",
    ]
    others = ["[1, 2]", "[null]", "['a'] & ['b']", "['A' and 'B']", "['a", '["]', "[\", 'a']", "['a',, 'b']", "", "Gen"]
    df = spark.createDataFrame(list(enumerate(literals + others)), "i int, c string")
    got = [r.p for r in df.select("i", parse_tag_list("c").alias("p")).orderBy("i").collect()]
    with warnings.catch_warnings():
        warnings.simplefilter("ignore", SyntaxWarning)  # unknown escapes are part of the test
        assert got == [ast.literal_eval(c) for c in literals] + [[c] for c in others]
