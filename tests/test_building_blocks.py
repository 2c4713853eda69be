"""Small operators and column functions on rows the test builds."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from storymetrics.functions.cells import date_parts, parse_date, rating_rank
from storymetrics.operators import relational as R
from storymetrics.operators import text as X


def test_text_cleaning_chain(spark):
    df = spark.createDataFrame([("She said: don't re-read the café menu!",)], "b string")
    tokens = df.select(X.remove_stop_words(X.tokenize(X.clean_text(F.col("b")))).alias("t")).first().t
    assert tokens == ["dont", "reread", "caf", "menu"]


def test_readability_examples(spark):
    rows = [(1, "The cat sat on the mat.", 200), (2, "We make a little table. Don't hurry!", 200), (3, "123 ...", 200)]
    df = spark.createDataFrame(rows, "x int, story_body string, words int").withColumn("corpus", F.lit("c")).withColumn("work_id", F.col("x"))
    stats = {r.x: (r.words, r.sentences, r.syllables) for r in X.text_statistics(df).collect()}
    assert stats == {1: (6, 1, 6), 2: (7, 2, 10), 3: (0, 0, 0)}
    scores = {r.x: (r.fk_score, r.grade_level) for r in X.flesch_kincaid(df).collect()}
    assert round(scores[1][0], 6) == -1.45 and scores[1][1] == -1
    assert round(scores[2][0], 6) == 2.632143 and scores[2][1] == 3
    assert scores[3] == (None, None)


def test_text_counts_follow_the_rules_in_one_pass_each(spark):
    # Invented strings of the signs that the rules tell apart, some of them repeated, and a missing text.
    draw = random.Random(7)
    texts = [None, "", *("".join(draw.choices("aeeilytté1. -'’\nE", k=draw.randint(1, 14))) for _ in range(4000))]

    def counted(text):
        text = re.sub("['’]", "", text.lower())
        words = len(re.findall(r"[^\W\d_]+", text))
        shaped = re.sub("[aeiouy]+", "aa", re.sub(r"([^aeiouyl\W\d_])e([\W\d_]|$)", r"\1\2", text))
        return words, len(re.findall(r"[^\W\d_][^.!?]*", text)), words + len(re.findall(r"[aeiouy][^aeiouy\W\d_]+[aeiouy]", shaped))

    df = spark.createDataFrame([(i, "c", i % 5, t) for i, t in enumerate(texts)], "x int, corpus string, work_id int, story_body string")
    stats = X.text_statistics(df)
    assert {r.x: (r.words, r.sentences, r.syllables) for r in stats.collect()} == {i: counted(t) for i, t in enumerate(texts) if t is not None}
    plan = stats._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_replace" not in plan and "translate" not in plan


def test_dates_and_ranks(spark):
    df = spark.createDataFrame([("2019-03-14",), ("2019/03/14",), ("14 Mar 2019",), ("N/A",)], "d string")
    got = [r[0] for r in df.select(parse_date("d")).collect()]
    assert got == [dt.date(2019, 3, 14)] * 3 + [None]
    year, day = date_parts(F.lit(dt.date(1970, 1, 2)))
    assert spark.range(1).select(year, day).first() == (1970, 1)
    ranks = spark.createDataFrame([("Mature",), ("Unknown",)], "r string").select(rating_rank("r")).collect()
    assert [r[0] for r in ranks] == [4, None]


def test_shares_and_stacking(spark):
    a = spark.createDataFrame([("x", 1), ("y", 3)], "k string, n long")
    b = spark.createDataFrame([("x", 2)], "k string, n long")
    stacked = R.combine_corpora({"A": a, "B": b})
    shares = {(r.corpus, r.k): r.share for r in R.share_of_total(stacked, "n", ["corpus"]).collect()}
    assert shares == {("A", "x"): 0.25, ("A", "y"): 0.75, ("B", "x"): 1.0}
    ranked = {r.k: r.rank for r in R.order_by_metric(a.withColumn("corpus", F.lit("A")), "n", "k").collect()}
    assert ranked == {"x": 1, "y": 2}


def test_copy_removal_matches_distinct(spark, tmp_path):
    from storymetrics.sources.exports import drop_identical_rows
    from storymetrics.sources.munged import drop_copies

    rows = [(1, "a", None), (1, "a", None), (2, "b", "x"), (2, "b", "y"), (3, None, None), (3, None, None), (3, None, None), (4, "", " ")]
    df = spark.createDataFrame(rows, "x long, s string, t string")
    assert sorted(map(tuple, drop_identical_rows(df).collect()), key=repr) == sorted(map(tuple, df.distinct().collect()), key=repr)
    copies = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, "c"), (3, "c"), (3, "c")], "x long, s string")
    copies.repartition(4).write.parquet(f"{tmp_path}/copies")
    assert sorted(map(tuple, drop_copies(spark.read.parquet(f"{tmp_path}/copies"), "x").collect())) == [(1, "a"), (2, "b"), (3, "c")]


def test_relational_helpers(spark):
    # made-up works for the test: one with a body, one without, one with odd cells
    works = spark.createDataFrame(
        [(1, "c", 10, "body", ["Gen"], "N/A"), (2, "c", 200, None, None, "NA"), (3, "d", 101, "", [], "kept")],
        "x long, corpus string, words long, story_body string, categories array<string>, note string",
    )
    assert [r.x for r in R.with_text(works, keep=("x",)).collect()] == [1, 3]
    assert sorted(r.x for r in R.longer_than(works).collect()) == [2, 3]
    flags = {r.x: r.gen for r in R.tag_flags(works, "categories", {"gen": "Gen"}).collect()}
    assert flags == {1: True, 2: False, 3: False}
    notes = {r.x: r.note for r in R.nullify_sentinels(works, ["note"]).collect()}
    assert notes == {1: None, 2: None, 3: "kept"}
    assert [r.x for r in R.preview(works, ["x"], n=2).collect()] == [1, 2]
    stacked = R.stack_summaries({"A": works.select("x", F.col("words").alias("n")), "B": works.select("x", "words")}, "grp", {"words": "n"})
    assert sorted((r.grp, r.x, r.n) for r in stacked.collect())[:2] == [("A", 1, 10), ("A", 2, 200)]
