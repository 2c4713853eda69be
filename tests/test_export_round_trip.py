"""Works → export CSV → typed works is an exact round trip for the typed columns."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from storymetrics.plans.analysis import load_works
from storymetrics.schema import WORK_COLUMNS
from storymetrics.sources import exports as X
from storymetrics.sources.munged import works_metadata

from helpers import canon


def test_export_round_trip(spark, sf001, tmp_path):
    works = works_metadata(load_works(spark, sf001)).drop("x").withColumn("story_body", F.lit(None).cast("string"))
    works = works.withColumn("collections", F.lit(0).cast("long")).where(F.col("hits").isNotNull() & F.col("words").isNotNull())
    folder = str(tmp_path / "csv")
    X.write_works_export(works, folder)
    rows = X.read_works_csv(spark, folder, layout="files")
    tags = spark.createDataFrame([(r.corpus, r.corpus, "") for r in works.select("corpus").distinct().collect()], "corpus string, search_tag string, home_fandom string")
    # Each export file sits in a corpus=<name> folder; name the file by its show so typing finds the show again.
    named = rows.withColumn("source_file", F.regexp_extract("source_file", r"corpus=([^/]+)/", 1))
    typed = X.typed_works(X.type_exports(named, tags))
    cols = [c for c in WORK_COLUMNS]
    got = Counter(tuple(canon(r[c]) for c in cols) for r in typed.collect())
    expected = Counter(tuple(canon(r[c]) for c in cols) for r in works.select(*cols).distinct().collect())
    assert got == expected
