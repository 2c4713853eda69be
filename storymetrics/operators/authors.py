"""Author profiles and cohorts.

The top-author cohort is the first ten percent of authors by hits per work.
It grows with the archive, so it is never collected: ``top_fraction`` ranks it,
and membership tests are joins on the author key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storymetrics.functions.aggregates import (
    distinct_with_null,
    intercept,
    pearson,
    ratio,
    rows,
    skipping_sum,
    slope,
    strict_avg,
    strict_sum,
)
from storymetrics.functions.cells import kudos_rate, rating_rank
from storymetrics.operators.ranking import top_fraction, top_n


def author_profile(works: DataFrame, count: str = "titles", by=()) -> DataFrame:
    """Per author: works, shows, hits, words and per-work means.

    ``count='titles'`` counts distinct titles (a NULL title adds one);
    ``count='rows'`` counts every row. Hits skip missing values; total words
    is NULL when any of the author's word counts is.
    """
    by = list(by)
    n_works = distinct_with_null("title") if count == "titles" else rows()
    aggs = [n_works.alias("n_works")]
    if not by:
        aggs.append(F.count_distinct("corpus").alias("n_fandoms"))
    g = works.groupBy(*by, "author").agg(*aggs, skipping_sum("hits").alias("hits"), strict_sum("words").alias("total_words"))
    return g.select(
        *by,
        "author",
        "n_works",
        *(["n_fandoms"] if not by else []),
        "hits",
        "total_words",
        ratio("hits", "n_works").alias("hits_per_work"),
        ratio("total_words", "n_works").alias("words_per_work"),
    )


def repeat_authors(works: DataFrame) -> DataFrame:
    """Authors with more than one distinct title."""
    return author_profile(works).where(F.col("n_works") > 1).select("author", "n_works")


def top_authors(works: DataFrame, percent: int = 10, n: int | None = None, by=()) -> DataFrame:
    """The first ten percent (or ``n``) of authors by hits per work, counting rows as works.

    With ``by`` (for example ``["corpus"]``) the cohort is chosen within each group.
    """
    by = list(by)
    profile = author_profile(works, count="rows", by=by)
    top = top_fraction(profile, "hits_per_work", [F.col("author").asc_nulls_last()], percent=percent, n=n, by=by)
    return top.select(*by, F.col("rank").cast("int").alias("rank"), "author", "n_works", "hits", "hits_per_work", "total_words", "words_per_work")


def prolific_top_authors(top: DataFrame, n: int = 5) -> DataFrame:
    """Members of the top cohort with the most works."""
    ranked = top_n(top.drop("rank"), [F.col("n_works").desc(), F.col("author").asc_nulls_last()], n=n)
    return ranked.select("rank", "author", "n_works", "hits_per_work")


def in_cohort(works: DataFrame, authors: DataFrame) -> DataFrame:
    """Works whose author is in ``authors`` (a semi-join on the author key)."""
    members = authors.select(F.col("author").alias("_member"))
    return works.join(members, F.col("author").eqNullSafe(F.col("_member")), "left_semi")


def mark_cohort(df: DataFrame, authors: DataFrame, name: str) -> DataFrame:
    """Add a boolean ``name``: the row's author is in ``authors``."""
    keys = authors.select(F.col("author").alias("_member")).distinct().withColumn("_flag", F.lit(True))
    joined = df.join(keys, F.col("author").eqNullSafe(F.col("_member")), "left")
    return joined.withColumn(name, F.coalesce(F.col("_flag"), F.lit(False))).drop("_member", "_flag")


def repeat_top_authors(repeat: DataFrame, top: DataFrame) -> DataFrame:
    """Authors present in both cohorts."""
    return repeat.select("author").intersect(top.select("author"))


def cohort_rating_mix(works: DataFrame, top: DataFrame) -> DataFrame:
    """Share of each rating among all works and among the top authors' works.

    Works are counted per author and rating before the cohort is joined, so a
    prolific author is a handful of rows in that join.
    """
    per_author = works.groupBy("author", "rating").agg(rows().alias("_n"))

    def mix(counts: DataFrame, grp: str) -> DataFrame:
        total = counts.select(F.sum("_n")).scalar()
        g = counts.groupBy("rating").agg(F.sum("_n").alias("works"))
        return g.select(F.lit(grp).alias("grp"), "rating", "works", ratio("works", total).alias("share"))

    mixed = mix(per_author, "all").unionByName(mix(in_cohort(per_author, top), "top"))
    return mixed.select("grp", "rating", rating_rank("rating").alias("rating_rank"), "works", "share")


def cohort_means(works: DataFrame, top: DataFrame) -> DataFrame:
    """Per-work means over all works beside means of the top authors' own averages."""
    all_side = works.agg(strict_avg("hits").alias("a"), F.avg("words").alias("b"))
    top_side = top.agg(F.avg("hits_per_work").alias("c"), strict_avg("words_per_work").alias("d"))
    spark = works.sparkSession
    return spark.range(1).select(
        all_side.select("a").scalar().alias("all_hits_per_work"),
        all_side.select("b").scalar().alias("all_words_per_work"),
        top_side.select("c").scalar().alias("top_hits_per_work"),
        top_side.select("d").scalar().alias("top_words_per_work"),
    )


def author_trends(works: DataFrame, authors: DataFrame) -> DataFrame:
    """Per author, least-squares lines of hits and of kudos rate on publication day."""
    rows_ = in_cohort(works, authors).select(
        "author",
        F.unix_date("date_published").cast("double").alias("day"),
        F.col("hits").cast("double").alias("hits"),
        kudos_rate("kudos", "hits").alias("kudos_per_100_hits"),
    )
    metrics = F.explode(
        F.array(
            F.struct(F.lit("hits").alias("metric"), F.col("hits").alias("y")),
            F.struct(F.lit("kudos_per_100_hits").alias("metric"), F.col("kudos_per_100_hits").alias("y")),
        )
    )
    long = rows_.select("author", "day", metrics.alias("m")).select("author", "day", "m.metric", "m.y")
    g = long.groupBy("author", "metric").agg(
        F.regr_count("y", "day").alias("n"),
        slope("day", "y").alias("slope"),
        intercept("day", "y").alias("intercept"),
    )
    return g.select("author", "metric", "n", "slope", "intercept")


def author_time_correlation(works: DataFrame, repeat: DataFrame, top: DataFrame) -> DataFrame:
    """Per repeat author, correlation of publication day with hits; NULL if any row is incomplete."""
    dated = works.select(
        "author", F.unix_date("date_published").cast("double").alias("day"), F.col("hits").cast("double").alias("hits")
    )
    complete = (F.count("day") == rows()) & (F.count("hits") == rows())
    # One row per author before the cohorts are joined.
    g = dated.groupBy("author").agg(F.when(complete, pearson("day", "hits")).alias("correlation"))
    return mark_cohort(in_cohort(g, repeat), top, "in_top").select("author", "correlation", "in_top")


def debut_reception(works: DataFrame, pooled: str = "Anonymous") -> DataFrame:
    """How works of an author's first day in a show are received, beside those of authors already there.

    Per show, year and debut: works, authors, those of them with a work there in a
    later year, mean hits and mean kudos per 100 hits. Undated works and those of
    the ``pooled`` author are left out. An author's works are summed by day first,
    so even a very prolific one is a few thousand small rows.
    """
    rate = kudos_rate("kudos", "hits")
    dated = works.where(F.col("date_published").isNotNull() & (F.col("author") != pooled))
    days = dated.groupBy("corpus", "author", "date_published").agg(
        rows().alias("works"), F.sum("hits").alias("hits"), F.count("hits").alias("hit_rows"), F.sum(rate).alias("rates"), F.count(rate).alias("rate_rows")
    )
    own = Window.partitionBy("corpus", "author")
    placed = days.select(
        "*",
        F.year("date_published").alias("year"),
        (F.col("date_published") == F.min("date_published").over(own)).alias("debut"),
        F.year(F.max("date_published").over(own)).alias("last_year"),
    )
    sums = ["works", "hits", "hit_rows", "rates", "rate_rows"]
    per_author = placed.groupBy("corpus", "author", "year", "debut", "last_year").agg(*[F.sum(c).alias(c) for c in sums])
    g = per_author.groupBy("corpus", "year", "debut").agg(
        rows().alias("authors"), F.count_if(F.col("last_year") > F.col("year")).alias("returning_authors"), *[F.sum(c).alias(c) for c in sums]
    )
    return g.select(
        "corpus", "year", "debut", "works", "authors", "returning_authors", ratio("hits", "hit_rows").alias("mean_hits"), ratio("rates", "rate_rows").alias("mean_kudos_per_100_hits")
    )
