"""Engagement of works per show: counts, sums and per-work means.

All aggregates are built-ins with partial (map-side) aggregation, so a show
or language holding most of the rows still shuffles one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storymetrics.functions.aggregates import distinct_with_null, ratio, rows, skipping_sum
from storymetrics.functions.cells import CATEGORY_LABELS, WARNING_LABELS, kudos_rate, rating_rank
from storymetrics.operators.ranking import top_n
from storymetrics.sources.tables import broadcast_if_small


def published_after(works: DataFrame, year: int = 2000) -> DataFrame:
    """Works published in a year strictly after ``year``; missing dates drop out."""
    return works.where(F.col("date_published") >= F.make_date(F.lit(year + 1), F.lit(1), F.lit(1)))


def works_per_corpus(works: DataFrame) -> DataFrame:
    """Rows per show."""
    return works.groupBy("corpus").agg(rows().alias("works"))


def works_per_year(works: DataFrame) -> DataFrame:
    """Rows per show and publication year."""
    return works.groupBy("corpus", F.year("date_published").alias("year")).agg(rows().alias("works"))


def yearly_engagement(works: DataFrame, after: int = 2000) -> DataFrame:
    """Per show and year: volume, engagement sums, distinct authors and their ratios.

    ``kudos_per_100_hits`` is a ratio of sums; ``hits_per_work`` divides by
    every row, including rows with no hit count.
    """
    g = published_after(works, after).groupBy("corpus", F.year("date_published").alias("year")).agg(
        rows().alias("works"),
        skipping_sum("hits").alias("hits"),
        skipping_sum("kudos").alias("kudos"),
        skipping_sum("bookmarks").alias("bookmarks"),
        distinct_with_null("author").alias("authors"),
    )
    return g.select(
        "corpus",
        "year",
        "works",
        "hits",
        "kudos",
        "bookmarks",
        "authors",
        ratio("hits", "works").alias("hits_per_work"),
        ratio("kudos", "works").alias("kudos_per_work"),
        ratio(F.col("kudos") * 100, "hits").alias("kudos_per_100_hits"),
        ratio("works", "authors").alias("works_per_author"),
    )


def approx_distinct_authors(works: DataFrame, after: int = 2000, lg_config_k: int = 12) -> DataFrame:
    """Distinct authors per show and year from mergeable HLL sketches.

    The sketch holds at most ``2**lg_config_k`` slots whatever the group size,
    and small groups are counted exactly; a NULL author counts as one more.
    """
    g = published_after(works, after).groupBy("corpus", F.year("date_published").alias("year")).agg(
        rows().alias("works"),
        F.hll_sketch_agg("author", lg_config_k).alias("_sketch"),
        F.count_if(F.col("author").isNull()).alias("_nulls"),
    )
    estimate = F.coalesce(F.hll_sketch_estimate("_sketch"), F.lit(0)) + F.when(F.col("_nulls") > 0, 1).otherwise(0)
    return g.select("corpus", "year", "works", estimate.cast("double").alias("authors_estimate"))


def popularity_by_language(works: DataFrame) -> DataFrame:
    """Mean hits per language in each show, ranked from least to most popular."""
    g = works.groupBy("corpus", "language").agg(rows().alias("works"), F.avg("hits").alias("mean_hits"))
    ranked = top_n(
        g,
        [F.col("mean_hits").asc_nulls_last(), F.col("language").asc_nulls_last()],
        n=2**31 - 1,
        by=["corpus"],
    )
    return ranked.select("corpus", "language", "works", "mean_hits", "rank")


def popularity_by(works: DataFrame, dim: str) -> DataFrame:
    """Mean hits and mean per-work kudos rate for each value of ``dim`` in each show."""
    return works.groupBy("corpus", dim).agg(
        rows().alias("works"),
        F.avg("hits").alias("mean_hits"),
        F.avg(kudos_rate("kudos", "hits")).alias("mean_kudos_per_100_hits"),
    )


def popularity_by_rating(works: DataFrame) -> DataFrame:
    """``popularity_by`` on rating, with the rating's rank in the archive order."""
    g = popularity_by(works, "rating")
    return g.withColumn("rating_rank", rating_rank("rating"))


def with_home_fandom(works: DataFrame, search_tags: DataFrame) -> DataFrame:
    """Attach each show's own fandom tag. ``search_tags`` has one row per collected show."""
    shows = broadcast_if_small(search_tags.select("corpus", "home_fandom"), max_rows=10_000)
    return works.join(shows, "corpus", "left")


def crossover_flag():
    """Over rows carrying ``home_fandom``: false exactly when the fandom list is the one-element list of the show's fandom."""
    home = F.array(F.col("home_fandom"))
    return ~F.coalesce(F.col("home_fandom").isNotNull() & (F.col("fandoms") == home), F.lit(False))


def crossover_popularity(works: DataFrame, search_tags: DataFrame) -> DataFrame:
    """``popularity_by`` on the crossover flag."""
    flagged = with_home_fandom(works, search_tags).withColumn("crossover", crossover_flag())
    return popularity_by(flagged, "crossover").select("corpus", "crossover", "works", "mean_hits", "mean_kudos_per_100_hits")


def kudos_by_rating(works: DataFrame) -> DataFrame:
    """Mean kudos per show and rating among works with kudos above zero."""
    return (
        works.where(F.col("kudos") > 0)
        .groupBy("corpus", "rating")
        .agg(rows().alias("works"), F.avg("kudos").alias("mean_kudos"))
    )


def top_works(works: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most-hit works of each show, ties by work number then index."""
    ranked = top_n(
        works.where(F.col("hits").isNotNull()),
        [F.col("hits").desc(), F.col("work_id").asc_nulls_last(), F.col("x").asc()],
        n=n,
        by=["corpus"],
    )
    return ranked.select("corpus", "rank", "x", "work_id", "title", "author", "hits", "rating")


def rating_mix(df: DataFrame, grp: str, by=("corpus",)) -> DataFrame:
    """Rows per rating and their share of the group's rows, labelled ``grp``."""
    by = list(by)
    counts = df.groupBy(*by, "rating").agg(rows().alias("works"))
    if by:
        totals = df.groupBy(*by).agg(rows().alias("_total"))
        joined, total = counts.join(totals, by), F.col("_total")
    else:
        joined, total = counts, df.select(rows()).scalar()
    return joined.select(*by, F.lit(grp).alias("grp"), "rating", "works", ratio("works", total).alias("share"))


def top_works_rating_mix(works: DataFrame, n: int = 100) -> DataFrame:
    """Rating mix of each show's top works beside that of all its works."""
    top = top_works(works, n)
    mixed = rating_mix(top, "top").unionByName(rating_mix(works, "all"))
    return mixed.select("corpus", "grp", "rating", "works", "share")


# One flag per category and per archive warning: name, works column, tag.
TAG_FLAGS = [
    *zip(["cat_ff", "cat_fm", "cat_mm", "cat_gen", "cat_multi", "cat_other"], ["categories"] * 6, CATEGORY_LABELS, strict=True),
    *zip(["warn_none", "warn_choose_not", "warn_violence", "warn_death", "warn_noncon", "warn_underage"], ["warnings"] * 6, WARNING_LABELS, strict=True),
]


def flag_columns() -> list[Column]:
    """The tag flags and the crossover flag, over works with ``home_fandom``."""
    has = [F.coalesce(F.array_contains(F.col(column), F.lit(tag)), F.lit(False)).alias(name) for name, column, tag in TAG_FLAGS]
    return [*has, crossover_flag().alias("crossover")]


def work_flags(works: DataFrame, search_tags: DataFrame) -> DataFrame:
    """One boolean per category and per archive warning, and the crossover flag."""
    return with_home_fandom(works, search_tags).select("x", "corpus", "work_id", *flag_columns())


def positive(*cols):
    """Every listed column is present and above zero."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.coalesce(F.col(c) > 0, F.lit(False))
    return cond


# Scatter-plot point sets: name, x column, y column, columns that must be positive.
METRIC_PAIRS = [
    ("hits_kudos", "hits", "kudos", ("hits", "kudos")),
    ("words_kudos", "words", "kudos", ("words", "kudos")),
    ("words_hits", "words", "hits", ("words", "hits", "kudos")),
]


def metric_pairs(works: DataFrame) -> DataFrame:
    """One row per work and scatter plot it qualifies for, in a single scan."""
    structs = [
        F.when(positive(*need), F.struct(F.lit(name).alias("pair"), F.col(xc).alias("xv"), F.col(yc).alias("yv")))
        for name, xc, yc, need in METRIC_PAIRS
    ]
    exploded = works.select("x", "corpus", F.explode(F.filter(F.array(*structs), lambda s: s.isNotNull())).alias("p"))
    return exploded.select("x", "corpus", "p.pair", "p.xv", "p.yv")
