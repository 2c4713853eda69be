"""Whole studies as one job each, returned as a long keyed table.

Each study runs its sections over the written typed table, so the export is
parsed a single time however many sections read it. Sections are stacked as
rows of (section, corpus, key, metric, value): one row per number, keyed by
the section's own grouping columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storymetrics.operators import authors as A
from storymetrics.operators import engagement as E
from storymetrics.operators import stats as S
from storymetrics.operators import tags as T
from storymetrics.operators import text as X
from storymetrics.plans.analysis import HITS_PLOT_RANGE, WORDS_PLOT_RANGE, cohort_word_values, length_band, load_works
from storymetrics.session import work_folder
from storymetrics.sources.munged import write_works
from storymetrics.sources.tables import read_search_tags

STUDY_COLUMNS = ["section", "corpus", "key", "metric", "value"]


def melt(df: DataFrame, section: str, keys: Sequence[str], metrics: Sequence[str], corpus: str | None = "corpus") -> DataFrame:
    """One row per (row of ``df``, metric) with the value as double; keys joined with ``|``."""
    key = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]) if keys else F.lit("")
    pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]))
    corpus_col = F.col(corpus) if corpus else F.lit(None).cast("string")
    return df.select(F.lit(section).alias("section"), corpus_col.alias("corpus"), key.alias("key"), pairs.alias("p")).select(
        "section", "corpus", "key", "p.metric", "p.value"
    )


def stack(parts: list[DataFrame]) -> DataFrame:
    """Stack section tables that share the study columns."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stored_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed works table without bodies, written once because a study reads it many times."""
    works = load_works(spark, data_dir).drop("story_body")
    path = work_folder(spark, "study-works")
    write_works(works, path)
    return spark.read.schema(works.schema).parquet(path)


def length_bands(works: DataFrame) -> DataFrame:
    """Popularity per word-count band."""
    return E.popularity_by(works.withColumn("length_band", length_band()), "length_band")


def popularity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly engagement, cohorts, readability, tag contrasts and distributions over all shows."""
    meta = stored_works(spark, data_dir)
    top = A.top_authors(meta)
    scored = X.attach_readability(load_works(spark, data_dir))
    readability = X.author_readability(scored).groupBy("corpus").agg(
        F.count(F.lit(1)).alias("authors"), F.avg("mean_grade").alias("mean_grade"), F.avg("mean_score").alias("mean_score")
    )
    parts = [
        melt(E.works_per_corpus(meta), "works_per_corpus", [], ["works"]),
        melt(E.yearly_engagement(meta), "yearly_engagement", ["year"], ["works", "hits", "kudos", "bookmarks", "authors", "hits_per_work", "kudos_per_100_hits", "works_per_author"]),
        melt(E.popularity_by_rating(meta), "popularity_by_rating", ["rating"], ["works", "mean_hits", "mean_kudos_per_100_hits"]),
        melt(A.cohort_rating_mix(meta, top), "cohort_rating_mix", ["grp", "rating"], ["works", "share"], corpus=None),
        melt(A.cohort_means(meta, top), "cohort_means", [], ["all_hits_per_work", "all_words_per_work", "top_hits_per_work", "top_words_per_work"], corpus=None),
        melt(readability, "readability", [], ["authors", "mean_grade", "mean_score"]),
        melt(T.tag_lift(meta), "tag_lift", ["kind", "tag"], ["with_works", "without_works", "prevalence", "hits_gap", "hits_ratio"]),
        melt(S.box_stats(meta, "hits", ["corpus"], bounds=HITS_PLOT_RANGE, whole_numbers=True), "hits_box", [], ["n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"]),
        melt(S.correlation(meta), "correlation", ["pair"], ["n", "r"]),
        melt(S.linear_trend(meta), "linear_trend", ["pair"], ["n", "slope", "intercept"]),
    ]
    return stack(parts).select(*STUDY_COLUMNS)


def largest_show(works: DataFrame) -> str:
    """The show with the most rows (ties by name); one small aggregate row reaches the driver."""
    row = works.groupBy("corpus").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), F.col("corpus")).first()
    return row["corpus"]


def niche_tag_study(spark: SparkSession, data_dir: str, corpus: str | None = None) -> DataFrame:
    """Within one show (the largest by default): popularity across ratings, crossovers, tags and length."""
    works = stored_works(spark, data_dir)
    show = corpus or largest_show(works)
    one = works.where(F.col("corpus") == show)
    tags = read_search_tags(spark, data_dir)
    parts = [
        melt(E.popularity_by_rating(one), "rating", ["rating"], ["works", "mean_hits", "mean_kudos_per_100_hits"]),
        melt(E.kudos_by_rating(one), "kudos_by_rating", ["rating"], ["works", "mean_kudos"]),
        melt(E.crossover_popularity(one, tags), "crossover", ["crossover"], ["works", "mean_hits", "mean_kudos_per_100_hits"]),
        melt(E.popularity_by_language(one), "language", ["language"], ["works", "mean_hits", "rank"]),
        melt(T.tag_lift(one), "tag_lift", ["kind", "tag"], ["with_works", "without_works", "prevalence", "hits_gap", "hits_ratio"]),
        melt(E.top_works_rating_mix(one), "top_works_rating_mix", ["grp", "rating"], ["works", "share"]),
        melt(length_bands(one), "length", ["length_band"], ["works", "mean_hits", "mean_kudos_per_100_hits"]),
        melt(S.correlation(one), "correlation", ["pair"], ["n", "r"]),
    ]
    return stack(parts).select(*STUDY_COLUMNS)


def author_cohort_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top authors against everyone: rating mix, per-work means, word densities, time trends, readability."""
    meta = stored_works(spark, data_dir)
    top = A.top_authors(meta)
    repeat = A.repeat_authors(meta)
    chosen = A.prolific_top_authors(top).select("author").intersect(repeat.select("author"))
    corr = A.author_time_correlation(meta, repeat, top).groupBy("in_top").agg(
        F.count(F.lit(1)).alias("authors"), F.avg("correlation").alias("mean_correlation")
    )
    dens = S.density(cohort_word_values(meta), "words_per_work", ["cohort"], bounds=WORDS_PLOT_RANGE, shared_grid=WORDS_PLOT_RANGE, binned=True)
    scored = X.attach_readability(load_works(spark, data_dir))
    per_author = X.author_readability(scored)
    members = top.select("author").withColumn("cohort", F.lit("top"))
    read_top = per_author.join(members, "author", "left_semi").withColumn("cohort", F.lit("top"))
    read_all = per_author.withColumn("cohort", F.lit("all"))
    readability = read_all.unionByName(read_top).groupBy("cohort").agg(
        F.count(F.lit(1)).alias("authors"), F.avg("mean_grade").alias("mean_grade"), F.avg("mean_score").alias("mean_score")
    )
    parts = [
        melt(A.cohort_rating_mix(meta, top), "rating_mix", ["grp", "rating"], ["works", "share"], corpus=None),
        melt(A.cohort_means(meta, top), "means", [], ["all_hits_per_work", "all_words_per_work", "top_hits_per_work", "top_words_per_work"], corpus=None),
        melt(dens, "words_density", ["cohort", "i"], ["grid", "density"], corpus=None),
        melt(A.author_trends(meta, chosen), "trends", ["author", "metric"], ["n", "slope", "intercept"], corpus=None),
        melt(corr, "time_correlation", ["in_top"], ["authors", "mean_correlation"], corpus=None),
        melt(readability, "readability", ["cohort"], ["authors", "mean_grade", "mean_score"], corpus=None),
    ]
    return stack(parts).select(*STUDY_COLUMNS)
