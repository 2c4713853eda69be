"""Analysis jobs over the stacked export: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the stored tables as ``<name>.parquet``. The export is
typed while a job reads it (``load_works``), so the optimizer prunes the
columns that the job does not use and metadata work never reads bodies.
Beside several jobs is DuckDB SQL that states the same result over the raw
``munged_exports`` table; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storymetrics.operators import authors as A
from storymetrics.operators import engagement as E
from storymetrics.operators import stats as S
from storymetrics.operators import tags as T
from storymetrics.session import work_folder
from storymetrics.sources.exports import read_analysis_csvs
from storymetrics.sources.munged import WORKS_SCALAR_SQL, normalize_works, write_works
from storymetrics.sources.munged import works_metadata as slim
from storymetrics.sources.tables import read_munged_exports, read_search_tags


def load_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed works table of ``data_dir``; a job reads and types only the columns it uses."""
    return normalize_works(read_munged_exports(spark, data_dir), stored=True)


def normalized_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the export, write it as Parquet partitioned by show, and read the written table."""
    return written_works(read_munged_exports(spark, data_dir), stored=True)


def written_works(export: DataFrame, stored: bool = False) -> DataFrame:
    """Type rows of the stacked export, write them partitioned by show, and read the written table."""
    works = normalize_works(export, stored)
    path = work_folder(export.sparkSession, "works")
    write_works(works, path)
    return export.sparkSession.read.schema(works.schema).parquet(path).select(*works.columns)


def works_from_csvs(spark: SparkSession, files: dict[str, str]) -> tuple[DataFrame, dict[str, list[str]]]:
    """The typed works of each show's analysis CSV, and the shows whose file was rejected with the columns it lacks."""
    rows, rejected = read_analysis_csvs(spark, files)
    return written_works(rows), rejected


def works_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the slim works table (no bodies, no index-only columns) partitioned by show."""
    works = slim(load_works(spark, data_dir))
    path = work_folder(spark, "works-metadata")
    write_works(works, path)
    return spark.read.schema(works.schema).parquet(path).select(*works.columns)


def works_per_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many works each show has."""
    return E.works_per_corpus(load_works(spark, data_dir))


WORKS_PER_CORPUS_SQL = f"""WITH {WORKS_SCALAR_SQL}
SELECT corpus, count(*) AS works FROM works GROUP BY corpus"""


def works_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Works per show and publication year; undated works form their own NULL year."""
    return E.works_per_year(load_works(spark, data_dir))


WORKS_PER_YEAR_SQL = f"""WITH {WORKS_SCALAR_SQL}
SELECT corpus, CAST(year(date_published) AS INTEGER) AS year, count(*) AS works FROM works GROUP BY ALL"""


def yearly_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per show and year after 2000: volume, summed engagement, distinct authors and engagement ratios."""
    return E.yearly_engagement(load_works(spark, data_dir), after=2000)


YEARLY_ENGAGEMENT_SQL = f"""WITH {WORKS_SCALAR_SQL},
g AS (
  SELECT corpus, CAST(year(date_published) AS INTEGER) AS year, count(*) AS works,
    CAST(coalesce(sum(hits), 0) AS BIGINT) AS hits, CAST(coalesce(sum(kudos), 0) AS BIGINT) AS kudos,
    CAST(coalesce(sum(bookmarks), 0) AS BIGINT) AS bookmarks,
    count(DISTINCT author) + CASE WHEN count(*) FILTER (WHERE author IS NULL) > 0 THEN 1 ELSE 0 END AS authors
  FROM works WHERE year(date_published) > 2000 GROUP BY ALL
)
SELECT corpus, year, works, hits, kudos, bookmarks, authors,
  hits / works AS hits_per_work, kudos / works AS kudos_per_work,
  100.0 * kudos / nullif(hits, 0) AS kudos_per_100_hits, works / nullif(authors, 0) AS works_per_author
FROM g"""


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly distinct authors per show from HLL sketches, for archives too large for exact counts."""
    return E.approx_distinct_authors(load_works(spark, data_dir), after=2000)


def popularity_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hits per work language in each show, ranked from least to most popular."""
    return E.popularity_by_language(load_works(spark, data_dir))


POPULARITY_BY_LANGUAGE_SQL = f"""WITH {WORKS_SCALAR_SQL},
g AS (SELECT corpus, language, count(*) AS works, avg(hits) AS mean_hits FROM works GROUP BY ALL)
SELECT corpus, language, works, mean_hits,
  CAST(row_number() OVER (PARTITION BY corpus ORDER BY mean_hits ASC NULLS LAST, language ASC NULLS LAST) AS INTEGER) AS rank
FROM g"""


def popularity_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hits and mean per-work kudos rate per content rating in each show."""
    return E.popularity_by_rating(load_works(spark, data_dir))


_RATING_RANK_SQL = (
    "CAST(CASE rating WHEN 'Not Rated' THEN 1 WHEN 'General Audiences' THEN 2 WHEN 'Teen And Up Audiences' THEN 3 "
    "WHEN 'Mature' THEN 4 WHEN 'Explicit' THEN 5 END AS INTEGER)"
)

POPULARITY_BY_RATING_SQL = f"""WITH {WORKS_SCALAR_SQL}
SELECT corpus, rating, count(*) AS works, avg(hits) AS mean_hits,
  avg(100.0 * kudos / nullif(hits, 0)) AS mean_kudos_per_100_hits, {_RATING_RANK_SQL} AS rating_rank
FROM works GROUP BY corpus, rating"""


def crossover_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crossover works against single-fandom works in each show, on hits and kudos rate."""
    return E.crossover_popularity(load_works(spark, data_dir), read_search_tags(spark, data_dir))


def kudos_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean kudos per show and rating among works that received kudos."""
    return E.kudos_by_rating(load_works(spark, data_dir))


KUDOS_BY_RATING_SQL = f"""WITH {WORKS_SCALAR_SQL}
SELECT corpus, rating, count(*) AS works, avg(kudos) AS mean_kudos FROM works WHERE kudos > 0 GROUP BY ALL"""


def top_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most-hit works of each show."""
    return E.top_works(load_works(spark, data_dir), n=100)


_TOP_WORKS_CTE = """top AS (
  SELECT * FROM (
    SELECT corpus, CAST(row_number() OVER (PARTITION BY corpus ORDER BY hits DESC, work_id ASC NULLS LAST, x ASC) AS INTEGER) AS rank,
      x, work_id, title, author, hits, rating
    FROM works WHERE hits IS NOT NULL) WHERE rank <= 100
)"""

TOP_WORKS_SQL = f"""WITH {WORKS_SCALAR_SQL}, {_TOP_WORKS_CTE}
SELECT * FROM top"""


def top_works_rating_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating counts and shares among each show's 100 most-hit works beside all its works."""
    return E.top_works_rating_mix(load_works(spark, data_dir), n=100)


TOP_WORKS_RATING_MIX_SQL = f"""WITH {WORKS_SCALAR_SQL}, {_TOP_WORKS_CTE},
both_groups AS (SELECT corpus, 'top' AS grp, rating FROM top UNION ALL SELECT corpus, 'all' AS grp, rating FROM works)
SELECT corpus, grp, rating, count(*) AS works,
  count(*) / sum(count(*)) OVER (PARTITION BY corpus, grp) AS share
FROM both_groups GROUP BY corpus, grp, rating"""


def work_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flag per category and archive warning, and the crossover flag, for every work."""
    return E.work_flags(load_works(spark, data_dir), read_search_tags(spark, data_dir))


def metric_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The points of the hits-kudos, words-kudos and words-hits scatter plots."""
    return E.metric_pairs(load_works(spark, data_dir))


METRIC_PAIRS_SQL = f"""WITH {WORKS_SCALAR_SQL}
SELECT x, corpus, 'hits_kudos' AS pair, hits AS xv, kudos AS yv FROM works WHERE hits > 0 AND kudos > 0
UNION ALL SELECT x, corpus, 'words_kudos', words, kudos FROM works WHERE words > 0 AND kudos > 0
UNION ALL SELECT x, corpus, 'words_hits', words, hits FROM works WHERE words > 0 AND hits > 0 AND kudos > 0"""


# ---- authors and cohorts ----

def author_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author over all shows: distinct titles, shows, hits, words and per-work averages."""
    return A.author_profile(load_works(spark, data_dir))


_PROFILE_CTE = """profile AS (
  SELECT author,
    count(DISTINCT title) + CASE WHEN count(*) FILTER (WHERE title IS NULL) > 0 THEN 1 ELSE 0 END AS n_works,
    count(DISTINCT corpus) AS n_fandoms,
    CAST(coalesce(sum(hits), 0) AS BIGINT) AS hits,
    CAST(CASE WHEN count(words) = count(*) THEN sum(words) END AS BIGINT) AS total_words
  FROM works GROUP BY author
)"""

AUTHOR_PROFILE_SQL = f"""WITH {WORKS_SCALAR_SQL}, {_PROFILE_CTE}
SELECT author, n_works, n_fandoms, hits, total_words, hits / n_works AS hits_per_work, total_words / n_works AS words_per_work
FROM profile"""


def repeat_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors with more than one distinct title."""
    return A.repeat_authors(load_works(spark, data_dir))


REPEAT_AUTHORS_SQL = f"""WITH {WORKS_SCALAR_SQL}, {_PROFILE_CTE}
SELECT author, n_works FROM profile WHERE n_works > 1"""


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top ten percent of authors by hits per work (every row counts as a work)."""
    return A.top_authors(load_works(spark, data_dir), percent=10)


_TOP_AUTHORS_CTE = """by_rows AS (
  SELECT author, count(*) AS n_works, CAST(coalesce(sum(hits), 0) AS BIGINT) AS hits,
    CAST(CASE WHEN count(words) = count(*) THEN sum(words) END AS BIGINT) AS total_words
  FROM works GROUP BY author
),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY hits / n_works DESC NULLS LAST, author ASC NULLS LAST) AS INTEGER) AS rank,
    author, n_works, hits, hits / n_works AS hits_per_work, total_words, total_words / n_works AS words_per_work
  FROM by_rows
),
top AS (SELECT * FROM ranked WHERE rank <= (SELECT (count(*) * 10 + 99) // 100 FROM by_rows))"""

TOP_AUTHORS_SQL = f"""WITH {WORKS_SCALAR_SQL}, {_TOP_AUTHORS_CTE}
SELECT * FROM top"""


def prolific_top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five top authors with the most works."""
    return A.prolific_top_authors(A.top_authors(load_works(spark, data_dir)), n=5)


_PROLIFIC_CTE = """prolific AS (
  SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY n_works DESC, author ASC NULLS LAST) AS INTEGER) AS rank, author, n_works, hits_per_work
    FROM top) WHERE rank <= 5
)"""

PROLIFIC_TOP_AUTHORS_SQL = f"""WITH {WORKS_SCALAR_SQL}, {_TOP_AUTHORS_CTE}, {_PROLIFIC_CTE}
SELECT * FROM prolific"""


def repeat_top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors who are both top authors and repeat authors."""
    works = load_works(spark, data_dir)
    return A.repeat_top_authors(A.repeat_authors(works), A.top_authors(works))


REPEAT_TOP_AUTHORS_SQL = f"""WITH {WORKS_SCALAR_SQL}, {_PROFILE_CTE}, {_TOP_AUTHORS_CTE}
SELECT author FROM profile WHERE n_works > 1 INTERSECT SELECT author FROM top"""


def cohort_rating_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each rating among all works and among the top authors' works."""
    works = load_works(spark, data_dir)
    return A.cohort_rating_mix(works, A.top_authors(works))


COHORT_RATING_MIX_SQL = f"""WITH {WORKS_SCALAR_SQL}, {_TOP_AUTHORS_CTE},
both_groups AS (
  SELECT 'all' AS grp, rating FROM works
  UNION ALL SELECT 'top', rating FROM works WHERE author IN (SELECT author FROM top)
)
SELECT grp, rating, {_RATING_RANK_SQL} AS rating_rank, count(*) AS works,
  count(*) / sum(count(*)) OVER (PARTITION BY grp) AS share
FROM both_groups GROUP BY grp, rating"""


def cohort_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-work means over all works beside the means of the top authors' own averages."""
    works = load_works(spark, data_dir)
    return A.cohort_means(works, A.top_authors(works))


COHORT_MEANS_SQL = f"""WITH {WORKS_SCALAR_SQL}, {_TOP_AUTHORS_CTE}
SELECT
  (SELECT CASE WHEN count(hits) = count(*) THEN avg(hits) END FROM works) AS all_hits_per_work,
  (SELECT avg(words) FROM works) AS all_words_per_work,
  (SELECT avg(hits_per_work) FROM top) AS top_hits_per_work,
  (SELECT CASE WHEN count(words_per_work) = count(*) THEN avg(words_per_work) END FROM top) AS top_words_per_work"""


def author_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit and kudos-rate trend lines over time for prolific top authors with several titles."""
    works = load_works(spark, data_dir)
    top = A.top_authors(works)
    chosen = A.prolific_top_authors(top).select("author").intersect(A.repeat_authors(works).select("author"))
    return A.author_trends(works, chosen)


AUTHOR_TRENDS_SQL = f"""WITH {WORKS_SCALAR_SQL}, {_PROFILE_CTE}, {_TOP_AUTHORS_CTE}, {_PROLIFIC_CTE},
chosen AS (SELECT author FROM prolific INTERSECT SELECT author FROM profile WHERE n_works > 1),
pts AS (
  SELECT author, 'hits' AS metric, CAST(date_published - DATE '1970-01-01' AS DOUBLE) AS xd, CAST(hits AS DOUBLE) AS y
  FROM works WHERE author IN (SELECT author FROM chosen)
  UNION ALL
  SELECT author, 'kudos_per_100_hits', CAST(date_published - DATE '1970-01-01' AS DOUBLE), 100.0 * kudos / nullif(hits, 0)
  FROM works WHERE author IN (SELECT author FROM chosen)
),
g AS (
  SELECT author, metric, regr_count(y, xd) AS n, regr_sxy(y, xd) AS sxy, regr_sxx(y, xd) AS sxx,
    regr_avgx(y, xd) AS ax, regr_avgy(y, xd) AS ay
  FROM pts GROUP BY ALL
)
SELECT author, metric, CAST(n AS BIGINT) AS n, sxy / nullif(sxx, 0) AS slope, ay - sxy / nullif(sxx, 0) * ax AS intercept FROM g"""


def author_time_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repeat author, the correlation of publication date with hits, flagged by top-cohort membership."""
    works = load_works(spark, data_dir)
    return A.author_time_correlation(works, A.repeat_authors(works), A.top_authors(works))


AUTHOR_TIME_CORRELATION_SQL = f"""WITH {WORKS_SCALAR_SQL}, {_PROFILE_CTE}, {_TOP_AUTHORS_CTE},
g AS (
  SELECT author, count(*) AS n, count(date_published) AS nd, count(hits) AS nh,
    regr_sxy(CAST(hits AS DOUBLE), CAST(date_published - DATE '1970-01-01' AS DOUBLE)) AS sxy,
    regr_sxx(CAST(hits AS DOUBLE), CAST(date_published - DATE '1970-01-01' AS DOUBLE)) AS sxx,
    regr_syy(CAST(hits AS DOUBLE), CAST(date_published - DATE '1970-01-01' AS DOUBLE)) AS syy
  FROM works WHERE author IN (SELECT author FROM profile WHERE n_works > 1) GROUP BY author
)
SELECT author,
  CASE WHEN nd = n AND nh = n AND sxx > 0 AND syy > 0 THEN least(greatest(sxy / sqrt(sxx * syy), -1.0), 1.0) END AS correlation,
  author IN (SELECT author FROM top) AS in_top
FROM g"""


# ---- tags ----

def tag_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every free tag, warning and relationship in each show."""
    return T.tag_frequency(load_works(spark, data_dir))


def top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent tags of each kind per show."""
    return T.top_tags(T.tag_frequency(load_works(spark, data_dir)), n=10)


def tag_cloud_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The free tags behind each show's tag cloud: at least ten uses, at most thirty tags."""
    return T.tag_cloud_terms(T.tag_frequency(load_works(spark, data_dir), kinds=["other_tags"]), min_freq=10, n=30)


def warning_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hits of works with and without each archive warning, per show."""
    return T.warning_contrast(load_works(spark, data_dir))


def category_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hits of works with and without each relationship category, per show."""
    return T.category_contrast(load_works(spark, data_dir))


def relationship_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hits of works with and without each of a show's four most frequent pairings."""
    return T.relationship_contrast(load_works(spark, data_dir), n=4)


def tag_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How common each contrasted tag is and how far its works' mean hits sit from the rest."""
    return T.tag_lift(load_works(spark, data_dir), n=4)


# ---- distributions ----

HITS_PLOT_RANGE = (0, 7000)
WORDS_PLOT_RANGE = (0, 50000)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of hits per show within the plotted range 0 to 7000."""
    return S.box_stats(load_works(spark, data_dir), "hits", ["corpus"], bounds=HITS_PLOT_RANGE, whole_numbers=True)


BOX_STATS_SQL = f"""WITH {WORKS_SCALAR_SQL},
v AS (SELECT corpus, CAST(hits AS DOUBLE) AS v FROM works WHERE hits BETWEEN 0 AND 7000),
q AS (
  SELECT corpus, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM v GROUP BY corpus
),
w AS (
  SELECT q.corpus, min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
    max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
  FROM v JOIN q USING (corpus) GROUP BY q.corpus
)
SELECT q.corpus, n, q1, median, q3, lower_whisker, upper_whisker,
  (SELECT count(*) FROM v WHERE v.corpus = q.corpus AND (v.v < w.lower_whisker OR v.v > w.upper_whisker)) AS outliers
FROM q JOIN w USING (corpus)"""


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit quartiles per show within the plotted range, with a bounded rank error."""
    return S.approx_box_stats(load_works(spark, data_dir), "hits", ["corpus"], bounds=HITS_PLOT_RANGE)


def cohort_word_values(works: DataFrame) -> DataFrame:
    """Words per work of every author (by distinct titles) and of the top authors (by rows)."""
    everyone = A.author_profile(works).select(F.lit("all").alias("cohort"), "words_per_work")
    top = A.top_authors(works).select(F.lit("top").alias("cohort"), "words_per_work")
    return everyone.unionByName(top)


def density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact kernel density of words per work for all authors and for top authors, on one grid."""
    values = cohort_word_values(load_works(spark, data_dir))
    return S.density(values, "words_per_work", ["cohort"], bounds=WORDS_PLOT_RANGE, shared_grid=WORDS_PLOT_RANGE)


def binned_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort word densities computed from linear-binned values."""
    values = cohort_word_values(load_works(spark, data_dir))
    return S.density(values, "words_per_work", ["cohort"], bounds=WORDS_PLOT_RANGE, shared_grid=WORDS_PLOT_RANGE, binned=True)


# Densities below this are given as 0.
LEAST_DENSITY = 1e-100


def curve(values: DataFrame, value: str, by, grid_by) -> DataFrame:
    """Density of values rounded to nine decimals, on one grid for all groups that agree in ``grid_by``."""
    rounded = values.withColumn(value, F.round(value, 9))
    height = F.when(F.col("density") >= LEAST_DENSITY, F.col("density")).otherwise(F.lit(0.0))
    return S.density(rounded, value, by, grid_by=grid_by).withColumn("density", height)


def time_correlation_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the correlation of publication date with hits spreads among top authors and other repeat authors."""
    cohort = F.when(F.col("in_top"), F.lit("top")).otherwise(F.lit("others"))
    values = author_time_correlation(spark, data_dir).select(cohort.alias("cohort"), "correlation")
    return curve(values, "correlation", ["cohort"], grid_by=[])


def violin_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel densities of hits and of kudos per rating, each over its own range."""
    works = load_works(spark, data_dir)
    metrics = F.explode(
        F.array(
            F.struct(F.lit("hits").alias("metric"), F.col("hits").cast("double").alias("v")),
            F.struct(F.lit("kudos").alias("metric"), F.col("kudos").cast("double").alias("v")),
        )
    )
    long = works.select("rating", metrics.alias("m")).select("m.metric", "rating", "m.v")
    return S.density(long, "v", ["metric", "rating"]).select("metric", "rating", "i", "grid", "density")


def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares lines per show: hits on words, hits on chapters, and per-chapter hits on per-chapter words."""
    return S.linear_trend(load_works(spark, data_dir))


_PAIRS_CTE = """pairs AS (
  SELECT corpus, 'words_hits' AS pair, CAST(words AS DOUBLE) AS xv, CAST(hits AS DOUBLE) AS yv FROM works
  UNION ALL SELECT corpus, 'chapters_hits', CAST(try_cast(nullif(split_part(chapters, '/', 1), '') AS INTEGER) AS DOUBLE), CAST(hits AS DOUBLE) FROM works
  UNION ALL SELECT corpus, 'per_chapter',
    words / nullif(CAST(try_cast(nullif(split_part(chapters, '/', 1), '') AS INTEGER) AS DOUBLE), 0),
    hits / nullif(CAST(try_cast(nullif(split_part(chapters, '/', 1), '') AS INTEGER) AS DOUBLE), 0) FROM works
)"""

LINEAR_TREND_SQL = f"""WITH {WORKS_SCALAR_SQL}, {_PAIRS_CTE},
g AS (SELECT corpus, pair, regr_count(yv, xv) AS n, regr_sxy(yv, xv) AS sxy, regr_sxx(yv, xv) AS sxx,
  regr_avgx(yv, xv) AS ax, regr_avgy(yv, xv) AS ay FROM pairs GROUP BY ALL)
SELECT corpus, pair, CAST(n AS BIGINT) AS n, sxy / nullif(sxx, 0) AS slope, ay - sxy / nullif(sxx, 0) * ax AS intercept FROM g"""


def correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation per show for the same three pairs as the trend lines."""
    return S.correlation(load_works(spark, data_dir))


CORRELATION_SQL = f"""WITH {WORKS_SCALAR_SQL}, {_PAIRS_CTE},
g AS (SELECT corpus, pair, regr_count(yv, xv) AS n, regr_sxy(yv, xv) AS sxy, regr_sxx(yv, xv) AS sxx, regr_syy(yv, xv) AS syy
  FROM pairs GROUP BY ALL)
SELECT corpus, pair, CAST(n AS BIGINT) AS n,
  CASE WHEN sxx > 0 AND syy > 0 THEN least(greatest(sxy / sqrt(sxx * syy), -1.0), 1.0) END AS r FROM g"""


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Works whose hits lie more than three sample standard deviations from the mean."""
    return S.zscore_outliers(load_works(spark, data_dir), "hits", threshold=3.0)


ZSCORE_OUTLIERS_SQL = f"""WITH {WORKS_SCALAR_SQL},
s AS (SELECT avg(hits) AS m, stddev_samp(hits) AS sd FROM works WHERE hits IS NOT NULL)
SELECT x, corpus, work_id, hits, (hits - m) / sd AS z FROM works, s
WHERE hits IS NOT NULL AND sd > 0 AND abs((hits - m) / sd) > 3"""


# ---- length and completion ----

# Word-count bands: label, lower bound (inclusive), upper bound (exclusive; None for open).
LENGTH_BANDS = [("under 1k", 0, 1000), ("1k-5k", 1000, 5000), ("5k-20k", 5000, 20000), ("20k and over", 20000, None)]


def length_band() -> F.Column:
    """The word-count band of a work; NULL when the word count is missing."""
    band = F.lit(None).cast("string")
    for label, lo, hi in reversed(LENGTH_BANDS):
        cond = F.col("words") >= lo if hi is None else (F.col("words") >= lo) & (F.col("words") < hi)
        band = F.when(cond, F.lit(label)).otherwise(band)
    return band


def length_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per show and word-count band: works, mean hits and mean per-work kudos rate."""
    works = load_works(spark, data_dir).withColumn("length_band", length_band())
    return E.popularity_by(works, "length_band").select("corpus", "length_band", "works", "mean_hits", "mean_kudos_per_100_hits")


LENGTH_POPULARITY_SQL = f"""WITH {WORKS_SCALAR_SQL}
SELECT corpus,
  CASE WHEN words >= 20000 THEN '20k and over' WHEN words >= 5000 THEN '5k-20k' WHEN words >= 1000 THEN '1k-5k'
    WHEN words >= 0 THEN 'under 1k' END AS length_band,
  count(*) AS works, avg(hits) AS mean_hits, avg(100.0 * kudos / nullif(hits, 0)) AS mean_kudos_per_100_hits
FROM works GROUP BY ALL"""


def completion_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per show: finished works (current chapter count equals the announced total) against unfinished ones."""
    works = load_works(spark, data_dir)
    status = (
        F.when(F.col("current_chapter").isNull(), F.lit("unknown"))
        .when(F.col("total_chapters").isNotNull() & (F.col("current_chapter") >= F.col("total_chapters")), F.lit("complete"))
        .otherwise(F.lit("in progress"))
    )
    flagged = works.withColumn("completion", status)
    return E.popularity_by(flagged, "completion").select("corpus", "completion", "works", "mean_hits", "mean_kudos_per_100_hits")


COMPLETION_POPULARITY_SQL = f"""WITH {WORKS_SCALAR_SQL},
c AS (
  SELECT *, TRY_CAST(CASE WHEN regexp_full_match(split_part(chapters, '/', 1), '[0-9]{{1,9}}') THEN split_part(chapters, '/', 1) END AS INTEGER) AS cur,
    TRY_CAST(CASE WHEN regexp_full_match(split_part(chapters, '/', 2), '[0-9]{{1,9}}') THEN split_part(chapters, '/', 2) END AS INTEGER) AS tot
  FROM works
)
SELECT corpus,
  CASE WHEN cur IS NULL THEN 'unknown' WHEN tot IS NOT NULL AND cur >= tot THEN 'complete' ELSE 'in progress' END AS completion,
  count(*) AS works, avg(hits) AS mean_hits, avg(100.0 * kudos / nullif(hits, 0)) AS mean_kudos_per_100_hits
FROM c GROUP BY ALL"""


_BANDWIDTH_SQL = """CASE WHEN least(sd, (q3 - q1) / 1.34) > 0 THEN least(sd, (q3 - q1) / 1.34)
      WHEN sd > 0 THEN sd WHEN abs(lo) > 0 THEN abs(lo) ELSE 1.0 END"""

DENSITY_SQL = f"""WITH {WORKS_SCALAR_SQL}, {_PROFILE_CTE}, {_TOP_AUTHORS_CTE},
vals AS (
  SELECT * FROM (
    SELECT 'all' AS cohort, total_words / n_works AS v FROM profile
    UNION ALL SELECT 'top', words_per_work FROM top
  ) WHERE v BETWEEN 0 AND 50000
),
bw AS (
  SELECT cohort, count(*) AS n, stddev_samp(v) AS sd, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3, min(v) AS lo
  FROM vals GROUP BY cohort HAVING count(*) >= 2
),
h AS (SELECT cohort, n, 0.9 * ({_BANDWIDTH_SQL}) * pow(n, -0.2) AS h FROM bw),
grid AS (SELECT CAST(i AS INTEGER) AS i, i * (50000.0 / 511) AS g FROM range(512) t(i))
SELECT h.cohort, grid.i, grid.g AS grid,
  sum(exp(-0.5 * ((grid.g - vals.v) / h.h) * ((grid.g - vals.v) / h.h))) / (h.n * h.h * sqrt(2 * pi())) AS density
FROM h JOIN vals USING (cohort) CROSS JOIN grid
GROUP BY h.cohort, grid.i, grid.g, h.n, h.h"""

VIOLIN_STATS_SQL = f"""WITH {WORKS_SCALAR_SQL},
vals AS (
  SELECT 'hits' AS metric, rating, CAST(hits AS DOUBLE) AS v FROM works WHERE hits IS NOT NULL
  UNION ALL SELECT 'kudos', rating, CAST(kudos AS DOUBLE) FROM works WHERE kudos IS NOT NULL
),
bw AS (
  SELECT metric, rating, count(*) AS n, stddev_samp(v) AS sd, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3,
    min(v) AS lo, max(v) AS hi
  FROM vals GROUP BY metric, rating HAVING count(*) >= 2
),
h AS (SELECT metric, rating, n, lo, (hi - lo) / 511 AS step, 0.9 * ({_BANDWIDTH_SQL}) * pow(n, -0.2) AS h FROM bw),
grid AS (SELECT CAST(i AS INTEGER) AS i FROM range(512) t(i))
SELECT h.metric, h.rating, grid.i, h.lo + grid.i * h.step AS grid,
  sum(exp(-0.5 * ((h.lo + grid.i * h.step - vals.v) / h.h) * ((h.lo + grid.i * h.step - vals.v) / h.h))) / (h.n * h.h * sqrt(2 * pi())) AS density
FROM h JOIN vals USING (metric, rating) CROSS JOIN grid
GROUP BY h.metric, h.rating, grid.i, h.lo, h.step, h.n, h.h"""


def _duckdb_items(col: str) -> str:
    """DuckDB expression: the items of a list-literal cell (escapes left as written)."""
    blanks = "' ' || chr(9) || chr(13) || chr(10)"
    c = f"CASE WHEN trim({col}, {blanks}) IN ('N/A', 'NA', '') THEN NULL ELSE trim({col}, {blanks}) END"
    item = r"""'((?:[^'\\]|\\.)*)'|"((?:[^"\\]|\\.)*)\""""
    single = f"regexp_extract_all({c}, '{item.replace(chr(39), chr(39) * 2)}', 1)"
    double = f"regexp_extract_all({c}, '{item.replace(chr(39), chr(39) * 2)}', 2)"
    return (
        f"CASE WHEN ({c}) IS NULL THEN NULL "
        f"WHEN regexp_full_match({c}, '\\[\\s*\\]') THEN CAST([] AS VARCHAR[]) "
        f"WHEN regexp_full_match({c}, '(?s)\\[.*\\]') THEN "
        f"list_transform(generate_series(1, len({single})), lambda i: coalesce(({single})[i], ({double})[i])) "
        f"ELSE [{c}] END"
    )


_FLAG_NAMES = [
    ("cat_ff", "cats", "F/F"), ("cat_fm", "cats", "F/M"), ("cat_mm", "cats", "M/M"), ("cat_gen", "cats", "Gen"),
    ("cat_multi", "cats", "Multi"), ("cat_other", "cats", "Other"),
    ("warn_none", "warns", "No Archive Warnings Apply"), ("warn_choose_not", "warns", "Choose Not To Use Archive Warnings"),
    ("warn_violence", "warns", "Graphic Depictions Of Violence"), ("warn_death", "warns", "Major Character Death"),
    ("warn_noncon", "warns", "Rape/Non-Con"), ("warn_underage", "warns", "Underage"),
]

_LIST_CELLS_CTE = f"""cells AS (
  SELECT m.x, m.corpus, TRY_CAST(NULLIF(regexp_extract(m.url, '/works/([0-9]+)', 1), '') AS BIGINT) AS work_id,
    m.hits, m.kudos, s.home_fandom,
    {_duckdb_items('m.category')} AS cats,
    {_duckdb_items('m.warnings')} AS warns_raw,
    {_duckdb_items('m.fandom')} AS fands
  FROM (SELECT DISTINCT ON (x) * FROM munged_exports) m LEFT JOIN search_tags s ON m.corpus = s.corpus
),
flagged AS (
  SELECT *, flatten(list_transform(warns_raw, lambda w: string_split(w, ', '))) AS warns,
    NOT coalesce(home_fandom IS NOT NULL AND fands = [home_fandom], false) AS crossover
  FROM cells
)"""

WORK_FLAGS_SQL = f"""WITH {_LIST_CELLS_CTE}
SELECT x, corpus, work_id,
  {", ".join(f"coalesce(list_contains({col}, '{tag}'), false) AS {name}" for name, col, tag in _FLAG_NAMES)},
  crossover
FROM flagged"""

CROSSOVER_POPULARITY_SQL = f"""WITH {_LIST_CELLS_CTE}
SELECT corpus, crossover, count(*) AS works, avg(hits) AS mean_hits,
  avg(100.0 * kudos / nullif(hits, 0)) AS mean_kudos_per_100_hits
FROM flagged GROUP BY corpus, crossover"""


def _contrast_sql(column: str, labels) -> str:
    listed = ", ".join("'" + t + "'" for t in labels)
    return f"""WITH {_LIST_CELLS_CTE}
SELECT corpus, tag, coalesce(list_contains({column}, tag), false) AS contains, count(*) AS works, avg(hits) AS hits_per_work
FROM flagged CROSS JOIN (SELECT unnest([{listed}]) AS tag) GROUP BY ALL"""


WARNING_CONTRAST_SQL = _contrast_sql("warns", [t for _, col, t in _FLAG_NAMES if col == "warns"])
CATEGORY_CONTRAST_SQL = _contrast_sql("cats", [t for _, col, t in _FLAG_NAMES if col == "cats"])
