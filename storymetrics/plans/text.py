"""Text jobs over story bodies: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storymetrics.operators import text as X
from storymetrics.operators.ranking import top_fraction
from storymetrics.plans.analysis import curve, load_works
from storymetrics.session import work_folder
from storymetrics.sources.munged import WORKS_SCALAR_SQL
from storymetrics.sources.scores import write_scores
from storymetrics.sources.tables import broadcast_if_small, read_search_tags


def clean_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each story body as cleaned lower-case tokens without stop words."""
    return X.clean_tokens(load_works(spark, data_dir))


def word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every remaining story word per show."""
    return X.word_frequency(X.clean_tokens(load_works(spark, data_dir), keep=("corpus",)))


def fandom_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten words per show among works whose only fandom is the show; one scan for all shows."""
    works = load_works(spark, data_dir)
    shows = broadcast_if_small(read_search_tags(spark, data_dir), max_rows=10_000)
    only = X.sole_fandom(works, shows)
    return X.top_words(X.word_frequency(X.clean_tokens(only, keep=("corpus",))), n=10)


def term_document_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse term counts per work after the word-cloud cleaning."""
    return X.term_document_counts(load_works(spark, data_dir))


_CLOUD_TERMS_CTE = """cleaned AS (
  SELECT x, corpus,
    lower(regexp_replace(regexp_replace(regexp_replace(story_body, '[0-9]', '', 'g'),
      '[!"#$%&''()*+,\\-./:;<=>?@\\[\\\\\\]^_`{|}~]', '', 'g'), '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g')) AS t
  FROM works WHERE story_body IS NOT NULL
),
terms AS (
  SELECT x, corpus, unnest(string_split_regex(t, '[ \\t\\n\\x0B\\f\\r]+')) AS term FROM cleaned
),
counts AS (SELECT x, corpus, term, count(*) AS n FROM terms WHERE length(term) >= 3 GROUP BY ALL)"""

TERM_DOCUMENT_COUNTS_SQL = f"""WITH {WORKS_SCALAR_SQL}, {_CLOUD_TERMS_CTE}
SELECT * FROM counts"""


def word_cloud_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent word-cloud terms per show."""
    return X.top_terms(X.term_document_counts(load_works(spark, data_dir), keep=("corpus",)), n=100)


WORD_CLOUD_TERMS_SQL = f"""WITH {WORKS_SCALAR_SQL}, {_CLOUD_TERMS_CTE},
totals AS (SELECT corpus, term, CAST(sum(n) AS BIGINT) AS n FROM counts GROUP BY ALL)
SELECT * FROM (
  SELECT corpus, CAST(row_number() OVER (PARTITION BY corpus ORDER BY n DESC, term ASC) AS INTEGER) AS rank, term, n FROM totals
) WHERE rank <= 100"""


def text_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, sentence and syllable counts of every story body."""
    return X.text_statistics(load_works(spark, data_dir))


_COUNTS_CTE = r"""lowered AS (
  SELECT x, corpus, work_id, words AS stored_words, replace(replace(lower(story_body), '''', ''), '’', '') AS t
  FROM works WHERE story_body IS NOT NULL
),
counted AS (
  SELECT x, corpus, work_id, stored_words,
    CAST(len(regexp_extract_all(t, '\p{L}+')) AS BIGINT) AS words,
    CAST(len(regexp_extract_all(t, '\p{L}[^.!?]*')) AS BIGINT) AS sentences,
    CAST(len(regexp_extract_all(
      regexp_replace(regexp_replace(t, '([^aeiouyl\P{L}])e(\P{L}|$)', '\1\2', 'g'), '[aeiouy]+', 'aa', 'g'),
      '[aeiouy][^aeiouy\P{L}]+[aeiouy]')) AS BIGINT) AS extra
  FROM lowered
)"""

TEXT_STATISTICS_SQL = f"""WITH {WORKS_SCALAR_SQL}, {_COUNTS_CTE}
SELECT x, corpus, work_id, words, sentences, words + extra AS syllables FROM counted"""


def readability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flesch-Kincaid score and grade of every work over 100 words (not written)."""
    return X.flesch_kincaid(load_works(spark, data_dir), min_words=100)


def readability_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every work over 100 words, write the keyed scores, and read them back."""
    path = work_folder(spark, "readability")
    scores = readability_table(spark, data_dir)
    write_scores(scores, path)
    return spark.read.schema(scores.schema).parquet(path).select("x", "corpus", "work_id", "fk_score", "grade_level")


READABILITY_SCORES_SQL = f"""WITH {WORKS_SCALAR_SQL}, {_COUNTS_CTE},
scored AS (
  SELECT w.x, w.corpus, w.work_id,
    0.39 * c.words / nullif(c.sentences, 0) + 11.8 * (c.words + c.extra) / nullif(c.words, 0) - 15.59 AS fk_score
  FROM works w LEFT JOIN counted c USING (x) WHERE w.words > 100
)
SELECT x, corpus, work_id, fk_score, CAST(round_even(fk_score, 0) AS INTEGER) AS grade_level FROM scored"""


def scored_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Works over 100 words with their readability score and grade, matched by key."""
    works = load_works(spark, data_dir)
    scored = X.attach_readability(works)
    return scored.select("x", "corpus", "work_id", "author", "title", "hits", "words", "fk_score", "grade_level")


def author_readability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per show and author: the profile of scored works and the mean grade and score."""
    works = load_works(spark, data_dir)
    return X.author_readability(X.attach_readability(works))


def cohort_grades(spark: SparkSession, data_dir: str, percent: int = 10) -> DataFrame:
    """Mean readability of every author per show (cohort ``all``), and again of the show's top authors (``top``)."""
    readable = X.attach_readability(load_works(spark, data_dir)).select("corpus", "author", "title", "hits", "words", "fk_score", "grade_level")
    # Written once, so that bodies are read and counted once.
    path = work_folder(spark, "scored-works")
    readable.write.mode("errorifexists").parquet(path)
    scored = spark.read.schema(readable.schema).parquet(path)
    per_author = X.author_readability(scored)
    by_rows = scored.groupBy("corpus", "author").agg(
        (F.coalesce(F.sum("hits"), F.lit(0)) / F.count(F.lit(1))).alias("hits_per_work")
    )
    top = top_fraction(by_rows, "hits_per_work", [F.col("author").asc_nulls_last()], percent=percent, by=["corpus"]).select("corpus", "author")
    top_rows = per_author.join(top, ["corpus", "author"], "left_semi").withColumn("cohort", F.lit("top"))
    return per_author.withColumn("cohort", F.lit("all")).unionByName(top_rows)


def cohort_readability(spark: SparkSession, data_dir: str, percent: int = 10) -> DataFrame:
    """Per show, mean author-level readability of all authors and of the show's top authors."""
    g = cohort_grades(spark, data_dir, percent).groupBy("corpus", "cohort").agg(
        F.count(F.lit(1)).alias("authors"), F.avg("mean_grade").alias("mean_grade"), F.avg("mean_score").alias("mean_score")
    )
    return g.select("corpus", "cohort", "authors", "mean_grade", "mean_score")


def readability_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per show, how authors' mean grade and score spread, for all authors and for the show's top authors."""
    measures = F.explode(
        F.array(
            F.struct(F.lit("grade").alias("measure"), F.col("mean_grade").alias("value")),
            F.struct(F.lit("score").alias("measure"), F.col("mean_score").alias("value")),
        )
    )
    values = cohort_grades(spark, data_dir).select("corpus", "cohort", measures.alias("m")).select("corpus", "m.measure", "cohort", "m.value")
    return curve(values, "value", ["corpus", "measure", "cohort"], grid_by=["corpus", "measure"])


_SCORED_CTE = f"""scores AS (
  SELECT w.x, w.corpus, w.work_id, w.author, w.title, w.hits, w.words,
    0.39 * c.words / nullif(c.sentences, 0) + 11.8 * (c.words + c.extra) / nullif(c.words, 0) - 15.59 AS fk_score
  FROM works w LEFT JOIN counted c USING (x) WHERE w.words > 100
),
scored AS (SELECT *, CAST(round_even(fk_score, 0) AS INTEGER) AS grade_level FROM scores)"""

SCORED_WORKS_SQL = f"""WITH {WORKS_SCALAR_SQL}, {_COUNTS_CTE}, {_SCORED_CTE}
SELECT x, corpus, work_id, author, title, hits, words, fk_score, grade_level FROM scored"""

_AUTHOR_READABILITY_CTE = """per_author AS (
  SELECT corpus, author,
    count(DISTINCT title) + CASE WHEN count(*) FILTER (WHERE title IS NULL) > 0 THEN 1 ELSE 0 END AS n_works,
    CAST(coalesce(sum(hits), 0) AS BIGINT) AS hits,
    CAST(CASE WHEN count(words) = count(*) THEN sum(words) END AS BIGINT) AS total_words,
    CASE WHEN count(grade_level) = count(*) THEN avg(grade_level) END AS mean_grade,
    CASE WHEN count(fk_score) = count(*) THEN avg(fk_score) END AS mean_score
  FROM scored GROUP BY corpus, author
)"""

AUTHOR_READABILITY_SQL = f"""WITH {WORKS_SCALAR_SQL}, {_COUNTS_CTE}, {_SCORED_CTE}, {_AUTHOR_READABILITY_CTE}
SELECT corpus, author, n_works, hits, total_words, hits / n_works AS hits_per_work, total_words / n_works AS words_per_work,
  mean_grade, mean_score
FROM per_author"""

COHORT_READABILITY_SQL = f"""WITH {WORKS_SCALAR_SQL}, {_COUNTS_CTE}, {_SCORED_CTE}, {_AUTHOR_READABILITY_CTE},
by_rows AS (SELECT corpus, author, coalesce(sum(hits), 0) / count(*) AS hpw FROM scored GROUP BY corpus, author),
ranked AS (
  SELECT corpus, author,
    row_number() OVER (PARTITION BY corpus ORDER BY hpw DESC NULLS LAST, author ASC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY corpus) AS a
  FROM by_rows
),
top AS (SELECT corpus, author FROM ranked WHERE rn <= (a * 10 + 99) // 100),
both_cohorts AS (
  SELECT corpus, 'all' AS cohort, mean_grade, mean_score FROM per_author
  UNION ALL
  SELECT p.corpus, 'top', p.mean_grade, p.mean_score FROM per_author p JOIN top t ON p.corpus = t.corpus AND p.author IS NOT DISTINCT FROM t.author
)
SELECT corpus, cohort, count(*) AS authors, avg(mean_grade) AS mean_grade, avg(mean_score) AS mean_score
FROM both_cohorts GROUP BY corpus, cohort"""
