"""Jobs for authors who plan a work: debuts, tag pairings and what goes with hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storymetrics.operators import authors as A
from storymetrics.operators import drivers as D
from storymetrics.operators import forecast as H
from storymetrics.operators import tags as T
from storymetrics.plans.analysis import load_works
from storymetrics.session import work_folder
from storymetrics.sources.munged import WORKS_SCALAR_SQL
from storymetrics.sources.tables import read_search_tags


def debut_reception(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per show and year, how authors' debut works are received beside works by authors already there."""
    return A.debut_reception(load_works(spark, data_dir))


DEBUT_RECEPTION_SQL = f"""WITH {WORKS_SCALAR_SQL},
dated AS (
  SELECT *, year(date_published) AS y, min(date_published) OVER own AS first_day, year(max(date_published) OVER own) AS last_year
  FROM works WHERE date_published IS NOT NULL AND author <> 'Anonymous' WINDOW own AS (PARTITION BY corpus, author)
)
SELECT corpus, CAST(y AS INTEGER) AS year, date_published = first_day AS debut, count(*) AS works, count(DISTINCT author) AS authors,
  count(DISTINCT author) FILTER (WHERE last_year > y) AS returning_authors,
  avg(hits) AS mean_hits, avg(100.0 * kudos / nullif(hits, 0)) AS mean_kudos_per_100_hits
FROM dated GROUP BY ALL"""


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free tags that at least ten works of a show combine, how much oftener than by chance, and their works' hits."""
    return T.tag_pairs(load_works(spark, data_dir), min_works=10)


def popularity_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per show, how much each trait of a work goes with its hits when the other traits are held equal."""
    return D.popularity_drivers(load_works(spark, data_dir), read_search_tags(spark, data_dir))


def hits_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hits each work could expect from its traits, learned from works of other groups only.

    Writes three tables into one folder under the checkpoint area: ``models``
    (fold -1 is learned from all works, for scoring planned ones), ``forecast``
    and ``errors`` per show.
    """
    folder = work_folder(spark, "hits-forecast")
    described = H.with_traits(load_works(spark, data_dir))
    models = H.train(H.sums_of_products(described))
    models.write.parquet(f"{folder}/models")
    predicted = H.predict(described, spark.read.schema(models.schema).parquet(f"{folder}/models"))
    predicted.write.parquet(f"{folder}/forecast")
    stored = spark.read.schema(predicted.schema).parquet(f"{folder}/forecast")
    H.forecast_errors(stored).write.parquet(f"{folder}/errors")
    return stored
