"""Expected hits of a work from what is known before anyone reads it.

A ridge regression of ln(1 + hits) needs only sums of products of the traits.
They are added up once, for each show and each of five groups of works. The model
for one group then takes the sums of the other four, so no work's own group has a
part in its prediction, and no second pass over the works is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storymetrics.functions.cells import CATEGORY_LABELS, RATING_LEVELS, WARNING_LABELS

GROUPS = 5
#: A show's model leans on that of all shows as if it had this many further works.
LEAN = 50.0
MODEL = "corpus string, fold int, works long, weights array<double>"


def traits() -> dict[str, Column]:
    """What is known of a work at its posting, as numbers of similar size. Missing traits have a mark of their own."""
    days = F.unix_date("date_published") / 3652.5 - 4.0
    numbers = {"length": F.log1p(F.greatest("words", F.lit(0))) / 10, "chapters": F.log1p(F.greatest("current_chapter", F.lit(0))) / 5, "published": days}
    sizes = {f"{c}_listed": F.log1p(F.size(F.coalesce(c, F.array().cast("array<string>")))) / 3 for c in ("other_tags", "relationships", "characters", "fandoms")}
    flags = {"english": F.col("language") == "English", "complete": F.col("current_chapter") >= F.col("total_chapters"), "series": F.col("series").isNotNull()}
    flags |= {r: F.col("rating") == r for r in RATING_LEVELS}
    flags |= {t: F.array_contains("categories", t) for t in CATEGORY_LABELS} | {t: F.array_contains("warnings", t) for t in WARNING_LABELS}
    known = {k: F.coalesce(v.cast("double"), F.lit(0.0)) for k, v in {**numbers, **flags}.items()}
    return {"": F.lit(1.0), **known, **{f"no {k}": v.isNull().cast("double") for k, v in numbers.items()}, "published squared": known["published"] ** 2, **sizes}


def with_traits(works: DataFrame) -> DataFrame:
    """x, corpus, work_id, hits, fold and traits of the works with hits of at least 0."""
    fold = F.pmod(F.coalesce("work_id", F.lit(0)), F.lit(GROUPS)).cast("int")
    return works.where("hits >= 0").select("x", "corpus", "work_id", "hits", fold.alias("fold"), F.array(*traits().values()).alias("traits"))


def sums_of_products(described: DataFrame) -> DataFrame:
    """For each show and fold the sums of products of each two traits and of ln(1 + hits), row by row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            for key, own in batch.groupby(["corpus", "fold"]):
                values = np.column_stack([np.stack(own["traits"]), np.log1p(own["hits"])])
                sums[key] = sums.get(key, 0.0) + values.T @ values
        for (corpus, fold), own in sums.items():
            yield pd.DataFrame({"corpus": corpus, "fold": fold, "cell": range(own.size), "value": own.ravel()})

    cells = described.select("corpus", "fold", "traits", "hits").mapInPandas(run, "corpus string, fold int, cell int, value double")
    return cells.groupBy("corpus", "fold", "cell").agg(F.sum("value").alias("value"))


def train(sums: DataFrame) -> DataFrame:
    """The model of each show for each fold, learned from the other folds, and one learned from all (fold -1).

    A fold without any work outside of it gets no model.
    """
    size = len(traits()) + 1

    def add(rows) -> dict[int, np.ndarray]:
        found: dict[int, np.ndarray] = {}
        for fold, cell, value in rows:
            found.setdefault(fold, np.zeros(size * size))[cell] = value
        return found

    # One fixed-size matrix for each fold, however many works and shows there are.
    overall = add(tuple(r) for r in sums.groupBy("fold", "cell").agg(F.sum("value")).collect())

    def others(found: dict[int, np.ndarray], fold: int) -> np.ndarray:
        return sum((found[f] for f in sorted(found) if f != fold), np.zeros(size * size)).reshape(size, size)

    def fit(own: pd.DataFrame) -> pd.DataFrame:
        found = add(own[["fold", "cell", "value"]].itertuples(index=False))
        models = []
        for fold in range(-1, GROUPS):
            everyone, show = others(overall, fold), others(found, fold)
            if everyone[0, 0]:
                both = show + LEAN / everyone[0, 0] * everyone
                weights = np.linalg.solve(both[:-1, :-1] + 0.01 * np.eye(size - 1), both[:-1, -1])
                models.append((own["corpus"].iloc[0], fold, int(round(show[0, 0])), weights.tolist()))
        return pd.DataFrame(models, columns=["corpus", "fold", "works", "weights"])

    return sums.groupBy("corpus").applyInPandas(fit, MODEL)


def predict(described: DataFrame, models: DataFrame) -> DataFrame:
    """x, corpus, work_id, hits and predicted_hits, by the model of each work's show and fold."""
    score = F.aggregate(F.zip_with("traits", "weights", lambda t, w: t * w), F.lit(0.0), lambda total, v: total + v)
    # Between no hits and e^25, so that an unheard-of trait can't give an infinite number.
    hits = F.when(F.col("weights").isNotNull(), F.expm1(F.least(F.greatest(score, F.lit(0.0)), F.lit(25.0))))
    joined = described.join(models.select("corpus", "fold", "weights"), ["corpus", "fold"], "left")
    return joined.select("x", "corpus", "work_id", "hits", hits.alias("predicted_hits"))


def forecast_errors(predicted: DataFrame) -> DataFrame:
    """Per show: works, the mean squared error of ln(1 + hits), and that of the show's own mean as the only prediction."""
    actual = F.log1p("hits")
    error = F.log1p("predicted_hits") - actual
    return predicted.where("predicted_hits is not null").groupBy("corpus").agg(
        F.count(F.lit(1)).alias("works"), F.avg(error * error).alias("squared_error"), F.var_pop(actual).alias("variance")
    )
