"""Which traits of a work go with its hits when the others are held equal.

Least squares needs no more than sums of products. Works with the same flags and
rating are summed first, into at most a few thousand rows per show. All traits are
whole numbers, so the normal equations are exact, and so is the test for traits
that depend on each other.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations_with_replacement

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storymetrics.functions.cells import RATING_LEVELS
from storymetrics.operators.engagement import TAG_FLAGS, flag_columns, with_home_fandom

MEASURES = ["words", "current_chapter", "published"]
FLAGS = [*(name for name, _, _ in TAG_FLAGS), "crossover"]
#: The first level is the one that the others are compared with.
BASE_RATING, *RATINGS = RATING_LEVELS
PREDICTORS = ["intercept", *MEASURES, *FLAGS, *RATINGS]


def solve(matrix: list[list[Fraction]], right: list[list[Fraction]]) -> list[list[Fraction]] | None:
    """``matrix`` to the power of -1 times ``right``, or None if it has no inverse."""
    n = len(matrix)
    work = [[*map(Fraction, a), *map(Fraction, b)] for a, b in zip(matrix, right, strict=True)]
    for i in range(n):
        pivot = next((r for r in range(i, n) if work[r][i]), None)
        if pivot is None:
            return None
        work[i], work[pivot] = work[pivot], work[i]
        work[i] = [v / work[i][i] for v in work[i]]
        for r in range(n):
            if r != i and work[r][i]:
                times = work[r][i]
                work[r] = [v - times * w for v, w in zip(work[r], work[i], strict=True)]
    return [row[n:] for row in work]


def least_squares(sums: dict[tuple[str, str], int], names: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Coefficient and standard error of each of ``names``, from the sums of products of each two of them and of hits.

    A predictor that is constant is left out, and its figures are None. So are
    all figures if the others depend on each other.
    """
    n = sums["intercept", "intercept"]
    used = ["intercept", *(p for p in names[1:] if n * sums[p, p] != sums["intercept", p] ** 2)]
    right = [[sums[p, "hits"], *(int(p == q) for q in used)] for p in used]
    found = solve([[sums[p, q] for q in used] for p in used], right)
    if found is None:
        return dict.fromkeys(names, (None, None))
    rest = sums["hits", "hits"] - sum(row[0] * sums[p, "hits"] for p, row in zip(used, found, strict=True))
    free = n - len(used)
    errors = [float(rest / free * row[1 + i]) ** 0.5 if free else None for i, row in enumerate(found)]
    fitted = {p: (float(row[0]), error) for p, row, error in zip(used, found, errors, strict=True)}
    return {p: fitted.get(p, (None, None)) for p in names}


def popularity_drivers(works: DataFrame, search_tags: DataFrame) -> DataFrame:
    """corpus, predictor, works, coefficient and std_error of least squares of hits on the traits of a work.

    Works without hits, words, chapter count, date or one of the five ratings are
    left out. published counts days from 1970-01-01, flags and ratings are 0 or 1.
    """
    traits = with_home_fandom(works, search_tags).select(
        "corpus", "rating", *[F.col(c).cast("long") for c in ("hits", "words", "current_chapter")], F.unix_date("date_published").cast("long").alias("published"), *flag_columns()
    )
    complete = traits.dropna(subset=["hits", *MEASURES]).where(F.col("rating").isin(*RATING_LEVELS))
    measures = [*MEASURES, "hits"]
    products = [F.sum(F.col(a).cast("decimal(19,0)") * F.col(b)).alias(f"{a}*{b}") for a, b in combinations_with_replacement(measures, 2)]
    alike = complete.groupBy("corpus", "rating", *FLAGS).agg(
        F.count(F.lit(1)).alias("works"), *[F.sum(F.col(m).cast("decimal(19,0)")).alias(m) for m in measures], *products
    )

    def fit(groups: pd.DataFrame) -> pd.DataFrame:
        names = [*PREDICTORS, "hits"]
        sums = dict.fromkeys([(a, b) for a in names for b in names], 0)
        for g in groups.to_dict("records"):
            # Within a group flags are constants, so a product is a sum times a constant.
            flags = {"intercept": 1, **{f: int(g[f]) for f in FLAGS}, **{r: int(g["rating"] == r) for r in RATINGS}}
            own = {(a, b): flags[a] * flags[b] * int(g["works"]) for a in flags for b in flags}
            for m in measures:
                own |= {k: flags[f] * int(g[m]) for f in flags for k in ((m, f), (f, m))}
            for a, b in combinations_with_replacement(measures, 2):
                own[a, b] = own[b, a] = int(g[f"{a}*{b}"])
            for key, value in own.items():
                sums[key] += value
        rows = [(groups["corpus"].iloc[0], p, sums["intercept", "intercept"], *figures) for p, figures in least_squares(sums, PREDICTORS).items()]
        return pd.DataFrame(rows, columns=["corpus", "predictor", "works", "coefficient", "std_error"])

    return alike.groupBy("corpus").applyInPandas(fit, "corpus string, predictor string, works long, coefficient double, std_error double")
