"""Distribution statistics: quantiles, box plots, kernel densities, lines and correlations.

Equal values are counted first (``counted_values``), so a value that many
rows share, such as 0, is one weighted row from then on. Exact order
statistics come from running counts over the sorted distinct values; no
group's values are gathered into one task. Kernel densities sum the values of
each small cell as a power series and expand only the cells, to the grid points
where a Gaussian term is not zero in double precision (within 40 bandwidths).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storymetrics.functions.aggregates import intercept, pearson, rows, slope
from storymetrics.functions.cells import per_chapter
from storymetrics.session import work_folder

# Gaussian terms beyond this many bandwidths underflow to 0.0 in double precision.
KERNEL_REACH = 40.0
# Values up to this many bandwidths from a cell's centre are summed as one power series of so many terms.
CELL_RADIUS = 1 / 32
SERIES_TERMS = 15
SQRT_2PI = math.sqrt(2.0 * math.pi)


def _join_groups(df: DataFrame, stats: DataFrame, by: Sequence[str], how: str = "inner") -> DataFrame:
    """Attach statistics with one row per group to every row of the group (NULL group keys match).

    With no group columns, both sides are one group. Adaptive execution
    broadcasts the statistics when their measured size is under the threshold.
    """
    keys = list(by) or ["_one"]
    if not by:
        df, stats = df.withColumn("_one", F.lit(0)), stats.withColumn("_one", F.lit(0))
    renamed = stats.select(*[F.col(c).alias(f"_g_{c}") for c in keys], *[c for c in stats.columns if c not in keys])
    same = [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in keys]
    return df.join(renamed, same, how).drop(*[f"_g_{c}" for c in keys], "_one")


def counted_values(values: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """The distinct non-NULL values per group as double ``_v``, with the number of rows ``_w`` that hold each.

    The result is sorted by group and value and written once; ``_part`` is the
    sort partition. Later passes (quantiles, whiskers, kernel sums) are plain
    scans of it.
    """
    spark = values.sparkSession
    clean = values.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    counts = clean.groupBy(*by, "_v").agg(rows().alias("_w"))
    ordered = counts.orderBy(*[F.col(c).asc_nulls_first() for c in by], "_v").withColumn("_part", F.spark_partition_id())
    path = work_folder(spark, "counted-values")
    ordered.write.mode("errorifexists").parquet(path)
    return spark.read.schema(ordered.schema).parquet(path)


def quantiles_of(counted: DataFrame, by: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Quantiles by linear interpolation between order statistics at ``(n - 1) * p``.

    ``counted`` comes from ``counted_values``. Returns one row per group with
    the number of rows ``n`` and one column ``q_<i>`` per entry of ``probs``.
    """
    by = list(by)
    # One row per sort partition and group: the rows in the partitions before it, and in the whole group.
    sizes = counted.groupBy("_part", *by).agg(F.sum("_w").alias("_size"))
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "_part",
        *by,
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_size").over(Window.partitionBy(*by)).alias("n"),
    )
    upto = Window.partitionBy("_part", *by).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = _join_groups(counted, starts, ["_part", *by]).withColumn("_last", F.col("_before") + F.sum("_w").over(upto))

    def value_at(position: Column) -> Column:
        """The value of the row at a 1-based position in the group's order."""
        return F.max(F.when((F.col("_last") >= position) & (F.col("_last") - F.col("_w") < position), F.col("_v")))

    ends = []
    for i, p in enumerate(probs):
        place = (F.col("n") - 1) * F.lit(float(p))
        ends += [value_at(F.floor(place) + 1).alias(f"_lo_{i}"), value_at(F.ceil(place) + 1).alias(f"_hi_{i}")]
    found = placed.groupBy(*by).agg(F.max("n").alias("n"), *ends)

    def between(i: int, p: float) -> Column:
        place = (F.col("n") - 1) * F.lit(float(p))
        return F.col(f"_lo_{i}") + (place - F.floor(place)) * (F.col(f"_hi_{i}") - F.col(f"_lo_{i}"))

    return found.select(*by, "n", *[between(i, p).alias(f"q_{i}") for i, p in enumerate(probs)])


def exact_quantiles(values: DataFrame, value: str, by: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group (see ``quantiles_of``)."""
    return quantiles_of(counted_values(values, value, by), by, probs)


def bounded(df: DataFrame, value: str, bounds: tuple[float, float] | None) -> DataFrame:
    """Rows whose value is present and, when bounds are given, inside them (inclusive)."""
    kept = df.where(F.col(value).isNotNull())
    if bounds is not None:
        kept = kept.where(F.col(value).between(bounds[0], bounds[1]))
    return kept


def small_domain_quantiles(values: DataFrame, value: str, by: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Exact interpolated quantiles with Spark's ``percentile`` aggregate.

    ``percentile`` keeps one counter per distinct value and merges partial
    buffers, so it is bounded only when the values come from a small domain,
    such as whole numbers between fixed bounds. Use ``quantiles_of`` otherwise.
    """
    g = values.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.percentile(F.col(value).cast("double"), F.array(*[F.lit(p) for p in probs])).alias("_q")
    )
    return g.select(*by, "n", *[F.col("_q")[i].alias(f"q_{i}") for i in range(len(probs))])


def box_stats(
    df: DataFrame, value: str, by: Sequence[str], bounds: tuple[float, float] | None = None, whole_numbers: bool = False
) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and the outlier count.

    With ``whole_numbers`` and ``bounds`` the values have at most
    ``hi - lo + 1`` distinct values per group, and the quartiles come from
    one bounded ``percentile`` aggregate; otherwise from a distributed sort.
    A value lies beyond its whisker exactly when it lies beyond the fence, so
    whiskers and outliers come from one further pass over the values.
    """
    by = list(by)
    inside = bounded(df, value, bounds).select(*by, F.col(value).cast("double").alias("_v"))
    if whole_numbers and bounds is not None:
        q = small_domain_quantiles(inside, "_v", by, [0.25, 0.5, 0.75])
        values = inside.withColumn("_w", F.lit(1).cast("long"))
    else:
        counted = counted_values(inside, "_v", by)
        q = quantiles_of(counted, by, [0.25, 0.5, 0.75])
        values = counted.select(*by, "_v", "_w")
    q = q.select(*by, "n", F.col("q_0").alias("q1"), F.col("q_1").alias("median"), F.col("q_2").alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(*by, (F.col("q1") - 1.5 * iqr).alias("_lf"), (F.col("q3") + 1.5 * iqr).alias("_uf"))
    w = _join_groups(values, fences, by).groupBy(*by).agg(
        F.min(F.when(F.col("_v") >= F.col("_lf"), F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(F.col("_v") <= F.col("_uf"), F.col("_v"))).alias("upper_whisker"),
        F.sum(F.when((F.col("_v") < F.col("_lf")) | (F.col("_v") > F.col("_uf")), F.col("_w")).otherwise(F.lit(0))).alias("outliers"),
    )
    joined = _join_groups(q, w, by)
    return joined.select(*by, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def approx_box_stats(df: DataFrame, value: str, by: Sequence[str], bounds=None, accuracy: int = 10_000) -> DataFrame:
    """Quartiles from a mergeable quantile summary; rank error at most ``n / accuracy``."""
    vals = bounded(df, value, bounds)
    g = vals.groupBy(*by).agg(
        rows().alias("n"), F.percentile_approx(F.col(value).cast("double"), [0.25, 0.5, 0.75], accuracy).alias("_q")
    )
    return g.select(*by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def bandwidth(counted: DataFrame, by: Sequence[str]) -> DataFrame:
    """Silverman's rule per group: ``0.9 * min(sd, IQR / 1.34) * n^(-1/5)``.

    ``counted`` comes from ``counted_values``. When that minimum is 0 the
    first non-zero of sd, |value| and 1 is used (sd is 0 only when every value
    is equal, so any value stands for the first). Groups of fewer than two
    rows get no row.
    """
    by = list(by)
    means = counted.groupBy(*by).agg(
        (F.sum(F.col("_v") * F.col("_w")) / F.sum("_w")).alias("_mean"), F.min("_v").alias("lo"), F.max("_v").alias("hi")
    )
    off = F.col("_v") - F.col("_mean")
    squares = _join_groups(counted, means, by).groupBy(*by).agg(F.sum(F.col("_w") * off * off).alias("_squares"))
    q = quantiles_of(counted, by, [0.25, 0.75])
    g = _join_groups(_join_groups(q, means, by), squares, by).where(F.col("n") >= 2)
    # Rounding in the mean must not give equal values a spread.
    g = g.withColumn("sd", F.when(F.col("lo") == F.col("hi"), F.lit(0.0)).otherwise(F.sqrt(F.col("_squares") / (F.col("n") - 1))))
    b = F.least(F.col("sd"), (F.col("q_1") - F.col("q_0")) / 1.34)
    b = F.when(b > 0, b).when(F.col("sd") > 0, F.col("sd")).when(F.abs(F.col("lo")) > 0, F.abs(F.col("lo"))).otherwise(F.lit(1.0))
    return g.select(*by, "n", "lo", "hi", (0.9 * b * F.pow(F.col("n").cast("double"), -0.2)).alias("h"))


def _kernel_sum(points: DataFrame, by: Sequence[str], points_n: int) -> DataFrame:
    """Sum weighted Gaussian terms onto grid points within reach, by a fast Gauss transform.

    ``points`` carries ``_v`` (value), ``_w`` (weight), ``h`` (bandwidth), and
    ``g0`` and ``step`` (grid origin and spacing) per row.

    With ``d`` a value's distance from the centre of its cell and ``x`` that of
    a grid point, both in bandwidths, its term is
    ``exp(-x^2/2) * exp(-d^2/2) * exp(x*d)``. The last factor is a power series
    in ``x*d``, so a cell needs only the sums of ``exp(-d^2/2) * d^k``, whatever
    the number of its values. ``|x*d|`` is at most 1.26, and the terms left out
    change a density by less than one part in 10^10, in its tails too.
    """
    v, h, g0, step, i = (F.col(c) for c in ("_v", "h", "g0", "step", "i"))
    width = 2 * CELL_RADIUS * h
    centre = g0 + (F.floor((v - g0) / width) + 0.5) * width
    # A value is its own centre where doubles are too coarse to place one this near.
    near = F.abs(v - F.col("_cell")) <= 0.501 * width
    placed = points.withColumn("_cell", centre).withColumn("_cell", F.when(near, F.col("_cell")).otherwise(v))
    offset = placed.select(*by, "h", "g0", "step", "_cell", "_w", ((v - F.col("_cell")) / h).alias("_d"))
    weighted = offset.withColumn("_w", F.col("_w") * F.exp(-0.5 * F.col("_d") * F.col("_d")))
    series = [(F.sum(F.col("_w") * F.pow("_d", F.lit(float(k)))) / math.factorial(k)).alias(f"_m{k}") for k in range(SERIES_TERMS)]
    cells = weighted.groupBy(*by, "h", "g0", "step", "_cell").agg(*series)

    reach = KERNEL_REACH * h
    first = F.when(step > 0, F.greatest(F.lit(0), F.ceil((F.col("_cell") - reach - g0) / step))).otherwise(F.lit(0))
    last = F.when(step > 0, F.least(F.lit(points_n - 1), F.floor((F.col("_cell") + reach - g0) / step))).otherwise(F.lit(points_n - 1))
    reached = cells.where(first <= last).withColumn("i", F.explode(F.sequence(first.cast("int"), last.cast("int"))))
    x = F.col("_x")
    total = F.col(f"_m{SERIES_TERMS - 1}")
    for k in range(SERIES_TERMS - 2, -1, -1):
        total = total * x + F.col(f"_m{k}")
    return reached.withColumn("_x", (g0 + i * step - F.col("_cell")) / h).groupBy(*by, "i").agg(F.sum(F.exp(-0.5 * x * x) * total).alias("_s"))


def density(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    bounds: tuple[float, float] | None = None,
    points: int = 512,
    shared_grid: tuple[float, float] | None = None,
    grid_by: Sequence[str] | None = None,
    binned: bool = False,
) -> DataFrame:
    """Gaussian kernel density per group on a grid of ``points`` points.

    The grid spans ``shared_grid`` for every group; or, with ``grid_by`` (some
    of the group columns, or none), the range of all values that agree in
    those columns; or else each group's own range. ``binned=True`` first
    reduces values to linear-binned weights on a fine grid, so the cost no
    longer grows with the number of distinct values times grid points.
    """
    by = list(by)
    counted = counted_values(bounded(df, value, bounds), value, by)
    bw = bandwidth(counted, by)
    if shared_grid is not None:
        bw = bw.withColumn("_from", F.lit(float(shared_grid[0]))).withColumn("_to", F.lit(float(shared_grid[1])))
    elif grid_by is not None:
        bw = _join_groups(bw, counted.groupBy(*grid_by).agg(F.min("_v").alias("_from"), F.max("_v").alias("_to")), grid_by)
    else:
        bw = bw.withColumn("_from", F.col("lo")).withColumn("_to", F.col("hi"))
    bw = bw.select(*by, "n", "h", "lo", "hi", F.col("_from").alias("g0"), ((F.col("_to") - F.col("_from")) / (points - 1)).alias("step"))
    weighted = _join_groups(counted.select(*by, "_v", "_w"), bw, by)
    if binned:
        weighted = _linear_bins(weighted, by)
    sums = _kernel_sum(weighted, by, points)
    grid = bw.select(*by, "n", "h", "g0", "step", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    full = _join_groups(grid, sums, [*by, "i"], "left")
    height = F.coalesce(F.col("_s"), F.lit(0.0)) / (F.col("n") * F.col("h") * SQRT_2PI)
    return full.select(*by, F.col("i").cast("int").alias("i"), (F.col("g0") + F.col("i") * F.col("step")).alias("grid"), height.alias("density"))


def _linear_bins(weighted: DataFrame, by: Sequence[str], per_bandwidth: int = 16, min_bins: int = 8192) -> DataFrame:
    """Replace values by weights on a fine grid over the group's range (linear binning)."""
    span = F.greatest(F.col("hi") - F.col("lo"), F.lit(0.0))
    bins = F.greatest(F.lit(min_bins), F.ceil(span / (F.col("h") / per_bandwidth)))
    width = F.when(span > 0, span / bins)
    t = F.when(width.isNotNull(), (F.col("_v") - F.col("lo")) / width).otherwise(F.lit(0.0))
    j = F.floor(t)
    frac = t - j
    parts = F.array(
        F.struct(j.alias("j"), ((1.0 - frac) * F.col("_w")).alias("w")),
        F.struct((j + 1).alias("j"), (frac * F.col("_w")).alias("w")),
    )
    exploded = weighted.select(*by, "h", "g0", "step", "lo", width.alias("_width"), F.explode(parts).alias("p")).where(F.col("p.w") > 0)
    g = exploded.groupBy(*by, "h", "g0", "step", "lo", "_width", F.col("p.j").alias("j")).agg(F.sum("p.w").alias("_w"))
    centre = F.col("lo") + F.col("j") * F.coalesce(F.col("_width"), F.lit(0.0))
    return g.select(*by, centre.alias("_v"), "_w", "h", "g0", "step")


# Trend and correlation pairs: name, x expression, y expression.
def trend_pairs() -> list[tuple[str, Column, Column]]:
    """The (name, x, y) pairs shared by trend lines and correlations."""
    return [
        ("words_hits", F.col("words").cast("double"), F.col("hits").cast("double")),
        ("chapters_hits", F.col("current_chapter").cast("double"), F.col("hits").cast("double")),
        ("per_chapter", per_chapter("words", "current_chapter"), per_chapter("hits", "current_chapter")),
    ]


def _pair_rows(works: DataFrame, by: Sequence[str]) -> DataFrame:
    structs = [F.struct(F.lit(n).alias("pair"), x.alias("xv"), y.alias("yv")) for n, x, y in trend_pairs()]
    return works.select(*by, F.explode(F.array(*structs)).alias("p")).select(*by, "p.pair", "p.xv", "p.yv")


def linear_trend(works: DataFrame, by: Sequence[str] = ("corpus",)) -> DataFrame:
    """Least-squares slope and intercept per group and pair, on complete pairs."""
    by = list(by)
    g = _pair_rows(works, by).groupBy(*by, "pair").agg(
        F.regr_count("yv", "xv").alias("n"), slope("xv", "yv").alias("slope"), intercept("xv", "yv").alias("intercept")
    )
    return g.select(*by, "pair", "n", "slope", "intercept")


def correlation(works: DataFrame, by: Sequence[str] = ("corpus",)) -> DataFrame:
    """Pearson correlation per group and pair, on complete pairs."""
    by = list(by)
    g = _pair_rows(works, by).groupBy(*by, "pair").agg(F.regr_count("yv", "xv").alias("n"), pearson("xv", "yv").alias("r"))
    return g.select(*by, "pair", "n", "r")


def zscore_outliers(works: DataFrame, value: str = "hits", threshold: float = 3.0) -> DataFrame:
    """Rows whose value lies more than ``threshold`` sample standard deviations from the mean."""
    present = works.where(F.col(value).isNotNull())
    mean = present.select(F.avg(value)).scalar()
    sd = present.select(F.stddev_samp(value)).scalar()
    z = (F.col(value) - mean) / F.nullif(sd, F.lit(0.0))
    return present.select("x", "corpus", "work_id", value, z.alias("z")).where(F.abs(F.col("z")) > threshold)
