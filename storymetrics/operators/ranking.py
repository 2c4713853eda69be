"""Ordering, top-k and row numbering without a single-partition window.

Small ``n`` per group uses a partitioned window, which Spark turns into a
per-partition group limit before the shuffle. Numbering every row of a large
table (a top-ten-percent cohort) uses ``number_rows``: a
range-partitioned sort whose partitions are stamped, written once, counted,
and offset by the counts of the partitions before them. No step moves all rows to one
task, and ties are split across partitions because the sort key includes the
tie-breakers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storymetrics.session import work_folder


def _as_cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_n(df: DataFrame, order: Sequence, n: int, by: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered from 1.

    ``order`` must end in a unique key so the numbering is deterministic.
    """
    if not by:
        # At most n rows reach the window, after a distributed partial top-k.
        head = df.orderBy(*_as_cols(order)).limit(n)
        return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*_as_cols(order))).cast("int"))
    w = Window.partitionBy(*by).orderBy(*_as_cols(order))
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= n).withColumn(rank_col, F.col(rank_col).cast("int"))


def number_rows(df: DataFrame, order: Sequence, by: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """Number every row 1, 2, ... in ``order`` within each group of ``by``.

    A distributed equivalent of ``row_number()`` over a window with no (or a
    very large) partition. The sort range-partitions the rows; each task
    stamps its partition index and a running row id, and the stamped rows are
    written once to the checkpoint folder so a recomputed task cannot change
    them. Offsets come from the per-partition counts (one row per partition).
    ``order`` must end in a unique key.
    """
    spark = df.sparkSession
    sort_cols = [F.col(c).asc_nulls_first() for c in by] + _as_cols(order)
    stamped = df.orderBy(*sort_cols).withColumn("_part", F.spark_partition_id()).withColumn("_rowid", F.monotonically_increasing_id())
    path = work_folder(spark, "numbered")
    stamped.write.mode("errorifexists").parquet(path)
    tagged = spark.read.schema(stamped.schema).parquet(path)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_part", "_offset")
    local = F.col("_rowid") - F.shiftleft(F.col("_part").cast("long"), 33)
    # offsets has one row per sort partition, a size fixed by the shuffle partition count.
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn("_global", F.col("_offset") + local + 1)
    if by:
        starts = numbered.groupBy(*by).agg(F.min("_global").alias("_start"))
        starts = starts.select(*[F.col(c).alias(f"_s_{c}") for c in by], "_start")
        numbered = numbered.join(starts, [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in by]).drop(*[f"_s_{c}" for c in by])
        position = F.col("_global") - F.col("_start") + 1
    else:
        position = F.col("_global")
    out = numbered.withColumn(rank_col, position.cast("long")).drop("_part", "_rowid", "_offset", "_global", "_start")
    # Write the numbered rows too, so every later pass is a plain scan.
    final = work_folder(spark, "numbered")
    out.write.mode("errorifexists").parquet(final)
    return spark.read.schema(out.schema).parquet(final)


def top_fraction(df: DataFrame, value: str, ties: Sequence, percent: int = 10, n: int | None = None, by: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by falling ``value`` (missing ones last), then ``ties``, which must end in a unique key.

    ``k = (rows * percent + 99) div 100`` per group, or ``n``. A mergeable
    quantile summary gives each group a value that at least ``k`` rows reach and
    few more. Only those rows are sorted and numbered, never the whole table.
    """
    order = [F.col(value).desc_nulls_last(), *_as_cols(ties)]
    if n is not None:
        return top_n(df, order, n=n, by=by, rank_col=rank_col)
    path = work_folder(df.sparkSession, "ranked")
    df.write.mode("errorifexists").parquet(path)
    rows = df.sparkSession.read.schema(df.schema).parquet(path)
    # Missing values rank last, so they count as the least.
    height = F.coalesce(F.col(value).cast("double"), F.lit(float("-inf")))
    # The rank of the summary's answer is off by at most one part in ``accuracy``.
    accuracy = 10_000
    share = max(0.0, 1 - percent / 100 - 2 / accuracy)
    keys = list(by) or ["_one"]
    grouped = rows if by else rows.withColumn("_one", F.lit(0))
    cuts = grouped.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), F.percentile_approx(height, share, accuracy).alias("_cut"))
    cuts = cuts.select(*[F.col(c).alias(f"_s_{c}") for c in keys], "_rows", "_cut")
    near = grouped.join(cuts, [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in keys]).where(height >= F.col("_cut"))
    numbered = number_rows(near.select(*df.columns, "_rows"), order, by=by, rank_col=rank_col)
    return numbered.where(F.col(rank_col) <= _cohort_size(F.col("_rows"), percent)).drop("_rows")


def _cohort_size(rows: Column, percent: int) -> Column:
    """``(rows * percent + 99) div 100`` in integer arithmetic."""
    v = rows.cast("long") * percent + 99
    return ((v - v % 100) / 100).cast("long")
