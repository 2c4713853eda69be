"""Small relational building blocks shared by the jobs: filters, flags, shares, stacking and ordering."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storymetrics.functions.cells import MUNGED_SENTINELS, nullify


def nullify_sentinels(df: DataFrame, cols: Sequence[str], values: Sequence[str] = MUNGED_SENTINELS) -> DataFrame:
    """Turn sentinel cells (``N/A``, ``NA``, empty) in ``cols`` into NULL."""
    return df.withColumns({c: nullify(F.col(c), values) for c in cols})


def with_text(works: DataFrame, keep: Sequence[str] = ("x", "corpus", "work_id")) -> DataFrame:
    """The key columns and the story body of works that have one."""
    return works.where(F.col("story_body").isNotNull()).select(*keep, "story_body")


def longer_than(works: DataFrame, words: int = 100) -> DataFrame:
    """Works with strictly more than ``words`` words (by the stored word count)."""
    return works.where(F.col("words") > words)


def tag_flags(works: DataFrame, col: str, tags: Mapping[str, str]) -> DataFrame:
    """One boolean column per entry of ``tags`` (column name → tag): exact membership, NULL lists false."""
    return works.withColumns({name: F.coalesce(F.array_contains(F.col(col), F.lit(tag)), F.lit(False)) for name, tag in tags.items()})


def share_of_total(counts: DataFrame, count_col: str, by: Sequence[str], share_col: str = "share") -> DataFrame:
    """Each count over its group's total, on already aggregated rows (a few per group)."""
    total = F.sum(count_col).over(Window.partitionBy(*by)) if by else F.sum(count_col).over(Window.partitionBy(F.lit(0)))
    return counts.withColumn(share_col, F.col(count_col) / total)


def order_by_metric(summary: DataFrame, metric: str, key: str, by: Sequence[str] = ("corpus",), rank_col: str = "rank") -> DataFrame:
    """Rank summary rows by ``metric`` ascending within each group (NULLs last, ties by ``key``)."""
    w = Window.partitionBy(*by).orderBy(F.col(metric).asc_nulls_last(), F.col(key).asc_nulls_last())
    return summary.withColumn(rank_col, F.row_number().over(w).cast("int"))


def preview(df: DataFrame, key: Sequence[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows by key (a distributed top-k, not a scan of every row to the driver)."""
    return df.orderBy(*key).limit(n)


def combine_corpora(frames_by_label: Mapping[str, DataFrame], label_col: str = "corpus") -> DataFrame:
    """Label each show's table and stack them, keeping duplicates (a work under two shows counts twice)."""
    out = None
    for label, df in frames_by_label.items():
        labelled = df.withColumn(label_col, F.lit(label))
        out = labelled if out is None else out.unionByName(labelled, allowMissingColumns=True)
    return out


def stack_summaries(frames_by_label: Mapping[str, DataFrame], label_col: str, renames: Mapping[str, str] | None = None) -> DataFrame:
    """Rename columns to common names, label each summary and stack them."""
    renamed = {label: df.withColumnsRenamed(dict(renames or {})) for label, df in frames_by_label.items()}
    return combine_corpora(renamed, label_col)
