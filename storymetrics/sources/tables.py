"""Readers for the stored tables, always with an explicit schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storymetrics import schema


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, struct) -> DataFrame:
    """Read one Parquet table with its declared schema."""
    return spark.read.schema(struct).parquet(table_path(data_dir, name))


def read_search_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_tags", schema.SEARCH_TAGS)


def read_archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archive_pages", schema.ARCHIVE_PAGES)


def read_work_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "work_exports", schema.WORK_EXPORTS)


def read_munged_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "munged_exports", schema.MUNGED_EXPORTS)


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Hint a broadcast only after counting the rows; larger inputs are left to the planner."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
