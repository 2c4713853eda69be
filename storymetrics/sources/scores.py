"""Saved readability results: written keyed by work, read back under any of their historic names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names the score and grade columns have carried in saved result files.
SCORE_NAMES = ["fk_score", "Scores", "flesch.kincaid.score"]
GRADE_NAMES = ["grade_level", "Level", "Levels", "Grade.Level"]
KEY_COLUMNS = ["x", "corpus", "work_id"]


def write_scores(scores: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Write scores with their key columns; rows are never matched by position later."""
    writer = scores.select(*KEY_COLUMNS, "fk_score", "grade_level").write.mode(mode)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)


def _pick(columns: list[str], names: list[str], what: str) -> str:
    for name in names:
        if name in columns:
            return name
    raise ValueError(f"no {what} column among {columns}; expected one of {names}")


def standardize_scores(df: DataFrame) -> DataFrame:
    """Rename a saved result's score and grade columns to ``fk_score`` and ``grade_level``.

    A file without the ``x`` key is rejected: scores must join to works by key.
    """
    if "x" not in df.columns:
        raise ValueError("saved scores carry no x key column; positional matching is not supported")
    score = _pick(df.columns, SCORE_NAMES, "score")
    grade = _pick(df.columns, GRADE_NAMES, "grade")
    return df.select(
        F.col("x").cast("bigint").alias("x"),
        F.col("corpus").cast("string").alias("corpus"),
        F.col("work_id").cast("bigint").alias("work_id"),
        F.col(f"`{score}`").cast("double").alias("fk_score"),
        F.col(f"`{grade}`").cast("int").alias("grade_level"),
    )


def read_scores(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load saved scores in Parquet or headed CSV and give them the standard names."""
    if fmt == "csv":
        df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    else:
        df = spark.read.parquet(path)
    return standardize_scores(df)


def read_score_files(spark: SparkSession, paths: list[str], fmt: str = "parquet") -> DataFrame:
    """Load several saved result folders, each with its own column names, as one standard table."""
    frames = [read_scores(spark, p, fmt) for p in paths]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
