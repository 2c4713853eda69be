"""Reading the corpus tables, cutting lineage with written tables, and names that never clash."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storymetrics.session import work_folder
from storymetrics.sources.tables import table_path


def read_corpus(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """One stored table with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint area and read it back.

    Later steps then depend on files that every executor can read, so a lost
    executor repeats one scan and not the work before it.
    """
    path = work_folder(df.sparkSession, name)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shielded(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with neutral column names, so added columns can't clash, and the map from the old names."""
    names = {c: f"own_{i}" for i, c in enumerate(docs.columns)}
    return docs.withColumnsRenamed(names), names


def unshielded(docs: DataFrame, names: dict[str, str]) -> DataFrame:
    """The columns that ``shielded`` renamed, under their old names and in their old order."""
    return docs.select(*[F.col(new).alias(old) for old, new in names.items()])


def without(docs: DataFrame, added: Iterable[str]) -> DataFrame:
    """``docs`` without columns that are called like one of those to be added."""
    names = {a.lower() for a in added}
    return docs.select(*[c for c in docs.columns if c.lower() not in names])
