"""From raw documents to packed training sequences.

Each stage works on everything its predecessor kept. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storymetrics.llm.exact_dedup import drop_exact_copies
from storymetrics.llm.near_duplicates import drop_near_duplicates
from storymetrics.llm.packing import pack_documents
from storymetrics.llm.quality import keep_quality
from storymetrics.llm.tables import read_corpus, stored
from storymetrics.llm.toxicity import corpus_lexicon, drop_toxic


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules of their own language and source."""
    return keep_quality(docs)


def toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the lexicon learned from the labels marks as toxic."""
    return drop_toxic(docs, corpus_lexicon(spark, data_dir))


def exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the tokens of what is left into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", quality),
    ("toxicity", toxicity),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the documents under ``data_dir``; each stage's result is written and read again."""
    docs = read_corpus(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
