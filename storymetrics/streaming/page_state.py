"""A works table kept current as stored pages arrive in batches.

Each batch is parsed once and its pages, without their html, are appended to one
table. The works are the newest value per work over that table, by fetch time and
page id. So neither the order nor the size of batches matters, an older fetch never
replaces a newer one, and a batch that is applied again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storymetrics import schema
from storymetrics.operators import crawl as C
from storymetrics.sources.html_pages import parse_pages


class PageState:
    """The parsed pages of every applied batch under ``root``, and the works they make."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        none = C.classify(parse_pages(spark.createDataFrame([], schema.ARCHIVE_PAGES)))
        self.schema = none.withColumn("batch_id", F.lit(0).cast("long")).schema
        # So that the table can be read before its first batch.
        spark.createDataFrame([], self.schema).write.mode("append").parquet(root)

    def apply(self, pages: DataFrame, batch_id: int) -> None:
        """Add one batch of stored pages."""
        parsed = C.classify(parse_pages(pages))
        parsed.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(self.root)

    def assembled(self) -> DataFrame:
        """Every listed work, as the newest pages have it."""
        return C.assemble_works(self.spark.read.schema(self.schema).parquet(self.root))

    def works(self) -> DataFrame:
        return C.written_works(self.assembled())

    def rejects(self) -> DataFrame:
        return C.rejected_works(self.assembled())

    def summary(self) -> DataFrame:
        return C.ingest_summary(self.assembled())


def page_id_batches(pages: DataFrame, boundaries: list[int]) -> list[DataFrame]:
    """Split pages into consecutive page_id ranges at ``boundaries`` (each range keeps every page in it)."""
    edges = [None, *sorted(boundaries), None]
    out = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("page_id") >= lo)
        if hi is not None:
            cond = cond & (F.col("page_id") < hi)
        out.append(pages.where(cond))
    return out
