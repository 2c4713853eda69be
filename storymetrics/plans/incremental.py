"""Incremental and streaming ingest jobs: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storymetrics import schema
from storymetrics.plans.analysis import YEARLY_ENGAGEMENT_SQL
from storymetrics.session import work_folder
from storymetrics.sources.tables import read_archive_pages
from storymetrics.streaming.ingest import run_page_stream, run_yearly_stream, stream_table, yearly_table
from storymetrics.streaming.page_state import PageState, page_id_batches


def _typed_works(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.WORKS.fields])


def incremental_page_merge(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Merge the stored pages into the works table in page_id batches, then return the table.

    Batch boundaries are approximate page_id quantiles (a handful of numbers);
    every page falls in exactly one batch. Re-applying any batch is a no-op.
    """
    pages = read_archive_pages(spark, data_dir)
    probs = [i / batches for i in range(1, batches)]
    edges = sorted({int(v) for v in pages.approxQuantile("page_id", probs, 0.01)})
    state = PageState(spark, work_folder(spark, "page-state"))
    for batch_id, batch in enumerate(page_id_batches(pages, edges)):
        state.apply(batch, batch_id)
    return _typed_works(state.works())


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored pages as a stream and return the works table once every page is consumed."""
    root = work_folder(spark, "page-stream")
    pages = stream_table(spark, data_dir, "archive_pages", schema.ARCHIVE_PAGES)
    state = run_page_stream(spark, pages, f"{root}/state", f"{root}/checkpoint")
    return _typed_works(state.works())


def stream_yearly_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the analysis export as a stream and return the yearly engagement table after it is consumed."""
    root = work_folder(spark, "yearly-stream")
    rows = stream_table(spark, data_dir, "munged_exports", schema.MUNGED_EXPORTS)
    run_yearly_stream(spark, rows, f"{root}/out", f"{root}/checkpoint")
    return yearly_table(spark, f"{root}/out")


# Once every row is consumed, the streamed table equals the batch yearly engagement table.
STREAM_YEARLY_ENGAGEMENT_SQL = YEARLY_ENGAGEMENT_SQL
