"""Crawl-store jobs: stored archive pages → classified pages, extracted fields and the works table.

Each job takes (spark, data_dir) and returns a DataFrame. ``crawl_ingest``
is the full batch ingest: it parses every page once into a written table,
then writes the works (partitioned by show), the rejected works and the
per-show counts side by side under one output folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storymetrics.functions.cells import corpus_slug
from storymetrics.operators import crawl as C
from storymetrics.schema import WORKS, with_field
from storymetrics.session import work_folder
from storymetrics.sources.exports import read_works_csv, works_to_export_rows, write_works_csv
from storymetrics.sources.html_pages import parse_pages
from storymetrics.sources.tables import broadcast_if_small, read_archive_pages, read_search_tags


def classified_pages(spark: SparkSession, data_dir: str, shows: Sequence[str] | None = None, kinds: Sequence[str] | None = None) -> DataFrame:
    """Parsed and classified stored pages, parsed while a job reads them.

    ``shows`` limits the listings only, as a work's own page may have been
    stored while another show was crawled. ``kinds`` limits all pages.
    """
    pages = read_archive_pages(spark, data_dir)
    if shows is not None:
        pages = pages.where((F.col("kind") != "listing") | F.col("corpus").isin(*shows))
    if kinds is not None:
        pages = pages.where(F.col("kind").isin(*kinds))
    return C.classify(parse_pages(pages))


def written_once(table: DataFrame, path: str) -> DataFrame:
    """Write a table under ``path`` for a job that reads it several times."""
    table.write.mode("errorifexists").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def classify_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of every stored page: ok, rate limited, HTTP error or empty."""
    return classified_pages(spark, data_dir).select("page_id", "corpus", "url", "kind", "status", "page_class")


def listing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The total number of works each listing page claims for its show."""
    return classified_pages(spark, data_dir, kinds=["listing"]).select("page_id", "corpus", "url", "total")


def listing_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per work listed on each ok listing page, with every listed field."""
    entries = C.listing_entries(classified_pages(spark, data_dir, kinds=["listing"]))
    return entries.drop("fetched_at", "shown", "entry_error")


def work_page_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five tag lists of every ok work page."""
    return C.work_page_tags(classified_pages(spark, data_dir, kinds=["work"]))


def story_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The story body of each ok work or full-text page, and the full-text link of work pages."""
    return C.story_text(classified_pages(spark, data_dir, kinds=["work", "full"]))


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next page to crawl from each ok listing page, and whether it is the last."""
    return C.page_links(classified_pages(spark, data_dir, kinds=["listing"]))


def hits_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast works gain hits and kudos between their first and latest sighting in a show's listings."""
    return C.listing_growth(C.listing_entries(classified_pages(spark, data_dir, kinds=["listing"])))


def crawl_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every address still to fetch, or to fetch again, before all listed works can be written."""
    return C.crawl_backlog(written_once(classified_pages(spark, data_dir), work_folder(spark, "parsed-pages")))


def crawl_ingest(spark: SparkSession, pages: DataFrame, out_dir: str) -> dict[str, str]:
    """Run the batch ingest over ``pages`` and write works, rejects and counts under ``out_dir``.

    ``out_dir`` must not exist yet; nothing already stored is replaced.

    Pages are classified before any extraction and parsed exactly once: the
    parsed table is written first and every later step reads it.
    """
    parsed_dir = f"{out_dir}/parsed_pages"
    out = write_assembled(spark, written_once(C.classify(parse_pages(pages)), parsed_dir), out_dir)
    out["parsed"] = parsed_dir
    return out


def write_assembled(spark: SparkSession, classified: DataFrame, out_dir: str) -> dict[str, str]:
    """Assemble works from classified pages; write works, rejects and per-show counts under ``out_dir``."""
    assembled = C.assemble_works(classified)
    status = F.when(F.col("error").isNull(), F.lit("written")).otherwise(F.lit("rejected"))
    assembled_dir = f"{out_dir}/assembled"
    assembled.withColumn("status", status).write.mode("errorifexists").partitionBy("status", "corpus").parquet(assembled_dir)
    stored = spark.read.schema(with_field(assembled.schema, "status")).parquet(assembled_dir)
    summary_dir = f"{out_dir}/summary"
    C.ingest_summary(stored).write.mode("errorifexists").parquet(summary_dir)
    return {"works": f"{assembled_dir}/status=written", "assembled": assembled_dir, "summary": summary_dir}


def _ingest(spark: SparkSession, data_dir: str, shows: Sequence[str] | None = None) -> tuple[DataFrame, dict[str, str]]:
    classified = written_once(classified_pages(spark, data_dir, shows), work_folder(spark, "parsed-pages"))
    out = write_assembled(spark, classified, work_folder(spark, "crawl-ingest"))
    struct = with_field(C.assemble_works(classified).schema, "status")
    assembled = spark.read.schema(struct).parquet(out["assembled"])
    return assembled, out


def crawl_store_to_works(spark: SparkSession, data_dir: str, shows: Sequence[str] | None = None) -> DataFrame:
    """The works table assembled from the stored pages (optionally only some shows)."""
    assembled, _ = _ingest(spark, data_dir, shows)
    return assembled.where(F.col("status") == "written").select(*[F.col(f.name).cast(f.dataType) for f in WORKS.fields])


def rejected_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed works that could not be written, with the reason."""
    assembled, _ = _ingest(spark, data_dir)
    return C.rejected_works(assembled.where(F.col("status") == "rejected"))


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per show, listed, written and skipped works of the crawl ingest."""
    _, out = _ingest(spark, data_dir)
    return spark.read.parquet(out["summary"]).select("corpus", "listed", "written", "skipped")


def write_crawl_csv(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the crawl's works as 23-column CSV, one folder per show, and the skipped works beside them.

    Works go to ``works/source_file=<show's search tag>.csv``, with counters
    and dates as the listings show them; skipped works go to ``skipped`` with
    title, date, address and error.
    """
    parsed = written_once(classified_pages(spark, data_dir), f"{out_dir}/parsed_pages")
    assembled = written_once(C.assemble_works(parsed, keep=["shown"]), f"{out_dir}/assembled")
    tags = broadcast_if_small(read_search_tags(spark, data_dir).select("corpus", F.concat(corpus_slug("search_tag"), F.lit(".csv")).alias("source_file")))
    rows = works_to_export_rows(assembled.where(F.col("error").isNull())).join(tags, "corpus", "left")
    write_works_csv(rows.withColumn("source_file", F.coalesce("source_file", F.concat("corpus", F.lit(".csv")))), f"{out_dir}/works")
    skipped = C.rejected_works(assembled).select("corpus", "title", "date_published", F.col("link").alias("url"), "error")
    skipped.write.mode("errorifexists").options(header="true", escape='"').csv(f"{out_dir}/skipped")


def crawl_store_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the crawl's works as export CSV, then read the files back as text."""
    out_dir = work_folder(spark, "crawl-csv")
    write_crawl_csv(spark, data_dir, out_dir)
    return read_works_csv(spark, f"{out_dir}/works", layout="by_source_file")
