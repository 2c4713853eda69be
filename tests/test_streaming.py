"""Streaming jobs across restarts: results equal the batch jobs however rows are split into files."""

from __future__ import annotations

from pyspark.sql import functions as F

from storymetrics import schema
from storymetrics.operators import crawl as C
from storymetrics.operators import engagement as E
from storymetrics.sources.html_pages import parse_pages
from storymetrics.sources.munged import normalize_works
from storymetrics.streaming.ingest import run_page_stream, run_yearly_stream, stream_table, yearly_table
from storymetrics.streaming.page_state import PageState

from helpers import canon_rows


def split_into_files(df, folder, table, parts):
    """Write ``df`` as several files named like ``table``; each row lands in exactly one file."""
    tagged = df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % parts)
    for i in range(parts):
        tagged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/staging_{i}")
    return [f"{folder}/staging_{i}" for i in range(parts)]


def publish(spark, staged, folder, table, i):
    spark.read.parquet(staged).coalesce(1).write.mode("overwrite").parquet(f"{folder}/tmp_{i}")
    import glob
    import shutil

    part = glob.glob(f"{folder}/tmp_{i}/part-*.parquet")[0]
    shutil.copy(part, f"{folder}/input/{table}_{i}.parquet")


def test_yearly_stream_survives_restart(spark, sf001, tmp_path):
    munged = spark.read.parquet(f"{sf001}/munged_exports.parquet")
    folder = str(tmp_path)
    (tmp_path / "input").mkdir()
    staged = split_into_files(munged, folder, "munged_exports", 3)
    out, ckpt = f"{folder}/out", f"{folder}/ckpt"
    for i, path in enumerate(staged):
        publish(spark, path, folder, "munged_exports", i)
        rows = stream_table(spark, f"{folder}/input", "munged_exports", schema.MUNGED_EXPORTS)
        run_yearly_stream(spark, rows, out, ckpt)
    got = canon_rows(yearly_table(spark, out).collect())
    expected = canon_rows(E.yearly_engagement(normalize_works(munged)).collect())
    assert got == expected


def test_page_stream_survives_restart(spark, sf001, tmp_path):
    pages = spark.read.schema(schema.ARCHIVE_PAGES).parquet(f"{sf001}/archive_pages.parquet")
    folder = str(tmp_path)
    (tmp_path / "input").mkdir()
    staged = split_into_files(pages, folder, "archive_pages", 2)
    for i, path in enumerate(staged):
        publish(spark, path, folder, "archive_pages", i)
        stream = stream_table(spark, f"{folder}/input", "archive_pages", schema.ARCHIVE_PAGES)
        state = run_page_stream(spark, stream, f"{folder}/state", f"{folder}/ckpt")
    got = canon_rows(state.works().select(*schema.WORK_COLUMNS).collect())
    expected = canon_rows(C.written_works(C.assemble_works(C.classify(parse_pages(pages)))).collect())
    assert got == expected


def test_repeated_page_batches_change_nothing(spark, sf001, tmp_path):
    pages = spark.read.schema(schema.ARCHIVE_PAGES).parquet(f"{sf001}/archive_pages.parquet")
    expected = C.assemble_works(C.classify(parse_pages(pages)))
    state = PageState(spark, f"{tmp_path}/state")
    assert state.assembled().count() == 0
    for i, batch in enumerate([pages.where("page_id % 3 = 2"), pages.where("page_id % 3 < 2")]):
        state.apply(batch, i)
        state.apply(batch, i)
    assert canon_rows(state.assembled().collect()) == canon_rows(expected.collect())
    assert canon_rows(state.summary().collect()) == canon_rows(C.ingest_summary(expected).collect())


def test_repeated_sums_count_once(spark, sf001, tmp_path):
    munged = spark.read.schema(schema.MUNGED_EXPORTS).parquet(f"{sf001}/munged_exports.parquet")
    munged.repartition(4).write.parquet(f"{tmp_path}/in/munged_exports.parquet")
    rows = stream_table(spark, f"{tmp_path}/in", "munged_exports", schema.MUNGED_EXPORTS, files_per_batch=1)
    out = run_yearly_stream(spark, rows, f"{tmp_path}/out", f"{tmp_path}/ckpt")
    # A micro-batch that a restart runs again writes what it wrote before.
    spark.read.parquet(out).where("batch_id = 1").write.mode("append").parquet(out)
    assert canon_rows(yearly_table(spark, out).collect()) == canon_rows(E.yearly_engagement(normalize_works(munged)).collect())


def test_stream_reads_a_table_stored_as_part_files_and_no_other(spark, sf001, tmp_path):
    munged = spark.read.parquet(f"{sf001}/munged_exports.parquet")
    munged.repartition(3).write.parquet(f"{tmp_path}/in/munged_exports.parquet")
    munged.limit(5).write.parquet(f"{tmp_path}/in/munged_exports_old.parquet")
    rows = stream_table(spark, f"{tmp_path}/in", "munged_exports", schema.MUNGED_EXPORTS)
    run_yearly_stream(spark, rows, f"{tmp_path}/out", f"{tmp_path}/ckpt")
    assert canon_rows(yearly_table(spark, f"{tmp_path}/out").collect()) == canon_rows(E.yearly_engagement(normalize_works(munged)).collect())
