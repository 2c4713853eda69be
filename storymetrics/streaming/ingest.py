"""Structured Streaming jobs: stored pages → works table, analysis rows → yearly engagement.

Both read their table as a file stream with an explicit schema. Each micro-batch
appends what it found to one table, and reading that table ignores what a batch
wrote twice, so a restart neither loses nor repeats a row's effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from storymetrics import schema
from storymetrics.functions.aggregates import ratio
from storymetrics.sources.munged import normalize_works
from storymetrics.streaming.page_state import PageState


def stream_table(spark: SparkSession, folder: str, table: str, struct: StructType, files_per_batch: int = 1000) -> DataFrame:
    """A file stream over the table ``<folder>/<table>.parquet``, whether it is a folder of part files or one file.

    Beside one file, the stream takes later ones whose names add a number, such
    as ``<table>_2.parquet``.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{table}.parquet")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(struct).option("maxFilesPerTrigger", files_per_batch)
    if files.exists(path) and files.getFileStatus(path).isDirectory():
        return reader.parquet(f"{folder}/{table}.parquet")
    # A stream can't be pointed at one file, so the folder is read with a pattern that other tables' names don't match.
    return reader.option("pathGlobFilter", f"{table}{{,[-_][0-9]*}}.parquet").parquet(folder)


def run_page_stream(spark: SparkSession, pages: DataFrame, state_dir: str, checkpoint: str, once: bool = True) -> PageState:
    """Keep the works table, rejects and counts under ``state_dir`` current as pages arrive.

    A micro-batch replayed after a restart adds the same pages again, which changes no work.
    """
    state = PageState(spark, state_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        state.apply(batch, batch_id)

    writer = pages.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if once else writer).start()
    if once:
        query.awaitTermination()
    return state


# ---- yearly engagement over a stream of analysis rows ----

_PARTIAL = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("corpus", schema.STR),
        StructField("year", schema.IntegerType()),
        StructField("author", schema.STR),
        StructField("works", LongType()),
        StructField("hits", LongType()),
        StructField("kudos", LongType()),
        StructField("bookmarks", LongType()),
    ]
)


def yearly_from_partials(partials: DataFrame) -> DataFrame:
    """The yearly engagement table from per-(show, year, author) partial sums."""
    g = partials.groupBy("corpus", "year").agg(
        F.sum("works").alias("works"),
        F.coalesce(F.sum("hits"), F.lit(0).cast("long")).alias("hits"),
        F.coalesce(F.sum("kudos"), F.lit(0).cast("long")).alias("kudos"),
        F.coalesce(F.sum("bookmarks"), F.lit(0).cast("long")).alias("bookmarks"),
        (F.count_distinct("author") + F.when(F.count_if(F.col("author").isNull()) > 0, 1).otherwise(0)).alias("authors"),
    )
    return g.select(
        "corpus", "year", "works", "hits", "kudos", "bookmarks", "authors",
        ratio("hits", "works").alias("hits_per_work"),
        ratio("kudos", "works").alias("kudos_per_work"),
        ratio(F.col("kudos") * 100, "hits").alias("kudos_per_100_hits"),
        ratio("works", "authors").alias("works_per_author"),
    )


def run_yearly_stream(spark: SparkSession, rows: DataFrame, out_dir: str, checkpoint: str, after: int = 2000, once: bool = True) -> str:
    """Maintain the sums behind the yearly engagement table under ``out_dir`` from a stream of export rows.

    Rows whose ``x`` was already seen are dropped by streaming de-duplication
    (its state is checkpointed). Each micro-batch appends its own sums per (show,
    year, author), so it costs what its rows cost. ``yearly_table`` reads the result.
    """
    works = normalize_works(rows)
    dated = works.where(F.col("date_published") >= F.make_date(F.lit(after + 1), F.lit(1), F.lit(1)))
    slim = dated.select("corpus", F.year("date_published").alias("year"), "author", "hits", "kudos", "bookmarks")
    # So that the table can be read before its first batch.
    spark.createDataFrame([], _PARTIAL).write.mode("append").parquet(out_dir)

    def add(batch: DataFrame, batch_id: int) -> None:
        sums = [F.sum(c).alias(c) for c in ("hits", "kudos", "bookmarks")]
        partial = batch.groupBy("corpus", "year", "author").agg(F.count(F.lit(1)).alias("works"), *sums)
        partial.select(F.lit(batch_id).cast("long").alias("batch_id"), *_PARTIAL.fieldNames()[1:]).write.mode("append").parquet(out_dir)

    writer = slim.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if once else writer).start()
    if once:
        query.awaitTermination()
    return out_dir


def yearly_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The yearly table over all micro-batches so far. A replayed one wrote the same sums twice, and they count once."""
    sums = spark.read.schema(_PARTIAL).parquet(out_dir)
    return yearly_from_partials(sums.dropDuplicates(["batch_id", "corpus", "year", "author"]))
