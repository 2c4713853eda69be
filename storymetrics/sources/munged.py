"""The stacked analysis export → the typed works table.

The analysis export already carries numeric counters; what remains is to
drop repeated rows, clean string cells, parse dates, list literals and
chapter counts, and key each row by its export index ``x``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storymetrics.functions.cells import clean_cell, parse_iso_date, split_chapters, work_number
from storymetrics.functions.lists import parse_tag_list, split_warnings

# List columns of the export and their names in the works table.
LIST_COLUMNS = {
    "fandom": "fandoms",
    "warnings": "warnings",
    "category": "categories",
    "characters": "characters",
    "relationships": "relationships",
    "other_tags": "other_tags",
}

# Columns of the typed analysis table, in order.
NORMALIZED_COLUMNS = [
    "x",
    "corpus",
    "work_id",
    "title",
    "author",
    "date_published",
    "commissioned_for",
    "summary",
    "hits",
    "kudos",
    "comments",
    "language",
    "fandoms",
    "rating",
    "warnings",
    "chapters",
    "current_chapter",
    "total_chapters",
    "words",
    "url",
    "story_body",
    "categories",
    "characters",
    "relationships",
    "other_tags",
    "bookmarks",
    "collections",
    "series",
    "search_page",
]

# Columns a metadata-only copy leaves out.
HEAVY_COLUMNS = ["story_body", "collections", "search_page"]


def drop_copies(stored: DataFrame, key: str = "x") -> DataFrame:
    """Keep one row per ``key`` of a table read straight from Parquet, where rows sharing the key are exact copies.

    Only the keys are read first, to find the repeated ones and the address of one
    row of each. One anti-join then drops the others, so wide rows are read once.
    It is a broadcast join when the repeated keys measure small, and then no wide
    row is shuffled.
    """
    # A 64-bit hash of file and row keeps the aggregate cheap.
    placed = stored.withColumn("_place", F.xxhash64("_metadata.file_path", "_metadata.row_index"))
    stays = placed.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_copies"), F.min("_place").alias("_stays"))
    stays = stays.where("_copies > 1").drop("_copies")
    return placed.join(stays, (F.col(key) == F.col("_key")) & (F.col("_place") != F.col("_stays")), "left_anti").drop("_place")


def normalize_works(munged: DataFrame, stored: bool = False) -> DataFrame:
    """Type the stacked analysis export.

    Rows sharing ``x`` are copies and count once; a work collected under two
    shows keeps one row per show. Unused columns are pruned by the optimizer,
    so a query that never reads bodies never reads them from storage. ``stored``
    says that ``munged`` is read straight from Parquet, which allows the cheaper
    ``drop_copies``. A stream is de-duplicated with streaming state.
    """
    unique = drop_copies(munged, "x") if stored else munged.dropDuplicates(["x"])
    return unique.select(*_normalized_columns())


_COLUMN_CACHE: dict = {}


def _normalized_columns() -> list:
    """The typed column expressions, built once per JVM (they are not bound to any DataFrame)."""
    from pyspark import SparkContext

    key = id(SparkContext._active_spark_context)
    if key not in _COLUMN_CACHE:
        _COLUMN_CACHE.clear()
        _COLUMN_CACHE[key] = _build_normalized_columns()
    return _COLUMN_CACHE[key]


def _build_normalized_columns() -> list:
    text = lambda name: clean_cell(F.col(name))
    current, total = split_chapters(text("chapters"))
    lists = {new: parse_tag_list(text(old)) for old, new in LIST_COLUMNS.items()}
    lists["warnings"] = split_warnings(lists["warnings"])
    columns = {
        "x": F.col("x"),
        "corpus": F.col("corpus"),
        "work_id": work_number(F.col("url")),
        "title": F.col("title"),
        "author": F.col("author"),
        "date_published": parse_iso_date(text("date_published")),
        "commissioned_for": text("commissioned_for"),
        "summary": text("summary"),
        "hits": F.col("hits"),
        "kudos": F.col("kudos"),
        "comments": F.col("comments"),
        "language": text("language"),
        "fandoms": lists["fandoms"],
        "rating": F.col("rating"),
        "warnings": lists["warnings"],
        "chapters": text("chapters"),
        "current_chapter": current,
        "total_chapters": total,
        "words": F.col("words"),
        "url": text("url"),
        "story_body": text("story_body"),
        "categories": lists["categories"],
        "characters": lists["characters"],
        "relationships": lists["relationships"],
        "other_tags": lists["other_tags"],
        "bookmarks": F.col("bookmarks"),
        "collections": F.col("collections"),
        "series": text("series"),
        "search_page": F.col("search_page"),
    }
    return [columns[c].alias(c) for c in NORMALIZED_COLUMNS]


def works_metadata(works: DataFrame) -> DataFrame:
    """The works table without bodies and index-only columns."""
    return works.drop(*HEAVY_COLUMNS)


def write_works(works: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a works table as Parquet, one folder per show (by default the path must not exist)."""
    works.write.mode(mode).partitionBy("corpus").parquet(path)


def _duckdb_clean(col: str) -> str:
    blanks = "' ' || chr(9) || chr(13) || chr(10)"
    t = f"trim({col}, {blanks})"
    return f"CASE WHEN {t} IN ('N/A', 'NA', '') THEN NULL ELSE {t} END"


def _duckdb_date(col: str) -> str:
    c = _duckdb_clean(col)
    return (
        f"CAST(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({c}, '%Y-%m-%d') "
        f"WHEN regexp_full_match({c}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') THEN try_strptime({c}, '%Y/%m/%d') END AS DATE)"
    )


# The scalar columns of the typed works table as DuckDB SQL over ``munged_exports``,
# for checking queries that do not read list columns.
WORKS_SCALAR_SQL = f"""
works AS (
  SELECT x, corpus,
    TRY_CAST(NULLIF(regexp_extract(url, '/works/([0-9]+)', 1), '') AS BIGINT) AS work_id,
    title, author,
    {_duckdb_date('date_published')} AS date_published,
    hits, kudos, comments, bookmarks, collections, words, rating,
    {_duckdb_clean('language')} AS language,
    {_duckdb_clean('chapters')} AS chapters,
    {_duckdb_clean('story_body')} AS story_body
  FROM (SELECT DISTINCT ON (x) * FROM munged_exports)
)"""
