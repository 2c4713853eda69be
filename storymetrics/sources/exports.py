"""The 23-column CSV exports: reading, the legacy cleaner, typing and quarantine.

Exports come in two dialects stacked in one table: raw files and ``legacy/``
files, which bracket the rating, prefix the fandom with ``Fandoms:`` and
leave the word count inside its ``<dd>`` element. Typing handles both in one
pass; rows that cannot become works are kept with a reason, never dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storymetrics import schema
from storymetrics.functions.cells import (
    EXPORT_SENTINELS,
    LEGACY_SENTINELS,
    RATING_LEVELS,
    clean_cell,
    corpus_slug,
    digits_only,
    nullify,
    parse_count,
    parse_listing_date,
    split_chapters,
    work_number,
)
from storymetrics.functions.lists import parse_tag_list, split_warnings
from storymetrics.sources.tables import broadcast_if_small

# CSV options for the exports: quoted multi-line cells, doubled quotes, white space kept.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def read_works_csv(spark: SparkSession, folder: str, layout: str = "files") -> DataFrame:
    """Read headed export CSV files as untyped rows: ``source_file`` plus the 23 cells as strings.

    The schema is explicit (no inference pass); cells keep their exact text,
    including newlines, quotes, outer spaces and empty strings. Each file must
    start with the 23 header names in file order; another header fails the
    read. With ``layout='files'`` every ``.csv`` below ``folder`` is read and
    ``source_file`` is its path relative to ``folder``; with
    ``layout='by_source_file'`` the folder holds one ``source_file=<name>``
    sub-folder per export file, as ``write_works_csv`` writes them.
    """
    cells = schema.StructType([schema.StructField(c, schema.STR) for c in schema.EXPORT_HEADERS])
    named = [F.col(header).alias(c) for header, c in zip(schema.EXPORT_HEADERS, schema.EXPORT_COLUMNS)]
    # Unquoted empty cells are NULL and quoted empty cells are empty strings.
    reader = spark.read.options(**CSV_OPTIONS).option("nullValue", "\u0000").option("enforceSchema", "false")
    if layout == "by_source_file":
        df = reader.schema(schema.with_field(cells, "source_file")).option("basePath", folder).csv(folder)
        return df.select("source_file", *named)
    df = reader.schema(cells).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").csv(folder)
    root = folder.rstrip("/") + "/"
    path = F.col("_metadata.file_path")
    relative = F.regexp_replace(path, r"^.*?" + _literal_regex(root.split("://")[-1].lstrip("/")), "")
    return df.select(relative.alias("source_file"), *named)


def read_analysis_csvs(spark: SparkSession, files: dict[str, str]) -> tuple[DataFrame, dict[str, list[str]]]:
    """Stack each show's analysis CSV into rows shaped like the stacked export.

    ``files`` maps a show to its file, or to a folder of parts with one
    header. Columns are found by header name (``Story_Body``, ``X.1``), in any
    order. The second result names the shows whose file lacks a column, with
    what it lacks; none of their rows are used. ``X.1`` and ``Search_Page``
    may be absent.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("nullValue", "NA")
    stacked, rejected = spark.createDataFrame([], schema.MUNGED_EXPORTS), {}
    for show, path in files.items():
        # Without a schema, Spark reads the first row only, for the names.
        raw = reader.csv(path)
        table = raw.toDF(*[name.strip().replace(" ", "_").replace(".", "_").lower() for name in raw.columns])
        absent = [f.name for f in schema.MUNGED_EXPORTS.fields if f.name not in table.columns]
        missing = [name for name in absent if name not in ("x_1", "search_page", "corpus")]
        if missing:
            rejected[show] = missing
            continue
        cells = {name: F.lit(None) for name in absent} | {"corpus": F.lit(show)}
        stacked = stacked.unionByName(
            table.select(*[cells.get(f.name, F.col(f.name)).try_cast(f.dataType).alias(f.name) for f in schema.MUNGED_EXPORTS.fields])
        )
    return stacked, rejected


def _literal_regex(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def write_works_csv(rows: DataFrame, path: str, by: str = "source_file", mode: str = "errorifexists") -> None:
    """Write export rows as headed CSV, one folder per value of ``by``.

    Rows of one value are brought together, and a large value is split over
    several files by measured size. By default the path must not exist; pass
    ``mode`` to choose otherwise.
    """
    headed = [F.col(c).alias(header) for header, c in zip(schema.EXPORT_HEADERS, schema.EXPORT_COLUMNS)]
    (
        rows.hint("rebalance", by)
        .select(by, *headed)
        .write.mode(mode)
        .partitionBy(by)
        .options(**{k: v for k, v in CSV_OPTIONS.items() if k not in ("multiLine", "mode")})
        .csv(path)
    )


def _remove_all(c: Column, pieces: Sequence[str]) -> Column:
    for piece in pieces:
        c = F.replace(c, F.lit(piece), F.lit(""))
    return c


def unwrap_singleton(c) -> Column:
    """Remove the ``['`` and ``']`` that bracket a one-element list."""
    return _remove_all(c, ["['", "']"])


def strip_fandom_label(c) -> Column:
    """Remove the ``Fandoms:`` label and newlines that legacy exports add."""
    return _remove_all(c, ["Fandoms:", "\n"])


def flatten_list_text(c) -> Column:
    """Delete brackets, both kinds of quote and commas (tag boundaries are lost)."""
    return F.translate(c, "'\"[],", "")


def legacy_word_count(c) -> Column:
    """Strip the ``<dd class="words">`` markup piece by piece, then digits only."""
    return digits_only(_remove_all(c, ["<", "dd", " class=", '"', "words>", "/>", ","]))


def clean_legacy_exports(exports: DataFrame) -> DataFrame:
    """The project's cleaner: sentinels to NULL, unwrapped ratings, flattened tag text, numeric words."""
    nulled = {c: nullify(F.col(c), LEGACY_SENTINELS) for c in ["source_file", *schema.EXPORT_COLUMNS]}
    nulled["rating"] = unwrap_singleton(nulled["rating"])
    nulled["warnings"] = unwrap_singleton(nulled["warnings"])
    nulled["fandom"] = flatten_list_text(strip_fandom_label(nulled["fandom"]))
    for c in ["characters", "relationships", "other_tags"]:
        nulled[c] = flatten_list_text(nulled[c])
    nulled["words"] = legacy_word_count(nulled["words"])
    return exports.select(*[nulled[c].alias(c) for c in ["source_file", *schema.EXPORT_COLUMNS]])


def _export_corpus(exports: DataFrame, search_tags: DataFrame) -> DataFrame:
    """Attach the show whose search tag names the export file."""
    shows = broadcast_if_small(search_tags.select("corpus", corpus_slug(F.col("search_tag")).alias("_slug")), max_rows=10_000)
    stem = F.regexp_replace(F.regexp_replace(F.col("source_file"), "^legacy/", ""), r"\.csv$", "")
    return exports.withColumn("_slug", stem).join(shows, "_slug", "left").drop("_slug")


def drop_identical_rows(df: DataFrame) -> DataFrame:
    """Keep one of each set of rows identical in every cell.

    Only a 64-bit hash of each row is shuffled to find candidates; rows with a
    unique hash are certainly unique and pass a (usually broadcast) anti-join,
    and only rows sharing a hash go through an exact ``distinct``, so hash
    collisions never merge different rows.
    """
    keyed = df.withColumn("_row_hash", F.xxhash64(*[F.col(c) for c in df.columns]))
    repeated = keyed.groupBy("_row_hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_row_hash")
    singles = keyed.join(repeated, "_row_hash", "left_anti")
    copies = keyed.join(repeated, "_row_hash", "left_semi").distinct()
    return singles.unionByName(copies).drop("_row_hash")


# Quarantine reasons, in the order they are tested.
QUARANTINE_REASONS = ["bad_hits", "bad_words", "bad_rating", "bad_url"]


def type_exports(exports: DataFrame, search_tags: DataFrame) -> DataFrame:
    """Type every distinct export row; ``reason`` is NULL for rows that become works.

    The raw ``hits``, ``words`` and ``rating`` cells ride along as ``raw_*``
    so quarantined rows can be reported as stored.
    """
    distinct = drop_identical_rows(exports)
    df = _export_corpus(distinct, search_tags)
    text = lambda name: clean_cell(F.col(name), EXPORT_SENTINELS)
    rating = unwrap_singleton(text("rating"))
    fandom = clean_cell(strip_fandom_label(text("fandom")), EXPORT_SENTINELS)
    current, total = split_chapters(text("chapters"))
    warnings = split_warnings(parse_tag_list(text("warnings")))
    typed = {
        "corpus": F.col("corpus"),
        "work_id": work_number(text("url")),
        "title": text("title"),
        "author": text("author"),
        "date_published": parse_listing_date(text("date_published")),
        "commissioned_for": text("commissioned_for"),
        "summary": text("summary"),
        "hits": parse_count(text("hits")),
        "kudos": parse_count(text("kudos")),
        "comments": parse_count(text("comments")),
        "language": text("language"),
        "fandoms": parse_tag_list(fandom),
        "rating": rating,
        "warnings": warnings,
        "chapters": text("chapters"),
        "current_chapter": current,
        "total_chapters": total,
        "words": parse_count(text("words")),
        "url": text("url"),
        "story_body": text("story_body"),
        "categories": parse_tag_list(text("category")),
        "characters": parse_tag_list(text("characters")),
        "relationships": parse_tag_list(text("relationships")),
        "other_tags": parse_tag_list(text("other_tags")),
        "bookmarks": parse_count(text("bookmarks")),
        "collections": parse_count(text("collections")),
        "series": text("series"),
    }
    out = df.select(
        F.col("source_file"),
        F.col("url").alias("raw_url"),
        F.col("hits").alias("raw_hits"),
        F.col("words").alias("raw_words"),
        F.col("rating").alias("raw_rating"),
        *[typed[c].alias(c) for c in schema.WORK_COLUMNS],
    )
    reason = (
        F.when(F.col("hits").isNull(), F.lit("bad_hits"))
        .when(F.col("words").isNull(), F.lit("bad_words"))
        .when(~F.coalesce(F.col("rating").isin(*RATING_LEVELS), F.lit(False)), F.lit("bad_rating"))
        .when(F.col("work_id").isNull(), F.lit("bad_url"))
    )
    return out.withColumn("reason", reason)


def typed_works(typed: DataFrame) -> DataFrame:
    """Rows of ``type_exports`` that passed every check, as the works table."""
    return typed.where(F.col("reason").isNull()).select(*schema.WORK_COLUMNS)


def quarantined(typed: DataFrame) -> DataFrame:
    """Rows of ``type_exports`` that failed a check, with their stored cells and the first reason."""
    return typed.where(F.col("reason").isNotNull()).select(
        "source_file",
        F.col("raw_url").alias("url"),
        F.col("raw_hits").alias("hits"),
        F.col("raw_words").alias("words"),
        F.col("raw_rating").alias("rating"),
        "reason",
    )


def write_typed_exports(typed: DataFrame, path: str, mode: str = "errorifexists") -> tuple[str, str]:
    """Write works and quarantined rows in one pass; returns (works folder, quarantine folder).

    Works land under ``status=ok`` partitioned by show, quarantined rows
    beside them under ``status=quarantined``.
    """
    status = F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("quarantined"))
    typed.withColumn("status", status).write.mode(mode).partitionBy("status", "corpus").parquet(path)
    return f"{path}/status=ok", f"{path}/status=quarantined"


def read_typed_exports(spark: SparkSession, path: str, typed_schema, status: str) -> DataFrame:
    """Read back one side of ``write_typed_exports`` (``ok`` or ``quarantined``), empty sides included."""
    full = schema.with_field(typed_schema, "status")
    return spark.read.schema(full).parquet(path).where(F.col("status") == status).drop("status")


def works_to_export_rows(works: DataFrame) -> DataFrame:
    """The typed works table back as the 23 export cells: list literals, ``N/A`` for missing text.

    Counters are written as plain digits and dates as ``dd MMM yyyy``, or, if
    the works carry ``shown``, as their listing shows them. The row keeps
    ``corpus`` so the writer can emit one output per show.
    """
    from storymetrics.functions.lists import format_tag_list

    na = lambda c: F.coalesce(c.cast("string"), F.lit("N/A"))
    cells = {
        "title": na(F.col("title")),
        "author": na(F.col("author")),
        "date_published": na(F.date_format("date_published", "dd MMM yyyy")),
        "commissioned_for": na(F.col("commissioned_for")),
        "summary": na(F.col("summary")),
        "hits": na(F.col("hits")),
        "kudos": na(F.col("kudos")),
        "comments": na(F.col("comments")),
        "language": na(F.col("language")),
        "fandom": format_tag_list(F.col("fandoms")),
        "rating": na(F.col("rating")),
        "warnings": F.when(F.col("warnings").isNull(), F.lit("N/A")).otherwise(
            format_tag_list(F.array(F.array_join(F.col("warnings"), ", ")))
        ),
        "chapters": na(F.col("chapters")),
        "words": na(F.col("words")),
        "url": na(F.col("url")),
        "story_body": na(F.col("story_body")),
        "category": format_tag_list(F.col("categories")),
        "characters": format_tag_list(F.col("characters")),
        "relationships": format_tag_list(F.col("relationships")),
        "other_tags": format_tag_list(F.col("other_tags")),
        "bookmarks": na(F.col("bookmarks")),
        "collections": na(F.col("collections")),
        "series": na(F.col("series")),
    }
    if "shown" in works.columns:
        shown = lambda name, absent: F.coalesce(F.trim(F.col(f"shown.{name}")), F.lit(absent))
        cells |= {name: shown(name, "0") for name in ("kudos", "comments", "bookmarks", "collections")}
        cells |= {name: shown(name, "N/A") for name in ("hits", "words", "chapters")}
        cells["date_published"] = shown("date_text", "N/A")
        cells["warnings"] = F.when(F.col("shown.warnings").isNotNull(), format_tag_list(F.array("shown.warnings"))).otherwise(F.lit("N/A"))
    return works.select("corpus", *[cells[c].alias(c) for c in schema.EXPORT_COLUMNS])


def write_works_export(works: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the works table as export CSV, one output folder per show."""
    write_works_csv(works_to_export_rows(works), path, by="corpus", mode=mode)
