"""Explicit schemas of the stored tables and of the typed works table.

Readers pass these schemas to Spark so that nothing is inferred at read time.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STR = StringType()
LONG = LongType()
TAGS = ArrayType(StringType())

# Column names of the 23-column CSV export, in file order.
EXPORT_COLUMNS = [
    "title",
    "author",
    "date_published",
    "commissioned_for",
    "summary",
    "hits",
    "kudos",
    "comments",
    "language",
    "fandom",
    "rating",
    "warnings",
    "chapters",
    "words",
    "url",
    "story_body",
    "category",
    "characters",
    "relationships",
    "other_tags",
    "bookmarks",
    "collections",
    "series",
]

# Header row of the CSV export, in file order.
EXPORT_HEADERS = [
    "Title",
    "Author",
    "Date Published",
    "Commissioned For",
    "Summary",
    "Hits",
    "Kudos",
    "Comments",
    "Language",
    "Fandom",
    "Rating",
    "Warnings",
    "Chapters",
    "Words",
    "URL",
    "Story Body",
    "Category",
    "Characters",
    "Relationships",
    "Other Tags",
    "Bookmarks",
    "Collections",
    "Series",
]

SEARCH_TAGS = StructType(
    [StructField("corpus", STR), StructField("search_tag", STR), StructField("home_fandom", STR)]
)

ARCHIVE_PAGES = StructType(
    [
        StructField("page_id", LONG),
        StructField("corpus", STR),
        StructField("url", STR),
        StructField("kind", STR),
        StructField("status", IntegerType()),
        StructField("fetched_at", TimestampType()),
        StructField("html", STR),
    ]
)

WORK_EXPORTS = StructType([StructField("source_file", STR)] + [StructField(c, STR) for c in EXPORT_COLUMNS])

_MUNGED_NUMERIC = {"hits", "kudos", "comments", "words", "bookmarks", "collections"}
MUNGED_EXPORTS = StructType(
    [
        StructField("x", LONG),
        StructField("x_1", LONG),
        StructField("search_page", IntegerType()),
        StructField("corpus", STR),
    ]
    + [StructField(c, LONG if c in _MUNGED_NUMERIC else STR) for c in EXPORT_COLUMNS]
)

# The typed works table every analysis reads, in column order (without the export index).
WORK_FIELDS = [
    ("corpus", STR),
    ("work_id", LONG),
    ("title", STR),
    ("author", STR),
    ("date_published", DateType()),
    ("commissioned_for", STR),
    ("summary", STR),
    ("hits", LONG),
    ("kudos", LONG),
    ("comments", LONG),
    ("language", STR),
    ("fandoms", TAGS),
    ("rating", STR),
    ("warnings", TAGS),
    ("chapters", STR),
    ("current_chapter", IntegerType()),
    ("total_chapters", IntegerType()),
    ("words", LONG),
    ("url", STR),
    ("story_body", STR),
    ("categories", TAGS),
    ("characters", TAGS),
    ("relationships", TAGS),
    ("other_tags", TAGS),
    ("bookmarks", LONG),
    ("collections", LONG),
    ("series", STR),
]
WORKS = StructType([StructField(n, t) for n, t in WORK_FIELDS])
WORK_COLUMNS = [n for n, _ in WORK_FIELDS]


def with_field(struct: StructType, name: str, data_type=STR) -> StructType:
    """A copy of ``struct`` with one more field (``StructType.add`` would change it in place)."""
    return StructType(list(struct.fields) + [StructField(name, data_type)])
