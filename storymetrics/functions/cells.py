"""Column functions for cleaning and typing export cells.

Every function takes and returns a ``Column`` and compiles to built-in Spark
expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of a cell: space, tab, carriage return, line feed.
CELL_BLANKS = " \t\r\n"

# Sentinels the exports use for a missing value.
MUNGED_SENTINELS = ("N/A", "NA", "")
EXPORT_SENTINELS = ("N/A", "")
LEGACY_SENTINELS = ("N/A", "", " ")

# Content ratings in the archive's order, least to most restricted.
RATING_LEVELS = ["Not Rated", "General Audiences", "Teen And Up Audiences", "Mature", "Explicit"]

# Relationship categories, as the archive spells them.
CATEGORY_LABELS = ["F/F", "F/M", "M/M", "Gen", "Multi", "Other"]

# Archive warnings, as the archive spells them.
WARNING_LABELS = [
    "No Archive Warnings Apply",
    "Choose Not To Use Archive Warnings",
    "Graphic Depictions Of Violence",
    "Major Character Death",
    "Rape/Non-Con",
    "Underage",
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_cell(c) -> Column:
    """Remove outer spaces, tabs, carriage returns and line feeds."""
    return F.btrim(_col(c), F.lit(CELL_BLANKS))


def nullify(c, sentinels=MUNGED_SENTINELS) -> Column:
    """NULL when the cell equals one of the sentinels, else the cell."""
    c = _col(c)
    return F.when(~c.isin(*sentinels), c)


def clean_cell(c, sentinels=MUNGED_SENTINELS) -> Column:
    """Trim, then turn sentinels into NULL."""
    return nullify(trim_cell(c), sentinels)


def digits_only(c) -> Column:
    """Cast text to bigint only when it is all ASCII digits; NULL otherwise."""
    c = _col(c)
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("bigint"))


def parse_count(c) -> Column:
    """A counter cell: markup tags and thousands commas removed, then digits only."""
    c = _col(c)
    stripped = F.regexp_replace(F.regexp_replace(c, "<[^>]*>", ""), ",", "")
    return digits_only(trim_cell(stripped))


def work_number(url) -> Column:
    """The work number after ``/works/`` in a url, as bigint; NULL when absent."""
    digits = F.regexp_extract(_col(url), r"/works/([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def parse_iso_date(c) -> Column:
    """``yyyy-MM-dd`` or ``yyyy/MM/dd`` text to a date; NULL otherwise."""
    c = _col(c)
    return F.coalesce(
        F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd")),
        F.when(c.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"), F.try_to_date(c, "yyyy/MM/dd")),
    )


def parse_listing_date(c) -> Column:
    """``d MMM yyyy`` text with an English month abbreviation, as the listings print it."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{1,2} [A-Za-z]{3} [0-9]{4}$"), F.try_to_date(c, "d MMM yyyy"))


def split_chapters(c):
    """``current/total`` text to (current, total) ints; a ``?`` or non-number total is NULL."""
    c = _col(c)
    current = F.split_part(c, F.lit("/"), F.lit(1))
    total = F.split_part(c, F.lit("/"), F.lit(2))
    as_int = lambda t: F.when(t.rlike("^[0-9]{1,9}$"), t.try_cast("int"))
    return as_int(current), as_int(total)


def rating_rank(c) -> Column:
    """Position of a rating in the archive order, 1 to 5; NULL for any other value."""
    levels = F.array(*[F.lit(x) for x in RATING_LEVELS])
    return F.nullif(F.array_position(levels, _col(c)), F.lit(0)).cast("int")


def kudos_rate(kudos, hits) -> Column:
    """Kudos per 100 hits for one work; NULL when hits is NULL or 0."""
    return F.try_divide(F.lit(100.0) * _col(kudos).cast("double"), F.nullif(_col(hits), F.lit(0)).cast("double"))


def per_chapter(c, chapters) -> Column:
    """A counter over the current chapter count; NULL when that is NULL or 0."""
    return F.try_divide(_col(c).cast("double"), F.nullif(_col(chapters), F.lit(0)).cast("double"))


def corpus_slug(c) -> Column:
    """A search tag as a file name: runs of non-word characters to ``_``, outer ``_`` trimmed."""
    return F.btrim(F.regexp_replace(_col(c), r"(?U)\W+", "_"), F.lit("_"))


def parse_date(c) -> Column:
    """Any of the archive's date spellings: ``yyyy-MM-dd``, ``yyyy/MM/dd`` or ``d MMM yyyy``."""
    c = trim_cell(_col(c))
    return F.coalesce(parse_iso_date(c), parse_listing_date(c))


def date_parts(c) -> tuple[Column, Column]:
    """Calendar year and days since 1970-01-01 of a date."""
    c = _col(c)
    return F.year(c), F.unix_date(c)
