"""Python list literals in export cells, to and from ``array<string>``.

The exports store multi-valued tags as the text of a Python list, such as
``['Angst', "it's"]``. A cell counts as a literal only if it holds nothing but
brackets, quoted items and commas. Items are found and their escapes decoded
with built-in functions, so everything runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One quoted item of a list literal, quotes included.
_ITEM = r"""('[^'\\]*+(?:\\[\s\S][^'\\]*+)*+'|"[^"\\]*+(?:\\[\s\S][^"\\]*+)*+")"""
# Code points that text can hold: all but the surrogates.
_BELOW_FFFF = "(?![dD][89a-fA-F])[0-9a-fA-F]{4}"
_CODE_POINT = rf"x[0-9a-fA-F]{{2}}|u{_BELOW_FFFF}|U0000{_BELOW_FFFF}|U00(?:0[1-9a-fA-F]|10)[0-9a-fA-F]{{4}}"
# A string as a run of plain characters, escapes and single backslashes.
_PARTS = rf"([^\\]++|\\(?:{_CODE_POINT}|[0-7]{{1,3}}|[\s\S])|\\)"
_ONE_CHARACTER = {"n": "\n", "r": "\r", "t": "\t", "a": "\a", "b": "\b", "f": "\f", "v": "\v", "\\": "\\", "'": "'", '"': '"', "\n": ""}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _decode_part(part: Column) -> Column:
    """One part of a string literal as the text it stands for; unknown escapes keep their backslash."""
    code = F.substring(part, 3, 8)
    octal = F.conv(F.substring(part, 2, 3), 8, 16)
    character = lambda digits: F.decode(F.unhex(F.lpad(digits, 8, "0")), "UTF-32")
    decoded = F.when(~F.startswith(part, F.lit("\\")), part)
    for letter, text in _ONE_CHARACTER.items():
        decoded = decoded.when(part == "\\" + letter, F.lit(text))
    return (
        decoded.when(part.rlike(rf"^\\(?:{_CODE_POINT})$"), character(code))
        .when(part.rlike(r"^\\[0-7]{1,3}$"), character(octal))
        .otherwise(part)
    )


def _decode_item(quoted: Column) -> Column:
    """A quoted item without its quotes and with its escapes decoded."""
    inner = F.substring(quoted, F.lit(2), F.length(quoted) - 2)
    parts = F.regexp_extract_all(inner, F.lit(_PARTS), 1)
    return F.when(F.contains(inner, F.lit("\\")), F.array_join(F.transform(parts, _decode_part), "")).otherwise(inner)


def parse_tag_list(c) -> Column:
    """List literal text to an array of tags.

    ``[]`` gives an empty array, a literal gives its items as Python reads
    them, any other text gives a one-element array, and NULL stays NULL.
    """
    c = _col(c)
    items = F.regexp_extract_all(c, F.lit(_ITEM), 1)
    # With each item replaced by one quote, a literal is quotes between commas and brackets.
    outline = F.regexp_replace(F.regexp_replace(c, _ITEM, '"'), r"\s", "")
    literal = F.concat(F.lit("["), F.array_join(F.array_repeat(F.lit('"'), F.size(items)), ","), F.lit("]"))
    return F.when(c.isNull(), F.lit(None).cast("array<string>")).when(outline == literal, F.transform(items, _decode_item)).otherwise(F.array(c))


def split_warnings(tags) -> Column:
    """Warnings are stored as one element that may join several with ``', '``."""
    return F.flatten(F.transform(_col(tags), lambda t: F.split(t, ", ")))


def normalize_relationships(tags) -> Column:
    """``A & B`` becomes ``A/B``; name order is kept."""
    return F.transform(_col(tags), lambda t: F.replace(t, F.lit(" & "), F.lit("/")))


# Characters that Python escapes when it prints a string.
UNPRINTABLE = r"[\p{C}\p{Z}&&[^ ]]"


def format_tag_list(tags) -> Column:
    """Array back to a Python list literal; NULL becomes ``N/A``.

    Items are written as Python's ``repr`` writes a string: single-quoted
    unless they hold a single quote and no double quote, with escapes for
    control, format and white-space characters other than the plain space.
    """
    def escape(ch):
        code = F.ascii(ch)
        digits = lambda n: F.lower(F.lpad(F.hex(code), n, "0"))
        return (
            F.when(~ch.rlike(UNPRINTABLE), ch)
            .when(ch == "\n", F.lit("\\n"))
            .when(ch == "\r", F.lit("\\r"))
            .when(ch == "\t", F.lit("\\t"))
            .when(code < 0x100, F.concat(F.lit("\\x"), digits(2)))
            .when(code < 0x10000, F.concat(F.lit("\\u"), digits(4)))
            .otherwise(F.concat(F.lit("\\U"), digits(8)))
        )

    def quote(t):
        doubled = F.replace(t, F.lit("\\"), F.lit("\\\\"))
        escaped = F.when(t.rlike(UNPRINTABLE), F.array_join(F.transform(F.split(doubled, ""), escape), "")).otherwise(doubled)
        single = F.concat(F.lit("'"), F.replace(escaped, F.lit("'"), F.lit("\\'")), F.lit("'"))
        double = F.concat(F.lit('"'), escaped, F.lit('"'))
        return F.when(F.contains(t, F.lit("'")) & ~F.contains(t, F.lit('"')), double).otherwise(single)

    tags = _col(tags)
    body = F.array_join(F.transform(tags, quote), ", ")
    return F.when(tags.isNull(), F.lit("N/A")).otherwise(F.concat(F.lit("["), body, F.lit("]")))
