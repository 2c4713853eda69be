"""The typed works table against a row-by-row Python reading of the same export rows."""

from __future__ import annotations

import ast
import datetime as dt
import re

import pytest

from storymetrics.plans import analysis as P

BLANKS = " \t\r\n"
LISTS = {"fandom": "fandoms", "warnings": "warnings", "category": "categories", "characters": "characters",
         "relationships": "relationships", "other_tags": "other_tags"}


def clean(v):
    if v is None:
        return None
    v = v.strip(BLANKS)
    return None if v in ("N/A", "NA", "") else v


def as_list(v):
    v = clean(v)
    if v is None:
        return None
    if re.fullmatch(r"\[\s*\]", v):
        return []
    if v.startswith("[") and v.endswith("]"):
        try:
            return list(ast.literal_eval(v))
        except (ValueError, SyntaxError):
            pass
    return [v]


def as_date(v):
    v = clean(v)
    for fmt, pat in (("%Y-%m-%d", r"\d{4}-\d{2}-\d{2}"), ("%Y/%m/%d", r"\d{4}/\d{2}/\d{2}")):
        if v is not None and re.fullmatch(pat, v):
            try:
                return dt.datetime.strptime(v, fmt).date()
            except ValueError:
                return None
    return None


def chapter_part(v, i):
    v = clean(v)
    if v is None:
        return None
    parts = v.split("/")
    if len(parts) <= i:
        return None
    return int(parts[i]) if re.fullmatch(r"\d{1,9}", parts[i]) else None


def expected_row(r):
    out = {
        "x": r["x"], "corpus": r["corpus"], "title": r["title"], "author": r["author"], "rating": r["rating"],
        "work_id": int(m.group(1)) if (m := re.search(r"/works/(\d+)", r["url"] or "")) else None,
        "date_published": as_date(r["date_published"]),
        "chapters": clean(r["chapters"]), "current_chapter": chapter_part(r["chapters"], 0), "total_chapters": chapter_part(r["chapters"], 1),
        "language": clean(r["language"]), "series": clean(r["series"]), "summary": clean(r["summary"]),
        "commissioned_for": clean(r["commissioned_for"]), "url": clean(r["url"]), "story_body": clean(r["story_body"]),
    }
    for c in ["hits", "kudos", "comments", "words", "bookmarks", "collections", "search_page"]:
        out[c] = r[c]
    for old, new in LISTS.items():
        out[new] = as_list(r[old])
    if out["warnings"] is not None:
        out["warnings"] = [p for w in out["warnings"] for p in w.split(", ")]
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_normalize_matches_python_reading(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    raw = {r["x"]: r.asDict() for r in spark.read.parquet(f"{data_dir}/munged_exports.parquet").collect()}
    got = {r["x"]: r.asDict() for r in P.load_works(spark, data_dir).collect()}
    assert set(got) == set(raw)
    for x, row in got.items():
        expected = expected_row(raw[x])
        assert {k: row[k] for k in expected} == expected, x
