"""Typed export rows against a row-by-row Python reading of the same cells."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest

from storymetrics.plans import exports as P
from storymetrics.schema import WORK_COLUMNS

from test_normalize_brute_force import as_list, chapter_part

BLANKS = " \t\r\n"
RATINGS = {"Not Rated", "General Audiences", "Teen And Up Audiences", "Mature", "Explicit"}


def clean(v):
    if v is None:
        return None
    v = v.strip(BLANKS)
    return None if v in ("N/A", "") else v


def count(v):
    v = clean(v)
    if v is None:
        return None
    v = re.sub(r"<[^>]*>", "", v).replace(",", "").strip(BLANKS)
    return int(v) if re.fullmatch(r"[0-9]+", v) else None


def date(v):
    v = clean(v)
    if v is None or not re.fullmatch(r"\d{1,2} [A-Za-z]{3} \d{4}", v):
        return None
    try:
        return dt.datetime.strptime(v, "%d %b %Y").date()
    except ValueError:
        return None


def slug(tag):
    return re.sub(r"\W+", "_", tag).strip("_")


def typed(r, shows):
    stem = re.sub(r"\.csv$", "", re.sub(r"^legacy/", "", r["source_file"]))
    rating = clean(r["rating"])
    rating = rating.replace("['", "").replace("']", "") if rating is not None else None
    fandom = clean(r["fandom"])
    fandom = clean(fandom.replace("Fandoms:", "").replace("\n", "")) if fandom is not None else None
    warnings = as_list(r["warnings"])
    url = clean(r["url"])
    m = re.search(r"/works/(\d+)", url or "")
    out = {
        "corpus": shows.get(stem), "work_id": int(m.group(1)) if m else None,
        "title": clean(r["title"]), "author": clean(r["author"]), "date_published": date(r["date_published"]),
        "commissioned_for": clean(r["commissioned_for"]), "summary": clean(r["summary"]),
        "hits": count(r["hits"]), "kudos": count(r["kudos"]), "comments": count(r["comments"]),
        "language": clean(r["language"]), "fandoms": as_list(fandom), "rating": rating,
        "warnings": None if warnings is None else [p for w in warnings for p in w.split(", ")],
        "chapters": clean(r["chapters"]), "current_chapter": chapter_part(r["chapters"], 0),
        "total_chapters": chapter_part(r["chapters"], 1), "words": count(r["words"]), "url": url,
        "story_body": clean(r["story_body"]), "categories": as_list(r["category"]), "characters": as_list(r["characters"]),
        "relationships": as_list(r["relationships"]), "other_tags": as_list(r["other_tags"]),
        "bookmarks": count(r["bookmarks"]), "collections": count(r["collections"]), "series": clean(r["series"]),
    }
    if out["hits"] is None or out["words"] is None or out["rating"] not in RATINGS or out["work_id"] is None:
        return None
    return out


def freeze(d):
    return tuple((k, tuple(v) if isinstance(v, list) else v) for k, v in sorted(d.items()))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_typed_exports_match_python_reading(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    shows = {slug(r.search_tag): r.corpus for r in spark.read.parquet(f"{data_dir}/search_tags.parquet").collect()}
    rows = {tuple(r) : r.asDict() for r in spark.read.parquet(f"{data_dir}/work_exports.parquet").collect()}
    expected = Counter(freeze(t) for t in (typed(r, shows) for r in rows.values()) if t is not None)
    got = Counter(freeze({c: r[c] for c in WORK_COLUMNS}) for r in P.normalize_exports(spark, data_dir).collect())
    assert got == expected
