"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime
import math
import os

import duckdb


def canon(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def canon_rows(rows) -> list:
    return sorted((tuple(canon(v) for v in r) for r in rows), key=repr)


def duckdb_rows(data_dir: str, sql: str, tables=("munged_exports", "search_tags", "work_exports", "archive_pages")) -> list:
    con = duckdb.connect()
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(data_dir, t)}.parquet'")
    return con.sql(sql).fetchall()
