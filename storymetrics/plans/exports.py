"""Jobs over the raw and legacy CSV export rows: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storymetrics.session import work_folder
from storymetrics.sources import exports as X
from storymetrics.sources.tables import read_search_tags, read_work_exports


def clean_legacy_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the legacy cleaner to every export row, write the cleaned table and read it back."""
    cleaned = X.clean_legacy_exports(read_work_exports(spark, data_dir))
    path = work_folder(spark, "cleaned-exports")
    cleaned.write.mode("errorifexists").parquet(path)
    return spark.read.schema(cleaned.schema).parquet(path)


def _typed_exports(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    typed = X.type_exports(read_work_exports(spark, data_dir), read_search_tags(spark, data_dir))
    path = work_folder(spark, "typed-exports")
    X.write_typed_exports(typed, path)
    return typed, path


def normalize_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type raw and legacy rows in one pass; works and quarantined rows are written side by side."""
    typed, path = _typed_exports(spark, data_dir)
    return X.typed_works(X.read_typed_exports(spark, path, typed.schema, "ok"))


def quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows that cannot become works, with the first failing check."""
    typed, path = _typed_exports(spark, data_dir)
    return X.quarantined(X.read_typed_exports(spark, path, typed.schema, "quarantined"))



def _nullify_sql(c: str, sentinels=("N/A", "", " ")) -> str:
    listed = ", ".join("'" + s + "'" for s in sentinels)
    return f"CASE WHEN {c} IN ({listed}) THEN NULL ELSE {c} END"


def _remove_sql(c: str, pieces) -> str:
    for p in pieces:
        quoted = p.replace("'", "''")
        c = f"replace({c}, '{quoted}', '')"
    return c


def _clean_legacy_sql() -> str:
    cols = {c: _nullify_sql(c) for c in ["source_file", *X.schema.EXPORT_COLUMNS]}
    cols["rating"] = _remove_sql(cols["rating"], ["['", "']"])
    cols["warnings"] = _remove_sql(cols["warnings"], ["['", "']"])
    cols["fandom"] = f"translate({_remove_sql(cols['fandom'], ['Fandoms:', chr(10)])}, '''\"[],', '')"
    for c in ["characters", "relationships", "other_tags"]:
        cols[c] = f"translate({cols[c]}, '''\"[],', '')"
    stripped = _remove_sql(cols["words"], ["<", "dd", " class=", '"', "words>", "/>", ","])
    cols["words"] = f"CASE WHEN regexp_full_match({stripped}, '[0-9]+') THEN TRY_CAST({stripped} AS BIGINT) END"
    body = ",\n  ".join(f"{expr} AS {name}" for name, expr in cols.items())
    return f"SELECT\n  {body}\nFROM work_exports"


CLEAN_LEGACY_EXPORTS_SQL = _clean_legacy_sql()


def _count_sql(c: str) -> str:
    blanks = "' ' || chr(9) || chr(13) || chr(10)"
    t = f"trim({c}, {blanks})"
    cleaned = f"CASE WHEN {t} IN ('N/A', '') THEN NULL ELSE {t} END"
    stripped = f"trim(replace(regexp_replace({cleaned}, '<[^>]*>', '', 'g'), ',', ''), {blanks})"
    return f"CASE WHEN regexp_full_match({stripped}, '[0-9]+') THEN TRY_CAST({stripped} AS BIGINT) END"


_RATING_SQL = "replace(replace(trim(rating, ' ' || chr(9) || chr(13) || chr(10)), '[''', ''), ''']', '')"

QUARANTINED_RECORDS_SQL = f"""WITH d AS (SELECT DISTINCT * FROM work_exports),
c AS (
  SELECT source_file, url, hits, words, rating,
    {_count_sql('hits')} AS h, {_count_sql('words')} AS w, {_RATING_SQL} AS r,
    regexp_matches(coalesce(url, ''), '/works/[0-9]+') AS has_work
  FROM d
)
SELECT source_file, url, hits, words, rating,
  CASE WHEN h IS NULL THEN 'bad_hits' WHEN w IS NULL THEN 'bad_words'
    WHEN r IS NULL OR r NOT IN ('Not Rated', 'General Audiences', 'Teen And Up Audiences', 'Mature', 'Explicit') THEN 'bad_rating'
    WHEN NOT has_work THEN 'bad_url' END AS reason
FROM c WHERE h IS NULL OR w IS NULL OR r IS NULL
  OR r NOT IN ('Not Rated', 'General Audiences', 'Teen And Up Audiences', 'Mature', 'Explicit') OR NOT has_work"""
