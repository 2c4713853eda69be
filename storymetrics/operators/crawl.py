"""From parsed archive pages to works: classification, listing entries, page fields and assembly.

Every step after the HTML parse is a built-in expression, aggregate or join.
"Latest fetch wins" is a ``max_by`` over (fetched_at, page_id), which Spark
aggregates partially before the shuffle, so a work fetched many times costs
one row per partition. Assembly joins one-row-per-work tables on the work
number; nothing is broadcast because every side grows with the crawl.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storymetrics.functions.cells import parse_count, parse_listing_date, split_chapters, work_number
from storymetrics.schema import WORK_COLUMNS

# Page classes, in the order they are tested.
PAGE_CLASSES = ["rate_limited", "http_error", "empty", "ok"]


def listing_total() -> Column:
    """The number before `` Works`` in the listing heading, without commas; 0 when absent or not a 200 page."""
    digits = F.regexp_extract(F.coalesce(F.col("heading_text"), F.lit("")), r"([0-9][0-9,]*) Works", 1)
    number = F.when(digits != "", F.regexp_replace(digits, ",", "").try_cast("bigint"))
    return F.when(F.col("status") == 200, F.coalesce(number, F.lit(0).cast("bigint"))).otherwise(F.lit(0).cast("bigint"))


def page_class() -> Column:
    """The first class that applies: rate limited, HTTP error, empty listing, else ok."""
    rate_limited = F.coalesce(F.col("pre_text").contains("Retry later"), F.lit(False))
    empty = (F.col("kind") == "listing") & ((listing_total() == 0) | (F.coalesce(F.col("work_items"), F.lit(0)) == 0))
    return (
        F.when(rate_limited, F.lit("rate_limited"))
        .when(F.col("status") != 200, F.lit("http_error"))
        .when(empty, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )


def classify(parsed: DataFrame) -> DataFrame:
    """Add ``page_class`` and, for listings, ``total``."""
    return parsed.withColumn("total", listing_total()).withColumn("page_class", page_class())


def listing_entries(classified: DataFrame) -> DataFrame:
    """One typed row per work on each ok listing page, with its position on the page.

    ``shown`` keeps the counters, date and warnings as the page writes them.
    """
    ok = classified.where((F.col("kind") == "listing") & (F.col("page_class") == "ok"))
    e = ok.select("page_id", "corpus", "fetched_at", F.explode("entries").alias("e")).select("page_id", "corpus", "fetched_at", "e.*")
    current, total = split_chapters(F.col("chapters"))
    zero = lambda c: F.coalesce(parse_count(F.col(c)), F.lit(0).cast("bigint"))
    return e.select(
        "page_id",
        F.col("position").cast("int").alias("position"),
        "corpus",
        "fetched_at",
        "link",
        work_number(F.col("link")).alias("work_id"),
        "title",
        "author",
        "commissioned_for",
        "summary",
        "series",
        "language",
        parse_listing_date(F.col("date_text")).alias("date_published"),
        parse_count(F.col("hits")).alias("hits"),
        zero("kudos").alias("kudos"),
        zero("comments").alias("comments"),
        zero("bookmarks").alias("bookmarks"),
        zero("collections").alias("collections"),
        parse_count(F.col("words")).alias("words"),
        "chapters",
        current.alias("current_chapter"),
        total.alias("total_chapters"),
        "rating",
        F.when(F.col("warnings").isNotNull(), F.split(F.col("warnings"), ", ")).alias("warnings"),
        "tags",
        F.struct(
            "hits", "kudos", "comments", "bookmarks", "collections", "words", "chapters", "date_text", "warnings"
        ).alias("shown"),
        F.col("error").alias("entry_error"),
    )


def work_page_tags(classified: DataFrame) -> DataFrame:
    """The tag lists of ok work pages, keyed by page and work number."""
    ok = classified.where((F.col("kind") == "work") & (F.col("page_class") == "ok"))
    return ok.select(
        "page_id", "url", work_number(F.col("url")).alias("work_id"), "fetched_at",
        "characters", "categories", "fandoms", "relationships", "other_tags",
    )


def story_text(classified: DataFrame) -> DataFrame:
    """Bodies of ok work and full-text pages, with the full-text link of work pages."""
    ok = classified.where(F.col("kind").isin("work", "full") & (F.col("page_class") == "ok"))
    return ok.select(
        "page_id", "url", "kind", work_number(F.col("url")).alias("work_id"), "fetched_at", "body",
        F.when(F.col("kind") == "work", F.col("full_link")).alias("full_link"),
    )


def page_links(classified: DataFrame) -> DataFrame:
    """Own page number, next page number and last-page flag of ok listing pages."""
    ok = classified.where((F.col("kind") == "listing") & (F.col("page_class") == "ok"))
    page_number = lambda c: F.when(F.regexp_extract(c, r"page=([0-9]+)", 1) != "", F.regexp_extract(c, r"page=([0-9]+)", 1).try_cast("int"))
    nxt = page_number(F.coalesce(F.col("next_href"), F.lit("")))
    return ok.select(
        "page_id", "corpus", page_number(F.col("url")).alias("page"), nxt.alias("next_page"), nxt.isNull().alias("is_last")
    )


ORDER = ["fetched_at", "page_id"]


def _latest(df: DataFrame, keys: list[str], value: Column, name: str, order: list[str] = ORDER) -> DataFrame:
    """Per key, ``value`` and its place in ``order`` from the newest row."""
    place = F.struct(*order)
    return df.groupBy(*keys).agg(F.max_by(F.struct(place.alias("_order"), value.alias(name)), place).alias("_n")).select(
        *keys, "_n._order", f"_n.{name}"
    )


def work_components(classified: DataFrame) -> dict[str, DataFrame]:
    """The newest listing entry, work-page fetch, ok work page and ok full page per work.

    Each table has its key columns, ``_order`` (fetched_at, page_id, and the
    position on the page for listing entries) and one value column named like the
    table. Newest values don't depend on the order of pages, or on repeated ones.
    """
    entries = listing_entries(classified).where(F.col("work_id").isNotNull())
    entry_cols = [c for c in entries.columns if c not in ("corpus", "work_id", "page_id", "fetched_at")]
    work_pages = classified.where(F.col("kind") == "work").withColumn("work_id", work_number(F.col("url")))
    # A page that the parser gave up on has no tags and no body to offer.
    work_pages = work_pages.withColumn("page_class", F.when((F.col("page_class") == "ok") & F.col("parse_error").isNotNull(), "parse_error").otherwise(F.col("page_class")))
    ok_work = work_pages.where(F.col("page_class") == "ok")
    work_fields = F.struct("characters", "categories", "fandoms", "relationships", "other_tags", F.col("body").alias("work_body"), "full_link")
    full_pages = classified.where((F.col("kind") == "full") & (F.col("page_class") == "ok") & F.col("parse_error").isNull()).withColumn("work_id", work_number(F.col("url")))
    return {
        "entry": _latest(entries, ["corpus", "work_id"], F.struct(*entry_cols), "entry", [*ORDER, "position"]),
        "last_class": _latest(work_pages, ["work_id"], F.col("page_class"), "last_class"),
        "work_page": _latest(ok_work, ["work_id"], work_fields, "work_page"),
        "full_body": _latest(full_pages, ["work_id"], F.col("body"), "full_body"),
    }


def assemble_from_components(parts: dict[str, DataFrame], keep: Sequence[str] = ()) -> DataFrame:
    """Every listed work with its assembled fields and ``error`` (NULL when it is written).

    ``keep`` names further fields of the listing entry to carry along.
    """
    latest_entry = parts["entry"].select("corpus", "work_id", "entry.*")
    last_fetch = parts["last_class"].select("work_id", "last_class")
    ok_work = parts["work_page"].select("work_id", "work_page.*").withColumn("has_work_page", F.lit(True))
    ok_full = parts["full_body"].select(F.col("work_id").alias("full_work_id"), "full_body").withColumn("has_full_page", F.lit(True))
    joined = (
        latest_entry.join(last_fetch, "work_id", "left")
        .join(ok_work, "work_id", "left")
        # Works without a full-text link get a key of their own that no page has, so they don't meet in one partition.
        .withColumn("full_work_id", F.coalesce(work_number(F.col("full_link")), -F.col("work_id") - 1))
        .join(ok_full, "full_work_id", "left")
    )
    error = (
        F.when(F.col("entry_error").isNotNull(), F.lit("parse_error"))
        .when(F.col("hits").isNull(), F.lit("missing_hits"))
        .when(F.col("words").isNull(), F.lit("missing_words"))
        .when(F.col("last_class").isNull(), F.lit("no_work_page"))
        .when(F.col("has_work_page").isNull(), F.col("last_class"))
        .when(F.col("full_link").isNotNull() & F.col("has_full_page").isNull(), F.lit("no_full_page"))
    )
    body = F.when(F.col("full_link").isNotNull(), F.col("full_body")).otherwise(F.col("work_body"))
    columns = {"url": F.col("link"), "story_body": body}
    return joined.select(*[columns.get(c, F.col(c)).alias(c) for c in WORK_COLUMNS], *keep, error.alias("error"))


def assemble_works(classified: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every listed work, assembled from the newest listing copy, work page and full-text page.

    Tags come from the newest ok work page; the body from the newest ok
    full-text page when the work page links one, else from the work page.
    """
    return assemble_from_components(work_components(classified), keep)


def written_works(assembled: DataFrame) -> DataFrame:
    """Assembled works that passed every check, as the works table."""
    return assembled.where(F.col("error").isNull()).select(*WORK_COLUMNS)


def rejected_works(assembled: DataFrame) -> DataFrame:
    """Assembled works that failed a check, with title, date, link and reason."""
    return assembled.where(F.col("error").isNotNull()).select(
        "corpus", "work_id", "title", "date_published", F.col("url").alias("link"), "error"
    )


def ingest_summary(assembled: DataFrame) -> DataFrame:
    """Listed, written and skipped works per show."""
    g = assembled.groupBy("corpus").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count_if(F.col("error").isNull()).alias("written"),
        F.count_if(F.col("error").isNotNull()).alias("skipped"),
    )
    return g.select("corpus", "listed", "written", "skipped")


def explode_listings(classified: DataFrame) -> DataFrame:
    """One row per listed work on each ok listing page: its position and raw parsed entry."""
    ok = classified.where((F.col("kind") == "listing") & (F.col("page_class") == "ok"))
    return ok.select("page_id", "corpus", F.posexplode("entries").alias("position", "entry"))


def listing_metadata(entries: DataFrame) -> DataFrame:
    """The descriptive fields of listing entries (title, link, author, gift, summary, series, date, language)."""
    return entries.select(
        "page_id", "position", "corpus", "link", "work_id", "title", "author", "commissioned_for", "summary", "series",
        "date_published", "language",
    )


def listing_counters(entries: DataFrame) -> DataFrame:
    """The counters of listing entries; absent optional counters are 0, absent hits and words NULL."""
    return entries.select(
        "page_id", "position", "hits", "kudos", "comments", "bookmarks", "collections", "words", "chapters",
        "current_chapter", "total_chapters",
    )


def listing_tags(entries: DataFrame) -> DataFrame:
    """Rating, split warnings and the free tag links of listing entries."""
    return entries.select("page_id", "position", "rating", "warnings", "tags")


def listing_growth(entries: DataFrame) -> DataFrame:
    """Hits and kudos gained between the first and the latest time each work was listed with hits.

    Works seen at one time only are left out. Equal times are ordered by page and position.
    """
    seen = entries.where(F.col("work_id").isNotNull() & F.col("hits").isNotNull())
    place = F.struct("fetched_at", "page_id", "position")
    sighting = F.struct("fetched_at", "hits", "kudos")
    ends = seen.groupBy("corpus", "work_id").agg(F.min_by(sighting, place).alias("a"), F.max_by(sighting, place).alias("b"))
    days = (F.unix_micros("b.fetched_at") - F.unix_micros("a.fetched_at")) / F.lit(86_400_000_000.0)
    gained = F.col("b.hits") - F.col("a.hits")
    return ends.where(F.col("b.fetched_at") > F.col("a.fetched_at")).select(
        "corpus",
        "work_id",
        F.col("a.fetched_at").alias("first_seen"),
        F.col("b.fetched_at").alias("last_seen"),
        F.col("a.hits").alias("hits_first"),
        F.col("b.hits").alias("hits_last"),
        gained.alias("hits_gained"),
        (F.col("b.kudos") - F.col("a.kudos")).alias("kudos_gained"),
        (gained / days).alias("hits_per_day"),
    )


def absolute_link(link: Column, page_url: Column) -> Column:
    """``link`` with the scheme and host of the page it stands on, unless it names a host itself."""
    site = F.regexp_extract(page_url, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]+)", 1)
    return F.when(link.rlike(r"^([A-Za-z][A-Za-z0-9+.-]*:)?//"), link).otherwise(F.concat(site, link))


def crawl_backlog(classified: DataFrame) -> DataFrame:
    """Every address that the crawl needs and has not fetched well, with its attempts and the reason.

    Needed are all listing pages seen or linked as the next page, the work
    page of every listed work, and the full text that each work page's latest
    good copy links. An empty listing counts as done: it ends a crawl.
    """
    ok = classified.where(F.col("page_class") == "ok")
    listings = ok.where(F.col("kind") == "listing")
    next_pages = listings.select(F.lit("listing").alias("kind"), absolute_link(F.col("next_href"), F.col("url")).alias("url"))
    numbers = listings.select("url", F.explode("entries.link").alias("link")).select("url", work_number(F.col("link")).alias("n"))
    work_link = F.concat(F.lit("/works/"), F.col("n").cast("string"))
    work_pages = numbers.select(F.lit("work").alias("kind"), absolute_link(work_link, F.col("url")).alias("url"))
    newest = ok.where(F.col("kind") == "work").groupBy("url").agg(F.max_by(F.struct("full_link"), F.struct(*ORDER)).alias("p"))
    full_pages = newest.select(F.lit("full").alias("kind"), absolute_link(F.col("p.full_link"), F.col("url")).alias("url"))
    fetched = classified.groupBy("kind", "url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max_by("page_class", F.struct(*ORDER)).alias("last_class"),
        F.max(F.col("page_class").isin("ok", "empty")).alias("done"),
    )
    seen_listings = fetched.where(F.col("kind") == "listing").select("kind", "url")
    needed = next_pages.unionByName(work_pages).unionByName(full_pages).unionByName(seen_listings)
    open_ = needed.where(F.col("url").isNotNull()).distinct().join(fetched, ["kind", "url"], "left").where(~F.coalesce("done", F.lit(False)))
    return open_.select(
        "kind",
        "url",
        F.coalesce("last_class", F.lit("never_fetched")).alias("reason"),
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        "last_fetched_at",
    )
