"""Page extraction and crawl assembly on hand-written pages (made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storymetrics.operators import crawl as C
from storymetrics.schema import ARCHIVE_PAGES
from storymetrics.sources.html_pages import parse_page, parse_pages
from storymetrics.streaming.page_state import PageState, page_id_batches

BASE = "https://archive.example.org"


def listing_item(n, title, author=True, hits="1,234", kudos="12", chapters='<a href="#">1</a>/1', words="2,000"):
    author_html = f'by <a rel="author" href="/users/u{n}">writer{n}</a>' if author else "by Anonymous"
    hits_html = f'<dt class="hits">Hits:</dt><dd class="hits">{hits}</dd>' if hits is not None else ""
    kudos_html = f'<dd class="kudos"><a href="#">{kudos}</a></dd>' if kudos is not None else ""
    return f"""<li id="work_{n}" class="work blurb group" role="article">
<div class="header module"><h4 class="heading"><a href="/works/{n}">{title}</a> {author_html}</h4>
<ul class="required-tags"><li><span class="rating"><span class="text">Mature</span></span></li>
<li><span class="warnings"><span class="text">Major Character Death, Underage</span></span></li></ul>
<p class="datetime">09 Mar 2023</p></div>
<ul class="tags commas"><li><a class="tag">Angst</a></li><li><a class="tag">Tom &amp; Jerry</a></li></ul>
<blockquote class="userstuff summary"><p>A <b>short</b> summary.</p></blockquote>
<dl class="stats"><dd class="language">English</dd><dd class="words">{words}</dd><dd class="chapters">{chapters}</dd>
{kudos_html}{hits_html}</dl></li>"""


LISTING = f"""<html><body><h2 class="heading">1 - 20 of 1,234 Works in <a>Show</a></h2><ol class="work index">
{listing_item(101, "Baby Steps", author=False, kudos=None)}
{listing_item(102, "No Hits Here", hits=None)}
{listing_item(103, "Lullaby", chapters='<a href="#">2</a>/?')}
</ol><ol class="pagination"><li class="next"><a rel="next" href="/tags/Show/works?page=2">Next</a></li></ol></body></html>"""

WORK_101 = """<html><body><dl class="work meta">
<dd class="fandom tags"><ul class="commas"><li><a class="tag">Show</a></li></ul></dd>
<dd class="category tags"><ul class="commas"><li><a class="tag">F/M</a></li><li><a class="tag">Gen</a></li></ul></dd>
<dd class="freeform tags"><ul class="commas"><li><a class="tag">Fluff</a></li></ul></dd>
</dl><div id="chapters"><div class="userstuff module" role="article"><div><p>Nested <b>unclosed</p>
<p>second</p></div>
<p>third &amp; last</p></div></div></body></html>"""

WORK_103 = """<html><body><dl class="work meta"><dd class="relationship tags"><ul class="commas"><li><a>A/B</a></li></ul></dd></dl>
<ul class="work navigation"><li class="chapter entire"><a href="/works/103?view_full_work=true">Entire Work</a></li></ul>
<div class="userstuff module"><p>chapter one only</p></div></body></html>"""

FULL_103 = """<html><body><div id="chapters" role="article"><div class="userstuff"><p>chapter one</p></div>
<div class="userstuff"><p>chapter two</p></div></div></body></html>"""

RETRY = "<html><body><pre>Retry later</pre></body></html>"


def ts(day):
    return dt.datetime(2026, 11, day, tzinfo=dt.timezone.utc)


PAGES = [
    (1, "show", f"{BASE}/tags/Show/works?page=1", "listing", 200, ts(1), LISTING),
    (2, "show", f"{BASE}/works/101", "work", 200, ts(2), WORK_101),
    (3, "show", f"{BASE}/works/103", "work", 200, ts(2), WORK_103),
    (4, "show", f"{BASE}/works/103?view_full_work=true", "full", 200, ts(2), FULL_103),
    (5, "show", f"{BASE}/works/104", "work", 429, ts(2), RETRY),
    (6, "show", f"{BASE}/tags/Show/works?page=9", "listing", 503, ts(3), "<html><body>busy</body></html>"),
    (7, "show", f"{BASE}/tags/Show/works?page=8", "listing", 200, ts(3), "<html><body><p>nothing</p></body></html>"),
]


@pytest.fixture(scope="module")
def classified(spark):
    pages = spark.createDataFrame(PAGES, ARCHIVE_PAGES)
    return C.classify(parse_pages(pages)).cache()


def test_page_classes(classified):
    got = {r.page_id: r.page_class for r in classified.select("page_id", "page_class").collect()}
    assert got == {1: "ok", 2: "ok", 3: "ok", 4: "ok", 5: "rate_limited", 6: "http_error", 7: "empty"}


def test_listing_fields(classified):
    entries = {r.work_id: r for r in C.listing_entries(classified).collect()}
    assert set(entries) == {101, 102, 103}
    baby = entries[101]
    assert (baby.title, baby.author, baby.kudos, baby.hits, baby.words) == ("Baby Steps", "Anonymous", 0, 1234, 2000)
    assert baby.warnings == ["Major Character Death", "Underage"]
    assert baby.tags == ["Angst", "Tom & Jerry"]
    assert baby.summary == "A short summary."
    assert baby.date_published == dt.date(2023, 3, 9)
    assert entries[102].hits is None
    assert (entries[103].title, entries[103].current_chapter, entries[103].total_chapters) == ("Lullaby", 2, None)
    links = C.page_links(classified).collect()
    assert [(r.page, r.next_page, r.is_last) for r in links] == [(1, 2, False)]
    totals = {r.page_id: r.total for r in classified.where("kind = 'listing'").select("page_id", "total").collect()}
    assert totals == {1: 1234, 6: 0, 7: 0}


def test_bodies_survive_bad_markup(classified):
    text = {r.work_id: r for r in C.story_text(classified).collect() if r.kind == "work"}
    assert " ".join(text[101].body.split()) == "Nested unclosed second third & last"
    assert text[103].full_link == "/works/103?view_full_work=true"


def test_assembly_writes_and_rejects(classified):
    assembled = {r.work_id: r for r in C.assemble_works(classified).collect()}
    assert assembled[101].error is None
    assert assembled[101].categories == ["F/M", "Gen"] and assembled[101].characters is None
    assert assembled[102].error == "missing_hits"
    assert assembled[103].error is None
    assert " ".join(assembled[103].story_body.split()) == "chapter one chapter two"
    summary = C.ingest_summary(C.assemble_works(classified)).first()
    assert (summary.listed, summary.written, summary.skipped) == (3, 2, 1)


def test_rate_limited_work_page_is_rejected(spark):
    listing = LISTING.replace("/works/103", "/works/104")
    pages = spark.createDataFrame([PAGES[0][:6] + (listing,), PAGES[4]], ARCHIVE_PAGES)
    assembled = {r.work_id: r.error for r in C.assemble_works(C.classify(parse_pages(pages))).collect()}
    assert assembled[104] == "rate_limited"
    assert assembled[101] == "no_work_page"


def test_parser_never_raises_on_junk():
    out = parse_page(1, "listing", "<<<>>></div></b><li class='work'><h4 class='heading'>")
    assert out["parse_error"] is None and out["work_items"] == 1


def test_incremental_merge_is_order_free(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, ARCHIVE_PAGES)
    full = sorted(map(tuple, C.written_works(C.assemble_works(C.classify(parse_pages(pages)))).collect()), key=repr)
    state = PageState(spark, str(tmp_path / "state"))
    batches = page_id_batches(pages, [3, 5])
    for batch_id, batch in reversed(list(enumerate(batches))):
        state.apply(batch, batch_id)
    state.apply(batches[0], 0)
    merged = sorted(map(tuple, state.works().select(*C.WORK_COLUMNS).collect()), key=repr)
    assert merged == full


def test_named_listing_projections(classified):
    raw = C.explode_listings(classified).collect()
    assert sorted(r.position for r in raw) == [0, 1, 2]
    entries = C.listing_entries(classified)
    meta = {r.work_id: r for r in C.listing_metadata(entries).collect()}
    counters = {r.position: r for r in C.listing_counters(entries).collect()}
    tags = {r.position: r for r in C.listing_tags(entries).collect()}
    assert meta[101].author == "Anonymous" and meta[103].title == "Lullaby"
    assert counters[0].kudos == 0 and counters[1].hits is None
    assert tags[0].rating == "Mature" and tags[0].tags == ["Angst", "Tom & Jerry"]


def test_markup_that_no_parser_knows_loses_nothing():
    # Made-up damage: an unknown marked section in front of otherwise good pages.
    for kind, page in (("listing", LISTING), ("work", WORK_101)):
        whole, damaged = parse_page(1, kind, page), parse_page(1, kind, f"<![foo[x]]>{page}")
        assert damaged["parse_error"] is None
        assert damaged == whole


def test_endless_references_lose_no_work(spark):
    # A made-up reference with more digits than Python reads as a number.
    odd = LISTING.replace("Baby Steps", "Baby &#" + "1" * 5000 + "; Steps &#0000065;")
    entries = parse_page(1, "listing", odd)["entries"]
    assert [e["title"] for e in entries] == ["Baby � Steps A", "No Hits Here", "Lullaby"]


def test_unreadable_work_pages_are_rejected(classified):
    broken = F.when(F.col("page_id") == 2, F.lit("made-up error")).alias("parse_error")
    assembled = C.assemble_works(classified.select(*[c for c in classified.columns if c != "parse_error"], broken))
    assert {r.work_id: r.error for r in assembled.collect()} == {101: "parse_error", 102: "missing_hits", 103: None}
