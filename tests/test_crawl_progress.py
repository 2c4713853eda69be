"""Growth of hits and the crawl backlog on pages made up for the test."""

from __future__ import annotations

from datetime import datetime


from storymetrics import schema
from storymetrics.operators import crawl as C
from storymetrics.sources.html_pages import parse_pages

SITE = "https://archive.test"
NOON, LATER, LAST = datetime(2026, 11, 1, 12), datetime(2026, 11, 2), datetime(2026, 11, 3)


def listing(works, next_href=None):
    items = "".join(
        f'<li class="work"><h4 class="heading"><a href="/works/{n}">T</a></h4><dl class="stats">'
        + (f'<dd class="hits">{hits}</dd>' if hits is not None else "")
        + f'<dd class="kudos">{kudos}</dd><dd class="words">9</dd></dl></li>'
        for n, hits, kudos in works
    )
    more = f'<li class="next"><a href="{next_href}">Next</a></li>' if next_href else ""
    return f'<h2 class="heading">1 - 2 of {len(works)} Works in T</h2><ol>{items}</ol>{more}'


def classified(spark, rows):
    pages = [(i, "show", url, kind, status, at, html) for i, (url, kind, status, at, html) in enumerate(rows)]
    return C.classify(parse_pages(spark.createDataFrame(pages, schema.ARCHIVE_PAGES)))


def test_growth_between_first_and_latest_sighting(spark):
    first = f"{SITE}/tags/t/works?page=1"
    pages = classified(
        spark,
        [
            (first, "listing", 200, LAST, listing([(1, "1,130", 5), (2, 8, 1), (3, 4, 4)])),
            (first, "listing", 200, NOON, listing([(1, "1,100", 7), (2, None, 1)])),
            (first, "listing", 200, LATER, listing([(1, "9", 7)])),
        ],
    )
    (r,) = C.listing_growth(C.listing_entries(pages)).collect()
    assert (r.work_id, r.hits_first, r.hits_last, r.hits_gained, r.kudos_gained, r.hits_per_day) == (1, 1100, 1130, 30, -2, 20.0)
    assert (r.first_seen, r.last_seen) == (NOON, LAST)


def test_backlog_lists_what_is_not_fetched_well(spark):
    first, second = f"{SITE}/tags/t/works?page=1", f"{SITE}/tags/t/works?page=2"
    full = "/works/1?view_full_work=true"
    work = f'<div class="userstuff">b</div><li class="chapter entire"><a href="{full}">Entire</a></li>'
    pages = classified(
        spark,
        [
            (first, "listing", 200, NOON, listing([(1, 5, 1), (2, 5, 1), (3, 5, 1)], "/tags/t/works?page=2")),
            (second, "listing", 503, NOON, ""),
            (second, "listing", 503, LATER, ""),
            (f"{SITE}/works/1", "work", 200, NOON, work),
            (f"{SITE}/works/1", "work", 404, LATER, ""),
            (f"{SITE}/works/2", "work", 200, NOON, "<pre>Retry later</pre>"),
            (f"{SITE}/tags/t/works?page=3", "listing", 200, NOON, '<h2 class="heading">0 Works in T</h2>'),
        ],
    )
    got = {(r.kind, r.url): (r.reason, r.attempts, r.last_fetched_at) for r in C.crawl_backlog(pages).collect()}
    assert got == {
        ("listing", second): ("http_error", 2, LATER),
        ("work", f"{SITE}/works/2"): ("rate_limited", 1, NOON),
        ("work", f"{SITE}/works/3"): ("never_fetched", 0, None),
        ("full", SITE + full): ("never_fetched", 0, None),
    }
