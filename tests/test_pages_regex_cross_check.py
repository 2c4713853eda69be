"""Listing extraction on the stored pages, cross-checked with an independent regular-expression reading."""

from __future__ import annotations

import html
import re

import pytest

from storymetrics.operators import crawl as C
from storymetrics.plans import crawl as P

ITEM = re.compile(r'<li id="work_\d+" class="work[ "].*?</dl>\s*</li>', re.S)


def regex_entries(page_html):
    out = []
    for block in ITEM.findall(page_html):
        link = re.search(r'<h4 class="heading">\s*<a href="([^"]+)">(.*?)</a>', block, re.S)
        hits = re.search(r'<dd class="hits">(.*?)</dd>', block, re.S)
        words = re.search(r'<dd class="words">(.*?)</dd>', block, re.S)
        hits_n = int(re.sub(r"<[^>]*>|,", "", hits.group(1)).strip()) if hits else None
        words_n = int(re.sub(r"<[^>]*>|,", "", words.group(1)).strip()) if words else None
        out.append((link.group(1), html.unescape(link.group(2)).strip(), hits_n, words_n))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_listing_entries_agree_with_regex(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    classified = P.classified_pages(spark, data_dir)
    ok = {r.page_id for r in classified.where("kind = 'listing' AND page_class = 'ok'").select("page_id").collect()}
    pages = spark.read.parquet(f"{data_dir}/archive_pages.parquet").where("kind = 'listing'").collect()
    expected = {}
    for p in pages:
        if p.page_id in ok:
            for i, e in enumerate(regex_entries(p.html)):
                expected[(p.page_id, i)] = e
    got = {(r.page_id, r.position): (r.link, r.title, r.hits, r.words) for r in C.listing_entries(classified).collect()}
    assert got == expected
