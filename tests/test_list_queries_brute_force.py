"""Tag, flag, crossover and word queries against plain-Python computations over the typed rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from storymetrics.operators.text import stop_words
from storymetrics.plans import analysis as P
from storymetrics.plans import text as X

from helpers import canon_rows

WARNINGS = [
    "No Archive Warnings Apply", "Choose Not To Use Archive Warnings", "Graphic Depictions Of Violence",
    "Major Character Death", "Rape/Non-Con", "Underage",
]
CATEGORIES = ["F/F", "F/M", "M/M", "Gen", "Multi", "Other"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    data_dir = f"{data_root}/{request.param}"
    works = [r.asDict() for r in P.load_works(spark, data_dir).collect()]
    homes = {r.corpus: r.home_fandom for r in spark.read.parquet(f"{data_dir}/search_tags.parquet").collect()}
    return data_dir, works, homes


def rel(tags):
    return None if tags is None else [t.replace(" & ", "/") for t in tags]


def test_tag_frequency(spark, case):
    data_dir, works, _ = case
    counts = Counter()
    for w in works:
        for kind, tags in (("other_tags", w["other_tags"]), ("warnings", w["warnings"]), ("relationships", rel(w["relationships"]))):
            for t in tags or []:
                if t:
                    counts[(w["corpus"], kind, t)] += 1
    got = {(r.corpus, r.kind, r.tag): r.n for r in P.tag_frequency(spark, data_dir).collect()}
    assert got == dict(counts)


def contrast(works, tags_of, wanted):
    out = {}
    by_corpus = defaultdict(list)
    for w in works:
        by_corpus[w["corpus"]].append(w)
    for corpus, tags in wanted.items():
        for tag in tags:
            for side in (True, False):
                rows = [w for w in by_corpus[corpus] if (tag in (tags_of(w) or [])) == side]
                if rows:
                    hits = [w["hits"] for w in rows if w["hits"] is not None]
                    out[(corpus, tag, side)] = (len(rows), round(sum(hits) / len(hits), 6) if hits else None)
    return out


def as_contrast(df):
    return {(r.corpus, r.tag, r.contains): (r.works, None if r.hits_per_work is None else round(r.hits_per_work, 6)) for r in df.collect()}


def test_warning_and_category_contrasts(spark, case):
    data_dir, works, _ = case
    corpora = {w["corpus"] for w in works}
    assert as_contrast(P.warning_contrast(spark, data_dir)) == contrast(works, lambda w: w["warnings"], {c: WARNINGS for c in corpora})
    assert as_contrast(P.category_contrast(spark, data_dir)) == contrast(works, lambda w: w["categories"], {c: CATEGORIES for c in corpora})


def test_relationship_contrast(spark, case):
    data_dir, works, _ = case
    freq = defaultdict(Counter)
    for w in works:
        for t in rel(w["relationships"]) or []:
            if t:
                freq[w["corpus"]][t] += 1
    top = {c: [t for t, _ in sorted(f.items(), key=lambda kv: (-kv[1], kv[0]))[:4]] for c, f in freq.items()}
    expected = contrast(works, lambda w: rel(w["relationships"]), top)
    assert as_contrast(P.relationship_contrast(spark, data_dir)) == expected


def test_crossover_and_flags(spark, case):
    data_dir, works, homes = case
    crossover = {w["x"]: w["fandoms"] != [homes.get(w["corpus"])] for w in works}
    flags = {r.x: r for r in P.work_flags(spark, data_dir).collect()}
    for w in works:
        f = flags[w["x"]]
        assert f.crossover == crossover[w["x"]]
        assert f.warn_death == ("Major Character Death" in (w["warnings"] or []))
        assert f.cat_gen == ("Gen" in (w["categories"] or []))
    groups = defaultdict(list)
    for w in works:
        groups[(w["corpus"], crossover[w["x"]])].append(w)
    expected = []
    for (corpus, flag), rows in groups.items():
        hits = [w["hits"] for w in rows if w["hits"] is not None]
        rates = [100.0 * w["kudos"] / w["hits"] for w in rows if w["hits"] and w["kudos"] is not None]
        expected.append((corpus, flag, len(rows), sum(hits) / len(hits) if hits else None, sum(rates) / len(rates) if rates else None))
    assert canon_rows(P.crossover_popularity(spark, data_dir).collect()) == canon_rows(expected)


def python_tokens(body, stops):
    letters = re.sub(r"[^A-Za-z \t\r\n\f\v]", "", body).lower()
    return [t for t in re.split(r"[ \t\r\n\f\v]+", letters) if t and t not in stops]


def test_tokens_and_top_words(spark, case):
    data_dir, works, homes = case
    stops = set(stop_words())
    got = {r.x: r.tokens for r in X.clean_tokens(spark, data_dir).collect()}
    expected = {w["x"]: python_tokens(w["story_body"], stops) for w in works if w["story_body"] is not None}
    assert got == expected
    counts = defaultdict(Counter)
    for w in works:
        if w["story_body"] is not None and w["fandoms"] == [homes.get(w["corpus"])]:
            counts[w["corpus"]].update(expected[w["x"]])
    top = [
        (c, i + 1, word, n)
        for c, f in counts.items()
        for i, (word, n) in enumerate(sorted(f.items(), key=lambda kv: (-kv[1], kv[0]))[:10])
    ]
    assert canon_rows(X.fandom_top_words(spark, data_dir).collect()) == canon_rows(top)
