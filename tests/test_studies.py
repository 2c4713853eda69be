"""The sections of the studies against plain Python over the typed works."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from storymetrics.plans import studies
from storymetrics.plans.analysis import load_works
from storymetrics.sources.tables import read_search_tags


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def works(spark, small_dir):
    return load_works(spark, small_dir).drop("story_body").collect()


def sections(study):
    found = defaultdict(dict)
    for r in study.collect():
        assert (r.key, r.metric) not in found[r.section]
        found[r.section][r.key, r.metric] = r.value
    return found


def mean(values):
    known = [v for v in values if v is not None]
    return sum(known) / len(known) if known else None


def popularity(rows, key):
    """Works, mean hits and mean kudos rate for each value of ``key``, as a study lists them."""
    groups, out = defaultdict(list), {}
    for r in rows:
        groups[key(r) or ""].append(r)
    for k, own in groups.items():
        out[k, "works"] = len(own)
        out[k, "mean_hits"] = mean([r.hits for r in own])
        out[k, "mean_kudos_per_100_hits"] = mean([100 * r.kudos / r.hits if r.hits and r.kudos is not None else None for r in own])
    return out


def top_authors(rows):
    """The first tenth of all authors by hits for each work, with those hits."""
    hits, n = Counter(), Counter()
    for r in rows:
        hits[r.author] += r.hits or 0
        n[r.author] += 1
    ordered = sorted(n, key=lambda a: (-hits[a] / n[a], a is None, a or ""))
    return {a: hits[a] / n[a] for a in ordered[: (len(n) * 10 + 99) // 100]}


def rating_mix(rows, group):
    n = Counter(r.rating or "" for r in rows)
    return {(f"{group}|{k}", m): v for k, c in n.items() for m, v in (("works", c), ("share", c / len(rows)))}


def test_niche_study(spark, small_dir, works):
    shows = Counter(r.corpus for r in works)
    show = min(shows, key=lambda s: (-shows[s], s))
    own = [r for r in works if r.corpus == show]
    home = {r.corpus: r.home_fandom for r in read_search_tags(spark, small_dir).collect()}[show]
    study = studies.niche_tag_study(spark, small_dir)
    assert [r.corpus for r in study.select("corpus").distinct().collect()] == [show]
    got = sections(study)

    def band(r):
        return None if r.words is None else ["under 1k", "1k-5k", "5k-20k", "20k and over"][(r.words >= 1000) + (r.words >= 5000) + (r.words >= 20_000)]

    assert got["rating"] == pytest.approx(popularity(own, lambda r: r.rating))
    assert got["crossover"] == pytest.approx(popularity(own, lambda r: "false" if r.fandoms == [home] else "true"))
    assert got["length"] == pytest.approx(popularity(own, band))
    liked = defaultdict(list)
    for r in own:
        if (r.kudos or 0) > 0:
            liked[r.rating or ""].append(r.kudos)
    assert got["kudos_by_rating"] == pytest.approx({(k, m): v for k, values in liked.items() for m, v in (("works", len(values)), ("mean_kudos", mean(values)))})
    languages = popularity(own, lambda r: r.language)
    means = {k: v for (k, m), v in got["language"].items() if m == "mean_hits"}
    assert means == pytest.approx({k: v for (k, m), v in languages.items() if m == "mean_hits"})
    ranks = sorted(means, key=lambda k: (means[k] is None, means[k] or 0, k == "", k))
    assert [got["language"][k, "rank"] for k in ranks] == list(range(1, len(ranks) + 1))
    first = sorted((r for r in own if r.hits is not None), key=lambda r: (-r.hits, r.work_id is None, r.work_id or 0, r.x))[:100]
    top = {k: v for k, v in got["top_works_rating_mix"].items() if not k[0].startswith("all|")}
    (label,) = {k.split("|")[0] for k, _ in top}
    assert top == pytest.approx(rating_mix(first, label))


def test_cohort_study(spark, small_dir, works):
    got = sections(studies.author_cohort_study(spark, small_dir))
    top = top_authors(works)
    assert got["rating_mix"] == pytest.approx({**rating_mix(works, "all"), **rating_mix([r for r in works if r.author in top], "top")})
    assert got["means"]["", "top_hits_per_work"] == pytest.approx(mean(top.values()))
    assert got["means"]["", "all_words_per_work"] == pytest.approx(mean([r.words for r in works]))
    # The density of all authors lies almost wholly within the plotted range.
    heights = [v for (k, m), v in got["words_density"].items() if m == "density" and k.startswith("all|")]
    assert len(heights) == 512 and 0.8 < sum(heights) * 50_000 / 511 < 1.01
    n = Counter(r.author for r in works)
    chosen = sorted((a for a in top), key=lambda a: (-n[a], a is None, a or ""))[:5]
    assert {k.split("|")[0] for k, _ in got["trends"]} == {a for a in chosen if n[a] > 1}
