"""Links and classes against comparing every pair."""

from __future__ import annotations

import random

from storymetrics.llm.components import components
from storymetrics.llm.near_duplicates import choose_bands, drop_near_duplicates, grams, near_duplicates, words_of


def made_up_documents():
    """Invented texts: bases, near copies at all distances, exact copies, short, missing and repeated rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randrange(2, 7)))
    rows = []
    for base in range(12):
        words = [word() for _ in range(rng.choice((8, 60, 150)))]
        for _ in range(25 if base == 0 else 6):
            copy = list(words)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = word()
            rows.append((len(rows), " ".join(copy)))
    rows += [(rows[3][0], rows[3][1]), (900, rows[3][1].upper()), (901, None), (902, ""), (903, "One two"), (904, "one  TWO"), (None, rows[0][1]), (905, "x " * 30_000)]
    return rows


def test_links_and_classes_match_all_pairs(spark):
    rows = made_up_documents()
    texts = {" ".join(w.decode() for w in words_of((t or "").encode())) for _, t in rows}
    sets = {t: grams(t.encode().split(), 5) for t in texts}
    links = {t: {u for u in texts if u != t and len(sets[t] & sets[u]) >= 0.8 * len(sets[t] | sets[u]) > 0} for t in texts}
    assert sum(map(len, links.values())) > 100
    for sizes in ({}, {"block_members": 7}):
        got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), **sizes).collect()
        assert len(got) == len(rows)
        classes = {}
        for r in got:
            key = " ".join(w.decode() for w in words_of((r.text or "").encode()))
            assert r.n_links == len(links[key])
            classes.setdefault(key, set()).add(r.class_id)
        for key, found in classes.items():
            reached, todo = {key}, [key]
            while todo:
                new = links[todo.pop()] - reached
                reached |= new
                todo += new
            ids = [i for i, t in rows if i is not None and " ".join((t or "").lower().split()) in reached]
            assert found == {min(ids)}
        assert sum(r.kept for r in got) == len({r.class_id for r in got})


def test_dropping_keeps_columns_with_any_name(spark):
    rows = [(1, "a b c d e f g", "x"), (2, "a b c d e f g", "y"), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id string")
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 3]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_bands_reach_the_recall():
    bands, rows = choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100)}
