"""Exact copies against a dictionary, and the trie against a plain dict under forced spilling."""

from __future__ import annotations

import hashlib
import random

from storymetrics.llm.exact_dedup import drop_exact_copies, mark_exact_copies
from storymetrics.llm.patricia import PatriciaTrie

SCHEMA = "doc_id long, text string, lang string, kept string"

# Made-up rows: copies in other letter case, repeated rows, rows without an id, missing and very long texts.
ROWS = [
    (1, "Alpha beta", "en", "x"),
    (7, "alpha BETA", "en", "y"),
    (3, "alpha bet", "en", None),
    (4, None, None, None),
    (5, "", "de", "z"),
    (6, "É", "fr", "a"),
    (8, "é", "fr", "a"),
    (9, "long " * 40_000, "en", "b"),
    (9, "long " * 40_000, "en", "b"),
    (2, "LONG " * 40_000, "en", "c"),
    (None, "nameless", "en", "d"),
    (None, "nameless", "en", "e"),
    (11, "named", "en", "f"),
    (None, "named", "en", "g"),
]


def low(text):
    return (text or "").encode().lower()


def test_marks_match_a_dictionary(spark):
    got = mark_exact_copies(spark.createDataFrame(ROWS, SCHEMA).drop("kept"), keep="largest").collect()
    assert len(got) == len(ROWS)
    groups = {}
    for doc_id, text, *_ in ROWS:
        groups.setdefault(low(text), []).append(doc_id)
    for row in got:
        ids = groups[low(row.text)]
        best = max((i for i in ids if i is not None), default=None)
        assert (row.keep_id, row.group_size, row.kept) == (best, len(ids), row.doc_id == best)
        assert row.text_sha256 == hashlib.sha256(low(row.text)).hexdigest()


def test_dropping_leaves_one_row_of_each_text_with_its_columns(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns
    rows = left.collect()
    assert sorted(low(r.text) for r in rows) == sorted({low(t) for _, t, *_ in ROWS})
    assert {r.doc_id for r in rows} == {7, 3, 5, 6, 8, 9, None, 11}


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mark_exact_copies(empty.drop("kept")).count() == 0
    assert drop_exact_copies(empty).count() == 0


def test_trie_matches_a_dict_when_subtrees_spill():
    rng = random.Random(3)
    keys = [bytes(rng.choices(b"ab", k=rng.randrange(0, 12))) * rng.randrange(1, 4) for _ in range(4000)]
    expected = {}
    for k in keys:
        expected[k] = expected.get(k, 0) + 1
    for budget in (1 << 30, 20_000, 300):
        trie = PatriciaTrie(lambda a, b: a + b, budget)
        for k in keys:
            trie.insert(k, 1)
        assert bool(trie.spilled) == (budget < 1 << 30)
        found = list(trie.items())
        assert dict(found) == expected
        assert len(found) == len(expected)
