"""Term counts of works against plain counting."""

from __future__ import annotations

from collections import Counter

from storymetrics.operators.text import term_document_counts

# Made-up bodies.
BODIES = ["The cat, the CAT and the dog's 3 dogs", "one", "", None, " \n ", "a an at", "élan Élan 12élan\tzoo zoo", "same same same", "end zoo " * 500]


def test_each_work_is_counted_in_its_own_row(spark):
    works = spark.createDataFrame([(i, "ab"[i % 2], b) for i, b in enumerate(BODIES)], "x long, corpus string, story_body string")
    counts = term_document_counts(works)
    expected = {
        (0, "a", "the", 3), (0, "a", "cat", 2), (0, "a", "and", 1), (0, "a", "dogs", 2), (1, "b", "one", 1),
        (6, "a", "élan", 3), (6, "a", "zoo", 2), (7, "b", "same", 3), (8, "a", "end", 500), (8, "a", "zoo", 500),
    }
    got = [tuple(r) for r in counts.collect()]
    assert len(got) == len(expected) and set(got) == expected
    # Grouping would hold the terms of all works of a task at once.
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan

    totals = Counter()
    for _, corpus, term, n in expected:
        totals[corpus, term] += n
    assert {(r.corpus, r.term): r.n for r in term_document_counts(works, keep=("corpus",)).collect()} == totals
