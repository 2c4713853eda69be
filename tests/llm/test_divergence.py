"""Divergence of sources against a count of every term in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from storymetrics.llm import divergence
from storymetrics.llm.divergence import source_divergence


def plain_divergence(rows, min_docs, top):
    docs, uses, counts = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        docs[lang].update(set(terms))
        uses[lang][source] += 0
        counts[lang, source].update(terms)
    out = set()
    for lang, sources in uses.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum((own[s][t] - own[o][t]) ** 2 // (own[s][t] + own[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(-((p - whole[t]) ** 2 // (p + whole[t])), t) for t, p in own[s].items() if counts[lang, s][t] and p > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


def test_matches_counting(spark):
    draw = random.Random(3)
    words = ["The", "the", "É", "é", "ß1x", "a-b", "KelvinK", "x" * 300] + [f"{a}{b}" for a in "abcdefgh" for b in "ijklmn"]
    rows = []
    for i in range(150):
        lang = ["en", "en", "en", "de", None, "x\0 y/+é%2F"][i % 6]
        own = words[i % 5 * 3 :] if i % 7 else []
        rows.append((" ".join(draw.choices(own, k=draw.randrange(60))) if own else None, lang, draw.choice(["a", "b", "É", None, "z"])))
    rows += [("the " * 50_000, "en", "b"), ("", "en", "silent"), ("rare words only", "fr", "a"), ("more", "fr", "b")]
    docs = spark.createDataFrame([(*r, i % 3) for i, r in enumerate(rows)], "text string, lang string, source string, rank int")
    for min_docs, top in ((3, 10), (12, 2)):
        got = [tuple(r) for r in source_divergence(docs, min_docs, top).collect()]
        assert len(got) == len(set(got))
        assert set(got) == plain_divergence(rows, min_docs, top)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert source_divergence(docs).count() == 0


def test_short_documents_share_a_vector(spark, monkeypatch):
    rows = [(f"the {'ab'[i % 2]} word {'x' * (i % 4 + 1)}", "en", "st"[i % 3 % 2]) for i in range(60)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").coalesce(1)
    assert divergence.count_vectors(docs, 2)[0].count() == 2
    # The same sums when rows are passed on early.
    for limit in ("HELD_TERMS", "HELD_BYTES", "ROW_BYTES"):
        monkeypatch.setattr(divergence, limit, 40)
    assert divergence.count_vectors(docs, 2)[0].count() > 2
    assert {tuple(r) for r in source_divergence(docs, 2, 3).collect()} == plain_divergence(rows, 2, 3)
