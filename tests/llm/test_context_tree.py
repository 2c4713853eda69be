"""The context tree against a plain recursion, and the unigram part against counting."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from storymetrics.llm.context_tree import gram_logs, score_documents


def plain_tree(texts, depth):
    """Context-tree weighting written out for one byte at a time, with dictionaries."""
    counts = defaultdict(Counter)
    for t in texts:
        s = bytes(depth) + t + b"\0"
        for p in range(depth, len(s)):
            for k in range(depth + 1):
                counts[s[p - k : p]][s[p]] += 1
    kept = set(counts)
    children = defaultdict(list)
    for c in kept:
        if c:
            children[c[1:]].append(c)

    def split(n, bit, prefix):
        under = [(b, m) for b, m in n.items() if b >> (8 - bit) == prefix]
        ones = sum(m for b, m in under if b >> (7 - bit) & 1)
        return sum(m for _, m in under) - ones, ones

    kt = lambda a, b: math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    def rest(c):
        left = Counter(counts[c])
        for d in children[c]:
            left.subtract(counts[d])
        return left

    def weighted(c, bit, prefix):
        own = kt(*split(counts[c], bit, prefix))
        if not children[c]:
            return own
        below = kt(*split(rest(c), bit, prefix)) + sum(weighted(d, bit, prefix) for d in children[c])
        return np.logaddexp(own, below) - math.log(2)

    def chance(c, history, bit, prefix):
        a, b = split(counts[c], bit, prefix)
        if not children[c]:
            return (b + 0.5) / (a + b + 1)
        stop = math.exp(kt(a, b) - math.log(2) - weighted(c, bit, prefix))
        longer = history[len(history) - len(c) - 1 :]
        if longer in kept:
            deeper = chance(longer, history, bit, prefix)
        else:
            x, y = split(rest(c), bit, prefix)
            deeper = (y + 0.5) / (x + y + 1)
        return stop * (b + 0.5) / (a + b + 1) + (1 - stop) * deeper

    def score(text):
        s, found = bytes(depth) + text + b"\0", 0.0
        for p in range(depth, len(s)):
            for bit in range(8):
                one = chance(b"", s[p - depth : p], bit, s[p] >> (8 - bit))
                found += math.log10(one if s[p] >> (7 - bit) & 1 else 1 - one)
        return found

    return score


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    return [" ".join(rng.choices(["ab", "abba", "caba", "é"], k=rng.randrange(0, 9))).encode() for _ in range(40)]


@pytest.mark.parametrize("depth", [1, 2, 4])
def test_scores_match_the_recursion(spark, texts, depth):
    # Beside the long text, every context of the short ones is rare.
    train = [*texts, b"x" * 300_000]
    expected = plain_tree(train, depth)
    some = [*texts[:6], b"", b"zebra", b"abba " * 6]
    rows = [(-1, t.decode(), True) for t in train] + [(i, t.decode(), False) for i, t in enumerate(some)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, train boolean")
    for common in (0, 20, 100_000):
        got = {r.doc_id: r.score for r in score_documents(docs, depth=depth, common_grams=common).collect()}
        assert [got[i] for i in range(len(some))] == pytest.approx([expected(t) for t in some], rel=1e-6)


def test_next_bytes_share_one_probability(spark):
    rng = random.Random(3)
    contexts = [int.from_bytes(rng.choices(b"abc", k=4)) for _ in range(50)]
    rows = [(c << 8 | b, rng.choice([0, 0, 1, 9]), 1) for c in set(contexts) for b in range(256)]
    for least in (1, 100_000):
        logs = gram_logs(spark.createDataFrame(rows, "gram long, n long, seen long"), 4, least).collect()
        total = Counter()
        for r in logs:
            total[r.gram >> 8] += 10**r.log
        assert len(logs) == len(rows) and list(total.values()) == pytest.approx([1] * len(total))


def test_unigram_part_matches_counting(spark, texts):
    rows = [(i, t.decode().upper() if i % 2 else t.decode(), i % 3 > 0) for i, t in enumerate(texts)] + [(None, None, True), (7, "never seen", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, train boolean")
    tokens = lambda t: [*(t or "").encode().lower().split(), b""]
    seen = Counter(w for _, t, train in rows if train for w in tokens(t))
    n, v = sum(seen.values()), len(seen)
    expected = sorted((len(tokens(t)), sum(w in seen for w in tokens(t)), round(sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in tokens(t)), 6)) for _, t, _ in rows)
    for common in (2, 1000):
        got = score_documents(docs, common=common, depth=3).collect()
        assert sorted((r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == expected
        assert {r.train_tokens for r in got} == {n}
        assert all(r.score < 0 < r.bits_per_byte for r in got)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "alone", False)], "doc_id long, text string, train boolean")
    (row,) = score_documents(docs).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (2, 0, 0, 0.0)
    assert score_documents(docs.limit(0)).count() == 0
