"""SimHash fingerprints and their groups against plain Python."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from storymetrics.llm.simhash import allot_thresholds, connect, fingerprints, near_links, signed, simhash_groups


def plain_fingerprint(text, n=3):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [words[i : i + n] for i in range(max(len(words) - n + 1, 1))] if words else []
    hashes = [xxhash.xxh64(" ".join(r).encode(), seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance=3):
    group = dict.fromkeys(prints)
    for start in prints:
        todo = [start] if group[start] is None else []
        while todo:
            at = todo.pop()
            if group[at] is None:
                group[at] = start
                todo += [p for p in prints if (p ^ at).bit_count() <= distance]
    return group


def test_groups_of_texts(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["É", "ß\xa0x", "UPPER"]
    texts = [" ".join(draw.choices(words, k=draw.choice([0, 1, 2, 3, 4, 60, 400]))) for _ in range(80)]
    texts += [t + " end" for t in texts if len(t) > 1000] + [None, "", " \n", "A b", "a\tB", "long text " * 60_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    got = {r.doc_id: r for r in simhash_groups(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [int(got[i].fingerprint, 16) for i in range(len(texts))] == prints
    assert all(len(r.fingerprint) == 16 for r in got.values())
    first = {}
    group = plain_groups(sorted(set(prints)))
    for i, p in enumerate(prints):
        first.setdefault(group[p], i)
    assert [got[i].component_id for i in range(len(texts))] == [first[group[p]] for p in prints]
    assert simhash_groups(docs.limit(0)).count() == 0


def test_no_link_is_lost(spark):
    draw = random.Random(6)
    centres = [draw.getrandbits(64) for _ in range(150)]
    # The groups hang together by chains, and a third of the values lie around one centre.
    near = centres + centres[:1] * 75
    values = {c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 4))) for c in near for _ in range(4)}
    prints = spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")
    for distance, block in ((3, 2048), (3, 64), (1, 100), (0, 10)):
        found = near_links(prints, distance, block).collect()
        pairs = [(r.a % 2**64, r.b % 2**64) for r in found]
        assert all((a ^ b).bit_count() <= distance for a, b in pairs)
        joined = {v: {v} for v in values}
        for a, b in pairs:
            if joined[a] is not joined[b]:
                joined[a] |= joined[b]
                joined.update(dict.fromkeys(joined[b], joined[a]))
        assert {v: min(g) for v, g in joined.items()} == plain_groups(sorted(values), distance)


def test_thresholds_cover_the_distance():
    cost, chosen = allot_thresholds([[5.0, 6.0, 90.0, 99.0], [50.0, 80.0, 90.0, 99.0], [1.0, 30.0, 90.0, 99.0]], 3)
    assert (cost, chosen) == (36.0, [1, -1, 1])
    assert sum(chosen) == 3 - 3 + 1


def test_a_large_bucket_needs_few_links():
    values = np.array(sorted({1 << a | 1 << b for a in range(60) for b in range(60)}))
    a, b = connect(np.zeros(len(values), int), values, np.zeros(len(values), bool), 4)
    assert len(values) - 1 <= len(a) < 4 * len(values)
    assert len(fingerprints([None, b"a"], 3)) == 2
