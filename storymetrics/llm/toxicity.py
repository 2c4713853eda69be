"""Toxicity from a weighted lexicon, matched with one Aho-Corasick automaton.

Texts are folded first: accents, look-alike letters and digits written for
letters fall together, so "1d10t" and "idiot" are the same word. The lexicon is
learned from labelled documents: beginnings of words that stand in toxic
documents far more often than in others, each weighted by its log odds, and
exception phrases, in which a listed word also stands in clean documents. The
weights found in a text are summed, divided by a power of its length, and
mapped to a probability by a logistic curve.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from storymetrics.llm.tables import read_corpus, shielded, unshielded

#: Cyrillic and Greek letters, and the Latin letters that they look like.
LOOK_ALIKES = dict(zip("аеорсухіјѕԁһкмтнвгпԛԝαβεικνορτυχ", "aeopcyxijsdhkmthbrnqwabeiknoptux", strict=True))

#: Digits and signs written for letters.
WRITTEN_FOR = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i", "|": "i", "l": "i"}


class Folding(dict):
    """Character codes to folded text for ``str.translate``, filled in as characters are met.

    "1" stands for both i and l, so these two fall together as well. What is
    neither a letter nor written for one becomes a space.
    """

    def __missing__(self, code: int) -> str:
        plain = unicodedata.normalize("NFKD", chr(code)).lower()
        letters = [LOOK_ALIKES.get(c, c) for c in plain if not unicodedata.combining(c)]
        letters = [WRITTEN_FOR.get(c, c if c.isalnum() else " ") for c in letters]
        self[code] = found = "".join(letters)
        return found


FOLDING = Folding()


def fold(text: str) -> str:
    """The folded words of a text, with one space before each and one after the last."""
    return f" {' '.join(text.translate(FOLDING).split())} "


@dataclass(frozen=True)
class Lexicon:
    """Folded terms with weights, exception phrases, and the logistic curve over the normalised sum.

    A term that begins with a space matches at word beginnings only. A match
    inside an exception phrase doesn't count.
    """

    terms: tuple[tuple[str, float], ...]
    exceptions: tuple[str, ...] = ()
    slope: float = 4.0
    offset: float = -3.0
    power: float = 0.5


@lru_cache(maxsize=4)
def automaton(terms: tuple[tuple[str, float], ...], exceptions: tuple[str, ...]):
    import ahocorasick

    found = ahocorasick.Automaton()
    for term, weight in terms:
        found.add_word(term, (len(term), weight))
    for phrase in exceptions:
        found.add_word(phrase, (len(phrase), None))
    found.make_automaton()
    return found


def matches(text: str, lexicon: Lexicon) -> list[tuple[int, int, float]]:
    """Begin, end and weight of the counted matches in a folded text: the heaviest for each begin, none within an exception."""
    if not lexicon.terms and not lexicon.exceptions:
        return []
    best, excused = {}, []
    for last, (size, weight) in automaton(lexicon.terms, lexicon.exceptions).iter(text):
        begin = last + 1 - size
        if weight is None:
            excused.append((begin, last + 1))
        elif begin not in best or weight > best[begin][1]:
            best[begin] = last + 1, weight
    found, at, reach = [], 0, 0
    excused.sort()
    for begin, (end, weight) in sorted(best.items()):
        while at < len(excused) and excused[at][0] <= begin:
            reach = max(reach, excused[at][1])
            at += 1
        if end > reach:
            found.append((begin, end, weight))
    return found


def density(text: str, lexicon: Lexicon) -> float:
    """The summed weights of a raw text over its number of words to the lexicon's power."""
    folded = fold(text)
    return sum(w for *_, w in matches(folded, lexicon)) / max(1, folded.count(" ") - 1) ** lexicon.power


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """The probability that a text is toxic; a null text counts as empty."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: 1 / (1 + math.exp(-max(-30.0, min(30.0, lexicon.offset + lexicon.slope * math.log1p(density(t or "", lexicon))))))).astype(float)

    score.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(score, DoubleType())(F.coalesce(text, F.lit("")))


def learn_lexicon(docs: DataFrame, labels: DataFrame, most: int = 3000, stems: tuple[int, int] = (4, 9), least_share: float = 0.01, power: float = 0.5) -> Lexicon:
    """A lexicon from labelled documents.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1). At most
    ``most`` documents of each label, chosen by a hash, are learned from; this
    bounds what reaches the driver. A term is the beginning of a word, of
    ``stems`` letters, or a whole word. It must stand in ``least_share`` of the
    toxic documents and be twenty times as frequent there as in others. Of
    terms that begin alike, the shortest that passes is enough; it is drawn out
    while it loses next to no toxic document. Without documents of both labels
    the lexicon is empty.
    """
    chosen = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # At most this many rows of two short columns for each label: small enough to broadcast whatever the corpus holds.
    picked = [chosen.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for label in (0, 1)]
    rows = docs.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id").select("text", "toxic")
    sample = [(fold(text or ""), toxic) for text, toxic in rows.dropDuplicates(["text"]).toLocalIterator()]
    size = Counter(toxic for _, toxic in sample)
    if not size[0] or not size[1]:
        return Lexicon((), power=power)

    def terms(text: str) -> set[str]:
        words = set(text.split())
        return {f" {w[:n]}" for w in words for n in range(stems[0], min(len(w), stems[1]) + 1)} | {f" {w} " for w in words}

    least = max(5, least_share * size[1])
    toxic = Counter(t for text, label in sample if label for t in terms(text))
    toxic = {t: n for t, n in toxic.items() if n >= least}
    clean = Counter(t for text, label in sample if not label for t in terms(text) if t in toxic)
    odds = {t: math.log((n / size[1]) / ((clean[t] + 0.5) / size[0])) for t, n in toxic.items()}
    listed = {t: w for t, w in odds.items() if w >= math.log(20) and clean[t] <= 0.05 * toxic[t]}
    shortest = {t: w for t, w in listed.items() if not any(t[:n] in listed for n in range(stems[0] + 1, len(t)))}
    drawn = {}
    for term in shortest:
        while longer := [t for t in toxic if len(t) == len(term) + 1 and t.startswith(term) and toxic[t] >= 0.97 * toxic[term]]:
            term = longer[0]
        drawn[term] = odds[term]
    draft = Lexicon(tuple(sorted(drawn.items())), power=power)

    # Phrases of a listed word and its neighbours that stand in clean documents and never in toxic ones.
    def phrases(text: str) -> set[str]:
        found = set()
        for begin, end, _ in matches(text, draft):
            before, after = text.rfind(" ", 0, begin), text.find(" ", text.find(" ", end - 1) + 1)
            found |= {text[max(0, before) : text.find(" ", end - 1) + 1]} | ({text[begin : after + 1]} if after > 0 else set())
        return {p for p in found if p.count(" ") > 2}

    excused = Counter(p for text, label in sample if not label for p in phrases(text))
    accused = {p for text, label in sample if label for p in phrases(text)}
    draft = Lexicon(draft.terms, tuple(sorted(p for p, n in excused.items() if n > 1 and p not in accused)), power=power)

    x = np.array([math.log1p(sum(w for *_, w in matches(t, draft)) / max(1, t.count(" ") - 1) ** power) for t, _ in sample])
    slope, offset = logistic(x, np.array([label for _, label in sample], float))
    return Lexicon(draft.terms, draft.exceptions, slope, offset, power)


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01, steps: int = 60) -> tuple[float, float]:
    """Slope and offset of a logistic curve by Newton's method; both labels weigh the same in all."""
    a = np.stack([x, np.ones_like(x)], axis=1)
    weight = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum())) * len(y)
    b = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(a @ b, -30, 30)))
        gradient = a.T @ (weight * (p - y)) + ridge * b
        curve = (a * (weight * p * (1 - p))[:, None]).T @ a + ridge * np.eye(2)
        step = np.linalg.solve(curve, gradient)
        b -= step * min(1.0, 2.0 / max(1e-9, np.abs(step).max()))
    return float(b[0]), float(b[1])


def held_out(doc_id: Column, folds: int = 5, fold_: int = 0) -> Column:
    """Whether a document belongs to the fold that is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold_, F.lit(False))


def corpus_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """The lexicon learned from the labelled documents outside the held-out fold."""
    train = ~held_out(F.col("doc_id"))
    return learn_lexicon(read_corpus(spark, data_dir).where(train), read_corpus(spark, data_dir, "labels").where(train))


def drop_toxic(docs: DataFrame, lexicon: Lexicon, text_column: str = "text", threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with their columns unchanged."""
    plain, names = shielded(docs)
    return unshielded(plain.where(toxicity(F.col(names[text_column]), lexicon) < threshold), names)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being toxic."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), corpus_lexicon(spark, data_dir)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
