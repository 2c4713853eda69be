"""Main text of web pages by a linear-chain conditional random field over leaf blocks.

A page is read as the sequence of its text blocks. Each block has features of
its ancestors (tags and the words in their classes and ids) and of its text
(length, links, punctuation). The field scores every block as main text or not,
together with each change between neighbours, and Viterbi decoding picks the
best labelling of the whole page.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from storymetrics.llm.tables import read_corpus
from storymetrics.sources.html_pages import short_references

ATTRIBUTES = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+"""

#: Comments, elements without readable text, tags, and declarations. Unclosed ones reach to the end of the page.
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|textarea|select|svg|iframe|object)\b{ATTRIBUTES}(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({ATTRIBUTES})>?|<[!?/][^>]*>?",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

#: Elements that stand within a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track".split())
#: Elements that end an open one of the same kind.
SIBLINGS = frozenset("li dt dd tr td th option p".split())


class Place:
    """An open element, by the features that no element around it has."""

    __slots__ = ("features", "around", "score")

    def __init__(self, features: tuple[str, ...], around: Place | None):
        self.features, self.around, self.score = features, around, None

    def __iter__(self) -> Iterator[str]:
        """The features of the element and of all around it, each once."""
        place = self
        while place:
            yield from place.features
            place = place.around

    def weight(self, weights: dict[str, float]) -> float:
        """The summed weights of all its features. Every element is added up once, always with the same weights."""
        way, place = [], self
        while place and place.score is None:
            way.append(place)
            place = place.around
        total = place.score if place else 0.0
        for place in reversed(way):
            total += sum(weights.get(f, 0.0) for f in place.features)
            place.score = total
        return total


@dataclass(frozen=True)
class Block:
    """One leaf block: the element around it, its text, and the share of the text inside links."""

    place: Place
    text: str
    links: float


def read_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, references decoded and white space turned into single spaces."""
    html = short_references(html)
    blocks, parts = [], []
    root = Place((), None)
    # Open elements with their tags, where each tag is open, and which features are in force.
    stack: list[tuple[str, Place]] = []
    opened: dict[str, list[int]] = defaultdict(list)
    active: set[str] = set()
    linked, link = 0, False

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(Block(stack[-1][1] if stack else root, text, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def put(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text) * link

    def close(depth: int) -> None:
        """Close all elements from ``depth`` on."""
        while len(stack) > depth:
            tag, place = stack.pop()
            opened[tag].pop()
            active.difference_update(place.features)

    at = 0
    for found in MARKUP.finditer(html):
        put(html[at : found.start()])
        at = found.end()
        closing, tag, attributes = found[2], (found[3] or "").lower(), found[4]
        if not tag:
            continue
        if tag == "a":
            link = not closing
        if tag in INLINE:
            continue
        if tag == "br":
            put(" ")
            continue
        flush()
        if tag in VOID:
            continue
        if closing:
            if opened[tag]:
                close(opened[tag][-1])
            continue
        if stack and (stack[-1][0] == "p" or stack[-1][0] == tag and tag in SIBLINGS):
            close(len(stack) - 1)
        words = {w for m in NAMES.finditer(attributes) for w in re.split("[^a-z]+", (m[1] or m[2] or m[3] or "").lower()) if w}
        own = tuple(f for f in (f"tag {tag}", *(f"name {w}" for w in sorted(words))) if f not in active)
        active.update(own)
        opened[tag].append(len(stack))
        stack.append((tag, Place(own, stack[-1][1] if stack else root)))
    put(html[at:])
    flush()
    return blocks


def text_features(block: Block) -> tuple[str, ...]:
    words = block.text.count(" ") + 1
    return (
        f"words {min(8, words.bit_length())}",
        f"links {round(block.links * 3)}",
        "sentence" if block.text[-1] in ".!?:;\"'»”)" else "no sentence",
    )


@dataclass(frozen=True)
class Field:
    """Weights of the features for main text against the rest, and of each pair of neighbouring labels."""

    weights: dict[str, float]
    change: tuple[tuple[float, float], tuple[float, float]]

    def label(self, blocks: list[Block]) -> list[bool]:
        """The most probable labelling, by Viterbi's algorithm."""
        best, back = (0.0, 0.0), []
        for i, block in enumerate(blocks):
            score = block.place.weight(self.weights) + sum(self.weights.get(f, 0.0) for f in (*text_features(block), ""))
            if i:
                from_rest = [best[0] + self.change[0][k] for k in (0, 1)]
                from_main = [best[1] + self.change[1][k] for k in (0, 1)]
                back.append(tuple(m > r for r, m in zip(from_rest, from_main, strict=True)))
                best = max(from_rest[0], from_main[0]), max(from_rest[1], from_main[1]) + score
            else:
                best = 0.0, score
        labels = [best[1] > best[0]]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1] if blocks else []


def train_field(pages: list[tuple[list[Block], list[bool]]], steps: int = 300, rate: float = 0.1, ridge: float = 0.002) -> Field:
    """Fit the field to labelled pages: Adam's method on the log likelihood, all pages at once."""
    pages = [p for p in pages if p[0]]
    features = [[[*b.place, *text_features(b), ""] for b in blocks] for blocks, _ in pages]
    names = {f: i for i, f in enumerate(sorted({f for page in features for b in page for f in b}))}
    n, longest = len(pages), max((len(p) for p in features), default=0)
    x = np.zeros((n, longest, len(names)), np.float32)
    y, there = np.zeros((n, longest), int), np.zeros((n, longest), bool)
    for i, (page, (_, labels)) in enumerate(zip(features, pages, strict=True)):
        for j, own in enumerate(page):
            x[i, j, [names[f] for f in own]] = 1
        y[i, : len(labels)], there[i, : len(labels)] = labels, True
    flat, value = x[there], np.zeros(len(names) + 4)
    first, second = np.zeros_like(value), np.zeros_like(value)
    pairs = there[:, 1:]
    seen = np.array([[(pairs & (y[:, :-1] == a) & (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)], float)
    for step in range(1, steps + 1):
        change = value[-4:].reshape(2, 2)
        score = np.zeros((n, longest, 2))
        score[there, 1] = flat @ value[:-4]
        forward, backward = score.copy(), np.zeros_like(score)
        for t in range(1, longest):
            forward[:, t] += np.logaddexp.reduce(forward[:, t - 1, :, None] + change, axis=1)
        size = there.sum(axis=1)
        for t in range(longest - 2, -1, -1):
            onward = np.logaddexp.reduce(change + (score[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
            backward[:, t] = np.where((t + 1 < size)[:, None], onward, 0.0)
        total = np.logaddexp.reduce(forward[np.arange(n), size - 1], axis=1)
        main = np.exp(forward[..., 1] + backward[..., 1] - total[:, None])
        both = np.exp(np.minimum(0, forward[:, :-1, :, None] + change + (score[:, 1:] + backward[:, 1:])[:, :, None, :] - total[:, None, None, None]))
        gradient = np.concatenate([flat.T @ (y - main)[there], (seen - both[pairs].sum(axis=0)).ravel()]) / n - ridge * value
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        value += rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return Field({f: float(value[i]) for f, i in names.items()}, tuple(map(tuple, value[-4:].reshape(2, 2).tolist())))


#: Words in classes and ids around main text, and around the rest of a page.
MAIN_NAMES = "article body content entry main post story text page".split()
OTHER_NAMES = {
    "menu": "menu nav navigation navbar breadcrumb links pagination tabs toc".split(),
    "head": "header masthead banner logo top branding".split(),
    "foot": "footer bottom copyright legal imprint colophon".split(),
    "side": "sidebar aside widget related recommended popular trending rail".split(),
    "note": "notice cookie consent alert popup modal disclaimer gdpr message overlay".split(),
    "ad": "ad ads advert advertisement sponsor sponsored promo promotion commercial".split(),
    "form": "form login search subscribe newsletter signup contact".split(),
    "comment": "comment comments discussion replies reply respond disqus feedback".split(),
    "share": "share social follow author meta tags byline".split(),
}

#: Page layouts. (x|...) is an element x whose class is drawn from the names above; + is main text, - is other text, # a heading of main text.
LAYOUTS = (
    "<nav><ul><li><a>-</a></li><li><a>-</a></li><li><a>-</a></li></ul></nav>(div|ad)-</div><article><h1>#</h1><p>+<p>+</p><p>+</p></article><footer>-</footer>",
    "<header>(div|head)<a>-</a></div></header>(div|menu)<a>-</a></div>(div|main)<h1>#</h1><p>+</p><p>+</p><ul><li>+</li><li>+</li></ul><p>+</p></div>(div|side)<h3>-</h3><p>-</p></div>(div|foot)-</div>",
    "(div|note)<p>-</p></div>(ul|menu)<li><a>-</a></li><li><a>-</a></li></ul><main>(div|main)<h2>#</h2><p>+</p>(div|ad)<p>-</p></div><p>+</p><blockquote>+</blockquote><p>+</p></div></main>(section|comment)<h3>-</h3>(div|comment)<p>-</p></div>(div|comment)<p>-</p></div></section>(div|foot)<p>-</p></div>",
    "(div|head)<h1>-</h1></div><aside><h4>-</h4><ul><li><a>-</a></li></ul></aside><article><header><h1>#</h1></header>(div|main)<p>+</p><h2>#</h2><p>+</p><table><tr><td>+</td><td>+</td></tr></table></div>(div|share)<a>-</a></div></article><form>(div|form)-</div></form><footer><p>-</p></footer>",
    "(table|menu)<tr><td><a>-</a></td><td><a>-</a></td></tr></table>(section|main)<p>+</p><p>+</p><pre>+</pre><p>+</p></section>(div|form)<p>-</p></div>(div|comment)<ol><li><p>-</p></li><li><p>-</p></li></ol></div>(div|note)-</div>",
    "(div|main)<h1>#</h1>+<br>+<p>+</p><dl><dt>+</dt><dd>+</dd></dl><figure><figcaption>+</figcaption></figure></div><aside>(div|side)<p>-</p></div></aside>(div|ad)-</div><footer>(div|foot)<a>-</a></div></footer>",
    "<header><p>-</p></header><article><h1>#</h1><p>+</p><aside><p>-</p></aside><p>+</p><form><p>-</p></form><p>+</p><section><h2>#</h2><p>+</p></section><footer><p>-</p></footer>(div|comment)<p>-</p></div></article>(div|side)<p>-</p></div>",
)


#: A character of private use, which marks main text while a labelled page is made.
MARKED = "\ue000"


def labelled_pages(texts: list[str], count: int = 400, seed: int = 11) -> list[tuple[list[Block], list[bool]]]:
    """Pages with known labels: the LAYOUTS filled with pieces of ``texts``.

    Long pieces stand in both main text and the rest, so that length alone
    decides nothing.
    """
    rng = random.Random(seed)
    words = [w for t in texts for w in t.split()] or ["word"]

    def piece(low: int, high: int) -> str:
        start = rng.randrange(len(words))
        own = (words[start:] + words)[: rng.randrange(low, high)]
        return " ".join(own).replace("&", "&amp;").replace("<", "&lt;") + rng.choice((".", ".", "", "!"))

    def element(match: re.Match) -> str:
        tag, kind = match[1], match[2]
        names = MAIN_NAMES if kind == "main" else OTHER_NAMES[kind]
        return f'<{tag} {rng.choice(("class", "id"))}="{rng.choice(names)}{rng.choice(("", "-x", " box", "-wrapper"))}">'

    fill = {"+": lambda: MARKED + piece(*rng.choice(((1, 6), (5, 40), (40, 150)))), "#": lambda: MARKED + piece(1, 12), "-": lambda: piece(*rng.choice(((1, 4), (2, 12), (10, 60))))}
    pages = []
    for i in range(count):
        layout = re.sub(r"\((\w+)\|(\w+)\)", element, LAYOUTS[i % len(LAYOUTS)])
        html = re.sub(r"(?<=>)[-+#](?=<)", lambda m: fill[m[0]](), layout)
        blocks = read_blocks(html)
        pages.append(([Block(b.place, b.text.replace(MARKED, ""), b.links) for b in blocks], [MARKED in b.text for b in blocks]))
    return pages


def main_text(html: Column, field: Field) -> Column:
    """The main text of each page, its blocks joined by single spaces; empty for a null page or one without main text."""

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(lambda page: join_main(page or "", field)).astype(object)

    extract.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(extract, StringType())(F.coalesce(html, F.lit("")))


def join_main(html: str, field: Field) -> str:
    blocks = read_blocks(html)
    return " ".join(b.text for b, main in zip(blocks, field.label(blocks), strict=True) if main)


def learn_field(pages: DataFrame, id_column: str = "page_id", html_column: str = "html", sample: int = 100) -> Field:
    """A field trained on LAYOUTS filled with the words of ``sample`` stored pages, chosen by a hash."""
    ids = [row[0] for row in pages.select(id_column).where(F.col(id_column).isNotNull()).distinct().orderBy(F.xxhash64(id_column), id_column).limit(sample).collect()]
    chosen = pages.where(F.col(id_column).isin(ids)).select(html_column).orderBy(F.xxhash64(html_column)).limit(sample).collect()
    return train_field(labelled_pages([b.text for row in chosen for b in read_blocks(row[0] or "")]))


def extracted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored page."""
    pages = read_corpus(spark, data_dir, "pages")
    found = pages.select("page_id", "url", main_text(F.col("html"), learn_field(pages)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
