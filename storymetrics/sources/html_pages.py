"""Field extraction from stored archive pages.

Pages are parsed once, in Python workers, by a ``mapInArrow`` pass over
(page_id, kind, html) batches. The parser is the standard library's
``html.parser`` feeding a small tolerant tree: an end tag closes the nearest
open element of that name (so unclosed ``<b>`` or ``<p>`` inside a body are
harmless), and stray end tags are ignored. Each page yields one struct of raw
text fields; numbers, dates and classification are derived afterwards with
built-in Spark expressions. A page or a listed work that fails to parse
carries an error string instead of failing the job.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}


class Node:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def has_class(self, token: str) -> bool:
        return token in self.classes()

    def iter(self):
        """Descendant elements in document order (self excluded)."""
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Node)]))

    def find(self, pred):
        for node in self.iter():
            if pred(node):
                return node
        return None

    def find_all(self, pred) -> list:
        return [n for n in self.iter() if pred(n)]

    def text(self) -> str:
        parts: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in reversed(attrs)})
        self.stack[-1].children.append(node)
        if tag not in _VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(Node(tag, {k: (v if v is not None else "") for k, v in reversed(attrs)}))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)

    def parse_marked_section(self, i, report=1):
        """Skip any ``<![`` section as a comment up to the next ``>``, as browsers do, and go on."""
        end = self.rawdata.find(">", i + 3)
        return end + 1 if end >= 0 else -1


def short_references(html: str) -> str:
    """``html`` with its decimal character references cut to eight digits, which no character has.

    Python refuses to read numbers of several thousand digits. Leading zeros go first, so no meaning changes.
    """
    return re.sub("&#0*([0-9]{1,8})[0-9]*", r"&#\1", html)


def parse_tree(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(short_references(html or ""))
    builder.close()
    return builder.root


def _tag(name: str, token: str | None = None, exact: str | None = None, **attrs):
    """Predicate: element ``name`` with a class token, an exact class attribute and attribute values."""

    def pred(n: Node) -> bool:
        if n.tag != name:
            return False
        if token is not None and not n.has_class(token):
            return False
        if exact is not None and n.attrs.get("class") != exact:
            return False
        return all(n.attrs.get(k) == v for k, v in attrs.items())

    return pred


def _strip(node: Node | None) -> str | None:
    return None if node is None else node.text().strip()


ENTRY_FIELDS = [
    ("position", IntegerType()),
    ("link", StringType()),
    ("title", StringType()),
    ("author", StringType()),
    ("commissioned_for", StringType()),
    ("summary", StringType()),
    ("series", StringType()),
    ("language", StringType()),
    ("date_text", StringType()),
    ("hits", StringType()),
    ("kudos", StringType()),
    ("comments", StringType()),
    ("bookmarks", StringType()),
    ("collections", StringType()),
    ("words", StringType()),
    ("chapters", StringType()),
    ("rating", StringType()),
    ("warnings", StringType()),
    ("tags", ArrayType(StringType())),
    ("error", StringType()),
]
ENTRY = StructType([StructField(n, t) for n, t in ENTRY_FIELDS])
TAG_LISTS = ["characters", "categories", "fandoms", "relationships", "other_tags"]

PARSED = StructType(
    [
        StructField("page_id", LongType()),
        StructField("pre_text", StringType()),
        StructField("heading_text", StringType()),
        StructField("work_items", IntegerType()),
        StructField("entries", ArrayType(ENTRY)),
        StructField("next_href", StringType()),
        *[StructField(n, ArrayType(StringType())) for n in TAG_LISTS],
        StructField("body", StringType()),
        StructField("full_link", StringType()),
        StructField("parse_error", StringType()),
    ]
)

# Counters shown in a listing's stats block, by their dd class.
_COUNTERS = ["hits", "kudos", "comments", "bookmarks", "collections", "words", "chapters", "language"]


def _listing_entry(position: int, li: Node) -> dict:
    entry = {name: None for name, _ in ENTRY_FIELDS}
    entry["position"] = position
    try:
        h4 = li.find(_tag("h4", "heading"))
        if h4 is not None:
            first = h4.find(lambda n: n.tag == "a")
            if first is not None:
                entry["link"] = first.attrs.get("href")
                entry["title"] = _strip(first)
            author = h4.find(_tag("a", rel="author"))
            entry["author"] = _strip(author) if author is not None else "Anonymous"
            gift = h4.find(lambda n: n.tag == "a" and "/gifts" in (n.attrs.get("href") or ""))
            entry["commissioned_for"] = _strip(gift)
        else:
            entry["author"] = "Anonymous"
        entry["summary"] = _strip(li.find(_tag("blockquote", exact="userstuff summary")))
        entry["series"] = _strip(li.find(_tag("ul", "series")))
        entry["date_text"] = _strip(li.find(_tag("p", "datetime")))
        for name in _COUNTERS:
            entry[name] = _strip(li.find(_tag("dd", name)))
        required = li.find(_tag("ul", "required-tags"))
        if required is not None:
            items = [c for c in required.children if isinstance(c, Node) and c.tag == "li"]
            spans = [it.find(_tag("span", "text")) for it in items[:2]]
            if spans and spans[0] is not None:
                entry["rating"] = _strip(spans[0])
            if len(spans) > 1 and spans[1] is not None:
                entry["warnings"] = _strip(spans[1])
        tags = li.find(_tag("ul", "tags"))
        entry["tags"] = [a.text().strip() for a in tags.find_all(lambda n: n.tag == "a")] if tags is not None else []
    except Exception as exc:
        entry["error"] = f"parse_error: {type(exc).__name__}"
    return entry


def _dd_links(root: Node, exact: str):
    dd = root.find(_tag("dd", exact=exact))
    if dd is None:
        return None
    return [a.text().strip() for a in dd.find_all(lambda n: n.tag == "a")]


def parse_page(page_id: int, kind: str, html: str) -> dict:
    """All raw fields of one stored page; fields that do not apply to its kind are NULL."""
    out = {f.name: None for f in PARSED.fields}
    out["page_id"] = page_id
    try:
        root = parse_tree(html)
        out["pre_text"] = _strip(root.find(lambda n: n.tag == "pre"))
        out["heading_text"] = _strip(root.find(_tag("h2", "heading")))
        if kind == "listing":
            items = root.find_all(_tag("li", "work"))
            out["work_items"] = len(items)
            out["entries"] = [_listing_entry(i, li) for i, li in enumerate(items)]
            nxt = root.find(_tag("li", "next"))
            link = nxt.find(lambda n: n.tag == "a") if nxt is not None else None
            out["next_href"] = link.attrs.get("href") if link is not None else None
        elif kind == "work":
            for name, exact in zip(TAG_LISTS, ["character tags", None, "fandom tags", "relationship tags", "freeform tags"]):
                if exact is not None:
                    out[name] = _dd_links(root, exact)
            cat = root.find(_tag("dd", exact="category tags"))
            if cat is not None:
                ul = cat.find(_tag("ul", "commas"))
                out["categories"] = [a.text().strip() for a in ul.find_all(lambda n: n.tag == "a")] if ul is not None else []
            out["body"] = _strip(root.find(_tag("div", "userstuff")))
            entire = root.find(_tag("li", exact="chapter entire"))
            link = entire.find(lambda n: n.tag == "a") if entire is not None else None
            out["full_link"] = link.attrs.get("href") if link is not None else None
        elif kind == "full":
            out["body"] = _strip(root.find(_tag("div", id="chapters", role="article")))
    except Exception as exc:
        out["parse_error"] = f"{type(exc).__name__}: {exc}"
    return out


def _parser_for(passthrough: list[str], out_schema: StructType, pages_at_once: int):
    """A ``mapInArrow`` function: page columns pass through untouched, parsed fields are appended."""
    parsed_names = [f.name for f in PARSED.fields if f.name != "page_id"]

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow_schema = to_arrow_schema(out_schema)
        slices = (whole.slice(at, pages_at_once) for whole in batches for at in range(0, whole.num_rows, pages_at_once))
        for batch in slices:
            ids = batch.column("page_id").to_pylist()
            kinds = batch.column("kind").to_pylist()
            htmls = batch.column("html").to_pylist()
            rows = [parse_page(p, k, h) for p, k, h in zip(ids, kinds, htmls)]
            arrays = [batch.column(name).cast(arrow_schema.field(name).type) for name in passthrough]
            arrays += [pa.array([r[name] for r in rows], type=arrow_schema.field(name).type) for name in parsed_names]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return run


def _ship_parser() -> None:
    """Send this module's code with the task, so executors need not have the package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parse_pages(pages: DataFrame, pages_at_once: int = 32) -> DataFrame:
    """Parse every page once: the page's own columns (without html) plus the raw parsed fields.

    A worker holds the parsed fields of ``pages_at_once`` pages at a time; the
    raw pages it is sent together are bounded by the session's
    ``spark.sql.execution.arrow.maxRecordsPerBatch``. When the
    input has fewer partitions than the cluster has cores the pages are
    spread first so the parse runs in parallel; large inputs keep their splits.
    """
    spark = pages.sparkSession
    _ship_parser()
    passthrough = [c for c in pages.columns if c != "html"]
    out_schema = StructType(
        [pages.schema[c] for c in passthrough] + [f for f in PARSED.fields if f.name != "page_id"]
    )
    source = pages
    cores = spark.sparkContext.defaultParallelism
    if source.rdd.getNumPartitions() < cores:
        source = source.repartition(cores, "page_id")
    return source.mapInArrow(_parser_for(passthrough, out_schema, pages_at_once), out_schema)
