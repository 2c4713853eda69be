"""How far the wording of each source stands from the other sources of its language.

A CountVectorizer holds the terms that enough documents of a language use and
turns the documents into sparse vectors of exact counts. Sums of these vectors
by source give every source a share for each kept term. Two sources are compared
term by term, but only over the terms that one of them uses: all others have the
same two shares and count together.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storymetrics.llm.tables import read_corpus, stored
from storymetrics.session import work_folder

# ASCII letters in lower case and all bytes beyond ASCII form terms, a space stands for any other byte.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower())
WHOLE = 1_000_000_000

# What a task holds before it passes rows on: distinct terms, bytes of terms for all sources, and for one row.
HELD_TERMS = 300_000
HELD_BYTES = 32_000_000
ROW_BYTES = 1_000_000


def share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in billionths, at least 1, in whole numbers."""
    return F.call_function("div", (count + 2).cast("decimal(20,0)") * F.lit(WHOLE), (total + 2 * terms).cast("decimal(20,0)")) + 1


def gap(p: Column, q: Column) -> Column:
    """The triangular discrimination of two shares, rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in order."""
    return (text or b"").translate(TERM_BYTES).split()


def label(lang: bytes | None) -> bytes:
    """What stands before each term of a language: its percent-encoded name and a slash."""
    return quote(lang or b"", safe="").encode() + b"/"


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[list[list[bytes | None]]]:
    """The string columns of some hundred rows at a time, as bytes."""
    for whole in batches:
        for first in range(0, whole.num_rows, 500):
            yield [c.cast(pa.binary()).to_pylist() for c in whole.slice(first, 500).columns]


def document_counts(docs: DataFrame) -> DataFrame:
    """token and n: how many of ``docs`` (lang, text) use each labelled term."""

    def counted(found: dict[bytes | None, Counter]) -> pa.RecordBatch:
        tokens = [label(lang) + t for lang, terms in found.items() for t in terms]
        uses = [n for terms in found.values() for n in terms.values()]
        return pa.RecordBatch.from_arrays([pa.array(tokens, pa.binary()).cast(pa.string()), pa.array(uses, pa.int64())], names=["token", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: defaultdict[bytes | None, Counter] = defaultdict(Counter)
        for langs, texts in slices(batches):
            for lang, text in zip(langs, texts):
                found[lang].update(set(terms_of(text)))
            if sum(map(len, found.values())) > HELD_TERMS:
                yield counted(found)
                found.clear()
        yield counted(found)

    return docs.select("lang", "text").mapInArrow(run, "token string, n long").groupBy("token").agg(F.sum("n").alias("n"))


def with_tokens(docs: DataFrame) -> DataFrame:
    """lang, source and the labelled terms of ``docs`` (lang, source, text).

    Short documents of one source share a row, because only the sums by source
    count. Documents without terms have none.
    """

    def joined(rows: list[tuple[bytes | None, bytes | None, bytes]]) -> pa.RecordBatch:
        columns = [pa.array([r[i] for r in rows], pa.binary()).cast(pa.string()) for i in range(3)]
        return pa.RecordBatch.from_arrays(columns, names=["lang", "source", "terms"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[bytes | None, bytes | None], bytearray] = {}
        size = 0
        for langs, sources, texts in slices(batches):
            for lang, source, text in zip(langs, sources, texts):
                if not (terms := terms_of(text)):
                    continue
                mark = b" " + label(lang)
                row = held.setdefault((lang, source), bytearray())
                before = len(row)
                row += mark[not row :] + mark.join(terms)
                size += len(row) - before
                if len(row) > ROW_BYTES:
                    size -= len(row)
                    yield joined([(lang, source, bytes(held.pop((lang, source))))])
            if size > HELD_BYTES:
                yield joined([(*key, bytes(row)) for key, row in held.items()])
                held, size = {}, 0
        yield joined([(*key, bytes(row)) for key, row in held.items()])

    labelled = docs.select("lang", "source", "text").mapInArrow(run, "lang string, source string, terms string")
    return labelled.select("lang", "source", F.split("terms", " ").alias("tokens"))


def count_vectors(docs: DataFrame, min_docs: int) -> tuple[DataFrame, DataFrame]:
    """Sparse count vectors of ``docs`` (lang, source, text) by source, and the kept terms (lang, index, term).

    Each term carries its language, so one model holds a vocabulary for each
    language: the terms that at least ``min_docs`` of its documents use. These are
    selected first, so the model learns from one row for each of them.
    """
    frequent = document_counts(docs).where(F.col("n") >= min_docs).select(F.array("token").alias("tokens"))
    # The model can't be empty, so an empty term is always in it.
    filler = docs.sparkSession.range(1).select(F.array(F.lit("/")).alias("tokens"))
    model = CountVectorizer(inputCol="tokens", outputCol="counts", vocabSize=2**31 - 1).fit(frequent.unionByName(filler))
    path = work_folder(docs.sparkSession, "vocabulary")
    model.save(path)
    entries = docs.sparkSession.read.parquet(f"{path}/data").select(F.posexplode("vocabulary").alias("index", "entry"))
    parts = F.split("entry", "/")
    kept = entries.select(F.url_decode(parts[0]).alias("lang"), "index", parts[1].alias("term"))
    return model.transform(with_tokens(docs)).select("lang", "source", "counts"), kept.where("term <> ''")


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """lang, source, part, item, value and rank: the sources and terms that each source differs by.

    ``docs`` has text, lang and source; a missing value counts as empty, and other
    columns are ignored. Terms are runs of letters, with A-Z in lower case. Each
    language keeps the terms that at least ``min_docs`` of its documents use. A
    source, and a language as a whole, gives each kept term the share
    ``1 + floor(10^9 * (count + 2) / (all counts + 2 * kept terms))``, and the gap
    of two shares p and q is ``floor((p - q)^2 / (p + q))``.

    Part ``pair`` has every other source of the language with the sum of the gaps
    over all kept terms, 0 if none is kept. Part ``term`` has the ``top`` terms
    that the source uses more than its language does, with their gap. Both rank
    by falling value, then by item.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    vectors, kept = count_vectors(docs, min_docs)
    kept = stored(kept, "kept-terms")
    cells = F.explode(F.arrays_zip("v.indices", "v.values"))
    cells = vectors.select("lang", "source", F.unwrap_udt("counts").alias("v")).select("lang", "source", cells.alias("cell"))
    counts = cells.groupBy("lang", "source", F.col("cell.indices").alias("index")).agg(F.sum(F.col("cell.values").cast("long")).alias("n"))
    counts = stored(counts, "source-terms")

    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").fillna(0)
    # Without a kept term there is nothing to share, and the figure isn't used.
    groups = groups.withColumn("unused", F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(1))
    groups = stored(groups, "sources")
    used = counts.join(groups, ["lang", "source"]).select("lang", "source", "index", "n", "unused", share(F.col("n"), F.col("total"), F.col("terms")).alias("p"))
    used = stored(used, "source-shares")

    pairs = ranked(source_gaps(groups, used), Window.partitionBy("lang", "source"), "pair")
    whole = counts.groupBy("lang", "index").agg(F.sum("n").alias("n"))
    whole = whole.join(counts.groupBy("lang").agg(F.sum("n").alias("total")), "lang").join(sizes, "lang")
    whole = whole.select("lang", "index", share(F.col("n"), F.col("total"), F.col("terms")).alias("q"))
    marked = used.join(whole, ["lang", "index"]).where("p > q").join(kept, ["lang", "index"])
    terms = marked.select("lang", "source", F.col("term").alias("item"), gap(F.col("p"), F.col("q")).alias("value"))
    return pairs.unionByName(ranked(terms, Window.partitionBy("lang", "source"), "term").where(F.col("rank") <= top))


def ranked(found: DataFrame, groups, part: str) -> DataFrame:
    rank = F.row_number().over(groups.orderBy(F.col("value").desc(), "item"))
    return found.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))


def source_gaps(groups: DataFrame, used: DataFrame) -> DataFrame:
    """lang, source, item and value: the summed gaps of each two sources of a language.

    The sum starts from all terms as if neither source used them. Terms of one
    source are then put right, counted by their share first, and last the terms
    that both use.
    """
    other = groups.select("lang", F.col("source").alias("item"), F.col("unused").alias("other_unused"))
    neither = gap(F.col("unused"), F.col("other_unused"))
    facing = groups.join(other, "lang").where("source <> item")
    start = facing.select("lang", "source", "item", (F.col("terms") * neither).alias("value"))

    alike = used.groupBy("lang", "source", "unused", "p").agg(F.count(F.lit(1)).alias("times")).join(other, "lang").where("source <> item")
    single = alike.select("lang", "source", "item", (F.col("times") * (gap(F.col("p"), F.col("other_unused")) - neither)).alias("value"))

    # An index belongs to one language.
    theirs = used.select("index", F.col("source").alias("item"), F.col("p").alias("q"), F.col("unused").alias("other_unused"))
    both = used.join(theirs, "index").where("source < item")
    mended = gap(F.col("p"), F.col("q")) - gap(F.col("p"), F.col("other_unused")) - gap(F.col("q"), F.col("unused")) + neither
    shared = both.groupBy("lang", "source", "item").agg(F.sum(mended).alias("value"))

    one_way = single.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).unionByName(shared)
    turned = one_way.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    return start.unionByName(one_way).unionByName(turned).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the wording of each source of ``documents`` differs from the other sources of its language."""
    return source_divergence(read_corpus(spark, data_dir))
