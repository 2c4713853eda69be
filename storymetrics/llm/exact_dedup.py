"""Exact de-duplication with Patricia-trie owners.

Every task first merges the copies within its own input in a trie, so a text
that fills a third of the corpus leaves each task once. The remaining texts
are dealt by length and content hash to owner partitions. An owner inserts the
full byte strings into a radix trie whose terminal nodes hold the identifier
that stays, so two texts are joined only when all their bytes are equal.
Documents then look their group up by digest; only groups with copies travel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from storymetrics.llm.patricia import PatriciaTrie
from storymetrics.llm.tables import read_corpus, shielded, stored, unshielded, without

OWNED = "bytes long, hash long, text binary, keep_id long, keep_rows long, group_size long"
GROUPS = "text_sha256 string, keep_id long, keep_rows long, group_size long"


def _merge(keep: str):
    """Combine (identifier, rows with it, group size) of equal texts; an identifier beats none."""
    first = max if keep == "largest" else min

    def merge(a, b):
        size = a[2] + b[2]
        if a[0] == b[0]:
            return a[0], a[1] + b[1], size
        if a[0] is None or b[0] is None:
            best = a if b[0] is None else b
        else:
            best = a if first(a[0], b[0]) == a[0] else b
        return best[0], best[1], size

    return merge


@F.pandas_udf(StringType())
def text_digest(texts: pd.Series) -> pd.Series:
    """SHA-256 of the text in UTF-8 after lower-casing A-Z only; a missing text counts as empty."""
    return texts.map(lambda t: hashlib.sha256((t or "").encode().lower()).hexdigest())


def exact_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "smallest", budget: int = 128 << 20) -> DataFrame:
    """One row per distinct text: text_sha256, keep_id, keep_rows (rows that carry keep_id), group_size.

    Texts are equal when identical after lower-casing A-Z; a null text counts
    as empty. ``keep`` names the identifier that stays, "smallest" or
    "largest"; rows without an identifier stay only when their whole group has
    none. ``budget`` bounds the bytes of one trie before subtrees spill.
    """
    merge = _merge(keep)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PatriciaTrie(merge, budget * 2)
        for batch in batches:
            for key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                trie.insert((text or b"").lower(), (key, 1, 1))
                if trie.held > budget:
                    yield from send(trie)
        yield from send(trie)

    def send(trie: PatriciaTrie) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for text, value in trie.items():
            rows.append((len(text), int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "big", signed=True), text, *value))
            held += len(text)
            if held > 8 << 20:
                yield as_batch(rows, OWNED)
                rows, held = [], 0
        if rows:
            yield as_batch(rows, OWNED)

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PatriciaTrie(merge, budget)
        for batch in batches:
            for text, *value in zip(*(c.to_pylist() for c in batch.columns[2:]), strict=True):
                trie.insert(text, tuple(value))
        rows = []
        for text, value in trie.items():
            rows.append((hashlib.sha256(text).hexdigest(), *value))
            if len(rows) == 10_000:
                yield as_batch(rows, GROUPS)
                rows = []
        if rows:
            yield as_batch(rows, GROUPS)

    local = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("binary")).mapInArrow(combine, OWNED)
    return local.repartition("bytes", "hash").mapInArrow(own, GROUPS)


def as_batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows as one Arrow batch; ``schema`` is a list of "name type" with long, string and binary."""
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [pa.field(*(f(x) for f, x in zip((str, kinds.get), part.split(), strict=True))) for part in schema.split(",")]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), fields, strict=True)], schema=pa.schema(fields))


def mark_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "smallest") -> DataFrame:
    """``docs`` with text_sha256, keep_id, keep_rows, group_size and kept, one row per input row.

    Rows that repeat both the identifier and the text of the row that stays are
    all marked kept; ``drop_exact_copies`` leaves one of them. Columns of
    ``docs`` with one of the new names are replaced.
    """
    groups = stored(exact_groups(docs, id_column, text_column, keep).where("group_size > 1"), "exact-groups")
    own = without(docs, ("text_sha256", "keep_id", "keep_rows", "group_size", "kept"))
    digest = own.withColumn("text_sha256", text_digest(F.col(text_column)))
    # A hot text is one key on the documents' side; adaptive execution splits it, as the groups' side has one row.
    joined = digest.join(groups, "text_sha256", "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col(id_column)).otherwise(F.col("keep_id"))
    return joined.select(
        *own.columns,
        "text_sha256",
        keep_id.alias("keep_id"),
        F.coalesce("keep_rows", F.lit(1)).alias("keep_rows"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col(id_column).eqNullSafe(keep_id).alias("kept"),
    )


def drop_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "largest", budget: int = 64 << 20) -> DataFrame:
    """The rows of ``docs`` that stay, with their columns unchanged: one for each distinct text.

    The rows themselves go through the tries, so each text is shuffled once and
    nothing is joined back. Of rows that repeat both the identifier and the
    text, the first that an owner reads stays.
    """
    plain, names = shielded(docs)
    at, text_at = docs.columns.index(id_column), docs.columns.index(text_column)
    first, width = max if keep == "largest" else min, len(names)

    def better(a: tuple, b: tuple) -> tuple:
        if a[at] is None or b[at] is None:
            return a if b[at] is None else b
        return a if first(a[at], b[at]) == a[at] else b

    def reduce(flush: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trie, fields = PatriciaTrie(better, budget * 2 if flush else budget), None
            for batch in batches:
                fields = pa.schema(list(batch.schema)[:width])
                for row in zip(*(c.to_pylist() for c in batch.columns[:width]), strict=True):
                    trie.insert((row[text_at] or "").encode().lower(), row)
                    if flush and trie.held > budget:
                        yield from send(trie, fields)
            if fields:
                yield from send(trie, fields)

        return run

    def send(trie: PatriciaTrie, fields: pa.Schema) -> Iterator[pa.RecordBatch]:
        rows, dealt, held = [], [], 0
        for text, row in trie.items():
            rows.append(row)
            dealt.append((len(text), int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "big", signed=True)))
            held += len(text)
            if held > 8 << 20:
                yield batch_of(rows, dealt, fields)
                rows, dealt, held = [], [], 0
        if rows:
            yield batch_of(rows, dealt, fields)

    def batch_of(rows: list[tuple], dealt: list[tuple[int, int]], fields: pa.Schema) -> pa.RecordBatch:
        columns = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), fields, strict=True)]
        return pa.RecordBatch.from_arrays([*columns, *(pa.array(c, pa.int64()) for c in zip(*dealt, strict=True))], names=[*fields.names, "bytes", "hash"])

    schema = ", ".join(f"{c} {kind}" for c, kind in plain.dtypes) + ", bytes long, hash long"
    local = plain.mapInArrow(reduce(True), schema)
    return unshielded(local.repartition("bytes", "hash").mapInArrow(reduce(False), schema), names)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays: the one with the largest doc_id."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return mark_exact_copies(docs, keep="largest").select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
