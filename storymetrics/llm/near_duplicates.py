"""N-gram Jaccard join by MinHash banding.

Documents of equal word sequences form one class. The distinct n-grams of each
class get a MinHash signature, cut into bands whose number and height follow
from the similarity and the recall asked for. Classes that share a band meet in
a bucket. Their pairs are verified on the full n-gram sets, each pair in the
first bucket that it shares. Large buckets are cut into blocks, and each pair of
blocks is a task of its own, so every pair is verified and none is listed: a
task returns the number of links of each class and the links that hold its
groups together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storymetrics.llm.components import components
from storymetrics.llm.tables import read_corpus, shielded, stored, unshielded

MASK = (1 << 64) - 1


def choose_bands(similarity: float, recall: float, hashes: int = 100) -> tuple[int, int]:
    """The number of bands and the hashes in each: the highest bands that find a pair at ``similarity`` with ``recall``."""
    for rows in range(hashes, 0, -1):
        bands = hashes // rows
        if 1 - (1 - similarity**rows) ** bands >= recall:
            return bands, rows
    return hashes, 1


class WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of anything but ASCII white space, with A-Z in lower case."""
    return (text or b"").lower().split()


def grams(words: list[bytes], n: int) -> set[bytes]:
    """The distinct runs of ``n`` words; a shorter text is one run, and a text without words has none."""
    if len(words) <= n:
        return {b" ".join(words)} if words else set()
    return set(map(b" ".join, zip(*(words[i:] for i in range(n)))))


def signatures(texts: list[bytes | None], n: int, bands: int, rows: int, known: WordHashes) -> tuple[list[bytes], list[int], np.ndarray]:
    """For each text a digest of its words, the number of its n-grams with repeats, and the hash of each band."""
    digests, hashes, sizes = [], [], []
    for text in texts:
        words = words_of(text)
        digests.append(hashlib.blake2b(b" ".join(words), digest_size=16).digest())
        h = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        if len(h) > n:
            mixed = h[: len(h) - n + 1].copy()
            for i in range(1, n):
                mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + h[i : len(h) - n + 1 + i]
            h = mixed
        elif len(h):
            h = np.array([int.from_bytes(digests[-1][:8], "little")], np.uint64)
        sizes.append(len(h))
        hashes.append(h if len(h) else np.zeros(1, np.uint64))
    if len(known) > 1_000_000:
        known.clear()
    joined = np.concatenate(hashes)
    joined ^= joined >> np.uint64(32)
    starts = np.cumsum([0, *map(len, hashes[:-1])])
    random = np.random.Generator(np.random.PCG64(7)).integers(0, MASK, (bands * rows, 2), np.uint64, endpoint=True)
    found = np.zeros((len(texts), bands), np.uint64)
    for i, (a, b) in enumerate(random):
        lowest = np.minimum.reduceat((joined * (a | np.uint64(1)) + b) >> np.uint64(16), starts)
        band = i // rows
        found[:, band] = (found[:, band] ^ lowest ^ np.uint64(band)) * np.uint64(0xD6E8FEB86659FD93)
        found[:, band] ^= found[:, band] >> np.uint64(32)
    return digests, sizes, found.view(np.int64)


def sign(docs: DataFrame, text_column: str, n: int, bands: int, rows: int) -> DataFrame:
    """``docs`` with digest, grams and bands (none for a text without words)."""
    schema = ", ".join(f"`{c}` {kind}" for c, kind in docs.dtypes) + ", digest binary, grams long, bands array<long>"
    place, names = docs.columns.index(text_column), [*docs.columns, "digest", "grams", "bands"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                digests, sizes, found = signatures(batch.column(place).cast(pa.binary()).to_pylist(), n, bands, rows, known)
                lists = pa.array([list(b) if size else [] for b, size in zip(found, sizes, strict=True)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()), lists], names=names)

    return docs.mapInArrow(run, schema)


def verify(members: list[dict], bucket: int, across: bool, n: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The number of links of each member and, for each, the first member of its linked group.

    Only pairs whose first common bucket is ``bucket`` count; with ``across``
    only pairs of different blocks.
    """
    ids: dict[bytes, int] = {}
    columns, rows = [], []
    for i, m in enumerate(members):
        own = grams(words_of(m["text"]), n)
        columns.extend(ids.setdefault(g, len(ids)) for g in own)
        rows.extend([i] * len(own))
    rows, columns = np.array(rows), np.array(columns)
    size = np.bincount(rows, minlength=len(members)).astype(np.float32)
    shared = overlap(rows, columns, len(members))
    linked = shared >= similarity * (size[:, None] + size[None, :] - shared) - 1e-4
    earlier = [(i, b) for i, m in enumerate(members) for b in m["buckets"] if b < bucket]
    if earlier:
        at, which = zip(*earlier, strict=True)
        linked &= overlap(np.array(at), np.unique(which, return_inverse=True)[1], len(members)) == 0
    if across:
        block = np.array([m["block"] for m in members])
        linked &= block[:, None] != block[None, :]
    np.fill_diagonal(linked, False)
    group = np.arange(len(members))
    while True:
        lowest = np.minimum(group, np.where(linked, group[None, :], len(members)).min(axis=1))
        if (lowest == group).all():
            return linked.sum(axis=1), group
        group = lowest


def overlap(rows: np.ndarray, columns: np.ndarray, n: int, width: int = 4096) -> np.ndarray:
    """How many columns each pair of rows has in common, by products of slabs of the 0/1 matrix."""
    count = np.bincount(columns)
    several = count[columns] > 1
    rows, columns = rows[several], (np.cumsum(count > 1) - 1)[columns[several]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    shared = np.zeros((n, n), np.float32)
    for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, width):
        a, b = np.searchsorted(columns, (first, first + width))
        slab = np.zeros((n, min(width, int(columns[-1]) + 1 - first)), np.float32)
        slab[rows[a:b], columns[a:b] - first] = 1
        shared += slab @ slab.T
    return shared


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    n: int = 5,
    similarity: float = 0.8,
    recall: float = 0.999,
    block_grams: int = 150_000,
    block_members: int = 256,
) -> DataFrame:
    """``docs`` with class_id, n_links, copies and kept, one row per input row.

    Words are compared with A-Z in lower case. Documents with the same words
    are copies. Two different texts are linked when the Jaccard similarity of
    their ``n``-word sets is at least ``similarity``; texts of up to ``n`` words
    have one n-gram, texts without words have no links. class_id is the
    smallest identifier of the documents connected by copies and links, n_links
    the number of different texts linked to the document's own, copies the
    number of documents with its words. kept marks one row of each class.
    ``recall`` is the least chance to find a link at ``similarity``; closer
    links are found more surely. The columns of ``docs`` must not bear one of
    the new names.
    """
    bands, rows = choose_bands(similarity, recall)
    signed = stored(sign(docs, text_column, n, bands, rows).withColumn("row", F.monotonically_increasing_id()), "signatures")
    first = F.min(F.struct(F.col(id_column).isNull().alias("none"), F.col(id_column).alias("id"), F.col("row").alias("row")))
    copies = signed.groupBy("digest").agg(first.alias("first"), F.count(F.lit(1)).alias("copies"))
    # One row of each class stands for it from here on.
    heads = signed.select("row", "digest", "grams", "bands").join(copies.select(F.col("first.row").alias("row")), "row")
    entries = stored(heads.select("digest", "grams", F.explode("bands").alias("bucket")), "band-entries")
    buckets = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.sum("grams").alias("weight"), F.bit_xor(F.xxhash64("digest")).alias("members")).where("n > 1")
    # Bands in which the same classes meet are worked on once.
    once = buckets.groupBy("n", "members", "weight").agg(F.min("bucket").alias("bucket"))
    blocks = F.greatest(F.ceil(F.col("weight") / block_grams), F.ceil(F.col("n") / block_members)).cast("int")
    met = entries.join(once.select("bucket", blocks.alias("blocks")), "bucket").groupBy("digest").agg(F.collect_list(F.struct("bucket", "blocks")).alias("met"))
    # Most documents have neither copies nor a common band. This join tells them apart; only the others move again.
    marks = copies.join(met, "digest", "left").where("copies > 1 or met is not null")
    marked = stored(signed.drop("grams", "bands").join(marks, "digest", "left"), "marked")
    texts = marked.where("row = first.row and met is not null").select("digest", F.col(text_column).cast("binary").alias("text"), "met")
    at = texts.select("digest", "text", F.col("met.bucket").alias("buckets"), F.explode("met").alias("m"))
    at = at.select("digest", "text", "buckets", "m.*").withColumn("block", F.pmod(F.xxhash64("digest", "bucket"), "blocks").cast("int"))
    dealt = at.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("bucket", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "digest", "buckets", "block", "text")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (m for batch in batches for first in range(0, batch.num_rows, 200) for m in batch.slice(first, 200).to_pylist())
        out = []
        for (bucket, i, j), own in groupby(members, itemgetter("bucket", "i", "j")):
            own = list(own)
            links, group = verify(own, bucket, i != j, n, similarity)
            out += [(own[k]["digest"], own[group[k]]["digest"], int(links[k])) for k in np.flatnonzero(links)]
            if len(out) > 5000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], names=["a", "b", "links"])
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], names=["a", "b", "links"])

    found = dealt.repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j").mapInArrow(link, "a binary, b binary, links long")
    found = stored(found, "links")
    linked = found.groupBy(F.col("a").alias("digest")).agg(F.sum("links").alias("n_links"))
    groups = components(found.select("a", "b")).withColumnRenamed("node", "digest")
    classes = copies.join(groups, "digest", "left").join(linked, "digest", "left").withColumn("component", F.coalesce("component", "digest"))
    # Classes that nothing is linked to and that have one document need no lookup.
    classes = classes.where("copies > 1 or n_links > 0")
    heads_of = classes.groupBy("component").agg(F.min("first").alias("head"))
    classes = stored(classes.join(heads_of, "component").select("digest", "copies", "n_links", "head"), "classes")
    alone = marked.where("copies is null").select(*docs.columns, F.col(id_column).alias("class_id"), F.lit(0).cast("long").alias("n_links"), F.lit(1).cast("long").alias("copies"), F.lit(True).alias("kept"))
    others = marked.where("copies is not null").drop("copies", "first", "met").join(classes, "digest", "left")
    single = F.col("head").isNull()
    return alone.unionByName(
        others.select(
            *docs.columns,
            F.when(single, F.col(id_column)).otherwise(F.col("head.id")).alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("copies", F.lit(1)).alias("copies"),
            (single | (F.col("row") == F.col("head.row"))).alias("kept"),
        )
    )


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each class, with its columns unchanged."""
    plain, names = shielded(docs)
    return unshielded(near_duplicates(plain, names[id_column], names[text_column]).where("kept"), names)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the class of its near copies and the number of its links."""
    return near_duplicates(read_corpus(spark, data_dir).select("doc_id", "text")).drop("text")
