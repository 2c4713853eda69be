"""SimHash near-duplicates by the generalised pigeonhole principle.

The 64 bits of a fingerprint are divided into parts, correlated bits together,
and each part gets a threshold of its own, -1 for none. If the thresholds add up
to the distance less the number of parts plus one, two fingerprints within the
distance lie within the threshold in at least one part. Dynamic programming
chooses the thresholds with the fewest estimated candidates, counted over all
fingerprints. Each fingerprint is then looked up under its bits of a part, and
where the threshold allows it under those with some bits flipped, and all that
meet are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb, inf

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storymetrics.llm.components import components
from storymetrics.llm.tables import read_corpus, stored

BITS = 64
SEED = 42
# Writing and sorting one key takes about as long as comparing this many pairs.
PAIRS_A_KEY = 200


def shingle_hashes(text: bytes | None, n: int) -> list[int]:
    """XXH64 of each run of ``n`` words, repeats included; fewer words are one run, and no words have none."""
    words = (text or b"").lower().split()
    runs = map(b" ".join, zip(*(words[i:] for i in range(n)))) if len(words) > n else [b" ".join(words)] if words else []
    return [xxhash.xxh64_intdigest(r, SEED) for r in runs]


def fingerprints(texts: list[bytes | None], n: int, most: int = 1 << 16) -> np.ndarray:
    """For each text the bits that over half of its hashes have set."""
    ones, sizes = np.zeros((len(texts), BITS), np.int64), np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        hashes = np.array(shingle_hashes(text, n), ">u8")
        sizes[i] = len(hashes)
        for first in range(0, len(hashes), most):
            part = hashes[first : first + most].view(np.uint8).reshape(-1, 8)
            ones[i] += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * ones > sizes[:, None], axis=1).view(">i8").ravel().astype(np.int64)


def with_fingerprints(docs: DataFrame, id_column: str, text_column: str, n: int = 3) -> DataFrame:
    """The identifier of each document and its fingerprint, a long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                found = fingerprints(batch.column(1).cast(pa.binary()).to_pylist(), n)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], names=["id", "fingerprint"])

    kind = dict(docs.dtypes)[id_column]
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(run, f"id {kind}, fingerprint long")


def correlations(prints: DataFrame) -> np.ndarray:
    """How strongly each two bits go together over all of ``prints`` (fingerprint), from 0 to 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            bits = np.unpackbits(batch.column(0).to_numpy().astype(">i8").view(np.uint8).reshape(-1, 8), axis=1)
            # A column of ones gives the counts of single bits and of all rows.
            bits = np.hstack([bits, np.ones((len(bits), 1), np.uint8)]).astype(np.float32)
            both += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(range(both.size)), pa.array(both.ravel())], names=["cell", "n"])

    counted = prints.select("fingerprint").mapInArrow(run, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    both = np.zeros((BITS + 1) ** 2)
    for cell, n in counted.collect():
        both[cell] = n
    both = both.reshape(BITS + 1, BITS + 1) / max(both[-1], 1)
    share = both[-1, :-1]
    spread = np.sqrt(share * (1 - share))
    off = np.abs(both[:-1, :-1] - np.outer(share, share))
    return np.divide(off, np.outer(spread, spread), out=np.zeros_like(off), where=np.outer(spread, spread) > 1e-12)


def correlated_parts(together: np.ndarray, parts: int) -> list[int]:
    """Masks of ``parts`` groups of bits of near equal size, each grown from a bit by those that go with it most."""
    left, masks = set(range(BITS)), []
    for part in range(parts):
        members: list[int] = []
        for _ in range(len(left) // (parts - part)):
            among = members or sorted(left)
            members.append(max(sorted(left), key=lambda b: together[b, among].sum()))
            left.remove(members[-1])
        masks.append(sum(1 << (BITS - 1 - b) for b in members))
    return masks


def signed(mask: int) -> int:
    """A 64-bit mask as the long of the same bits."""
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def expected_costs(masks: list[int], colliding: list[int], rows: int, distance: int) -> list[list[float]]:
    """For each part and each threshold from 0 the estimated work: pairs that meet, and keys to write.

    ``colliding`` counts the pairs of fingerprints that agree in a part. Those
    that differ in k of its w bits are taken to be as many as if the part had
    random bits of the same entropy.
    """
    costs = []
    for mask, pairs in zip(masks, colliding, strict=True):
        width = mask.bit_count()
        agree = (max(pairs, 1) / max(rows * (rows - 1) / 2, 1)) ** (1 / width)
        odds = (1 - agree) / agree
        own, meeting, keys = [], 0.0, 0
        for k in range(distance + 1):
            meeting += pairs * comb(width, k) * odds**k
            keys += comb(width, k)
            own.append(meeting + PAIRS_A_KEY * rows * (keys + 1) / 2)
        costs.append(own)
    return costs


def allot_thresholds(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """The least total cost and thresholds of -1 or more that add up to ``distance`` less the parts plus one."""
    # Counted from -1, the thresholds add up to distance + 1, whatever the number of parts.
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for own in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t, more in enumerate([0.0, *own]):
                if used + t <= distance + 1:
                    step[used + t] = min(step.get(used + t, (inf, [])), (cost + more, [*chosen, t - 1]))
        best = step
    return best[distance + 1]


def choose_parts(prints: DataFrame, distance: int) -> list[tuple[int, int]]:
    """The mask and threshold of each part to search, the cheapest of all numbers of parts by the estimate."""
    together = correlations(prints)
    choices = [correlated_parts(together, parts) for parts in range(min(2, distance + 1), distance + 2)]
    masks = [signed(m) for choice in choices for m in choice]
    parts = F.array(*[F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("own")) for i, m in enumerate(masks)])
    sizes = prints.select(F.explode(parts).alias("p")).groupBy("p.part", "p.own").agg(F.count(F.lit(1)).alias("n"))
    pairs = (F.col("n") * (F.col("n") - 1)).cast("decimal(38,0)")
    found = {r.part: r for r in sizes.groupBy("part").agg((F.sum(pairs) / 2).cast("double").alias("pairs"), F.sum("n").alias("rows")).collect()}
    plans, at = [], 0
    for choice in choices:
        own = [found[i] for i in range(at, at + len(choice)) if i in found]
        at += len(choice)
        if own:
            cost, thresholds = allot_thresholds(expected_costs(choice, [r.pairs for r in own], own[0].rows, distance), distance)
            plans.append((cost, [(m, t) for m, t in zip(choice, thresholds, strict=True) if t >= 0]))
    return min(plans)[1] if plans else []


def probes(mask: int, threshold: int) -> list[int]:
    """The patterns of 1 to ``threshold`` bits of ``mask``."""
    bits = [1 << b for b in range(BITS) if mask >> b & 1]
    return [signed(sum(c)) for k in range(1, threshold + 1) for c in combinations(bits, k)]


def connect(bucket: np.ndarray, value: np.ndarray, probe: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within ``distance`` that join all linked values of each bucket; ``bucket`` is sorted.

    Each value is compared with the next in its bucket, then the one after that,
    and so on. A link between values that are joined already is left out.
    """
    group = np.arange(len(value))
    at, links = np.arange(len(value)), []
    for ahead in range(1, len(value)):
        at = at[at + ahead < len(value)]
        at = at[bucket[at] == bucket[at + ahead]]
        if not len(at):
            break
        other = at + ahead
        differing = np.bitwise_count((value[at] ^ value[other]).view(np.uint64))
        close = (differing <= distance) & (group[at] != group[other]) & ~(probe[at] & probe[other])
        a, b = at[close], other[close]
        if len(a):
            links.append((a, b))
            group[np.maximum(group[a], group[b])] = np.minimum(group[a], group[b])
            while (group != group[group]).any():
                group = group[group]
    a, b = (np.concatenate(side) if links else np.zeros(0, np.int64) for side in (zip(*links, strict=True) if links else ((), ())))
    return value[a], value[b]


def near_links(prints: DataFrame, distance: int = 3, block: int = 2048) -> DataFrame:
    """Links (a, b) that connect all of ``prints`` (fingerprint, each once) that differ in at most ``distance`` bits.

    A bucket with more than ``block`` members is cut into blocks, and each two
    blocks meet in a group of their own, so no task gathers a large bucket.
    """
    entries = []
    for mask, threshold in choose_parts(prints, distance):
        own = F.col("fingerprint").bitwiseAND(F.lit(signed(mask)))
        keys = [F.struct(own.alias("own"), F.lit(False).alias("probe"))]
        flips = probes(mask, threshold)
        if flips:
            # Of two values that differ in a part, the one with the lesser bits looks the other up.
            tried = F.transform(F.array(*map(F.lit, flips)), lambda f: F.struct(own.bitwiseXOR(f).alias("own"), F.lit(True).alias("probe")))
            keys = F.concat(F.array(*keys), F.filter(tried, lambda k: k.own > own))
        else:
            keys = F.array(*keys)
        entries.append(prints.select(F.lit(signed(mask)).alias("mask"), "fingerprint", F.explode(keys).alias("k")).select("mask", "k.*", "fingerprint"))
    if not entries:
        return prints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    every = entries[0]
    for more in entries[1:]:
        every = every.unionByName(more)
    sizes = every.groupBy("mask", "own").agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("probe")).alias("found")).where("n > 1 and found > 0")
    met = every.join(sizes.select("mask", "own", F.ceil(F.col("n") / block).cast("int").alias("blocks")), ["mask", "own"])
    met = met.withColumn("i", F.pmod(F.xxhash64("fingerprint"), "blocks").cast("int")).withColumn("j", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = met.select(F.xxhash64("mask", "own", F.least("i", "j"), F.greatest("i", "j")).alias("bucket"), "fingerprint", "probe")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pa.concat_batches([rest, batch])
            bucket = rest.column(0).to_numpy()
            # The last bucket may go on in the next batch.
            cut = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
            if cut:
                yield linked(rest.slice(0, cut))
                rest = rest.slice(cut)
        if rest is not None:
            yield linked(rest)

    def linked(rows: pa.RecordBatch) -> pa.RecordBatch:
        columns = [c.to_numpy(zero_copy_only=False) for c in rows.columns]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in connect(*columns, distance)], names=["a", "b"])

    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "a long, b long").distinct()


def simhash_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", n: int = 3, distance: int = 3) -> DataFrame:
    """The identifier of each document, its fingerprint in hexadecimal, and its component_id.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A
    bit of the fingerprint is 1 if it is set in over half of the hashes of all
    ``n``-word runs; a text without words, or a missing one, has no bit set.
    Documents whose fingerprints differ in at most ``distance`` bits are linked,
    and component_id is the smallest identifier that can be reached by links, the
    document's own included. Other columns are ignored.
    """
    prints = stored(with_fingerprints(docs, id_column, text_column, n), "fingerprints")
    once = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct-fingerprints")
    groups = stored(components(near_links(once, distance)), "fingerprint-groups").withColumnRenamed("node", "fingerprint")
    placed = once.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    reached = placed.join(least, "component").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return prints.join(reached, "fingerprint").select(F.col("id").alias(id_column), digits, "component_id")


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and the group of documents whose fingerprints are near."""
    return simhash_groups(read_corpus(spark, data_dir))
