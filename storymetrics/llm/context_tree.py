"""Language-model scores by context-tree weighting over bytes.

Each byte is coded as eight binary decisions. For every decision and every
context of up to ``depth`` bytes before it, a Krichevsky-Trofimov estimate comes
from corpus counts, and the estimates of all depths are mixed by how well each
would have coded the corpus. Every context counts, however rare, so the model
grows with the corpus. It stays a table: contexts that end with the same bytes
are weighted together in one task, and only the sums for the shortest contexts
meet on the driver.

A gram is a context of ``depth`` bytes and the byte after it, as one number. A
node is one decision after one context: the context, then a byte with a leading
one and the bits decided so far.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storymetrics.llm.tables import read_corpus, stored

#: Contexts that share so many last bytes are weighted in one task.
SHARED = 3

Levels = list[tuple[np.ndarray, np.ndarray, np.ndarray]]


def grams_of(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The gram of each byte and of the end of each text, and the position of its text. Zero bytes fill the context before a text and end it."""
    joined = np.frombuffer(b"".join(bytes(depth) + t + b"\0" for t in texts), np.uint8)
    sizes = np.array([len(t) + 1 for t in texts])
    code = np.zeros(len(joined) - depth, np.uint64)
    for i in range(depth + 1):
        code <<= np.uint64(8)
        code |= joined[i : len(joined) - depth + i]
    # The bytes that fill the context of the next text are not coded.
    scored = np.ones(len(code), bool)
    ends = np.cumsum(sizes + depth)[:-1] - depth
    for i in range(depth):
        scored[ends + i] = False
    return code[scored], np.repeat(np.arange(len(texts), dtype=np.int32), sizes)


def gram_counts(texts: DataFrame, depth: int, batch_bytes: int = 4 << 20) -> DataFrame:
    """gram, n (how often it is in training texts) and seen (in all texts). ``texts`` has a binary column and a boolean one, true for training."""

    def count(batch: list[bytes], train: list[bool]) -> Iterator[pa.RecordBatch]:
        grams, text = grams_of(batch, depth)
        grams <<= np.uint64(1)
        grams |= np.array(train, np.uint8)[text]
        keys, seen = np.unique(grams, return_counts=True)
        whole = pa.RecordBatch.from_arrays([pa.array((keys >> np.uint64(1)).astype(np.int64)), pa.array(seen * (keys & np.uint64(1)).astype(np.int64)), pa.array(seen)], names=["gram", "n", "seen"])
        yield from (whole.slice(i, 50_000) for i in range(0, len(keys), 50_000))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, train, size = [], [], 0
        for batch in batches:
            for text, trains in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                held.append((text or b"").lower())
                train.append(bool(trains))
                size += len(held[-1])
                if size > batch_bytes:
                    yield from count(held, train)
                    held, train, size = [], [], 0
        if held:
            yield from count(held, train)

    return texts.mapInArrow(run, "gram long, n long, seen long").groupBy("gram").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """log of the gamma function for x >= 0.5: Stirling's series after a shift by eight."""
    shift = sum(np.log(x + i) for i in range(8))
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - shift


def estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """log of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def decisions(gram: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The nodes of these grams with their counts of zeros and ones, and for each gram its eight nodes' positions and bits."""
    byte, bit = gram[:, None] & 255, np.arange(8)
    nodes, at = np.unique((gram[:, None] - byte) | 1 << bit | byte >> (8 - bit), return_inverse=True)
    at, bits = at.reshape(-1, 8), byte >> (7 - bit) & 1
    ones = np.bincount(at.ravel(), (bits * n[:, None]).ravel(), len(nodes))
    return nodes, np.bincount(at.ravel(), np.repeat(n, 8), len(nodes)) - ones, ones, at, bits


def weigh(sizes: range, nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None = None) -> tuple[Levels, tuple[np.ndarray, ...]]:
    """Weight contexts of the falling ``sizes``, of which the first has ``nodes``.

    ``below`` is the log probability that the longer contexts give a node's
    decisions, None for the longest. Returned are, for each size, the weight of
    its own estimate, the estimate of a one and the position of the node without
    the context's first byte; then those nodes with zeros, ones and below.
    """
    levels = []
    for size in sizes:
        own = estimate(zeros, ones)
        weighted = own if below is None else np.logaddexp(own, below) - np.log(2)
        stop = np.ones(len(own)) if below is None else np.exp(own - np.log(2) - weighted)
        nodes, up = np.unique(nodes & ((1 << 8 * size) - 1), return_inverse=True)
        levels.append((stop, (ones + 0.5) / (zeros + ones + 1), up))
        zeros, ones, below = (np.bincount(up, v, len(nodes)) for v in (zeros, ones, weighted))
    return levels, (nodes, zeros, ones, below)


def mix(levels: Levels, mixed: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From short contexts to long ones: the mixed probability of a one, and the weight that is left for longer contexts."""
    for stop, one, up in reversed(levels):
        mixed, left = mixed[up] + left[up] * stop * one, left[up] * (1 - stop)
    return mixed, left


def gram_logs(counts: DataFrame, depth: int, least: int = 50_000) -> DataFrame:
    """gram, seen and log, the log10 probability of its last byte after its context, for each row of ``gram_counts``.

    A task weights at least ``least`` grams at once where it has them, and
    those of one ending always together.
    """
    shared = min(SHARED, depth)
    ending = F.shiftrightunsigned("gram", 8).bitwiseAND((1 << 8 * shared) - 1)
    dealt = counts.select("gram", "n", "seen", ending.alias("ending")).repartition("ending").sortWithinPartitions("ending")
    local = range(depth, shared - 1, -1)

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        held, size = [], 0
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if size + batch.num_rows > least and batch.num_rows:
                # Rows of the last ending may go on in the next batch.
                whole = [np.concatenate(c) for c in zip(*held, columns, strict=True)]
                cut = np.searchsorted(whole[3], whole[3][-1])
                if cut:
                    yield [c[:cut] for c in whole]
                held, size = [[c[cut:] for c in whole]], len(whole[3]) - cut
            else:
                held.append(columns)
                size += batch.num_rows
        if size:
            yield [np.concatenate(c) for c in zip(*held, strict=True)]

    def up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for gram, n, _, _ in groups(batches):
            _, found = weigh(local, *decisions(gram, n)[:3])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["node", "zeros", "ones", "below"])

    sums = dealt.mapInArrow(up, "node long, zeros double, ones double, below double").groupBy("node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "below")]).toArrow().sort_by("node")
    nodes, *rest = (c.to_numpy() for c in sums.columns)
    levels, _ = weigh(range(shared - 1, -1, -1), nodes, *rest)
    model = counts.sparkSession.sparkContext.broadcast((nodes, *mix(levels, np.zeros(1), np.ones(1))))

    def down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short, mixed, left = model.value
        for gram, n, seen, _ in groups(batches):
            *counted, at, bits = decisions(gram, n)
            levels, (above, *_) = weigh(local, *counted)
            where = np.searchsorted(short, above)
            one = mix(levels, mixed[where], left[where])[0][at]
            log = np.log10(np.maximum(np.where(bits == 1, one, 1 - one), 1e-12)).sum(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(seen), pa.array(log)], names=["gram", "seen", "log"])

    return dealt.mapInArrow(down, "gram long, seen long, log double")


def score_texts(texts: list[bytes], depth: int, grams: np.ndarray, logs: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """For each text the sum of ``logs`` over its grams among ``grams`` (ascending), and its other grams with their counts."""
    found, text = grams_of(texts, depth)
    # Six bytes of gram and two of text sort as one number.
    found <<= np.uint64(16)
    found |= text.astype(np.uint16)
    pairs, times = np.unique(found, return_counts=True)
    gram, text = (pairs >> np.uint64(16)).astype(np.int64), (pairs & np.uint64(0xFFFF)).astype(np.int64)
    first = np.append(True, gram[1:] != gram[:-1])
    each = gram[first]
    at = np.searchsorted(grams, each)
    known = np.append(grams, -1)[at] == each
    which = np.cumsum(first) - 1
    scores = np.bincount(text, times * np.where(known, np.append(logs, 0.0)[at], 0.0)[which], len(texts))
    rare = np.flatnonzero(~known[which])
    rare = rare[np.argsort(text[rare], kind="stable")]
    ends = np.append(0, np.cumsum(np.bincount(text[rare], minlength=len(texts))))
    return scores, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(gram[rare]), pa.array(times[rare])], names=["gram", "times"]))


def word_counts(texts: DataFrame, most: int = 500_000) -> DataFrame:
    """word, in lower case, and n over all texts (one binary column); the empty word is the end of a text. ``most`` bounds a task's memory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found.update((text or b"").lower().split())
                found[b""] += 1
                if len(found) > most:
                    yield from send(found)
                    found = Counter()
        yield from send(found)

    def send(found: Counter) -> Iterator[pa.RecordBatch]:
        if found:
            whole = pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], names=["word", "n"])
            yield from (whole.slice(i, 50_000) for i in range(0, len(found), 50_000))

    return texts.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, most: int, n: str = "n") -> DataFrame:
    """The rows above the lowest count ``n`` that at most ``most`` rows reach, to an eighth of a power of two."""
    level = F.floor(F.log2(n) * 8)
    levels, reached, lowest = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect(), 0, None
    for row in levels:
        reached += row["count"]
        if reached > most:
            break
        lowest = row["level"]
    return counts.where(level >= lowest) if lowest is not None else counts.limit(0)


def score_documents(docs: DataFrame, train: str = "train", id_column: str = "doc_id", text_column: str = "text", depth: int = 5, common: int = 200_000, common_grams: int = 1_000_000) -> DataFrame:
    """One row per row of ``docs``: scores of its whole text, learned from the rows whose ``train`` column is true.

    A-Z count as lower case, a null text as empty. score is the log10
    probability of the text's bytes and its end under the context tree, and
    bits_per_byte its code length. n_tokens, n_known (seen in training),
    train_tokens and base_score belong to the unigram model with one added to
    each count, where the end is a token too. The counts of the ``common`` most
    frequent words and the probabilities of the ``common_grams`` most frequent
    grams are sent to the executors; all others are looked up by a join.
    ``depth`` is 1 to 5.
    """
    texts = docs.where(F.col(train)).select(F.col(text_column).cast("binary"))
    counts = stored(word_counts(texts), "word-counts")
    tokens, words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    all_ = tokens + words + 1
    top = most_frequent(counts, common).toArrow()
    grams = stored(gram_counts(docs.select(F.col(text_column).cast("binary"), F.col(train)), depth), "gram-counts")
    grams = stored(gram_logs(grams, depth), "gram-logs")
    often = most_frequent(grams, common_grams, "seen").select("gram", "log").toArrow().sort_by("gram")
    model = docs.sparkSession.sparkContext.broadcast((often.column("gram").to_numpy(), often.column("log").to_numpy(), dict(zip(top.column("word").to_pylist(), np.log10((top.column("n").to_numpy() + 1) / all_).tolist(), strict=True))))
    schema = f"`{id_column}` {dict(docs.dtypes)[id_column]}, train boolean, n_bytes long, n_tokens long, known long, base double, score double, rare array<binary>, rare_grams array<struct<gram: long, times: long>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, chances, logs = model.value
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                texts = [(t or b"").lower() for t in batch.column(2).to_pylist()]
                rows = []
                for text in texts:
                    found = [*text.split(), b""]
                    rare = [w for w in found if w not in logs]
                    rows.append((len(text), len(found), len(found) - len(rare), sum(logs[w] for w in found if w in logs), rare))
                size, n, known, base, rare = zip(*rows, strict=True)
                scores, rare_grams = score_texts(texts, depth, often, chances)
                columns = [*batch.columns[:2], pa.array(size), pa.array(n), pa.array(known), pa.array(base, pa.float64()), pa.array(scores), pa.array(rare, pa.list_(pa.binary())), rare_grams]
                yield pa.RecordBatch.from_arrays(columns, names=[id_column, "train", "n_bytes", "n_tokens", "known", "base", "score", "rare", "rare_grams"])

    scored = docs.select(id_column, F.coalesce(F.col(train), F.lit(False)).alias("train"), F.col(text_column).cast("binary").alias("text")).mapInArrow(run, schema)
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count(F.lit(1)).alias("times")).join(counts, "word", "left")
    looked_up = rare.groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(float(all_)))).alias("more_base"),
    )
    rare_grams = scored.select("row", F.inline("rare_grams")).join(grams, "gram").groupBy("row").agg(F.sum(F.col("times") * F.col("log")).alias("more_score"))
    return scored.join(looked_up, "row", "left").join(rare_grams, "row", "left").withColumn("score", F.col("score") + F.coalesce("more_score", F.lit(0.0))).select(
        id_column,
        "train",
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        "score",
        (-F.col("score") / F.log10(F.lit(2.0)) / (F.col("n_bytes") + 1)).alias("bits_per_byte"),
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's scores, learned from six of seven folds of the documents."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 != 2, F.lit(True)).alias("train"))
    return score_documents(docs).withColumn("held_out", ~F.col("train")).drop("train")
