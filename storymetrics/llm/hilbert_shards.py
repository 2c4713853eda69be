"""Sharding along a Hilbert curve over document metadata.

Every dimension is quantised at the quantiles of its own distribution, so the
cells of the grid are about equally full. Rows are sorted by the index of their
cell on the Hilbert curve and the sorted run is cut into shards of equal
counts. Neighbours on the curve are neighbours in every dimension, so each
shard covers a small range of each, and a filter on any of them skips files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storymetrics.llm.tables import read_corpus, shielded, stored, without

ADDED = ("hilbert", "shard", "slot")


def text_cuts(docs: DataFrame, texts: list[str], cells: int) -> dict[str, list[str | None]]:
    """The values of each text column at the quantiles that cut its rows into ``cells`` equal parts.

    Whole values are compared, byte by byte, and a missing one sorts first.
    Only distinct values with their counts are sorted, over many tasks.
    """
    if not texts:
        return {}
    pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("column"), F.col(c).alias("value")) for i, c in enumerate(texts)])).alias("v")
    counts = docs.select(pairs).groupBy("v.column", "v.value").agg(F.count(F.lit(1)).alias("n"))
    run = stored(counts.orderBy("column", "value").withColumn("task", F.spark_partition_id()), "text-values")
    sizes = run.groupBy("task").agg(F.sum("n").alias("rows"))
    # One row for each sort task.
    before = sizes.select("task", (F.sum("rows").over(Window.orderBy("task")) - F.col("rows")).alias("before"), F.sum("rows").over(Window.partitionBy()).alias("total"))
    upto = F.sum("n").over(Window.partitionBy("task").orderBy("column", "value"))
    # Every column has as many rows as the table, so the columns lie one after the other at equal distances.
    placed = run.join(F.broadcast(before), "task").withColumn("last", F.col("before") + upto).withColumn("size", F.expr(f"total div {len(texts)}"))
    passed = placed.withColumn("cuts", F.expr(f"(last - column * size) * {cells} div size - (last - n - column * size) * {cells} div size"))
    # At most one row for each cut comes back.
    found = passed.where("cuts > 0").orderBy("column", "value").select("column", "value", "cuts").collect()
    return {c: [r["value"] for r in found if r["column"] == i for _ in range(r["cuts"])][: cells - 1] for i, c in enumerate(texts)}


def coordinates(docs: DataFrame, dimensions: list[str], bits: int, accuracy: int) -> Column:
    """An array with each dimension's number of quantiles below the row's value: 2 ** ``bits`` cells, whatever the distribution."""
    kinds, cells = dict(docs.dtypes), 1 << bits
    texts = text_cuts(docs, [c for c in dimensions if kinds[c] == "string"], cells)
    numbers = {c: F.coalesce(F.col(c).cast("double"), F.lit(float("-inf"))) for c in dimensions if c not in texts}
    found = docs.agg(F.lit(0), *[F.percentile_approx(k, [i / cells for i in range(1, cells)], accuracy).alias(c) for c, k in numbers.items()]).first()

    def above(c: str) -> list[Column]:
        if c in texts:
            return [F.col(c).isNotNull() if cut is None else F.col(c) > F.lit(cut) for cut in texts[c]]
        return [numbers[c] > F.lit(cut) for cut in found[c] or []]

    return F.array(*[sum([F.when(over, 1).otherwise(0) for over in above(c)], F.lit(0)) for c in dimensions])


def hilbert_index(cells: Column, dimensions: int, bits: int) -> Column:
    """The position on the Hilbert curve of an array of ``dimensions`` coordinates of ``bits`` bits each.

    The usual transposed form: undo the rotations from the highest bit down,
    Gray-encode, and interleave the bits.
    """
    if dimensions == 1:
        return F.get(cells, 0).cast("long")
    n = dimensions

    def turn(x: Column, step: Column) -> Column:
        """One coordinate at one bit: exchange or invert the lower bits of the first coordinate."""
        i, low = step.i, step.low
        own, first = F.get(x, i), F.get(x, 0)
        invert = own.bitwiseAND(low + 1) != 0
        swap = F.when(invert, 0).otherwise(first.bitwiseXOR(own).bitwiseAND(low))
        return F.transform(x, lambda v, j: F.when(j == 0, v.bitwiseXOR(F.when(invert, low).otherwise(swap))).when(j == i, v.bitwiseXOR(swap)).otherwise(v))

    steps = F.array(*[F.struct(F.lit(i).alias("i"), F.lit((1 << bit) - 1).alias("low")) for bit in range(bits - 1, 0, -1) for i in range(n)])
    turned = F.aggregate(cells, F.array().cast("array<int>"), lambda s, v: F.concat(s, F.array(v.cast("int"))))
    if bits > 1:
        turned = F.aggregate(steps, turned, turn)
    # Gray code: each coordinate takes in all before it.
    gray = F.aggregate(turned, F.array().cast("array<int>"), lambda s, v: F.concat(s, F.array(v.bitwiseXOR(F.coalesce(F.try_element_at(s, F.lit(-1)), F.lit(0))))))
    fix = F.aggregate(
        F.array(*[F.lit(1 << bit) for bit in range(bits - 1, 0, -1)] or [F.lit(0)]),
        F.struct(gray.alias("g"), F.lit(0).alias("t")),
        lambda s, q: F.struct(s.g.alias("g"), F.when(F.get(s.g, n - 1).bitwiseAND(q) != 0, s.t.bitwiseXOR(q - 1)).otherwise(s.t).alias("t")),
    )
    places = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(1 << bit).alias("q")) for bit in range(bits - 1, -1, -1) for i in range(n)])
    return F.transform(
        F.array(fix), lambda f: F.aggregate(places, F.lit(0).cast("long"), lambda s, p: s * 2 + F.when(F.get(f.g, p.i).bitwiseXOR(f.t).bitwiseAND(p.q) != 0, 1).otherwise(0))
    )[0]


def hilbert_shards(docs: DataFrame, dimensions: list[str], shards: int, order: list[str], bits: int = 4, accuracy: int = 10_000) -> DataFrame:
    """``docs`` with hilbert (curve index), shard (from 0) and slot (place in the shard, from 0).

    Shard sizes differ by one row at most. ``order`` names columns that settle
    the order within a cell; rows that repeat all of them may swap places. A
    cell that holds a third of the corpus is sorted by these columns over many
    tasks. Columns of ``docs`` with one of the new names are replaced.
    """
    plain, names = shielded(without(docs, ADDED))
    cells = coordinates(plain, [names[d] for d in dimensions], bits, accuracy)
    indexed = plain.withColumn("cells", cells).withColumn("hilbert", hilbert_index(F.col("cells"), len(dimensions), bits)).drop("cells")
    ordered = indexed.orderBy("hilbert", *[names[c] for c in order], F.xxhash64(*names.values()))
    # The sorted run is written once with each row's task and place in it; counts of the tasks before give its global place.
    run = stored(ordered.withColumn("task", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()), "hilbert-run")
    sizes = run.groupBy("task").agg(F.count(F.lit(1)).alias("rows"), F.min("row").alias("first"))
    # One row for each sort task.
    before = sizes.select("task", "first", (F.sum("rows").over(Window.orderBy("task")) - F.col("rows")).alias("before"), F.sum("rows").over(Window.partitionBy()).alias("total"))
    place = F.col("before") + F.col("row") - F.col("first")
    shard = F.expr(f"int((before + row - first) * {shards} div total)")
    start = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    out = run.join(F.broadcast(before), "task").withColumn("shard", shard)
    return out.select(*[F.col(new).alias(old) for old, new in names.items()], "hilbert", "shard", (place - start).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as a folder ``shard=N`` below ``path``, its rows in slot order."""
    parts = sharded.select(F.max("shard")).first()[0]
    sharded.repartitionByRange((parts or 0) + 1, "shard", "slot").sortWithinPartitions("shard", "slot").write.mode("errorifexists").partitionBy("shard").parquet(path)


def curve_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Every document's place in ``shards`` files ordered by language, source and size."""
    docs = read_corpus(spark, data_dir).select(
        "doc_id",
        "lang",
        "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    placed = hilbert_shards(docs, ["lang", "source", "size"], shards, ["text_crc32", "doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "hilbert")
