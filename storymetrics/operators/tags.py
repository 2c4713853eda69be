"""Tag frequencies and with/without contrasts.

Contrasts never build one flag column per tag or pair works with tags they
lack: each work contributes one row per tag it holds and one that stands for the
work itself. One aggregate of these rows gives the "with" side of each tag and
the show's total, and the "without" side is their difference.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storymetrics.functions.aggregates import ratio, rows
from storymetrics.functions.cells import CATEGORY_LABELS, WARNING_LABELS
from storymetrics.functions.lists import normalize_relationships
from storymetrics.operators.ranking import top_n

# Tag kinds counted by ``tag_frequency``: output name and the works column.
FREQUENCY_KINDS = ["other_tags", "warnings", "relationships"]


def tag_column(kind: str) -> Column:
    """The works column for a tag kind; relationships are normalised to ``A/B``."""
    if kind == "relationships":
        return normalize_relationships(F.col("relationships"))
    return F.col(kind)


def tag_frequency(works: DataFrame, kinds: Sequence[str] = FREQUENCY_KINDS, by: Sequence[str] = ("corpus",)) -> DataFrame:
    """Occurrences of each tag per show and kind, repeats within a work included; one scan for all kinds."""
    def labelled(kind: str) -> Column:
        tagged = F.transform(tag_column(kind), lambda t: F.struct(F.lit(kind).alias("kind"), t.alias("tag")))
        return F.coalesce(tagged, F.array().cast("array<struct<kind:string,tag:string>>"))

    pairs = F.flatten(F.array(*[labelled(k) for k in kinds]))
    exploded = works.select(*by, F.explode(pairs).alias("p")).select(*by, "p.kind", "p.tag")
    kept = exploded.where(F.col("tag").isNotNull() & (F.col("tag") != ""))
    return kept.groupBy(*by, "kind", "tag").agg(rows().alias("n"))


def top_tags(freq: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent tags per show and kind, ties by tag."""
    ranked = top_n(freq, [F.col("n").desc(), F.col("tag").asc()], n=n, by=["corpus", "kind"])
    return ranked.select("corpus", "kind", "rank", "tag", "n")


def tag_cloud_terms(freq: DataFrame, min_freq: int = 10, n: int = 30) -> DataFrame:
    """Free tags used at least ``min_freq`` times, the ``n`` most frequent per show."""
    frequent = freq.where((F.col("kind") == "other_tags") & (F.col("n") >= min_freq))
    ranked = top_n(frequent, [F.col("n").desc(), F.col("tag").asc()], n=n, by=["corpus"])
    return ranked.select("corpus", "rank", "tag", "n")


def contrast_counts(works: DataFrame, labels: dict[str, Sequence[str]], frequent: dict[str, int] | None = None) -> DataFrame:
    """Works and hits with each contrasted tag and in the whole show, from one pass over ``works``.

    ``labels`` names the tags to contrast of each kind, ``frequent`` how many of
    the most frequent ones of a kind to take instead (ties by tag). Each work
    gives one row for each of its tags and a marker row without a tag, which
    counts the work itself. A work holds a tag once, however often it is listed.
    Returns corpus, kind, tag, and works, hit_rows (works with hits) and hits of
    the tag and, as all_works, all_hit_rows and all_hits, of the show.
    """
    frequent = frequent or {}

    def entry(kind: str | None, tag: Column, first: Column) -> Column:
        return F.struct(F.lit(kind).cast("string").alias("kind"), tag.alias("tag"), first.alias("first"))

    def chosen(kind: str, wanted: Sequence[str]) -> Column:
        return F.transform(F.array_intersect(f"_{kind}", F.array(*map(F.lit, wanted))), lambda t: entry(kind, t, F.lit(True)))

    def all_uses(kind: str) -> Column:
        uses = F.transform(f"_{kind}", lambda t, i: entry(kind, t, F.array_position(f"_{kind}", t) == i + 1))
        return F.filter(uses, lambda e: e.tag != "")

    marker = F.array(entry(None, F.lit(None).cast("string"), F.lit(True)))
    entries = [*(chosen(k, wanted) for k, wanted in labels.items()), *map(all_uses, frequent)]
    every = F.flatten(F.array(marker, *[F.coalesce(e, F.slice(marker, 1, 0)) for e in entries]))
    held = works.select("corpus", "hits", *[tag_column(k).alias(f"_{k}") for k in (*labels, *frequent)])
    rows_ = held.select("corpus", "hits", F.explode(every).alias("e"))
    once = F.when(F.col("e.first"), F.col("hits"))
    counts = rows_.groupBy("corpus", F.col("e.kind").alias("kind"), F.col("e.tag").alias("tag")).agg(
        rows().alias("n"), F.count_if("e.first").alias("works"), F.count(once).alias("hit_rows"), F.sum(once).alias("hits")
    )
    # Few rows of each show are left from here on.
    most = max([1, *map(len, labels.values()), *frequent.values()])
    few = top_n(counts, [F.col("n").desc(), F.col("tag").asc()], n=most, by=["corpus", "kind"])
    for kind, n in frequent.items():
        few = few.where(~F.col("kind").eqNullSafe(kind) | (F.col("rank") <= n))
    show, measures = Window.partitionBy("corpus"), ["works", "hit_rows", "hits"]
    few = few.select("*", *[F.max(F.when(F.col("kind").isNull(), F.col(m))).over(show).alias(f"all_{m}") for m in measures])
    # The marker turns into the labels that no work of the show holds, the other rows stay.
    none = [F.struct(F.lit(k).alias("kind"), F.lit(t).alias("tag"), *[F.lit(0).cast("long").alias(m) for m in measures]) for k, own in labels.items() for t in own]
    own = F.array(F.struct("kind", "tag", *measures))
    spread = F.when(F.col("kind").isNotNull(), own).otherwise(F.array(*none) if none else F.slice(own, 1, 0))
    every = few.select("corpus", *[f"all_{m}" for m in measures], F.explode(spread).alias("e")).select("corpus", "e.*", *[f"all_{m}" for m in measures])
    return every.groupBy("corpus", "kind", "tag", *[f"all_{m}" for m in measures]).agg(*[F.sum(m).alias(m) for m in measures])


def _mean_hits() -> tuple[Column, Column]:
    """Mean hits of the works with a tag, and of those without it."""
    without = ratio(F.col("all_hits") - F.coalesce(F.col("hits"), F.lit(0)), F.col("all_hit_rows") - F.col("hit_rows"))
    return ratio("hits", "hit_rows"), without


def contrast(counts: DataFrame) -> DataFrame:
    """Works and mean hits with and without each tag of ``contrast_counts``. Sides with no works give no row."""
    sides = [(True, F.col("works")), (False, F.col("all_works") - F.col("works"))]
    structs = [F.struct(F.lit(c).alias("contains"), n.alias("works"), hits.alias("hits_per_work")) for (c, n), hits in zip(sides, _mean_hits(), strict=True)]
    return counts.select("corpus", "tag", F.explode(F.array(*structs)).alias("s")).select("corpus", "tag", "s.*").where(F.col("works") > 0)


def warning_contrast(works: DataFrame, labels: Sequence[str] = WARNING_LABELS) -> DataFrame:
    """Works and mean hits with and without each archive warning, per show."""
    return contrast(contrast_counts(works, {"warnings": labels}))


def category_contrast(works: DataFrame, labels: Sequence[str] = CATEGORY_LABELS) -> DataFrame:
    """Works and mean hits with and without each relationship category, per show."""
    return contrast(contrast_counts(works, {"categories": labels}))


def relationship_contrast(works: DataFrame, n: int = 4) -> DataFrame:
    """Works and mean hits with and without each show's ``n`` most frequent pairings."""
    return contrast(contrast_counts(works, {}, {"relationships": n}))


def tag_lift(works: DataFrame, n: int = 4) -> DataFrame:
    """Prevalence of each contrasted tag, and the gap and ratio of mean hits with it against without.

    The tags are the archive warnings, the relationship categories and each
    show's ``n`` most frequent pairings.
    """
    counts = contrast_counts(works, {"warnings": WARNING_LABELS, "categories": CATEGORY_LABELS}, {"relationships": n})
    held, lacking = _mean_hits()
    return counts.select(
        "corpus",
        "kind",
        "tag",
        F.col("works").alias("with_works"),
        (F.col("all_works") - F.col("works")).alias("without_works"),
        ratio("works", "all_works").alias("prevalence"),
        (held - lacking).alias("hits_gap"),
        ratio(held, lacking).alias("hits_ratio"),
    )


def tag_pairs(works: DataFrame, min_works: int = 10) -> DataFrame:
    """Pairs of free tags that at least ``min_works`` works of a show have together.

    lift compares that number with the one expected by chance, mean_hits_both and
    mean_hits_one the works with both tags and with exactly one. A pair can't be
    more frequent than its tags, so rare tags are dropped before works are
    expanded into pairs.
    """
    tags = F.filter(F.array_distinct("other_tags"), lambda t: t != "")
    held = works.select("x", "corpus", "hits", F.explode(tags).alias("tag"))
    measures = [rows().alias("works"), F.count("hits").alias("hit_rows"), F.coalesce(F.sum("hits"), F.lit(0)).alias("hits")]
    frequent = held.groupBy("corpus", "tag").agg(*measures).where(F.col("works") >= min_works)
    kept = held.join(frequent.select("corpus", "tag"), ["corpus", "tag"], "left_semi")
    lists = kept.groupBy("x", "corpus", "hits").agg(F.sort_array(F.collect_list("tag")).alias("tags")).where(F.size("tags") > 1)
    first = lists.select("corpus", "hits", "tags", F.posexplode("tags").alias("i", "tag_a"))
    pairs = first.select("corpus", "hits", "tag_a", F.explode(F.slice("tags", F.col("i") + 2, F.size("tags"))).alias("tag_b"))
    both = pairs.groupBy("corpus", "tag_a", "tag_b").agg(*measures).where(F.col("works") >= min_works)

    def alone(side: str) -> DataFrame:
        return frequent.select("corpus", F.col("tag").alias(f"tag_{side}"), *[F.col(m).alias(f"{m}_{side}") for m in ("works", "hit_rows", "hits")])

    joined = both.join(alone("a"), ["corpus", "tag_a"]).join(alone("b"), ["corpus", "tag_b"])
    joined = joined.join(works.groupBy("corpus").agg(rows().alias("all_works")), "corpus")
    one = {m: F.col(f"{m}_a") + F.col(f"{m}_b") - 2 * F.col(m) for m in ("hits", "hit_rows")}
    return joined.select(
        "corpus",
        "tag_a",
        "tag_b",
        "works",
        (F.col("works").cast("double") * F.col("all_works") / (F.col("works_a").cast("double") * F.col("works_b"))).alias("lift"),
        ratio("hits", "hit_rows").alias("mean_hits_both"),
        ratio(one["hits"], one["hit_rows"]).alias("mean_hits_one"),
    )
