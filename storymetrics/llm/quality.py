"""Quality rules whose thresholds come from the corpus itself.

Each document is measured with built-in functions only. Quantile sketches of
the measures, one per language and source, replace fixed cut-offs: a document
is rejected when a measure lies far outside what most of its own group has. The
sketches merge, and the fewer documents a group has, the more its limits lean on
the merged sketch of its language.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storymetrics.llm.tables import read_corpus, shielded, stored, unshielded, without

#: ASCII white space, which separates words.
SPACE = " \t\n\x0b\f\r"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

#: The rates with adaptive limits: how many spreads beyond its outer quantile a value is accepted, and how far if the spread is zero.
REACH = {"symbols_per_word": (3.0, 0.15), "duplicate_line_share": (60.0, 0.4), "repeated_word_share": (60.0, 0.4), "word_length": (6.0, 2.0)}

#: The value each rate may fall below without harm: only words can be too short as well as too long.
TWO_SIDED = ("word_length",)


def measures(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the COUNTS of each whole text; columns of ``docs`` with these names are replaced.

    Words are runs of anything but ASCII white space; a null text has none.
    n_lines counts lines with a word, n_dup_lines those equal to an earlier
    one. n_repeat_words counts the words that lie in a three-word window found
    at least twice in the text; windows are compared by a 64-bit hash.
    """
    plain, names = shielded(without(docs, [c for c in COUNTS if c != text_column]))
    # Words ignore white space at both ends, lines are compared with theirs.
    text, whole = F.col("text_"), F.coalesce(names[text_column], F.lit(""))
    words = F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, r"[ \t-\r]+"))
    w, h = F.col("words_"), F.col("windows_")
    windows = F.when(F.size(w) < 3, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
    )
    measured = (
        plain.withColumn("text_", F.btrim(whole, F.lit(SPACE)))
        .withColumn("words_", words)
        .withColumn("windows_", windows)
        .withColumn("lines_", F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != ""))
    )
    counts = {
        "n_words": F.size(w),
        "word_chars": F.length(F.array_join(w, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_lines": F.size("lines_"),
        "n_dup_lines": F.size("lines_") - F.size(F.array_distinct("lines_")),
        "n_repeat_words": F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered_words(repeated_places(h))),
    }
    return measured.select(*[F.col(new).alias(old) for old, new in names.items()], *[v.cast("long").alias(k) for k, v in counts.items()])


def repeated_places(values: Column) -> Column:
    """The positions of the values that occur at least twice, ascending: equal neighbours after a sort."""
    ordered = F.sort_array(F.transform(values, lambda v, i: F.struct(v.alias("v"), i.alias("i"))))
    pairs = F.transform(F.array(ordered), lambda t: F.zip_with(t, F.slice(t, 2, F.size(t)), lambda a, b: F.when(a.v == b.v, F.array(a.i, b.i))))
    return F.sort_array(F.array_distinct(F.flatten(F.array_compact(F.element_at(pairs, 1)))))


def covered_words(places: Column, width: int = 3) -> Column:
    """How many words the windows of ``width`` words that begin at ``places``, in ascending order, cover together."""
    start = F.struct(F.lit(-width).alias("last"), F.lit(0).alias("n"))
    return F.aggregate(places, start, lambda s, i: F.struct(i.alias("last"), (s.n + F.least(F.lit(width), i - s.last)).alias("n"))).n


def rates() -> dict[str, Column]:
    """The measures with adaptive limits, none for a text without words."""
    n = F.when(F.col("n_words") > 0, F.col("n_words"))
    return {
        "symbols_per_word": F.col("n_symbols") / n,
        "duplicate_line_share": F.col("n_dup_lines") / F.when(F.col("n_lines") > 0, F.col("n_lines")),
        "repeated_word_share": F.col("n_repeat_words") / n,
        "word_length": F.col("word_chars") / n,
    }


def base_failed(least_words: int, most_repeated: int) -> Column:
    """Fewer than ``least_words`` words, or more than ``most_repeated`` percent of them in repeated windows."""
    return (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))


def limits(measured: DataFrame, by: tuple[str, str], outer: float = 0.85, lean: int = 200, accuracy: int = 4096) -> DataFrame:
    """The lowest and highest accepted value of each rate for each pair of ``by`` (language, source).

    ``outer`` and its counterpart are the quantiles between which most values
    lie. Their distance from the median is the spread, and the limits lie REACH
    spreads outside. A group's quantiles count with the weight of its documents,
    and those of all sources of its language with the weight of ``lean`` documents.
    """
    lang, source = by
    sketches = measured.groupBy(lang, source).agg(*[F.kll_sketch_agg_double(v, accuracy).alias(k) for k, v in rates().items()])
    sketches = stored(sketches, "quality-sketches")
    merged = sketches.groupBy(F.col(lang).alias("of_lang")).agg(*[F.kll_merge_agg_double(k, accuracy).alias(f"all_{k}") for k in REACH])
    both = sketches.join(merged, F.col(lang).eqNullSafe(F.col("of_lang")))

    def bounds(name: str) -> list[Column]:
        n = F.kll_sketch_get_n_double(name)
        own = n / (n + lean)

        def blended(q: float) -> Column:
            group, whole = (F.when(F.kll_sketch_get_n_double(s) > 0, F.kll_sketch_get_quantile_double(s, F.lit(q))) for s in (name, f"all_{name}"))
            return F.coalesce(own * group + (1 - own) * whole, whole)

        reach, least = REACH[name]
        low, middle, high = blended(1 - outer), blended(0.5), blended(outer)
        up, down = (F.when(spread > 0, reach * spread).otherwise(least) for spread in (high - middle, middle - low))
        return [(low - down if name in TWO_SIDED else F.lit(None).cast("double")).alias(f"low_{name}"), (high + up).alias(f"high_{name}")]

    return both.select(F.col(lang).alias("of_lang"), F.col(source).alias("of_source"), *[b for name in REACH for b in bounds(name)])


def judge(measured: DataFrame, by: tuple[str, str] = ("lang", "source"), least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """``measured`` with base_failed and kept.

    base_failed: fewer than ``least_words`` words, or more than
    ``most_repeated`` percent of them in repeated windows. kept: not
    base_failed, and every rate within the limits of the document's language
    and source, which follow from the documents that are not base_failed. A
    missing language or source is a group of its own.
    """
    failed = base_failed(least_words, most_repeated)
    # One row for each language and source; adaptive execution broadcasts it only when it measures small.
    bounds = stored(limits(measured.where(~failed), by), "quality-limits")
    joined = measured.join(bounds, F.col(by[0]).eqNullSafe(F.col("of_lang")) & F.col(by[1]).eqNullSafe(F.col("of_source")), "left")
    far = F.lit(False)
    for name, value in rates().items():
        far = far | F.coalesce((value > F.col(f"high_{name}")) | (value < F.col(f"low_{name}")), value > F.col(f"high_{name}"), F.lit(False))
    return joined.select(*measured.columns, failed.alias("base_failed"), (~failed & ~far).alias("kept"))


def keep_quality(docs: DataFrame, text_column: str = "text", by: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """The documents that pass the rules, with their columns unchanged."""
    plain, names = shielded(docs)
    measured = stored(measures(plain, names[text_column]), "quality-measures")
    return unshielded(judge(measured, (names[by[0]], names[by[1]])).where("kept"), names)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its measures and the verdict under its own group's limits."""
    docs = measures(read_corpus(spark, data_dir).select("doc_id", "lang", "source", "text")).drop("text")
    return judge(stored(docs, "quality-measures"))
