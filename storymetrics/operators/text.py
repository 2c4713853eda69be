"""Story-body text analytics: tokens, word and term counts, readability.

Everything is a built-in column expression (regular expressions, higher-order
array functions, Spark ML's stop-word remover), so bodies never leave the JVM.
Word counts explode tokens and aggregate them with partial aggregation, which
absorbs the skew of very common words before the shuffle. Counts for each work
are taken within its row and need no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storymetrics.functions.aggregates import distinct_with_null, ratio, rows, skipping_sum, strict_avg, strict_sum
from storymetrics.operators.ranking import top_n

# Words the word-frequency study drops on top of Spark's English stop-word list.
NARRATIVE_WORDS = [
    "like", "say", "back", "hey", "said", "one", "know", "re", "m", "get",
    "d", "says", "time", "eyes", "didn", "even", "going", "still",
]

# ASCII white space the tokenizer splits on: space, tab, CR, LF, form feed, vertical tab.
_ASCII_SPACE = r" \t\r\n\f\x0B"


def stop_words(extra: Sequence[str] = NARRATIVE_WORDS) -> list[str]:
    """Spark's default English stop words plus ``extra``."""
    return list(StopWordsRemover.loadDefaultStopWords("english")) + list(extra)


def raw_tokens(body: Column) -> Column:
    """Delete all but ASCII letters and white space, lower-case, split, drop empty tokens."""
    return tokenize(clean_text(body))


def clean_tokens(works: DataFrame, keep: Sequence[str] = ("x", "corpus", "work_id"), extra: Sequence[str] = NARRATIVE_WORDS) -> DataFrame:
    """One row per work with a body: its tokens in order, stop words removed, repeats kept."""
    # The remover is not NULL-safe and the optimizer may evaluate it before the body filter.
    raw = F.coalesce(raw_tokens(F.col("story_body")), F.array().cast("array<string>"))
    with_body = works.where(F.col("story_body").isNotNull()).select(*keep, raw.alias("_raw"))
    remover = StopWordsRemover(inputCol="_raw", outputCol="tokens", stopWords=stop_words(extra), caseSensitive=True)
    return remover.transform(with_body).select(*keep, "tokens")


def word_frequency(tokens: DataFrame, by: Sequence[str] = ("corpus",)) -> DataFrame:
    """Occurrences of every token per group.

    ``explode_outer`` keeps the optimizer from adding a ``size(tokens) > 0``
    filter, which would evaluate the whole tokenizer a second time per row.
    """
    words = tokens.select(*by, F.explode_outer("tokens").alias("word")).where(F.col("word").isNotNull())
    return words.groupBy(*by, "word").agg(rows().alias("n"))


def sole_fandom(works: DataFrame, search_tags: DataFrame) -> DataFrame:
    """Works whose fandom list is exactly the one-element list of their show's fandom."""
    shows = search_tags.select("corpus", "home_fandom")
    joined = works.join(shows, "corpus")
    return joined.where(F.col("fandoms") == F.array(F.col("home_fandom"))).drop("home_fandom")


def top_words(freq: DataFrame, n: int = 10, by: Sequence[str] = ("corpus",)) -> DataFrame:
    """The ``n`` most frequent words per group, ties by word."""
    ranked = top_n(freq, [F.col("n").desc(), F.col("word").asc()], n=n, by=list(by))
    return ranked.select(*by, "rank", "word", "n")


# The 32 ASCII punctuation characters, as a regular-expression class.
_ASCII_PUNCT = r"""[!"#$%&'()*+,\-./:;<=>?@\[\\\]^_`{|}~]"""


def cloud_text(body: Column) -> Column:
    """Word-cloud cleaning: digits, then ASCII punctuation deleted; white space collapsed; lower-cased."""
    no_digits = F.regexp_replace(body, "[0-9]", "")
    no_punct = F.regexp_replace(no_digits, _ASCII_PUNCT, "")
    return F.lower(F.regexp_replace(no_punct, r"\s+", " "))


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def tally(terms: Column) -> Column:
    """The distinct terms of an array, each with its occurrences ``n``, read off the sorted array."""

    def counts(ordered: Column) -> Column:
        ends = F.transform(ordered, lambda t, i: F.when(~F.get(ordered, i + 1).eqNullSafe(t), i))
        return computed_once(F.filter(ends, F.isnotnull), lambda last: F.transform(last, lambda end, k: counted(ordered, last, end, k)))

    def counted(ordered: Column, last: Column, end: Column, k: Column) -> Column:
        before = F.coalesce(F.get(last, k - 1), F.lit(-1))
        return F.struct(F.get(ordered, end).alias("term"), (end - before).cast("long").alias("n"))

    return computed_once(F.sort_array(terms), counts)


def term_document_counts(works: DataFrame, min_length: int = 3, keep: Sequence[str] = ("x", "corpus")) -> DataFrame:
    """Per work and term, occurrences of terms of at least ``min_length`` characters.

    ``x`` is the key of the works table, so a work's terms are all in its own row
    and are counted there: a task holds one work at a time. If ``keep`` leaves
    ``x`` out, the counts of works that share the kept columns are summed.
    """
    terms = F.filter(F.split(cloud_text(F.col("story_body")), r"\s+"), lambda t: F.length(t) >= min_length)
    with_body = works.where(F.col("story_body").isNotNull())
    if "x" in keep:
        # explode_outer: an inner explode makes the optimizer re-run the cleaning for a size filter.
        counted = with_body.select(*keep, F.explode_outer(tally(terms)).alias("_count"))
        return counted.select(*keep, "_count.term", "_count.n").where(F.col("term").isNotNull())
    exploded = with_body.select(*keep, F.explode_outer(terms).alias("term")).where(F.col("term").isNotNull())
    return exploded.groupBy(*keep, "term").agg(rows().alias("n"))


def top_terms(counts: DataFrame, n: int = 100, by: Sequence[str] = ("corpus",)) -> DataFrame:
    """Term totals over all documents of a group, the ``n`` largest, ties by term."""
    totals = counts.groupBy(*by, "term").agg(F.sum("n").alias("n"))
    ranked = top_n(totals, [F.col("n").desc(), F.col("term").asc()], n=n, by=list(by))
    return ranked.select(*by, "rank", "term", "n")


# Readability counting rules, applied to the lower-cased body without apostrophes.
WORD_PATTERN = r"\p{L}+"
SENTENCE_PATTERN = r"\p{L}[^.!?]*"
# A word has a syllable for each run of vowels after its first: a vowel, consonants, and a vowel that is not a silent final e.
# The last vowel is only looked at, because its run may also begin the next match. A final e after an l is not silent.
EXTRA_SYLLABLE_PATTERN = r"[aeiouy][^aeiouy\P{L}]++(?=[aeiouy])(?!(?<!l)e(?!\p{L}))"


def text_counts(body: Column) -> tuple[Column, Column, Column]:
    """Word, sentence and syllable counts of a text (NULL text gives NULL counts)."""
    # Two replacements of whole strings cost less than translate, which looks up every character.
    text = F.replace(F.replace(F.lower(body), F.lit("'"), F.lit("")), F.lit("’"), F.lit(""))
    words = F.regexp_count(text, F.lit(WORD_PATTERN))
    sentences = F.regexp_count(text, F.lit(SENTENCE_PATTERN))
    syllables = words + F.regexp_count(text, F.lit(EXTRA_SYLLABLE_PATTERN))
    return words.cast("long"), sentences.cast("long"), syllables.cast("long")


def text_statistics(works: DataFrame, keep: Sequence[str] = ("x", "corpus", "work_id")) -> DataFrame:
    """Word, sentence and syllable counts of every non-NULL body."""
    w, s, y = text_counts(F.col("story_body"))
    return works.where(F.col("story_body").isNotNull()).select(*keep, w.alias("words"), s.alias("sentences"), y.alias("syllables"))


def flesch_kincaid(works: DataFrame, min_words: int = 100, keep: Sequence[str] = ("x", "corpus", "work_id")) -> DataFrame:
    """Flesch-Kincaid grade score and its whole-number grade for works over ``min_words`` words.

    The gate uses the stored word count; the score counts the body itself and
    is NULL when the body is missing or has no words or sentences.
    """
    w, s, y = text_counts(F.col("story_body"))
    score = (
        F.lit(0.39) * F.try_divide(w.cast("double"), F.nullif(s, F.lit(0)).cast("double"))
        + F.lit(11.8) * F.try_divide(y.cast("double"), F.nullif(w, F.lit(0)).cast("double"))
        - F.lit(15.59)
    )
    scored = works.where(F.col("words") > min_words).select(*keep, score.alias("fk_score"))
    return scored.withColumn("grade_level", grade_level(F.col("fk_score")))


def attach_readability(works: DataFrame, min_words: int = 100) -> DataFrame:
    """Works over ``min_words`` words with their score and grade in place of the body."""
    return flesch_kincaid(works, min_words, keep=[c for c in works.columns if c != "story_body"])


def author_readability(scored: DataFrame) -> DataFrame:
    """Per show and author: profile of the scored works plus strict mean grade and score."""
    g = scored.groupBy("corpus", "author").agg(
        distinct_with_null("title").alias("n_works"),
        skipping_sum("hits").alias("hits"),
        strict_sum("words").alias("total_words"),
        strict_avg("grade_level").alias("mean_grade"),
        strict_avg("fk_score").alias("mean_score"),
        rows().alias("_rows"),
    )
    return g.select(
        "corpus",
        "author",
        "n_works",
        "hits",
        "total_words",
        ratio("hits", "n_works").alias("hits_per_work"),
        ratio("total_words", "n_works").alias("words_per_work"),
        "mean_grade",
        "mean_score",
    )


def clean_text(body: Column) -> Column:
    """Delete all but ASCII letters and ASCII white space, then lower-case."""
    return F.lower(F.regexp_replace(body, f"[^A-Za-z{_ASCII_SPACE}]", ""))


def tokenize(text: Column) -> Column:
    """Split cleaned text on runs of ASCII white space; empty tokens are dropped."""
    return F.array_remove(F.split(text, f"[{_ASCII_SPACE}]+"), "")


def remove_stop_words(tokens: Column, words: Sequence[str] | None = None) -> Column:
    """Drop stop words from a token array, keeping order and repeats."""
    stops = F.array(*[F.lit(w) for w in (words if words is not None else stop_words())])
    return F.filter(tokens, lambda t: ~F.array_contains(stops, t))


def grade_level(score: Column) -> Column:
    """Whole-number grade: the score rounded half to even."""
    return F.bround(score, 0).cast("int")
