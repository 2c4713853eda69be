"""Finding license texts by diagonal voting.

Every run of ``k`` words of every document is joined with the places where the
same run stands in a license template. A hit at document word i and template
word j votes for the diagonal i - j. Diagonals that lie close together are one
copy with words added or removed; their votes are merged and the copy counts
when enough of the template is covered. Votes are exact runs of words, so a
covered word is an equal word.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storymetrics.llm.quality import covered_words
from storymetrics.llm.tables import read_corpus

#: Phrases that name a license, and its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Openings of well-known license texts and notices, and their labels.
TEXTS = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
    "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License": "apache-2",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met": "bsd",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl",
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License": "lgpl",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl-2",
    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
    "All rights reserved": "all-rights-reserved",
}


def words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters and digits and of anything beyond ASCII."""
    return F.array_remove(F.split(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def runs(found: Column, k: int, vocabulary: Sequence[str] | None = None) -> Column:
    """Every run of ``k`` words: its place and its words joined by spaces, in order. With a vocabulary, only runs of its words."""

    def run(i: Column) -> list[Column]:
        return [F.get(found, i + n) for n in range(k)]

    at = F.when(F.size(found) < k, F.array().cast("array<int>")).otherwise(F.sequence(F.lit(0), F.size(found) - k))
    if vocabulary is not None:
        at = F.filter(at, lambda i: reduce(Column.__and__, [word.isin(vocabulary) for word in run(i)]))
    return F.transform(at, lambda i: F.struct(i.alias("place"), F.concat_ws(" ", *run(i)).alias("run")))


def template_runs(spark: SparkSession, k: int, phrases: dict[str, str], texts: dict[str, str]) -> DataFrame:
    """One row for each run of each template: template, label, base, length (words), place and run."""
    rows = [(i, text, label, i < len(phrases)) for i, (text, label) in enumerate([*phrases.items(), *texts.items()])]
    table = spark.createDataFrame(rows, "template int, text string, label string, base boolean").withColumn("w", words(F.col("text")))
    return table.select("template", "label", "base", F.size("w").alias("length"), F.inline(runs(F.col("w"), k)))


def scan_licenses(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    k: int = 3,
    coverage: float = 0.6,
    drift: int = 3,
    phrases: dict[str, str] | None = None,
    texts: dict[str, str] | None = None,
) -> DataFrame:
    """One row per row of ``docs``: the identifier, n_words and the licenses found in the whole text.

    Phrases and texts have ``k`` words at least. n_base counts the places where
    a phrase stands word for word; first_word and last_word are the smallest
    and largest of them, base_labels their labels. labels has these and the
    labels of texts of which at least ``coverage`` is found on diagonals at
    most ``drift`` words apart. score is the best coverage among the labels'
    templates, 0 without a label. A null text has no words.
    """
    templates = template_runs(docs.sparkSession, k, PHRASES if phrases is None else phrases, TEXTS if texts is None else texts)
    # Most runs of a text hold a word that no template has. They are left out before they are joined to strings and exploded.
    vocabulary = sorted({word for (run,) in templates.select("run").collect() for word in run.split(" ")})
    # The run "" stands before each text and keeps documents without votes. This table depends on the templates alone.
    templates = templates.unionByName(docs.sparkSession.createDataFrame([(None, None, False, 0, -1, "")], templates.schema))
    texts_ = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), words(F.coalesce(text_column, F.lit(""))).alias("w"))
    # Counted here, or else the whole column of words is copied to each exploded run.
    texts_ = texts_.withColumn("n_words", F.size("w"))
    # The outer form has no filter on the runs that the optimizer would push below the column of words and evaluate for each word.
    before = F.array(F.struct(F.lit(-1).alias("place"), F.lit("").alias("run")))
    votes = (
        texts_.select("row", "id", "n_words", F.inline_outer(F.concat(before, runs(F.col("w"), k, vocabulary))).alias("at", "run"))
        .join(F.broadcast(templates), "run")
        .withColumn("diagonal", F.col("at") - F.col("place"))
    )
    # Dealt once by document; all that follows groups within a document.
    line = ["row", "id", "n_words", "template", "label", "base", "length"]
    diagonals = votes.repartition("row").groupBy(*line, "diagonal").agg(F.collect_set("place").alias("places"))
    whole = F.col("base") & (F.size("places") == F.col("length") - k + 1)
    by_diagonal = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > drift, F.lit(True)) | F.col("base")
    copies = (
        diagonals.withColumn("whole", whole)
        .withColumn("apart", apart.cast("int"))
        .withColumn("copy", F.sum("apart").over(by_diagonal))
        .groupBy(*line, "copy")
        .agg(F.min("diagonal").alias("start"), F.max("whole").alias("whole"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("places")))).alias("places"))
        .withColumn("covered", F.when(F.col("length") > 0, covered_words(F.col("places"), k) / F.col("length")).otherwise(0.0))
        .withColumn("found", F.col("whole") | (~F.col("base") & (F.col("covered") >= coverage)))
    )

    def joined(condition: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")

    return copies.groupBy("row", "id", "n_words").agg(
        F.sum(F.col("whole").cast("long")).alias("n_base"),
        F.min(F.when(F.col("whole"), F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("whole"), F.col("start"))).cast("long").alias("last_word"),
        joined(F.col("whole")).alias("base_labels"),
        joined(F.col("found")).alias("labels"),
        F.max(F.when(F.col("found"), F.col("covered")).otherwise(0.0)).alias("score"),
    ).select(F.col("id").alias(id_column), F.col("n_words").cast("long"), "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses named or quoted in every document."""
    return scan_licenses(read_corpus(spark, data_dir))
