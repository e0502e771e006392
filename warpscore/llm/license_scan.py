"""Licence scan: find known licence texts in documents by voting on diagonals.

Every run of ``GRAM`` words of a document is hashed and joined to the places
where a template has the same run.  Matches of one copy of a template lie on
one diagonal (document position minus template position), or on neighbouring
ones where words were added or lost.  Votes are counted by diagonal,
neighbouring diagonals are merged, and a span counts if its votes cover enough
of the template within a plausible length.  Fixed phrases are looked for at
the same time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warpscore.llm.words import let, positions, word_array
from warpscore.sources.tables import read_table

GRAM = 4

#: Words that name a licence wherever they stand together.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Opening passages and common short notices of public licences, by label.
TEMPLATES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
            "GNU General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
]


def _gram_hashes(words: Column) -> Column:
    """The hash of each run of ``GRAM`` words, by start."""
    return F.transform(positions(F.size(words) - (GRAM - 1)), lambda i: F.xxhash64(*[words[i + k] for k in range(GRAM)]))


def _phrase_at(words: Column, i: Column, phrase: str) -> Column:
    tests = [F.get(words, i + k).eqNullSafe(F.lit(w)) for k, w in enumerate(phrase.split())]
    out = tests[0]
    for test in tests[1:]:
        out = out & test
    return out


def _phrase_places(words: Column, phrases: dict[str, str]) -> Column:
    """``(start, label)`` of each place where a phrase's words stand."""
    label = lambda i: F.coalesce(*[F.when(_phrase_at(words, i, p), F.lit(v)) for p, v in phrases.items()])
    first = sorted({p.split()[0] for p in phrases})
    starts = F.filter(positions(F.size(words)), lambda i: words[i].isin(first))
    return F.filter(
        F.transform(starts, lambda i: F.struct(i.cast("long").alias("start"), label(i).alias("label"))),
        lambda place: place["label"].isNotNull(),
    )


def template_grams(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    """One row for each run of words of each template; as small as the template list."""
    texts = spark.createDataFrame([(n, a, b) for n, (a, b) in enumerate(templates)], "template int, label string, text string")
    words = texts.select("template", "label", word_array(F.col("text")).alias("words"))
    return words.select(
        "template", "label", F.size("words").alias("template_words"),
        F.posexplode(_gram_hashes(F.col("words"))).alias("template_at", "gram"),
    )


def scan_licenses(
    df: DataFrame,
    text: str = "text",
    templates: list[tuple[str, str]] = TEMPLATES,
    phrases: dict[str, str] = PHRASES,
    coverage: float = 0.6,
    shift: int = 3,
) -> DataFrame:
    """Add the licence findings to every row of ``df`` that has a key of its own.

    ``df`` holds ``doc_id`` and the text column; other columns are left out.
    Added are ``n_words``, ``places`` (phrase starts and labels) and ``spans``
    (label, first and last word, share of the template covered).  Diagonals
    up to ``shift`` words apart count as one copy.  Null and empty texts have
    no words and no findings; repeated rows each get their own result.
    """
    spark = df.sparkSession
    scanned = let(
        word_array(F.col(text)),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), _phrase_places(w, phrases).alias("places"), _gram_hashes(w).alias("grams")
        ),
    )
    rows = df.select("doc_id", F.monotonically_increasing_id().alias("row"), scanned.alias("scan"))
    # Only the first run carries the phrase places, or a long text would hold them once for each word.
    runs = F.when(F.size("scan.grams") > 0, F.col("scan.grams")).otherwise(F.array(F.lit(None).cast("long")))
    carried = F.transform(runs, lambda gram, at: F.struct(at.alias("at"), gram.alias("gram"), F.when(at == 0, F.col("scan.places")).alias("places")))
    grams = rows.select("row", "doc_id", F.col("scan.n_words").alias("n_words"), F.inline(carried))
    known = F.broadcast(template_grams(spark, templates))
    # The first run of each document stays, matched or not, and carries its row through.
    votes = grams.join(known, "gram", "left").where("template is not null or at = 0")
    keys = ["row", "doc_id", "n_words"]
    diagonals = votes.groupBy(*keys, "template", "label", "template_words", (F.col("at") - F.col("template_at")).alias("diagonal")).agg(
        F.count("template").alias("votes"), F.min("at").alias("first"), F.max("at").alias("last"),
        F.max("places").alias("places"),
    )
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    fresh = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > shift, F.lit(True)).cast("int")
    copies = diagonals.withColumn("fresh", fresh).withColumn("copy", F.sum("fresh").over(along))
    spans = copies.groupBy(*keys, "template", "label", "template_words", "copy").agg(
        F.sum("votes").alias("votes"), F.min("first").alias("first"), (F.max("last") + GRAM - 1).alias("last"),
        F.max("places").alias("places"),
    )
    covered = F.least(F.lit(1.0), F.col("votes") / (F.col("template_words") - (GRAM - 1)))
    length = F.col("last") - F.col("first") + 1
    real = (covered >= coverage) & (length <= 2 * F.col("template_words"))
    span = F.struct("label", F.col("first").cast("long").alias("first"), F.col("last").cast("long").alias("last"), covered.alias("covered"))
    return spans.groupBy(*keys).agg(
        F.max("places").alias("places"), F.sort_array(F.collect_list(F.when(real, span))).alias("spans")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document, from fixed phrases and from template spans.

    ``score`` is 1 where a phrase stands, else the best share of a template found.
    """
    found = scan_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    starts, base = F.col("places.start"), F.col("places.label")
    joined = lambda labels: F.concat_ws(",", F.array_sort(F.array_distinct(labels)))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, F.col("spans.label"))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("spans.covered"), F.lit(0.0))).alias("score"),
        "spans",
    )
