"""License notices found by diagonal voting.

Every pair of neighbouring words of a text is joined to its places in the license
templates.  A pair at word ``i`` that stands at word ``j`` of a template votes for the
diagonal ``i - j``; a diagonal on which all pairs of a template agree holds the
template word for word, and neighbouring diagonals of long notices are merged, which
bridges inserted or missing words.  Each merged span is then verified: it counts by the
different places of the template that it holds, and a name that is only part of a longer
one ("cc by" in "cc by nc") doesn't count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Short names that count wherever their words stand consecutively: (label, words).
PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

# Further names and the openings of public license notices: (label, words).
NOTICES = (
    ("cc-by", "cc by"),
    ("cc-by-nc", "cc by nc"),
    ("cc-by-sa", "cc by sa"),
    ("cc-by-nd", "cc by nd"),
    ("cc-by-nc-sa", "cc by nc sa"),
    ("cc-by-nc-nd", "cc by nc nd"),
    ("cc-by", "creative commons attribution"),
    ("cc-by-nc", "creative commons attribution noncommercial"),
    ("cc-by-sa", "creative commons attribution sharealike"),
    ("cc-by-nd", "creative commons attribution noderivatives"),
    ("cc-by-nc-sa", "creative commons attribution noncommercial sharealike"),
    ("cc-by-nc-nd", "creative commons attribution noncommercial noderivatives"),
    ("cc0", "cc0 1 0"),
    ("cc0", "cc0 license"),
    ("mit", "license identifier mit"),
    ("apache", "apache 2 0"),
    ("gpl", "license identifier gpl"),
    ("isc", "isc license"),
    ("isc", "license identifier isc"),
    ("bsd", "bsd license"),
    ("bsd", "2 clause bsd"),
    ("bsd", "3 clause bsd"),
    ("bsd", "bsd 2 clause"),
    ("bsd", "bsd 3 clause"),
    ("mpl", "mozilla public license"),
    ("mpl", "mpl 2 0"),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software "
        "and associated documentation files",
    ),
    (
        "apache",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at",
    ),
    (
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms of the "
        "gnu general public license as published by the free software foundation",
    ),
    (
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is "
        "hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted "
        "provided that the following conditions are met",
    ),
)

# Everything that separates words: ASCII other than letters and digits.
_MARKS = "".join(c for c in map(chr, range(128)) if not c.isalnum())
_BREAKS = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
# Words that may be inserted or missing between two parts of one long notice.
_SLACK = 3
# Share of a long notice's word pairs that must be found.
_LEAST_SHARE = 0.8
_LONG = 8


def template_pairs(spark: SparkSession, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """One row per word pair of every template; bounded by the template lists."""
    rows = []
    for number, (label, words) in enumerate((*phrases, *notices)):
        parts = words.split()
        for j in range(len(parts) - 1):
            rows.append((number, label, number < len(phrases), len(parts), j, f"{parts[j]} {parts[j + 1]}"))
    df = spark.createDataFrame(rows, "template int, label string, is_base boolean, n_template int, at int, pair string")
    return df.withColumn("hash", F.xxhash64("pair"))


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """One row per row of ``docs``: word count, base phrase places, labels and a score.

    ``score`` is the largest share of a template found in the text, 0 without any.  Base
    phrases count inside longer notices too.
    Null and empty texts have no words and no labels; repeated rows each get their own
    result; columns other than the key and the text are left out.
    """
    templates = F.broadcast(template_pairs(docs.sparkSession, phrases, notices))
    trimmed = F.btrim(F.coalesce(F.col(f"`{text}`"), F.lit("")), F.lit(_MARKS))
    words = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(f"`{key}`").alias("doc"),
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _BREAKS)).alias("words"),
    )
    pairs = words.select(
        "row",
        "doc",
        F.size("words").cast("long").alias("n_words"),
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.greatest(F.size("words") - 2, F.lit(0))),
                lambda i: F.lower(F.concat_ws(" ", F.get("words", i), F.get("words", i + 1))),
            )
        ).alias("i", "found"),
    )
    # Equal hashes are checked word by word.  The first pair of every text stays even
    # without a match, so that each row of the input keeps its result.
    votes = (
        pairs.withColumn("found_hash", F.xxhash64("found"))
        .join(templates, (F.col("found_hash") == F.col("hash")) & (F.col("found") == F.col("pair")), "left")
        .where("template IS NOT NULL OR i = 0")
        .withColumn("diagonal", F.col("i") - F.col("at"))
    )
    near = Window.partitionBy("row", "template").orderBy("diagonal")
    long = F.col("n_template") >= _LONG
    spans = (
        votes.withColumn("gap", F.col("diagonal") - F.lag("diagonal").over(near))
        .withColumn("new", F.when(F.col("gap") <= F.when(long, _SLACK).otherwise(0), 0).otherwise(1))
        .withColumn("run", F.sum("new").over(near.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("row", "doc", "n_words", "template", "label", "is_base", "n_template", "run")
        .agg(
            # A pair that the text repeats is still one place of the template.
            (F.size(F.collect_set("at")) / (F.col("n_template") - 1)).alias("share"),
            F.min("diagonal").cast("long").alias("start"),
            F.min("i").alias("begin"),
            (F.max("i") + 2).alias("end"),
        )
    )
    whole = F.when(long, F.col("share") >= _LEAST_SHARE).otherwise(F.col("share") == 1.0)
    found = spans.withColumn("hit", F.col("template").isNotNull() & whole).where("hit OR begin = 0")
    # Ends of the longer spans around each one, of those that hold a template word for word.
    exact = F.when(F.col("hit") & (F.col("share") == 1.0) & (F.col("end") - F.col("begin") == F.col("n_template")), F.col("end"))
    before = Window.partitionBy("row").orderBy("begin").rangeBetween(Window.unboundedPreceding, -1)
    inside = (F.max(exact).over(before) >= F.col("end")) | (F.max(exact).over(Window.partitionBy("row", "begin")) > F.col("end"))
    merged = found.withColumn("inside", F.coalesce(inside, F.lit(False)))
    hit = F.col("hit") & (F.col("is_base") | ~F.col("inside"))
    base = hit & F.col("is_base")

    def names(condition: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(F.when(condition, F.col("label")))), ",")

    return merged.groupBy("row", "doc", "n_words").agg(
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"),
        names(base).alias("base_labels"),
        names(hit).alias("labels"),
        F.coalesce(F.max(F.when(hit, F.col("share"))), F.lit(0.0)).alias("score"),
    ).select(F.col("doc").alias(key), "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
