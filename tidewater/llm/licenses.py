"""License notices in texts, found by diagonal voting.

Every run of three words votes for the places where it stands in a known
notice.  Votes for one notice that lie on one diagonal (place in the text less
place in the notice) come from one copy of it; where words were put in or left
out, the copy goes on along a neighbouring diagonal.  Neighbours are merged and
the spans verified by how many different places of the notice they cover, so
the repetition of one phrase does not count as a notice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common_lines import ascii_lower

GRAM = 3
# Label and phrase; a phrase counts only where all its words stand together.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
# Label and the characteristic words of a notice; copies may differ in some words.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl", "licensed under the gnu general public license"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-nc", "creative commons attribution noncommercial"),
    ("cc-by-sa", "creative commons attribution sharealike"),
)


def words(text: Column) -> Column:
    """Runs of ASCII letters and digits and all non-ASCII characters, in lower case; none for null."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", -1), "")


def _grams(found: Column, places: Column) -> Column:
    """Places with the hash of the word run that starts there."""
    gram = lambda at: F.xxhash64(*(F.get(found, at + i) for i in range(GRAM)))
    return F.transform(places, lambda at: F.struct(at.alias("at"), gram(at).alias("gram")))


def _places(found: Column) -> Column:
    """Where a word run can start."""
    return F.when(F.size(found) >= GRAM, F.sequence(F.lit(0), F.size(found) - GRAM)).otherwise(F.array().cast("array<int>"))


def templates(spark: SparkSession, phrases: tuple, notices: tuple) -> DataFrame:
    """``gram``, the ``template`` and ``place`` where it stands, and what the template is: ``label``, ``exact``, ``grams``."""
    known = [(label, text, exact) for group, exact in ((phrases, True), (notices, False)) for label, text in group]
    rows = [
        F.struct(F.lit(i).alias("template"), F.lit(label).alias("label"), F.lit(exact).alias("exact"), F.lit(text).alias("text"))
        for i, (label, text, exact) in enumerate(known)
    ]
    each = spark.range(1).select(F.explode(F.array(*rows)).alias("t")).select("t.*", words(F.col("t.text")).alias("words"))
    grams = F.explode(_grams(F.col("words"), _places(F.col("words")))).alias("g")
    return each.select("template", "label", "exact", (F.size("words") - GRAM + 1).alias("grams"), grams).select(
        "template", "label", "exact", "grams", F.col("g.at").alias("place"), "g.gram"
    )


def license_spans(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    phrases: tuple = PHRASES,
    notices: tuple = NOTICES,
    drift: int = 10,
    least_share: float = 0.7,
) -> DataFrame:
    """``row``, ``id``, ``n_words`` and one license span per row: ``label``, ``exact``, ``first``, ``last``, ``share``.

    Phrases and notices have three words or more.  A phrase must stand complete
    on one diagonal; a notice needs ``least_share`` of its word runs on diagonals
    at most ``drift`` apart, which is how many words may be put in or left out.  ``first`` and ``last`` are word places.  A document
    without a span, an empty or null text included, has one row with nulls; rows
    that repeat stay apart by ``row``.  Other columns are left out.
    """
    known = templates(documents.sparkSession, phrases, notices)
    wanted = [row.gram for row in known.select("gram").distinct().collect()]  # as many as the notices have words
    read = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), words(F.col(text_column)).alias("words"))
    grams = F.filter(_grams(F.col("words"), _places(F.col("words"))), lambda g: g.gram.isin(wanted))
    votes = read.select("row", "id", F.size("words").cast("long").alias("n_words"), F.explode_outer(grams).alias("g"))
    document = ["row", "id", "n_words"]
    template = ["template", "label", "exact", "grams"]
    placed = votes.select(*document, "g.at", "g.gram").join(F.broadcast(known), "gram", "left")
    start, end = F.col("diagonal") + F.array_min("places"), F.col("diagonal") + F.array_max("places")
    diagonals = placed.groupBy(*document, *template, (F.col("at") - F.col("place")).cast("long").alias("diagonal")).agg(F.collect_set("place").alias("places"))
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    # Every diagonal begins a band with its neighbours; a phrase has no neighbours.
    near = order.rangeBetween(0, drift)
    band = lambda alone, merged: F.when(F.col("exact"), alone).otherwise(merged)
    covered = F.array_distinct(F.flatten(F.collect_list("places").over(near)))
    bands = diagonals.select(
        *document, *template, "diagonal", band(start, F.min(start).over(near)).alias("first"), band(end, F.max(end).over(near)).alias("last"),
        F.size(band(F.col("places"), covered)).alias("covered"),
    ).withColumn("share", F.col("covered") / F.col("grams"))
    good = F.col("share") >= F.when(F.col("exact"), 1.0).otherwise(least_share)
    # Bands of one copy overlap; the one that covers most of the notice, in the fewest words, stands for it.
    before = F.max(F.when(good, F.col("last"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = good & (F.col("exact") | before.isNull() | (F.col("first") > before))
    copies = bands.withColumn("good", good).withColumn("begins", F.coalesce(begins, F.lit(False)).cast("int")).withColumn("copy", F.sum("begins").over(order))
    best = F.when(F.col("good"), F.struct("share", F.col("first") - F.col("last"), -F.col("first")))
    span = F.struct("label", "exact", F.col("first").cast("long").alias("first"), (F.col("last") + GRAM - 1).cast("long").alias("last"), "share")
    return copies.groupBy(*document, "template", "copy").agg(F.max_by(span, best).alias("span")).select(*document, "span.*")


def license_report(documents: DataFrame) -> DataFrame:
    """For each document: its words, the places of exact phrases, all labels, and the best coverage of a notice."""
    exact = F.when(F.col("exact"), F.col("first"))
    joined = lambda column: F.array_join(F.array_sort(F.collect_set(column)), ",")
    return license_spans(documents).groupBy("row", F.col("id").alias("doc_id"), "n_words").agg(
        F.count(exact).alias("n_base"),
        F.min(exact).alias("first_word"),
        F.max(exact).alias("last_word"),
        joined(F.when(F.col("exact"), F.col("label"))).alias("base_labels"),
        joined("label").alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
    ).drop("row")
