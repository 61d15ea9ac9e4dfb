"""License scans by diagonal voting, with DataFrame functions only.

Every rolling word pair of a text is joined to the pairs of short license
templates.  Pairs that agree vote for a diagonal (position in the text minus
position in the template); a diagonal on which each pair of the template
votes is an exact place of it, and longer notices need ``least`` of their pairs
over neighbouring diagonals, which absorbs inserted or missing words.  The
join compares the words themselves next to their hash, so spans are verified.

Null texts count as empty.  Rows equal in id and text are scanned once and
returned as often as they occur.  Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Phrases that name a license, and the label of each.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening words of common license notices, and the label of each.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-text",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd-text",
    "permission to use copy modify and or distribute this software for any purpose": "isc-text",
    "this source code form is subject to the terms of the mozilla public license": "mpl-text",
    "this is free and unencumbered software released into the public domain": "unlicense-text",
    "this work is licensed under a creative commons attribution": "cc-by-text",
}


def scan_licenses(docs: DataFrame, least: float = 0.8, drift: int = 3) -> DataFrame:
    """One row per document with its license phrases and notices; ``score`` is the best share of a template found."""
    spark = docs.sparkSession
    names = ["template", "label", "phrase", "n_pairs", "at", "a", "b"]
    pairs = [F.struct(*[F.lit(v).alias(n) for n, v in zip(names, (text, label, text in PHRASES, len(words) - 1, i, words[i], words[i + 1]))])
             for text, label in {**PHRASES, **NOTICES}.items() for words in [text.split()] for i in range(len(words) - 1)]
    # A row for each word pair of the templates above, whatever the size of the corpus, so every task gets the whole table.
    templates = F.broadcast(spark.range(1).select(F.inline(F.array(*pairs))).withColumn("gram", F.xxhash64("a", "b")))
    text = F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER)
    words = F.filter(F.split(text, WORD_BREAK), lambda w: w != "")
    base = docs.select("doc_id", F.xxhash64("text").alias("text_key"), words.alias("w"))
    none = F.lit(None).cast("string")
    # One more row per document carries its word count through the join.
    ends = F.struct(F.size("w").alias("pos"), none.alias("a"), none.alias("b"))
    grams = F.transform(F.arrays_zip(F.slice("w", 1, F.greatest(F.size("w") - 1, F.lit(0))).alias("a"),
                                     F.slice("w", 2, F.greatest(F.size("w") - 1, F.lit(0))).alias("b")),
                        lambda g, i: F.struct(i.alias("pos"), g["a"].alias("a"), g["b"].alias("b")))
    rows = (base.select("doc_id", "text_key", F.explode(F.concat(F.array(ends), grams)).alias("g"))
            .select("doc_id", "text_key", "g.*").withColumn("gram", F.xxhash64("a", "b")))
    votes = (rows.join(templates, ["gram", "a", "b"], "left").where(F.col("template").isNotNull() | F.col("a").isNull())
             .withColumn("diagonal", F.when(F.col("template").isNotNull(), F.col("pos") - F.col("at"))))
    key = ["doc_id", "text_key", "template", "label", "phrase", "n_pairs"]
    lines = votes.groupBy(*key, "diagonal").agg(F.count_distinct("at").alias("votes"), F.max("pos").alias("n_words"),
                                                F.count("*").alias("copies"))
    near = Window.partitionBy("doc_id", "text_key", "template").orderBy("diagonal").rangeBetween(-drift, drift)
    found = F.col("template").isNotNull()
    share = F.when(F.col("phrase"), F.col("votes") / F.col("n_pairs")).otherwise(
        F.least(F.lit(1.0), F.sum("votes").over(near) / F.col("n_pairs")))
    spans = lines.withColumn("share", F.when(found, share))
    exact, close = F.col("phrase") & (F.col("share") == 1), F.col("share") >= least
    out = spans.groupBy("doc_id", "text_key").agg(
        F.max(F.when(~found, F.col("n_words"))).cast("long").alias("n_words"),
        F.max(F.when(~found, F.col("copies"))).cast("int").alias("copies"),
        F.count(F.when(exact, 1)).alias("n_base"),
        F.min(F.when(exact, F.col("diagonal"))).cast("long").alias("first_word"),
        F.max(F.when(exact, F.col("diagonal"))).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(exact, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set(F.when(exact | (~F.col("phrase") & close), F.col("label")))), ",").alias("labels"),
        F.coalesce(F.max(F.when(exact | ~F.col("phrase"), F.col("share"))), F.lit(0.0)).alias("score"))
    return out.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("text_key", "copies", "copy")
