"""Find license notices in whole texts, with DataFrame functions only.

Every run of four words of a text is hashed and joined to the places where it stands in the notices below.
Matches of one notice on one diagonal (place in the text less place in the notice) belong together; diagonals
next to each other are merged, since a word put in or left out moves the rest by one. The words of each
merged span are then compared with the notice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.llm.columns import all_of, unused

# Phrases that name a license wherever their words follow each other.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Notices by which works are commonly put under a license.
NOTICES = [
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
]
GRAM = 4  # words hashed together
SHIFT = 2  # diagonals up to this far apart are merged
COVER = 0.75  # share of a notice's words that a span must have
BROADCAST_TEXTS = 500_000  # texts with a notice; more are joined by a shuffle

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_words(text: Column) -> Column:
    """The words of a text: letters, digits and all characters outside ASCII, with A to Z in lower case."""
    plain = F.coalesce(text, F.lit(""))
    # Two capitals outside ASCII have ASCII letters in their lower case.
    odd = plain.contains("\u212a") | plain.contains("\u0130")
    low = F.when(odd, F.translate(plain, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).otherwise(F.lower(plain))
    return F.array_remove(F.split(low, _SEPARATORS, -1), "")


def _grams(words: Column) -> Column:
    """A hash of the GRAM words from each place on; the last places are left out."""
    hashed = F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, GRAM)]))
    return F.slice(hashed, 1, F.greatest(F.size(words) - (GRAM - 1), F.lit(0)))


def phrase_places(words: Column) -> Column:
    """Where a phrase's words stand one after the other: structs of the first word's place and the label."""

    def at(word: Column, i: Column) -> Column:
        out = F.lit(None)
        for phrase, label in PHRASES.items():
            first, *rest = phrase.split()
            here = word == first
            for k, other in enumerate(rest, 1):
                here = here & F.coalesce(F.get(words, i + k) == other, F.lit(False))
            out = F.when(here, F.struct(i.alias("place"), F.lit(label).alias("label"))).otherwise(out)
        return out

    return F.filter(F.transform(words, at), lambda place: place.isNotNull())


def notice_spans(texts: DataFrame, text: str = "text") -> DataFrame:
    """Candidate spans by text: digest (xxhash64), notice, label, first and last word, and the notice's words."""
    spark = texts.sparkSession
    notices = spark.createDataFrame([(k, label, notice.split()) for k, (label, notice) in enumerate(NOTICES)], "notice int, label string, notice_words array<string>")
    known = notices.select("notice", F.posexplode(_grams(F.col("notice_words"))).alias("at", "gram"))
    worded = texts.select(F.xxhash64(F.coalesce(F.col(f"`{text}`"), F.lit(""))).alias("digest"), text_words(F.col(f"`{text}`")).alias("words"))
    grams = worded.select("digest", F.posexplode(_grams(F.col("words"))).alias("place", "gram"))
    # The notices are the constants above, so this side is always small.
    votes = grams.join(F.broadcast(known), "gram").select("digest", "notice", (F.col("place") - F.col("at")).alias("diagonal"), "place").distinct()
    diagonals = votes.groupBy("digest", "notice", "diagonal").agg(F.min("place").alias("first"), F.max("place").alias("last"), F.count("*").alias("votes"))
    order = Window.partitionBy("digest", "notice").orderBy("diagonal")
    apart = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(order) > SHIFT).cast("int"), F.lit(0))
    merged = diagonals.withColumn("apart", apart).withColumn("run", F.sum("apart").over(order)).groupBy("digest", "notice", "run").agg(
        F.min("first").alias("first"), (F.max("last") + GRAM - 1).alias("last"), F.sum("votes").alias("votes")
    )
    return merged.join(F.broadcast(notices), "notice").select("digest", "label", "first", "last", "votes", "notice_words")


def scan_licenses(df: DataFrame, text: str = "text", name: str = "licenses") -> DataFrame:
    """Add a struct ``name``: n_words; places (of phrases: place and label); notices (verified spans: first and last
    word, label and score, the share of the notice's words found). A null text has no words. A column of that
    name is replaced.
    """
    df = df.drop(name) if name != text else df
    spans = notice_spans(df, text)
    k_digest, k_spans, k_words = unused(df, "_digest"), unused(df, "_spans"), unused(df, "_words")
    span = F.struct("first", "last", "label", "notice_words")
    found = spans.groupBy(F.col("digest").alias(k_digest)).agg(F.array_sort(F.collect_set(span)).alias(k_spans)).checkpoint()
    body = F.col(f"`{text}`")
    keyed = df.withColumn(k_digest, F.xxhash64(F.coalesce(body, F.lit(""))))
    small = found.count() <= BROADCAST_TEXTS
    joined = keyed.join(F.broadcast(found) if small else found, k_digest, "left").withColumn(k_words, text_words(body))

    def verified(s: Column) -> Column:
        here = F.slice(F.col(k_words), s["first"] + 1, s["last"] - s["first"] + 1)
        notice = F.array_distinct(s["notice_words"])
        score = F.size(F.array_intersect(here, notice)) / F.size(notice)
        return F.struct(s["first"].alias("first"), s["last"].alias("last"), s["label"].alias("label"), score.alias("score"))

    notices = F.filter(F.transform(F.coalesce(F.col(k_spans), F.array()), verified), lambda s: s["score"] >= COVER)
    result = F.struct(F.size(k_words).alias("n_words"), phrase_places(F.col(k_words)).alias("places"), notices.alias("notices"))
    return joined.select(*all_of(df), result.alias(name))
