"""Licence notices in texts, by a positional index of rare words.

Each notice template is indexed by its rarest words and their positions.  A
text's words are looked up there; words that keep the template's distances point
to one start, and a start that gathers most of a template's rare words is a
match if the template's key phrase stands in the text as well.  Phrases are
found in the same way, except that all of their words must be in place.  Only
DataFrame operations are used.
"""

from __future__ import annotations

import math
import string
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Phrases that name a licence by themselves, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Wording of common licence notices: label, notice, key phrase.
TEMPLATES = (
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files", "permission is hereby granted"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met", "redistribution and use"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    ("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
)
RARE_WORDS = 6
MIN_SHARE = 0.6
_NOT_A_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _postings() -> list[tuple[str, str, int, int, int, str | None]]:
    """``(word, entry, position, words needed, words indexed, key)`` of phrases, key phrases and templates."""
    found = []
    for phrase in sorted({*PHRASES, *(key for *_, key in TEMPLATES)}):
        words = phrase.split()
        found += [(w, f"phrase {phrase}", i, len(words), len(words), None) for i, w in enumerate(words)]
    frequency = Counter(w for _, text, _ in TEMPLATES for w in set(text.split()))
    for number, (_, text, key) in enumerate(TEMPLATES):
        rare = sorted(enumerate(text.split()), key=lambda x: (frequency[x[1]], x[0]))[:RARE_WORDS]
        found += [(w, f"template {number}", i, math.ceil(MIN_SHARE * len(rare)), len(rare), f"phrase {key}") for i, w in rare]
    return found


def _words(text: Column) -> Column:
    """Lower-case words in order."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(lower, _NOT_A_WORD), lambda w: w != "")


def _may_match(text: Column) -> Column:
    """Whether the text has the longest word of some phrase, without which nothing matches."""
    longest = {max(p.split(), key=len) for p in [*PHRASES, *(key for *_, key in TEMPLATES)]}
    short = {w for w in longest if len(w) < 4}
    return text.rlike("(?i)" + "|".join([*sorted(longest - short), *(rf"(?<![0-9a-z]){w}(?![0-9a-z])" for w in sorted(short))]))


def scan_licenses(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Licences named in every row of ``docs``.

    ``doc_id, n_words, n_phrases, first_word, last_word, phrase_labels, labels,
    score``: the places of ``PHRASES`` are counted, and their smallest and
    largest start given in words from 0, null without any.  ``labels`` adds
    those of matching templates.  ``score`` is the largest share of a matching
    entry's words that were found, 0 without a match.  Null and empty texts have
    no words; repeated rows are scanned each.
    """
    index = spark.createDataFrame(
        _postings(), "word string, entry string, position int, needed int, indexed int, key string")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                       F.regexp_count(text, F.lit(_WORD)).cast("bigint").alias("n_words"),
                       F.when(_may_match(text), _words(text)).alias("words"))
    placed = rows.select("row", "doc_id", "n_words", F.posexplode_outer("words").alias("at", "word"))
    known = F.col("word").isin(sorted({p[0] for p in _postings()}))
    # The first word stays in any case, so that every text keeps a row.
    hits = placed.where(F.col("at").isNull() | (F.col("at") == 0) | known).join(F.broadcast(index), "word", "left")
    starts = hits.groupBy("row", "doc_id", "n_words", "entry", "key", "needed", "indexed",
                          (F.col("at") - F.col("position")).cast("bigint").alias("start")).agg(F.count("*").alias("found"))
    match = F.when(F.col("found") >= F.col("needed"),
                   F.struct("entry", "key", "start", (F.col("found") / F.col("indexed")).alias("share")))
    per_doc = starts.groupBy("row", "doc_id", "n_words").agg(F.collect_list(match).alias("found"))
    entries = F.transform("found", lambda x: x["entry"])
    verified = F.filter("found", lambda x: x["key"].isNotNull() & F.array_contains(entries, x["key"]))
    phrase_entries = F.array(*(F.lit(f"phrase {p}") for p in PHRASES))
    places = F.filter("found", lambda x: F.array_contains(phrase_entries, x["entry"]))
    label = F.create_map(*(F.lit(x) for k, v in [*((f"phrase {p}", v) for p, v in PHRASES.items()),
                                                 *((f"template {i}", t[0]) for i, t in enumerate(TEMPLATES))] for x in (k, v)))
    labels = lambda x: F.transform(x, lambda e: label[e["entry"]])
    listed = lambda x: F.array_join(F.array_sort(F.array_distinct(x)), ",")
    return per_doc.withColumns({"places": places, "verified": verified}).select(
        "doc_id", "n_words", F.size("places").cast("bigint").alias("n_phrases"),
        F.array_min(F.transform("places", lambda x: x["start"])).alias("first_word"),
        F.array_max(F.transform("places", lambda x: x["start"])).alias("last_word"),
        listed(labels("places")).alias("phrase_labels"),
        listed(F.concat(labels("places"), labels("verified"))).alias("labels"),
        F.coalesce(F.array_max(F.transform(F.concat("places", "verified"), lambda x: x["share"])), F.lit(0.0)).alias("score"))
