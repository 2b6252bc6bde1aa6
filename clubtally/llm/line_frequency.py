"""Boilerplate lines, found by how many documents of a host, or of all hosts, have them.

Lines are compared as their lower-case letters and digits, every digit as 0.
A line is removed from a host's documents if more than 2 % of the host's
different texts contain it, and from all documents if more than 0.2 % of all
different texts do, so verdicts do not depend on how large the table is.  In
small tables a line must also be in more texts than a fixed number.  A document
that loses most of its words is rejected.  Before that, a document must pass two
plain rules: enough words, and few words in repeated five-word windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubtally.llm.statistics import counts, each_text
from clubtally.llm.tables import with_text
from clubtally.llm.words import ALPHANUMERIC_LOWER

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# A line stays if it is in no more texts of a host than this number or this share
# of them.  Over all hosts the number is doubled, so that a small host's own lines
# stay where others quote them, and the share is smaller, as hosts differ.
MAX_DOCUMENTS = 10
MAX_HOST_PERMILLE, MAX_OVERALL_PERMILLE = 20, 2
MIN_LEFT_PERCENT = 50

_LINE = bytes(ord("0") if chr(c).isdigit() and c < 128 else c for c in ALPHANUMERIC_LOWER)
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_LINES = "array<struct<line:bigint,number:int,words:int>>"
_LINE_TYPE = pa.list_(pa.struct([("line", pa.int64()), ("number", pa.int32()), ("words", pa.int32())]))


def _hash(data: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little", signed=True)


def _lines(text: bytes) -> list[dict]:
    """Hash, number from 0 and word count of each line with a letter or digit."""
    found = []
    for number, line in enumerate(text.split(b"\n")):
        if plain := line.translate(_LINE).split():
            found.append({"line": _hash(b" ".join(plain)), "number": number, "words": len(line.split())})
    return found


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, lines, contents = [], [], []
        for _, text, words in each_text(batch.column("text").to_pylist()):
            rows.append(counts(text, words)[: len(_COUNTS)])
            lines.append(_lines(text))
            contents.append(_hash(text))
        values = np.array(rows, np.int64).reshape(-1, len(_COUNTS)).T
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], *map(pa.array, values), pa.array(contents, pa.int64()), pa.array(lines, _LINE_TYPE)],
            [*batch.schema.names[:-1], *_COUNTS, "content", "lines"])


def frequent_lines(docs: DataFrame, max_documents: int = MAX_DOCUMENTS, with_cleaned_text: bool = False) -> DataFrame:
    """Counts and verdict for every row of ``docs``, which has ``doc_id, text, source``.

    ``source`` is the host; an absent one counts as a host of its own.  Equal
    texts count once in a line's frequency, so copies alone condemn no line.
    Lines in up to ``max_documents`` texts of a host, and in up to twice as many
    over all hosts, stay whatever their share.
    ``removed_lines`` numbers the lines to drop, ``removed_words`` counts their
    words.  ``kept`` is false if ``base_failed`` or if under half of the words
    are left.  Null and empty texts have no words and fail the base rules.
    With ``with_cleaned_text`` the result has the text without those lines.
    """
    host = F.coalesce(F.col("source"), F.lit("")).alias("host")
    row = F.monotonically_increasing_id().alias("row")
    columns = "row bigint, doc_id bigint, host string, " + ", ".join(f"{c} bigint" for c in _COUNTS)
    texts = [F.col("text").alias("original")] if with_cleaned_text else []
    own = "row bigint, doc_id bigint, host string, original string, " + columns.split("host string, ")[1]
    rows = with_text(docs, row, "doc_id", host, *texts).mapInArrow(
        _describe, f"{own if with_cleaned_text else columns}, content bigint, lines {_LINES}").checkpoint()
    lines = rows.select("row", "host", "content", F.inline("lines"))
    # No line is in more texts of a host than over all, so few lines are counted by host.
    # Counting by structs makes Spark deal rows anew before and after the join by line,
    # so that it can split a common line's texts over tasks.
    overall = (lines.select(F.struct("line").alias("key"), "content").distinct().groupBy("key").agg(F.count("*").alias("overall"))
               .where(F.col("overall") > max_documents).select("key.line", "overall"))
    by_host = (lines.join(overall, "line").groupBy(F.struct("host", "line").alias("own"), "content")
               .agg(F.max("overall").alias("overall"))
               .groupBy("own").agg(F.count("*").alias("documents"), F.max("overall").alias("overall"))
               .select("own.*", "documents", "overall"))
    host_texts = rows.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("host_texts"))
    all_texts = rows.select("content").distinct().agg(F.count("*").alias("all_texts"))
    frequent = by_host.join(host_texts, "host").crossJoin(all_texts).where(
        ((F.col("documents") > max_documents) & (1000 * F.col("documents") > MAX_HOST_PERMILLE * F.col("host_texts")))
        | ((F.col("overall") > 2 * max_documents) & (1000 * F.col("overall") > MAX_OVERALL_PERMILLE * F.col("all_texts")))
    ).select("host", "line")
    removed = (lines.join(frequent, ["host", "line"]).groupBy("row")
               .agg(F.sum("words").alias("removed_words"), F.array_sort(F.collect_list("number")).alias("removed_lines")))
    judged = rows.drop("content", "lines", "host").join(removed, "row", "left").drop("row").withColumns({
        "removed_words": F.coalesce("removed_words", F.lit(0)),
        "removed_lines": F.coalesce("removed_lines", F.array().cast("array<int>")),
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))})
    left = 100 * (F.col("n_words") - F.col("removed_words")) >= MIN_LEFT_PERCENT * F.col("n_words")
    judged = judged.withColumn("kept", ~F.col("base_failed") & left)
    if with_cleaned_text:
        judged = judged.withColumn("text", F.expr(
            r"array_join(filter(split(original, '\n', -1), (x, i) -> NOT array_contains(removed_lines, i)), '\n')")).drop("original")
    return judged
