"""Web addresses allowed or blocked by rules and, where none fits, by their words.

Hosts run words together.  A unigram model splits each host label into the most
likely words (Viterbi), and multinomial naive Bayes scores the words of host and
path.  Its classes come from a short list of unwanted words: addresses with one
of them teach it which other words keep their company.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubtally.llm.tables import ship_package

LONGEST_WORD = 24
UNWANTED = ("ads", "adult", "bet", "bets", "betting", "casino", "escort", "gambling", "malware", "phishing",
            "pills", "poker", "porn", "sex", "slots", "spam", "viagra", "warez", "xxx")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows ``://`` up to the path, in lower case, and the path without query."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^?#]*)", 1)
    host = F.translate(F.regexp_extract(rest, r"^([^/]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    path = F.regexp_extract(rest, r"(?s)^[^/]*(/.*)$", 1)
    none = F.lit("")
    return F.coalesce(host, none), F.coalesce(path, none)


def matching_rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest of the rules (``host/path``) that fits the host or a parent domain, or null.

    The rules become one expression, which suits a few hundred of them.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, _, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{rest}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def word_counts(pages: DataFrame) -> DataFrame:
    """``word, count`` of all words in the pages' text."""
    plain = F.regexp_replace(F.lower("html"), r"(?s)<script.*?</script>|<style.*?</style>|<[^>]*>", " ")
    words = pages.select(F.explode(F.regexp_extract_all(plain, F.lit(f"\\b[a-z]{{2,{LONGEST_WORD}}}\\b"), 0)).alias("word"))
    return words.groupBy("word").count()


def split_label(text: str, counts: dict[str, int], total: int) -> list[str]:
    """The most likely words that make up ``text``; ``counts`` has those of ``total`` words that occur in it.

    Unknown words cost ten times as much for each letter.
    """
    whole = total + 1
    cost = {w: math.log(whole / n) for w, n in counts.items()}
    unknown = math.log(10 * whole)
    best = [(0.0, 0)]
    for end in range(1, len(text) + 1):
        best.append(min((best[start][0] + cost.get(text[start:end], unknown + math.log(10) * (end - start)), start)
                        for start in range(max(0, end - LONGEST_WORD), end)))
    words, end = [], len(text)
    while end:
        start = best[end][1]
        words.append(text[start:end])
        end = start
    return words[::-1]


def split_labels(labels: DataFrame, counts: DataFrame) -> DataFrame:
    """``part, words`` of every different ``part``.

    Each label is given the counts of just the words that occur in it, so all words
    of the pages take part, however many there are.
    """
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [split_label(text, {w: 1 for w in UNWANTED} | dict(known or ()), total)
                     for text, known in zip(batch.column("part").to_pylist(), batch.column("known").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("part"), pa.array(found, pa.list_(pa.string()))], ["part", "words"])

    inside = F.expr(f"""array_distinct(flatten(transform(sequence(1, char_length(part)), a ->
        transform(sequence(1, least({LONGEST_WORD}, char_length(part) - a + 1)), n -> substring(part, a, n)))))""")
    known = (labels.select("part", F.explode(inside).alias("word")).join(counts, "word")
             .groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("word", "count"))).alias("known")))
    ship_package(labels.sparkSession)
    return labels.join(known, "part", "left").select("part", "known").mapInArrow(run, "part string, words array<string>")


def url_words(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """``row, words`` from ``row, host, path``; a run of digits is the word ``0``."""
    runs = lambda c: F.regexp_extract_all(c, F.lit(r"(?U)[^\W\d_]+|\d+"), 0)
    number = lambda c: c.rlike(r"^(?U)\d")
    parts = rows.select("host").distinct().select("host", F.posexplode(runs(F.col("host"))).alias("at", "part"))
    labels = parts.where(~number(F.col("part"))).select("part").distinct()
    split = parts.join(split_labels(labels, counts), "part", "left").select(
        "host", "at", F.coalesce("words", F.array(F.lit("0"))).alias("words"))
    hosts = split.groupBy("host").agg(F.array_sort(F.collect_list(F.struct("at", "words"))).alias("parts")).select(
        "host", F.flatten(F.transform("parts", lambda p: p["words"])).alias("host_words"))
    own = F.transform(runs(F.col("path")), lambda w: F.when(number(w), F.lit("0")).otherwise(F.lower(w)))
    return rows.join(hosts, "host", "left").select(
        "row", F.concat(F.coalesce("host_words", F.array().cast("array<string>")), own).alias("words"))


def unwanted_odds(words: DataFrame) -> DataFrame:
    """``row, odds``: log odds that an address with ``row, words`` is unwanted.

    Counts cover every address.  One count is added to each word in each class.
    Without an unwanted example nothing is unwanted.
    """
    marked = words.withColumn("bad", F.arrays_overlap("words", F.array(*map(F.lit, UNWANTED))).cast("int"))
    per_word = (marked.select("bad", F.explode("words").alias("word")).groupBy("word")
                .agg(F.sum("bad").alias("bad"), F.count("*").alias("all"))).checkpoint()
    sizes = per_word.agg(F.count("*"), F.sum("bad"), F.sum("all")).first()
    docs = marked.agg(F.sum("bad"), F.count("*")).first()
    vocabulary, bad, both = (x or 0 for x in sizes)
    bad_docs, all_docs = (x or 0 for x in docs)
    if not bad_docs or bad_docs == all_docs:
        return words.select("row", F.lit(math.inf if bad_docs else -math.inf).alias("odds"))
    weights = per_word.select("word", (
        F.log((F.col("bad") + 1) / (bad + vocabulary))
        - F.log((F.col("all") - F.col("bad") + 1) / (both - bad + vocabulary))).alias("weight"))
    prior = math.log(bad_docs / (all_docs - bad_docs))
    return (words.select("row", F.explode("words").alias("word")).join(weights, "word")
            .groupBy("row").agg((F.sum("weight") + F.lit(prior)).alias("odds")))


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id, host, path, rule, verdict, odds, words`` for every row of ``pages``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``.  A null address, or
    one without ``://``, has no host and no words; it is allowed.  Repeated rows
    are judged each.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select(F.monotonically_increasing_id().alias("row"), "page_id", host.alias("host"), path.alias("path")).checkpoint()
    words = url_words(rows, word_counts(pages).checkpoint()).checkpoint()
    rule = matching_rule(rules, F.col("host"), F.col("path"))
    by_rule = F.lit(None).cast("string")
    for name, verdict in rules.items():
        by_rule = F.when(F.col("rule") == name, F.lit(verdict)).otherwise(by_rule)
    by_words = F.when(F.col("odds") > 0, F.lit("block")).otherwise(F.lit("allow"))
    return (rows.join(words, "row").join(unwanted_odds(words), "row", "left").withColumn("rule", rule)
            .select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_words).alias("verdict"), "odds", "words"))
