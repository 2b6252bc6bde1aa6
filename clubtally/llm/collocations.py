"""Phrases whose words stand together more often than chance would have it.

All phrases of two to five words are counted exactly, one length at a time.  A
phrase can only be frequent if the shorter phrases at both its ends are, so each
pass over the texts counts just those; a bit table of fixed size tells them apart
and may let a few more through.

A task counts in hash containers under a shallow trie: one container for each
first word, or, once it has grown too large, one for each slot of the next word
(after Askitis and Sinha, "HAT-trie", 2007).  When a task holds too many phrases,
its largest containers leave as sorted, compressed runs.  A run holds the phrases of
one part of all prefixes, a prefix being a first word and a slot of the next, so
that even the most frequent word is spread over many parts.  Spark brings the runs
of each part together, and a task merges them part by part.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubtally.llm.tables import marked, marks, with_text
from clubtally.llm.words import mix, window_hashes, word_blocks

MIN_COUNT = 100
LONGEST = 5
TOP = 2000
NO_LANGUAGE = "und"
# Phrases that a task holds before its largest containers leave, and the size from which those burst.
HELD_PHRASES, FULL_CONTAINER = 600_000, 20_000
SLOTS = 256
# Stands between pieces of text that no phrase crosses; this byte is in no UTF-8 text.
_BREAK = b"\xff"
_SAME = bytes(range(256))
_PIECES = bytes(0xFF if chr(c) in ".,;:!?\n\v\f\r" else 0x20 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))
# Parts of all prefixes for each of Spark's shuffle partitions, so that these get about equally much.
PARTS = 2
_RUNS = "part int, langs array<string>, sizes array<int>, phrases binary, counts binary"
_U = np.uint64


def _words(texts: list[bytes | None]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Words and their hashes of some texts at a time, with a break behind each piece."""
    ready = [(t or b"").translate(_PIECES).replace(_BREAK, b" \xff ") + b" \xff" for t in texts]
    for first, hashes, bounds in word_blocks(ready, _SAME):
        yield b" ".join(ready[first : first + len(bounds) - 1]).split(), hashes


def _salt(lang: str) -> np.uint64:
    return _U(int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little"))


_BREAK_HASH = next(_words([b""]))[1][0]


class PhraseCounts:
    """Counts of phrases of ``size`` words, by language and prefix."""

    def __init__(self, size: int, parts: int, held: int = HELD_PHRASES, full: int = FULL_CONTAINER):
        self.size, self.parts, self.held, self.full = size, parts, held, full
        self.containers: dict[str, dict] = {}
        self.burst: set[bytes] = set()
        self.phrases = 0

    def add_words(self, lang: str, words: list[bytes]) -> None:
        """Counts single words, and all of them under the empty text."""
        box = self.containers.setdefault(lang, {}).setdefault(b"", Counter())
        before = len(box)
        box.update(words)
        box[b""] += len(words) - box.pop(_BREAK, 0)
        self.phrases += len(box) - before

    def add_phrases(self, lang: str, words: list[bytes], places: list[int]) -> None:
        """Counts the phrases that start at the given places."""
        boxes, burst, new = self.containers.setdefault(lang, {}), self.burst, 0
        for at in places:
            first = words[at]
            rest = words[at + 1] if self.size == 2 else b" ".join(words[at + 1 : at + self.size])
            key = (first, crc32(words[at + 1]) % SLOTS) if first in burst else first
            box = boxes.get(key)
            if box is None:
                boxes[key] = {rest: 1}
                new += 1
            elif rest in box:
                box[rest] += 1
            else:
                box[rest] = 1
                new += 1
        self.phrases += new

    def leave(self, most: int) -> Iterator[pa.RecordBatch]:
        """Sorted runs of the largest containers' phrases, until at most so many phrases are left."""
        order = sorted(((len(box), lang, i) for lang, boxes in self.containers.items() for i, box in enumerate(boxes.values())), reverse=True)
        keys = {lang: list(boxes) for lang, boxes in self.containers.items()}
        runs: dict[int, list[tuple[str, bytes, int]]] = defaultdict(list)
        for size, lang, i in order:
            if self.phrases <= most:
                break
            key = keys[lang][i]
            box = self.containers[lang].pop(key)
            self.phrases -= size
            first = key[0] if isinstance(key, tuple) else key
            if size > self.full and first:
                self.burst.add(first)
            start = crc32(first, crc32(lang.encode()))
            for rest, count in box.items():
                if first:
                    prefix, phrase = start + crc32(rest.partition(b" ")[0]) % SLOTS, first + b" " + rest
                else:
                    prefix, phrase = crc32(rest, start), rest
                runs[prefix % self.parts].append((lang, phrase, count))
        if runs:
            pack = zstandard.ZstdCompressor(level=1).compress
            for run in runs.values():
                run.sort()
            sizes = [Counter(lang for lang, _, _ in run) for run in runs.values()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(runs.keys(), pa.int32()), pa.array([[*x] for x in sizes], pa.list_(pa.string())),
                 pa.array([[*x.values()] for x in sizes], pa.list_(pa.int32())),
                 pa.array([pack(b"\n".join([p for _, p, _ in run])) for run in runs.values()], pa.binary()),
                 pa.array([pack(np.array([c for _, _, c in run], np.int64).tobytes()) for run in runs.values()], pa.binary())],
                ["part", "langs", "sizes", "phrases", "counts"])


def _merge(min_count: int):
    """Adds up the runs of one part after the other, which are in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        current, totals = None, {}
        for batch in batches:
            for part, langs, sizes, phrases, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current != part:
                    yield from _frequent(totals, min_count)
                    current, totals = part, {}
                rows = zip(unpack(phrases).split(b"\n"), np.frombuffer(unpack(counts), np.int64).tolist(), strict=True)
                for lang, size in zip(langs, sizes, strict=True):
                    own = totals.setdefault(lang, {})
                    for phrase, count in islice(rows, size):
                        own[phrase] = own.get(phrase, 0) + count
        yield from _frequent(totals, min_count)
    return run


def _frequent(totals: dict[str, dict[bytes, int]], min_count: int) -> Iterator[pa.RecordBatch]:
    for lang, counts in totals.items():
        if found := {p: c for p, c in counts.items() if c >= min_count}:
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found)), pa.array(list(found), pa.binary()).cast(pa.string()), pa.array(list(found.values()), pa.int64())],
                ["lang", "phrase", "count"])


def _count(size: int, parts: int, shared):
    """Counts phrases of ``size`` words of which the shorter ones may be frequent."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = PhraseCounts(size, parts)
        for batch in batches:
            langs, texts = batch.column("lang").to_pylist(), batch.column("text").to_pylist()
            for lang in dict.fromkeys(langs):
                for words, hashes in _words([t for t, own in zip(texts, langs, strict=True) if own == lang]):
                    if size == 1:
                        counts.add_words(lang, words)
                    elif len(words) >= size:
                        known = marked(shared.value, mix(window_hashes(hashes, size - 1) ^ _salt(lang)))
                        start = known[:-1] & known[1:]
                        word = hashes != _BREAK_HASH
                        for j in range(size):
                            start &= word[j : j + len(start)]
                        counts.add_phrases(lang, words, np.flatnonzero(start).tolist())
                    if counts.phrases > counts.held:
                        yield from counts.leave(counts.held // 2)
        yield from counts.leave(0)
    return run


def _hashes(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            salts = np.array([_salt(x) for x in batch.column("lang").to_pylist()], _U)
            for first, hashes, bounds in word_blocks(batch.column("text").to_pylist(), _SAME):
                own = window_hashes(hashes, size)[bounds[:-1]] ^ salts[first : first + len(bounds) - 1]
                yield pa.RecordBatch.from_arrays([pa.array(mix(own).view(np.int64))], ["value"])
    return run


def _frequent_phrases(docs: DataFrame, min_count: int, longest: int) -> list[DataFrame]:
    """``lang, phrase, count`` of the frequent phrases of one word, two words and so on."""
    texts = with_text(docs, F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    parts = PARTS * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found: list[DataFrame] = []
    shared = None
    for size in range(1, longest + 1):
        if found:
            shorter = with_text(found[-1].where("phrase != ''").withColumnRenamed("phrase", "text"), "lang")
            shared = docs.sparkSession.sparkContext.broadcast(marks(shorter.mapInArrow(_hashes(size - 1), "value bigint")))
        runs = texts.mapInArrow(_count(size, parts, shared), _RUNS).repartition("part").sortWithinPartitions("part")
        found.append(runs.mapInArrow(_merge(min_count), "lang string, phrase string, count bigint").checkpoint())
        if found[-1].isEmpty():
            break
    return found


def mine_phrases(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase has two to ``longest`` words and no punctuation between them, and
    occurs ``a >= min_count`` times among the language's ``n`` words.  Cut in two
    parts that occur ``l`` and ``r`` times, it scores ``1000 * a * n / (l * r)``,
    rounded down; the cut with the lowest score counts, of equal ones the first.
    Phrases that only occur inside a longer frequent phrase are left out.

    Rows without a language share ``NO_LANGUAGE``.  Null and empty texts have no
    words, repeated rows count each time, and texts of any length are read whole.
    """
    found = _frequent_phrases(docs, min_count, longest)
    # The empty text stands for all words of its language.
    totals = found[0].where("phrase = ''").select("lang", F.col("count").alias("n"))
    known = found[0].where("phrase != ''")
    for own in found[1:]:
        known = known.unionAll(own)
    phrases = known.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words")).where("size > 1")

    def part(name: str) -> DataFrame:
        return known.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("count").alias(name))

    cuts = (phrases.select("lang", "phrase", F.col("count").alias("a"), "words", "size", F.explode(F.expr("sequence(1, size - 1)")).alias("cut"))
            .withColumns({"l_part": F.expr("array_join(slice(words, 1, cut), ' ')"),
                          "r_part": F.expr("array_join(slice(words, cut + 1, size - cut), ' ')")})
            .join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"]).join(totals, "lang"))
    wide = lambda c: F.col(c).cast("decimal(17,0)")
    scored = (cuts.withColumns({"up": 1000 * (wide("a") * wide("n")), "down": wide("l") * wide("r")})
              .withColumn("best", F.struct(F.expr("up div down").alias("score"), "cut", "l", "r", "n"))
              .groupBy("lang", "phrase", "a").agg(F.min("best").alias("best")))
    inside = (phrases.where("size > 2").select("lang", "count", F.explode(F.expr(
        "flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), s -> array_join(slice(words, s, m), ' '))))"
    )).alias("phrase")).groupBy("lang", "phrase").agg(F.max("count").alias("longer")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(inside, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a")
            .select("lang", "phrase", "a", "best.*").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
