"""Groups of documents whose word shingles overlap, by partition-and-enumerate signatures.

A document's set is its distinct five-word shingles.  Two sets are linked when
their Jaccard similarity is 0.8 or more, so sets of about equal size that are
linked differ in a bounded number ``k`` of shingles.  For each band of sizes
the domain of shingle hashes is cut into more than ``k`` ranges; sets that
differ in at most ``k`` shingles agree on a whole range, and the shingles in
that range are their common signature (PartEnum: Arasu, Ganti and Kaushik,
"Efficient exact set-similarity joins", VLDB 2006).

Sets that share a signature are compared exactly.  A group of sets with one
signature is not compared pair by pair: its first members are compared with the
rest, what links them joins one component, and only groups that still hold
several components go on, with ``HEADS_GROWTH`` times as many first members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubtally.llm.tables import marked, marks, with_text
from clubtally.llm.words import BLANK_SEPARATED_LOWER, mix, window_hashes, word_blocks
from clubtally.operators.graph import connected_components

SHINGLE = 5
PERCENT = 80
# Expected number of equal ranges of two sets that are barely similar enough.  They
# miss each other with a chance of about e**-20.
SURE = 20
# Shingles that a range has on average, and must have at least.  Texts with one
# passage in common agree on short ranges, but hardly on long ones.
RANGE_SHINGLES = 7
LEAST_SHINGLES = 3
# Bands up to this size have so many ranges that one is equal for certain.
SMALL = 31
SEEDS = 6
# Bits of a set's profile: whether the number of its shingles in each of so many
# classes is odd.  Sets differ in at least as many shingles as their profiles in bits.
PROFILE_BITS = 1024
# Each round writes the groups that are still apart once more, so there should be few.
HEADS_GROWTH = 32
_U = np.uint64
_SALT = _U(0xA0761D6478BD642F)


def _sets(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """``(row in the batch, sorted distinct shingle hashes)``."""
    for first, hashes, bounds in word_blocks(batch.column("text").to_pylist(), BLANK_SEPARATED_LOWER):
        shingles = window_hashes(hashes, SHINGLE)
        for i in range(len(bounds) - 1):
            a, b = bounds[i], bounds[i + 1]
            if b - a >= SHINGLE:
                yield first + i, np.unique(shingles[a : b - SHINGLE + 1])
            else:
                yield first + i, window_hashes(hashes[a:b], b - a) if b > a else hashes[:0]


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(np.array([mix(shingles ^ _SALT).sum()], _U)).view(np.int64)[0])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, id and profile of each document's set; the id is null for an empty set."""
    for batch in batches:
        rows, sizes, ids, profiles = [], [], [], []
        for row, shingles in _sets(batch):
            rows.append(row)
            sizes.append(len(shingles))
            ids.append(_set_id(shingles) if len(shingles) else None)
            classes = (shingles % _U(PROFILE_BITS)).astype(np.int64)
            odd = np.bincount(classes, minlength=PROFILE_BITS).astype(np.uint8) & 1
            profiles.append(np.packbits(odd).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
             pa.array(profiles, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_id", "profile"])


def _bands(size: int) -> list[tuple[int, int]]:
    """``(number, largest size)`` of the bands in which a set of this size meets its partners.

    Sets of up to three shingles link with equal sets alone, so bands start at
    four.  A band takes its own sizes and those of larger sets that can still
    link with one of them.
    """
    number, high = 0, 5
    found = []
    while True:
        if size * PERCENT <= high * 100:
            found.append((number, high))
        if size <= high:
            return found
        number, high = number + 1, high + 1 + high // 2


@lru_cache(maxsize=None)
def _ranges(high: int) -> tuple[np.ndarray, int]:
    """Lower ends of a band's hash ranges, and the number of partitions into such ranges.

    Linked sets of sizes x and y differ in at most ``k`` = (x + y) / 9 shingles.
    Small sets have more ranges than that.  For others about n * exp(-k / n) of n
    ranges are equal; partitions are added until ``SURE`` are expected.
    """
    k = (high + high * 100 // PERCENT) * (100 - PERCENT) // (100 + PERCENT)
    if high <= SMALL:
        return _cuts(k + 2), SEEDS
    n = next(n for n in range(2, high) if n * math.exp(-k / n) >= SURE or n * RANGE_SHINGLES >= high)
    return _cuts(n), math.ceil(SURE / (n * math.exp(-k / n)))


def _cuts(n: int) -> np.ndarray:
    return (np.arange(n, dtype=np.float64) * (2.0**64 / n)).astype(_U)


def signatures(shingles: np.ndarray) -> np.ndarray:
    """Signatures of one set; linked sets that differ have one in common."""
    found = []
    if len(shingles) < 4:
        return shingles[:0]
    own = shingles
    bands = [(number, high, *_ranges(high)) for number, high in _bands(len(shingles))]
    for seed in range(max(b[3] for b in bands)):
        if seed:
            own = np.sort(mix(own + _U(seed)))
        sums = np.zeros(len(own) + 1, _U)
        np.cumsum(mix(own ^ _SALT), out=sums[1:])
        for band in [b for b in bands if seed < b[3]]:
            number, high, lows, seeds = band
            cuts = np.append(np.searchsorted(own, lows), len(own))
            sizes = np.diff(cuts)
            keep = sizes >= LEAST_SHINGLES
            if high <= SMALL:
                # Sets that agree on empty ranges alone have two of them or more.
                # They meet under another partition, at the last one through those.
                keep = sizes > 0 if seed < seeds - 1 else sizes >= 0
                if (sizes == 0).sum() < 2:
                    bands.remove(band)
            value = sums[cuts[1:]] - sums[cuts[:-1]] + np.arange(len(lows), dtype=_U) * _SALT
            found.append(mix(value[keep] ^ _U(number * 1024 + seed)))
    return np.concatenate(found)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signatures of each set, once a task for equal sets."""
    seen: set[int] = set()
    for batch in batches:
        parts, ids, waiting = [], [], 0
        for _, shingles in _sets(batch):
            if len(shingles) < 4 or (set_id := _set_id(shingles)) in seen:
                continue
            seen.add(set_id)
            parts.append(signatures(shingles))
            ids.append(np.full(len(parts[-1]), set_id))
            waiting += len(parts[-1])
            if waiting > 200_000:
                yield _signature_rows(parts, ids)
                parts, ids, waiting = [], [], 0
        if parts:
            yield _signature_rows(parts, ids)


def _signature_rows(parts: list[np.ndarray], ids: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(parts).view(np.int64)), pa.array(np.concatenate(ids))], ["signature", "set_id"])


def _bodies(wanted):
    """Shingles of the texts whose ``doc_id`` may be among the wanted ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("key").to_numpy().view(_U)
            for _, shingles in _sets(batch.filter(pa.array(marked(wanted.value, ids)))):
                if len(shingles):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([_set_id(shingles)]), pa.array([shingles.view(np.int64)], pa.list_(pa.int64()))],
                        ["set_id", "shingles"])
    return run


def _linked(docs: DataFrame, likely: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose sets are similar enough, found by reading their texts again."""
    def side(name: str) -> DataFrame:
        return bodies.select(F.col("set_id").alias(name), F.col("shingles").alias(f"{name}_shingles"))

    active = likely.select(F.explode(F.array("src", "dst")).alias("set_id")).distinct()
    readers = sets.join(active, "set_id", "left_semi").select(F.xxhash64("doc_id"))
    wanted = docs.sparkSession.sparkContext.broadcast(marks(readers))
    bodies = (with_text(docs, F.xxhash64("doc_id").alias("key")).mapInArrow(_bodies(wanted), "set_id bigint, shingles array<bigint>")
              .join(active, "set_id", "left_semi").dropDuplicates(["set_id"]))
    return (likely.join(side("src"), "src").join(side("dst"), "dst")
            .withColumn("both", F.size(F.array_intersect("src_shingles", "dst_shingles")))
            .where(100 * F.col("both") >= PERCENT * (F.size("src_shingles") + F.size("dst_shingles") - F.col("both")))
            .select("src", "dst"))


def _likely(going: DataFrame, sets: DataFrame, first: int, count: int) -> DataFrame:
    """Pairs of ``count`` members from place ``first`` on and later ones that sizes and profiles don't rule out.

    The join itself applies the profiles, so pairs of unlike texts are never written.
    """
    described = going.join(sets.select("set_id", "profile"), "set_id")
    heads = described.where(F.col("place").between(first, first + count - 1)).select(
        "signature", *(F.col(c).alias(f"head_{c}") for c in ("set_id", "place", "component", "n_shingles", "profile")))
    rest = described.where(F.col("place") > first)
    apart = " + ".join(f"bit_count(profile[{i}] ^ head_profile[{i}])" for i in range(PROFILE_BITS // 64))
    near = (rest["signature"] == heads["signature"]) & F.expr(
        f"place > head_place AND component != head_component"
        f" AND 100 * least(n_shingles, head_n_shingles) >= {PERCENT} * greatest(n_shingles, head_n_shingles)"
        f" AND ({apart}) * {100 + PERCENT} <= {100 - PERCENT} * (n_shingles + head_n_shingles)")
    return rest.join(heads, near).select(F.col("head_set_id").alias("src"), F.col("set_id").alias("dst")).distinct()


def _set_components(docs: DataFrame, sets: DataFrame) -> DataFrame | None:
    """``(set_id, component)`` for the sets linked with another one."""
    group = Window.partitionBy("signature")
    members = (with_text(docs).mapInArrow(_signatures, "signature bigint, set_id bigint")
               .withColumns({"low": F.min("set_id").over(group), "high": F.max("set_id").over(group)})
               .where("low < high").select("signature", "set_id").distinct()
               .withColumn("place", F.row_number().over(group.orderBy("set_id"))).checkpoint())
    known = (sets.join(members.select("set_id").distinct(), "set_id", "left_semi").groupBy("set_id", "n_shingles", "profile")
             .agg(F.min("doc_id").alias("doc_id")).checkpoint())
    members = members.join(known.select("set_id", "n_shingles"), "set_id").checkpoint()
    links = components = None
    going, first, count = members.withColumn("component", F.col("set_id")), 1, 1
    while not going.isEmpty():
        likely = _likely(going, known, first, count).checkpoint()
        new = _linked(docs, likely, known).checkpoint()
        if not new.isEmpty():
            links = new if links is None else links.union(new)
            ends = links.select(F.explode(F.array("src", "dst")).alias("id"))
            components = connected_components(links, ends).withColumnRenamed("id", "set_id").checkpoint()
        first, count = first + count, count * HEADS_GROWTH
        going = _still_apart(going, components, first).checkpoint()
    return components


def _still_apart(members: DataFrame, components: DataFrame | None, first: int) -> DataFrame:
    """Members of groups that hold several components and heads not yet compared."""
    group = Window.partitionBy("signature")
    if components is not None:
        members = (members.drop("component").join(components, "set_id", "left")
                   .withColumn("component", F.coalesce("component", "set_id")))
    return (members.withColumns({"low": F.min("component").over(group), "high": F.max("component").over(group),
                                 "last": F.max("place").over(group)})
            .where((F.col("low") < F.col("high")) & (F.col("last") > first))
            .select("signature", "set_id", "n_shingles", "place", "component"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links reach.  Words are
    separated by blanks and compared without regard to the case of A-Z.  A text
    of one to four words is one shingle; null, empty and blank texts have no
    shingle and stay alone.  Repeated rows and equal texts are linked.  Rows
    without a ``doc_id`` link with equal texts alone and never name a group.
    Sets are told apart by 64-bit hashes.
    """
    sets = (with_text(docs, "doc_id")
            .mapInArrow(_describe, "doc_id bigint, n_shingles bigint, set_id bigint, profile array<bigint>").checkpoint())
    known = sets.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("copies"))
    components = _set_components(docs, sets)
    named = known.withColumn("component", F.col("set_id"))
    if components is not None:
        named = known.join(components, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    names = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    labels = (named.join(names, "component")
              .where((F.col("copies") > 1) | (F.col("component_id") != F.col("first_doc")))
              .select("set_id", "component_id"))
    # Sets of one document that lead their own group need no label, nor do empty ones.
    alone = F.when(F.col("set_id").isNull(), F.xxhash64("doc_id")).otherwise(F.col("set_id"))
    return (sets.withColumn("key", alone).join(labels.withColumnRenamed("set_id", "key"), "key", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("set_id").isNull(), F.col("doc_id"))
                    .otherwise(F.coalesce("component_id", "doc_id")).alias("component_id")))
