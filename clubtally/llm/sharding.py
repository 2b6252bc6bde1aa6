"""Even shards of a document table in which equal texts stay together.

Texts are ordered by a hash and fall into a fixed number of atomic groups by its
leading bits, so equal texts share a group.  The groups' sizes, in order, are cut
into contiguous shards: a binary search finds the smallest capacity with which a
greedy pass needs no more shards than asked for, and that pass makes the cuts.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Groups, and so rows on the driver.  A group holds about 1/65536 of the data, or
# all copies of one text.
GROUPS = 1 << 16
# Parts of a group in which places are counted separately, so that the copies of
# one text are not counted in one task.
PARTS = 64


def smallest_capacity(sizes: list[int], shards: int) -> tuple[int, list[int]]:
    """The least possible size of the largest shard, and where each shard starts."""
    sums = [0, *accumulate(sizes)]

    def starts(capacity: int) -> list[int]:
        found, at = [0], 0
        while (at := bisect_right(sums, sums[at] + capacity) - 1) < len(sizes):
            found.append(at)
        return found

    low, high = max([*sizes, -(-sums[-1] // shards)]), max(sums[-1], 1)
    while low < high:
        middle = (low + high) // 2
        if len(starts(middle)) <= shards:
            high = middle
        else:
            low = middle + 1
    return low, starts(low)


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 8, a null text having none.  The
    largest shard is as small as contiguous cuts between groups allow.  ``slot``
    counts a shard's rows from 0 without gaps.  Equal texts, null and empty ones
    included, share a shard; repeated rows each get a slot.  With fewer groups
    than shards the last shards stay empty.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(GROUPS)).cast("int").alias("group"),
        F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int").alias("part")).checkpoint()
    counts = rows.groupBy("group", "part").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes")).checkpoint()
    groups = counts.groupBy("group").agg(F.sum("rows"), F.sum("bytes")).orderBy("group").collect()
    _, starts = smallest_capacity([g[2] for g in groups], shards)
    placed, shard, before = [], -1, 0
    for i, (group, n, _) in enumerate(groups):
        if shard + 1 < len(starts) and i == starts[shard + 1]:
            shard, before = shard + 1, 0
        placed.append((group, shard, before))
        before += n
    places = spark.createDataFrame(placed, "group int, shard int, before bigint")
    earlier = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (counts.withColumn("earlier", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
             .join(places, "group").select("group", "part", "shard", (F.col("before") + F.col("earlier")).alias("first")))
    place = F.row_number().over(Window.partitionBy("group", "part").orderBy("text_crc32", "doc_id"))
    return (rows.withColumn("place", place).join(parts, ["group", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place") - 1).alias("slot")))
