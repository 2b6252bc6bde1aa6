"""Connected components of a large graph with DataFrame operations.

Alternates the large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014).  Each step is
one aggregation and one join over the edge list; the edge set shrinks to a
forest of stars centred on each component's smallest id, in O(log^2 n)
rounds.  Lineage is cut with reliable checkpoints in the session's
checkpoint directory, so a lost executor never replays earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubtally.config import checkpoint_root


def _normalize(edges: DataFrame) -> DataFrame:
    """Undirected edges as (a < b), without self-loops or repeats."""
    return (edges.where(F.col("a") != F.col("b"))
                 .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                 .distinct())


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    d = _both_ways(edges)
    mins = d.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = d.where(F.col("v") > F.col("u")).join(mins, "u").select(
        F.col("v").alias("a"), F.col("m").alias("b"))
    return _normalize(out)


def _small_star(edges: DataFrame) -> DataFrame:
    d = _both_ways(edges).where(F.col("v") < F.col("u"))
    mins = d.groupBy("u").agg(F.min("v").alias("m"))
    spokes = d.join(mins, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    centre = mins.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return _normalize(spokes.union(centre))


def connected_components(edges: DataFrame, vertices: DataFrame, max_rounds: int = 64,
                         checkpoint_every: int = 1) -> DataFrame:
    """``(id, component)`` for every vertex; component = smallest id reached.

    ``edges`` has ``src`` and ``dst``; ``vertices`` has ``id`` and may hold
    isolated vertices.  Stops when no edge joins two non-centre vertices,
    that is, when every component is a star around its minimum.
    """
    checkpoint_root(edges.sparkSession)
    e = _normalize(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    e = e.checkpoint(eager=True)
    for round_no in range(1, max_rounds + 1):
        e = _small_star(_large_star(e))
        if round_no % checkpoint_every == 0:
            e = e.checkpoint(eager=True)
        # Converged when the edges form stars: no vertex is both a centre
        # (a) and a spoke (b), and no spoke hangs on two centres.
        spokes = e.select(F.col("b").alias("x"))
        centres_are_spokes = e.select(F.col("a").alias("x")).join(spokes, "x", "left_semi")
        shared_spokes = e.groupBy("b").count().where(F.col("count") > 1).select(F.col("b").alias("x"))
        if centres_are_spokes.union(shared_spokes).isEmpty():
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    labels = e.select(F.col("b").alias("id"), F.col("a").alias("component")).union(
        e.select(F.col("a").alias("id"), F.col("a").alias("component"))).distinct()
    return (vertices.select("id").distinct()
                    .join(labels, "id", "left")
                    .select("id", F.coalesce(F.col("component"), F.col("id")).alias("component")))
