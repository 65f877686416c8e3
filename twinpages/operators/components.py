"""Connected components of an undirected edge list, by alternating star contractions.

Each round applies Large-Star then Small-Star (Kiveris, Lattanzi, Mirrokni,
Rastogi and Vassilvitskii, "Connected Components in MapReduce and Beyond",
2014): every node is re-linked to the smallest id of its neighbourhood.
Rounds are joins and grouped minimums, and they go on until nothing changes;
their number grows with the logarithm of the component size. Each round's
edges are checkpointed to cut the lineage.

A component's smallest id becomes a hub with an edge to every member. The
grouped minimums are written before they are joined back, so both sides of
that join have a shuffle of their own and adaptive execution can split the
hub's partition over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinpages.session import checkpoint_root


def _normalize(edges: DataFrame) -> DataFrame:
    """Undirected edges as ``(hi, lo)`` with ``hi > lo``, self loops removed."""
    return (
        edges.select(F.greatest("u", "v").alias("hi"), F.least("u", "v").alias("lo"))
        .where(F.col("hi") != F.col("lo"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    mins = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).checkpoint()
    linked = both.where(F.col("v") > F.col("u")).join(mins, "u")
    return _normalize(linked.select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    mins = edges.groupBy("hi").agg(F.min("lo").alias("m")).checkpoint()
    relinked = edges.join(mins, "hi").select(F.col("lo").alias("u"), F.col("m").alias("v"))
    return _normalize(relinked.unionByName(mins.select(F.col("hi").alias("u"), F.col("m").alias("v"))))


def _content(edges: DataFrame):
    """Row count and order-free hash sum of an edge table, to tell whether a round changed it."""
    return edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` for every node of an edge; the component is its smallest node."""
    checkpoint_root(edges.sparkSession)
    current = _normalize(edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))).checkpoint()
    before, now = None, _content(current)
    while now != before:
        current = _small_star(_large_star(current).checkpoint()).checkpoint()
        before, now = now, _content(current)
    members = current.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    roots = current.select(F.col("lo").alias("node"), F.col("lo").alias("component"))
    return members.unionByName(roots).groupBy("node").agg(F.min("component").alias("component"))
