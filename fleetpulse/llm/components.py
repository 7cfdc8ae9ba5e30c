"""Connected components of an undirected graph given as links, by alternating large-star and small-star steps.

Every step replaces links by links to a smaller neighbour, so the number of
links never grows and each component shrinks to a star around its smallest
node after a logarithmic number of rounds.  A hub of any degree is only ever
aggregated (a map-side minimum) and joined, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.scratch import written


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Connect each node's larger (or, for the small star, smaller) neighbours to its smallest neighbour."""
    both = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if large:
        both = both.unionByName(links.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    joined = both.join(least, "u")
    if large:
        moved = joined.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
            least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable) for every node of ``links``.

    ``links`` has columns ``a`` and ``b`` of one orderable type.  Links with a
    null end or from a node to itself are ignored; repeated links count once.
    Nodes without a link don't appear.
    """
    links = written(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    # A forest of stars is the only graph that both steps leave as it is; equal counts and hash sums show that.
    state = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state or not mark[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = mark
        links = written(_star(_star(links, large=True), large=False), "links")
