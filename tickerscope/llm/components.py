"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerscope.llm.corpus import keep


def _to_least(links: DataFrame, larger: bool) -> DataFrame:
    """Tie neighbours of each vertex to its least neighbour or itself: the larger neighbours
    of every vertex, or every vertex with its smaller ones."""
    one_way = links.where("a > b")
    sides = one_way.union(one_way.select(F.col("b").alias("a"), F.col("a").alias("b"))) \
        if larger else one_way
    least = sides.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("vertex"), F.least("a", "least").alias("least"))
    tied = sides.join(least, F.col("a") == F.col("vertex"))
    if larger:
        tied = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        tied = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("vertex", "least"))
    return tied.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``vertex, component`` of all vertices that ``links`` (a, b) tie to a smaller one.

    ``component`` is the smallest vertex reachable. Alternating star steps halve the
    distance to it, so rounds grow with the logarithm of the longest path. No vertex's
    neighbours are ever gathered.
    """
    links = keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .where("a > b").distinct(), "links")
    seen = None
    while True:
        # Equal sums of hashes mean that a round changed nothing: every link leads to a root.
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
        seen = state
        links = keep(_to_least(_to_least(links, True), False), "links")
