"""Connected components of an edge table, without gathering a component anywhere.

Edges are rewired in rounds until every node points at the smallest id it can reach. A
round links each node's larger neighbours, then all its smaller ones, to the smallest id
among them (large-star, small-star). Minima are combined before the shuffle, and the
number of rounds grows with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.operators.lineage import materialize


def _to_smallest(edges: DataFrame) -> DataFrame:
    """From (node, other) to (other, smallest other or the node itself), for each node."""
    least = edges.groupBy("node").agg(F.min("other").alias("least")).select(
        "node", F.least("least", "node").alias("least"))
    return edges.join(least, "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest id reachable, for all but the roots themselves.
    ``edges`` has two id columns; direction, repeats and self-links don't matter, and an
    edge with a null end is left out."""
    a, b = edges.columns
    links = (edges.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct())
    links, seen = materialize(links), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))).first()
        if state == seen or not state[0]:
            return links.select("node", F.col("other").alias("root"))
        seen = state
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (_to_smallest(both).where(F.col("other") > F.col("node"))
                 .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        small = _to_smallest(large)
        small = (small.select(F.col("other").alias("node"), F.col("least").alias("other"))
                 .unionByName(small.select("node", F.col("least").alias("other")))
                 .where(F.col("node") != F.col("other")).distinct())
        links = materialize(small)
