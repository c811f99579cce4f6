"""Connected components of a large graph, by alternating star contractions.

Each round replaces the edges of every node by edges to the smallest node it
knows: first for its larger neighbours, then for its smaller ones.  Edges never
multiply, and the number of rounds grows with the logarithm of the longest
path.  Every round is stored in the session's shared checkpoint folder, so a
lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _attach_smallest(edges: DataFrame) -> DataFrame:
    """Edges (a, b) with ``low``: the smallest of a and all its b."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    return edges.join(smallest, "a")


def _state(edges: DataFrame):
    return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b), of any order and with repeats, to one row (node, component) per node.

    ``component`` is the smallest node of the component.  Edges with a NULL end
    and from a node to itself are ignored; a graph without edges gives no rows.
    """
    edges = (
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    )
    before = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _attach_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smaller = _attach_smallest(larger)
        edges = (
            smaller.select("a", F.col("low").alias("b"))
            .unionByName(smaller.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")))
            .distinct()
            .checkpoint()
        )
        after = _state(edges)
        if after == before:
            break
        before = after
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
