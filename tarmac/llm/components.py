"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from every node of ``edges`` (columns ``a``
    and ``b``, any direction, repeats and loops allowed).

    Returns ``node, component`` for the nodes that have an edge to another.
    Every round joins each node to the neighbour that comes first in a
    random order and keeps only edges between different groups, so the graph
    shrinks by a constant factor a round, chains included.
    """
    edges = edges.where("a is not null and b is not null and a <> b").select("a", "b")
    edges = materialize(edges.union(edges.select("b", "a")).distinct(), "edges")
    empty = edges.select(F.col("a").alias("node"), F.col("b").alias("component")).limit(0)
    labels = None
    while not edges.isEmpty():
        turn = F.lit(0 if labels is None else labels[1])
        rank = lambda node: F.struct(F.xxhash64(node, turn).alias("rank"), F.col(node).alias("node"))
        joined = materialize(
            edges.groupBy("a").agg(F.min(rank("b")).alias("best")).select("a", F.least("best", rank("a"))["node"].alias("into")), "joined"
        )
        if labels is None:
            labels = (joined.select(F.col("a").alias("node"), F.col("into").alias("component")), 1)
        else:
            step = joined.select(F.col("a").alias("component"), "into")
            moved = labels[0].join(step, "component", "left")
            labels = (moved.select("node", F.coalesce("into", "component").alias("component")), labels[1] + 1)
        other = joined.select(F.col("a").alias("b"), F.col("into").alias("into_b"))
        edges = edges.join(joined, "a").join(other, "b").select(F.col("into").alias("a"), F.col("into_b").alias("b"))
        edges = materialize(edges.where("a <> b").distinct(), "edges")
    if labels is None:
        return empty
    labels = materialize(labels[0], "labels")
    smallest = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    return labels.join(smallest, "component").select("node", F.col("smallest").alias("component"))
