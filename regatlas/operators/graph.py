"""Connected components over a bipartite graph of nodes linked through shared keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regatlas.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to that node's smallest neighbour (or itself)."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return (both.join(smallest, "a").where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = down.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    joined = down.join(smallest, "a")
    return (joined.where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(joined.where(F.col("a") != F.col("m")).select("a", F.col("m").alias("b"))))


def _settled(edges: DataFrame) -> bool:
    """True when the edges form disjoint stars: one edge per leaf, and no centre is a leaf."""
    if edges.groupBy("a").count().where(F.col("count") > 1).limit(1).count():
        return False
    centres = edges.select(F.col("b").alias("a")).distinct()
    return centres.join(edges.select("a"), "a", "left_semi").limit(1).count() == 0


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has one column ``node``; ``links`` has (``node``, ``key``) and two
    nodes are linked when they share a key.  Each key first becomes a star: its
    nodes are joined to the key's smallest node (an aggregation, so a key
    shared by very many nodes is reduced map-side and no pairs are formed).
    Alternating large-star and small-star rounds (Kiveris et al., 2014) then
    shrink every component to a star around its smallest node in a
    logarithmic number of rounds, each a few aggregations and joins; the loop
    stops as soon as the edges form disjoint stars.  Edges are written to the
    checkpoint folder each round, which keeps plans short and survives
    executor loss.  Returns (node, component).
    """
    links = links.select("node", "key").distinct()
    hub = links.groupBy("key").agg(F.min("node").alias("b"))
    edges = materialize(links.join(hub, "key").where(F.col("node") != F.col("b"))
                        .select(F.col("node").alias("a"), "b").distinct(), "component-edges")
    while not _settled(edges):
        large = materialize(_large_star(edges).distinct(), "component-edges")
        edges = materialize(_small_star(large).distinct(), "component-edges")
    smallest = (edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("b")))
                .groupBy("a").agg(F.min("b").alias("component")))
    return (nodes.select("node").distinct()
            .join(smallest.withColumnRenamed("a", "node"), "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
