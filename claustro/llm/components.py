"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claustro.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    links: columns a, b (bigint). Returns node, component; a component's
    smallest node is listed too. Nodes without a link to another node are
    left out. Each round joins stored tables, so adaptive execution can split
    a node with very many neighbours, and a lost executor costs one round.
    """
    edges = stored(_ordered(links), "links")
    state = _state(edges)
    while state[0]:
        edges = _small_star(_large_star(edges))
        now = _state(edges)
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots).distinct()


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node a to the smaller node b."""
    return (links.where("a != b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _state(edges: DataFrame) -> tuple:
    """Number of links and an order-free checksum of them."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least")
    return stored(_ordered(both.where("b > a").join(least, "a")
                           .select(F.col("b").alias("a"), F.col("least").alias("b"))), "links")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = stored(edges.groupBy("a").agg(F.min("b").alias("least")), "least")
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return stored(_ordered(moved.union(least.select("a", F.col("least").alias("b")))), "links")
