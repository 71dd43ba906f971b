"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketloom.storage import checkpointed


# Edges in one partition of a saved graph; small graphs make few and quick tasks.
PARTITION_EDGES = 200_000


def _oriented(edges: DataFrame) -> DataFrame:
    """Each edge from its larger to its smaller end."""
    return edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))


def _large_star(edges: DataFrame, parts: int) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest one."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return _oriented(both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))).coalesce(parts)


def _small_star(edges: DataFrame, parts: int) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _oriented(moved.union(least.select("u", F.col("m").alias("v")))).coalesce(parts).distinct().coalesce(parts)


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every
    node with an edge to another one.

    ``edges`` holds two long columns, ``u`` and ``v``. The number of rounds
    grows with the logarithm of the longest chain; a node of any degree is
    handled by partial aggregation and a join that Spark can split.
    """
    current, seen = checkpointed(_oriented(edges).distinct()), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                current.select("v", "v").distinct()
            )
        seen = state
        # No step makes many more edges than there were, so tasks go with their number.
        parts = 1 + state[0] // PARTITION_EDGES
        current = checkpointed(_small_star(_large_star(current, parts), parts))
