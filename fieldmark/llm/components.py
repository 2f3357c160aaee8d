"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fieldmark.llm.storage import stored


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return stored(edges.groupBy("u").agg(F.min("v").alias("m")))


def _linked_to_least(edges: DataFrame) -> DataFrame:
    """One round: link every node to the least node near it, first upwards, then downwards."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = _least_neighbour(both).select("u", F.least("u", "m").alias("m"))
    up = stored(both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
    least = _least_neighbour(up)
    down = up.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return down.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node that an edge touches; a component is named by its least node.

    ``edges`` has two columns of one comparable type. Edges with a null end and
    loops are ignored; direction and repeats do not matter. Alternating star
    rounds halve the distances, so their number grows with the logarithm of the
    longest path. Each round only aggregates and joins edges; a node with very
    many edges is pre-aggregated in each task and its join partition is split.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    edges = edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    before = None
    while True:
        seen = Observation()
        edges = stored(edges.observe(seen, F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("x")))
        if (now := (seen.get["n"], seen.get["x"])) == before or not now[0]:
            break
        before, edges = now, _linked_to_least(edges)
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
