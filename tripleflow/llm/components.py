"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleflow.llm.batches import stored


def _settled(edges: DataFrame) -> bool:
    """Whether each component is one star: a node is a root, or the leaf of one edge."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("u").alias("node"), F.lit(1).alias("leaf")),
        F.struct(F.col("v").alias("node"), F.lit(0).alias("leaf")))).alias("end")).select("end.*")
    nodes = ends.groupBy("node").agg(F.sum("leaf").alias("edges"), F.min("leaf").alias("leaf"))
    return not nodes.agg(F.expr("count_if(edges > 1 or edges = 1 and leaf = 0)")).first()[0]


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of the edges (u, v); component is its smallest node.

    Every step links neighbours to the smallest node in reach, first upwards
    and then downwards, until each component is one star.  Minima are taken
    before the join, so that a node with millions of neighbours is never
    gathered by one task.  An empty edge table gives no rows.
    """
    edges = stored(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                   .where("u <> v").distinct(), "edges")
    while not _settled(edges):
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        up = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = up.groupBy("u").agg(F.min("v").alias("m"))
        down = up.join(least, "u")
        edges = stored(
            down.select("u", F.col("m").alias("v"))
            .union(down.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")))
            .distinct(), "edges")
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
