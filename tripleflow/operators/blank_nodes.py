"""Telling blank nodes apart by what they say, not by their labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripleflow.session import ensure_checkpoint_dir
from tripleflow.terms import BNODE


def node_colours(graph: DataFrame) -> DataFrame:
    """(node, colour) for each blank node: equal colours for nodes that cannot be told apart.

    Two nodes are equal if each triple that starts at one has a partner at the
    other with the same predicate and an equal object, blank objects by this same
    rule; nodes that only a cycle would tell apart are equal.  All start with one
    colour.  Each round mixes the colours of the objects into a node's own, and
    the rounds end when the number of colours no longer grows, which takes as many
    as blank nodes are nested.  Labels must be unique across the graph.
    """
    ensure_checkpoint_dir(graph.sparkSession)
    steps = graph.where(F.col("s").startswith("_:")).select("s", "p", "o", term(F.lit("")).alias("term"), (F.col("o_kind") == BNODE).alias("deeper")).checkpoint()
    nodes = steps.select(F.col("s").alias("node")).union(graph.where(F.col("o_kind") == BNODE).select("o")).distinct()
    colours, known = nodes.withColumn("colour", F.lit("")).checkpoint(), 1
    while True:
        below = colours.select(F.col("node").alias("o"), F.lit(True).alias("deeper"), "colour")
        said = F.sha2(F.concat_ws("\x00", "p", "term", "colour"), 256)
        mixed = steps.join(below, ["o", "deeper"], "left").groupBy(F.col("s").alias("node")).agg(
            F.sha2(F.array_join(F.array_sort(F.collect_set(said)), ""), 256).alias("new"))
        colours = nodes.join(mixed, "node", "left").select("node", F.coalesce("new", F.lit("")).alias("colour")).checkpoint()
        count = colours.select("colour").distinct().count()
        if count <= known:
            return colours
        known = count


def term(blank: Column) -> Column:
    """A triple's object as one text; ``blank`` stands for a blank node."""
    own = F.concat_ws("\x00", F.col("o_kind"), F.col("o_datatype"), F.col("o_lang"), F.col("o"))
    return F.when(F.col("o_kind") == BNODE, blank).otherwise(own)


def with_colours(graph: DataFrame) -> DataFrame:
    """``graph`` with ``s_key`` and ``o_key``, equal where subjects and objects are equal."""
    colours = node_colours(graph)
    subject = colours.select(F.col("node").alias("s"), F.concat(F.lit("_:"), "colour").alias("s_colour"))
    object_ = colours.select(F.col("node").alias("o"), F.lit(BNODE).alias("o_kind"), F.concat(F.lit("_:"), "colour").alias("o_colour"))
    joined = graph.join(subject, "s", "left").join(object_, ["o", "o_kind"], "left")
    return joined.select(*graph.columns, F.coalesce("s_colour", "s").alias("s_key"), term(F.col("o_colour")).alias("o_key"))
