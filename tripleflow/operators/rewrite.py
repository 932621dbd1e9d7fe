"""Joining entities and renaming them throughout a graph, however popular they are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleflow.session import dealt, ensure_checkpoint_dir
from tripleflow.terms import IRI, TRIPLE_COLUMNS

#: A lookup table of up to this many rows is sent to every task.
BROADCAST_ROWS = 100_000
#: Rows of one key that a single task joins; a key with more is split.
TASK_ROWS = 250_000


def look_up(df: DataFrame, key: str, table: DataFrame, broadcast_rows: int = BROADCAST_ROWS,
            task_rows: int = TASK_ROWS, source: DataFrame | None = None) -> DataFrame:
    """Left-join ``table``, which has one row per ``key``, to ``df``.

    A small table is broadcast, after counting it.  Otherwise each key with more
    than ``task_rows`` rows in ``df`` is dealt over several tasks by a hash of the
    row, and its row of ``table`` repeated for each.  There are at most
    ``rows / task_rows`` such keys, so their list is small.  ``table`` should be
    stored, as it is read more than once.  Larger tables are joined in more tasks;
    ``source`` reads those behind ``df``, if that does not show their size.
    """
    if table.count() <= broadcast_rows:
        return df.join(F.broadcast(table), key, "left")
    hot = (df.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / task_rows).cast("int").alias("_parts"))
           .where((F.col("_parts") > 1) & F.col(key).isNotNull()))
    parts = F.coalesce("_parts", F.lit(1))
    rows = df.join(F.broadcast(hot), key, "left").withColumn("_part", F.pmod(F.hash(*df.columns), parts)).drop("_parts")
    repeated = (table.join(F.broadcast(hot), key, "left")
                .withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts"))
    source = df if source is None else source
    return dealt(rows, key, "_part", source=source).join(dealt(repeated, key, "_part", source=source), [key, "_part"], "left").drop("_part")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) that is not the least of its component.

    ``root`` is the least node reachable in either direction.  Each round lets
    every node point its larger neighbours, then its smaller ones, to the least
    node it knows; the number of rounds grows with the logarithm of the longest
    chain.  A round is stored, and only its row count and hash reach the driver.
    """
    ensure_checkpoint_dir(links.sparkSession)

    def pointed(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("node").agg(F.min("other").alias("least")).checkpoint()
        return look_up(pairs, "node", least).withColumn("least", F.least("least", "node"))

    def pair(node: str, other: str) -> list:
        return [F.col(node).alias("node"), F.col(other).alias("other")]

    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).where("node != other").distinct().checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.withColumnRenamed("other", "root")
        seen = state
        larger = pointed(edges.union(edges.select(*pair("other", "node")))).where("other > node").select(*pair("other", "least")).distinct()
        smaller = pointed(larger.checkpoint())
        edges = (smaller.select(*pair("other", "least")).union(smaller.select(*pair("node", "least")))
                 .where("node != other").distinct().checkpoint())


def rename_iris(graph: DataFrame, names: DataFrame, **sizes: int) -> DataFrame:
    """``graph`` with each ``iri`` of ``names`` (iri, name) replaced as subject, predicate and object.

    Literals that spell an IRI stay.  ``names`` must be stored and hold each IRI
    once; ``sizes`` are passed to ``look_up``.  Triples that become equal stay
    separate rows.
    """
    def renamed(df: DataFrame, column: str, table: DataFrame) -> DataFrame:
        found = look_up(df, column, table.select(F.col("iri").alias(column), F.col("name").alias("_name")), source=graph, **sizes)
        return found.withColumn(column, F.coalesce("_name", column)).select(*TRIPLE_COLUMNS)

    used = names.join(graph.select(F.col("p").alias("iri")).distinct(), "iri", "left_semi")
    objects = renamed(graph.where(F.col("o_kind") == IRI), "o", names).union(
        graph.where(F.col("o_kind") != IRI).select(*TRIPLE_COLUMNS))
    return renamed(renamed(objects, "s", names), "p", used)
