"""Property paths: fixed-length steps and transitive closure.

Closure is a semi-naive frontier loop: each round joins only the pairs
found in the previous round with the step relation, removes pairs already
known and checkpoints the result, so lineage and plan size stay bounded and
cycles end when a round adds nothing.  Graph data never reaches the driver;
only one ``isEmpty`` probe per round does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleflow.session import ensure_checkpoint_dir
from tripleflow.terms import LITERAL


def edges(graph: DataFrame, predicate: str, follow_literals: bool = False) -> DataFrame:
    """The (src, dst) pairs of one predicate; literal objects cannot be stepped from."""
    step = graph.filter(F.col("p") == predicate)
    if not follow_literals:
        step = step.filter(F.col("o_kind") != LITERAL)
    return step.select(F.col("s").alias("src"), F.col("o").alias("dst")).distinct()


def _materialize(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def closure(step: DataFrame) -> DataFrame:
    """``step+``: distinct (src, dst) pairs joined by one or more steps.

    ``step`` has columns src and dst.  A node on a cycle reaches itself.
    Each round stores only the pairs it found; the loop ends when there are none.
    """
    ensure_checkpoint_dir(step.sparkSession)
    step = _materialize(step.select("src", "dst").distinct())
    reached = step
    frontier = step
    while True:
        extended = (frontier.join(step.withColumnRenamed("src", "mid")
                                  .withColumnRenamed("dst", "next"),
                                  frontier["dst"] == F.col("mid"))
                    .select(frontier["src"], F.col("next").alias("dst"))
                    .distinct())
        new = _materialize(extended.join(reached, ["src", "dst"], "left_anti"))
        if new.isEmpty():
            return reached
        reached = reached.unionByName(new)
        frontier = new


def reflexive_closure(step: DataFrame, nodes: DataFrame) -> DataFrame:
    """``step*`` from the given nodes (column ``src``): each node reaches itself too."""
    zero = nodes.select("src").distinct().withColumn("dst", F.col("src"))
    return zero.unionByName(closure(step).join(nodes.select("src").distinct(), "src",
                                               "left_semi")).distinct()


def reachable(starts: DataFrame, step: DataFrame) -> DataFrame:
    """All nodes reachable from each start, the start included.

    ``starts`` has columns (root, node); ``step`` has (src, dst).  Returns
    distinct (root, node).  Work is proportional to what is reached from the
    given roots, not to the whole closure of ``step``.
    """
    ensure_checkpoint_dir(starts.sparkSession)
    step = _materialize(step.select("src", "dst").distinct())
    reached = _materialize(starts.select("root", "node").distinct())
    frontier = reached
    while True:
        extended = (frontier.join(step, frontier["node"] == step["src"])
                    .select("root", F.col("dst").alias("node")).distinct())
        new = _materialize(extended.join(reached, ["root", "node"], "left_anti"))
        if new.isEmpty():
            return reached
        reached = reached.unionByName(new)
        frontier = new


def sequence(first: DataFrame, second: DataFrame) -> DataFrame:
    """``a/b``: one row per intermediate node (bag semantics)."""
    return (first.alias("_a").join(second.alias("_b"), F.col("_a.dst") == F.col("_b.src"))
            .select(F.col("_a.src").alias("src"), F.col("_b.dst").alias("dst")))


def inverse(step: DataFrame) -> DataFrame:
    """``^a``: the step read backwards."""
    return step.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
