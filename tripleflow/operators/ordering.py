"""Ordering, slicing and ranking that stay distributed.

``with_position`` numbers rows in a total order without funnelling them
through one task: a range-partitioned sort, a per-partition row number and
a tiny table of per-partition offsets.  ``top_k_per_group`` keeps the first
k rows of every group in two bounded steps, so a group holding a large share
of the data is never sorted by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripleflow.session import ensure_checkpoint_dir, in_order


def with_position(df: DataFrame, order: list[Column], name: str = "pos",
                  start: int = 1) -> DataFrame:
    """Add a consecutive position (from ``start``) following ``order``.

    ``order`` must be a total order over the rows (break ties with every
    column); the sorted frame is checkpointed once so both passes see the
    same partitioning.
    """
    ensure_checkpoint_dir(df.sparkSession)
    part = "_part"
    # monotonically_increasing_id is (partition index << 33) + row index within
    # the partition, taken in the sorted order of that partition.
    sorted_df = (in_order(df, order)
                 .withColumn("_id", F.monotonically_increasing_id())
                 .withColumn(part, F.shiftright(F.col("_id"), 33))
                 .withColumn("_rn", F.col("_id") - F.shiftleft(F.col(part), 33) + 1)
                 .drop("_id")
                 .checkpoint(eager=True))
    counts = sorted_df.groupBy(part).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        part, (F.sum("_n").over(Window.orderBy(part)) - F.col("_n")).alias("_offset"))
    # One row per partition: the offsets table is as small as the partition count.
    return (sorted_df.join(F.broadcast(offsets), part)
            .withColumn(name, F.col("_offset") + F.col("_rn") + F.lit(start - 1))
            .drop(part, "_rn", "_offset"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank: str | None = "rank", salt_buckets: int = 64,
                    salt_on: list[str] | None = None) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with an optional 1-based rank.

    Rows are first ranked within (group, salt) sub-groups, where the salt is
    a hash of ``salt_on`` (default: all columns), and only the top k of each
    sub-group survive; the final ranking then sorts at most
    ``k * salt_buckets`` rows per group.
    """
    salt_cols = salt_on or df.columns
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salt_buckets)))
    pre = (salted.withColumn("_r0", F.row_number().over(
        Window.partitionBy(*group, "_salt").orderBy(*order)))
        .filter(F.col("_r0") <= k).drop("_r0", "_salt"))
    name = rank or "_rank"
    ranked = pre.withColumn(name, F.row_number().over(
        Window.partitionBy(*group).orderBy(*order))).filter(F.col(name) <= k)
    return ranked if rank else ranked.drop(name)
