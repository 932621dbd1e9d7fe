"""A uniform shuffle into shards of exact size, planned by a communication matrix.

How many rows each partition sends to each shard is drawn from the multivariate
hypergeometric law, which is how a uniform permutation would spread them.  Rows
are then permuted inside their partition, sent, and permuted again on arrival.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripleflow.llm.batches import stored

#: Rows that one task orders at most, on average, when a shard is permuted.
ROWS_PER_RUN = 100_000


def hypergeometric(rng: random.Random, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` rows are good: inversion outwards from the mode, for any sizes."""
    low, high = max(0, drawn - bad), min(good, drawn)
    if low == high:
        return low
    choose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    mode = min(max((drawn + 1) * (good + 1) // (good + bad + 2), low), high)
    peak = math.exp(choose(good, mode) + choose(bad, drawn - mode) - choose(good + bad, drawn))
    left = rng.random() - peak
    down, up, p_down, p_up = mode, mode, peak, peak
    while left > 0 and (down > low or up < high):
        if up < high:
            p_up *= (good - up) * (drawn - up) / ((up + 1) * (bad - drawn + up + 1))
            up += 1
            left -= p_up
            if left <= 0:
                return up
        if down > low:
            p_down *= down * (bad - drawn + down) / ((good - down + 1) * (drawn - down + 1))
            down -= 1
            left -= p_down
            if left <= 0:
                return down
    return mode


def communication_matrix(rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each partition sends to each shard; shard sizes differ by one at most."""
    rng = random.Random(seed)
    total = sum(rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for count in rows:
        sent, left = [], sum(room)
        for s in range(shards):
            k = hypergeometric(rng, room[s], left - room[s], count)
            sent.append(k)
            left -= room[s]
            count -= k
        room = [r - k for r, k in zip(room, sent)]
        matrix.append(sent)
    return matrix


def shuffle_into_shards(docs: DataFrame, shards: int = 16, seed: int = 42) -> DataFrame:
    """All rows with their ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in the shard).

    Every column passes through, except that input columns named like the two new
    ones are replaced.  Repeated rows are separate rows, null values need no care,
    and an empty table gives an empty result.  The driver sees one count per input
    partition, never a row.

    The numbered rows are written once to the shared checkpoint folder, so a lost
    executor cannot make a repeated task number them otherwise.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    columns = docs.columns
    local = (docs.withColumn("__order", F.rand(seed)).sortWithinPartitions("__order")
             .withColumn("__at", F.monotonically_increasing_id()).drop("__order"))
    numbered = stored(local, "permuted")
    lane, rank = F.shiftright("__at", 33), F.col("__at").bitwiseAND((1 << 33) - 1)
    counts = sorted(tuple(r) for r in numbered.groupBy(lane.alias("lane")).count().collect())
    matrix = communication_matrix([n for _, n in counts], shards, seed)
    bounds = []
    for (number, _), sent in zip(counts, matrix):
        ends = [sum(sent[:s + 1]) for s in range(shards)]
        bounds.append((number, ends))
    bounds = spark.createDataFrame(bounds, "__lane long, __ends array<long>")
    runs = max(1, sum(n for _, n in counts) // (shards * ROWS_PER_RUN))

    # one value per row and seed decides the final order: runs split it, sorting within a run completes it
    order = F.xxhash64(F.lit(seed), "__at")
    sent = (numbered.withColumn("__lane", lane).withColumn("__rank", rank).join(F.broadcast(bounds), "__lane")
            .withColumn("shard", F.size(F.filter("__ends", lambda end: end <= F.col("__rank"))))
            .withColumn("__order", order).withColumn("__run", F.pmod(F.shiftright("__order", 20), F.lit(runs))))
    sizes = sent.groupBy("shard", "__run").count()
    before = Window.partitionBy("shard").orderBy("__run").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "__run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"))
    within = Window.partitionBy("shard", "__run").orderBy("__order", "__at")
    placed = sent.withColumn("__place", F.row_number().over(within))
    return placed.join(F.broadcast(starts), ["shard", "__run"]).select(
        *columns, "shard", (F.col("__start") + F.col("__place") - 1).alias("slot"))
