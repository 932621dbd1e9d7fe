"""Session helpers: a tuned SparkSession and a shared working folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession


def build_session(master: str = "local[*]", app: str = "tripleflow",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with AQE, UTC time and the UI off."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_root(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder named by spark.checkpoint.dir, if the session has one."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure DataFrame.checkpoint() has a target.

    A session on one machine without a configured folder gets one of its own;
    on a cluster the folder must be set, since every executor has to reach it.
    """
    root = checkpoint_root(spark)
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tripleflow-checkpoints-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's tables, under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/tripleflow/{name}-{uuid.uuid4().hex[:12]}"


#: Input that one task of a CPU-heavy Python stage should take, as stored.  Compressed text
#: takes many times as much once it is read, and a worker holds it more than once.
PYTHON_TASK_BYTES = 4 << 20
#: Input whose rows one task groups, as stored.
DISTINCT_TASK_BYTES = 4 << 20
#: Input that a task reads at once where rows are dealt out, as stored.
SPLIT_BYTES = 16 << 20
#: Spark gives inputs whose size it does not know a larger one than this.
UNKNOWN_BYTES = 1 << 60


def stored_bytes(df: DataFrame) -> int:
    """The stored size of the tables that ``df`` reads, as far as it is known.

    Checkpoints do not count: Spark guesses their size, and multiplies it for each join.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    tables = [leaf for leaf in map(leaves.apply, range(leaves.size())) if leaf.nodeName() != "LogicalRDD"]
    sizes = [int(str(leaf.stats().sizeInBytes())) for leaf in tables]
    return sum(s for s in sizes if s < UNKNOWN_BYTES)


def python_parallelism(df: DataFrame) -> int:
    """Partitions for a CPU-heavy Python stage over ``df``.

    Adaptive execution sizes partitions by bytes, which for small but CPU-heavy
    inputs (documents to parse, texts to match) would leave most cores idle, so
    there are at least two per core.  Larger inputs get more, by the stored size of
    the tables that are read, so that a task's share does not grow with them.
    """
    return max(2 * df.sparkSession.sparkContext.defaultParallelism, stored_bytes(df) // PYTHON_TASK_BYTES)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over ``python_parallelism`` partitions."""
    return df.repartition(python_parallelism(df))


def small_splits(spark: SparkSession) -> None:
    """Let the session's scans take at most SPLIT_BYTES in a task.

    A shuffle to more than 200 tasks keeps the rows of a split in memory until all are read.
    """
    if spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() > SPLIT_BYTES:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(SPLIT_BYTES))


def dealt(df: DataFrame, *columns: str, source: DataFrame | None = None) -> DataFrame:
    """``df`` with equal values of ``columns`` in one task, and more tasks for larger tables.

    The tables are those that ``source`` reads, if it is given: checkpoints, and
    what is joined to them, do not show the size of the tables behind them.

    Spark joins the parts of a shuffle up to a number of compressed bytes, which
    for repetitive rows are many times as much in memory.  Small tables, and those
    of unknown size, are left to it.
    """
    parts = stored_bytes(df if source is None else source) // DISTINCT_TASK_BYTES
    if parts <= df.sparkSession.sparkContext.defaultParallelism:
        return df
    small_splits(df.sparkSession)
    return df.repartition(parts, *columns)


def in_order(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` sorted by ``order``, in more tasks for larger tables.

    Spark joins the parts of a plain ``orderBy`` as it does those of other shuffles, see ``dealt``.
    """
    parts = stored_bytes(df) // DISTINCT_TASK_BYTES
    if parts <= df.sparkSession.sparkContext.defaultParallelism:
        return df.orderBy(*order)
    return df.repartitionByRange(parts, *order).sortWithinPartitions(*order)


def distinct_rows(df: DataFrame) -> DataFrame:
    """``df`` without repeated rows, in tasks whose memory does not grow with the input.

    A plain ``distinct`` first keeps the different rows of each input split in
    memory, and splits grow with the tables.  Here the rows of large tables are
    dealt out before.  Filters still reach the scan.
    """
    return dealt(df, *df.columns).distinct()
