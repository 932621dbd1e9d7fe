"""Streaming jobs run to completion over the tables that are available now.

Each job reads its input table as a file stream, keeps its output table
current with micro-batches and returns the stored result once every
available file has been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripleflow.session import work_dir
from tripleflow.sources.stored import read_version
from tripleflow.streaming import jobs


def _table_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    # A stream's plain path must be a folder; a pattern that only the table matches may be one file.
    return jobs.file_stream(spark, f"{root}/{name}.parque[t]")


def feed_ingest_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The feed graph kept current from streamed feed snapshots."""
    out = out or work_dir(spark, "feed-stream")
    stream = _table_stream(spark, root, "feed_snapshots")
    q = jobs.ingest_feed_stream(stream, f"{out}/feed_graph", f"{out}/rejects", f"{out}/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{out}/feed_graph")


def ntriples_stream_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """A graph table kept current from streamed N-Triples lines."""
    out = out or work_dir(spark, "nt-stream")
    stream = _table_stream(spark, root, "nt_lines")
    q = jobs.ingest_ntriples_stream(stream, f"{out}/graph", f"{out}/rejects", f"{out}/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{out}/graph")


def query_metrics_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-session query metrics kept current from a stream of tool-call records."""
    out = out or work_dir(spark, "metrics-stream")
    stream = _table_stream(spark, root, "tool_calls")
    q = jobs.query_metrics_stream(stream, f"{out}/metrics", f"{out}/_checkpoint")
    q.awaitTermination()
    return read_version(spark, f"{out}/metrics")
