"""Structured Streaming jobs that keep stored graphs and metrics current.

Set membership has no time bound, so no watermark is used: a repeated
feed entry or N-Triples line is recognised however late it arrives.  The
stored table itself is the deduplication state: every micro-batch appends
only rows the table does not hold yet (an anti join), which also makes a
batch replayed after a failure a no-op.  Progress lives in the checkpoint,
so a stopped job resumes where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripleflow.sources import feeds, ntriples
from tripleflow.sources.stored import insert_new, remove_folder, write_version


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def ingest_feed_stream(snapshots: DataFrame, table: str, rejects: str, checkpoint: str,
                       available_now: bool = True, processing_time: str | None = None,
                       max_entries: int = feeds.MAX_ENTRIES) -> StreamingQuery:
    """Keep the feed graph at ``table`` current from a stream of feed snapshots."""
    def handle(batch: DataFrame, batch_id: int):
        parsed = feeds.parse_snapshots(batch, max_entries).persist()
        entries = parsed.filter(F.col("reason").isNull()).drop("reason")
        bad = parsed.filter(F.col("reason").isNotNull()).select("snap_id", "url", "reason")
        insert_new(feeds.entry_triples(entries), table)
        insert_new(bad, rejects, ["snap_id", "url", "reason"])
        parsed.unpersist()

    return _start(snapshots, handle, checkpoint, available_now, processing_time)


def ingest_ntriples_stream(lines: DataFrame, table: str, rejects: str, checkpoint: str,
                           available_now: bool = True,
                           processing_time: str | None = None) -> StreamingQuery:
    """Keep the graph at ``table`` current from a stream of N-Triples lines."""
    def handle(batch: DataFrame, batch_id: int):
        triples, bad = ntriples.parse_lines(batch)
        insert_new(triples, table)
        insert_new(bad, rejects, ["file", "line_no", "line", "reason"])

    return _start(lines, handle, checkpoint, available_now, processing_time)


def query_metrics_stream(tool_calls: DataFrame, table: str, checkpoint: str,
                         by=("session_id",), available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Per-session query counts and seconds, each call_id counted once, late records kept.

    Deduplication on call_id keeps its state for the life of the stream (no
    watermark).  After every batch the running aggregate is stored as a new
    version of ``table``, which ``read_version`` reads; the version before stays
    until the next one, so readers always find a whole table.
    """
    ok = (tool_calls.filter((F.col("tool") == "sparql_query") & F.col("ok"))
          .dropDuplicates(["call_id"]))
    metrics = ok.groupBy(*by).agg(
        F.count(F.lit(1)).alias("queries"),
        F.coalesce(F.sum("seconds"), F.lit(0)).cast("decimal(18,2)").alias("total_time"))

    written: list[str] = []

    def handle(batch: DataFrame, batch_id: int):
        folder = write_version(batch, table, batch_id)
        if folder not in written:
            written.append(folder)
        if len(written) > 2:
            remove_folder(batch.sparkSession, written.pop(0))

    writer = (metrics.writeStream.outputMode("complete").foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def file_stream(spark: SparkSession, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file source over ``table``: a folder to which files are added, or a pattern."""
    stream = spark.readStream.schema(spark.read.parquet(table).schema)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    return stream.parquet(table)
