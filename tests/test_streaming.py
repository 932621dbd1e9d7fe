"""Streaming jobs over several micro-batches, with late rows, a restart and a replay."""

import os
import tempfile

from tripleflow.sources import feeds
from tripleflow.sources.stored import read_version
from tripleflow.streaming import jobs
from tripleflow.plans import ingest, service_log
from tripleflow.terms import read_table


def split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files that arrive one per trigger."""
    rows = df.collect()
    size = max(1, len(rows) // parts + 1)
    for k in range(parts):
        chunk = rows[k * size:(k + 1) * size]
        if chunk:
            df.sparkSession.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(
                os.path.join(folder, f"part-{k:03d}"))


def test_feed_stream_matches_batch_across_restart_and_replay(spark, sf_medium):
    work = tempfile.mkdtemp(prefix="feed-stream-")
    inbox = os.path.join(work, "inbox")
    snaps = read_table(spark, sf_medium, "feed_snapshots").orderBy("snap_id")
    split_into_files(snaps, inbox, 4)
    table, rejects, ckpt = (os.path.join(work, n) for n in ("graph", "rejects", "ckpt"))
    stream = jobs.file_stream(spark, inbox + "/*", max_files_per_trigger=1)
    jobs.ingest_feed_stream(stream, table, rejects, ckpt).awaitTermination()
    # The same files again (a replay), then a restart from the same checkpoint.
    split_into_files(snaps, os.path.join(work, "inbox", "replay"), 2)
    stream = jobs.file_stream(spark, inbox + "/*", max_files_per_trigger=1)
    jobs.ingest_feed_stream(stream, table, rejects, ckpt).awaitTermination()
    stream = jobs.file_stream(spark, inbox + "/*", max_files_per_trigger=1)
    jobs.ingest_feed_stream(stream, table, rejects, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(table).collect())
    entries, bad = feeds.feed_entries(snaps)
    want = sorted(tuple(r) for r in feeds.entry_triples(entries).collect())
    assert got == want
    assert spark.read.parquet(rejects).count() == bad.count()


def test_query_metrics_stream_counts_each_call_once(spark, sf_medium):
    work = tempfile.mkdtemp(prefix="metrics-stream-")
    inbox = os.path.join(work, "inbox")
    log = read_table(spark, sf_medium, "tool_calls")
    # Newest records first, so older records arrive late.
    split_into_files(log.orderBy(log.ts.desc()), inbox, 3)
    table, ckpt = os.path.join(work, "metrics"), os.path.join(work, "ckpt")
    stream = jobs.file_stream(spark, inbox + "/*", max_files_per_trigger=1)
    jobs.query_metrics_stream(stream, table, ckpt).awaitTermination()
    split_into_files(log, os.path.join(inbox, "again"), 1)
    stream = jobs.file_stream(spark, inbox + "/*", max_files_per_trigger=1)
    jobs.query_metrics_stream(stream, table, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in read_version(spark, table).collect())
    want = sorted(tuple(r) for r in service_log.query_metrics(spark, sf_medium).collect())
    assert got == want
    assert 1 < len([f for f in os.listdir(table) if f.startswith("version=")]) <= 4


def test_ntriples_stream_matches_dump_load(spark, sf_small):
    work = tempfile.mkdtemp(prefix="nt-stream-")
    inbox = os.path.join(work, "inbox")
    lines = read_table(spark, sf_small, "nt_lines")
    split_into_files(lines.orderBy(lines.line_no.desc()), inbox, 3)
    table, rejects, ckpt = (os.path.join(work, n) for n in ("graph", "rejects", "ckpt"))
    stream = jobs.file_stream(spark, inbox + "/*", max_files_per_trigger=1)
    jobs.ingest_ntriples_stream(stream, table, rejects, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(table).collect())
    want = sorted(tuple(r) for r in ingest.load_ntriples_dump(spark, sf_small).collect())
    assert got == want
