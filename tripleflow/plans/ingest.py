"""Loading, merging, exporting and storing graphs as Spark jobs.

Jobs that produce tables write them below the session's shared checkpoint
folder (``spark.checkpoint.dir``) and return the stored rows, so a lost
executor never loses a finished table and the result is read back from
durable storage rather than recomputed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tripleflow.functions.lexical import CHECKED_DATATYPES, is_well_typed
from tripleflow.operators.blank_nodes import with_colours
from tripleflow.operators.rewrite import look_up
from tripleflow.session import ensure_checkpoint_dir, work_dir
from tripleflow.plans.federation import remote_graphs
from tripleflow.sources import feeds, ntriples, results, tables, turtle, writers
from tripleflow.sources.stored import insert_new, store
from tripleflow.terms import (RDF_TYPE, RDFS_LABEL, TRIPLE_COLUMNS, XSD_DECIMAL, load_graph,
                              normalize_triples, read_table)

E = "http://example.org/"


# -- Turtle ---------------------------------------------------------------------------

def load_turtle_docs(spark: SparkSession, root: str, on_error: str = "skip",
                     out: str | None = None) -> DataFrame:
    """Parse received Turtle files into one deduplicated graph table; set bad files aside."""
    out = out or work_dir(spark, "turtle")
    docs = read_table(spark, root, "turtle_docs")
    parsed = turtle.parse_documents(docs).checkpoint(eager=True)
    good = parsed.filter(F.col("error").isNull()).select(*TRIPLE_COLUMNS).distinct()
    rejects = (parsed.filter(F.col("error").isNotNull()).select("doc_id", "error")
               .join(docs.select("doc_id", "path"), "doc_id"))
    if on_error == "fail" and not rejects.isEmpty():
        first = rejects.first()
        raise turtle.TurtleError(f"{first.path}: {first.error}")
    store(rejects, f"{out}/rejects")
    return store(good, f"{out}/graph")


def turtle_revision_changes(spark: SparkSession, root: str) -> DataFrame:
    """What changed whenever a Turtle file was delivered again, blank nodes compared by what they say.

    Each readable delivery is compared with the one before it.  A delivery with
    the same text has no changes and is not looked at further.
    """
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, root, "turtle_docs")
    parsed = turtle.parse_documents(docs).checkpoint()
    readable = docs.join(parsed.where("error is not null").select("doc_id"), "doc_id", "left_anti")
    order = Window.partitionBy("path").orderBy("received_at", "doc_id")
    digest = F.sha2("body", 256)
    pairs = readable.select("doc_id", "path", F.lag("doc_id").over(order).alias("before"),
                            (digest != F.lag(digest).over(order)).alias("changed")).where("changed").drop("changed").checkpoint()
    used = pairs.select("doc_id").union(pairs.select("before")).distinct()
    graph = with_colours(parsed.join(used, "doc_id", "left_semi").select("doc_id", *TRIPLE_COLUMNS).distinct()).checkpoint()
    later = pairs.join(graph, "doc_id")
    earlier = pairs.join(graph.withColumnRenamed("doc_id", "before"), "before")
    keys = ["doc_id", "s_key", "p", "o_key"]

    def without(rows: DataFrame, others: DataFrame, change: str) -> DataFrame:
        return rows.join(others.select(*keys), keys, "left_anti").select("doc_id", "path", F.lit(change).alias("change"), *TRIPLE_COLUMNS)

    return without(earlier, later, "removed").union(without(later, earlier, "added"))


def load_ntriples_dump(spark: SparkSession, root: str, on_error: str = "skip",
                       out: str | None = None) -> DataFrame:
    """Parse an N-Triples dump line by line into a deduplicated graph table."""
    out = out or work_dir(spark, "ntriples")
    triples, rejects = ntriples.parse_lines(read_table(spark, root, "nt_lines"))
    if on_error == "fail" and not rejects.isEmpty():
        raise ValueError("malformed N-Triples lines")
    store(rejects, f"{out}/rejects")
    return store(triples, f"{out}/graph")


def export_graph_turtle(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the graph as Turtle files (prefix header + one statement per subject)."""
    out = out or work_dir(spark, "turtle-export")
    graph = load_graph(spark, root)
    blocks = store(writers.turtle_blocks(graph), f"{out}/blocks")
    writers.write_blocks(blocks, f"{out}/text")
    return blocks


def round_trip_differences(graph: DataFrame, blocks: DataFrame) -> DataFrame:
    """Triples lost or gained when blocks (read after the header) are parsed back."""
    header = writers.turtle_header()
    docs = blocks.select(F.xxhash64("s").alias("doc_id"), F.col("block").alias("body"))
    # A block that fails to parse contributes nothing, so its triples show up as lost.
    parsed = turtle.parse_blocks(docs, header)
    back = parsed.filter(F.col("error").isNull()).select(*TRIPLE_COLUMNS)
    # Both sides are grouped together: a join might send one of them whole to every executor.
    both = graph.select(*TRIPLE_COLUMNS, F.lit(True).alias("written")).union(back.withColumn("written", F.lit(False)))
    sides = both.groupBy(*TRIPLE_COLUMNS).agg(F.bool_and("written").alias("lost"), F.bool_or("written").alias("known"))
    return sides.where(F.col("lost") == F.col("known")).select(
        F.when(F.col("lost"), "lost").otherwise("gained").alias("side"), *TRIPLE_COLUMNS)


def turtle_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Export the graph to Turtle and read it back; list every triple lost or gained."""
    graph = load_graph(spark, root)
    return round_trip_differences(graph, writers.turtle_blocks(graph))


# -- stored graph tables --------------------------------------------------------------

def scoped_remote(spark: SparkSession, root: str) -> DataFrame:
    """remote_triples with blank nodes scoped per source (label L of X becomes _:src-X-L)."""
    return normalize_triples(remote_graphs(spark, root).drop("source"))


def merge_into_graph_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the graph, ontology and remote extracts into one stored set of triples."""
    out = out or work_dir(spark, "merged")
    union = reduce(DataFrame.unionByName, [
        normalize_triples(read_table(spark, root, "kg_triples")),
        normalize_triples(read_table(spark, root, "ontology")),
        scoped_remote(spark, root)])
    return insert_new(union, f"{out}/graph")


def store_by_predicate(graph: DataFrame, path: str, file_rows: int = 5_000_000) -> DataFrame:
    """Store a graph partitioned by predicate and return it read back.

    A predicate's triples go to as many tasks as it has multiples of
    ``file_rows``, so a rare one gives one small file and a common one is not
    written by a single task.
    """
    ensure_checkpoint_dir(graph.sparkSession)
    graph = graph.checkpoint()
    parts = graph.groupBy("p").agg(F.ceil(F.count(F.lit(1)) / file_rows).cast("int").alias("_parts")).checkpoint()
    dealt = look_up(graph, "p", parts).withColumn("_part", F.pmod(F.hash("s", "o"), F.col("_parts")))
    return store(dealt.repartition("p", "_part").select(*TRIPLE_COLUMNS), path, partition_by="p")


def partition_graph_by_predicate(spark: SparkSession, root: str,
                                 out: str | None = None) -> DataFrame:
    """Store the deduplicated graph partitioned by predicate; report triples and subjects per p."""
    out = out or work_dir(spark, "by-predicate")
    stored = store_by_predicate(load_graph(spark, root), f"{out}/graph")
    return stored.groupBy("p").agg(F.count(F.lit(1)).alias("triples"),
                                   F.count_distinct("s").alias("subjects"))


def literal_validation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quarantine literals whose form is outside their datatype's lexical space."""
    out = out or work_dir(spark, "quarantine")
    graph = load_graph(spark, root)
    bad = (graph.filter((F.col("o_kind") == "literal") & F.col("o_datatype").isin(CHECKED_DATATYPES))
           .filter(~is_well_typed(F.col("o"), F.col("o_datatype")))
           .select("s", "p", "o", "o_datatype"))
    return store(bad, f"{out}/ill_typed")


# -- saved results, tables ------------------------------------------------------------

def load_result_sets(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Saved SPARQL results JSON as one row per bound variable of each solution."""
    out = out or work_dir(spark, "results")
    bindings, rejects = results.read_result_sets(read_table(spark, root, "result_sets"))
    store(rejects, f"{out}/rejects")
    return store(bindings, f"{out}/bindings")


def customer_triples(customer: DataFrame) -> DataFrame:
    """RDF triples for customer rows; NULL cells emit nothing."""
    subject = F.concat(F.lit(E + "customer/"), F.col("c_custkey").cast("string"))
    balance = F.col("c_acctbal").cast(DecimalType(18, 2)).cast("string")
    return tables.to_triples(customer, subject, [
        tables.ObjectMap(RDF_TYPE, F.lit(E + "Customer"), "iri"),
        tables.ObjectMap(RDFS_LABEL, F.col("c_name")),
        tables.ObjectMap(E + "locatedIn",
                         F.concat(F.lit(E + "nation/"), F.col("c_nationkey").cast("string")), "iri"),
        tables.ObjectMap(E + "balance", balance, datatype=XSD_DECIMAL),
        tables.ObjectMap(E + "segment", F.col("c_mktsegment")),
    ])


def rows_to_triples(spark: SparkSession, root: str) -> DataFrame:
    """The customer table mapped into RDF triples."""
    return customer_triples(read_table(spark, root, "customer"))


ROWS_TO_TRIPLES_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'http://example.org/customer/' || CAST(c_custkey AS VARCHAR) AS s,
         'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AS p, 'http://example.org/Customer' AS o,
         'iri' AS o_kind, '' AS o_datatype, '' AS o_lang FROM customer
  UNION ALL
  SELECT 'http://example.org/customer/' || CAST(c_custkey AS VARCHAR), 'http://www.w3.org/2000/01/rdf-schema#label',
         c_name, 'literal', '', '' FROM customer WHERE c_name IS NOT NULL
  UNION ALL
  SELECT 'http://example.org/customer/' || CAST(c_custkey AS VARCHAR), 'http://example.org/locatedIn',
         'http://example.org/nation/' || CAST(c_nationkey AS VARCHAR), 'iri', '', '' FROM customer
  WHERE c_nationkey IS NOT NULL
  UNION ALL
  SELECT 'http://example.org/customer/' || CAST(c_custkey AS VARCHAR), 'http://example.org/balance',
         CAST(CAST(c_acctbal AS DECIMAL(18,2)) AS VARCHAR), 'literal',
         'http://www.w3.org/2001/XMLSchema#decimal', '' FROM customer WHERE c_acctbal IS NOT NULL
  UNION ALL
  SELECT 'http://example.org/customer/' || CAST(c_custkey AS VARCHAR), 'http://example.org/segment',
         c_mktsegment, 'literal', '', '' FROM customer WHERE c_mktsegment IS NOT NULL)
"""


# -- feeds ----------------------------------------------------------------------------

def stored_entries(spark: SparkSession, root: str, out: str) -> DataFrame:
    """The entries of all fetched feeds; stores them and the snapshots that cannot be read, with a reason."""
    parsed = store(feeds.parse_snapshots(read_table(spark, root, "feed_snapshots")), f"{out}/parsed")
    entries, rejects = feeds.split_outcomes(parsed)
    store(rejects, f"{out}/rejects")
    return entries


def feed_entries(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The first five entries of each readable feed snapshot, in document order; stores the rejects."""
    return stored_entries(spark, root, out or work_dir(spark, "feed-entries"))


def feed_ingest_batch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Feed entries as link-title triples: stored as the feed graph and merged into the graph."""
    out = out or work_dir(spark, "feeds")
    entries = stored_entries(spark, root, out)
    feed_graph = insert_new(feeds.entry_triples(entries), f"{out}/feed_graph")
    insert_new(load_graph(spark, root), f"{out}/graph")
    insert_new(feed_graph, f"{out}/graph")
    return feed_graph


def export_feed_graph(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the links and titles of all fetched feeds as Turtle files, one statement per link."""
    out = out or work_dir(spark, "feed-export")
    links = feeds.entry_triples(stored_entries(spark, root, out))
    blocks = store(writers.turtle_blocks(links, subject=writers.turtle_reference), f"{out}/blocks")
    writers.write_blocks(blocks, f"{out}/text")
    return blocks


def feed_title_changes(spark: SparkSession, root: str) -> DataFrame:
    """Links whose title changed across snapshots, with the first sighting and latest title."""
    snaps = read_table(spark, root, "feed_snapshots")
    entries, _ = feeds.feed_entries(snaps)
    seen = (entries.filter(F.col("link").isNotNull() & F.col("title").isNotNull())
            .join(snaps.select("snap_id", "fetched_at"), "snap_id"))
    return (seen.groupBy("link").agg(
        F.count_distinct("title").alias("titles"),
        F.min("fetched_at").alias("first_seen"),
        F.max_by("title", F.struct("fetched_at", "snap_id")).alias("last_title"))
        .filter(F.col("titles") >= 2))
