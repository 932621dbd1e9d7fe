"""Jobs over the graph service's logs: metrics, token budgets and batched requests.

Logged tool calls are replayed against the graph as joins: every logged
``find_relationships``, ``graph_visualization`` or ``full_text_search`` call
is answered in one distributed job instead of one query per call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleflow.functions.tokens import token_count
from tripleflow.operators import paths
from tripleflow.operators.ordering import top_k_per_group
from tripleflow.operators.profile import labels, search_text
from tripleflow.operators.search import find_matches, read_patterns
from tripleflow.session import spread
from tripleflow.sources.writers import dot_digraph, dot_edge
from tripleflow.terms import TRIPLE_COLUMNS, load_graph, read_table

DEFAULT_TOKEN_LIMIT = 10000
DOT_EDGE_LIMIT = 50


def calls(spark: SparkSession, root: str, *tools: str) -> DataFrame:
    """Logged calls of the given tools, each call_id once (duplicated log records are copies)."""
    log = read_table(spark, root, "tool_calls")
    return log.filter(F.col("tool").isin(*tools)).dropDuplicates(["call_id"])


def query_metrics(spark: SparkSession, root: str, by=("session_id",)) -> DataFrame:
    """Count and total seconds of successful sparql_query calls per session."""
    ok = calls(spark, root, "sparql_query").filter(F.col("ok"))
    return metrics_of(ok, list(by))


def metrics_of(ok_calls: DataFrame, by: list[str]) -> DataFrame:
    return ok_calls.groupBy(*by).agg(
        F.count(F.lit(1)).alias("queries"),
        F.coalesce(F.sum("seconds"), F.lit(0)).cast("decimal(18,2)").alias("total_time"))


QUERY_METRICS_SQL = """
SELECT session_id, COUNT(*) AS queries, CAST(COALESCE(SUM(seconds), 0) AS DECIMAL(18,2)) AS total_time
FROM (SELECT DISTINCT ON (call_id) * FROM tool_calls WHERE tool = 'sparql_query')
WHERE ok GROUP BY session_id
"""


def token_budget_of(prompts: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Tokens of prompt + query (joined, no separator) against the session's limit."""
    text = F.concat(F.coalesce(F.col("prompt"), F.lit("")), F.col("query"))
    limit = F.coalesce(F.col("max_tokens"), F.lit(DEFAULT_TOKEN_LIMIT)).cast("int")
    tokens = token_count(text, ranks_path)
    df = spread(prompts).withColumn("tokens", tokens).withColumn("token_limit", limit)
    return df.withColumn("over_limit", F.when(F.col("token_limit") > 0,
                                              F.col("tokens") > F.col("token_limit")))


def token_budget(spark: SparkSession, root: str) -> DataFrame:
    """Per prompt: GPT-2 tokens of prompt + query, the limit, and whether it is exceeded."""
    df = token_budget_of(read_table(spark, root, "prompt_log"))
    return df.select("prompt_id", "tokens", "token_limit", "over_limit")


def token_usage(spark: SparkSession, root: str) -> DataFrame:
    """Input, output and total tokens per session over prompts within their limit."""
    within = ~F.col("over_limit")
    # Prompts over their limit are left out of the sums.  A filter would be moved before ``spread``
    # and count tokens in tasks as large as the table's splits.
    df = token_budget_of(read_table(spark, root, "prompt_log")).select(
        "session_id", F.when(within, F.col("tokens")).alias("input"),
        F.when(within, F.coalesce(token_count(F.when(within, F.col("result"))), F.lit(0))).alias("output"))
    sums = df.groupBy("session_id").agg(
        F.count("input").alias("prompts"),
        F.sum("input").cast("bigint").alias("input_tokens"),
        F.sum("output").cast("bigint").alias("output_tokens"),
        (F.sum("input") + F.sum("output")).cast("bigint").alias("total_tokens"))
    return sums.filter(F.col("prompts") > 0)


def relationships_batch(spark: SparkSession, root: str) -> DataFrame:
    """Every logged find_relationships call answered with its subject's outgoing pairs."""
    graph = load_graph(spark, root)
    requested = calls(spark, root, "find_relationships").select("call_id", F.col("arg").alias("s"))
    return requested.join(graph, "s").select(
        "call_id", F.col("p").alias("predicate"), F.col("o").alias("object"),
        F.col("o_kind").alias("object_kind"), F.col("o_datatype").alias("object_datatype"),
        F.col("o_lang").alias("object_lang"))


RELATIONSHIPS_BATCH_SQL = """
WITH g AS (
  SELECT DISTINCT s, p, o, o_kind, COALESCE(o_datatype, '') AS o_datatype,
         LOWER(COALESCE(o_lang, '')) AS o_lang
  FROM (SELECT s, p, o, o_kind, o_datatype, o_lang FROM kg_triples
        UNION ALL SELECT s, p, o, o_kind, o_datatype, o_lang FROM ontology)),
c AS (SELECT DISTINCT call_id, arg FROM tool_calls WHERE tool = 'find_relationships')
SELECT c.call_id, g.p AS predicate, g.o AS object, g.o_kind AS object_kind,
       g.o_datatype AS object_datatype, g.o_lang AS object_lang
FROM c JOIN g ON g.s = c.arg
"""


def dot_neighbourhoods(spark: SparkSession, root: str, limit: int = DOT_EDGE_LIMIT) -> DataFrame:
    """A DOT digraph per logged graph_visualization call: up to 50 outgoing edges."""
    graph = load_graph(spark, root)
    requested = calls(spark, root, "graph_visualization").select("call_id", F.col("arg").alias("s"))
    subjects = requested.select("s").filter(F.col("s").isNotNull()).distinct()
    edges = graph.join(subjects, "s", "left_semi").select(
        "s", dot_edge(F.col("s"), F.col("p"), F.col("o")).alias("line"), *TRIPLE_COLUMNS[1:])
    kept = top_k_per_group(edges, ["s"], [F.col("line"), F.col("o_kind"), F.col("o_datatype"),
                                           F.col("o_lang")], limit, rank=None)
    per_subject = kept.groupBy("s").agg(F.array_sort(F.collect_list("line")).alias("lines"))
    joined = requested.join(per_subject, "s", "left")
    lines = F.coalesce(F.col("lines"), F.array().cast("array<string>"))
    return joined.select("call_id", F.size(lines).cast("int").alias("edges"),
                         dot_digraph(lines).alias("dot"))


def text_search_batch(spark: SparkSession, root: str) -> DataFrame:
    """Every logged full-text search term run against the graph, with matching subjects' labels."""
    graph = load_graph(spark, root)
    terms = calls(spark, root, "full_text_search").select(F.col("arg").alias("term")).distinct()
    patterns = read_patterns(terms).checkpoint()
    # Terms stay together in one row until a subject's labels are known.
    hits = find_matches(search_text(graph), patterns)
    found = hits.join(labels(graph).select("s", "label").distinct(), "s", "left").select(
        F.explode("terms").alias("term"), "s", "label", F.lit(None).cast("string").alias("error"))
    nothing = F.lit(None).cast("string")
    errors = patterns.where("not valid").select("term", nothing.alias("s"), nothing.alias("label"), F.lit("invalid pattern").alias("error"))
    return found.unionByName(errors)


def describe(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, triple): each node's outgoing triples and those of all blank nodes below it.

    ``nodes`` has one column, ``root``.  IRIs on the way are not followed, cycles
    end, and a description has no limit of size or depth.
    """
    step = (graph.filter(F.col("o_kind") == "bnode")
            .select(F.col("s").alias("src"), F.col("o").alias("dst")))
    reached = paths.reachable(nodes.withColumn("node", F.col("root")), step)
    return reached.join(graph, reached["node"] == graph["s"]).select(
        F.col("root").alias("node"), *[graph[c] for c in TRIPLE_COLUMNS])


def describe_requested(spark: SparkSession, root: str) -> DataFrame:
    """Each requested subject's outgoing triples plus those of blank nodes reachable from it."""
    nodes = (calls(spark, root, "find_relationships", "graph_visualization")
             .select(F.col("arg").alias("root")).filter(F.col("root").isNotNull()).distinct())
    return describe(load_graph(spark, root), nodes)


def describe_assemblies(spark: SparkSession, root: str) -> DataFrame:
    """The whole description of every named resource in a graph of nested assemblies."""
    graph = load_graph(spark, root, ("assembly_triples",))
    return describe(graph, graph.filter(~F.col("s").startswith("_:")).select(F.col("s").alias("root")).distinct())
