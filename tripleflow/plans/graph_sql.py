"""Shared SQL text for stating what graph queries return, in portable SQL.

``GRAPH_CTE`` defines ``g``, the graph as a set (kg_triples with ontology,
absent datatype/language as '', tags lower-cased), and ``labels``.  Query
modules append their own SELECT to it; the tests run those statements in
DuckDB over the same Parquet tables and compare with the Spark results.
"""

GRAPH_CTE = """
WITH g AS (
  SELECT DISTINCT s, p, o, o_kind,
         COALESCE(o_datatype, '') AS o_datatype,
         LOWER(COALESCE(o_lang, '')) AS o_lang
  FROM (SELECT s, p, o, o_kind, o_datatype, o_lang FROM kg_triples
        UNION ALL
        SELECT s, p, o, o_kind, o_datatype, o_lang FROM ontology) AS t
),
labels AS (
  SELECT s, o AS label, o_lang AS label_lang FROM g
  WHERE p = 'http://www.w3.org/2000/01/rdf-schema#label'
)
"""


def graph_sql(body: str, recursive: bool = False) -> str:
    """A complete statement: the graph CTE followed by ``body`` (which may add CTEs with ', x AS')."""
    head = GRAPH_CTE.replace("WITH g AS", "WITH RECURSIVE g AS", 1) if recursive else GRAPH_CTE
    return head + body
