"""tripleflow: RDF knowledge-graph analytics on Spark DataFrames.

A graph is a DataFrame of triples (s, p, o, o_kind, o_datatype, o_lang).
Loaders turn Turtle, N-Triples, web feeds, SPARQL result documents and
ordinary tables into that shape; operators evaluate graph patterns with
SPARQL semantics; profiles summarise and search a graph; writers export it
as Turtle, DOT, Markdown or JSON lines.  Everything is a lazy Spark plan.
"""

from tripleflow.terms import load_graph, normalize_triples, TRIPLE_COLUMNS

__all__ = ["load_graph", "normalize_triples", "TRIPLE_COLUMNS"]
