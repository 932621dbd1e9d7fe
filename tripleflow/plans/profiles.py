"""Profiling and search jobs over a stored graph.

Each job reads the graph tables under ``root`` (kg_triples and ontology),
treats them as one set of triples and returns a lazy DataFrame.  The
``*_SQL`` constants state the same results in SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripleflow.operators import profile
from tripleflow.plans.graph_sql import graph_sql
from tripleflow.terms import OWL, load_graph, normalize_triples, read_table

SEARCH_TERM = "sales"
RELATIONSHIPS_SUBJECT = "http://kg.example.org/id/dept/0"


def schema_elements(spark: SparkSession, root: str) -> DataFrame:
    """The schema: resources declared as one of six RDFS/OWL kinds, by type then entity."""
    return profile.schema_elements(load_graph(spark, root))


_SCHEMA_SELECT = """
SELECT DISTINCT s AS entity,
  CASE o WHEN 'http://www.w3.org/2000/01/rdf-schema#Class' THEN 'rdfs:Class'
         WHEN 'http://www.w3.org/2002/07/owl#Class' THEN 'owl:Class'
         WHEN 'http://www.w3.org/1999/02/22-rdf-syntax-ns#Property' THEN 'rdf:Property'
         WHEN 'http://www.w3.org/2002/07/owl#ObjectProperty' THEN 'owl:ObjectProperty'
         WHEN 'http://www.w3.org/2002/07/owl#DatatypeProperty' THEN 'owl:DatatypeProperty'
         WHEN 'http://www.w3.org/2002/07/owl#AnnotationProperty' THEN 'owl:AnnotationProperty'
  END AS type
FROM g
WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
  AND o IN ('http://www.w3.org/2000/01/rdf-schema#Class', 'http://www.w3.org/2002/07/owl#Class',
            'http://www.w3.org/1999/02/22-rdf-syntax-ns#Property',
            'http://www.w3.org/2002/07/owl#ObjectProperty',
            'http://www.w3.org/2002/07/owl#DatatypeProperty',
            'http://www.w3.org/2002/07/owl#AnnotationProperty')
"""
SCHEMA_ELEMENTS_SQL = graph_sql(_SCHEMA_SELECT)



def classes_in_use(spark: SparkSession, root: str) -> DataFrame:
    """Distinct classes in use (objects of rdf:type) with their labels."""
    return profile.classes_in_use(load_graph(spark, root)).select("type", "label", "label_lang")


CLASSES_IN_USE_SQL = graph_sql("""
SELECT DISTINCT t.type, l.label, l.label_lang
FROM (SELECT DISTINCT o AS type FROM g
      WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type') t
LEFT JOIN labels l ON l.s = t.type
""")


def object_properties(spark: SparkSession, root: str) -> DataFrame:
    """Declared object properties with their labels."""
    return profile.declared(load_graph(spark, root), OWL + "ObjectProperty", "objprop").select(
        "objprop", "label", "label_lang")


def data_properties(spark: SparkSession, root: str) -> DataFrame:
    """Declared datatype properties with their labels."""
    return profile.declared(load_graph(spark, root), OWL + "DatatypeProperty", "dataprop").select(
        "dataprop", "label", "label_lang")


def _declared_sql(cls: str, name: str) -> str:
    return graph_sql(f"""
SELECT DISTINCT d.x AS {name}, l.label, l.label_lang
FROM (SELECT DISTINCT s AS x FROM g
      WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
        AND o = 'http://www.w3.org/2002/07/owl#{cls}') d
LEFT JOIN labels l ON l.s = d.x
""")


OBJECT_PROPERTIES_SQL = _declared_sql("ObjectProperty", "objprop")
DATA_PROPERTIES_SQL = _declared_sql("DatatypeProperty", "dataprop")


def used_properties(spark: SparkSession, root: str) -> DataFrame:
    """Distinct predicates in use, declared or not, with their labels."""
    return profile.used_properties(load_graph(spark, root)).select("p", "label", "label_lang")


USED_PROPERTIES_SQL = graph_sql("""
SELECT DISTINCT u.p, l.label, l.label_lang
FROM (SELECT DISTINCT p FROM g) u LEFT JOIN labels l ON l.s = u.p
""")


def typed_entities(spark: SparkSession, root: str) -> DataFrame:
    """Typed resources with their types and the labels of both."""
    return profile.typed_entities(load_graph(spark, root))


TYPED_ENTITIES_SQL = graph_sql("""
SELECT DISTINCT t.s AS entity, el.label AS elabel, el.label_lang AS elabel_lang,
       t.o AS type, tl.label AS tlabel, tl.label_lang AS tlabel_lang
FROM g t
LEFT JOIN labels el ON el.s = t.s
LEFT JOIN labels tl ON tl.s = t.o
WHERE t.p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
""")


def top_predicates(spark: SparkSession, root: str) -> DataFrame:
    """Triples per predicate, most used first, the first 100."""
    return profile.top_predicates(load_graph(spark, root), 100)


TOP_PREDICATES_SQL = graph_sql("""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, p) AS INTEGER) AS rank,
       p AS pred, COUNT(*) AS triples
FROM g GROUP BY p
ORDER BY triples DESC, pred LIMIT 100
""")


def class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Instances per class, rarest first, the first 100."""
    return profile.class_counts(load_graph(spark, root), 100)


CLASS_COUNTS_SQL = graph_sql("""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*), o) AS INTEGER) AS rank,
       o AS class, COUNT(*) AS count
FROM g WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
GROUP BY o ORDER BY count, class LIMIT 100
""")


def property_counts(spark: SparkSession, root: str) -> DataFrame:
    """Triples per predicate, least used first, the first 100."""
    return profile.property_counts(load_graph(spark, root), 100)


PROPERTY_COUNTS_SQL = graph_sql("""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*), p) AS INTEGER) AS rank,
       p, COUNT(*) AS count
FROM g GROUP BY p ORDER BY count, p LIMIT 100
""")


def relationships_of(spark: SparkSession, root: str) -> DataFrame:
    """Outgoing predicate-object pairs of one subject (the Sales department)."""
    return profile.relationships(load_graph(spark, root), RELATIONSHIPS_SUBJECT)


RELATIONSHIPS_OF_SQL = graph_sql(f"""
SELECT p AS predicate, o AS object, o_kind AS object_kind,
       o_datatype AS object_datatype, o_lang AS object_lang
FROM g WHERE s = '{RELATIONSHIPS_SUBJECT}'
""")


def orphans(spark: SparkSession, root: str) -> DataFrame:
    """Root subjects never used as a node object, one row per outgoing triple."""
    return profile.orphans(load_graph(spark, root))


ORPHANS_SQL = graph_sql("""
SELECT s FROM g
WHERE s NOT IN (SELECT o FROM g WHERE o_kind IN ('iri', 'bnode'))
""")


def two_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Two-cycles and self-loops, once per ordered pair of linking triples."""
    return profile.two_cycles(load_graph(spark, root))


TWO_CYCLES_SQL = graph_sql("""
SELECT a.s, a.o
FROM g a JOIN g b ON a.s = b.o AND a.o = b.s
WHERE a.o_kind IN ('iri', 'bnode') AND b.o_kind IN ('iri', 'bnode')
""")


def full_text_search(spark: SparkSession, root: str) -> DataFrame:
    """Subjects with an object matching 'sales' (case-insensitive regex), with labels."""
    return profile.full_text_search(load_graph(spark, root), SEARCH_TERM)


FULL_TEXT_SEARCH_SQL = graph_sql(f"""
SELECT DISTINCT h.s, l.label
FROM (SELECT DISTINCT s FROM g
      WHERE o_kind <> 'bnode' AND regexp_matches(o, '{SEARCH_TERM}', 'i')) h
LEFT JOIN labels l ON l.s = h.s
""")


def count_triples(spark: SparkSession, root: str) -> DataFrame:
    """The number of distinct triples of the graph."""
    return profile.count_triples(load_graph(spark, root))


COUNT_TRIPLES_SQL = graph_sql("SELECT COUNT(*) AS triples FROM g")


def class_freq(spark: SparkSession, root: str) -> DataFrame:
    """Instances per class, unordered and unlimited."""
    return profile.class_freq(load_graph(spark, root))


CLASS_FREQ_SQL = graph_sql("""
SELECT o AS class, COUNT(*) AS instances FROM g
WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' GROUP BY o
""")


def graph_stats(spark: SparkSession, root: str) -> DataFrame:
    """Exact triple, subject, predicate and object counts plus class frequencies."""
    return profile.graph_stats(load_graph(spark, root))


GRAPH_STATS_SQL = graph_sql("""
SELECT (SELECT COUNT(*) FROM g) AS triple_count,
       (SELECT COUNT(DISTINCT s) FROM g) AS unique_subjects,
       (SELECT COUNT(DISTINCT p) FROM g) AS unique_predicates,
       (SELECT COUNT(*) FROM (SELECT DISTINCT o, o_kind, o_datatype, o_lang FROM g)) AS unique_objects,
       (SELECT MAP(LIST(class ORDER BY class), LIST(n ORDER BY class))
        FROM (SELECT o AS class, COUNT(*) AS n FROM g
              WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' GROUP BY o)) AS class_freq
""")


def capped_stats(spark: SparkSession, root: str) -> DataFrame:
    """Statistics as an endpoint reports them: counts saturate at 1,000, at most 100 classes."""
    return profile.capped_stats(load_graph(spark, root), 1000, 100)


def approx_graph_stats(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct counts (HyperLogLog++, 1% standard error) without deduplicating."""
    triples = normalize_triples(read_table(spark, root, "kg_triples")).unionByName(
        normalize_triples(read_table(spark, root, "ontology")))
    return profile.approx_graph_stats(triples)


def sample_triples(spark: SparkSession, root: str) -> DataFrame:
    """The first 100 triples in (s, p, o, o_kind, o_datatype, o_lang) order."""
    return profile.sample_triples(load_graph(spark, root), 100)


SAMPLE_TRIPLES_SQL = graph_sql("""
SELECT * FROM g ORDER BY s, p, o, o_kind, o_datatype, o_lang LIMIT 100
""")


def hash_subjects(spark: SparkSession, root: str) -> DataFrame:
    """SHA-256 and MD5 digests of every subject IRI (pseudonymous identifiers)."""
    graph = load_graph(spark, root)
    subjects = graph.select("s").filter(~F.col("s").startswith("_:")).distinct()
    return subjects.select("s", F.sha2("s", 256).alias("sha256"), F.md5("s").alias("md5"))


HASH_SUBJECTS_SQL = graph_sql("""
SELECT DISTINCT s, sha256(s) AS sha256, md5(s) AS md5 FROM g WHERE NOT starts_with(s, '_:')
""")


def iri_local_names(spark: SparkSession, root: str) -> DataFrame:
    """Namespace, local name, its length and upper-cased form for every subject IRI."""
    from tripleflow.functions.scalar import code_point_length, iri_local_name, iri_namespace
    graph = load_graph(spark, root)
    subjects = graph.select("s").filter(~F.col("s").startswith("_:")).distinct()
    local = iri_local_name(F.col("s"))
    return subjects.select(
        "s", iri_namespace(F.col("s")).alias("namespace"), local.alias("local_name"),
        code_point_length(local).cast("int").alias("local_len"), F.upper(local).alias("upper"))


IRI_LOCAL_NAMES_SQL = graph_sql("""
SELECT s, regexp_extract(s, '^(.*[#/])', 1) AS namespace,
       regexp_extract(s, '([^#/]*)$', 1) AS local_name,
       CAST(length(regexp_extract(s, '([^#/]*)$', 1)) AS INTEGER) AS local_len,
       upper(regexp_extract(s, '([^#/]*)$', 1)) AS upper
FROM (SELECT DISTINCT s FROM g WHERE NOT starts_with(s, '_:'))
""")


def term_kind_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per predicate: IRI, blank-node, literal and numeric objects, languages and datatypes."""
    from tripleflow.functions.lexical import is_numeric
    graph = load_graph(spark, root)
    lit = F.col("o_kind") == "literal"
    return graph.groupBy("p").agg(
        F.count(F.when(F.col("o_kind") == "iri", 1)).alias("iris"),
        F.count(F.when(F.col("o_kind") == "bnode", 1)).alias("bnodes"),
        F.count(F.when(lit, 1)).alias("literals"),
        F.count(F.when(lit & is_numeric(F.col("o"), F.col("o_datatype")), 1)).alias("numerics"),
        F.count_distinct(F.when(F.col("o_lang") != "", F.col("o_lang"))).alias("langs"),
        F.count_distinct(F.when(F.col("o_datatype") != "", F.col("o_datatype"))).alias("datatypes"))


TERM_KIND_PROFILE_SQL = graph_sql("""
SELECT p,
  COUNT(*) FILTER (WHERE o_kind = 'iri') AS iris,
  COUNT(*) FILTER (WHERE o_kind = 'bnode') AS bnodes,
  COUNT(*) FILTER (WHERE o_kind = 'literal') AS literals,
  COUNT(*) FILTER (WHERE o_kind = 'literal' AND (
      (o_datatype = 'http://www.w3.org/2001/XMLSchema#integer' AND regexp_full_match(trim(o), '[+-]?[0-9]+'))
   OR (o_datatype = 'http://www.w3.org/2001/XMLSchema#decimal'
       AND regexp_full_match(trim(o), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))
   OR (o_datatype IN ('http://www.w3.org/2001/XMLSchema#double', 'http://www.w3.org/2001/XMLSchema#float')
       AND regexp_full_match(trim(o), '([+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?|INF|-INF|NaN)')))) AS numerics,
  COUNT(DISTINCT CASE WHEN o_lang <> '' THEN o_lang END) AS langs,
  COUNT(DISTINCT CASE WHEN o_datatype <> '' THEN o_datatype END) AS datatypes
FROM g GROUP BY p
""")


def format_solution_lines(spark: SparkSession, root: str) -> DataFrame:
    """The schema listing as 'type: entity' lines, the first 100 in (type, entity) order."""
    graph = load_graph(spark, root)
    order = [F.col("type").asc(), F.col("entity").asc()]
    first = profile.schema_elements(graph, 100)
    return first.select(
        (F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("line_no"),
        F.concat("type", F.lit(": "), "entity").alias("line"))


FORMAT_SOLUTION_LINES_SQL = graph_sql(", schema AS (" + _SCHEMA_SELECT + """)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY type, entity) - 1 AS INTEGER) AS line_no,
       type || ': ' || entity AS line
FROM schema ORDER BY type, entity LIMIT 100
""")


def format_bindings_json(spark: SparkSession, root: str) -> DataFrame:
    """Top predicates as one JSON object per solution, every value as its string form."""
    from tripleflow.sources.writers import json_lines
    top = profile.top_predicates(load_graph(spark, root), 100)
    return top.select((F.col("rank") - 1).cast("int").alias("line_no"),
                      json_lines(top, ["pred", "triples"]).alias("json"))


REPORT_TITLE = "# RDF Exploration Report"


def _section_rows(spark, title: str, df: DataFrame, columns: list[str], order, limit: int = 100):
    """Lines of one report section; a failing section shows its error instead."""
    from tripleflow.sources.writers import markdown_row
    head = [f"## {title}", "| " + " | ".join(columns) + " |",
            "| " + " | ".join("---" for _ in columns) + " |"]
    try:
        # Each section is capped at ``limit`` rows, so only that many lines come back.
        rows = df.orderBy(*order).limit(limit).select(
            markdown_row(*[F.col(c) for c in columns]).alias("line")).collect()
        return head + [r.line for r in rows]
    except Exception as err:
        return [f"## {title}", f"Error: {err}"]


def exploration_report(spark: SparkSession, root: str) -> DataFrame:
    """A Markdown report: classes in use, used properties and top predicates, 100 rows each."""
    graph = load_graph(spark, root)
    sections = [
        ("Classes", profile.classes_in_use(graph), ["type", "label"],
         [F.col("type").asc_nulls_first(), F.col("label").asc_nulls_first()]),
        ("Used Properties", profile.used_properties(graph), ["p", "label"],
         [F.col("p").asc_nulls_first(), F.col("label").asc_nulls_first()]),
        ("Top Predicates", profile.predicate_counts(graph).select(
            F.col("p").alias("pred"), F.col("n").alias("triples")), ["pred", "triples"],
         [F.col("triples").desc(), F.col("pred").asc()]),
    ]
    lines = [(0, None, REPORT_TITLE)]
    for title, df, columns, order in sections:
        for line in _section_rows(spark, title, df, columns, order):
            lines.append((len(lines), title, line))
    return spark.createDataFrame(lines, "line_no int, section string, line string")
