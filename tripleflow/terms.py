"""The triples data model: namespaces, the flat schema and graph loading.

A graph is a *set* of triples.  At rest every triple is one row of six
string columns; no column is NULL.  An absent datatype or language tag is
the empty string (NULL would make multi-column distinct counts and
equi-joins drop the row), and language tags are lower-cased, so
``"x"@EN`` and ``"x"@en`` are one term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripleflow.session import distinct_rows

# W3C namespaces and the graph's own vocabulary namespace.
RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
RDFS = "http://www.w3.org/2000/01/rdf-schema#"
OWL = "http://www.w3.org/2002/07/owl#"
XSD = "http://www.w3.org/2001/XMLSchema#"
SKOS = "http://www.w3.org/2004/02/skos/core#"
EX = "http://kg.example.org/def/"
ID = "http://kg.example.org/id/"

PREFIXES = {"rdf": RDF, "rdfs": RDFS, "owl": OWL, "xsd": XSD, "skos": SKOS, "ex": EX}

RDF_TYPE = RDF + "type"
RDF_LANGSTRING = RDF + "langString"
RDFS_LABEL = RDFS + "label"
RDFS_SUBCLASSOF = RDFS + "subClassOf"
OWL_SAMEAS = OWL + "sameAs"
SKOS_BROADER = SKOS + "broader"
SKOS_CONCEPT = SKOS + "Concept"

XSD_STRING = XSD + "string"
XSD_INTEGER = XSD + "integer"
XSD_DECIMAL = XSD + "decimal"
XSD_DOUBLE = XSD + "double"
XSD_FLOAT = XSD + "float"
XSD_BOOLEAN = XSD + "boolean"
XSD_DATE = XSD + "date"
XSD_DATETIME = XSD + "dateTime"
XSD_GYEAR = XSD + "gYear"
XSD_DURATION = XSD + "duration"

TRIPLE_COLUMNS = ["s", "p", "o", "o_kind", "o_datatype", "o_lang"]
TRIPLE_SCHEMA = StructType([StructField(c, StringType(), False) for c in TRIPLE_COLUMNS])

IRI, BNODE, LITERAL = "iri", "bnode", "literal"


def expand(name: str) -> str:
    """Expand a prefixed name such as ``ex:Person``; ``a`` is rdf:type; IRIs pass through."""
    if name == "a":
        return RDF_TYPE
    prefix, sep, local = name.partition(":")
    if sep and prefix in PREFIXES and not local.startswith("//"):
        return PREFIXES[prefix] + local
    return name


def normalize_triples(df: DataFrame) -> DataFrame:
    """Project to the triples schema: '' for absent datatype/language, tags lower-cased."""
    return df.select(
        F.col("s"), F.col("p"), F.col("o"), F.col("o_kind"),
        F.coalesce(F.col("o_datatype"), F.lit("")).alias("o_datatype"),
        F.lower(F.coalesce(F.col("o_lang"), F.lit(""))).alias("o_lang"),
    )


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def load_graph(spark: SparkSession, root: str, tables=("kg_triples", "ontology")) -> DataFrame:
    """The graph as a set: the named triple tables, normalised, unioned and deduplicated.

    The distinct is an aggregate on all six columns, so a later filter on
    ``p`` (or any column) is pushed below it and into the Parquet scan;
    each pattern reads and deduplicates only the rows it can match.
    """
    parts = [normalize_triples(read_table(spark, root, t)) for t in tables]
    graph = parts[0]
    for part in parts[1:]:
        graph = graph.unionByName(part)
    return distinct_rows(graph)


def subject_term(col: Column) -> Column:
    """A subject or predicate column as a term struct (IRI or blank node)."""
    return F.struct(
        col.alias("value"),
        F.when(col.startswith("_:"), F.lit(BNODE)).otherwise(F.lit(IRI)).alias("kind"),
        F.lit("").alias("datatype"),
        F.lit("").alias("lang"),
    )


def object_term(prefix: str = "") -> Column:
    """The object columns of a triples frame as one term struct."""
    return F.struct(
        F.col(prefix + "o").alias("value"),
        F.col(prefix + "o_kind").alias("kind"),
        F.col(prefix + "o_datatype").alias("datatype"),
        F.col(prefix + "o_lang").alias("lang"),
    )


def iri_term(value: str) -> Column:
    """A constant IRI (or blank node label) as a term struct."""
    kind = BNODE if value.startswith("_:") else IRI
    return F.struct(F.lit(value).alias("value"), F.lit(kind).alias("kind"),
                    F.lit("").alias("datatype"), F.lit("").alias("lang"))


def term_to_triple_columns(s: Column, p: Column, o: Column) -> list[Column]:
    """Flatten three term structs back into the six triple columns."""
    return [s["value"].alias("s"), p["value"].alias("p"), o["value"].alias("o"),
            o["kind"].alias("o_kind"), o["datatype"].alias("o_datatype"),
            o["lang"].alias("o_lang")]
