"""Jobs that give the graph's resources other names: one per real-world entity, or a readable one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleflow.functions.scalar import encode_for_uri
from tripleflow.operators.rewrite import components, rename_iris
from tripleflow.plans.ingest import scoped_remote
from tripleflow.session import work_dir
from tripleflow.sources.stored import store
from tripleflow.terms import IRI, LITERAL, OWL_SAMEAS, RDFS_LABEL, load_graph, normalize_triples, read_table

#: IRIs that the graph itself gives out; they are preferred as names.
OWN_IRIS = "http://kg.example.org/"


def entity_names(graph: DataFrame, preferred: str = OWN_IRIS) -> DataFrame:
    """(iri, name) for each IRI that owl:sameAs leads to a better name of the same entity.

    The name is the least IRI that starts with ``preferred``, or the least of all.
    """
    def ranked(column: str):
        return F.concat(F.when(F.startswith(F.col(column), F.lit(preferred)), "0").otherwise("1"), column)

    links = graph.where(is_identity()).select(ranked("s").alias("a"), ranked("o").alias("b"))
    return components(links).select(F.substring("node", 2, 1 << 30).alias("iri"), F.substring("root", 2, 1 << 30).alias("name"))


def is_identity():
    """Whether a triple says that two IRIs are the same entity."""
    return (F.col("p") == OWL_SAMEAS) & ~F.col("s").startswith("_:") & (F.col("o_kind") == IRI)


def merge_same_entities(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the graph and the remote extracts; what owl:sameAs links becomes one resource.

    Stores the merged graph and a table from each replaced IRI to its entity's name.
    """
    out = out or work_dir(spark, "entities")
    parts = [normalize_triples(read_table(spark, root, name)) for name in ("kg_triples", "ontology")]
    union = reduce(DataFrame.unionByName, [*parts, scoped_remote(spark, root)])
    names = store(entity_names(union), f"{out}/names")
    return store(rename_iris(union.where(~is_identity()), names).distinct(), f"{out}/graph")


def readable_names(graph: DataFrame, prefix: str = OWN_IRIS) -> DataFrame:
    """(iri, name): for labelled entities ``<prefix>id/KIND/REST``, the IRI that shows the least label."""
    blank = r"[ \t\r\n]+"
    label = F.regexp_replace(F.regexp_replace("o", rf"^{blank}|{blank}\z", ""), blank, "_")
    parts = rf"(?s)^\Q{prefix}id/\E([^/]+)/(.+)\z"
    return (graph.where((F.col("p") == RDFS_LABEL) & (F.col("o_kind") == LITERAL) & F.col("s").rlike(parts) & F.col("o").rlike(r"[^ \t\r\n]"))
            .groupBy(F.col("s").alias("iri")).agg(F.min("o").alias("o"))
            .select("iri", F.concat_ws("/", F.lit(f"{prefix}name"), F.regexp_extract("iri", parts, 1), encode_for_uri(label),
                                       F.regexp_extract("iri", parts, 2)).alias("name")))


def readable_iris(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Give every labelled entity an IRI that shows its label, throughout the graph.

    Stores the table from old to new IRIs.
    """
    out = out or work_dir(spark, "readable")
    graph = load_graph(spark, root)
    return rename_iris(graph, store(readable_names(graph), f"{out}/names"))
