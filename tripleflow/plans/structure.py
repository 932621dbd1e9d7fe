"""Jobs that describe the graph's structure: what is linked to what, and profiles of a stored graph."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleflow.operators import profile
from tripleflow.operators.rewrite import look_up
from tripleflow.plans.graph_sql import graph_sql
from tripleflow.plans.ingest import store_by_predicate
from tripleflow.session import dealt, distinct_rows, ensure_checkpoint_dir, work_dir
from tripleflow.sources.stored import store
from tripleflow.terms import LITERAL, OWL, RDF_LANGSTRING, RDF_TYPE, RDFS_LABEL, XSD_STRING, load_graph

#: Objects with longer texts are told apart by a digest.
LONG_TEXT = 64


def linked_classes(graph: DataFrame, **sizes: int) -> DataFrame:
    """(class, p, range, triples, subjects, objects): which classes lead by which property to what.

    A triple counts for each class of its subject (NULL if none) with each class
    of its object, or with the datatype of a literal.  Every resource's classes
    are kept as one set, so a triple stays one row until all of its kind are
    counted.  Distinct subjects are counted per set, where no subject occurs
    twice, and the counts of sets that share a class are added; likewise objects.
    ``sizes`` are passed to ``look_up``.
    """
    ensure_checkpoint_dir(graph.sparkSession)
    classes = (dealt(graph.where((F.col("p") == RDF_TYPE) & (F.col("o_kind") != LITERAL)), "s")
               .groupBy(F.col("s").alias("node")).agg(F.array_sort(F.collect_set("o")).alias("classes")).checkpoint())
    datatype = (F.when(F.col("o_lang") != "", RDF_LANGSTRING).when(F.col("o_datatype") == "", XSD_STRING)
                .otherwise(F.col("o_datatype")))
    text = F.when(F.octet_length("o") > LONG_TEXT, F.concat(F.lit("#"), F.sha2("o", 256))).otherwise(F.col("o"))
    term = F.concat_ws("\x00", "o_kind", "o_datatype", "o_lang", text)

    def with_classes(df: DataFrame, column: str, name: str) -> DataFrame:
        return look_up(df, column, classes.select(F.col("node").alias(column), F.col("classes").alias(name)), source=graph, **sizes)

    nodes = with_classes(graph.where(F.col("o_kind") != LITERAL).select("s", "p", "o", term.alias("object")), "o", "ranges")
    values = graph.where(F.col("o_kind") == LITERAL).select("s", "p", term.alias("object"), F.array(datatype).alias("ranges"))
    rows = with_classes(nodes.select("s", "p", "object", "ranges").union(values), "s", "classes").checkpoint()

    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("classes", "p", "ranges").agg(F.count(F.lit(1)).alias(name))

    def different(df: DataFrame) -> DataFrame:
        return dealt(df, *df.columns, source=graph).distinct()

    parts = [counted(rows, "triples"),
             counted(different(rows.select("s", "p", "classes", F.explode_outer("ranges").alias("range")))
                     .withColumn("ranges", F.array("range")), "subjects"),
             counted(different(rows.select("object", "p", "ranges", F.explode_outer("classes").alias("class")))
                     .withColumn("classes", F.array("class")), "objects")]
    union = parts[0].unionByName(parts[1], True).unionByName(parts[2], True)
    return (union.withColumn("class", F.explode_outer("classes")).withColumn("range", F.explode_outer("ranges"))
            .groupBy("class", "p", "range").agg(*(F.sum(n).alias(n) for n in ("triples", "subjects", "objects"))))


def schema_summary(spark: SparkSession, root: str) -> DataFrame:
    """Which classes are linked by which properties to which classes or datatypes, and how often?"""
    return linked_classes(load_graph(spark, root))


SCHEMA_SUMMARY_SQL = graph_sql("""
, c AS (SELECT s AS x, o AS class FROM g
        WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND o_kind <> 'literal')
SELECT cs.class, g.p,
       CASE WHEN o_kind <> 'literal' THEN co.class
            WHEN o_lang <> '' THEN 'http://www.w3.org/1999/02/22-rdf-syntax-ns#langString'
            WHEN o_datatype = '' THEN 'http://www.w3.org/2001/XMLSchema#string' ELSE o_datatype END AS range,
       count(*) AS triples, count(DISTINCT s) AS subjects, count(DISTINCT (o, o_kind, o_datatype, o_lang)) AS objects
FROM g LEFT JOIN c cs ON cs.x = g.s LEFT JOIN c co ON co.x = g.o AND g.o_kind <> 'literal'
GROUP BY ALL
""")


# -- profiles of a stored graph ---------------------------------------------------------

def _item(df: DataFrame, name: str, **columns: str) -> DataFrame:
    """Rows of one profile in the common columns; ``columns`` says where each comes from."""
    kinds = {"count": "long"}
    wanted = ["item", "label", "label_lang", "type", "type_label", "type_lang", "count"]
    return distinct_rows(df.select(F.lit(name).alias("profile"), *(
        (F.col(columns[c]) if c in columns else F.lit(None).cast(kinds.get(c, "string"))).alias(c) for c in wanted)))


_LABELS = {"label": "label", "label_lang": "label_lang"}
_ENTITY = {"item": "entity", "label": "elabel", "label_lang": "elabel_lang", "type": "type", "type_label": "tlabel", "type_lang": "tlabel_lang"}
#: Each profile with the predicates that it needs; None stands for all.
PROFILES: dict[str, tuple[list[str] | None, Callable[[DataFrame], DataFrame]]] = {
    "classes": ([RDF_TYPE, RDFS_LABEL], lambda g: _item(profile.classes_in_use(g), "classes", item="type", **_LABELS)),
    "properties": ([RDF_TYPE, RDFS_LABEL], lambda g: _item(
        profile.declared(g, OWL + "ObjectProperty", "x"), "properties", item="x", **_LABELS)),
    "data_properties": ([RDF_TYPE, RDFS_LABEL], lambda g: _item(
        profile.declared(g, OWL + "DatatypeProperty", "x"), "data_properties", item="x", **_LABELS)),
    "used_properties": (None, lambda g: _item(profile.used_properties(g), "used_properties", item="p", **_LABELS)),
    "entities": ([RDF_TYPE, RDFS_LABEL], lambda g: _item(profile.typed_entities(g), "entities", **_ENTITY)),
    "class_counts": ([RDF_TYPE], lambda g: _item(profile.class_freq(g), "class_counts", item="class", count="instances")),
    "property_counts": (None, lambda g: _item(profile.predicate_counts(g), "property_counts", item="p", count="n")),
}


def all_profiles(graph: DataFrame) -> DataFrame:
    """The rows of all profiles; each sees only triples of the predicates that it needs."""
    parts = [make(graph if needed is None else graph.where(F.col("p").isin(needed))) for needed, make in PROFILES.values()]
    result = parts[0]
    for part in parts[1:]:
        result = result.union(part)
    return result


def graph_table_by_predicate_queries(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Profile the stored graph, reading only the partitions of the predicates that each profile needs.

    Stores the graph partitioned by predicate, and as ``reads`` (profile, p) the
    partitions that each profile reads.
    """
    out = out or work_dir(spark, "stored-profiles")
    graph = store_by_predicate(load_graph(spark, root), f"{out}/graph")

    def needs(predicates: list[str] | None) -> Column:
        return F.lit(True) if predicates is None else F.col("p").isin(predicates)

    profiles = F.array(*(F.when(needs(needed), F.lit(name)) for name, (needed, _) in PROFILES.items()))
    store(graph.select("p").distinct().select(F.explode(F.array_compact(profiles)).alias("profile"), "p"), f"{out}/reads")
    return all_profiles(graph)
