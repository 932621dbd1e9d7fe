"""Profiles and searches of a graph: schema, classes, properties, statistics.

Each function takes a triples DataFrame (a set, as ``load_graph`` returns)
and returns a lazy DataFrame.  Labels are the ``rdfs:label`` triples: a
resource with two labels gives two rows and one with none gives NULL.
Hot keys (popular classes, heavily used predicates) are reduced to distinct
values before labels are joined, and AQE turns the small side of such a join
into a broadcast when its measured size allows, or splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripleflow.functions.scalar import regex_flags
from tripleflow.session import dealt, distinct_rows
from tripleflow.terms import (BNODE, LITERAL, OWL, RDF, RDF_TYPE, RDFS, RDFS_LABEL,
                              TRIPLE_COLUMNS)

# The six declaration kinds of the schema listing, with their short names.
SCHEMA_KINDS = {
    RDFS + "Class": "rdfs:Class",
    OWL + "Class": "owl:Class",
    RDF + "Property": "rdf:Property",
    OWL + "ObjectProperty": "owl:ObjectProperty",
    OWL + "DatatypeProperty": "owl:DatatypeProperty",
    OWL + "AnnotationProperty": "owl:AnnotationProperty",
}


def labels(graph: DataFrame) -> DataFrame:
    """(s, label, label_lang) for every rdfs:label triple."""
    return graph.filter(F.col("p") == RDFS_LABEL).select(
        "s", F.col("o").alias("label"), F.col("o_lang").alias("label_lang"))


def with_labels(df: DataFrame, key: str, graph: DataFrame, label: str = "label",
                label_lang: str | None = "label_lang") -> DataFrame:
    """Left-join the labels of column ``key``; no label gives NULLs."""
    lab = labels(graph).withColumnRenamed("s", key).withColumnRenamed("label", label)
    if label_lang:
        lab = lab.withColumnRenamed("label_lang", label_lang)
    else:
        lab = lab.drop("label_lang")
    return df.join(lab, on=key, how="left")


def typed(graph: DataFrame, cls: str | None = None) -> DataFrame:
    """(entity, type) rows of rdf:type, optionally for one class."""
    df = graph.filter(F.col("p") == RDF_TYPE)
    if cls is not None:
        df = df.filter((F.col("o") == cls) & (F.col("o_kind") == "iri"))
    return df.select(F.col("s").alias("entity"), F.col("o").alias("type"))


def schema_elements(graph: DataFrame, limit: int | None = None) -> DataFrame:
    """Resources declared with one of the six RDFS/OWL kinds, ordered by type, entity."""
    kind = F.create_map(*[x for k, v in SCHEMA_KINDS.items() for x in (F.lit(k), F.lit(v))])
    df = (graph.filter((F.col("p") == RDF_TYPE) & F.col("o").isin(list(SCHEMA_KINDS))
                        & (F.col("o_kind") == "iri"))
          .select(F.col("s").alias("entity"), kind[F.col("o")].alias("type"))
          .distinct())
    df = df.orderBy("type", "entity")
    return df.limit(limit) if limit is not None else df


def classes_in_use(graph: DataFrame) -> DataFrame:
    """Distinct objects of rdf:type, with their labels."""
    types = graph.filter(F.col("p") == RDF_TYPE).select(F.col("o").alias("type")).distinct()
    return with_labels(types, "type", graph).distinct()


def declared(graph: DataFrame, cls: str, name: str) -> DataFrame:
    """Resources typed ``cls``, with their labels, as column ``name``."""
    df = typed(graph, cls).select(F.col("entity").alias(name)).distinct()
    return with_labels(df, name, graph).distinct()


def used_properties(graph: DataFrame) -> DataFrame:
    """Distinct predicates in use, declared or not, with their labels."""
    preds = graph.select("p").distinct()
    return with_labels(preds, "p", graph).distinct()


def typed_entities(graph: DataFrame) -> DataFrame:
    """One row per (entity, entity label, type, type label); types and labels multiply.

    Type labels are looked up once per class, so a popular class meets the label
    table as one row; the small result then joins the entities.
    """
    pairs = dealt(typed(graph), "entity").distinct()
    df = with_labels(pairs, "entity", graph, "elabel", "elabel_lang")
    df = df.join(classes_in_use(graph).withColumnsRenamed({"label": "tlabel", "label_lang": "tlabel_lang"}), "type")
    return distinct_rows(df.select("entity", "elabel", "elabel_lang", "type", "tlabel", "tlabel_lang"))


def predicate_counts(graph: DataFrame) -> DataFrame:
    """Triples per predicate (partial counts before the shuffle)."""
    return graph.groupBy("p").agg(F.count(F.lit(1)).alias("n"))


def _ranked(df: DataFrame, order, limit: int | None, rank: str = "rank") -> DataFrame:
    ordered = df.orderBy(*order)
    if limit is not None:
        ordered = ordered.limit(limit)
        # At most ``limit`` rows remain, so one ordered window is cheap.
        return ordered.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
    from tripleflow.operators.ordering import with_position
    return with_position(df, order, rank).withColumn(rank, F.col(rank).cast("int"))


def top_predicates(graph: DataFrame, limit: int | None = 100) -> DataFrame:
    """Triples per predicate, most used first, ties by predicate."""
    counts = predicate_counts(graph).select(F.col("p").alias("pred"), F.col("n").alias("triples"))
    return _ranked(counts, [F.col("triples").desc(), F.col("pred").asc()], limit).select(
        "rank", "pred", "triples")


def class_freq(graph: DataFrame) -> DataFrame:
    """Instances per class: the number of rdf:type triples per object."""
    return (graph.filter(F.col("p") == RDF_TYPE).groupBy(F.col("o").alias("class"))
            .agg(F.count(F.lit(1)).alias("instances")))


def class_counts(graph: DataFrame, limit: int | None = 100) -> DataFrame:
    """Instances per class, rarest first, ties by class."""
    counts = class_freq(graph).withColumnRenamed("instances", "count")
    return _ranked(counts, [F.col("count").asc(), F.col("class").asc()], limit).select(
        "rank", "class", "count")


def property_counts(graph: DataFrame, limit: int | None = 100) -> DataFrame:
    """Triples per predicate, least used first, ties by predicate."""
    counts = predicate_counts(graph).withColumnRenamed("n", "count")
    return _ranked(counts, [F.col("count").asc(), F.col("p").asc()], limit).select(
        "rank", "p", "count")


def relationships(graph: DataFrame, subject: str) -> DataFrame:
    """One hop, outgoing only: the predicate-object pairs of ``subject``."""
    return graph.filter(F.col("s") == subject).select(
        F.col("p").alias("predicate"), F.col("o").alias("object"),
        F.col("o_kind").alias("object_kind"), F.col("o_datatype").alias("object_datatype"),
        F.col("o_lang").alias("object_lang"))


def node_objects(graph: DataFrame) -> DataFrame:
    """Distinct objects that are nodes (IRIs or blank nodes), as column ``node``."""
    return (graph.filter(F.col("o_kind") != LITERAL)
            .select(F.col("o").alias("node")).distinct())


def orphans(graph: DataFrame) -> DataFrame:
    """Subjects never used as a node object: one row per outgoing triple."""
    return (graph.join(node_objects(graph), graph["s"] == F.col("node"), "left_anti")
            .select("s"))


def two_cycles(graph: DataFrame) -> DataFrame:
    """(s, o) once per ordered pair of triples (s, p, o), (o, q, s); self-loops pair with themselves.

    Triples are first counted per (s, o) pair, so the join runs over
    distinct node pairs and the bag is expanded from the two counts.
    """
    pairs = (graph.filter(F.col("o_kind") != LITERAL)
             .groupBy("s", "o").agg(F.count(F.lit(1)).alias("n")))
    back = pairs.select(F.col("o").alias("s"), F.col("s").alias("o"), F.col("n").alias("m"))
    joined = pairs.join(back, ["s", "o"])
    return joined.select("s", "o", F.explode(F.sequence(F.lit(1), F.col("n") * F.col("m")))
                         .alias("_k")).drop("_k")


def search_text(graph: DataFrame) -> DataFrame:
    """(s, text) of objects that can be searched: IRI text or lexical form, no blank nodes."""
    return graph.filter(F.col("o_kind") != BNODE).select("s", F.col("o").alias("text"))


def full_text_search(graph: DataFrame, term: str) -> DataFrame:
    """Distinct (s, label) where some object of s matches ``term`` (regex, case folded)."""
    pattern = regex_flags("i") + term
    hits = search_text(graph).filter(F.col("text").rlike(pattern)).select("s").distinct()
    return with_labels(hits, "s", graph, "label", None).distinct()


def count_triples(graph: DataFrame) -> DataFrame:
    return graph.agg(F.count(F.lit(1)).alias("triples"))


def class_freq_map(graph: DataFrame, limit: int | None = None) -> DataFrame:
    """class_freq folded into one MAP column (one entry per class)."""
    freq = class_freq(graph)
    if limit is not None:
        freq = freq.orderBy("class").limit(limit)
    return freq.agg(F.map_from_entries(F.collect_list(F.struct("class", "instances")))
                    .alias("class_freq"))


def graph_stats(graph: DataFrame) -> DataFrame:
    """Exact counts of triples, subjects, predicates and objects, plus class frequencies."""
    def count(name: str, *columns: str) -> DataFrame:
        return graph.select(*columns).distinct().agg(F.count(F.lit(1)).alias(name))

    # Each count is taken apart from the others: together, every triple would be copied for each of them.
    counts = {"unique_subjects": ["s"], "unique_predicates": ["p"], "unique_objects": ["o", "o_kind", "o_datatype", "o_lang"]}
    rows = graph.agg(F.count(F.lit(1)).alias("triple_count"))
    for name, columns in counts.items():
        rows = rows.unionByName(count(name, *columns), allowMissingColumns=True)
    stats = rows.agg(*(F.max(name).alias(name) for name in ("triple_count", *counts)))
    # Both sides hold exactly one row.
    return stats.crossJoin(class_freq_map(graph))


def capped_stats(graph: DataFrame, cap: int = 1000, class_cap: int = 100) -> DataFrame:
    """Distinct counts that saturate at ``cap``; frequencies of at most ``class_cap`` classes."""
    def capped(name, *cols):
        return graph.select(*cols).distinct().limit(cap).agg(F.count(F.lit(1)).alias(name))

    s = capped("unique_subjects", "s")
    p = capped("unique_predicates", "p")
    o = capped("unique_objects", "o", "o_kind", "o_datatype", "o_lang")
    # Every side holds exactly one row.
    return s.crossJoin(p).crossJoin(o).crossJoin(class_freq_map(graph, class_cap))


def approx_graph_stats(triples: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """HLL sketch estimates of the four distinct counts, in one pass with no dedup shuffle.

    DataSketches HLL with ``lg_config_k=16`` has a relative standard error of
    about 0.4%; sketches merge map-side, so only one small binary sketch per
    task is shuffled.  ``triples`` may hold repeats; it must already be
    normalised (see ``normalize_triples``) so NULL-versus-'' variants hash alike.
    """
    def estimate(col, name):
        return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k)).cast("double").alias(name)

    return triples.agg(
        estimate(F.xxhash64(*TRIPLE_COLUMNS), "triple_count"),
        estimate(F.col("s"), "unique_subjects"),
        estimate(F.col("p"), "unique_predicates"),
        estimate(F.xxhash64("o", "o_kind", "o_datatype", "o_lang"), "unique_objects"),
    )


def sample_triples(graph: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` least triples in (s, p, o, o_kind, o_datatype, o_lang) order."""
    return graph.orderBy(*TRIPLE_COLUMNS).limit(n)
