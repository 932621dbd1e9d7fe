"""Sinks: Turtle text, Graphviz DOT, Markdown tables and JSON lines.

All rendering is column expressions (escaping with ``replace``, assembly
with ``concat``/``array_join``), so it runs in the executors; files are
written with Spark's text writer, one per partition, each with its own
prefix header.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripleflow.terms import PREFIXES, RDF_LANGSTRING

# Characters that may not appear raw inside <...>, with their \u escapes.
_IRI_ESCAPES = [(c, f"\\u{ord(c):04X}") for c in ("\\", *map(chr, range(0x21)), *'<>"{}|^`')]
_NOT_IN_IRI = r'[\x00-\x20<>"{}|^`\\]'
# Escapes inside a quoted literal; the backslash goes first.
_LITERAL_ESCAPES = [("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t")]
_SAFE_LOCAL = r"^[A-Za-z_][A-Za-z0-9_\-]*\z"


def turtle_header() -> str:
    """The @prefix lines written at the top of every Turtle file."""
    return "\n".join(f"@prefix {k}: <{v}> ." for k, v in PREFIXES.items()) + "\n"


def _replace_all(col: Column, pairs) -> Column:
    return reduce(lambda c, kv: F.replace(c, F.lit(kv[0]), F.lit(kv[1])), pairs, col)


def turtle_reference(col: Column) -> Column:
    """An IRI in angle brackets, with escapes for characters that may not stand there."""
    escaped = F.when(col.rlike(_NOT_IN_IRI), _replace_all(col, _IRI_ESCAPES)).otherwise(col)
    return F.concat(F.lit("<"), escaped, F.lit(">"))


def turtle_iri(col: Column) -> Column:
    """An IRI as a prefixed name when its local part is plain, else as <...>."""
    out = turtle_reference(col)
    for prefix, ns in PREFIXES.items():
        local = F.substring(col, len(ns) + 1, 1 << 30)
        out = F.when(col.startswith(ns) & local.rlike(_SAFE_LOCAL),
                     F.concat(F.lit(prefix + ":"), local)).otherwise(out)
    return out


def turtle_node(col: Column) -> Column:
    """A subject: a blank-node label as written, or an IRI."""
    return F.when(col.startswith("_:"), col).otherwise(turtle_iri(col))


def turtle_object(o: Column, kind: Column, datatype: Column, lang: Column) -> Column:
    quoted = F.concat(F.lit('"'), _replace_all(o, _LITERAL_ESCAPES), F.lit('"'))
    literal = (F.when(lang != "", F.concat(quoted, F.lit("@"), lang))
               .when((datatype != "") & (datatype != RDF_LANGSTRING),
                     F.concat(quoted, F.lit("^^"), turtle_iri(datatype)))
               .otherwise(quoted))
    return F.when(kind == "literal", literal).when(kind == "bnode", o).otherwise(turtle_iri(o))


def turtle_blocks(graph: DataFrame, subject: Callable[[Column], Column] = turtle_node) -> DataFrame:
    """(s, block): one Turtle statement per subject listing each of its pairs once.

    Objects are grouped per (subject, predicate), then predicates per subject,
    so the second aggregation sees one row per predicate rather than per triple.
    """
    objs = graph.select(
        "s", "p", turtle_object(F.col("o"), F.col("o_kind"), F.col("o_datatype"),
                                F.col("o_lang")).alias("obj"))
    per_pred = objs.groupBy("s", "p").agg(
        F.array_join(F.array_sort(F.collect_set("obj")), " , ").alias("objs"))
    per_pred = per_pred.select("s", F.concat(turtle_iri(F.col("p")), F.lit(" "),
                                             F.col("objs")).alias("pair"))
    return per_pred.groupBy("s").agg(
        F.concat(subject(F.col("s")), F.lit(" "),
                 F.array_join(F.array_sort(F.collect_list("pair")), " ;\n    "),
                 F.lit(" .")).alias("block"))


_TEXT_SCHEMA = StructType([StructField("value", StringType())])


def _with_header(batches, header):
    yield pd.DataFrame({"value": [header]})
    for pdf in batches:
        yield pd.DataFrame({"value": pdf["block"]})


def write_blocks(blocks: DataFrame, path: str) -> None:
    """Write the ``block`` column as Turtle files, each beginning with the prefix header."""
    header = turtle_header()
    text = blocks.select("block").mapInPandas(lambda it: _with_header(it, header), _TEXT_SCHEMA)
    text.write.mode("overwrite").text(path)


def dot_escape(col: Column) -> Column:
    return F.replace(F.replace(col, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))


def dot_edge(s: Column, p: Column, o: Column) -> Column:
    """One DOT edge line: "S" -> "O" [label="P"];"""
    return F.concat(F.lit('"'), dot_escape(s), F.lit('" -> "'), dot_escape(o),
                    F.lit('" [label="'), dot_escape(p), F.lit('"];'))


def dot_digraph(lines: Column) -> Column:
    """Wrap an array of edge lines into a digraph."""
    body = F.when(F.size(lines) > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise(
        F.lit(""))
    return F.concat(F.lit("digraph G {\n"), body, F.lit("}"))


def markdown_row(*cells: Column) -> Column:
    """'| a | b |' with NULL rendered as None."""
    texts = [F.coalesce(c.cast("string"), F.lit("None")) for c in cells]
    return F.concat(F.lit("| "), F.concat_ws(" | ", *texts), F.lit(" |"))


def json_lines(df: DataFrame, columns: list[str]) -> Column:
    """One JSON object per row with every value written as its string form."""
    return F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in columns]))
