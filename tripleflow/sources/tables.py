"""Ordinary table rows as RDF triples.

A mapping lists, per predicate, the column expression of its object and
the object's kind and datatype.  Each predicate is one projection and the
projections are unioned, so a filter on ``p`` prunes whole branches; a NULL
cell emits no triple.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class ObjectMap:
    predicate: str
    value: Column
    kind: str = "literal"
    datatype: str = ""
    lang: str = ""


def to_triples(df: DataFrame, subject: Column, mappings: list[ObjectMap]) -> DataFrame:
    """One triple per (row, mapping) whose object value is not NULL, deduplicated."""
    branches = []
    for om in mappings:
        branches.append(df.select(
            subject.alias("s"), F.lit(om.predicate).alias("p"), om.value.cast("string").alias("o"),
            F.lit(om.kind).alias("o_kind"), F.lit(om.datatype).alias("o_datatype"),
            F.lit(om.lang.lower()).alias("o_lang")).filter(F.col("o").isNotNull()))
    return reduce(DataFrame.unionByName, branches).distinct()
