"""SPARQL's comparisons of terms by value: numbers across types, strings, booleans and date-times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripleflow.functions import lexical as lx
from tripleflow.terms import LITERAL, XSD_STRING


def comparable(term: Column) -> Column:
    """A struct by which literals of one ``family`` order and equal; NULL if a term has no order."""
    text, datatype = term["value"], term["datatype"]
    plain = (term["lang"] == "") & datatype.isin("", XSD_STRING)
    number, truth = lx.number_key(text, datatype), lx.boolean_value(text, datatype)
    moment = lx.datetime_utc(text, datatype)
    family = (F.when(plain, "string").when(number.isNotNull(), "number").when(truth.isNotNull(), "boolean")
              .when(moment.isNotNull(), "dateTime"))
    key = F.struct(family.alias("family"), number.alias("number"), truth.alias("truth"), moment.alias("moment"),
                   F.when(plain, text).when(moment.isNotNull(), lx.datetime_fraction(text)).alias("text"))
    return F.when((term["kind"] == LITERAL) & family.isNotNull(), key)


def less(a: Column, b: Column) -> Column:
    """``a < b``; an error (NULL) between terms of different families or without an order."""
    x, y = comparable(a), comparable(b)
    return F.when(x["family"] == y["family"], x < y)


def same_term(a: Column, b: Column) -> Column:
    """sameTerm(): equal in kind, text, datatype and tag, so "1" and "01" differ."""
    return F.when(a.isNotNull() & b.isNotNull(), a == b)
