"""Numbers, comparisons, unbound variables and Turtle at their edges, with expected values written out."""

import itertools
import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.test_edge_rows import EX, TRIPLE, _graph, _purchase
from tripleflow.functions import comparison, exact
from tripleflow.functions import lexical as lx
from tripleflow.operators import patterns as P
from tripleflow.plans import graph_queries, ingest
from tripleflow.sources import turtle, writers
from tripleflow.terms import RDF, RDF_TYPE, SKOS_CONCEPT, XSD_BOOLEAN, XSD_DATETIME, XSD_DECIMAL, XSD_DOUBLE, XSD_INTEGER

TERM = "struct<value:string,kind:string,datatype:string,lang:string>"


def _product(number, price):
    s = f"http://kg.example.org/id/product/{number}"
    return [(s, RDF_TYPE, EX + "Product", "iri"), (s, EX + "category", "http://c", "iri"), (s, EX + "price", price, "literal", XSD_DECIMAL)]


def test_prices_keep_every_digit(spark, tmp_path):
    large = "1234567890123456789012345678.25"
    root = _graph(spark, tmp_path, [*_product(1, "9.9999999999999"), *_product(2, "10"), *_product(3, large),
                                    *_purchase(1, "100", "0.0049999999"), *_purchase(2, "-3", "0.5"), *_purchase(3, "1000000000000", "1.005")])
    bands = {r["product"][-1]: r["band"] for r in graph_queries.price_band_join(spark, root).collect()}
    assert bands == {"1": "low", "2": "mid", "3": "high"}
    stats = graph_queries.category_price_stats(spark, root).first()
    assert stats["bad_prices"] == 0 and str(stats["max_price"]) == large and str(stats["min_price"]) == "10.00"
    assert str(stats["sum_price"]) == "1234567890123456789012345698.25"
    totals = {r["purchase"][-1]: r for r in graph_queries.purchase_totals_rounded(spark, root).collect()}
    assert [int(totals["1"][c]) for c in ("rounded", "ceil", "floor")] == [0, 1, 0]
    assert [str(totals["2"][c]) for c in ("total", "rounded", "ceil", "floor", "abs")] == ["-1.50", "-1", "-1", "-2", "1.50"]
    assert str(totals["3"]["total"]) == "1005000000000.00"


def test_arithmetic_is_that_of_fractions(spark):
    rng = random.Random(2)

    def number():
        whole, part = ("".join(rng.choices("001239", k=k)) for k in (rng.choice([0, 1, 2, 15, 28]), rng.choice([1, 2, 9, 20])))
        return rng.choice(["", "-", "+"]) + whole + "." + part

    rows = [(i % 20, rng.choice(["1", "3", "-7", "100", "12345678901"]), number()) for i in range(300)]
    df = spark.createDataFrame(rows, "g int, q string, d string")
    for r in df.select("q", "d", exact.exact_product(F.col("q"), F.col("d")).alias("p")).collect():
        assert r.p is None or Fraction(r.p) == int(r.q) * Fraction(r.d)
        assert r.p is not None or len(r.d) > 24
    sums = df.groupBy("g").agg(exact.exact_sum(F.col("d")).alias("s"), F.count("d").alias("n"))
    for r in sums.select("g", exact.plain_text(F.col("s")).alias("s"), exact.plain_text(exact.exact_mean(F.col("s"), F.col("n"))).alias("m")).collect():
        own = [Fraction(x[2]) for x in rows if x[0] == r.g]
        assert Fraction(r.s) == sum(own)
        assert Fraction(r.m) == Fraction(math.floor(100 * sum(own) / len(own) + Fraction(1, 2)), 100)
    assert df.limit(1).select(exact.exact_sum(F.lit("0." + "1" * 29)).alias("s")).first().s is None


def test_times_never_move_to_another_year(spark):
    text = F.lit("2026-12-31T23:59:59.9999999Z")
    row = spark.range(1).select(F.year(lx.datetime_local(text)), lx.datetime_fraction(text)).first()
    assert tuple(row) == (2026, "9999999")


def test_terms_compare_by_value(spark):
    def term(text, datatype="", kind="literal", lang=""):
        return F.struct(*(F.lit(v).alias(n) for v, n in zip((text, kind, datatype, lang), ("value", "kind", "datatype", "lang"))))

    one, half, ten = term("01", XSD_INTEGER), term("0.5", XSD_DECIMAL), term("1e1", XSD_DOUBLE)
    early, late = term("2026-01-01T00:30:00+01:00", XSD_DATETIME), term("2026-01-01T00:00:00Z", XSD_DATETIME)
    cases = [(half, one, True), (one, ten, True), (ten, half, False), (early, late, True), (term("a"), term("b"), True),
             (term("false", XSD_BOOLEAN), term("1", XSD_BOOLEAN), True), (one, term("2"), None), (term("a", kind="iri"), term("b", kind="iri"), None),
             (term("two", XSD_INTEGER), ten, None), (one, term("1", XSD_INTEGER), False)]
    got = spark.range(1).select(*(comparison.less(a, b) for a, b, _ in cases)).first()
    assert list(got) == [want for *_, want in cases]
    assert tuple(spark.range(1).select(comparison.same_term(one, term("1", XSD_INTEGER)), comparison.same_term(one, one)).first()) == (False, True)


def _bindings(spark, rows, names):
    data = [tuple(None if v is None else (v, "iri", "", "") for v in row) for row in rows]
    return spark.createDataFrame(data, ", ".join(f"{n} {TERM}" for n in names))


def _texts(df):
    return Counter(tuple(v and v.value for v in r) for r in df.collect())


def test_unbound_variables_fit_any_value(spark):
    rows = list(itertools.product(["1", "2", None], repeat=2))
    left, right = _bindings(spark, [(*r, "l") for r in rows], ["a", "b", "c"]), [("1", "2"), (None, "1"), ("2", None)]

    def fits(x, y):
        return all(v is None or w is None or v == w for v, w in zip(x, y))

    joined = P.compatible_join(left, _bindings(spark, right, ["a", "b"]))
    assert _texts(joined) == Counter((x[0] or y[0], x[1] or y[1], "l") for x in rows for y in right if fits(x, y))
    left_over = P.minus(left, _bindings(spark, right, ["a", "b"]))
    assert _texts(left_over) == Counter((*x, "l") for x in rows if not any(
        fits(x, y) and any(v is not None and w is not None for v, w in zip(x, y)) for y in right))


def test_inline_rows_may_bind_nothing(spark):
    df = spark.createDataFrame([("web", "paid"), ("store", "open")], "channel string, status string")
    got = P.values(df, [(None, None), ("web", None)], ["channel", "status"]).select("channel", "status")
    assert Counter(map(tuple, got.collect())) == Counter([("web", "paid"), ("web", "paid"), ("store", "open")])


def test_a_literal_is_no_category(spark, tmp_path):
    root = _graph(spark, tmp_path, [("http://c", RDF_TYPE, SKOS_CONCEPT, "iri"), ("x", RDF_TYPE, EX + "Product", "iri"),
                                    ("x", EX + "category", "http://c", "literal")])
    assert [tuple(r) for r in graph_queries.category_ancestors(spark, root).collect()] == [("http://c", 0)]


@pytest.mark.parametrize("base, reference, expected", [
    ("kg://host/a/", "b", "kg://host/a/b"), ("http://a/b#f", "", "http://a/b"), ("http://a/b/c/d;p?q", "../../../g", "http://a/g"),
    ("http://a/b/c/d;p?q", "?y", "http://a/b/c/d;p?y"), ("http://a/b/c/d;p?q", "g/../h/.", "http://a/b/c/h/"), ("http://a", "b", "http://a/b"),
    ("http://a/b/c/d;p?q", "//g/./x", "http://g/x"), ("http://a/b/c/d;p?q", "#s", "http://a/b/c/d;p?q#s"), ("urn:x:y", "#s", "urn:x:y#s")])
def test_relative_iris(base, reference, expected):
    assert turtle.parse_turtle(f"@base <{base}> . <{reference}> <urn:p> 1 .")[0][0] == expected


def test_nesting_of_any_depth():
    deep = "<urn:s> <urn:p> " + "[ <urn:p> " * 3000 + "( 1 [ ] ( ) )" + " ; <urn:q> 2, 3 ]" * 3000 + " ."
    triples = turtle.parse_turtle(deep)
    assert len(triples) == 3001 + 2 * 3000 + 6
    assert sum(t[1] == RDF + "rest" and t[2] == RDF + "nil" for t in triples) == 1
    assert turtle.parse_turtle("( <urn:a> ) <urn:p> [ ] . [ <urn:p> 1 ] . [ ] <urn:p> ( ) .")[-1][2] == RDF + "nil"
    for broken in ("<urn:s> <urn:p> [ <urn:p> 1 .", "<urn:s> <urn:p> ( 1 ] .", "<urn:s> <urn:p> ( 1", "<urn:s> <urn:p> [ <urn:p> 1 ) ] ."):
        with pytest.raises(turtle.TurtleError):
            turtle.parse_turtle(broken)


def test_any_iri_survives_the_round_trip(spark):
    odd = ["http://kg.example.org/def/x\n", "http://x/\x0b\x01 <>\"{}|^`\\", "http://kg.example.org/def/a b", "http://x/é%20"]
    graph = spark.createDataFrame([(i, i, i, "iri", "", "") for i in odd], TRIPLE)
    assert ingest.round_trip_differences(graph, writers.turtle_blocks(graph)).collect() == []
