"""Merging and renaming resources, and typed views of the graph, against plain Python."""

import datetime
import hashlib
import itertools
import math
import re
import urllib.parse
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tripleflow.functions import lexical as lx
from tripleflow.operators.rewrite import components, look_up, rename_iris
from tripleflow.plans import ingest, resources, structure
from tripleflow.sources import turtle
from tripleflow.terms import (EX, OWL_SAMEAS, RDF_TYPE, RDFS_LABEL, XSD_DATETIME, XSD_DECIMAL, XSD_DOUBLE,
                              XSD_INTEGER, load_graph)

TRIPLE = "s string, p string, o string, o_kind string, o_datatype string, o_lang string"


@pytest.fixture(params=["small", "odd"])
def root(request, sf_small, odd_root):
    return sf_small if request.param == "small" else odd_root


def graph_of(spark, rows):
    return spark.createDataFrame([(*r, *("",) * (6 - len(r))) for r in rows], TRIPLE)


def triples(df):
    return Counter(map(tuple, df.collect()))


def roots(links):
    """The least node that each node is linked with."""
    least = {n: n for pair in links for n in pair}
    for _ in least:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


@pytest.mark.parametrize("shape", ["chain", "star", "cycle", "mixed"])
def test_components_of_any_shape(spark, shape):
    names = [f"n{i * 37 % 101:03}" for i in range(60)]
    links = {"chain": list(zip(names, names[1:])), "star": [(names[0], n) for n in names[1:]],
             "cycle": list(zip(names, names[1:] + names[:1])),
             "mixed": [(names[i], names[i * 7 % 60]) for i in range(0, 60, 2)] + [("x", "x")]}[shape]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a string, b string")).collect()))
    assert got == {n: r for n, r in roots(links).items() if n != r}


def test_hot_keys_are_split_without_change(spark):
    rows = [(f"k{min(i % 40, 3)}", i) for i in range(400)] + [(None, -1), ("none", -2)]
    table = spark.createDataFrame([(f"k{i}", f"v{i}") for i in range(50)], "k string, v string")
    df = spark.createDataFrame(rows, "k string, i int")
    want = Counter((k, i, "v" + k[1:] if k and k[0] == "k" else None) for k, i in rows)
    for sizes in ({}, {"broadcast_rows": 0, "task_rows": 7}):
        assert Counter(tuple(r) for r in look_up(df, "k", table, **sizes).select("k", "i", "v").collect()) == want


def test_merge_same_entities(spark, root):
    union = (load_graph(spark, root).union(ingest.scoped_remote(spark, root)).distinct()).collect()
    links = [(r.s, r.o) for r in union if r.p == OWL_SAMEAS and r.o_kind == "iri" and not r.s.startswith("_:")]
    groups = defaultdict(list)
    for node, least in roots(links).items():
        groups[least].append(node)
    name = {n: min(own, key=lambda n: (not n.startswith(resources.OWN_IRIS), n)) for own in groups.values() for n in own}
    want = {(name.get(r.s, r.s), name.get(r.p, r.p), name.get(r.o, r.o) if r.o_kind == "iri" else r.o, *r[3:])
            for r in union if (r.s, r.o) not in set(links) or r.p != OWL_SAMEAS or r.o_kind != "iri"}
    assert links and triples(resources.merge_same_entities(spark, root)) == Counter(want)


def test_literals_keep_their_text_and_popular_names_are_split(spark):
    rows = [("a", "a", "a", "iri"), ("a", "p", "a", "literal"), ("_:a", "p", "b", "iri"), *((f"s{i}", "p", "b", "iri") for i in range(50))]
    names = spark.createDataFrame([("a", "A"), ("b", "B")], "iri string, name string")
    want = Counter([("A", "A", "A", "iri", "", ""), ("A", "p", "a", "literal", "", ""),
                    ("_:a", "p", "B", "iri", "", ""), *((f"s{i}", "p", "B", "iri", "", "") for i in range(50))])
    for sizes in ({}, {"broadcast_rows": 0, "task_rows": 5}):
        assert triples(rename_iris(graph_of(spark, rows), names, **sizes)) == want


def test_readable_iris(spark, root):
    graph = [tuple(r) for r in load_graph(spark, root).collect()]
    labels = defaultdict(list)
    for s, p, o, kind, *_ in graph:
        if p == RDFS_LABEL and kind == "literal" and o.strip(" \t\r\n") and re.fullmatch(r"http://kg\.example\.org/id/[^/]+/.+", s, re.S):
            labels[s].append(o)
    name = {}
    for s, own in labels.items():
        kind, rest = s[len("http://kg.example.org/id/"):].split("/", 1)
        text = urllib.parse.quote(re.sub(r"[ \t\r\n]+", "_", min(own).strip(" \t\r\n")), safe="-_.~")
        name[s] = f"http://kg.example.org/name/{kind}/{text}/{rest}"
    want = Counter((name.get(s, s), name.get(p, p), name.get(o, o) if k == "iri" else o, k, *r) for s, p, o, k, *r in graph)
    got = triples(resources.readable_iris(spark, root))
    assert got == want and sum(got.values()) == len(graph)


def test_schema_summary(spark, root):
    assert_same(structure.schema_summary(spark, root), structure.SCHEMA_SUMMARY_SQL, root)
    split = structure.linked_classes(load_graph(spark, root), broadcast_rows=0, task_rows=50)
    assert_same(split, structure.SCHEMA_SUMMARY_SQL, root)


def test_stored_profiles_equal_those_of_the_raw_tables(spark, root, tmp_path):
    stored = structure.graph_table_by_predicate_queries(spark, root, str(tmp_path))
    got = triples(stored)
    assert got == triples(structure.all_profiles(load_graph(spark, root))) and max(got.values()) == 1
    reads = {tuple(r) for r in spark.read.parquet(f"{tmp_path}/reads").collect()}
    predicates = {r.p for r in load_graph(spark, root).select("p").distinct().collect()}
    assert {p for name, p in reads if name == "class_counts"} == {RDF_TYPE}
    assert {p for name, p in reads if name == "entities"} == {RDF_TYPE, RDFS_LABEL}
    assert {p for name, p in reads if name == "used_properties"} == predicates
    plan = spark.read.parquet(f"{tmp_path}/graph").where(F.col("p").isin([RDF_TYPE]))._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*p#", plan)


NUMBERS = ["2", "10", "03", "3.0", "+3.", "-0", ".5", "-.5", "-10.25", "-10.2", "0.0000000000000000000000000000000000000001",
           "9.9999999999999", "10.0000000000000000001", "1" * 45, "-" + "1" * 45, "-" + "1" * 44 + "2", "0", "00.50"]


def test_number_keys_order_numbers_of_any_size(spark):
    typed = [(n, XSD_INTEGER if re.fullmatch(r"[+-]?\d+", n) else XSD_DECIMAL) for n in NUMBERS]
    typed += [(n, XSD_DOUBLE) for n in ("1e1", "-2.5E-3", "30e-1", "1e400")]
    key = lx.number_key(F.col("n"), F.col("t"))
    rows = spark.createDataFrame(typed, "n string, t string").select("n", key.alias("k")).collect()
    for a in rows:
        for b in rows:
            x, y = Fraction(Decimal(a.n)), Fraction(Decimal(b.n))
            assert ((a.k > b.k) - (a.k < b.k)) == ((x > y) - (x < y)), (a.n, b.n)
    special = spark.createDataFrame([("-INF", XSD_DOUBLE), ("INF", XSD_DOUBLE), ("NaN", XSD_DOUBLE), ("two", XSD_INTEGER), ("1.5", XSD_INTEGER)],
                                    "n string, t string").select(key.alias("k")).collect()
    assert special[0].k < min(r.k for r in rows) and special[1].k > max(r.k for r in rows)
    assert [r.k for r in special[2:]] == [None] * 3


def instant(text, datatype):
    """(instant, hour, offset in minutes) of a valid date-time, else None."""
    found = re.fullmatch(r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(?:\.(\d+))?(Z|[+-]\d\d:\d\d)?", text.strip(" "))
    if datatype != XSD_DATETIME or not found:
        return None
    try:
        local = datetime.datetime.fromisoformat(found[1])
    except ValueError:
        return None
    zone = found[3]
    offset = None if zone is None else 0 if zone == "Z" else int(zone[0] + "1") * (60 * int(zone[1:3]) + int(zone[4:]))
    local += datetime.timedelta(microseconds=int((found[2] or "0")[:6].ljust(6, "0")))
    return local - datetime.timedelta(minutes=offset or 0), local.hour, offset


def purchases_by_hand(graph):
    owned = defaultdict(lambda: defaultdict(set))
    for s, p, o, kind, datatype, lang in graph:
        owned[s][p].add((o, kind, datatype))
    columns = ["buyer", "item", "quantity", "unitPrice", "purchasedAt", "channel", "status", "currency", "orderRef", "note"]

    def value(name, o, kind, datatype):
        text = o.strip(" ")
        if name in ("buyer", "item"):
            return o if kind == "iri" else None
        if name == "quantity":
            fits = datatype == XSD_INTEGER and re.fullmatch(r"[+-]?[0-9]+", text) and abs(int(text)) < 10 ** 38
            return Decimal(text) if fits else None
        if name == "unitPrice":
            fits = datatype == XSD_DECIMAL and re.fullmatch(lx.DECIMAL_PATTERN[1:-2], text)
            return Fraction(text) if fits and abs(Fraction(text)) < 10 ** 20 and (Fraction(text) * 10 ** 18).denominator == 1 else None
        if name == "purchasedAt":
            return instant(o, datatype)
        return o if kind == "literal" else None

    for s, own in owned.items():
        if s.startswith("_:") or (EX + "Purchase", "iri", "") not in own[RDF_TYPE]:
            continue
        values, problems = {}, []
        for name in columns:
            found = {value(name, *o) for o in own[EX + name]}
            values[name] = found.pop() if len(found) == 1 else None
            if found or own[EX + name] and values[name] is None:
                problems.append(name)
                values[name] = None
        at = values.pop("purchasedAt") or (None, None, None)
        yield s, *list(values.values())[:4], *at, *list(values.values())[4:], tuple(sorted(problems))


def table_rows(df):
    return {(*r[:4], None if r[4] is None else Fraction(r[4]), *r[5:-1], tuple(r[-1])) for r in df.collect()}


def test_feed_graph_as_turtle(spark, root, tmp_path):
    blocks = ingest.export_feed_graph(spark, root, str(tmp_path))
    feed = set(map(tuple, ingest.feed_ingest_batch(spark, root).collect()))
    parsed = [t for r in blocks.collect() for t in turtle.parse_turtle(r.block)]
    assert Counter(parsed) == Counter(feed) and blocks.count() == len({t[0] for t in feed})
    files = [t for path in tmp_path.glob("text/part-*") for t in turtle.parse_turtle(path.read_text())]
    assert set(files) == feed
    assert spark.read.parquet(f"{tmp_path}/rejects").where("reason is null").count() == 0
