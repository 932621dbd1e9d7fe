"""Graph algebra against brute-force evaluation on small generated graphs."""

import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripleflow.operators import paths
from tripleflow.operators import patterns as P
from tripleflow.operators.ordering import top_k_per_group, with_position

NODES = st.sampled_from(["n0", "n1", "n2", "n3", "n4", "n5"])
EDGES = st.lists(st.tuples(NODES, NODES), min_size=0, max_size=14)


def brute_closure(edges):
    reach = set(edges)
    while True:
        new = {(a, d) for (a, b) in reach for (c, d) in edges if b == c} - reach
        if not new:
            return reach
        reach |= new


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(EDGES)
def test_closure_matches_brute_force(spark, edges):
    df = spark.createDataFrame(edges or [("x", "y")], "src string, dst string")
    if not edges:
        df = df.limit(0)
    got = {tuple(r) for r in paths.closure(df).collect()}
    assert got == brute_closure(set(edges))


def test_reachable_from_roots(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("d", "e")]
    step = spark.createDataFrame(edges, "src string, dst string")
    starts = spark.createDataFrame([("a", "a"), ("e", "e")], "root string, node string")
    got = sorted(tuple(r) for r in paths.reachable(starts, step).collect())
    assert got == [("a", "a"), ("a", "b"), ("a", "c"), ("e", "e")]


def terms(spark, rows, schema_vars):
    cols = ", ".join(f"{v} struct<value:string,kind:string,datatype:string,lang:string>"
                     for v in schema_vars)
    data = [tuple(None if x is None else (x, "iri", "", "") for x in row) for row in rows]
    return spark.createDataFrame(data, cols)


def test_compatible_join_matches_brute_force(spark):
    left_rows = [("p1", "o1"), ("p2", None), ("p3", "o9"), ("p4", "o2")]
    right_rows = [("o1", "c1"), ("o2", "c2"), ("o2", "c3")]
    left = terms(spark, left_rows, ["p", "org"])
    right = terms(spark, right_rows, ["org", "city"])
    got = sorted((r.p.value, r.org.value, r.city.value)
                 for r in P.compatible_join(left, right).collect())
    want = sorted((p, o2, c) for (p, o1), (o2, c) in itertools.product(left_rows, right_rows)
                  if o1 is None or o1 == o2)
    assert got == want


def test_minus_without_shared_variable_removes_nothing(spark):
    a = terms(spark, [("x",), ("y",)], ["a"])
    b = terms(spark, [("x",)], ["b"])
    assert P.minus(a, b).count() == 2
    c = terms(spark, [("x",)], ["a"])
    assert [r.a.value for r in P.minus(a, c).collect()] == ["y"]


def test_values_with_undef(spark):
    b = spark.createDataFrame([("u1", "web", "paid"), ("u2", "web", "open"), ("u3", "store", "paid"),
                               ("u4", "store", "open"), ("u5", "Web", "paid")],
                              "purchase string, channel string, status string")
    got = P.values(b, [("web", None), ("store", "paid")], ["channel", "status"])
    assert sorted(r.purchase for r in got.collect()) == ["u1", "u2", "u3"]


def test_match_repeated_variable_needs_node_object(spark):
    g = spark.createDataFrame([
        ("http://x/a", "http://x/k", "http://x/a", "iri", "", ""),
        ("http://x/b", "http://x/k", "http://x/b", "literal", "", ""),
        ("http://x/c", "http://x/k", "http://x/d", "iri", "", "")],
        "s string, p string, o string, o_kind string, o_datatype string, o_lang string")
    got = P.match(g, P.Var("x"), "http://x/k", P.Var("x")).collect()
    assert [r.x.value for r in got] == ["http://x/a"]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from("abc"), st.integers(0, 50)), min_size=1, max_size=40))
def test_top_k_and_positions(spark, rows):
    df = spark.createDataFrame(rows, "g string, v int").withColumn("id", F.monotonically_increasing_id())
    got = top_k_per_group(df, ["g"], [F.col("v"), F.col("id")], 3, salt_buckets=4)
    by_group = {}
    for r in sorted(df.collect(), key=lambda r: (r.v, r.id)):
        by_group.setdefault(r.g, []).append((r.v, r.id))
    want = {(g, i + 1, v, ident) for g, vs in by_group.items() for i, (v, ident) in enumerate(vs[:3])}
    assert {(r.g, r.rank, r.v, r.id) for r in got.collect()} == want
    pos = with_position(df.repartition(3), [F.col("v"), F.col("id")])
    ordered = sorted(df.collect(), key=lambda r: (r.v, r.id))
    assert sorted((r.pos, r.id) for r in pos.collect()) == [(i + 1, r.id) for i, r in enumerate(ordered)]
