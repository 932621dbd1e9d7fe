"""Jobs that store tables, and jobs over logs and feeds, against plain Python."""

import datetime
import re
import uuid
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.test_resources import instant
from tripleflow import session
from tripleflow.functions import scalar
from tripleflow.operators import paths
from tripleflow.operators.ordering import with_position
from tripleflow.plans import graph_queries, ingest
from tripleflow.terms import (EX, RDF_TYPE, XSD_BOOLEAN, XSD_DATE, XSD_DATETIME, XSD_DECIMAL, XSD_DOUBLE,
                              XSD_DURATION, XSD_FLOAT, XSD_GYEAR, XSD_INTEGER, load_graph, read_table)


@pytest.fixture(params=["small", "odd"])
def root(request, sf_small, odd_root):
    return sf_small if request.param == "small" else odd_root


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_merging_again_changes_nothing(spark, root, tmp_path):
    want = Counter(set(rows(load_graph(spark, root))) | set(rows(ingest.scoped_remote(spark, root))))
    assert rows(ingest.merge_into_graph_table(spark, root, str(tmp_path))) == want
    assert rows(ingest.merge_into_graph_table(spark, root, str(tmp_path))) == want


def test_rows_of_large_tables_are_dealt_from_small_splits(spark, tmp_path, monkeypatch):
    name = "spark.sql.files.maxPartitionBytes"
    spark.range(20_000).selectExpr("id % 9000 AS id").coalesce(1).write.parquet(str(tmp_path / "numbers"))
    table = spark.read.parquet(str(tmp_path / "numbers"))
    monkeypatch.setattr(session, "DISTINCT_TASK_BYTES", 1 << 10)
    before = spark.conf.get(name)
    try:
        spark.conf.set(name, "128MB")
        assert session.distinct_rows(table).count() == 9000
        assert int(spark.conf.get(name)) == session.SPLIT_BYTES
        spark.conf.set(name, "1MB")
        session.distinct_rows(table)
        assert spark.conf.get(name) == "1MB"
    finally:
        spark.conf.set(name, before)


def test_positions_in_large_tables_are_given_in_tasks_of_bounded_size(spark, tmp_path, monkeypatch):
    spark.range(20_000).selectExpr("nullif(id * 7919 % 20000, 5) AS n").coalesce(1).write.parquet(str(tmp_path / "numbers"))
    table = spark.read.parquet(str(tmp_path / "numbers"))
    monkeypatch.setattr(session, "DISTINCT_TASK_BYTES", 1 << 12)
    placed = with_position(table, [F.col("n").desc()]).withColumn("task", F.spark_partition_id()).collect()
    assert [r["n"] for r in sorted(placed, key=lambda r: r["pos"])] == [n for n in range(19_999, -1, -1) if n != 5] + [None]
    assert sorted(r["pos"] for r in placed) == list(range(1, 20_001))
    assert max(Counter(r["task"] for r in placed).values()) < 5000


def test_each_partition_holds_its_predicate(spark, root, tmp_path):
    graph = rows(load_graph(spark, root))
    subjects = defaultdict(set)
    for s, p, *_ in graph:
        subjects[p].add(s)
    counts = Counter(p for _, p, *_ in graph)
    got = rows(ingest.partition_graph_by_predicate(spark, root, str(tmp_path)))
    assert got == Counter((p, n, len(subjects[p])) for p, n in counts.items())
    assert len(list(tmp_path.glob("graph/p=*"))) == len(counts)
    split = ingest.store_by_predicate(load_graph(spark, root), f"{tmp_path}/split", file_rows=40)
    assert rows(split.select("s", "p", "o", "o_kind", "o_datatype", "o_lang")) == graph


def well_typed(text, datatype):
    text, zone = text.strip(" "), r"(Z|[+-]((0\d|1[0-3]):[0-5]\d|14:00))?"
    number = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
    if datatype == XSD_DATETIME:
        return instant(text, datatype) is not None
    if datatype == XSD_DATE:
        found = re.fullmatch(r"(\d{4}-\d\d-\d\d)" + zone, text)
        try:
            return bool(found and datetime.date.fromisoformat(found[1]))
        except ValueError:
            return False
    grammar = {XSD_INTEGER: "[+-]?[0-9]+", XSD_DECIMAL: number, XSD_DOUBLE: number + "([eE][+-]?[0-9]+)?|INF|-INF|NaN",
               XSD_BOOLEAN: "true|false|1|0", XSD_GYEAR: "[0-9]{4}",
               XSD_DURATION: r"-?P(?=[0-9T])([0-9]+Y)?([0-9]+M)?([0-9]+D)?(T(?=[0-9])([0-9]+H)?([0-9]+M)?([0-9]+(\.[0-9]+)?S)?)?"}
    grammar[XSD_FLOAT] = grammar[XSD_DOUBLE]
    return datatype not in grammar or bool(re.fullmatch(grammar[datatype], text))


def test_ill_typed_literals_are_set_aside(spark, root):
    want = Counter((s, p, o, datatype) for s, p, o, kind, datatype, _ in rows(load_graph(spark, root))
                   if kind == "literal" and not well_typed(o, datatype))
    assert want and rows(ingest.literal_validation(spark, root)) == want


def test_titles_that_change(spark, root):
    fetched = {r.snap_id: r.fetched_at for r in read_table(spark, root, "feed_snapshots").collect()}
    titles = defaultdict(list)
    for r in ingest.feed_entries(spark, root).collect():
        if r.link is not None and r.title is not None:
            titles[r.link].append((fetched[r.snap_id], r.snap_id, r.title))
    want = {link: (len({t for *_, t in own}), min(own)[0], {t for at, snap, t in own if (at, snap) == max(own)[:2]})
            for link, own in titles.items() if len({t for *_, t in own}) > 1}
    got = {r.link: r for r in ingest.feed_title_changes(spark, root).collect()}
    assert got.keys() == want.keys()
    assert all((r.titles, r.first_seen) == want[link][:2] and r.last_title in want[link][2] for link, r in got.items())


def test_volatile_values(spark, root):
    got = graph_queries.volatile_columns(spark, root).collect()
    bought = {s for s, p, o, kind, *_ in rows(load_graph(spark, root)) if p == RDF_TYPE and o == EX + "Purchase" and kind == "iri" and s[:2] != "_:"}
    assert sorted(r.purchase for r in got) == sorted(bought) and len({r.now for r in got}) == 1
    ids = [r.uuid.removeprefix("urn:uuid:") for r in got if r.uuid.startswith("urn:uuid:")] + [r.struuid for r in got]
    assert len(set(ids)) == 2 * len(got) and all(str(uuid.UUID(i)) == i and uuid.UUID(i).version == 4 for i in ids)
    assert all(0 <= r.rand < 1 for r in got) and len({r.rand for r in got}) > 1


def test_scalar_functions(spark):
    def term(text, kind="literal", datatype="", lang=""):
        return F.struct(*(F.lit(v).alias(n) for v, n in zip((text, kind, datatype, lang), ("value", "kind", "datatype", "lang"))))

    cases = [(scalar.fn_datatype(term("a")), "http://www.w3.org/2001/XMLSchema#string"), (scalar.fn_datatype(term("1", datatype=XSD_INTEGER)), XSD_INTEGER),
             (scalar.fn_datatype(term("a", "iri")), None), (scalar.fn_lang(term("a", lang="en")), "en"), (scalar.fn_lang(term("_:a", "bnode")), None),
             (scalar.lang_matches(F.lit("en-GB"), "en"), True), (scalar.lang_matches(F.lit("eng"), "en"), False), (scalar.lang_matches(F.lit(""), "*"), False),
             (scalar.is_blank(term("_:a", "bnode")), True), (scalar.fn_strbefore(F.lit("a/b/c"), "/"), "a"), (scalar.fn_strbefore(F.lit("abc"), "/"), ""),
             (scalar.fn_replace(F.lit("abAB"), "(b)$", "[$1]", "i"), "abA[B]"), (scalar.encode_for_uri(F.lit("A b*~é+/")), "A%20b%2A~%C3%A9%2B%2F")]
    assert list(spark.range(1).select(*(c for c, _ in cases)).first()) == [want for _, want in cases]


def test_zero_or_more_steps(spark):
    step = spark.createDataFrame([("a", "b"), ("b", "c")], "src string, dst string")
    nodes = spark.createDataFrame([("a",), ("x",)], "src string")
    assert rows(paths.reflexive_closure(step, nodes)) == Counter([("a", "a"), ("a", "b"), ("a", "c"), ("x", "x")])
