"""Expected values written out for rows at the edge of the literal, term and file grammars."""

import pytest
from pyspark.sql import functions as F

from tripleflow.functions import lexical as lx
from tripleflow.functions.scalar import fn_regex
from tripleflow.operators import paths
from tripleflow.plans import graph_queries, streams
from tripleflow.sources.feeds import parse_feed
from tripleflow.terms import RDF_TYPE, XSD_DATETIME, XSD_DECIMAL, XSD_INTEGER

EX = "http://kg.example.org/def/"
TRIPLE = "s string, p string, o string, o_kind string, o_datatype string, o_lang string"


def _graph(spark, folder, rows):
    full = [(*r, *("",) * (6 - len(r))) for r in rows]
    spark.createDataFrame(full, TRIPLE).write.parquet(f"{folder}/kg_triples.parquet")
    spark.createDataFrame([], TRIPLE).write.parquet(f"{folder}/ontology.parquet")
    return str(folder)


def _purchase(number, quantity, price):
    s = f"http://kg.example.org/id/purchase/{number}"
    return [(s, RDF_TYPE, EX + "Purchase", "iri"), (s, EX + "quantity", quantity, "literal", XSD_INTEGER),
            (s, EX + "unitPrice", price, "literal", XSD_DECIMAL)]


def test_rounding_sees_the_exact_product(spark, tmp_path):
    root = _graph(spark, tmp_path, _purchase(1, "1", "2.495") + _purchase(2, "1", "2.001") + _purchase(3, "7\n", "1.0"))
    rows = {r["purchase"][-1]: r for r in graph_queries.purchase_totals_rounded(spark, root).collect()}
    assert int(rows["1"]["rounded"]) == 2 and str(rows["1"]["total"]) == "2.50"
    assert int(rows["2"]["ceil"]) == 3 and int(rows["2"]["floor"]) == 2
    assert rows["3"]["total"] is None


@pytest.mark.parametrize("text, valid", [
    ("2026-12-31T23:59:59Z", True), ("2026-12-31T23:59:60Z", False), ("2026-12-31T23:59:59+14:00", True),
    ("2026-12-31T23:59:59+15:00", False), ("2026-12-31T23:59:59+01:75", False), ("2026-12-31T23:59:59Z\n", False)])
def test_date_time_fields(spark, text, valid):
    row = spark.range(1).select(lx.datetime_utc(F.lit(text), F.lit(XSD_DATETIME)).isNotNull()).first()
    assert row[0] is valid


def test_regex_end_is_the_end_of_the_text(spark):
    text = F.lit("a@x.org\n")
    row = spark.range(1).select(fn_regex(text, r"x\.org$"), fn_regex(text, r"x\.org$", "m"),
                                fn_regex(F.lit("5$"), r"^\d[$]$"), fn_regex(F.lit("5$"), r"\$$")).first()
    assert tuple(row) == (False, True, True, True)


def test_blank_node_products_have_no_band(spark, tmp_path):
    rows = [(s, p, o, k, d) for s in ("_:b", "http://kg.example.org/id/product/1")
            for p, o, k, d in ((RDF_TYPE, EX + "Product", "iri", ""), (EX + "price", "5", "literal", XSD_DECIMAL))]
    out = graph_queries.price_band_join(spark, _graph(spark, tmp_path, rows)).collect()
    assert [r["product"] for r in out] == ["http://kg.example.org/id/product/1"]


def test_feed_children_of_other_namespaces_are_skipped():
    body = ('<rss xmlns:media="m" xmlns:atom="http://www.w3.org/2005/Atom"><channel><item><media:title>no</media:title>'
            "<title> yes </title><atom:link href='no'/><link> http://a </link></item></channel></rss>")
    assert parse_feed(200, body) == ([(0, " http://a ", "yes")], None)


def test_closure_of_a_long_chain_with_a_cycle(spark):
    step = spark.createDataFrame([(i, i + 1) for i in range(12)] + [(12, 0)], "src int, dst int")
    assert paths.closure(step).count() == 13 * 13


def test_streams_read_tables_of_several_files(spark, tmp_path, sf_small):
    calls = spark.read.parquet(f"{sf_small}/tool_calls.parquet")
    calls.repartition(3).write.parquet(f"{tmp_path}/tool_calls.parquet")
    one = {tuple(r) for r in streams.query_metrics_stream(spark, sf_small).collect()}
    assert one and one == {tuple(r) for r in streams.query_metrics_stream(spark, str(tmp_path)).collect()}
