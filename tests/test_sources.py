"""Loaders on small hand-built inputs with odd rows, and the Turtle round trip."""

import pandas as pd
import pytest

from tripleflow.sources import feeds, turtle, writers
from tripleflow.plans import ingest
from tripleflow.terms import RDF, XSD

EX = "http://kg.example.org/def/"


def triples_of(df):
    return sorted(tuple(r) for r in df.collect())


DOC = """
@prefix ex: <http://kg.example.org/def/> .
PREFIX xsd: <http://www.w3.org/2001/XMLSchema#>
@base <http://kg.example.org/id/> .
<a1> a ex:Article ; ex:tags ( "x" 2 ) ;
    ex:pages 12 , -3 ; ex:rating 4.5 ; ex:score 1e3 ; ex:ok true ;
    ex:title 'it\\'s'@EN , \"\"\"multi
line "quoted" \"\"\" ;
    ex:author [ ex:name "N\\u00e9" ] ;
    ex:rev _:rev1 .
_:rev1 ex:by <http://kg.example.org/id/person/1> ; .
"""


def test_turtle_reader_constructs():
    rows = turtle.parse_turtle(DOC, "", "_:d7x")
    subj = "http://kg.example.org/id/a1"
    assert (subj, RDF + "type", EX + "Article", "iri", "", "") in rows
    assert (subj, EX + "pages", "12", "literal", XSD + "integer", "") in rows
    assert (subj, EX + "pages", "-3", "literal", XSD + "integer", "") in rows
    assert (subj, EX + "rating", "4.5", "literal", XSD + "decimal", "") in rows
    assert (subj, EX + "score", "1e3", "literal", XSD + "double", "") in rows
    assert (subj, EX + "ok", "true", "literal", XSD + "boolean", "") in rows
    assert (subj, EX + "title", "it's", "literal", RDF + "langString", "en") in rows
    assert (subj, EX + "title", 'multi\nline "quoted" ', "literal", "", "") in rows
    assert any(r[1] == EX + "name" and r[2] == "Né" for r in rows)
    assert (subj, EX + "rev", "_:d7xbrev1", "bnode", "", "") in rows
    assert ("_:d7xbrev1", EX + "by", "http://kg.example.org/id/person/1", "iri", "", "") in rows
    firsts = [r for r in rows if r[1] == RDF + "first"]
    assert sorted(r[2] for r in firsts) == ["2", "x"]


def test_turtle_rejects_whole_documents(spark):
    # Documents made up for the test: one good, one truncated, one missing, one empty.
    docs = spark.createDataFrame([
        (1, "a.ttl", '<http://x/s> <http://x/p> "o" .'),
        (2, "b.ttl", '<http://x/s> <http://x/p> "o" . <http://x/t> <http://x/p> "unterminated'),
        (3, "c.ttl", None),
        (4, "d.ttl", ""),
    ], "doc_id long, path string, body string")
    got, rejects = turtle.read_turtle_docs(docs)
    assert triples_of(got) == [("http://x/s", "http://x/p", "o", "literal", "", "")]
    assert sorted(r.doc_id for r in rejects.collect()) == [2, 3]
    with pytest.raises(turtle.TurtleError):
        turtle.read_turtle_docs(docs, on_error="fail")


def test_turtle_round_trip_is_exact(spark, sf_small, odd_root):
    assert ingest.turtle_round_trip(spark, sf_small).count() == 0
    # Turtle has no syntax for a tagged literal without rdf:langString or for
    # rdf:langString without a tag; only such literals may differ.
    diff = ingest.turtle_round_trip(spark, odd_root).collect()
    lang_string = RDF + "langString"
    lost = [r for r in diff if r.side == "lost"]
    gained = [r for r in diff if r.side == "gained"]
    for row in lost:
        assert row.o_kind == "literal"
        assert (row.o_lang != "") != (row.o_datatype == lang_string)
    # What comes back is the well-formed reading of the same statement.
    assert {(r.s, r.p, r.o) for r in gained} <= {(r.s, r.p, r.o) for r in lost}


def test_export_escapes_literals(spark):
    # Made-up triples with characters that need escaping.
    g = spark.createDataFrame([
        ("_:b1", EX + "note", 'say "hi"\\\n\tbye\r', "literal", "", ""),
        ("http://x/a b", EX + "p", "http://x/o>", "iri", "", ""),
        ("http://x/s", EX + "p", "x", "literal", XSD + "string", ""),
    ], "s string, p string, o string, o_kind string, o_datatype string, o_lang string")
    diff = ingest.round_trip_differences(g, writers.turtle_blocks(g))
    assert diff.count() == 0


def test_round_trip_sends_no_side_to_every_executor(spark):
    lang_string = RDF + "langString"
    g = spark.createDataFrame([
        ("http://x/s", EX + "p", "x", "literal", lang_string, ""),
        ("http://x/s", EX + "p", "y", "literal", "", ""),
    ], "s string, p string, o string, o_kind string, o_datatype string, o_lang string")
    diff = ingest.round_trip_differences(g, writers.turtle_blocks(g))
    assert {(r.side, r.o, r.o_datatype) for r in diff.collect()} == {("lost", "x", lang_string), ("gained", "x", "")}
    assert "Join" not in diff._jdf.queryExecution().optimizedPlan().toString()


def test_parsed_triples_leave_the_worker_in_small_frames(monkeypatch):
    monkeypatch.setattr(turtle, "FRAME_ROWS", 2)
    docs = pd.DataFrame({"doc_id": [1, 2, 3], "body": ["<urn:s> <urn:p> 1, 2, 3, 4, 5 .", "<urn:s", None]})
    frames = list(turtle._parse_batches([docs], True))
    assert max(map(len, frames)) == 2
    rows = pd.concat(frames)
    assert list(rows["doc_id"]) == [1] * 5 + [2, 3] and list(rows["o"])[:5] == list("12345")


FEED_RSS = """<?xml version="1.0"?><rss version="2.0"><channel><title>T</title>
<item><title>One &amp; two</title><link>http://f/1</link></item>
<item><title><![CDATA[Three <b>bold</b>]]></title><link>http://f/2</link></item>
<item><link>http://f/3</link></item>
<item><title>Four</title></item>
<item><title>  Five  </title><link>http://f/5</link></item>
<item><title>Six</title><link>http://f/6</link></item>
</channel></rss>"""
FEED_ATOM = """<feed xmlns="http://www.w3.org/2005/Atom"><entry><title>A</title>
<link rel="enclosure" href="http://f/a.mp3"/><link rel="alternate" href="http://f/a"/></entry>
<entry><title>B</title></entry></feed>"""


def test_feed_entries_and_rejects(spark):
    # Feed bodies made up for the test.
    snaps = spark.createDataFrame([
        (1, "http://f/rss", 200, FEED_RSS), (2, "http://f/atom", 200, FEED_ATOM),
        (3, "http://f/bad", 200, "<rss><channel><item>"), (4, "http://f/opml", 200, "<opml/>"),
        (5, "http://f/err", 500, None), (6, "http://f/none", 200, None),
    ], "snap_id long, url string, http_status int, body string")
    entries, rejects = feeds.feed_entries(snaps)
    rows = sorted((r.snap_id, r.pos, r.link, r.title) for r in entries.collect())
    assert rows == [
        (1, 0, "http://f/1", "One & two"), (1, 1, "http://f/2", "Three <b>bold</b>"),
        (1, 2, "http://f/3", None), (1, 3, None, "Four"), (1, 4, "http://f/5", "Five"),
        (2, 0, "http://f/a", "A"), (2, 1, None, "B")]
    assert sorted(r.snap_id for r in rejects.collect()) == [3, 4, 5, 6]
    links = sorted(r.s for r in feeds.entry_triples(entries).collect())
    assert links == ["http://f/1", "http://f/2", "http://f/5", "http://f/a"]


HEAD = "@prefix:<http://x/> .\n@prefix xsd:<http://www.w3.org/2001/XMLSchema#> .\n"


@pytest.mark.parametrize("statement, expected", [
    (":s :ok true.", ("true", "literal", XSD + "boolean", "")),
    (':s :n "5" ^^xsd:integer .', ("5", "literal", XSD + "integer", "")),
    (':s :n "hi" @EN .', ("hi", "literal", RDF + "langString", "en")),
])
def test_turtle_allows_tight_and_loose_spacing(statement, expected):
    assert [t[2:] for t in turtle.parse_turtle(HEAD + statement)] == [expected]


@pytest.mark.parametrize("escape", ["\\uD83D", "\\UFFFFFFFF", "\\U00110000"])
def test_turtle_rejects_escapes_that_are_no_character(escape):
    for statement in (f':s :p "{escape}" .', f":s :p <http://x/{escape}> ."):
        with pytest.raises(turtle.TurtleError):
            turtle.parse_turtle(HEAD + statement)
