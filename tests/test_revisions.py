"""Changes between deliveries of a file, against comparing all pairs of blank nodes."""

import datetime
from collections import defaultdict

import pytest

from tripleflow.plans import ingest
from tripleflow.sources.turtle import TurtleError, parse_turtle
from tripleflow.terms import read_table


def equal_nodes(triples):
    """All pairs of blank nodes that nothing tells apart."""
    says = defaultdict(list)
    nodes = {t[0] for t in triples if t[0].startswith("_:")} | {t[2] for t in triples if t[3] == "bnode"}
    for t in triples:
        says[t[0]].append(t)
    equal = {(a, b) for a in nodes for b in nodes}

    def same(x, y):
        return x[1] == y[1] and x[3:] == y[3:] and (x[2] == y[2] if x[3] != "bnode" else (x[2], y[2]) in equal)

    while True:
        left = {(a, b) for a, b in equal if all(any(same(x, y) for y in says[b]) for x in says[a])
                and all(any(same(x, y) for x in says[a]) for y in says[b])}
        if left == equal:
            return equal
        equal = left


def by_hand(docs):
    """Rows with blank nodes left out: (doc_id, path, change, triple)."""
    graphs = defaultdict(list)
    for r in sorted(docs, key=lambda r: (r.received_at, r.doc_id)):
        try:
            graphs[r.path].append((r.doc_id, r.body, set(parse_turtle(r.body, "", f"_:d{r.doc_id}x"))))
        except (TurtleError, TypeError):
            continue
    result = []
    for path, own in graphs.items():
        for (_, text, old), (doc_id, body, new) in zip(own, own[1:]):
            if text == body:
                continue
            equal = equal_nodes(old | new)

            def same(x, y):
                return x[1] == y[1] and x[3:] == y[3:] and all(a == b or (a, b) in equal for a, b in ((x[0], y[0]), (x[2], y[2])))

            result += [(doc_id, path, "removed", t) for t in old if not any(same(t, u) for u in new)]
            result += [(doc_id, path, "added", t) for t in new if not any(same(t, u) for u in old)]
    return sorted(result, key=str)


def changes(spark, root):
    return sorted(((r[0], r[1], r[2], tuple(r[3:])) for r in ingest.turtle_revision_changes(spark, root).collect()), key=str)


@pytest.mark.parametrize("size", ["small", "odd"])
def test_changes_of_delivered_files(spark, sf_small, odd_root, size):
    root = sf_small if size == "small" else odd_root
    want = by_hand(read_table(spark, root, "turtle_docs").distinct().collect())
    assert (want or size == "odd") and changes(spark, root) == want


def test_nested_and_cyclic_nodes(spark, tmp_path):
    head = "@prefix e: <urn:> . "
    bodies = [head + "e:a e:p [ e:q [ e:r 1 ] ], [ e:q [ e:r 2 ] ] .", head + "e:a e:p [ e:q [ e:r 2 ] ], [ e:q [ e:r 3 ] ] .", None,
              "<urn:a> <urn:p> .", head + "_:a e:p _:b . _:b e:p _:a .", head + "_:x e:p _:x .", head + "_:x e:p _:y . _:y e:p _:x , _:z .", "", ""]
    start = datetime.datetime(2026, 1, 1)
    rows = [(i, "f", start + datetime.timedelta(days=i), body) for i, body in enumerate(bodies)] + [(99, "g", start, bodies[0])]
    spark.createDataFrame(rows, "doc_id long, path string, received_at timestamp, body string").write.parquet(f"{tmp_path}/turtle_docs.parquet")
    got = changes(spark, str(tmp_path))
    assert got == by_hand(read_table(spark, str(tmp_path), "turtle_docs").collect())
    assert not [r for r in got if r[0] in (5, 8, 99)] and len([r for r in got if r[0] == 1]) == 6
