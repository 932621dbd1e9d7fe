"""Service-log jobs against direct computations in Python."""

import re

import duckdb
from tripleflow.operators import search
from tripleflow.plans import graph_queries, service_log
from tripleflow.terms import load_graph, read_table


def graph_rows(root):
    con = duckdb.connect()
    return con.execute(f"""
        SELECT DISTINCT s, p, o, o_kind, COALESCE(o_datatype, ''), LOWER(COALESCE(o_lang, ''))
        FROM (SELECT * FROM '{root}/kg_triples.parquet' UNION ALL SELECT * FROM '{root}/ontology.parquet')
    """).fetchall()


def is_pattern(term):
    try:
        return bool(re.compile(term))
    except re.error:
        return False


def test_pattern_keys_are_in_every_match():
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for char in re.findall(f"[{search.KEY_CHARACTERS}]", everything):
        assert {search.fold(c) for c in re.findall(re.escape(char), everything, re.IGNORECASE)} == {char}
    for pattern, text in [("colou?r", "COLOR"), ("ab+cde", "abbbCDE"), ("x[abc]+def", "xadef"), (r"a\.bcd", "A.BCD"), ("abc{0}def", "abdef"),
                          ("abc*?def", "abdef"), ("^Stra.e 12$", "strasse 12x stra\u00dfe 12"), ("k\u0131\u017fk", "KISK")]:
        key = search.pattern_key(pattern)
        assert re.search(pattern, text, re.I) is None or key is None or key in search.fold(text)
    assert search.pattern_key("colou?r") == "col" and search.pattern_key("abc{0}def") == "def"
    assert all(search.pattern_key(p) is None for p in ("abc|def", "(abc)?", "ab.cd", "", "a*bc*"))


def matching(patterns, text):
    return {p for p in patterns if re.search(p, text, re.IGNORECASE)}


def test_matcher_finds_what_each_pattern_alone_finds():
    patterns = ["", ".*", "k", "K\u0131\u017fk", "kis", "KIS", "kiskadee", "kisk", " lo ", "a" * 60, "caf\u00e9", "[a-z]+son", r"\d{4}", "^Ka", "\u65e5\u672c",
                "son", "a|b", "\u212a", "st.*son", "\u00b5m", "stra\u00dfe"]
    texts = ["", "KISK", "kiskade", "A Kiskadee", "\u212a\u0130\u017fk", "a lo b", "CAF\u00c9 2024", "Nelson", "son", "Stenson", "\u65e5\u672c", "A" * 61, "\u03bcm",
             "STRASSE stra\u1e9ee", "kakis"]
    matches = search.matcher(tuple(patterns))
    assert {text: matches(text) for text in texts} == {text: matching(patterns, text) for text in texts}
    assert search.matcher(("(a)",))("xyz") == search.matcher(())("xyz") == set()


def test_find_matches_keeps_a_subject_together(spark):
    texts = [("a", "Oslo harbour"), ("a", "OSLO"), ("a", "Bergen"), ("b", "Bergen"), ("c", "nothing")]
    terms = ["oslo", "Oslo", "berg", "^B", "r.*o", "(", None, "absent"]
    patterns = search.read_patterns(spark.createDataFrame([(t,) for t in terms], "term string")).checkpoint()
    valid = [t for t in terms if t and t != "("]
    want = {s: set().union(*(matching(valid, text) for x, text in texts if x == s)) for s in "ab"}
    for block in (search.BLOCK, 2):
        rows = search.find_matches(spark.createDataFrame(texts, "s string, text string"), patterns, block).collect()
        found = [(r.s, term) for r in rows for term in r.terms]
        assert sorted(found) == sorted((s, t) for s in want for t in want[s])
        assert block == 2 or len(rows) == 2


def test_text_search_batch_matches_brute_force(spark, sf_small):
    got = {(r.term, r.s, r.label, r.error) for r in service_log.text_search_batch(spark, sf_small).collect()}
    terms = {r.arg for r in read_table(spark, sf_small, "tool_calls").collect()
             if r.tool == "full_text_search"}
    triples = graph_rows(sf_small)
    labels = {}
    for s, p, o, *_ in triples:
        if p == "http://www.w3.org/2000/01/rdf-schema#label":
            labels.setdefault(s, set()).add(o)
    want = set()
    for term in terms:
        if term is None or not is_pattern(term):
            want.add((term, None, None, "invalid pattern"))
            continue
        pat = re.compile(term, re.IGNORECASE)
        for s in {s for s, p, o, kind, *_ in triples if kind != "bnode" and pat.search(o)}:
            for label in labels.get(s, {None}):
                want.add((term, s, label, None))
    assert got == want


def test_dot_neighbourhoods_format(spark, sf_small):
    rows = service_log.dot_neighbourhoods(spark, sf_small).collect()
    assert rows
    for r in rows:
        lines = r.dot.split("\n")
        assert lines[0] == "digraph G {" and lines[-1] == "}"
        assert len(lines) - 2 == r.edges <= 50
        assert len(set(lines[1:-1])) == r.edges
        for line in lines[1:-1]:
            assert re.fullmatch(r'"(?:[^"\\]|\\.)*" -> "(?:[^"\\]|\\.)*" \[label="(?:[^"\\]|\\.)*"\];', line)


def test_describe_requested_matches_brute_force(spark, sf_small):
    got = {tuple(r) for r in service_log.describe_requested(spark, sf_small).collect()}
    triples = graph_rows(sf_small)
    nodes = {r.arg for r in read_table(spark, sf_small, "tool_calls").collect()
             if r.tool in ("find_relationships", "graph_visualization") and r.arg is not None}
    want = set()
    for n in nodes:
        seen, todo = {n}, [n]
        while todo:
            x = todo.pop()
            for t in triples:
                if t[0] == x:
                    want.add((n,) + t)
                    if t[3] == "bnode" and t[2] not in seen:
                        seen.add(t[2])
                        todo.append(t[2])
    assert got == want


def test_frequent_buyers_and_months(spark, odd_root):
    from datetime import datetime, timedelta, timezone
    triples = graph_rows(odd_root)
    purchases = {s for s, p, o, k, *_ in triples
                 if p.endswith("#type") and o == "http://kg.example.org/def/Purchase" and k == "iri"
                 and not s.startswith("_:")}
    rx = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")

    def parse(lex):
        m = rx.match(lex.strip(" "))
        if not m:
            return None
        try:
            local = datetime(*map(int, m.groups()[:6]))
        except ValueError:
            return None
        zone = m.group(8) or ""
        shift = timedelta(0)
        if zone not in ("", "Z"):
            sign = -1 if zone[0] == "-" else 1
            shift = sign * timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
        return local, zone, local - shift

    at = {}
    for s, p, o, k, dt, _ in triples:
        if s in purchases and p.endswith("/purchasedAt") and dt.endswith("#dateTime") and parse(o):
            at.setdefault(s, []).append(parse(o))
    buyers = {(s, o) for s, p, o, *_ in triples if s in purchases and p.endswith("/buyer")}
    items = {(s, o) for s, p, o, *_ in triples if s in purchases and p.endswith("/item")}
    lo, hi = datetime(2026, 12, 1), datetime(2027, 1, 1)
    counted = {}
    for u, b in buyers:
        if any(lo <= utc < hi for _, _, utc in at.get(u, [])):
            counted.setdefault(b, set()).update(i for (v, i) in items if v == u)
    want = {(b, len(i)) for b, i in counted.items() if len(i) > 3}
    got = {tuple(r) for r in graph_queries.frequent_buyers_last_month(spark, odd_root).collect()}
    assert got == want
    months = {}
    for u, values in at.items():
        for local, zone, _ in values:
            key = (local.year, local.month)
            months.setdefault(key, [set(), set()])[0].add(u)
            if zone:
                months[key][1].add(u)
    want_m = {(y, m, len(a), len(z)) for (y, m), (a, z) in months.items()}
    got_m = {tuple(r) for r in graph_queries.purchases_by_month(spark, odd_root).collect()}
    assert got_m == want_m


def test_order_persons_by_age_positions(spark, odd_root):
    rows = graph_queries.order_persons_by_age(spark, odd_root).orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
    unbound = [r for r in rows if r.age is None]
    assert rows[:len(unbound)] == unbound
    assert [r.person for r in unbound] == sorted(r.person for r in unbound)


def test_assemblies_are_described_whole(spark, sf_small):
    graph = {tuple(r) for r in load_graph(spark, sf_small, ("assembly_triples",)).collect()}
    outgoing = {}
    for triple in graph:
        outgoing.setdefault(triple[0], []).append(triple)
    expected = set()
    for node in outgoing:
        if node.startswith("_:"):
            continue
        waiting, seen = [node], {node}
        while waiting:
            for triple in outgoing.get(waiting.pop(), []):
                expected.add((node, *triple))
                if triple[3] == "bnode" and triple[2] not in seen:
                    seen.add(triple[2])
                    waiting.append(triple[2])
    got = [tuple(r) for r in service_log.describe_assemblies(spark, sf_small).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
