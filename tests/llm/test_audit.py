"""Filter interactions against running every order of the filters by hand."""

from itertools import permutations

from pyspark.sql import functions as F

from tripleflow.llm.audit import audit_filters, mark_repeats, packed_outcomes, text_digest, text_failures

SCHEMA = "doc_id long, text string, source string, part string, mask int, quality int, toxic int"


def rows_by_hand(rows, filters):
    """rows: (part, failed filters, good, toxic)."""
    result, by_filter = {}, {}
    for order in map("".join, permutations(filters)):
        for part in {r[0] for r in rows}:
            left = [r for r in rows if r[0] == part]
            for at, name in enumerate(order):
                gone = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                late = sum(r[0] == part and name in r[1] and any(f in r[1] for f in order[:at]) for r in rows)
                alone = sum(r[0] == part and r[1] == {name} for r in rows)
                result[part, order, at + 1] = (len(left), len(gone), late, alone, sum(r[2] for r in gone), sum(r[3] for r in gone))
                by_filter[part, name] = by_filter.get((part, name), 0) + len(gone)
    return {key: (*counts, by_filter[key[0], key[1][key[2] - 1]]) for key, counts in result.items()}


def test_audit_is_every_order_by_hand(spark):
    plain = " ".join(f"word{i}" for i in range(60))
    texts = [plain, plain, None, "", "few words", "word " * 70, plain.upper(), plain + " #", "A B | " * 30, plain * 2000]
    rows = [(i, text, None if i % 4 == 0 else f"s{i % 2}", "x", 5, i % 2, i % 3 == 0 or None) for i, text in enumerate(texts)]
    rows += [rows[1], (None, plain, "s1", "x", 1, 1, 1), (-5, "few words", "s0", "x", 1, 1, 1)]
    rows = [(*r[:6], None if r[6] is None else int(r[6])) for r in rows]
    docs = spark.createDataFrame(rows, SCHEMA)
    failures = text_failures(F.col("text"))
    marked = mark_repeats(docs.withColumn("digest", text_digest(F.col("text"))), "doc_id", "digest", "E").withColumns(failures)
    names = ["A", "B", "C", "D", "E"]
    got = audit_filters(marked, {n: F.col(n) for n in names}, F.col("source"), F.col("quality") == 1, F.col("toxic") == 1)

    def failed(row):
        text = row[1] or ""
        words = text.split()
        smaller = any(r[0] is not None and row[0] is not None and r[0] < row[0] and (r[1] or "") == text for r in rows)
        fails = (len(words) < 50, 100 * len(set(words)) < 65 * len(words),
                 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text), any(c in "#$%&*|" for c in text), smaller)
        return {n for n, f in zip(names, fails) if f}

    by_hand = rows_by_hand([(r[2] or "", failed(r), r[5] == 1, r[6] == 1) for r in rows], "ABCDE")
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()} == by_hand
    assert len(by_hand) == 3 * 600


def test_counters_hold_large_counts_and_empty_tables_give_nothing(spark):
    steps, removed, redundant = packed_outcomes("AB")
    assert [s[0] + str(s[1]) for s in steps] == ["AB0", "AB1", "BA0", "BA1"]
    weight = (1 << 63) - 1
    fields = (removed[3] * weight).to_bytes(32, "little")
    assert [int.from_bytes(fields[i:i + 8], "little") for i in range(0, 32, 8)] == [weight, 0, weight, 0]
    assert removed[3] + redundant[3] == sum(1 << 64 * i for i in range(4))
    empty = spark.createDataFrame([], SCHEMA)
    assert audit_filters(empty, {"A": F.lit(True)}, F.col("part"), F.lit(True), F.lit(True)).count() == 0
