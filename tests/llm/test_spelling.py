"""Spelling groups against comparing every word with every other."""

import random
from collections import Counter

from tripleflow.llm.spelling import document_words, group_spellings


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    shorter = {a[:i] + a[i + 1:] for i in range(len(a))}
    return a != b and (b in shorter or len(a) == len(b) and any(a[:i] + a[i + 1:] == b[:i] + b[i + 1:] for i in range(len(a))))


def by_hand(words, min_length, min_count):
    n = {w: c for w, c in Counter(words).items() if w is not None and len(w) >= min_length and c >= min_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= 2 * n[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def test_groups_are_the_brute_force_ones(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("aabé", k=rng.randrange(3, 7))) for _ in range(260)]
    words = [w for w in words for _ in range(int(40 * rng.random() ** 4) + 1)]
    chain = [w for i, w in enumerate(("xxxxx", "xxxxy", "xxxyy", "xxyyy", "xyyyy", "yyyyy")) for _ in range(3 * 2 ** i)]
    rows = [(w, 1, "form") for w in [*words, *chain, None, "", "aaaaa", "aaaa", "aaa"] * 2]
    got = group_spellings(spark.createDataFrame(rows, "word string, n int, root string"), min_length=4)
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == by_hand([r[0] for r in rows], 4, 3)
    assert ("xxxxx", "xxxxy", "yyyyy") in {r[:3] for r in found}


def test_words_of_odd_texts(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "Été ÉTÉ x×y 12 naïve-Co", "x"), (3, "one", "x"), (None, "B" * 100_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    got = Counter(map(tuple, document_words(docs).collect()))
    assert got == Counter([(3, "Été"), (3, "ÉtÉ"), (3, "x×y"), (3, "naïve"), (3, "co"), (3, "one"), (None, "b" * 100_000)])
    assert group_spellings(document_words(docs.limit(0))).count() == 0
