"""Corpus operators against brute force, exact round trips and held-out labels, on rows built here."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tripleflow.llm import decontaminate, passages, secrets
from tripleflow.llm.jobs import tokenizer_file
from tripleflow.llm.language import identify_language, learn_dictionaries
from tripleflow.llm.near_duplicates import _confirmed, near_duplicates
from tripleflow.llm.outliers import judge_quality
from tripleflow.llm.packing import TIERS, TextEncoder, pack_documents
from tripleflow.llm.passages import repeated_passages
from tripleflow.llm.quality import isotonic, score_quality
from tripleflow.llm.sharding import communication_matrix, shuffle_into_shards
from tripleflow.llm.toxicity import score_toxicity, train_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, findings string, shard int, start string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so") for b in ("n", "ra", "ve", "st", "dor", "lim", "pa")]


def prose(seed, count):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(count))


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, very long and repeated texts, with columns named like results."""
    long, copy = prose(1, 30_000), prose(2, 300)
    texts = [None, "", " \n ", "one", long, long, copy, copy.replace("kan", "kann", 3), copy.upper(), "..!? 42", prose(3, 80)]
    rows = [(i, t, None if i % 3 else "aa", None if i % 2 else "s", "x", 7, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[6:7], SCHEMA)


def components(texts, size, percent):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        runs = {tuple(words[k:k + size]) for k in range(max(len(words) - size + 1, 1))} if words else set()
        sets[i] = runs
    group = {i: i for i in texts}
    for i in texts:
        for j in texts:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return group


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_are_the_brute_force_components(spark, odd, size):
    rng, rows = random.Random(size), []
    for base in range(12):
        words = prose(100 + base, 120).split()
        for copy in range(5):  # ever more changed words: some copies fall below the limit
            own = list(words)
            for _ in range(2 * copy):
                own[rng.randrange(len(own))] = f"new{rng.randrange(1000)}"
            rows.append((1000 + len(rows), " ".join(own)))
    docs = odd.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    want = components({r["doc_id"]: r["text"] for r in docs.collect()}, size, 80)
    out = near_duplicates(docs, shingle_words=size).collect()
    assert len(out) == docs.count()
    assert {r["doc_id"]: r["component_id"] for r in out} == want


def test_texts_that_are_only_somewhat_alike_are_not_compared_in_full(spark, monkeypatch):
    rng, rows, compared = random.Random(4), [], []
    for i in range(80):  # about 0.7 similar to each other
        words = [f"w{k}" for k in range(120)]
        for at in rng.sample(range(120), 5):
            words[at] = "other"
        rows.append((i, " ".join(words)))

    def counted(pairs, sets, percent):
        compared.append(pairs.count())
        return _confirmed(pairs, sets, percent)

    monkeypatch.setattr("tripleflow.llm.near_duplicates._confirmed", counted)
    out = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2).collect()
    assert {r["doc_id"]: r["component_id"] for r in out} == components(dict(rows), 2, 80)
    assert sum(compared[1:]) < 3 * len(rows)


def test_a_document_delivered_twice_is_kept_once(spark):
    rows = [(1, prose(1, 90)), (1, prose(1, 90)), (2, prose(2, 90)), (3, prose(1, 90)), (4, None), (4, None), (None, "x"), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [r["doc_id"] for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()]
    assert Counter(kept) == {1: 1, 2: 1, 4: 1, None: 2}


def test_packing_loses_no_token(odd):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    docs = odd.dropDuplicates(["doc_id"])
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, tokenizer_file()).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    for r in docs.collect():
        own = b"".join(p["token_bytes"] for p in sorted(pieces[r["doc_id"]], key=lambda p: p["start"]))
        want = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(own, "<u4").tolist() == want
    for own in sequences.values():
        assert sum(p["length"] for p in own) <= own[0]["window"] in TIERS


def test_words_with_accents_are_encoded_by_the_model_alone(monkeypatch):
    from tokenizers import Tokenizer

    text = "Élan DÉJÀ! straße, ÀÖØÞ ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ?! naïve... ñandú"
    encoder = TextEncoder(tokenizer_file())
    monkeypatch.setattr(encoder, "_direct", None)
    [own] = encoder.encode([text])
    want = Tokenizer.from_file(tokenizer_file()).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(own, "<u4").tolist() == want


def test_an_encoder_forgets_only_when_it_holds_too_much():
    encoder = TextEncoder(tokenizer_file())
    before = encoder.encode(["one two three."])
    encoder.forget(3)
    assert len(encoder.chunks) == 3
    encoder.forget(2)
    assert not encoder.chunks and not encoder.parts
    assert encoder.encode(["one two three."]) == before


def test_secrets_are_found_once_per_rule_version_and_masked(spark, odd, tmp_path):
    # made-up credentials
    texts = ["é token: 'abcdefghijkl' x", "AKIA" + "B" * 14, "0123456789abcdef0", "secret=short", "é token: 'abcdefghijkl' x"]
    docs = odd.select("doc_id", "text", "findings").union(
        spark.createDataFrame([(100 + i, t, "") for i, t in enumerate(texts)], "doc_id long, text string, findings string"))
    ledger = f"{tmp_path}/ledger"
    for _ in range(2):
        scanned = secrets.scan_versions(docs, ledger)
        found = {r["doc_id"]: [tuple(f[k] for k in ("kind", "start", "end")) for f in r["findings"]] for r in scanned.collect()}
        assert {i: f for i, f in found.items() if f} == {
            100: [("assign", 2, 22)], 101: [("access", 0, 18)], 102: [("hex", 0, 17)], 104: [("assign", 2, 22)]}
        assert spark.read.parquet(ledger).count() == 3 * docs.select(F.coalesce("text", F.lit(""))).distinct().count()
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(scanned).collect()}
    assert masked[100] == "é <secret>' x" and masked[0] is None and masked[103] == "secret=short"


def test_shards_are_exact_and_hold_every_row(odd):
    out = shuffle_into_shards(odd, 5).collect()
    assert sorted((r["doc_id"] for r in out)) == sorted(r["doc_id"] for r in odd.collect())
    slots = defaultdict(list)
    for r in out:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    matrix = np.array([communication_matrix([40, 60], 4, seed)[0] for seed in range(2000)])
    assert (matrix.sum(axis=1) == 40).all() and abs(matrix.mean(axis=0) - 10).max() < 0.3
    assert abs(matrix[:, 1].var() - 40 * 0.25 * 0.75 * 60 / 99) < 0.5


def test_passages_with_edits_are_found_and_others_not(spark, odd):
    passage = prose(50, 30)
    edited = passage[:60].upper() + "#" + passage[61:]
    docs = spark.createDataFrame([(1, prose(51, 200) + " " + passage), (2, edited), (3, prose(52, 300)), (4, None), (5, "")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(9, passage), (8, "too short"), (7, None)], "item_id long, text string")
    out = {r["doc_id"]: r for r in decontaminate.find_passages(docs, items).collect()}
    assert set(out) == {1, 2} and out[1]["edits"] == 0 and out[2]["edits"] == 1 and out[2]["item_id"] == 9
    assert out[1]["end"] - out[1]["start"] == len(passage)
    assert {r["doc_id"] for r in decontaminate.drop_contaminated(docs, items).collect()} == {3, 4, 5}


def test_an_occurrence_is_listed_once_in_any_case():
    item = prose(55, 60)
    index = decontaminate.PassageIndex([(9, item)])
    start = len(item) + 1
    assert index.find([item.upper() + " \u0130stanbul", f"{item} {item}"]) == [
        (0, 9, 0, len(item), 0), (1, 9, 0, len(item), 0), (1, 9, start, start + len(item), 0)]
    for cut in range(1, 30):
        assert len(index.find([f"{prose(56, 40)} {item[:cut]}{item[cut + 5:]} {item[:40]}"])) == 1


def test_shared_passages_name_every_document(spark):
    passage = prose(60, 55)
    docs = [(i, f"{prose(200 + i, 150)} {passage} {prose(300 + i, 40)}") for i in range(6)] + [(9, prose(61, 400)), (10, None)]
    out = repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in out} == set(range(6)) and {r["first_id"] for r in out} == {0}
    assert all(150 <= r["start"] and r["end"] <= 205 for r in out)


def test_no_shared_passage_is_lost_to_its_length_or_an_edit(spark):
    docs, want = [], {}
    for i in range(300):
        words = prose(5000 + i, 50 + i % 31).split()
        edited = list(words)
        if i % 3:
            edited[len(words) // 2 + i % 7 - 3] = "changed"
        for k, own in enumerate((words, edited)):
            docs.append((2 * i + k, f"{prose(6000 + 2 * i + k, 60)} {' '.join(own)} {prose(7000 + 2 * i + k, 60)}"))
            want[2 * i + k] = (60, 60 + len(own), 2 * i)
    short = prose(62, 40)
    docs += [(900 + k, f"{prose(8000 + k, 60)} {short} {prose(8100 + k, 60)}") for k in range(3)]
    out = repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted(r["doc_id"] for r in out) == sorted(want)
    for r in out:
        start, end, first = want[r["doc_id"]]
        assert abs(r["start"] - start) <= 2 and abs(r["end"] - end) <= 2 and r["first_id"] == first


def test_passages_are_found_where_many_texts_have_parts_of_them(spark):
    docs, want = [], set()
    for i in range(200):
        passage = prose(20_000 + i, 60).split()
        parts = [passage[:44], passage, passage, passage[16:]]  # the parts alone are too short, and come first and last
        for k, own in enumerate(parts):
            number = k * 1000 + i
            docs.append((number, f"{prose(30_000 + number, 60)} before{number} {' '.join(own)} after{number} {prose(40_000 + number, 60)}"))
            want |= {number} if len(own) == 60 else set()
    out = repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in out} == want


def test_short_equal_runs_are_not_searched_for_passages(monkeypatch):
    searched = []
    monkeypatch.setattr(passages, "_passages", lambda runs, search=passages._passages: searched.append(runs) or search(runs))
    line, passage = list(range(12)), list(range(100, 160))
    a = np.array(sum((line + [1000 + k] * 20 for k in range(9)), []) + passage, "<u4")
    b = np.array(passage + sum((line + [2000 + k] * 20 for k in range(9)), []), "<u4")
    anchors = [(32 * i, 60 + 32 * j) for i in range(9) for j in range(9)] + [(288 + k, k) for k in (7, 30)]
    assert passages.similar_parts(a, b, anchors) == [(288, 348, 0, 60)]
    assert searched == [[(288, 0, 60)]]


def test_places_of_the_smallest_values_hold_beyond_the_packed_range():
    values = np.random.default_rng(1).integers(0, 1 << 63, (1 << 24) + 500).astype(np.uint64)
    places = passages.smallest_places(values, 13)
    for start in (0, 77, (1 << 24) - 6, (1 << 24) + 400):
        assert places[start] == start + values[start:start + 13].argmin()


def test_language_quality_and_toxicity_hold_on_unseen_rows(spark):
    rows = []
    for i in range(400):
        text = prose(1000 + i, 120)
        if i % 2:
            text = text.translate(str.maketrans("kmrt", "zwgb"))
        bad, toxic = i % 5 == 0, i % 4 == 0
        text = " ".join(w + "***" for w in text.split()) if bad else text
        rows.append((i, text + (" xyzzugly" if toxic else ""), "ab"[i % 2], int(not bad), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int")
    known, docs = table.where("doc_id < 300"), table.drop("quality", "toxic")
    langs = identify_language(docs, learn_dictionaries(known)).where("doc_id >= 300 and lang_pred = lang").count()
    quality = {r["doc_id"]: r["score"] for r in score_quality(docs, known).collect()}
    toxic = {r["doc_id"]: r["score"] for r in score_toxicity(docs, train_toxicity(docs, known)).collect()}
    held = [r for r in rows if r[0] >= 300]
    assert langs >= 95
    assert sum((quality[r[0]] >= 0.7) == r[3] for r in held) >= 95
    assert sum((toxic[r[0]] >= 0.5) == r[4] for r in held) >= 95


def test_short_texts_have_a_language(spark):
    other = str.maketrans("kmrt", "zwgb")
    known = [(i, prose(i, 120).translate(other if i % 2 else {}), "ab"[i % 2]) for i in range(100)]
    short = [(1000 + i, prose(500 + i, 2 + i % 3).translate(other if i % 2 else {}), "ab"[i % 2]) for i in range(60)]
    dictionaries = learn_dictionaries(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    out = identify_language(spark.createDataFrame(short, "doc_id long, text string, lang string"), dictionaries).collect()
    assert all(r["lang_accepted"] for r in out)
    assert sum(r["lang_pred"] == r["lang"] for r in out) >= 58


def test_outliers_go_and_usual_texts_stay(spark, odd):
    rows = [(i, " ".join(w + ("&%" if i % 50 == 0 else "") for w in prose(i, 150).split()), "aa", "s") for i in range(400)]
    out = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r["doc_id"] for r in out if not r["kept"]} == {i for i in range(400) if i % 50 == 0}
    verdicts = Counter(r["kept"] for r in judge_quality(odd).collect())
    assert sum(verdicts.values()) == odd.count()


def test_texts_of_a_rare_language_are_judged_too(spark):
    rows = [(i, " ".join(w + ("&%" if i % 50 == 0 else "") for w in prose(i, 150).split()), "bb" if i < 60 else "aa", "s")
            for i in range(400)]
    out = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert len(out) == 400
    assert {r["doc_id"] for r in out if not r["kept"]} == {i for i in range(400) if i % 50 == 0}


def test_isotonic_shares_never_fall():
    shares = isotonic(np.array([0, 3, 1, 0, 4]), np.array([2, 4, 4, 0, 4]))
    assert shares.tolist() == [0, 0.5, 0.5, 0.5, 1]


def test_odd_and_empty_tables(spark, odd):
    empty, labels = odd.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for docs in (odd, empty):
        count = docs.count()
        assert identify_language(docs, learn_dictionaries(docs)).count() == count
        assert score_quality(docs, labels).count() == count
        assert score_toxicity(docs, train_toxicity(docs, labels)).count() == count
        assert repeated_passages(docs).count() >= 0
        assert decontaminate.find_passages(docs, docs.limit(0).withColumn("item_id", F.lit(1))).count() == 0
    for operator in (near_duplicates, shuffle_into_shards, judge_quality, lambda d: pack_documents(d, tokenizer_file())):
        assert operator(empty).count() == 0


def test_tokenizer_folder_is_named():
    assert os.path.exists(tokenizer_file())
